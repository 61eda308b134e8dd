"""All chat messages in these tests are synthetic."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import DataFrame

from reelworks.llm import queries
from reelworks.llm.quotations import (
    MAX_COLLECTED_MESSAGES,
    format_chats,
    link_replies,
    compute_thread_order,
)
from tests.llm.texts import LONG_TEXT, count_rows, with_conflicting_columns
from tests.samples import create_df


def make_messages(*rows: tuple) -> DataFrame:
    return create_df("conv_id long, turn long, role string, text string", *rows)


def test_conversations_without_quotes_preserve_order_and_text(spark, data):
    expected = defaultdict(str)
    for row in sorted(queries.read_table(spark, data, "conversations").collect()):
        expected[
            row.conv_id
        ] += f"<|im_start|>{row.role}\n{row.text.strip(chr(10))}<|im_end|>\n"
    assert count_rows(
        queries.formatted_chats(spark, data), "conv_id", "text"
    ) == Counter(expected.items())


def test_links_and_formats_example_thread(spark):
    thread = [
        "Which film tonight? I have seen all the westerns.",
        "Bring snacks, please.",
        "On Monday, Ann wrote:\r\n> I HAVE seen\r\n> all the westerns!\r\n\r\nA musical, then.",
        "Popcorn is on me.",
        "Salted?\n\n> Popcorn is on me.\n> > Bring snacks, please.",
        ">> Which film tonight?\n> A musical, then.\nNot again.\n```\n>>> bring snacks, please\n```\n> Never said.",
        "> Said only later.\nWho said that?",
        "> which film tonight\nSaid only later.",
    ]
    rows = [(1, turn, "user", text) for turn, text in enumerate(thread)]
    linked_df = link_replies(
        make_messages(*rows, (2, 9, "user", "> Bring snacks, please.\nWrong thread."))
    )
    actual = [
        (row.turn, row.reply_to, row.depth, dict(row.quotes), row.text)
        for row in linked_df.orderBy("conv_id", "position").collect()
    ]
    assert actual == [
        (0, None, 0, {}, thread[0]),
        (2, 0, 1, {1: 0}, "A musical, then."),
        (5, 2, 2, {1: 2, 2: 0}, "Not again.\n```\n>>> bring snacks, please\n```"),
        (7, 0, 1, {1: 0}, "Said only later."),
        (1, None, 0, {}, thread[1]),
        (3, 1, 1, {}, thread[3]),
        (4, 3, 2, {1: 3, 2: 1}, "Salted?"),
        (6, None, 0, {}, thread[6]),
        (9, None, 0, {}, "> Bring snacks, please.\nWrong thread."),
    ]
    assert linked_df.filter("turn = 5").first().removed.endswith("> Never said.")
    parts = (
        format_chats(linked_df.filter("conv_id = 1"), "%s: %s|", 6)
        .orderBy("part")
        .collect()
    )
    assert [part.turns for part in parts] == [[0, 2, 5, 7, 1, 3], [4, 6]]
    assert parts[1].text == f"user: Salted?|user: {thread[6]}|"


def test_quote_links_with_repeated_sentences_match_brute_force(spark):
    rng = random.Random(2)
    rows = []
    expected = Counter()
    sentences = [letter * rng.randint(2, 5) for letter in "abcdefghijkl"]
    for conv_id, length in enumerate([3, 8, 8, 20, 60, 500]):
        history = []
        for turn in range(length):
            unquoted, *levels = (
                {*rng.choices(sentences, range(1, 13), k=rng.randrange(5))}
                for _ in range(3)
            )
            quotes = []
            for level, quoted in enumerate(levels, 1):
                overlaps = [
                    (len("".join(quoted & earlier)), source)
                    for source, earlier in enumerate(history)
                ]
                quotes += (
                    [(level, max(overlaps)[1])]
                    if any(weight for weight, _ in overlaps)
                    else []
                )
            lines = [
                f"{'>' * level} {sentence}."
                for level, part in enumerate([unquoted, *levels])
                for sentence in part
            ]
            rows.append((conv_id, turn, "user", "\n".join(lines)))
            expected[conv_id, turn, tuple(quotes)] += 1
            history.append(unquoted)
    linked_rows = link_replies(make_messages(*rows)).collect()
    assert (
        Counter((row.conv_id, row.turn, tuple(row.quotes)) for row in linked_rows)
        == expected
    )


@pytest.mark.parametrize("max_gathered", [399, 400])
def test_thread_order_matches_depth_first_traversal(spark, max_gathered):
    rng = random.Random(5)
    parents = {0: None} | {node: node - 1 for node in range(1, 20)}
    parents |= {
        node: rng.choice([None, 0, 0, node - 1, rng.randrange(node)])
        for node in range(20, 400)
    }

    def traverse(parent: int | None, depth: int):
        for node in (node for node in parents if parents[node] == parent):
            yield node, depth
            yield from traverse(node, depth + 1)

    short_thread = [(2, 500, None), (2, 501, None), (2, 502, 500)]
    nodes = create_df(
        "conversation int, id int, parent int",
        *((1, *edge) for edge in parents.items()),
        *short_thread,
    )
    expected = Counter(
        (position, *visit) for position, visit in enumerate(traverse(None, 0))
    )
    expected.update([(0, 500, 0), (1, 502, 1), (2, 501, 0)])
    assert (
        count_rows(compute_thread_order(nodes, max_gathered), "position", "id", "depth")
        == expected
    )


def test_links_conversation_over_collect_limit_with_long_quote(spark):
    code = "```\nAnn wrote:\n> Any questions?"
    thread = [
        "Any questions?",
        code,
        "> Filler.\n" * 20_000 + "> Any questions?\nNone.",
    ]
    thread += ["> any questions\nNone."] * MAX_COLLECTED_MESSAGES
    linked_df = link_replies(
        make_messages(*((None, turn, "user", text) for turn, text in enumerate(thread)))
    )
    replies = [(turn, turn, 1, "None.") for turn in range(2, len(thread))]
    expected = Counter([(0, 0, None, thread[0]), (1, 1, None, code), *replies])
    assert count_rows(linked_df, "position", "turn", "reply_to", "text") == expected


def test_handles_edge_case_rows(spark):
    rows = [
        (None, None, None, f"{LONG_TEXT}. The very end."),
        *[(None, 1, "user", "> the very end\nReached.")] * 2,
        (None, 1, "assistant", None),
        (None, 1, "assistant", ""),
        (3, 0, "user", ">\n> > \n"),
    ]
    linked_df = link_replies(with_conflicting_columns(make_messages(*rows)))
    assert count_rows(linked_df, "conv_id", "turn", "role", "depth", "text") == Counter(
        [
            (None, None, None, 0, rows[0][3]),
            (None, 1, "user", 1, "Reached."),
            (None, 1, "assistant", 0, ""),
            (3, 0, "user", 0, ">\n> > "),
        ]
    )
    (chat,) = format_chats(linked_df).filter("conv_id IS NULL").collect()
    assert chat.turns == [None, 1, 1] and chat.text.startswith("<|im_start|>unknown\n")


def test_handles_empty_input(spark):
    assert format_chats(link_replies(make_messages())).count() == 0
