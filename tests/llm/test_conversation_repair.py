"""The chat messages and defects in these tests are synthetic."""

import hashlib
import heapq
import random
import re
from collections import Counter, defaultdict
from itertools import pairwise, product

import pytest
from pyspark.sql import DataFrame

from reelworks.llm import queries, repair_automaton
from reelworks.llm.conversation_repair import (
    plan_repairs,
    build_repair_report,
    apply_repairs,
    hash_transcripts,
)
from reelworks.llm.repair_automaton import END, solve_signatures
from tests.llm.texts import (
    LONG_TEXT,
    count_rows,
    with_conflicting_columns,
    split_on_whitespace,
)
from tests.samples import create_df


def make_messages(*rows: tuple) -> DataFrame:
    return create_df("conv_id long, turn long, role string, text string", *rows)


def reference_min_cost_repair(
    rows: list[tuple[str, str]], defects: list[str | None]
) -> tuple[int, str, tuple[str, ...]]:
    """Find the cheapest edit script with a valid role sequence by uniform-cost search, breaking ties alphabetically."""
    queue, visited = [(0, "", 0, "", ())], set()
    while True:
        cost, edit_script, index, roles, lines = heapq.heappop(queue)
        if not re.fullmatch("s?(ua)*u?", roles) or (index, roles[-1:]) in visited:
            continue
        visited.add((index, roles[-1:]))
        if index == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edit_script, lines
        transitions = [(2, "I", 0, role, "") for role in ("user", "assistant")]
        if index < len(rows):
            heapq.heappush(
                queue, (cost + 3, edit_script + "D", index + 1, roles, lines)
            )
            if defects[index] in (None, "truncated"):
                transitions.append((bool(defects[index]), "K", 1, *rows[index]))
                transitions += [
                    (2 + bool(defects[index]), "R", 1, role, rows[index][1])
                    for role in ("user", "assistant")
                ]
        for edit_cost, edit, n_consumed, role, text in transitions:
            next_state = (
                index + n_consumed,
                roles + (role[:1] or "?"),
                (*lines, f"{role}:{text}"),
            )
            heapq.heappush(queue, (cost + edit_cost, edit_script + edit, *next_state))


def reference_report(messages: list[tuple]) -> tuple:
    """Return the report fields and repaired transcript hash for one conversation's (turn, role, text) rows."""
    ordered = sorted(
        (turn is not None, turn or 0, role or "", text or "")
        for turn, role, text in messages
    )
    rows = [row[2:] for row in ordered]
    turns = {row[1] for row in ordered if row[0]}
    defects = []
    for index, (role, text) in enumerate(rows):
        if not split_on_whitespace(text):
            defects.append("blank")
        elif (role, text) in rows[:index]:
            defects.append("duplicate")
        else:
            defects.append(
                None if split_on_whitespace(text)[-1][-1] in ".!?" else "truncated"
            )
    n_invalid_transitions = sum(
        a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(rows)
    )
    cost, edit_script, lines = reference_min_cost_repair(rows, defects)
    n_missing_turns = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    defect_counts = map(defects.count, ("blank", "duplicate", "truncated"))
    return (
        n_missing_turns,
        *defect_counts,
        n_invalid_transitions,
        cost,
        edit_script,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


def assert_repairs_match_reference(edits: DataFrame, messages: list[tuple]) -> None:
    conversations = defaultdict(list)
    for conv_id, *row in messages:
        conversations[conv_id].append(row)
    digests = defaultdict(
        hashlib.sha256().hexdigest, hash_transcripts(apply_repairs(edits)).collect()
    )
    actual = Counter(
        (*row, digests[row.conv_id]) for row in build_repair_report(edits).collect()
    )
    assert actual == Counter(
        (conv_id, *reference_report(rows)) for conv_id, rows in conversations.items()
    )


def test_repair_matches_hand_computed_example(spark):
    turns = [
        (0, "system", "Be brief."),
        (1, "user", "Hi!"),
        (1, "user", "Hi!"),
        (2, "user", "Well?"),
        (4, "user", " "),
    ]
    edits = plan_repairs(
        make_messages(*((7, *turn) for turn in [*turns, (6, "user", "Are you ")]))
    )
    assert count_rows(build_repair_report(edits)) == {
        (7, 2, 1, 1, 1, 4, 11, "KKDIKDR"): 1
    }
    assert [row[2:] for row in apply_repairs(edits).orderBy("place").collect()] == [
        ("system", "Be brief."),
        ("user", "Hi!"),
        ("assistant", ""),
        ("user", "Well?"),
        ("assistant", "Are you "),
    ]


@pytest.mark.parametrize("segment_messages", [1, 7, 1024])
def test_random_conversation_repairs_match_reference(spark, segment_messages):
    rng = random.Random(segment_messages)
    roles = ["user", "assistant"] * 4 + [
        "system",
        "system",
        "tool",
        "User",
        "agent",
        "",
        None,
    ]

    def generate_message(conv_id: int | None, size: int) -> tuple:
        text = rng.choice(
            [
                None,
                " \n",
                "Again.",
                "cut",
                *(f"{rng.random()}{suffix}" for suffix in ("", ".", "!\t", "?")),
            ]
        )
        return (
            conv_id,
            rng.choice([None, *range(-1, 2 * size)]),
            rng.choice(roles),
            text,
        )

    sizes = {conv_id: rng.randint(1, 9) for conv_id in range(400)} | {None: 1100}
    messages = [
        generate_message(conv_id, size)
        for conv_id, size in sizes.items()
        for _ in range(size)
    ]
    messages += rng.choices(messages, k=200)
    assert_repairs_match_reference(
        plan_repairs(make_messages(*messages), segment_messages), messages
    )


def test_shared_suffixes_are_computed_once(monkeypatch):
    calls = []
    original_prepend = repair_automaton.prepend
    monkeypatch.setattr(
        repair_automaton,
        "prepend",
        lambda *args: calls.append(1) or original_prepend(*args),
    )
    signatures = sorted(
        map("".join, product(["u-", "a-", "ut"], repeat=6)),
        key=lambda signature: signature[::-1],
    )
    assert (
        len(list(solve_signatures((END, signature) for signature in signatures)))
        == 3**6
    )
    assert len(calls) == sum(3**length for length in range(1, 7))


def test_query_returns_only_valid_role_sequences(spark, data):
    roles = defaultdict(str)
    for row in queries.repaired_conversations(spark, data).orderBy("place").collect():
        roles[row.conv_id] += row.role[0]
    assert roles and all(
        re.fullmatch("s?(ua)+", initials) for initials in roles.values()
    )


def test_edge_case_rows(spark):
    messages = (
        [(1, 0, "user", LONG_TEXT + suffix) for suffix in "!.."]
        + [(2, 5, "user", "Echo.")] * 3000
        + [(None,) * 4]
    )
    assert_repairs_match_reference(
        plan_repairs(with_conflicting_columns(make_messages(*messages))), messages
    )


def test_empty_input(spark):
    assert_repairs_match_reference(plan_repairs(make_messages()), [])
