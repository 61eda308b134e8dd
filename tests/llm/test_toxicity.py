"""All insults and obfuscated spellings in these tests are synthetic."""

import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelworks.llm import batches, deobfuscation, queries
from reelworks.llm.arrays import to_code_points, span_hashes
from reelworks.llm.deobfuscation import (
    CONTEXT_BITS,
    DROP,
    IMPOSSIBLE,
    N_SYMBOLS,
    ORDER,
    viterbi_decode,
    train_deobfuscator,
)
from reelworks.llm.toxicity import drop_toxic, train_toxicity_model
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    count_rows,
    documents,
    make_labels,
    odd_documents,
    generate_text,
)

INSULTS = ["idiot", "moron", "loser", "stupid", "worthless"]
CLEAN_TEXT = "you are a good friend and we will see all of them in 2024"
OBFUSCATION_CASES = {
    "1d10t": "idiot",
    "M0R0N!": "moron!",
    "l o s e r": "loser",
    "you are a s t u p i d friend": "you are a stupid friend",
    "i.d.i.o.t.": "idiot.",
    "stuuuuupid": "stupid",
    "$ 7 u p 1 d": "stupid",
    "|0000ser": "loser",
    "worth-less": "worthless",
    "st*pid id*ot": "stupid idiot",
    "m  o  r  o  n": "moron",
}


def labelled_corpus() -> tuple:
    rng = random.Random(3)
    docs = [
        (
            n,
            " ".join(
                [
                    generate_text(n, 40),
                    CLEAN_TEXT,
                    *rng.sample(INSULTS, 0 if n % 5 else 1),
                ]
            ),
        )
        for n in range(600)
    ]
    return documents(*docs), make_labels(*((n, int(n % 5 == 0)) for n in range(600)))


@pytest.fixture(scope="module")
def model(spark):
    return train_toxicity_model(*labelled_corpus())


def reference_deobfuscate(costs: np.ndarray, text: str) -> set[str]:
    """Return all minimum-cost decodings from a single Viterbi pass over the entire text."""
    code_points = to_code_points(pa.array([text]))[0]
    positions, _, candidates, channel_costs = deobfuscation._build_lattices(code_points)
    arcs = {
        pos: zip(codes.tolist(), arc_costs.tolist())
        for pos, codes, arc_costs in zip(positions, candidates, channel_costs)
    }
    states = {0: (0, {""})}
    for pos, code in enumerate(code_points.tolist()):
        valid_arcs = [arc for arc in arcs.get(pos, [(code, 0)]) if arc[1] != IMPOSSIBLE]
        next_states = {}
        for (context, (cost, texts)), (candidate, arc_cost) in itertools.product(
            states.items(), valid_arcs
        ):
            if candidate:
                gram = context * N_SYMBOLS + deobfuscation._char_to_symbol(
                    chr(candidate)
                )
                context = gram % 2**CONTEXT_BITS if gram % N_SYMBOLS else 0
                cost, texts = cost + int(costs[gram]), {
                    prefix + chr(candidate) for prefix in texts
                }
            min_cost, best_texts = next_states.get(context, (math.inf, set()))
            if cost + arc_cost <= min_cost:
                next_states[context] = cost + arc_cost, (
                    texts | best_texts if cost + arc_cost == min_cost else texts
                )
        states = next_states
    return {decoded[1:-1] for decoded in states[0][1]}


def reference_score(model, restored: str) -> float:
    def hash_term(term: str) -> int:
        return int(span_hashes(*to_code_points(pa.array([term]))).view(np.int64)[0])

    words = re.findall("[a-z]+", restored)
    term_counts = Counter()
    for word in words:
        collapsed = re.sub(r"(.)\1+", r"\1", word)
        term_counts.update(
            {hash_term(word), hash_term(collapsed)}
            | {~hash_term(collapsed[:n]) for n in (4, 5, 6, 7) if n <= len(collapsed)}
        )
    weighted_sum = sum(
        weight * 3 * term_counts[term] / (term_counts[term] + 2)
        for term, weight in zip(model.terms, model.weights)
    )
    return 1 / (
        1
        + math.exp(
            model.brevity_weight * math.log((len(words) + 50) / 150)
            - weighted_sum
            - model.bias
        )
    )


def evaluate_column(column, texts: list) -> list:
    return [
        row[1]
        for row in sorted(
            documents(*enumerate(texts)).select("doc_id", column).collect()
        )
    ]


def test_toxicity_query_is_accurate_on_held_out_documents(spark, data):
    scores = queries.toxicity_scores(spark, data).join(
        queries.read_table(spark, data, "labels"), "doc_id"
    )
    confusion_matrix = count_rows(scores.filter("held_out"), "toxic", "predicted")
    assert (
        confusion_matrix[1, 1] >= 5
        and confusion_matrix[1, 0] + confusion_matrix[0, 1] <= 1
    )


def test_viterbi_finds_minimum_cost_path():
    rng = np.random.default_rng(0)
    costs = rng.integers(0, 900, N_SYMBOLS**ORDER)
    lengths = np.array([6, 1, 7, 3, 7])
    symbols = rng.integers(0, 3, (24, 4))
    channel_costs = rng.integers(0, 600, (24, 4))
    channel_costs[:, 1:][rng.random((24, 3)) < 0.4] = IMPOSSIBLE

    def compute_path_cost(start: int, path) -> float:
        total = context = 0
        for pos, arc in enumerate(path, start):
            total += (
                np.inf
                if channel_costs[pos, arc] == IMPOSSIBLE
                else channel_costs[pos, arc]
            )
            if arc != DROP:
                gram = context * N_SYMBOLS + symbols[pos, arc]
                total = total + costs[gram]
                context = gram % 2 ** CONTEXT_BITS if symbols[pos, arc] else 0
        return total

    arcs = viterbi_decode(costs, symbols, channel_costs, lengths)
    for start, length in zip(np.cumsum(lengths) - lengths, lengths):
        min_cost = min(
            compute_path_cost(start, path)
            for path in itertools.product(range(4), repeat=length)
        )
        assert compute_path_cost(start, arcs[start : start + length]) == min_cost


@pytest.mark.parametrize("piece_bytes", [40, 1 << 20])
def test_long_span_decoding_and_scores_match_unchunked_reference(
    model, monkeypatch, piece_bytes
):
    monkeypatch.setattr(batches, "CHUNK_BYTES", piece_bytes)
    rng = random.Random(4)
    parts = [*map(str.lower, OBFUSCATION_CASES), *CLEAN_TEXT.split()]
    texts = [
        separator.join(rng.choices(parts, k=80))
        for separator in ("", ".", " ", "-", ".\n")
    ]
    texts += [" ".join(generate_text(seed, 70).replace(" ", "")) for seed in range(3)]
    restored = evaluate_column(model.deobfuscator.restored("text"), texts)
    assert all(
        actual in reference_deobfuscate(model.deobfuscator.costs, text)
        for actual, text in zip(restored, texts)
    )
    docs = documents(*enumerate(texts)).repartitionById(
        len(texts), F.col("doc_id").cast("int")
    )
    scores = [
        row[1]
        for row in sorted(
            docs.select("doc_id", model._replace(bias=-60).score("text")).collect()
        )
    ]
    assert scores == pytest.approx(
        [reference_score(model._replace(bias=-60), text) for text in restored],
        abs=0,
        rel=1e-6,
    )


def test_detects_insult_at_any_offset_in_long_span(model):
    assert (
        min(
            evaluate_column(
                model.score("text"), [f"{'=' * offset}1d10t" for offset in range(200)]
            )
        )
        > 0.5
    )


def test_terms_share_weights_instead_of_being_dropped(spark):
    small_model = train_toxicity_model(*labelled_corpus(), weight_slots=3)
    assert (
        min(evaluate_column(small_model.score("text"), INSULTS))
        > 0.5
        > evaluate_column(small_model.score("text"), [CLEAN_TEXT])[0]
    )


def test_restores_obfuscated_text_and_preserves_plain_text(model):
    plain_texts = [CLEAN_TEXT, "good friend!!! 3.14 + $5\n", ""]
    restored = evaluate_column(
        model.deobfuscator.restored("text"), [*OBFUSCATION_CASES, *plain_texts, None]
    )
    assert restored == [*OBFUSCATION_CASES.values(), *plain_texts, ""]


def test_model_trained_on_generated_corpus_restores_most_random_obfuscations(
    spark, data
):
    rng = random.Random(0)
    lookalikes = {"o": "0", "i": "1!", "e": "3", "s": "5$", "t": "7", "l": "1"}

    def obfuscate(word: str) -> str:
        letters = [rng.choice(letter + lookalikes.get(letter, "")) for letter in word]
        pos = rng.randrange(len(word) - 2)
        elongated = [*letters[:pos], letters[pos] * 5, *letters[pos + 1 :]]
        return rng.choice(
            ["".join(letters), " ".join(letters), ".".join(letters), "".join(elongated)]
        )

    words = INSULTS * 100
    deobfuscator = train_deobfuscator(queries.read_table(spark, data, "documents"))
    restored = evaluate_column(
        deobfuscator.restored("text"), [f"the {obfuscate(word)} was" for word in words]
    )
    assert sum(
        word.removesuffix("s") in text for word, text in zip(words, restored)
    ) > 0.97 * len(words)


def test_detects_insults_regardless_of_spelling_or_position(model):
    toxic_texts = [
        *OBFUSCATION_CASES,
        "worthlessssss",
        LONG_TEXT + " m0ron",
        "a1" * 5000 + " idiot",
    ]
    assert min(evaluate_column(model.score("text"), toxic_texts)) > 0.5
    assert (
        max(evaluate_column(model.score("text"), [CLEAN_TEXT, LONG_TEXT, "", None]))
        < 0.05
    )


def test_unseen_inflection_scores_higher_than_unrelated_word_with_shared_prefix(model):
    inflected_score, unrelated_score = evaluate_column(
        model.score("text"), ["idiots", "idiom"]
    )
    assert inflected_score > 5 * unrelated_score and unrelated_score < 0.1


def test_handles_edge_case_rows(spark, model):
    docs = odd_documents()
    assert count_rows(drop_toxic(docs, model)) == count_rows(docs)
    assert (
        drop_toxic(
            documents((None, "idiot"), (1, "moron"), (1, "moron")), model
        ).count()
        == 0
    )

    edge_case_labels = make_labels(
        (1, 1), (4, 0), (5, 1), (5, 1), (5, 0), (6, 1), (3, None), (None, 1), (99, 1)
    )
    scores = docs.select(
        "doc_id", train_toxicity_model(docs, edge_case_labels).score("text")
    ).collect()
    assert Counter(doc_id for doc_id, score in scores if 0 <= score <= 1) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )


def test_model_without_training_data_drops_no_documents(spark):
    untrained_model = train_toxicity_model(documents(), make_labels())
    assert drop_toxic(documents((1, "1d10t")), untrained_model).count() == 1
    assert drop_toxic(documents(), untrained_model).count() == 0
