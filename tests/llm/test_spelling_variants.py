"""All words and misspellings in these tests are synthetic."""

import random
import re
from collections import Counter
from itertools import product
from os.path import commonprefix

import pytest

from reelworks.llm import queries
from reelworks.llm.spelling_variants import (
    GRAM_PADDING,
    GramDictionary,
    group_variants,
    find_near_pairs,
    extract_words,
)
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    count_rows,
    documents,
    odd_documents,
    with_conflicting_columns,
)
from tests.samples import create_df


def generate_single_edits(word: str, alphabet: set[str] | str) -> set[str]:
    splits = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return {
        left + char + right[skip:]
        for left, right in splits
        for char in ["", *alphabet]
        for skip in (0, 1)
    } - {word}


def extract_letter_runs(text: str | None) -> list[str]:
    return [
        run.encode().lower().decode() for run in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    ]


def reference_groups(occurrences: list[str]) -> Counter:
    """Group spelling variants by brute force, enumerating every single-character edit of each word."""
    counts = {
        word: n for word, n in Counter(occurrences).items() if len(word) >= 5 and n >= 3
    }
    alphabet = set("".join(counts))
    neighbors = {
        word: counts.keys() & generate_single_edits(word, alphabet) for word in counts
    }
    top_neighbor = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbors.items()
        if others
    }
    parents = {
        word: neighbor
        for word, neighbor in top_neighbor.items()
        if counts[neighbor] >= 2 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(parents[word]) if word in parents else word

    return Counter(
        (
            w,
            parents.get(w),
            find_root(w),
            n,
            len(neighbors[w]),
            counts.get(parents.get(w)),
        )
        for w, n in counts.items()
    )


def test_spelling_variants_query_matches_brute_force(spark, data):
    texts = [row.text for row in queries.read_table(spark, data, "documents").collect()]
    assert count_rows(queries.spelling_variants(spark, data)) == reference_groups(
        [run for text in texts for run in extract_letter_runs(text)]
    )


def test_frequent_grams_are_extended():
    grams, max_affected = GramDictionary.of(["ti", "io", "on", "tio"]).decompose(
        "nation"
    )
    assert (grams, max_affected) == (["  ", " n", "na", "at", "tion", "on ", "  "], 3)


@pytest.mark.parametrize("seed", range(5))
def test_grams_affected_by_single_edit_stay_within_bound(seed):
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("abc ", [6, 3, 1, 1], k=rng.randrange(10)))
        for _ in range(200)
    ]
    padded_words = [GRAM_PADDING + word + GRAM_PADDING for word in words]
    counts = Counter(
        text[i : i + n]
        for text in padded_words
        for n in (2, 3)
        for i in range(len(text) - n + 1)
    )
    dictionary = GramDictionary.of(
        [gram for gram, n in counts.items() if n > 15 * seed]
    )
    for word in words:
        grams, max_affected = dictionary.decompose(word)
        for variant in generate_single_edits(word, "abcd "):
            variant_grams, _ = dictionary.decompose(variant)
            n_shared = len(commonprefix([grams, variant_grams])) + len(
                commonprefix([grams[::-1], variant_grams[::-1]])
            )
            assert min(n_shared, len(variant_grams)) >= len(grams) - max_affected


@pytest.mark.parametrize("max_extended", [1, 60, 100_000])
def test_finds_all_near_pairs_for_any_dictionary_size(spark, max_extended):
    rng = random.Random(1)
    alphabet = "abé\U0001f3ac \n"
    words = {
        "".join(rng.choices(alphabet, [9, 4, 2, 1, 1, 1], k=rng.randrange(11)))
        for _ in range(3000)
    }
    pairs_df = find_near_pairs(
        create_df("word string, n long", *((word, 1) for word in words)), max_extended
    )
    assert count_rows(pairs_df, "word", "other") == Counter(
        (w, o) for w in words for o in words & generate_single_edits(w, alphabet)
    )


def test_variants_resolve_to_root_with_lexicographic_tie_break(spark):
    counts = {
        "colour": 24,
        "color": 12,
        "dolor": 12,
        "xolor": 6,
        "xolo": 50,
        "xolox": 3,
        "Éclair": 3,
        "éclair": 5,
    }
    text = "; ".join(
        word.capitalize() if word.isascii() else word
        for word, n in counts.items()
        for _ in range(n)
    )
    assert sorted(
        count_rows(
            group_variants(extract_words(documents((1, text), (2, "colors colors"))))
        )
    ) == [
        ("color", "colour", "colour", 12, 3, 24),
        ("colour", None, "colour", 24, 1, None),
        ("dolor", None, "dolor", 12, 2, None),
        ("xolor", "color", "colour", 6, 3, 12),
        ("xolox", "xolor", "colour", 3, 1, 6),
        ("Éclair", None, "Éclair", 3, 1, None),
        ("éclair", None, "éclair", 5, 1, None),
    ]


def test_handles_high_gram_overlap_and_very_long_words(spark):
    long_word = "a" * 200_000
    words = [
        f"under{''.join(middle)}standing" for middle in product("abcdef", repeat=4)
    ] + [long_word, long_word[1:]]
    variants_df = group_variants(
        create_df("word string", *((word,) for word in [*words, None])), min_count=1
    )
    assert count_rows(variants_df, "n_near") == {(20,): 6**4, (1,): 2}


@pytest.mark.parametrize("piece_chars", [1, 7, 1 << 16])
def test_chunked_extraction_does_not_split_words(spark, piece_chars):
    rng = random.Random(piece_chars)
    rows = [
        (size, "".join(rng.choices("abZÉé\U0001f3ac \r\n-", k=size)))
        for size in (0, 1, 50, 150_000)
    ]
    rows += [(-1, "x" * 70_000 + " y"), (-2, None)]
    words_df = extract_words(documents(*rows), piece_chars)
    assert count_rows(words_df) == Counter(
        (doc_id, run) for doc_id, text in rows for run in extract_letter_runs(text)
    )


def test_handles_edge_case_rows(spark):
    variants_df = group_variants(
        with_conflicting_columns(extract_words(odd_documents()))
    )
    assert count_rows(variants_df) == reference_groups(
        [run for _, text in EDGE_CASE_ROWS for run in extract_letter_runs(text)]
    )


def test_handles_empty_input(spark):
    assert group_variants(extract_words(documents())).count() == 0
