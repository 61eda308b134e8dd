"""Deobfuscate leetspeak, letter spacing and repeated characters with a noisy-channel model.

Each span that looks obfuscated becomes a lattice: a character can be kept, replaced with a letter it resembles, or
dropped as padding. Viterbi decoding finds the minimum-cost path, where the channel model scores each edit and a
character language model scores the resulting letters. All other text is only lowercased.

Costs are negative natural log probabilities, scaled by 100.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from reelworks.llm.arrays import (
    build_char_table,
    to_code_points,
    delete,
    is_letter,
    to_lowercase,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    shift_array,
    from_code_points,
)
from reelworks.llm.batches import map_texts, pieces, sum_over_texts

# Maps each leetspeak character to the letters it can represent.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "gq",
    "!": "il",
    "$": "s",
    "+": "t",
    "@": "a",
    "|": "li",
}
# Punctuation inserted between letters to obfuscate a word.
SEPARATORS = "*,-./_~"
# An asterisk inside a word may also mask a vowel.
MASK, MASKED = "*", "aeiou"

# Channel costs for replacing a lookalike with a letter, and for keeping it (free for trailing exclamation marks).
LOOKALIKE_COST, LITERAL_COST = 100, 650
# Channel costs for dropping a gap between single characters, and for keeping it as a word boundary.
GAP_COST, PARTING_COST = 20, 300
# Channel costs for dropping a separator between longer tokens, and for replacing an asterisk with a vowel.
SPACER_COST, MASK_COST = 500, 300
# Channel costs for dropping a repeated character from a run of three or more, and from a run of two.
STRETCH_COST, DOUBLE_COST = 50, 500
IMPOSSIBLE = -1

# The model predicts a symbol from the previous ORDER - 1 symbols in the same word. Symbol 0 is any non-letter, 1 to 26
# are a to z, and all other letters share the remaining five.
ORDER, SYMBOL_BITS = 4, 5
N_SYMBOLS = 1 << SYMBOL_BITS
CONTEXT_BITS = (ORDER - 1) * SYMBOL_BITS
# Arc indices between KEEP and DROP are letter substitutions.
KEEP, DROP = 0, len(MASKED) + 1


def _char_to_symbol(character: str) -> int:
    if "a" <= character <= "z":
        return ord(character) - ord("a") + 1
    return 27 + ord(character) % 5 if is_letter(character) else 0


_SYMBOLS = build_char_table(_char_to_symbol, np.uint8)
_LOOKALIKE_TABLE = np.uint8(
    [
        list(LOOKALIKES.get(chr(code), "").ljust(DROP - 1, "\0").encode())
        for code in range(128)
    ]
)
_IS_SEPARATOR = np.array([chr(code) in SEPARATORS for code in range(128)])


class Deobfuscator(NamedTuple):
    """A character language model and its decoder. ``costs`` holds the cost of each symbol given each context."""

    costs: np.ndarray

    def restored(self, text: Column | str) -> Column:
        """Return the most likely deobfuscated text, lowercased. Nulls become empty strings."""
        return map_texts(
            text, lambda texts: from_code_points(*self.restore(texts)), "string"
        )

    def restore(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the code points of the deobfuscated texts, with each text's start and end offsets."""
        codes, starts, ends = to_code_points(texts)
        codes = to_lowercase(codes)
        positions, lengths, arc_codes, channel_costs = _build_lattices(codes)
        arcs = viterbi_decode(
            self.costs, _SYMBOLS.take(arc_codes, mode="clip"), channel_costs, lengths
        )
        codes[positions] = arc_codes[np.arange(len(positions)), arcs]
        drop_mask = np.zeros(len(codes), bool)
        drop_mask[positions] = arcs == DROP
        return delete(drop_mask, codes, starts, ends)


def train_deobfuscator(docs: DataFrame) -> Deobfuscator:
    """Train a character n-gram model on all rows with Witten-Bell smoothing. Empty input gives a uniform model."""
    counts = sum_over_texts(
        docs, lambda texts: sum(map(_count_ngrams, pieces(texts))), N_SYMBOLS**ORDER
    )
    counts[0] = 0
    counts = counts.reshape([N_SYMBOLS] * ORDER)
    probabilities = 1 / N_SYMBOLS
    for n_summed_axes in reversed(range(ORDER)):
        ngram_counts = counts.sum(axis=tuple(range(n_summed_axes)))
        backoff = np.count_nonzero(ngram_counts, axis=-1, keepdims=True) + 1
        probabilities = (ngram_counts + backoff * probabilities) / (
            ngram_counts.sum(axis=-1, keepdims=True) + backoff
        )
    costs = np.rint(-100 * np.log(probabilities)).astype(np.int16).ravel()
    # Additional punctuation after a word boundary has zero cost.
    costs[0] = 0
    return Deobfuscator(costs)


def viterbi_decode(
    lm_costs: np.ndarray,
    symbols: np.ndarray,
    channel_costs: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    """Run Viterbi decoding on a batch of lattices and return the minimum-cost path's arc at each position.

    The lattices are concatenated. ``symbols`` and ``channel_costs`` have one row per position and one column per arc.
    """
    offsets, context = _split_lattices(
        symbols, channel_costs, lengths_to_offsets(lengths)
    )
    lengths = np.diff(offsets)
    lattice = np.arange(len(context))
    cost, active = np.zeros_like(lattice), lattice
    backpointers = []
    while len(active):
        position = offsets[lattice[active]] + len(backpointers)
        row, arc = np.nonzero(channel_costs[position] != IMPOSSIBLE)
        source, position = active[row], position[row]
        lattice = lattice[source]
        context = context[source]
        symbol = symbols[position, arc]
        ngram = context << SYMBOL_BITS | symbol
        cost = (
            cost[source]
            + channel_costs[position, arc]
            + lm_costs[ngram] * (arc != DROP)
        )
        is_last = lengths[lattice] == len(backpointers) + 1
        context = (
            np.where(
                arc == DROP, context, (ngram & ((1 << CONTEXT_BITS) - 1)) * (symbol > 0)
            )
            * ~is_last
        )

        # Keep only the minimum-cost path for each lattice and context.
        state = lattice << CONTEXT_BITS | context
        order = np.lexsort((cost, state))
        best = order[np.diff(state[order], prepend=-1) != 0]
        lattice = lattice[best]
        context = context[best]
        cost = cost[best]
        backpointers.append(
            (source[best], position[best], arc[best], np.flatnonzero(is_last[best]))
        )
        active = np.flatnonzero(~is_last[best])

    arcs = np.zeros(offsets[-1], np.int64)
    paths = np.zeros(0, np.int64)
    for source, position, arc, finished in reversed(backpointers):
        paths = np.concatenate([paths, finished])
        arcs[position[paths]] = arc[paths]
        paths = source[paths]
    return arcs


def _split_lattices(
    symbols: np.ndarray, channel_costs: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split lattices into independently decodable segments and return their offsets and initial contexts.

    All paths converge after ORDER - 1 consecutive positions with a single arc. Splitting there does not change the
    result and reduces the number of sequential steps for long spans.
    """
    is_first = np.zeros(len(symbols), bool)
    is_first[offsets[:-1]] = True
    is_forced = ~is_first & (channel_costs[:, KEEP + 1 :].max(axis=1) == IMPOSSIBLE)
    has_converged = np.logical_and.reduce(
        [shift_array(is_forced, lag) for lag in range(1, ORDER)]
    )
    starts = np.flatnonzero(is_first | has_converged)
    context = np.zeros_like(starts)
    for lag in reversed(range(1, ORDER)):
        symbol = symbols[:, KEEP].take(starts - lag, mode="clip")
        context = (context << SYMBOL_BITS | symbol) * (symbol > 0)
    return np.append(starts, len(symbols)), context * ~is_first[starts]


def _find_separator_runs(
    is_separator: np.ndarray, is_single_char: np.ndarray
) -> np.ndarray:
    """Return a mask of the separator runs between three or more consecutive single-character tokens."""
    starts, ends = find_runs(is_separator)
    between_single_chars = is_single_char[starts - 1] & is_single_char[ends]
    starts = starts[between_single_chars]
    ends = ends[between_single_chars]
    links_to_next = ends + 1 == shift_array(starts, -1)
    is_chained = links_to_next | shift_array(links_to_next, 1)
    is_gap = np.zeros_like(is_separator)
    is_gap[concat_ranges(starts[is_chained], (ends - starts)[is_chained])] = True
    return is_gap


def _count_ngrams(texts: pa.Array) -> np.ndarray:
    symbols = _SYMBOLS.take(to_lowercase(to_code_points(texts)[0]), mode="clip")
    ngrams = symbols.astype(np.int32)
    for _ in range(ORDER - 1):
        ngrams = shift_array(ngrams * (symbols > 0), 1) << SYMBOL_BITS | symbols
    return np.bincount(ngrams, minlength=N_SYMBOLS**ORDER)


def _build_lattices(
    codes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the lattices' text positions and lengths, and the code points and costs of each position's arcs."""
    ascii_codes = np.minimum(codes, 127).astype(np.intp)
    first_substitute = _LOOKALIKE_TABLE[:, 0].take(ascii_codes)
    is_alpha = _SYMBOLS.take(codes, mode="clip") > 0
    is_lookalike = first_substitute > 0
    in_word = is_alpha | is_lookalike
    prev_in_word = shift_array(in_word, 1)
    next_in_word = shift_array(in_word, -1)
    is_spacer = _IS_SEPARATOR.take(ascii_codes) & prev_in_word & next_in_word
    is_single_char = in_word & ~prev_in_word & ~next_in_word
    is_gap = _find_separator_runs(is_spacer | (codes == ord(" ")), is_single_char)
    canonical_codes = np.where(is_lookalike, first_substitute, codes)
    is_repeat = in_word & (canonical_codes == shift_array(canonical_codes, 1))
    is_elongated = is_repeat & (shift_array(is_repeat, 1) | shift_array(is_repeat, -1))
    is_exclamation = codes == ord("!")
    is_exclamation &= ~next_in_word | shift_array(is_exclamation, -1)

    # Decode a whitespace-delimited span only if it has an obfuscation marker next to a letter.
    markers = (
        (is_lookalike | is_spacer | is_gap)
        & (shift_array(is_alpha, 1) | shift_array(is_alpha, -1))
    ) | (is_elongated & is_alpha)
    starts, ends = find_runs((codes > ord(" ")) | is_gap)
    candidate_spans = np.unique(np.searchsorted(ends, np.flatnonzero(markers), "right"))
    # Include the trailing whitespace so the model also scores the end of the last word.
    lengths = ends[candidate_spans] - starts[candidate_spans] + 1
    positions = concat_ranges(starts[candidate_spans], lengths)

    arc_codes = np.zeros((len(positions), DROP + 1), codes.dtype)
    arc_codes[:, KEEP], arc_codes[:, KEEP + 1 : DROP] = (
        codes[positions],
        _LOOKALIKE_TABLE[ascii_codes[positions]],
    )
    channel_costs = np.where(
        arc_codes > 0, np.int16(LOOKALIKE_COST), np.int16(IMPOSSIBLE)
    )
    channel_costs[:, KEEP] = (
        LITERAL_COST * (is_lookalike[positions] & ~is_exclamation[positions])
        + PARTING_COST * is_gap[positions]
    )
    is_masked = (
        is_spacer[positions] & ~is_gap[positions] & (codes[positions] == ord(MASK))
    )
    arc_codes[is_masked, KEEP + 1 : DROP] = list(MASKED.encode())
    channel_costs[is_masked, :DROP] = [LITERAL_COST] + [MASK_COST] * len(MASKED)
    drop_conditions = [
        is_gap[positions],
        is_spacer[positions],
        is_elongated[positions],
        is_repeat[positions],
    ]
    channel_costs[:, DROP] = np.select(
        drop_conditions, [GAP_COST, SPACER_COST, STRETCH_COST, DOUBLE_COST], IMPOSSIBLE
    )
    return positions, lengths, arc_codes, channel_costs
