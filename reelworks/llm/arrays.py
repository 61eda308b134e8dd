"""Vectorized helpers for batches of texts stored as a flat array with offsets."""

import unicodedata
from collections.abc import Callable

import numpy as np
import pyarrow as pa

# An odd hash multiplier with well-distributed bits: 2^64 divided by the golden ratio.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return texts as UTF-8 bytes. Note that ``split`` and ``lower`` then handle only ASCII whitespace and letters."""
    return texts.cast(pa.large_binary()).to_pylist()


def get_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' bytes and the offsets delimiting each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_code_points(
    texts: pa.Array, padding: int = 1
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a flat code point array with ``padding`` newlines around each text, plus start and end offsets."""
    decoded = [text.decode(errors="replace") for text in as_bytes(texts)]
    lengths = np.fromiter(map(len, decoded), np.int64, len(decoded))
    ends = np.cumsum(lengths + padding)
    joined = ("\n" * padding).join(["", *decoded, ""])
    return np.frombuffer(joined.encode("utf-32-le"), "<u4"), ends - lengths, ends


def from_code_points(
    codes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Decode the given spans of a code point array into strings."""
    joined = codes.astype("<u4").tobytes().decode("utf-32-le")
    return pa.array(
        [joined[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
        pa.string(),
    )


def delete(
    drop_mask: np.ndarray, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Remove the masked code points and adjust the text offsets accordingly."""
    indices = np.flatnonzero(drop_mask)
    return (
        codes[~drop_mask],
        starts - np.searchsorted(indices, starts),
        ends - np.searchsorted(indices, ends),
    )


def build_char_table(func: Callable[[str], int], dtype: type) -> np.ndarray:
    """Build a Basic Multilingual Plane lookup table. With ``mode="clip"``, higher code points count as symbols."""
    return np.fromiter((func(chr(code)) for code in range(1 << 16)), dtype)


def is_letter(character: str) -> bool:
    """Check whether a character is a Unicode letter or combining mark."""
    return unicodedata.category(character)[0] in "LM"


_TO_LOWER = build_char_table(
    lambda character: ord(character.lower()[0]) ^ ord(character), np.uint16
)


def to_lowercase(codes: np.ndarray) -> np.ndarray:
    """Convert code points to lowercase, preserving the array length."""
    return codes ^ _TO_LOWER.take(codes, mode="clip")


def shift_array(values: np.ndarray, offset: int) -> np.ndarray:
    """Shift values right by ``offset``, or left if it is negative, filling with zeros."""
    shifted = np.zeros_like(values)
    if offset > 0:
        shifted[offset:] = values[:-offset]
    else:
        shifted[:offset] = values[-offset:]
    return shifted


def find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to cumulative offsets starting at zero."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each span of unsigned values using polynomial prefix sums. Spans may overlap."""
    n = len(values)
    powers = np.cumprod(np.full(n + 1, GOLDEN_RATIO_64, np.uint64))
    prefix_sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values * powers[:n], out=prefix_sums[1:])
    hashes = (
        (prefix_sums[ends] - prefix_sums[starts])
        * powers[n - starts]
        * np.uint64(pow(GOLDEN_RATIO_64, -n, 1 << 64))
    )
    hashes += (ends - starts).astype(np.uint64)
    for _ in range(2):
        hashes *= np.uint64(GOLDEN_RATIO_64)
        hashes ^= hashes >> np.uint64(32)
    return hashes
