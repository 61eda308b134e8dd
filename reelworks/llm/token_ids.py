"""Encode texts as token ids using a ``tokenizers`` file, caching the ids of each distinct word."""

import json
from array import array

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from reelworks.llm.arrays import (
    get_byte_buffer,
    lengths_to_offsets,
    concat_ranges,
    shift_array,
)
from reelworks.llm.batches import pieces

# The cache is cleared once its words exceed this many bytes.
MEMORY_BYTES = 16 << 20
# Uncached words are tokenized in strings of up to this many words, at half the cost of encoding them individually.
WORDS_PER_STRING = 64


class Encoder:
    """Encoder that produces the same ids as the tokenizer in ``tokenizer_json``, without special tokens.

    A plain byte-level tokenizer always starts a new token at whitespace after a visible character, and at a comma or
    period after a letter. Texts are split into words at those boundaries, and only uncached words are encoded. Other
    tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        config = json.loads(tokenizer_json)
        self.by_word = _is_plain_byte_level(config)
        if self.by_word:
            token_sizes = {
                token_id: len(token)
                for token, token_id in config["model"]["vocab"].items()
            }
            token_sizes |= {
                token["id"]: len(token["content"].encode())
                for token in config["added_tokens"]
            }
            self.token_bytes = np.bincount(
                list(token_sizes), list(token_sizes.values())
            ).astype(np.int64)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets that delimit each text's ids."""
        if not self.by_word:
            return self._encode_strings(texts)
        ids, offsets = zip(*map(self._encode_words, pieces(texts)))
        return np.concatenate(ids), sum(offsets)

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self.words.nbytes > MEMORY_BYTES:
            self._forget()
        data, offsets = get_byte_buffer(texts)
        is_boundary = np.append(_token_start_mask(data), True)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        encoded = pa.concat_arrays(
            [self.words, _to_string_array(data, boundaries)]
        ).dictionary_encode()
        word_indices = encoded.indices.to_numpy()[len(self.words) :]
        # Otherwise Arrow's memory pool retains the old buffers from every hash table resize.
        pa.default_memory_pool().release_unused()
        self._learn(encoded.dictionary)
        starts = self.offsets[word_indices]
        lengths = self.offsets[1:][word_indices] - starts
        return (
            self.ids[concat_ranges(starts, lengths)],
            lengths_to_offsets(lengths)[np.searchsorted(boundaries, offsets)],
        )

    def _forget(self) -> None:
        self.words, self.ids, self.offsets = (
            pa.array([], pa.large_string()),
            np.zeros(0, "<u4"),
            np.zeros(1, np.int64),
        )

    def _learn(self, words: pa.Array) -> None:
        """Encode and cache the new entries of ``words``, which must start with the already cached words."""
        data, offsets = get_byte_buffer(words[len(self.words) :])
        inner_offsets = offsets[1:-1]
        can_concat = _token_start_mask(data)[inner_offsets]
        can_concat[::WORDS_PER_STRING] = False
        ids, _ = self._encode_strings(
            _to_string_array(
                data, np.concatenate([[0], inner_offsets[~can_concat], offsets[-1:]])
            )
        )
        ends = np.searchsorted(np.cumsum(self.token_bytes[ids]), offsets[1:], "right")
        self.offsets = np.concatenate([self.offsets, len(self.ids) + ends])
        self.words, self.ids = words, np.concatenate([self.ids, ids])

    def _encode_strings(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # Encode one string at a time so the tokenizer uses only this task's core.
        ids, offsets = array("I"), [0]
        for string in strings:
            ids.fromlist(
                self.tokenizer.encode_batch_fast(
                    [string.as_py()], add_special_tokens=False
                )[0].ids
            )
            offsets.append(len(ids))
        return np.asarray(ids, "<u4"), np.array(offsets)


def _token_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes guaranteed to start a token, regardless of the wider context."""
    # Visible ASCII, or the last byte of a two-byte character above U+00BF, none of which is whitespace.
    is_visible = ((data > 32) & (data < 127)) | shift_array(
        (data >= 0xC3) & (data <= 0xDF), 1
    )
    is_lowercase = (data >= ord("a")) & (data <= ord("z"))
    is_space, is_punctuation = ((data == a) | (data == b) for a, b in (b" \n", b",."))
    return (is_space & shift_array(is_visible, 1)) | (
        is_punctuation & shift_array(is_lowercase, 1)
    )


def _to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def _is_plain_byte_level(config: dict) -> bool:
    """Check whether the tokenizer preserves the input bytes exactly and splits them with the standard regex."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config["normalizer"]
        and "merges" in model
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "unk_token",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                ),
            )
        )
        and not any(
            set(token["content"]) & set(" \n,.") for token in config["added_tokens"]
        )
        and not any(
            token["lstrip"] or token["rstrip"] for token in config["added_tokens"]
        )
    )
