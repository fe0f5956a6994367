"""Vectorized word tokenization and shingling for a batch of texts."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillscope.functions.hashing import hash_integers
from tillscope.llm.arrays import (
    lengths_to_offsets,
    flatten_bytes,
    factorize,
    lengths_to_row_indices,
    concat_ranges,
    sliding_reduce,
)

WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words, where text `i` consists of `vocabulary[codes[bounds[i]:bounds[i + 1]]]`."""

    codes: np.ndarray
    vocabulary: pa.Array
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def shingle_hashes(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a 64-bit hash of each `width`-word shingle, stable across tasks, and the shingle count per text.

        A text shorter than `width` yields one shingle of all its words. A text with no words yields none.
        """
        word_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )
        return self._shingles(hashes[self.codes], width, window_hashes)

    def shingle_codes(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Like `shingle_hashes`, but return collision-free codes that are only valid within this batch."""
        return self._shingles(self.codes + 1, width, window_codes)

    def _shingles(
        self, values: np.ndarray, width: int, window_fn: Callable
    ) -> tuple[np.ndarray, np.ndarray]:
        counts = self.counts
        padded = np.zeros(len(values) + width * len(counts), values.dtype)
        padded[np.arange(len(values)) + width * lengths_to_row_indices(counts)] = values
        shingle_counts = np.maximum(counts - width + 1, counts > 0)
        return (
            window_fn(padded, width)[
                concat_ranges(
                    self.bounds[:-1] + width * np.arange(len(counts)), shingle_counts
                )
            ],
            shingle_counts,
        )


def split_words(texts: pa.Array) -> Words:
    """Tokenize texts on ASCII whitespace. The input must not contain nulls."""
    token_lists = pc.ascii_split_whitespace(texts)
    words = token_lists.flatten()
    is_non_empty = pc.binary_length(words).to_numpy() > 0
    codes, vocabulary = factorize(words.filter(is_non_empty))
    return Words(
        codes,
        vocabulary,
        lengths_to_offsets(is_non_empty)[
            lengths_to_offsets(pc.list_value_length(token_lists).to_numpy())
        ],
    )


def word_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's start and end offsets in `flatten_bytes(texts)`, and each text's word index bounds."""
    data, bounds = flatten_bytes(texts)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    is_continuation = np.zeros(len(data) + 1, bool)
    is_continuation[1:-1] = in_word[:-1] & in_word[1:]
    is_continuation[bounds] = False
    starts = np.flatnonzero(in_word & ~is_continuation[:-1])
    return (
        starts,
        np.flatnonzero(in_word & ~is_continuation[1:]) + 1,
        np.searchsorted(starts, bounds),
    )


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Combine each sliding window of `width` hashes into a single hash."""
    return sliding_reduce(
        lambda left, right: hash_integers(hash_integers(left) + right), hashes, width
    )


def window_codes(codes: np.ndarray, width: int) -> np.ndarray:
    """Encode each sliding window of `width` codes as an integer, equal if and only if the windows are equal."""
    return sliding_reduce(
        lambda left, right: factorize(left << 32 | right)[0], codes, width
    )
