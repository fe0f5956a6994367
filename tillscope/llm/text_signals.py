"""Document-level counts used as signals for quality filtering."""

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillscope.llm.arrays import (
    flatten_code_points,
    find_covered_intervals,
    factorize,
    lengths_to_row_indices,
    concat_ranges,
    row_sums,
)
from tillscope.llm.corpus import Columns, map_texts, cache_per_worker
from tillscope.llm.words import WHITESPACE, Words, split_words

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8

SIGNALS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters that are SYMBOLS",
    "n_letters": "letters",
    "n_capitals": "upper-case letters",
    "n_lines": "lines with a word",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in runs of REPEAT_WINDOW that the text has twice or more, the first included",
    "n_echo_words": "words that equal the word before",
}


def text_signals(documents: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Return the `keep` columns and the SIGNALS for each row. All signals are 0 for a null or blank text."""
    get_char_classes = cache_per_worker(documents.sparkSession, _character_classes)

    def compute_signals(texts: pa.Array) -> Columns:
        words = split_words(texts)
        code_points, offsets = flatten_code_points(texts)
        class_counts = [
            row_sums(class_mask[code_points], offsets)
            for class_mask in get_char_classes()
        ]
        return (
            words.counts,
            *class_counts,
            *_line_counts(texts),
            _count_repeated_words(words),
            _echoes(words),
        )

    return map_texts(
        documents, compute_signals, ", ".join(f"{name} long" for name in SIGNALS), keep
    )


def _character_classes() -> list[np.ndarray]:
    """Build boolean lookup tables, indexed by code point, for word characters, symbols, letters and uppercase."""
    characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    return [
        ~np.isin(characters, list(WHITESPACE)),
        np.isin(characters, list(SYMBOLS)),
        np.char.isalpha(characters),
        np.char.isupper(characters),
    ]


def _line_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    has_word = pc.binary_length(pc.ascii_ltrim(lines, WHITESPACE)).to_numpy() > 0
    row_indices = lengths_to_row_indices(
        pc.list_value_length(lines_per_text).to_numpy()
    )[has_word]
    distinct_keys = np.unique(row_indices << 32 | factorize(lines)[0][has_word])
    total_lines = np.bincount(row_indices, minlength=len(texts))
    return total_lines, total_lines - np.bincount(
        distinct_keys >> 32, minlength=len(texts)
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    shingles, shingle_counts = words.shingle_codes(REPEAT_WINDOW)
    doc_shingle_ids, _ = factorize(
        lengths_to_row_indices(shingle_counts) << 32 | shingles
    )
    starts = concat_ranges(np.arange(len(shingle_counts)) << 32, shingle_counts)[
        np.bincount(doc_shingle_ids)[doc_shingle_ids] > 1
    ]
    starts, ends = find_covered_intervals(starts, starts + REPEAT_WINDOW)
    return np.bincount(starts >> 32, ends - starts, len(shingle_counts)).astype(
        np.int64
    )


def _echoes(words: Words) -> np.ndarray:
    equals_previous = np.zeros(len(words.codes) + 1, bool)
    equals_previous[1:-1] = words.codes[1:] == words.codes[:-1]
    equals_previous[words.bounds] = False
    return row_sums(equals_previous[:-1], words.bounds)
