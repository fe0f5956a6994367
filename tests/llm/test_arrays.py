"""Tests of the array primitives against naive reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import split_on_whitespace
from tillscope.llm.arrays import (
    flatten_bytes,
    find_covered_intervals,
    memoize_predicate,
)
from tillscope.llm.corpus import iter_chunks
from tillscope.llm.suffix_array import find_occurrences
from tillscope.llm.words import split_words, word_offsets

TEXTS = st.lists(st.text("abé \n\x0b\x1c ", max_size=25), max_size=6)


@settings(deadline=None)
@given(TEXTS)
def test_words_and_offsets_match_regex_split(texts):
    column = pa.array(["cut off", *texts]).slice(1)
    words, (starts, ends, bounds), (data, _) = (
        split_words(column),
        word_offsets(column),
        flatten_bytes(column),
    )
    expected = [word for text in texts for word in split_on_whitespace(text)]
    assert words.vocabulary.take(words.codes).to_pylist() == expected
    assert [
        data[start:end].tobytes().decode() for start, end in zip(starts, ends)
    ] == expected
    assert (
        words.counts.tolist()
        == np.diff(bounds).tolist()
        == [len(split_on_whitespace(text)) for text in texts]
    )


@settings(deadline=None)
@given(TEXTS, st.integers(1, 8))
def test_shingle_codes_and_hashes_match_iff_words_match(texts, width):
    sequences = [split_on_whitespace(text) for text in texts]
    expected = [
        tuple(words[i : i + width])
        for words in sequences
        if words
        for i in range(max(1, len(words) - width + 1))
    ]
    words = split_words(pa.array(texts, pa.string()))
    for values, _ in (words.shingle_codes(width), words.shingle_hashes(width)):
        assert (
            len(set(zip(values, expected, strict=True)))
            == len(set(values))
            == len(set(expected))
        )


@given(st.lists(st.tuples(st.integers(0, 30), st.integers(1, 8))), st.integers(1, 4))
def test_covered_intervals_are_maximal(intervals, min_coverage):
    starts, lengths = np.array(intervals, np.int64).reshape(-1, 2).T
    actual_starts, actual_ends = find_covered_intervals(
        starts, starts + lengths, min_coverage
    )
    points = [
        point
        for start, end in zip(actual_starts, actual_ends)
        for point in range(start, end)
    ]
    assert points == [
        point
        for point in range(40)
        if ((starts <= point) & (point < starts + lengths)).sum() >= min_coverage
    ]
    assert (actual_starts[1:] > actual_ends[:-1]).all()


@settings(deadline=None)
@given(
    st.text("ab\U0010ffff", max_size=80),
    st.lists(st.text("ab\U0010ffff", max_size=40), max_size=8),
)
def test_suffix_array_finds_all_occurrences(text, patterns):
    patterns = [*patterns, text[3:50], "a"]
    code_points = [
        np.array(list(map(ord, characters)), np.uint32)
        for characters in (text, "".join(patterns))
    ]
    occurrences = find_occurrences(*code_points, np.cumsum([0, *map(len, patterns)]))
    assert sorted(zip(*occurrences)) == [
        (offset, pattern_id)
        for offset in range(len(text))
        for pattern_id, pattern in enumerate(patterns)
        if pattern and text.startswith(pattern, offset)
    ]


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 20))), st.integers(1, 8))
def test_memoized_predicate_handles_slot_collisions(key_batches, num_slots):
    predicate = memoize_predicate(lambda key: key % 3 == 0, num_slots)
    for keys in key_batches:
        assert predicate(np.array(keys, np.int64)).tolist() == [
            key % 3 == 0 for key in keys
        ]


def test_chunks_are_bounded_and_do_not_split_rows():
    batch = pa.record_batch(
        {"text": ["x" * 40, None, "y" * 500, "", "z" * 40, "z" * 40, "z" * 40]}
    )
    chunks = list(iter_chunks([batch.slice(0, 0), batch], limit=100))
    assert pa.Table.from_batches(chunks) == pa.Table.from_batches([batch])
    assert [chunk.num_rows for chunk in chunks] == [3, 3, 1]
