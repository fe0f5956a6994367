"""Tests for compact windows and passage deduplication on synthetic texts."""

import random
from itertools import combinations, product
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    documents,
    generate_unique_words,
    split_on_whitespace,
)
from tillscope.llm import passage_dedup
from tillscope.llm.compact_windows import SENTINEL, build_compact_windows
from tillscope.llm.passage_dedup import find_repeated_passages, remove_repeated_passages
from tillscope.llm.passage_matching import PassageRule
from tillscope.runtime.frames import create_local_dataframe


@settings(deadline=None)
@given(st.lists(st.integers(0, 30), max_size=60), st.integers(1, 7))
def test_each_subsequence_maps_to_one_window_with_its_min_hash(values, length):
    hashes = np.array([SENTINEL, *values, SENTINEL], np.uint64)
    windows = build_compact_windows(hashes, length)
    actual = [
        (pos, value)
        for value, start, end in zip(windows.value, *windows.starts(length))
        for pos in range(start, end)
    ]
    minima = [
        (pos, hashes[pos : pos + length].min())
        for pos in range(len(hashes) - length + 1)
    ]
    assert actual == [(pos, value) for pos, value in minima if value != SENTINEL]
    for value, left, _, _, right in zip(*windows):
        assert (
            max(hashes[left - 1], hashes[right + 1])
            < value
            == hashes[left : right + 1].min()
        )


def test_removes_only_exact_and_near_duplicate_passages(spark):
    rng = random.Random(3)
    passage, min_length_passage, too_short = (
        generate_unique_words(rng, count) for count in (200, 50, 49)
    )
    edited = [*passage[:70], "changed", *passage[71:140], "added", *passage[140:]]

    def pad_with_unique_words(words):
        return (
            " ".join(generate_unique_words(rng, 30))
            + "\n"
            + " ".join(words + generate_unique_words(rng, 20))
        )

    bodies = [
        passage,
        [word.upper() for word in passage],
        edited,
        min_length_passage,
        min_length_passage,
        too_short,
        too_short,
    ]
    texts = dict(
        enumerate(
            [
                *map(pad_with_unique_words, bodies),
                " ".join(passage),
                pad_with_unique_words(generate_unique_words(rng, 60) * 2),
                *EDGE_CASE_TEXTS,
            ]
        )
    )
    rows_by_id = index_by_doc_id(
        remove_repeated_passages(
            documents(spark, [*texts.items(), (0, texts[0]), (None, texts[0])])
        )
    )

    removed_spans = {
        doc_id: row.removed for doc_id, row in rows_by_id.items() if row.removed
    }
    assert removed_spans == {
        1: [(30, 230)],
        2: [(30, 231)],
        4: [(30, 80)],
        7: [(0, 200)],
    }
    assert {doc_id for doc_id, row in rows_by_id.items() if row.is_source} == {0, 3}
    assert rows_by_id[1].text == texts[1].replace(" ".join(bodies[1]) + " ", "")
    for doc_id, text in texts.items():
        row = rows_by_id[doc_id]
        assert (
            row.n_words
            == len(split_on_whitespace(text))
            == row.n_removed_words + len(split_on_whitespace(row.text))
        )
        assert row.text == (text or "") or doc_id in removed_spans


def test_deduplicates_spans_when_unrelated_documents_share_min_hashes(
    spark, monkeypatch
):
    """A three-word vocabulary makes every shingle frequent, and a third of the min-hashes are marked as hot keys."""
    monkeypatch.setattr(
        passage_dedup, "hot_keys_in", lambda probe, keys: "min_hash % 3 = 0"
    )
    rng = random.Random(4)
    rule = PassageRule(min_words=20)
    texts = [rng.choices("abc", k=150) for _ in range(40)]
    for _ in range(60):
        source, target = rng.sample(texts, 2)
        start, target_start, length = (
            rng.randrange(120),
            rng.randrange(120),
            rng.randint(15, 30),
        )
        target[target_start : target_start + length] = source[start : start + length]
    texts += [["x"] * 70, ["y"] + ["x"] * 30, list("xz" * 30), list("zx" * 40)]
    passages = find_repeated_passages(
        documents(spark, enumerate(map(" ".join, texts))), rule
    ).collect()

    def get_shingles(doc_id, start, end):
        return {
            tuple(texts[doc_id][pos : pos + 5]) for pos in range(max(start, 0), end - 4)
        }

    assert len(passages) > 20
    for doc_id, start, end, source_id, shift in passages:
        shingles = get_shingles(doc_id, start, end)
        source_shingles = get_shingles(source_id, start + shift, end + shift)
        assert (
            source_id < doc_id
            and end - start >= 20
            and len(shingles & source_shingles) >= 0.7 * len(shingles | source_shingles)
        )
    removed_positions = {
        (row.doc_id, pos) for row in passages for pos in range(row.start, row.end)
    }
    doc_id_by_span = {}
    for doc_id, words in enumerate(texts):
        for start in range(len(words) - 19):
            if not all(
                (doc_id, pos) in removed_positions for pos in range(start, start + 20)
            ):
                assert (
                    doc_id_by_span.setdefault(tuple(words[start : start + 20]), doc_id)
                    == doc_id
                )


def brute_force_repeated_words(texts):
    """Return (doc_id, position) pairs from the first to the last shared shingle of matching spans at the same offset."""
    repeated_positions = set()
    for (_, source_words), (doc_id, words) in combinations(enumerate(texts), 2):
        for start in range(len(words) - 49 if set(source_words) & set(words) else 0):
            shingles, source_shingles = (
                [tuple(text[pos : pos + 5]) for pos in range(start, start + 46)]
                for text in (words, source_words)
            )
            if 100 * len({*shingles} & {*source_shingles}) >= 80 * len(
                {*shingles, *source_shingles}
            ):
                shared_positions = [
                    pos
                    for pos, shingle in enumerate(shingles, start)
                    if shingle in source_shingles
                ]
                repeated_positions |= {
                    (doc_id, pos)
                    for pos in range(shared_positions[0], shared_positions[-1] + 5)
                }
    return repeated_positions


@pytest.mark.parametrize("hot", [None, "min_hash % 3 = 0"])
def test_finds_near_duplicates_despite_earlier_non_matching_variants(
    spark, monkeypatch, hot
):
    monkeypatch.setattr(passage_dedup, "hot_keys_in", lambda probe, keys: hot)
    rng, texts = random.Random(5), []
    for num_variants in [1] * 10 + [3] * 5 + [40] * 3:
        passage = generate_unique_words(rng, 60)
        for edit_positions in [(16, 30, 43)] * num_variants + [(30,), (30,)]:
            texts.append(
                [
                    generate_unique_words(rng, 1)[0] if pos in edit_positions else word
                    for pos, word in enumerate(passage)
                ]
            )
    passages = find_repeated_passages(
        documents(spark, enumerate(map(" ".join, texts)))
    ).collect()

    actual = {
        (row.doc_id, pos) for row in passages for pos in range(row.start, row.end)
    }
    expected = brute_force_repeated_words(texts)
    assert len(actual) == len(expected) == 18 * 60
    assert actual == expected
    assert all(row.source_id == row.doc_id - 1 for row in passages)


def test_span_across_two_removed_passages_is_a_source(spark, monkeypatch):
    """Identical spans must be matched by hash alone, without the near-duplicate search."""
    monkeypatch.setattr(
        passage_dedup, "_match_in_waves", lambda shared, matches, *_: matches
    )
    rng, texts = random.Random(6), []
    for _ in range(10):
        first = generate_unique_words(rng, 100)
        second = generate_unique_words(rng, 100)
        texts += [first, second, first + second, first[-30:] + second[:30]]
    rows_by_id = index_by_doc_id(
        remove_repeated_passages(documents(spark, enumerate(map(" ".join, texts))))
    )

    assert [rows_by_id[doc_id].n_removed_words for doc_id in range(3, 40, 4)] == [
        60
    ] * 10
    assert all(
        rows_by_id[doc_id].is_source and rows_by_id[doc_id].removed == [(0, 200)]
        for doc_id in range(2, 40, 4)
    )


def test_non_matching_variants_avoid_all_pairs_comparison(spark, monkeypatch):
    original_verify = passage_dedup._verified
    candidate_counts = []

    def verify_spy(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_verify(candidates_df, *args)

    monkeypatch.setattr(passage_dedup, "_verified", verify_spy)
    rng = random.Random(7)
    passage = generate_unique_words(rng, 60)
    texts = [
        [*passage[:29], *generate_unique_words(rng, 3), *passage[32:]]
        for _ in range(120)
    ]
    texts.append([*texts[70][:15], "changed", *texts[70][16:]])
    passages = find_repeated_passages(
        documents(spark, enumerate(map(" ".join, texts)))
    ).collect()

    assert [tuple(row) for row in passages] == [(120, 0, 60, 70, 0)]
    assert sum(candidate_counts) <= 2 * len(texts)


def test_merges_adjacent_matches_across_two_inserted_words(spark):
    rng, texts = random.Random(8), []
    for _ in range(12):
        words = generate_unique_words(rng, 200)
        texts += [words, [*words[:100], "added", *words[100:102], "too", *words[102:]]]
    rows_by_id = index_by_doc_id(
        remove_repeated_passages(documents(spark, enumerate(map(" ".join, texts))))
    )
    assert [rows_by_id[doc_id].removed for doc_id in range(24)] == [[], [(0, 202)]] * 12


def test_short_passages_in_long_documents_need_little_scratch_space(spark, monkeypatch):
    original_materialize = passage_dedup.materialize
    sizes = []

    def materialize_spy(df, label):
        materialized_df = original_materialize(df, label)
        sizes.append(
            sum(
                Path(urlparse(file).path).stat().st_size
                for file in materialized_df.inputFiles()
            )
        )
        return materialized_df

    monkeypatch.setattr(passage_dedup, "materialize", materialize_spy)
    rng = random.Random(9)
    passage = generate_unique_words(rng, 60)
    texts = [
        " ".join(
            generate_unique_words(rng, 1000 + i)
            + passage
            + generate_unique_words(rng, 2000)
        )
        for i in range(30)
    ]
    passages = find_repeated_passages(documents(spark, enumerate(texts))).collect()

    assert sorted(map(tuple, passages)) == [
        (i, 1000 + i, 1060 + i, 0, -i) for i in range(1, 30)
    ]
    assert max(sizes) < 0.1 * sum(map(len, texts))


def test_window_packing_round_trips_any_width_and_preserves_order(spark):
    rows = [
        (
            -7,
            1,
            start,
            start + length,
            start + centre_offset,
            length > centre_offset + 1,
        )
        for start, centre_offset, length in product(
            [0, 300, 2**31 - 80_000], [0, 45, 255, 256, 70_000], [1, 255, 256, 70_000]
        )
    ]
    windows_df = create_local_dataframe(spark, rows, passage_dedup._WINDOWS)
    unpacked_rows = (
        passage_dedup._unpacked(passage_dedup._packed(windows_df).sort("packed"))
        .select(windows_df.columns)
        .collect()
    )

    assert sorted(map(tuple, unpacked_rows)) == sorted(rows)
    assert [row.centre for row in unpacked_rows] == sorted(
        row.centre for row in unpacked_rows
    )
