"""Tests for context trees and language identification on synthetic languages."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, documents
from tillscope.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)

SYLLABLES = {"aa": "ka to mi ne ru", "bb": "sch ür en ge ne", "cc": "ya ми ne ло"}


def generate_sentence(rng, language, num_words=30):
    return " ".join(
        "".join(rng.choices(SYLLABLES[language].split(), k=3)) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def training():
    rng = random.Random(5)
    rows = [
        (doc_id, generate_sentence(rng, language), language)
        for doc_id, language in enumerate([*SYLLABLES] * 8)
    ]
    return [
        *rows,
        rows[0],
        (None, None, "aa"),
        (90, "unlabelled", None),
        (91, "", "dd"),
    ]


@pytest.fixture(scope="module")
def model(spark, training):
    return fit_language_model(documents(spark, training), order=3)


def reference_code_length(training_texts, text, order):
    def get_context_byte_pairs(sample):
        data = b"\xff" * order + sample.encode()
        return [
            ([data[i - depth : i] for depth in range(order, -1, -1)], data[i])
            for i in range(order, len(data))
        ]

    counts, bits = defaultdict(Counter), 0.0
    for contexts, byte in (
        pair for sample in training_texts for pair in get_context_byte_pairs(sample)
    ):
        for context in contexts:
            counts[context][byte] += 1
    for contexts, byte in get_context_byte_pairs(text):
        excluded = set()
        for byte_counts in filter(None, map(counts.get, contexts)):
            total = sum(
                count for symbol, count in byte_counts.items() if symbol not in excluded
            ) + len(byte_counts)
            bits += math.log2(total / byte_counts.get(byte, len(byte_counts)))
            if byte in byte_counts:
                break
            excluded |= byte_counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def test_code_lengths_match_reference_ppm(model, training):
    texts = ["", "k", "katomi neschür миya", EDGE_CASE_TEXTS[4], training[1][1]]
    expected = [
        [
            reference_code_length(
                [row[1] or "" for row in training if row[2] == language], text, 3
            )
            for text in texts
        ]
        for language in SYLLABLES
    ]
    assert model.code_lengths(pa.array(texts)) == pytest.approx(np.array(expected))


def test_pruned_tree_is_bounded_and_probabilities_sum_to_one(spark, training):
    for tree in fit_language_model(
        documents(spark, training), order=3, min_share=0.02
    ).trees.values():
        assert len(tree.nodes) <= 4 / 0.02
        for context in (b"kat", b" ne", b"zzz"):
            ngrams = int.from_bytes(context) << 8 | np.arange(256)
            assert np.exp2(-tree.code_lengths(ngrams)).sum() == pytest.approx(1)


@pytest.mark.parametrize("copies", [1, 1000])
def test_pruned_counts_are_added_to_escape_count_at_any_corpus_size(spark, copies):
    docs_df = documents(
        spark,
        [(doc_id, "a" * 980 + "b" * 10 + "c" * 10, "aa") for doc_id in range(copies)],
    )
    bits = fit_language_model(docs_df, order=0, min_share=0.05).code_lengths(
        pa.array(["a", "b"])
    )
    total = 1000 * copies + 3
    escape_count = 20 * copies + 3
    assert bits[0] == pytest.approx(
        [math.log2(total / (980 * copies)), math.log2(total / escape_count * 255)]
    )


def test_predicts_language_from_full_text_for_every_row(spark, model):
    rng = random.Random(6)
    cases = [
        (generate_sentence(rng, language, 4), language)
        for language in [*SYLLABLES] * 10
    ]
    cases += [
        (
            generate_sentence(rng, "aa", 5000) + generate_sentence(rng, "bb", 20_000),
            "bb",
        )
    ]
    cases += [(text, "und") for text in (None, None, "", " \n", "123 !? 🙂")]
    docs_df = documents(
        spark, [(None, text, "wrong", language) for text, language in cases]
    )
    rows = identify_languages(docs_df, model, keep=["source"]).collect()
    assert len(rows) == len(cases)
    for row in rows:
        assert row.lang_pred == row.source
        assert row.score == 0 if row.source == "und" else 0.9 < row.score <= 1


def test_filter_drops_unselected_and_unknown_languages(spark, model, training):
    docs_df = documents(
        spark,
        [
            *training[:3],
            training[0],
            (7, "漢字だけの文章です"),
            (8, "1 2 3"),
            (9, None),
        ],
    )
    filtered_df = filter_by_language(docs_df, model, languages=["aa", "cc"])
    assert filtered_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == [0, 2]


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    docs_df = documents(spark, [(1, "same", "zz"), (2, "same", "yy")])
    assert {
        row[1:3]
        for row in identify_languages(docs_df, fit_language_model(docs_df)).collect()
    } == {("yy", 0.5)}
    assert {
        row[1:3]
        for row in identify_languages(
            docs_df, fit_language_model(docs_df.limit(0))
        ).collect()
    } == {("und", 0)}
