"""Tests for the built-in queries and corpus pipeline on full tables with synthetic edge cases, and on empty tables."""

import html
import re
import zlib
from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    documents,
    tokenizer_path,
    split_on_whitespace,
)
from tests.llm.test_near_dedup import brute_force_groups
from tillscope.llm import queries
from tillscope.runtime.scratch import materialize
from tillscope.sources.tables import read_table

TABLES = ("documents", "labels", "pages")


@pytest.fixture(scope="module")
def corpus_dir(tables_root, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("corpus")
    edge_case_rows = {
        "documents": [
            {"doc_id": -i, "text": text}
            for i, text in enumerate(EDGE_CASE_TEXTS[:-1], 1)
        ],
        "labels": [{"doc_id": -1}],
        "pages": [{"page_id": -1}],
    }
    for name in TABLES:
        table = pq.read_table(tables_root / "sf0.01" / f"{name}.parquet")
        pq.write_table(
            pa.concat_tables(
                [table, pa.Table.from_pylist(edge_case_rows[name], table.schema)]
            ),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def given(spark, corpus_dir):
    return index_by_doc_id(read_table(spark, corpus_dir, "documents"))


def test_exact_duplicates_match_reference_sql(spark, corpus_dir):
    assert_same_rows(
        queries.exact_duplicates(spark, corpus_dir),
        run_sql(corpus_dir, queries.EXACT_DUPLICATES_SQL),
    )


def test_identifies_languages_of_held_out_documents(spark, corpus_dir, given):
    predictions = index_by_doc_id(queries.document_languages(spark, corpus_dir))
    assert {doc_id: row.held_out for doc_id, row in predictions.items()} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in given
    }
    is_correct = [
        row.lang_pred == given[doc_id].lang
        for doc_id, row in predictions.items()
        if row.held_out and given[doc_id].lang
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_quality_keeps_good_documents_and_rejects_bad_ones(spark, corpus_dir):
    quality_df = queries.document_quality(spark, corpus_dir).filter("NOT base_failed")
    confusion_matrix = Counter(
        quality_df.join(read_table(spark, corpus_dir, "labels"), "doc_id")
        .select("quality", "kept")
        .collect()
    )
    assert confusion_matrix[1, False] <= 0.05 * confusion_matrix[1, True]
    assert confusion_matrix[0, False] > confusion_matrix[0, True]


def test_page_texts_extracts_article_content(spark, corpus_dir):
    pages_df = queries.page_texts(spark, corpus_dir).join(
        read_table(spark, corpus_dir, "pages"), "page_id", "full"
    )
    for row in pages_df.collect():
        blocks = re.split(
            r"<[^>]*>",
            "".join(re.findall(r"(?s)<article>.*</article>", row.html or "")),
        )
        assert row.text == "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        assert row.n_chars == len(row.text)


def test_each_pipeline_stage_produces_expected_output(spark, corpus_dir, given):
    stage_dfs = [read_table(spark, corpus_dir, "documents")]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], corpus_dir), name))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    identified, exact_deduped, near_deduped, mixed, encoded = (
        df.collect() for df in stage_dfs[1:]
    )

    assert {-1, -2, -3}.isdisjoint(row.doc_id for row in identified) and len(
        identified
    ) >= 0.98 * len(given)
    assert sorted(
        "".join(split_on_whitespace(row.text)) for row in exact_deduped
    ) == sorted({"".join(split_on_whitespace(row.text)) for row in identified})
    groups = brute_force_groups({row.doc_id: row.text for row in exact_deduped}, 5)
    assert sorted(row.doc_id for row in near_deduped) == sorted(
        doc_id for doc_id, *_, is_kept in groups.values() if is_kept
    )
    words_before, words_after = (
        sum(len(split_on_whitespace(row.text)) for row in rows)
        for rows in (near_deduped, mixed)
    )
    assert words_after == pytest.approx(words_before, abs=20) and len(
        {row.doc_id for row in mixed}
    ) < len(near_deduped)
    reference_tokenizer = SentencePieceProcessor(
        model_file=tokenizer_path("piece_bpe_32k.model")
    )
    assert sorted((row.doc_id, row.ids) for row in encoded) == sorted(
        (row.doc_id, reference_tokenizer.encode(row.text)) for row in mixed
    )


@pytest.mark.parametrize(
    "stage, kept",
    [
        ("language_id", [1, 2, 5]),
        ("exact_dedup", [1, 3, 5]),
        ("near_dedup", [1, 3, 4, 5]),
        ("mix_sources", [1, 2, 5]),
        ("sentencepiece", [None, 1, 1, 2, 3, 4, 5]),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, stage, kept):
    rows = [
        (None, "no id"),
        *[(1, "a tie", "aa")] * 2,
        (2, "a tie"),
        (3, None),
        (4, ""),
        (5, EDGE_CASE_TEXTS[-1], "bb"),
    ]
    input_df = documents(spark, rows).selectExpr("*", "bigint(NULL) AS n_chars")
    result_df = dict(corpus_pipeline.STAGES)[stage](spark, input_df, "unused")
    assert Counter(row.doc_id for row in result_df.collect()) == Counter(kept)
    assert result_df.dtypes == input_df.dtypes or stage == "sentencepiece"


@pytest.mark.parametrize(
    "query",
    [
        queries.repeated_passages,
        queries.document_languages,
        queries.document_quality,
        queries.page_texts,
        queries.token_shard_index,
        queries.document_secrets,
        queries.source_mix,
        corpus_pipeline.run,
    ],
    ids=lambda query: query.__name__,
)
def test_empty_tables_return_no_rows(spark, corpus_dir, tmp_path, query):
    for name in TABLES:
        pq.write_table(
            pq.read_schema(f"{corpus_dir}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    assert query(spark, str(tmp_path)).collect() == []
