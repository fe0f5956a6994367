"""Tests for exact deduplication on synthetic texts."""

from hashlib import sha256

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    documents,
    split_on_whitespace,
)
from tillscope.llm.exact_dedup import drop_exact_duplicates, exact_groups
from tillscope.runtime.session import temporary_settings


def test_groups_match_brute_force_across_tasks_and_batches(spark):
    hot_key_texts = ["hot text" + " " * (i % 7) for i in range(150)]
    shared_prefix_texts = [f"{'preamble ' * 20}{i % 40}" for i in range(100)]
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *hot_key_texts,
                *shared_prefix_texts,
                "Hot text",
                "hot text",
                *EDGE_CASE_TEXTS,
            ],
            -5,
        )
    )
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "11"}
    ):
        actual = index_by_doc_id(exact_groups(documents(spark, texts.items())))

    contents = {
        doc_id: "".join(split_on_whitespace(text)) for doc_id, text in texts.items()
    }
    assert actual.keys() == texts.keys()
    for doc_id, content in contents.items():
        group = [other_id for other_id in texts if contents[other_id] == content]
        keep_id = min(
            group, key=lambda other_id: (-len(texts[other_id] or ""), other_id)
        )
        assert actual[doc_id] == (
            doc_id,
            keep_id,
            len(group),
            doc_id == keep_id,
            sha256(content.encode()).hexdigest(),
        )


def test_dedup_preserves_columns_and_collapses_repeated_ids(spark):
    docs_df = documents(
        spark, [(1, "a b"), (1, "a b"), (2, "ab"), (None, "lost"), (3, "c"), (3, "d")]
    )
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted((row.doc_id, row.text, row.kept) for row in deduped_df.collect()) == [
        (1, "a b", "clash"),
        (3, "d", "clash"),
    ]


def test_normalisation_and_ranking_are_configurable(spark):
    docs_df = documents(spark, [(1, "AB"), (2, "ab"), (3, "a b")])
    assert {
        row.doc_id: row.keep_id
        for row in exact_groups(docs_df, "lower(text)", "0").collect()
    } == {1: 1, 2: 1, 3: 3}
