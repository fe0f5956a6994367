"""Tests of sketches, connected components and near-duplicate detection against brute force on synthetic texts."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    documents,
    generate_unique_words,
)
from tillscope.llm import near_dedup
from tillscope.llm.components import connected_components
from tillscope.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tillscope.llm.similarity_sketch import EMPTY_BIN, sketch_sets
from tillscope.runtime.frames import create_local_dataframe


def find_component_roots(nodes, edges):
    roots = {node: node for node in nodes}
    for edge in edges:
        low, high = sorted(roots[endpoint] for endpoint in edge)
        if low != high:
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return roots


def brute_force_groups(texts, width):
    words_by_doc = {
        doc_id: (text or "").encode().lower().split() for doc_id, text in texts.items()
    }
    shingles = {
        doc_id: {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for doc_id, words in words_by_doc.items()
    }
    overlaps = {
        (a, b): len(shingles[a] & shingles[b]) for a, b in combinations(shingles, 2)
    }
    roots = find_component_roots(
        shingles,
        [
            (a, b)
            for (a, b), n in overlaps.items()
            if n and 180 * n >= 80 * (len(shingles[a]) + len(shingles[b]))
        ],
    )
    return {
        doc_id: (doc_id, len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    }


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    chain, base, boilerplate, borderline = (
        generate_unique_words(rng, count) for count in (400, 120, 60, 103)
    )
    sequences = [chain[start : start + 100] for start in range(0, 300, 9)]
    for _ in range(90):
        edited = list(base)
        for position in rng.sample(range(120), rng.randint(1, 4)):
            edited[position] = rng.choice(["x", "y"])
        sequences.append(edited)
    sequences += [
        boilerplate + generate_unique_words(rng, rng.randint(3, 40)) for _ in range(70)
    ]
    sequences += [
        borderline,
        borderline[:83],
        borderline[21:],
        ["Two", "WORDS"],
        ["two", "words"],
        ["É"],
        ["é"],
        *[["copy"] * 9] * 30,
    ]
    all_texts = [*map(" ".join, sequences), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    rng.shuffle(all_texts)
    return dict(enumerate(all_texts, -10))


def test_components_match_brute_force(spark, texts):
    groups_df = near_duplicate_groups(
        documents(spark, texts.items()), SimilarityConfig(shingle_words=4)
    )
    assert index_by_doc_id(groups_df) == brute_force_groups(texts, 4)


def test_components_match_brute_force_when_all_documents_share_one_bucket(
    spark, texts, monkeypatch
):
    monkeypatch.setattr(
        near_dedup,
        "band_keys",
        lambda sketches, bands: np.zeros((len(sketches), bands), np.int64),
    )
    monkeypatch.setattr(near_dedup, "_FIRST_WAVE", 2)
    assert index_by_doc_id(
        near_duplicate_groups(
            documents(spark, texts.items()), SimilarityConfig(bands=1)
        )
    ) == brute_force_groups(texts, 5)


def test_dedup_preserves_columns_and_collapses_repeated_ids(spark):
    docs_df = documents(
        spark,
        [(2, "a b"), (1, "A  b"), (1, "A  b"), (None, "lost"), (3, None), (4, None)],
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduped_df.collect()) == [1, 3, 4]


@pytest.mark.parametrize("union", [5, 100, 3000])
def test_sketches_fill_all_bins_and_estimate_jaccard_similarity(union):
    elements = np.random.default_rng(0).integers(0, 2**63, (300, union))
    intersection = union * 4 // 5
    full_sketches, subset_sketches = (
        sketch_sets(elements[:, :size].reshape(-1), np.full(300, size), 128)
        for size in (union, intersection)
    )
    estimates = (full_sketches == subset_sketches).mean(axis=1)
    assert (full_sketches != EMPTY_BIN).all()
    assert estimates.mean() == pytest.approx(0.8, abs=0.01)
    assert estimates.var() < 1.2 * 0.8 * 0.2 / 128


def test_connected_components_of_path_and_star_graphs_across_tasks(spark):
    nodes = random.Random(2).sample(range(1000), 70)
    edges = [
        *zip(nodes[:20], nodes[1:21]),
        *zip(nodes[25:35], nodes[26:36]),
        *((node, nodes[40]) for node in nodes[40:]),
    ]
    components_df = connected_components(
        create_local_dataframe(spark, edges * 2, "a long, b long"), edges_per_task=25
    )
    assert sorted(components_df.collect()) == sorted(
        item
        for item in find_component_roots(nodes, edges).items()
        if item[0] != item[1]
    )
