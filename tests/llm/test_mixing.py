"""Tests for mix schedules and source mixing on synthetic sources."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    index_by_doc_id,
    documents,
    generate_unique_words,
    split_on_whitespace,
)
from tillscope.llm.mix_schedule import Schedule, compute_capped_targets, permute
from tillscope.llm.mixing import MixSettings, mix_sources


def test_excess_from_capped_sources_is_redistributed():
    sizes = {"a": 1000, "b": 10, "c": 120, "d": 0, "e": 500, "f": 9}
    weights = {"a": 1, "b": 2, "c": 1, "d": 3, "e": 1}
    assert compute_capped_targets(sizes, weights, 1630, 3) == {
        "a": 620,
        "b": 30,
        "c": 360,
        "d": 0,
        "e": 620,
        "f": 0,
    }


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_each_key_produces_a_permutation(size):
    first, second = (
        permute(np.arange(size), np.full(size, size), np.full(size, key, np.uint64))
        for key in (1, 2)
    )
    assert sorted(first) == sorted(second) == list(range(size))
    assert size < 10 or (first != second).mean() > 0.5


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 200), st.floats(0, 3)), min_size=1, max_size=5),
    st.integers(4, 30),
    st.integers(3, 9),
)
def test_schedule_meets_quotas_without_duplicates_within_an_epoch(
    sources, block_words, shard_blocks
):
    sizes, quotas = np.array([(size, int(size * epochs)) for size, epochs in sources]).T
    schedule = Schedule(sizes, quotas, block_words, shard_blocks, seed=1)
    slots = [
        slot for shard in range(schedule.shards) for slot in zip(*schedule.slots(shard))
    ]
    sampled_counts = np.zeros_like(sizes)
    for _, _, source, _, block, limit in slots:
        sampled_counts[source] += min(limit, sizes[source] - block * block_words)
    assert sampled_counts.tolist() == quotas.tolist()
    assert sorted(shard * shard_blocks + slot for shard, slot, *_ in slots) == list(
        range(len(slots))
    )
    assert len({slot[2:5] for slot in slots}) == len(slots)


def test_usage_blocks_and_documents_are_consistent(spark):
    rng = random.Random(11)
    weights = {"hot": 1, "b": 2, "tiny": 3, None: 2, "blank": 1}
    mix_settings = MixSettings(block_words=32, shard_blocks=20)
    sources = ["hot"] * 60 + ["b"] * 25 + [None] * 20 + ["tiny", "unweighted"]
    rows = [
        (
            doc_id,
            " \n".join(generate_unique_words(rng, rng.randrange(90))) + " é ",
            None,
            source,
        )
        for doc_id, source in enumerate(sources)
    ]
    rows += [
        (200, None, None, "blank"),
        (201, " ", None, "b"),
        (202, " ".join(generate_unique_words(rng, 3000)), None, "hot"),
    ]
    docs_df = documents(spark, [*rows, rows[0], (None, "lost", None, "b")])
    mix = mix_sources(docs_df, weights, mix_settings)

    usage = index_by_doc_id(mix.usage())
    assert {doc_id: row.size for doc_id, row in usage.items()} == {
        row[0]: len(split_on_whitespace(row[1])) for row in rows
    }
    for source in set(sources):
        source_rows = [row for row in usage.values() if row.source == source]
        assert sum(row.taken for row in source_rows) == round(source_rows[0].target)
        epochs = source_rows[0].target / source_rows[0].source_size
        assert all(
            np.floor(epochs) * row.size
            <= row.taken
            <= np.ceil(epochs) * row.size
            <= 3 * row.size
            for row in source_rows
        )
    assert (
        index_by_doc_id(
            mix_sources(
                documents(spark, rows[::-1]).repartition(3), weights, mix_settings
            ).usage()
        )
        == usage
    )

    blocks = mix.blocks().collect()
    mixed_df = mix.as_documents()
    texts = {row[0]: row[1] for row in rows}
    assert mixed_df.columns == docs_df.columns
    excerpts = mixed_df.select("doc_id", "text").collect()
    doc_word_counts = Counter(
        (doc_id, word)
        for doc_id, text in excerpts
        for word in split_on_whitespace(text)
    )
    block_excerpts = [
        excerpt for block in blocks for excerpt in zip(block.doc_ids, block.texts)
    ]
    assert doc_word_counts == Counter(
        (doc_id, word)
        for doc_id, text in block_excerpts
        for word in split_on_whitespace(text)
    )
    assert Counter(doc_id for doc_id, _ in doc_word_counts.elements()) == Counter(
        {doc_id: row.taken for doc_id, row in usage.items()}
    )
    assert (
        all(text in texts[doc_id] for doc_id, text in excerpts)
        and excerpts.count((105, texts[105])) == 3
    )
    assert all(
        block.n_words == len(split_on_whitespace(" ".join(block.texts))) <= 32
        for block in blocks
    )
    assert sum(block.n_words < 32 for block in blocks) <= 3 * len(weights)
