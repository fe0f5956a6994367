"""Mix sources to target weights, in fixed-length blocks of words.

Each source's documents are concatenated in pseudorandom order and split into blocks. A `Schedule`
assigns a block to every slot of every output shard, and a join on the block index looks up the
document spans in that block. The join shuffles only ids and offsets, and no step processes a
whole source in a single task, however skewed the source sizes are.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from tillscope.functions.sql import named, quoted, string
from tillscope.llm.arrays import (
    lengths_to_offsets,
    flatten_bytes,
    lengths_to_row_indices,
)
from tillscope.llm.corpus import (
    iter_chunks,
    deduplicate_by_doc_id,
    materialize_result,
    sanitize_text,
)
from tillscope.llm.mix_schedule import Schedule, compute_capped_targets
from tillscope.llm.words import WORD_PATTERN, word_offsets
from tillscope.runtime.frames import arrow_schema, create_local_dataframe
from tillscope.runtime.scratch import materialize
from tillscope.runtime.skew import (
    broadcast_if_small,
    get_parallelism,
    ensure_min_partitions,
)

# Limit the source count because every task that samples a shard holds a few values per source in memory.
MAX_SOURCES = 1_000_000

_SLOTS_SCHEMA = (
    "shard long, slot long, source_no long, epoch long, block long, block_limit long"
)

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]


@dataclass(frozen=True)
class MixSettings:
    """Settings for a mix of `volume` times the corpus word count, sampling each word at most `max_epochs` times."""

    volume: float = 1.0
    max_epochs: int = 3
    block_words: int = 2048
    shard_blocks: int = 4096
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.max_epochs, self.block_words, self.shard_blocks) < 1
            or min(self.volume, self.seed) < 0
        ):
            raise ValueError(
                f"Expected positive sizes, and no negative volume or seed: {self}"
            )


@dataclass(frozen=True)
class Mix:
    """A sampled mix of sources.

    `documents` holds the input rows, and `sizes` has their `doc_id`, `source`, `size`, `source_size`
    and `target`. Each row of `pieces` maps the word span `start` to `end` of `doc_id` to a `position`
    in the block identified by `shard` and `slot`, and records the source `epoch` it was sampled in.
    """

    documents: DataFrame
    sizes: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return `sizes` with `taken`, the number of words sampled from each document, including repeats."""
        sampled_counts = self.pieces.groupBy("doc_id").agg(
            *named(taken="sum(end - start)")
        )
        return self.sizes.join(sampled_counts, "doc_id", "left").na.fill(0, "taken")

    def blocks(self) -> DataFrame:
        """Return one row per `shard` and `slot`, with `n_words` and the ordered `doc_ids` and `texts` of its spans."""
        spans = _with_excerpts(
            self.documents.select("doc_id", "text"),
            self.pieces,
            ["shard", "slot", "position"],
        )
        sorted_spans_expr = (
            "sort_array(collect_list(struct(position, doc_id, excerpt)))"
        )
        blocks = spans.selectExpr("document.doc_id", "piece.*").groupBy("shard", "slot")
        blocks = blocks.agg(
            *named(n_words="sum(end - start)", pieces=sorted_spans_expr)
        )
        return blocks.selectExpr(
            "shard",
            "slot",
            "n_words",
            "pieces.doc_id AS doc_ids",
            "pieces.excerpt AS texts",
        )

    def as_documents(self) -> DataFrame:
        """Return the mix with the input columns and one row for each time a document is sampled.

        If an epoch samples only some of a document's blocks, each contiguous span becomes a row with that `text`.
        """
        running_total_expr = (
            "sum(end - start) OVER (PARTITION BY doc_id, epoch ORDER BY start)"
        )
        spans = self.pieces.selectExpr(
            "*", f"end - {running_total_expr} AS skipped"
        ).groupBy("doc_id", "epoch", "skipped")
        spans = spans.agg(*named(start="min(start)", end="max(end)"))
        columns = [
            (
                f"piece.excerpt AS {quoted(name)}"
                if name.lower() == "text"
                else f"document.{quoted(name)}"
            )
            for name in self.documents.columns
        ]
        return _with_excerpts(self.documents, spans, []).selectExpr(*columns)


def mix_sources(
    documents: DataFrame, weights: Weights, settings: MixSettings = MixSettings()
) -> Mix:
    """Sample a mix in which each `source` meets its target word count, rounded to the nearest word.

    `weights` maps sources to weights, or is a callable that builds the mapping from the sources sorted by
    code point. Null is treated as a regular source and sorts last. Documents without words have size 0 and
    are never sampled. Rows are deduplicated by `doc_id`, and rows with a null `doc_id` are dropped. The
    result depends on the seed, but not on row order or partitioning.
    """
    spark = documents.sparkSession
    documents = deduplicate_by_doc_id(documents)
    word_count_expr = (
        f"bigint(regexp_count(coalesce(text, ''), {string(WORD_PATTERN)}))"
    )
    texts = ensure_min_partitions(
        documents.selectExpr(
            "bigint(doc_id) AS doc_id", "string(source) AS source", "text"
        )
    )
    doc_sizes = materialize(
        texts.selectExpr("doc_id", "source", f"{word_count_expr} AS size"), "sizes"
    )

    source_sizes = _source_sizes(doc_sizes)
    weights = weights(list(source_sizes)) if callable(weights) else weights
    targets = compute_capped_targets(
        source_sizes,
        weights,
        settings.volume * sum(source_sizes.values()),
        settings.max_epochs,
    )
    rows = [
        (source_no, name, source_sizes[name], targets[name])
        for source_no, name in enumerate(source_sizes)
    ]
    sources = create_local_dataframe(
        spark, rows, "source_no long, name string, source_size long, target double"
    )
    sizes = doc_sizes.join(broadcast_if_small(sources), expr("source <=> name")).drop(
        "name"
    )

    schedule = Schedule(
        np.array(list(source_sizes.values()), np.int64),
        np.rint([targets[name] for name in source_sizes]).astype(np.int64),
        settings.block_words,
        settings.shard_blocks,
        settings.seed,
    )
    spans = materialize_result(
        spark, lambda: _sample_blocks(_packed(sizes, settings), schedule), "mix"
    )
    return Mix(documents, sizes.drop("source_no"), spans)


def _source_sizes(doc_sizes: DataFrame) -> dict[Source, int]:
    sizes = dict(doc_sizes.groupBy("source").sum("size").take(MAX_SOURCES + 1))
    if len(sizes) > MAX_SOURCES:
        raise ValueError(
            f"Weights can be given to at most {MAX_SOURCES} sources; group the small ones first"
        )
    return {
        name: sizes[name]
        for name in sorted(sizes, key=lambda name: (name is None, name or ""))
    }


def _packed(sizes: DataFrame, settings: MixSettings) -> DataFrame:
    """Return one row per document and `block` it overlaps, with the document's `offset` from the block start.

    Each source's running total is computed in two stages: within hash-range slices, then across slice totals.
    """
    slice_bits = (16 * get_parallelism(sizes.sparkSession)).bit_length()
    block_words = settings.block_words
    hashed_docs = (
        sizes.filter("size > 0")
        .selectExpr(
            "doc_id", "source_no", "size", f"xxhash64(doc_id, {settings.seed}L) AS rank"
        )
        .selectExpr("*", f"shiftright(rank, {64 - slice_bits}) AS slice")
    )
    slices = hashed_docs.groupBy("source_no", "slice").agg(*named(words="sum(size)"))
    slice_offset_expr = (
        "sum(words) OVER (PARTITION BY source_no ORDER BY slice) - words"
    )
    slices = slices.selectExpr("source_no", "slice", f"{slice_offset_expr} AS base")
    doc_offset_expr = (
        "sum(size) OVER (PARTITION BY source_no, slice ORDER BY rank, doc_id) - size"
    )
    return (
        hashed_docs.join(slices, ["source_no", "slice"])
        .selectExpr(
            "doc_id", "source_no", "size", f"base + {doc_offset_expr} AS first_word"
        )
        .selectExpr(
            "*",
            f"explode(sequence(first_word DIV {block_words}, (first_word + size - 1) DIV {block_words})) AS block",
        )
        .selectExpr(
            "* EXCEPT (first_word)", f"first_word - block * {block_words} AS offset"
        )
    )


def _sample_blocks(packed: DataFrame, schedule: Schedule) -> DataFrame:
    spark = packed.sparkSession
    slots_schema = arrow_schema(_SLOTS_SCHEMA)

    def generate_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch["id"].to_pylist():
                yield pa.record_batch(list(schedule.slots(shard)), schema=slots_schema)

    shards = spark.range(
        schedule.shards,
        numPartitions=max(1, min(schedule.shards, get_parallelism(spark))),
    )
    return (
        shards.mapInArrow(generate_slots, _SLOTS_SCHEMA)
        .join(packed, ["source_no", "block"])
        .filter("offset < block_limit")
        .selectExpr(
            "shard",
            "slot",
            "greatest(offset, 0) AS position",
            "epoch",
            "doc_id",
            "greatest(-offset, 0) AS start",
            "least(size, block_limit - offset) AS end",
        )
    )


def _with_excerpts(
    documents: DataFrame, spans: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Return the full `document` and a `piece` struct with the `excerpt` for each span. Splits each text only once."""
    fields = ["start", "end", *passthrough_cols]
    spans_by_doc = spans.groupBy("doc_id").agg(
        *named(pieces=f"collect_list(struct({', '.join(fields)}))")
    )
    spans_by_doc = materialize(
        spans_by_doc.selectExpr("doc_id", *(f"pieces.{name}" for name in fields)),
        "excerpt-ranges",
    )
    doc_rows = documents.selectExpr(
        "doc_id", "struct(*) AS document", f"{sanitize_text()} AS text"
    )
    excerpts = arrow_udf(_extract_excerpts, "array<string>")("text", "start", "end")
    doc_excerpts = doc_rows.join(broadcast_if_small(spans_by_doc), "doc_id").withColumn(
        "excerpt", excerpts
    )
    return doc_excerpts.selectExpr(
        "document", f"explode(arrays_zip(excerpt, {', '.join(fields)})) AS piece"
    )


def _extract_excerpts(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    """Extract word spans from each text, preserving whitespace. A span over all words returns the original text."""
    excerpts = []
    for batch in iter_chunks(
        [pa.record_batch({"text": texts, "start": starts, "end": ends})]
    ):
        data, offsets = flatten_bytes(batch["text"])
        word_starts, word_ends, word_bounds = word_offsets(batch["text"])
        row_indices = lengths_to_row_indices(
            pc.list_value_length(batch["start"]).to_numpy()
        )
        start, end = (
            word_bounds[row_indices] + batch[name].flatten().to_numpy()
            for name in ("start", "end")
        )
        byte_starts = np.where(
            start == word_bounds[row_indices], offsets[row_indices], word_starts[start]
        )
        byte_ends = np.where(
            end == word_bounds[row_indices + 1],
            offsets[row_indices + 1],
            word_ends[end - 1],
        )
        excerpts += [
            data[byte_start:byte_end].tobytes()
            for byte_start, byte_end in zip(byte_starts, byte_ends)
        ]
    return pa.ListArray.from_arrays(
        lengths_to_offsets(pc.list_value_length(starts).to_numpy()),
        pa.array(excerpts, pa.string()),
    )
