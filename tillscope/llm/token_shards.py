"""Store a corpus as shards of token ids, so that readers decompress only the documents they request.

A shard is a seekable zstd file with one frame per document, in ascending `doc_id` order. A frame
holds little-endian unsigned ids, 2 bytes each if the vocabulary allows and 4 otherwise. An extra
final frame lists the shard's `doc_id`s as 8-byte integers.

The Parquet table `manifest`, stored alongside the shards, has one row per shard: `file`, `first_doc_id`,
`last_doc_id`, `n_documents`, `n_tokens`, `id_bytes` and `start`, its token offset in the corpus.
Only shards listed in the manifest belong to the corpus. Each task attempt writes to unique file names and
the manifest is written last, so a lost executor or a task retry can't corrupt the result.
"""

import uuid
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillscope.llm.arrays import lengths_to_offsets
from tillscope.llm.corpus import (
    CHUNK_BYTES,
    Batches,
    Columns,
    iter_chunks,
    deduplicate_by_doc_id,
    map_batches,
    map_chunks,
    cache_per_worker,
    sanitize_text,
)
from tillscope.llm.seekable import SeekableReader, SeekableWriter
from tillscope.llm.token_encoder import TokenEncoder
from tillscope.runtime.filesystem import exists, qualify_path
from tillscope.runtime.frames import arrow_schema
from tillscope.runtime.skew import get_parallelism
from tillscope.runtime.task_files import resolve_arrow_filesystem

# A shard is closed when it reaches either limit, so 100 TB of text produces about 100,000 shards.
SHARD_TOKENS = 1 << 28
SHARD_DOCUMENTS = 1 << 20

_MANIFEST_SCHEMA = "file string, first_doc_id long, last_doc_id long, n_documents long, n_tokens long, id_bytes int"
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


def write_token_shards(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Encode every text, append `end_id`, write the shards to `folder` and return the manifest.

    A null or empty text encodes to just `end_id`. Rows are deduplicated by `doc_id`, and null ids are dropped.
    Empty input produces an empty manifest. Raises FileExistsError if `folder` already has a manifest.
    """
    spark = documents.sparkSession
    folder, tokenizer_json = qualify_path(spark, folder), Path(
        tokenizer_path
    ).read_text(encoding="utf-8")
    if exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds token shards")
    get_encoder = cache_per_worker(spark, lambda: TokenEncoder(tokenizer_json))
    schema = arrow_schema(_MANIFEST_SCHEMA)

    def encode_documents(batches: Batches) -> Iterator[tuple[int, np.ndarray]]:
        for chunk in iter_chunks(batches):
            ids, offsets = get_encoder().encode(chunk["text"])
            terminated_ids = np.insert(ids, offsets[1:], ids.dtype.type(end_id))
            yield from zip(
                chunk["doc_id"].to_pylist(),
                np.split(terminated_ids, offsets[1:] + np.arange(1, len(offsets))),
            )

    def write_partition(batches: Batches) -> Batches:
        encoded_docs = encode_documents(batches)
        for first_doc in encoded_docs:
            manifest_row = _write_shard(
                folder, chain([first_doc], encoded_docs), shard_tokens
            )
            yield pa.record_batch([[value] for value in manifest_row], schema=schema)

    texts = deduplicate_by_doc_id(documents.select("doc_id", "text"))
    texts = texts.selectExpr("bigint(doc_id) AS doc_id", "text").repartitionByRange(
        get_parallelism(spark), "doc_id"
    )
    sorted_df = texts.sortWithinPartitions("doc_id").selectExpr(
        "doc_id", f"{sanitize_text()} AS text"
    )
    manifest = (
        map_batches(sorted_df, write_partition, _MANIFEST_SCHEMA)
        .toArrow()
        .sort_by("first_doc_id")
    )
    manifest = manifest.append_column(
        "start", pa.array(lengths_to_offsets(manifest["n_tokens"].to_numpy())[:-1])
    )
    spark.createDataFrame(manifest).coalesce(1).write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_token_shards(
    spark: SparkSession, folder: str, requested_df: DataFrame | None = None
) -> DataFrame:
    """Read each document's `doc_id`, corpus offset `start`, `n_tokens`, and `ids` as little-endian 32-bit integers.

    If `requested_df` is given, only the frames for its `doc_id`s are read; unknown and null ids are ignored.
    Every frame is verified against its checksum.
    """
    folder, schema = qualify_path(spark, folder), arrow_schema(_DOCUMENTS_SCHEMA)
    manifest = spark.read.parquet(f"{folder}/manifest")
    if requested_df is None:
        shards = manifest.withColumn("wanted", lit(None).cast("array<long>"))
    else:
        shards = manifest.join(_ids_by_shard(manifest, requested_df), "first_doc_id")

    def read_partition(batches: Batches) -> Batches:
        for batch in batches:
            for row_idx in range(batch.num_rows):
                for columns in _read_shard(
                    folder, **batch.slice(row_idx, 1).to_pylist()[0]
                ):
                    yield pa.record_batch(list(columns), schema=schema)

    shards = shards.repartitionByRange(get_parallelism(spark), "start").select(
        "file", "start", "id_bytes", "wanted"
    )
    return map_batches(shards, read_partition, _DOCUMENTS_SCHEMA)


def _write_shard(
    folder: str, documents: Iterator[tuple[int, np.ndarray]], shard_tokens: int
) -> tuple:
    """Write documents from the iterator until the shard is full, and return its manifest row."""
    file_name = f"tokens-{uuid.uuid4().hex}.zst"
    doc_ids = []
    num_tokens = 0
    fs, path = resolve_arrow_filesystem(folder)
    fs.create_dir(path)
    with fs.open_output_stream(
        f"{path}/{file_name}", compression=None, buffer_size=CHUNK_BYTES
    ) as stream:
        writer = SeekableWriter(stream)
        for doc_id, ids in documents:
            writer.add(ids.astype(f"<u{ids.itemsize}", copy=False).tobytes())
            doc_ids.append(doc_id)
            num_tokens += len(ids)
            if num_tokens >= shard_tokens or len(doc_ids) >= SHARD_DOCUMENTS:
                break
        writer.add(np.array(doc_ids, "<i8").tobytes())
        writer.finish()
    return file_name, doc_ids[0], doc_ids[-1], len(doc_ids), num_tokens, ids.itemsize


def _read_shard(
    folder: str, file: str, start: int, id_bytes: int, wanted: list[int] | None
) -> Iterator[Columns]:
    fs, path = resolve_arrow_filesystem(f"{folder}/{file}")
    with fs.open_input_file(path) as stream:
        reader = SeekableReader(stream)
        lengths = reader.content_sizes[:-1] // id_bytes
        starts = start + lengths_to_offsets(lengths)
        doc_ids = np.frombuffer(next(reader.read([len(lengths)])), "<i8")
        frame_indices = (
            np.arange(len(doc_ids))
            if wanted is None
            else np.flatnonzero(np.isin(doc_ids, wanted))
        )
        batch_indices = (
            lengths_to_offsets(4 * lengths[frame_indices])[:-1] // CHUNK_BYTES
        )
        for batch in np.split(
            frame_indices, np.flatnonzero(np.diff(batch_indices)) + 1
        ):
            ids = [
                np.frombuffer(content, f"<u{id_bytes}").astype("<u4").tobytes()
                for content in reader.read(batch)
            ]
            yield doc_ids[batch], starts[batch], lengths[batch], ids


def _ids_by_shard(manifest: DataFrame, requested_df: DataFrame) -> DataFrame:
    """Group the requested ids by the `first_doc_id` of their candidate shard, in lists of at most SHARD_DOCUMENTS."""
    first_doc_ids = np.sort(manifest.select("first_doc_id").toArrow()[0].to_numpy())

    def assign_to_shards(batch: pa.RecordBatch) -> Columns:
        ids = batch["doc_id"].to_numpy()
        shard_indices = np.searchsorted(first_doc_ids, ids, "right") - 1
        unique_shards, counts = np.unique(
            shard_indices[shard_indices >= 0], return_counts=True
        )
        return first_doc_ids[unique_shards], pa.ListArray.from_arrays(
            lengths_to_offsets(counts), ids[shard_indices >= 0]
        )

    ids_df = (
        requested_df.selectExpr("bigint(doc_id) AS doc_id")
        .na.drop()
        .distinct()
        .orderBy("doc_id")
    )
    return map_chunks(
        ids_df,
        assign_to_shards,
        "first_doc_id long, wanted array<long>",
        SHARD_DOCUMENTS,
    )
