"""SentencePiece encoding and decoding for DataFrames."""

from collections.abc import Callable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tillscope.llm.arrays import lengths_to_offsets
from tillscope.llm.corpus import Columns, map_column, map_texts, cache_per_worker
from tillscope.llm.piece_model import PieceModel


def encode_pieces(
    documents: DataFrame, model_path: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Encode each full text and return the `keep` columns, `ids` and `round_trip` (whether decoding restores it).

    A null or empty text has no ids. Out-of-vocabulary characters use byte fallback. A text cannot
    round-trip if the model's normalization changes it or if it contains U+2581, which SentencePiece
    cannot distinguish from a space.
    """
    get_model = _broadcast_model(documents.sparkSession, model_path)

    def encode_batch(texts: pa.Array) -> Columns:
        ids, offsets = get_model().encode(texts)
        return pa.ListArray.from_arrays(offsets, ids), pc.equal(
            pa.array(get_model().decode(ids, offsets), texts.type), texts
        )

    return map_texts(
        documents, encode_batch, "ids array<int>, round_trip boolean", keep
    )


def decode_pieces(
    encoded_df: DataFrame, model_path: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each row's `ids` and return the `keep` columns and `text`.

    A null or empty array decodes to an empty string. Null and out-of-vocabulary ids decode as the unknown piece.
    """
    get_model = _broadcast_model(encoded_df.sparkSession, model_path)

    def decode_batch(ids: pa.Array) -> Columns:
        offsets = lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        return [get_model().decode(ids.flatten().fill_null(-1).to_numpy(), offsets)]

    return map_column(
        encoded_df, "CAST(ids AS ARRAY<INT>)", decode_batch, "text string", keep
    )


def _broadcast_model(spark: SparkSession, model_path: str) -> Callable[[], PieceModel]:
    model_bytes = Path(model_path).read_bytes()
    return cache_per_worker(spark, lambda: PieceModel(model_bytes))
