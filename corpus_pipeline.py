"""Five-stage pipeline that turns raw documents into the token ids of a training mix.

Each stage takes the Spark session, the previous stage's output and the table directory. All stages
except the last return the columns of `documents`, including any extra columns, whatever their names.

Edge cases have defined behaviour. All stages except the last drop rows with a null `doc_id` and treat
rows that share a `doc_id` as one document; the last returns a result for every row. Null text is treated
as empty, rows with a null `lang` are not used to fit the language model, and a null `source` is a separate
source. Ties between duplicates go to the smallest id. Texts are never truncated, and empty input produces
empty output.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import char_length

from tillscope.llm.exact_dedup import drop_exact_duplicates
from tillscope.llm.language_id import fit_language_model, filter_by_language
from tillscope.llm.mixing import mix_sources
from tillscope.llm.near_dedup import drop_near_duplicates
from tillscope.llm.queries import encode_with_token_counts, rotating_weights
from tillscope.runtime.scratch import materialize_with_cleanup
from tillscope.sources.tables import read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language model on the labelled documents and drop texts it cannot classify confidently.

    Texts with no letters are dropped. If no document has a language label, the result is empty.
    """
    return filter_by_language(docs, fit_language_model(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that are identical apart from whitespace. Only one empty text is kept."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one text per group connected by at least 80% five-word shingle similarity. All empty texts are kept."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to match its weight, emitting a row each time a document is sampled.

    For a partially sampled document, the row's text is the excerpt. Empty documents are never sampled.
    """
    mixed_df = mix_sources(docs, rotating_weights).as_documents()
    return mixed_df.withColumn("n_chars", char_length("text").cast("long"))


def encode_as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row's text as SentencePiece ids and check the round trip. Empty text produces no ids."""
    return encode_with_token_counts(docs)


STAGES: list[tuple[str, Stage]] = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mix_sources", mix_to_weights),
    ("sentencepiece", encode_as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the `documents` table, materializing each stage's output as Parquet for the next."""

    def materialize_stages(stages: list[tuple[str, Stage]]) -> DataFrame:
        # Nest the stages so that each one's input is cleaned up as soon as its output is materialized.
        if not stages:
            return read_table(spark, sf_dir, "documents")
        name, stage = stages[-1]
        return materialize_with_cleanup(
            spark, lambda: stage(spark, materialize_stages(stages[:-1]), sf_dir), name
        )

    return materialize_stages(STAGES)
