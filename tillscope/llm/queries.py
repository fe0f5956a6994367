"""Predefined queries over a directory containing the Parquet tables `documents`, `labels` and `pages`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillscope.functions.sql import string
from tillscope.llm.corpus import tokenizer_file
from tillscope.llm.exact_dedup import exact_groups
from tillscope.llm.html_extraction import extract_main_text, fit_token_weights
from tillscope.llm.language_id import fit_language_model, identify_languages
from tillscope.llm.mixing import Source, mix_sources
from tillscope.llm.near_dedup import SimilarityConfig, near_duplicate_groups
from tillscope.llm.passage_dedup import remove_repeated_passages
from tillscope.llm.quality import evaluate_quality
from tillscope.llm.secret_scan import BASE_RULES, find_secrets
from tillscope.llm.sentence_pieces import encode_pieces
from tillscope.llm.token_shards import read_token_shards, write_token_shards
from tillscope.runtime.scratch import create_scratch_dir
from tillscope.sources.tables import read_table

WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_OF_DOCUMENT = 1

# One third of the documents is held out from training to evaluate language identification.
HELD_OUT = "coalesce(crc32(string(doc_id)) % 3 = 1, false)"


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose texts are identical ignoring whitespace, and mark the longest in each group as kept."""
    return exact_groups(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a connected component of texts that share 80% of their four-word shingles."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SimilarityConfig(shingle_words=4)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that have an exact or near duplicate in an earlier document.

    `has_duplicate` flags every document containing such a passage, including the earliest.
    """
    deduped_df = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return deduped_df.selectExpr(
        "doc_id",
        "n_removed_words > 0 OR is_source AS has_duplicate",
        "* EXCEPT (doc_id, is_source)",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the `held_out` documents."""
    documents = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id", "text", "lang", f"{HELD_OUT} AS held_out"
    )
    model = fit_language_model(documents.filter("NOT held_out"))
    return identify_languages(documents, model, keep=["doc_id", "held_out"])


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and filter result, with a false rejection rate of at most 5% per language."""
    quality_df = evaluate_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return quality_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "failed_rule", "step"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_table(spark, data_dir, "pages")
    return extract_main_text(pages, fit_token_weights(pages)).selectExpr(
        "*", "bigint(char_length(text)) AS n_chars"
    )


def token_shard_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token shards, then read back each document's offset, length and checksum."""
    documents = read_table(spark, data_dir, "documents")
    shard_dir = create_scratch_dir(spark, "token-shards")
    write_token_shards(
        documents, shard_dir, tokenizer_file(WORD_VOCABULARY), END_OF_DOCUMENT
    )
    return read_token_shards(spark, shard_dir).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as `kind:start:end`, with counts and a digest of the base rule findings.

    `secret_spans` lists the same findings without their prefixes, for use in redaction.
    """

    def format_spans(findings_expr: str, start_field: str = "start") -> str:
        return f"array_join(transform({findings_expr}, found -> concat_ws(':', found.kind, found.{start_field}, found.end)), ',')"

    def filter_by_kind(*kinds: str) -> str:
        return f"filter(findings, found -> found.kind IN ({', '.join(map(string, kinds))}))"

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        *(f"bigint(size({filter_by_kind(kind)})) AS n_{kind}" for kind in base_kinds),
        f"sha2({format_spans(filter_by_kind(*base_kinds))}, 256) AS base_sha256",
        f"{format_spans('findings')} AS spans",
        f"{format_spans('findings', 'secret_start')} AS secret_spans",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words taken from each document for a corpus-sized mix weighted by `rotating_weights`."""
    mix = mix_sources(read_table(spark, data_dir, "documents"), rotating_weights)
    return mix.usage().select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to the original text."""
    return encode_with_token_counts(read_table(spark, data_dir, "documents"))


def encode_with_token_counts(documents: DataFrame) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `round_trip` and `ids` for each row, using the default SentencePiece model."""
    encoded_df = encode_pieces(documents, tokenizer_file(PIECE_MODEL))
    return encoded_df.selectExpr(
        "doc_id", "bigint(size(ids)) AS n_tokens", "round_trip", "ids"
    )


def rotating_weights(sources: Sequence[Source]) -> dict[Source, float]:
    """Assign the weights 1, 2 and 3 to the sources in round-robin order."""
    return {source: i % 3 + 1 for i, source in enumerate(sources)}


EXACT_DUPLICATES_SQL = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS n,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id,
       first(doc_id) OVER (PARTITION BY content ORDER BY n DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       doc_id = keep_id AS kept,
       sha256(content) AS text_sha256
FROM texts
"""
