"""Compression-based language identification: predict the language whose context tree gives the shortest encoding."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillscope.functions.sql import array, double, named, string
from tillscope.llm.arrays import flatten_bytes, factorize, row_sums
from tillscope.llm.context_tree import (
    MAX_ORDER,
    ORDER_SHIFT,
    ContextTree,
    byte_grams,
    gram_mask,
)
from tillscope.llm.corpus import (
    Columns,
    deduplicate_by_doc_id,
    filter_by_doc_ids,
    map_chunks,
    map_texts,
    cache_per_worker,
    sanitize_text,
)
from tillscope.runtime.scratch import materialize, scratch_scope
from tillscope.runtime.skew import attach, ensure_min_partitions

UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    """One context tree per language, sorted by language name."""

    trees: dict[str, ContextTree]
    order: int

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return code lengths in bits, with one row per language and one column per text."""
        data, offsets = flatten_bytes(texts)
        indices, ngrams = factorize(byte_grams(data, offsets, self.order))
        return np.array(
            [
                row_sums(tree.code_lengths(ngrams.to_numpy())[indices], offsets)
                for tree in self.trees.values()
            ]
        )

    def predict(self, texts: pa.Array) -> Columns:
        """Return the predicted language, its normalized probability and the bits per byte for each text."""
        if not self.trees:
            return (
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                pa.nulls(len(texts), pa.float64()),
            )
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        bits = self.code_lengths(texts)
        min_bits = bits.min(axis=0)
        return (
            np.where(
                has_letter,
                np.array(list(self.trees), object)[bits.argmin(axis=0)],
                UNDETERMINED,
            ),
            has_letter / np.exp2(min_bits - bits).sum(axis=0),
            pa.array(
                min_bits / np.maximum(pc.binary_length(texts).to_numpy(), 1),
                mask=~has_letter,
            ),
        )


def fit_language_model(
    training_df: DataFrame, order: int = 4, min_share: float = 2e-6
) -> LanguageModel:
    """Fit context trees with up to `order` bytes of context on every `text` with a non-null `lang`.

    Nodes that make up less than `min_share` of their language's bytes are pruned, which limits a tree to
    `(order + 1) / min_share` nodes for any corpus size. Pruned counts are added to their context's escape count,
    so the cost of a rare byte is roughly independent of corpus size. Languages without any text are skipped.
    """
    if not 0 <= order <= MAX_ORDER or min_share <= 0:
        raise ValueError(
            f"Expected an order from 0 to {MAX_ORDER} and a positive share"
        )

    def count_ngrams(batch: pa.RecordBatch) -> Columns:
        parts = []
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            ngrams, counts = pc.value_counts(
                byte_grams(*flatten_bytes(texts), order)
            ).flatten()
            parts.append((pa.repeat(language, len(ngrams)), ngrams, counts))
        return [pa.concat_arrays(column) for column in zip(*parts)]

    texts = training_df.filter("lang IS NOT NULL").selectExpr(
        "string(lang) AS lang", f"{sanitize_text()} AS text"
    )
    partial_counts = map_chunks(
        ensure_min_partitions(texts), count_ngrams, "lang string, gram long, n long"
    )
    node_keys_expr = array(
        f"{depth << ORDER_SHIFT}L | gram & {gram_mask(depth)}L"
        for depth in range(order + 1)
    )
    with scratch_scope(training_df.sparkSession):
        ngram_counts = materialize(
            partial_counts.groupBy("lang", "gram").agg(*named(n="sum(n)")), "byte-grams"
        )
        nodes = ngram_counts.selectExpr(
            "lang", "n", f"explode({node_keys_expr}) AS node"
        )
        nodes = nodes.groupBy("lang", "node").agg(*named(n="sum(n)"))
        totals = ngram_counts.groupBy("lang").agg(*named(total="sum(n)"))
        frequent_nodes = (
            attach(nodes, totals, ["lang"])
            .selectExpr("*", f"n >= {double(min_share)} * total AS is_kept")
            .groupBy("lang", *named(context="shiftright(node, 8)"))
            .agg(
                *named(
                    kept="collect_list(IF(is_kept, struct(node, n), NULL))",
                    escapes="sum(IF(is_kept, 1, 1 + n))",
                )
            )
            .selectExpr("lang", "escapes", "inline(kept)")
            .toArrow()
        )

    trees = {}
    for language in sorted(frequent_nodes["lang"].unique().to_pylist()):
        language_nodes = frequent_nodes.filter(pc.field("lang") == language)
        trees[language] = ContextTree(
            *(language_nodes[name].to_numpy() for name in ("node", "n", "escapes")),
            order,
        )
    return LanguageModel(trees, order)


def identify_languages(
    documents: DataFrame, model: LanguageModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the `keep` columns, `lang_pred`, its `score` from 0 to 1, and `bits_per_byte` for each row.

    Predictions use only the text, and ties are broken by language name. If the text is null or has no
    letters, or the model has no languages, the result is `und` with score 0 and null `bits_per_byte`.
    """
    get_model = cache_per_worker(documents.sparkSession, lambda: model)
    schema = "lang_pred string, score double, bits_per_byte double"
    return map_texts(documents, lambda texts: get_model().predict(texts), schema, keep)


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.65,
    max_bits_per_byte: float = 8.0,
) -> DataFrame:
    """Keep documents confidently identified as one of `languages` (default: all languages in the model).

    Texts whose shortest encoding exceeds `max_bits_per_byte` are rejected. Rows are deduplicated
    by `doc_id`, and rows with a null `doc_id` are dropped.
    """
    documents = deduplicate_by_doc_id(documents)
    allowed_languages = array(
        map(
            string,
            set(model.trees if languages is None else languages) - {UNDETERMINED},
        )
    )
    accepted = identify_languages(documents, model).filter(
        f"array_contains({allowed_languages}, lang_pred) AND score >= {double(min_score)}"
        f" AND bits_per_byte <= {double(max_bits_per_byte)}"
    )
    return filter_by_doc_ids(
        documents, materialize(accepted.select("doc_id"), "identified")
    )
