"""Near-duplicate detection using similarity sketches, LSH banding and exact Jaccard verification.

Documents whose sketches match in a band share a bucket. Bucket size is unbounded, so the pairs
in a bucket are never enumerated:

1. Compare each member with the bucket's first document. This resolves two-member buckets and exact duplicates.
2. Where a bucket's other members still span several components, they are unresolved. A prefix filter
   over the unresolved documents finds every pair that could still be similar; documents that
   only share boilerplate are pruned here.
3. Verify those candidate pairs in rounds of increasing size, and only across components. A large group of
   similar documents merges in the first round, so its remaining pairs can be skipped.

Any two similar documents that share a bucket therefore end up in one component, with no cap on candidates.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillscope.functions.sql import named
from tillscope.llm.arrays import lengths_to_offsets, row_sums
from tillscope.llm.components import connected_components
from tillscope.llm.corpus import (
    Columns,
    deduplicate_by_doc_id,
    filter_by_doc_ids,
    map_chunks,
    map_texts,
    materialize_result,
    sanitize_text,
)
from tillscope.llm.similarity_sketch import band_keys, sketch_sets
from tillscope.llm.words import split_words
from tillscope.runtime.scratch import materialize

# Target number of pivots per posting list in the first round, and the growth factor per round.
_FIRST_WAVE, _WAVE_GROWTH = 8, 16

_SPANS_COMPONENTS = "min(component_id) != max(component_id)"


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if the Jaccard similarity of their word shingles (ASCII-lowercased) is at least `percent`.

    With 32 bands of 4 bins, a pair at exactly 80% shares no bucket about once in twenty million.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    band_bins: int = 4

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.percent, self.bands, self.band_bins) < 1
            or self.percent > 100
        ):
            raise ValueError(
                f"Expected positive settings and at most 100 percent, got {self}"
            )


def near_duplicate_groups(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the component's smallest id) and `kept` for each document.

    A text shorter than a shingle counts as one shingle. A null or blank text has no shingles and never
    matches. Rows are deduplicated by `doc_id`, and rows with a null `doc_id` are dropped.
    """
    return _build_near_duplicate_groups(
        deduplicate_by_doc_id(documents.select("doc_id", "text")), config
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each of the `near_duplicate_groups`, preserving all columns."""
    documents = deduplicate_by_doc_id(documents)
    return filter_by_doc_ids(
        documents, _build_near_duplicate_groups(documents, config).filter("kept")
    )


def _build_near_duplicate_groups(
    documents: DataFrame, config: SimilarityConfig
) -> DataFrame:
    documents = documents.selectExpr("bigint(doc_id) AS doc_id", "text")

    def build_groups() -> DataFrame:
        sketches = materialize(_compute_sketches(documents, config), "sketches")
        members = materialize(_bucket_members(sketches), "bucket-members")
        candidate_ids = members.selectExpr(
            "explode(array(doc_id, first_id)) AS doc_id"
        ).distinct()
        texts = filter_by_doc_ids(documents, candidate_ids).selectExpr(
            "doc_id", f"{sanitize_text()} AS text"
        )
        texts = materialize(texts, "candidate-texts")

        size_cols = "n_shingles, first_size"
        size_filtered = members.filter(
            f"100 * least({size_cols}) >= {config.percent} * greatest({size_cols})"
        )
        pairs = size_filtered.select("doc_id", "first_id").distinct()
        components = connected_components(_verify_pairs(pairs, texts, config))

        unresolved = _find_unresolved_candidates(members, components)
        components = _link_components_iteratively(
            _build_prefix_postings(unresolved, texts, config), components, texts, config
        )
        labelled = _with_component_ids(
            sketches.select("doc_id", "n_shingles"), components
        )
        return labelled.selectExpr("*", "doc_id = component_id AS kept")

    return materialize_result(documents.sparkSession, build_groups, "near-groups")


def _compute_sketches(documents: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_texts(texts: pa.Array) -> Columns:
        shingles, sizes = _hash_shingle_sets(texts, config)
        sketches = sketch_sets(shingles, sizes, config.bands * config.band_bins)
        keys = band_keys(sketches[sizes > 0], config.bands)
        buckets = pa.ListArray.from_arrays(
            lengths_to_offsets((sizes > 0) * config.bands), keys.reshape(-1)
        )
        return sizes, row_sums(shingles, lengths_to_offsets(sizes)), buckets

    return map_texts(
        documents, sketch_texts, "n_shingles long, set_digest long, buckets array<long>"
    )


def _bucket_members(sketches: DataFrame) -> DataFrame:
    """Pair each bucket's first document (smallest id) with every other member of the bucket."""
    entries = sketches.selectExpr(
        "doc_id", "n_shingles", "set_digest", "explode(buckets) AS bucket"
    )
    buckets = entries.groupBy("bucket").agg(
        *named(
            first_id="min(doc_id)",
            first_size="min_by(n_shingles, doc_id)",
            bucket_size="count(*)",
        )
    )
    # Materializing forces a new shuffle on both sides of the join, which lets Spark split skewed partitions.
    shared_buckets = materialize(buckets.filter("bucket_size > 1"), "shared-buckets")
    return entries.join(shared_buckets, "bucket").filter("doc_id != first_id")


def _find_unresolved_candidates(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return documents with an unverified cross-component pair in some bucket, deduplicated by shingle set."""
    labelled = _with_component_ids(members.filter("bucket_size > 2"), components)
    buckets = labelled.groupBy("bucket").agg(*named(mixed=_SPANS_COMPONENTS))
    unresolved_buckets = materialize(
        buckets.filter("mixed").select("bucket"), "mixed-buckets"
    )
    by_shingle_set = labelled.join(unresolved_buckets, "bucket", "left_semi").groupBy(
        "component_id", "set_digest"
    )
    return by_shingle_set.agg(*named(doc_id="min(doc_id)")).select(
        "doc_id", "component_id"
    )


def _build_prefix_postings(
    unresolved: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Build prefix-filter postings for the shingles that could be the rarest one shared by a similar pair.

    A pair's overlap is limited to its rarest shared shingle and the document's more frequent shingles.
    `reach` is the largest candidate set size for which that overlap meets the threshold. Shingles that occur
    in only one component are ranked as the rarest, because they can't link it to another.
    """

    def build_shingle_arrays(chunk: pa.Array) -> Columns:
        shingles, sizes = _hash_shingle_sets(chunk, config)
        return sizes, pa.ListArray.from_arrays(lengths_to_offsets(sizes), shingles)

    shingle_sets = map_chunks(
        unresolved.join(texts, "doc_id"),
        lambda batch: [
            batch["doc_id"],
            batch["component_id"],
            *build_shingle_arrays(batch["text"]),
        ],
        "doc_id long, component_id long, n_shingles long, shingles array<long>",
    )
    entries = materialize(shingle_sets, "contested-sets").selectExpr(
        "* EXCEPT (shingles)", "explode(shingles) AS shingle"
    )
    shingle_stats = entries.groupBy("shingle").agg(
        *named(holders="count(*)", mixed=_SPANS_COMPONENTS)
    )
    shared_shingles = materialize(
        shingle_stats.filter("mixed").drop("mixed"), "shared-shingles"
    )
    percent = config.percent
    return (
        entries.join(shared_shingles, "shingle")
        .selectExpr(
            "*",
            "bigint(row_number() OVER (PARTITION BY doc_id ORDER BY holders DESC, shingle)) AS overlap",
        )
        .filter(f"100 * overlap >= {percent} * n_shingles")
        .selectExpr(
            "shingle",
            "doc_id",
            "n_shingles",
            f"{100 + percent} * overlap DIV {percent} - n_shingles AS reach",
        )
    )


def _link_components_iteratively(
    postings: DataFrame,
    components: DataFrame,
    texts: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Compare pivots with their posting lists, merge matches and drop the pivots, until no list spans components."""
    num_pivots = _FIRST_WAVE
    while True:
        postings = _with_pivots(
            materialize(_with_component_ids(postings, components), "postings"),
            num_pivots,
        )
        pivots = postings.filter("is_pivot").alias("pivot")
        join_condition = expr(
            "other.shingle = pivot.shingle AND other.component_id != pivot.component_id"
            " AND other.n_shingles <= pivot.reach AND pivot.n_shingles <= other.reach"
            " AND (NOT other.is_pivot OR other.doc_id > pivot.doc_id)"
        )
        pairs = (
            postings.alias("other")
            .join(pivots, join_condition)
            .selectExpr("other.doc_id", "pivot.doc_id AS pivot_id")
        )
        edges = _verify_pairs(pairs.distinct(), texts, config)
        if not edges.isEmpty():
            components = connected_components(components.union(edges))
        remaining = postings.filter(f"NOT is_pivot AND outsiders > {num_pivots}")
        postings = remaining.select("shingle", "doc_id", "n_shingles", "reach")
        if postings.isEmpty():
            return components
        num_pivots *= _WAVE_GROWTH


def _with_pivots(postings: DataFrame, num_pivots: int) -> DataFrame:
    """Return the postings that can still link two components, with an `is_pivot` flag.

    Pivots are a list's best candidate plus about `num_pivots` documents outside its largest component (`outsiders`).
    Every cross-component pair includes such a document, so a list is done once all of them have been pivots.
    """
    component_stats = postings.groupBy("shingle", "component_id").agg(
        *named(
            members="count(*)",
            smallest="min(n_shingles)",
            widest="max(reach)",
            best="max(struct(reach - n_shingles, doc_id))",
        )
    )
    shingle_stats = component_stats.groupBy("shingle").agg(
        *named(
            outsiders="sum(members) - max(members)",
            main_component="max(struct(members, component_id)).component_id",
            smallest="min(smallest)",
            widest="max(widest)",
            best_id="max(best).doc_id",
        )
    )
    active_shingles = materialize(
        shingle_stats.filter("outsiders > 0 AND smallest <= widest"), "open-lists"
    )
    is_sampled = f"pmod(xxhash64(doc_id), {2**32}) / {2**32} * outsiders < {num_pivots}"
    is_pivot = f"doc_id = best_id OR component_id != main_component AND {is_sampled}"
    flagged_postings = (
        postings.join(active_shingles, "shingle")
        .filter("reach >= smallest AND n_shingles <= widest")
        .selectExpr(*postings.columns, "outsiders", f"{is_pivot} AS is_pivot")
    )
    return materialize(flagged_postings, "pivots")


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return id pairs that meet the Jaccard threshold on exact shingles, not hashes. The second id may be a hot key."""

    def verify_batch(batch: pa.RecordBatch) -> Columns:
        ids = np.stack([batch["left_id"], batch["right_id"]])
        _, first_indices, inverse_indices = np.unique(
            ids, return_index=True, return_inverse=True
        )
        unique_texts = pa.concat_arrays([batch["left_text"], batch["right_text"]]).take(
            first_indices
        )
        shingles, sizes = _unique_per_row(
            *split_words(pc.ascii_lower(unique_texts)).shingle_codes(
                config.shingle_words
            )
        )
        sets = np.split(shingles, np.cumsum(sizes)[:-1])
        left, right = inverse_indices.reshape(2, -1)
        overlap = np.array(
            [
                len(np.intersect1d(sets[a], sets[b], assume_unique=True))
                for a, b in zip(left, right)
            ]
        )
        return ids[
            :, 100 * overlap >= config.percent * (sizes[left] + sizes[right] - overlap)
        ]

    pairs_with_texts = (
        pairs.toDF("left_id", "right_id")
        .join(texts.toDF("left_id", "left_text"), "left_id")
        .join(texts.toDF("right_id", "right_text"), "right_id")
    )
    return materialize(
        map_chunks(pairs_with_texts, verify_batch, "left_id long, right_id long"),
        "links",
    )


def _with_component_ids(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(components.toDF("doc_id", "root"), "doc_id", "left")
    return joined.selectExpr(
        "* EXCEPT (root)", "coalesce(root, doc_id) AS component_id"
    )


def _hash_shingle_sets(
    texts: pa.Array, config: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    hashes, counts = split_words(pc.ascii_lower(texts)).shingle_hashes(
        config.shingle_words
    )
    return _unique_per_row(hashes.view(np.int64), counts)


def _unique_per_row(
    values: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's sorted distinct values and distinct count. Sorts each row of `values` in place."""
    offsets = lengths_to_offsets(counts)
    for row in np.split(values, offsets[1:-1]):
        row.sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    return values[is_first[:-1]], row_sums(is_first[:-1], offsets)
