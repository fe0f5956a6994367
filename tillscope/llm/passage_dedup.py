"""Find and remove exact and near-duplicate passages across documents using compact windows.

1. For each of several hash functions, group a document's runs of words into compact windows.
2. Group windows by min-hash and pair each with only the earliest in its group, so a passage that
   appears in a million documents produces a million pairs.
3. Per document, use an interval join to find the runs that share enough min-hashes with one source.
4. Verify those runs by the Jaccard similarity of their shingle hash sets.

The earliest document with a given min-hash may be unrelated, which would prevent two identical runs
from being paired. The few runs this could affect are matched by a hash of all their words, so no run
remains intact in two documents. Runs that could still lose words to a near-duplicate are then compared
with the documents containing their rarest shingles, in waves of increasing size, until they match or
no viable candidates remain.

Windows and shingle hashes are each larger than the original text. To limit their cost, windows are
packed before the shuffle, hashes are stored only for the relevant ranges, and large intermediate
tables are dropped after use.
"""

from functools import partial

from pyspark.sql import DataFrame

from tillscope.functions.sql import named
from tillscope.llm.corpus import (
    CHUNK_BYTES,
    deduplicate_by_doc_id,
    filter_by_doc_ids,
    map_chunks,
    materialize_result,
    sanitize_text,
)
from tillscope.llm.passage_matching import (
    PassageRule,
    cut_passages,
    hash_doubtful_runs,
    join_intervals,
    list_shingles,
    list_windows,
    merge_spans,
    pack_shingles,
    pair_windows,
    probing_shingles,
    verify,
)
from tillscope.runtime.scratch import materialize, materialize_with_cleanup
from tillscope.runtime.skew import (
    PROBE_FRACTION,
    attach,
    broadcast_if_small,
    hot_keys_in,
    semi_join,
    get_parallelism,
    ensure_min_partitions,
    with_key_aggregates,
)

_WINDOWS = "min_hash long, doc_id long, start int, end int, centre int, is_tied boolean"
_PAIRS = "doc_id long, pair long, start int, end int, is_open boolean"
_SPANS = "doc_id long, starts array<int>, ends array<int>, open_starts array<int>, open_ends array<int>"
_PLACES = (
    "doc_id long, place int, shingle long, fewest int, leads boolean, is_open boolean"
)
_PROBES = "doc_id long, shingle long, start int, end int, centre int, n_holders long"
_SHINGLES = "doc_id long, is_source boolean, origin int, shingles binary"
_RUNS = "doc_id long, start int, run_hash long, is_open boolean"
_ALIGNED = "doc_id long, start int, end int, source_id long, shift int"
_CUT = """doc_id long, is_source boolean, n_words long, n_removed_words long,
    removed array<struct<start: long, end: long>>, text string"""

# Approximate number of sources checked per shingle in the first wave, and its growth factor per wave.
_FIRST_WAVE, _WAVE_GROWTH = 16, 8


def find_repeated_passages(
    documents: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Return one row per passage that also appears in a document with a smaller id. Passages may overlap.

    Words `start` to `end` of `doc_id` (zero-based, end exclusive) match the same range in `source_id`
    offset by `shift`. Duplicates within a single document are ignored. Null texts and texts shorter
    than the minimum passage length produce no rows.
    """
    return _find_passages(_prepare_texts(documents), rule)


def remove_repeated_passages(
    documents: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Remove duplicate passages, keeping the copy in the document with the smallest id.

    Returns one row per document with `doc_id`, `is_source`, `n_words`, `n_removed_words`, the `removed`
    ranges and the remaining `text`. `is_source` marks documents that are the source of a passage removed
    elsewhere. Texts without duplicates are unchanged, and null texts become empty strings. Input rows
    are deduplicated by id, and rows with a null id are dropped.
    """
    texts = _prepare_texts(documents)
    passages = _find_passages(texts, rule)
    sources = passages.selectExpr("source_id AS doc_id", "true AS is_source").distinct()
    spans = broadcast_if_small(
        _collect_intervals_by_document(passages).join(sources, "doc_id", "full")
    )
    return map_chunks(texts.join(spans, "doc_id", "left"), cut_passages, _CUT)


def _prepare_texts(documents: DataFrame) -> DataFrame:
    deduplicated = deduplicate_by_doc_id(documents.select("doc_id", "text"))
    return deduplicated.selectExpr(
        "bigint(doc_id) AS doc_id", f"{sanitize_text()} AS text"
    )


def _find_passages(texts: DataFrame, rule: PassageRule) -> DataFrame:
    def match_earliest_sources(shared_windows: DataFrame) -> DataFrame:
        windows = shared_windows.repartition("doc_id").groupBy("doc_id")
        windows = windows.agg(
            *named(windows="collect_list(struct(start, end, source_id, shift, leads))")
        )
        intervals = materialize(
            map_chunks(windows, partial(join_intervals, rule=rule), _ALIGNED),
            "intervals",
        )

        shingles = _materialize_shingles(intervals, texts, rule)
        verified = materialize(
            _verified(intervals.filter("source_id IS NOT NULL"), shingles, rule),
            "verified",
        )
        return verified.union(
            _find_exact_matches(
                intervals.filter("source_id IS NULL"), verified, shingles, rule
            )
        )

    def run_first_pass() -> DataFrame:
        """Return the initial matches plus the unresolved spans (null source), so the waves don't need the windows."""
        shared_windows = _find_shared_windows(texts, rule)
        matches = materialize_with_cleanup(
            texts.sparkSession,
            partial(match_earliest_sources, shared_windows),
            "first-passages",
        )
        return matches.unionByName(
            _find_unresolved_spans(shared_windows, matches, rule),
            allowMissingColumns=True,
        )

    def build_passages() -> DataFrame:
        first_pass = materialize_with_cleanup(
            texts.sparkSession, run_first_pass, "passages-and-spans"
        )
        matches = first_pass.filter("source_id IS NOT NULL").select(
            "doc_id", "start", "end", "source_id", "shift"
        )
        spans = first_pass.filter("source_id IS NULL").drop(
            "start", "end", "source_id", "shift"
        )
        return _match_in_waves(spans, matches, texts, rule)

    return materialize_result(texts.sparkSession, build_passages, "passages")


def _find_shared_windows(texts: DataFrame, rule: PassageRule) -> DataFrame:
    """Return windows whose min-hash occurs in multiple documents, each aligned with the earliest such window.

    The earliest window has `leads` set if the alignment is unambiguous, i.e. there are no tied minima.
    Hot min-hashes are salted by document to avoid skew, and get their earliest window from a separate aggregation.
    """

    def compute_windows(documents: DataFrame) -> DataFrame:
        return map_chunks(documents, partial(list_windows, rule=rule), _WINDOWS)

    hot_key_condition = hot_keys_in(
        compute_windows(texts.sample(PROBE_FRACTION, seed=0)), ["min_hash"]
    )
    unbounded_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    over_clause = (
        f"OVER (PARTITION BY min_hash, salt ORDER BY doc_id, packed {unbounded_frame})"
    )
    aligned_windows = (
        compute_windows(ensure_min_partitions(texts))
        .transform(_packed)
        .selectExpr("*", f"IF({hot_key_condition or 'false'}, doc_id, NULL) AS salt")
        .selectExpr(
            "*",
            f"first(doc_id) {over_clause} AS source_id",
            f"int(first(packed) {over_clause} DIV 65536) AS source_centre",
            f"max(is_tied) {over_clause} AS has_ties",
            f"max(doc_id) {over_clause} AS last_id",
        )
        .filter("salt IS NOT NULL OR source_id != last_id")
        .selectExpr(
            "* EXCEPT (salt, is_tied, last_id)",
            "IF(salt IS NULL, NULL, min_hash) AS hot_hash",
        )
        .transform(_unpacked)
    )
    shared_windows = materialize(aligned_windows, "shared-windows")
    if hot_key_condition:
        salted_windows = shared_windows.filter("hot_hash IS NOT NULL")
        earliest_sources = salted_windows.groupBy("hot_hash").agg(
            *named(
                source_id="min(doc_id)",
                source_centre="min_by(source_centre, doc_id)",
                has_ties="max(has_ties)",
            )
        )
        realigned_windows = attach(
            salted_windows.drop("source_id", "source_centre", "has_ties"),
            earliest_sources,
            ["hot_hash"],
        )
        shared_windows = shared_windows.filter("hot_hash IS NULL").unionByName(
            realigned_windows
        )
    return shared_windows.selectExpr(
        "doc_id",
        "min_hash",
        "start",
        "end",
        "centre",
        "source_id",
        "source_centre - centre AS shift",
        "doc_id = source_id AND centre = source_centre AND NOT has_ties AS leads",
    )


def _packed(windows: DataFrame) -> DataFrame:
    """Pack each window's three positions into one long that sorts by `centre`.

    Windows too wide to fit store `start` and `end` in separate columns. Packing puts the few bytes
    that vary directly after the min-hash, so the rest of the row compresses well in a shuffle.
    """
    fits_in_byte = "greatest(centre, end) - start < 256"
    return windows.selectExpr(
        "min_hash",
        f"65536L * centre + IF({fits_in_byte}, 256 * (centre - start) + (end - start), 0) AS packed",
        f"IF({fits_in_byte}, NULL, start) AS wide_start",
        f"IF({fits_in_byte}, NULL, end) AS wide_end",
        "* EXCEPT (min_hash, start, end, centre)",
    )


def _unpacked(windows: DataFrame) -> DataFrame:
    return (
        windows.selectExpr("*", "int(packed DIV 65536) AS centre")
        .selectExpr(
            "*", "coalesce(wide_start, centre - int(packed DIV 256 % 256)) AS start"
        )
        .selectExpr(
            "* EXCEPT (packed, wide_start, wide_end)",
            "coalesce(wide_end, start + int(packed % 256)) AS end",
        )
    )


def _materialize_shingles(
    intervals: DataFrame, texts: DataFrame, rule: PassageRule
) -> DataFrame:
    """Materialize each document's shingles from its first to its last run in `intervals`.

    The range in which a document acts as a source is stored in a separate row.
    """
    ranges = intervals.selectExpr("doc_id", "false AS is_source", "start", "end").union(
        intervals.filter("source_id IS NOT NULL").selectExpr(
            "source_id", "true", "start + shift", "end + shift"
        )
    )
    bound_aggs = named(
        origin="greatest(min(start), 0)",
        stop=f"greatest(max(end) + {rule.run_shingles - 1}, 0)",
    )
    texts_with_bounds = texts.join(
        broadcast_if_small(ranges.groupBy("doc_id", "is_source").agg(*bound_aggs)),
        "doc_id",
    )
    return materialize(
        map_chunks(texts_with_bounds, partial(pack_shingles, rule=rule), _SHINGLES),
        "shingles",
    )


def _verified(
    candidates: DataFrame, shingles: DataFrame, rule: PassageRule
) -> DataFrame:
    """Verify each candidate's shingles against its source's, passing only the relevant slices downstream."""

    def slice_expr(start: str) -> str:
        return f"substring(shingles, 8 * ({start} - origin) + 1, 8 * (end - start + {rule.run_shingles - 1}))"

    source_shingles = shingles.filter("is_source").selectExpr(
        "doc_id AS source_id", "origin", "shingles"
    )
    slice_pairs = (
        candidates.selectExpr("* EXCEPT (start)", "greatest(start, -shift) AS start")
        .filter("start < end")
        .repartition(get_parallelism(candidates.sparkSession), "source_id", "doc_id")
        .transform(attach, source_shingles, ["source_id"])
        .selectExpr(
            "* EXCEPT (origin, shingles)", f"{slice_expr('start + shift')} AS other"
        )
        .join(shingles.filter("NOT is_source"), "doc_id")
        .selectExpr(
            "* EXCEPT (is_source, origin, shingles)", f"{slice_expr('start')} AS own"
        )
    )
    return map_chunks(slice_pairs, partial(verify, rule=rule), _ALIGNED)


def _find_exact_matches(
    ambiguous_intervals: DataFrame,
    matches: DataFrame,
    shingles: DataFrame,
    rule: PassageRule,
) -> DataFrame:
    """Find unmatched ambiguous runs that appear verbatim in an earlier document, and merge them into passages.

    A run covered by `matches` can still be a source: if it spans two passages, it may not exist in any earlier document.
    """
    documents = (
        _collect_intervals_by_document(ambiguous_intervals)
        .toDF("doc_id", "doubtful_starts", "doubtful_ends")
        .join(_collect_intervals_by_document(matches), "doc_id", "left")
        .join(shingles.filter("NOT is_source"), "doc_id")
    )
    runs = materialize(
        map_chunks(documents, partial(hash_doubtful_runs, rule=rule), _RUNS),
        "doubtful-runs",
    )
    unresolved_runs = runs.filter("is_open")
    runs_by_hash = semi_join(runs, unresolved_runs, ["run_hash"]).groupBy("run_hash")
    runs_by_hash = runs_by_hash.agg(
        *named(source="min(struct(doc_id, start))", last_id="max(doc_id)")
    )
    duplicate_runs = materialize(
        runs_by_hash.filter("source.doc_id != last_id"), "repeated-runs"
    )
    return (
        unresolved_runs.join(duplicate_runs, "run_hash")
        .filter("doc_id != source.doc_id")
        .selectExpr(
            "doc_id",
            "start",
            "source.doc_id AS source_id",
            "source.start - start AS shift",
        )
        .selectExpr(
            "*",
            "start - row_number() OVER (PARTITION BY doc_id, source_id, shift ORDER BY start) AS streak",
        )
        .groupBy("doc_id", "source_id", "shift", "streak")
        .agg(*named(start="min(start)", end=f"max(start) + {rule.min_words}"))
        .select(*matches.columns)
    )


def _match_in_waves(
    spans: DataFrame, matches: DataFrame, texts: DataFrame, rule: PassageRule
) -> DataFrame:
    """Extend `matches` with passages whose source is not the earliest document for enough min-hashes.

    Candidate sources are assigned to waves by a hash of their id. This avoids ranking all of a shingle's
    documents in one task, and lets the shingles of a passage retrieve the same documents in the same wave.
    """
    spark = texts.sparkSession
    if spans.isEmpty():
        return matches
    occurrences = materialize_with_cleanup(
        spark, partial(_count_shingle_occurrences, spans, texts, rule), "counted-places"
    )
    entries = occurrences.filter("is_open").selectExpr(
        "doc_id", "struct(place, shingle, n_holders, fewest) AS entry"
    )
    query_docs = materialize(_collect_entries_by_document(entries, "places"), "seekers")

    wave_start, wave_end = 0, _FIRST_WAVE
    probes = _select_probes(query_docs, matches, rule, wave_start)
    # Later waves only probe with a subset of the first wave's shingles.
    first_occurrences = occurrences.filter("leads").select("shingle", "doc_id", "place")
    postings = attach(
        first_occurrences, probes.select("shingle", "n_holders").distinct(), ["shingle"]
    )
    scheduled_sources = postings.filter("n_holders IS NOT NULL").selectExpr(
        "shingle",
        "doc_id AS source_id",
        "place AS source_centre",
        f"pmod(xxhash64(doc_id), {1 << 24}) * n_holders DIV {1 << 24} AS turn",
    )
    scheduled_sources = materialize(scheduled_sources, "turns")
    while not probes.isEmpty():
        wave_sources = scheduled_sources.filter(
            f"turn >= {wave_start} AND turn < {wave_end}"
        )
        matches = matches.union(
            materialize_with_cleanup(
                spark,
                partial(_verify_probes, probes, wave_sources, texts, rule),
                "wave",
            )
        )
        wave_start = wave_end
        wave_end = wave_end * _WAVE_GROWTH
        pending_doc_ids = (
            probes.filter(f"n_holders > {wave_start}").select("doc_id").distinct()
        )
        probes = _select_probes(
            filter_by_doc_ids(query_docs, pending_doc_ids), matches, rule, wave_start
        )
    return matches.distinct()


def _find_unresolved_spans(
    shared_windows: DataFrame, matches: DataFrame, rule: PassageRule
) -> DataFrame:
    """Find unresolved runs that share a min-hash pair with an earlier document, and their candidate source runs.

    Returns one row per document. Pairs are used because, in a large corpus, unrelated texts contain many
    of a run's min-hashes by chance, but rarely two at the same position.
    """
    windows = shared_windows.selectExpr(
        "doc_id",
        "struct(min_hash, start, end, doc_id != source_id AS is_later) AS entry",
    )
    documents = _collect_entries_by_document(windows, "windows").join(
        _collect_intervals_by_document(matches), "doc_id", "left"
    )
    pairs = materialize(
        map_chunks(
            documents, partial(pair_windows, rule=rule), _PAIRS, CHUNK_BYTES // 8
        ),
        "pairs",
    )
    pair_stats = pairs.groupBy("pair").agg(
        *named(first_id="min(doc_id)", last_id="max(IF(is_open, doc_id, NULL))")
    )
    span_aggs = named(
        starts="collect_list(start)",
        ends="collect_list(end)",
        open_starts="collect_list(start) FILTER (WHERE is_open AND first_id < doc_id)",
        open_ends="collect_list(end) FILTER (WHERE is_open AND first_id < doc_id)",
    )
    shared_pairs = materialize(
        pair_stats.filter("first_id < last_id"), "repeated-pairs"
    )
    spans = (
        attach(pairs, shared_pairs, ["pair"])
        .filter("doc_id <= last_id")
        .groupBy("doc_id")
        .agg(*span_aggs)
    )
    return map_chunks(spans, merge_spans, _SPANS)


def _count_shingle_occurrences(
    spans: DataFrame, texts: DataFrame, rule: PassageRule
) -> DataFrame:
    """Return the shingles of unresolved runs and of their candidate sources, with occurrence counts.

    `leads` remains set only for candidate sources. `n_holders` is 0 for shingles not found in an earlier document.
    """
    documents = filter_by_doc_ids(texts, spans).join(
        broadcast_if_small(spans), "doc_id"
    )
    shingles_with_stats = with_key_aggregates(
        materialize(
            map_chunks(documents, partial(list_shingles, rule=rule), _PLACES), "places"
        ),
        "shingle",
        first_id="min(doc_id)",
        last_id="max(IF(is_open, doc_id, NULL))",
        n_holders="count_if(leads)",
        fewest_of_all="min(fewest)",
    )
    return shingles_with_stats.selectExpr(
        "doc_id",
        "place",
        "shingle",
        "is_open",
        "leads AND doc_id < last_id AS leads",
        "IF(first_id < doc_id, n_holders, 0) AS n_holders",
        f"IF(first_id < doc_id, fewest_of_all, {rule.run_shingles}) AS fewest",
    ).filter("is_open OR leads")


def _select_probes(
    query_docs: DataFrame, matches: DataFrame, rule: PassageRule, tried: int
) -> DataFrame:
    """Select the next wave's probe shingles. Chunks are small because a task expands every run into all its shingles."""
    documents = query_docs.join(
        broadcast_if_small(_collect_intervals_by_document(matches)), "doc_id", "left"
    )
    select_shingles = partial(probing_shingles, rule=rule, tried=tried, few=_FIRST_WAVE)
    return materialize(
        map_chunks(
            documents, select_shingles, _PROBES, CHUNK_BYTES // rule.run_shingles
        ),
        "probes",
    )


def _verify_probes(
    probes: DataFrame, holders: DataFrame, texts: DataFrame, rule: PassageRule
) -> DataFrame:
    """Verify probes against earlier documents in `holders`, including adjacent runs since they can extend a passage."""
    candidates = (
        attach(ensure_min_partitions(probes), holders, ["shingle"])
        .filter("source_id < doc_id")
        .groupBy("doc_id", "source_id", *named(shift="source_centre - centre"))
        .agg(
            *named(
                start=f"greatest(min(start) - {rule.run_shingles}, 0)",
                end=f"max(end) + {rule.run_shingles}",
            )
        )
    )
    candidates = materialize(candidates, "candidates")
    return _verified(candidates, _materialize_shingles(candidates, texts, rule), rule)


def _collect_entries_by_document(entries: DataFrame, name: str) -> DataFrame:
    return (
        entries.repartition("doc_id")
        .groupBy("doc_id")
        .agg(*named(**{name: "collect_list(entry)"}))
    )


def _collect_intervals_by_document(intervals: DataFrame) -> DataFrame:
    """Collect each document's starts and ends, sorted independently, which is sufficient to compute their coverage."""
    interval_aggs = named(
        starts="sort_array(collect_list(start))", ends="sort_array(collect_list(end))"
    )
    return intervals.groupBy("doc_id").agg(*interval_aggs)
