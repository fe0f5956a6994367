"""Vectorized functions that passage deduplication tasks apply to Arrow record batches.

A run is `min_words` consecutive words, identified by the position of its first word. To process a
whole batch at once, positions are packed into 64-bit integers with the row index in the upper 32 bits.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillscope.functions.hashing import hash_integers
from tillscope.llm.arrays import (
    lengths_to_offsets,
    flatten_bytes,
    find_covered_intervals,
    factorize,
    lengths_to_row_indices,
    concat_ranges,
    sliding_reduce,
)
from tillscope.llm.compact_windows import SENTINEL, build_compact_windows
from tillscope.llm.corpus import Columns
from tillscope.llm.words import split_words, window_hashes, word_offsets

_POSITION_MASK = (1 << 32) - 1


@dataclass(frozen=True)
class PassageRule:
    """Thresholds for matching near-duplicate passages.

    Two runs of `min_words` words match if the Jaccard similarity of their shingle sets, after ASCII
    lowercasing, is at least `percent`. Runs are compared if they share `min_agreements` of `hashes`
    min-hashes. With 4 of 8, recall is 99% for a single run at exactly 80% similarity, and each
    additional run in a longer passage is another chance to detect it.
    """

    min_words: int = 50
    shingle_words: int = 5
    percent: int = 80
    hashes: int = 8
    min_agreements: int = 4

    def __post_init__(self) -> None:
        if not (
            1 <= self.shingle_words <= self.min_words
            and 1 <= self.min_agreements <= self.hashes
        ):
            raise ValueError(
                f"A shingle must fit in a passage, and the agreements in the hashes: {self}"
            )

    @property
    def run_shingles(self) -> int:
        """The number of shingles in a run."""
        return self.min_words - self.shingle_words + 1


def list_windows(rows: pa.RecordBatch, rule: PassageRule) -> Columns:
    """Return the compact windows of each `text` for every hash function, with their ranges of run start positions."""
    shingles, counts = split_words(pc.ascii_lower(rows["text"])).shingle_hashes(
        rule.shingle_words
    )
    offsets = lengths_to_offsets(counts)
    sentinel_positions = offsets + np.arange(len(offsets))
    delimited_shingles = np.insert(shingles, offsets, SENTINEL)
    doc_ids = rows["doc_id"].to_numpy()
    parts = []
    for seed in range(rule.hashes):
        hashes = hash_integers(delimited_shingles, seed) | np.uint64(1)
        hashes[sentinel_positions] = SENTINEL
        windows = build_compact_windows(hashes, rule.run_shingles)
        row_indices = np.searchsorted(sentinel_positions, windows.centre) - 1
        positions = [
            pos - sentinel_positions[row_indices] - 1
            for pos in (*windows.starts(rule.run_shingles), windows.centre)
        ]
        parts.append(
            (
                windows.value.view(np.int64),
                doc_ids[row_indices],
                *positions,
                windows.centre != windows.last_centre,
            )
        )
    return [np.concatenate(column) for column in zip(*parts)]


def pack_shingles(rows: pa.RecordBatch, rule: PassageRule) -> Columns:
    """Serialize each text's shingle hashes from `origin` to `stop` as 8 bytes each, so Spark can slice them cheaply."""
    shingles, counts = split_words(pc.ascii_lower(rows["text"])).shingle_hashes(
        rule.shingle_words
    )
    hashes_with_bounds = zip(
        np.split(shingles, np.cumsum(counts)[:-1]),
        rows["origin"].to_numpy(),
        rows["stop"].to_numpy(),
    )
    packed = [
        hashes[origin:stop].astype("<u8").tobytes()
        for hashes, origin, stop in hashes_with_bounds
    ]
    return rows["doc_id"], rows["is_source"], rows["origin"], packed


def join_intervals(rows: pa.RecordBatch, rule: PassageRule) -> Columns:
    """Derive candidate matches and ambiguous intervals from each document's shared windows.

    A candidate consists of an interval of runs, a source document and the `shift` that aligns them. It
    surrounds runs that share enough min-hashes with that source. An ambiguous interval has a null source:
    all its min-hashes occur in other documents, but too few of its windows have `leads` set to guarantee
    that an identical run is paired with it.
    """
    doc_ids = rows["doc_id"].to_numpy()
    windows = rows["windows"].flatten()
    row_indices = lengths_to_row_indices(
        pc.list_value_length(rows["windows"]).to_numpy()
    )
    start, end, source_id, shift, is_anchor = (
        column.to_numpy(zero_copy_only=False) for column in windows.flatten()
    )

    def find_overlaps(
        group_ids: np.ndarray, mask: np.ndarray, min_count: int
    ) -> tuple[np.ndarray, np.ndarray]:
        return find_covered_intervals(
            (group_ids << 32 | start)[mask], (group_ids << 32 | end)[mask], min_count
        )

    pair_ids = factorize(row_indices << 32 | factorize(source_id)[0])[0]
    agreement_starts, agreement_ends = find_overlaps(
        pair_ids, source_id != doc_ids[row_indices], rule.min_agreements
    )
    n_starts_before_end = np.searchsorted(agreement_starts, pair_ids << 32 | end)
    is_candidate = n_starts_before_end > np.searchsorted(
        agreement_ends, pair_ids << 32 | start, "right"
    )
    _, first_indices, alignment_ids = np.unique(
        pair_ids << 32 | factorize(shift)[0], return_index=True, return_inverse=True
    )
    starts, ends = find_overlaps(alignment_ids, is_candidate, 1)
    first_indices = first_indices[starts >> 32]

    fully_shared = find_overlaps(
        row_indices, np.ones(len(row_indices), bool), rule.hashes
    )
    too_few_anchors = find_overlaps(
        row_indices, ~is_anchor, rule.hashes - rule.min_agreements + 1
    )
    ambiguous_starts, ambiguous_ends = find_covered_intervals(
        *map(np.concatenate, zip(fully_shared, too_few_anchors)), 2
    )

    def pad_with_nulls(values: np.ndarray) -> pa.Array:
        candidate_values = pa.array(values[first_indices])
        return pa.concat_arrays(
            [candidate_values, pa.nulls(len(ambiguous_starts), candidate_values.type)]
        )

    return (
        doc_ids[np.append(row_indices[first_indices], ambiguous_starts >> 32)],
        np.append(starts, ambiguous_starts) & _POSITION_MASK,
        np.append(ends, ambiguous_ends) & _POSITION_MASK,
        pad_with_nulls(source_id),
        pad_with_nulls(shift),
    )


def verify(rows: pa.RecordBatch, rule: PassageRule) -> Columns:
    """Return the passages where aligned runs of the `own` and `other` shingles meet the Jaccard threshold.

    Each passage is trimmed to its first and last shared shingle to preserve the words around a duplicate.
    """
    buffers = [flatten_bytes(rows[column_name]) for column_name in ("own", "other")]
    lengths = np.minimum(*(np.diff(offsets) for _, offsets in buffers)) // 8
    row_indices = lengths_to_row_indices(lengths)
    width = rule.run_shingles
    doc_shingles, source_shingles = (
        np.frombuffer(data.tobytes(), "<u8")[concat_ranges(offsets[:-1] // 8, lengths)]
        ^ hash_integers(row_indices)
        for data, offsets in buffers
    )
    positions = concat_ranges(np.arange(len(lengths)) << 32, lengths)

    n_union = _count_distinct_in_windows(
        np.column_stack([doc_shingles, source_shingles]).reshape(-1), 2 * width
    )[::2]
    n_shared = (
        _count_distinct_in_windows(doc_shingles, width)
        + _count_distinct_in_windows(source_shingles, width)
        - n_union
    )
    matched_runs = positions[
        (100 * n_shared >= rule.percent * n_union)
        & ((positions & _POSITION_MASK) + width <= lengths[row_indices])
    ]
    starts, ends = find_covered_intervals(matched_runs, matched_runs + width)

    shared_positions = positions[np.isin(doc_shingles, source_shingles)]
    starts = shared_positions[np.searchsorted(shared_positions, starts)]
    ends = (
        shared_positions[np.searchsorted(shared_positions, ends) - 1]
        + rule.shingle_words
    )
    is_long_enough = ends - starts >= rule.min_words
    starts = starts[is_long_enough]
    ends = ends[is_long_enough]
    matches = rows.select(["doc_id", "start", "source_id", "shift"]).take(starts >> 32)
    origins = matches["start"].to_numpy()
    return (
        matches["doc_id"],
        origins + (starts & _POSITION_MASK),
        origins + (ends & _POSITION_MASK),
        matches["source_id"],
        matches["shift"],
    )


def hash_doubtful_runs(rows: pa.RecordBatch, rule: PassageRule) -> Columns:
    """Hash each ambiguous run and flag it as unresolved (`is_open`) unless existing matches fully cover it."""
    starts = _pack_row_positions(rows["doubtful_starts"])
    ends = _pack_row_positions(rows["doubtful_ends"])
    runs = concat_ranges(starts, ends - starts)
    is_open = _has_uncovered_words(rows, runs, runs + rule.min_words)

    data, byte_offsets = flatten_bytes(rows["shingles"])
    hashes = window_hashes(
        np.frombuffer(data.tobytes(), "<u8"), rule.run_shingles
    ).view(np.int64)
    offsets = byte_offsets[:-1] // 8 - rows["origin"].to_numpy()
    return (
        rows["doc_id"].take(runs >> 32),
        runs & _POSITION_MASK,
        hashes[offsets[runs >> 32] + (runs & _POSITION_MASK)],
        is_open,
    )


def pair_windows(rows: pa.RecordBatch, rule: PassageRule) -> Columns:
    """Pair overlapping shared `windows` so that any two runs sharing enough min-hashes have a pair in common.

    Among any k min-hashes, two are equal modulo k - 1, so only windows in the same bucket are paired.
    A pair is unresolved (`is_open`) if one of its runs is not yet covered by a match but lies in enough
    windows shared with earlier documents.
    """
    row_indices = lengths_to_row_indices(
        pc.list_value_length(rows["windows"]).to_numpy()
    )
    min_hash, start, end, is_later = _flatten_struct_fields(rows["windows"])
    n_buckets = max(rule.min_agreements - 1, 1)
    bucket_keys = (row_indices * n_buckets + (min_hash >> 1) % n_buckets) << 32
    left = right = order = np.argsort(bucket_keys | start)
    if rule.min_agreements > 1:
        next_indices = np.arange(len(order)) + 1
        n_overlaps = (
            np.searchsorted((bucket_keys | start)[order], (bucket_keys | end)[order])
            - next_indices
        )
        left = order[lengths_to_row_indices(n_overlaps)]
        right = order[concat_ranges(next_indices, n_overlaps)]
    start = row_indices << 32 | start
    end = row_indices << 32 | end
    starts = start[right]
    ends = np.minimum(end[left], end[right])

    covered_starts, covered_ends = find_covered_intervals(
        start[is_later], end[is_later], rule.min_agreements
    )
    runs = concat_ranges(covered_starts, covered_ends - covered_starts)
    runs = runs[_has_uncovered_words(rows, runs, runs + rule.min_words)]
    is_open = (
        is_later[left]
        & is_later[right]
        & (np.searchsorted(runs, starts) < np.searchsorted(runs, ends))
    )

    covered_starts, covered_ends = find_covered_intervals(
        start, end, rule.min_agreements
    )
    has_min_coverage = np.searchsorted(covered_starts, ends) > np.searchsorted(
        covered_ends, starts, "right"
    )
    doc_ids = rows["doc_id"].to_numpy()[row_indices[left]]
    pair_hashes = min_hash[left] + min_hash[right]
    return [
        column[has_min_coverage]
        for column in (
            doc_ids,
            pair_hashes,
            starts & _POSITION_MASK,
            ends & _POSITION_MASK,
            is_open,
        )
    ]


def merge_spans(rows: pa.RecordBatch) -> Columns:
    """Merge each document's overlapping or adjacent intervals, separately for all runs and for unresolved runs."""
    columns = [rows["doc_id"]]
    for starts_col, ends_col in (("starts", "ends"), ("open_starts", "open_ends")):
        for positions in find_covered_intervals(
            _pack_row_positions(rows[starts_col]), _pack_row_positions(rows[ends_col])
        ):
            offsets = np.searchsorted(positions >> 32, np.arange(rows.num_rows + 1))
            columns.append(
                pa.ListArray.from_arrays(
                    offsets, (positions & _POSITION_MASK).astype(np.int32)
                )
            )
    return columns


def list_shingles(rows: pa.RecordBatch, rule: PassageRule) -> Columns:
    """Return the position and hash of each shingle in the runs from `starts` to `ends`.

    Also returns the minimum distinct shingle count of the runs containing it, whether it is the first
    in a chain of nearby repeats, and whether it belongs to a run from `open_starts` to `open_ends`.
    """
    width = rule.run_shingles

    def get_shingle_positions(starts_col: str, ends_col: str) -> np.ndarray:
        starts, ends = find_covered_intervals(
            _pack_row_positions(rows[starts_col]),
            _pack_row_positions(rows[ends_col]) + width - 1,
        )
        return concat_ranges(starts, ends - starts)

    positions = get_shingle_positions("starts", "ends")
    shingles, counts = split_words(pc.ascii_lower(rows["text"])).shingle_hashes(
        rule.shingle_words
    )
    shingles = shingles.view(np.int64)[
        lengths_to_offsets(counts)[positions >> 32] + (positions & _POSITION_MASK)
    ]

    runs = _find_contiguous_runs(positions, width)
    n_distinct = np.full(len(positions) + width - 1, width)
    n_distinct[runs + width - 1] = _count_distinct_in_windows(shingles, width)[runs]
    is_open = np.zeros(len(positions), bool)
    is_open[
        np.searchsorted(positions, get_shingle_positions("open_starts", "open_ends"))
    ] = True
    min_distinct = sliding_reduce(np.minimum, n_distinct, width)
    is_chain_start = _find_repeat_chain_starts(positions, shingles, width) == np.arange(
        len(positions)
    )
    return (
        rows["doc_id"].take(positions >> 32),
        positions & _POSITION_MASK,
        shingles,
        min_distinct,
        is_chain_start,
        is_open,
    )


def probing_shingles(
    rows: pa.RecordBatch, rule: PassageRule, tried: int, few: int
) -> Columns:
    """Select the rarest shingles of the runs in `places` that could still remove words, with those runs' intervals.

    Uses prefix filtering: a run that can still match without n of its shingles seen in earlier documents
    shares one of its n + 1 rarest with any match. A shingle with `n_holders` <= `tried` has had all its
    sources checked and is excluded. A run therefore stops probing once its rare shingles are exhausted,
    without being compared to every document that contains its common ones.

    Shingles with `n_holders` <= `few` are cheap, so they are probed even for a run just below the match
    threshold: the matching runs on either side of its edit may be adjacent and merge into one passage.
    """
    width, (local_positions, *fields) = rule.run_shingles, _flatten_struct_fields(
        rows["places"]
    )
    positions = (
        lengths_to_row_indices(pc.list_value_length(rows["places"]).to_numpy()) << 32
        | local_positions
    )
    order = np.argsort(positions)
    positions, shingles, frequencies, min_distinct = (
        column[order] for column in (positions, *fields)
    )
    in_earlier_doc = frequencies > 0
    is_pending = frequencies > tried

    shingle_indices = _find_contiguous_runs(positions, width)[:, None] + np.arange(
        width
    )
    is_distinct = (
        _positions_after_previous_occurrence(shingles)[shingle_indices]
        <= shingle_indices[:, :1]
    )
    loose_bound, tight_bound = _overlap_lower_bounds(
        is_distinct.sum(axis=1),
        np.where(is_distinct, min_distinct[shingle_indices], width),
        rule,
    )

    # Shingles inside matched passages may never have been probed, but can still extend a new passage.
    can_extend = is_pending | in_earlier_doc & ~_has_uncovered_words(
        rows, positions, positions + rule.shingle_words
    )
    n_pending, n_extending = (
        (is_distinct & mask[shingle_indices]).sum(axis=1)
        for mask in (is_pending, can_extend)
    )
    runs = positions[shingle_indices[:, 0]]

    def trim_intervals(
        mask: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        eligible = positions[mask]
        return (
            eligible[np.searchsorted(eligible, starts)],
            eligible[np.searchsorted(eligible, ends) - 1] + rule.shingle_words,
        )

    def find_candidate_runs(min_overlap: np.ndarray) -> np.ndarray:
        candidates = np.flatnonzero(n_extending >= min_overlap)
        starts, ends = find_covered_intervals(
            runs[candidates], runs[candidates] + width
        )
        trimmed_starts, trimmed_ends = trim_intervals(can_extend, starts, ends)
        is_long_enough = (trimmed_ends - trimmed_starts >= rule.min_words)[
            np.searchsorted(starts, runs[candidates], "right") - 1
        ]
        candidates = candidates[is_long_enough & (n_pending >= min_overlap)[candidates]]
        return candidates[
            _has_uncovered_words(
                rows,
                *trim_intervals(is_pending, runs[candidates], runs[candidates] + width),
            )
        ]

    pending_frequencies = np.where(
        is_distinct & is_pending[shingle_indices], frequencies[shingle_indices], np.inf
    )
    active_runs = find_candidate_runs(tight_bound)
    max_frequency = np.zeros(len(runs))
    max_frequency[find_candidate_runs(loose_bound)] = few
    prefix_cutoff = np.sort(pending_frequencies[active_runs], axis=1)[
        np.arange(len(active_runs)), (n_pending - tight_bound)[active_runs]
    ]
    max_frequency[active_runs] = np.maximum(prefix_cutoff, few)
    run_indices, offsets = np.nonzero(pending_frequencies <= max_frequency[:, None])
    probes, probe_ids = np.unique(
        _find_repeat_chain_starts(positions, shingles, width)[
            shingle_indices[run_indices, offsets]
        ],
        return_inverse=True,
    )
    starts, ends, runs = (
        np.full(len(probes), _POSITION_MASK),
        np.zeros(len(probes), np.int64),
        runs[run_indices] & _POSITION_MASK,
    )
    np.minimum.at(starts, probe_ids, runs)
    np.maximum.at(ends, probe_ids, runs + 1)
    centres = positions[probes]
    return (
        rows["doc_id"].take(centres >> 32),
        shingles[probes],
        starts,
        ends,
        centres & _POSITION_MASK,
        frequencies[probes],
    )


def cut_passages(rows: pa.RecordBatch) -> Columns:
    """Remove words `starts` to `ends` and their trailing whitespace from each `text`, and report the removed ranges."""
    data, byte_offsets = flatten_bytes(rows["text"])
    word_starts, _, row_offsets = word_offsets(rows["text"])
    starts, ends = find_covered_intervals(
        _pack_row_positions(rows["starts"]), _pack_row_positions(rows["ends"])
    )
    row_indices, starts, ends = (
        starts >> 32,
        starts & _POSITION_MASK,
        ends & _POSITION_MASK,
    )

    byte_starts = word_starts[row_offsets[row_indices] + starts]
    byte_ends = np.minimum(
        np.append(word_starts, len(data))[row_offsets[row_indices] + ends],
        byte_offsets[row_indices + 1],
    )
    n_removed_bytes, n_removed_words = (
        np.bincount(row_indices, sizes, rows.num_rows).astype(np.int64)
        for sizes in (byte_ends - byte_starts, ends - starts)
    )
    remaining_bytes = np.delete(
        data, concat_ranges(byte_starts, byte_ends - byte_starts)
    )
    buffers = map(
        pa.py_buffer,
        (byte_offsets - lengths_to_offsets(n_removed_bytes), remaining_bytes),
    )
    removed_spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return (
        rows["doc_id"],
        rows["is_source"].fill_null(False),
        np.diff(row_offsets),
        n_removed_words,
        pa.ListArray.from_arrays(
            np.searchsorted(row_indices, np.arange(rows.num_rows + 1)), removed_spans
        ),
        pa.LargeStringArray.from_buffers(rows.num_rows, *buffers),
    )


def _pack_row_positions(positions: pa.ListArray) -> np.ndarray:
    return (
        lengths_to_row_indices(pc.list_value_length(positions).fill_null(0).to_numpy())
        << 32
        | positions.flatten().to_numpy()
    )


def _has_uncovered_words(
    rows: pa.RecordBatch, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return whether each interval contains a word outside its row's matched passages."""
    match_starts, match_ends = find_covered_intervals(
        _pack_row_positions(rows["starts"]), _pack_row_positions(rows["ends"])
    )
    return (
        np.append(0, match_ends)[np.searchsorted(match_starts, starts, "right")] < ends
    )


def _flatten_struct_fields(struct_lists: pa.ListArray) -> list[np.ndarray]:
    return [
        column.to_numpy(zero_copy_only=False)
        for column in struct_lists.flatten().flatten()
    ]


def _find_contiguous_runs(positions: np.ndarray, width: int) -> np.ndarray:
    """Return the indices in the sorted `positions` at which `width` consecutive positions start."""
    last_positions = positions[width - 1 :]
    return np.flatnonzero(
        last_positions - positions[: len(last_positions)] == width - 1
    )


def _find_repeat_chain_starts(
    positions: np.ndarray, shingles: np.ndarray, width: int
) -> np.ndarray:
    """For each shingle, return the index of the first occurrence in its chain of repeats less than `width` apart."""
    order = np.argsort(shingles, kind="stable")
    chain_starts = np.empty(len(positions), np.int64)
    is_chain_start = np.ones(len(positions), bool)
    is_chain_start[1:] = (np.diff(shingles[order]) != 0) | (
        np.diff(positions[order]) >= width
    )
    chain_starts[order] = order[is_chain_start][np.cumsum(is_chain_start) - 1]
    return chain_starts


def _overlap_lower_bounds(
    sizes: np.ndarray, min_distinct: np.ndarray, rule: PassageRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return a loose and a tight lower bound on how many of its `sizes` distinct shingles each run shares with any match.

    The tight bound also uses the fact that the other run's size is at least the `min_distinct` of every shared shingle.
    """
    loose_bound = np.clip(-(-rule.percent * sizes // 100), 1, sizes)
    other_sizes = np.maximum(
        np.sort(min_distinct, axis=1)[np.arange(len(sizes)), loose_bound - 1],
        loose_bound,
    )
    return loose_bound, np.maximum(
        -(-rule.percent * (sizes + other_sizes) // (100 + rule.percent)), loose_bound
    )


def _positions_after_previous_occurrence(values: np.ndarray) -> np.ndarray:
    """For each value, return the position just after its previous occurrence, or 0 if there is none."""
    order = np.argsort(values, kind="stable")
    is_repeat = values[order[1:]] == values[order[:-1]]
    after_previous = np.zeros(len(values), np.int64)
    after_previous[order[1:][is_repeat]] = order[:-1][is_repeat] + 1
    return after_previous


def _count_distinct_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Count the distinct values in the sliding window of size `width` starting at each position."""
    positions = np.arange(len(values))
    first_window_starts = np.maximum(
        _positions_after_previous_occurrence(values), positions - width + 1
    )
    return (
        np.cumsum(np.bincount(first_window_starts, minlength=len(values))) - positions
    )
