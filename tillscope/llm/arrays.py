"""NumPy utilities for ragged arrays: variable-length rows stored contiguously in one flat array."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillscope.functions.hashing import hash_integers


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `start:start + length` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each row, or 0 for an empty row. `offsets` must span all of `values`."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def take_rows(
    values: np.ndarray, offsets: np.ndarray, row_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of the rows at `row_indices`, in that order."""
    selected = pa.ListArray.from_arrays(offsets, values).take(row_indices)
    return selected.values.to_numpy(), selected.offsets.to_numpy()


def sliding_reduce(
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
    values: np.ndarray,
    width: int,
) -> np.ndarray:
    """Reduce each sliding window of size `width` by combining two smaller windows that cover it and may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values


def factorize(values: np.ndarray | pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode `values`, returning the integer codes and the unique values."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def memoize_predicate(
    predicate: Callable[[int], bool], cache_size: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Vectorize `predicate` over non-negative keys, memoizing results in a direct-mapped cache of `cache_size` slots."""
    cached_keys = np.full(cache_size, -1, np.int64)
    cached_results = np.zeros(cache_size, bool)

    def evaluate(keys: np.ndarray) -> np.ndarray:
        slots = (hash_integers(keys) % cache_size).astype(np.int64)
        results = cached_results[slots]
        misses = np.flatnonzero(cached_keys[slots] != keys)
        codes, unique_keys = factorize(keys[misses])
        results[misses] = np.fromiter(
            map(predicate, unique_keys.to_numpy().tolist()), bool
        )[codes]
        cached_keys[slots[misses]] = keys[misses]
        inserted = misses[cached_keys[slots[misses]] == keys[misses]]
        cached_results[slots[inserted]] = results[inserted]
        return results

    return evaluate


def flatten_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and row offsets of a string or binary column, which must not contain nulls."""
    column = column.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and row offsets of a string column, which must not contain nulls."""
    joined = flatten_bytes(texts)[0].tobytes().decode()
    return np.frombuffer(joined.encode("utf-32-le"), "<u4"), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def find_covered_intervals(
    starts: np.ndarray, ends: np.ndarray, min_coverage: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximal intervals covered by at least `min_coverage` input intervals at every point. Ends are exclusive."""
    starts = np.sort(starts)[min_coverage - 1 :]
    ends = np.sort(ends)[: len(starts)]
    non_empty = starts < ends
    starts, ends = starts[non_empty], ends[non_empty]
    merge_indices = np.flatnonzero(starts[1:] <= ends[:-1])
    return np.delete(starts, merge_indices + 1), np.delete(ends, merge_indices)
