"""Compact windows: one record for all subsequences that share a min-hash (Peng, Wang and Deng, 2023).

In the Cartesian tree of a hash sequence, each node is the minimum of the range its subtree spans.
Any subsequence of that range that includes the node therefore has the node's value as its min-hash.
Only nodes spanning at least `length` hashes are needed; a sequence of `n` hashes has about `2n / length`.
"""

from typing import NamedTuple

import numpy as np

from tillscope.llm.arrays import sliding_reduce

# Smaller than any hash, so no span crosses it.
SENTINEL = 0


class CompactWindows(NamedTuple):
    """Windows in which subsequences of `left..right` that overlap `centre..last_centre` have min-hash `value`.

    `centre` and `last_centre` differ only for a repeated minimum, whose occurrences are merged into one node.
    """

    value: np.ndarray
    left: np.ndarray
    centre: np.ndarray
    last_centre: np.ndarray
    right: np.ndarray

    def starts(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's half-open range of start offsets for subsequences of exactly `length` hashes."""
        first_start = np.maximum(self.left, self.centre - length + 1)
        return first_start, np.minimum(self.last_centre, self.right - length + 1) + 1


def build_compact_windows(hashes: np.ndarray, length: int) -> CompactWindows:
    """Build Cartesian trees pruned to spans of at least `length`. Each sequence needs a SENTINEL on both sides.

    The many smaller nodes are never built: a position is a node if it is the minimum of some sliding
    window of size `length`, and its span ends at the nearest smaller node on either side.
    """
    padding = np.full(length - 1, SENTINEL, hashes.dtype)
    minima = sliding_reduce(
        np.minimum, np.concatenate([padding, hashes, padding]), length
    )
    nodes = np.flatnonzero(sliding_reduce(np.maximum, minima, length) == hashes)
    is_boundary = hashes[nodes[1:]] != hashes[nodes[:-1]]
    starts = nodes[np.append(True, is_boundary)]
    ends = nodes[np.append(is_boundary, True)]

    values = hashes[starts]
    left = _find_previous_smaller(values)
    right = len(values) - 1 - _find_previous_smaller(values[::-1])[::-1]
    valid = values != SENTINEL
    return CompactWindows(
        values[valid],
        ends[left[valid]] + 1,
        starts[valid],
        ends[valid],
        starts[right[valid]] - 1,
    )


def _find_previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of the previous smaller value for each non-sentinel value, using pointer jumping."""
    previous = np.arange(len(values)) - 1
    pending = np.flatnonzero(values != SENTINEL)
    while len(pending := pending[values[previous[pending]] >= values[pending]]):
        previous[pending] = previous[previous[pending]]
    return previous
