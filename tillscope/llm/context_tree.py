"""Byte-level prediction by partial matching (PPM) with a static model.

Each byte is encoded in the longest context in which it was observed. Every longer known context costs an
escape, whose count is the number of distinct bytes in that context (Moffat's method C), and its bytes
are excluded from shorter contexts. Below order 0, the model falls back to a uniform distribution over
the remaining bytes, so the 256 probabilities sum to one in any context.

A gram is packed into an integer, with the current byte in the lowest 8 bits and the preceding bytes above it.
A tree node is a gram truncated to a context length, with that length stored in the highest 8 bits.
"""

import numpy as np

MAX_ORDER = 6
ORDER_SHIFT = 56


def gram_mask(order: int) -> int:
    """Return a bitmask covering one byte and `order` bytes of context."""
    return (1 << 8 * (order + 1)) - 1


def byte_grams(data: np.ndarray, bounds: np.ndarray, order: int) -> np.ndarray:
    """Return each byte's packed gram. Context before the start of a text is padded with 0xFF, unused in UTF-8."""
    padded = np.concatenate([np.zeros(8, np.uint8), data])
    grams = np.ndarray(len(data), ">i8", padded, offset=1, strides=(1,)) & gram_mask(
        order
    )
    for offset in range(order):
        positions = bounds[:-1] + offset
        grams[positions[positions < bounds[1:]]] |= gram_mask(order) ^ gram_mask(offset)
    return grams


class ContextTree:
    """PPM counts for one language. Each node's byte must also be present in all of its shorter contexts.

    `escapes` holds, per node, the number of distinct bytes in its context before pruning plus the pruned counts.
    """

    def __init__(
        self, nodes: np.ndarray, counts: np.ndarray, escapes: np.ndarray, order: int
    ) -> None:
        sort_indices = np.argsort(nodes)
        self.order = order
        self.nodes = nodes[sort_indices]
        self.counts = counts[sort_indices]
        self.contexts, starts, self.widths = np.unique(
            self.nodes >> 8, return_index=True, return_counts=True
        )
        self.totals = np.add.reduceat(self.counts, starts)
        self.escapes = escapes[sort_indices][starts]

        depths = np.maximum((self.nodes >> ORDER_SHIFT) - 1, 0)
        suffix_indices, _ = _search_sorted(
            self.nodes, depths << ORDER_SHIFT | self.nodes & gram_mask(depths)
        )
        self.excluded_below = np.add.reduceat(self.counts[suffix_indices], starts)

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Return the ideal arithmetic code length, in bits, of each gram's last byte."""
        bits = np.zeros(len(grams))
        pending = np.arange(len(grams))
        excluded = 0
        for depth in range(self.order, -1, -1):
            keys = depth << ORDER_SHIFT | grams[pending] & gram_mask(depth)
            context, context_found = _search_sorted(self.contexts, keys >> 8)
            node, node_found = _search_sorted(self.nodes, keys)
            total_counts = self.totals[context] - excluded + self.escapes[context]
            symbol_counts = np.where(
                node_found, self.counts[node], self.escapes[context]
            )
            bits[pending] += np.log2(
                np.where(context_found, total_counts / symbol_counts, 1)
            )
            pending = pending[~node_found]
            excluded = (context_found * self.excluded_below[context])[~node_found]
        bits[pending] += np.log2(256 - self.widths[0])
        return bits


def _search_sorted(
    sorted_values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(sorted_values, keys), len(sorted_values) - 1)
    return indices, sorted_values[indices] == keys
