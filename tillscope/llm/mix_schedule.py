"""Deterministic, seeded assignment of source blocks to the slots of a mix.

Each shard can be computed independently, so a retried task samples the same blocks.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from tillscope.functions.hashing import hash_integers
from tillscope.llm.arrays import lengths_to_row_indices, concat_ranges

_FEISTEL_ROUNDS = 6


def compute_capped_targets[K](
    sizes: Mapping[K, int], weights: Mapping[K, float], total: float, max_epochs: float
) -> dict[K, float]:
    """Allocate `total` by weight, capping each source at `max_epochs` times its size and redistributing the excess.

    Sources without a weight get a target of 0. If every source is capped, the targets sum to less than `total`.
    """
    shares = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    targets = dict.fromkeys(sizes, 0.0)
    remaining = Fraction(total)
    remaining_weight = sum(shares.values())
    for source in sorted(shares, key=lambda source: sizes[source] / shares[source]):
        target = min(
            remaining * shares[source] / remaining_weight,
            Fraction(max_epochs) * sizes[source],
        )
        targets[source], remaining, remaining_weight = (
            float(target),
            remaining - target,
            remaining_weight - shares[source],
        )
    return targets


@dataclass(frozen=True)
class Schedule:
    """A block schedule that samples exactly `quotas[s]` words from source `s` of size `sizes[s]`.

    Sources are sampled in epochs. Each epoch visits the full blocks in its own shuffled order, followed by
    the trailing partial block, so no block repeats until all the others have been used.
    """

    sizes: np.ndarray
    quotas: np.ndarray
    block_words: int
    shard_blocks: int
    seed: int

    @property
    def blocks(self) -> np.ndarray:
        """The number of blocks in each source."""
        return -(-self.sizes // self.block_words)

    @property
    def draws(self) -> np.ndarray:
        """The number of slots that each source fills."""
        epochs, remainder = np.divmod(self.quotas, np.maximum(self.sizes, 1))
        return epochs * self.blocks - (-remainder // self.block_words)

    @property
    def shards(self) -> int:
        """The number of shards. Only the last one may be partial."""
        return -(-int(self.draws.sum()) // self.shard_blocks)

    def source_counts(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-source slot counts for this shard and for all preceding shards combined.

        Bisects the shard range, allocating the first half's slots with a multinomial sample at each step. This
        takes a logarithmic number of steps, and the counts across all shards meet the quotas exactly.
        """
        low = 0
        high = self.shards
        counts = self.draws
        preceding_counts = np.zeros_like(self.sizes)
        while high - low > 1:
            middle = (low + high) // 2
            rng = np.random.default_rng([self.seed, low, high])
            left_counts = _sample_capped_multinomial(
                rng, (middle - low) * self.shard_blocks, counts
            )
            if shard < middle:
                high, counts = middle, left_counts
            else:
                low = middle
                counts = counts - left_counts
                preceding_counts = preceding_counts + left_counts
        return counts, preceding_counts

    def slots(self, shard: int) -> tuple[np.ndarray, ...]:
        """Return the shard, slot index, source, epoch, block and word limit for each slot in the shard."""
        counts, preceding_counts = self.source_counts(shard)
        sources = lengths_to_row_indices(counts)
        sizes = self.sizes[sources]
        epochs, positions = np.divmod(
            concat_ranges(preceding_counts, counts), self.blocks[sources]
        )

        blocks = positions.copy()
        full_blocks = sizes // self.block_words
        is_full = positions < full_blocks
        keys = hash_integers(
            hash_integers(sources, self.seed) + epochs.astype(np.uint64)
        )
        blocks[is_full] = permute(
            positions[is_full], full_blocks[is_full], keys[is_full]
        )

        word_limits = np.minimum(
            self.block_words,
            self.quotas[sources] - epochs * sizes - positions * self.block_words,
        )
        slot_indices = np.random.default_rng([self.seed, shard]).permutation(
            len(sources)
        )
        return (
            np.full(len(sources), shard),
            slot_indices,
            sources,
            epochs,
            blocks,
            word_limits,
        )


def permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through the pseudorandom permutation of `range(size)` selected by its key.

    Uses a Feistel network over the next power of four, cycle-walking until the result is in range.
    """
    half_bits = (np.frexp(sizes)[1].astype(np.uint64) + 1) // 2
    permuted = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - 1
        left = permuted[pending] >> bits
        right = permuted[pending] & mask
        for round_no in range(_FEISTEL_ROUNDS):
            left, right = (
                right,
                left ^ hash_integers(right ^ keys[pending], round_no) & mask,
            )
        permuted[pending] = left << bits | right
        pending = pending[permuted[pending] >= sizes[pending]]
    return permuted.astype(np.int64)


def _sample_capped_multinomial(
    rng: np.random.Generator, num_slots: int, capacities: np.ndarray
) -> np.ndarray:
    """Sample slot counts in proportion to `capacities`, resampling any slots that exceed a source's capacity."""
    remaining = capacities.copy()
    while num_slots:
        allocated = np.minimum(
            rng.multinomial(num_slots, remaining / remaining.sum()), remaining
        )
        remaining = remaining - allocated
        num_slots = num_slots - int(allocated.sum())
    return capacities - remaining
