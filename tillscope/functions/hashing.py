"""Repeatable pseudorandom numbers for arrays inside tasks."""

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
_GAMMA = 0x9E3779B97F4A7C15
_FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
_SECOND_MULTIPLIER = 0x94D049BB133111EB


def hash_integers(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each integer. Each seed gives another one-to-one function."""
    mixed = values.astype(np.uint64) + np.uint64((seed + 1) * _GAMMA % 2**64)
    mixed ^= mixed >> 30
    mixed *= np.uint64(_FIRST_MULTIPLIER)
    mixed ^= mixed >> 27
    mixed *= np.uint64(_SECOND_MULTIPLIER)
    mixed ^= mixed >> 31
    return mixed


def exponential_draws(
    tickets: np.ndarray, seed: int, *further_seeds: int
) -> np.ndarray:
    """A positive, exponentially distributed number for each ticket; with further seeds, the least of its numbers."""
    highest = hash_integers(tickets, seed)
    for other in further_seeds:
        np.maximum(highest, hash_integers(tickets, other), out=highest)
    return -np.log(((highest >> 12) + 0.5) / 2**52)
