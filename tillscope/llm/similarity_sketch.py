"""Fast similarity sketching (Dahlgaard, Knudsen and Thorup, 2017).

Each round hashes every element of a set to a sketch bin and a value, and each bin keeps the minimum
value from the earliest round that hit it. After as many rounds as there are bins, each further round
assigns all elements to one fixed bin, which guarantees that every bin is eventually filled.
A set is skipped once all its bins are filled, so the expected cost for `k` bins is `n + k * log(k)`.

Two sketches match in a bin with probability equal to the Jaccard similarity of the sets, and the
number of matches satisfies the same Chernoff bounds as independent MinHash values, even for tiny sets.
"""

import numpy as np

from tillscope.functions.hashing import hash_integers
from tillscope.llm.arrays import lengths_to_row_indices

EMPTY_BIN = np.iinfo(np.uint64).max


def sketch_sets(
    elements: np.ndarray, set_sizes: np.ndarray, num_bins: int
) -> np.ndarray:
    """Return one row of `num_bins` values per set of hashed elements. An empty set's row is all EMPTY_BIN."""
    sketches = np.full((len(set_sizes), num_bins), EMPTY_BIN)
    set_indices = lengths_to_row_indices(set_sizes)
    has_empty_bins = set_sizes > 0
    round_bits = (2 * num_bins).bit_length()
    for round_idx in range(2 * num_bins):
        if not len(elements):
            break
        hashes = hash_integers(elements, round_idx)
        bins = (
            (hashes % num_bins).astype(np.int64)
            if round_idx < num_bins
            else round_idx - num_bins
        )
        values = np.uint64(round_idx << (64 - round_bits)) | hashes >> round_bits
        np.minimum.at(sketches.reshape(-1), set_indices * num_bins + bins, values)
        has_empty_bins[has_empty_bins] = (
            sketches[has_empty_bins].max(axis=1) == EMPTY_BIN
        )
        is_active = has_empty_bins[set_indices]
        elements = elements[is_active]
        set_indices = set_indices[is_active]
    return sketches


def band_keys(sketches: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each sketch into equal-sized LSH bands and hash each band together with its index."""
    bands = sketches.reshape(len(sketches), num_bands, sketches.shape[1] // num_bands)
    keys = np.broadcast_to(np.arange(num_bands, dtype=np.uint64), bands.shape[:2])
    for row in range(bands.shape[2]):
        keys = hash_integers(keys) ^ bands[:, :, row]
    return keys.view(np.int64)
