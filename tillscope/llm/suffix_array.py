"""Find all occurrences of many short patterns in one text using a suffix array."""

import numpy as np

from tillscope.llm.arrays import lengths_to_row_indices, concat_ranges

# Three 21-bit symbols (the width of a code point) can be packed into one int64.
_HEAD_SYMBOLS, _SYMBOL_BITS = 3, 21


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix positions of an integer-encoded text, sorted by at least their first `depth` symbols.

    Uses prefix doubling: the keys of two halves are packed into one, and replaced by their ranks only
    when they would overflow. A suffix sorts before any longer suffix that it is a prefix of.
    """
    is_present = np.zeros(text.max(initial=0) + 1, bool)
    is_present[text] = True
    keys, prefix_len = np.cumsum(is_present)[text], 1
    while prefix_len < min(depth, len(text)):
        if keys.max() >= 1 << 31:
            keys = np.unique(keys, return_inverse=True)[1] + 1
        shifted_keys = np.append(keys[prefix_len:], np.zeros(prefix_len, np.int64))
        keys = keys * (keys.max() + 1) + shifted_keys
        prefix_len = 2 * prefix_len
    return np.argsort(keys)


def find_occurrences(
    text: np.ndarray, patterns: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and pattern index of every match. Pattern `i` is `patterns[offsets[i]:offsets[i + 1]]`.

    The search is vectorized across patterns: two binary searches find the suffix range for the first few
    symbols, and two more narrow it for each further symbol. Empty patterns never match.
    """
    lengths = np.diff(offsets)
    depth = lengths.max(initial=_HEAD_SYMBOLS)
    suffixes = build_suffix_array(text, depth)
    padded_text = np.append(text.astype(np.int32), np.full(depth, -1, np.int32))

    def find_lower_bound(
        symbols: np.ndarray, pos: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        while len(pending := np.flatnonzero(low < high)):
            mid = (low[pending] + high[pending]) // 2
            is_less = padded_text[suffixes[mid] + pos] < symbols[pending]
            low[pending[is_less]], high[pending[~is_less]] = (
                mid[is_less] + 1,
                mid[~is_less],
            )
        return low

    lows, highs = _find_prefix_ranges(padded_text, suffixes, patterns, offsets)
    for pos in range(_HEAD_SYMBOLS, depth):
        active = np.flatnonzero((lengths > pos) & (lows < highs))
        symbols = patterns[offsets[active] + pos].astype(np.int32)
        lows[active] = find_lower_bound(symbols, pos, lows[active], highs[active])
        highs[active] = find_lower_bound(symbols + 1, pos, lows[active], highs[active])
    return suffixes[concat_ranges(lows, highs - lows)], lengths_to_row_indices(
        highs - lows
    )


def _find_prefix_ranges(
    padded_text: np.ndarray,
    suffixes: np.ndarray,
    patterns: np.ndarray,
    offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the range of suffixes that match each pattern's prefix of up to _HEAD_SYMBOLS symbols."""
    lengths = np.diff(offsets)
    prefix_keys = np.zeros(len(suffixes), np.int64)
    min_keys = np.zeros(len(lengths), np.int64)
    for pos in range(_HEAD_SYMBOLS):
        prefix_keys = (
            prefix_keys << _SYMBOL_BITS | padded_text[pos : pos + len(suffixes)] + 1
        )
        min_keys <<= _SYMBOL_BITS
        min_keys[lengths > pos] += (
            patterns[offsets[:-1][lengths > pos] + pos].astype(np.int64) + 1
        )
    widths = (lengths > 0) << _SYMBOL_BITS * np.maximum(_HEAD_SYMBOLS - lengths, 0)
    return tuple(np.searchsorted(prefix_keys[suffixes], [min_keys, min_keys + widths]))
