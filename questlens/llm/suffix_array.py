"""Suffix array search for all occurrences of many short patterns in a single text."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from questlens.llm.batches import positions_within_runs

_MAX_SYMBOL_SENTINEL = 0x10FFFF


def sort_suffixes(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes, sorted by at least their first `depth` symbols.

    Uses prefix doubling, except that each iteration packs as many ranks as fit into the sort key.
    """
    ranks = np.cumsum(np.bincount(symbols) > 0)[symbols]
    sorted_depth = 1
    while True:
        rank_bits = int(ranks.max()).bit_length()
        ranks_per_key = min(63 // rank_bits, -(-depth // sorted_depth))
        keys = np.zeros(len(symbols), np.int64)
        for index in range(ranks_per_key):
            shifted_ranks = ranks[index * sorted_depth :]
            keys <<= rank_bits
            keys[: len(shifted_ranks)] |= shifted_ranks
        suffix_array = np.argsort(keys)
        sorted_depth *= ranks_per_key
        if sorted_depth >= depth:
            return suffix_array
        ranks[suffix_array] = np.cumsum(np.diff(keys[suffix_array], prepend=-1) != 0)


def find_occurrences(
    symbols: np.ndarray, patterns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset of every match and the index of the matching row in `patterns`.

    Patterns are rows of positive uint32 symbols, padded with 0. Suffixes that begin with a
    pattern are contiguous in the suffix array, so two binary searches find them all.
    """
    depth = patterns.shape[1]
    suffix_array = sort_suffixes(symbols, depth)
    prefixes = sliding_window_view(np.pad(symbols.astype(np.uint32), (0, depth)), depth)

    def as_strings(rows: np.ndarray) -> np.ndarray:
        return np.ascontiguousarray(rows, np.uint32).view(f"U{depth}").ravel()

    def bisect_suffixes(bounds: np.ndarray, compare: np.ufunc) -> np.ndarray:
        bounds, counts = as_strings(bounds), np.zeros(len(bounds), np.int64)
        for bit in reversed(range(len(suffix_array).bit_length())):
            probes = np.minimum(counts + (1 << bit), len(suffix_array))
            counts = np.where(
                compare(as_strings(prefixes[suffix_array[probes - 1]]), bounds),
                probes,
                counts,
            )
        return counts

    is_present = np.bincount(np.append(symbols, 0), minlength=patterns.max() + 1) > 0
    pattern_indices = np.flatnonzero(is_present[patterns].all(axis=1))
    patterns = patterns[pattern_indices]
    lower_bounds = bisect_suffixes(patterns, np.less)
    has_match = (
        (prefixes[suffix_array.take(lower_bounds, mode="clip")] == patterns)
        | (patterns == 0)
    ).all(axis=1)
    lower_bounds = lower_bounds[has_match]
    patterns = patterns[has_match]
    upper_bounds = bisect_suffixes(
        np.where(patterns > 0, patterns, _MAX_SYMBOL_SENTINEL), np.less_equal
    )
    counts = upper_bounds - lower_bounds
    starts = suffix_array[
        np.repeat(lower_bounds, counts) + positions_within_runs(counts)
    ]
    return starts, np.repeat(pattern_indices[has_match], counts)
