"""PartEnum signatures for a Jaccard threshold (Arasu, Ganti and Kaushik, 2006).

Within a band of set sizes, the threshold bounds the Hamming distance between two similar sets. The
element domain is hashed into groups of three partitions, and each pair of partitions in a group
yields a signature: a hash of the set's elements in that pair. One differing element changes at most
two signatures in its group, so it takes two to change all three. Each band has more groups than the
allowed distance can fully change, so similar sets always share a signature.

A pair is compared in the band of its smaller set. Each set therefore emits signatures for its own
band and, if it is small enough to have matches there, for the band below (`visiting=True`).
"""

import math
from fractions import Fraction

import numpy as np

from questlens.llm.batches import mix64, lengths_to_offsets, positions_within_runs

_PARTITIONS_PER_GROUP = 3
_BAND_RATIO = Fraction(3, 2)
_MAX_SET_SIZE = 2**31

# Extra groups beyond the required minimum let a set skip its most frequent signatures.
_SPARE_SHARE, _SPARE_GROUPS = 0.15, 2


class PartEnum:
    """Size bands and signature generation for a given Jaccard threshold."""

    def __init__(self, threshold: float):
        self.threshold = Fraction(threshold).limit_denominator(10_000)
        if not 0 < self.threshold <= 1:
            raise ValueError("The similarity threshold must be above 0 and at most 1.")
        upper_bounds = [0, 4]
        while upper_bounds[-1] < _MAX_SET_SIZE:
            upper_bounds.append(
                math.ceil(upper_bounds[-1] * max(_BAND_RATIO, 1 / self.threshold))
            )
        self._tops = np.array(upper_bounds)
        min_groups = (
            self._max_differences(self._tops, self._largest_partner(self._tops)) + 1
        ) / 2
        self._groups = (
            np.ceil(min_groups * (1 + _SPARE_SHARE)).astype(np.int64) + _SPARE_GROUPS
        )

    def is_similar(self, overlap, size, other_size):
        """Check whether sets sharing `overlap` elements meet the threshold (arrays or Columns)."""
        union_size = size + other_size - overlap
        return (
            overlap * self.threshold.denominator
            >= union_size * self.threshold.numerator
        )

    def least_agreement(self, sizes: np.ndarray, visiting: bool) -> np.ndarray:
        """Return each set's minimum agreement with any match in its own or the lower band.

        A group adds 2 to the agreement if all its signatures are shared, and 1 if only some are.
        """
        bands = np.maximum(np.searchsorted(self._tops, sizes) - visiting, 0)
        max_match_sizes = (
            self._tops[bands] if visiting else self._largest_partner(sizes)
        )
        return 2 * self._groups[bands] - self._max_differences(sizes, max_match_sizes)

    def sign(
        self, elements: np.ndarray, sizes: np.ndarray, visiting: bool
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the signatures of flattened hash sets, with each one's set and group index."""
        bands = np.maximum(np.searchsorted(self._tops, sizes) - visiting, 0)
        eligible = (sizes > 0) & (sizes <= self._largest_partner(self._tops[bands]))
        elements = elements[np.repeat(eligible, sizes)]
        sizes = sizes[eligible]
        bands = bands[eligible]
        n_partitions = _PARTITIONS_PER_GROUP * self._groups[bands]
        offsets = lengths_to_offsets(n_partitions)

        partition = (elements >> 33).view(np.int64) * np.repeat(
            n_partitions, sizes
        ) >> 31
        sums = np.zeros(offsets[-1], np.uint64)
        np.add.at(sums, np.repeat(offsets[:-1], sizes) + partition, elements)
        sums = sums.reshape(-1, _PARTITIONS_PER_GROUP)
        pair_sums = (sum(sums.T)[:, None] - sums).ravel()

        excluded = positions_within_runs(n_partitions)
        subset_salt = mix64(
            (np.repeat(bands, n_partitions) << 40 | excluded).view(np.uint64)
        )
        set_indices = np.repeat(np.flatnonzero(eligible), n_partitions)
        return (
            mix64(pair_sums + subset_salt),
            set_indices,
            excluded // _PARTITIONS_PER_GROUP,
        )

    def _largest_partner(self, sizes: np.ndarray) -> np.ndarray:
        return sizes * self.threshold.denominator // self.threshold.numerator

    def _max_differences(
        self, sizes: np.ndarray, other_sizes: np.ndarray
    ) -> np.ndarray:
        ratio = (1 - self.threshold) / (1 + self.threshold)
        return (sizes + other_sizes) * ratio.numerator // ratio.denominator
