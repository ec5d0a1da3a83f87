"""Sliding-window SimHash fingerprints and an index for Hamming distance search."""

from collections.abc import Iterator

import numpy as np

from recallhouse.llm.arrays import batch_by_cost, lengths_to_offsets, expand_ranges

_BLOCKS = 4
_BLOCK_VALUES = 2**16


class SlidingSimHash:
    """Computes the SimHash of any window from per-bit prefix sums of the feature hashes.

    Several counters are packed into each machine word. They overflow into each other, but the
    difference of two rows is exact as long as the window is no longer than ``max_width``.
    """

    def __init__(self, features: np.ndarray, max_width: int):
        self._count_type = np.min_scalar_type(max_width)
        padded = np.append(np.uint64(0), features)
        bits = np.unpackbits(padded.view(np.uint8)).astype(self._count_type, copy=False)
        self._sums = bits.view(np.uint64).reshape(len(padded), -1)
        np.cumsum(self._sums, axis=0, out=self._sums)

    def fingerprints(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Return each window's fingerprint: the bits set in more than half of its features."""
        counts = self._sums.take(starts + width, 0) - self._sums.take(starts, 0)
        return np.packbits(counts.view(self._count_type) > width // 2).view(np.uint64)


class HammingIndex:
    """Finds all indexed fingerprints within Hamming distance ``radius`` of a query.

    Fingerprints are split into four blocks whose radii sum to ``radius - 3``. A pair that exceeds
    the radius of every block also exceeds ``radius`` overall, so there are no false negatives
    (Norouzi et al., "Fast search in Hamming space with multi-index hashing", 2012). Each
    fingerprint is indexed under all values within each block's radius, so a query needs only one
    lookup per block.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        values = np.arange(_BLOCK_VALUES, dtype=np.uint16)
        self._tables = []
        for block, block_values in enumerate(_split_blocks(fingerprints)[: radius + 1]):
            flip_masks = values[np.bitwise_count(values) <= (radius - block) // _BLOCKS]
            neighbors = (block_values[:, None] ^ flip_masks).ravel()
            entries = (np.argsort(neighbors, kind="stable") // len(flip_masks)).astype(
                np.int32
            )
            offsets = lengths_to_offsets(
                np.bincount(neighbors, minlength=_BLOCK_VALUES)
            ).astype(np.int32)
            self._tables.append((entries, offsets[:-1], np.diff(offsets)))

    def search(
        self, queries: np.ndarray, batch_size: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield matching query and fingerprint indices. A pair appears at most once per block."""
        for (entries, bucket_starts, bucket_sizes), values in zip(
            self._tables, _split_blocks(queries)
        ):
            starts = bucket_starts.take(values)
            sizes = bucket_sizes.take(values)
            for batch in batch_by_cost(sizes, batch_size):
                candidates = entries.take(expand_ranges(starts[batch], sizes[batch]))
                diff_bits = np.repeat(
                    queries[batch], sizes[batch]
                ) ^ self._fingerprints.take(candidates)
                matches = np.flatnonzero(np.bitwise_count(diff_bits) <= self._radius)
                if len(matches):
                    query_indices = batch.start + np.searchsorted(
                        np.cumsum(sizes[batch]), matches, "right"
                    )
                    yield query_indices, candidates[matches]


def _split_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _BLOCKS).T
