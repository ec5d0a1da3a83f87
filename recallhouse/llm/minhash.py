"""Compute MinHash signatures of shingle sets and link similar texts within a bounded block."""

from dataclasses import dataclass
from fractions import Fraction
from math import comb

import numpy as np
import pyarrow as pa

from recallhouse.llm.arrays import Ragged
from recallhouse.llm.words import GOLDEN_RATIO_64, mix64, shingle_sets

PERMUTATIONS = 128

# Each permutation is x -> a * x + b modulo 2**64, with a odd.
_FACTORS, _SHIFTS = (
    mix64(np.arange(1, 2 * PERMUTATIONS + 1, dtype=np.uint64)).reshape(2, -1, 1) | 1
)

# Sized so that a batch of shingles under all permutations fits in the CPU cache.
_SHINGLE_BATCH_SIZE = 512

_LONG_LIST_BATCH_SIZE = 16


def compute_signatures(sets: Ragged) -> np.ndarray:
    """Return each set's minimum under every permutation. Empty sets get the uint64 maximum."""
    signatures = np.full(
        (len(sets.lengths), PERMUTATIONS), np.iinfo(np.uint64).max, np.uint64
    )
    for signature, shingles in zip(signatures, sets.rows()):
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            permuted = _FACTORS * shingles[start : start + _SHINGLE_BATCH_SIZE]
            permuted += _SHIFTS
            np.minimum(signature, permuted.min(axis=1), out=signature)
    return signatures


@dataclass(frozen=True)
class LinkRule:
    """Two texts are linked if the Jaccard similarity of their shingle sets reaches ``similarity``.

    A signature yields one LSH key per ``band`` of coordinates. Only texts that collide in at least
    ``min_collisions`` keys are compared. That count is chosen so that a pair exactly at the
    similarity threshold has a false negative probability of at most ``miss``. The probability falls
    steeply for more similar pairs.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    band: int = 1
    miss: float = 2e-6

    def __post_init__(self):
        if (
            PERMUTATIONS % self.band
            or not 0 < self.similarity <= 1
            or self.shingle_words < 1
        ):
            raise ValueError(f"{self} is out of range")

    @property
    def n_keys(self) -> int:
        return PERMUTATIONS // self.band

    @property
    def min_collisions(self) -> int:
        n = self.n_keys
        collision_prob = self.similarity**self.band
        miss_prob = 0.0
        for count in range(n):
            miss_prob += (
                comb(n, count)
                * collision_prob**count
                * (1 - collision_prob) ** (n - count)
            )
            if miss_prob > self.miss:
                return max(count, 1)
        return n

    def keys(self, sets: Ragged) -> np.ndarray:
        """Return one LSH key per set and band, hashed from the band's index and values."""
        bands = compute_signatures(sets).reshape(-1, self.n_keys, self.band)
        keys = np.arange(self.n_keys, dtype=np.uint64)
        for coordinate in range(self.band):
            keys = mix64(keys * GOLDEN_RATIO_64 + bands[:, :, coordinate])
        return keys.view(np.int64)

    def link(self, texts: pa.Array, split: int = 0) -> np.ndarray:
        """Return the smallest index in each text's connected component. Texts must contain words.

        Pairs that are already connected are skipped. If ``split`` is given, pairs on the same side
        of that index are skipped too.
        """
        sets = shingle_sets(texts, self.shingle_words)
        counter = _CollisionCounter(self.keys(sets), self.min_collisions)
        bitsets = _shared_shingle_bits(sets)
        sizes = sets.lengths
        numerator, denominator = (
            Fraction(self.similarity).limit_denominator(10**6).as_integer_ratio()
        )
        roots = np.arange(len(texts))
        for probe in range(split or len(texts) - 1):
            start = split or probe + 1
            candidates = start + np.flatnonzero(roots[start:] != roots[probe])
            if len(candidates) and len(candidates := counter.enough(probe, candidates)):
                overlap = np.bitwise_count(bitsets[candidates] & bitsets[probe]).sum(
                    1, np.int64
                )
                linked = candidates[
                    denominator * overlap
                    >= numerator * (sizes[probe] + sizes[candidates] - overlap)
                ]
                if len(linked):
                    roots_to_merge = np.append(roots[linked], roots[probe])
                    roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
        return roots


class _CollisionCounter:
    """Counts the posting lists that texts share, merging short lists and skipping long ones.

    This is DivideSkip from Li, Lu and Lu, "Efficient merging and filtering algorithms for
    approximate string searches", 2008.
    """

    def __init__(self, keys: np.ndarray, min_collisions: int):
        _, list_ids, self._lengths = np.unique(
            keys, return_inverse=True, return_counts=True
        )
        self._lists = list_ids.reshape(keys.shape).T.astype(np.int32, "C")
        self._needed = min_collisions

    def enough(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return the ``candidates`` that have the required number of collisions with ``probe``."""
        probe_lists = self._lists[:, probe]
        pending = np.argsort(self._lengths[probe_lists])
        counts = np.zeros(len(candidates), np.int16)
        batch_size = len(probe_lists) - self._needed + 1
        while len(pending) and (counts < self._needed).any():
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = _LONG_LIST_BATCH_SIZE
            counts += (
                self._lists[batch].take(candidates, 1) == probe_lists[batch, None]
            ).sum(0, np.int16)
            can_qualify = counts + len(pending) >= self._needed
            candidates = candidates[can_qualify]
            counts = counts[can_qualify]
        return candidates


def _shared_shingle_bits(sets: Ragged) -> np.ndarray:
    """Encode each set as a bitset over the shingles that occur in at least two sets."""
    _, shingle_ids, doc_freq = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    is_shared = doc_freq > 1
    value_mask = is_shared[shingle_ids]
    bit_index = (np.cumsum(is_shared, dtype=np.uint64) - is_shared)[
        shingle_ids[value_mask]
    ]
    bitsets = np.zeros((len(sets.lengths), is_shared.sum() // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitsets,
        (sets.owners()[value_mask], bit_index >> 6),
        np.uint64(1) << (bit_index & 63),
    )
    return bitsets
