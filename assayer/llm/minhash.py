"""MinHash signatures over word shingles, with sequential Bayesian candidate pruning.

Pruning uses BayesLSH-Lite (Satuluri and Parthasarathy, 2012).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

from assayer.llm.batches import hash_words, ngram_hashes

_SHINGLE_BATCH_SIZE = 256


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and operations for near-duplicate detection.

    Texts are near-duplicates if their shingle sets have a Jaccard similarity of at least ``percent``
    percent. A pair exactly at the threshold is missed if it shares no band
    (``band_miss_probability``) or is pruned (at most ``miss_probability``). False negatives are far
    less likely for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 75
    hashes: int = 256
    band_hashes: int = 5
    batch_hashes: int = 32
    miss_probability: float = 1e-6
    seed: int = 1

    @property
    def bands(self) -> int:
        return self.hashes // self.band_hashes

    @property
    def band_miss_probability(self) -> float:
        return (1 - (self.percent / 100) ** self.band_hashes) ** self.bands

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingles as sorted 64-bit hashes; a short text is one shingle."""
        hashes, offsets = hash_words(texts)
        shingles = ngram_hashes(hashes, self.shingle_words)
        for start, end in pairwise(offsets.tolist()):
            if end - start >= self.shingle_words:
                sorted_shingles = np.sort(
                    shingles[start : end - self.shingle_words + 1]
                )
                yield sorted_shingles[
                    np.append(True, sorted_shingles[1:] != sorted_shingles[:-1])
                ]
            else:
                yield ngram_hashes(hashes[start:end], max(end - start, 1))

    def signature(self, shingles: np.ndarray) -> bytes:
        """Compute the MinHash signature, folding each permutation's minimum into two bytes."""
        multipliers, increments = self._permutations
        values = shingles.astype(np.uint32)[:, None]
        min_hashes = np.full(self.hashes, 0xFFFFFFFF, np.uint32)
        for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
            permuted = values[start : start + _SHINGLE_BATCH_SIZE] * multipliers
            permuted += increments
            np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
        return (min_hashes ^ min_hashes >> 16).astype("<u2").tobytes()

    def are_similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check whether the exact Jaccard similarity of two shingle sets meets the threshold."""
        merged = np.sort(np.concatenate([left, right]), kind="stable")
        intersection_size = np.count_nonzero(merged[1:] == merged[:-1])
        return 100 * intersection_size >= self.percent * (
            len(merged) - intersection_size
        )

    def survivors(self, signatures: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """Return the pairs of row indices that pass pruning after every batch of hashes.

        Most dissimilar pairs are pruned in the first batch and are not compared further.
        """
        matches = np.zeros(len(pairs), np.int64)
        for batch, min_matches in self._pruning_bounds:
            values = signatures[:, batch]
            matches += np.count_nonzero(
                values[pairs[:, 0]] == values[pairs[:, 1]], axis=1
            )
            is_candidate = matches >= min_matches
            pairs = pairs[is_candidate]
            matches = matches[is_candidate]
            if not len(pairs):
                break
        return pairs

    def first_shared_band(
        self, signatures: np.ndarray, pairs: np.ndarray, band: int
    ) -> np.ndarray:
        """Keep pairs that share no band before ``band``, so each is compared in only one bucket."""
        for start in range(0, band * self.band_hashes, self.band_hashes):
            if not len(pairs):
                break
            values = signatures[:, start : start + self.band_hashes]
            pairs = pairs[(values[pairs[:, 0]] != values[pairs[:, 1]]).any(axis=1)]
        return pairs

    @cached_property
    def _permutations(self) -> tuple[np.ndarray, np.ndarray]:
        rng = np.random.RandomState(self.seed)
        multipliers, increments = rng.randint(0, 1 << 32, (2, self.hashes), np.uint32)
        return multipliers | 1, increments

    @cached_property
    def _pruning_bounds(self) -> list[tuple[slice, int]]:
        """Return each batch's slice and the minimum cumulative match count to avoid pruning.

        After m matches in n hashes, a uniform prior gives a Beta(m + 1, n - m + 1) posterior for the
        similarity, whose mass above t is P(Binomial(n + 1, t) <= m). The miss probability is split
        evenly across batches.
        """
        threshold, bounds = self.percent / 100, []
        starts = range(0, self.hashes, self.batch_hashes)
        for start, end in pairwise([*starts, self.hashes]):
            posteriors = accumulate(
                math.comb(end + 1, m) * threshold**m * (1 - threshold) ** (end + 1 - m)
                for m in range(end)
            )
            min_matches = sum(
                mass < self.miss_probability / len(starts) for mass in posteriors
            )
            bounds.append((slice(start, end), min_matches))
        return bounds
