"""Executor-side shingling, MinHash signatures, and clustering of the documents within a tile."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np

from tidemill.llm.words import hash_ngrams

# Shingles are permuted in blocks of this size to keep the working set in the CPU cache.
_SHINGLE_BLOCK_SIZE = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """When two documents are near duplicates, and how sure the search is to find them.

    They are if the Jaccard similarity of their sets of `shingle_words`-word shingles reaches
    `threshold`. A pair right at the threshold escapes the signatures with probability `miss_rate`.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_coordinates: int = 128
    miss_rate: float = 1e-9
    seed: int = 0

    def min_collisions(self) -> int:
        """Return the highest number of matching coordinates we can require within `miss_rate`."""
        n, p = self.n_coordinates, self.threshold
        if not 0 < p <= 1:
            raise ValueError(f"the threshold must be above 0 and at most 1, not {p}")
        binomial_cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)
        )
        n_required = sum(probability <= self.miss_rate for probability in binomial_cdf)
        if not n_required:
            raise ValueError(f"{n} coordinates are too few for a threshold of {p}")
        return n_required


class MinHasher:
    """Computes MinHash signatures and compares texts according to a `SimilarityConfig`."""

    def __init__(self, similarity: SimilarityConfig):
        self.min_collisions = similarity.min_collisions()
        self._shingle_words = similarity.shingle_words
        self.threshold = Fraction(similarity.threshold).limit_denominator(1_000_000)
        rng = np.random.default_rng(similarity.seed)
        shape = (similarity.n_coordinates, 1)
        self._masks = rng.integers(2**32, size=shape, dtype=np.uint32)
        self._multipliers = rng.integers(2**32, size=shape, dtype=np.uint32) | 1

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted hashes of the text's distinct shingles.

        A text shorter than the shingle size yields one shingle. An empty text yields none.
        """
        words = text.lower().split()
        hashes = np.sort(
            hash_ngrams(words, max(1, min(self._shingle_words, len(words))))
        )
        return np.delete(hashes, np.flatnonzero(hashes[1:] == hashes[:-1]))

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature: the first shingle under each coordinate's permutation.

        Each value is the shingle's full 64-bit hash, so unrelated documents do not collide.
        """
        while len(shingles) > _SHINGLE_BLOCK_SIZE + len(self._masks):
            blocks = np.array_split(
                shingles, len(shingles) // (_SHINGLE_BLOCK_SIZE + len(self._masks))
            )
            shingles = np.concatenate([self._firsts(block) for block in blocks])
        return self._firsts(shingles).view(np.int64)

    def _firsts(self, shingles: np.ndarray) -> np.ndarray:
        ranks = (shingles >> np.uint64(32)).astype(np.uint32) ^ self._masks
        ranks *= self._multipliers
        return shingles[ranks.argmin(axis=1)]

    def link(
        self, texts: Sequence[bytes], prefixes: Sequence[list[int]], first_target: int
    ) -> list[int]:
        """Cluster the texts and label each with the smallest index in its connected component.

        The first `len(prefixes)` texts are probes. Each is compared with the texts after it, from
        index `first_target` onward. Collisions are counted on the probe's prefix coordinates first.
        Only candidates with a prefix collision are checked on the remaining coordinates, and only
        those with enough total collisions are verified against their full shingle sets. Pairs are
        pruned if they are already connected, or if too many of their shingles occur in no other
        text in `texts`.
        """
        shingle_sets = [self.shingles(text) for text in texts]
        signatures = np.stack(
            [self.signature(shingles) for shingles in shingle_sets], axis=1
        )
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        vocab, shingle_ids = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )
        shingle_sets, in_probe = np.split(shingle_ids, np.cumsum(sizes[:-1])), np.zeros(
            len(vocab), bool
        )
        doc_freq = np.bincount(
            np.concatenate(list(dict(zip(texts, shingle_sets)).values()))
        )
        max_overlap = np.array(
            [np.count_nonzero(doc_freq[shingles] > 1) for shingles in shingle_sets]
        )
        labels = np.arange(len(texts))

        for probe, prefix in enumerate(prefixes):
            start = max(probe + 1, first_target)
            overlap_bound = np.minimum(max_overlap[start:], max_overlap[probe])
            can_match = self._is_near(overlap_bound, sizes[start:] + sizes[probe])
            candidates = start + np.flatnonzero(
                can_match & (labels[start:] != labels[probe])
            )
            if candidates.size:
                candidates = self._colliding(signatures, probe, prefix, candidates)
            if not candidates.size:
                continue
            in_probe[shingle_sets[probe]] = True
            is_shared = in_probe[
                np.concatenate([shingle_sets[i] for i in candidates.tolist()])
            ]
            in_probe[shingle_sets[probe]] = False
            overlap = np.add.reduceat(
                is_shared, np.cumsum(sizes[candidates]) - sizes[candidates], dtype=int
            )
            is_match = self._is_near(overlap, sizes[candidates] + sizes[probe])
            if is_match.any():
                labels_to_merge = labels[np.append(candidates[is_match], probe)]
                labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
        return labels.tolist()

    def _is_near(self, overlap: np.ndarray, combined_sizes: np.ndarray) -> np.ndarray:
        numerator, denominator = self.threshold.as_integer_ratio()
        return overlap * denominator >= (combined_sizes - overlap) * numerator

    def _colliding(
        self,
        signatures: np.ndarray,
        probe: int,
        prefix: list[int],
        candidates: np.ndarray,
    ) -> np.ndarray:
        def count_collisions(
            coordinates: Sequence[int], text_indices: np.ndarray
        ) -> np.ndarray:
            return (
                signatures[np.ix_(coordinates, text_indices)]
                == signatures[coordinates, probe, None]
            ).sum(0)

        prefix_counts = count_collisions(prefix, candidates)
        candidates = candidates[prefix_counts > 0]
        prefix_counts = prefix_counts[prefix_counts > 0]
        suffix = np.delete(np.arange(len(signatures)), prefix)
        return candidates[
            prefix_counts + count_collisions(suffix, candidates) >= self.min_collisions
        ]
