"""Task-local kernels for the near-duplicate join: shingling, MinHash and exact Jaccard checks."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.batches import TokenizedTexts, mix64, hash_ngrams, mark_run_starts

N_TOKENS = 256

_SHINGLES_PER_STEP = 512
_COLUMNS_PER_STEP = 2048


@dataclass(frozen=True)
class ChosenPathSearch:
    """Similarity threshold and search parameters for chosen-path near-duplicate detection.

    Attributes:
        percent: Minimum Jaccard similarity, as a percentage, for two sets to match.
        shingle_words: Number of words per shingle. A shorter text becomes a single shingle.
        recall: Minimum probability that a pair exactly at the threshold is compared, even if it
            never reaches a small node. Recall is much higher for pairs in small nodes and for
            more similar pairs.
        depth: Number of levels per tree.
        small_node: Nodes with at most this many sets are not split further.
        block_shingles: Approximate number of shingles per task when processing a dense region.
        seed: Seed for the hash functions.
    """

    percent: int = 80
    shingle_words: int = 5
    recall: float = 0.99999
    depth: int = 4
    small_node: int = 10
    block_shingles: int = 500_000
    seed: int = 0

    def __post_init__(self) -> None:
        if not (30 <= self.percent <= 100 and 0 < self.recall < 1):
            raise ValueError(
                "percent must be from 30 to 100, and recall between 0 and 1."
            )

    def n_trees(self) -> int:
        """Return the minimum tree count whose miss rate is at most ``(1 - recall) / 2``."""
        match_pmf = _binomial_pmf(self.percent / 100)
        miss_prob = 1 - (np.arange(N_TOKENS + 1) / N_TOKENS) ** self.depth
        return next(
            n for n in count(1) if match_pmf @ miss_prob**n <= (1 - self.recall) / 2
        )

    def max_differing_bits(self) -> int:
        """Return the Hamming distance cutoff whose miss rate is at most ``(1 - recall) / 2``."""
        distance_cdf = _binomial_pmf((1 - self.percent / 100) / 2).cumsum()
        return int(np.searchsorted(distance_cdf, 1 - (1 - self.recall) / 2))

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each ASCII-lowercased text's distinct shingles as sorted 64-bit hashes."""
        words = TokenizedTexts.of(pc.ascii_lower(texts))
        hashes = words.hashes()
        shingles = hash_ngrams(hashes, self.shingle_words)
        for start, end in pairwise(words.offsets.tolist()):
            if end - start < self.shingle_words:
                yield hash_ngrams(hashes[start:end], max(end - start, 1))
            else:
                sorted_shingles = np.sort(
                    shingles[start : end - self.shingle_words + 1]
                )
                yield sorted_shingles[mark_run_starts(sorted_shingles)]

    def tokens(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """Compute a MinHash signature of ``N_TOKENS`` tokens for each set."""
        salts = self._random(N_TOKENS, stream=1)
        multipliers = salts.astype(np.uint32) | 1
        signatures = np.full((len(sets), N_TOKENS), 0xFFFFFFFF, np.uint32)
        for signature, shingles in zip(signatures, sets, strict=True):
            hashes = shingles.astype(np.uint32)[:, None]
            for start in range(0, len(hashes), _SHINGLES_PER_STEP):
                permuted = hashes[start : start + _SHINGLES_PER_STEP] * multipliers
                np.minimum(signature, permuted.min(axis=0), out=signature)
        return mix64(signatures + salts)

    def paths(self, signatures: np.ndarray, n_trees: int) -> np.ndarray:
        """Return the branch each set takes at each level of each tree.

        Each node uses a hash of its path to select the MinHash token it splits on. Two sets in a
        node therefore take the same branch with probability equal to their Jaccard similarity.
        """
        nodes = np.tile(self._random(n_trees, stream=2), (len(signatures), 1))
        branches = []
        for _ in range(self.depth):
            token_indices = (nodes % N_TOKENS).astype(np.int64)
            nodes = mix64(nodes ^ np.take_along_axis(signatures, token_indices, axis=1))
            branches.append((nodes >> 32).astype(np.int32))
        return np.stack(branches, axis=2)

    def spanning_links(
        self, ids: np.ndarray, sets: Sequence[np.ndarray], probe_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compare the sets at ``probe_indices`` against all sets by exact Jaccard similarity.

        Returns the ids that are connected to a smaller id, and the smallest id in each one's
        component. These edges preserve connectivity using fewer rows than there are sets.
        """
        sizes = np.array([len(shingles) for shingles in sets])
        overlaps = _intersection_sizes(sets, sizes, probe_indices)
        is_match = 100 * overlaps >= self.percent * (
            sizes[probe_indices, None] + sizes - overlaps
        )
        is_match[np.arange(len(probe_indices)), probe_indices] = True

        distinct_ids, labels = np.unique(ids, return_inverse=True)
        for neighbor_mask in is_match:
            merge_mask = np.zeros(len(distinct_ids), bool)
            merge_mask[labels[neighbor_mask]] = True
            labels[merge_mask[labels]] = merge_mask.argmax()
        is_non_root = distinct_ids[labels] != ids
        return ids[is_non_root], distinct_ids[labels[is_non_root]]

    def _random(self, size: int, stream: int) -> np.ndarray:
        return mix64(
            mix64(np.full(size, 4 * self.seed + stream, np.uint64))
            + np.uint64(range(size))
        )


def compute_one_bit_sketches(signatures: np.ndarray) -> np.ndarray:
    """Pack each token's lowest bit into 64-bit words. Unequal tokens collide half the time."""
    return np.packbits((signatures & 1).astype(bool), axis=1).view(np.int64)


def _binomial_pmf(p: float) -> np.ndarray:
    """Return the binomial PMF for ``N_TOKENS`` trials with success probability ``p``."""
    coefficients = np.array(
        [float(math.comb(N_TOKENS, k)) for k in range(N_TOKENS + 1)]
    )
    successes = np.arange(N_TOKENS + 1)
    return coefficients * p**successes * (1 - p) ** (N_TOKENS - successes)


def _intersection_sizes(
    sets: Sequence[np.ndarray], sizes: np.ndarray, probe_indices: np.ndarray
) -> np.ndarray:
    """Compute intersection sizes as an incidence matrix product over shared shingles only."""
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    is_run_start = mark_run_starts(shingles[order])
    is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
    set_indices = np.repeat(np.arange(len(sets)), sizes)[order[is_shared]]
    columns = np.cumsum(is_run_start[is_shared]) - 1

    overlaps = np.zeros((len(probe_indices), len(sets)), np.int64)
    batch_starts = np.flatnonzero(mark_run_starts(columns // _COLUMNS_PER_STEP))
    for start, end in pairwise([*batch_starts, len(columns)]):
        local_columns = columns[start:end] - columns[start]
        incidence = np.zeros((len(sets), local_columns[-1] + 1), np.float32)
        incidence[set_indices[start:end], local_columns] = 1
        overlaps += (incidence[probe_indices] @ incidence.T).astype(np.int64)
    return overlaps
