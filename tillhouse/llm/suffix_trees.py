"""Per-task suffix sampling and suffix tree search for repeated passage detection.

The trees are sparse. Each window's anchor (minimizer) is the n-gram of ``anchor_words`` words with
the smallest hash, and only suffixes that start at an anchor become leaves. Identical windows have
the same anchor at the same offset, so no repeat is missed (Grabowski and Raniszewski, "Sampled
suffix array with minimizers", 2017). Hashes are only used to sample and partition suffixes;
repeats are confirmed by comparing the words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillhouse.llm.batches import TokenizedTexts, hash_ngrams, mark_run_starts

# A suffix record represents ``windows`` consecutive windows. The first starts at word ``start`` of
# the document, ``lead`` words before the suffix. The record is shuffled with the passage it covers.
SUFFIX_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("variant", "<i4"),
        ("start", "<i4"),
        ("anchor", "<u4"),
        ("lead", "u1"),
        ("windows", "u1"),
    ]
)


@dataclass(frozen=True)
class SuffixTree:
    """A compacted trie over rows of word ids, stored as two arrays.

    Attributes:
        leaves: Row indices in depth-first order.
        fork_depths: The longest common prefix (LCP) array: the depth at which each leaf branches
            from the previous leaf's path.
    """

    leaves: np.ndarray
    fork_depths: np.ndarray

    @classmethod
    def build(cls, rows: np.ndarray) -> SuffixTree:
        """Build a tree from the rows of a matrix."""
        leaves = np.argsort(rows.view(f"V{rows.shape[1] * rows.itemsize}").ravel())
        sorted_rows = rows[leaves]
        in_common_prefix = np.logical_and.accumulate(
            sorted_rows[1:] == sorted_rows[:-1], axis=1
        )
        return cls(leaves, np.append(0, in_common_prefix.sum(axis=1)))

    def nodes_at(self, depth: int) -> np.ndarray:
        """Return the id of each row's shallowest ancestor at ``depth`` or deeper."""
        node_ids = np.empty(len(self.leaves), np.int64)
        node_ids[self.leaves] = np.cumsum(self.fork_depths < depth)
        return node_ids


@dataclass(frozen=True)
class WindowConfig:
    """Window and anchor lengths, in words."""

    words: int
    anchor_words: int

    def anchor_runs(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each anchor's position, the start of its first window, and its window count."""
        keys = hash_ngrams(hashes, self.anchor_words) << 32
        keys |= np.arange(len(keys), dtype=np.uint64)
        n_covered = 1
        n_candidates = self.words - self.anchor_words + 1
        while n_covered < n_candidates:
            step = min(n_covered, n_candidates - n_covered)
            keys = np.minimum(keys[:-step], keys[step:])
            n_covered = n_covered + step

        text_ends = np.repeat(offsets[1:], np.diff(offsets))[: len(keys)]
        starts = np.flatnonzero(np.arange(len(keys)) + self.words <= text_ends)
        anchors = keys[starts].astype(np.uint32)
        runs = np.flatnonzero(mark_run_starts(anchors))
        return (
            anchors[runs].astype(np.int64),
            starts[runs],
            np.diff(runs, append=len(starts)),
        )

    def repeated_spans(self, suffixes: np.ndarray, passages: pa.Array) -> np.ndarray:
        """Return the suffixes in a subtree that have repeated windows, trimmed to those windows.

        Leaves under an internal node of depth ``d`` share ``d`` words. A second, backward tree
        checks whether they also share the preceding ``words - d`` words. If so, the match spans a
        full window and every occurrence after the earliest is a repeat. All windows of a suffix
        overlap, so including those between its first and last repeat adds no extra words.
        """
        order = np.lexsort((suffixes["start"] + suffixes["lead"], suffixes["doc_id"]))
        suffixes = suffixes[order]
        words = TokenizedTexts.of(passages.take(order))
        anchor_offsets = suffixes["lead"].astype(np.int64)
        n_windows = suffixes["windows"]
        ranks = np.cumsum(
            mark_run_starts(suffixes["doc_id"], suffixes["start"] + anchor_offsets)
        )

        word_ids = words.values.dictionary_encode().indices.to_numpy()
        anchors = words.offsets[:-1] + anchor_offsets
        max_lookback = self.words - self.anchor_words
        forward_tree = SuffixTree.build(
            _build_padded_rows(
                word_ids, anchors, 1, words.offsets[1:] - anchors, self.words
            )
        )
        backward_tree = SuffixTree.build(
            _build_padded_rows(
                word_ids, anchors - 1, -1, anchor_offsets, max(max_lookback, 1)
            )
        )

        first, last = np.full((2, len(suffixes)), -1)
        for lookback in range(max_lookback, -1, -1):
            candidates = np.flatnonzero(
                (anchor_offsets - n_windows < lookback) & (lookback <= anchor_offsets)
            )
            node_keys = forward_tree.nodes_at(
                self.words - lookback
            ) << 32 | backward_tree.nodes_at(lookback)
            _, earliest, inverse = np.unique(
                node_keys[candidates], return_index=True, return_inverse=True
            )
            repeats = candidates[
                ranks[candidates] > ranks[candidates[earliest[inverse]]]
            ]
            last[repeats] = anchor_offsets[repeats] - lookback
            first[repeats] = np.where(first[repeats] < 0, last[repeats], first[repeats])

        suffixes["start"] += first
        suffixes["windows"] = last - first + 1
        return suffixes[first >= 0]


def _build_padded_rows(
    word_ids: np.ndarray, starts: np.ndarray, step: int, lengths: np.ndarray, width: int
) -> np.ndarray:
    """Build a matrix whose row ``i`` has ``lengths[i]`` ids from ``starts[i]``, padded with -1."""
    rows = np.full((len(starts), width), -1, np.int32)
    for column in range(width):
        active_rows = np.flatnonzero(lengths > column)
        rows[active_rows, column] = word_ids[starts[active_rows] + step * column]
    return rows
