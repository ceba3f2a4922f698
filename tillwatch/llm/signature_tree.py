"""Jaccard similarity join over a bounded group of token sets, using signature trees and dual-tree traversal."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from tillwatch.llm.arrays import lengths_to_offsets, segment_ids, chunk_by_size

FAN_OUT = 4

# Batch size for node-pair comparisons, in 64-bit words.
_WORDS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class TreeLevel:
    """One level of a signature tree. Each node stores the OR of its sets' token bitmaps and their min and max size."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def __len__(self) -> int:
        return len(self.smallest)

    def take(self, indices: np.ndarray) -> TreeLevel:
        """Return the nodes at the given indices, in that order."""
        return TreeLevel(
            self.bitmaps[indices], self.smallest[indices], self.largest[indices]
        )

    def parents(self) -> TreeLevel:
        """Build the parent level by aggregating each group of ``FAN_OUT`` nodes."""
        group_starts = np.arange(0, len(self), FAN_OUT)
        return TreeLevel(
            np.bitwise_or.reduceat(self.bitmaps, group_starts),
            np.minimum.reduceat(self.smallest, group_starts),
            np.maximum.reduceat(self.largest, group_starts),
        )

    def could_link(self, other: TreeLevel, threshold: Fraction) -> np.ndarray:
        """Return a mask of the node pairs whose Jaccard upper bound meets the threshold. Exact for leaves."""
        n_shared_bits = np.bitwise_count(self.bitmaps & other.bitmaps).sum(
            axis=1, dtype=np.int64
        )
        overlap = np.minimum(n_shared_bits, np.minimum(self.largest, other.largest))
        union = (
            np.maximum(self.smallest, overlap)
            + np.maximum(other.smallest, overlap)
            - overlap
        )
        return overlap * threshold.denominator >= union * threshold.numerator


def find_similar_sets(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray] | None, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of all pairs of non-empty sets whose Jaccard similarity is at least ``threshold``.

    If ``right`` is None, self-join ``left`` and return each pair once.
    """
    leaves, order = _leaves([*left, *(right or ())])
    left_order = order[order < len(left)]
    right_order = left_order if right is None else order[order >= len(left)]
    levels = [(leaves.take(left_order), leaves.take(right_order))]
    while max(map(len, levels[-1])) > FAN_OUT:
        levels.append(tuple(level.parents() for level in levels[-1]))

    left_child, right_child = np.divmod(np.arange(FAN_OUT**2), FAN_OUT)
    i = j = np.zeros(1, np.int64)
    for left_level, right_level in reversed(levels):
        i = np.add.outer(FAN_OUT * i, left_child).ravel()
        j = np.add.outer(FAN_OUT * j, right_child).ravel()
        is_candidate = (
            (i < len(left_level))
            & (j < len(right_level))
            & ((i <= j) | (right is not None))
        )
        i, j = i[is_candidate], j[is_candidate]
        is_candidate = np.empty(len(i), bool)
        for chunk in chunk_by_size(
            np.full(len(i), leaves.bitmaps.shape[1]), _WORDS_PER_BATCH
        ):
            is_candidate[chunk] = left_level.take(i[chunk]).could_link(
                right_level.take(j[chunk]), threshold
            )
        i, j = i[is_candidate], j[is_candidate]
    if right is None:
        return left_order[i[i < j]], left_order[j[i < j]]
    return left_order[i], right_order[j] - len(left)


def _leaves(token_sets: Sequence[np.ndarray]) -> tuple[TreeLevel, np.ndarray]:
    """Build one leaf per set, plus a sort order that clusters similar leaves to keep parent bitmaps sparse.

    Only tokens that occur in at least two sets are assigned a bit, since the rest cannot contribute to an overlap.
    """
    sizes = np.fromiter(map(len, token_sets), np.int64)
    _, token_ids, counts = np.unique(
        np.concatenate(token_sets), return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    n_bits = int(is_shared.sum())
    bit_ids = np.where(is_shared, np.cumsum(is_shared) - 1, n_bits)[token_ids]
    min_bit_ids = np.minimum.reduceat(bit_ids, lengths_to_offsets(sizes)[:-1])

    leaf_ids = segment_ids(sizes)[bit_ids < n_bits]
    bit_ids = bit_ids[bit_ids < n_bits]
    bitmaps = np.zeros((len(token_sets), n_bits // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitmaps,
        (leaf_ids, bit_ids // 64),
        np.uint64(1) << (bit_ids % 64).astype(np.uint64),
    )
    return TreeLevel(bitmaps, sizes, sizes), np.lexsort([sizes, min_bit_ids])
