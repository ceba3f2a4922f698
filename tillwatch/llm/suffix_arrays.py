"""Tiered suffix arrays for a single shard, maintained with the logarithmic method (Bentley and Saxe, 1980)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np

from tillwatch.llm.arrays import (
    mark_group_starts,
    groups,
    overlapping_view,
    sort_strings,
    string_prefix_keys,
)


@dataclass(frozen=True)
class SuffixArray:
    """The start positions of a text's suffixes, in lexicographic order of the suffixes.

    Only matches of ``depth`` bytes matter, so suffixes are compared and deduplicated on their first ``depth`` bytes.
    """

    text: np.ndarray
    positions: np.ndarray
    depth: int

    @cached_property
    def heads(self) -> np.ndarray:
        """The prefix key of each suffix (its leading bytes as an integer), in sorted order."""
        return string_prefix_keys(self.text, self.positions, self.depth)

    def scan(self, newer: SuffixArray) -> tuple[np.ndarray, np.ndarray]:
        """Merge-scan both arrays and return the merged order and a mask of the ``newer`` suffixes that have a match.

        In the merged order, the suffixes of ``newer`` are indexed after this array's. Prefix keys are merged first,
        and the text is only read and compared for keys present in both arrays. Each match then directly follows its
        counterpart. Both merges use NumPy's stable sort, which merges two sorted runs in a single pass.
        """
        n_old = len(self.positions)
        prefix_keys = np.concatenate([self.heads, newer.heads])
        order = np.argsort(prefix_keys, kind="stable")
        starts, sizes = groups(mark_group_starts(prefix_keys[order]))
        is_shared = (order[starts] < n_old) & (order[starts + sizes - 1] >= n_old)
        tie_positions = np.flatnonzero(np.repeat(is_shared, sizes))

        tied = order[tie_positions]
        old_tied = tied[tied < n_old]
        new_tied = tied[tied >= n_old]
        strings = np.concatenate(
            [self._strings(old_tied), newer._strings(new_tied - n_old)]
        )
        tie_order = np.argsort(strings, kind="stable")
        order[tie_positions] = tied = np.concatenate([old_tied, new_tied])[tie_order]

        has_match = np.zeros(len(newer.positions), bool)
        has_match[tied[~mark_group_starts(strings.take(tie_order))] - n_old] = True
        return order, has_match

    def merge(self, newer: SuffixArray) -> SuffixArray:
        """Merge both arrays into a single suffix array over the concatenated texts."""
        positions = np.concatenate([self.positions, newer.positions + len(self.text)])[
            self.scan(newer)[0]
        ]
        return SuffixArray(
            np.concatenate([self.text, newer.text]), positions, self.depth
        )

    def _strings(self, ranks: np.ndarray) -> np.ndarray:
        return overlapping_view(self.text, f"S{self.depth}")[self.positions[ranks]]


def count_levels_to_merge(sizes: Sequence[int], new_size: int) -> int:
    """Return how many of the newest levels to merge into a new level.

    Levels are merged newest first, as long as each is at most 1.5 times the accumulated size. With equal-sized batches
    this behaves like a binary counter. Sizes decrease geometrically from the oldest level to the newest, so there are
    O(log n) levels and each suffix is merged O(log n) times.
    """
    n_to_merge = 0
    for size in reversed(sizes):
        if 2 * size > 3 * new_size:
            break
        new_size += size
        n_to_merge += 1
    return n_to_merge


@dataclass
class TieredSuffixArray:
    """Levels of suffix arrays, oldest first, that together hold each distinct string seen so far exactly once.

    ``stored`` levels were persisted by earlier jobs. They are searched, but the caller is responsible for merging them.
    """

    depth: int
    stored: Sequence[SuffixArray] = ()
    levels: list[SuffixArray] = field(default_factory=list)

    def add(
        self, text: np.ndarray, starts: np.ndarray, doc_ids: np.ndarray
    ) -> np.ndarray:
        """Index a batch of suffixes and return a mask of those that also occur in an earlier document.

        The batch's documents must come after all previously added documents.
        """
        self._merge_equal_levels()
        order, is_group_start = sort_strings(text, starts, self.depth)
        group_starts = np.flatnonzero(is_group_start)
        batch = SuffixArray(text, starts[order[group_starts]], self.depth)

        is_indexed = np.zeros(len(group_starts), bool)
        for level in (*self.stored, *self.levels):
            is_indexed |= level.scan(batch)[1]
        self.levels.append(SuffixArray(text, batch.positions[~is_indexed], self.depth))

        doc_ids = doc_ids[order]
        min_doc_ids = np.minimum.reduceat(doc_ids, group_starts)
        group_ids = np.cumsum(is_group_start) - 1
        is_repeated = np.empty(len(order), bool)
        is_repeated[order] = is_indexed[group_ids] | (doc_ids > min_doc_ids[group_ids])
        return is_repeated

    def _merge_equal_levels(self) -> None:
        """Merge similar-sized levels. Deferred until the next batch to avoid merges that are never searched."""
        sizes = [len(level.positions) for level in self.levels]
        for _ in range(count_levels_to_merge(sizes[:-1], sizes[-1]) if sizes else 0):
            newer = self.levels.pop()
            self.levels.append(self.levels.pop().merge(newer))
