"""Half-space trees (Tan, Ting and Liu, "Fast Anomaly Detection for Streaming Data", IJCAI 2011).

Splits are random and independent of the data; training only counts the rows that reach each node (its mass).
Every node covers a range of *slots*, the leaf positions below it in a complete tree. A row is therefore
represented by one slot per tree, and Spark can aggregate slot counts in any order.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

# Forest dimensions, the window size for online learning, and the random seed for the splits.
N_TREES = 25
TREE_HEIGHT = 15
WINDOW_ROWS = 250
SEED = 42

# The model features and their unscaled value ranges, around which the splits are sampled.
FEATURE_RANGES = {
    "amount": (0, 5_000),
    "amount_zscore": (-3, 5),
    "tx_velocity_ratio": (0, 7.5),
    "amount_vs_user_avg": (0, 20),
    "is_high_risk_merchant": (0, 1),
    "is_odd_hour": (0, 1),
    "location_match": (0, 1),
    "device_known": (0, 1),
    "risk_score_raw": (0, 5),
    "hour_of_day": (0, 23),
    "day_of_week": (0, 6),
}
FEATURES = tuple(FEATURE_RANGES)

N_SLOTS = N_TREES << TREE_HEIGHT
_LEAF = -1
_TRAVERSAL_BATCH_ROWS = 1_024

NODE_TYPE = pa.struct(
    {
        "tree": pa.int32(),
        "node": pa.int32(),
        "depth": pa.int32(),
        "feature": pa.string(),
        "split_at": pa.float64(),
        "mass": pa.int64(),
    }
)


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of feature vectors to a matrix with one row per vector."""
    combined = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return combined.flatten().to_numpy().reshape(-1, len(FEATURES))


class Forest:
    """Trees stored as node arrays, sorted by tree and node. Node ``n`` has children ``2n`` and ``2n + 1``."""

    def __init__(
        self,
        tree: np.ndarray,
        node: np.ndarray,
        feature: np.ndarray,
        split_at: np.ndarray,
        mass: np.ndarray,
    ):
        self.tree, self.node, self.mass = tree, node, mass
        self.depth = np.frexp(node)[1] - 1
        self.is_inner = feature != _LEAF
        self.first_slot = ((tree - 1) << TREE_HEIGHT) + (
            node << (TREE_HEIGHT - self.depth)
        )
        self.roots = np.flatnonzero(node == 1)
        # Leaves point to themselves, so traversal needs no termination check.
        node_key = (tree << (TREE_HEIGHT + 1)) + node
        self._left = np.where(
            self.is_inner,
            np.searchsorted(node_key, node_key + node),
            np.arange(len(node)),
        )
        self._feature = np.where(self.is_inner, feature, 0).astype(np.int8)
        self._split_at = np.where(self.is_inner, split_at, np.inf)

    @classmethod
    def from_nodes(cls, nodes: pa.StructArray) -> Forest:
        """Load the nodes of a saved model."""
        table = pa.Table.from_struct_array(nodes).sort_by(
            [("tree", "ascending"), ("node", "ascending")]
        )
        feature = np.array(
            [
                FEATURES.index(name) if name else _LEAF
                for name in table["feature"].to_pylist()
            ]
        )
        tree, node, split_at, mass = (
            table[name].to_numpy() for name in ("tree", "node", "split_at", "mass")
        )
        return cls(tree, node, feature, split_at, mass.astype(np.int64))

    def to_nodes(self) -> pa.StructArray:
        """Serialise the nodes to the saved model format."""
        is_leaf = ~self.is_inner
        feature = pa.array(FEATURES).take(pa.array(self._feature, mask=is_leaf))
        columns = [
            self.tree,
            self.node,
            self.depth,
            feature,
            pa.array(self._split_at, mask=is_leaf),
            self.mass,
        ]
        return pa.StructArray.from_arrays(columns, NODE_TYPE.names).cast(NODE_TYPE)

    def _leaves(self, rows: np.ndarray) -> np.ndarray:
        """Return the leaf index for each row and tree. Rows are processed in batches that fit the CPU cache."""
        leaves = np.empty((len(rows), len(self.roots)), np.intp)
        for offset in range(0, len(rows), _TRAVERSAL_BATCH_ROWS):
            values = rows[offset : offset + _TRAVERSAL_BATCH_ROWS].ravel()
            row_start = np.arange(0, len(values), len(FEATURES))[:, None]
            nodes = self.roots
            for _ in range(TREE_HEIGHT):
                nodes = self._left.take(nodes) + (
                    values.take(row_start + self._feature.take(nodes))
                    >= self._split_at.take(nodes)
                )
            leaves[offset : offset + _TRAVERSAL_BATCH_ROWS] = nodes
        return leaves

    def slots(self, rows: np.ndarray) -> np.ndarray:
        """Return the first slot of the leaf reached, for each row and tree."""
        return self.first_slot.take(self._leaves(rows))

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Return anomaly scores from 0 to 1, higher in low-mass regions. A forest with no mass returns 0."""
        total_mass = self.mass[self.roots].sum()
        if total_mass == 0:
            return np.zeros(len(rows))
        leaves = self._leaves(rows)
        return (
            1
            - np.ldexp(
                self.mass.take(leaves), self.depth.take(leaves) - TREE_HEIGHT
            ).sum(axis=1)
            / total_mass
        )

    def _descend(
        self, slots: np.ndarray, counts: np.ndarray, n_sets: int, n_rows: int
    ) -> Iterator[tuple]:
        """Traverse all trees breadth-first for several sets of ``n_rows`` rows, stopping at nodes with at most 10%.

        ``slots`` must be sorted, with those of set ``k`` offset by ``k * N_SLOTS``. Yields, for each level, the
        nodes visited, their first slots, their masses, and whether each node is terminal.
        """
        prefix_sums = np.concatenate([[0], np.cumsum(counts)])
        nodes = np.tile(self.roots, n_sets)
        set_offsets = np.repeat(np.arange(n_sets) * N_SLOTS, len(self.roots))
        while len(nodes):
            start = set_offsets + self.first_slot[nodes]
            end = start + (1 << (TREE_HEIGHT - self.depth[nodes]))
            mass = (
                prefix_sums[np.searchsorted(slots, end)]
                - prefix_sums[np.searchsorted(slots, start)]
            )
            should_expand = self.is_inner[nodes] & (10 * mass > n_rows)
            yield nodes, start, mass, ~should_expand
            nodes = (self._left[nodes[should_expand], None] + [0, 1]).ravel()
            set_offsets = np.repeat(set_offsets[should_expand], 2)

    def with_masses(self, slots: np.ndarray, counts: np.ndarray) -> Forest:
        """Return a forest with masses computed from slot counts, pruned at low-mass nodes."""
        order = np.argsort(slots)
        levels = self._descend(
            slots[order], counts[order], 1, counts.sum() // len(self.roots)
        )
        nodes, _, mass, is_terminal = map(np.concatenate, zip(*levels))
        order = np.argsort(nodes)
        nodes, feature = (
            nodes[order],
            np.where(is_terminal, _LEAF, self._feature[nodes])[order],
        )
        return Forest(
            self.tree[nodes],
            self.node[nodes],
            feature,
            self._split_at[nodes],
            mass[order],
        )

    def fitted(self, rows: np.ndarray) -> Forest:
        """Return a forest with masses fitted to one window of rows."""
        return self.with_masses(*np.unique(self.slots(rows), return_counts=True))

    def trimmed(self) -> Forest:
        """Return this forest pruned at low-mass nodes, using its existing masses."""
        is_nonempty_leaf = ~self.is_inner & (self.mass > 0)
        return self.with_masses(
            self.first_slot[is_nonempty_leaf], self.mass[is_nonempty_leaf]
        )

    def regrown(self) -> Forest:
        """Return the complete forest that this one was pruned from, so that training can use the full depth.

        A forest that was not generated from the default seed cannot be restored and is returned unchanged.
        """
        full_forest = seeded_forest()
        is_inner = self.is_inner
        full_indices = full_forest.roots[self.tree[is_inner]] + self.node[is_inner] - 1
        return (
            full_forest
            if np.array_equal(
                full_forest._split_at[full_indices], self._split_at[is_inner]
            )
            else self
        )

    def scores_by_window_before(self, rows: np.ndarray) -> np.ndarray:
        """Score each window of consecutive rows against the previous window's masses. The first window gets NaN."""
        scores = np.full(len(rows), np.nan)
        window_ids = np.arange(len(rows)) // WINDOW_ROWS
        if window_ids[-1]:
            slots = self.slots(rows) + (window_ids * N_SLOTS)[:, None]
            levels = self._descend(
                *np.unique(slots, return_counts=True), window_ids[-1], WINDOW_ROWS
            )
            nodes, first_slots, mass, is_terminal = map(np.concatenate, zip(*levels))
            leaves = np.flatnonzero(is_terminal)[np.argsort(first_slots[is_terminal])]
            density = np.ldexp(mass[leaves], self.depth[nodes[leaves]] - TREE_HEIGHT)
            leaf_idx = (
                np.searchsorted(
                    first_slots[leaves], slots[WINDOW_ROWS:] - N_SLOTS, side="right"
                )
                - 1
            )
            scores[WINDOW_ROWS:] = 1 - density[leaf_idx].sum(axis=1) / (
                N_TREES * WINDOW_ROWS
            )
        return scores


@cache
def seeded_forest(seed: int = SEED) -> Forest:
    """Build complete trees with zero mass. Tasks regenerate them from the seed, so they are never serialised.

    Each tree centres every feature's range on a random point, wide enough to cover the feature's typical
    values. Each node picks a random feature and bisects its remaining range.
    """
    rng = np.random.RandomState(seed)
    low, high = np.array(list(FEATURE_RANGES.values()), float).T
    n_nodes = (2 << TREE_HEIGHT) - 1
    feature = np.full((N_TREES, n_nodes), _LEAF, np.int8)
    split_at = np.zeros((N_TREES, n_nodes))
    for tree in range(N_TREES):
        centre = rng.uniform(low, high)[None]
        half_range = 2 * np.maximum(centre - low, high - centre)
        for depth in range(TREE_HEIGHT):
            width = 1 << depth
            split_idx = np.arange(width), rng.randint(len(FEATURES), size=width)
            feature[tree, width - 1 : 2 * width - 1] = split_idx[1]
            split_at[tree, width - 1 : 2 * width - 1] = centre[split_idx]
            if depth < TREE_HEIGHT - 1:
                half_range[split_idx] /= 2
                step = half_range[split_idx]
                centre = centre.repeat(2, axis=0)
                half_range = half_range.repeat(2, axis=0)
                centre[0::2][split_idx] -= step
                centre[1::2][split_idx] += step
    trees, nodes = np.indices(feature.shape, np.int32).reshape(2, -1)
    return Forest(
        trees,
        nodes + 1,
        feature.ravel(),
        split_at.ravel(),
        np.zeros(feature.size, np.int64),
    )
