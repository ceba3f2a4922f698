"""An ensemble model that combines half-space trees and amount deviation into a weighted anomaly score."""

from __future__ import annotations

from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa

from tillwatch.models.forest import FEATURES, Forest

FIRST_VERSION = 1

# The weights of the two components of the anomaly score.
TREE_WEIGHT = 0.7
DEVIATION_WEIGHT = 0.3

# The deviation score saturates at this many standard deviations from the mean amount.
DEVIATION_SATURATION = 10

# Events scoring above this are flagged when no controller adjusts the threshold.
FIXED_THRESHOLD = 0.7

Scores = TypeVar("Scores")
_SCALAR_FIELDS = ("version", "amount_n", "amount_mean", "amount_std")


def anomaly_score(tree_score: Scores, deviation_score: Scores) -> Scores:
    """Return the weighted sum of the two scores, given as Spark columns or arrays."""
    return TREE_WEIGHT * tree_score + DEVIATION_WEIGHT * deviation_score


@dataclass(frozen=True)
class Model:
    """One row of a model table, deserialized for scoring."""

    version: int
    amount_n: int
    amount_mean: float
    amount_std: float
    forest: Forest

    @classmethod
    def from_row(cls, table: pa.Table | pa.RecordBatch, index: int) -> Model:
        """Load one row of a model table."""
        scalars = (table[name][index].as_py() for name in _SCALAR_FIELDS)
        return cls(*scalars, Forest.from_nodes(table["nodes"][index].values))

    def to_row(self) -> pa.Table:
        """Serialize the model as a single-row table."""
        nodes = self.forest.to_nodes()
        scalars = {name: [getattr(self, name)] for name in _SCALAR_FIELDS}
        return pa.table(
            scalars | {"nodes": pa.ListArray.from_arrays([0, len(nodes)], nodes)}
        )

    def deviation_scores(self, features: np.ndarray) -> np.ndarray:
        """Score each amount's distance from the mean in [0, 1], or 0 if the training amounts had no variance."""
        if not self.amount_std > 0:
            return np.zeros(len(features))
        distance = np.abs(features[:, FEATURES.index("amount")] - self.amount_mean)
        return np.minimum(1, distance / (DEVIATION_SATURATION * self.amount_std))

    def n_correct(self, features: np.ndarray, labels: np.ndarray) -> int:
        """Count the rows where the model's prediction (1 or 0) matches the label."""
        predictions = (
            anomaly_score(self.forest.scores(features), self.deviation_scores(features))
            > FIXED_THRESHOLD
        )
        return int((predictions == labels).sum())
