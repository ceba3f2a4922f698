"""Versioned model storage and the model promotion log."""

from __future__ import annotations

import io
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.models.ensemble import Model
from tillwatch.schemas import MODEL_VERSIONS, SAVED_MODELS
from tillwatch.sources.tables import Table

# A model has at most 25 * 65,535 nodes, so any single model fits within this limit.
MAX_LOADED_NODES = 2_000_000


def get_latest_model(models_df: DataFrame) -> Model | None:
    """Return the latest checkpoint of the highest model version, or None if there are no models."""
    latest = models_df.orderBy(F.desc("version"), F.desc("amount_n")).limit(1).toArrow()
    return Model.from_row(latest, 0) if len(latest) else None


def iter_model_groups(
    models_df: DataFrame, max_nodes: int = MAX_LOADED_NODES
) -> Iterator[dict[int, Model]]:
    """Yield models in groups small enough to broadcast. The input must have one row per version."""
    groups: list[list[int]] = []
    remaining_capacity = 0
    for version, n_nodes in sorted(
        models_df.select("version", F.size("nodes")).collect()
    ):
        if n_nodes > remaining_capacity or not groups:
            groups.append([])
            remaining_capacity = max_nodes
        groups[-1].append(version)
        remaining_capacity -= n_nodes
    for versions in groups:
        table = models_df.filter(
            F.col("version").between(versions[0], versions[-1])
        ).toArrow()
        models = (Model.from_row(table, index) for index in range(len(table)))
        yield {model.version: model for model in models}


class ModelStore:
    """An append-only table of model checkpoints, partitioned by version.

    Each checkpoint is a single row and files are committed atomically, so readers never see a partially
    written model. A model that continues training is saved again under the same version.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = Table(spark, path, SAVED_MODELS, partition="version", bulk=True)

    def read(self) -> DataFrame:
        """Return all checkpoints of all versions."""
        return self._table.read()

    def highest_version(self, above: int | None = None) -> int | None:
        """Return the highest stored version, or None if there is none greater than ``above``. Opens no files."""
        versions = sorted(map(int, self._table.partitions()), reverse=True)
        candidates = (
            version for version in versions if above is None or version > above
        )
        return next(
            (
                version
                for version in candidates
                if (self._table.location / f"version={version}").names()
            ),
            None,
        )

    def newest(self) -> Model | None:
        """Return the active model: the latest checkpoint of the highest version."""
        max_version = self.highest_version()
        return get_latest_model(
            self.read()
            if max_version is None
            else self._table.read_partitions([max_version])
        )

    def add(self, models_df: DataFrame) -> None:
        """Insert the checkpoints that are not already in the store."""
        repartitioned_df = models_df.repartition(
            models_df.sparkSession.sparkContext.defaultParallelism, "version"
        )
        self._table.insert_new(repartitioned_df, ["amount_n", "saved_at"])

    def save(self, model: Model, saved_at: int) -> None:
        """Save one model as of ``saved_at`` (epoch microseconds). A deterministic file name avoids a table read."""
        saved_at_array = pa.array([saved_at], pa.timestamp("us", "UTC"))
        buffer = io.BytesIO()
        pq.write_table(
            model.to_row()
            .drop_columns("version")
            .append_column("saved_at", saved_at_array),
            buffer,
        )
        target = (
            self._table.location
            / f"version={model.version}/save-{model.amount_n}-{saved_at}.parquet"
        )
        target.create_once(lambda staging: staging.write(buffer.getvalue()))


def promotion_log_table(spark: SparkSession, path: str) -> Table:
    """Return the promotion log table, which has one row per model promotion."""
    return Table(spark, path, MODEL_VERSIONS, time="trained_at")
