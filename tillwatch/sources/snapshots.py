"""Snapshots of job state between steps, stored as one immutable directory per step."""

from __future__ import annotations

import json
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillwatch.schemas import Schema
from tillwatch.sources.files import Location
from tillwatch.sources.inputs import empty_dataframe, read_parquet

_STEP_PREFIX = "step-"
_VALUES_FILE = "_values.json"


class Snapshot(NamedTuple):
    """The state after a step. Before the first step, ``step`` is None and the state is empty."""

    step: int | None
    folder: Location

    def rows(self, schema: Schema) -> DataFrame:
        """Return the tabular part of the state."""
        spark = self.folder.spark
        return (
            empty_dataframe(spark, schema)
            if self.step is None
            else read_parquet(spark, self.folder.uri, schema)
        )

    def values(self) -> dict:
        """Return the fixed-size, key-value part of the state."""
        return (
            {} if self.step is None else json.loads((self.folder / _VALUES_FILE).read())
        )


class Snapshots:
    """Stores per-step snapshots. A step retried after a failure reads the same state as its first attempt."""

    def __init__(self, spark: SparkSession, path: str):
        self._location = Location(spark, path)
        self._saved_here: list[Location] = []

    def latest(self, before: int | None = None) -> Snapshot:
        """Return the latest snapshot, optionally restricted to steps earlier than ``before``."""
        steps = (
            int(name.removeprefix(_STEP_PREFIX)) for name in self._location.names()
        )
        step = max(
            (step for step in steps if before is None or step < before), default=None
        )
        return Snapshot(step, self._location / f"{_STEP_PREFIX}{step}")

    def save(
        self, step: int, rows: DataFrame | None = None, values: dict | None = None
    ) -> None:
        """Save the state after a step. Of the snapshots written by this run, only the last two are retained."""

        def write_snapshot(staging: Location) -> None:
            if rows is not None:
                rows.write.parquet(staging.uri)
            (staging / _VALUES_FILE).write(json.dumps(values or {}).encode())

        snapshot_dir = self._location / f"{_STEP_PREFIX}{step}"
        if snapshot_dir.create_once(write_snapshot):
            self._saved_here.append(snapshot_dir)
        while len(self._saved_here) > 2:
            self._saved_here.pop(0).remove()
