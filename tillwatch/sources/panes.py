"""Time-limited state, stored as one pane per batch. Each pane is immutable and expires as a unit."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tillwatch.schemas import Schema, to_ddl
from tillwatch.sources.files import Location
from tillwatch.sources.inputs import conform_to_schema
from tillwatch.sources.snapshots import Snapshots

PANE_COLUMN = "pane"


class PaneStore:
    """Stores per-batch state panes. A batch retried after a failure sees the same panes as its first attempt."""

    def __init__(self, spark: SparkSession, path: str, schema: Schema):
        self._location = Location(spark, f"{path}/rows")
        self._schema = schema
        self._index = Snapshots(spark, f"{path}/open")
        self._written_here: set[int] = set()

    def open_before(self, batch_id: int) -> dict[int, int]:
        """Return the panes still open before a batch, mapped to their batch timestamps in epoch microseconds."""
        return {
            int(pane_id): ts
            for pane_id, ts in self._index.latest(before=batch_id).values().items()
        }

    def read(self, pane_ids: Iterable[int]) -> DataFrame:
        """Read the given panes, with the pane ID in the ``pane`` column. At least one pane is required."""
        reader = self._location.spark.read.schema(
            to_ddl(self._schema | {PANE_COLUMN: "bigint"})
        )
        return reader.option("basePath", self._location.uri).parquet(
            *(self._folder(pane_id).uri for pane_id in pane_ids)
        )

    def add(self, df: DataFrame, batch_id: int, open_panes: dict[int, int]) -> None:
        """Write a batch's pane and record the open panes. This run's panes are deleted one batch after they expire."""
        if self._folder(batch_id).create_once(
            lambda staging: conform_to_schema(df, self._schema).write.parquet(
                staging.uri
            )
        ):
            self._written_here.add(batch_id)
        self._index.save(batch_id, values=open_panes)
        for pane_id in (
            self._written_here - open_panes.keys() - self.open_before(batch_id).keys()
        ):
            self._folder(pane_id).remove()
            self._written_here.remove(pane_id)

    def _folder(self, pane_id: int) -> Location:
        return self._location / f"{PANE_COLUMN}={pane_id}"
