"""Idempotent batch appends to a day-partitioned table. Cost scales with batch size rather than table size."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.jobs.compaction import (
    COMPACTION_MIN_FILES,
    compact_fragmented_partitions,
)
from tillwatch.sources.tables import Table


class IdempotentAppender:
    """Append batches to a table, skipping rows that earlier runs already stored.

    Assumes it is the table's only writer and that no row arrives twice within one run of a job or service.

    Rows are deduplicated against earlier runs by ``key``. A replayed row keeps its original timestamp, so rows newer
    than everything those runs stored skip the table lookup.

    Every ``compact_from_files`` batches, partitions with at least that many new files are compacted, except the latest.
    """

    def __init__(
        self,
        table: Table,
        key: Sequence[str],
        compact_from_files: int = COMPACTION_MIN_FILES,
    ):
        self._table = table
        self._key = key
        self._compact_from_files = compact_from_files
        self._n_batches = 0

    def add(self, batch_df: DataFrame) -> None:
        """Insert the rows of the batch that are not already in the table."""
        self._table.insert_new(
            batch_df, self._key, self._may_be_stored if self._n_batches else "true"
        )
        self._n_batches += 1
        if self._compact_from_files and self._n_batches % self._compact_from_files == 0:
            compact_fragmented_partitions(
                self._table,
                max(self._table.days(), default=0),
                self._compact_from_files,
            )

    @cached_property
    def _may_be_stored(self) -> Column:
        """Predicate for rows that may already be stored. Deferred to the second batch, so single-batch jobs skip it."""
        latest_day = list(self._table.days().values())[-1:]
        ts_micros = F.unix_micros(self._table.time)
        if not latest_day:
            return F.lit(False)
        (high_water_mark,) = (
            self._table.read_partitions(latest_day).agg(F.max(ts_micros)).first()
        )
        return F.coalesce(ts_micros <= F.lit(high_water_mark), F.lit(True))
