"""Partitioned Parquet tables with retryable, crash-safe writes."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Iterable, Sequence
from typing import TypeVar
from urllib.parse import unquote

import numpy as np
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch import schemas
from tillwatch.functions.clock import (
    SECONDS_PER_DAY,
    MICROS_PER_SECOND,
    timestamp_literal,
    utc_date,
)
from tillwatch.schemas import Schema, to_ddl
from tillwatch.sources.exchanges import PENDING, REPLACED, Exchange
from tillwatch.sources.files import Location
from tillwatch.sources.inputs import conform_to_schema, empty_dataframe, read_parquet

DAY_COLUMN = "event_date"

_MAX_TIMESTAMP = 2**63 - 1

Result = TypeVar("Result")


class Table:
    """A single-writer Parquet directory, partitioned by the UTC date of a timestamp column.

    A table without a timestamp passes one of its own columns as ``partition`` instead. Rows are rebalanced by default,
    so that a small partition gets one file per write. A ``bulk`` table skips that shuffle: it ingests whole streams,
    whose tasks are large enough to write their own files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        *,
        time: str = "ts",
        partition: str = DAY_COLUMN,
        file_order: Sequence[str] = (),
        bulk: bool = False,
    ):
        self.location = Location(spark, path)
        self.schema = schema | {partition: schema.get(partition, "date")}
        self.time = time
        self.file_order = file_order
        self._partition = partition
        self._bulk = bulk
        self._placed_here: set[str] = set()

    def read(self) -> DataFrame:
        """Read all rows, including the partition column. An interrupted swap is read as if it had completed."""
        spark = self.location.spark
        df = empty_dataframe(spark, self.schema)
        if self.location.names():
            df = read_parquet(spark, self.location.uri, self.schema)
        for staged_dir in self._unfinished():
            staged_df = read_parquet(spark, staged_dir.uri, self.schema)
            df = df.filter(~self.partitions_of(staged_df)).union(staged_df)
        for exchange in Exchange.pending(self.location):
            value = unquote(exchange.partition.removeprefix(f"{self._partition}="))
            df = df.filter(~F.col(self._partition).cast("string").eqNullSafe(value))
            for base, files in exchange.files():
                df = df.union(self._read_under(base, files))
        return df

    def read_back(
        self, n_rows: int, start: int | None = None, end: int | None = None
    ) -> DataFrame:
        """Read the date partitions covering ``start`` to ``end``, plus a lookback of ``n_rows`` rows up to ``start``.

        Bounds are epoch microseconds; without them, the partitions holding the latest rows are read. No other
        partition is listed, unless the table is not partitioned by date or a rewrite is pending.
        """
        days, selected = self.days(), []
        if not days or self._unfinished() or Exchange.pending(self.location):
            return self.read()
        start, end = (
            _MAX_TIMESTAMP if bound is None else bound for bound in (start, end)
        )
        remaining_days = [
            day for day in days if day * SECONDS_PER_DAY * MICROS_PER_SECOND <= end
        ]
        while remaining_days and n_rows > 0:
            selected.append(days[day := remaining_days.pop()])
            if remaining_days and day * SECONDS_PER_DAY * MICROS_PER_SECOND <= start:
                n_rows -= (
                    self.read_partitions(selected[-1:])
                    .filter(F.unix_micros(self.time) <= start)
                    .count()
                )
        return self.read_partitions(selected)

    def read_steadily(
        self,
        compute: Callable[[DataFrame], Result],
        read_fn: Callable[[], DataFrame] | None = None,
    ) -> Result:
        """Apply ``compute`` to all rows, or to those from ``read_fn``, retrying if files are exchanged concurrently.

        ``compute`` must finish all of its reads before returning, and must be safe to retry.
        """
        while True:
            initial_markers = self._exchange_marks()
            try:
                result = compute(read_fn() if read_fn else self.read())
            except (PySparkException, Py4JJavaError):
                if self._exchange_marks() == initial_markers:
                    raise
            else:
                if self._exchange_marks() == initial_markers:
                    return result

    def read_partitions(self, values: Iterable[object]) -> DataFrame:
        """Read the given partitions without listing any others. Must not be called while a rewrite is pending."""
        directories = (self.location / f"{self._partition}={value}" for value in values)
        return self._read_under(
            self.location,
            [directory for directory in directories if directory.exists()],
        )

    def read_between(self, start: int, end: int) -> DataFrame:
        """Read the rows in ``[start, end)``, in epoch microseconds, pruning all other date partitions."""
        date_filter = F.col(DAY_COLUMN).between(
            *(utc_date(f"timestamp_micros({bound}L)") for bound in (start, end - 1))
        )
        return (
            self.read()
            .filter(
                date_filter
                & F.col(self.time).between(
                    timestamp_literal(start), timestamp_literal(end - 1)
                )
            )
            .drop(DAY_COLUMN)
        )

    def append(self, df: DataFrame) -> None:
        """Append rows without checking for duplicates."""
        self.finish_swaps()
        self._write(df, self.location)

    def insert_new(
        self, df: DataFrame, key: Sequence[str], maybe_duplicate: Column | str = "true"
    ) -> None:
        """Insert the rows whose key is not already in their partition. Only those partitions are listed and read.

        If most rows are known to be new, pass a ``maybe_duplicate`` predicate that selects the rest. Partitions with
        no matching rows are not read.
        """
        self.finish_swaps()
        if self.location.exists():
            df = self._with_partition(df)
            values = (
                df.filter(maybe_duplicate)
                .select(F.col(self._partition).cast("string"))
                .distinct()
                .collect()
            )
            df = df.join(
                self.read_partitions(value for (value,) in values),
                [self._partition, *key],
                "left_anti",
            )
        self.append(df)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, leaving all others unchanged."""
        self.rewrite(lambda existing_df: df)

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Apply ``transform`` to the stored rows and overwrite the partitions present in the result."""
        self.swap_in(lambda staging: self._write(transform(self.read()), staging))

    def swap_in(self, write_fn: Callable[[Location], None]) -> None:
        """Replace the partitions that ``write_fn`` writes. Concurrent reads of those partitions may fail.

        All new partitions are staged under ``_incoming`` before the first is swapped in, and the next write completes
        an interrupted swap. Spark's dynamic partition overwrite deletes first, so it could lose a partition.
        Partitions from earlier runs are never deleted: they are moved to ``_replaced``.
        """
        self.finish_swaps()
        incoming_dir = self.location / "_incoming"
        swap_id = uuid.uuid4().hex
        (incoming_dir / swap_id).create_once(write_fn)
        self._placed_here.update(self._move_in(swap_id))
        (incoming_dir / swap_id).remove()

    def exchange_files(
        self, partition_dir: str, write_fn: Callable[[Location], Collection[str]]
    ) -> None:
        """Replace files in a partition. ``write_fn`` writes the new files and returns the names of those they replace.

        All other files are kept, regardless of when they were appended. Replaced files are moved to ``_replaced``.
        """
        self.finish_swaps()
        Exchange.prepare(self.location, partition_dir, write_fn).finish()

    def finish_swaps(self) -> None:
        """Complete any interrupted partition swap or file exchange."""
        for exchange in Exchange.pending(self.location):
            exchange.finish()
        for swap_id in (self.location / "_incoming").names():
            self._move_in(swap_id)

    def partitions(self) -> list[str]:
        """Return the partition values as they appear in directory names. Opens no files."""
        prefix = f"{self._partition}="
        names = {
            name
            for directory in (self.location, *self._unfinished())
            for name in directory.names()
        }
        names |= {exchange.partition for exchange in Exchange.pending(self.location)}
        return sorted(
            name.removeprefix(prefix) for name in names if name.startswith(prefix)
        )

    def days(self) -> dict[int, str]:
        """Map days since the epoch to partition values, oldest first. Only for date-partitioned tables."""
        date_values = (day for day in self.partitions() if not day.startswith("_"))
        return dict(
            sorted(
                (int(np.datetime64(unquote(day), "D").astype(int)), day)
                for day in date_values
            )
        )

    def partitions_of(self, df: DataFrame) -> Column:
        """Return a partition-pruning predicate that matches the partitions present in ``df``."""
        values = self._with_partition(df).select(self._partition).distinct().collect()
        return F.col(self._partition).isin([value for (value,) in values])

    def _read_under(self, base: Location, paths: Sequence[Location]) -> DataFrame:
        if not paths:
            return empty_dataframe(base.spark, self.schema)
        reader = base.spark.read.schema(to_ddl(self.schema)).option(
            "basePath", base.uri
        )
        return reader.parquet(*(path.uri for path in paths)).selectExpr(*self.schema)

    def _exchange_marks(self) -> tuple[list[str], ...]:
        """Return directory listings that change whenever a file exchange moves a directory."""
        pending = (self.location / PENDING).names()
        return (
            pending,
            (self.location / REPLACED).names(),
            self.location.names() if pending else [],
        )

    def _unfinished(self) -> list[Location]:
        incoming_dir = self.location / "_incoming"
        return [
            incoming_dir / swap_id
            for swap_id in incoming_dir.names()
            if (incoming_dir / swap_id).names()
        ]

    def _move_in(self, swap_id: str) -> list[str]:
        staged_dir = self.location / f"_incoming/{swap_id}"
        partitions = staged_dir.names()
        for partition in partitions:
            target = self.location / partition
            if partition in self._placed_here:
                target.remove()
            elif target.exists():
                target.move_to(self.location / f"{REPLACED}/{swap_id}/{partition}")
            (staged_dir / partition).move_to(target)
        return partitions

    def _with_partition(self, df: DataFrame) -> DataFrame:
        return (
            df
            if self._partition in df.columns
            else df.withColumn(DAY_COLUMN, utc_date(self.time))
        )

    def _write(self, df: DataFrame, target: Location) -> None:
        df = conform_to_schema(self._with_partition(df), self.schema)
        balanced_df = df if self._bulk else df.hint("rebalance", self._partition)
        sorted_df = balanced_df.sortWithinPartitions(self._partition, *self.file_order)
        sorted_df.write.mode("append").partitionBy(self._partition).parquet(target.uri)


def history_table(spark: SparkSession, path: str) -> Table:
    """Return the scored events table used for retraining. Files are sorted for data skipping on user and time."""
    schema = schemas.SCORED_EVENTS | schemas.SOURCE_MESSAGE | {"rescored": "boolean"}
    return Table(spark, path, schema, file_order=("user_id", "ts"), bulk=True)


def alerts_table(spark: SparkSession, path: str) -> Table:
    """Return the table of fired alerts."""
    return Table(
        spark,
        path,
        schemas.ALERTS | schemas.SOURCE_MESSAGE,
        file_order=("severity", "user_id", "ts"),
    )


def drift_table(spark: SparkSession, path: str) -> Table:
    """Return the table of drift reports."""
    return Table(spark, path, schemas.DRIFT_EVENTS | schemas.SOURCE_MESSAGE)
