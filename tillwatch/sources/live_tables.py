"""Aggregate tables that can be read at any time while a service updates them.

Stored data is immutable. Each batch appends a small *part* with its partial aggregates, and readers merge the parts on
read: counts are summed, and latest values are resolved with max. Parts are committed atomically and in batch order, so
a reader always sees a consistent snapshot as of some batch, and never an older one than on its previous read.

Parts are stored in a directory tree with one level per hexadecimal digit of the batch ID. Once a directory can receive
no more batches, its parts are compacted into a single rollup, which readers use instead. A reader therefore opens at
most 16 parts per level, and a row is written once per level, however long the service runs.
"""

from __future__ import annotations

import time
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import groupby
from os.path import commonprefix

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.schemas import Schema, to_ddl
from tillwatch.sources.files import Location
from tillwatch.sources.inputs import conform_to_schema, empty_dataframe

# How long parts are retained after a rollup, so that readers that have already listed them can finish.
GRACE_SECONDS = 3_600

_BATCH_ID_WIDTH = 8
_ROLLUP_NAME = "all"


@dataclass(frozen=True)
class AggregateSpec:
    """A live table's aggregates per ``key``, and its output projection (``shown``) as SQL expressions or a function."""

    key: Schema
    sums: Schema = field(default_factory=dict)
    maxima: Schema = field(default_factory=dict)
    shown: Sequence[str] | Callable[[DataFrame], DataFrame] = ("*",)

    @property
    def schema(self) -> Schema:
        """The storage schema."""
        return self.key | self.sums | self.maxima

    def merge(self, df: DataFrame) -> DataFrame:
        """Merge partial aggregates into one row per key."""
        sums = (f"sum({name}) AS {name}" for name in self.sums)
        return df.groupBy(*self.key).agg(
            *map(F.expr, [*sums, *(f"max({name}) AS {name}" for name in self.maxima)])
        )


class LiveTable:
    """A merge-on-read aggregate table with a single writer and any number of concurrent readers."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: AggregateSpec,
        grace_seconds: float = GRACE_SECONDS,
    ):
        self._location = Location(spark, path)
        self._figures = spec
        self._grace_seconds = grace_seconds
        self._open_folder = ""
        self._written_here: set[str] = set()
        self._rolled_up: deque[tuple[float, Location]] = deque()

    def read(self) -> DataFrame:
        """Return the current rows with the output projection applied. Key filters are pushed down to the file scan."""
        projection = self._figures.shown
        return (
            projection(self.merged())
            if callable(projection)
            else self.merged().selectExpr(*projection)
        )

    def merged(self) -> DataFrame:
        """Return the current rows in the storage schema."""
        return self._merge([part for _, part in self._parts()])

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has been committed. Only valid until a later batch is added."""
        return self._folder(_format_batch_id(batch_id)).exists()

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Idempotently write a batch's partial aggregates. Batch IDs must increase, but may have gaps."""
        hex_id = _format_batch_id(batch_id)
        if hex_id[:-1] != self._open_folder:
            self._roll_up_before(hex_id)
            self._open_folder = hex_id[:-1]
        self._write(df, self._folder(hex_id))
        while (
            self._rolled_up
            and self._rolled_up[0][0] + self._grace_seconds <= time.monotonic()
        ):
            self._rolled_up.popleft()[1].remove()

    def _roll_up_before(self, hex_id: str) -> None:
        def get_rollup_prefix(entry: tuple[str, Location]) -> str:
            return entry[0][: len(commonprefix([entry[0], hex_id])) + 1]

        existing_parts = list(self._parts())
        if existing_parts and existing_parts[-1][0] > hex_id:
            raise ValueError(
                f"{self._location.uri} has later batches. It belongs to another restart folder."
            )
        for prefix, entries in groupby(existing_parts, key=get_rollup_prefix):
            parts = [part for _, part in entries]
            if len(parts) > 1:
                df, key = self._merge(parts), self._figures.key
                self._write(
                    df.sortWithinPartitions(*key) if key else df,
                    self._folder(prefix) / _ROLLUP_NAME,
                )
                self._rolled_up += [
                    (time.monotonic(), part)
                    for part in parts
                    if part.uri in self._written_here
                ]
                self._written_here -= {part.uri for part in parts}

    def _parts(self, prefix: str = "") -> Iterator[tuple[str, Location]]:
        """Yield the minimal set of parts covering a directory's batches, in order, each with its batch ID prefix."""
        directory = self._folder(prefix)
        if len(prefix) == _BATCH_ID_WIDTH:
            yield prefix, directory
        elif (directory / _ROLLUP_NAME).exists():
            yield prefix, directory / _ROLLUP_NAME
        else:
            for digit in (name for name in directory.names() if name != _ROLLUP_NAME):
                yield from self._parts(prefix + digit)

    def _merge(self, parts: Sequence[Location]) -> DataFrame:
        spark = self._location.spark
        schema = self._figures.schema
        paths = [part.uri for part in parts]
        return self._figures.merge(
            spark.read.schema(to_ddl(schema)).parquet(*paths)
            if paths
            else empty_dataframe(spark, schema)
        )

    def _write(self, df: DataFrame, part: Location) -> None:
        if part.create_once(
            lambda staging: conform_to_schema(df, self._figures.schema).write.parquet(
                staging.uri
            )
        ):
            self._written_here.add(part.uri)

    def _folder(self, prefix: str) -> Location:
        return self._location / "/".join(prefix) if prefix else self._location


def _format_batch_id(batch_id: int) -> str:
    return f"{batch_id:0{_BATCH_ID_WIDTH}x}"
