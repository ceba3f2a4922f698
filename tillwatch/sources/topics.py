"""File-based topics for passing messages between services, with one subdirectory per published batch.

A batch is written as *segments*: size-bounded files in arrival order, with modification times that reflect that order.
Spark's file source picks up files by modification time, so its own ``maxFilesPerTrigger`` limit and offset log are
enough to rate-limit a consumer, while the backlog stays in the topic.
"""

from __future__ import annotations

import json
import logging
import math
import time
import uuid
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tillwatch.functions.json_fields import decode_messages, encode_message
from tillwatch.ordering.blocks import RangeBlocks
from tillwatch.ordering.running import running
from tillwatch.ordering.summaries import Count
from tillwatch.schemas import Schema, to_ddl
from tillwatch.sources.files import Location, sort_by_write_order
from tillwatch.sources.inputs import conform_to_schema

JSON, PARQUET = "json", "parquet"

MAX_MESSAGES = 10_000_000

# Each segment is handled by one task. A full batch has enough segments to split its limit across six topics.
_MAX_SEGMENT_MESSAGES = 100_000
MAX_SHARES = 6

_METADATA_FILE = "_topic.json"

# By default, Spark ignores files a week older than the newest one it has seen, and moved files keep their mtime.
_MAX_FILE_AGE = "100000d"

_log = logging.getLogger(__name__)


def segment_size(max_messages: int) -> Fraction:
    """Return the mean segment size that fills a batch exactly. Actual sizes alternate between its floor and ceiling."""
    n_segments = max(MAX_SHARES, math.ceil(max_messages / _MAX_SEGMENT_MESSAGES))
    return Fraction(max_messages, min(n_segments, max_messages))


class Topic:
    """A single-writer log of messages with one schema, stored as JSON Lines or Parquet.

    Batches are committed atomically and in order. Segments are ordered by ``order``, which defaults to message
    timestamp and then ID. The first writer persists the format and the ``max_messages`` that segments are sized for.
    From then on, the persisted settings take precedence over the constructor arguments.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        file_format: str = JSON,
        max_messages: int = MAX_MESSAGES,
        order: Sequence[str] = (),
    ):
        if file_format not in (JSON, PARQUET):
            raise ValueError(
                f"A topic's format is {JSON} or {PARQUET}, not {file_format}."
            )
        self.location = Location(spark, path)
        self.schema = schema
        self._order = order
        self._settings = {"format": file_format, "max_messages": max_messages}
        self._is_declared = False

    def is_declared(self) -> bool:
        """Return whether the directory has topic metadata. Without it, file sizes and order are not guaranteed."""
        if (
            not self._is_declared
            and (metadata_file := self.location / _METADATA_FILE).exists()
        ):
            self._settings, self._is_declared = json.loads(metadata_file.read()), True
        return self._is_declared

    def declare(self) -> Topic:
        """Write the topic metadata if it does not exist yet."""
        if not self.is_declared():
            (self.location / _METADATA_FILE).create_once(
                lambda staging: staging.write(json.dumps(self._settings).encode())
            )
        return self

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Read all published messages, or a single batch. JSON topics also include the raw text as ``value``."""
        return self._load(
            self.location.spark.read,
            self.location if batch_id is None else self._folder(batch_id),
        )

    def stream(
        self, max_messages: int | None = None, shares: int = 1, max_bytes: int = 0
    ) -> DataFrame:
        """Read the topic as a stream, limited to ``max_messages`` divided by ``shares`` per trigger.

        If no message limit applies and ``max_bytes`` is set, each trigger reads the oldest files that fit within
        it, and always at least one.
        """
        reader = self.location.spark.readStream
        if not self.is_declared():
            reader = reader.option("maxFileAge", _MAX_FILE_AGE)
        if max_messages and (n_segments := self._segments_within(max_messages)):
            reader = reader.option("maxFilesPerTrigger", max(n_segments // shares, 1))
        elif max_bytes:
            reader = reader.option("maxBytesPerTrigger", max_bytes)
        return self._load(reader, self.location)

    def can_bound(self, max_messages: int, shares: int = 1) -> bool:
        """Return whether the topic is declared and its segments fit within ``max_messages`` divided by ``shares``."""
        return self.is_declared() and segment_size(
            self._settings["max_messages"]
        ) * shares <= max(max_messages, shares)

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has been published."""
        return self._folder(batch_id).exists()

    def publish(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Idempotently publish ``df`` as the given batch. ``df`` is evaluated more than once.

        Without a batch ID, rows that are identical to an already published message are skipped.
        """
        self.declare()
        if batch_id is None and self.location.names():
            published_df = (
                self.read()
                .select(encode_message(self.schema).alias("_published"))
                .distinct()
            )
            df = df.join(
                published_df,
                encode_message(self.schema) == published_df["_published"],
                "left_anti",
            )
            if df.isEmpty():
                return
        batch_dir = self._folder(uuid.uuid4().hex if batch_id is None else batch_id)
        batch_dir.create_once(lambda staging: self._write_segments(df, staging))

    def _segments_within(self, max_messages: int) -> int | None:
        if not self.is_declared() and self.location.names():
            _log.warning(
                "%s is no topic, so no limit applies to it. An intake makes one from it.",
                self.location.uri,
            )
            return None
        size = segment_size(
            self._settings["max_messages"] if self.is_declared() else max_messages
        )
        if size > max_messages:
            raise ValueError(
                f"{self.location.uri} has segments of {math.ceil(size)} messages. To take only {max_messages} at a "
                "time, give its writer that limit from the start, or pass it through an intake."
            )
        return max_messages // size

    def _folder(self, batch_id: int | str) -> Location:
        return self.location / f"batch-{batch_id:0>10}"

    def _write_segments(self, df: DataFrame, target: Location) -> None:
        size = segment_size(self._settings["max_messages"])
        time_col = "arrived_at" if "arrived_at" in df.columns else "ts"
        order = self._order or [
            name for name in (time_col, "msg_id") if name in df.columns
        ]
        projected_df = df.select(
            *dict.fromkeys([*self.schema, *order]),
            F.xxhash64(*self.schema).alias("_tie"),
        )
        # Message IDs already break ties, so when they are in the sort key only the write pass reads the payload.
        blocks = RangeBlocks(
            projected_df, order if "msg_id" in order else [*order, "_tie"]
        )
        if blocks.n_rows == 0:
            target.make_folder()
        elif blocks.n_rows <= size:
            # A small result may come from a large scan, which coalesce(1) would run in a single task.
            self._write(self._encoded(df).repartition(1), target)
        else:
            self._write(
                self._encoded(
                    self._in_segments(projected_df, [*order, "_tie"], blocks, size)
                ),
                target,
            )
            _set_sequential_mtimes(target)

    @staticmethod
    def _in_segments(
        df: DataFrame, order: Sequence[str], blocks: RangeBlocks, size: Fraction
    ) -> DataFrame:
        numbered_df = running(df, order, before={"_place": Count()}, blocks=blocks)
        segment_id = F.expr(f"int(_place * {size.denominator} div {size.numerator})")
        return numbered_df.repartitionById((blocks.n_rows - 1) // size + 1, segment_id)

    def _encoded(self, df: DataFrame) -> DataFrame:
        is_json = self._settings["format"] == JSON
        return (
            df.select(encode_message(self.schema))
            if is_json
            else conform_to_schema(df, self.schema)
        )

    def _write(self, encoded_df: DataFrame, target: Location) -> None:
        encoded_df.write.save(
            target.uri, "text" if self._settings["format"] == JSON else PARQUET
        )

    def _load(
        self, reader: DataFrameReader | DataStreamReader, directory: Location
    ) -> DataFrame:
        if not self.is_declared():
            self.location.make_folder()
        reader = reader.option("recursiveFileLookup", "true")
        if self._settings["format"] == JSON:
            return decode_messages(reader.text(directory.uri), "value", self.schema)
        return reader.schema(to_ddl(self.schema)).parquet(directory.uri)


def _set_sequential_mtimes(directory: Location) -> None:
    """Set segment modification times 1 ms apart, then sleep past them so that the next batch's files are newer."""
    segments = [directory / name for name in sort_by_write_order(directory.names())]
    latest_mtime = max(segment.modified_at() for segment in segments)
    for index, segment in enumerate(segments):
        segment.date(latest_mtime + index)
    time.sleep(len(segments) / 1_000)
