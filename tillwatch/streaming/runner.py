"""Source, checkpoint and micro-batch handling shared by all streaming services."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillwatch.schemas import Schema
from tillwatch.session import freeze
from tillwatch.sources.files import Location
from tillwatch.sources.snapshots import Snapshots
from tillwatch.sources.topics import JSON, MAX_MESSAGES, Topic

BatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class Feed:
    """A service's input topic (``source``), checkpoint directory (``restart``) and trigger settings.

    With ``drain``, the service processes all available messages and stops. Otherwise it polls every
    ``interval_seconds``. A batch holds at most ``max_messages``; the rest stay in the topic for later batches.
    ``source_format`` applies only if the source does not declare its own format. An intake reads at most
    ``max_intake_bytes`` of files per batch and sorts only within that batch; 0 reads and sorts all available files.
    """

    source: str
    restart: str
    source_format: str = JSON
    drain: bool = False
    interval_seconds: int = 5
    max_messages: int = MAX_MESSAGES
    max_intake_bytes: int = 0

    def __post_init__(self) -> None:
        if self.max_messages < 1:
            raise ValueError("A batch must be allowed at least one message.")

    def stream(
        self,
        spark: SparkSession,
        schema: Schema,
        columns: Sequence[str] = (),
        shares: int = 1,
    ) -> DataFrame:
        """Return the input topic as a streaming DataFrame, decoding only ``columns`` if given.

        If a query scans several streams, or one stream several times, set ``shares`` to the number of scans so the
        batch size limit is split between them.
        """
        read_schema = {name: schema[name] for name in columns or schema}
        topic = Topic(spark, self.source, read_schema, self.source_format)
        return topic.stream(self.max_messages, shares).selectExpr(*read_schema)

    def output(
        self, spark: SparkSession, path: str, schema: Schema, file_format: str = JSON
    ) -> Topic:
        """Declare an output topic that consumers with the same batch size limit can read."""
        return Topic(spark, path, schema, file_format, self.max_messages).declare()

    def state(self, spark: SparkSession) -> Snapshots:
        """Return the service's state snapshot store."""
        return Snapshots(spark, f"{self.restart}/snapshots")

    def has_started(self, spark: SparkSession) -> bool:
        """Return whether the service has ever started a batch."""
        return bool(Location(spark, f"{self.restart}/progress/offsets").names())

    def last_taken(self, spark: SparkSession) -> int:
        """Return the ID of the last batch started, whether or not it completed, or -1 if there is none."""
        return max(
            map(int, Location(spark, f"{self.restart}/progress/offsets").names()),
            default=-1,
        )

    def start_writer(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start a query with this feed's trigger and checkpoint location."""
        trigger = (
            {"availableNow": True}
            if self.drain
            else {"processingTime": f"{self.interval_seconds} seconds"}
        )
        return (
            writer.option("checkpointLocation", f"{self.restart}/progress")
            .trigger(**trigger)
            .start()
        )

    def start(
        self,
        stream_df: DataFrame,
        handler: BatchHandler,
        mode: str = "append",
        condense: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> StreamingQuery:
        """Call ``handler`` with each non-empty micro-batch and its ID. The source is read only once.

        A service that does not need every row can pass ``condense`` to pre-aggregate the batch on read. Only the
        result is materialized.
        """

        def process_batch(df: DataFrame, batch_id: int) -> None:
            df = freeze(condense(df))
            if not df.isEmpty():
                handler(df, batch_id)

        return self.start_writer(
            stream_df.writeStream.outputMode(mode).foreachBatch(process_batch)
        )
