"""Ingestion of externally written files into topics."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass, field, replace
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillwatch.schemas import INPUT_TABLES, Schema
from tillwatch.sources.files import Location
from tillwatch.sources.topics import PARQUET, Topic
from tillwatch.streaming.runner import Feed


def start_folder_intake(
    spark: SparkSession, feed: Feed, output: str, kind: str = "raw_messages"
) -> StreamingQuery:
    """Publish a directory's files, of any size and order, as a topic that can be read within the batch size limit.

    ``kind`` names the input table whose schema the files use. This is the only step that reads all available input at
    once, which it needs in order to sort it. It is stateless and does no other processing. If the file timestamps
    already follow arrival order, ``max_intake_bytes`` can be used to bound this step too.
    """
    return _start_intake(spark, feed, output, INPUT_TABLES[kind])


def needs_intake(
    spark: SparkSession, feed: Feed, intake_checkpoint: str, shares: int = 1
) -> bool:
    """Return whether a service must read through an intake to stay within its batch size limit.

    Checkpointed offsets refer to specific files, so a service that has already run keeps its original read path.
    """
    if Location(spark, intake_checkpoint).exists():
        return True
    return not feed.has_started(spark) and not Topic(spark, feed.source, {}).can_bound(
        feed.max_messages, shares
    )


def run_service(
    spark: SparkSession,
    start: Callable[..., StreamingQuery],
    feed: Feed,
    *arguments,
    **options,
) -> None:
    """Launch a service with ``start`` and block until it ends or fails, enforcing the batch size limit on all sources.

    Each source that is a plain directory, or a topic with oversized segments, gets its own intake under the checkpoint
    directory. When the service or any intake stops, the remaining queries are stopped too.
    """
    intake_feed = _FeedWithIntakes(**asdict(feed))
    try:
        intake_feed.running.append(start(spark, intake_feed, *arguments, **options))
        while not any(
            query.awaitTermination(timeout=1) for query in intake_feed.running
        ):
            continue
    finally:
        for query in intake_feed.running:
            query.stop()


@dataclass(frozen=True)
class _FeedWithIntakes(Feed):
    """A feed that starts an intake for each source that needs one.

    Copies made for a service's other sources share the ``running`` query list and the ``numbers`` source ID counter.
    """

    running: list[StreamingQuery] = field(default_factory=list)
    numbers: Iterator[int] = field(default_factory=count)

    def stream(
        self,
        spark: SparkSession,
        schema: Schema,
        columns: Sequence[str] = (),
        shares: int = 1,
    ) -> DataFrame:
        intake_dir = f"{self.restart}/intakes/{next(self.numbers)}"
        source = self.source
        if needs_intake(spark, self, intake_dir, shares):
            source = f"{intake_dir}/topic"
            self.running.append(
                _start_intake(spark, replace(self, restart=intake_dir), source, schema)
            )
            if self.drain:
                self.running[-1].awaitTermination()
                self.running.pop()
        return Feed.stream(replace(self, source=source), spark, schema, columns, shares)


def _start_intake(
    spark: SparkSession, feed: Feed, output: str, schema: Schema
) -> StreamingQuery:
    stream_df = (
        Topic(spark, feed.source, schema, feed.source_format)
        .stream(max_bytes=feed.max_intake_bytes)
        .drop("value")
    )
    return feed.start(stream_df, feed.output(spark, output, schema, PARQUET).publish)
