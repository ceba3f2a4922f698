"""Bridges between Kafka and file-based topics. Requires the ``spark-sql-kafka`` connector on the classpath."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillwatch.schemas import RAW_MESSAGES, SOURCE_MESSAGE
from tillwatch.sources.topics import PARQUET, Topic
from tillwatch.streaming.runner import Feed

_PARTITION_BITS = 16


def as_raw_messages(records: DataFrame) -> DataFrame:
    """Convert Kafka records to raw messages. IDs preserve per-partition order; arrival time is the batch read time."""
    return records.selectExpr(
        f"shiftleft(`offset`, {_PARTITION_BITS}) + `partition` AS msg_id",
        "current_timestamp() AS arrived_at",
        "string(value) AS payload",
    )


def start_intake(
    spark: SparkSession,
    feed: Feed,
    servers: str,
    output: str,
    starting_offsets: str = "latest",
) -> StreamingQuery:
    """Ingest the Kafka topic named by ``feed.source`` into a topic of raw messages."""
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": feed.source,
        "startingOffsets": starting_offsets,
    }
    records = (
        spark.readStream.format("kafka")
        .options(**options, maxOffsetsPerTrigger=feed.max_messages)
        .load()
    )
    return feed.start(
        as_raw_messages(records),
        feed.output(spark, output, RAW_MESSAGES, PARQUET).publish,
    )


def start_outlet(
    spark: SparkSession, feed: Feed, servers: str, kafka_topic: str
) -> StreamingQuery:
    """Forward a JSON topic's messages to a Kafka topic unchanged, with at-least-once delivery."""
    messages = (
        Topic(spark, feed.source, SOURCE_MESSAGE)
        .stream(feed.max_messages)
        .select("value")
    )
    options = {
        "kafka.bootstrap.servers": servers,
        "kafka.acks": "all",
        "topic": kafka_topic,
    }
    return feed.start_writer(messages.writeStream.format("kafka").options(**options))
