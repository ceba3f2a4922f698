"""Ingest raw JSON topic messages as typed transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.operators import decoding
from tillwatch.schemas import RAW_MESSAGES, RAW_TRANSACTIONS, REJECTED_MESSAGES
from tillwatch.session import freeze
from tillwatch.sources.inputs import read_parquet, spread
from tillwatch.sources.tables import Table


def rejected_messages_table(spark: SparkSession, path: str) -> Table:
    """Return the quarantine table for messages that could not be decoded."""
    return Table(spark, path, REJECTED_MESSAGES, time="arrived_at")


def decode_and_materialize(messages_df: DataFrame) -> DataFrame:
    """Decode the messages and materialize the result, keeping the raw payload only for rejected messages."""
    return freeze(
        decoding.decode_payloads(messages_df).withColumn(
            "payload", F.expr("nvl2(reason, payload, NULL)")
        )
    )


def ingest_messages(
    spark: SparkSession, source: str, output: str, quarantine: str
) -> DataFrame:
    """Decode raw messages, quarantine invalid ones, fill defaults and write the transactions partitioned by day."""
    decoded_df = decode_and_materialize(
        spread(read_parquet(spark, source, RAW_MESSAGES))
    )
    rejected_messages_table(spark, quarantine).insert_new(
        decoding.rejected(decoded_df), ["msg_id"]
    )
    table = Table(spark, output, RAW_TRANSACTIONS, bulk=True)
    table.insert_new(decoding.fill_defaults(decoding.accepted(decoded_df)), ["msg_id"])
    return table.read()


def quarantine_messages(spark: SparkSession, source: str, quarantine: str) -> DataFrame:
    """Quarantine invalid messages with their rejection reason and original payload."""
    decoded_df = decoding.decode_payloads(
        spread(read_parquet(spark, source, RAW_MESSAGES))
    )
    table = rejected_messages_table(spark, quarantine)
    table.insert_new(freeze(decoding.rejected(decoded_df)), ["msg_id"])
    return table.read()
