"""Maintenance jobs for the history table of scored events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.clock import period_start, utc_date
from tillwatch.operators.scoring import rescore
from tillwatch.ordering.blocks import get_block_rows
from tillwatch.ordering.running import running
from tillwatch.ordering.summaries import Sum
from tillwatch.session import freeze
from tillwatch.sources.inputs import read_parquet, spread
from tillwatch.sources.model_store import ModelStore
from tillwatch.sources.tables import DAY_COLUMN, history_table


def store_history_days(spark: SparkSession, source: str, history: str) -> DataFrame:
    """Write scored events partitioned by day and sorted by user and time. Overwrites only the days in the source."""
    table = history_table(spark, history)
    events_df = (
        read_parquet(spark, source, table.schema)
        .withColumn(DAY_COLUMN, utc_date("ts"))
        .fillna({"rescored": False})
    )
    # Range partitioning gives each file a narrow range of users and splits a high-volume user's day by time.
    table.replace_partitions(events_df.repartitionByRange(DAY_COLUMN, "user_id", "ts"))
    return table.read()


def append_by_interval(events_df: DataFrame, history: str, seconds: int) -> None:
    """Append scored events with separate files per time bucket, simulating an archiver that runs every ``seconds``."""
    table = history_table(events_df.sparkSession, history)
    bucketed_df = events_df.withColumn("_slot", period_start("ts", seconds)).selectExpr(
        "*", "NULL msg_id", "false rescored"
    )
    n_files = F.ceil(F.count("*") / get_block_rows(events_df.sparkSession))
    file_counts_df = freeze(bucketed_df.groupBy("_slot").agg(n_files.alias("_n_files")))
    (n_partitions,) = file_counts_df.agg(F.sum("_n_files")).first()
    partition_id = F.col("_first_task") + F.pmod(F.hash(*events_df.columns), "_n_files")
    with_offsets_df = bucketed_df.join(
        running(file_counts_df, ["_slot"], before={"_first_task": Sum("_n_files")}),
        "_slot",
    )
    table.append(
        with_offsets_df.repartitionById(n_partitions or 1, partition_id.cast("int"))
    )


def rescore_history(spark: SparkSession, history: str, models: str) -> DataFrame:
    """Use the active model to rescore rows scored by older models, rewriting only the affected partitions."""
    table = history_table(spark, history)
    model = ModelStore(spark, models).newest()

    def rescore_stale_rows(history_df: DataFrame) -> DataFrame:
        is_stale = F.expr(f"model_version IS NULL OR model_version < {model.version}")
        affected_df = history_df.filter(
            table.partitions_of(history_df.filter(is_stale))
        )
        rescored_df = rescore(spread(affected_df.filter(is_stale)), model).withColumn(
            "rescored", F.lit(True)
        )
        return rescored_df.unionByName(affected_df.filter(~is_stale))

    if model:
        table.rewrite(rescore_stale_rows)
    return table.read()
