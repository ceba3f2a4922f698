"""Record the processing times of services for the dashboard's duration panels."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.ordering.blocks import DEFAULT_BLOCK_ROWS
from tillwatch.schemas import STAGE_TIMINGS
from tillwatch.sources.files import Location
from tillwatch.sources.inputs import empty_dataframe, read_parquet
from tillwatch.streaming.runner import BatchHandler


def timed(
    process_fn: Callable[[DataFrame, int], DataFrame], stage: str, table_path: str
) -> BatchHandler:
    """Return a batch handler that runs ``process_fn`` and divides the elapsed time evenly among its output rows.

    If ``table_path`` is set, one duration is written per output row. A replayed batch keeps its original durations.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        start_time = time.perf_counter()
        result_df = process_fn(batch_df, batch_id)
        elapsed_seconds = time.perf_counter() - start_time
        if table_path and (row_count := result_df.count()):
            durations_df = spark.range(
                row_count, numPartitions=row_count // DEFAULT_BLOCK_ROWS + 1
            ).select(
                F.current_timestamp().alias("ts"),
                # Store the stage in the data too: a stream over the table's files does not see partition directories.
                F.lit(stage).alias("stage"),
                F.lit(spark.sparkContext.applicationId).alias("instance_name"),
                F.lit(elapsed_seconds / row_count).alias("duration_s"),
            )
            partition_dir = Location(
                spark, f"{table_path}/stage={stage}/batch={batch_id}"
            )
            partition_dir.create_once(
                lambda staging_dir: durations_df.write.parquet(staging_dir.uri)
            )

    return process_batch


def read_timings(spark: SparkSession, table_path: str) -> DataFrame:
    """Read all recorded durations from the timings table, or return an empty DataFrame if there are none."""
    has_rows = Location(spark, table_path).names()
    return (
        read_parquet(spark, table_path, STAGE_TIMINGS)
        if has_rows
        else empty_dataframe(spark, STAGE_TIMINGS)
    )
