"""Table maintenance and reconciliation queries."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.clock import seconds_between
from tillwatch.jobs.compaction import (
    MAX_FILE_ROWS,
    compact_closed_days,
    read_with_file_positions,
)
from tillwatch.jobs.history import (
    append_by_interval,
    rescore_history,
    store_history_days,
)
from tillwatch.jobs.users import update_profiles
from tillwatch.operators import history, lifecycle
from tillwatch.plans import create_temp_layout
from tillwatch.schemas import SCORED_EVENTS
from tillwatch.sources.inputs import input_path, read_input


def scored_events_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the scored history to a date-partitioned table and return a daily summary of it."""
    table_path = create_temp_layout(spark, "history").history
    return history.summarize_by_day(
        store_history_days(spark, input_path(data_dir, "scored_events"), table_path)
    )


def compact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history as three-minute files, compact closed daily partitions and return each row's file position."""
    table_path = create_temp_layout(spark, "compaction").history
    events_df = read_input(spark, data_dir, "scored_events")
    append_by_interval(events_df, table_path, seconds=180)
    compact_closed_days(
        spark, table_path, min(max(math.ceil(events_df.count() / 10), 1), MAX_FILE_ROWS)
    )
    return read_with_file_positions(spark, table_path).select(
        "event_date", "compacted", "file_no", "row_no", *SCORED_EVENTS
    )


def rescore_history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the history in which rows scored by older models are rescored in place by the latest model."""
    table_path = create_temp_layout(spark, "rescore").history
    store_history_days(spark, input_path(data_dir, "scored_events"), table_path)
    updated_df = rescore_history(
        spark, table_path, input_path(data_dir, "saved_models")
    )
    return updated_df.select(
        "ts",
        "event_id",
        "user_id",
        "model_version",
        "anomaly_score",
        "is_anomaly",
        "rescored",
    )


def user_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each user's payment count, average amount and last payment, in daily batches by arrival date."""
    profiles_df = update_profiles(
        spark,
        input_path(data_dir, "raw_transactions"),
        create_temp_layout(spark, "users").root,
    )
    return profiles_df.selectExpr(
        "user_id",
        "n_payments",
        "total_amount / n_payments AS avg_amount",
        "first_ts",
        "last_ts",
        "last_amount",
    )


def active_model_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the active model version and its age as of each transaction, using the promotion log."""
    transactions_df = read_input(spark, data_dir, "raw_transactions").select(
        "msg_id", "ts"
    )
    with_version_df = lifecycle.with_active_version(
        transactions_df, "ts", read_input(spark, data_dir, "model_versions")
    )
    with_age_df = with_version_df.withColumn(
        "model_age_s", seconds_between("promoted_at", "ts")
    )
    return with_age_df.withColumnRenamed("active_version", "model_version")


def stale_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the volume and duration of traffic scored by a model other than the promotion log's active version."""
    scores_df, promotions_df = (
        read_input(spark, data_dir, table)
        for table in ("anomaly_scores", "model_versions")
    )
    return lifecycle.find_version_mismatches(scores_df, promotions_df)


def model_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the model store, promotion log and scored history into one record per model version."""
    tables = ("saved_models", "model_versions", "scored_events")
    return lifecycle.reconcile_versions(
        *(read_input(spark, data_dir, table) for table in tables)
    )
