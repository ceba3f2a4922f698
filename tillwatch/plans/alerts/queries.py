"""Alert routing and reporting queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.jobs.alerts import (
    backfill_alerts,
    queue_notifications,
    route_anomalies,
    store_alert_days,
)
from tillwatch.operators import alerting, estimates
from tillwatch.plans import create_temp_layout
from tillwatch.sources.inputs import input_path, read_input

_ALERT_COLUMNS = (
    "ts",
    "event_id",
    "user_id",
    "anomaly_score",
    "severity",
    "amount",
    "phase",
)


def route_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the alert job and return flagged events with their severity, excluding repeats in a suppression period."""
    layout = create_temp_layout(spark, "alerts")
    alerts_df = route_anomalies(
        spark,
        input_path(data_dir, "anomaly_scores"),
        layout.alerts,
        layout.outbox,
        layout.alert_tallies,
    )
    return alerts_df.select("msg_id", *_ALERT_COLUMNS)


def merge_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the alerts table from the flagged scores and return each row with its origin."""
    table_path = create_temp_layout(spark, "backfill").alerts
    store_alert_days(spark, input_path(data_dir, "alerts"), table_path)
    merged_df = backfill_alerts(
        spark, input_path(data_dir, "anomaly_scores"), table_path
    )
    return merged_df.selectExpr(
        *_ALERT_COLUMNS, "if(msg_id IS NULL, 'stored', 'inserted') AS origin"
    )


def alert_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chat message queued in the outbox for each alert of severity HIGH or above."""
    return queue_notifications(
        spark,
        input_path(data_dir, "alerts"),
        create_temp_layout(spark, "notify").outbox,
    )


def recent_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recent alerts for the dashboard."""
    return alerting.get_latest_alerts(read_input(spark, data_dir, "alerts"))


def alert_suppression_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fired and suppressed alerts per hour and severity."""
    return alerting.count_suppressions_by_hour(
        read_input(spark, data_dir, "anomaly_scores")
    )


def alert_user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each alert with the user's preceding 24 hours of scored history, for analyst review."""
    return alerting.with_user_history(
        *(read_input(spark, data_dir, table) for table in ("alerts", "scored_events"))
    )


def approx_noisy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: users with a large share of the flagged events, who would flood the alert channel."""
    return estimates.find_heavy_hitter_users(
        read_input(spark, data_dir, "anomaly_scores")
    )
