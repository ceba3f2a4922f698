"""Batch alerting jobs over stored scores and alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch import schemas
from tillwatch.functions.severity import DEFAULT_MIN_NOTIFY_SEVERITY
from tillwatch.jobs.appender import IdempotentAppender
from tillwatch.operators import alerting
from tillwatch.session import freeze, run_concurrently
from tillwatch.sources.inputs import read_parquet
from tillwatch.sources.tables import Table, alerts_table
from tillwatch.sources.topics import Topic


def select_fired_alerts(triaged_df: DataFrame) -> DataFrame:
    """Return a row for each fired alert, with ``ts`` set to ``fired_at``."""
    return alerting.to_alert_rows(
        triaged_df.filter("fired").withColumn("ts", F.col("fired_at"))
    )


class AlertOutputs:
    """Sinks for triaged anomalies: the alerts table, notification outbox and alert counts. Sends no notifications."""

    def __init__(
        self,
        spark: SparkSession,
        table: str,
        outbox: str,
        tallies: str,
        least_severity: str,
    ):
        self.table = IdempotentAppender(alerts_table(spark, table), ["msg_id"])
        self.outbox = Topic(spark, outbox, schemas.NOTIFICATIONS)
        self.tallies = IdempotentAppender(
            Table(spark, tallies, schemas.ALERT_COUNTS), ["severity", "msg_id"]
        )
        self.least_severity = least_severity

    def write(self, triaged_df: DataFrame, batch_id: int | None = None) -> None:
        """Write to all sinks idempotently. Alert rows use the firing time; notifications use the payment time."""
        run_concurrently(
            triaged_df.sparkSession,
            lambda: self.table.add(select_fired_alerts(triaged_df)),
            lambda: self.outbox.publish(
                alerting.build_notifications(
                    triaged_df.filter("fired"), self.least_severity
                ),
                batch_id,
            ),
            lambda: self.tallies.add(alerting.tallies(triaged_df)),
        )


def triage_and_store(scores_df: DataFrame, outputs: AlertOutputs) -> DataFrame:
    """Apply event-time alert suppression to flagged events, then write and return the result with all input columns."""
    anomalies_df = freeze(scores_df.filter("is_anomaly"))
    triaged_df = freeze(alerting.apply_alert_suppression(anomalies_df, "ts"))
    outputs.write(triaged_df)
    return triaged_df


def route_anomalies(
    spark: SparkSession,
    source: str,
    table: str,
    outbox: str,
    tallies: str,
    least_severity: str = DEFAULT_MIN_NOTIFY_SEVERITY,
) -> DataFrame:
    """Classify flagged events, suppress repeats per user and severity, store the alerts and queue notifications."""
    scores_df = read_parquet(spark, source, schemas.ANOMALY_SCORES).select(
        *alerting.ALERT_INPUT_COLUMNS
    )
    return triage_and_store(
        scores_df, AlertOutputs(spark, table, outbox, tallies, least_severity)
    ).filter("fired")


def store_alert_days(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Load existing alerts into the date-partitioned table, overwriting only the partitions present in the source."""
    alerts = alerts_table(spark, table)
    alerts.replace_partitions(
        read_parquet(spark, source, schemas.ALERTS | schemas.SOURCE_MESSAGE)
    )
    return alerts.read()


def latest_alerts(
    spark: SparkSession, table: str, limit: int = alerting.RECENT_ALERTS_LIMIT
) -> DataFrame:
    """Return the latest alerts, listing only their date partitions. Safe to run while the alert service is writing."""
    alerts = alerts_table(spark, table)
    return alerts.read_steadily(
        lambda df: freeze(alerting.get_latest_alerts(df, limit)),
        lambda: alerts.read_back(limit),
    )


def backfill_alerts(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Insert an alert for each flagged event that has no alert of the same severity. Suppression is not applied."""
    alerts = alerts_table(spark, table)
    alerts.append(
        alerting.find_missing_alerts(
            read_parquet(spark, source, schemas.ANOMALY_SCORES), alerts.read()
        )
    )
    return alerts.read()


def queue_notifications(
    spark: SparkSession,
    source: str,
    outbox: str,
    least_severity: str = DEFAULT_MIN_NOTIFY_SEVERITY,
) -> DataFrame:
    """Publish a chat notification to the outbox for each stored alert that meets the minimum severity."""
    topic = Topic(spark, outbox, schemas.NOTIFICATIONS)
    topic.publish(
        alerting.build_notifications(
            read_parquet(spark, source, schemas.ALERTS), least_severity
        )
    )
    return topic.read().select(*schemas.NOTIFICATIONS)
