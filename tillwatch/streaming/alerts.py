"""Streaming services that forward anomalies and route alerts from the score stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.severity import DEFAULT_MIN_NOTIFY_SEVERITY
from tillwatch.jobs.alerts import AlertOutputs, select_fired_alerts
from tillwatch.operators.alerting import (
    ALERT_INPUT_COLUMNS,
    SUPPRESSIONS_SCHEMA,
    get_active_suppressions,
    apply_alert_suppression,
)
from tillwatch.schemas import ALERTS, ANOMALY_SCORES, NOTIFICATIONS
from tillwatch.session import freeze, run_concurrently
from tillwatch.streaming.runner import Feed

# Arrival time is specific to each consumer, so it is not forwarded.
FORWARDED_ANOMALIES = {
    name: dtype for name, dtype in ANOMALY_SCORES.items() if name != "arrived_at"
}


def start_forwarder(spark: SparkSession, feed: Feed, output: str) -> StreamingQuery:
    """Forward anomalous events to a topic as JSON messages that round-trip losslessly."""
    anomalies_df = feed.stream(spark, ANOMALY_SCORES).filter("is_anomaly")
    return feed.start(
        anomalies_df, feed.output(spark, output, FORWARDED_ANOMALIES).publish
    )


def start_alert_router(
    spark: SparkSession,
    feed: Feed,
    table: str,
    outbox: str,
    tallies: str,
    least_severity: str = DEFAULT_MIN_NOTIFY_SEVERITY,
    announcements: str = "",
) -> StreamingQuery:
    """Assign severities to anomalies, suppress repeats by arrival time, store alerts and queue notifications.

    If ``announcements`` is set, every fired alert is also published to that topic.
    """
    feed.output(spark, outbox, NOTIFICATIONS)
    topic = feed.output(spark, announcements, ALERTS) if announcements else None
    state = feed.state(spark)
    outputs = AlertOutputs(spark, table, outbox, tallies, least_severity)

    def process_batch(anomalies_df: DataFrame, batch_id: int) -> None:
        suppressions_df = state.latest(before=batch_id).rows(SUPPRESSIONS_SCHEMA)
        triaged_df = freeze(
            apply_alert_suppression(anomalies_df, "arrived_at", suppressions_df)
        )
        run_concurrently(
            spark,
            lambda: outputs.write(triaged_df, batch_id),
            lambda: topic and topic.publish(select_fired_alerts(triaged_df), batch_id),
            lambda: state.save(
                batch_id, rows=get_active_suppressions(triaged_df, suppressions_df)
            ),
        )

    return feed.start(
        feed.stream(spark, ANOMALY_SCORES, ALERT_INPUT_COLUMNS).filter("is_anomaly"),
        process_batch,
    )
