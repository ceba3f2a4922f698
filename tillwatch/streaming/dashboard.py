"""Streaming service that maintains the dashboard's summary metrics."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillwatch.operators import refreshes
from tillwatch.operators.refreshes import (
    LATEST_REFRESH_METRICS,
    RECENT_SCORES_SCHEMA,
    REFRESH_METRICS,
)
from tillwatch.schemas import ANOMALY_SCORES, DRIFT_EVENTS
from tillwatch.session import freeze, run_concurrently
from tillwatch.sources.live_tables import LiveTable
from tillwatch.streaming.runner import Feed


def _ticks_table(spark: SparkSession, table: str) -> LiveTable:
    return LiveTable(spark, f"{table}/ticks", REFRESH_METRICS)


def _newest(spark: SparkSession, table: str) -> LiveTable:
    return LiveTable(spark, f"{table}/newest", LATEST_REFRESH_METRICS)


def read_refreshes(spark: SparkSession, table: str) -> DataFrame:
    """Return the summary metrics for every 10-second refresh so far. Safe to call while the service is running."""
    return _ticks_table(spark, table).read()


def read_panels(spark: SparkSession, table: str) -> DataFrame:
    """Return the latest summary metrics with their status colours. Read cost is independent of traffic volume."""
    return refreshes.build_latest_panels(_newest(spark, table).read())


def start_dashboard(
    spark: SparkSession, feed: Feed, table: str, drift: str
) -> StreamingQuery:
    """Maintain the summary metrics for every 10-second refresh from the scores and drift events topics.

    Each batch needs only the latest totals and the anomaly flags of the last 1000 scores. Drift events may arrive
    out of order.
    """
    state = feed.state(spark)
    ticks_table = _ticks_table(spark, table)
    latest_table = _newest(spark, table)
    scores = feed.stream(
        spark,
        ANOMALY_SCORES,
        [*RECENT_SCORES_SCHEMA, "model_version", "threshold_used", "phase"],
        shares=2,
    )
    drift_events = replace(feed, source=drift).stream(
        spark, DRIFT_EVENTS, ["ts"], shares=2
    )

    def process_batch(messages: DataFrame, batch_id: int) -> None:
        # The latest totals are written last, so they include this batch only if it has already completed.
        if latest_table.has(batch_id):
            return
        new_scores = messages.filter("arrived_at IS NOT NULL")
        window_scores = freeze(
            refreshes.select_rate_window_scores(
                new_scores, state.latest(before=batch_id).rows(RECENT_SCORES_SCHEMA)
            )
        )
        deltas = freeze(
            refreshes.compute_tick_deltas(
                new_scores, window_scores, messages.filter("ts IS NOT NULL")
            )
        )
        run_concurrently(
            spark,
            lambda: ticks_table.add(
                refreshes.accumulate_deltas(deltas, latest_table.merged()), batch_id
            ),
            lambda: state.save(
                batch_id, rows=refreshes.get_recent_scores(window_scores)
            ),
        )
        latest_table.add(LATEST_REFRESH_METRICS.merge(deltas), batch_id)

    events = scores.unionByName(drift_events, allowMissingColumns=True).dropna(
        "all", subset=["arrived_at", "ts"]
    )
    return feed.start(events, process_batch)
