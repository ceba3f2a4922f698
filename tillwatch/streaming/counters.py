"""Streaming service that maintains the lifetime counters."""

from __future__ import annotations

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch.operators.alerting import (
    SUPPRESSIONS_SCHEMA,
    get_active_suppressions,
    apply_alert_suppression,
)
from tillwatch.operators.dashboard import COUNTERS, count_rows
from tillwatch.schemas import ARRIVAL_ORDER, INPUT_TABLES
from tillwatch.session import freeze
from tillwatch.sources.live_tables import AggregateSpec, LiveTable
from tillwatch.streaming.runner import Feed

TOTALS = AggregateSpec(
    {"counter": "string", "label_set": "string"}, {"total": "bigint"}
)

_GRADING_COLUMNS = (*ARRIVAL_ORDER, "user_id", "anomaly_score", "is_anomaly")

_COUNTER_DEFINITIONS = [
    (counter, labels, f"topic = '{topic}' AND {condition}")
    for topic, counters in (
        COUNTERS | {"suppressed": [("alerts_deduplicated", "", "true")]}
    ).items()
    for counter, labels, condition in counters
]


def read_counters(spark: SparkSession, table: str) -> DataFrame:
    """Return every counter's current total. Safe to call while the service is running or before its first batch."""
    zero_counts = count_rows(
        spark.range(0),
        [(counter, labels, "false") for counter, labels, _ in _COUNTER_DEFINITIONS],
    )
    return TOTALS.merge(LiveTable(spark, table, TOTALS).read().union(zero_counts))


def _count_identical_messages(messages: DataFrame) -> DataFrame:
    """Collapse duplicate messages into one row with their count in ``n``."""
    return messages.groupBy(*messages.columns).agg(F.count("*").alias("n"))


def start_counters(
    spark: SparkSession,
    feed: Feed,
    table: str,
    transactions: str,
    enriched: str,
    drift: str,
    triggers: str,
    promotions: str,
) -> StreamingQuery:
    """Maintain the services' lifetime counters. The feed's source is the scores topic; other topics are arguments.

    Each batch adds its counts to the table. Alerts are counted as the router fires them, based on arrival time.
    """
    state = feed.state(spark)
    totals = LiveTable(spark, table, TOTALS)
    topics = {
        "anomaly_scores": (feed.source, _GRADING_COLUMNS),
        "raw_transactions": (transactions, ["msg_id"]),
        "enriched_features": (enriched, ["msg_id"]),
        "drift_events": (drift, ["drift_type", "feature"]),
        "retraining_triggers": (triggers, ["msg_id"]),
        "model_versions": (promotions, ["version"]),
    }

    def read_topic(topic: str) -> DataFrame:
        source, columns = topics[topic]
        stream_df = replace(feed, source=source).stream(
            spark, INPUT_TABLES[topic], columns, shares=len(topics)
        )
        return stream_df.withColumn("topic", F.lit(topic))

    def process_batch(counts_df: DataFrame, batch_id: int) -> None:
        suppressions = state.latest(before=batch_id).rows(SUPPRESSIONS_SCHEMA)
        decisions = freeze(
            apply_alert_suppression(
                counts_df.select(*_GRADING_COLUMNS, "n"), "arrived_at", suppressions
            )
        )
        # Among exact duplicates of an anomaly, at most one fires an alert.
        unpivot_expr = "stack(2, 'alerts', bigint(fired), 'suppressed', n - bigint(fired)) AS (topic, n)"
        alerts = decisions.selectExpr("severity", unpivot_expr)
        totals.add(
            count_rows(
                counts_df.unionByName(alerts, allowMissingColumns=True),
                _COUNTER_DEFINITIONS,
                "n",
            ),
            batch_id,
        )
        state.save(batch_id, rows=get_active_suppressions(decisions, suppressions))

    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    # Only anomalies need row-level detail. All other messages are pre-aggregated into a few counts on read.
    anomaly_exprs = (
        f"if(is_anomaly, {name}, NULL) AS {name}" for name in _GRADING_COLUMNS
    )
    messages = reduce(union_by_name, map(read_topic, topics)).selectExpr(
        "topic", "drift_type", "feature", *anomaly_exprs
    )
    return feed.start(messages, process_batch, condense=_count_identical_messages)
