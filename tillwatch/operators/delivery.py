"""Deduplicate redelivered messages and audit duplicate, late and out-of-order deliveries."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.clock import SECONDS_PER_HOUR, period_start, seconds_between
from tillwatch.operators.enrichment import WINDOW_SECONDS
from tillwatch.ordering.running import running
from tillwatch.ordering.summaries import Max
from tillwatch.schemas import ARRIVAL_ORDER


def deduplicate_deliveries(
    messages: DataFrame, order_by: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Keep the first message per ``event_id``, sorted by ``order_by``, and all messages with a null ``event_id``.

    Spark also applies the rank limit before the shuffle, so a heavily duplicated id shuffles only one row per task.
    """
    event_window = Window.partitionBy(
        "event_id", F.expr("if(event_id IS NULL, msg_id, 0)")
    ).orderBy(*order_by)
    return (
        messages.withColumn("_delivery", F.row_number().over(event_window))
        .filter("_delivery = 1")
        .drop("_delivery")
    )


def audit_deliveries(topics: Mapping[str, DataFrame]) -> DataFrame:
    """Count redelivered, late and out-of-order messages per topic and arrival hour. Ordering is checked per user."""
    topic_dfs = (
        messages.select(
            F.lit(name).alias("topic"),
            "msg_id",
            "arrived_at",
            "event_id",
            "user_id",
            "ts",
        )
        for name, messages in topics.items()
    )
    messages = reduce(DataFrame.unionByName, topic_dfs)
    hour_start = period_start("arrived_at", SECONDS_PER_HOUR).alias("hour_start")
    delay = seconds_between("ts", "arrived_at")

    arrivals = messages.withColumn("has_id", F.col("event_id").isNotNull())
    hourly_stats = (
        running(
            arrivals,
            ARRIVAL_ORDER,
            ["user_id", "topic"],
            before={"newest_ts": Max("ts")},
        )
        .groupBy("topic", hour_start)
        .agg(
            F.count("*").alias("n_messages"),
            F.count_if("has_id").alias("n_with_id"),
            F.count_if(delay > WINDOW_SECONDS).alias("n_late"),
            F.expr(
                "count_if(user_id IS NOT NULL AND newest_ts > ts) AS n_out_of_order"
            ),
            F.max(delay).alias("max_delay_s"),
        )
    )
    first_delivery_counts = (
        messages.filter("event_id IS NOT NULL")
        .groupBy("topic", "event_id")
        .agg(F.min("arrived_at").alias("arrived_at"))
        .groupBy("topic", hour_start)
        .agg(F.count("*").alias("n_first"))
    )
    return hourly_stats.join(
        first_delivery_counts, ["topic", "hour_start"], "left"
    ).selectExpr(
        "topic",
        "hour_start",
        "n_messages",
        "n_with_id - coalesce(n_first, 0) AS n_redelivered",
        "n_late",
        "n_out_of_order",
        "max_delay_s",
    )
