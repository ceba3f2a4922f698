"""Build, deduplicate and summarize rows of the scored history table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.features import features_json
from tillwatch.operators.delivery import deduplicate_deliveries
from tillwatch.schemas import ARRIVAL_ORDER, SCORED_EVENTS, SOURCE_MESSAGE


def to_history_rows(scores: DataFrame) -> DataFrame:
    """Convert scored events to the history schema, serializing the model features as JSON."""
    return scores.withColumn("features_json", features_json()).selectExpr(
        *SCORED_EVENTS, *SOURCE_MESSAGE, "false AS rescored"
    )


def filter_unseen_events(
    messages: DataFrame, seen: DataFrame, narrowed: bool = False
) -> DataFrame:
    """Return the first delivery of each event whose id is not in ``seen``, plus all messages without an id.

    ``seen`` may be large, so it is first semi-joined to the incoming ids, unless ``narrowed`` says it is already
    filtered. For a small batch of messages, Spark does this without shuffling ``seen``. Each seen id is then treated
    as its event's earliest delivery during deduplication, so the messages are shuffled only once.
    """
    seen_ids = seen.select("event_id").filter("event_id IS NOT NULL")
    if not narrowed:
        seen_ids = seen_ids.join(
            messages.select("event_id").distinct(), "event_id", "left_semi"
        ).distinct()
    prior_deliveries = seen_ids.withColumn("_is_new", F.lit(False))
    deliveries = messages.withColumn("_is_new", F.lit(True)).unionByName(
        prior_deliveries, allowMissingColumns=True
    )
    return (
        deduplicate_deliveries(deliveries, ["_is_new", *ARRIVAL_ORDER])
        .filter("_is_new")
        .drop("_is_new")
    )


def summarize_by_day(history: DataFrame) -> DataFrame:
    """Return the counts and timestamp range for each ``event_date``."""
    return history.groupBy("event_date").agg(
        F.count("*").alias("n_rows"),
        F.count_if("is_anomaly").alias("n_anomalies"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("event_id").alias("n_events"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
