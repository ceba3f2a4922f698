"""Per-user payment velocity features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.clock import (
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    seconds_between,
)
from tillwatch.functions.risk import (
    BURST_PAYMENTS_PER_HOUR,
    USUAL_PAYMENTS_PER_HOUR,
    field_or_default,
)
from tillwatch.operators.enrichment import filter_known_users
from tillwatch.ordering.periods import with_periods
from tillwatch.ordering.running import running
from tillwatch.ordering.summaries import Count, Sum
from tillwatch.ordering.trailing import with_trailing_summaries
from tillwatch.schemas import EVENT_ORDER, Schema
from tillwatch.session import freeze

RESET_SECONDS = SECONDS_PER_MINUTE

VELOCITY_COUNTERS_SCHEMA: Schema = {
    "user_id": "bigint",
    "reset_at": "timestamp",
    "tx_count": "bigint",
}
COUNTED_PAYMENTS_SCHEMA = {"msg_id": "bigint"} | VELOCITY_COUNTERS_SCHEMA


def compute_hourly_velocity(transactions: DataFrame) -> DataFrame:
    """Count each user's payments in the trailing hour, alongside the count reported by the producer."""
    reported_count = field_or_default("transactions_last_hour").alias("claimed")
    rows = filter_known_users(transactions).select(
        "msg_id", "user_id", "ts", reported_count
    )
    return with_trailing_summaries(
        rows, ["user_id"], "ts", SECONDS_PER_HOUR, {"n_last_hour": Count()}
    ).selectExpr(
        "msg_id",
        "user_id",
        "n_last_hour",
        f"n_last_hour / {USUAL_PAYMENTS_PER_HOUR} AS velocity_ratio",
        f"n_last_hour > {BURST_PAYMENTS_PER_HOUR} AS is_burst",
        "claimed",
    )


def compute_lazy_reset_velocity(transactions: DataFrame) -> DataFrame:
    """Compute a per-user counter that resets on the first payment at least a minute after its previous reset."""
    rows = filter_known_users(transactions).select("msg_id", "user_id", "ts")
    return with_periods(
        rows, EVENT_ORDER, ["user_id"], F.lit(RESET_SECONDS)
    ).selectExpr(
        "msg_id", "user_id", "period_start AS reset_at", "period_position AS tx_count"
    )


def count_arrivals(
    payments: DataFrame, counters: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Compute the lazy-reset counter by arrival time, resuming from ``counters``.

    Return the counted payments and the counters that have not yet expired.
    """
    order = ["arrived_at", "is_new", "msg_id"]
    rows = payments.selectExpr(
        "user_id", "arrived_at", "1L AS n", "true AS is_new", "msg_id"
    ).union(counters.selectExpr(*VELOCITY_COUNTERS_SCHEMA, "false", "NULL"))
    periods = freeze(with_periods(rows, order, ["user_id"], F.lit(RESET_SECONDS)))
    running_counts = running(
        periods, order, ["user_id", "period_start"], through={"tx_count": Sum("n")}
    )
    active_counters = (
        periods.withColumn("now", payments.agg(F.max("arrived_at")).scalar())
        .filter(seconds_between("period_start", "now") < RESET_SECONDS)
        .groupBy("user_id", "period_start")
        .sum("n")
    )
    counted = (
        running_counts.filter("is_new")
        .withColumnRenamed("period_start", "reset_at")
        .select(*COUNTED_PAYMENTS_SCHEMA)
    )
    return counted, active_counters.toDF(*VELOCITY_COUNTERS_SCHEMA)
