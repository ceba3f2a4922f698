"""Approximate aggregates from mergeable sketches, which shuffle a few kilobytes per group regardless of row count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    period_start,
    utc_date,
)
from tillwatch.functions.numbers import is_finite
from tillwatch.functions.panels import QUANTILES
from tillwatch.models.controller import HIGH_RATE, LOW_RATE
from tillwatch.operators.enrichment import filter_known_users

# A quantile sketch with accuracy k has a relative rank error of at most 1/k.
_DURATION_ACCURACY = 2_000
_SCORE_ACCURACY = 10_000

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_HLL_PRECISION_BITS = 14

# With this many counters, the error in a user's count is below 0.05% of all flagged events.
_MAX_TRACKED_USERS = 8_192
_HEAVY_HITTER_SHARE = 0.0075


def estimate_duration_percentiles(timings: DataFrame) -> DataFrame:
    """Compute the approximate P50, P95 and P99 and the maximum duration per stage and hour."""
    percentiles = F.percentile_approx(
        "duration_s", list(QUANTILES.values()), _DURATION_ACCURACY
    )
    return (
        timings.filter(is_finite("duration_s") & (F.col("duration_s") >= 0))
        .groupBy("stage", period_start("ts", SECONDS_PER_HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("n_observed"),
            *(percentiles[index].alias(name) for index, name in enumerate(QUANTILES)),
            F.max("duration_s").alias("max_s"),
        )
    )


def estimate_score_cutoffs(score_history: DataFrame) -> DataFrame:
    """Estimate the score cutoffs at both ends of the target anomaly rate range, per day and model version."""
    cutoffs = F.percentile_approx(
        "anomaly_score", [1 - HIGH_RATE, 1 - LOW_RATE], _SCORE_ACCURACY
    )
    return (
        score_history.filter(is_finite("anomaly_score"))
        .groupBy(
            utc_date("ts").alias("event_date"),
            F.expr("coalesce(model_version, 0) AS model_version"),
        )
        .agg(
            F.count("*").alias("n_scores"),
            cutoffs[0].alias("cutoff_low"),
            cutoffs[1].alias("cutoff_high"),
        )
    )


def estimate_active_users(scores: DataFrame) -> DataFrame:
    """Estimate distinct active and flagged users per hour and day. Daily counts merge the hourly HLL sketches."""
    hourly_sketches = (
        filter_known_users(scores)
        .groupBy(period_start("ts", SECONDS_PER_HOUR).alias("hour"))
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg("user_id", _HLL_PRECISION_BITS).alias("users"),
            F.hll_sketch_agg(
                F.expr("if(is_anomaly, user_id, NULL)"), _HLL_PRECISION_BITS
            ).alias("flagged_users"),
        )
    )
    periods = F.create_map(
        F.lit("hour"), "hour", F.lit("day"), period_start("hour", SECONDS_PER_DAY)
    )
    return (
        hourly_sketches.select("*", F.explode(periods).alias("grain", "period_start"))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"n_{name}")
                for name in ("users", "flagged_users")
            ),
        )
    )


def find_heavy_hitter_users(scores: DataFrame) -> DataFrame:
    """Return the users with a large share of flagged events: all with at least 1%, and none with under 0.5%."""
    flagged = filter_known_users(scores).filter("is_anomaly")
    top_k_sql = f"approx_top_k(user_id, {int(2 / _HEAVY_HITTER_SHARE)}, {_MAX_TRACKED_USERS}) AS leaders"
    return (
        flagged.selectExpr(top_k_sql, "count(*) AS n_total")
        .selectExpr("inline(leaders) AS (user_id, n_flagged)", "n_total")
        .filter(F.col("n_flagged") >= _HEAVY_HITTER_SHARE * F.col("n_total"))
    )
