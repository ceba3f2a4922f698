"""Dashboard chart metrics, computed directly from event data."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.clock import SECONDS_PER_MINUTE, seconds_between
from tillwatch.functions.numbers import is_finite
from tillwatch.functions.panels import (
    DURATION_BOUNDS,
    SCORE_BOUNDS,
    colour,
    cumulative_counts,
    with_bucket_quantiles,
)
from tillwatch.functions.severity import SEVERITY_NAMES
from tillwatch.operators.ticks import (
    expand_to_all_ticks,
    ceil_to_tick,
    compute_trailing_sums,
)
from tillwatch.ordering.asof import with_asof_max
from tillwatch.ordering.running import running
from tillwatch.ordering.summaries import Min, Sum
from tillwatch.session import freeze

RATE_SECONDS = SECONDS_PER_MINUTE
INCREASE_SECONDS = 5 * SECONDS_PER_MINUTE
RETRAINING_SECONDS = 10 * SECONDS_PER_MINUTE

# Maps each bucket upper bound, across all stages, to the name of its cumulative count column.
DURATION_COUNTERS = {
    bound: f"n_{index}"
    for index, bound in enumerate(sorted(set().union(*DURATION_BOUNDS.values())))
}


def throughput(transactions: DataFrame, scores: DataFrame) -> DataFrame:
    """Compute events produced, events processed and anomalies per second, over a trailing one-minute window."""
    produced = transactions.groupBy(ceil_to_tick("ts")).agg(
        F.count("*").alias("produced")
    )
    processed = scores.groupBy(ceil_to_tick("ts")).agg(
        F.count("*").alias("processed"), F.count_if("is_anomaly").alias("anomalies")
    )
    per_tick = freeze(produced.unionByName(processed, allowMissingColumns=True))
    time_axis = expand_to_all_ticks(scores.sparkSession.range(1).drop("id"), per_tick)
    rates = (
        f"{name} / {RATE_SECONDS} AS {name}_per_s"
        for name in ("produced", "processed", "anomalies")
    )
    return compute_trailing_sums(per_tick, [], RATE_SECONDS, time_axis).selectExpr(
        "tick", *rates
    )


def compute_backlogs(topics: Mapping[str, DataFrame]) -> DataFrame:
    """Compute consumer lag at every tick of each topic: the number of pending messages and the age of the oldest.

    A message is received at the later of its arrival and send times. The oldest pending message is the earliest sent
    among those received after the tick, which avoids exploding each message into one row per tick that it is pending.
    """
    unpivot_sql = "stack(2, ts, true, NULL, greatest(ts, arrived_at), false, ts) AS (time, is_sending, sent_at)"
    events = reduce(
        DataFrame.union,
        (
            df.selectExpr(f"'{name}' AS topic", unpivot_sql)
            for name, df in topics.items()
        ),
    )
    agg_exprs = (
        "count_if(is_sending) AS sent",
        "count_if(NOT is_sending) AS received",
        "min(sent_at) AS sent_at",
    )
    per_tick = freeze(
        events.groupBy("topic", ceil_to_tick("time")).agg(*map(F.expr, agg_exprs))
    )

    topic_dfs = (
        per_tick.sparkSession.range(1).select(F.lit(name).alias("topic"))
        for name in topics
    )
    time_axes = (
        expand_to_all_ticks(topic_df, per_tick.filter(F.col("topic") == name))
        for topic_df, name in zip(topic_dfs, topics)
    )
    filled = freeze(
        reduce(DataFrame.union, time_axes)
        .join(per_tick, ["topic", "tick"], "left")
        .fillna(0)
    )
    running_totals = {"n_sent": Sum("sent"), "n_received": Sum("received")}
    oldest_wait = F.when(F.col("n_waiting") > 0, seconds_between("oldest", "tick"))
    return (
        running(
            filled,
            ["tick"],
            ["topic"],
            through=running_totals,
            after={"oldest": Min("sent_at")},
        )
        .withColumns(
            {
                "tick": F.timestamp_seconds("tick"),
                "n_waiting": F.col("n_sent") - F.col("n_received"),
            }
        )
        .select(
            "topic",
            "tick",
            *running_totals,
            "n_waiting",
            oldest_wait.alias("oldest_wait_s"),
        )
    )


def drift_increase(reports: DataFrame) -> DataFrame:
    """Count drift reports over a trailing five-minute window, for every observed pair of drift type and feature."""
    labels = ["drift_type", "feature"]
    labelled = reports.fillna("unknown", labels)
    per_tick = freeze(
        labelled.groupBy(ceil_to_tick("ts"), *labels).agg(
            F.count("*").alias("n_events")
        )
    )
    time_axis = expand_to_all_ticks(per_tick.select(*labels).distinct(), per_tick)
    return compute_trailing_sums(per_tick, labels, INCREASE_SECONDS, time_axis)


def alert_rates(alerts: DataFrame) -> DataFrame:
    """Compute the alert count and rate per severity over a trailing five-minute window."""
    per_tick = freeze(
        alerts.groupBy(ceil_to_tick("ts"), "severity").agg(
            F.count("*").alias("n_alerts")
        )
    )
    severities = alerts.sparkSession.range(1).select(
        F.explode(F.lit(list(SEVERITY_NAMES))).alias("severity")
    )
    sums = compute_trailing_sums(
        per_tick,
        ["severity"],
        INCREASE_SECONDS,
        expand_to_all_ticks(severities, per_tick),
    )
    return sums.withColumn("alerts_per_s", F.col("n_alerts") / INCREASE_SECONDS)


def seconds_since_drift(scores: DataFrame, reports: DataFrame) -> DataFrame:
    """Compute the time since the last drift report, or since the start if none, at every tick of the scoring period."""
    period = freeze(
        scores.agg(F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"))
    )
    boundary_ticks = period.selectExpr(
        "explode(array(started_at, ended_at)) AS ts"
    ).select(ceil_to_tick("ts"))
    latest_reports = reports.groupBy(ceil_to_tick("ts")).agg(
        F.expr("struct(unix_micros(max(ts)) AS time) AS entry")
    )
    time_axis = expand_to_all_ticks(period.select("started_at"), boundary_ticks)
    elapsed = seconds_between("coalesce(last_drift_at, started_at)", "tick")
    return (
        with_asof_max(
            time_axis,
            "tick",
            latest_reports.withColumnRenamed("tick", "since"),
            "drift",
        )
        .selectExpr(
            "timestamp_seconds(tick) AS tick",
            "timestamp_micros(drift.time) AS last_drift_at",
            "started_at",
        )
        .withColumns(
            {
                "seconds_since_drift": elapsed,
                "colour": colour("seconds_since_drift", elapsed),
            }
        )
        .drop("started_at")
    )


def explode_score_buckets(histograms: DataFrame) -> DataFrame:
    """Explode the cumulative ``counts`` array into one row per histogram bucket."""
    exploded = histograms.selectExpr(
        "*", "posexplode(counts) AS (_bound, n_cumulative)"
    )
    return exploded.select(
        *histograms.drop("counts").columns,
        F.get(F.lit(list(SCORE_BOUNDS)), "_bound").alias("le"),
        "n_cumulative",
        F.expr("n_cumulative - coalesce(get(counts, _bound - 1), 0) AS n_bucket"),
    )


def score_distribution(scores: DataFrame) -> DataFrame:
    """Compute the anomaly score histogram for each model version."""
    return explode_score_buckets(
        scores.filter(is_finite("anomaly_score"))
        .groupBy(F.expr("coalesce(model_version, 0) AS model_version"))
        .agg(cumulative_counts("anomaly_score", SCORE_BOUNDS).alias("counts"))
    )


def compute_duration_histograms(timings: DataFrame) -> DataFrame:
    """Compute each stage's all-time duration histogram, count and sum, including stages with no observations."""
    buckets = []
    for stage, bounds in DURATION_BOUNDS.items():
        stage_filter = f"stage = '{stage}'"
        totals_sql = f"count_if({stage_filter}) AS n_observed, coalesce(sum(duration_s) FILTER (WHERE {stage_filter}), 0) AS sum_s"
        for bound in (*map(float, bounds), "+Inf"):
            cumulative_sql = f"count_if({stage_filter} AND duration_s <= double('{bound}')) AS n_cumulative"
            buckets.append(
                f"struct('{stage}' AS stage, '{bound}' AS le, {cumulative_sql}, {totals_sql})"
            )
    valid_timings = timings.filter(is_finite("duration_s"))
    return valid_timings.selectExpr(f"array({', '.join(buckets)}) AS buckets").select(
        F.inline("buckets")
    )


def compute_duration_quantiles(timings: DataFrame) -> DataFrame:
    """Estimate P50, P95 and P99 of each stage's recent durations from its fixed histogram buckets."""
    return quantiles_of_counts(duration_counts(timings))


def duration_counts(timings: DataFrame) -> DataFrame:
    """Compute trailing total and cumulative bucket counts per stage and tick. Counts are additive across batches."""
    per_tick = (
        timings.filter(is_finite("duration_s") & F.col("stage").isin(*DURATION_BOUNDS))
        .groupBy(ceil_to_tick("ts"), "stage")
        .agg(
            F.count("*").alias("n_observed"),
            *(
                F.expr(f"count_if(duration_s <= {bound}D) AS {name}")
                for bound, name in DURATION_COUNTERS.items()
            ),
        )
    )
    return compute_trailing_sums(
        per_tick,
        ["stage"],
        f"if(stage = 'retrain', {RETRAINING_SECONDS}, {RATE_SECONDS})",
    )


def quantiles_of_counts(counts: DataFrame) -> DataFrame:
    """Estimate P50, P95 and P99 for each row of ``duration_counts``."""

    def build_when_clause(stage: str) -> str:
        buckets = (
            f"struct({bound}D AS bound, {DURATION_COUNTERS[bound]} AS n)"
            for bound in DURATION_BOUNDS[stage]
        )
        return f"WHEN '{stage}' THEN array({', '.join(buckets)})"

    return (
        counts.selectExpr(
            "*",
            f"CASE stage {' '.join(map(build_when_clause, DURATION_BOUNDS))} END AS buckets",
        )
        .select("stage", "tick", "n_observed", "buckets")
        .transform(with_bucket_quantiles)
    )
