"""Streaming services that incrementally update the dashboard charts.

Each service adds per-batch aggregates to a live table and keeps no other state. No watermark is used, so late rows
still update the ticks they belong to.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.clock import seconds_between
from tillwatch.functions.numbers import is_finite
from tillwatch.functions.panels import SCORE_BOUNDS, cumulative_counts
from tillwatch.functions.severity import SEVERITY_NAMES
from tillwatch.operators.charts import (
    DURATION_COUNTERS,
    INCREASE_SECONDS,
    RATE_SECONDS,
    duration_counts,
    explode_score_buckets,
    quantiles_of_counts,
    score_distribution,
)
from tillwatch.operators.scrapes import SERIES_KEY, latest_gauges
from tillwatch.operators.ticks import ceil_to_tick, compute_trailing_sums
from tillwatch.schemas import (
    ALERTS,
    ANOMALY_SCORES,
    DRIFT_EVENTS,
    METRIC_SAMPLES,
    RAW_TRANSACTIONS,
    STAGE_TIMINGS,
)
from tillwatch.sources.live_tables import AggregateSpec, LiveTable
from tillwatch.sources.topics import PARQUET
from tillwatch.streaming.runner import Feed

MAX_DELAY_SECONDS = 600


def _per_tick_spec(
    labels: Sequence[str],
    count_cols: Sequence[str],
    seconds: int = RATE_SECONDS,
    **rates: str,
) -> AggregateSpec:
    """Build a spec for trailing-window counts per tick. ``rates`` maps per-second rate columns to their counts."""
    rate_exprs = (
        f"{count_col} / {seconds} AS {rate_col}"
        for rate_col, count_col in rates.items()
    )
    key_schema = {"tick": "timestamp"} | dict.fromkeys(labels, "string")
    return AggregateSpec(
        key_schema, dict.fromkeys(count_cols, "bigint"), shown=("*", *rate_exprs)
    )


ANOMALY_RATES = _per_tick_spec(
    [], ["n_events", "n_anomalies"], anomalies_per_s="n_anomalies"
)
THROUGHPUT = _per_tick_spec(
    [],
    ["n_produced", "n_processed"],
    produced_per_s="n_produced",
    processed_per_s="n_processed",
)
HEATMAP_CELLS = _per_tick_spec(["le"], ["n_cumulative"], rate_per_s="n_cumulative")
ALERT_RATES = _per_tick_spec(
    ["severity"], ["n_alerts"], INCREASE_SECONDS, alerts_per_s="n_alerts"
)
DRIFT_INCREASE = _per_tick_spec(["drift_type", "feature"], ["n_events"])
SCORE_BUCKETS = AggregateSpec(
    {"model_version": "bigint", "le": "string"},
    {"n_cumulative": "bigint", "n_bucket": "bigint"},
)
DURATIONS = replace(
    _per_tick_spec(["stage"], ["n_observed", *DURATION_COUNTERS.values()]),
    shown=quantiles_of_counts,
)
GAUGES = AggregateSpec(
    dict.fromkeys(SERIES_KEY, "string"),
    maxima={
        "latest": "struct<read_at timestamp, reading double>",
        "sampled_at": "timestamp",
    },
    shown=(
        *SERIES_KEY,
        "latest.reading",
        "latest.read_at",
        "NOT sampled_at <=> latest.read_at AS is_stale",
    ),
)

CHARTS = {
    "anomaly_rates": ANOMALY_RATES,
    "throughput": THROUGHPUT,
    "heatmap": HEATMAP_CELLS,
    "histogram": SCORE_BUCKETS,
    "alert_rates": ALERT_RATES,
    "drift_increase": DRIFT_INCREASE,
    "durations": DURATIONS,
    "gauges": GAUGES,
}


def read_chart(spark: SparkSession, name: str, table: str) -> DataFrame:
    """Return the current rows of a live chart. Safe to call while its service is running."""
    if name not in CHARTS:
        raise ValueError(f"There is no chart {name}, only {', '.join(CHARTS)}.")
    return LiveTable(spark, table, CHARTS[name]).read()


def _start_chart_writer(
    feed: Feed,
    stream_df: DataFrame,
    table: str,
    spec: AggregateSpec,
    aggregate: Callable[[DataFrame], DataFrame],
) -> StreamingQuery:
    chart = LiveTable(stream_df.sparkSession, table, spec)
    return feed.start_writer(
        stream_df.writeStream.foreachBatch(
            lambda df, batch_id: chart.add(aggregate(df), batch_id)
        )
    )


def start_anomaly_rates(
    spark: SparkSession,
    feed: Feed,
    table: str,
    too_late: str,
    max_delay_seconds: int = MAX_DELAY_SECONDS,
) -> StreamingQuery:
    """Maintain event and anomaly counts per tick over a trailing one-minute event-time window.

    Lateness is measured against each row's own arrival time. A watermark would depend on batch boundaries, could be
    advanced by a single future-dated event, and could not route the rows it drops to a side output.
    """
    rates_table = LiveTable(spark, table, ANOMALY_RATES)
    late_topic = feed.output(spark, too_late, ANOMALY_SCORES, PARQUET)
    is_too_late = seconds_between("ts", "arrived_at") > max_delay_seconds

    def process_batch(scores: DataFrame, batch_id: int) -> None:
        late_topic.publish(scores.filter(is_too_late), batch_id)
        counts = F.count("*").alias("n_events"), F.count_if("is_anomaly").alias(
            "n_anomalies"
        )
        per_tick = scores.filter(~is_too_late).groupBy(ceil_to_tick("ts")).agg(*counts)
        rates_table.add(compute_trailing_sums(per_tick, [], RATE_SECONDS), batch_id)

    return feed.start(feed.stream(spark, ANOMALY_SCORES), process_batch)


def start_throughput(
    spark: SparkSession, feed: Feed, table: str, transactions: str
) -> StreamingQuery:
    """Maintain counts of payments produced and scores processed per tick over a trailing one-minute window.

    The feed's source is the scores topic. Scores are counted by arrival time and payments by event time.
    """
    payments = replace(feed, source=transactions).stream(
        spark, RAW_TRANSACTIONS, ["ts"], shares=2
    )
    scores = feed.stream(spark, ANOMALY_SCORES, ["arrived_at"], shares=2)
    events = payments.selectExpr("ts", "true AS is_payment").union(
        scores.selectExpr("arrived_at", "false")
    )

    def aggregate_batch(df: DataFrame) -> DataFrame:
        counts = F.expr("count_if(is_payment) AS n_produced"), F.expr(
            "count_if(NOT is_payment) AS n_processed"
        )
        return compute_trailing_sums(
            df.groupBy(ceil_to_tick("ts")).agg(*counts), [], RATE_SECONDS
        )

    return _start_chart_writer(feed, events, table, THROUGHPUT, aggregate_batch)


def start_score_heatmap(spark: SparkSession, feed: Feed, table: str) -> StreamingQuery:
    """Maintain score rates per tick and cumulative bucket over a trailing one-minute arrival-time window."""
    scores = feed.stream(spark, ANOMALY_SCORES, ["arrived_at", "anomaly_score"]).filter(
        is_finite("anomaly_score")
    )

    def aggregate_batch(df: DataFrame) -> DataFrame:
        counts = cumulative_counts("anomaly_score", SCORE_BOUNDS).alias("counts")
        per_tick = explode_score_buckets(
            df.groupBy(ceil_to_tick("arrived_at")).agg(counts)
        ).drop("n_bucket")
        return compute_trailing_sums(per_tick, ["le"], RATE_SECONDS)

    return _start_chart_writer(feed, scores, table, HEATMAP_CELLS, aggregate_batch)


def start_score_histogram(
    spark: SparkSession, feed: Feed, table: str
) -> StreamingQuery:
    """Maintain an all-time score histogram for each model version."""
    scores = feed.stream(spark, ANOMALY_SCORES, ["model_version", "anomaly_score"])
    return _start_chart_writer(feed, scores, table, SCORE_BUCKETS, score_distribution)


def start_alert_rates(spark: SparkSession, feed: Feed, table: str) -> StreamingQuery:
    """Maintain alert counts and rates per tick and severity over a trailing five minutes, omitting empty windows."""
    alerts = feed.stream(spark, ALERTS, ["ts", "severity"]).filter(
        F.col("severity").isin(*SEVERITY_NAMES)
    )

    def aggregate_batch(df: DataFrame) -> DataFrame:
        per_tick = df.groupBy(ceil_to_tick("ts"), "severity").agg(
            F.count("*").alias("n_alerts")
        )
        return compute_trailing_sums(per_tick, ["severity"], INCREASE_SECONDS)

    return _start_chart_writer(feed, alerts, table, ALERT_RATES, aggregate_batch)


def start_drift_increase(spark: SparkSession, feed: Feed, table: str) -> StreamingQuery:
    """Maintain drift event counts per tick, type and feature over a trailing five minutes, omitting empty windows."""
    labels = ["drift_type", "feature"]

    def aggregate_batch(df: DataFrame) -> DataFrame:
        per_tick = df.groupBy(ceil_to_tick("ts"), *labels).agg(
            F.count("*").alias("n_events")
        )
        return compute_trailing_sums(per_tick, labels, INCREASE_SECONDS)

    return _start_chart_writer(
        feed,
        feed.stream(spark, DRIFT_EVENTS).fillna("unknown", labels),
        table,
        DRIFT_INCREASE,
        aggregate_batch,
    )


def start_duration_quantiles(
    spark: SparkSession, feed: Feed, table: str
) -> StreamingQuery:
    """Maintain P50, P95 and P99 of recent durations per tick and stage, omitting empty windows.

    Quantiles are not additive, so each batch stores bucket counts and the quantiles are interpolated on read.
    """
    timings = feed.stream(spark, STAGE_TIMINGS, ["ts", "stage", "duration_s"])
    return _start_chart_writer(feed, timings, table, DURATIONS, duration_counts)


def start_gauges(spark: SparkSession, feed: Feed, table: str) -> StreamingQuery:
    """Maintain the latest reading per gauge and instance. Readings may arrive out of order."""
    return _start_chart_writer(
        feed, feed.stream(spark, METRIC_SAMPLES), table, GAUGES, latest_gauges
    )
