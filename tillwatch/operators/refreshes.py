"""The dashboard's headline metrics at every refresh, computed incrementally from batches of messages.

Every metric is a sum or a maximum over all messages received by its tick. A batch's contribution to a tick can
therefore be merged with those of other batches, regardless of which stream is ahead.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.clock import MICROS_PER_SECOND
from tillwatch.functions.numbers import finite_sql
from tillwatch.functions.phases import PHASES, phase_code
from tillwatch.models.controller import MIN_RATE_ROWS, RATE_WINDOW
from tillwatch.operators.dashboard import unpivot_to_panels
from tillwatch.operators.ticks import ceil_to_tick
from tillwatch.ordering.running import running
from tillwatch.ordering.summaries import Max, Sum
from tillwatch.ordering.trailing import count_in_last_rows
from tillwatch.schemas import ARRIVAL_ORDER, ENVELOPE
from tillwatch.session import freeze
from tillwatch.sources.live_tables import AggregateSpec

REFRESH_SECONDS = 10

RECENT_SCORES_SCHEMA = ENVELOPE | {"is_anomaly": "boolean"}

# Metrics taken from the latest score with a valid value, mapped to their SQL expression and data type.
_GAUGES = {
    "model_version": ("model_version", "bigint"),
    "threshold": (finite_sql("threshold_used"), "double"),
    "phase": (f"if(phase IN {tuple(PHASES)}, phase, NULL)", "string"),
}


def _timestamped_type(data_type: str) -> str:
    return f"struct<arrived_at timestamp, msg_id bigint, value {data_type}>"


# ``earliest`` holds negated epoch microseconds, so that it can also be aggregated as a maximum.
REFRESH_METRICS = AggregateSpec(
    key={"tick": "timestamp"},
    sums=dict.fromkeys(
        ("events_processed", "anomalies_detected", "n_drift_events"), "bigint"
    ),
    maxima={
        name: _timestamped_type(data_type) for name, (_, data_type) in _GAUGES.items()
    }
    | {
        "rate": _timestamped_type("double"),
        "last_drift": "timestamp",
        "earliest": "bigint",
    },
    shown=(
        "tick",
        "events_processed",
        "anomalies_detected",
        "rate.value AS anomaly_rate_percent",
        *(f"{name}.value AS {name}" for name in _GAUGES),
        "n_drift_events",
        f"(unix_micros(tick) - coalesce(unix_micros(last_drift), -earliest)) / {MICROS_PER_SECOND}D AS seconds_since_drift",
    ),
)

LATEST_REFRESH_METRICS = replace(
    REFRESH_METRICS, key={}, maxima=REFRESH_METRICS.maxima | REFRESH_METRICS.key
)


def select_rate_window_scores(scores: DataFrame, recent_scores: DataFrame) -> DataFrame:
    """Select the new and recent scores needed for each tick's rate. Busy ticks are trimmed before the shuffle."""
    recency = F.row_number().over(
        Window.partitionBy("tick").orderBy(*map(F.desc, ARRIVAL_ORDER))
    )
    ranked = scores.select(
        *RECENT_SCORES_SCHEMA, ceil_to_tick("arrived_at", REFRESH_SECONDS)
    ).withColumn("recency", recency)
    return ranked.filter(F.col("recency") <= RATE_WINDOW).unionByName(
        recent_scores, allowMissingColumns=True
    )


def get_recent_scores(window_scores: DataFrame) -> DataFrame:
    """Return the latest scores, which the next batch may need to compute its rates."""
    return (
        window_scores.orderBy(*map(F.desc, ARRIVAL_ORDER))
        .limit(RATE_WINDOW)
        .select(*RECENT_SCORES_SCHEMA)
    )


def compute_tick_deltas(
    scores: DataFrame, window_scores: DataFrame, drift_reports: DataFrame
) -> DataFrame:
    """Aggregate scores and drift reports into non-cumulative metrics for each tick that has any."""
    tick = ceil_to_tick("arrived_at", REFRESH_SECONDS)
    timestamped = "struct(arrived_at, msg_id, {} AS value)".format
    score_metrics = scores.groupBy(tick).agg(
        F.expr("count(*) AS events_processed"),
        F.expr("count_if(is_anomaly) AS anomalies_detected"),
        F.expr("-unix_micros(min(arrived_at)) AS earliest"),
        *(
            F.expr(f"max(nvl2({value}, {timestamped(value)}, NULL)) AS {name}")
            for name, (value, _) in _GAUGES.items()
        ),
    )
    percent_sql = f"if(n_window >= {MIN_RATE_ROWS}, 100 * n_matching / n_window, NULL)"
    window_counts = count_in_last_rows(
        window_scores, ARRIVAL_ORDER, F.col("is_anomaly"), RATE_WINDOW
    )
    rates = window_counts.filter("recency = 1").selectExpr(
        "tick", f"{timestamped(percent_sql)} AS rate"
    )
    drift_metrics = drift_reports.groupBy(ceil_to_tick("ts", REFRESH_SECONDS)).agg(
        F.expr("count(*) AS n_drift_events"),
        F.expr("max(ts) AS last_drift"),
        F.expr("-unix_micros(min(ts)) AS earliest"),
    )
    partials = score_metrics.unionByName(rates, allowMissingColumns=True).unionByName(
        drift_metrics, allowMissingColumns=True
    )
    return REFRESH_METRICS.merge(
        partials.withColumn("tick", F.timestamp_seconds("tick"))
    )


def accumulate_deltas(deltas: DataFrame, latest_refresh: DataFrame) -> DataFrame:
    """Accumulate materialized deltas over every tick from their first onward, given the latest stored refresh.

    Ticks that are already stored get only the deltas. Later ticks are gap-filled and also include the stored totals.
    """
    bounds = F.unix_seconds(F.min("tick")), F.unix_seconds(F.max("tick"))
    first, last, last_stored = deltas.agg(
        *bounds, latest_refresh.select(F.unix_seconds("tick")).scalar()
    ).first()
    if last_stored is not None:
        first = min(first, last_stored + REFRESH_SECONDS)
        last = max(last, last_stored)
        if last > last_stored:
            deltas = deltas.unionByName(
                latest_refresh.withColumn(
                    "tick", F.timestamp_seconds(F.lit(last_stored + REFRESH_SECONDS))
                )
            )
    axis = deltas.sparkSession.range(first, last + 1, REFRESH_SECONDS).select(
        F.timestamp_seconds("id").alias("tick")
    )
    ticks = freeze(
        REFRESH_METRICS.merge(deltas.unionByName(axis, allowMissingColumns=True))
    )
    aggregates = {name: Sum(name) for name in REFRESH_METRICS.sums} | {
        name: Max(name) for name in REFRESH_METRICS.maxima
    }
    totals = running(
        ticks,
        ["tick"],
        through={f"{name}_so_far": aggregate for name, aggregate in aggregates.items()},
    )
    return totals.selectExpr(
        "tick", *(f"{name}_so_far AS {name}" for name in aggregates)
    )


def build_latest_panels(latest_refresh: DataFrame) -> DataFrame:
    """Unpivot the latest refresh into one row per panel, with its colour. Counts are 0 before the first refresh."""
    metrics = latest_refresh.fillna(0, list(REFRESH_METRICS.sums)).withColumnRenamed(
        "n_drift_events", "drift_events"
    )
    return unpivot_to_panels(metrics.withColumn("phase", phase_code()))
