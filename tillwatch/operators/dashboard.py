"""Counters and summary metrics for the dashboard."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.clock import seconds_between
from tillwatch.functions.numbers import finite_or_null
from tillwatch.functions.panels import COLOUR_THRESHOLDS, colour
from tillwatch.functions.phases import PHASES, phase_code
from tillwatch.functions.severity import SEVERITY_NAMES
from tillwatch.models.controller import RATE_WINDOW
from tillwatch.operators.drift import MONITORED_FEATURES
from tillwatch.ordering.newest import get_latest_rows
from tillwatch.schemas import EVENT_ORDER

_DRIFT_LABELS = (
    *(("data", feature) for feature in MONITORED_FEATURES),
    ("concept", "error_rate"),
)

# Counter definitions per table, as (name, label set, SQL predicate).
COUNTERS: dict[str, Sequence[tuple[str, str, str]]] = {
    "raw_transactions": [("events_produced", "", "true")],
    "enriched_features": [("events_enriched", "", "true")],
    "anomaly_scores": [
        ("events_processed", "", "true"),
        ("anomalies_detected", "", "is_anomaly"),
    ],
    "retraining_triggers": [("retraining_runs", "", "true")],
    "model_versions": [("model_promotions", "", "true")],
    "alerts": [
        ("alerts_fired", name, f"severity = '{name}'") for name in SEVERITY_NAMES
    ],
    "drift_events": [
        (
            "drift_events",
            f"{drift_type}/{feature}",
            f"drift_type = '{drift_type}' AND feature = '{feature}'",
        )
        for drift_type, feature in _DRIFT_LABELS
    ],
}


def count_rows(
    df: DataFrame, counters: Sequence[tuple[str, str, str]], weight_col: str = ""
) -> DataFrame:
    """Compute each counter's total in a single pass. If given, ``weight_col`` is summed instead of counting rows."""

    def count_sql(condition: str) -> str:
        return (
            f"coalesce(sum({weight_col}) FILTER (WHERE {condition}), 0)"
            if weight_col
            else f"count_if({condition})"
        )

    total_exprs = (
        f"struct('{counter}' AS counter, '{labels}' AS label_set, {count_sql(condition)} AS total)"
        for counter, labels, condition in counters
    )
    return df.selectExpr(f"array({', '.join(total_exprs)}) AS totals").select(
        F.inline("totals")
    )


def compute_lifetime_counters(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the services' labelled counters with a single pass over each output table."""
    return reduce(
        DataFrame.union,
        (count_rows(tables[table], counters) for table, counters in COUNTERS.items()),
    )


def _last(value: Column) -> Column:
    return F.max_by(value, F.when(value.isNotNull(), F.struct(*EVENT_ORDER)))


def build_summary_panels(scores: DataFrame, drift_reports: DataFrame) -> DataFrame:
    """Return one row per panel with its reading, colour and caption."""
    latest_scores = get_latest_rows(
        scores.select(*EVENT_ORDER, "is_anomaly"), EVENT_ORDER, RATE_WINDOW
    )
    metrics = scores.agg(
        F.count("*").alias("events_processed"),
        F.count_if("is_anomaly").alias("anomalies_detected"),
        F.max("ts").alias("now"),
        _last(F.col("model_version")).alias("model_version"),
        _last(finite_or_null("threshold_used")).alias("threshold"),
        _last(phase_code()).alias("phase"),
    ).withColumns(
        {
            "anomaly_rate_percent": latest_scores.selectExpr(
                "try_divide(100 * count_if(is_anomaly), count(*))"
            ).scalar(),
            "drift": drift_reports.selectExpr(
                "struct(count(*) AS n, max(ts) AS last)"
            ).scalar(),
        }
    )
    drift_metrics = {
        "drift_events": F.col("drift.n"),
        "seconds_since_drift": seconds_between(
            "drift.last", "greatest(now, drift.last)"
        ),
    }
    return unpivot_to_panels(metrics.withColumns(drift_metrics))


def unpivot_to_panels(metrics: DataFrame) -> DataFrame:
    """Unpivot a single row of metrics into one row per panel. ``phase`` must hold the numeric phase code."""
    captions = {"phase": F.upper(F.get(F.lit(list(PHASES)), "phase"))}
    panels = (
        F.struct(
            F.lit(panel).alias("panel"),
            F.col(panel).cast("double").alias("reading"),
            colour(panel, F.col(panel)).alias("colour"),
            captions.get(panel, F.lit(None).cast("string")).alias("caption"),
        )
        for panel in (*COLOUR_THRESHOLDS, "model_version")
    )
    return metrics.select(F.inline(F.array(*panels)))
