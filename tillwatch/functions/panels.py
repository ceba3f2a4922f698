"""Fixed-bucket histograms and colour thresholds for dashboard panels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Inclusive upper bounds of the score histogram, written as their bucket labels.
SCORE_BOUNDS = (
    "0.0",
    "0.1",
    "0.2",
    "0.3",
    "0.4",
    "0.5",
    "0.6",
    "0.7",
    "0.8",
    "0.9",
    "1.0",
    "+Inf",
)

# Inclusive upper bounds of each stage's duration histogram, in seconds.
DURATION_BOUNDS = {
    "enrich": (0.001, 0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1.0),
    "infer": (0.001, 0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5),
    "retrain": (5, 10, 30, 60, 120, 300, 600),
}

QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

# Inclusive (yellow, red) thresholds for each panel.
COLOUR_THRESHOLDS = {
    "events_processed": (1_000, 100_000),
    "anomalies_detected": (10, 100),
    "anomaly_rate_percent": (5, 15),
    "threshold": (0.8, 0.9),
    "drift_events": (5, 20),
    "seconds_since_drift": (300, 600),
    "phase": (1, 2),
}


def colour(panel: str, metric: Column) -> Column:
    """Return the panel's colour for a metric value. Panels without thresholds are blue."""
    if panel not in COLOUR_THRESHOLDS:
        return F.lit("blue")
    yellow, red = COLOUR_THRESHOLDS[panel]
    return (
        F.when(metric >= red, "red").when(metric >= yellow, "yellow").otherwise("green")
    )


def cumulative_counts(value: str, bounds: Sequence[str | float]) -> Column:
    """Return an aggregate expression that counts the values at or below each bound."""
    counts = ", ".join(f"count_if({value} <= double('{bound}'))" for bound in bounds)
    return F.expr(f"array({counts})")


def with_bucket_quantiles(histograms: DataFrame) -> DataFrame:
    """Replace ``buckets``, an array of ascending finite bounds with cumulative counts, with P50, P95 and P99.

    Each quantile is linearly interpolated within the first bucket whose count reaches its rank among
    ``n_observed`` values. If no bucket does, the last bound is used.
    """
    for name, probability in QUANTILES.items():
        rank = f"{probability}D * n_observed"
        bucket_index = (
            f"int(array_position(transform(buckets.n, n -> n >= {rank}), true)) - 1"
        )
        high, n_high = (f"get(buckets, {name}).{field}" for field in ("bound", "n"))
        low, n_low = (
            f"coalesce(get(buckets, {name} - 1).{field}, 0)" for field in ("bound", "n")
        )
        interpolated = (
            f"{low} + ({high} - {low}) * ({rank} - {n_low}) / ({n_high} - {n_low})"
        )
        quantile = f"coalesce({interpolated}, try_element_at(buckets, -1).bound)"
        histograms = histograms.withColumn(name, F.expr(bucket_index)).withColumn(
            name, F.expr(quantile)
        )
    return histograms.drop("buckets")
