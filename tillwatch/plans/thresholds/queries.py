"""Queries that compute and tune the anomaly threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import estimates, thresholds
from tillwatch.schemas import EVENT_ORDER
from tillwatch.sources.inputs import read_input


def dynamic_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the adaptive threshold per event, which targets a rolling anomaly rate between 0.1 and 5 percent."""
    scores_df = read_input(spark, data_dir, "anomaly_scores").select(
        *EVENT_ORDER, "anomaly_score"
    )
    return thresholds.adapt_thresholds(scores_df, EVENT_ORDER).select(
        "msg_id", "rolling_rate", "threshold_used", "is_anomaly"
    )


def threshold_per_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a less volatile adaptive threshold that is adjusted once per 100-event cycle."""
    return thresholds.adapt_thresholds_per_cycle(
        read_input(spark, data_dir, "anomaly_scores")
    )


def rolling_anomaly_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anomaly rate over the last 1000 events at a fixed threshold, with its dashboard status colour."""
    return thresholds.anomaly_rates(read_input(spark, data_dir, "anomaly_scores"))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate detections and misses at every allowed threshold, for tuning sensitivity."""
    return thresholds.sweep_thresholds(read_input(spark, data_dir, "scored_events"))


def threshold_settling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the steady-state threshold per model version and phase, as an initial value for new scorers."""
    return thresholds.find_steady_state_thresholds(
        read_input(spark, data_dir, "scored_events")
    )


def approx_score_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the score cutoffs that would flag 5 and 0.1 percent of each day's events."""
    return estimates.estimate_score_cutoffs(
        read_input(spark, data_dir, "scored_events")
    )
