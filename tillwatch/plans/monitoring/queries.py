"""Queries for the dashboard's charts and metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import charts, dashboard, estimates, scrapes
from tillwatch.sources.inputs import read_input


def dashboard_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's summary metrics, each with its status colour."""
    scores_df, drift_df = (
        read_input(spark, data_dir, table)
        for table in ("anomaly_scores", "drift_events")
    )
    return dashboard.build_summary_panels(scores_df, drift_df)


def service_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the services' labelled lifetime counters from their output topics and tables."""
    return dashboard.compute_lifetime_counters(
        {table: read_input(spark, data_dir, table) for table in dashboard.COUNTERS}
    )


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic's consumer lag over time: the number of pending messages and the age of the oldest."""
    topics = "raw_transactions", "enriched_features", "anomaly_scores"
    return charts.compute_backlogs(
        {topic: read_input(spark, data_dir, topic) for topic in topics}
    )


def throughput_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events produced, events processed and anomalies per second over a trailing minute."""
    return charts.throughput(
        *(
            read_input(spark, data_dir, table)
            for table in ("raw_transactions", "anomaly_scores")
        )
    )


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a cumulative fixed-bucket histogram of anomaly scores for each model version."""
    return charts.score_distribution(read_input(spark, data_dir, "anomaly_scores"))


def drift_increase_5m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count drift events by type and feature over the last five minutes."""
    return charts.drift_increase(read_input(spark, data_dir, "drift_events"))


def alert_rates_5m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alert count and rate per severity over the last five minutes."""
    return charts.alert_rates(read_input(spark, data_dir, "alerts"))


def time_since_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seconds since the last drift event, across the whole scoring period."""
    scores_df, drift_df = (
        read_input(spark, data_dir, table)
        for table in ("anomaly_scores", "drift_events")
    )
    return charts.seconds_since_drift(scores_df, drift_df)


def stage_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute P50, P95 and P99 enrichment, inference and retraining durations from fixed-bucket histograms."""
    return charts.compute_duration_quantiles(
        read_input(spark, data_dir, "stage_timings")
    )


def scraped_counter_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dashboard rates from scraped counters, summed across instances and adjusted for counter resets."""
    return scrapes.compute_counter_rates(read_input(spark, data_dir, "metric_samples"))


def scraped_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fleet-wide duration quantiles from the scraped histogram counters of all instances."""
    return scrapes.compute_histogram_quantiles(
        read_input(spark, data_dir, "metric_samples")
    )


def approx_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each stage's hourly latency percentiles at a finer resolution than the fixed buckets allow."""
    return estimates.estimate_duration_percentiles(
        read_input(spark, data_dir, "stage_timings")
    )


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active and flagged users per hour and day, for sizing the window and alert state."""
    return estimates.estimate_active_users(
        read_input(spark, data_dir, "anomaly_scores")
    )
