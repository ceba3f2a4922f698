"""Drift detection and traffic phase queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.jobs.drift import announce_phases, request_retraining, watch_for_drift
from tillwatch.operators import drift, lifecycle, traffic
from tillwatch.plans import create_temp_layout
from tillwatch.sources.inputs import input_path, read_input


def detect_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the drift job and return its reports of shifts in three features and concept drift in prediction errors."""
    layout = create_temp_layout(spark, "drift")
    return watch_for_drift(
        spark,
        input_path(data_dir, "anomaly_scores"),
        layout.drift,
        layout.drift_topic,
        layout.triggers_topic,
    )


def feature_drift_per_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first event that shows each shift in amount, z-score or score, with the window before and after."""
    return drift.detect_feature_shifts(read_input(spark, data_dir, "anomaly_scores"))


def feature_cut_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test every minute of each day as a candidate change point in the monitored features, as evidence for drift."""
    return drift.run_daily_split_tests(read_input(spark, data_dir, "anomaly_scores"))


def user_error_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect warnings and drift in each user's prediction errors, to find accounts that the model no longer fits."""
    return drift.detect_user_error_drift(read_input(spark, data_dir, "anomaly_scores"))


def retraining_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate retraining triggers from the recorded drift reports, rate-limited to one per five minutes."""
    topic = create_temp_layout(spark, "cooldown").triggers_topic
    return request_retraining(spark, input_path(data_dir, "drift_events"), topic).drop(
        "msg_id"
    )


def drift_response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the latency from each phase change to the drift report, retraining trigger and model promotion."""
    tables = (
        "raw_transactions",
        "drift_events",
        "retraining_triggers",
        "model_versions",
    )
    return lifecycle.compute_response_times(
        *(read_input(spark, data_dir, table) for table in tables)
    )


def phase_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the transactions in time order and assign each its phase from the replay schedule."""
    return traffic.schedule_phases(read_input(spark, data_dir, "raw_transactions"))


def phase_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transitions between traffic phases."""
    return announce_phases(
        spark,
        input_path(data_dir, "raw_transactions"),
        create_temp_layout(spark, "phases").phases_topic,
    )


def phase_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each model feature's distribution per phase, to show which features shifted."""
    return traffic.profile_features(read_input(spark, data_dir, "enriched_features"))


def rolling_label_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling fraud label rate over the last 1000 transactions of the whole stream."""
    return traffic.compute_rolling_label_rates(
        read_input(spark, data_dir, "raw_transactions")
    )
