"""Queries that score payments, online or with saved models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.features import merchant_segment
from tillwatch.jobs.event_path import alert_on_transactions, replay_closed_loop
from tillwatch.jobs.score import save_deviation_states, score_events
from tillwatch.models.forest import FEATURES, seeded_forest
from tillwatch.operators import evaluation, fitting, online, scoring
from tillwatch.plans import create_temp_layout
from tillwatch.schemas import EVENT_ORDER
from tillwatch.sources.inputs import input_path, read_input, spread
from tillwatch.sources.model_store import get_latest_model

_SCORE_COLUMNS = ("tree_score", "deviation_score", "anomaly_score")


def score_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and flag each enriched event with the scoring job, which updates its model and threshold online."""
    layout = create_temp_layout(spark, "score")
    scored_df = score_events(
        spark, input_path(data_dir, "enriched_features"), layout.scores, layout.models
    )
    return scored_df.select(
        "msg_id", "event_id", *_SCORE_COLUMNS, "threshold_used", "is_anomaly"
    )


def transactions_to_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run raw payments end to end and return each one's z-score, anomaly score, threshold, severity and alert flag."""
    root = create_temp_layout(spark, "event-path").root
    events_df = alert_on_transactions(
        spark, input_path(data_dir, "raw_transactions"), root
    )
    alert_columns = "anomaly_score", "threshold_used", "severity", "fired"
    return events_df.selectExpr(
        "msg_id", "user_id", "ts", "exact_zscore AS amount_zscore", *alert_columns
    )


def closed_loop_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each payment through the full feedback loop, with the drift events and retraining it triggered."""
    source_path = input_path(data_dir, "raw_transactions")
    models_path = input_path(data_dir, "saved_models")
    return replay_closed_loop(
        spark, source_path, models_path, create_temp_layout(spark, "closed-loop").root
    ).select(
        "msg_id",
        "user_id",
        "ts",
        "model_version",
        "anomaly_score",
        "threshold_used",
        "is_anomaly",
        "n_drift_reports",
        "retraining_status",
        "active_version",
    )


def score_by_merchant_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score with one online model per merchant category, so each payment is compared only within its category."""
    events_df = read_input(spark, data_dir, "enriched_features")
    segmented_df = events_df.select(
        *EVENT_ORDER, *FEATURES, merchant_segment().alias("segment")
    )
    return (
        online.OnlineScorer()
        .score_per_key(segmented_df, EVENT_ORDER, ["segment"])
        .select("msg_id", "segment", *_SCORE_COLUMNS)
    )


def deviation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each amount by its deviation from the running mean of all preceding amounts."""
    return online.score_deviations(read_input(spark, data_dir, "raw_transactions"))


def model_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deviation model's checkpoints, saved every 1000 events and at the end so scoring can resume."""
    output_path = f"{create_temp_layout(spark, 'saves').root}/deviation_states"
    return save_deviation_states(
        spark, input_path(data_dir, "enriched_features"), output_path
    )


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all enriched events with the latest saved model, without updating it."""
    model = get_latest_model(read_input(spark, data_dir, "saved_models"))
    events_df = spread(read_input(spark, data_dir, "enriched_features"))
    scored_df = scoring.score_with_all_models(
        events_df, [{model.version: model}] if model else []
    )
    return scored_df.select("msg_id", "model_version", *_SCORE_COLUMNS, "is_anomaly")


def windowed_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest saved model's tree scores online, scoring each 250-event window with the previous masses."""
    model = get_latest_model(read_input(spark, data_dir, "saved_models"))
    events_df = read_input(spark, data_dir, "enriched_features")
    return (
        online.score_windows(events_df, model.forest)
        if model
        else online.score_windows(events_df.limit(0), None)
    )


def tree_node_masses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest saved forest's node masses on each day's traffic, alongside its saved masses."""
    model = get_latest_model(read_input(spark, data_dir, "saved_models"))
    events_df = spread(read_input(spark, data_dir, "enriched_features"))
    if not model:
        return fitting.compute_daily_node_masses(
            events_df.limit(0), seeded_forest().trimmed()
        )
    return fitting.compute_daily_node_masses(events_df, model.forest)


def detection_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the live anomaly flags against the fraud labels by day, model version and phase."""
    return evaluation.evaluate_flags(read_input(spark, data_dir, "anomaly_scores"))
