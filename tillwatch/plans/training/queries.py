"""Queries that train, evaluate and promote models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.jobs.retrain import import_models, retrain_once, train_model
from tillwatch.models.forest import FEATURES
from tillwatch.operators import contests, evaluation, fitting, training
from tillwatch.plans import create_temp_layout
from tillwatch.sources.inputs import input_path, read_input, spread
from tillwatch.sources.model_store import get_latest_model


def retrain_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the retraining job on a copy of the model store and return its outcome."""
    layout = create_temp_layout(spark, "retrain")
    import_models(spark, input_path(data_dir, "saved_models"), layout.models)
    return retrain_once(
        spark, input_path(data_dir, "scored_events"), layout.models, layout.promotions
    ).selectExpr(
        "status",
        f"if(status = '{contests.PROMOTED}', active_version, NULL) AS version",
        "n_samples",
        "amount_mean",
        "amount_std",
        "old_accuracy",
        "new_accuracy",
    )


def retrain_with_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trigger's retraining outcome with the shadow test rows held out of the challenger's training set."""
    history_df, triggers_df = (
        read_input(spark, data_dir, table)
        for table in ("scored_events", "retraining_triggers")
    )
    active_model = get_latest_model(read_input(spark, data_dir, "saved_models"))
    return training.retrain(history_df, triggers_df, active_model, holdout=True).select(
        *training.RUN_OUTCOMES_SCHEMA
    )


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 50,000 scored events as cleaned feature vectors for retraining, flagging shadow test rows."""
    return training.get_latest_samples(
        read_input(spark, data_dir, "scored_events")
    ).selectExpr(
        "recency",
        "ts",
        "event_id",
        f"recency <= {training.SHADOW_ROWS} AS is_shadow",
        "used_fallback",
        "coalesce(anomaly_label, 0) AS anomaly_label",
        *(f"features[{index}] AS {name}" for index, name in enumerate(FEATURES)),
    )


def training_moments_by_trigger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, per retraining trigger, whether enough history existed and the deviation model fitted on it."""
    history_df, triggers_df = (
        read_input(spark, data_dir, table)
        for table in ("scored_events", "retraining_triggers")
    )
    return training.compute_moments_by_trigger(history_df, triggers_df)


def train_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a half-space forest on all enriched events and return its nodes as read back from the model store."""
    models_path = create_temp_layout(spark, "forest").models
    return train_model(
        spark, input_path(data_dir, "enriched_features"), models_path
    ).selectExpr("inline(nodes)")


def shadow_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each saved model's accuracy with the active model's on the latest 200 scored events."""
    history_df, models_df = (
        read_input(spark, data_dir, table)
        for table in ("scored_events", "saved_models")
    )
    return training.shadow_test_models(history_df, models_df)


def model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest every saved model by phase, extending the shadow test to all events."""
    events_df, models_df = (
        read_input(spark, data_dir, table)
        for table in ("enriched_features", "saved_models")
    )
    return evaluation.backtest(spread(events_df), models_df)


def promotion_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit past promotions by comparing each saved model with the champion on traffic from before it was saved."""
    events_df, models_df = (
        read_input(spark, data_dir, table)
        for table in ("enriched_features", "saved_models")
    )
    return training.replay_promotions(events_df, models_df)


def walk_forward_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each day with a model fitted on the previous day, so training and test data never overlap."""
    scored_df = fitting.score_walk_forward(
        spread(read_input(spark, data_dir, "enriched_features"))
    )
    return scored_df.select(
        "msg_id", "trained_on", "tree_score", "deviation_score", "anomaly_score"
    )
