"""Jobs that train, promote and import models into the model store."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.clock import timestamp_literal
from tillwatch.operators.contests import PROMOTED
from tillwatch.operators.fitting import fit_models
from tillwatch.operators.training import TRAINING_ROWS, retrain
from tillwatch.schemas import ENRICHED_FEATURES, MODEL, SAVED_MODELS
from tillwatch.session import freeze
from tillwatch.sources.inputs import read_parquet, spread
from tillwatch.sources.model_store import ModelStore, promotion_log_table
from tillwatch.sources.tables import DAY_COLUMN, Table, history_table

ACCURACY_DECIMALS = 4


def execute_runs(runs_df: DataFrame) -> DataFrame:
    """Materialize the retraining runs and add the wall-clock completion time as ``decided_at``."""
    completed_df = freeze(runs_df)
    return completed_df.withColumn(
        "decided_at", timestamp_literal(time.time_ns() // 1_000)
    )


def record_promotions(
    runs_df: DataFrame, store: ModelStore, log: Table, time_col: str = "decided_at"
) -> None:
    """Save the promoted models and then log them, so that the log never references a missing model."""
    promoted_df = runs_df.filter(F.col("status") == PROMOTED)
    if promoted_df.isEmpty():
        return
    store.add(
        promoted_df.selectExpr(
            "active_version AS version", f"{time_col} AS saved_at", *MODEL
        )
    )
    log.insert_new(
        build_promotion_entries(runs_df, time_col), ["version", "trained_at"]
    )


def build_promotion_entries(
    runs_df: DataFrame, time_col: str = "decided_at"
) -> DataFrame:
    """Return a promotion log entry for each run that promoted a model."""
    return runs_df.filter(F.col("status") == PROMOTED).selectExpr(
        "active_version AS version",
        f"{time_col} AS trained_at",
        "reason AS trigger_reason",
        f"round(new_accuracy, {ACCURACY_DECIMALS}) AS precision_score",
        "n_samples",
    )


def retrain_once(
    spark: SparkSession,
    history: str,
    models: str,
    log: str,
    reason: str = "unknown",
    holdout: bool = False,
) -> DataFrame:
    """Fit a challenger on recent history, shadow-test it, and promote it if it is no worse than the active model."""
    table = history_table(spark, history)
    store = ModelStore(spark, models)

    def run_retraining(history_df: DataFrame) -> DataFrame:
        days = table.partitions()
        latest_day_df = (
            history_df.filter(F.col(DAY_COLUMN) == max(days)) if days else history_df
        )
        trigger_df = latest_day_df.selectExpr(
            "0L AS msg_id", "coalesce(max(ts), now()) AS ts"
        )
        trigger_df = freeze(trigger_df.withColumn("reason", F.lit(reason)))
        return execute_runs(
            retrain(history_df.drop(DAY_COLUMN), trigger_df, store.newest(), holdout)
        )

    run_df = table.read_steadily(run_retraining, lambda: table.read_back(TRAINING_ROWS))
    record_promotions(run_df, store, promotion_log_table(spark, log))
    return run_df


def import_models(spark: SparkSession, source: str, models: str) -> DataFrame:
    """Import models from a Parquet table into the model store, skipping any that already exist."""
    store = ModelStore(spark, models)
    store.add(read_parquet(spark, source, SAVED_MODELS))
    return store.read()


def train_model(spark: SparkSession, source: str, models: str) -> DataFrame:
    """Fit a model on all enriched events, save it as the next version and return its row read back from the store."""
    store = ModelStore(spark, models)
    version = (store.highest_version() or 0) + 1
    store.add(
        freeze(
            fit_models(
                spread(read_parquet(spark, source, ENRICHED_FEATURES)), F.lit(version)
            )
        )
    )
    return store.read().filter(F.col("version") == version)
