"""Classification metrics that compare anomaly flags with fraud labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.clock import utc_date
from tillwatch.functions.phases import phase_or_unknown
from tillwatch.functions.risk import is_flagged, is_fraud
from tillwatch.operators.delivery import deduplicate_deliveries
from tillwatch.operators.scoring import score_with_all_models
from tillwatch.sources.model_store import iter_model_groups

ACCURACY_EXPR = "try_divide(tp + tn, tp + fp + fn + tn) AS accuracy"


def confusion_counts(
    flagged: Column, fraud: Column, weight: Column | int = 1
) -> list[Column]:
    """Return the confusion matrix aggregates ``tp``, ``fp``, ``fn`` and ``tn``."""
    conditions = {
        "tp": flagged & fraud,
        "fp": flagged & ~fraud,
        "fn": ~flagged & fraud,
        "tn": ~flagged & ~fraud,
    }
    return [
        F.sum(F.when(condition, weight).otherwise(0)).alias(name)
        for name, condition in conditions.items()
    ]


def evaluate_flags(scores: DataFrame) -> DataFrame:
    """Evaluate live flags against the labels per day, model version and phase, after deduplicating events."""
    version = F.expr("coalesce(model_version, 0) AS model_version")
    return (
        deduplicate_deliveries(scores)
        .groupBy(utc_date("ts").alias("event_date"), version, phase_or_unknown())
        .agg(*confusion_counts(is_flagged(), is_fraud()))
        .selectExpr(
            "*",
            "(fp + fn) / (tp + fp + fn + tn) AS error_rate",
            "try_divide(tp, tp + fp) AS flag_precision",
            "try_divide(tp, tp + fn) AS flag_recall",
        )
    )


def backtest(events: DataFrame, models: DataFrame) -> DataFrame:
    """Score all events with every model and return confusion counts and accuracy per model version and phase."""

    def aggregate_confusion_counts(scored: DataFrame) -> DataFrame:
        grouped = scored.groupBy(
            F.col("model_version").alias("version"), phase_or_unknown()
        )
        return grouped.agg(*confusion_counts(is_flagged(), is_fraud()))

    return score_with_all_models(
        events, iter_model_groups(models), aggregate_confusion_counts
    ).selectExpr("*", ACCURACY_EXPR)
