"""Anomaly flagging with an adaptive threshold, and analyses for tuning that threshold."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.numbers import finite_or_zero, is_finite
from tillwatch.functions.panels import colour
from tillwatch.functions.phases import phase_or_unknown
from tillwatch.functions.risk import is_fraud
from tillwatch.models.controller import (
    THRESHOLD_PCTS,
    CYCLE_ROWS,
    HIGH_RATE,
    HIGHEST_PCT,
    LOW_RATE,
    LOWEST_PCT,
    MIN_RATE_ROWS,
    RATE_WINDOW,
    START_PCT,
    CycleController,
    EventController,
)
from tillwatch.models.ensemble import FIXED_THRESHOLD
from tillwatch.operators.evaluation import ACCURACY_EXPR, confusion_counts
from tillwatch.ordering.folds import State, fold_presorted, fold_rows
from tillwatch.ordering.running import running
from tillwatch.ordering.summaries import Count
from tillwatch.ordering.trailing import count_in_last_rows
from tillwatch.schemas import EVENT_ORDER
from tillwatch.session import freeze

_EXPLODE_THRESHOLDS_EXPR = (
    f"explode(sequence({LOWEST_PCT}, {HIGHEST_PCT})) AS threshold_pct"
)


def adapt_thresholds(
    scores: DataFrame,
    order: Sequence[str],
    keys: Sequence[str] = (),
    initial_states: Mapping[tuple, State] | None = None,
) -> DataFrame:
    """Set ``rolling_rate``, ``threshold_used`` and ``is_anomaly`` using a separate per-event controller for each key."""
    return _apply_threshold(
        fold_rows(_reset_flags(scores), EventController(), order, keys, initial_states)
    )


def steer_in_place(frozen: DataFrame, n_blocks: int, state: State) -> DataFrame:
    """Adapt thresholds with one controller and no shuffle. The scores must be materialized in sorted partitions."""
    return _apply_threshold(
        fold_presorted(_reset_flags(frozen), n_blocks, EventController(), {(): state})
    )


def _reset_flags(scores: DataFrame) -> DataFrame:
    return scores.drop("threshold_used", "is_anomaly").withColumn(
        "_score", finite_or_zero("anomaly_score")
    )


def _apply_threshold(df: DataFrame) -> DataFrame:
    return df.withColumn("is_anomaly", F.expr("_score > threshold_used")).drop("_score")


def _highest_exceeded_threshold() -> Column:
    """Return the highest allowed threshold, in hundredths, that the score exceeds, or ``LOWEST_PCT - 1`` if none."""
    score = F.least(
        F.greatest(finite_or_zero("anomaly_score"), F.lit(LOWEST_PCT / 100)), F.lit(1.0)
    )
    nearest_pct = F.rint(score * 100)
    return (
        F.least(
            nearest_pct - (score <= nearest_pct / 100).cast("int"), F.lit(HIGHEST_PCT)
        )
        .cast("int")
        .alias("level")
    )


def adapt_thresholds_per_cycle(scores: DataFrame) -> DataFrame:
    """Adjust the threshold once per 100-event cycle. Each cycle is pre-aggregated to its counts above every threshold."""
    numbered = running(
        scores.select(*EVENT_ORDER, _highest_exceeded_threshold()),
        EVENT_ORDER,
        before={"number": Count()},
    )
    cycles = numbered.groupBy(F.expr(f"number div {CYCLE_ROWS} AS cycle_no")).agg(
        F.expr("int(count(*)) AS n_rows"),
        F.expr("max(ts) AS last_ts"),
        F.expr(
            f"array({', '.join(f'count_if(level >= {pct})' for pct in THRESHOLD_PCTS)}) AS _n_above"
        ),
    )
    return fold_rows(freeze(cycles), CycleController(), ["cycle_no"]).drop("_n_above")


def anomaly_rates(scores: DataFrame, threshold: float = FIXED_THRESHOLD) -> DataFrame:
    """Compute the percentage of the last 1000 events above a fixed threshold, and its colour, from the 100th event on."""
    exceeds_threshold = finite_or_zero("anomaly_score") > threshold
    window_counts = count_in_last_rows(
        scores.select(*EVENT_ORDER, "anomaly_score"),
        EVENT_ORDER,
        exceeds_threshold,
        RATE_WINDOW,
    )
    percent = F.expr(
        f"if(n_window >= {MIN_RATE_ROWS}, 100 * n_matching / n_window, NULL)"
    )
    rate_colour = F.when(percent.isNotNull(), colour("anomaly_rate_percent", percent))
    return window_counts.select(
        "msg_id", "ts", percent.alias("rate_percent"), rate_colour.alias("colour")
    )


def sweep_thresholds(history: DataFrame) -> DataFrame:
    """Compute the confusion matrix for every allowed threshold. A single pass reduces the history to 94 counts."""
    counts = history.groupBy(
        _highest_exceeded_threshold(), is_fraud().alias("is_fraud")
    ).count()
    zero_count_row = history.sparkSession.range(1).selectExpr("0", "false", "0L")
    return (
        counts.union(zero_count_row)
        .selectExpr("*", _EXPLODE_THRESHOLDS_EXPR)
        .groupBy("threshold_pct")
        .agg(
            *confusion_counts(
                F.expr("level >= threshold_pct"), F.col("is_fraud"), F.col("count")
            )
        )
        .selectExpr(
            "*", "try_divide(tp + fp, tp + fp + fn + tn) AS flagged_rate", ACCURACY_EXPR
        )
        .withColumn("in_band", F.col("flagged_rate").between(LOW_RATE, HIGH_RATE))
    )


def find_steady_state_thresholds(history: DataFrame) -> DataFrame:
    """Find the steady-state threshold for each model version's scores in each phase.

    The flagged rate never increases with the threshold, so the search moves in one direction. It stops at the first
    threshold whose rate is inside the target band or has overshot it, or else at the limit of the allowed range.
    """
    group_keys = ["model_version", "phase"]
    rates = (
        history.filter(F.col("model_version").isNotNull() & is_finite("anomaly_score"))
        .groupBy("model_version", phase_or_unknown(), _highest_exceeded_threshold())
        .count()
        .selectExpr("*", _EXPLODE_THRESHOLDS_EXPR)
        .groupBy(*group_keys, "threshold_pct")
        .agg(
            F.expr("sum(count) AS n_rows"),
            F.expr("sum(if(level >= threshold_pct, count, 0)) / sum(count) AS rate"),
        )
        .selectExpr(
            "*",
            f"int(rate > {HIGH_RATE}D) - int(rate < {LOW_RATE}D) AS push",
            f"threshold_pct - {START_PCT} AS moved",
        )
    )
    outcome_sql = f"""CASE
        WHEN push = 0 THEN 'in_band'
        WHEN push != direction THEN 'oscillates'
        WHEN threshold_pct + push NOT BETWEEN {LOWEST_PCT} AND {HIGHEST_PCT} THEN 'at_limit'
    END AS outcome"""
    candidates = (
        rates.selectExpr(
            "*",
            f"max(if(moved = 0, push, NULL)) OVER (PARTITION BY {', '.join(group_keys)}) AS direction",
        )
        .selectExpr(
            "*",
            outcome_sql,
            "threshold_pct / 100 AS threshold",
            "rate AS flagged_rate",
            "abs(moved) AS n_moves",
        )
        .filter("outcome IS NOT NULL AND moved * direction >= 0")
    )
    nearest_candidate = F.min_by(
        F.struct("threshold", "flagged_rate", "n_moves", "outcome"), "n_moves"
    ).alias("stop")
    return (
        candidates.groupBy(*group_keys, "n_rows")
        .agg(nearest_candidate)
        .select(*group_keys, "n_rows", "stop.*")
    )
