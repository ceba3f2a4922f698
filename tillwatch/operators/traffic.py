"""Stream-wide analysis: phases, label rates and feature drift."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.numbers import finite_sql
from tillwatch.functions.phases import (
    FULL_CYCLE,
    PHASES,
    SHORT_CYCLE,
    PhaseCycle,
    phase_code,
    scheduled_phase,
)
from tillwatch.functions.risk import is_fraud
from tillwatch.models.forest import FEATURES
from tillwatch.ordering.running import running
from tillwatch.ordering.summaries import Count, Max
from tillwatch.ordering.trailing import count_in_last_rows
from tillwatch.schemas import EVENT_ORDER, PHASE_TRANSITIONS

LABEL_RATE_WINDOW = 1_000


def schedule_phases(
    transactions: DataFrame,
    cycle: PhaseCycle = FULL_CYCLE,
    short_cycle: PhaseCycle = SHORT_CYCLE,
) -> DataFrame:
    """Number transactions from 0 in time order and assign each its scheduled phase in both cycles."""
    event_number = F.col("event_number")
    return (
        running(
            transactions.select(*EVENT_ORDER),
            EVENT_ORDER,
            before={"event_number": Count()},
        )
        .select(
            "msg_id", event_number, scheduled_phase(event_number, cycle).alias("phase")
        )
        .withColumns(
            {
                "phase_code": phase_code(),
                "drift_injected": F.col("phase") != PHASES[0],
                "short_phase": scheduled_phase(event_number, short_cycle),
            }
        )
    )


def detect_phase_changes(
    transactions: DataFrame,
    order: Sequence[str] = EVENT_ORDER,
    n_before: int = 0,
    phase_before: str = PHASES[0],
) -> DataFrame:
    """Return the transactions where the phase changes, with event numbers offset by ``n_before``. Skip unknown phases."""
    encoded = transactions.select(
        *dict.fromkeys([*order, *EVENT_ORDER]), phase_code().alias("code")
    )
    preceding_aggs = {
        "number": Count(),
        "last": Max(f"struct({', '.join(order)}, code)").only("code IS NOT NULL"),
    }
    phase_names = F.lit(list(PHASES))
    return (
        running(encoded, order, before=preceding_aggs)
        .withColumns(
            {
                "event_number": F.col("number") + n_before,
                "previous_phase": F.coalesce(
                    F.get(phase_names, "last.code"), F.lit(phase_before)
                ),
                "phase": F.get(phase_names, "code"),
            }
        )
        .filter("phase != previous_phase")
        .select(*PHASE_TRANSITIONS)
    )


def compute_rolling_label_rates(
    transactions: DataFrame, window_size: int = LABEL_RATE_WINDOW
) -> DataFrame:
    """For each transaction, compute the fraud label rate over the last ``window_size`` rows of the whole stream."""
    window_counts = count_in_last_rows(
        transactions.select(*EVENT_ORDER, "anomaly_label"),
        EVENT_ORDER,
        is_fraud(),
        window_size,
    )
    return window_counts.selectExpr(
        "msg_id",
        "ts",
        "n_window",
        "n_matching AS n_labelled",
        "n_matching / n_window AS label_rate",
    )


def profile_features(enriched: DataFrame) -> DataFrame:
    """Profile each model feature per phase, including its mean shift from normal traffic in standard deviations."""
    stack_args = ", ".join(
        f"'{name}', {finite_sql(f'double({name})')}" for name in FEATURES
    )
    profile = (
        enriched.filter(F.col("phase").isin(*PHASES))
        .selectExpr(
            "phase", f"stack({len(FEATURES)}, {stack_args}) AS (feature, value)"
        )
        .groupBy("phase", "feature")
        .agg(
            F.count("value").alias("n_values"),
            F.count_if(F.col("value").isNull()).alias("n_missing"),
            F.avg("value").alias("mean_value"),
            F.stddev_samp("value").alias("std_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
    baseline_mean, baseline_std = (
        F.max(F.when(F.col("phase") == PHASES[0], F.col(name))).over(
            Window.partitionBy("feature")
        )
        for name in ("mean_value", "std_value")
    )
    return profile.withColumn(
        "shift", F.try_divide(F.col("mean_value") - baseline_mean, baseline_std)
    )
