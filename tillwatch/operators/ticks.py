"""The time axis for charts: one tick every 15 seconds, each aggregating the window ``(tick - length, tick]``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.clock import SECONDS_PER_DAY, MICROS_PER_SECOND

TICK_SECONDS = 15


def ceil_to_tick(time_col: str, interval_seconds: int = TICK_SECONDS) -> Column:
    """Return the first tick at or after the timestamp, as a ``tick`` column in epoch seconds."""
    micros = f"unix_micros({time_col})"
    return F.expr(
        f"({micros} + pmod(-{micros}, {interval_seconds * MICROS_PER_SECOND})) div {MICROS_PER_SECOND} AS tick"
    )


def explode_trailing_windows(
    per_tick: DataFrame, window_seconds: int | str
) -> DataFrame:
    """Repeat each pre-aggregated row for every tick whose window contains it. ``window_seconds`` may be a SQL expression."""
    return per_tick.withColumn(
        "tick",
        F.expr(f"explode(sequence(tick, tick + {window_seconds} - 1, {TICK_SECONDS}))"),
    )


def expand_to_all_ticks(series: DataFrame, reference_ticks: DataFrame) -> DataFrame:
    """Repeat each row for every tick from the first to the last in ``reference_ticks``, exploding one day at a time."""
    bounds = reference_ticks.agg(
        F.struct(F.min("tick").alias("first"), F.max("tick").alias("last"))
    ).scalar()
    days_sql = f"explode(sequence(_span.first, _span.last, {SECONDS_PER_DAY})) AS _from"
    ticks_sql = f"explode(sequence(_from, least(_from + {SECONDS_PER_DAY - 1}, _span.last), {TICK_SECONDS})) AS tick"
    per_day = series.withColumn("_span", bounds).selectExpr("*", days_sql)
    return per_day.repartition(
        series.sparkSession.sparkContext.defaultParallelism
    ).selectExpr(*series.columns, ticks_sql)


def compute_trailing_sums(
    per_tick: DataFrame,
    label_cols: Sequence[str],
    window_seconds: int | str,
    axis: DataFrame | None = None,
) -> DataFrame:
    """Sum all value columns over each tick's trailing window, per label set, and convert ``tick`` to a timestamp.

    With an ``axis``, the result has exactly its ticks and labels, with zeros for empty windows. Otherwise only
    non-empty windows are returned.
    """
    exploded = explode_trailing_windows(per_tick, window_seconds)
    group_keys = F.timestamp_seconds("tick").alias("tick"), *label_cols
    sums = [
        F.expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in per_tick.columns
        if name not in ("tick", *label_cols)
    ]
    if axis is None:
        return exploded.groupBy(*group_keys).agg(*sums)
    with_axis = exploded.unionByName(
        axis.withColumn("_shown", F.lit(True)), allowMissingColumns=True
    )
    return (
        with_axis.groupBy(*group_keys)
        .agg(*sums, F.max("_shown").alias("_shown"))
        .filter("_shown")
        .drop("_shown")
    )
