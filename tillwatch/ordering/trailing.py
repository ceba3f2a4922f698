"""Time-based and row-based trailing window aggregates whose cost does not grow with the window size."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.clock import MICROS_PER_SECOND
from tillwatch.ordering.running import Summaries, running
from tillwatch.ordering.summaries import Count

PANE = "_pane"
OFFSET = "_offset"
IS_OWN = "_is_own"
CHUNK = "_chunk"

OVERLAPS_PER_CHUNK = 20


def assign_panes(df: DataFrame, time_col: str, seconds: int | str) -> DataFrame:
    """Bucket rows into panes of one window length, and replicate each row into the next pane.

    A row's window ``(t - seconds, t]`` can then be computed within its own pane, from the original rows up to
    its offset and the replicas after that offset.
    """
    micros = f"unix_micros({time_col})"
    width = f"({seconds} * {MICROS_PER_SECOND}L)"
    return df.selectExpr("*", f"explode(array(true, false)) AS {IS_OWN}").selectExpr(
        "*",
        f"({micros} - pmod({micros}, {width})) div {width} + if({IS_OWN}, 0, 1) AS {PANE}",
        f"pmod({micros}, {width}) AS {OFFSET}",
    )


def with_trailing_summaries(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    seconds: int | str,
    summaries: Summaries,
) -> DataFrame:
    """Add per-key aggregates over the window ``(t - seconds, t]``, including all rows with the same timestamp.

    Spark recomputes a sliding frame for every row, which is quadratic for a hot key. Here each window merges
    two running aggregates within a pane. Nothing is subtracted, so an outlier causes no rounding error after it
    leaves the window. ``seconds`` may name one of the key columns, to compute several window lengths in one pass.
    """
    # Replicas replace the full row with its hash, which acts as a salt when many of them share a timestamp.
    row_struct = f"struct({', '.join(df.columns)})"
    panes_df = assign_panes(df, time_col, seconds).selectExpr(
        *keys,
        PANE,
        OFFSET,
        IS_OWN,
        f"if({IS_OWN}, {row_struct}, NULL) AS _row",
        f"if({IS_OWN}, NULL, hash({row_struct})) AS _hash",
        *(f"{summary.value} AS _{name}" for name, summary in summaries.items()),
    )
    pane_aggs = {
        name: replace(summary, value=f"_{name}") for name, summary in summaries.items()
    }
    partials_df = running(
        panes_df,
        [OFFSET],
        [*keys, PANE],
        through={f"_new_{name}": agg.only(IS_OWN) for name, agg in pane_aggs.items()},
        after={
            f"_old_{name}": agg.only(f"NOT {IS_OWN}") for name, agg in pane_aggs.items()
        },
        peers=True,
        returned=IS_OWN,
    )
    merge_exprs = (
        f"{summary.merged(f'_old_{name}', f'_new_{name}')} AS {name}"
        for name, summary in summaries.items()
    )
    return partials_df.selectExpr("_row.*", *merge_exprs)


def assign_overlapping_chunks(
    df: DataFrame, row_number_col: str, overlap: int
) -> DataFrame:
    """Split consecutively numbered rows into chunks, replicating the preceding ``overlap`` rows into each chunk."""
    chunk_size = overlap * OVERLAPS_PER_CHUNK
    is_own_flags = f"if({row_number_col} % {chunk_size} >= {chunk_size - overlap}, array(true, false), array(true))"
    return df.selectExpr("*", f"explode({is_own_flags}) AS {IS_OWN}").selectExpr(
        "*", f"{row_number_col} div {chunk_size} + if({IS_OWN}, 0, 1) AS {CHUNK}"
    )


def count_in_last_rows(
    df: DataFrame, order: Sequence[str], condition: Column, window_size: int
) -> DataFrame:
    """Count all rows (``n_window``) and matching rows (``n_matching``) among the last ``window_size`` rows."""
    counts_df = running(
        df.withColumn("_matches", condition),
        order,
        through={"_number": Count(), "_matched": Count().only("_matches")},
    )
    matches_before_window = F.lag("_matched", window_size, 0).over(
        Window.partitionBy(CHUNK).orderBy("_number")
    )
    return (
        assign_overlapping_chunks(counts_df, "_number", window_size)
        .withColumn(
            "n_matching", (F.col("_matched") - matches_before_window).cast("int")
        )
        .filter(IS_OWN)
        .selectExpr(
            *df.columns, f"int(least(_number, {window_size})) AS n_window", "n_matching"
        )
    )
