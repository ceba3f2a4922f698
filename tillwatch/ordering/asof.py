"""As-of (point-in-time) lookups against a log."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tillwatch.ordering.blocks import constant_array, with_count_below
from tillwatch.ordering.running import running
from tillwatch.ordering.summaries import Max

MAX_INLINED_ENTRIES = 10_000


def with_asof_max(
    rows: DataFrame,
    position_expr: str,
    log: DataFrame,
    output_col: str,
    max_inlined: int = MAX_INLINED_ENTRIES,
) -> DataFrame:
    """Add the maximum ``entry`` among the log records whose ``since`` is at or before the row's position.

    Positions are integers, such as epoch microseconds, and entries are structs of non-null integers.
    A small log is inlined as an array literal and binary-searched, which avoids a shuffle. A larger one is
    unioned with the rows and resolved with a running maximum.
    """
    log = log.select("since", "entry")
    log_rows = sorted(log.limit(max_inlined + 1).collect())
    if len(log_rows) <= max_inlined:
        running_maxima = [
            entry.asDict() for entry in accumulate((row.entry for row in log_rows), max)
        ]
        indexed = with_count_below(
            rows,
            output_col,
            f"{position_expr} + 1",
            [row.since for row in log_rows],
            LongType(),
        )
        return indexed.withColumn(
            output_col,
            F.get(
                constant_array(running_maxima, log.schema["entry"].dataType),
                F.col(output_col) - 1,
            ),
        )

    combined = rows.selectExpr("*", f"{position_expr} AS _position").unionByName(
        log.toDF("_position", "_entry"), allowMissingColumns=True
    )
    matched = running(
        combined, ["_position"], through={output_col: Max("_entry")}, peers=True
    )
    return matched.filter("_entry IS NULL").select(*rows.columns, output_col)


def with_next_timestamp(
    rows: DataFrame, time_col: str, log: DataFrame, log_time_col: str, output_col: str
) -> DataFrame:
    """Add the earliest log timestamp at or after the row's timestamp, or null if there is none."""
    negated_log = log.selectExpr(f"-unix_micros({log_time_col}) AS since").selectExpr(
        "since", "struct(since) AS entry"
    )
    matched = with_asof_max(rows, f"-unix_micros({time_col})", negated_log, output_col)
    return matched.withColumn(
        output_col, F.expr(f"timestamp_micros(-{output_col}.since)")
    )
