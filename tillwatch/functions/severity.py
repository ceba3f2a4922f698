"""Alert severity levels and notification formatting."""

from __future__ import annotations

from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwatch.functions.numbers import finite_or_zero


class Severity(NamedTuple):
    """An alert severity level, with its minimum score and the suppression window for repeat alerts."""

    name: str
    least_score: float
    quiet_seconds: int
    icon: str


# In ascending order of severity. Fields: name, minimum score, suppression window in seconds, chat icon.
SEVERITIES = (
    Severity("LOW", float("-inf"), 600, "⚠️"),
    Severity("MEDIUM", 0.80, 300, "🔶"),
    Severity("HIGH", 0.90, 120, "🚨"),
    Severity("CRITICAL", 0.95, 60, "🆘"),
)
SEVERITY_NAMES = tuple(level.name for level in SEVERITIES)
DEFAULT_MIN_NOTIFY_SEVERITY = "HIGH"

# Chat message template: icon, severity, score, amount, user, phase and epoch seconds.
NOTIFICATION_FORMAT = (
    "%s *%s* | Score: `%s` | Amount: `$%s` | User: `%s` | Phase: `%s` | `%s`"
)


def severity() -> Column:
    """Map ``anomaly_score`` to a severity name, treating null and non-finite scores as 0."""
    score = finite_or_zero("anomaly_score")
    return F.coalesce(
        *(
            F.when(score >= level.least_score, level.name)
            for level in reversed(SEVERITIES)
        )
    )


def _lookup_by_severity(attribute: str) -> Column:
    pairs = (
        F.lit(item)
        for level in SEVERITIES
        for item in (level.name, getattr(level, attribute))
    )
    return F.create_map(*pairs)[F.col("severity")]


def quiet_seconds() -> Column:
    """Return the suppression window, in seconds, for the row's severity."""
    return _lookup_by_severity("quiet_seconds")


def meets_min_severity(min_severity: str) -> Column:
    """Return whether the row's severity is at least ``min_severity``, which defaults to HIGH if unrecognized."""
    normalized = min_severity.strip().upper()
    rank = SEVERITY_NAMES.index(
        normalized if normalized in SEVERITY_NAMES else DEFAULT_MIN_NOTIFY_SEVERITY
    )
    return F.col("severity").isin(*SEVERITY_NAMES[rank:])


def _format_fixed_point(value: Column, decimals: int) -> Column:
    """Format a double from its exact binary value; Spark's formatters round its shortest decimal form instead."""

    @F.arrow_udf("string")
    def format_numbers(numbers: pa.Array) -> pa.Array:
        return pa.array(
            [f"{number:.{decimals}f}" for number in numbers.to_pylist()], pa.string()
        )

    return format_numbers(value)


def notification_text() -> Column:
    """Format an alert row as a chat message."""
    return F.format_string(
        NOTIFICATION_FORMAT,
        _lookup_by_severity("icon"),
        "severity",
        _format_fixed_point(finite_or_zero("anomaly_score"), 3),
        _format_fixed_point(finite_or_zero("amount"), 2),
        F.expr("coalesce(string(user_id), 'None')"),
        F.expr("coalesce(phase, 'unknown')"),
        F.expr("string(unix_micros(ts) * 0.000001)"),
    )
