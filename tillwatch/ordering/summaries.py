"""Spark SQL builders for aggregates that support partial aggregation and merging."""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class WindowFrame(NamedTuple):
    """An expanding window frame that starts at ``UNBOUNDED PRECEDING``."""

    layout: str
    end: str = "CURRENT ROW"
    unit: str = "ROWS"

    def __str__(self) -> str:
        return f"OVER ({self.layout} {self.unit} BETWEEN UNBOUNDED PRECEDING AND {self.end})"


@dataclass(frozen=True)
class Summary:
    """A mergeable aggregate over ``value``, a column name or SQL expression. Nulls are ignored."""

    value: str

    def only(self, condition: str) -> Summary:
        """Return the same aggregate restricted to rows that match ``condition``."""
        return replace(self, value=f"if({condition}, {self.value}, NULL)")

    def of_rows(self, frame: WindowFrame | str = "") -> str:
        """Return SQL that aggregates a group of rows, or a window frame if one is given."""
        raise NotImplementedError

    def of_parts(self, partial: str, frame: WindowFrame) -> str:
        """Return SQL that combines partial aggregates over a window frame."""
        return replace(self, value=partial).of_rows(frame)

    def merged(self, left: str, right: str) -> str:
        """Return SQL that merges two partial aggregates, either of which may be null."""
        raise NotImplementedError


@dataclass(frozen=True)
class Count(Summary):
    """Count of non-null values; counts all rows by default."""

    value: str = "1"

    def of_rows(self, frame: WindowFrame | str = "") -> str:
        return f"count({self.value}) {frame}"

    def of_parts(self, partial: str, frame: WindowFrame) -> str:
        return f"sum({partial}) {frame}"

    def merged(self, left: str, right: str) -> str:
        return f"coalesce({left}, 0) + coalesce({right}, 0)"


class Sum(Summary):
    """Sum of the values, or 0 if there are none."""

    def of_rows(self, frame: WindowFrame | str = "") -> str:
        return f"sum({self.value}) {frame}"

    def merged(self, left: str, right: str) -> str:
        return f"coalesce({left}, 0) + coalesce({right}, 0)"


class Max(Summary):
    """Maximum value. Over a struct whose leading fields are the order columns, this selects the latest row."""

    def of_rows(self, frame: WindowFrame | str = "") -> str:
        return f"max({self.value}) {frame}"

    def merged(self, left: str, right: str) -> str:
        return f"greatest({left}, {right})"


class Min(Summary):
    """Minimum value."""

    def of_rows(self, frame: WindowFrame | str = "") -> str:
        return f"min({self.value}) {frame}"

    def merged(self, left: str, right: str) -> str:
        return f"least({left}, {right})"


class Moments(Summary):
    """A struct of ``n``, ``mean`` and ``m2``, the sum of squared deviations from the mean.

    Raw sums of squares are never subtracted, so large amounts do not cause catastrophic cancellation and
    identical values give an ``m2`` of exactly 0.
    """

    def of_rows(self, frame: WindowFrame | str = "") -> str:
        n = f"count({self.value}) {frame}"
        variance = f"var_pop({self.value}) {frame}"
        mean = (
            f"if({variance} = 0, max({self.value}) {frame}, avg({self.value}) {frame})"
        )
        return f"struct({n} AS n, {mean} AS mean, {variance} * {n} AS m2)"

    def of_parts(self, partial: str, frame: WindowFrame) -> str:
        ref_mean = f"first({partial}.mean, true) {WindowFrame(frame.layout)}"
        n = f"sum({partial}.n) {frame}"
        shift = (
            f"try_divide(sum({partial}.n * ({partial}.mean - {ref_mean})) {frame}, {n})"
        )
        sum_sq = f"sum({partial}.m2 + {partial}.n * pow({partial}.mean - {ref_mean}, 2)) {frame}"
        return f"struct({n} AS n, {ref_mean} + {shift} AS mean, greatest({sum_sq} - {n} * pow({shift}, 2), 0D) AS m2)"

    def merged(self, left: str, right: str) -> str:
        n = f"({left}.n + {right}.n)"
        delta = f"({right}.mean - {left}.mean)"
        return f"""CASE
            WHEN {left}.n > 0 AND {right}.n > 0 THEN struct(
                {n} AS n,
                {left}.mean + {delta} * {right}.n / {n} AS mean,
                {left}.m2 + {right}.m2 + {delta} * {delta} * {left}.n * {right}.n / {n} AS m2)
            WHEN {left}.n > 0 THEN {left}
            WHEN {right}.n > 0 THEN {right}
            ELSE struct(0L AS n, double(NULL) AS mean, double(NULL) AS m2)
        END"""


def sample_std(moments: str) -> Column:
    """Return the sample standard deviation from a ``Moments`` column, or null for fewer than two values."""
    return F.expr(f"if({moments}.n > 1, sqrt({moments}.m2 / ({moments}.n - 1)), NULL)")
