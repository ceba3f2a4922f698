"""Rolling-window features that compare each transaction with the user's recent transactions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
)
from tillwatch.functions.numbers import finite_sql
from tillwatch.functions.risk import FEATURE_DECIMALS, risk_features
from tillwatch.ordering.summaries import Moments, sample_std
from tillwatch.ordering.trailing import with_trailing_summaries
from tillwatch.schemas import DERIVED_FEATURES

WINDOW_SECONDS = SECONDS_PER_MINUTE
LONG_WINDOWS = {"1h": SECONDS_PER_HOUR, "24h": SECONDS_PER_DAY}

AMOUNT_SQL = finite_sql("amount", "0D")
"""SQL expression for the amount used in statistics. Null and non-finite values are replaced with 0."""


def filter_known_users(df: DataFrame) -> DataFrame:
    """Return the rows with a non-null ``user_id``."""
    return df.filter("user_id IS NOT NULL")


def _stddev_and_zscore(window: str) -> tuple[Column, Column]:
    """Return the window's standard deviation and the amount's z-score.

    The z-score's denominator is floored at 1, so a user with near-constant amounts is not flagged over a few cents.
    """
    std = F.coalesce(sample_std(window), F.lit(0.0))
    return std, F.expr(f"{AMOUNT_SQL} - {window}.mean") / F.greatest(std, F.lit(1.0))


def with_features(df: DataFrame, window: str) -> DataFrame:
    """Replace the ``Moments`` column named by ``window`` with the seven derived features, unrounded."""
    std, zscore = _stddev_and_zscore(window)
    statistics = {
        "amount_mean_60s": F.col(f"{window}.mean"),
        "amount_std_60s": std,
        "amount_zscore": zscore,
    }
    return (
        df.withColumns(statistics)
        .withColumns(risk_features(F.col("amount_zscore")))
        .drop(window)
    )


def enrich(transactions: DataFrame) -> DataFrame:
    """Add derived features from each user's trailing 60-second event-time window. Rows without a user are dropped."""
    windowed = with_trailing_summaries(
        filter_known_users(transactions),
        ["user_id"],
        "ts",
        WINDOW_SECONDS,
        {"_window": Moments(AMOUNT_SQL)},
    )
    return with_features(windowed, "_window")


def round_features(enriched: DataFrame) -> DataFrame:
    """Round the derived features to the precision that the scorer receives."""
    double_columns = (
        name for name, data_type in DERIVED_FEATURES.items() if data_type == "double"
    )
    return enriched.withColumns(
        {name: F.round(name, FEATURE_DECIMALS) for name in double_columns}
    )


def compute_long_window_zscores(
    transactions: DataFrame, windows: Mapping[str, int] = LONG_WINDOWS
) -> DataFrame:
    """Compute the count, mean, standard deviation and z-score over several trailing windows.

    ``windows`` maps each output column suffix to a window length in seconds.
    """
    exploded = filter_known_users(transactions).select(
        "msg_id",
        "user_id",
        "ts",
        "amount",
        F.explode(F.lit(list(windows.values()))).alias("seconds"),
    )
    std, zscore = _stddev_and_zscore("_window")
    window_stats = with_trailing_summaries(
        exploded,
        ["user_id", "seconds"],
        "ts",
        "seconds",
        {"_window": Moments(AMOUNT_SQL)},
    ).select(
        "msg_id",
        "user_id",
        "seconds",
        "_window.n",
        "_window.mean",
        std.alias("std"),
        zscore.alias("zscore"),
    )
    return window_stats.groupBy("msg_id", "user_id").agg(
        *(
            F.expr(f"max({stat}) FILTER (WHERE seconds = {seconds}) AS {stat}_{suffix}")
            for suffix, seconds in windows.items()
            for stat in ("n", "mean", "std", "zscore")
        )
    )
