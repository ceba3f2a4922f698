"""Alerting on flagged events: severity assignment, suppression, alert rows, notifications and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    period_start,
)
from tillwatch.functions.numbers import finite_or_null, finite_sql
from tillwatch.functions.severity import (
    DEFAULT_MIN_NOTIFY_SEVERITY,
    meets_min_severity,
    notification_text,
    quiet_seconds,
    severity,
)
from tillwatch.operators.enrichment import filter_known_users
from tillwatch.ordering.newest import get_latest_rows
from tillwatch.ordering.periods import with_periods
from tillwatch.ordering.summaries import Max, Sum
from tillwatch.ordering.trailing import with_trailing_summaries
from tillwatch.schemas import ALERTS, ARRIVAL_ORDER, ENVELOPE, SOURCE_MESSAGE, Schema
from tillwatch.session import freeze

# The features that are stored with an alert, to show an analyst why it fired.
ALERT_FEATURES = (
    "amount_zscore",
    "risk_score_raw",
    "is_high_risk_merchant",
    "is_odd_hour",
    "tx_velocity_ratio",
    "amount_vs_user_avg",
)

# The columns of a scored event that alerting needs.
_PAYMENT_COLUMNS = ("ts", "event_id", "user_id", "amount", "phase")
ALERT_INPUT_COLUMNS = (
    *ENVELOPE,
    *_PAYMENT_COLUMNS,
    "anomaly_score",
    "is_anomaly",
    *ALERT_FEATURES,
)

RECENT_ALERTS_LIMIT = 20

SUPPRESSIONS_SCHEMA: Schema = {
    "alerted_user": "bigint",
    "severity": "string",
    "fired_at": "timestamp",
}


def assign_severity(scores: DataFrame) -> DataFrame:
    """Filter to flagged events and add their ``severity``."""
    return scores.filter("is_anomaly").withColumn("severity", severity())


def apply_alert_suppression(
    scores: DataFrame, time_col: str, active_suppressions: DataFrame | None = None
) -> DataFrame:
    """Return flagged events with their ``severity``, ``fired_at`` (from ``time_col``) and a ``fired`` flag.

    An alert suppresses further alerts for the same user and severity during that severity's suppression window.
    Events with a null user count as user 0. ``active_suppressions`` holds the windows still open from earlier events.
    """
    candidates = assign_severity(scores).selectExpr(
        "*",
        "coalesce(user_id, 0) AS alerted_user",
        f"{time_col} AS fired_at",
        "true AS _is_new",
    )
    if active_suppressions is not None:
        candidates = candidates.unionByName(
            active_suppressions.selectExpr("*", "false AS _is_new"),
            allowMissingColumns=True,
        )
    windowed = with_periods(
        candidates,
        ["fired_at", "_is_new", "msg_id"],
        ["alerted_user", "severity"],
        quiet_seconds(),
    )
    return (
        windowed.filter("_is_new")
        .withColumn("fired", F.col("period_position") == 1)
        .drop("_is_new", "period_start", "period_position")
    )


def get_active_suppressions(
    triaged: DataFrame, previous_suppressions: DataFrame
) -> DataFrame:
    """Return the previous and new suppressions that have not expired as of the latest triaged event."""
    now = triaged.agg(F.unix_micros(F.max("fired_at"))).scalar()
    is_expired = F.unix_micros("fired_at") + quiet_seconds() * MICROS_PER_SECOND <= now
    return (
        triaged.filter("fired")
        .select(*SUPPRESSIONS_SCHEMA)
        .unionByName(previous_suppressions)
        .filter(~is_expired.eqNullSafe(True))
    )


def to_alert_rows(fired: DataFrame) -> DataFrame:
    """Convert events with a severity to the alerts table schema. Missing features are kept as JSON nulls."""
    features = F.expr(
        f"struct({', '.join(f'{finite_sql(name)} AS {name}' for name in ALERT_FEATURES)})"
    )
    alerts = fired.withColumn(
        "features_json", F.to_json(features, {"ignoreNullFields": "false"})
    )
    return alerts.selectExpr(*ALERTS, *SOURCE_MESSAGE)


def build_notifications(
    alerts: DataFrame, min_severity: str = DEFAULT_MIN_NOTIFY_SEVERITY
) -> DataFrame:
    """Filter to alerts at or above ``min_severity`` and add their chat ``message``."""
    return alerts.filter(meets_min_severity(min_severity)).withColumn(
        "message", notification_text()
    )


def tallies(triaged: DataFrame) -> DataFrame:
    """Count one run's fired and suppressed events per severity, with the id and time of the latest event."""
    return triaged.groupBy("severity").agg(
        F.expr("max_by(msg_id, struct(fired_at, msg_id)) AS msg_id"),
        F.expr("max(fired_at) AS ts"),
        F.expr("count_if(fired) AS n_fired"),
        F.expr("count_if(NOT fired) AS n_suppressed"),
    )


def count_suppressions_by_hour(scores: DataFrame) -> DataFrame:
    """Count the anomalies that fired an alert and those that were suppressed, per hour and severity."""
    triaged = apply_alert_suppression(
        scores.select("msg_id", "ts", "user_id", "anomaly_score", "is_anomaly"), "ts"
    )
    return triaged.groupBy(
        period_start("ts", SECONDS_PER_HOUR).alias("hour_start"), "severity"
    ).agg(
        F.count("*").alias("n_flagged"),
        F.expr("count_if(fired) AS n_fired"),
        F.expr("count_if(NOT fired) AS n_suppressed"),
        F.count_distinct("alerted_user").alias("n_users"),
    )


def find_missing_alerts(scores: DataFrame, existing_alerts: DataFrame) -> DataFrame:
    """Return alert rows for flagged events with no stored alert at that severity, deduplicated to the first delivery."""
    key_cols = ["event_id", "severity"]
    return to_alert_rows(
        assign_severity(scores.filter("event_id IS NOT NULL"))
        .withColumn(
            "_delivery",
            F.row_number().over(Window.partitionBy(*key_cols).orderBy(*ARRIVAL_ORDER)),
        )
        .filter("_delivery = 1")
        .join(existing_alerts.select(*key_cols).distinct(), key_cols, "left_anti")
    )


def get_latest_alerts(alerts: DataFrame, limit: int = RECENT_ALERTS_LIMIT) -> DataFrame:
    """Return the latest alerts, ranked by ``recency`` starting at 1."""
    columns = ["ts", "user_id", "severity", "amount", "anomaly_score"]
    latest = get_latest_rows(alerts.select(*columns), columns, limit)
    collected = latest.agg(
        F.sort_array(F.collect_list(F.struct(*columns)), asc=False).alias("alerts")
    )
    return collected.selectExpr("posexplode(alerts)").selectExpr(
        "pos + 1 AS recency", "col.*"
    )


def with_user_history(
    alerts: DataFrame, history: DataFrame, lookback_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """For each user and alert timestamp, aggregate that user's scored events over the lookback window."""
    events = history.selectExpr(
        "user_id", "ts", "amount", "anomaly_score", "is_anomaly", "true AS is_event"
    )
    combined = events.unionByName(
        alerts.selectExpr("user_id", "ts", "false AS is_event"),
        allowMissingColumns=True,
    )
    per_timestamp = (
        filter_known_users(combined)
        .groupBy("user_id", "ts")
        .agg(
            F.expr("count_if(NOT is_event) AS n_alerts"),
            F.expr("count_if(is_event) AS events"),
            F.expr("count_if(is_anomaly) AS anomalies"),
            F.sum(finite_or_null("amount")).alias("amount"),
            F.max(finite_or_null("anomaly_score")).alias("score"),
        )
    )
    summaries = {
        "n_events": Sum("events"),
        "n_anomalies": Sum("anomalies"),
        "total_amount": Sum("amount"),
        "max_score": Max("score"),
        "last_event_ts": Max("ts").only("events > 0"),
    }
    return (
        with_trailing_summaries(
            freeze(per_timestamp), ["user_id"], "ts", lookback_seconds, summaries
        )
        .filter("n_alerts > 0")
        .selectExpr("user_id", "ts AS alert_ts", "n_alerts", *summaries)
    )
