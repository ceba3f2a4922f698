"""Track the active model version over time and measure response times to traffic phase changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.clock import seconds_between
from tillwatch.models.ensemble import FIRST_VERSION
from tillwatch.operators.traffic import detect_phase_changes
from tillwatch.ordering.asof import with_asof_max, with_next_timestamp
from tillwatch.ordering.running import running
from tillwatch.ordering.summaries import Min
from tillwatch.schemas import EVENT_ORDER
from tillwatch.session import freeze


def with_active_version(
    df: DataFrame, time_col: str, promotions: DataFrame
) -> DataFrame:
    """Add ``active_version``, the highest version promoted as of each row, and ``promoted_at``, its first promotion."""
    promotion_log = promotions.filter("version IS NOT NULL").selectExpr(
        "unix_micros(trained_at) AS since",
        "struct(version, -unix_micros(trained_at) AS earliness) AS entry",
    )
    return with_asof_max(
        df, f"unix_micros({time_col})", promotion_log, "_active"
    ).selectExpr(
        *df.columns,
        f"coalesce(_active.version, {FIRST_VERSION}) AS active_version",
        "timestamp_micros(-_active.earliness) AS promoted_at",
    )


def find_version_mismatches(scores: DataFrame, promotions: DataFrame) -> DataFrame:
    """Aggregate scored events by the expected model version and the version actually used."""
    versioned_scores = scores.filter("model_version IS NOT NULL").select(
        "arrived_at", "model_version", "is_anomaly"
    )
    status_sql = """CASE
        WHEN model_version < active_version THEN 'stale'
        WHEN model_version = active_version THEN 'current'
        ELSE 'ahead'
    END AS status"""
    return (
        with_active_version(versioned_scores, "arrived_at", promotions)
        .selectExpr(
            "*",
            "active_version AS expected_version",
            "model_version AS used_version",
            status_sql,
        )
        .groupBy("expected_version", "used_version", "status")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if("is_anomaly").alias("n_anomalies"),
            F.min("arrived_at").alias("first_at"),
            F.max("arrived_at").alias("last_at"),
        )
    )


def reconcile_versions(
    models: DataFrame, promotions: DataFrame, history: DataFrame
) -> DataFrame:
    """Return one row per version found in the model store, the promotion log or the scored history."""
    saved_versions = models.selectExpr("version", "true AS has_model").distinct()
    promotion_stats = promotions.groupBy("version").agg(
        F.count_distinct("trained_at").alias("n_promotions"),
        F.min("trained_at").alias("promoted_at"),
    )
    usage_stats = history.groupBy(F.col("model_version").alias("version")).agg(
        F.count("*").alias("n_scored"),
        F.min("ts").alias("first_used"),
        F.max("ts").alias("last_used"),
    )
    all_versions = (
        saved_versions.join(promotion_stats, "version", "full")
        .join(usage_stats, "version", "full")
        .filter("version IS NOT NULL")
    )
    filled = freeze(
        all_versions.fillna({"has_model": False, "n_promotions": 0, "n_scored": 0})
    )
    return running(
        filled, ["version"], after={"replaced_at": Min("promoted_at")}
    ).select(
        "version",
        "has_model",
        "n_promotions",
        "promoted_at",
        "replaced_at",
        "n_scored",
        "first_used",
        "last_used",
    )


def compute_response_times(
    transactions: DataFrame,
    reports: DataFrame,
    triggers: DataFrame,
    promotions: DataFrame,
) -> DataFrame:
    """For each phase interval, find its first drift report, the next retraining trigger and the promotion after that."""
    phase_changes = freeze(
        detect_phase_changes(transactions).select("msg_id", "ts", "phase")
    )
    phase_starts = phase_changes.selectExpr(
        "unix_micros(ts) AS since", "struct(unix_micros(ts) AS start, msg_id) AS entry"
    )
    drift_stats = (
        with_asof_max(reports.select("ts"), "unix_micros(ts)", phase_starts, "change")
        .groupBy(F.col("change.msg_id").alias("msg_id"))
        .agg(F.count("*").alias("n_drift_events"), F.min("ts").alias("drift_at"))
    )
    intervals = running(phase_changes, EVENT_ORDER, after={"ended_at": Min("ts")}).join(
        drift_stats, "msg_id", "left"
    )
    intervals = with_next_timestamp(intervals, "drift_at", triggers, "ts", "trigger_at")
    intervals = with_next_timestamp(
        intervals, "trigger_at", promotions, "trained_at", "promoted_at"
    )
    in_phase_times = {
        name: F.expr(f"if({name} >= ended_at, NULL, {name})")
        for name in ("trigger_at", "promoted_at")
    }
    return intervals.withColumns(in_phase_times).select(
        "msg_id",
        "phase",
        F.col("ts").alias("started_at"),
        "ended_at",
        F.expr("coalesce(n_drift_events, 0) AS n_drift_events"),
        "drift_at",
        "trigger_at",
        "promoted_at",
        seconds_between("ts", "drift_at").alias("detect_s"),
        seconds_between("ts", "promoted_at").alias("recover_s"),
    )
