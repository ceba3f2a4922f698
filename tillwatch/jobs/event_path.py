"""End-to-end jobs that run stored transactions through multiple pipeline stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.severity import DEFAULT_MIN_NOTIFY_SEVERITY
from tillwatch.jobs.alerts import AlertOutputs, triage_and_store
from tillwatch.jobs.enrich import enrich_or_quarantine, enrich_traffic
from tillwatch.jobs.retrain import record_promotions
from tillwatch.jobs.score import score_and_save
from tillwatch.models.ensemble import FIXED_THRESHOLD
from tillwatch.operators.enrichment import round_features
from tillwatch.operators.feedback import CHECK_EVERY_ROWS, replay_feedback
from tillwatch.operators.history import to_history_rows
from tillwatch.operators.training import RUN_OUTCOMES_SCHEMA
from tillwatch.session import run_concurrently
from tillwatch.sources.layout import Layout
from tillwatch.sources.model_store import ModelStore, promotion_log_table
from tillwatch.sources.tables import Table, drift_table, history_table


def alert_on_transactions(
    spark: SparkSession,
    source: str,
    root: str,
    start_threshold: float = FIXED_THRESHOLD,
    least_severity: str = DEFAULT_MIN_NOTIFY_SEVERITY,
) -> DataFrame:
    """Enrich raw transactions, score them online with an adaptive threshold and fire alerts. Writes under ``root``."""
    layout = Layout(root)
    enriched_df = enrich_or_quarantine(spark, source, layout.payments_without_user)
    events_df = round_features(
        enriched_df.withColumn("exact_zscore", F.col("amount_zscore"))
    )
    scored_df = score_and_save(events_df, layout.models, start_threshold)
    alert_outputs = AlertOutputs(
        spark, layout.alerts, layout.outbox, layout.alert_tallies, least_severity
    )
    triaged_df, _ = run_concurrently(
        spark,
        lambda: triage_and_store(scored_df, alert_outputs),
        lambda: history_table(spark, layout.history).insert_new(
            to_history_rows(scored_df), ["msg_id"]
        ),
    )
    unflagged_df = scored_df.filter("NOT is_anomaly").selectExpr(
        "*", "string(NULL) AS severity", "false AS fired"
    )
    return unflagged_df.union(triaged_df.select(unflagged_df.columns))


def replay_closed_loop(
    spark: SparkSession,
    source: str,
    models: str,
    root: str,
    check_every: int = CHECK_EVERY_ROWS,
) -> DataFrame:
    """Replay stored traffic through the feedback loop: score, detect drift, retrain, promote and resume scoring.

    The scorer starts from the active model in ``models``, which is never modified, and learns online. Every
    ``check_every`` events it loads the latest promoted model. Promotions are logged at their trigger's event time.
    Returns the scored events, each with the number of drift reports and the retraining outcome it triggered.
    """
    layout = Layout(root)
    events_df = round_features(
        enrich_traffic(spark, source, layout.features, layout.payments_without_user)
    )
    scored_df, reports_df, runs_df, *_ = replay_feedback(
        events_df, ModelStore(spark, models).newest(), check_every
    )
    run_concurrently(
        spark,
        lambda: history_table(spark, layout.history).insert_new(
            to_history_rows(scored_df), ["msg_id"]
        ),
        lambda: drift_table(spark, layout.drift).insert_new(
            reports_df, ["feature", "msg_id"]
        ),
        lambda: Table(spark, layout.retraining_runs, RUN_OUTCOMES_SCHEMA).insert_new(
            runs_df, ["msg_id"]
        ),
        lambda: record_promotions(
            runs_df,
            ModelStore(spark, layout.models),
            promotion_log_table(spark, layout.promotions),
            "ts",
        ),
    )
    drift_outcomes_df = (
        reports_df.groupBy("msg_id", "ts")
        .agg(F.count("*").alias("n_drift_reports"))
        .join(
            runs_df.selectExpr("ts", "status AS retraining_status", "active_version"),
            "ts",
            "left",
        )
    )
    return scored_df.join(drift_outcomes_df, ["msg_id", "ts"], "left").fillna(
        {"n_drift_reports": 0}
    )
