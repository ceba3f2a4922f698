"""Batch scoring of stored, enriched events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.models.ensemble import FIXED_THRESHOLD
from tillwatch.operators.online import OnlineScorer, deviation_states
from tillwatch.schemas import ANOMALY_SCORES, ENRICHED_FEATURES, EVENT_ORDER, Schema
from tillwatch.session import freeze
from tillwatch.sources.inputs import read_parquet
from tillwatch.sources.model_store import ModelStore
from tillwatch.sources.tables import Table

DEVIATION_STATES: Schema = {
    "n_learned": "bigint",
    "msg_id": "bigint",
    "ts": "timestamp",
    "amount_mean": "double",
    "amount_m2": "double",
}


def score_and_save(
    events_df: DataFrame, models: str, start_threshold: float
) -> DataFrame:
    """Score the events in time order with a new online scorer and save the final model."""
    scored_df, scorer = OnlineScorer.fresh(start_threshold).score(
        events_df, EVENT_ORDER
    )
    if scorer.clock is not None:
        ModelStore(events_df.sparkSession, models).save(scorer.model(), scorer.clock)
    return scored_df


def score_events(
    spark: SparkSession,
    source: str,
    output: str,
    models: str,
    start_threshold: float = FIXED_THRESHOLD,
) -> DataFrame:
    """Score enriched events with online learning, flag anomalies against an adaptive threshold and save the model."""
    scored_df = score_and_save(
        read_parquet(spark, source, ENRICHED_FEATURES), models, start_threshold
    )
    Table(spark, output, ANOMALY_SCORES, bulk=True).insert_new(scored_df, ["msg_id"])
    return scored_df


def save_deviation_states(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Append a snapshot of the deviation model's state to the output table at every 1000th event and at the last."""
    table = Table(spark, output, DEVIATION_STATES)
    table.insert_new(
        freeze(deviation_states(read_parquet(spark, source, ENRICHED_FEATURES))),
        ["n_learned", "msg_id"],
    )
    return table.read().select(*DEVIATION_STATES)
