"""Batch jobs that detect drift in stored scores and publish retraining triggers and traffic phase transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch import schemas
from tillwatch.jobs.appender import IdempotentAppender
from tillwatch.operators.drift import (
    DriftResult,
    DriftMonitor,
    build_retraining_triggers,
)
from tillwatch.operators.traffic import detect_phase_changes
from tillwatch.session import freeze, run_concurrently
from tillwatch.sources.inputs import read_parquet
from tillwatch.sources.tables import drift_table
from tillwatch.sources.topics import Topic


class DriftOutputs:
    """Sinks for drift results: the drift table, the reports topic and the retraining triggers topic."""

    def __init__(self, spark: SparkSession, table: str, reports: str, triggers: str):
        self.table = IdempotentAppender(
            drift_table(spark, table), ["feature", "msg_id"]
        )
        self.reports = Topic(
            spark, reports, schemas.DRIFT_EVENTS | schemas.SOURCE_MESSAGE
        )
        self.triggers = Topic(spark, triggers, schemas.RETRAINING_TRIGGERS)

    def write(self, result: DriftResult, batch_id: int | None = None) -> None:
        """Store and publish the drift result, skipping records that were already written."""
        run_concurrently(
            result.reports.sparkSession,
            lambda: self.table.add(result.reports),
            lambda: self.reports.publish(result.reports, batch_id),
            lambda: self.triggers.publish(result.triggers, batch_id),
        )


def watch_for_drift(
    spark: SparkSession, source: str, table: str, reports: str, triggers: str
) -> DataFrame:
    """Detect drift in stored scores, write the reports to a table and a topic, and publish retraining triggers."""
    result = DriftMonitor().watch(
        read_parquet(spark, source, schemas.ANOMALY_SCORES), "ts", is_last=True
    )
    DriftOutputs(spark, table, reports, triggers).write(result)
    return result.reports


def request_retraining(spark: SparkSession, source: str, triggers: str) -> DataFrame:
    """Build and publish retraining triggers from stored drift reports, throttled to one every five minutes."""
    triggers_df = freeze(
        build_retraining_triggers(read_parquet(spark, source, schemas.DRIFT_EVENTS))
    )
    Topic(spark, triggers, schemas.RETRAINING_TRIGGERS).publish(triggers_df)
    return triggers_df


def announce_phases(spark: SparkSession, source: str, transitions: str) -> DataFrame:
    """Publish a message for each phase transition in the stored traffic."""
    transitions_df = freeze(
        detect_phase_changes(read_parquet(spark, source, schemas.RAW_TRANSACTIONS))
    )
    Topic(spark, transitions, schemas.PHASE_TRANSITIONS).publish(transitions_df)
    return transitions_df
