"""Payment decoding, enrichment and labelling queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.features import feature_columns
from tillwatch.jobs.enrich import enrich_traffic
from tillwatch.jobs.ingest import ingest_messages, quarantine_messages
from tillwatch.operators import delivery, enrichment, late_windows, users, velocity
from tillwatch.plans import create_temp_layout
from tillwatch.schemas import DERIVED_FEATURES, RAW_TRANSACTIONS, REJECTED_MESSAGES
from tillwatch.sources.inputs import input_path, read_input

_ID_COLUMNS = ("msg_id", "event_id", "user_id", "ts")


def ingest_raw_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw JSON topic and return the stored transactions, typed and with defaults applied."""
    layout = create_temp_layout(spark, "ingest")
    stored_df = ingest_messages(
        spark,
        input_path(data_dir, "raw_messages"),
        layout.transactions,
        layout.rejected_messages,
    )
    payload_columns = (
        name for name in RAW_TRANSACTIONS if name not in (*_ID_COLUMNS, "arrived_at")
    )
    return stored_df.select(*_ID_COLUMNS, "event_date", *payload_columns)


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages the feature service cannot process, with their rejection reason and raw payload."""
    quarantine_path = create_temp_layout(spark, "quarantine").rejected_messages
    return quarantine_messages(
        spark, input_path(data_dir, "raw_messages"), quarantine_path
    ).select(*REJECTED_MESSAGES)


def enrich_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feature job and return each payment's 60-second amount statistics, risk flags and raw risk score."""
    layout = create_temp_layout(spark, "enrich")
    enriched_df = enrich_traffic(
        spark,
        input_path(data_dir, "raw_transactions"),
        layout.features,
        layout.payments_without_user,
    )
    return enriched_df.select(*_ID_COLUMNS, *DERIVED_FEATURES)


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eleven sanitized numeric model features for each enriched event."""
    return read_input(spark, data_dir, "enriched_features").select(
        "msg_id", *feature_columns()
    )


def label_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each payment using the fraud rules, which compare its amount with the user's prior average."""
    labelled_df = users.label_by_rules(read_input(spark, data_dir, "raw_transactions"))
    return labelled_df.select(*users.LABELLED_PAYMENTS_SCHEMA).drop("n_before")


def user_velocity_last_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's payment count over the trailing hour, alongside the count reported by the producer."""
    return velocity.compute_hourly_velocity(
        read_input(spark, data_dir, "raw_transactions")
    )


def user_velocity_lazy_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a per-user counter that resets at the first payment a minute or more after its last reset."""
    return velocity.compute_lazy_reset_velocity(
        read_input(spark, data_dir, "raw_transactions")
    )


def user_long_window_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute amount z-scores over the trailing hour and day, for users with too few payments for a 1-minute window."""
    return enrichment.compute_long_window_zscores(
        read_input(spark, data_dir, "raw_transactions")
    )


def late_data_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments that need re-enrichment because their 60-second window was incomplete on arrival."""
    return late_windows.find_incomplete_windows(
        read_input(spark, data_dir, "raw_transactions")
    )


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report redelivered, late and out-of-order messages per topic and hour, as they distort windows and counters."""
    topics = ("raw_transactions", "enriched_features", "anomaly_scores")
    return delivery.audit_deliveries(
        {topic: read_input(spark, data_dir, topic) for topic in topics}
    )
