"""Schema definitions for all topics and tables."""

from __future__ import annotations

Schema = dict[str, str]
"""Ordered mapping of column names to Spark SQL types."""


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())


ENVELOPE: Schema = {"msg_id": "bigint", "arrived_at": "timestamp"}

EVENT_ORDER = ("ts", "msg_id")
ARRIVAL_ORDER = ("arrived_at", "msg_id")

RAW_MESSAGES = ENVELOPE | {"payload": "string"}

RAW_TRANSACTIONS = ENVELOPE | {
    "event_id": "string",
    "user_id": "bigint",
    "ts": "timestamp",
    "amount": "double",
    "hour_of_day": "int",
    "day_of_week": "int",
    "merchant_category": "string",
    "location_match": "boolean",
    "device_known": "boolean",
    "transactions_last_hour": "int",
    "amount_vs_user_avg": "double",
    "phase": "string",
    "drift_injected": "boolean",
    "anomaly_label": "int",
}

DERIVED_FEATURES: Schema = {
    "amount_mean_60s": "double",
    "amount_std_60s": "double",
    "amount_zscore": "double",
    "tx_velocity_ratio": "double",
    "is_high_risk_merchant": "int",
    "is_odd_hour": "int",
    "risk_score_raw": "double",
}

ENRICHED_FEATURES = RAW_TRANSACTIONS | DERIVED_FEATURES

ANOMALY_SCORES = ENRICHED_FEATURES | {
    "anomaly_score": "double",
    "is_anomaly": "boolean",
    "threshold_used": "double",
    "model_version": "bigint",
}

SCORED_EVENTS: Schema = {
    "ts": "timestamp",
    "event_id": "string",
    "user_id": "bigint",
    "amount": "double",
    "anomaly_score": "double",
    "is_anomaly": "boolean",
    "anomaly_label": "int",
    "model_version": "bigint",
    "phase": "string",
    "drift_injected": "boolean",
    "threshold_used": "double",
    "risk_score_raw": "double",
    "amount_vs_user_avg": "double",
    "features_json": "string",
}

ALERTS: Schema = {
    "ts": "timestamp",
    "event_id": "string",
    "user_id": "bigint",
    "anomaly_score": "double",
    "severity": "string",
    "amount": "double",
    "phase": "string",
    "features_json": "string",
}

DRIFT_EVENTS: Schema = {
    "ts": "timestamp",
    "drift_type": "string",
    "feature": "string",
    "detector": "string",
}

RETRAINING_TRIGGERS: Schema = {
    "msg_id": "bigint",
    "ts": "timestamp",
    "reason": "string",
    "urgency": "string",
}

MODEL_VERSIONS: Schema = {
    "version": "bigint",
    "trained_at": "timestamp",
    "trigger_reason": "string",
    "precision_score": "double",
    "n_samples": "int",
}

NODES_TYPE = "array<struct<tree int, node int, depth int, feature string, split_at double, mass bigint>>"

MODEL: Schema = {
    "amount_n": "bigint",
    "amount_mean": "double",
    "amount_std": "double",
    "nodes": NODES_TYPE,
}

SAVED_MODELS = {"version": "bigint", "saved_at": "timestamp"} | MODEL

STAGE_TIMINGS: Schema = {
    "ts": "timestamp",
    "stage": "string",
    "instance_name": "string",
    "duration_s": "double",
}

METRIC_SAMPLES: Schema = {
    "ts": "timestamp",
    "service": "string",
    "instance_name": "string",
    "metric": "string",
    "label_set": "string",
    "reading": "double",
}

REJECTED_MESSAGES = ENVELOPE | {
    "reason": "string",
    "bad_field": "string",
    "payload": "string",
}

PHASE_TRANSITIONS: Schema = {
    "event_number": "bigint",
    "msg_id": "bigint",
    "ts": "timestamp",
    "previous_phase": "string",
    "phase": "string",
}

NOTIFICATIONS: Schema = {
    "ts": "timestamp",
    "event_id": "string",
    "severity": "string",
    "message": "string",
}

ALERT_COUNTS: Schema = {
    "severity": "string",
    "msg_id": "bigint",
    "ts": "timestamp",
    "n_fired": "bigint",
    "n_suppressed": "bigint",
}

# Stored rows carry their source message ID so replays can detect duplicates. It is null for imported rows.
SOURCE_MESSAGE: Schema = {"msg_id": "bigint"}

INPUT_TABLES: dict[str, Schema] = {
    "raw_messages": RAW_MESSAGES,
    "raw_transactions": RAW_TRANSACTIONS,
    "enriched_features": ENRICHED_FEATURES,
    "anomaly_scores": ANOMALY_SCORES,
    "retraining_triggers": RETRAINING_TRIGGERS,
    "scored_events": SCORED_EVENTS,
    "alerts": ALERTS,
    "drift_events": DRIFT_EVENTS,
    "model_versions": MODEL_VERSIONS,
    "saved_models": SAVED_MODELS,
    "stage_timings": STAGE_TIMINGS,
    "metric_samples": METRIC_SAMPLES,
}
