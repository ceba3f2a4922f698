"""Test data builders. All payments are synthetic, and timestamps are epoch microseconds."""

from __future__ import annotations

import json
import math
import random
import uuid
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwatch.models.forest import FEATURES
from tillwatch.schemas import ANOMALY_SCORES, ENVELOPE, RAW_TRANSACTIONS, Schema, to_ddl

SECOND = 1_000_000
MIDNIGHT_MICROS = 1_735_689_600 * SECOND
HOT_USER_ID = 7
NAN, INF = math.nan, math.inf


def at_second(seconds: float) -> int:
    """Return the timestamp ``seconds`` after a fixed UTC midnight."""
    return MIDNIGHT_MICROS + round(seconds * SECOND)


def _table(schema: Schema, rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(to_ddl(schema)))
    )


def make_df(spark: SparkSession, schema: Schema, rows: Sequence[dict]) -> DataFrame:
    """Create a DataFrame with the given schema. Missing fields are null."""
    return spark.createDataFrame(_table(schema, rows), to_ddl(schema))


def stored(
    directory: Path, schema: Schema, rows: Sequence[dict], name: str = ""
) -> str:
    """Write the rows to a Parquet file in shuffled order and return its path."""
    path = str(directory / f"{name or uuid.uuid4().hex}.parquet")
    pq.write_table(_table(schema, random.Random(0).sample(list(rows), len(rows))), path)
    return path


def events(*rows: dict, **defaults) -> list[dict]:
    """Build messages from partial rows, which may set ``t`` and ``arrival`` (in seconds) and any column."""
    messages = []
    for msg_id, row in enumerate(rows, start=1):
        seconds = row.get("t", msg_id)
        envelope = {
            "msg_id": msg_id,
            "ts": at_second(seconds),
            "arrived_at": at_second(row.get("arrival", seconds)),
        }
        messages.append(
            {"event_id": f"event-{msg_id}", "user_id": 1} | envelope | defaults | row
        )
    return messages


def generate_payments(
    n_rows: int, seed: int = 1, seconds_apart: float = 5
) -> list[dict]:
    """Generate dirty scored payments that span midnight, with a fraud attack starting halfway through.

    The data is skewed: one user has a third of the rows. It includes tied timestamps, late and early arrivals and
    duplicate deliveries, and any field outside the envelope may be null or non-finite.
    """
    rng, rows = random.Random(seed), []
    event_time = -n_rows * seconds_apart / 3
    for index, msg_id in enumerate(rng.sample(range(10 * n_rows), n_rows)):
        event_time += rng.choice(
            [0, round(seconds_apart), rng.expovariate(0.5 / seconds_apart)]
        )
        delay = rng.choices(
            [0.1, rng.uniform(0, 90), rng.uniform(500, 900), -200], [90, 6, 3, 1]
        )[0]
        row = _make_payment(rng, index, is_attack=index > n_rows / 2)
        for name, dtype in ANOMALY_SCORES.items():
            if name in row and rng.random() < 0.02:
                row[name] = (
                    rng.choice([None, NAN, INF, -INF]) if dtype == "double" else None
                )
        if rows and rng.random() < 0.03:
            row["event_id"] = rng.choice(rows)["event_id"]
        rows.append(
            row
            | {
                "msg_id": msg_id,
                "ts": at_second(event_time),
                "arrived_at": at_second(round(event_time + delay)),
            }
        )
    return rows


def generate_payments_by_arrival(n_rows: int, **options) -> list[dict]:
    """Generate payments sorted by arrival time."""
    return sorted(
        generate_payments(n_rows, **options),
        key=lambda row: (row["arrived_at"], row["msg_id"]),
    )


def _make_payment(rng: random.Random, index: int, is_attack: bool) -> dict:
    is_fraud = rng.random() < (0.25 if is_attack else 0.03)
    amount = round(rng.gauss(2_000, 600) if is_fraud else rng.gauss(200, 80), 2)
    score = round(
        min(1.0, rng.betavariate(9, 2) if is_fraud else rng.betavariate(2, 5)), 2
    )
    return {
        "event_id": f"event-{index}",
        "user_id": HOT_USER_ID if rng.random() < 1 / 3 else rng.randrange(20),
        "amount": amount,
        "hour_of_day": rng.randrange(24),
        "day_of_week": rng.randrange(7),
        "merchant_category": rng.choice(
            ["grocery", "grocery", "grocery", "crypto", "Crypto", "雑貨", ""]
        ),
        "location_match": rng.random() < (0.3 if is_fraud else 0.9),
        "device_known": rng.random() < (0.3 if is_fraud else 0.9),
        "transactions_last_hour": rng.randrange(1, 13),
        "amount_vs_user_avg": round(amount / 250, 4),
        "phase": rng.choices(
            ["attack" if is_attack else "normal", "drift", "ATTACK"], [97, 2, 1]
        )[0],
        "drift_injected": is_attack,
        "anomaly_label": int(is_fraud != (rng.random() < (0.2 if is_attack else 0.03))),
        "amount_mean_60s": amount,
        "amount_std_60s": 0.0,
        "amount_zscore": round(rng.gauss(is_attack, 1), 4),
        "tx_velocity_ratio": rng.randrange(1, 25 if is_fraud else 6) / 4,
        "is_high_risk_merchant": int(rng.random() < 0.2),
        "is_odd_hour": int(rng.random() < 0.2),
        "risk_score_raw": float(rng.randrange(2) + 2 * is_fraud),
        "anomaly_score": score,
        "is_anomaly": score > 0.7,
        "threshold_used": 0.7,
        "model_version": rng.randrange(1, 4),
    }


def non_finite_fields(row: dict) -> list[str]:
    """Return the names of the fields that are NaN or infinite."""
    return [
        name
        for name, value in row.items()
        if isinstance(value, float) and not math.isfinite(value)
    ]


def to_raw_messages(rows: Sequence[dict]) -> list[dict]:
    """Convert payments to raw messages. Non-finite numbers are serialized as strings."""

    def serialize_payload(row: dict) -> str:
        fields = {
            name: row.get(name)
            for name in RAW_TRANSACTIONS
            if name not in (*ENVELOPE, "ts")
        }
        stringified = {name: str(fields[name]) for name in non_finite_fields(fields)}
        return json.dumps(
            fields | stringified | {"ingestion_timestamp": row["ts"] / SECOND}
        )

    return [
        {
            "msg_id": row["msg_id"],
            "arrived_at": row["arrived_at"],
            "payload": serialize_payload(row),
        }
        for row in rows
    ]


def history(n_rows: int, seconds_apart: float = 5) -> list[dict]:
    """Generate scored events with their serialized features and strictly increasing timestamps."""
    rows = sorted(
        generate_payments(n_rows, seconds_apart=seconds_apart),
        key=lambda row: (row["ts"], row["msg_id"]),
    )
    for index, row in enumerate(rows):
        features = {name: row[name] for name in FEATURES}
        row |= {
            "ts": row["ts"] + index,
            "features_json": json.dumps(
                features | dict.fromkeys(non_finite_fields(features))
            ),
        }
    return rows


def make_retrain_triggers(rows: list[dict], row_counts: list[int]) -> list[dict]:
    """Build one retraining trigger per row count, timestamped at the moment that many rows exist."""
    return [
        {"msg_id": msg_id, "ts": rows[count - 1]["ts"] if count else 0}
        for msg_id, count in enumerate(row_counts)
    ]


def make_stump_model(version: int, saved_at_seconds: float, flags_from: float) -> dict:
    """Build a saved model that flags a payment if and only if its amount is at least ``flags_from``."""
    stump = [
        {
            "node": 1,
            "depth": 0,
            "feature": "amount",
            "split_at": flags_from,
            "mass": 250,
        },
        {"node": 2, "depth": 1, "mass": 250},
        {"node": 3, "depth": 1, "mass": 0},
    ]
    # With such a large standard deviation, the deviation score adds just enough for a tree score of 1 to be flagged.
    amount_stats = {"amount_n": 250, "amount_mean": -1e4, "amount_std": 1e9}
    nodes = [node | {"tree": tree} for tree in range(25) for node in stump]
    return {
        "version": version,
        "saved_at": at_second(saved_at_seconds),
        "nodes": nodes,
    } | amount_stats
