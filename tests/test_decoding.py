"""Tests for decoding raw payloads and inter-service messages. The malformed payloads are synthetic."""

import json

import pytest

from tests.builders import (
    INF,
    NAN,
    to_raw_messages,
    at_second,
    events,
    make_df,
    stored,
    generate_payments,
)
from tests.compare import assert_rows_equal, to_records, to_sorted_tuples
from tillwatch.functions.features import with_stored_features
from tillwatch.jobs.ingest import ingest_messages, rejected_messages_table
from tillwatch.operators.decoding import decode_payloads, fill_defaults
from tillwatch.schemas import (
    RAW_MESSAGES,
    RAW_TRANSACTIONS,
    RETRAINING_TRIGGERS,
    SCORED_EVENTS,
)
from tillwatch.sources.topics import Topic
from tillwatch.streaming.kafka import as_raw_messages

INVALID_JSON_OBJECTS = [
    None,
    "",
    "null",
    "17",
    "plain words",
    '{"user_id": 1',
    '[{"user_id": 1}]',
    '{"user_id": 1} and more',
    '{"user_id": 1}{"user_id": 2}',
    '{"user_id": 1}, {"user_id": 2}',
    '{"user_id": 1}, {"_seal": 0}]',
    "{'user_id': 1}",
    '{"user_id": 1, "memo": NaN}',
]
INVALID_USER_PAYLOADS = [
    "{}",
    '{"user_id": null}',
    '{"user_id": "1"}',
    '{"user_id": 1.0}',
    '{"user_id": true}',
    '{"User_Id": 1}',
]
INVALID_NUMBERS = [
    '""',
    '"NaN"',
    '"Infinity"',
    '"1e999"',
    "1e999",
    '"1,250.00"',
    '"12d"',
    '"0x1p3"',
    "true",
    "[1]",
    "{}",
]
INVALID_NUMBERS += ['{"a": 1, "a": 2}']


def payload_with_user_id(fields: str) -> str:
    return '{"user_id": 1, ' + fields + "}"


def decoded(spark, payloads) -> list[dict]:
    messages_df = make_df(
        spark, RAW_MESSAGES, events(*({"payload": payload} for payload in payloads))
    )
    return sorted(
        to_records(fill_defaults(decode_payloads(messages_df))),
        key=lambda row: row["msg_id"],
    )


@pytest.mark.parametrize(
    ("payloads", "verdict"),
    [
        (INVALID_JSON_OBJECTS, ("bad_json", None)),
        (
            [*INVALID_USER_PAYLOADS, '{"nested": {"user_id": 1}, "amount": "?"}'],
            ("bad_user", "user_id"),
        ),
        (
            [
                f'{{"hour_of_day": "?", "amount": {value}, "user_id": 1}}'
                for value in INVALID_NUMBERS
            ],
            ("bad_number", "amount"),
        ),
        (
            [payload_with_user_id('"hour_of_day": "?", "transactions_last_hour": "?"')],
            ("bad_number", "transactions_last_hour"),
        ),
    ],
)
def test_rejected_messages_keep_first_failure_reason_and_payload(
    spark, payloads, verdict
):
    assert [
        (row["reason"], row["bad_field"], row["payload"])
        for row in decoded(spark, payloads)
    ] == [(*verdict, payload) for payload in payloads]


def test_accepted_fields_are_cast_or_defaulted(spark):
    cases = {
        '\n"memo"\n:\n-4 ': {
            "user_id": 1,
            "ts": at_second(1),
            "amount": 0,
            "merchant_category": "other",
        },
        '"amount": "12.50", "hour_of_day": "4.9"': {"amount": 12.5, "hour_of_day": 4},
        '"amount": 1e2, "transactions_last_hour": -1.5': {
            "amount": 100,
            "transactions_last_hour": -1,
        },
        '"amount": null, "terminal": {"amount": "?"}': {
            "amount": 0,
            "transactions_last_hour": 1,
        },
        '"ingestion_timestamp": 1735689600.0000017': {"ts": at_second(0) + 2},
        '"location_match": "false", "device_known": false': {
            "location_match": True,
            "device_known": False,
        },
        '"amount_vs_user_avg": "2", "phase": 3': {
            "amount_vs_user_avg": None,
            "phase": None,
        },
        '"amount_vs_user_avg": 2, "anomaly_label": "1"': {
            "amount_vs_user_avg": 2,
            "anomaly_label": None,
        },
        '"merchant_category": " Cafe\\u0301"': {"merchant_category": " Café"},
        '"ingestion_timestamp": 1e300, "hour_of_day": 1e30': {
            "ts": at_second(10),
            "hour_of_day": 0,
        },
        '"ingestion_timestamp": 1741305600000': {"ts": 1741305600000 * 10**6},
        '"hour_of_day": 1e12, "transactions_last_hour": 2e9': {
            "hour_of_day": 0,
            "transactions_last_hour": 2 * 10**9,
        },
    }
    payloads = [f" \n{payload_with_user_id(fields)}\n" for fields in cases]
    for row, expected in zip(decoded(spark, payloads), cases.values(), strict=True):
        assert row == row | expected | {"reason": None}


def test_stored_features_are_parsed_or_use_fallback(spark):
    valid_json = json.dumps(
        {
            "amount": "7.5",
            "amount_zscore": "NaN",
            "location_match": True,
            "device_known": "true",
        }
    )
    json_strings = [
        valid_json,
        '{"note": 1}',
        None,
        "null",
        " { } ",
        "[1]",
        '{"amount": 1',
    ]
    rows = events(
        *({"features_json": text} for text in json_strings),
        amount=40.0,
        amount_vs_user_avg=INF,
    )
    result = sorted(
        to_records(with_stored_features(make_df(spark, SCORED_EVENTS, rows))),
        key=lambda row: row["ts"],
    )
    assert [(row["used_fallback"], row["features"]) for row in result] == [
        (False, [7.5, 0, 0, 0, 0, 0, 1, 0, 0, 0, 0]),
        (False, [0] * 11),
        *[(True, [40, 0, 0, 0, 0, 0, 0.5, 0.5, 0, 12, 3])] * 5,
    ]


def test_published_messages_round_trip(spark, tmp_path):
    rows = events(
        {"t": 0.000001, "amount": NAN},
        {"t": -0.999999, "amount": 1e-7, "merchant_category": ' "é"\n\\ 雑貨'},
    )
    topic = Topic(spark, str(tmp_path / "payments"), RAW_TRANSACTIONS)
    topic.publish(make_df(spark, RAW_TRANSACTIONS, rows), 0)
    assert_rows_equal(
        topic.read().drop("value"),
        make_df(spark, RAW_TRANSACTIONS, [rows[0] | {"amount": None}, rows[1]]),
    )
    for (text,) in to_sorted_tuples(topic.read(), "value"):
        assert json.loads(text).keys() == RAW_TRANSACTIONS.keys() - {"ts"} | {
            "ingestion_timestamp"
        }


def test_non_transaction_messages_use_iso_timestamps(spark, tmp_path):
    topic = Topic(spark, str(tmp_path / "triggers"), RETRAINING_TRIGGERS)
    topic.publish(make_df(spark, RETRAINING_TRIGGERS, events({"t": 1.000002})), 0)
    ((text, ts),) = to_sorted_tuples(topic.read(), "value", "ts")
    assert (json.loads(text)["timestamp"], ts) == (
        "2025-01-01T00:00:01.000002Z",
        at_second(1.000002),
    )


def test_kafka_records_get_distinct_ids_in_partition_order(spark):
    rows = [(0, 5, b"a"), (1, 5, b"b"), (0, 6, b"c")]
    kafka_df = spark.createDataFrame(rows, "partition int, offset long, value binary")
    messages = to_sorted_tuples(as_raw_messages(kafka_df), "msg_id", "payload")
    assert [payload for _, payload in messages] == ["a", "b", "c"] and len(
        dict(messages)
    ) == 3


def test_ingest_stores_or_quarantines_each_message_exactly_once_across_reruns(
    spark, tmp_path, at
):
    messages = to_raw_messages(generate_payments(300))
    for batch in (messages[:200], messages, messages):
        transactions_df = ingest_messages(
            spark,
            stored(tmp_path, RAW_MESSAGES, batch),
            at.transactions,
            at.rejected_messages,
        )
    quarantined_df = rejected_messages_table(spark, at.rejected_messages).read()
    assert_rows_equal(
        transactions_df.select("msg_id").union(quarantined_df.select("msg_id")),
        [(row["msg_id"],) for row in messages],
    )
    assert (
        transactions_df.select("event_date").distinct().count() == 2
        and not quarantined_df.isEmpty()
    )
