"""Tests for alert severity, suppression windows, storage and notifications."""

import json

import pytest

from tests import by_hand
from tests.builders import INF, NAN, events, make_df, stored, generate_payments
from tests.compare import assert_rows_equal, to_records, to_sorted_tuples
from tillwatch.jobs.alerts import backfill_alerts, route_anomalies, store_alert_days
from tillwatch.operators import alerting
from tillwatch.schemas import ALERTS, ANOMALY_SCORES, NOTIFICATIONS
from tillwatch.sources.inputs import empty_dataframe
from tillwatch.sources.tables import alerts_table
from tillwatch.sources.topics import Topic


def anomalies(spark, *rows: dict):
    return make_df(
        spark, ANOMALY_SCORES, events(*rows, is_anomaly=True, anomaly_score=0.99)
    )


def test_severity_thresholds_are_inclusive(spark):
    severity_by_score = {
        0.7999: "LOW",
        0.8: "MEDIUM",
        0.8999: "MEDIUM",
        0.9: "HIGH",
        0.95: "CRITICAL",
    }
    severity_by_score |= dict.fromkeys([None, NAN, INF], "LOW")
    result_df = alerting.assign_severity(
        anomalies(spark, *({"anomaly_score": score} for score in severity_by_score))
    )
    assert [
        severity for _, severity in to_sorted_tuples(result_df, "msg_id", "severity")
    ] == list(severity_by_score.values())


def test_suppression_windows_are_per_user_and_severity_and_are_not_extended(spark):
    cases = [
        ({"t": 0}, True),
        ({"t": 0}, False),
        ({"t": 59.999999}, False),
        ({"t": 60}, True),
        ({"t": 61}, False),
        ({"t": 61, "anomaly_score": 0.9}, True),
        ({"t": 62, "user_id": None}, True),
        ({"t": 63, "user_id": 0}, False),
    ]
    result_df = alerting.apply_alert_suppression(
        anomalies(spark, *(row for row, _ in cases)), "ts"
    )
    assert [fired for _, fired in to_sorted_tuples(result_df, "msg_id", "fired")] == [
        fired for _, fired in cases
    ]


def test_expired_suppressions_are_dropped(spark):
    anomalies_df = anomalies(
        spark, {"t": 0}, {"t": 0, "anomaly_score": 0.9}, {"t": 60, "user_id": 2}
    )
    active_df = alerting.get_active_suppressions(
        alerting.apply_alert_suppression(anomalies_df, "ts"),
        empty_dataframe(spark, alerting.SUPPRESSIONS_SCHEMA),
    )
    assert to_sorted_tuples(active_df, "alerted_user", "severity") == [
        (1, "HIGH"),
        (2, "CRITICAL"),
    ]


def test_notifications_round_numbers_from_exact_binary_value(spark):
    rows = events(
        {
            "t": 0.5,
            "severity": "HIGH",
            "anomaly_score": 0.9125,
            "amount": 1234.125,
            "phase": "drift",
        },
        {
            "t": 2,
            "severity": "CRITICAL",
            "anomaly_score": NAN,
            "amount": 2.675,
            "user_id": None,
        },
    )
    assert [
        text
        for _, text in to_sorted_tuples(
            alerting.build_notifications(make_df(spark, ALERTS, rows)), "ts", "message"
        )
    ] == [
        "🚨 *HIGH* | Score: `0.912` | Amount: `$1234.12` | User: `1` | Phase: `drift` | `1735689600.500000`",
        "🆘 *CRITICAL* | Score: `0.000` | Amount: `$2.67` | User: `None` | Phase: `unknown` | `1735689602.000000`",
    ]


@pytest.mark.parametrize(
    ("setting", "n_notified"),
    [("LOW", 4), (" medium ", 3), ("CRITICAL", 1), ("loud", 2)],
)
def test_minimum_notification_severity_is_configurable(spark, setting, n_notified):
    rows = events(
        *(
            {"severity": severity}
            for severity in ("LOW", "MEDIUM", "HIGH", "CRITICAL", "critical", None)
        )
    )
    assert (
        alerting.build_notifications(make_df(spark, ALERTS, rows), setting).count()
        == n_notified
    )


def test_alert_job_writes_alerts_notifications_and_counts_idempotently(
    spark, tmp_path, at, block_rows
):
    block_rows(30)
    rows = generate_payments(1_500)
    source = stored(tmp_path, ANOMALY_SCORES, rows)
    expected_alerts = by_hand.expected_alerts(rows, "ts")
    for _ in range(2):
        route_anomalies(spark, source, at.alerts, at.outbox, at.alert_tallies)
    assert_rows_equal(
        alerts_table(spark, at.alerts).read().select("msg_id", "severity"),
        expected_alerts,
    )
    expected_notifications = [
        (severity,)
        for _, severity in expected_alerts
        if severity in ("HIGH", "CRITICAL")
    ]
    assert_rows_equal(
        Topic(spark, at.outbox, NOTIFICATIONS).read().select("severity"),
        expected_notifications,
    )
    n_flagged = sum(row["is_anomaly"] is True for row in rows)
    counts_df = spark.read.parquet(at.alert_tallies).selectExpr(
        "sum(n_fired)", "sum(n_suppressed)"
    )
    assert to_sorted_tuples(counts_df) == [
        (len(expected_alerts), n_flagged - len(expected_alerts))
    ]


def test_backfill_inserts_first_delivery_of_missing_alerts_idempotently(
    spark, tmp_path, at
):
    existing_alerts = events(
        *[{"t": -90_000, "event_id": "a", "severity": "CRITICAL"}] * 2,
        {"event_id": None},
    )
    store_alert_days(spark, stored(tmp_path, ALERTS, existing_alerts), at.alerts)
    scores = events(
        {"event_id": "a"},
        {"event_id": "a", "anomaly_score": 0.5, "amount_zscore": NAN, "is_odd_hour": 1},
        {"event_id": "b", "arrival": 9},
        {"event_id": "b", "arrival": 8},
        {"event_id": None},
        is_anomaly=True,
        anomaly_score=0.99,
    )
    for _ in range(2):
        alerts_df = backfill_alerts(
            spark, stored(tmp_path, ANOMALY_SCORES, scores), at.alerts
        )
        assert_rows_equal(alerts_df.select("msg_id"), zip([None, None, None, 2, 4]))
    (inserted,) = to_records(alerts_df.filter("msg_id = 2"))
    assert json.loads(inserted["features_json"]) == dict.fromkeys(
        alerting.ALERT_FEATURES
    ) | {"is_odd_hour": 1}
