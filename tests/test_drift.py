"""Tests for the drift detectors and the retraining cooldown."""

import random

import numpy as np
import pytest

from tests import by_hand
from tests.builders import at_second, events, make_df, stored, generate_payments
from tests.compare import assert_rows_equal, to_records, to_sorted_tuples
from tillwatch.jobs.drift import watch_for_drift
from tillwatch.models.adaptive_window import detect_bucket_drifts
from tillwatch.operators import drift, window_search
from tillwatch.operators.lifecycle import compute_response_times
from tillwatch.schemas import (
    ANOMALY_SCORES,
    DRIFT_EVENTS,
    INPUT_TABLES,
    RETRAINING_TRIGGERS,
    SOURCE_MESSAGE,
)
from tillwatch.sources.tables import drift_table
from tillwatch.sources.topics import Topic

REPORT_COLUMNS = ("feature", "msg_id", "ts", "drift_type", "detector")


def test_drift_job_matches_sequential_reference_and_is_idempotent(
    spark, tmp_path, at, block_rows
):
    block_rows(200)
    rows = generate_payments(1_500)
    expected = by_hand.expected_drift_reports(rows, "ts")
    source = stored(tmp_path, ANOMALY_SCORES, rows)
    assert {report[0] for report in expected} == {
        *drift.MONITORED_FEATURES,
        "error_rate",
    }
    for _ in range(2):
        assert_rows_equal(
            watch_for_drift(spark, source, at.drift, at.drift_topic, at.triggers_topic),
            expected,
        )
    assert_rows_equal(
        drift_table(spark, at.drift).read().select(*REPORT_COLUMNS), expected
    )
    assert_rows_equal(
        Topic(spark, at.drift_topic, DRIFT_EVENTS | SOURCE_MESSAGE)
        .read()
        .select(*REPORT_COLUMNS),
        expected,
    )
    trigger_times = set(
        by_hand.expected_period_starts(sorted(report[2] for report in expected), 300)
    )
    assert_rows_equal(
        Topic(spark, at.triggers_topic, RETRAINING_TRIGGERS).read().select("ts"),
        zip(trigger_times),
    )


@pytest.mark.parametrize("size", [250, 100_000])
def test_per_user_error_drift_matches_reference(spark, block_rows, size):
    block_rows(size)
    rng = random.Random(4)
    error_rates = [0.3] * 900 + [0.1] * 1_500 + [0.4] * 600 + [0.0] * 200 + [0.7] * 300
    rows = events(
        *(
            {
                "user_id": rng.choice([1, 1, 1, 2, None]),
                "is_anomaly": rng.random() < rate or None,
            }
            for rate in error_rates
        ),
        anomaly_label=None,
    )
    expected = [
        (row["msg_id"], user_id, row["ts"], *state)
        for user_id, user_rows in by_hand.group_rows(
            rows, lambda row: row["user_id"]
        ).items()
        for row, state in zip(
            user_rows, by_hand.expected_error_states(map(by_hand.is_error, user_rows))
        )
        if user_id and state[0]
    ]
    assert {state[3] for state in expected} == {"warning", "drift"}
    assert_rows_equal(
        drift.detect_user_error_drift(make_df(spark, ANOMALY_SCORES, rows)), expected
    )


@pytest.mark.parametrize("size", [400, 100_000])
def test_per_event_feature_shifts_match_exact_window_reference(spark, block_rows, size):
    block_rows(size)
    rows = by_hand.in_order(generate_payments(1_800))
    expected = [
        (feature, rows[index]["msg_id"], *window_sizes)
        for feature in drift.MONITORED_FEATURES
        for index, *window_sizes in by_hand.expected_window_shifts(
            [by_hand.clean(row[feature]) for row in rows]
        )
    ]
    result_df = drift.detect_feature_shifts(make_df(spark, ANOMALY_SCORES, rows))
    assert_rows_equal(
        result_df.select("feature", "msg_id", "n_before", "n_after"), expected
    )


def test_step_change_is_detected_quickly_and_stationary_features_are_not_flagged(spark):
    rng = random.Random(6)
    rows = [
        {
            "amount": rng.gauss(200, 30),
            "amount_zscore": rng.gauss(3 * (index >= 2_000), 1),
            "anomaly_score": 0.4,
        }
        for index in range(2_500)
    ]
    shifts = by_hand.in_order(
        to_records(
            drift.detect_feature_shifts(make_df(spark, ANOMALY_SCORES, events(*rows)))
        )
    )
    assert {shift["feature"] for shift in shifts} == {"amount_zscore"}
    assert 2_000 < shifts[0]["msg_id"] <= 2_015 and shifts[-1]["mean_after"] > 2


def test_cooldown_is_shared_across_drift_types_and_is_not_extended(spark):
    drift_events = [(0, "concept"), (0, "data"), (299.999999, "data")]
    drift_events += [(300, "concept"), (300, None), (450, "data"), (600, None)]
    reports_df = make_df(
        spark,
        DRIFT_EVENTS,
        events(
            *(
                {"t": second, "drift_type": drift_type}
                for second, drift_type in drift_events
            )
        ),
    )
    assert to_sorted_tuples(
        drift.build_retraining_triggers(reports_df).drop("msg_id")
    ) == [
        (at_second(0), "data", "medium", 2),
        (at_second(300), "concept", "high", 2),
        (at_second(600), "unknown", "medium", 0),
    ]


def test_response_times_match_events_in_sequence_within_each_phase(spark):
    tables = {
        "raw_transactions": events(
            {"phase": "normal"},
            {"t": 10, "phase": "drift"},
            {"t": 50, "phase": "attack"},
        ),
        "drift_events": events({"t": 9}, {"t": 12.5}, {"t": 12.5}, {"t": 50}),
        "retraining_triggers": events({"t": 11}, {"t": 20}, {"t": 50}),
        "model_versions": [{"trained_at": at_second(second)} for second in (15, 60)],
    }
    result_df = compute_response_times(
        *(make_df(spark, INPUT_TABLES[name], rows) for name, rows in tables.items())
    )
    expected = [
        ("drift", 2, at_second(20), 2.5, None),
        ("attack", 1, at_second(50), 0.0, 10.0),
    ]
    assert_rows_equal(
        result_df.select(
            "phase", "n_drift_events", "trigger_at", "detect_s", "recover_s"
        ),
        expected,
    )


@pytest.mark.parametrize(("n_levels", "most_passes"), [(1, 1), (2, 2), (100, 3)])
def test_parallel_drift_search_matches_sequential_search_within_pass_limit(
    spark, monkeypatch, n_levels, most_passes
):
    rng = np.random.default_rng(0)
    original_doubtful = window_search._doubtful
    calls = []
    means = np.repeat(rng.normal(size=n_levels), 15_000 // n_levels) + rng.normal(
        0, 0.1, 15_000
    )
    moments = np.array([np.full(15_000, 100), means, np.full(15_000, 100)])
    monkeypatch.setattr(
        window_search,
        "_doubtful",
        lambda *args: calls.append(1) or original_doubtful(*args),
    )
    assert window_search.detect_drifts_in_parallel(
        spark, moments, n_tested=100
    ) == detect_bucket_drifts(*moments, n_tested=100)
    assert len(calls) - 1 <= most_passes


def test_large_backlog_between_small_batches_matches_sequential_reference(
    spark, monkeypatch
):
    monkeypatch.setattr(
        drift, "is_worth_sharing", lambda n_minutes, n_tested: n_minutes - n_tested > 50
    )
    monkeypatch.setattr(window_search, "_MIN_RANGE_MINUTES", 30)
    rows = by_hand.in_order(generate_payments(1_500))
    monitor = drift.DriftMonitor()
    reports = []
    for start, end in [(0, 200), (200, 1_400), (1_400, 1_500)]:
        reports_df, _, monitor = monitor.watch(
            make_df(spark, ANOMALY_SCORES, rows[start:end]), "ts", is_last=end == 1_500
        )
        reports += to_sorted_tuples(reports_df, *REPORT_COLUMNS)
    assert_rows_equal(reports, by_hand.expected_drift_reports(rows, "ts"))
