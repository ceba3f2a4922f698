"""Tests for window statistics, risk features, labels and user profiles."""

import random

import pytest

from tests import by_hand
from tests.builders import NAN, SECOND, events, make_df, stored, generate_payments
from tests.compare import assert_rows_equal, to_records, to_sorted_tuples
from tillwatch.jobs.enrich import enrich_traffic
from tillwatch.jobs.users import update_profiles
from tillwatch.operators.arrival_windows import WINDOW_ENTRIES_SCHEMA, enrich_arrivals
from tillwatch.operators.enrichment import enrich
from tillwatch.operators.late_windows import find_incomplete_windows
from tillwatch.operators.users import label_by_rules
from tillwatch.schemas import RAW_TRANSACTIONS
from tillwatch.sources.snapshots import Snapshots

STATS_COLUMNS = ("msg_id", "amount_mean_60s", "amount_std_60s", "amount_zscore")


def test_window_excludes_lower_bound_and_includes_timestamp_ties(spark):
    rows = events(
        {"t": 0, "amount": 10.0},
        {"t": 59.999999, "amount": 11.0},
        {"t": 60, "amount": 25.0},
        {"t": 60, "amount": NAN},
        {"t": 60, "amount": 99.0, "user_id": 2},
        {"t": 60, "amount": 99.0, "user_id": None},
    )
    std = 157**0.5
    expected = [
        (1, 10, 0, 0),
        (2, 10.5, 0.5**0.5, 0.5),
        (3, 12, std, 13 / std),
        (4, 12, std, -12 / std),
        (5, 99, 0, 0),
    ]
    assert_rows_equal(
        enrich(make_df(spark, RAW_TRANSACTIONS, rows)).select(*STATS_COLUMNS), expected
    )


def test_risk_score_counts_risk_indicators(spark):
    baseline_rows = [
        {"t": second, "amount": 10.0, "hour_of_day": 6} for second in range(30)
    ]
    rows = events(
        {"t": 30, "amount": 13.1, "hour_of_day": 6},
        {"t": 30, "amount": 13.11, "hour_of_day": 6, "user_id": 2},
        {"user_id": 3},
        {
            "user_id": 4,
            "hour_of_day": 5,
            "merchant_category": "crypto",
            "location_match": False,
            "device_known": False,
        },
        {"user_id": 5, "hour_of_day": -1, "merchant_category": "Crypto"},
        *baseline_rows,
        *(row | {"user_id": 2} for row in baseline_rows),
    )
    result = enrich(make_df(spark, RAW_TRANSACTIONS, rows)).filter("msg_id <= 5")
    assert to_sorted_tuples(result, "msg_id", "risk_score_raw") == [
        (1, 0),
        (2, 1),
        (3, 1),
        (4, 4),
        (5, 0),
    ]


def test_feature_job_preserves_input_columns_and_is_idempotent(spark, tmp_path, at):
    rows = generate_payments(300)
    source = stored(tmp_path, RAW_TRANSACTIONS, rows)
    for _ in range(2):
        unrounded_df = enrich_traffic(
            spark, source, at.features, at.payments_without_user
        )
    features_df = spark.read.parquet(at.features)
    quarantined_df = spark.read.parquet(at.payments_without_user)
    combined_df = features_df.select(*RAW_TRANSACTIONS).union(
        quarantined_df.select(*RAW_TRANSACTIONS)
    )
    assert_rows_equal(combined_df, make_df(spark, RAW_TRANSACTIONS, rows))
    assert set(to_sorted_tuples(quarantined_df, "user_id")) == {(None,)}
    assert_rows_equal(
        features_df.select(*STATS_COLUMNS),
        unrounded_df.select(*STATS_COLUMNS),
        tolerance=5.1e-5,
    )
    assert all(
        value == round(value, 4)
        for row in to_sorted_tuples(features_df, *STATS_COLUMNS)
        for value in row
    )


def scrambled(n_rows: int, span_seconds: float) -> list[dict]:
    """Generate payments for one user with event times independent of arrival order."""
    rng = random.Random(5)
    rows = (
        {
            "t": rng.randrange(span_seconds),
            "arrival": n // 3,
            "amount": rng.uniform(0, 500),
        }
        for n in range(n_rows)
    )
    return events(*rows)


OUT_OF_ORDER_CASES = {
    "mild": [
        row
        for row in generate_payments(700, seconds_apart=12)
        if row["user_id"] is not None
    ],
    "dense": [
        row
        for row in generate_payments(700, seconds_apart=0.3)
        if row["user_id"] is not None
    ],
    "scrambled": scrambled(700, 75),
}


@pytest.mark.parametrize("rows", OUT_OF_ORDER_CASES.values(), ids=OUT_OF_ORDER_CASES)
def test_arrival_windows_carry_state_across_blocks_and_batches(spark, block_rows, rows):
    block_rows(40)
    arrivals = by_hand.in_order(rows, "arrived_at")
    state_rows = []
    actual = []
    for batch_id, batch in enumerate(
        [arrivals[:380], arrivals[380:400], arrivals[400:]]
    ):
        panes_df = (
            make_df(spark, WINDOW_ENTRIES_SCHEMA | {"pane": "bigint"}, state_rows)
            if state_rows
            else None
        )
        enriched_df, entries_df = enrich_arrivals(
            make_df(spark, RAW_TRANSACTIONS, batch), panes_df
        )
        actual += to_sorted_tuples(enriched_df, *STATS_COLUMNS)
        state_rows += [entry | {"pane": batch_id} for entry in to_records(entries_df)]
    assert_rows_equal(actual, by_hand.expected_arrival_window_stats(rows))


def test_idle_users_and_evicted_entries_are_dropped_from_state(spark):
    rows = events(
        {"t": 0},
        {"t": 0.1, "user_id": 2},
        {"t": 60, "user_id": 3},
        {"t": 120, "user_id": 3},
    )
    _, entries_df = enrich_arrivals(make_df(spark, RAW_TRANSACTIONS, rows))
    assert to_sorted_tuples(entries_df, "msg_id") == [(2,), (4,)]


@pytest.mark.parametrize("rows", OUT_OF_ORDER_CASES.values(), ids=OUT_OF_ORDER_CASES)
def test_incomplete_windows_match_brute_force_comparison(spark, block_rows, rows):
    block_rows(600)
    expected = []
    for row in rows:
        user_rows = [other for other in rows if other["user_id"] == row["user_id"]]
        full_window = [
            other for other in user_rows if 0 <= row["ts"] - other["ts"] < 60 * SECOND
        ]
        seen = [
            other
            for other in full_window
            if (other["arrived_at"], other["msg_id"])
            <= (row["arrived_at"], row["msg_id"])
        ]
        if len(seen) < len(full_window):
            means = (
                sum(by_hand.clean(other["amount"]) for other in window) / len(window)
                for window in (seen, full_window)
            )
            complete_at = max(other["arrived_at"] for other in full_window)
            expected.append(
                (
                    row["msg_id"],
                    row["user_id"],
                    len(seen),
                    len(full_window),
                    *means,
                    complete_at,
                )
            )
    for local_levels in (3, 16):
        assert_rows_equal(
            find_incomplete_windows(
                make_df(spark, RAW_TRANSACTIONS, rows), local_levels
            ),
            expected,
        )


def test_first_matching_fraud_rule_determines_label(spark):
    cases = [
        ({"amount": 750.0}, "none"),
        ({"amount": 750.01, "transactions_last_hour": 11}, "amount_spike"),
        ({"transactions_last_hour": 10}, "none"),
        (
            {
                "transactions_last_hour": 11,
                "location_match": False,
                "device_known": False,
            },
            "velocity",
        ),
        ({"location_match": False, "device_known": False}, "unknown_context"),
        ({"location_match": False}, "none"),
        ({"amount": 501.0, "hour_of_day": 4}, "night"),
        ({"amount": 501.0, "hour_of_day": 0}, "none"),
        ({"amount": 700.0, "user_id": 99}, "none"),
        ({"amount": 1000.0, "user_id": 99, "merchant_category": "crypto"}, "none"),
        (
            {
                "amount": 1001.0,
                "user_id": 99,
                "merchant_category": "wire_transfer",
                "hour_of_day": 2,
            },
            "risky_merchant",
        ),
    ]
    rows = events(
        *({"user_id": index} | fields for index, (fields, _) in enumerate(cases))
    )
    result = to_sorted_tuples(
        label_by_rules(make_df(spark, RAW_TRANSACTIONS, rows)),
        "msg_id",
        "label_rule",
        "rule_label",
    )
    assert [row[1:] for row in result] == [(rule, rule != "none") for _, rule in cases]


def test_user_average_includes_only_prior_payments(spark, block_rows):
    block_rows(50)
    rows, expected = generate_payments(400), []
    for user, user_rows in by_hand.group_rows(
        by_hand.in_order(rows), lambda row: row["user_id"]
    ).items():
        amounts = [by_hand.clean(row["amount"]) for row in user_rows]
        for index, row in enumerate(user_rows if user is not None else []):
            average = sum(amounts[:index]) / index if index else 150.0
            expected.append(
                (
                    row["msg_id"],
                    average,
                    amounts[index] / average if average > 0 else 1.0,
                )
            )
    result = label_by_rules(make_df(spark, RAW_TRANSACTIONS, rows))
    assert_rows_equal(
        result.select("msg_id", "user_avg", "amount_vs_user_avg"), expected
    )


def test_attack_phase_label_sampling_is_deterministic(spark):
    df = make_df(
        spark, RAW_TRANSACTIONS, events(*[{}] * 3_000, amount=100.0, phase="attack")
    )
    first, second = (
        to_sorted_tuples(
            label_by_rules(df.repartition(n)).filter("rule_label = 1"), "msg_id"
        )
        for n in (1, 7)
    )
    assert first == second and 0.13 < len(first) / 3_000 < 0.17


def test_profiles_match_full_load_after_failure_and_rerun(
    spark, tmp_path, at, monkeypatch
):
    rows = generate_payments(400, seconds_apart=500)
    source = stored(tmp_path, RAW_TRANSACTIONS, rows)
    original_save = Snapshots.save

    def fail_on_second_save(store, *args, **kwargs):
        if store.latest().step is not None:
            raise OSError("stopped for the test")
        original_save(store, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Snapshots, "save", fail_on_second_save)
        update_profiles(spark, source, at.root)

    arrivals = by_hand.in_order(
        (row for row in rows if row["user_id"] is not None), "arrived_at"
    )
    deduplicated = [
        group[0]
        for group in by_hand.group_rows(
            arrivals, lambda row: row["event_id"] or row["msg_id"]
        ).values()
    ]
    expected = []
    for user, user_rows in by_hand.group_rows(
        by_hand.in_order(deduplicated), lambda row: row["user_id"]
    ).items():
        amounts = [by_hand.clean(row["amount"]) for row in user_rows]
        expected.append(
            (
                user,
                len(user_rows),
                sum(amounts),
                user_rows[0]["ts"],
                user_rows[-1]["ts"],
                user_rows[-1]["msg_id"],
                amounts[-1],
            )
        )
    for _ in range(2):
        assert_rows_equal(update_profiles(spark, source, at.root), expected)


def test_next_run_completes_partially_loaded_day(spark, tmp_path, at):
    rows = by_hand.in_order(generate_payments(300), "arrived_at")
    update_profiles(spark, stored(tmp_path, RAW_TRANSACTIONS, rows[:200]), at.root)
    full_source = stored(tmp_path, RAW_TRANSACTIONS, rows)
    assert_rows_equal(
        update_profiles(spark, full_source, at.root),
        update_profiles(spark, full_source, str(tmp_path / "at-once")),
    )
