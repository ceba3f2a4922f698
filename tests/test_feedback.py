"""Tests that replaying the feedback loop segment by segment matches a sequential run."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import by_hand
from tests.builders import make_df, generate_payments
from tests.compare import assert_rows_equal, to_records, to_sorted_tuples
from tillwatch.operators import pages
from tillwatch.operators.drift import DriftMonitor
from tillwatch.operators.enrichment import round_features, enrich
from tillwatch.operators.feedback import replay_feedback
from tillwatch.schemas import ENRICHED_FEATURES
from tillwatch.session import freeze
from tillwatch.sources.inputs import read_input


def generate_drifting_payments(
    n_rows: int, seconds_apart: float, step_rows: int
) -> list[dict]:
    """Generate payments with stepwise increases in amount, so each champion model is soon replaced."""
    rows = by_hand.in_order(generate_payments(n_rows, seconds_apart=seconds_apart))
    return [
        row | {"amount": by_hand.clean(row["amount"]) + 1_500 * (n // step_rows)}
        for n, row in enumerate(rows)
    ]


def assert_consistent(replay, check_every: int = 500):
    """Assert that flags, reports, triggers and model versions match a single pass over the final scores."""
    rows = by_hand.in_order(to_records(replay.scored))
    threshold_steps = by_hand.thresholds(row["anomaly_score"] for row in rows)
    assert [(row["threshold_used"], row["is_anomaly"]) for row in rows] == [
        step[1:] for step in threshold_steps
    ]
    reports_df, triggers_df, _ = DriftMonitor().watch(replay.scored, "ts", is_last=True)
    assert_rows_equal(replay.reports.select(reports_df.columns), reports_df)
    assert_rows_equal(
        replay.runs.select("ts", "reason"), triggers_df.select("ts", "reason")
    )
    promotions = to_sorted_tuples(
        replay.runs.filter("status = 'promoted'"), "ts", "active_version"
    )
    for index, row in enumerate(rows):
        checked_at = rows[index // check_every * check_every]["ts"]
        assert row["model_version"] == max(
            [
                1,
                *(
                    version
                    for promoted_at, version in promotions
                    if promoted_at < checked_at
                ),
            ]
        )


@pytest.mark.parametrize("days", [3, 30])
def test_total_rows_scored_is_under_three_times_input_size(spark, data_dir, days):
    payments_df = round_features(
        enrich(read_input(spark, data_dir, "raw_transactions"))
    )
    events_df = freeze(
        payments_df.withColumn(
            "ts", F.timestamp_micros(F.unix_micros("ts") * (days // 3))
        )
    )
    replay = replay_feedback(events_df, None, check_every=250)
    n_rows = events_df.count()
    assert n_rows == replay.scored.count() < replay.n_scored < 3 * n_rows
    assert replay.scored.select("model_version").distinct().count() > n_rows / 1_000
    assert_consistent(replay, check_every=250)


def test_replay_handles_multi_block_segments_and_timestamp_ties_across_pages(
    spark, block_rows, monkeypatch
):
    block_rows(400)
    monkeypatch.setattr(pages, "MAX_PAGES", 3)
    rows = generate_drifting_payments(2_250, seconds_apart=2, step_rows=600)
    rows = by_hand.in_order(
        row | {"ts": rows[900]["ts"]} if 900 < n < 1_600 else row
        for n, row in enumerate(rows)
    )
    replay = replay_feedback(make_df(spark, ENRICHED_FEATURES, rows), None)
    assert_rows_equal(
        replay.scored.select("msg_id", "model_version", "anomaly_score"),
        by_hand.closed_loop(rows),
        1.1e-6,
    )
    assert_consistent(replay)


def test_frequent_model_swaps_add_no_extra_passes(spark, monkeypatch):
    monkeypatch.setattr(pages, "MAX_PAGES", 5)
    # No prediction matches this dummy label, so every shadow test is a tie, which the challenger wins.
    rows = [
        row | {"anomaly_label": 2}
        for row in generate_drifting_payments(8_000, seconds_apart=1, step_rows=600)
    ]
    same_ts_rows = [row | {"ts": rows[0]["ts"]} for row in rows]
    with_swaps, without_swaps = (
        replay_feedback(make_df(spark, ENRICHED_FEATURES, data), None, 250)
        for data in (rows, same_ts_rows)
    )
    assert with_swaps.scored.select("model_version").distinct().count() > 5
    assert without_swaps.scored.select("model_version").distinct().count() == 1
    assert with_swaps.n_passes == without_swaps.n_passes == 2
    assert_consistent(with_swaps, check_every=250)


def test_round_half_up_matches_spark_rounding(spark):
    midpoints = (np.arange(0, 1_000_000, 499) + 0.5) / 1_000_000
    scores = np.concatenate(
        [
            midpoints,
            np.nextafter(midpoints, 0),
            np.nextafter(midpoints, 1),
            midpoints.round(6),
            [0, 1],
        ]
    )
    spark_rounded = (
        spark.createDataFrame(zip(scores.tolist()), "score double")
        .select(F.round("score", 6))
        .collect()
    )
    assert pages.round_half_up(scores).tolist() == [score for (score,) in spark_rounded]


def test_empty_input_runs_no_passes(spark):
    replay = replay_feedback(make_df(spark, ENRICHED_FEATURES, []), None)
    assert (
        replay.n_passes == 0
        and replay.scored.isEmpty()
        and replay.reports.isEmpty()
        and replay.runs.isEmpty()
    )
