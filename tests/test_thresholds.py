"""Tests for the adaptive anomaly threshold."""

import random

import numpy as np
import pytest

from tests import by_hand
from tests.builders import INF, NAN, events, make_df
from tests.compare import assert_rows_equal, to_sorted_tuples
from tillwatch.models.controller import EventController
from tillwatch.operators import thresholds
from tillwatch.schemas import ANOMALY_SCORES, EVENT_ORDER, SCORED_EVENTS


def generate_volatile_scores(n_rows: int) -> list[float | None]:
    """Generate runs of low- and high-variance scores, many of them exactly equal to a threshold value."""
    rng, scores = random.Random(2), []
    while len(scores) < n_rows:
        mean, stddev = rng.choice([0.2, 0.4, 0.6, 0.7]), rng.choice([0.01, 0.05, 0.15])
        scores += [
            round(rng.gauss(mean, stddev), 2) for _ in range(rng.randrange(200, 2_500))
        ] + [None, NAN, INF]
    return scores[:n_rows]


def scored(spark, scores):
    df = make_df(
        spark, ANOMALY_SCORES, events(*({"anomaly_score": score} for score in scores))
    )
    return df.select(*EVENT_ORDER, "anomaly_score")


@pytest.mark.parametrize(
    ("score", "limit", "n_steps"), [(0.0, 0.5, 20), (1.0, 0.95, 25)]
)
def test_threshold_adapts_from_100th_event_until_clamped(score, limit, n_steps):
    controller = EventController()
    (_, thresholds_used), _ = controller.run(controller.start, np.full(300, score))
    assert (
        set(thresholds_used[:99]) == {0.7}
        and len(set(thresholds_used[99:])) == n_steps
        and thresholds_used[-1] == limit
    )


def test_rejects_out_of_range_threshold():
    with pytest.raises(ValueError, match="between"):
        EventController(49)


@pytest.mark.parametrize("size", [700, 3_000])
def test_controller_matches_reference_regardless_of_block_size(spark, block_rows, size):
    block_rows(size)
    scores = generate_volatile_scores(12_000)
    expected = [
        (msg_id, *step)
        for msg_id, step in enumerate(by_hand.thresholds(scores), start=1)
    ]
    assert len({step[2] for step in expected}) > 30
    result_df = thresholds.adapt_thresholds(scored(spark, scores), EVENT_ORDER)
    assert_rows_equal(
        result_df.select("msg_id", "rolling_rate", "threshold_used", "is_anomaly"),
        expected,
        tolerance=0,
    )


def test_per_cycle_threshold_state_carries_across_blocks(spark, block_rows):
    block_rows(30)
    scores, pct, cycle_flags, expected = generate_volatile_scores(9_050), 70, [], []
    for cycle, start in enumerate(range(0, len(scores), 100)):
        cycle_flags.append(
            [by_hand.clean(score) > pct / 100 for score in scores[start : start + 100]]
        )
        rate = sum(map(sum, cycle_flags[-10:])) / sum(map(len, cycle_flags[-10:]))
        used_pct, pct = pct, min(95, max(50, pct + (rate > 0.05) - (rate < 0.001)))
        expected.append(
            (
                cycle,
                len(cycle_flags[-1]),
                used_pct / 100,
                sum(cycle_flags[-1]),
                rate,
                pct / 100,
            )
        )
    assert_rows_equal(
        thresholds.adapt_thresholds_per_cycle(scored(spark, scores)).drop("last_ts"),
        expected,
    )


def test_steady_state_thresholds_cover_all_outcomes(spark):
    cases = {
        "stays": ([0.9] * 5, (0.7, 0, "in_band")),
        "rises": ([0.73] * 10 + [0.9], (0.73, 3, "in_band")),
        "falls": ([0.61], (0.6, 10, "in_band")),
        "overshoots": ([0.8] * 10, (0.8, 10, "oscillates")),
        "undershoots": ([0.6] * 10, (0.59, 11, "oscillates")),
        "ceiling": ([0.99] * 10, (0.95, 25, "at_limit")),
        "floor": ([], (0.5, 20, "at_limit")),
    }
    scores = {
        name: high_scores + [0.1] * (100 - len(high_scores))
        for name, (high_scores, _) in cases.items()
    }
    rows = [
        {"phase": name, "anomaly_score": score}
        for name in cases
        for score in scores[name]
    ]
    result_df = thresholds.find_steady_state_thresholds(
        make_df(spark, SCORED_EVENTS, events(*rows, model_version=1))
    )
    expected = [(name, *steady_state) for name, (_, steady_state) in cases.items()]
    assert_rows_equal(
        result_df.select("phase", "threshold", "n_moves", "outcome"), expected
    )


def test_sweep_returns_every_threshold_for_empty_input(spark):
    result = to_sorted_tuples(
        thresholds.sweep_thresholds(make_df(spark, SCORED_EVENTS, []))
    )
    assert result == [(pct, 0, 0, 0, 0, None, None, None) for pct in range(50, 96)]
