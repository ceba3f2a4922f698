"""Tests that sketch-based estimates stay within their error bounds."""

import math
import random
from collections import Counter

from tests import by_hand
from tests.builders import INF, NAN, SECOND, events, make_df, generate_payments
from tests.compare import to_records
from tillwatch.operators import estimates
from tillwatch.schemas import ANOMALY_SCORES, SCORED_EVENTS, STAGE_TIMINGS


def assert_quantile(
    estimate: float, values: list[float], quantile: float, rank_tolerance: float
):
    assert estimate in values
    assert (
        sum(value < estimate for value in values) / len(values)
        <= quantile + rank_tolerance
    )
    assert (
        sum(value <= estimate for value in values) / len(values)
        >= quantile - rank_tolerance
    )


def test_duration_percentiles(spark):
    rng = random.Random(1)
    durations = [rng.lognormvariate(-4, 1) for _ in range(20_000)] + [
        None,
        NAN,
        INF,
        -1.0,
    ]
    rows = events(
        *({"t": n / 4, "duration_s": duration} for n, duration in enumerate(durations)),
        stage="infer",
    )
    rows += events({"stage": "retrain", "duration_s": 0.0})
    valid_rows = [
        row
        for row in rows
        if row["duration_s"] is not None and 0 <= row["duration_s"] < INF
    ]
    groups = by_hand.group_rows(
        valid_rows, lambda row: (row["stage"], row["ts"] - row["ts"] % (3_600 * SECOND))
    )
    result = to_records(
        estimates.estimate_duration_percentiles(
            make_df(spark, STAGE_TIMINGS, rows).repartition(5)
        )
    )
    assert len(result) == len(groups)
    for hourly_stats in result:
        values = [
            row["duration_s"]
            for row in groups[hourly_stats["stage"], hourly_stats["hour_start"]]
        ]
        assert (hourly_stats["n_observed"], hourly_stats["max_s"]) == (
            len(values),
            max(values),
        )
        for name, quantile in {"p50": 0.5, "p95": 0.95, "p99": 0.99}.items():
            assert_quantile(hourly_stats[name], values, quantile, 0.002)


def test_score_cutoffs(spark):
    rng = random.Random(2)
    scores = [rng.betavariate(2, 5) for _ in range(40_000)]
    rows = events(*({"anomaly_score": score} for score in [*scores, None, NAN, INF]))
    (daily_stats,) = to_records(
        estimates.estimate_score_cutoffs(
            make_df(spark, SCORED_EVENTS, rows).repartition(5)
        )
    )
    assert (daily_stats["model_version"], daily_stats["n_scores"]) == (0, len(scores))
    assert_quantile(daily_stats["cutoff_low"], scores, 0.95, 0.0005)
    assert_quantile(daily_stats["cutoff_high"], scores, 0.999, 0.0005)


def test_active_users_are_counted_once_per_period(spark):
    rng = random.Random(3)
    users = [None, *range(9_000)]
    rows = events(
        *(
            {"t": n / 2, "user_id": rng.choice(users), "is_anomaly": n < 900 or None}
            for n in range(20_000)
        )
    )
    result = to_records(
        estimates.estimate_active_users(make_df(spark, ANOMALY_SCORES, rows))
    )
    assert Counter(period["grain"] for period in result) == {"hour": 3, "day": 1}
    for period in result:
        length = {"hour": 3_600, "day": 86_400}[period["grain"]] * SECOND
        period_rows = [
            row
            for row in rows
            if 0 <= row["ts"] - period["period_start"] < length
            and row["user_id"] is not None
        ]
        assert period["n_rows"] == len(period_rows)
        assert math.isclose(
            period["n_users"],
            len({row["user_id"] for row in period_rows}),
            rel_tol=0.04,
        )
        flagged_users = {row["user_id"] for row in period_rows if row["is_anomaly"]}
        assert math.isclose(period["n_flagged_users"], len(flagged_users), rel_tol=0.04)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    users = [1] * 10_000 + [2] * 400 + [3] * 199 + list(range(100, 29_501))
    rows = events(
        *({"user_id": user} for user in random.Random(4).sample(users, len(users))),
        is_anomaly=True,
    )
    result = to_records(
        estimates.find_heavy_hitter_users(make_df(spark, ANOMALY_SCORES, rows))
    )
    assert {(row["user_id"], row["n_total"]) for row in result} == {
        (1, 40_000),
        (2, 40_000),
    }
    assert all(
        abs(row["n_flagged"] - users.count(row["user_id"])) <= 100 for row in result
    )


def test_no_heavy_hitters_without_flagged_events(spark):
    unflagged_rows = [row | {"is_anomaly": False} for row in generate_payments(20)]
    assert estimates.find_heavy_hitter_users(
        make_df(spark, ANOMALY_SCORES, unflagged_rows)
    ).isEmpty()
