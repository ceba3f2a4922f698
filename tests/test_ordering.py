"""Tests that block-partitioned computations match a single sequential pass."""

import random
from bisect import bisect_left

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tests import by_hand
from tests.builders import (
    HOT_USER_ID,
    SECOND,
    at_second,
    events,
    make_df,
    generate_payments,
)
from tests.compare import assert_rows_equal, to_sorted_tuples
from tillwatch.models.error_rate import ErrorRateDetector
from tillwatch.operators.enrichment import AMOUNT_SQL
from tillwatch.ordering.asof import with_asof_max, with_next_timestamp
from tillwatch.ordering.blocks import (
    BLOCK_COLUMN,
    MAX_BLOCKS,
    RangeBlocks,
    with_count_below,
)
from tillwatch.ordering.folds import fold_rows
from tillwatch.ordering.newest import RecentRows
from tillwatch.ordering.periods import with_periods
from tillwatch.ordering.running import running
from tillwatch.ordering.summaries import Count, Max, Min, Moments, Sum, sample_std
from tillwatch.ordering.trailing import count_in_last_rows, with_trailing_summaries
from tillwatch.schemas import EVENT_ORDER, RAW_TRANSACTIONS


@pytest.fixture(scope="module")
def payments(spark):
    return make_df(spark, RAW_TRANSACTIONS, generate_payments(900)).selectExpr(
        "msg_id", "user_id", "ts", f"{AMOUNT_SQL} AS amount"
    )


@pytest.mark.parametrize("size", [0, 1, 2, 7, 8, 9, 1_000])
def test_count_below_matches_bisect_left(spark, size):
    sorted_values = sorted(random.Random(size).choices(range(2_000), k=size))
    result = with_count_below(
        spark.range(-1, 2_001), "n", "id", sorted_values, LongType()
    )
    assert_rows_equal(
        result,
        [(value, bisect_left(sorted_values, value)) for value in range(-1, 2_001)],
    )


def test_hot_key_is_split_across_balanced_blocks(payments, block_rows):
    block_rows(100)
    partitioned_df = RangeBlocks(payments, EVENT_ORDER, ["user_id"]).place(payments)
    assert (
        max(size for _, size in partitioned_df.groupBy(BLOCK_COLUMN).count().collect())
        <= 110
    )
    assert (
        partitioned_df.filter(F.col("user_id") == HOT_USER_ID)
        .select(BLOCK_COLUMN)
        .distinct()
        .count()
        >= 3
    )


def test_single_scan_yields_row_count_and_balanced_boundaries_despite_partition_skew(
    spark, block_rows
):
    block_rows(10_000)
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_scanned_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    df = (
        spark.range(2_000, numPartitions=5)
        .union(spark.range(2_000, 200_000, 1, 1))
        .mapInArrow(count_scanned_rows, "id long")
    )
    blocks = RangeBlocks(df, ["id"])
    assert blocks.n_rows == rows_scanned.value == 200_000 and blocks.count == 20
    assert (
        np.diff([0, *(boundary for (boundary,) in blocks.cuts), 200_000]).max() < 16_000
    )
    assert (
        running(df, ["id"], before={"n": Count()}, blocks=blocks)
        .filter("n = id")
        .count()
        == 200_000
    )
    assert rows_scanned.value == 3 * 200_000


def test_fold_tracks_frequent_resets_of_hot_key_across_blocks(spark, block_rows):
    block_rows(1_000)
    rng = np.random.default_rng(1)
    detector = ErrorRateDetector()
    errors = rng.random(24_000) < np.repeat(rng.uniform(0, 0.6, 60), 400)
    users = np.arange(24_000) // 15_000
    df = spark.createDataFrame(
        pa.table({"user": users, "n": np.arange(24_000), "_is_error": errors})
    )
    result = fold_rows(df, detector, ["n"], ["user"]).toArrow().sort_by("n")
    expected = np.hstack(
        [detector.run(detector.start, errors[users == user])[0] for user in (0, 1)]
    )
    np.testing.assert_array_equal([result[name] for name in detector.outputs], expected)


@pytest.mark.parametrize("keys", [[], ["user_id"]])
@pytest.mark.parametrize("size", [70, 10_000])
def test_running_aggregates_match_native_window_functions(
    payments, block_rows, keys, size
):
    block_rows(size)
    result = running(
        payments,
        EVENT_ORDER,
        keys,
        before={"n": Count(), "moments": Moments("amount")},
        through={"total": Sum("amount"), "highest": Max("amount")},
        after={"next_ts": Min("ts")},
    )
    over = f"OVER (PARTITION BY {keys[0] if keys else 'true'} ORDER BY ts, msg_id"
    over_preceding = f"{over} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    expected = payments.selectExpr(
        "msg_id",
        *(
            f"{aggregate} {over_preceding}"
            for aggregate in ("count(*)", "avg(amount)", "stddev_samp(amount)")
        ),
        *(
            f"{aggregate} {over})"
            for aggregate in ("sum(amount)", "max(amount)", "lead(ts)")
        ),
    )
    actual = result.select(
        "msg_id",
        "n",
        "moments.mean",
        sample_std("moments"),
        "total",
        "highest",
        "next_ts",
    )
    assert_rows_equal(actual, to_sorted_tuples(expected))


def test_constant_amounts_have_exactly_zero_variance(spark, block_rows):
    block_rows(7)
    df = make_df(spark, RAW_TRANSACTIONS, events(*[{}] * 50, amount=0.1))
    result = running(df, EVENT_ORDER, through={"moments": Moments("amount")})
    assert set(to_sorted_tuples(result.select("moments.mean", "moments.m2"))) == {
        (0.1, 0.0)
    }


@pytest.mark.parametrize("seconds", [5, 60, 86_400])
def test_trailing_windows_match_native_range_frames(payments, block_rows, seconds):
    block_rows(150)
    result = with_trailing_summaries(
        payments,
        ["user_id"],
        "ts",
        seconds,
        {"moments": Moments("amount"), "highest": Max("amount")},
    )
    over = f"OVER (PARTITION BY user_id ORDER BY unix_micros(ts) RANGE {seconds * SECOND - 1} PRECEDING)"
    aggregates = ("count(*)", "avg(amount)", "stddev_samp(amount)", "max(amount)")
    expected = payments.selectExpr(
        "msg_id", *(f"{aggregate} {over}" for aggregate in aggregates)
    )
    actual = result.select(
        "msg_id", "moments.n", "moments.mean", sample_std("moments"), "highest"
    )
    assert_rows_equal(actual, to_sorted_tuples(expected))


def test_timestamp_ties_share_window_but_are_split_across_partitions(spark, block_rows):
    block_rows(150)
    rows = events({"t": 1}, *[{"t": 30}] * 600, {"t": 89}, {"t": 90})
    result = with_trailing_summaries(
        make_df(spark, RAW_TRANSACTIONS, rows), ["user_id"], "ts", 60, {"n": Count()}
    )
    partitions = result.select("msg_id", "n").rdd.glom().collect()
    assert [
        n for _, n in sorted(row for partition in partitions for row in partition)
    ] == [1, *[601] * 600, 601, 2]
    assert max(map(len, partitions)) < 300


def test_outlier_causes_no_precision_loss_after_leaving_window(spark):
    rows = events(
        {"t": 0, "amount": 1e17}, {"t": 70, "amount": 0.25}, {"t": 71, "amount": 0.75}
    )
    result = with_trailing_summaries(
        make_df(spark, RAW_TRANSACTIONS, rows),
        ["user_id"],
        "ts",
        60,
        {"moments": Moments("amount")},
    )
    assert to_sorted_tuples(result.filter("msg_id = 3").select("moments.*")) == [
        (2, 0.5, 0.125)
    ]


def test_row_windows_span_chunk_boundaries(payments, block_rows):
    block_rows(200)
    over = "OVER (PARTITION BY true ORDER BY ts, msg_id ROWS 6 PRECEDING)"
    expected = payments.selectExpr(
        "msg_id", f"count(*) {over}", f"count_if(amount > 250) {over}"
    )
    result = count_in_last_rows(payments, EVENT_ORDER, F.col("amount") > 250, 7)
    assert_rows_equal(
        result.select("msg_id", "n_window", "n_matching"), to_sorted_tuples(expected)
    )


GAP_GENERATORS = {
    "sparse": lambda rng: rng.expovariate(1 / 40),
    "tied": lambda rng: rng.choice([0, 0, 1, 60]),
    "chains that never meet": lambda rng: 0.3,
    "blocks shorter than a period": lambda rng: 0.07,
}


@pytest.mark.parametrize("gap", GAP_GENERATORS.values(), ids=GAP_GENERATORS)
def test_periods_match_sequential_pass(spark, block_rows, gap):
    block_rows(400)
    rng, elapsed = random.Random(3), 0
    rows = events(
        *(
            {
                "t": (elapsed := elapsed + gap(rng)),
                "user_id": rng.choice([1, 1, 1, 1, 2]),
            }
            for _ in range(3_000)
        )
    )
    expected = []
    for user_rows in by_hand.group_rows(rows, lambda row: row["user_id"]).values():
        starts = by_hand.expected_period_starts([row["ts"] for row in user_rows], 60)
        for index, start in enumerate(starts):
            expected.append(
                (user_rows[index]["msg_id"], start, index - starts.index(start) + 1)
            )
    result = with_periods(
        make_df(spark, RAW_TRANSACTIONS, rows), EVENT_ORDER, ["user_id"], F.lit(60)
    )
    assert_rows_equal(
        result.select("msg_id", "period_start", "period_position"), expected
    )


@pytest.mark.parametrize("max_inlined", [100, 2], ids=["short log", "long log"])
def test_asof_max_returns_greatest_entry_at_or_before_each_row(
    spark, block_rows, max_inlined
):
    block_rows(4)
    log_df = spark.createDataFrame(
        [(10, (2,)), (20, (5,)), (20, (3,)), (30, (4,))],
        "since long, entry struct<v long>",
    )
    df = spark.createDataFrame(
        [(None,), (9,), (10,), (19,), (20,), (20,), (31,)], "at long"
    )
    result = with_asof_max(df, "at", log_df, "found", max_inlined).select(
        "at", "found.v"
    )
    assert_rows_equal(
        result, [(None, None), (9, None), (10, 2), (19, 2), (20, 5), (20, 5), (31, 5)]
    )


def test_next_timestamp_includes_exact_matches(spark):
    df = make_df(
        spark, RAW_TRANSACTIONS, events({"t": 1}, {"t": 5}, {"t": 6}, {"t": 10})
    )
    log_df = make_df(spark, RAW_TRANSACTIONS, events({"t": 5}, {"t": 9}))
    expected = [(1, at_second(5)), (2, at_second(5)), (3, at_second(9)), (4, None)]
    assert_rows_equal(
        with_next_timestamp(df, "ts", log_df, "ts", "next").select("msg_id", "next"),
        expected,
    )


@pytest.mark.parametrize("positions", [[-1, 0, 39, 40, 450, 450, 451, 899], [700]])
def test_recent_rows_returns_latest_rows_as_of_each_request(
    spark, payments, block_rows, positions
):
    block_rows(30)
    history = to_sorted_tuples(payments, "ts", "msg_id")
    as_of_times = [
        history[position][0] if position >= 0 else 0 for position in positions
    ]
    requests = [
        {"request": request_id, "as_of": as_of}
        for request_id, as_of in enumerate(as_of_times)
    ]
    recent = RecentRows(
        payments,
        EVENT_ORDER,
        make_df(spark, {"request": "int", "as_of": "timestamp"}, requests),
        40,
    )
    expected_ids = [
        [msg_id for ts, msg_id in reversed(history) if ts <= as_of][:40]
        for as_of in as_of_times
    ]
    assert_rows_equal(
        recent.requests.select("request", "n_samples"),
        enumerate(map(len, expected_ids)),
    )
    expected = [
        (request_id, *item)
        for request_id, ids in enumerate(expected_ids)
        for item in enumerate(ids, start=1)
    ]
    assert_rows_equal(recent.rows().select("request", "recency", "msg_id"), expected)


def test_recent_rows_counts_duplicates_separately(spark):
    rows = events({"t": 1}, *[{"t": 2, "msg_id": 2}] * 500, {"t": 3, "msg_id": 3})
    requests_df = make_df(
        spark,
        {"as_of": "timestamp"},
        [{"as_of": at_second(second)} for second in (1, 3)],
    )
    recent = RecentRows(
        make_df(spark, RAW_TRANSACTIONS, rows).select(*EVENT_ORDER),
        EVENT_ORDER,
        requests_df,
        4,
    )
    assert [
        row[-1] for row in to_sorted_tuples(recent.rows(), "as_of", "recency", "msg_id")
    ] == [1, 3, 2, 2, 2]


def test_rejects_block_size_that_requires_too_many_blocks(spark, block_rows):
    block_rows(1)
    with pytest.raises(ValueError, match="at least 2"):
        RangeBlocks(spark.range(MAX_BLOCKS + 1), ["id"])
