"""Tests that get_latest_rows matches a full sort and uses predicate pushdown to skip older data."""

import random

import pytest

from tillwatch.ordering.newest import get_latest_rows


def timed(spark, timestamps):
    df = spark.createDataFrame(list(enumerate(timestamps)), "id long, micros long")
    return df.selectExpr("id", "timestamp_micros(micros) AS ts")


@pytest.mark.parametrize("limit", [0, 1, 150, 290, 305, 1000])
def test_matches_full_sort_with_ties_bursts_nulls_and_pre_epoch_timestamps(
    spark, limit
):
    rng = random.Random(0)
    timestamps = (
        [rng.randint(-(10**power), 10**power) for power in (4, 10) for _ in range(100)]
        + [5] * 100
        + [None] * 10
    )
    sorted_ids = sorted(
        range(len(timestamps)),
        key=lambda i: (timestamps[i] is not None, timestamps[i] or 0, i),
        reverse=True,
    )
    result = get_latest_rows(
        timed(spark, timestamps), ["ts", "id"], limit, max_contenders=10
    )
    assert [row.id for row in result.collect()] == sorted_ids[:limit]


def test_empty_input_returns_no_rows(spark):
    assert get_latest_rows(timed(spark, []), ["ts", "id"], 5).collect() == []


def test_timestamp_lower_bound_is_pushed_down_to_scan(spark, tmp_path, capsys):
    path = str(tmp_path / "rows")
    spark.range(1000).selectExpr("id", "timestamp_seconds(id) AS ts").write.parquet(
        path
    )
    get_latest_rows(spark.read.parquet(path), ["ts", "id"], 50).explain("formatted")
    assert "GreaterThanOrEqual(ts," in capsys.readouterr().out
