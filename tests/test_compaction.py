"""Tests that compaction clusters closed history partitions and preserves all rows through failures and concurrent appends."""

from contextlib import nullcontext
from itertools import groupby
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tests.builders import (
    HOT_USER_ID,
    at_second,
    events,
    make_df,
    stored,
    generate_payments,
)
from tests.compare import assert_rows_equal, to_records, to_sorted_tuples
from tillwatch.jobs.compaction import compact_closed_days, user_history
from tillwatch.plans import get_queries
from tillwatch.schemas import ANOMALY_SCORES, SCORED_EVENTS
from tillwatch.sources.files import Location
from tillwatch.sources.tables import history_table
from tillwatch.streaming.archive import start_archiver

DAY = 86_400


def append(history_path: str, day: int, rows: list[dict]) -> list[dict]:
    """Add a file to a January 2025 partition, as the archiver does. Return the rows with timestamps shifted into that day."""
    (partition_dir := Path(history_path, f"event_date=2025-01-0{day}")).mkdir(
        parents=True, exist_ok=True
    )
    rows = [
        row | {"ts": at_second((day - 1) * DAY) + row["ts"] % 10**10} for row in rows
    ]
    stored(partition_dir, SCORED_EVENTS, rows)
    return rows


def list_partition_files(history_path: str, day: int) -> set[Path]:
    return set(Path(history_path).glob(f"event_date=2025-01-0{day}/*.parquet"))


def assert_history_equals(spark, history_path: str, rows: list[dict]):
    assert_rows_equal(
        history_table(spark, history_path).read().select(*SCORED_EVENTS),
        make_df(spark, SCORED_EVENTS, rows),
    )


def test_compaction_merges_small_files_and_enables_row_group_skipping(spark, at):
    payments = [
        row | {"user_id": n % 300} if n % 3 else row
        for n, row in enumerate(generate_payments(4_000))
    ]
    rows = sum(
        (
            append(at.history, 1, payments[start : start + 8])
            for start in range(0, 4_000, 8)
        ),
        [],
    )
    rows += append(at.history, 2, events({})) + append(at.history, 2, events({}))
    open_partition_files = list_partition_files(at.history, 2)

    ((files_before, files_after),) = to_sorted_tuples(
        compact_closed_days(spark, at.history, 1_500), "files_before", "files_after"
    )
    assert (
        files_before == 500
        and 3 <= files_after <= 6
        and list_partition_files(at.history, 2) == open_partition_files
    )
    assert_history_equals(spark, at.history, rows)
    assert (
        max(
            pq.read_metadata(file).num_rows
            for file in list_partition_files(at.history, 1)
        )
        <= 1_500
    )

    user_df = user_history(spark, at.history, 200)
    assert [row["ts"] for row in to_records(user_df)] == sorted(
        (r["ts"] for r in rows if r["user_id"] == 200), reverse=True
    )
    lookup_df = history_table(spark, at.history).read().filter("user_id = 200")
    lookup_df.collect()
    scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() <= 200


def test_rerun_rewrites_only_partitions_with_new_rows_including_concurrent_appends(
    spark, at, monkeypatch
):
    rows, original_write = [
        row
        for day in (1, 2, 3, 4)
        for row in append(at.history, day, generate_payments(20))
    ], Location.write

    def write_with_concurrent_append(location, content):
        monkeypatch.undo()
        rows.extend(append(at.history, 1, events({})))
        original_write(location, content)

    monkeypatch.setattr(Location, "write", write_with_concurrent_append)
    assert compact_closed_days(spark, at.history).count() == 3
    assert_history_equals(spark, at.history, rows)
    unchanged_files = list_partition_files(at.history, 2)
    rows += append(at.history, 3, events({}))
    assert [
        (event_date.day, *file_counts)
        for event_date, *file_counts in to_sorted_tuples(
            compact_closed_days(spark, at.history)
        )
    ] == [(1, 2, 1), (3, 2, 1)]
    assert (
        compact_closed_days(spark, at.history).isEmpty()
        and list_partition_files(at.history, 2) == unchanged_files
    )
    assert_history_equals(spark, at.history, rows)


@pytest.mark.parametrize("n_moves", [0, 1, 2, 4])
def test_failure_at_any_move_does_not_lose_or_duplicate_rows(
    spark, at, monkeypatch, n_moves
):
    rows = [
        row
        for day in (1, 1, 2, 2, 3)
        for row in append(at.history, day, generate_payments(10))
    ]
    original_move = Location.move_to
    allowed_moves = iter(range(n_moves))

    def move_until_failure(source, target):
        if next(allowed_moves, None) is None:
            raise OSError("stopped for the test")
        original_move(source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Location, "move_to", move_until_failure)
        compact_closed_days(spark, at.history)
    assert_history_equals(spark, at.history, rows)
    compact_closed_days(spark, at.history)
    assert_history_equals(spark, at.history, rows)
    assert [len(list_partition_files(at.history, day)) for day in (1, 2, 3)] == [
        1,
        1,
        1,
    ]


@pytest.mark.parametrize("n_moves", [1, 2, 3, 4, None])
def test_appends_during_partition_swap_are_preserved_even_after_failure(
    spark, at, monkeypatch, n_moves
):
    rows = [
        row
        for day in (1, 1, 2)
        for row in append(at.history, day, generate_payments(10))
    ]
    original_move, moved_paths = Location.move_to, []

    def move_then_append(source, target):
        if len(moved_paths) == n_moves:
            raise OSError("stopped for the test")
        original_move(source, target)
        moved_paths.append(source)
        rows.extend(
            append(at.history, 1, events({"event_id": f"late-{len(moved_paths)}"}))
        )

    with monkeypatch.context() as patch, (
        nullcontext() if n_moves is None else pytest.raises(OSError)
    ):
        patch.setattr(Location, "move_to", move_then_append)
        compact_closed_days(spark, at.history)
    assert_history_equals(spark, at.history, rows)
    history_table(spark, at.history).finish_swaps()
    assert spark.read.parquet(at.history).count() == len(rows)


def test_read_retries_after_concurrent_compaction_but_propagates_query_errors(
    spark, at
):
    rows = [
        row
        for day in (1, 1, 2)
        for row in append(at.history, day, generate_payments(10))
    ]
    compacted_per_attempt = []

    def compact_then_count(df):
        compacted_per_attempt.append(compact_closed_days(spark, at.history).count())
        return df.count()

    table = history_table(spark, at.history)
    assert table.read_steadily(compact_then_count) == len(
        rows
    ) and compacted_per_attempt == [1, 0]
    with pytest.raises(PySparkException, match="no_such_column"):
        table.read_steadily(lambda df: df.select("no_such_column"))


def test_archiver_compacts_fragmented_partitions_once_they_close(spark, feed, play, at):
    existing_rows = [
        row
        for day in (1, 1, 1, 1, 2, 3, 3, 3, 3, 4)
        for row in append(at.history, day, generate_payments(5))
    ]
    unfragmented_files = list_partition_files(at.history, 2)
    open_partition_files = list_partition_files(at.history, 3)
    new_rows = events(
        {"t": 2 * DAY, "event_id": "first"},
        {"t": 5, "arrival": 2 * DAY + 3_600, "event_id": "late"},
    )
    play(
        ANOMALY_SCORES,
        new_rows,
        [1],
        lambda: start_archiver(spark, feed, at.history, at.scores_without_id, 4),
    )

    assert len(list_partition_files(at.history, 1)) == 1
    assert (
        list_partition_files(at.history, 2) == unfragmented_files
        and list_partition_files(at.history, 3) > open_partition_files
    )
    assert_rows_equal(
        history_table(spark, at.history).read().select("event_id"),
        [(r["event_id"],) for r in existing_rows + new_rows],
    )


def test_compact_history_query_numbers_sorted_files_with_skewed_duplicates(
    spark, tmp_path
):
    rows = generate_payments(200)
    rows += [rows[0] | {"user_id": HOT_USER_ID}] * 100
    stored(tmp_path, SCORED_EVENTS, rows, "scored_events")
    result_df = get_queries()["compact_history"](spark, str(tmp_path)).orderBy(
        "event_date", "file_no", "row_no"
    )
    records = to_records(result_df)
    assert_rows_equal(
        result_df.select(*SCORED_EVENTS), make_df(spark, SCORED_EVENTS, rows)
    )
    assert all(row["compacted"] == (row["ts"] < at_second(0)) for row in records)
    sort_keys = [
        (row["user_id"] is not None, row["user_id"] or 0, -row["ts"])
        for row in records
        if row["compacted"]
    ]
    assert sort_keys == sorted(sort_keys)
    for is_closed, partition_rows in groupby(records, key=lambda row: row["compacted"]):
        rows_by_file = {
            file_no: list(file_rows)
            for file_no, file_rows in groupby(
                partition_rows, key=lambda row: row["file_no"]
            )
        }
        assert list(rows_by_file) == list(range(1, len(rows_by_file) + 1)) and len(
            rows_by_file
        ) <= 2 * -(-len(sort_keys) // 30)
        for file_rows in rows_by_file.values():
            assert [row["row_no"] for row in file_rows] == list(
                range(1, len(file_rows) + 1)
            )
            assert (
                len(file_rows) <= 30
                if is_closed
                else len({row["ts"] // 180_000_000 for row in file_rows}) == 1
            )


def test_compact_history_query_handles_empty_input(spark, tmp_path):
    stored(tmp_path, SCORED_EVENTS, [], "scored_events")
    assert (
        to_sorted_tuples(get_queries()["compact_history"](spark, str(tmp_path))) == []
    )
