"""Tests that the cost of appends and lookups does not grow with the table's history."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import at_second, events, make_df, stored
from tests.compare import assert_rows_equal, to_records, to_sorted_tuples
from tillwatch.functions.clock import SECONDS_PER_DAY
from tillwatch.jobs.alerts import latest_alerts
from tillwatch.jobs.appender import IdempotentAppender
from tillwatch.schemas import ALERTS, SOURCE_MESSAGE
from tillwatch.sources.tables import alerts_table

SCHEMA = ALERTS | SOURCE_MESSAGE


def add_file(table_path: str, day: int, *rows: dict) -> list[dict]:
    """Add a file to the partition for a day in January 2025. Each row's ``t`` is in seconds from the start of that day."""
    (partition_dir := Path(table_path, f"event_date=2025-01-0{day}")).mkdir(
        parents=True, exist_ok=True
    )
    records = events(
        *(
            row
            | {
                "t": (day - 1) * SECONDS_PER_DAY + row["t"],
                "msg_id": 100 * day + row["t"],
            }
            for row in rows
        )
    )
    stored(partition_dir, SCHEMA, records)
    return records


def test_replayed_batches_add_no_duplicates_and_newer_batches_read_no_existing_files(
    spark, at
):
    *old_batches, new_batch = (
        make_df(spark, SCHEMA, [row]) for row in events({"t": 5}, {"t": 5}, {"t": 6})
    )
    for _ in range(2):
        appender = IdempotentAppender(alerts_table(spark, at.alerts), ["msg_id"])
        for batch in old_batches:
            appender.add(batch)
    original_contents = {
        file: file.read_bytes() for file in Path(at.alerts).rglob("*.parquet")
    }
    for file in original_contents:
        file.write_bytes(b"spoilt for the test, so that opening it fails")
    appender.add(new_batch)
    for file, content in original_contents.items():
        file.write_bytes(content)
    assert to_sorted_tuples(alerts_table(spark, at.alerts).read(), "msg_id") == [
        (1,),
        (2,),
        (3,),
    ]


def test_fragmented_closed_partitions_are_compacted_in_table_sort_order(spark, at):
    alert_specs = [("LOW", 1, 1), ("HIGH", 2, 2), ("HIGH", 2, 3), ("HIGH", None, 4)]
    rows = [
        add_file(at.alerts, 1, {"severity": severity, "user_id": user_id, "t": t})[0]
        for severity, user_id, t in alert_specs
    ]
    rows += add_file(at.alerts, 2, {"t": 0})
    unfragmented_files = set(Path(at.alerts).glob("*-02/*.parquet"))
    appender = IdempotentAppender(
        alerts_table(spark, at.alerts), ["msg_id"], compact_from_files=2
    )
    for row in events({"t": 2 * SECONDS_PER_DAY}, {"t": 2 * SECONDS_PER_DAY + 1}):
        appender.add(make_df(spark, SCHEMA, [row]))
        rows.append(row)

    (compacted_file,) = Path(at.alerts).glob("*-01/*.parquet")
    assert pq.read_table(compacted_file)["msg_id"].to_pylist() == [104, 103, 102, 101]
    assert set(Path(at.alerts).glob("*-02/*.parquet")) == unfragmented_files
    assert len(set(Path(at.alerts).glob("*-03/*.parquet"))) == 2
    assert_rows_equal(
        alerts_table(spark, at.alerts).read().select(*SCHEMA),
        make_df(spark, SCHEMA, rows),
    )


@pytest.fixture
def five_days(at) -> str:
    for day in (1, 2, 3, 5, 6):
        add_file(at.alerts, day, {"t": 0}, {"t": 10})
    # A directory with a conflicting partition column makes partition discovery on the whole table fail.
    (conflicting_dir := Path(at.alerts, "other=1")).mkdir()
    stored(conflicting_dir, SCHEMA, [])
    return at.alerts


@pytest.mark.parametrize(
    ("n_rows", "seconds", "days"),
    [
        (2, (), [6]),
        (1, (2 * SECONDS_PER_DAY, 4 * SECONDS_PER_DAY), [3, 5]),
        (2, (2 * SECONDS_PER_DAY, 4 * SECONDS_PER_DAY - 1), [2, 3]),
        (99, (SECONDS_PER_DAY, SECONDS_PER_DAY), [1, 2]),
        (1, (-1, -1), []),
    ],
)
def test_read_back_lists_only_required_partitions(
    spark, five_days, n_rows, seconds, days
):
    df = alerts_table(spark, five_days).read_back(n_rows, *map(at_second, seconds))
    assert sorted(int(Path(file).parent.name[-2:]) for file in df.inputFiles()) == days


def test_latest_alerts_reads_past_missing_partition(spark, five_days):
    alerts = to_records(latest_alerts(spark, five_days, limit=5).orderBy("recency"))
    seconds = (
        5 * SECONDS_PER_DAY + 10,
        5 * SECONDS_PER_DAY,
        4 * SECONDS_PER_DAY + 10,
        4 * SECONDS_PER_DAY,
        2 * SECONDS_PER_DAY + 10,
    )
    assert [row["ts"] for row in alerts] == list(map(at_second, seconds))


def test_partitions_sort_chronologically_regardless_of_year_format(spark, at):
    days = ["-0001-12-31", "0001-01-01", "1970-01-01", "9999-12-31", "+10000-01-01"]
    for day in (*days, "__HIVE_DEFAULT_PARTITION__"):
        Path(at.alerts, f"event_date={day}").mkdir(parents=True)
    date_by_epoch_day = alerts_table(spark, at.alerts).days()
    assert (
        list(date_by_epoch_day.values()) == days
        and date_by_epoch_day[0] == "1970-01-01"
    )
