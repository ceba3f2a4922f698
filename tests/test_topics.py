"""Tests that consumers read at most max_messages per batch, in arrival order, and leave the backlog in the topic."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests import by_hand
from tests.builders import (
    generate_payments_by_arrival,
    to_raw_messages,
    events,
    make_df,
    stored,
)
from tests.compare import assert_rows_equal, to_records, to_sorted_tuples
from tillwatch import cli
from tillwatch.schemas import (
    ANOMALY_SCORES,
    DRIFT_EVENTS,
    RAW_MESSAGES,
    RAW_TRANSACTIONS,
)
from tillwatch.sources.files import sort_by_write_order
from tillwatch.sources.topics import JSON, MAX_MESSAGES, PARQUET, Topic, segment_size
from tillwatch.streaming.charts import read_chart
from tillwatch.streaming.counters import read_counters
from tillwatch.streaming.intake import run_service, start_folder_intake
from tillwatch.streaming.runner import Feed
from tillwatch.streaming.system import run_services


def input_row_counts(query) -> list[int]:
    return [
        progress.numInputRows
        for progress in query.recentProgress
        if progress.numInputRows
    ]


@pytest.mark.parametrize("limit", [1, 5, 100, 151, 1_000_003, MAX_MESSAGES])
def test_segment_size_is_bounded_and_divides_batch_limit(limit):
    size = segment_size(limit)
    assert 1 <= size <= 100_000 and limit % size == 0


def test_part_files_are_sorted_numerically():
    names = [
        f"part-{task:05}-0c1-c{seq:03}.snappy.parquet"
        for task in (7, 99_999, 100_000)
        for seq in (999, 1_000)
    ]
    assert sort_by_write_order(names[::-1]) == names


@pytest.mark.parametrize("file_format", [JSON, PARQUET])
def test_backlog_is_preserved_across_restart_with_new_limit(
    spark, feed, block_rows, file_format
):
    block_rows(40)
    rows = generate_payments_by_arrival(130)
    delivered = []
    feed = replace(feed, max_messages=31)
    feed.output(spark, feed.source, RAW_MESSAGES, file_format).publish(
        make_df(spark, RAW_MESSAGES, rows[::-1]), 0
    )

    def process_batch(batch_df, batch_id):
        delivered.append(
            (
                batch_id,
                [
                    row["msg_id"]
                    for row in by_hand.in_order(to_records(batch_df), "arrived_at")
                ],
            )
        )
        if len(delivered) == 2:
            raise OSError("stopped for the test")

    failed_query = feed.start(feed.stream(spark, RAW_MESSAGES), process_batch)
    with pytest.raises(StreamingQueryException):
        failed_query.awaitTermination()
    feed = replace(feed, max_messages=62)
    resumed_query = feed.start(feed.stream(spark, RAW_MESSAGES), process_batch)
    resumed_query.awaitTermination()
    ids = [row["msg_id"] for row in rows]
    assert delivered == [
        (0, ids[:31]),
        (1, ids[31:62]),
        (1, ids[31:62]),
        (2, ids[62:124]),
        (3, ids[124:]),
    ]
    assert (input_row_counts(failed_query), input_row_counts(resumed_query)) == (
        [31],
        [31, 62, 6],
    )


def test_consumer_started_before_producer_respects_limit_with_duplicate_messages(
    spark, feed
):
    feed = replace(feed, drain=False, interval_seconds=0, max_messages=12)
    query = feed.start(
        feed.stream(spark, DRIFT_EVENTS), lambda batch_df, batch_id: None
    )
    try:
        topic = feed.output(spark, feed.source, DRIFT_EVENTS, PARQUET)
        for batch_id, n_events in enumerate([0, 30, 1]):
            topic.publish(
                make_df(spark, DRIFT_EVENTS, events(*[{"t": 0}] * n_events)), batch_id
            )
            query.processAllAvailable()
    finally:
        query.stop()
    assert input_row_counts(query) == [12, 12, 6, 1]


def test_publishing_large_batch_scans_three_times_and_evaluates_payload_once(
    spark, feed, block_rows
):
    block_rows(40)
    scan_count = spark.sparkContext.accumulator(0)
    payload_count = spark.sparkContext.accumulator(0)
    scan_udf = F.udf(lambda x: scan_count.add(1) or True, "boolean")
    payload_udf = F.udf(lambda x: payload_count.add(1) or str(x))
    df = (
        spark.range(120)
        .filter(scan_udf("id"))
        .selectExpr("id AS msg_id", "timestamp_seconds(0) AS arrived_at")
    )
    topic = Topic(spark, feed.source, RAW_MESSAGES, max_messages=60)
    topic.publish(df.withColumn("payload", payload_udf("msg_id")), 0)
    assert (scan_count.value, payload_count.value) == (3 * 120, 120)


def test_segments_are_full_and_ordered_with_duplicate_or_null_sort_keys(
    spark, feed, block_rows
):
    block_rows(10)
    rows = events(
        *(
            {"t": n // 25, "msg_id": n % 3 or None, "payload": str(n % 7)}
            for n in range(55)
        )
    )
    rows += [{"msg_id": None, "arrived_at": None, "payload": None}] * 5
    topic = Topic(spark, feed.source, RAW_MESSAGES, PARQUET, max_messages=60)
    topic.publish(make_df(spark, RAW_MESSAGES, rows), 0)
    assert_rows_equal(topic.read(), make_df(spark, RAW_MESSAGES, rows))

    def sorted_keys(messages):
        return sorted((row["arrived_at"] or 0, row["msg_id"] or 0) for row in messages)

    segments = sorted(Path(feed.source).rglob("*.parquet"), key=os.path.getmtime)
    expected = [sorted_keys(rows)[start : start + 10] for start in range(0, 60, 10)]
    assert [
        sorted_keys(to_records(spark.read.parquet(str(segment))))
        for segment in segments
    ] == expected


def test_unenforceable_limit_raises_or_warns(spark, feed, tmp_path, caplog):
    Topic(spark, feed.source, RAW_MESSAGES, max_messages=600).declare()
    replace(feed, max_messages=100).stream(spark, RAW_MESSAGES)
    with pytest.raises(ValueError, match="segments of 100 messages"):
        replace(feed, max_messages=99).stream(spark, RAW_MESSAGES)
    stored(tmp_path, RAW_MESSAGES, [])
    replace(feed, source=str(tmp_path)).stream(spark, RAW_MESSAGES)
    assert "no limit applies" in caplog.text


def write_feed_file(feed, rows, days_old):
    Path(feed.source).mkdir(exist_ok=True)
    mtime = time.time() - days_old * 86_400
    os.utime(stored(Path(feed.source), RAW_MESSAGES, rows), (mtime, mtime))


def test_intake_reads_new_file_with_old_mtime(spark, feed, at):
    rows = generate_payments_by_arrival(8)
    for file_rows, days_old in [(rows[:5], 0), (rows[5:], 400)]:
        write_feed_file(feed, file_rows, days_old)
        start_folder_intake(spark, feed, at.intake_topic).awaitTermination()
    published_df = Topic(spark, at.intake_topic, RAW_MESSAGES).read()
    assert to_sorted_tuples(published_df, "msg_id") == sorted(
        (row["msg_id"],) for row in rows
    )


def test_byte_limited_intake_reads_oldest_files_first_regardless_of_size(
    spark, feed, at
):
    rows = generate_payments_by_arrival(9)
    for file_rows, days_old in [(rows[5:], 0), (rows[:3], 30), (rows[3:5], 20)]:
        write_feed_file(feed, file_rows, days_old)
    query = start_folder_intake(
        spark, replace(feed, max_intake_bytes=1), at.intake_topic
    )
    query.awaitTermination()
    assert input_row_counts(query) == [3, 2, 4]


def start_noting(spark, feed, delivered):
    def record_batch(batch_df, batch_id):
        delivered.append(
            [
                row["msg_id"]
                for row in by_hand.in_order(to_records(batch_df), "arrived_at")
            ]
        )

    return feed.start(feed.stream(spark, RAW_MESSAGES), record_batch)


def test_service_on_plain_directory_respects_limit_in_drain_and_live_modes(spark, feed):
    rows = generate_payments_by_arrival(70)
    delivered = []
    feed = replace(feed, max_messages=24, interval_seconds=0)
    ids = [row["msg_id"] for row in rows]
    Path(feed.source).mkdir()
    stored(Path(feed.source), RAW_MESSAGES, rows[:40])
    run_service(spark, start_noting, feed, delivered)
    assert delivered == [ids[:24], ids[24:40]]

    stored(Path(feed.source), RAW_MESSAGES, rows[40:])
    with ThreadPoolExecutor(1) as executor:
        future = executor.submit(
            run_service, spark, start_noting, replace(feed, drain=False), delivered
        )
        deadline = time.monotonic() + 120
        while len(delivered) < 4 and not future.done() and time.monotonic() < deadline:
            time.sleep(0.1)
        spark.streams.active[0].stop()
        future.result()
    assert delivered[2:] == [ids[40:64], ids[64:]] and not spark.streams.active


def test_service_that_read_topic_directly_is_not_switched_to_intake(spark, feed):
    delivered = []
    feed = replace(feed, max_messages=600)
    feed.output(spark, feed.source, RAW_MESSAGES, PARQUET).publish(
        make_df(spark, RAW_MESSAGES, generate_payments_by_arrival(20)), 0
    )
    run_service(spark, start_noting, feed, delivered)
    with pytest.raises(ValueError, match="segments of 100 messages"):
        run_service(spark, start_noting, replace(feed, max_messages=10), delivered)
    assert (
        list(map(len, delivered)) == [20] and not Path(feed.restart, "intakes").exists()
    )


def test_command_splits_limit_between_large_segment_topic_and_plain_directory(
    spark, feed, tmp_path, at, monkeypatch
):
    rows = generate_payments_by_arrival(30)
    start_writer = Feed.start_writer
    queries = {}
    Topic(spark, feed.source, ANOMALY_SCORES).publish(
        make_df(spark, ANOMALY_SCORES, rows), 0
    )
    (payments_dir := tmp_path / "dropped").mkdir()
    stored(payments_dir, RAW_TRANSACTIONS, rows)

    def spy_start_writer(feed, writer):
        return queries.setdefault(feed.restart, start_writer(feed, writer))

    monkeypatch.setattr(Feed, "start_writer", spy_start_writer)
    options = {
        "source": feed.source,
        "restart": feed.restart,
        "table": at.live("throughput"),
        "transactions": payments_dir,
    }
    options |= {"source-format": PARQUET, "max-messages": 24}
    cli.main(
        [
            "stream-throughput",
            "--drain",
            *(f"--{name}={value}" for name, value in options.items()),
        ]
    )
    assert input_row_counts(queries[feed.restart]) == [24, 24, 12]
    chart_df = read_chart(spark, "throughput", at.live("throughput"))
    assert to_sorted_tuples(chart_df.groupBy().sum("n_produced", "n_processed")) == [
        (4 * 30, 4 * 30)
    ]


def test_all_services_respect_limit_with_single_file_backlog(
    spark, tmp_path, at, monkeypatch
):
    rows = generate_payments_by_arrival(150)
    start_writer = Feed.start_writer
    queries = {}
    (source_dir := tmp_path / "dropped").mkdir()
    stored(source_dir, RAW_MESSAGES, to_raw_messages(rows))

    def spy_start_writer(feed, writer):
        return queries.setdefault(Path(feed.restart).name, start_writer(feed, writer))

    monkeypatch.setattr(Feed, "start_writer", spy_start_writer)
    (counts,) = run_services(
        spark, str(source_dir), at.root, drain=True, input_ended=True, max_messages=120
    ).collect()
    batch_sizes = {
        service: input_row_counts(query) for service, query in queries.items()
    }
    assert batch_sizes.pop("intake") == [150] and batch_sizes["enricher"] == [120, 30]
    assert len(batch_sizes) == 15 and all(
        max(sizes, default=0) <= 120 for sizes in batch_sizes.values()
    )
    totals = dict(
        to_sorted_tuples(read_counters(spark, at.live("counters")), "counter", "total")
    )
    assert (
        totals["events_processed"]
        == counts.n_scored
        == len(by_hand.filter_decodable(rows))
        > 120
    )
