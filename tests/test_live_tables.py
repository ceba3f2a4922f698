"""Tests that live tables and the dashboard built on them can be read consistently at any time."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    NAN,
    generate_payments_by_arrival,
    at_second,
    events,
    make_df,
    stored,
)
from tests.compare import assert_rows_equal, run_sql, to_sorted_tuples
from tillwatch.plans import load_reference_sql
from tillwatch.schemas import ANOMALY_SCORES, DRIFT_EVENTS
from tillwatch.sources.live_tables import AggregateSpec, LiveTable
from tillwatch.sources.topics import PARQUET, Topic
from tillwatch.streaming.counters import read_counters, start_counters
from tillwatch.streaming.dashboard import read_panels, read_refreshes, start_dashboard

METRIC_SPEC = AggregateSpec({"label": "string"}, {"n": "bigint"}, {"last": "bigint"})


def make_batch_metrics(spark, batch_id: int):
    return spark.range(1, numPartitions=1).selectExpr(
        "'a' AS label", "1 AS n", f"{batch_id} AS last"
    )


def test_concurrent_reader_sees_consistent_prefix_of_batches(spark, tmp_path):
    writer, reader, observed = (
        LiveTable(spark, str(tmp_path), METRIC_SPEC),
        LiveTable(spark, str(tmp_path), METRIC_SPEC),
        [],
    )
    with ThreadPoolExecutor(1) as executor:
        write_future = executor.submit(
            lambda: [
                writer.add(make_batch_metrics(spark, n), 5 * n) for n in range(1, 61)
            ]
        )
        while not write_future.done():
            observed += to_sorted_tuples(reader.read(), "n", "last")
    write_future.result()
    assert (
        len(set(observed)) > 5
        and observed == sorted(observed)
        and all(n == last for n, last in observed)
    )
    assert to_sorted_tuples(reader.read()) == [("a", 60, 60)]
    assert len({Path(file).parent for file in reader.read().inputFiles()}) == 6


def test_compacted_parts_are_deleted_after_grace_period_unless_from_previous_run(
    spark, tmp_path
):
    LiveTable(spark, str(tmp_path), METRIC_SPEC).add(make_batch_metrics(spark, 0), 0)
    table = LiveTable(spark, str(tmp_path), METRIC_SPEC, grace_seconds=0)
    for batch_id in (0, 1, 2, 16, 16):
        table.add(make_batch_metrics(spark, batch_id), batch_id)
    assert to_sorted_tuples(table.read()) == [("a", 4, 16)]
    assert sorted(part.name for part in (tmp_path / "0/0/0/0/0/0/0").iterdir()) == [
        "0",
        "all",
    ]
    with pytest.raises(ValueError, match="later batches"):
        LiveTable(spark, str(tmp_path), METRIC_SPEC).add(
            make_batch_metrics(spark, 1), 1
        )


def test_counters_and_panels_stay_readable_and_monotonic_while_streaming(
    spark, feed, at
):
    feed = replace(feed, max_messages=60)
    rows = generate_payments_by_arrival(60)
    feed.output(spark, feed.source, ANOMALY_SCORES).publish(
        make_df(spark, ANOMALY_SCORES, rows), 0
    )
    other_topics = (
        at.intake_topic,
        at.enriched_topic,
        at.drift_topic,
        at.triggers_topic,
        at.promotions_topic,
    )

    def read_processed_counts() -> tuple[int, float]:
        counters = dict(
            to_sorted_tuples(
                read_counters(spark, at.live("counters")), "counter", "total"
            )
        )
        panels = dict(
            to_sorted_tuples(
                read_panels(spark, at.live("dashboard")), "panel", "reading"
            )
        )
        return counters["events_processed"], panels["events_processed"]

    observed = [read_processed_counts()]
    queries = [
        start_counters(spark, feed, at.live("counters"), *other_topics),
        start_dashboard(
            spark,
            replace(feed, restart=at.restart("dashboard")),
            at.live("dashboard"),
            at.drift_topic,
        ),
    ]
    while any(query.isActive for query in queries):
        observed.append(read_processed_counts())
    assert (
        observed[0] == (0, 0)
        and read_processed_counts() == (60, 60)
        and len(set(observed)) > 2
    )
    assert all(list(totals) == sorted(totals) for totals in zip(*observed))


def test_refreshes_match_reference_sql_despite_stream_lag_and_bursts(
    spark, feed, play, at, tmp_path
):
    rows = generate_payments_by_arrival(2_600, seconds_apart=0.2)
    rows[700:1_900] = [
        row | {"arrived_at": rows[700]["arrived_at"]} for row in rows[700:1_900]
    ]
    rows.sort(key=lambda row: (row["arrived_at"], row["msg_id"]))
    reports = [
        events({"t": 3_000}, {"t": 20}),
        [],
        events({"t": -2_000.5}, {"t": 20}),
        events({"t": 5_000}),
    ]
    topic = Topic(spark, at.drift_topic, DRIFT_EVENTS)
    report_batches = iter(enumerate(reports))

    def publish_and_start():
        batch_id, batch_rows = next(report_batches)
        topic.publish(make_df(spark, DRIFT_EVENTS, batch_rows), batch_id)
        return start_dashboard(spark, feed, at.live("dashboard"), at.drift_topic)

    play(ANOMALY_SCORES, rows, [60, 1_750], publish_and_start)
    stored(tmp_path, ANOMALY_SCORES, rows, "anomaly_scores")
    stored(tmp_path, DRIFT_EVENTS, sum(reports, []), "drift_events")
    assert_rows_equal(
        read_refreshes(spark, at.live("dashboard")),
        run_sql(str(tmp_path), load_reference_sql("live_dashboard_stream")),
    )


def test_dashboard_recovers_from_failure_between_writes_without_rereading_old_messages(
    spark, feed, at, monkeypatch
):
    gauges = {
        "model_version": 3,
        "threshold_used": 0.85,
        "phase": "attack",
        "is_anomaly": True,
    }
    rows = events(
        {"t": 5.5} | gauges, {"t": 30, "threshold_used": NAN, "phase": "Normal"}
    )
    topic = Topic(spark, feed.source, ANOMALY_SCORES, PARQUET)
    table_path = at.live("dashboard")
    original_add = LiveTable.add
    topic.publish(make_df(spark, ANOMALY_SCORES, rows[:1]), 0)
    start_dashboard(spark, feed, table_path, at.drift_topic).awaitTermination()
    for segment in Path(feed.source).glob("*/*.parquet"):
        segment.write_bytes(b"spoilt for the test, so that opening it fails")

    def add_then_fail(live_table, *args):
        original_add(live_table, *args)
        raise OSError("stopped for the test")

    topic.publish(make_df(spark, ANOMALY_SCORES, rows[1:]), 1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        patch.setattr(LiveTable, "add", add_then_fail)
        start_dashboard(spark, feed, table_path, at.drift_topic).awaitTermination()
    start_dashboard(spark, feed, table_path, at.drift_topic).awaitTermination()

    expected = [
        (at_second(tick), 1 + tick // 30, 1, None, 3, 0.85, "attack", 0, tick - 5.5)
        for tick in (10, 20, 30)
    ]
    assert_rows_equal(read_refreshes(spark, table_path), expected)
    assert to_sorted_tuples(read_panels(spark, table_path)) == [
        ("anomalies_detected", 1.0, "green", None),
        ("anomaly_rate_percent", None, "green", None),
        ("drift_events", 0.0, "green", None),
        ("events_processed", 2.0, "green", None),
        ("model_version", 3.0, "blue", None),
        ("phase", 2.0, "red", "ATTACK"),
        ("seconds_since_drift", 24.5, "green", None),
        ("threshold", 0.85, "yellow", None),
    ]
