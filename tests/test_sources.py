"""Tests that writes are idempotent and that interruptions never lose or duplicate rows."""

import datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import events, make_df, stored, generate_payments
from tests.compare import assert_rows_equal, to_records, to_sorted_tuples
from tillwatch.jobs.history import store_history_days
from tillwatch.schemas import SCORED_EVENTS
from tillwatch.session import new_workspace_path, get_shared_dir
from tillwatch.sources.files import Location
from tillwatch.sources.snapshots import Snapshots
from tillwatch.sources.tables import Table
from tillwatch.sources.topics import JSON, PARQUET, Topic

SCHEMA = {"msg_id": "bigint", "ts": "timestamp", "phase": "string"}


def make_three_day_df(spark, phase: str):
    return make_df(
        spark, SCHEMA, events({"t": -1}, {"t": 0}, {"t": 1}, {"t": 86_400}, phase=phase)
    )


def test_insert_reads_only_affected_partitions(spark, tmp_path):
    table = Table(spark, str(tmp_path), SCHEMA)
    table.insert_new(make_three_day_df(spark, "old").filter("msg_id < 3"), ["msg_id"])
    # A directory with a conflicting partition column makes any full-table listing fail.
    make_three_day_df(spark, "stray").write.parquet(str(tmp_path / "other=1"))
    table.insert_new(make_three_day_df(spark, "new").filter("msg_id > 1"), ["msg_id"])
    result_df = table.read_partitions(["2025-01-01", "2025-01-02", "2025-01-03"])
    assert to_sorted_tuples(result_df, "msg_id", "phase") == [
        (2, "old"),
        (3, "new"),
        (4, "new"),
    ]


@pytest.mark.parametrize("n_moves", [0, 1, 2, 3, 6])
def test_interrupted_rewrite_does_not_lose_or_duplicate_rows(
    spark, tmp_path, monkeypatch, n_moves
):
    path = str(tmp_path / "table")
    original_move = Location.move_to
    allowed_moves = iter(range(n_moves))
    Table(spark, path, SCHEMA).append(make_three_day_df(spark, "old"))

    def fail_after_n_moves(source, target):
        if next(allowed_moves, None) is None:
            raise OSError("stopped for the test")
        original_move(source, target)

    def set_new_phase(df):
        return df.withColumn("phase", F.lit("new"))

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Location, "move_to", fail_after_n_moves)
        Table(spark, path, SCHEMA).rewrite(set_new_phase)
    assert_rows_equal(
        Table(spark, path, SCHEMA).read().drop("event_date"),
        make_three_day_df(spark, "new" if n_moves else "old"),
    )
    Table(spark, path, SCHEMA).rewrite(set_new_phase)
    assert_rows_equal(
        Table(spark, path, SCHEMA).read().drop("event_date"),
        make_three_day_df(spark, "new"),
    )


def test_overwriting_a_day_replaces_only_that_partition_and_retains_old_files(
    spark, tmp_path, at
):
    rows = generate_payments(200)
    before_df = store_history_days(
        spark, stored(tmp_path, SCORED_EVENTS, rows), at.history
    )
    old_files = before_df.inputFiles()
    after_df = store_history_days(
        spark, stored(tmp_path, SCORED_EVENTS, rows[-3:]), at.history
    )
    assert (
        set(after_df.inputFiles()) & set(old_files)
        == {file for file in old_files if "2024-12-31" in file}
        != set()
    )
    assert (
        after_df.filter(F.col("event_date") == datetime.date(2025, 1, 1)).count() == 3
    )
    assert {Path(file).name for file in old_files} < {
        file.name for file in Path(at.history).rglob("*.parquet")
    }


def test_history_files_are_sorted_by_user_and_time(spark, tmp_path, at):
    store_history_days(
        spark, stored(tmp_path, SCORED_EVENTS, generate_payments(200)), at.history
    )
    for file in Path(at.history).rglob("*.parquet"):
        sort_keys = [
            (row["user_id"] is not None, row["user_id"] or 0, row["ts"])
            for row in to_records(pq.read_table(file))
        ]
        assert sort_keys == sorted(sort_keys)


@pytest.mark.parametrize("file_format", [JSON, PARQUET])
def test_topic_deduplicates_batches_and_messages(spark, tmp_path, file_format):
    topic = Topic(spark, str(tmp_path / "topic"), SCHEMA, file_format)
    df = make_three_day_df(spark, "drift")
    assert topic.read().isEmpty()
    topic.publish(df.filter("msg_id = 1"), 0)
    topic.publish(df, 0)
    assert topic.read().count() == 1
    for _ in range(2):
        topic.publish(df)
    assert_rows_equal(topic.read().select(*SCHEMA), df)


def test_failed_batch_publishes_no_partial_output(spark, tmp_path):
    topic = Topic(spark, str(tmp_path), SCHEMA)
    failing_df = spark.range(8).selectExpr(
        "id AS msg_id", "now() AS ts", "if(id = 7, raise_error('no'), '') AS phase"
    )
    with pytest.raises(Exception, match="no"):
        topic.publish(failing_df, 0)
    assert not topic.has(0) and topic.read().isEmpty()


def test_snapshot_store_restores_prior_state_on_retry_and_prunes_only_its_own_snapshots(
    spark, tmp_path
):
    Snapshots(spark, str(tmp_path)).save(0, values={"n": 0})
    snapshots = Snapshots(spark, str(tmp_path))
    for step in (1, 2, 10):
        snapshots.save(step, make_three_day_df(spark, str(step)), {"n": step})
    assert snapshots.latest(before=10).values() == {"n": 2}
    assert set(to_sorted_tuples(snapshots.latest().rows(SCHEMA), "phase")) == {("10",)}
    assert sorted(folder.name for folder in tmp_path.iterdir()) == [
        "step-0",
        "step-10",
        "step-2",
    ]
    assert snapshots.latest(before=0).rows(SCHEMA).isEmpty()


def test_workspace_path_is_under_configured_shared_dir(spark):
    assert new_workspace_path(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_requires_configured_shared_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)
