"""Tests for the physical plan properties that determine scalability."""

import re

import pytest

from tests.builders import (
    at_second,
    events,
    make_df,
    history,
    stored,
    generate_payments,
    make_retrain_triggers,
)
from tests.compare import assert_rows_equal
from tillwatch.operators.delivery import deduplicate_deliveries
from tillwatch.operators.enrichment import enrich
from tillwatch.operators.history import filter_unseen_events
from tillwatch.operators.training import compute_moments_by_trigger
from tillwatch.ordering import newest
from tillwatch.plans import get_queries
from tillwatch.schemas import RAW_TRANSACTIONS, RETRAINING_TRIGGERS, SCORED_EVENTS
from tillwatch.sources.inputs import read_input
from tillwatch.sources.tables import Table


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize(
    "name",
    [
        "deviation_scores",
        "rolling_label_rate",
        "dynamic_threshold",
        "label_transactions",
    ],
)
def test_ordered_queries_avoid_single_partition_execution(
    spark, data_dir, block_rows, plan_of, name
):
    block_rows(1_000)
    plan = plan_of(get_queries()[name](spark, data_dir))
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoopJoin|BatchEvalPython", plan
    )
    assert int(re.search(r"shufflepartitionidpassthrough\(.*, (\d+)\)", plan)[1]) >= 4


def test_enrichment_shuffles_once_without_python_udfs(
    spark, data_dir, block_rows, plan_of
):
    block_rows(1_000)
    probe_side, _ = plan_of(
        enrich(read_input(spark, data_dir, "raw_transactions"))
    ).split("BroadcastExchange")
    assert probe_side.count("Exchange") == 1 and not re.search(
        "Python|Arrow", probe_side
    )


def test_small_promotion_log_requires_no_join_or_shuffle(spark, data_dir, plan_of):
    assert not re.search(
        "Exchange|Join", plan_of(get_queries()["active_model_version"](spark, data_dir))
    )


def test_filters_and_projections_are_pushed_down_to_scan(spark, data_dir, plan_of):
    plan = plan_of(
        get_queries()["alert_suppression_report"](spark, data_dir), "formatted"
    )
    assert "EqualTo(is_anomaly,true)" in plan
    assert (
        "struct<msg_id:bigint,user_id:bigint,ts:timestamp,anomaly_score:double,is_anomaly:boolean>"
        in plan
    )


def test_redeliveries_are_partially_deduplicated_before_shuffle(
    spark, data_dir, plan_of
):
    _, before_shuffle = plan_of(
        deduplicate_deliveries(read_input(spark, data_dir, "anomaly_scores"))
    ).split("Exchange")
    assert "WindowGroupLimit" in before_shuffle


def test_seen_id_filter_and_deduplication_share_one_shuffle(spark, plan_of):
    null_metadata = {"msg_id": None, "arrived_at": None}
    accepted_rows = events(
        {"event_id": "new"}, {"event_id": None}, {"event_id": None} | null_metadata
    )
    rejected_rows = events(
        {"event_id": "new", "t": 9},
        {"event_id": "old"},
        {"event_id": "old"} | null_metadata,
    )
    messages_df = make_df(
        spark, RAW_TRANSACTIONS, rejected_rows + accepted_rows + accepted_rows
    )
    seen_df = make_df(
        spark,
        RAW_TRANSACTIONS,
        [{"event_id": event_id} for event_id in ("old", "old", "other", None)],
    )
    for narrowed in (False, True):
        assert_rows_equal(
            filter_unseen_events(messages_df, seen_df, narrowed),
            make_df(spark, RAW_TRANSACTIONS, accepted_rows),
        )
    after_shuffle, before_shuffle = plan_of(
        filter_unseen_events(messages_df, seen_df, narrowed=True)
    ).split("Exchange")
    assert (
        "WindowGroupLimit" in before_shuffle
        and "Join" not in after_shuffle + before_shuffle
    )


def test_time_range_read_prunes_date_partitions(spark, tmp_path, plan_of):
    table = Table(spark, str(tmp_path), RAW_TRANSACTIONS)
    table.append(make_df(spark, RAW_TRANSACTIONS, generate_payments(50)))
    plan = plan_of(table.read_between(at_second(0), at_second(60)), "formatted")
    assert re.search(r"PartitionFilters: .*>= 2025-01-01.*<= 2025-01-01", plan)


@pytest.fixture
def training_plans(spark, tmp_path, plan_of, monkeypatch):
    """Return a function that captures the plans for ranking history, preparing its rows and joining them to two triggers."""

    def capture_plans() -> list[str]:
        rows = history(900)
        original_freeze = newest.freeze
        plans = []
        monkeypatch.setattr(
            newest,
            "freeze",
            lambda df: plans.append(plan_of(df, "formatted")) or original_freeze(df),
        )
        triggers_df = make_df(
            spark, RETRAINING_TRIGGERS, make_retrain_triggers(rows, [500, 600])
        )
        moments_df = compute_moments_by_trigger(
            spark.read.parquet(stored(tmp_path, SCORED_EVENTS, rows)), triggers_df
        )
        return [*plans, plan_of(moments_df, "formatted")]

    return capture_plans


def test_history_after_latest_trigger_is_filtered_at_scan(training_plans):
    rank_plan, *_ = training_plans()
    assert re.search(r"PushedFilters: .*LessThanOrEqual\(ts,", rank_plan)


def test_ranked_history_is_not_reshuffled_for_few_triggers(spark, training_plans):
    # Disable automatic broadcast joins, which Spark would not choose for a production-sized history.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        _, prepare_plan, join_plan = training_plans()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "hashpartitioning(_shelf" not in prepare_plan + join_plan


@pytest.mark.parametrize("are_many", [False, True])
def test_training_rows_are_never_broadcast(training_plans, monkeypatch, are_many):
    if are_many:
        monkeypatch.setattr(newest, "_MAX_BROADCAST_SHELVES", 300)
    *_, join_plan = training_plans()
    broadcast_inputs = " ".join(
        re.findall(r"\) BroadcastExchange\nInput (.*)", join_plan)
    )
    assert (
        "features" not in broadcast_inputs
        and ("_shelf" in broadcast_inputs) != are_many
    )
