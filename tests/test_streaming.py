"""Tests that streaming services produce the same output regardless of micro-batch boundaries and batch retries."""

import json
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests import by_hand
from tests.builders import (
    NAN,
    SECOND,
    generate_payments_by_arrival,
    to_raw_messages,
    at_second,
    events,
    make_df,
    history,
    non_finite_fields,
    stored,
    make_retrain_triggers,
)
from tests.compare import assert_rows_equal, to_records, to_sorted_tuples
from tillwatch import schemas
from tillwatch.jobs.history import store_history_days
from tillwatch.operators import arrival_windows, online
from tillwatch.operators.charts import alert_rates, drift_increase
from tillwatch.operators.fitting import fit_models
from tillwatch.operators.users import LABELLED_PAYMENTS_SCHEMA
from tillwatch.operators.velocity import (
    COUNTED_PAYMENTS_SCHEMA,
    VELOCITY_COUNTERS_SCHEMA,
)
from tillwatch.sources.live_tables import LiveTable
from tillwatch.sources.model_store import ModelStore, promotion_log_table
from tillwatch.sources.snapshots import Snapshots
from tillwatch.sources.tables import alerts_table, drift_table, history_table
from tillwatch.sources.topics import PARQUET, Topic
from tillwatch.streaming import (
    alerts,
    archive,
    charts,
    counters,
    drift,
    enrich,
    retrain,
    runner,
    score,
)
from tillwatch.streaming.runner import Feed
from tillwatch.streaming.traffic import (
    start_labeller,
    start_phase_announcer,
    start_velocity_counter,
)


def test_enricher_matches_reference(spark, feed, play, at):
    rows = generate_payments_by_arrival(400)
    output_paths = at.enriched_topic, at.rejected_messages, at.features
    play(
        schemas.RAW_MESSAGES,
        to_raw_messages(rows),
        [150, 300],
        lambda: enrich.start_enricher(spark, feed, *output_paths),
    )

    valid_rows = by_hand.filter_decodable(rows)
    expected = by_hand.expected_arrival_window_stats(valid_rows)
    stat_cols = "msg_id", "amount_mean_60s", "amount_std_60s", "amount_zscore"
    published_df = Topic(spark, at.enriched_topic, schemas.ENRICHED_FEATURES).read()
    assert_rows_equal(
        Topic(spark, at.features, enrich.EXACT_FEATURES, PARQUET)
        .read()
        .select(*stat_cols),
        expected,
    )
    assert_rows_equal(published_df.select(*stat_cols), expected, tolerance=5.1e-5)
    assert_rows_equal(
        published_df.select("ts", "location_match"),
        [(row["ts"], row["location_match"]) for row in valid_rows],
    )
    assert spark.read.parquet(at.rejected_messages).count() == len(rows) - len(
        valid_rows
    )


def test_panes_expire_as_a_unit_and_carry_over_only_future_dated_entries(
    spark, feed, at
):
    # User 1 stays active, so their future-dated payment is retained. Those of users 2 and 3 expire
    # after inactivity, and user 3's is not restored when they return.
    timeline = [
        (1, 0, 9_000),
        (2, 1, 9_000),
        (3, 2, 9_000),
        (1, 100, 100),
        (2, 150, 150),
        (1, 150, -500),
    ]
    timeline += [
        (1, 200, 130),
        (2, 240, 240),
        (1, 300, 300),
        (1, 400, 400),
        (1, 490, 490),
        (3, 490, 490),
    ]
    rows = events(
        *(
            {"user_id": user, "arrival": arrival, "t": ts, "amount": ts / 7}
            for user, arrival, ts in timeline
        )
    )
    feed = replace(feed, max_messages=3)
    messages_df = make_df(spark, schemas.RAW_MESSAGES, to_raw_messages(rows))
    feed.output(spark, feed.source, schemas.RAW_MESSAGES).publish(messages_df, 0)
    enrich.start_enricher(
        spark, feed, at.enriched_topic, at.rejected_messages, at.features
    ).awaitTermination()

    features_df = Topic(spark, at.features, enrich.EXACT_FEATURES).read()
    stat_cols = "msg_id", "amount_mean_60s", "amount_std_60s", "amount_zscore"
    assert_rows_equal(
        features_df.select(*stat_cols), by_hand.expected_arrival_window_stats(rows)
    )
    panes_df = spark.read.parquet(f"{feed.restart}/panes/rows")
    msg_ids_by_pane = dict(
        to_sorted_tuples(
            panes_df.groupBy("pane").agg(F.sort_array(F.collect_list("msg_id")))
        )
    )
    # Pane 1 has only just expired and is retained in case the last batch is retried.
    assert msg_ids_by_pane == {1: [4, 5, 6], 2: [1, 8, 9], 3: [1, 11, 12]}


def test_small_batch_writes_few_rows_regardless_of_window_state_size(
    spark, feed, at, monkeypatch
):
    rows = events(
        *(
            {"t": n / 20, "user_id": n % 3 and n, "amount": float(n)}
            for n in range(1, 1_231)
        )
    )
    topic = Topic(spark, feed.source, schemas.RAW_MESSAGES)
    original_freeze = arrival_windows.freeze
    materialized_dfs = []

    def spy_freeze(df):
        materialized_dfs.append(original_freeze(df))
        return materialized_dfs[-1]

    for batch_id, messages in enumerate(
        [to_raw_messages(rows[:1_200]), to_raw_messages(rows[1_200:])]
    ):
        topic.publish(make_df(spark, schemas.RAW_MESSAGES, messages), batch_id)
        enrich.start_enricher(
            spark, feed, at.enriched_topic, at.rejected_messages
        ).awaitTermination()
        monkeypatch.setattr(arrival_windows, "freeze", spy_freeze)
    assert to_sorted_tuples(
        spark.read.parquet(f"{feed.restart}/panes/rows").groupBy("pane").count()
    ) == [(0, 1_200), (1, 30)]
    assert max(df.count() for df in materialized_dfs) == 40
    published_df = Topic(spark, at.enriched_topic, schemas.ENRICHED_FEATURES).read()
    assert_rows_equal(
        published_df.select("msg_id", "amount_mean_60s"),
        [row[:2] for row in by_hand.expected_arrival_window_stats(rows)],
    )


def test_user_averages_do_not_expire_after_inactivity(spark, feed, play, at):
    rows = events(
        {"amount": 10.0},
        {"amount": NAN, "t": -500, "arrival": 2},
        {"amount": 30.0, "arrival": 9e6},
    )
    play(
        schemas.RAW_TRANSACTIONS,
        rows,
        [1, 2],
        lambda: start_labeller(spark, feed, at.features),
    )
    expected = [
        (1, 1, 0, 150.0, 10 / 150, "none", 0),
        (2, 1, 1, 10.0, 0.0, "none", 0),
        (3, 1, 2, 5.0, 6.0, "amount_spike", 1),
    ]
    assert_rows_equal(
        Topic(spark, at.features, LABELLED_PAYMENTS_SCHEMA, PARQUET).read(), expected
    )


def test_large_amount_does_not_reduce_precision_of_prior_average(spark, feed, play, at):
    rows = events({"amount": 0.01}, {"amount": 1e15}, {"amount": 1e300, "user_id": 2})
    play(
        schemas.RAW_TRANSACTIONS,
        rows,
        [1],
        lambda: start_labeller(spark, feed, at.features),
    )
    labelled_df = Topic(spark, at.features, LABELLED_PAYMENTS_SCHEMA, PARQUET).read()
    assert to_sorted_tuples(labelled_df, "msg_id", "user_avg") == [
        (1, 150.0),
        (2, 0.01),
        (3, 150.0),
    ]


def test_velocity_counters_persist_across_batches_until_expiry(spark, feed, play, at):
    rows = events(
        {"t": 0},
        {"t": 0, "user_id": 2},
        {"t": 0},
        {"t": 59},
        {"t": 59.5},
        {"t": 60},
        {"t": 61},
    )
    play(
        schemas.RAW_TRANSACTIONS,
        rows,
        [2, 4],
        lambda: start_velocity_counter(spark, feed, at.features),
    )
    counted_df = Topic(spark, at.features, COUNTED_PAYMENTS_SCHEMA, PARQUET).read()
    assert [
        count for _, count in to_sorted_tuples(counted_df, "msg_id", "tx_count")
    ] == [1, 1, 2, 3, 4, 1, 2]
    assert to_sorted_tuples(
        feed.state(spark).latest().rows(VELOCITY_COUNTERS_SCHEMA)
    ) == [(1, at_second(60), 2)]


def test_phase_and_event_number_persist_across_batches(spark, feed, play, at):
    rows = events(
        *(
            {"phase": phase}
            for phase in ["normal", "drift", None, "drift", "Attack", "attack"]
        )
    )
    play(
        schemas.RAW_TRANSACTIONS,
        rows,
        [2, 3],
        lambda: start_phase_announcer(spark, feed, at.phases_topic),
    )
    transitions_df = Topic(spark, at.phases_topic, schemas.PHASE_TRANSITIONS).read()
    transitions = to_sorted_tuples(
        transitions_df, "event_number", "previous_phase", "phase"
    )
    assert transitions == [(1, "normal", "drift"), (5, "drift", "attack")]


def test_scorer_matches_reference(spark, feed, play, at):
    rows = generate_payments_by_arrival(900)
    output_paths = (at.scores_topic, at.models)
    play(
        schemas.ENRICHED_FEATURES,
        rows,
        [120, 610],
        lambda: score.start_scorer(spark, feed, *output_paths),
    )
    published_df = Topic(spark, at.scores_topic, score.SCORE_MESSAGES).read()
    score_cols = (
        "msg_id",
        "tree_score",
        "deviation_score",
        "anomaly_score",
        "threshold_used",
        "is_anomaly",
    )
    assert_rows_equal(
        published_df.select(*score_cols), by_hand.expected_online_flags(rows)
    )
    assert to_sorted_tuples(
        ModelStore(spark, at.models).read(), "version", "amount_n"
    ) == [(1, 120), (1, 610), (1, 900)]


def test_scorer_adapts_threshold_once_per_event_including_duplicates_and_null_fields(
    spark, feed, at, monkeypatch
):
    rows = generate_payments_by_arrival(80)
    original_steer = online.steer_in_place
    n_processed = spark.sparkContext.accumulator(0)
    (sparse_event,) = events(
        {"t": 9e4, "msg_id": -1, "event_id": None, "user_id": None}
    )
    rows += [dict.fromkeys(rows[0]) | sparse_event] * 2

    def count_rows(batches):
        for batch in batches:
            n_processed.add(len(batch))
            yield batch

    def spy_steer(*args):
        result_df = original_steer(*args)
        return result_df.mapInArrow(count_rows, result_df.schema)

    monkeypatch.setattr(online, "steer_in_place", spy_steer)
    topic = Topic(spark, feed.source, schemas.ENRICHED_FEATURES, PARQUET)
    topic.publish(make_df(spark, schemas.ENRICHED_FEATURES, rows), 0)
    score.start_scorer(spark, feed, at.scores_topic, at.models).awaitTermination()
    published_df = Topic(spark, at.scores_topic, score.SCORE_MESSAGES).read()
    score_cols = (
        "msg_id",
        "tree_score",
        "deviation_score",
        "anomaly_score",
        "threshold_used",
        "is_anomaly",
    )
    assert_rows_equal(
        published_df.select(*score_cols), by_hand.expected_online_flags(rows)
    )
    assert n_processed.value == len(rows)


@pytest.mark.parametrize("start", [score.start_scorer, score.start_saved_model_scorer])
def test_running_scorer_loads_promoted_model(spark, tmp_path, at, start):
    rows = generate_payments_by_arrival(60)
    store = ModelStore(spark, at.models)
    live_feed = Feed(str(tmp_path / "source"), at.restart("scorer"), interval_seconds=0)
    source_topic = Topic(spark, live_feed.source, schemas.ENRICHED_FEATURES)
    promoted_df = fit_models(make_df(spark, schemas.ENRICHED_FEATURES, rows), F.lit(5))
    query = start(spark, live_feed, at.scores_topic, at.models)
    try:
        source_topic.publish(make_df(spark, schemas.ENRICHED_FEATURES, rows[:20]), 0)
        query.processAllAvailable()
        store.add(promoted_df.withColumn("saved_at", F.timestamp_seconds(F.lit(0))))
        source_topic.publish(make_df(spark, schemas.ENRICHED_FEATURES, rows[20:]), 1)
        query.processAllAvailable()
    finally:
        query.stop()
    published_df = Topic(spark, at.scores_topic, score.SCORE_MESSAGES).read()
    assert Counter(
        to_sorted_tuples(published_df.selectExpr("model_version", "tree_score > 0"))
    ) == {(1, False): 20, (5, True): 40}
    assert store.newest().version == 5


def test_merchant_thresholds_match_reference(spark, feed, play, at, block_rows):
    block_rows(500)
    rows = generate_payments_by_arrival(3_500)
    play(
        schemas.ANOMALY_SCORES,
        rows,
        [3, 2_900],
        lambda: score.start_merchant_thresholds(spark, feed, at.scores),
    )
    expected = [
        (row["msg_id"], segment, *step)
        for segment, segment_rows in by_hand.group_rows(rows, by_hand.segment).items()
        for row, step in zip(
            segment_rows,
            by_hand.thresholds(row["anomaly_score"] for row in segment_rows),
        )
    ]
    assert_rows_equal(
        Topic(spark, at.scores, score.SEGMENT_FLAGS, PARQUET).read(), expected
    )


def test_drift_watcher_matches_reference(spark, feed, play, at):
    rows = generate_payments_by_arrival(1_200)
    last_minute = rows[-1]["arrived_at"] + 90 * SECOND
    rows += [
        rows[0] | {"msg_id": -n, "arrived_at": last_minute, "amount": 9e4}
        for n in range(1, 9)
    ]
    output_paths = at.drift, at.drift_topic, at.triggers_topic
    play(
        schemas.ANOMALY_SCORES,
        rows,
        [640, 642],
        lambda: drift.start_drift_watcher(spark, feed, *output_paths),
    )
    for _ in range(2):
        drift.finish_drift_watcher(spark, feed, *output_paths)

    expected = by_hand.expected_drift_reports(rows, "arrived_at")
    assert ("amount", -1) in [report[:2] for report in expected]
    drift_df = drift_table(spark, at.drift).read()
    assert_rows_equal(
        drift_df.select("feature", "msg_id", "ts", "drift_type", "detector"), expected
    )
    assert Topic(spark, at.drift_topic, schemas.DRIFT_EVENTS).read().count() == len(
        expected
    )
    trigger_times = set(
        by_hand.expected_period_starts(sorted(report[2] for report in expected), 300)
    )
    assert_rows_equal(
        Topic(spark, at.triggers_topic, schemas.RETRAINING_TRIGGERS)
        .read()
        .select("ts"),
        zip(trigger_times),
    )
    minutes_df = spark.read.option("recursiveFileLookup", "true").parquet(
        f"{feed.restart}/minutes"
    )
    assert (
        minutes_df.count()
        == minutes_df.select("feature", "minute").distinct().count()
        > 20
    )
    assert spark.read.parquet(f"{feed.restart}/snapshots/step-4").count() == 3


def test_drift_watcher_reads_window_state_once_per_minute_without_checkpointing_it(
    spark, feed, at, monkeypatch
):
    baseline = [{"t": 6 * n, "amount": 100.0 + n % 7} for n in range(1_000)]
    shifted = [{"t": 6_000 + n / 2, "amount": 900.0 + n % 7} for n in range(130)]
    rows = events(*baseline, *shifted)
    topic = Topic(spark, feed.source, schemas.ANOMALY_SCORES, PARQUET)
    original_merged = LiveTable.merged
    original_checkpoint = type(topic.read()).checkpoint
    reads = []
    checkpoint_sizes = []

    def spy_checkpoint(df):
        checkpointed_df = original_checkpoint(df)
        if "is_kept" in checkpointed_df.columns:
            checkpoint_sizes.append(checkpointed_df.count())
        return checkpointed_df

    monkeypatch.setattr(
        LiveTable,
        "merged",
        lambda table: reads.append(len(checkpoint_sizes)) or original_merged(table),
    )
    monkeypatch.setattr(type(topic.read()), "checkpoint", spy_checkpoint)
    output_paths = at.drift, at.drift_topic, at.triggers_topic
    for batch_id, (start, end) in enumerate(
        [(0, 1_010), (1_010, 1_050), (1_050, 1_100), (1_100, 1_130)]
    ):
        topic.publish(make_df(spark, schemas.ANOMALY_SCORES, rows[start:end]), batch_id)
        drift.start_drift_watcher(spark, feed, *output_paths).awaitTermination()
    drift.finish_drift_watcher(spark, feed, *output_paths)

    expected = by_hand.expected_drift_reports(to_records(topic.read()), "arrived_at")
    assert "amount" in [report[0] for report in expected]
    drift_df = drift_table(spark, at.drift).read()
    assert_rows_equal(
        drift_df.select("feature", "msg_id", "ts", "drift_type", "detector"), expected
    )
    assert (
        reads == [3, 4]
        and checkpoint_sizes[0] == 303
        and max(checkpoint_sizes[1:]) <= 12
    )


def test_retrainer_matches_reference(spark, feed, play, at, tmp_path):
    rows = history(1_000)
    cutoffs = [100, 600, 600, 1_000]
    paths = (
        stored(tmp_path, schemas.SCORED_EVENTS, rows),
        at.models,
        at.promotions,
        at.retraining_runs,
    )
    triggers = make_retrain_triggers(rows, cutoffs)
    play(
        schemas.RETRAINING_TRIGGERS,
        triggers,
        [1, 3],
        lambda: retrain.start_retrainer(spark, feed, *paths),
    )

    expected = by_hand.retraining_runs(rows, cutoffs)
    assert_rows_equal(
        spark.read.parquet(f"{at.retraining_runs}/*").select(*by_hand.RUN_COLUMNS),
        expected,
    )
    versions = range(1, expected[-1][-1] + 1)
    assert to_sorted_tuples(ModelStore(spark, at.models).read(), "version") == list(
        zip(versions)
    )
    promotions = to_sorted_tuples(
        promotion_log_table(spark, at.promotions).read(), "version", "trigger_reason"
    )
    assert promotions == [(version, "unknown") for version in versions]


def test_alert_router_recovers_from_failure_between_output_and_state_writes(
    spark, feed, play, at, monkeypatch
):
    rows = generate_payments_by_arrival(1_200)
    original_save = Snapshots.save

    def fail_once(store, step, **state):
        if step == 2:
            monkeypatch.undo()
            raise OSError("stopped for the test")
        original_save(store, step, **state)

    def start_query():
        return alerts.start_alert_router(
            spark, feed, at.alerts, at.outbox, at.alert_tallies, "MEDIUM"
        )

    monkeypatch.setattr(Snapshots, "save", fail_once)
    with pytest.raises(StreamingQueryException):
        play(schemas.ANOMALY_SCORES, rows, [700, 900], start_query)
    start_query().awaitTermination()

    expected_alerts = by_hand.expected_alerts(rows, "arrived_at")
    assert_rows_equal(
        alerts_table(spark, at.alerts).read().select("msg_id", "severity"),
        expected_alerts,
    )
    notifications_df = (
        Topic(spark, at.outbox, schemas.NOTIFICATIONS).read().select("severity")
    )
    assert_rows_equal(
        notifications_df,
        [(severity,) for _, severity in expected_alerts if severity != "LOW"],
    )
    n_flagged = sum(row["is_anomaly"] is True for row in rows)
    assert to_sorted_tuples(
        spark.read.parquet(at.alert_tallies).selectExpr("sum(n_fired + n_suppressed)")
    ) == [(n_flagged,)]


def test_forwarder_publishes_only_anomalies(spark, feed, play, at):
    rows = generate_payments_by_arrival(500)
    play(
        schemas.ANOMALY_SCORES,
        rows,
        [300, 400],
        lambda: alerts.start_forwarder(spark, feed, at.anomalies_topic),
    )
    expected = [
        row | dict.fromkeys(non_finite_fields(row)) for row in rows if row["is_anomaly"]
    ]
    forwarded_df = Topic(spark, at.anomalies_topic, alerts.FORWARDED_ANOMALIES).read()
    assert_rows_equal(
        forwarded_df.drop("value"), make_df(spark, alerts.FORWARDED_ANOMALIES, expected)
    )


def test_archiver_deduplicates_by_event_id(spark, feed, play, at, tmp_path):
    rows = generate_payments_by_arrival(500)
    existing_rows = events(*[{"t": -9e5, "event_id": "event-77"}] * 2)
    store_history_days(
        spark, stored(tmp_path, schemas.SCORED_EVENTS, existing_rows), at.history
    )
    output_paths = at.history, at.scores_without_id
    play(
        schemas.ANOMALY_SCORES,
        rows,
        [200, 400],
        lambda: archive.start_archiver(spark, feed, *output_paths),
    )

    rows_by_event_id = by_hand.group_rows(rows, lambda row: row["event_id"])
    inserted = {
        group[0]["msg_id"]: group[0]
        for event_id, group in rows_by_event_id.items()
        if event_id not in (None, "event-77")
    }
    history_df = history_table(spark, at.history).read()
    assert_rows_equal(history_df.select("msg_id"), zip([None, None, *inserted]))
    for row in to_records(history_df.filter("msg_id IS NOT NULL")):
        assert json.loads(row["features_json"]) == by_hand.vector(
            inserted[row["msg_id"]]
        )
    assert spark.read.parquet(at.scores_without_id).count() == len(
        rows_by_event_id[None]
    )


def test_archiver_deduplicates_old_events_without_reading_history_files(
    spark, feed, at, tmp_path
):
    store_history_days(
        spark, stored(tmp_path, schemas.SCORED_EVENTS, events({"t": -9e5})), at.history
    )
    topic = Topic(spark, feed.source, schemas.ANOMALY_SCORES, PARQUET)
    rows = events({}, {}, {"t": 9e5})
    topic.publish(make_df(spark, schemas.ANOMALY_SCORES, rows[1:2]), 0)
    archive.start_archiver(
        spark, feed, at.history, at.scores_without_id
    ).awaitTermination()

    original_contents = {
        file: file.read_bytes()
        for file in Path(at.history).glob("event_date=*/*.parquet")
    }
    for file in original_contents:
        file.write_bytes(b"spoilt for the test, so that opening it fails")
    later_rows = [
        row | {"ts": at_second(9e5), "arrived_at": at_second(9e5)} for row in rows
    ]
    topic.publish(make_df(spark, schemas.ANOMALY_SCORES, later_rows), 1)
    archive.start_archiver(
        spark, feed, at.history, at.scores_without_id
    ).awaitTermination()
    for file, content in original_contents.items():
        file.write_bytes(content)
    assert to_sorted_tuples(history_table(spark, at.history).read(), "event_id") == [
        ("event-1",),
        ("event-2",),
        ("event-3",),
    ]


def test_archiver_does_not_read_target_partition_after_clean_shutdown(spark, feed, at):
    topic = Topic(spark, feed.source, schemas.ANOMALY_SCORES, PARQUET)
    rows = events({}, {"event_id": "event-1"}, {})
    topic.publish(make_df(spark, schemas.ANOMALY_SCORES, rows[:1]), 0)
    archive.start_archiver(
        spark, feed, at.history, at.scores_without_id
    ).awaitTermination()

    (file,) = Path(at.history).glob("event_date=*/*.parquet")
    original_content = file.read_bytes()
    file.write_bytes(b"spoilt for the test, so that opening it fails")
    topic.publish(make_df(spark, schemas.ANOMALY_SCORES, rows[1:]), 1)
    archive.start_archiver(
        spark, feed, at.history, at.scores_without_id
    ).awaitTermination()
    file.write_bytes(original_content)
    assert to_sorted_tuples(history_table(spark, at.history).read(), "msg_id") == [
        (1,),
        (3,),
    ]


def test_archiver_writes_edge_case_ids_once_after_failure_before_state_save(
    spark, feed, at, tmp_path, monkeypatch
):
    existing_rows = events(
        {"event_id": "old"},
        {"event_id": "twice"},
        {"event_id": "twice"},
        {"event_id": None},
    )
    store_history_days(
        spark, stored(tmp_path, schemas.SCORED_EVENTS, existing_rows), at.history
    )
    rows = events(
        *(
            {"event_id": event_id}
            for event_id in ["old", "twice", None, None, "", "", "new", "New", "new"]
        )
    )
    Topic(spark, feed.source, schemas.ANOMALY_SCORES, PARQUET).publish(
        make_df(spark, schemas.ANOMALY_SCORES, rows), 0
    )

    def fail_once(*args, **state):
        monkeypatch.undo()
        raise OSError("stopped for the test")

    monkeypatch.setattr(Snapshots, "save", fail_once)
    with pytest.raises(StreamingQueryException):
        archive.start_archiver(
            spark, feed, at.history, at.scores_without_id
        ).awaitTermination()
    archive.start_archiver(
        spark, feed, at.history, at.scores_without_id
    ).awaitTermination()
    assert_rows_equal(
        history_table(spark, at.history).read().select("msg_id"),
        zip([None] * len(existing_rows) + [5, 7, 8]),
    )
    assert to_sorted_tuples(spark.read.parquet(at.scores_without_id), "msg_id") == [
        (3,),
        (4,),
    ]


def test_retrainer_blocks_until_scores_are_archived(spark, feed, at):
    rows = generate_payments_by_arrival(600)
    scores_feed = Feed(at.scores_topic, at.restart("archiver"), PARQUET, drain=True)
    Topic(spark, scores_feed.source, schemas.ANOMALY_SCORES, PARQUET).publish(
        make_df(spark, schemas.ANOMALY_SCORES, rows), 0
    )
    trigger_df = make_df(
        spark,
        schemas.RETRAINING_TRIGGERS,
        [{"msg_id": 1, "ts": rows[-1]["arrived_at"]}],
    )
    Topic(spark, feed.source, schemas.RETRAINING_TRIGGERS, PARQUET).publish(
        trigger_df, 0
    )
    retrainer_args = (
        feed,
        at.history,
        at.models,
        at.promotions,
        at.retraining_runs,
        scores_feed.restart,
    )

    query = retrain.start_retrainer(spark, *retrainer_args)
    assert not query.awaitTermination(2)
    query.stop()
    query = retrain.start_retrainer(spark, *retrainer_args)
    archive.start_archiver(
        spark, scores_feed, at.history, at.scores_without_id
    ).awaitTermination()
    assert query.awaitTermination(120)
    archived = to_sorted_tuples(history_table(spark, at.history).read(), "ts")
    n_samples = sum(ts <= rows[-1]["arrived_at"] for (ts,) in archived)
    assert to_sorted_tuples(
        spark.read.parquet(f"{at.retraining_runs}/*"), "n_samples"
    ) == [(n_samples,)]


@pytest.mark.parametrize(
    ("schema", "start", "in_one_batch", "count"),
    [
        (schemas.ALERTS, charts.start_alert_rates, alert_rates, "n_alerts"),
        (schemas.DRIFT_EVENTS, charts.start_drift_increase, drift_increase, "n_events"),
    ],
)
def test_five_minute_charts_include_arbitrarily_late_rows(
    spark, feed, play, tmp_path, schema, start, in_one_batch, count
):
    rows = events(
        *({"t": second} for second in (9_000, 10, -20, 10, 8_990, 5)),
        severity="LOW",
        drift_type="data",
    )
    table_path = str(tmp_path / "chart")
    play(schema, rows, [2, 4], lambda: start(spark, feed, table_path))
    expected_df = in_one_batch(make_df(spark, schema, rows)).filter(F.col(count) > 0)
    chart_df = charts.read_chart(spark, in_one_batch.__name__, table_path)
    assert_rows_equal(
        chart_df.filter(F.unix_micros("tick") <= at_second(9_000)).select(
            expected_df.columns
        ),
        expected_df,
    )
    assert to_sorted_tuples(chart_df.agg(F.sum(count))) == [(20 * len(rows),)]


def test_throughput_counts_both_streams_regardless_of_lag(spark, feed, play, tmp_path):
    rows = generate_payments_by_arrival(120)
    table_path = str(tmp_path / "chart")
    payments_path = str(tmp_path / "payments")
    limited_feed = replace(feed, max_messages=100)
    limited_feed.output(spark, payments_path, schemas.RAW_TRANSACTIONS).publish(
        make_df(spark, schemas.RAW_TRANSACTIONS, rows), 0
    )
    limited_feed.output(spark, feed.source, schemas.ANOMALY_SCORES)
    play(
        schemas.ANOMALY_SCORES,
        rows,
        [40, 80],
        lambda: charts.start_throughput(spark, limited_feed, table_path, payments_path),
    )
    sent, scored = (
        Counter(tick for row in rows for tick in tick_times(row[time_col]))
        for time_col in ("ts", "arrived_at")
    )
    expected = [
        (tick, sent[tick], scored[tick], sent[tick] / 60, scored[tick] / 60)
        for tick in sent | scored
    ]
    assert_rows_equal(charts.read_chart(spark, "throughput", table_path), expected)


def test_counters_preserve_totals_and_alert_cooldowns_across_restarts(
    spark, feed, play, tmp_path
):
    rows = events(
        {"t": 0},
        {"t": 1, "is_anomaly": False},
        {"t": 59},
        {"t": 60},
        is_anomaly=True,
        anomaly_score=0.99,
    )
    table_path, *topic_paths = (
        str(tmp_path / name)
        for name in ("totals", "sent", "enriched", "drift", "triggers", "log")
    )
    drift_df = make_df(
        spark,
        schemas.DRIFT_EVENTS,
        events({"feature": "amount"}, {"feature": "other"}, drift_type="data"),
    )
    Topic(spark, topic_paths[2], schemas.DRIFT_EVENTS, PARQUET).publish(drift_df, 0)
    play(
        schemas.ANOMALY_SCORES,
        rows,
        [2, 3],
        lambda: counters.start_counters(spark, feed, table_path, *topic_paths),
    )
    totals = to_sorted_tuples(counters.read_counters(spark, table_path))
    assert len(totals) == 15
    assert [total for total in totals if total[2]] == [
        ("alerts_deduplicated", "", 1),
        ("alerts_fired", "CRITICAL", 2),
        ("anomalies_detected", "", 3),
        ("drift_events", "data/amount", 1),
        ("events_processed", "", 4),
    ]


def test_counters_include_exact_duplicates_and_messages_with_missing_fields(
    spark, feed, play, tmp_path
):
    flagged = events(
        {"user_id": None},
        {"user_id": 0, "anomaly_score": NAN},
        {"anomaly_score": 0.9},
        is_anomaly=True,
    )
    unflagged = events({"t": 5, "is_anomaly": None}, {"t": 6, "is_anomaly": False})
    table_path, *topic_paths = (
        str(tmp_path / name)
        for name in ("totals", "sent", "enriched", "drift", "triggers", "log")
    )
    for topic_path, schema in [
        (topic_paths[2], schemas.DRIFT_EVENTS),
        (topic_paths[4], schemas.MODEL_VERSIONS),
    ]:
        Topic(spark, topic_path, schema).publish(make_df(spark, schema, [{}, {}]), 0)
    rows = flagged * 3 + unflagged * 2
    play(
        schemas.ANOMALY_SCORES,
        rows,
        [0, 9],
        lambda: counters.start_counters(spark, feed, table_path, *topic_paths),
    )
    assert [
        total
        for total in to_sorted_tuples(counters.read_counters(spark, table_path))
        if total[2]
    ] == [
        ("alerts_deduplicated", "", 7),
        ("alerts_fired", "HIGH", 1),
        ("alerts_fired", "LOW", 1),
        ("anomalies_detected", "", 9),
        ("events_processed", "", 13),
        ("model_promotions", "", 2),
    ]


def test_counters_materialize_only_anomalies_and_per_topic_counts(
    spark, feed, tmp_path, monkeypatch
):
    rows = generate_payments_by_arrival(200)
    original_freeze = runner.freeze
    materialized_dfs = []
    table_path, *topic_paths = (
        str(tmp_path / name)
        for name in ("totals", "sent", "enriched", "drift", "triggers", "log")
    )
    for topic_path, schema in [
        (feed.source, schemas.ANOMALY_SCORES),
        (topic_paths[0], schemas.RAW_TRANSACTIONS),
    ]:
        Topic(spark, topic_path, schema, PARQUET).publish(
            make_df(spark, schema, rows), 0
        )
    monkeypatch.setattr(
        runner,
        "freeze",
        lambda df: materialized_dfs.append(original_freeze(df)) or materialized_dfs[-1],
    )
    counters.start_counters(spark, feed, table_path, *topic_paths).awaitTermination()
    assert [df.count() for df in materialized_dfs] == [
        sum(row["is_anomaly"] is True for row in rows) + 2
    ]
    totals = dict(
        to_sorted_tuples(counters.read_counters(spark, table_path), "counter", "total")
    )
    assert totals["events_produced"] == totals["events_processed"] == len(rows)


def tick_times(ts: int) -> list[int]:
    first_tick = -(-ts // (15 * SECOND))
    return [(first_tick + offset) * 15 * SECOND for offset in range(4)]


def test_anomaly_rates_accept_rows_within_allowed_lateness_without_window_state(
    spark, feed, play, tmp_path
):
    rows = generate_payments_by_arrival(700)
    table_path = str(tmp_path / "rates")
    late_rows_path = str(tmp_path / "late")
    play(
        schemas.ANOMALY_SCORES,
        rows,
        [250, 500],
        lambda: charts.start_anomaly_rates(spark, feed, table_path, late_rows_path),
    )

    accepted_rows = [
        row for row in rows if row["arrived_at"] - row["ts"] <= 600 * SECOND
    ]
    expected = Counter(tick for row in accepted_rows for tick in tick_times(row["ts"]))
    assert_rows_equal(
        charts.read_chart(spark, "anomaly_rates", table_path).select(
            "tick", "n_events"
        ),
        expected.items(),
    )
    assert (
        spark.read.parquet(f"{late_rows_path}/*").count()
        == len(rows) - len(accepted_rows)
        > 0
    )
    assert [path.name for path in Path(feed.restart).iterdir()] == ["progress"]
    assert not Path(feed.restart, "progress", "state").exists()


def test_score_heatmap_has_cumulative_counts_per_tick(spark, feed, play, tmp_path):
    rows = generate_payments_by_arrival(300)
    table_path = str(tmp_path / "heatmap")
    play(
        schemas.ANOMALY_SCORES,
        rows,
        [100, 200],
        lambda: charts.start_score_heatmap(spark, feed, table_path),
    )
    low_score_rows = [
        row
        for row in rows
        if row["anomaly_score"] == by_hand.clean(row["anomaly_score"]) <= 0.3
    ]
    heatmap_df = charts.read_chart(spark, "heatmap", table_path)
    cells_df = heatmap_df.filter("le = '0.3' AND n_cumulative > 0").select(
        "tick", "n_cumulative"
    )
    assert_rows_equal(
        cells_df,
        Counter(
            tick for row in low_score_rows for tick in tick_times(row["arrived_at"])
        ).items(),
    )


def test_score_histogram_accumulates_across_batches(spark, feed, play, tmp_path):
    rows = events(*({"anomaly_score": score} for score in (0.1, NAN, 0.15, 0.2, 7.0)))
    table_path = str(tmp_path / "buckets")
    play(
        schemas.ANOMALY_SCORES,
        rows,
        [2, 3],
        lambda: charts.start_score_histogram(spark, feed, table_path),
    )
    non_empty_buckets_df = charts.read_chart(spark, "histogram", table_path).filter(
        "n_bucket > 0"
    )
    assert_rows_equal(
        non_empty_buckets_df, [(0, "0.1", 1, 1), (0, "0.2", 3, 2), (0, "+Inf", 4, 1)]
    )


def test_out_of_order_reading_does_not_overwrite_newer_gauge(
    spark, feed, play, tmp_path
):
    readings = [("a", 5, 1.0), ("b", 5, 2.0), ("a", 4, 9.0), ("b", 6, NAN)]
    readings += [("c", 1, None), ("n_total", 1, 1.0), ("a", 5, 1.0)]
    samples = (
        {"metric": metric, "t": second, "reading": reading}
        for metric, second, reading in readings
    )
    table_path = str(tmp_path / "gauges")
    rows = events(*samples, instance_name="scorer-1", label_set="")
    play(
        schemas.METRIC_SAMPLES,
        rows,
        [2, 4],
        lambda: charts.start_gauges(spark, feed, table_path),
    )
    assert_rows_equal(
        charts.read_chart(spark, "gauges", table_path).select(
            "metric", "reading", "read_at", "is_stale"
        ),
        [
            ("a", 1.0, at_second(5), False),
            ("b", 2.0, at_second(5), True),
            ("c", None, None, True),
        ],
    )


def test_gauge_batch_does_not_rewrite_files_of_unchanged_instances(
    spark, feed, tmp_path
):
    topic = Topic(spark, feed.source, schemas.METRIC_SAMPLES, PARQUET)
    table_path = tmp_path / "gauges"

    def run_batch_and_list_files(batch_id, instance_ids):
        samples = (
            {"instance_name": f"scorer-{i}", "metric": metric}
            for i in instance_ids
            for metric in "abcdef"
        )
        rows = events(
            *(
                sample | {"t": batch_id, "reading": float(batch_id)}
                for sample in samples
            ),
            label_set="",
        )
        topic.publish(make_df(spark, schemas.METRIC_SAMPLES, rows), batch_id)
        charts.start_gauges(spark, feed, str(table_path)).awaitTermination()
        return set(map(str, table_path.rglob("*.parquet")))

    initial_files = run_batch_and_list_files(0, range(10))
    added_df = spark.read.parquet(*run_batch_and_list_files(1, [3]) - initial_files)
    assert (
        to_sorted_tuples(added_df.select("instance_name", "latest.reading"))
        == [("scorer-3", 1.0)] * 6
    )
    assert charts.read_chart(spark, "gauges", str(table_path)).count() == 60
