"""End-to-end tests for the event pipeline, the closed retraining loop, the streaming services and the CLI."""

import inspect
import threading
import time

import pytest

from tests import by_hand
from tests.builders import (
    to_raw_messages,
    make_df,
    history,
    stored,
    generate_payments,
    make_retrain_triggers,
)
from tests.compare import assert_rows_equal, to_records, to_sorted_tuples
from tillwatch import cli
from tillwatch.jobs.event_path import alert_on_transactions, replay_closed_loop
from tillwatch.operators.charts import compute_duration_quantiles
from tillwatch.operators.enrichment import round_features, enrich
from tillwatch.operators.online import OnlineScorer
from tillwatch.plans import get_queries
from tillwatch.schemas import (
    EVENT_ORDER,
    INPUT_TABLES,
    RAW_MESSAGES,
    RAW_TRANSACTIONS,
    RETRAINING_TRIGGERS,
)
from tillwatch.sources.model_store import ModelStore, promotion_log_table
from tillwatch.sources.tables import alerts_table, history_table
from tillwatch.sources.topics import PARQUET, Topic
from tillwatch.streaming.charts import read_chart
from tillwatch.streaming.counters import read_counters
from tillwatch.streaming.system import live_dashboard, run_services, written_counts
from tillwatch.streaming.timings import read_timings


def test_event_pipeline_runs_all_stages_and_is_idempotent(spark, tmp_path, at, capsys):
    rows = generate_payments(900)
    source_path = stored(tmp_path, RAW_TRANSACTIONS, rows)
    for _ in range(2):
        result_df = alert_on_transactions(spark, source_path, at.root)

    enriched_rows = by_hand.in_order(
        to_records(round_features(enrich(make_df(spark, RAW_TRANSACTIONS, rows))))
    )
    score_cols = (
        "msg_id",
        "tree_score",
        "deviation_score",
        "anomaly_score",
        "threshold_used",
        "is_anomaly",
    )
    assert_rows_equal(
        result_df.select(*score_cols), by_hand.expected_online_flags(enriched_rows)
    )
    expected_alerts = by_hand.expected_alerts(to_records(result_df), "ts")
    assert_rows_equal(
        result_df.filter("fired").select("msg_id", "severity"), expected_alerts
    )
    assert_rows_equal(
        alerts_table(spark, at.alerts).read().select("msg_id", "severity"),
        expected_alerts,
    )
    assert history_table(spark, at.history).read().count() == len(enriched_rows)
    assert to_sorted_tuples(
        ModelStore(spark, at.models).read(), "version", "amount_n"
    ) == [(1, len(enriched_rows))]
    result_df.explain()
    assert "Join" not in capsys.readouterr().out


def test_scores_are_unchanged_after_losing_shuffle_files_and_cached_blocks(
    spark, block_rows, monkeypatch
):
    block_rows(300)
    payments_df = make_df(spark, RAW_TRANSACTIONS, generate_payments(900))
    spark_env = spark.sparkContext._jsc.sc().env()

    def compute_scores() -> list[tuple]:
        scored_df, _ = OnlineScorer().score(enrich(payments_df), EVENT_ORDER)
        return to_sorted_tuples(
            scored_df, "msg_id", "amount_zscore", "anomaly_score", "threshold_used"
        )

    def with_executor_loss(action):
        def wrapper(df):
            result = action(df)
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
                spark_env.blockManager().removeRdd(rdd_id)
            return result

        return wrapper

    expected = compute_scores()
    for name in ("checkpoint", "collect", "count"):
        monkeypatch.setattr(
            type(payments_df),
            name,
            with_executor_loss(getattr(type(payments_df), name)),
        )
    assert_rows_equal(compute_scores(), expected)


def test_closed_loop_matches_sequential_reference_with_promotions(spark, tmp_path, at):
    # Increase amounts in steps so that each champion model quickly becomes stale.
    rows = generate_payments(2_600, seconds_apart=3)
    drifting_rows = [
        row | {"amount": by_hand.clean(row["amount"]) + 1_500 * (n // 600)}
        for n, row in enumerate(rows)
    ]
    source_path = stored(tmp_path, RAW_TRANSACTIONS, drifting_rows)
    scored_rows = to_records(
        replay_closed_loop(spark, source_path, str(tmp_path / "no-models"), at.root)
    )
    logged_promotions = to_sorted_tuples(
        promotion_log_table(spark, at.promotions).read(), "trained_at", "version"
    )

    expected = by_hand.closed_loop(
        by_hand.in_order(to_records(spark.read.parquet(at.features)))
    )
    assert_rows_equal(
        [
            (row["msg_id"], row["model_version"], row["anomaly_score"])
            for row in scored_rows
        ],
        expected,
        1.1e-6,
    )
    assert len({row["model_version"] for row in scored_rows}) > 2
    promotions = {
        (row["ts"], row["active_version"])
        for row in scored_rows
        if row["retraining_status"] == "promoted"
    }
    assert promotions == set(logged_promotions)

    drift_reports = by_hand.expected_drift_reports(scored_rows, "ts")
    assert sum(row["n_drift_reports"] for row in scored_rows) == len(drift_reports)
    trigger_times = set(
        by_hand.expected_period_starts(
            sorted(report[2] for report in drift_reports), 300
        )
    )
    assert {
        row["ts"] for row in scored_rows if row["retraining_status"]
    } == trigger_times


def test_replay_query_applies_each_promotion_within_500_events(spark, data_dir):
    rows = by_hand.in_order(
        to_records(get_queries()["closed_loop_replay"](spark, data_dir))
    )
    promotions = [
        (row["ts"], row["active_version"])
        for row in rows
        if row["retraining_status"] == "promoted"
    ]
    for start in range(0, len(rows), 500):
        expected_version = max(
            [
                rows[0]["model_version"],
                *(version for ts, version in promotions if ts < rows[start]["ts"]),
            ]
        )
        assert {row["model_version"] for row in rows[start : start + 500]} == {
            expected_version
        }
    assert len({row["model_version"] for row in rows}) > len(rows) / 1_000


def test_backlog_query_drains_messages_in_order_in_full_batches(spark, tmp_path):
    rows = to_raw_messages(by_hand.in_order(generate_payments(250), "arrived_at"))
    stored(tmp_path, RAW_MESSAGES, rows, "raw_messages")
    expected = [(*row.values(), index // 100 + 1) for index, row in enumerate(rows)]
    assert_rows_equal(
        get_queries()["drain_backlog_stream"](spark, str(tmp_path)), expected
    )


def test_timings_query_counts_each_message_event_and_training_run_once(spark, tmp_path):
    rows = generate_payments(60)
    history_rows = history(600)
    tables = {
        "raw_messages": to_raw_messages(rows),
        "enriched_features": rows,
        "scored_events": history_rows,
        "retraining_triggers": make_retrain_triggers(history_rows, [499, 500, 600]),
        "saved_models": [],
    }
    for name, table_rows in tables.items():
        stored(tmp_path, INPUT_TABLES[name], table_rows, name)
    totals_df = get_queries()["service_timings_stream"](spark, str(tmp_path)).filter(
        "le = '+Inf' AND sum_s > 0"
    )
    expected = {
        "enrich": len(by_hand.filter_decodable(rows)),
        "infer": len(rows),
        "retrain": 2,
    }
    assert_rows_equal(
        totals_df.select("stage", "n_cumulative", "n_observed"),
        [(stage, n, n) for stage, n in expected.items()],
    )


def test_all_services_run_continuously_then_drain_after_restart(spark, tmp_path, at):
    rows = by_hand.in_order(generate_payments(1_500), "arrived_at")
    source_topic = Topic(spark, str(tmp_path / "raw"), RAW_MESSAGES, PARQUET)
    source_topic.publish(make_df(spark, RAW_MESSAGES, to_raw_messages(rows[:800])), 0)

    services_thread = threading.Thread(
        target=run_services, args=(spark, source_topic.location.uri, at.root)
    )
    services_thread.start()
    deadline = time.monotonic() + 120
    while not Topic(spark, at.triggers_topic, RETRAINING_TRIGGERS).has(0):
        assert services_thread.is_alive() and time.monotonic() < deadline
        time.sleep(0.2)
    spark.streams.active[0].stop()
    services_thread.join()
    assert not spark.streams.active

    source_topic.publish(make_df(spark, RAW_MESSAGES, to_raw_messages(rows[800:])), 1)
    (counts,) = run_services(
        spark, source_topic.location.uri, at.root, drain=True, input_ended=True
    ).collect()

    valid_rows = by_hand.filter_decodable(rows)
    assert (counts.n_enriched, counts.n_scored, counts.n_rejected) == (
        len(valid_rows),
        len(valid_rows),
        len(rows) - len(valid_rows),
    )
    assert counts.n_archived == len({row["event_id"] for row in valid_rows} - {None})
    assert (
        0 < counts.n_alerts <= counts.n_alerts + counts.n_suppressed == counts.n_flagged
    )
    assert (
        0
        < counts.n_promotions
        <= counts.n_runs
        == counts.n_triggers
        <= counts.n_drift_events
    )
    assert counts.final_version == 1 + counts.n_promotions
    assert written_counts(spark, at.root).collect() == [counts]
    n_timings = dict(
        to_sorted_tuples(
            read_timings(spark, at.timings)
            .filter("duration_s > 0")
            .groupBy("stage")
            .count()
        )
    )
    assert (
        n_timings["enrich"] == n_timings["infer"] == counts.n_scored
        and counts.n_promotions <= n_timings["retrain"] <= counts.n_runs
    )
    assert {
        stage
        for (stage,) in to_sorted_tuples(
            compute_duration_quantiles(read_timings(spark, at.timings)), "stage"
        )
    } == set(n_timings)
    panels = dict(to_sorted_tuples(live_dashboard(spark, at.root), "panel", "reading"))
    assert (panels["anomalies_detected"], panels["drift_events"]) == (
        counts.n_flagged,
        counts.n_drift_events,
    )
    assert dict(
        to_sorted_tuples(
            read_counters(spark, at.live("counters")).groupBy("counter").sum("total")
        )
    ) == {
        "events_produced": len(rows),
        "events_enriched": counts.n_enriched,
        "events_processed": counts.n_scored,
        "anomalies_detected": counts.n_flagged,
        "alerts_fired": counts.n_alerts,
        "alerts_deduplicated": counts.n_suppressed,
        "drift_events": counts.n_drift_events,
        "retraining_runs": counts.n_runs,
        "model_promotions": counts.n_promotions,
    }
    chart_totals = {
        "throughput": 4 * counts.n_scored,
        "alert_rates": 20 * counts.n_alerts,
        "drift_increase": 20 * counts.n_drift_events,
    }
    assert {
        name: read_chart(spark, name, at.live(name)).groupBy().sum().first()[0]
        for name in chart_totals
    } == chart_totals


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_cli_command_prints_help(command, capsys):
    with pytest.raises(SystemExit):
        cli.main([command, "--help"])
    assert inspect.getdoc(cli.COMMANDS[command]).split()[0] in capsys.readouterr().out


def test_cli_runs_queries_jobs_and_services(spark, tmp_path, at, capsys):
    cli.main(["queries"])
    assert len(capsys.readouterr().out.splitlines()) == len(get_queries())

    rows = [row | {"arrived_at": row["ts"]} for row in generate_payments(100)]
    source_path = stored(tmp_path, RAW_TRANSACTIONS, rows, "raw_transactions")
    result_path = str(tmp_path / "result")
    cli.main(
        [
            "query",
            "--name",
            "phase_transitions",
            "--data",
            str(tmp_path),
            "--output",
            result_path,
        ]
    )
    cli.main(
        ["announce-phases", "--source", source_path, "--transitions", at.phases_topic]
    )
    topic_path = str(tmp_path / "topic")
    sink_path = str(tmp_path / "live")
    Topic(spark, topic_path, RAW_TRANSACTIONS).publish(spark.read.parquet(source_path))
    cli.main(
        [
            "stream-phases",
            "--source",
            topic_path,
            "--restart",
            at.restart("phases"),
            "--output",
            sink_path,
            "--drain",
        ]
    )

    assert_rows_equal(
        spark.read.text(f"{sink_path}/*"), spark.read.text(f"{at.phases_topic}/*")
    )
    assert (
        spark.read.text(f"{sink_path}/*").count()
        == spark.read.parquet(result_path).count()
        > 0
    )
