"""Streaming queries that replay stored tables through the live services.

Each table is published in arrival order, in two batches. The service is stopped after the first batch and restarted
for the second, so the result also exercises recovery. Only the backlog query publishes its input all at once.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.severity import DEFAULT_MIN_NOTIFY_SEVERITY, meets_min_severity
from tillwatch.jobs.history import store_history_days
from tillwatch.jobs.retrain import import_models
from tillwatch.operators.charts import compute_duration_histograms
from tillwatch.operators.training import RUN_OUTCOMES_SCHEMA
from tillwatch.operators.users import LABELLED_PAYMENTS_SCHEMA
from tillwatch.operators.velocity import COUNTED_PAYMENTS_SCHEMA
from tillwatch.plans import create_temp_layout
from tillwatch.schemas import (
    INPUT_TABLES,
    PHASE_TRANSITIONS,
    RAW_MESSAGES,
    SCORED_EVENTS,
)
from tillwatch.session import run_concurrently
from tillwatch.sources.inputs import input_path, read_input
from tillwatch.sources.layout import Layout
from tillwatch.sources.live_tables import AggregateSpec, LiveTable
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
    score,
    system,
    traffic,
)
from tillwatch.streaming.dashboard import read_refreshes, start_dashboard
from tillwatch.streaming.replay import ARRIVAL_CLOCK, replay
from tillwatch.streaming.runner import Feed
from tillwatch.streaming.timings import read_timings

_N_BATCHES = 2

# Replay order for tables without an arrival timestamp. Alerts, drift events and timings are replayed out of
# order to simulate backfills.
_REPLAY_POSITIONS = {
    "retraining_triggers": "msg_id",
    "alerts": "hash(ts)",
    "drift_events": "hash(ts)",
    "stage_timings": "hash(ts)",
    "model_versions": "unix_micros(trained_at)",
    "metric_samples": "unix_micros(ts)",
}


def _replay_table(
    spark: SparkSession, data_dir: str, table: str, layout: Layout
) -> Iterator[Feed]:
    """Publish the table to its topic in batches, yielding the topic's feed after each batch."""
    feed = Feed(
        f"{layout.root}/topics/{table}", layout.restart(table), PARQUET, drain=True
    )
    order_expr = _REPLAY_POSITIONS.get(table, ARRIVAL_CLOCK)
    topic = Topic(
        spark,
        feed.source,
        INPUT_TABLES[table],
        PARQUET,
        order=[order_expr] if order_expr == "msg_id" else (),
    )
    return (
        feed
        for _ in replay(
            read_input(spark, data_dir, table), topic, _N_BATCHES, order_expr
        )
    )


def run_all_services_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run raw messages through the topic-linked services, from enrichment to retraining, and return output counts."""
    layout = create_temp_layout(spark, "services")
    for batch_no, feed in enumerate(
        _replay_table(spark, data_dir, "raw_messages", layout), start=1
    ):
        is_last = batch_no == _N_BATCHES
        counts = system.run_services(
            spark,
            feed.source,
            layout.root,
            drain=True,
            input_ended=is_last,
            unmonitored=True,
        )
    return counts


def drain_backlog_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain a backlog in about ten size-limited micro-batches and return each raw message with its batch number."""
    layout = create_temp_layout(spark, "catch-up")
    backlog = read_input(spark, data_dir, "raw_messages")
    batch_size = max(100, math.ceil(backlog.count() / 10))
    feed = Feed(
        layout.intake_topic,
        layout.restart("consumer"),
        drain=True,
        max_messages=batch_size,
    )
    feed.output(spark, feed.source, RAW_MESSAGES, PARQUET).publish(backlog, 0)
    output_topic = Topic(
        spark,
        f"{layout.root}/topics/delivered",
        RAW_MESSAGES | {"batch_no": "bigint"},
        PARQUET,
    )

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        output_topic.publish(
            batch_df.withColumn("batch_no", F.lit(batch_id + 1)), batch_id
        )

    feed.start(feed.stream(spark, RAW_MESSAGES), publish_batch).awaitTermination()
    return output_topic.read()


def service_timings_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return histograms of the processing times recorded by the streaming enricher, scorer and retrainer."""
    layout = create_temp_layout(spark, "timed")
    retrain_layout = create_temp_layout(spark, "timed-retraining")
    import_models(spark, input_path(data_dir, "saved_models"), retrain_layout.models)
    retrain_paths = (
        input_path(data_dir, "scored_events"),
        retrain_layout.models,
        layout.promotions,
        layout.retraining_runs,
    )

    def run_service(table: str, start_service: Callable, *paths: str) -> None:
        for feed in _replay_table(spark, data_dir, table, layout):
            start_service(
                spark, feed, *paths, timings=layout.timings
            ).awaitTermination()

    run_concurrently(
        spark,
        partial(
            run_service,
            "raw_messages",
            enrich.start_enricher,
            layout.enriched_topic,
            layout.rejected_messages,
        ),
        partial(
            run_service,
            "enriched_features",
            score.start_scorer,
            layout.scores_topic,
            layout.models,
        ),
        partial(
            run_service, "retraining_triggers", retrain.start_retrainer, *retrain_paths
        ),
    )
    return compute_duration_histograms(read_timings(spark, layout.timings))


def service_counters_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the services' incrementally aggregated lifetime counters, including fired and deduplicated alerts."""
    layout = create_temp_layout(spark, "counters")
    table_path = f"{layout.root}/tables/counters"
    other_tables = (
        "raw_transactions",
        "enriched_features",
        "drift_events",
        "retraining_triggers",
        "model_versions",
    )
    for score_feed, *feeds in zip(
        *(
            _replay_table(spark, data_dir, name, layout)
            for name in ("anomaly_scores", *other_tables)
        )
    ):
        counters.start_counters(
            spark, score_feed, table_path, *(feed.source for feed in feeds)
        ).awaitTermination()
    return counters.read_counters(spark, table_path)


def live_dashboard_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary metrics that the dashboard service stores for each 10-second refresh."""
    layout = create_temp_layout(spark, "dashboard")
    for score_feed, drift_feed in zip(
        *(
            _replay_table(spark, data_dir, name, layout)
            for name in ("anomaly_scores", "drift_events")
        )
    ):
        start_dashboard(
            spark, score_feed, layout.live("dashboard"), drift_feed.source
        ).awaitTermination()
    return read_refreshes(spark, layout.live("dashboard"))


def throughput_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live chart of payments produced versus scores processed per second, which reveals scoring lag."""
    layout = create_temp_layout(spark, "throughput")
    table_path = f"{layout.root}/tables/chart"
    feeds = (
        _replay_table(spark, data_dir, name, layout)
        for name in ("anomaly_scores", "raw_transactions")
    )
    for score_feed, payment_feed in zip(*feeds):
        charts.start_throughput(
            spark, score_feed, table_path, payment_feed.source
        ).awaitTermination()
    return LiveTable(spark, table_path, charts.THROUGHPUT).read()


def enrich_messages_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid message's features, computed by the enricher from the user's window at arrival time."""
    layout = create_temp_layout(spark, "enricher")
    for feed in _replay_table(spark, data_dir, "raw_messages", layout):
        enrich.start_enricher(
            spark,
            feed,
            layout.enriched_topic,
            layout.rejected_messages,
            layout.features,
        ).awaitTermination()
    return (
        Topic(spark, layout.features, enrich.EXACT_FEATURES, PARQUET)
        .read()
        .drop("is_high_risk_merchant", "is_odd_hour")
    )


def label_transactions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each incoming payment using the fraud rules, and include the per-user running average they depend on."""
    layout = create_temp_layout(spark, "labeller")
    for feed in _replay_table(spark, data_dir, "raw_transactions", layout):
        traffic.start_labeller(spark, feed, layout.features).awaitTermination()
    return Topic(spark, layout.features, LABELLED_PAYMENTS_SCHEMA, PARQUET).read()


def user_average_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each incoming amount with the user's running average."""
    return label_transactions_stream(spark, data_dir).drop("label_rule", "rule_label")


def user_velocity_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming per-user velocity counter, which resets lazily based on arrival time."""
    layout = create_temp_layout(spark, "velocity")
    for feed in _replay_table(spark, data_dir, "raw_transactions", layout):
        traffic.start_velocity_counter(spark, feed, layout.features).awaitTermination()
    return Topic(spark, layout.features, COUNTED_PAYMENTS_SCHEMA, PARQUET).read()


def phase_transitions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return phase transitions in arrival order. A late payment can briefly revert the phase."""
    layout = create_temp_layout(spark, "phases")
    for feed in _replay_table(spark, data_dir, "raw_transactions", layout):
        traffic.start_phase_announcer(
            spark, feed, layout.phases_topic
        ).awaitTermination()
    return (
        Topic(spark, layout.phases_topic, PHASE_TRANSITIONS)
        .read()
        .select(*PHASE_TRANSITIONS)
    )


def score_transactions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scores and anomaly flags published by the scoring service, which learns online."""
    layout = create_temp_layout(spark, "scorer")
    for feed in _replay_table(spark, data_dir, "enriched_features", layout):
        score.start_scorer(
            spark, feed, layout.scores_topic, layout.models
        ).awaitTermination()
    scores_df = Topic(spark, layout.scores_topic, score.SCORE_MESSAGES).read()
    return scores_df.select(
        "msg_id",
        "event_id",
        "tree_score",
        "deviation_score",
        "anomaly_score",
        "threshold_used",
        "is_anomaly",
    )


def model_hot_swap_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each event with the highest model version saved as of its arrival."""
    layout = create_temp_layout(spark, "hot-swap")
    models_path = input_path(data_dir, "saved_models")
    for feed in _replay_table(spark, data_dir, "enriched_features", layout):
        score.start_saved_model_scorer(
            spark, feed, layout.scores_topic, models_path
        ).awaitTermination()
    scores_df = Topic(spark, layout.scores_topic, score.SCORE_MESSAGES).read()
    return scores_df.select("msg_id", "model_version", "anomaly_score", "is_anomaly")


def merchant_thresholds_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each incoming score with the adaptive threshold of its merchant category."""
    layout = create_temp_layout(spark, "thresholds")
    for feed in _replay_table(spark, data_dir, "anomaly_scores", layout):
        score.start_merchant_thresholds(spark, feed, layout.scores).awaitTermination()
    return Topic(spark, layout.scores, score.SEGMENT_FLAGS, PARQUET).read()


def detect_drift_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drift events reported by the drift service, whose detectors process scores in arrival order."""
    layout = create_temp_layout(spark, "watcher")
    output_paths = layout.drift, layout.drift_topic, layout.triggers_topic
    for feed in _replay_table(spark, data_dir, "anomaly_scores", layout):
        drift.start_drift_watcher(spark, feed, *output_paths).awaitTermination()
    drift.finish_drift_watcher(spark, feed, *output_paths)
    drift_df = drift_table(spark, layout.drift).read()
    return drift_df.selectExpr(
        "feature", "msg_id", "ts AS arrived_at", "drift_type", "detector"
    )


def retrain_on_triggers_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the retraining service on a copy of the model store and return the outcome of each trigger."""
    layout = create_temp_layout(spark, "retrainer")
    history_path = input_path(data_dir, "scored_events")
    import_models(spark, input_path(data_dir, "saved_models"), layout.models)
    for feed in _replay_table(spark, data_dir, "retraining_triggers", layout):
        retrain.start_retrainer(
            spark,
            feed,
            history_path,
            layout.models,
            layout.promotions,
            layout.retraining_runs,
        ).awaitTermination()
    return (
        Topic(spark, layout.retraining_runs, RUN_OUTCOMES_SCHEMA, PARQUET)
        .read()
        .drop("ts")
    )


def route_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts fired by the alert service, with cooldowns measured in arrival time."""
    layout = create_temp_layout(spark, "router")
    for feed in _replay_table(spark, data_dir, "anomaly_scores", layout):
        alerts.start_alert_router(
            spark, feed, layout.alerts, layout.outbox, layout.alert_tallies
        ).awaitTermination()
    return (
        alerts_table(spark, layout.alerts)
        .read()
        .selectExpr(
            "msg_id",
            "ts AS fired_at",
            "event_id",
            "user_id",
            "anomaly_score",
            "severity",
            "amount",
            "phase",
        )
        .withColumn("notify", meets_min_severity(DEFAULT_MIN_NOTIFY_SEVERITY))
    )


def forward_anomalies_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON payload forwarded for each flagged event, along with its parsed fields."""
    layout = create_temp_layout(spark, "forwarder")
    for feed in _replay_table(spark, data_dir, "anomaly_scores", layout):
        alerts.start_forwarder(spark, feed, layout.anomalies_topic).awaitTermination()
    forwarded_df = Topic(
        spark, layout.anomalies_topic, alerts.FORWARDED_ANOMALIES
    ).read()
    return forwarded_df.selectExpr(
        "msg_id",
        "value AS payload",
        "event_id",
        "user_id",
        "ts",
        "amount",
        "merchant_category",
        "anomaly_score",
    )


def archive_scored_events_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the score stream to a copy of the history table and return the new, deduplicated events."""
    layout = create_temp_layout(spark, "archiver")
    store_history_days(spark, input_path(data_dir, "scored_events"), layout.history)
    for feed in _replay_table(spark, data_dir, "anomaly_scores", layout):
        archive.start_archiver(
            spark, feed, layout.history, layout.scores_without_id
        ).awaitTermination()
    new_events_df = (
        history_table(spark, layout.history).read().filter("msg_id IS NOT NULL")
    )
    return new_events_df.select(
        *dict.fromkeys(["event_id", "ts", "event_date", *SCORED_EVENTS])
    )


def _run_chart_service(
    spark: SparkSession,
    data_dir: str,
    source_table: str,
    start_service: Callable,
    spec: AggregateSpec,
) -> DataFrame:
    """Replay a source table through a chart service and return the resulting aggregate table."""
    layout = create_temp_layout(spark, "chart")
    table_path = f"{layout.root}/tables/chart"
    for feed in _replay_table(spark, data_dir, source_table, layout):
        start_service(spark, feed, table_path).awaitTermination()
    return LiveTable(spark, table_path, spec).read()


def anomaly_rate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live anomaly-rate chart by event time, excluding rows that arrived too late."""
    start_service = partial(
        charts.start_anomaly_rates, too_late=create_temp_layout(spark, "too-late").root
    )
    return _run_chart_service(
        spark, data_dir, "anomaly_scores", start_service, charts.ANOMALY_RATES
    )


def score_heatmap_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live score heatmap: the rate of incoming scores under each bucket bound over a trailing minute."""
    return _run_chart_service(
        spark,
        data_dir,
        "anomaly_scores",
        charts.start_score_heatmap,
        charts.HEATMAP_CELLS,
    )


def score_histogram_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incrementally updated lifetime score histogram for each model version."""
    return _run_chart_service(
        spark,
        data_dir,
        "anomaly_scores",
        charts.start_score_histogram,
        charts.SCORE_BUCKETS,
    )


def alert_rates_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live chart of alerts per severity over the last five minutes."""
    return _run_chart_service(
        spark, data_dir, "alerts", charts.start_alert_rates, charts.ALERT_RATES
    )


def drift_increase_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live chart of drift events per type and feature over the last five minutes."""
    return _run_chart_service(
        spark,
        data_dir,
        "drift_events",
        charts.start_drift_increase,
        charts.DRIFT_INCREASE,
    )


def duration_quantiles_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live chart of P50, P95 and P99 enrichment, inference and retraining durations."""
    return _run_chart_service(
        spark,
        data_dir,
        "stage_timings",
        charts.start_duration_quantiles,
        charts.DURATIONS,
    )


def latest_gauges_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value of each gauge, such as threshold, model version and phase, per instance."""
    return _run_chart_service(
        spark, data_dir, "metric_samples", charts.start_gauges, charts.GAUGES
    )
