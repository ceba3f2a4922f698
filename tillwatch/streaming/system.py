"""Run the full streaming pipeline, with services connected by topics under one root directory."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillwatch import schemas
from tillwatch.functions.severity import DEFAULT_MIN_NOTIFY_SEVERITY
from tillwatch.jobs.ingest import rejected_messages_table
from tillwatch.models.ensemble import FIRST_VERSION, FIXED_THRESHOLD
from tillwatch.operators.training import RUN_OUTCOMES_SCHEMA
from tillwatch.sources.layout import Layout
from tillwatch.sources.model_store import ModelStore, promotion_log_table
from tillwatch.sources.tables import Table, alerts_table, drift_table, history_table
from tillwatch.sources.topics import JSON, MAX_MESSAGES, MAX_SHARES, PARQUET, Topic
from tillwatch.streaming import charts
from tillwatch.streaming.alerts import start_alert_router, start_forwarder
from tillwatch.streaming.archive import start_archiver
from tillwatch.streaming.counters import start_counters
from tillwatch.streaming.dashboard import read_panels, start_dashboard
from tillwatch.streaming.drift import finish_drift_watcher, start_drift_watcher
from tillwatch.streaming.enrich import start_enricher
from tillwatch.streaming.intake import needs_intake, start_folder_intake
from tillwatch.streaming.retrain import start_retrainer
from tillwatch.streaming.runner import Feed
from tillwatch.streaming.score import start_scorer

Services = dict[Callable[..., StreamingQuery], tuple]
"""Maps each service's start function to the positional arguments that follow the SparkSession."""


def run_services(
    spark: SparkSession,
    source: str,
    root: str,
    source_format: str = PARQUET,
    drain: bool = False,
    input_ended: bool = False,
    start_threshold: float = FIXED_THRESHOLD,
    least_severity: str = DEFAULT_MIN_NOTIFY_SEVERITY,
    max_messages: int = MAX_MESSAGES,
    unmonitored: bool = False,
    max_intake_bytes: int = 0,
) -> DataFrame:
    """Run all services on raw messages until one terminates or fails, then stop the rest.

    If the source is a plain directory or a topic with segments over the size limit, it goes through the intake service
    first. Counters, the dashboard and charts are also updated unless ``unmonitored`` is set, in which case a later run
    backfills them. With ``drain``, the services process all available input stage by stage and then stop; also setting
    ``input_ended`` runs drift detection on the final minute. Returns the counts of the outputs written under ``root``.
    """
    layout = Layout(root)
    limits = {"max_messages": max_messages, "max_intake_bytes": max_intake_bytes}

    def make_feed(service: str, topic: str, topic_format: str = JSON) -> Feed:
        return Feed(topic, layout.restart(service), topic_format, drain, **limits)

    stages: list[Services] = []
    if needs_intake(
        spark, make_feed("enricher", source), layout.restart("intake"), MAX_SHARES
    ):
        stages.append(
            {
                start_folder_intake: (
                    make_feed("intake", source, source_format),
                    layout.intake_topic,
                )
            }
        )
        source = layout.intake_topic

    enricher_args = (
        make_feed("enricher", source),
        layout.enriched_topic,
        layout.rejected_messages,
        "",
        layout.timings,
    )
    scorer_args = (
        make_feed("scorer", layout.enriched_topic),
        layout.scores_topic,
        layout.models,
        start_threshold,
        layout.timings,
    )
    watcher_args = (
        make_feed("watcher", layout.scores_topic),
        layout.drift,
        layout.drift_topic,
        layout.triggers_topic,
    )
    router_args = (
        make_feed("router", layout.scores_topic),
        layout.alerts,
        layout.outbox,
        layout.alert_tallies,
        least_severity,
        layout.alerts_topic,
    )
    archiver_args = (
        make_feed("archiver", layout.scores_topic),
        layout.history,
        layout.scores_without_id,
    )
    forwarder_args = make_feed("forwarder", layout.scores_topic), layout.anomalies_topic
    retrainer_args = (
        make_feed("retrainer", layout.triggers_topic),
        layout.history,
        layout.models,
        layout.promotions,
        layout.retraining_runs,
    )

    stages += [
        {start_enricher: enricher_args},
        {start_scorer: scorer_args},
        {
            start_drift_watcher: watcher_args,
            start_alert_router: router_args,
            start_archiver: archiver_args,
            start_forwarder: forwarder_args,
        },
        {
            start_retrainer: (
                *retrainer_args,
                layout.restart("archiver"),
                layout.timings,
                layout.promotions_topic,
            )
        },
    ]
    if not unmonitored:
        stages.append(_build_monitoring_services(layout, source, make_feed))
    if drain:
        for stage in stages:
            with _run_services(spark, stage) as queries:
                for query in queries:
                    query.awaitTermination()
            if input_ended and start_drift_watcher in stage:
                finish_drift_watcher(spark, *watcher_args)
    else:
        # Start producers before consumers so that every topic is declared before it is read.
        with _run_services(spark, reduce(or_, stages)) as queries:
            while not any(query.awaitTermination(timeout=1) for query in queries):
                continue
    return written_counts(spark, root)


def _build_monitoring_services(
    layout: Layout, source_topic: str, make_feed: Callable[[str, str], Feed]
) -> Services:
    def build_args(service: str, topic: str, *extra_args: str) -> tuple:
        return make_feed(service, topic), layout.live(service), *extra_args

    counter_topics = (
        source_topic,
        layout.enriched_topic,
        layout.drift_topic,
        layout.triggers_topic,
        layout.promotions_topic,
    )
    return {
        start_counters: build_args("counters", layout.scores_topic, *counter_topics),
        start_dashboard: build_args(
            "dashboard", layout.scores_topic, layout.drift_topic
        ),
        charts.start_anomaly_rates: build_args(
            "anomaly_rates", layout.scores_topic, layout.late_scores
        ),
        charts.start_throughput: build_args(
            "throughput", layout.scores_topic, layout.enriched_topic
        ),
        charts.start_score_heatmap: build_args("heatmap", layout.scores_topic),
        charts.start_score_histogram: build_args("histogram", layout.scores_topic),
        charts.start_alert_rates: build_args("alert_rates", layout.alerts_topic),
        charts.start_drift_increase: build_args("drift_increase", layout.drift_topic),
    }


@contextmanager
def _run_services(
    spark: SparkSession, services: Services
) -> Iterator[list[StreamingQuery]]:
    queries: list[StreamingQuery] = []
    try:
        for start_service, args in services.items():
            queries.append(start_service(spark, *args))
        yield queries
    finally:
        for query in queries:
            query.stop()


def written_counts(spark: SparkSession, root: str) -> DataFrame:
    """Return a single row of audit counts, computed directly from the services' outputs."""
    layout = Layout(root)
    scores_df = Topic(spark, layout.scores_topic, {"is_anomaly": "boolean"}).read()
    alert_counts_df = Table(spark, layout.alert_tallies, schemas.ALERT_COUNTS).read()
    metrics = {
        "n_rejected": (
            rejected_messages_table(spark, layout.rejected_messages).read(),
            "count(*)",
        ),
        "n_enriched": (
            Topic(spark, layout.enriched_topic, schemas.SOURCE_MESSAGE).read(),
            "count(*)",
        ),
        "n_scored": (scores_df, "count(*)"),
        "n_archived": (history_table(spark, layout.history).read(), "count(*)"),
        "n_flagged": (scores_df, "count_if(is_anomaly)"),
        "n_alerts": (alerts_table(spark, layout.alerts).read(), "count(*)"),
        "n_suppressed": (alert_counts_df, "coalesce(sum(n_suppressed), 0)"),
        "n_drift_events": (drift_table(spark, layout.drift).read(), "count(*)"),
        "n_triggers": (
            Topic(spark, layout.triggers_topic, schemas.RETRAINING_TRIGGERS).read(),
            "count(*)",
        ),
        "n_runs": (
            Topic(spark, layout.retraining_runs, RUN_OUTCOMES_SCHEMA, PARQUET).read(),
            "count(*)",
        ),
        "n_promotions": (
            promotion_log_table(spark, layout.promotions).read(),
            "count(*)",
        ),
        "final_version": (
            spark.range(1),
            f"{ModelStore(spark, layout.models).highest_version() or FIRST_VERSION}L",
        ),
    }
    return spark.range(1).select(
        *(
            df.selectExpr(sql).scalar().alias(name)
            for name, (df, sql) in metrics.items()
        )
    )


def live_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Return the latest dashboard metrics and their status colours under ``root``, without reading any messages."""
    return read_panels(spark, Layout(root).live("dashboard"))
