"""Streaming feature enrichment service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch import schemas
from tillwatch.functions.clock import MICROS_PER_SECOND
from tillwatch.jobs.appender import IdempotentAppender
from tillwatch.jobs.ingest import decode_and_materialize, rejected_messages_table
from tillwatch.operators.arrival_windows import (
    PANE_SECONDS,
    WINDOW_ENTRIES_SCHEMA,
    enrich_arrivals,
    get_carryover_entries,
)
from tillwatch.operators.decoding import accepted, rejected
from tillwatch.operators.enrichment import round_features
from tillwatch.session import freeze, run_concurrently
from tillwatch.sources.panes import PaneStore
from tillwatch.sources.topics import PARQUET
from tillwatch.streaming.runner import Feed
from tillwatch.streaming.timings import timed

EXACT_FEATURES = {
    "msg_id": "bigint",
    "user_id": "bigint",
    "ts": "timestamp",
} | schemas.DERIVED_FEATURES


def start_enricher(
    spark: SparkSession,
    feed: Feed,
    output: str,
    quarantine: str,
    exact_output: str = "",
    timings: str = "",
) -> StreamingQuery:
    """Decode raw messages, maintain a 60-second window per user and publish enriched JSON messages.

    Published features are rounded to four decimal places. If ``exact_output`` is set, the unrounded features are also
    written there. If ``timings`` is set, a duration for each message is written to that table.
    """
    pane_store = PaneStore(spark, f"{feed.restart}/panes", WINDOW_ENTRIES_SCHEMA)
    quarantine_appender = IdempotentAppender(
        rejected_messages_table(spark, quarantine), ["msg_id"]
    )
    topic = feed.output(spark, output, schemas.ENRICHED_FEATURES)
    exact_topic = (
        feed.output(spark, exact_output, EXACT_FEATURES, PARQUET)
        if exact_output
        else None
    )

    def publish(enriched: DataFrame, batch_id: int) -> DataFrame:
        if exact_topic:
            exact_topic.publish(enriched, batch_id)
        topic.publish(round_features(enriched), batch_id)
        return enriched

    def save_window_state(
        entries: DataFrame,
        arrivals: DataFrame,
        batch_id: int,
        pane_times: dict[int, int],
    ) -> None:
        (now_micros,) = arrivals.agg(F.unix_micros(F.max("arrived_at"))).first()
        if now_micros is None:
            return
        active_panes = {
            pane: ts
            for pane, ts in pane_times.items()
            if now_micros - ts < PANE_SECONDS * MICROS_PER_SECOND
        }
        if expired_panes := sorted(pane_times.keys() - active_panes.keys()):
            entries = freeze(entries)
            entries = entries.union(
                get_carryover_entries(
                    pane_store.read(pane_times), entries, expired_panes, now_micros
                )
            )
        pane_store.add(entries, batch_id, active_panes | {batch_id: now_micros})

    def enrich(arrivals: DataFrame, batch_id: int) -> DataFrame:
        pane_times = pane_store.open_before(batch_id)
        enriched, entries = enrich_arrivals(
            arrivals, pane_store.read(pane_times) if pane_times else None
        )
        published, _ = run_concurrently(
            spark,
            lambda: publish(freeze(enriched), batch_id),
            lambda: save_window_state(entries, arrivals, batch_id, pane_times),
        )
        return published

    def process_batch(messages: DataFrame, batch_id: int) -> DataFrame:
        # Repartition to use all cores: parsing is the expensive step, and a batch may be a single segment.
        cores = spark.sparkContext.defaultParallelism
        decoded = decode_and_materialize(
            messages.repartition(cores)
            if messages.rdd.getNumPartitions() < cores
            else messages
        )
        enriched, _ = run_concurrently(
            spark,
            lambda: enrich(accepted(decoded), batch_id),
            lambda: quarantine_appender.add(rejected(decoded)),
        )
        return enriched

    return feed.start(
        feed.stream(spark, schemas.RAW_MESSAGES),
        timed(process_batch, "enrich", timings),
    )
