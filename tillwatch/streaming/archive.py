"""Streaming service that archives scored events to the history table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
)
from tillwatch.jobs.appender import IdempotentAppender
from tillwatch.jobs.compaction import (
    COMPACTION_MIN_FILES,
    compact_fragmented_partitions,
)
from tillwatch.operators.history import to_history_rows, filter_unseen_events
from tillwatch.schemas import ANOMALY_SCORES
from tillwatch.session import freeze, run_concurrently
from tillwatch.sources.tables import Table, history_table
from tillwatch.sources.topics import PARQUET, Topic
from tillwatch.streaming.runner import Feed
from tillwatch.streaming.totals import LifetimeTotals

_DELIVERY_COUNTS = LifetimeTotals("event_id", {"n_deliveries": "1L"})


def start_archiver(
    spark: SparkSession,
    feed: Feed,
    history: str,
    quarantine: str,
    compact_from_files: int = COMPACTION_MIN_FILES,
) -> StreamingQuery:
    """Append the score stream to the history table, deduplicating by event ID. Events without an ID are quarantined.

    Deduplication state is seeded from the table on the first start and never expires. Redeliveries are therefore
    detected however late they arrive, and a batch reads the table only if an earlier run may have written part of it.

    Once per hour of arrival time, earlier date partitions with at least ``compact_from_files`` new files are compacted;
    0 disables compaction. It runs between appends, so the table still has a single writer.
    """
    table = history_table(spark, history)
    quarantine_appender = IdempotentAppender(
        Table(spark, quarantine, ANOMALY_SCORES), ["msg_id"], compact_from_files
    )
    stored_ids = Topic(
        spark, f"{feed.restart}/stored_ids", {"event_id": "string"}, PARQUET
    )
    stored_ids.location.create_once(
        lambda staging: table.read().select("event_id").write.parquet(staging.uri)
    )
    state = feed.state(spark)
    last_started_batch = max(
        batch_id
        for batch_id in (feed.last_taken(spark), state.latest().step)
        if batch_id is not None
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        scores_df, prior_counts_df = _DELIVERY_COUNTS.separate(batch_df)
        (max_arrival,), new_df = run_concurrently(
            spark,
            scores_df.agg(F.unix_micros(F.max("arrived_at"))).first,
            lambda: freeze(
                filter_unseen_events(
                    scores_df, prior_counts_df.filter("n_deliveries > 0"), narrowed=True
                )
            ),
        )
        if max_arrival is None:
            return
        history_df = to_history_rows(new_df.filter("event_id IS NOT NULL"))
        run_concurrently(
            spark,
            lambda: quarantine_appender.add(new_df.filter("event_id IS NULL")),
            lambda: (
                table.insert_new(history_df, ["event_id"])
                if batch_id <= last_started_batch
                else table.append(history_df)
            ),
        )
        prev_arrival = state.latest(before=batch_id).values().get("archived_until")
        state.save(batch_id, values={"archived_until": max_arrival})
        if (
            compact_from_files
            and prev_arrival is not None
            and max_arrival // (SECONDS_PER_HOUR * MICROS_PER_SECOND)
            > prev_arrival // (SECONDS_PER_HOUR * MICROS_PER_SECOND)
        ):
            compact_fragmented_partitions(
                table,
                max_arrival // (SECONDS_PER_DAY * MICROS_PER_SECOND),
                compact_from_files,
            )

    stream_df = _DELIVERY_COUNTS.beside(
        feed.stream(spark, ANOMALY_SCORES, shares=2), stored_ids.stream()
    )
    # Nearly all IDs are delivered only once. They have no duplicates to drop, so their counts are filtered out.
    return feed.start(
        _DELIVERY_COUNTS.only_above(stream_df, "n_deliveries", 1),
        process_batch,
        "update",
    )


def has_archived(
    spark: SparkSession, checkpoint_path: str, arrival_micros: int
) -> bool:
    """Return whether the archiver using this checkpoint has stored scores up to an arrival time (epoch microseconds)."""
    progress = Feed(source="", restart=checkpoint_path).state(spark).latest().values()
    return bool(progress) and progress["archived_until"] >= arrival_micros
