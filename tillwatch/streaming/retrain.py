"""Streaming model retraining service."""

from __future__ import annotations

import time
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch.jobs.retrain import (
    execute_runs,
    build_promotion_entries,
    record_promotions,
)
from tillwatch.operators.contests import INSUFFICIENT_DATA
from tillwatch.operators.training import RETRAINING_RUNS_SCHEMA, TRAINING_ROWS, retrain
from tillwatch.schemas import MODEL_VERSIONS, RETRAINING_TRIGGERS
from tillwatch.sources.model_store import ModelStore, promotion_log_table
from tillwatch.sources.tables import DAY_COLUMN, history_table
from tillwatch.sources.topics import PARQUET, Topic
from tillwatch.streaming.archive import has_archived
from tillwatch.streaming.runner import Feed
from tillwatch.streaming.timings import timed

_POLL_SECONDS = 0.25


def start_retrainer(
    spark: SparkSession,
    feed: Feed,
    history: str,
    models: str,
    log: str,
    runs: str,
    archiver_restart: str = "",
    timings: str = "",
    announcements: str = "",
) -> StreamingQuery:
    """Retrain once per trigger, evaluating each run against the model left active by the preceding runs.

    If an archiver is populating the history, pass its checkpoint directory as ``archiver_restart``: triggers then wait
    until scores up to their timestamp are archived. Each batch's decisions are written to ``runs`` before they are
    applied. After a restart they are reapplied rather than recomputed, so no trigger promotes twice. If ``timings`` is
    set, the duration of each run that trains a model is written to that table. If ``announcements`` is set, every
    promotion is published to that topic.
    """
    score_history = history_table(spark, history)
    store = ModelStore(spark, models)
    promotion_log = promotion_log_table(spark, log)
    decisions = Topic(
        spark, runs, RETRAINING_RUNS_SCHEMA | {"decided_at": "timestamp"}, PARQUET
    )
    promotions_topic = (
        feed.output(spark, announcements, MODEL_VERSIONS) if announcements else None
    )
    query = None

    def wait_for_archiver(until_micros: int) -> None:
        while not has_archived(spark, archiver_restart, until_micros):
            if query and not query.isActive:
                raise InterruptedError(
                    "Stopped while waiting for the archiver. The triggers run after the restart."
                )
            time.sleep(_POLL_SECONDS)

    def process_batch(triggers: DataFrame, batch_id: int) -> DataFrame:
        if not decisions.has(batch_id):
            min_ts_micros, max_ts_micros = triggers.agg(
                F.unix_micros(F.min("ts")), F.unix_micros(F.max("ts"))
            ).first()
            if archiver_restart:
                wait_for_archiver(max_ts_micros)
            run_results = score_history.read_steadily(
                lambda df: execute_runs(
                    retrain(df.drop(DAY_COLUMN), triggers, store.newest())
                ),
                partial(
                    score_history.read_back, TRAINING_ROWS, min_ts_micros, max_ts_micros
                ),
            )
            decisions.publish(run_results, batch_id)
        record_promotions(decisions.read(batch_id), store, promotion_log)
        if promotions_topic:
            promotions_topic.publish(
                build_promotion_entries(decisions.read(batch_id)), batch_id
            )
        return decisions.read(batch_id).filter(F.col("status") != INSUFFICIENT_DATA)

    query = feed.start(
        feed.stream(spark, RETRAINING_TRIGGERS),
        timed(process_batch, "retrain", timings),
    )
    return query
