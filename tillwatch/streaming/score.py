"""Streaming services that score incoming events and flag anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.features import merchant_segment
from tillwatch.models.ensemble import FIXED_THRESHOLD
from tillwatch.operators.online import OnlineScorer
from tillwatch.operators.scoring import score_as_of_arrival
from tillwatch.operators.thresholds import adapt_thresholds
from tillwatch.ordering.folds import as_state, collect_final_states
from tillwatch.schemas import ANOMALY_SCORES, ARRIVAL_ORDER, ENRICHED_FEATURES, Schema
from tillwatch.session import freeze
from tillwatch.sources.model_store import ModelStore
from tillwatch.sources.topics import PARQUET
from tillwatch.streaming.runner import Feed
from tillwatch.streaming.timings import timed

SCORE_MESSAGES = ANOMALY_SCORES | {"tree_score": "double", "deviation_score": "double"}

SEGMENT_FLAGS: Schema = {
    "msg_id": "bigint",
    "segment": "string",
    "rolling_rate": "double",
    "threshold_used": "double",
    "is_anomaly": "boolean",
}


def start_scorer(
    spark: SparkSession,
    feed: Feed,
    output: str,
    models: str,
    start_threshold: float = FIXED_THRESHOLD,
    timings: str = "",
) -> StreamingQuery:
    """Score and flag each incoming event, update the online model, and publish the result as a JSON message.

    The online model is saved under its version after every batch. Before a batch, the scorer loads the store's active
    model if it has a higher version or the scorer has never run. If ``timings`` is set, a duration for each event is
    written to that table.
    """
    state = feed.state(spark)
    store = ModelStore(spark, models)
    topic = feed.output(spark, output, SCORE_MESSAGES)
    if state.latest().step is None:
        scorer = OnlineScorer.fresh(start_threshold)
        active_model = store.newest()
        state.save(
            -1, values=vars(scorer.adopt(active_model) if active_model else scorer)
        )

    def process_batch(events: DataFrame, batch_id: int) -> DataFrame:
        # Checkpoint a model swap as a separate step so that a retried batch reproduces the scores already published.
        swap_step = 2 * batch_id
        score_step = 2 * batch_id + 1
        snapshot = state.latest(before=score_step)
        scorer = OnlineScorer(**snapshot.values())
        if (
            store.highest_version(above=scorer.version) is not None
            and snapshot.step != swap_step
            and not topic.has(batch_id)
        ):
            scorer = scorer.adopt(store.newest())
            state.save(swap_step, values=vars(scorer))
        scored, scorer = scorer.score(events, ARRIVAL_ORDER, frozen=True)
        store.save(scorer.model(), scorer.clock)
        topic.publish(scored, batch_id)
        state.save(score_step, values=vars(scorer))
        return events

    return feed.start(
        feed.stream(spark, ENRICHED_FEATURES), timed(process_batch, "infer", timings)
    )


def start_saved_model_scorer(
    spark: SparkSession, feed: Feed, output: str, models: str
) -> StreamingQuery:
    """Score incoming events with saved models, switching to each higher version as it appears in the store."""
    store = ModelStore(spark, models)
    topic = feed.output(spark, output, SCORE_MESSAGES)
    return feed.start(
        feed.stream(spark, ENRICHED_FEATURES),
        lambda events, batch_id: topic.publish(
            freeze(score_as_of_arrival(events, store.read())), batch_id
        ),
    )


def start_merchant_thresholds(
    spark: SparkSession, feed: Feed, output: str
) -> StreamingQuery:
    """Flag incoming scores using an adaptive threshold per merchant category."""
    state = feed.state(spark)
    topic = feed.output(spark, output, SEGMENT_FLAGS, PARQUET)

    def process_batch(scores: DataFrame, batch_id: int) -> None:
        controllers = {
            (segment,): as_state(saved)
            for segment, saved in state.latest(before=batch_id).values().items()
        }
        flagged = freeze(
            adapt_thresholds(scores, ARRIVAL_ORDER, ["segment"], controllers)
        )
        topic.publish(flagged, batch_id)
        controllers |= collect_final_states(flagged, ARRIVAL_ORDER, ["segment"])
        state.save(
            batch_id,
            values={
                segment: controller for (segment,), controller in controllers.items()
            },
        )

    scores = feed.stream(
        spark, ANOMALY_SCORES, [*ARRIVAL_ORDER, "merchant_category", "anomaly_score"]
    )
    return feed.start(
        scores.select(
            *ARRIVAL_ORDER, merchant_segment().alias("segment"), "anomaly_score"
        ),
        process_batch,
    )
