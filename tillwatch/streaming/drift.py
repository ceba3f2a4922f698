"""Streaming drift detection service.

Micro-batches use even step numbers in the state and output topics. The following odd step is reserved for the
end-of-input flush.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.clock import (
    SECONDS_PER_MINUTE,
    timestamp_literal,
    period_start,
)
from tillwatch.jobs.drift import DriftOutputs
from tillwatch.operators.drift import (
    MINUTE_BUCKETS_SCHEMA,
    MONITORED_FEATURES,
    DriftMonitor,
)
from tillwatch.schemas import (
    ANOMALY_SCORES,
    DRIFT_EVENTS,
    ENVELOPE,
    RETRAINING_TRIGGERS,
)
from tillwatch.session import run_concurrently
from tillwatch.sources.inputs import empty_dataframe
from tillwatch.sources.live_tables import AggregateSpec, LiveTable
from tillwatch.streaming.runner import Feed

_KEY_SCHEMA = {"feature": "string", "minute": "timestamp", "step": "bigint"}
_VALUE_SCHEMA = {
    name: dtype
    for name, dtype in MINUTE_BUCKETS_SCHEMA.items()
    if name not in _KEY_SCHEMA
}
TESTED_MINUTES = AggregateSpec(_KEY_SCHEMA, maxima=_VALUE_SCHEMA)

# A minute that receives more rows after an end-of-input flush has two buckets. Their last rows break the tie.
_POSITION_SQL = "array(unix_micros(minute), unix_micros(last.ts), last.msg_id)"


class _DriftStateStore:
    """Runs the drift monitor one step at a time and persists its state.

    Tested minute buckets are written once. Snapshots hold the open minute and the bounds of each feature's window.
    The windows are read only by steps that close a minute, and are never rewritten.
    """

    def __init__(self, spark: SparkSession, feed: Feed, outputs: DriftOutputs):
        self.state = feed.state(spark)
        self._outputs = outputs
        self._tested = LiveTable(spark, f"{feed.restart}/minutes", TESTED_MINUTES)

    def take(self, step: int, scores: DataFrame) -> None:
        if (self.state.latest().step or 0) > step:
            # Skip a batch that is retried after the end-of-input flush has already run.
            return
        snapshot = self.state.latest(before=step)
        state_values = snapshot.values()
        buckets = snapshot.rows(MINUTE_BUCKETS_SCHEMA)
        window_starts = state_values.pop("oldest", {})
        window_ends = state_values.pop("newest", {})
        is_flush = step % 2 == 1
        if window_starts and (is_flush or _spans_multiple_minutes(scores, buckets)):
            in_range = (F.col("step") < step) & (
                F.col("minute") >= timestamp_literal(min(window_starts.values())[0])
            )
            stored_buckets = self._tested.merged().filter(in_range).drop("step")
            buckets = buckets.unionByName(
                stored_buckets.filter(_position_predicate(">=", window_starts))
            )
        result = DriftMonitor(buckets, **state_values).watch(
            scores, "arrived_at", is_flush, news_only=True
        )
        monitor = result.watcher
        tested = monitor.minutes.filter("is_tested")
        bounds, *_ = run_concurrently(
            scores.sparkSession,
            tested.groupBy("feature")
            .agg(F.expr(f"min({_POSITION_SQL})"), F.expr(f"max({_POSITION_SQL})"))
            .collect,
            lambda: self._tested.add(
                tested.filter(_position_predicate(">", window_ends)).withColumn(
                    "step", F.lit(step)
                ),
                step,
            ),
            lambda: self._outputs.write(result, step),
        )
        state_values = {"errors": monitor.errors, "last_trigger": monitor.last_trigger}
        state_values["oldest"] = window_starts | {
            feature: start for feature, start, _ in bounds
        }
        state_values["newest"] = window_ends | {
            feature: end for feature, _, end in bounds
        }
        self.state.save(step, monitor.minutes.filter("NOT is_tested"), state_values)


def _spans_multiple_minutes(scores: DataFrame, open_buckets: DataFrame) -> bool:
    """Return whether the scores and open buckets span multiple minutes, in which case only the latest stays open."""
    minutes = open_buckets.select("minute").union(
        scores.select(period_start("arrived_at", SECONDS_PER_MINUTE))
    )
    return bool(minutes.agg(F.min("minute") < F.max("minute")).first()[0])


def _position_predicate(comparison_op: str, positions: dict[str, list[int]]) -> str:
    """Build a SQL predicate comparing a bucket's position with its feature's bound; true if there is no bound."""
    bounds = (
        (feature, ", ".join(f"{part}L" for part in position))
        for feature, position in positions.items()
    )
    conditions = (
        f"(feature != '{feature}' OR {_POSITION_SQL} {comparison_op} array({bound}))"
        for feature, bound in bounds
    )
    return " AND ".join(["true", *conditions])


def start_drift_watcher(
    spark: SparkSession, feed: Feed, table: str, reports: str, triggers: str
) -> StreamingQuery:
    """Run the four drift detectors on incoming scores, store and publish drift events, and emit retraining triggers."""
    feed.output(spark, reports, DRIFT_EVENTS)
    feed.output(spark, triggers, RETRAINING_TRIGGERS)
    state_store = _DriftStateStore(
        spark, feed, DriftOutputs(spark, table, reports, triggers)
    )
    scores = feed.stream(
        spark,
        ANOMALY_SCORES,
        [*ENVELOPE, *MONITORED_FEATURES, "is_anomaly", "anomaly_label"],
    )
    return feed.start(scores, lambda df, batch_id: state_store.take(2 * batch_id, df))


def finish_drift_watcher(
    spark: SparkSession, feed: Feed, table: str, reports: str, triggers: str
) -> None:
    """Flush the last open minute and test it for drift. Call after the input has ended and the query has stopped."""
    state_store = _DriftStateStore(
        spark, feed, DriftOutputs(spark, table, reports, triggers)
    )
    last_step = state_store.state.latest().step
    if last_step is not None and last_step % 2 == 0:
        state_store.take(last_step + 1, empty_dataframe(spark, ANOMALY_SCORES))
