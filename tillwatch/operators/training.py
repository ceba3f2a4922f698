"""Retraining: fit a challenger on recent history and promote it if it does no worse than the champion in a shadow test."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    timestamp_literal,
    period_start,
    utc_date,
)
from tillwatch.functions.features import feature_vector, with_stored_features
from tillwatch.models.ensemble import Model
from tillwatch.models.forest import FEATURES, WINDOW_ROWS, as_matrix, seeded_forest
from tillwatch.operators.contests import (
    INSUFFICIENT_DATA,
    MIN_TRAINING_ROWS,
    evaluate_challengers,
    unpack_shadow_samples,
)
from tillwatch.ordering.newest import RecentRows
from tillwatch.schemas import EVENT_ORDER, MODEL, NODES_TYPE, SCORED_EVENTS, Schema
from tillwatch.session import freeze, ship_package
from tillwatch.sources.tables import DAY_COLUMN

# Number of most recent rows used to train a challenger and to shadow-test it.
TRAINING_ROWS = 50_000
SHADOW_ROWS = 200

RUN_OUTCOMES_SCHEMA: Schema = {
    "msg_id": "bigint",
    "ts": "timestamp",
    "reason": "string",
    "n_samples": "bigint",
    "status": "string",
    "old_accuracy": "double",
    "new_accuracy": "double",
    "active_version": "bigint",
}
RETRAINING_RUNS_SCHEMA = RUN_OUTCOMES_SCHEMA | MODEL

# The amount is the first feature.
_AMOUNT_FEATURE_SQL = "features[0]"
_EPOCH, _END_OF_TIME = date(1970, 1, 1), 2**63 - 2
_SAMPLE_STRUCT_SQL = "struct(recency, coalesce(anomaly_label, 0) AS label, features)"


def _build_latest_request(spark: SparkSession) -> DataFrame:
    return spark.range(1).select(timestamp_literal(_END_OF_TIME).alias("as_of"))


def _prune_history(history: DataFrame, requests: DataFrame, depth: int) -> DataFrame:
    """Drop rows that no request needs, using filters that can be pushed down to the scan.

    A history partitioned by day is counted one partition at a time, backwards from the oldest request, so files in
    unneeded partitions are never opened. Any other history is counted per hour in a single pass over its timestamps.
    Rows with a null timestamp are treated as the oldest.
    """
    min_as_of, max_as_of = requests.agg(
        F.unix_micros(F.min("as_of")), F.unix_micros(F.max("as_of"))
    ).first()
    if min_as_of is None:
        return history.limit(0)
    prior_rows = history.filter(F.col("ts") <= timestamp_literal(min_as_of))
    days = _list_partition_dates(history)
    history = history.filter(
        (F.col("ts") <= timestamp_literal(max_as_of)) | F.col("ts").isNull()
    )
    if days:
        filter_col = F.col(DAY_COLUMN)
        history = history.filter(
            filter_col <= utc_date(f"timestamp_micros({max_as_of}L)")
        )
        starts = (
            F.lit(day)
            for day in reversed(days)
            if (day - _EPOCH).days * SECONDS_PER_DAY * MICROS_PER_SECOND <= min_as_of
        )
        counts = (
            (start, prior_rows.filter(filter_col == start).count()) for start in starts
        )
    else:
        filter_col = F.col("ts")
        hourly_counts = prior_rows.groupBy(
            F.unix_micros(period_start("ts", SECONDS_PER_HOUR)).alias("hour")
        ).count()
        counts = (
            (timestamp_literal(hour), n_rows)
            for hour, n_rows in hourly_counts.orderBy(F.desc("hour")).head(depth)
        )
    for start, n_rows in counts:
        depth -= n_rows
        if depth <= 0:
            return history.filter(filter_col >= start)
    return history


def _list_partition_dates(history: DataFrame) -> list[date]:
    """Return the history's sorted partition dates, parsed from its input file paths."""
    paths = " ".join(history.inputFiles()) if DAY_COLUMN in history.columns else ""
    return sorted(
        map(
            date.fromisoformat,
            set(re.findall(rf"/{DAY_COLUMN}=([1-9]\d{{3}}-\d\d-\d\d)/", paths)),
        )
    )


def _build_training_windows(
    history: DataFrame,
    requests: DataFrame,
    depth: int,
    features: Sequence[str] = FEATURES,
) -> RecentRows:
    """Select the latest ``depth`` rows per request. All other columns break timestamp ties, so runs are deterministic."""

    def to_samples(df: DataFrame) -> DataFrame:
        return with_stored_features(df, features).drop(
            *SCORED_EVENTS.keys() - {"ts", "event_id", "anomaly_label"}
        )

    pruned = _prune_history(history, requests, depth).selectExpr(*SCORED_EVENTS)
    return RecentRows(pruned, list(SCORED_EVENTS), requests, depth, to_samples)


def get_latest_samples(history: DataFrame, limit: int = TRAINING_ROWS) -> DataFrame:
    """Return the latest history rows with their ``recency``, ``features`` and ``used_fallback``."""
    recent = _build_training_windows(
        history, _build_latest_request(history.sparkSession), limit
    )
    return recent.rows().drop("as_of")


def _compute_amount_moments(recent: RecentRows, skipped: int) -> DataFrame:
    """Return every request with the mean and standard deviation of its training amounts, or nulls if too few rows."""
    moments = (
        recent.rows()
        .filter(F.col("recency") > skipped)
        .groupBy("msg_id")
        .agg(
            F.count("*").alias("amount_n"),
            F.expr(f"avg({_AMOUNT_FEATURE_SQL}) AS amount_mean"),
            F.expr(f"stddev_samp({_AMOUNT_FEATURE_SQL}) AS amount_std"),
        )
    )
    return recent.requests.join(
        moments.filter(F.col("amount_n") + skipped >= MIN_TRAINING_ROWS),
        "msg_id",
        "left",
    )


def compute_moments_by_trigger(
    history: DataFrame, triggers: DataFrame, depth: int = TRAINING_ROWS
) -> DataFrame:
    """Fit the deviation model (amount mean and standard deviation) on the history as of each trigger."""
    recent = _build_training_windows(
        history, triggers.selectExpr("msg_id", "ts AS as_of"), depth, ["amount"]
    )
    status_sql = f"if(n_samples < {MIN_TRAINING_ROWS}, '{INSUFFICIENT_DATA}', 'trained') AS status"
    return _compute_amount_moments(recent, 0).selectExpr(
        "msg_id", "n_samples", status_sql, "amount_mean", "amount_std"
    )


def _fit_nodes(windows: Column) -> Column:
    """Fit the seeded forest's node masses to each array of feature vectors and return the nodes."""

    @F.arrow_udf(NODES_TYPE)
    def fit(vectors: pa.Array) -> pa.Array:
        forests = [
            seeded_forest().fitted(as_matrix(window.values)).to_nodes()
            for window in vectors
        ]
        return pa.ListArray.from_arrays(
            np.cumsum([0, *map(len, forests)]), pa.concat_arrays(forests)
        )

    return fit(windows)


def retrain(
    history: DataFrame,
    triggers: DataFrame,
    active_model: Model | None,
    holdout: bool = False,
    depth: int = TRAINING_ROWS,
) -> DataFrame:
    """Retrain once per trigger in ``msg_id`` order, testing each challenger against the model active after earlier runs.

    A challenger is trained on the history up to its trigger's time, oldest row first, so its trees reflect the last
    full window. All challengers are fitted in parallel. With ``holdout``, shadow test rows are excluded from training.
    """
    recent = _build_training_windows(history, _requests(triggers), depth)
    return _run_challengers(recent, active_model, skipped=SHADOW_ROWS if holdout else 0)


def _requests(triggers: DataFrame) -> DataFrame:
    return triggers.selectExpr(
        "msg_id", "ts AS as_of", "coalesce(reason, 'unknown') AS reason"
    )


def _run_challengers(
    recent: RecentRows, active_model: Model | None, skipped: int = 0
) -> DataFrame:
    ship_package(recent.requests.sparkSession)
    samples = (
        recent.rows(skipped + 2 * WINDOW_ROWS)
        .groupBy("msg_id")
        .agg(F.expr(f"sort_array(collect_list({_SAMPLE_STRUCT_SQL})) AS samples"))
    )
    window_sql = f"coalesce(slice(samples.features, {skipped + 1} + int(amount_n % {WINDOW_ROWS}), {WINDOW_ROWS}), array())"
    challengers = freeze(
        _compute_amount_moments(recent, skipped)
        .join(samples, "msg_id", "left")
        .withColumns(
            {
                "nodes": _fit_nodes(F.expr(window_sql)),
                "samples": F.slice("samples", 1, SHADOW_ROWS),
            }
        )
        .selectExpr("*", "msg_id AS turn", "bigint(NULL) AS version")
    )
    return (
        challengers.join(evaluate_challengers(challengers, active_model), "turn")
        .withColumns(
            {
                "ts": F.col("as_of"),
                "old_accuracy": F.col("old_correct") / SHADOW_ROWS,
                "new_accuracy": F.col("new_correct") / SHADOW_ROWS,
            }
        )
        .selectExpr(*RETRAINING_RUNS_SCHEMA)
    )


def replay_promotions(events: DataFrame, models: DataFrame) -> DataFrame:
    """Evaluate each saved model against the champion at the time, using the events just before it was saved."""
    initial_row = models.orderBy("version").limit(1).toArrow()
    initial_model = Model.from_row(initial_row, 0) if len(initial_row) else None
    later_models = models.filter(
        F.col("version") > (initial_model and initial_model.version)
    )
    features_df = events.select(
        *EVENT_ORDER, "anomaly_label", feature_vector().alias("features")
    )
    recent = RecentRows(
        features_df,
        EVENT_ORDER,
        later_models.selectExpr("version", "saved_at AS as_of"),
        MIN_TRAINING_ROWS,
    )
    samples = (
        recent.rows(SHADOW_ROWS)
        .groupBy("version")
        .agg(F.expr(f"collect_list({_SAMPLE_STRUCT_SQL}) AS samples"))
    )
    challengers = later_models.join(recent.requests, "version").join(
        samples, "version", "left"
    )
    return evaluate_challengers(
        freeze(challengers.withColumn("turn", F.col("version"))), initial_model
    ).selectExpr(
        "turn AS version", "champion_version", "old_correct", "new_correct", "status"
    )


def shadow_test_models(history: DataFrame, models: DataFrame) -> DataFrame:
    """Compute each model's accuracy on the latest 200 rows and whether it matches or beats the highest version's."""
    ship_package(history.sparkSession)
    latest_samples = (
        get_latest_samples(history, SHADOW_ROWS)
        .selectExpr(f"{_SAMPLE_STRUCT_SQL} AS sample")
        .toArrow()
    )
    features, labels = unpack_shadow_samples(latest_samples["sample"].combine_chunks())

    def evaluate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_correct = [
                Model.from_row(batch, index).n_correct(features, labels)
                for index in range(len(batch))
            ]
            yield pa.record_batch({"version": batch["version"], "n_correct": n_correct})

    results = freeze(
        models.mapInArrow(evaluate_batches, "version bigint, n_correct bigint")
    )
    return results.select(
        "version",
        F.lit(len(features)).cast("bigint").alias("n_rows"),
        "n_correct",
        F.expr(f"try_divide(n_correct, {len(features)}) AS accuracy"),
        (
            F.col("n_correct") >= results.agg(F.max_by("n_correct", "version")).scalar()
        ).alias("would_promote"),
    )
