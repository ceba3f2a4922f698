"""Detect data drift in features and concept drift in prediction errors, and trigger retraining."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwatch.functions.clock import SECONDS_PER_MINUTE, period_start, utc_date
from tillwatch.functions.numbers import finite_sql
from tillwatch.functions.risk import is_prediction_error
from tillwatch.models.adaptive_window import (
    CONFIDENCE,
    MIN_SUBWINDOW_ROWS,
    AdaptiveWindow,
    detect_bucket_drifts,
)
from tillwatch.models.error_rate import DRIFT, STABLE, ErrorRateDetector
from tillwatch.operators.enrichment import filter_known_users
from tillwatch.operators.window_search import (
    is_worth_sharing,
    detect_drifts_in_parallel,
)
from tillwatch.ordering.folds import (
    STATE_COLUMN,
    State,
    as_state,
    collect_final_states,
    fold_rows,
)
from tillwatch.ordering.periods import with_periods
from tillwatch.ordering.summaries import Moments
from tillwatch.schemas import EVENT_ORDER, Schema, to_ddl
from tillwatch.session import freeze, ship_package, run_concurrently

# Features monitored for data drift, and the minimum interval between retraining triggers.
MONITORED_FEATURES = ("amount", "amount_zscore", "anomaly_score")
COOLDOWN_SECONDS = 300

MINUTE_BUCKETS_SCHEMA: Schema = {
    "feature": "string",
    "minute": "timestamp",
    "n": "bigint",
    "mean": "double",
    "m2": "double",
    "last": "struct<ts timestamp, msg_id bigint>",
    "is_tested": "boolean",
}

_MOMENT_COLUMNS = ("n", "mean", "m2")
_WINDOW_ORDER = [("minute", "ascending"), ("is_tested", "descending")]

_DATA_DRIFT_EXPRS = ("'data' AS drift_type", "'ADWIN' AS detector")
_CONCEPT_DRIFT_EXPRS = ("'concept' AS drift_type", "'DDM' AS detector")


def _aggregate_minute_buckets(scores: DataFrame, clock: str) -> DataFrame:
    """Aggregate each monitored feature's moments per minute, with the time and id of the minute's last row."""
    moments_sql = ", ".join(
        f"'{name}', {Moments(finite_sql(name, '0D')).of_rows()}"
        for name in MONITORED_FEATURES
    )
    return (
        scores.groupBy(period_start(clock, SECONDS_PER_MINUTE).alias("minute"))
        .agg(
            F.expr(f"map({moments_sql}) AS moments"),
            F.expr(f"max(struct({clock} AS ts, msg_id)) AS last"),
        )
        .selectExpr("minute", "last", "explode(moments) AS (feature, moments)")
        .selectExpr("feature", "minute", "moments.*", "last", "false AS is_tested")
    )


def _merge_buckets(existing_buckets: DataFrame, new_buckets: DataFrame) -> DataFrame:
    """Union two sets of buckets, merging the two partial aggregates of any minute that was still open."""
    return (
        existing_buckets.unionByName(new_buckets)
        .groupBy("feature", "minute", "is_tested")
        .agg(
            F.expr("sum(n) AS n"),
            F.expr("if(count(*) = 1, max(mean), sum(n * mean) / sum(n)) AS mean"),
            F.expr(
                "sum(m2) + pow(max(mean) - min(mean), 2) * max(n) * min(n) / sum(n) AS m2"
            ),
            F.expr("max(last) AS last"),
        )
    )


def _run_adwin_on_buckets(
    buckets: DataFrame, is_last: bool, news_only: bool
) -> DataFrame:
    """The frozen buckets after the adaptive window has run over them. There are 1,440 a day, whatever the traffic.

    A feature's task tests a short backlog itself, and defers a long one to a search by many tasks.
    """
    spark = buckets.sparkSession
    ship_package(spark)
    tested = freeze(_with_drift_results(buckets, is_last, news_only, {}))
    deferred = (
        tested.where("is_deferred")
        .select("feature", *dict(_WINDOW_ORDER), *_MOMENT_COLUMNS)
        .toArrow()
    )
    if not len(deferred):
        return tested

    def detect_feature_drifts(feature: str) -> tuple[list[int], int]:
        feature_buckets = deferred.filter(pc.field("feature") == feature).sort_by(
            _WINDOW_ORDER
        )
        return detect_drifts_in_parallel(
            spark, *_get_closed_minute_moments(feature_buckets, is_last)
        )

    features = deferred["feature"].unique().to_pylist()
    results = run_concurrently(
        spark, *(partial(detect_feature_drifts, feature) for feature in features)
    )
    resolved = _with_drift_results(
        tested.where("is_deferred"), is_last, news_only, dict(zip(features, results))
    )
    return freeze(tested.where("NOT is_deferred").union(resolved))


def _get_closed_minute_moments(
    buckets: pa.Table, is_last: bool
) -> tuple[np.ndarray, int]:
    """Return the moments of a feature's sorted buckets, excluding any open minute, and the number already tested."""
    closed = buckets[: len(buckets) - (not is_last)]
    return np.array([closed[name].to_numpy() for name in _MOMENT_COLUMNS]), int(
        buckets["is_tested"].to_numpy().sum()
    )


def _with_drift_results(
    buckets: DataFrame,
    is_last: bool,
    news_only: bool,
    found: dict[str, tuple[list[int], int]],
) -> DataFrame:
    schema = StructType.fromDDL(
        to_ddl(
            MINUTE_BUCKETS_SCHEMA
            | dict.fromkeys(("is_drift", "is_kept", "is_deferred"), "boolean")
        )
    )

    def run_adwin(group: pa.Table) -> pa.Table:
        group, position = group.sort_by(_WINDOW_ORDER), np.arange(len(group))
        (moments, n_tested), precomputed = _get_closed_minute_moments(
            group, is_last
        ), found.get(group["feature"][0].as_py())
        is_deferred = not precomputed and is_worth_sharing(moments.shape[1], n_tested)
        n_processed = n_tested if is_deferred else moments.shape[1]
        drift_positions, window_start = precomputed or detect_bucket_drifts(
            *moments[:, :n_processed], n_tested
        )
        output_start = n_tested - 1 if news_only and not is_deferred else 0
        return (
            group.drop_columns(["is_tested", "task"])
            .append_column("is_tested", pa.array(position < max(n_tested, n_processed)))
            .append_column("is_drift", pa.array(np.isin(position, drift_positions)))
            .append_column("is_kept", pa.array(position >= window_start))
            .append_column("is_deferred", pa.repeat(is_deferred, len(group)))
            .filter((position >= output_start) | (position == window_start))
            .cast(to_arrow_schema(schema))
        )

    partition_id = (
        F.array_position(F.lit(list(MONITORED_FEATURES)), F.col("feature"))
        .cast("int")
        .alias("task")
    )
    by_feature = buckets.select(*MINUTE_BUCKETS_SCHEMA, partition_id).repartitionById(
        len(MONITORED_FEATURES), "task"
    )
    return by_feature.groupBy("task").applyInArrow(run_adwin, schema)


class DriftResult(NamedTuple):
    """Drift reports and retraining triggers for a batch of scores, with the updated monitor."""

    reports: DataFrame
    triggers: DataFrame
    watcher: DriftMonitor


@dataclass(frozen=True)
class DriftMonitor:
    """State of the four drift detectors and the retraining cooldown.

    ``minutes`` holds the buckets in each feature's ADWIN window. ``last_trigger`` is in epoch microseconds.
    """

    minutes: DataFrame | None = None
    errors: State = ErrorRateDetector.start
    last_trigger: int | None = None

    def watch(
        self, scores: DataFrame, clock: str, is_last: bool, news_only: bool = False
    ) -> DriftResult:
        """Process a batch of scores, ordered by the timestamp column ``clock``, which becomes the output ``ts``.

        The latest minute may still receive rows, so it is tested only if ``is_last`` is set. Callers that persist
        tested buckets themselves can set ``news_only``: of the previously tested buckets, only the first and last
        in each window are then returned.
        """
        (data_drifts, buckets), (concept_drifts, error_state) = run_concurrently(
            scores.sparkSession,
            lambda: self._watch_features(scores, clock, is_last, news_only),
            lambda: self._watch_errors(scores, clock),
        )
        reports = data_drifts.unionByName(concept_drifts)
        # Concept drift is detected immediately, but data drift only once the minute closes, possibly a batch later.
        triggers = freeze(
            build_retraining_triggers(reports, self.last_trigger, first_type="concept")
        )
        (last_trigger,) = triggers.agg(
            F.coalesce(F.unix_micros(F.max("ts")), F.lit(self.last_trigger))
        ).first()
        return DriftResult(
            reports, triggers, DriftMonitor(buckets, error_state, last_trigger)
        )

    def _watch_features(
        self, scores: DataFrame, clock: str, is_last: bool, news_only: bool
    ) -> tuple[DataFrame, DataFrame]:
        buckets = _aggregate_minute_buckets(scores, clock)
        if self.minutes is not None:
            buckets = _merge_buckets(self.minutes, buckets)
        tested = _run_adwin_on_buckets(buckets, is_last, news_only)
        reports = tested.where("is_drift").selectExpr(
            "feature", "last.msg_id", "last.ts", *_DATA_DRIFT_EXPRS
        )
        return reports, tested.where("is_kept").select(*MINUTE_BUCKETS_SCHEMA)

    def _watch_errors(self, scores: DataFrame, clock: str) -> tuple[DataFrame, State]:
        outcomes = scores.select(
            F.col(clock).alias("ts"), "msg_id", is_prediction_error().alias("_is_error")
        )
        detector_output = fold_rows(
            outcomes,
            ErrorRateDetector(),
            EVENT_ORDER,
            resumed={(): as_state(self.errors)},
        )
        is_drift = F.col("_verdict") == DRIFT
        drifts_and_states = freeze(
            detector_output.where(is_drift | F.col(STATE_COLUMN).isNotNull()).hint(
                "rebalance"
            )
        )
        reports = drifts_and_states.where(is_drift).selectExpr(
            "'error_rate' AS feature", "msg_id", "ts", *_CONCEPT_DRIFT_EXPRS
        )
        return reports, collect_final_states(drifts_and_states, EVENT_ORDER).get(
            (), self.errors
        )


def build_retraining_triggers(
    reports: DataFrame, last_trigger: int | None = None, first_type: str = "data"
) -> DataFrame:
    """Emit a retraining trigger for each drift report at least five minutes after the previous trigger.

    ``first_type`` takes precedence among reports with the same timestamp. A trigger's id is its timestamp in epoch
    microseconds.
    """
    drift_type = F.expr("coalesce(drift_type, 'unknown')")
    reason = F.when(F.bool_or(drift_type == first_type), first_type).otherwise(
        F.min(drift_type)
    )
    reports_by_ts = reports.groupBy("ts").agg(
        F.count("*").alias("n_reports"), reason.alias("reason")
    )
    return (
        with_periods(
            freeze(reports_by_ts), ["ts"], [], F.lit(COOLDOWN_SECONDS), last_trigger
        )
        .groupBy("period_start")
        .agg(
            F.expr("max(reason) FILTER (WHERE period_position = 1) AS reason"),
            F.expr("sum(n_reports) - 1 AS n_suppressed"),
        )
        .where("reason IS NOT NULL")
        .selectExpr(
            "unix_micros(period_start) AS msg_id",
            "period_start AS ts",
            "reason",
            "if(reason = 'concept', 'high', 'medium') AS urgency",
            "n_suppressed",
        )
    )


def run_daily_split_tests(scores: DataFrame) -> DataFrame:
    """The adaptive window's test at the start of every minute, with the UTC day as the window."""
    day_partition = "PARTITION BY feature, day"
    over_before = f"OVER ({day_partition} ORDER BY minute ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    over_after = f"OVER ({day_partition} ORDER BY minute DESC ROWS UNBOUNDED PRECEDING)"
    confidence_term = f"(1 / n0 + 1 / n1) * ln(2 * ln(n0 + n1) / {CONFIDENCE}D)"
    return (
        _aggregate_minute_buckets(scores, "ts")
        .withColumn("day", utc_date("minute"))
        .withColumn(
            "day_mean",
            F.expr(
                f"sum(n * mean) OVER ({day_partition}) / sum(n) OVER ({day_partition})"
            ),
        )
        .selectExpr(
            "feature",
            "minute AS split_at",
            f"sum(n) {over_before} AS n0",
            f"sum(n) {over_after} AS n1",
            f"sum(n * mean) {over_before} / sum(n) {over_before} AS mean_before",
            f"sum(n * mean) {over_after} / sum(n) {over_after} AS mean_after",
            f"sum(m2 + n * pow(mean - day_mean, 2)) OVER ({day_partition}) / sum(n) OVER ({day_partition}) AS variance",
        )
        .where(f"n0 >= {MIN_SUBWINDOW_ROWS} AND n1 >= {MIN_SUBWINDOW_ROWS}")
        .withColumn(
            "epsilon",
            F.expr(
                f"sqrt(2 * variance * {confidence_term}) + 2 * {confidence_term} / 3"
            ),
        )
        .withColumn("is_cut", F.expr("abs(mean_before - mean_after) > epsilon"))
        .drop("variance")
    )


def detect_feature_shifts(scores: DataFrame) -> DataFrame:
    """Run ADWIN per event on each monitored feature. Each shift includes window statistics before and after the cut."""
    stack_args = ", ".join(
        f"{index}, {finite_sql(name, '0D')}"
        for index, name in enumerate(MONITORED_FEATURES)
    )
    feature_values = scores.selectExpr(
        *EVENT_ORDER,
        f"stack({len(MONITORED_FEATURES)}, {stack_args}) AS (feature, value)",
    )
    return (
        fold_rows(feature_values, AdaptiveWindow(), EVENT_ORDER, ["feature"])
        .where("n_before IS NOT NULL")
        .withColumn("feature", F.get(F.lit(list(MONITORED_FEATURES)), "feature"))
        .selectExpr(
            "feature", "msg_id", "ts", *_DATA_DRIFT_EXPRS, *AdaptiveWindow.outputs
        )
    )


def detect_user_error_drift(scores: DataFrame) -> DataFrame:
    """Run the DDM error-rate detector per user and return the events that signal a warning or drift."""
    outcomes = filter_known_users(scores).select(
        "msg_id", "user_id", "ts", is_prediction_error().alias("_is_error")
    )
    return (
        fold_rows(outcomes, ErrorRateDetector(), EVENT_ORDER, ["user_id"])
        .where(f"_verdict != {STABLE}")
        .withColumn("state", F.expr(f"if(_verdict = {DRIFT}, 'drift', 'warning')"))
        .select("msg_id", "user_id", "ts", "state", "n_seen", "n_errors")
    )
