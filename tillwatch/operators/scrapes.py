"""The dashboard's charts, computed from metrics scraped from service instances."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.numbers import is_finite
from tillwatch.functions.panels import with_bucket_quantiles
from tillwatch.operators.charts import (
    INCREASE_SECONDS,
    RATE_SECONDS,
    RETRAINING_SECONDS,
)
from tillwatch.operators.ticks import ceil_to_tick, compute_trailing_sums
from tillwatch.ordering.running import running
from tillwatch.ordering.summaries import Max
from tillwatch.session import freeze

SERIES_KEY = ("instance_name", "metric", "label_set")

# Window lengths for metrics that change too rarely to be charted over one minute.
SLOW_METRICS = {
    "drift_events_total": INCREASE_SECONDS,
    "alerts_fired_total": INCREASE_SECONDS,
    "retraining_duration_seconds_bucket": RETRAINING_SECONDS,
}

_WINDOW_SECONDS_SQL = "CASE metric {} ELSE {} END".format(
    " ".join(
        f"WHEN '{metric}' THEN {seconds}" for metric, seconds in SLOW_METRICS.items()
    ),
    RATE_SECONDS,
)
_IS_COUNTER = "endswith(metric, '_total')"
_IS_BUCKET = "endswith(metric, '_bucket')"
_BOUND_LABEL_PATTERN = (
    r"\Ale=(\+Inf|[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\z"
)


def _compute_counter_increases(samples: DataFrame) -> DataFrame:
    """Sum each counter's increase over each tick's window, across instances. A decrease is treated as a reset to 0."""
    readings = freeze(
        samples.filter(is_finite("reading"))
        .select(*SERIES_KEY, "ts", "reading")
        .distinct()
    )
    with_previous = running(
        readings, ["ts"], SERIES_KEY, before={"previous": Max("struct(ts, reading)")}
    ).dropna(subset="previous")
    per_tick = with_previous.groupBy(ceil_to_tick("ts"), "metric", "label_set").agg(
        F.expr(
            "sum(if(reading < previous.reading, reading, reading - previous.reading)) AS increase"
        ),
        F.expr("count_if(reading < previous.reading) AS n_restarts"),
    )
    return compute_trailing_sums(per_tick, ["metric", "label_set"], _WINDOW_SECONDS_SQL)


def compute_counter_rates(samples: DataFrame) -> DataFrame:
    """Compute every counter's increase and rate, summed across instances and adjusted for counter resets."""
    return _compute_counter_increases(samples.filter(_IS_COUNTER)).selectExpr(
        "metric",
        "label_set",
        "tick",
        "increase",
        f"increase / {_WINDOW_SECONDS_SQL} AS rate_per_s",
        "n_restarts",
    )


def compute_histogram_quantiles(samples: DataFrame) -> DataFrame:
    """Compute P50, P95 and P99 for every histogram from its bucket increases across all instances."""
    finite_buckets = (
        "collect_list(struct(bound, n)) FILTER (WHERE bound < double('inf'))"
    )
    return (
        _compute_counter_increases(
            samples.filter(_IS_BUCKET).filter(
                F.col("label_set").rlike(_BOUND_LABEL_PATTERN)
            )
        )
        .groupBy(
            "metric",
            "tick",
            F.expr("try_cast(substring(label_set, 4) AS double) AS bound"),
        )
        .agg(F.sum("increase").alias("n"))
        .groupBy("metric", "tick")
        .agg(
            F.expr("sum(n) FILTER (WHERE bound = double('inf')) AS n_observed"),
            F.expr(f"sort_array({finite_buckets}) AS buckets"),
        )
        .filter("n_observed > 0")
        .transform(with_bucket_quantiles)
    )


def latest_gauges(samples: DataFrame) -> DataFrame:
    """Return each gauge's ``latest`` finite reading with its timestamp, and the time of its last sample, finite or not."""
    latest = F.max(
        F.when(is_finite("reading"), F.expr("struct(ts AS read_at, reading)"))
    )
    gauges = samples.filter(f"NOT {_IS_COUNTER} AND NOT {_IS_BUCKET}")
    return gauges.groupBy(*SERIES_KEY).agg(
        latest.alias("latest"), F.max("ts").alias("sampled_at")
    )
