"""Edge-case tests for monitoring charts and summary panels."""

from tests.builders import NAN, at_second, events, make_df
from tests.compare import assert_rows_equal, to_sorted_tuples
from tillwatch.operators import charts, dashboard, scrapes
from tillwatch.schemas import (
    ALERTS,
    ANOMALY_SCORES,
    DRIFT_EVENTS,
    METRIC_SAMPLES,
    RAW_TRANSACTIONS,
    STAGE_TIMINGS,
)


def test_throughput_uses_right_closed_windows_and_fills_gaps(spark):
    produced_df = make_df(spark, RAW_TRANSACTIONS, events({"t": 0}, {"t": 0.000001}))
    scores_df = make_df(
        spark, ANOMALY_SCORES, events({"t": 80, "is_anomaly": True}, {"t": 81})
    )
    counts = {
        0: (1, 0, 0),
        15: (2, 0, 0),
        30: (2, 0, 0),
        45: (2, 0, 0),
        60: (1, 0, 0),
        75: (0, 0, 0),
        90: (0, 2, 1),
    }
    expected = [
        (at_second(tick), *(n / 60 for n in row)) for tick, row in counts.items()
    ]
    assert_rows_equal(charts.throughput(produced_df, scores_df), expected)


def test_unknown_severities_extend_time_axis_but_are_not_counted(spark):
    alerts_df = make_df(
        spark,
        ALERTS,
        events({"t": 0, "severity": "HIGH"}, {"t": 300, "severity": "high"}),
    )
    totals_df = (
        charts.alert_rates(alerts_df)
        .groupBy("severity")
        .agg({"tick": "count", "n_alerts": "sum"})
    )
    expected = [
        ("LOW", 21, 0),
        ("MEDIUM", 21, 0),
        ("HIGH", 21, 20),
        ("CRITICAL", 21, 0),
    ]
    assert_rows_equal(
        totals_df.select("severity", "count(tick)", "sum(n_alerts)"), expected
    )


def test_quantiles_interpolate_within_bucket_and_cap_at_last_bound(spark):
    durations = [-1.0] * 4 + [0.005] * 15 + [9.0, NAN]
    timings_df = make_df(
        spark,
        STAGE_TIMINGS,
        events(*({"t": 0, "duration_s": d} for d in durations), stage="infer"),
    )
    assert_rows_equal(
        charts.compute_duration_quantiles(timings_df).drop("tick"),
        [("infer", 20, 0.0026, 0.005, 0.5)] * 4,
    )


def test_counter_rates_handle_resets_duplicates_and_nan_readings(spark):
    readings = [
        ("a", 0, 100.0),
        ("a", 1, 130.0),
        ("a", 1, 130.0),
        ("a", 2, NAN),
        ("a", 3, 20.0),
    ]
    readings += [("b", -900, 5.0), ("b", 4, 15.0)]
    rows = (
        {"instance_name": name, "t": second, "reading": reading}
        for name, second, reading in readings
    )
    samples_df = make_df(
        spark, METRIC_SAMPLES, events(*rows, metric="events_total", label_set="")
    )
    assert (
        to_sorted_tuples(
            scrapes.compute_counter_rates(samples_df),
            "increase",
            "rate_per_s",
            "n_restarts",
        )
        == [(60, 1, 1)] * 4
    )


def test_summary_panels_use_last_valid_value_and_change_color_at_thresholds(spark):
    rows = events(
        {
            "model_version": 4,
            "threshold_used": 0.8,
            "phase": "attack",
            "is_anomaly": True,
        },
        *[{"threshold_used": NAN, "phase": "Normal"}] * 19,
    )
    panels_df = dashboard.build_summary_panels(
        make_df(spark, ANOMALY_SCORES, rows), make_df(spark, DRIFT_EVENTS, [])
    )
    expected = [
        ("events_processed", 20.0, "green", None),
        ("anomalies_detected", 1.0, "green", None),
        ("anomaly_rate_percent", 5.0, "yellow", None),
        ("model_version", 4.0, "blue", None),
        ("threshold", 0.8, "yellow", None),
        ("drift_events", 0.0, "green", None),
        ("seconds_since_drift", None, "green", None),
        ("phase", 2.0, "red", "ATTACK"),
    ]
    assert_rows_equal(panels_df, expected)


def test_histogram_quantiles_skip_buckets_without_delta_in_window(spark):
    readings = [
        ("le=1", 0, 0),
        ("le=1", 15, 2),
        ("le=2", 15, 7),
        ("le=4", 0, 0),
        ("le=4", 15, 10),
    ]
    readings += [("le=+Inf", 0, 0), ("le=+Inf", 15, 10)]
    samples = (
        {"label_set": label, "t": second, "reading": reading}
        for label, second, reading in readings
    )
    quantiles_df = scrapes.compute_histogram_quantiles(
        make_df(spark, METRIC_SAMPLES, events(*samples, metric="a_bucket"))
    )
    assert_rows_equal(
        quantiles_df.select("n_observed", "p50").distinct(),
        [(10.0, 1 + 3 * (5 - 2) / (10 - 2))],
    )


def test_backlog_counts_messages_from_event_time_until_arrival(spark):
    rows = events(
        {"t": 1, "arrival": 31}, {"t": 15, "arrival": 60}, {"t": 20, "arrival": -500}
    )
    topics = {
        "a": make_df(spark, RAW_TRANSACTIONS, rows),
        "empty": make_df(spark, RAW_TRANSACTIONS, []),
    }
    ticks = [
        (15, 2, 0, 2, 14.0),
        (30, 3, 1, 2, 29.0),
        (45, 3, 2, 1, 30.0),
        (60, 3, 3, 0, None),
    ]
    assert_rows_equal(
        charts.compute_backlogs(topics),
        [("a", at_second(tick), *metrics) for tick, *metrics in ticks],
    )


def test_duration_histograms_include_all_buckets_for_every_stage(spark):
    timings_df = make_df(
        spark,
        STAGE_TIMINGS,
        events({"duration_s": 5.0}, {"duration_s": 700.0}, stage="retrain"),
    )
    buckets = {
        row[:2]: row[2:]
        for row in to_sorted_tuples(charts.compute_duration_histograms(timings_df))
    }
    assert len(buckets) == 27 and buckets["enrich", "1.0"] == (0, 0, 0.0)
    assert (buckets["retrain", "5.0"], buckets["retrain", "+Inf"]) == (
        (1, 2, 705.0),
        (2, 2, 705.0),
    )
