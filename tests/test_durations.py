"""Tests for the streaming chart of stage duration quantiles."""

from tests.builders import INF, NAN, at_second, events
from tests.compare import assert_rows_equal, to_sorted_tuples
from tillwatch import cli
from tillwatch.schemas import STAGE_TIMINGS
from tillwatch.streaming.charts import read_chart, start_duration_quantiles
from tillwatch.streaming.timings import read_timings, timed


def test_late_batch_updates_quantiles_of_affected_ticks_exactly_once(
    spark, feed, play, at
):
    valid_rows = [
        {"t": 15, "duration_s": 0.005},
        {"t": 1, "duration_s": 9.0},
        {"t": 2, "duration_s": 0.002},
    ]
    invalid_rows = [
        {"duration_s": NAN},
        {"duration_s": INF},
        {"duration_s": None},
        {"stage": "other", "duration_s": 1.0},
    ]
    table_path = at.live("durations")
    rows = events(*valid_rows, *invalid_rows, stage="infer")
    play(
        STAGE_TIMINGS,
        rows,
        [1],
        lambda: start_duration_quantiles(spark, feed, table_path),
    )
    expected = [
        ("infer", at_second(tick), 3, 0.004, 0.5, 0.5) for tick in (15, 30, 45, 60)
    ]
    assert_rows_equal(read_chart(spark, "durations", table_path), expected)


def test_stream_durations_command_charts_recorded_stage_timings(spark, at):
    for stage, n_rows in [("enrich", 3), ("retrain", 1)]:
        timed(lambda df, batch_id: df, stage, at.timings)(spark.range(n_rows), 0)
    options = {
        "source": at.timings,
        "source-format": "parquet",
        "restart": at.restart("chart"),
        "table": at.live("it"),
    }
    cli.main(
        [
            "stream-durations",
            "--drain",
            *(f"--{name}={value}" for name, value in options.items()),
        ]
    )
    chart_df = read_chart(spark, "durations", at.live("it"))
    assert (
        to_sorted_tuples(chart_df, "stage", "n_observed")
        == [("enrich", 3)] * 4 + [("retrain", 1)] * 40
    )
    assert to_sorted_tuples(read_timings(spark, at.timings), "stage") == [
        ("enrich",)
    ] * 3 + [("retrain",)]
