"""Tests for retraining, model promotion and scoring with saved models."""

import time
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests import by_hand
from tests.builders import (
    SECOND,
    events,
    make_df,
    history,
    stored,
    make_stump_model,
    generate_payments,
    make_retrain_triggers,
)
from tests.compare import assert_rows_equal, to_records, to_sorted_tuples
from tillwatch.jobs.history import rescore_history, store_history_days
from tillwatch.jobs.retrain import retrain_once
from tillwatch.operators import contests
from tillwatch.operators.fitting import fit_models
from tillwatch.operators.scoring import score_with_assigned_model, score_with_all_models
from tillwatch.operators.training import compute_moments_by_trigger, retrain
from tillwatch.ordering import newest
from tillwatch.plans import get_queries
from tillwatch.schemas import (
    ENRICHED_FEATURES,
    RETRAINING_TRIGGERS,
    SAVED_MODELS,
    SCORED_EVENTS,
)
from tillwatch.sources.model_store import (
    ModelStore,
    iter_model_groups,
    promotion_log_table,
)


@pytest.mark.parametrize("holdout", [False, True])
def test_each_challenger_is_compared_with_current_champion(
    spark, block_rows, monkeypatch, holdout
):
    if holdout:
        monkeypatch.setattr(contests, "_TESTS_AT_ONCE", 5)
        monkeypatch.setattr(contests, "_FORESEEN_TESTS", 1)
    block_rows(200)
    rows = history(2_000)
    cutoffs = [0, 499, 500, 730, 730, 1_400, 2_000, 900]
    expected = by_hand.retraining_runs(
        rows, cutoffs, depth=1_000, held_out=200 * holdout
    )
    assert {run[2] for run in expected} == {
        "insufficient_data",
        "promoted",
        "lower_precision",
    }
    triggers_df = make_df(
        spark, RETRAINING_TRIGGERS, make_retrain_triggers(rows, cutoffs)
    )
    runs_df = retrain(
        make_df(spark, SCORED_EVENTS, rows), triggers_df, None, holdout, depth=1_000
    )
    assert_rows_equal(runs_df.select(*by_hand.RUN_COLUMNS), expected)


def test_retrain_prunes_history_partitions_outside_training_windows(
    spark, tmp_path, at
):
    rows = history(1_600, seconds_apart=400)
    cutoffs = [1_000, 1_200]
    history_df = store_history_days(
        spark, stored(tmp_path, SCORED_EVENTS, rows), at.history
    )
    first_partition, *_, last_partition = sorted(Path(at.history).glob("event_date=*"))
    for file in (*first_partition.glob("*.parquet"), *last_partition.glob("*.parquet")):
        file.write_bytes(b"spoilt for the test, so that opening it fails")
    runs_df = retrain(
        history_df,
        make_df(spark, RETRAINING_TRIGGERS, make_retrain_triggers(rows, cutoffs)),
        None,
        depth=600,
    )
    assert_rows_equal(
        runs_df.select(*by_hand.RUN_COLUMNS),
        by_hand.retraining_runs(rows, cutoffs, depth=600),
    )


@pytest.mark.parametrize("are_many", [False, True])
def test_training_window_includes_duplicates_and_null_timestamps_but_not_later_rows(
    spark, tmp_path, monkeypatch, are_many
):
    if are_many:
        monkeypatch.setattr(newest, "_MAX_BROADCAST_SHELVES", 0)
    rows = history(700)
    edge_cases = [
        rows[599],
        rows[599],
        rows[650],
        rows[0] | {"ts": None, "event_id": None},
    ]
    history_df = spark.read.parquet(stored(tmp_path, SCORED_EVENTS, rows + edge_cases))
    triggers_df = make_df(
        spark,
        RETRAINING_TRIGGERS,
        [*make_retrain_triggers(rows, [0, 499, 600]), {"msg_id": 3}],
    )
    assert to_sorted_tuples(
        compute_moments_by_trigger(history_df, triggers_df), "msg_id", "n_samples"
    ) == [(0, 1), (1, 500), (2, 603), (3, 0)]
    assert compute_moments_by_trigger(history_df, triggers_df.limit(0)).isEmpty()


def test_model_store_and_promotion_log_change_only_on_promotion(spark, tmp_path, at):
    rows = history(2_000)
    started_at = time.time() * SECOND
    for cutoff, status in [
        (499, "insufficient_data"),
        (730, "promoted"),
        (1_400, "lower_precision"),
    ]:
        store_history_days(
            spark, stored(tmp_path, SCORED_EVENTS, rows[:cutoff]), at.history
        )
        run_df = retrain_once(spark, at.history, at.models, at.promotions, "data")
        assert run_df.first().status == status

    ((promoted_at,),) = to_sorted_tuples(
        ModelStore(spark, at.models).read(), "saved_at"
    )
    assert started_at < promoted_at < time.time() * SECOND
    mean, std = by_hand.mean_and_std(
        [by_hand.clean(row["amount"]) for row in rows[:730]]
    )
    assert_rows_equal(
        ModelStore(spark, at.models).read().drop("nodes"),
        [(1, promoted_at, 730, mean, std)],
    )
    log_df = promotion_log_table(spark, at.promotions).read().drop("event_date")
    assert_rows_equal(
        log_df,
        [(1, promoted_at, "data", by_hand.accuracy(rows[:730], rows[530:730]), 730)],
    )


@pytest.fixture(scope="module")
def models(spark) -> list[dict]:
    return to_records(
        fit_models(
            make_df(spark, ENRICHED_FEATURES, generate_payments(600)),
            F.col("msg_id") % 3 + 1,
        )
    )


def test_retrain_model_query_replaces_model_that_flags_everything(spark, tmp_path):
    rows = history(730)
    stored(tmp_path, SCORED_EVENTS, rows, "scored_events")
    stored(
        tmp_path,
        SAVED_MODELS,
        [make_stump_model(4, 0, flags_from=-1e9)],
        "saved_models",
    )
    mean, std = by_hand.mean_and_std([by_hand.clean(row["amount"]) for row in rows])
    fraud_rate = sum(row["anomaly_label"] == 1 for row in rows[-200:]) / 200
    expected = (
        "promoted",
        5,
        730,
        mean,
        std,
        fraud_rate,
        by_hand.accuracy(rows, rows[-200:]),
    )
    assert_rows_equal(get_queries()["retrain_model"](spark, str(tmp_path)), [expected])


def test_promotion_replay_promotes_challenger_that_matches_or_beats_champion(
    spark, tmp_path
):
    rows = events(
        *(
            {"amount": 10.0 * (n % 4), "anomaly_label": int(n % 4 == 3)}
            for n in range(600)
        )
    )
    model_specs = [
        (1, 0, 5),
        (2, 499, 25),
        (3, 500, 15),
        (5, 550, -5),
        (6, 600, 12),
        (8, 600, 25),
    ]
    stored(tmp_path, ENRICHED_FEATURES, rows, "enriched_features")
    stored(
        tmp_path,
        SAVED_MODELS,
        [make_stump_model(*spec) for spec in model_specs],
        "saved_models",
    )
    expected = [
        (2, 1, None, None, "insufficient_data"),
        (3, 1, 100, 150, "promoted"),
        (5, 3, 150, 50, "lower_precision"),
        (6, 3, 150, 150, "promoted"),
        (8, 6, 150, 200, "promoted"),
    ]
    assert_rows_equal(get_queries()["promotion_replay"](spark, str(tmp_path)), expected)


def test_models_exceeding_broadcast_limit_are_scored_in_groups(spark, models):
    models_df = make_df(spark, SAVED_MODELS, models)
    features_df = make_df(spark, ENRICHED_FEATURES, generate_payments(50))
    groups = list(iter_model_groups(models_df, max_nodes=10))
    assert [list(group) for group in groups] == [[1], [2], [3]]
    assert_rows_equal(
        score_with_all_models(features_df, groups),
        score_with_all_models(features_df, iter_model_groups(models_df)),
    )
    assigned_df = features_df.selectExpr("*", "msg_id % 4 AS model_version")
    assert_rows_equal(
        score_with_assigned_model(assigned_df, models_df, max_nodes=10),
        score_with_assigned_model(assigned_df, models_df),
    )


def test_only_last_model_group_remains_in_query_plan(spark, models, capsys):
    models_df = make_df(spark, SAVED_MODELS, models)
    features_df = make_df(spark, ENRICHED_FEATURES, generate_payments(50))
    score_with_all_models(
        features_df, iter_model_groups(models_df, max_nodes=10)
    ).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_rescoring_updates_only_older_model_versions_and_is_idempotent(
    spark, tmp_path, at, models
):
    rows = [row | {"threshold_used": 0.9} for row in history(300) + history(300)[:5]]
    store_history_days(spark, stored(tmp_path, SCORED_EVENTS, rows), at.history)
    models_path = stored(tmp_path, SAVED_MODELS, models)
    rescored_df = rescore_history(spark, at.history, models_path)
    assert_rows_equal(
        rescored_df.select("ts", "model_version", "rescored", "threshold_used"),
        [
            (
                row["ts"],
                3,
                *((False, 0.9) if row["model_version"] == 3 else (True, 0.7)),
            )
            for row in rows
        ],
    )
    assert_rows_equal(
        to_sorted_tuples(rescored_df.filter("NOT rescored"), "ts", "anomaly_score"),
        [
            (row["ts"], row["anomaly_score"])
            for row in rows
            if row["model_version"] == 3
        ],
    )
    assert sorted(
        rescore_history(spark, at.history, models_path).inputFiles()
    ) == sorted(rescored_df.inputFiles())
