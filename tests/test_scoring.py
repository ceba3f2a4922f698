"""Tests for online scoring and batch forest training."""

import numpy as np
import pytest

from tests import by_hand
from tests.builders import SECOND, events, make_df, stored, generate_payments
from tests.compare import assert_rows_equal, to_records, to_sorted_tuples
from tillwatch.functions.features import merchant_segment
from tillwatch.jobs.retrain import train_model
from tillwatch.jobs.score import save_deviation_states, score_events
from tillwatch.models.forest import FEATURES, seeded_forest
from tillwatch.operators.fitting import score_walk_forward
from tillwatch.operators.online import OnlineScorer, score_windows
from tillwatch.plans import get_queries
from tillwatch.schemas import ENRICHED_FEATURES, EVENT_ORDER
from tillwatch.sources.inputs import read_input
from tillwatch.sources.model_store import ModelStore

SCORE_COLUMNS = ("msg_id", "tree_score", "deviation_score", "anomaly_score")


def test_scoring_job_matches_sequential_reference(spark, tmp_path, at, block_rows):
    block_rows(900)
    rows = by_hand.in_order(generate_payments(5_400))
    source = stored(tmp_path, ENRICHED_FEATURES, rows)
    for _ in range(2):
        scored_df = score_events(spark, source, at.scores, at.models)
    assert_rows_equal(
        scored_df.select(*SCORE_COLUMNS, "threshold_used", "is_anomaly"),
        by_hand.expected_online_flags(rows),
    )
    assert to_sorted_tuples(
        spark.read.parquet(at.scores).groupBy("model_version").count()
    ) == [(1, len(rows))]

    store = ModelStore(spark, at.models)
    model = store.newest()
    amounts = [by_hand.clean(row["amount"]) for row in rows]
    assert (store.read().count(), model.version, model.amount_n) == (1, 1, len(rows))
    assert (model.amount_mean, model.amount_std) == pytest.approx(
        by_hand.mean_and_std(amounts)
    )
    loaded_model_scores = model.forest.scores(
        np.array([list(by_hand.vector(rows[0]).values())])
    )
    assert loaded_model_scores == pytest.approx(
        [by_hand.tree_score(rows[0], by_hand.count_node_masses(rows[5_000:5_250]))]
    )


def test_threshold_updates_in_event_order_across_tasks(spark, block_rows):
    block_rows(7_000)
    scored_df, _ = OnlineScorer().score(
        make_df(spark, ENRICHED_FEATURES, generate_payments(25_000)), EVENT_ORDER
    )
    rows = by_hand.in_order(to_records(scored_df))
    steps = [
        (row["rolling_rate"], row["threshold_used"], row["is_anomaly"]) for row in rows
    ]
    assert len(steps) == 25_000 and steps == by_hand.thresholds(
        row["anomaly_score"] for row in rows
    )


def test_scorer_preserves_state_across_batches_of_any_size(spark):
    rows = by_hand.in_order(generate_payments(800))
    scorer = OnlineScorer()
    actual = []
    for start, end in [(0, 1), (1, 1), (1, 250), (250, 499), (499, 800)]:
        batch_df, scorer = scorer.score(
            make_df(spark, ENRICHED_FEATURES, rows[start:end]), EVENT_ORDER
        )
        actual += to_sorted_tuples(
            batch_df, *SCORE_COLUMNS, "threshold_used", "is_anomaly"
        )
    assert_rows_equal(actual, by_hand.expected_online_flags(rows))


def test_restored_model_matches_uninterrupted_learning(spark):
    rows = by_hand.in_order(generate_payments(1_100))
    _, trained_scorer = OnlineScorer(version=4).score(
        make_df(spark, ENRICHED_FEATURES, rows[:500]), EVENT_ORDER
    )
    scored_df, _ = (
        OnlineScorer()
        .adopt(trained_scorer.model())
        .score(make_df(spark, ENRICHED_FEATURES, rows[500:]), EVENT_ORDER)
    )
    assert_rows_equal(
        scored_df.select(*SCORE_COLUMNS, "model_version"),
        [(*score, 4) for score in by_hand.expected_online_scores(rows)[500:]],
    )


def test_windowed_scoring_stops_at_fitted_forest_leaves(spark):
    forest = seeded_forest().fitted(
        np.array(
            [
                list(by_hand.vector(row).values())
                for row in generate_payments(250, seed=5)
            ]
        )
    )
    nodes = {
        (node["tree"], node["node"]): node for node in forest.to_nodes().to_pylist()
    }
    rows = by_hand.in_order(generate_payments(700))
    expected = []
    mass = {key: node["mass"] for key, node in nodes.items()}
    for start in range(0, len(rows), 250):
        for row in rows[start : start + 250]:
            paths = by_hand.seeded_tree_paths(row)
            terminal_keys = [
                next(
                    key for key in path if mass[key] <= 25 or not nodes[key]["feature"]
                )
                for path in paths
            ]
            total = sum(mass[key] * 2 ** nodes[key]["depth"] for key in terminal_keys)
            expected.append(
                (row["msg_id"], start // 250, 1 - total / (25 * 250 * 2**15))
            )
        mass = by_hand.count_node_masses(rows[start : start + 250])
    assert_rows_equal(
        score_windows(make_df(spark, ENRICHED_FEATURES, rows), forest), expected
    )


def test_each_merchant_segment_uses_a_separate_model(spark, block_rows):
    block_rows(300)
    rows = by_hand.in_order(generate_payments(1_400))
    segmented_df = make_df(spark, ENRICHED_FEATURES, rows).withColumn(
        "segment", merchant_segment()
    )
    rows_by_segment = by_hand.group_rows(rows, by_hand.segment)
    expected = [
        score
        for segment_rows in rows_by_segment.values()
        for score in by_hand.expected_online_scores(segment_rows)
    ]
    assert_rows_equal(
        OnlineScorer()
        .score_per_key(segmented_df, EVENT_ORDER, ["segment"])
        .select(*SCORE_COLUMNS),
        expected,
    )


def test_walk_forward_trains_on_previous_non_empty_day(spark):
    days = list(
        by_hand.group_rows(
            generate_payments(900, seconds_apart=400),
            lambda row: row["ts"] // (86_400 * SECOND),
        ).items()
    )
    del days[2]
    expected = []
    for (trained_on, train_rows), (_, test_rows) in zip(days, days[1:]):
        mass = by_hand.count_node_masses(train_rows)
        amounts = [by_hand.clean(row["amount"]) for row in train_rows]
        for row in test_rows:
            tree_score = by_hand.tree_score(row, mass)
            deviation_score = by_hand.deviation_score(row, amounts)
            expected.append(
                (
                    row["msg_id"],
                    tree_score,
                    deviation_score,
                    0.7 * tree_score + 0.3 * deviation_score,
                    trained_on,
                )
            )
    result_df = score_walk_forward(
        make_df(spark, ENRICHED_FEATURES, [row for _, rows in days for row in rows])
    )
    assert_rows_equal(
        result_df.selectExpr(*SCORE_COLUMNS, "unix_date(trained_on)"), expected
    )


def test_fitted_forest_counts_all_rows_and_stops_splitting_at_low_mass(
    spark, tmp_path, at
):
    rows = generate_payments(600)
    (model,) = to_records(
        train_model(spark, stored(tmp_path, ENRICHED_FEATURES, rows), at.models)
    )
    nodes = {(node["tree"], node["node"]): node for node in model["nodes"]}
    mass = by_hand.count_node_masses(rows)
    for (tree, node_id), node in nodes.items():
        is_leaf = node["depth"] == 15 or node["mass"] <= 60
        assert (node["mass"], node["depth"]) == (
            mass[tree, node_id],
            node_id.bit_length() - 1,
        )
        assert [node["feature"] is None, node["split_at"] is None] == [is_leaf, is_leaf]
        assert [(tree, 2 * node_id) in nodes, (tree, 2 * node_id + 1) in nodes] == [
            not is_leaf,
            not is_leaf,
        ]
    assert {node["feature"] for node in nodes.values()} == {*FEATURES, None}
    assert len({nodes[tree, 1]["split_at"] for tree in range(25)}) == 25
    assert (model["version"], model["amount_n"]) == (1, 600)

    for (tree, node_id), node in nodes.items():
        path = [
            nodes[tree, node_id >> levels_up] for levels_up in range(node["depth"] + 1)
        ]
        splits = [
            path_node["split_at"]
            for path_node in path
            if node["feature"] and path_node["feature"] == node["feature"]
        ]
        if len(splits) >= 3:
            assert abs(splits[0] - splits[1]) == pytest.approx(
                abs(splits[1] - splits[2]) / 2
            )


def test_saved_deviation_states_are_append_only(spark, tmp_path):
    rows = events(*[{}] * 2_100, amount=5.0)
    output_path = str(tmp_path / "states")
    for input_rows in (rows[:1_500], rows, rows):
        states_df = save_deviation_states(
            spark, stored(tmp_path, ENRICHED_FEATURES, input_rows), output_path
        )
    assert to_sorted_tuples(states_df, "n_learned", "amount_mean", "amount_m2") == [
        (n, 5, 0) for n in (1_000, 1_500, 2_000, 2_100)
    ]


@pytest.mark.parametrize(
    ("query", "table", "score"),
    [
        ("score_transactions", "enriched_features", "tree_score"),
        ("score_transactions_stream", "enriched_features", "tree_score"),
        ("walk_forward_scores", "enriched_features", "tree_score"),
        ("transactions_to_alerts", "raw_transactions", "anomaly_score"),
    ],
)
def test_unsupervised_scores_rank_fraud_above_legitimate_payments(
    spark, data_dir, query, table, score
):
    labels_df = read_input(spark, data_dir, table).select("msg_id", "anomaly_label")
    labelled_df = get_queries()[query](spark, data_dir).join(labels_df, "msg_id")
    assert by_hand.roc_auc(to_sorted_tuples(labelled_df, score, "anomaly_label")) > 0.75
