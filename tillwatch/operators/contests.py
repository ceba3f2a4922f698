"""Sequential champion/challenger evaluation using shadow tests.

The current champion depends on all earlier comparisons, but a model's score on a given test set does not. Each
challenger is therefore scored in parallel on its own test set and, speculatively, on the next few in case it is
promoted. Only the comparisons run sequentially.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwatch.models.ensemble import FIRST_VERSION, Model
from tillwatch.models.forest import as_matrix
from tillwatch.schemas import MODEL, Schema, to_ddl
from tillwatch.session import ship_package

# Minimum number of rows required to train a challenger.
MIN_TRAINING_ROWS = 500

PROMOTED = "promoted"
LOWER_PRECISION = "lower_precision"
INSUFFICIENT_DATA = "insufficient_data"

# Test sets (20 kB each) per broadcast, and the lookahead. A champion that outlasts the lookahead costs an extra job.
_TESTS_AT_ONCE = 1_024
_FORESEEN_TESTS = 32

_DECISIONS_SCHEMA: Schema = {
    "turn": "bigint",
    "status": "string",
    "old_correct": "int",
    "new_correct": "int",
    "champion_version": "bigint",
    "active_version": "bigint",
}

_ShadowTestSets = dict[int, tuple[np.ndarray, np.ndarray]]


def unpack_shadow_samples(samples: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature matrix and labels of one shadow test set."""
    return as_matrix(samples.field("features")), samples.field("label").to_numpy()


def evaluate_challengers(
    challengers: DataFrame, initial_champion: Model | None
) -> DataFrame:
    """Return a promotion decision for each challenger, evaluated in ``turn`` order.

    ``challengers`` must be materialized and unique by ``turn``. A promoted challenger without a version is assigned
    the next one. If there is no champion, the challenger is compared with itself.
    """
    spark = challengers.sparkSession
    ship_package(spark)
    # The initial champion is included as the model with a null turn.
    models = challengers.where(F.col("n_samples") >= MIN_TRAINING_ROWS).select(
        "turn", "version", *MODEL
    )
    if initial_champion:
        models = models.unionByName(
            spark.createDataFrame(initial_champion.to_row()), allowMissingColumns=True
        )

    decisions = []
    champion_turn = None
    version = initial_champion and initial_champion.version
    for batch, test_sets in _iter_challenger_batches(challengers):
        should_score = F.col("turn").between(
            batch[0]["turn"], batch[-1]["turn"]
        ) | F.col("turn").eqNullSafe(champion_turn)
        correct_counts = _score(models.where(should_score), test_sets, champion_turn)
        for challenger in batch:
            turn = challenger["turn"]
            decision = {"champion_version": version, "status": INSUFFICIENT_DATA}
            if turn in test_sets:
                baseline_turn = turn if version is None else champion_turn
                if (baseline_turn, turn) not in correct_counts:
                    correct_counts |= _score(
                        models.where(F.col("turn") == champion_turn),
                        test_sets,
                        champion_turn,
                    )
                old_correct = correct_counts[baseline_turn, turn]
                new_correct = correct_counts[turn, turn]
                decision |= {
                    "old_correct": old_correct,
                    "new_correct": new_correct,
                    "status": LOWER_PRECISION,
                }
                if new_correct >= old_correct:
                    next_version = FIRST_VERSION if version is None else version + 1
                    champion_turn = turn
                    version = (
                        next_version
                        if challenger["version"] is None
                        else challenger["version"]
                    )
                    decision["status"] = PROMOTED
            decisions.append(decision | {"turn": turn, "active_version": version})
    return spark.createDataFrame(
        pa.Table.from_pylist(
            decisions, to_arrow_schema(StructType.fromDDL(to_ddl(_DECISIONS_SCHEMA)))
        )
    )


def _iter_challenger_batches(
    challengers: DataFrame,
) -> Iterator[tuple[list[dict], _ShadowTestSets]]:
    """Yield bounded batches of challenger metadata, with the test sets of those that had enough training rows."""
    remaining = challengers.select("turn", "version", "n_samples", "samples")
    while len(batch := remaining.orderBy("turn").limit(_TESTS_AT_ONCE).toArrow()):
        records = batch.drop_columns("samples").to_pylist()
        trained = (
            pair
            for pair in zip(records, batch["samples"])
            if pair[0]["n_samples"] >= MIN_TRAINING_ROWS
        )
        yield records, {
            record["turn"]: unpack_shadow_samples(samples.values)
            for record, samples in trained
        }
        if len(records) < _TESTS_AT_ONCE:
            return
        remaining = remaining.where(F.col("turn") > records[-1]["turn"])


def _score(
    models: DataFrame, test_sets: _ShadowTestSets, champion_turn: int | None
) -> dict[tuple[int | None, int], int]:
    """Count correct predictions, keyed by (model turn, test turn).

    The champion is scored on every test set, and other models only on those within their lookahead.
    """
    if not test_sets:
        return {}
    sc = models.sparkSession.sparkContext
    broadcast_test_sets = sc.broadcast(test_sets)
    turns = sorted(test_sets)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, turn in enumerate(batch["turn"].to_pylist()):
                model = Model.from_row(batch, index)
                test_turns = (
                    turns
                    if turn == champion_turn
                    else turns[bisect_left(turns, turn) :][:_FORESEEN_TESTS]
                )
                counts = [
                    model.n_correct(*broadcast_test_sets.value[test_turn])
                    for test_turn in test_turns
                ]
                yield pa.record_batch(
                    {
                        "turn": batch["turn"].take([index] * len(test_turns)),
                        "test": test_turns,
                        "n": counts,
                    }
                )

    if len(test_sets) > _FORESEEN_TESTS:
        models = models.repartition(sc.defaultParallelism)
    results = models.mapInArrow(
        score_partition, "turn bigint, test bigint, n bigint"
    ).collect()
    broadcast_test_sets.destroy()
    return {(turn, test_turn): n_correct for turn, test_turn, n_correct in results}
