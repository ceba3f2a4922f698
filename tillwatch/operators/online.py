"""Online learning: each event is scored using only earlier events, then used to update the model.

Although this looks sequential, it can be parallelized. The prior amount statistics are a running aggregate, and an
event's tree score uses the masses of the preceding 250-row window, so all windows are scored in parallel.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StructField, StructType

from tillwatch.functions.features import feature_vector
from tillwatch.models.controller import EventController
from tillwatch.models.ensemble import (
    FIRST_VERSION,
    DEVIATION_SATURATION,
    Model,
    anomaly_score,
)
from tillwatch.models.forest import (
    NODE_TYPE,
    WINDOW_ROWS,
    Forest,
    as_matrix,
    seeded_forest,
)
from tillwatch.operators.enrichment import AMOUNT_SQL
from tillwatch.operators.thresholds import steer_in_place
from tillwatch.ordering.blocks import RangeBlocks
from tillwatch.ordering.folds import STATE_COLUMN, State, as_state, collect_final_states
from tillwatch.ordering.running import running
from tillwatch.ordering.summaries import Count, Moments, sample_std
from tillwatch.ordering.trailing import (
    CHUNK,
    IS_OWN,
    OVERLAPS_PER_CHUNK,
    assign_overlapping_chunks,
)
from tillwatch.schemas import EVENT_ORDER
from tillwatch.session import freeze, ship_package, run_concurrently

SCORE_DECIMALS = 6
SAVE_EVERY_ROWS = 1_000

_AMOUNT_MOMENTS = Moments(AMOUNT_SQL)
_WORKING_COLUMNS = ("features", "_number", "_prior")


def deviation_score(prior: str) -> Column:
    """Score from 0 to 1 how far the amount deviates from the mean in the moments column ``prior``."""
    std = sample_std(prior)
    distance = F.expr(f"abs({AMOUNT_SQL} - {prior}.mean)")
    return F.when(
        std > 0, F.least(F.lit(1.0), distance / (DEVIATION_SATURATION * std))
    ).otherwise(0.0)


def score_deviations(transactions: DataFrame) -> DataFrame:
    """Score each amount by its distance from the mean of all preceding amounts."""
    with_prior = running(
        transactions.select(*EVENT_ORDER, "amount"),
        EVENT_ORDER,
        before={"prior": _AMOUNT_MOMENTS},
    )
    return with_prior.select(
        "msg_id",
        F.col("prior.n").alias("n_prior"),
        F.col("prior.mean").alias("prior_mean"),
        sample_std("prior").alias("prior_std"),
        deviation_score("prior").alias("deviation_score"),
    )


def deviation_states(events: DataFrame, interval: int = SAVE_EVERY_ROWS) -> DataFrame:
    """Return snapshots of the deviation model's state every ``interval`` events and after the last event."""
    amounts = events.select(*EVENT_ORDER, "amount")
    n_learned = F.col("learned.n")
    return (
        running(amounts, EVENT_ORDER, through={"learned": _AMOUNT_MOMENTS})
        .where(
            (n_learned % interval == 0)
            | (n_learned == amounts.agg(F.count("*")).scalar())
        )
        .selectExpr(
            "learned.n AS n_learned",
            "msg_id",
            "ts",
            "learned.mean AS amount_mean",
            "learned.m2 AS amount_m2",
        )
    )


class _TaskLayout(NamedTuple):
    """The number of chunks in a stream and the number of tasks they are distributed across, in order."""

    n_tasks: int
    n_chunks: int

    @classmethod
    def for_rows(cls, n_rows: int, n_blocks: int) -> _TaskLayout:
        n_chunks = max(1, math.ceil(n_rows / (WINDOW_ROWS * OVERLAPS_PER_CHUNK)))
        return cls(min(n_blocks, n_chunks), n_chunks)


def with_tree_scores(
    numbered: DataFrame,
    keys: Sequence[str],
    forest: Forest | None,
    prior_vectors: Sequence[Sequence[float]] = (),
    task_layout: _TaskLayout | None = None,
    regrow: bool = False,
    others: Mapping[str, Forest] | None = None,
) -> DataFrame:
    """Add ``tree_score`` to rows with ``features`` and a row index ``_number`` that continues from ``prior_vectors``.

    The first window is scored with the forest's stored masses. If ``forest`` is None, the seeded forest is used. In
    later windows, traversal stops at the forest's existing leaves unless ``regrow`` is set. With ``task_layout``, the
    output is ordered across partitions. Each forest in ``others`` adds another score column, named after its key.
    """
    ship_package(numbered.sparkSession)
    chunks = assign_overlapping_chunks(numbered, "_number", WINDOW_ROWS)
    if task_layout:
        task_id = F.expr(
            f"int({CHUNK} * {task_layout.n_tasks} div {task_layout.n_chunks})"
        )
        chunks = chunks.withColumn("_task", task_id).repartitionById(
            task_layout.n_tasks, "_task"
        )
        keys = ["_task"]
    forests = {"tree_score": forest, **(others or {})}
    schema = StructType(
        [*chunks.schema, *(StructField(name, DoubleType()) for name in forests)]
    )

    def score_chunk(chunk: pa.Table) -> pa.Table:
        chunk = chunk.sort_by("_number")
        vectors = as_matrix(chunk["features"])
        is_first_chunk = chunk[CHUNK][0].as_py() == 0
        if is_first_chunk and prior_vectors:
            vectors = np.vstack([prior_vectors, vectors])
        for name, base_forest in forests.items():
            trees = (
                base_forest.regrown()
                if base_forest and regrow
                else base_forest or seeded_forest()
            )
            scores = trees.scores_by_window_before(vectors)
            if is_first_chunk:
                scores[:WINDOW_ROWS] = (
                    base_forest.trimmed().scores(vectors[:WINDOW_ROWS])
                    if base_forest
                    else 0
                )
            chunk = chunk.append_column(name, pa.array(scores[-len(chunk) :]))
        return chunk.filter(chunk[IS_OWN]).cast(to_arrow_schema(schema))

    return (
        chunks.groupBy(*keys, CHUNK)
        .applyInArrow(score_chunk, schema)
        .drop(CHUNK, IS_OWN, "_task")
    )


def score_windows(events: DataFrame, forest: Forest | None) -> DataFrame:
    """Score each window of events using the forest's splits and the masses learned from the previous window."""
    vectors = events.select(*EVENT_ORDER, feature_vector().alias("features"))
    numbered = running(vectors, EVENT_ORDER, before={"_number": Count()}).drop("ts")
    return with_tree_scores(numbered, [], forest).selectExpr(
        "msg_id", f"_number div {WINDOW_ROWS} AS window_no", "tree_score"
    )


@dataclass(frozen=True)
class OnlineScorer:
    """The full state of an online scorer. It is JSON-serializable, and its size is independent of event volume.

    ``amounts`` holds the count, mean and sum of squared deviations of the amounts. ``recent`` holds the feature
    vectors of the last full window and the current partial one. ``nodes`` holds the trees of a loaded model; a new
    scorer uses the seeded forest. ``clock`` is the timestamp of the last event, in epoch microseconds.
    """

    version: int = FIRST_VERSION
    amounts: Sequence[float] = (0, 0.0, 0.0)
    recent: list[list[float]] = field(default_factory=list)
    nodes: list[dict] | None = None
    threshold: State = EventController().start
    clock: int | None = None

    @classmethod
    def fresh(cls, start_threshold: float) -> OnlineScorer:
        """Create an untrained scorer with its threshold rounded to the nearest hundredth."""
        return cls(threshold=EventController(round(start_threshold * 100)).start)

    def adopt(self, model: Model) -> OnlineScorer:
        """Return a scorer that resumes learning from a saved model, keeping the current threshold."""
        amounts = (
            model.amount_n,
            model.amount_mean,
            model.amount_std**2 * max(model.amount_n - 1, 0),
        )
        nodes = model.forest.to_nodes().to_pylist()
        return replace(
            self, version=model.version, amounts=amounts, recent=[], nodes=nodes
        )

    def model(self) -> Model:
        """Return the model that would score the next event."""
        n, mean, m2 = self.amounts
        forest = self._loaded_forest() or seeded_forest().trimmed()
        if len(self.recent) >= WINDOW_ROWS:
            forest = forest.regrown().fitted(np.array(self.recent[:WINDOW_ROWS]))
        return Model(
            self.version, n, mean, math.sqrt(m2 / (n - 1)) if n > 1 else 0.0, forest
        )

    def score(
        self, events: DataFrame, order: Sequence[str], frozen: bool = False
    ) -> tuple[DataFrame, OnlineScorer]:
        """Score, flag and learn from the events. Return the scored events and the updated scorer.

        Set ``frozen`` if the result needs to be materialized: the final threshold is then read from it, saving a pass.
        """
        blocks = RangeBlocks(events, order)
        n_numbered = len(self.recent) + blocks.n_rows
        task_layout = _TaskLayout.for_rows(n_numbered, blocks.count)
        scored = freeze(self._with_scores(events, blocks, task_layout))

        def apply_thresholds() -> tuple[DataFrame, State]:
            flagged = steer_in_place(
                scored.drop(*_WORKING_COLUMNS),
                task_layout.n_tasks,
                as_state(self.threshold),
            )
            if frozen:
                flagged = freeze(flagged)
            return flagged.drop(STATE_COLUMN), collect_final_states(flagged, order).get(
                (), self.threshold
            )

        (flagged, threshold), updated_scorer = run_concurrently(
            events.sparkSession,
            apply_thresholds,
            lambda: self._after_learning(scored, n_numbered, order[0]),
        )
        result = flagged.withColumn("model_version", F.lit(self.version).cast("bigint"))
        return result, replace(updated_scorer, threshold=threshold)

    def score_per_key(
        self, events: DataFrame, order: Sequence[str], keys: Sequence[str]
    ) -> DataFrame:
        """Add tree, deviation and anomaly scores, using an independent copy of this scorer for each key."""
        return self._with_scores(events, RangeBlocks(events, order, keys)).drop(
            *_WORKING_COLUMNS
        )

    def _with_scores(
        self,
        events: DataFrame,
        blocks: RangeBlocks,
        task_layout: _TaskLayout | None = None,
    ) -> DataFrame:
        initial_moments = (
            "struct({}L AS n, double('{!r}') AS mean, double('{!r}') AS m2)".format(
                *self.amounts
            )
        )
        numbered = running(
            events,
            blocks.order,
            blocks.keys,
            before={"_prior": _AMOUNT_MOMENTS},
            blocks=blocks,
        ).withColumns(
            {
                "features": feature_vector(),
                "_number": F.col("_prior.n") + len(self.recent),
                "_prior": F.expr(_AMOUNT_MOMENTS.merged(initial_moments, "_prior")),
            }
        )
        score = anomaly_score(F.col("tree_score"), F.col("deviation_score"))
        return (
            with_tree_scores(
                numbered,
                blocks.keys,
                self._loaded_forest(),
                self.recent,
                task_layout,
                regrow=True,
            )
            .withColumn("deviation_score", deviation_score("_prior"))
            .withColumn("anomaly_score", F.round(score, SCORE_DECIMALS))
        )

    def _loaded_forest(self) -> Forest | None:
        return (
            Forest.from_nodes(pa.array(self.nodes, NODE_TYPE)) if self.nodes else None
        )

    def _after_learning(
        self, scored: DataFrame, n_numbered: int, time: str
    ) -> OnlineScorer:
        n_retained = WINDOW_ROWS + n_numbered % WINDOW_ROWS
        updated_moments = _AMOUNT_MOMENTS.merged(
            "_prior", f"struct(1L AS n, {AMOUNT_SQL} AS mean, 0D AS m2)"
        )
        tail_df = scored.where(F.col("_number") >= n_numbered - n_retained).selectExpr(
            "_number",
            "features",
            f"{updated_moments} AS amounts",
            f"unix_micros({time}) AS clock",
        )
        tail_rows = sorted(tail_df.collect())
        if not tail_rows:
            return self
        recent = [*self.recent, *(row.features for row in tail_rows)][-n_retained:]
        return replace(
            self,
            amounts=tuple(tail_rows[-1].amounts),
            recent=recent,
            clock=tail_rows[-1].clock,
        )
