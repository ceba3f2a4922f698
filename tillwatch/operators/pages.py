"""Paged event layout that supports both cheap sequential scans within a task and scoring all events in parallel.

A *page* holds the events between two checks for a promoted model. Values that do not depend on the active model are
precomputed in parallel: each event's tree score against the previous window, and the running amount moments within its
page. These are packed into *parcels* (compressed batches of consecutive pages), and a *shelf* is a block-sized
partition of parcels.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.features import feature_vector
from tillwatch.functions.numbers import finite_or_zero
from tillwatch.functions.packing import compressed, expanded
from tillwatch.models.ensemble import DEVIATION_SATURATION, Model, anomaly_score
from tillwatch.models.forest import FEATURES, WINDOW_ROWS, as_matrix, seeded_forest
from tillwatch.operators.contests import MIN_TRAINING_ROWS
from tillwatch.operators.enrichment import AMOUNT_SQL
from tillwatch.operators.online import SCORE_DECIMALS, deviation_score, with_tree_scores
from tillwatch.operators.training import SHADOW_ROWS, TRAINING_ROWS
from tillwatch.ordering.blocks import RangeBlocks
from tillwatch.ordering.running import running
from tillwatch.ordering.summaries import Count, WindowFrame, Moments
from tillwatch.schemas import EVENT_ORDER, Schema
from tillwatch.session import new_workspace_path

# Maximum number of pages per parcel. A task decompresses one parcel at a time.
MAX_PAGES = 128

SCORE_COLUMNS = (
    "tree_score",
    "deviation_score",
    "anomaly_score",
    "rolling_rate",
    "threshold_used",
    "is_anomaly",
)

# All the state from earlier pages that is needed to compute a page's scores and flags.
FINALIZED_PAGES_SCHEMA: Schema = {
    "_page": "bigint",
    "model_version": "bigint",
    "_is_first_reign": "boolean",
    "_learned": "struct<n bigint, mean double, m2 double>",
    "_opening_scores": "array<double>",
    "_rates": "array<double>",
    "_thresholds": "array<double>",
}

MomentsTuple = tuple[int, float, float]
"""Count, mean and sum of squared deviations (M2)."""

_AMOUNT_MOMENTS = Moments(AMOUNT_SQL)


class PromotedModel(NamedTuple):
    """A model and its promotion time, which is ``None`` for the initial model."""

    promoted_at: int | None
    model: Model


class EventSegment(NamedTuple):
    """Consecutive events from a page boundary. ``means`` and ``squares`` are the running amount mean and M2 per page."""

    msg_ids: pa.Array
    features: np.ndarray
    micros: np.ndarray
    labels: np.ndarray
    tree_scores: np.ndarray
    by_first: np.ndarray
    means: np.ndarray
    squares: np.ndarray

    @classmethod
    def of_parcel(cls, content: pa.Buffer) -> EventSegment:
        """Decompress a parcel into a segment holding all of its events."""
        rows = expanded(content)
        numeric_columns = (rows[name].to_numpy() for name in cls._fields[2:])
        return cls(
            rows["msg_id"].combine_chunks(),
            as_matrix(rows["features"]),
            *numeric_columns,
        )

    def between(self, start: int, stop: int | None = None) -> EventSegment:
        """Return the events in the index range ``[start, stop)``."""
        return EventSegment(*(column[start:stop] for column in self))

    def feature(self, name: str) -> np.ndarray:
        """Return the cleaned values of one feature."""
        return self.features[:, FEATURES.index(name)]

    @np.errstate(all="ignore")
    def scores(
        self,
        active: PromotedModel,
        opening_scores: np.ndarray,
        learned: Sequence[MomentsTuple],
        page_size: int,
    ) -> np.ndarray:
        """Compute anomaly scores bit-identical to ``PagedEvents.scored``, given the moments learned before each page."""
        tree_scores = self.by_first if active.promoted_at is None else self.tree_scores
        page, n_page = np.divmod(np.arange(len(tree_scores)), page_size)
        n_prior, prior_mean, prior_m2 = np.array(learned, float).T[:, page]
        page_mean = np.roll(self.means, 1)
        page_m2 = np.roll(self.squares, 1)
        n = np.maximum(n_prior, 0) + n_page
        delta = page_mean - prior_mean
        empty_masks = [n_page == 0, n_prior <= 0]
        mean = np.select(
            empty_masks, [prior_mean, page_mean], prior_mean + delta * n_page / n
        )
        cross_term = delta * delta * n_prior * n_page / n
        std = np.sqrt(
            np.select(empty_masks, [prior_m2, page_m2], prior_m2 + page_m2 + cross_term)
            / (n - 1)
        )
        deviations = np.fmin(
            1, np.abs(self.feature("amount") - mean) / (DEVIATION_SATURATION * std)
        )
        deviations[(n < 2) | (std == 0)] = 0
        scores = round_half_up(
            anomaly_score(
                np.append(opening_scores, tree_scores[len(opening_scores) :]),
                deviations,
            )
        )
        return np.where(np.isfinite(scores), scores, 0)


class SampleBuffer(NamedTuple):
    """Recent samples for training and testing a challenger, oldest first. Every column ends at the latest event."""

    amounts: np.ndarray = np.empty(0)
    features: np.ndarray = np.empty((0, len(FEATURES)))
    labels: np.ndarray = np.empty(0, np.int32)

    def followed_by(self, events: EventSegment) -> SampleBuffer:
        """Return a new buffer with the events appended and each column trimmed to its capacity."""
        new_columns = events.feature("amount"), events.features, events.labels
        capacities = TRAINING_ROWS, 2 * WINDOW_ROWS, SHADOW_ROWS
        return SampleBuffer(
            *(
                np.concatenate([old, new[-n:]])[-n:]
                for old, new, n in zip(self, new_columns, capacities)
            )
        )

    @np.errstate(over="ignore", invalid="ignore")
    def challenger(self, version: int) -> Model | None:
        """Train a challenger, fitting its trees on the last full window. Return ``None`` if there are too few samples."""
        if len(self.amounts) < MIN_TRAINING_ROWS:
            return None
        end = len(self.features) - len(self.amounts) % WINDOW_ROWS
        forest = seeded_forest().fitted(self.features[end - WINDOW_ROWS : end])
        # Shift by the first amount so that identical amounts have a standard deviation of exactly zero.
        shifted = self.amounts - self.amounts[0]
        return Model(
            version,
            len(shifted),
            float(self.amounts[0] + shifted.mean()),
            float(shifted.std(ddof=1)),
            forest,
        )

    def accuracy(self, model: Model) -> float:
        """Return the model's accuracy in the shadow test."""
        return model.n_correct(self.features[-SHADOW_ROWS:], self.labels) / SHADOW_ROWS


class PagedEvents:
    """Enriched events, numbered in time order and split into pages."""

    def __init__(self, events: DataFrame, initial_model: Model, page_size: int):
        self._spark = events.sparkSession
        self._page_rows = page_size
        self._columns = events.drop(*SCORE_COLUMNS, "model_version").columns
        self.folder = new_workspace_path(self._spark, "pages")
        blocks = RangeBlocks(events, EVENT_ORDER)
        self.n_rows = blocks.n_rows
        self._n_shelves = blocks.count

        numbered = running(
            events, EVENT_ORDER, before={"_number": Count()}, blocks=blocks
        )
        features_df = numbered.withColumn("features", feature_vector())
        if initial_model.forest.regrown() is seeded_forest():
            features_df = with_tree_scores(features_df, [], None).withColumn(
                "_by_first", F.col("tree_score")
            )
        else:
            features_df = with_tree_scores(
                features_df, [], None, others={"_by_first": initial_model.forest}
            )
        page = F.expr(f"_number div {page_size} AS _page")
        self._events = self._store(
            features_df.select(
                *self._columns, "_number", page, "tree_score", "_by_first"
            ),
            "events",
        )

    def shelves(self) -> Iterator[tuple[DataFrame, float]]:
        """Yield each shelf's sorted parcels, with ``starts_at`` and ``content``, and the next shelf's start time."""
        parcels = self._store(self._parcels(), "parcels", "shelf")
        start_times = dict(parcels.groupBy("shelf").agg(F.min("starts_at")).collect())
        for shelf in sorted(start_times):
            shelf_parcels = (
                parcels.filter(F.col("shelf") == shelf)
                .coalesce(1)
                .sortWithinPartitions("parcel")
            )
            yield shelf_parcels, start_times.get(shelf + 1, math.inf)

    def scored(self, finalized_pages: DataFrame) -> DataFrame:
        """Return all events with scores, flags and model versions, given pages in ``FINALIZED_PAGES_SCHEMA``."""
        page_moments_sql = _AMOUNT_MOMENTS.of_rows(
            WindowFrame("PARTITION BY _page ORDER BY _number", "1 PRECEDING")
        )
        offset_sql = f"int(_number % {self._page_rows})"
        column_exprs = {
            "_prior": _AMOUNT_MOMENTS.merged("_learned", "_on_page"),
            "tree_score": f"coalesce(get(_opening_scores, {offset_sql}), if(_is_first_reign, _by_first, tree_score))",
            "rolling_rate": f"nanvl(get(_rates, {offset_sql}), NULL)",
            "threshold_used": f"get(_thresholds, {offset_sql})",
        }
        score = anomaly_score(F.col("tree_score"), F.col("deviation_score"))
        # Force a sort-merge join: the pages grow with event volume but compress so well that Spark would broadcast them.
        return (
            self._events.withColumn("_on_page", F.expr(page_moments_sql))
            .join(finalized_pages.hint("merge"), "_page")
            .withColumns({name: F.expr(sql) for name, sql in column_exprs.items()})
            .withColumn("deviation_score", deviation_score("_prior"))
            .withColumn("anomaly_score", F.round(score, SCORE_DECIMALS))
            .withColumn(
                "is_anomaly", finite_or_zero("anomaly_score") > F.col("threshold_used")
            )
            .select(*self._columns, *SCORE_COLUMNS, "model_version")
        )

    def _parcels(self) -> DataFrame:
        pages_per_shelf = max(
            math.ceil(self.n_rows / self._page_rows / self._n_shelves), 1
        )
        projected = self._events.withColumn("features", feature_vector()).selectExpr(
            *("_number", "_page", "msg_id", "amount", "features"),
            "unix_micros(ts) AS micros",
            "coalesce(anomaly_label, 0) AS labels",
            "tree_score AS tree_scores",
            "_by_first AS by_first",
            f"int(_page div {pages_per_shelf}) AS shelf",
            f"_page div {MAX_PAGES} AS parcel",
        )

        def pack_parcel(rows: pa.Table) -> pa.Table:
            rows = rows.sort_by("_number")
            content = compressed(rows.drop_columns(["_number", "shelf", "parcel"]))
            shelf, parcel, starts_at = (
                rows[name][:1] for name in ("shelf", "parcel", "micros")
            )
            return pa.table(
                {
                    "shelf": shelf,
                    "parcel": parcel,
                    "starts_at": starts_at,
                    "content": [content],
                }
            )

        running_moments_sql = _AMOUNT_MOMENTS.of_rows(
            WindowFrame("PARTITION BY shelf, parcel, _page ORDER BY _number")
        )
        return (
            projected.repartitionById(self._n_shelves, "shelf")
            .withColumn("_so_far", F.expr(running_moments_sql))
            .withColumns(
                {"means": F.col("_so_far.mean"), "squares": F.col("_so_far.m2")}
            )
            .drop("_so_far", "_page", "amount")
            .groupBy("shelf", "parcel")
            .applyInArrow(
                pack_parcel,
                "shelf int, parcel bigint, starts_at bigint, content binary",
            )
        )

    def _store(self, rows: DataFrame, name: str, *partition: str) -> DataFrame:
        rows.write.partitionBy(*partition).parquet(f"{self.folder}/{name}")
        return self._spark.read.schema(rows.schema).parquet(f"{self.folder}/{name}")


def round_half_up(scores: np.ndarray) -> np.ndarray:
    """Round scores like Spark's ``round``: ties in the printed decimal value round away from zero."""
    scale = 10**SCORE_DECIMALS
    magnitudes = np.abs(scores)
    units = np.floor(magnitudes * scale)
    return np.copysign(units + (magnitudes >= (units + 0.5) / scale), scores) / scale
