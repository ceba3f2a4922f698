"""Replay the feedback loop on stored events: scores reveal drift, drift promotes models, and those score later events.

Each model swap affects the next one, so the decisions are inherently sequential. Everything else runs in parallel.
First, Spark precomputes whatever does not depend on the swaps and groups it into chunks. Then one pass per chunk makes
the decisions: a task resumes from the small state saved by the previous pass and writes its results for each page.
Finally, Spark joins the pages to the events and scores them all at once. The number of Spark jobs scales with the
number of blocks, not the number of swaps.

A task speculatively scores a segment of pages with the active model and finalizes those up to the first swap. The
lookahead is bounded by how long that model has been active, so the total number of rows scored, including the final
step, is less than three times the input.
"""

from __future__ import annotations

import pickle
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from itertools import accumulate, chain, groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwatch.functions.clock import MICROS_PER_SECOND, SECONDS_PER_MINUTE
from tillwatch.models.adaptive_window import detect_bucket_drifts
from tillwatch.models.controller import EventController
from tillwatch.models.ensemble import Model
from tillwatch.models.error_rate import DRIFT, ErrorRateDetector
from tillwatch.models.forest import WINDOW_ROWS
from tillwatch.operators.contests import INSUFFICIENT_DATA, LOWER_PRECISION, PROMOTED
from tillwatch.operators.drift import COOLDOWN_SECONDS, MONITORED_FEATURES
from tillwatch.operators.online import OnlineScorer
from tillwatch.operators.pages import (
    FINALIZED_PAGES_SCHEMA,
    PagedEvents,
    PromotedModel,
    SampleBuffer,
    MomentsTuple,
    EventSegment,
)
from tillwatch.operators.training import RETRAINING_RUNS_SCHEMA
from tillwatch.ordering.folds import State
from tillwatch.schemas import DRIFT_EVENTS, MODEL, SOURCE_MESSAGE, Schema, to_ddl
from tillwatch.sources.inputs import empty_dataframe, read_parquet

# Number of events between the scorer's checks for a newly promoted model.
CHECK_EVERY_ROWS = 500

# A segment excludes pages that start more than this many cooldowns ahead, which bounds the runs held in memory.
_MAX_COOLDOWNS = 256
_COOLDOWN_MICROS = COOLDOWN_SECONDS * MICROS_PER_SECOND

# Each output row populates exactly one of these columns. Rows with models are large, so rows per file are capped.
_LOOP_STATE_SCHEMA: Schema = {"loop": "binary"}
_LOOP_OUTPUT_SCHEMA: Schema = _LOOP_STATE_SCHEMA | {
    "page": f"struct<{to_ddl(FINALIZED_PAGES_SCHEMA)}>",
    "report": f"struct<{to_ddl(DRIFT_EVENTS | SOURCE_MESSAGE)}>",
    "run": f"struct<{to_ddl(RETRAINING_RUNS_SCHEMA)}>",
}
_OUTPUT_ROWS_PER_FILE = 1_024


class ReplayResult(NamedTuple):
    """Scored events, drift reports and retraining runs, plus the number of passes and total rows scored."""

    scored: DataFrame
    reports: DataFrame
    runs: DataFrame
    n_passes: int
    n_scored: int


def replay_feedback(
    events: DataFrame, active_model: Model | None, check_every: int = CHECK_EVERY_ROWS
) -> ReplayResult:
    """Replay enriched events through the feedback loop in time order, starting from the active model or a new one.

    At each check, the scorer loads the latest model promoted before the next event's timestamp.
    """
    if check_every < 1 or check_every % WINDOW_ROWS:
        raise ValueError(
            f"Models can be swapped only between windows of {WINDOW_ROWS} events."
        )
    spark = events.sparkSession
    active_model = active_model or OnlineScorer().model()
    schema = StructType.fromDDL(to_ddl(_LOOP_OUTPUT_SCHEMA))
    paged_events = PagedEvents(events, active_model, check_every)
    output_dir = f"{paged_events.folder}/findings"
    loop_state = pickle.dumps(_FeedbackLoop(active_model, check_every))
    n_passes = 0
    for n_passes, (chunk_df, ends_at) in enumerate(paged_events.shelves(), 1):
        path = f"{output_dir}/pass_no={n_passes}"
        output_df = chunk_df.mapInArrow(
            partial(_replay_chunk, loop_state, ends_at, to_arrow_schema(schema)), schema
        )
        output_df.write.option("maxRecordsPerFile", _OUTPUT_ROWS_PER_FILE).parquet(path)
        [(loop_state,)] = (
            read_parquet(spark, path, _LOOP_STATE_SCHEMA).dropna().collect()
        )

    output_df = (
        read_parquet(spark, output_dir, _LOOP_OUTPUT_SCHEMA)
        if n_passes
        else empty_dataframe(spark, _LOOP_OUTPUT_SCHEMA)
    )
    pages, reports, runs = (
        output_df.where(f"{name} IS NOT NULL").select(f"{name}.*")
        for name in ("page", "report", "run")
    )
    return ReplayResult(
        paged_events.scored(pages),
        reports,
        runs,
        n_passes,
        pickle.loads(loop_state).n_scored + paged_events.n_rows,
    )


def _replay_chunk(
    handed_over: bytes,
    ends_at: float,
    schema: pa.Schema,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Resume from the pickled loop state ``handed_over`` and yield one chunk's output rows, then the updated state."""
    loop = pickle.loads(handed_over)
    segments = (
        segment
        for batch in batches
        for segment in zip(batch["starts_at"].to_pylist(), batch["content"])
    )
    for (_, content), (until, _) in pairwise(chain(segments, [(ends_at, None)])):
        pending = EventSegment.of_parcel(content.as_buffer())
        while len(pending.micros):
            pending, outputs = loop.advance(pending, until)
            for name, rows in outputs.items():
                if rows:
                    yield _build_sparse_batch(
                        schema, name, _to_struct_array(rows, schema.field(name).type)
                    )
    yield _build_sparse_batch(schema, "loop", pa.array([pickle.dumps(loop)]))


def _to_struct_array(rows: list[dict], struct_type: pa.StructType) -> pa.StructArray:
    """Convert rows to a struct array. ``model`` columns stay in Arrow because a model has thousands of nodes."""

    def build_column(struct_field: pa.Field) -> pa.Array:
        if struct_field.name not in MODEL:
            return pa.array(
                [row.get(struct_field.name) for row in rows], struct_field.type
            )
        arrays = (
            (
                row["model"][struct_field.name].chunk(0)
                if "model" in row
                else pa.nulls(1, struct_field.type)
            )
            for row in rows
        )
        return pa.concat_arrays([array.cast(struct_field.type) for array in arrays])

    return pa.StructArray.from_arrays(
        [build_column(struct_field) for struct_field in struct_type],
        fields=list(struct_type),
    )


def _build_sparse_batch(
    schema: pa.Schema, name: str, values: pa.Array
) -> pa.RecordBatch:
    columns = [
        values if column.name == name else pa.nulls(len(values), column.type)
        for column in schema
    ]
    return pa.record_batch(columns, schema=schema)


class _Event(NamedTuple):
    micros: int
    msg_id: int | None


class _SegmentOutcome(NamedTuple):
    """The results derived from a segment's scores, with the updated controller and detector states."""

    rates: np.ndarray
    thresholds: np.ndarray
    reports: list[dict]
    triggers: dict[int, str]
    states: tuple[State, State, _DriftState]


class _FeedbackLoop:
    """Feedback loop state as of the last finalized page."""

    def __init__(self, first: Model, page_rows: int):
        self._page_rows = page_rows
        self._page = 0
        self.n_scored = 0
        self._threshold = EventController().start
        self._errors = ErrorRateDetector.start
        self._watch = _DriftState()
        self._samples = SampleBuffer()
        self._open(PromotedModel(None, first))

    def advance(
        self, pending: EventSegment, ends_at: float
    ) -> tuple[EventSegment, dict[str, list[dict]]]:
        """Finalize at least one page and return the remaining events and the output rows.

        ``ends_at`` is the timestamp of the first event after ``pending``.
        """
        page_rows, active = self._page_rows, self._reign
        page_ends = self._page_ends(pending, ends_at)
        events = pending.between(0, len(page_ends) * page_rows)
        moments = list(
            accumulate(
                _iter_page_amount_moments(events, page_rows),
                _joined,
                initial=self._learned,
            )
        )
        first_window_scores = (
            active.model.forest.trimmed().scores(events.features[:WINDOW_ROWS])
            if self._opens
            else np.empty(0)
        )
        scores = events.scores(active, first_window_scores, moments, page_rows)
        self.n_scored += len(scores)

        outcome = self._outcome(events, scores, page_ends[-1])
        runs, next_active, n_finalized = self._retrain(
            events, outcome.triggers, page_ends
        )
        if n_finalized < len(page_ends):
            events = events.between(0, n_finalized * page_rows)
            outcome = self._outcome(
                events, scores[: n_finalized * page_rows], page_ends[n_finalized - 1]
            )
        pages = [
            {
                "_page": self._page + i,
                "model_version": active.model.version,
                "_is_first_reign": active.promoted_at is None,
                "_learned": moments[i],
                "_opening_scores": None if i else first_window_scores,
                "_rates": outcome.rates[i * page_rows :][:page_rows],
                "_thresholds": outcome.thresholds[i * page_rows :][:page_rows],
            }
            for i in range(n_finalized)
        ]

        self._threshold, self._errors, self._watch = outcome.states
        self._page, self._samples = self._page + n_finalized, self._samples.followed_by(
            events
        )
        if next_active is active:
            self._opens, self._learned = False, moments[n_finalized]
            self._reach += min(self._reach, n_finalized)
        else:
            self._open(next_active)
        return pending.between(len(events.micros)), {
            "page": pages,
            "report": outcome.reports,
            "run": runs,
        }

    def _open(self, promoted: PromotedModel) -> None:
        n = promoted.model.amount_n
        mean = promoted.model.amount_mean
        std = promoted.model.amount_std
        self._reign, self._opens, self._reach = promoted, True, 1
        self._learned = n, mean, std * std * max(n - 1, 0)

    def _page_ends(self, pending: EventSegment, ends_at: float) -> list[float]:
        """Return the timestamp of the first event after each page of the next segment.

        The lookahead can extend to the end of the cooldown, since no model swap can happen during it.
        """
        starts = pending.micros[:: self._page_rows].tolist()
        n_lookahead = max(
            self._reach,
            bisect_right(starts, self._watch.last_trigger + _COOLDOWN_MICROS),
        )
        return [*starts[1:], ends_at][
            : min(
                n_lookahead,
                bisect_right(starts, starts[0] + _MAX_COOLDOWNS * _COOLDOWN_MICROS),
            )
        ]

    def _outcome(
        self, events: EventSegment, scores: np.ndarray, until: float
    ) -> _SegmentOutcome:
        (rates, thresholds), threshold_state = EventController().run(
            self._threshold, scores
        )
        (statuses, *_), error_state = ErrorRateDetector().run(
            self._errors, (scores > thresholds) != events.labels
        )
        error_drifts = _get_events_at(events, np.flatnonzero(statuses == DRIFT))
        drift_state, reports, triggers = self._watch.after(
            _aggregate_by_minute(events, scores), error_drifts, until
        )
        return _SegmentOutcome(
            rates,
            thresholds,
            reports,
            triggers,
            (threshold_state, error_state, drift_state),
        )

    def _retrain(
        self, events: EventSegment, triggers: dict[int, str], page_ends: list[float]
    ) -> tuple[list[dict], PromotedModel, int]:
        """Retrain on each trigger through the end of the first page with a promotion.

        Return the retraining runs, the resulting active model and the number of pages covered.
        """
        runs = []
        active = self._reign
        n_pages = len(page_ends)
        for time, reason in triggers.items():
            if time >= page_ends[n_pages - 1]:
                break
            samples = self._samples.followed_by(
                events.between(0, bisect_right(events.micros, time))
            )
            n_samples = len(samples.amounts)
            run = {
                "msg_id": time,
                "ts": time,
                "reason": reason,
                "n_samples": n_samples,
                "status": INSUFFICIENT_DATA,
            }
            if challenger := samples.challenger(active.model.version + 1):
                old_accuracy = samples.accuracy(active.model)
                new_accuracy = samples.accuracy(challenger)
                run |= {
                    "old_accuracy": old_accuracy,
                    "new_accuracy": new_accuracy,
                    "status": LOWER_PRECISION,
                }
                if new_accuracy >= old_accuracy:
                    active = PromotedModel(time, challenger)
                    n_pages = bisect_right(page_ends, time) + 1
                    run |= {"status": PROMOTED, "model": challenger.to_row()}
            runs.append(run | {"active_version": active.model.version})
        return runs, active, n_pages


@dataclass(frozen=True)
class _DriftState:
    """The features' adaptive windows, the share of the minute that is still open, and the cooldown.

    ``tied_drift`` is the time of an error drift whose instant goes on beyond the pages that have been watched.
    """

    windows: dict[str, np.ndarray] = field(
        default_factory=lambda: dict.fromkeys(MONITORED_FEATURES, np.empty((0, 3)))
    )
    open_minute: Sequence[dict] = ()
    tied_drift: frozenset[int] = frozenset()
    last_trigger: float = -np.inf

    def after(
        self, minute_aggregates: list[dict], error_drifts: list[_Event], until: float
    ) -> tuple[_DriftState, list[dict], dict[int, str]]:
        """Advance to the next event's timestamp and return the new state, drift reports and trigger reasons by time."""
        by_minute = groupby(
            [*self.open_minute, *minute_aggregates], key=itemgetter("minute")
        )
        minutes = [reduce(_merge_minute_aggregates, group) for _, group in by_minute]
        closed = [
            minute
            for minute in minutes
            if minute["minute"] + SECONDS_PER_MINUTE * MICROS_PER_SECOND <= until
        ]

        reports, windows = [
            _build_drift_report(event, "error_rate", "concept", "DDM")
            for event in error_drifts
        ], {}
        for feature, window in self.windows.items():
            buckets = np.vstack([window, *(minute[feature] for minute in closed)])
            drift_indices, window_start = detect_bucket_drifts(
                *buckets.T, n_tested=len(window)
            )
            reports += [
                _build_drift_report(
                    closed[i - len(window)]["last"], feature, "data", "ADWIN"
                )
                for i in drift_indices
            ]
            windows[feature] = buckets[window_start:]

        concept_drift_times = self.tied_drift | {event.micros for event in error_drifts}
        triggers, last_trigger = {}, self.last_trigger
        for time in sorted(concept_drift_times | {report["ts"] for report in reports}):
            if last_trigger + _COOLDOWN_MICROS <= time < until:
                triggers[time], last_trigger = (
                    "concept" if time in concept_drift_times else "data"
                ), time
        return (
            _DriftState(
                windows,
                minutes[len(closed) :],
                concept_drift_times & {until},
                last_trigger,
            ),
            reports,
            triggers,
        )


def _get_events_at(events: EventSegment, indices: np.ndarray) -> list[_Event]:
    return list(
        map(
            _Event,
            events.micros[indices].tolist(),
            events.msg_ids.take(indices).to_pylist(),
        )
    )


def _iter_page_amount_moments(
    events: EventSegment, page_rows: int
) -> Iterator[MomentsTuple]:
    for start, end in pairwise(
        [*range(0, len(events.micros), page_rows), len(events.micros)]
    ):
        yield end - start, events.means[end - 1].item(), events.squares[end - 1].item()


@np.errstate(over="ignore", invalid="ignore")
def _aggregate_by_minute(events: EventSegment, scores: np.ndarray) -> list[dict]:
    """Return a partial aggregate per minute, with its last event and the moments of the monitored features."""
    minutes = events.micros - events.micros % (SECONDS_PER_MINUTE * MICROS_PER_SECOND)
    starts = np.flatnonzero(np.append(True, minutes[1:] != minutes[:-1]))
    counts = np.diff(starts, append=len(minutes))
    aggregates = {
        "minute": minutes[starts].tolist(),
        "last": _get_events_at(events, starts + counts - 1),
    }
    for name in MONITORED_FEATURES:
        values = scores if name == "anomaly_score" else events.feature(name)
        deltas = values - np.repeat(values[starts], counts)
        mean_deltas = np.add.reduceat(deltas, starts) / counts
        m2 = np.add.reduceat((deltas - np.repeat(mean_deltas, counts)) ** 2, starts)
        aggregates[name] = zip(
            counts.tolist(), (values[starts] + mean_deltas).tolist(), m2.tolist()
        )
    return [dict(zip(aggregates, row)) for row in zip(*aggregates.values())]


def _joined(first: MomentsTuple, second: MomentsTuple) -> MomentsTuple:
    if not first[0]:
        return second
    n = first[0] + second[0]
    delta = second[1] - first[1]
    return (
        n,
        first[1] + delta * second[0] / n,
        first[2] + second[2] + delta * delta * first[0] * second[0] / n,
    )


def _merge_minute_aggregates(first: dict, second: dict) -> dict:
    return second | {
        name: _joined(first[name], second[name]) for name in MONITORED_FEATURES
    }


def _build_drift_report(
    event: _Event, feature: str, drift_type: str, detector: str
) -> dict:
    metadata = {"feature": feature, "drift_type": drift_type, "detector": detector}
    return metadata | {"ts": event.micros, "msg_id": event.msg_id}
