"""Assign rows to fixed-length periods, each starting at the first row after the previous period expires.

Used for alert suppression, the cooldown after a retraining trigger and the lazily reset velocity counter.
Boundaries depend on when the previous period started, so neither tumbling nor session windows can express them.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.clock import MICROS_PER_SECOND
from tillwatch.ordering.folds import Fold, SpeculativeRun, fold_rows

_MIN_TIME = -(1 << 70)
_MAX_SAMPLED_TRANSITIONS = 64
_MAX_STORED_TRANSITIONS = 2_048

Period = tuple[int, int]
"""The current period's start time, in epoch microseconds, and its row count."""


class _PeriodTransitions(NamedTuple):
    """Lookup table from the expiry time of a block's incoming period to the block's final period."""

    n_rows: int
    last_time: int
    length: int
    expiry_after: int
    expiry_up_to: np.ndarray
    closings: np.ndarray

    def closing(self, expiry: int) -> Period | None:
        if not (
            len(self.closings) and self.expiry_after < expiry <= self.expiry_up_to[-1]
        ):
            return None
        return tuple(self.closings[np.searchsorted(self.expiry_up_to, expiry)].tolist())


def _compute_transitions(
    times: np.ndarray, length: int, earliest_expiry: int, limit: int
) -> _PeriodTransitions:
    """Compute the block's final period for every row that could start its first new period.

    Period chains from nearby rows converge quickly, so there are few distinct final states. Any beyond
    ``limit`` are left to a speculative run.
    """
    n_rows = len(times)
    next_start = np.searchsorted(times, times + length)
    last_start = np.where(next_start < n_rows, next_start, np.arange(n_rows))
    while not np.array_equal(advanced := last_start[last_start], last_start):
        last_start = advanced
    first_idx = int(np.searchsorted(times, max(earliest_expiry, int(times[0]))))
    candidates = np.arange(first_idx, min(next_start[0] + 1, n_rows))
    distinct = candidates[np.diff(last_start[candidates], append=-1) != 0][:limit]
    final_states = np.column_stack(
        [times[last_start[distinct]], n_rows - last_start[distinct]]
    )
    expiry_after = int(times[first_idx - 1]) if first_idx else _MIN_TIME
    return _PeriodTransitions(
        n_rows, int(times[-1]), length, expiry_after, times[distinct], final_states
    )


def _find_period_start_indices(
    times: np.ndarray, lengths: np.ndarray, key_starts: np.ndarray
) -> np.ndarray:
    """Return the index of each row's period start. The first row of each key always starts a period.

    Gaps between rows are capped at one period length, and gaps between keys are set to exactly that. All period
    starts then form a single chain, which is traversed by pointer doubling.
    """
    gaps = np.minimum(times[1:], times[:-1] + lengths[:-1]) - times[:-1]
    gaps[key_starts - 1] = lengths[key_starts - 1]
    elapsed = np.concatenate([[0], np.cumsum(gaps)])[: len(times)]
    jump = np.append(np.searchsorted(elapsed, elapsed + lengths), len(times))
    starts = np.zeros(1, np.int64)
    while starts[-1] < len(times):
        starts = np.concatenate([starts, jump[starts]])
        jump = jump[jump]
    return np.repeat(starts[:-1], np.diff(starts))


class PeriodAssigner(Fold):
    """Fold that starts a new period at the first row at or after the current period's expiry."""

    inputs = ("_time", "_length")
    outputs = {"_opened": "bigint", "period_position": "bigint"}
    start = (_MIN_TIME, 0)

    def run(
        self, state: Period, times: np.ndarray, lengths: np.ndarray
    ) -> tuple[Sequence[np.ndarray], Period]:
        start_time, position = state
        n_carried = (
            0
            if start_time == _MIN_TIME
            else int(np.searchsorted(times, start_time + lengths[0]))
        )
        starts, positions = self.run_keys(
            np.array([0, len(times) - n_carried]),
            times[n_carried:],
            lengths[n_carried:],
        )
        if n_carried:
            starts = np.concatenate([np.full(n_carried, start_time), starts])
            positions = np.concatenate([position + 1 + np.arange(n_carried), positions])
        return (starts, positions), (int(starts[-1]), int(positions[-1]))

    def run_keys(
        self, offsets: np.ndarray, times: np.ndarray, lengths: np.ndarray
    ) -> Sequence[np.ndarray]:
        start_indices = _find_period_start_indices(times, lengths, offsets[1:-1])
        return times[start_indices], np.arange(1, len(times) + 1) - start_indices

    def sketch(self, times: np.ndarray, lengths: np.ndarray) -> _PeriodTransitions:
        return _compute_transitions(
            times, int(lengths[0]), _MIN_TIME, _MAX_SAMPLED_TRANSITIONS
        )

    def notes(
        self, state: Period, times: np.ndarray, lengths: np.ndarray
    ) -> _PeriodTransitions:
        return _compute_transitions(
            times, int(lengths[0]), state[0] + int(lengths[0]), _MAX_STORED_TRANSITIONS
        )

    def predict(
        self,
        state: Period,
        sketch: _PeriodTransitions,
        speculative_run: SpeculativeRun | None,
    ) -> tuple[Period, bool]:
        start_time, n_rows = state
        expiry = start_time + sketch.length
        if expiry > sketch.last_time:
            return (start_time, n_rows + sketch.n_rows), True
        final_state = sketch.closing(expiry) or (
            speculative_run and speculative_run.notes.closing(expiry)
        )
        if final_state:
            return final_state, True
        # Only dense traffic has too many transitions to store, so estimate by assuming back-to-back periods.
        return (
            sketch.last_time - (sketch.last_time - expiry) % sketch.length,
            0,
        ), False


def with_periods(
    df: DataFrame,
    order: Sequence[str],
    keys: Sequence[str],
    seconds: Column,
    last_period_start: int | None = None,
) -> DataFrame:
    """Add ``period_start`` and a 1-based ``period_position``, using the first order column as the timestamp.

    Rows inside a period do not extend it. Without keys, ``last_period_start`` resumes a period from an earlier run.
    """
    timed_df = df.withColumns(
        {
            "_time": F.unix_micros(order[0]),
            "_length": seconds.cast("bigint") * MICROS_PER_SECOND,
        }
    )
    initial_states = None if last_period_start is None else {(): (last_period_start, 1)}
    return fold_rows(
        timed_df, PeriodAssigner(), order, keys, initial_states
    ).selectExpr(
        *df.columns, "timestamp_micros(_opened) AS period_start", "period_position"
    )
