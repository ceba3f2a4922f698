"""The drift detection method, DDM (Gama, Medas, Castillo and Rodrigues, "Learning with Drift Detection", 2004).

With ``p`` the error rate since the last reset and ``s`` its standard error, the detector tracks ``p_min`` and
``s_min``, their values where ``p + s`` was lowest. It signals a warning when ``p + s`` exceeds
``p_min + 2 * s_min``, and a drift when it exceeds ``p_min + 3 * s_min``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tillwatch.ordering.folds import Fold, State, SpeculativeRun

# Minimum row count before testing starts, and the warning and drift thresholds in standard errors.
MIN_TESTED_ROWS = 30
WARNING_ERRORS, DRIFT_ERRORS = 2, 3

STABLE, WARNING, DRIFT = 0, 1, 2

_LOOKAHEAD = 4_096


class _DetectorTrace(NamedTuple):
    """Per-row detector statistics for a chunk, assuming no reset. ``level`` (``p + s``) is NaN during warm-up."""

    n_seen: np.ndarray
    n_errors: np.ndarray
    best_rate: np.ndarray
    best_spread: np.ndarray
    level: np.ndarray

    def exceeds(self, standard_errors: int) -> np.ndarray:
        return self.level > self.best_rate + standard_errors * self.best_spread

    def state_after(self, row: int) -> State:
        return tuple(column[row].item() for column in self[:4])


def _compute_trace(state: State, errors: np.ndarray) -> _DetectorTrace:
    n_seen = state[0] + np.arange(len(errors) + 1)
    n_errors = state[1] + np.cumsum(np.append(0, errors))
    rate = n_errors / np.where(n_seen >= MIN_TESTED_ROWS, n_seen, np.nan)
    std_error = np.sqrt(rate * (1 - rate) / n_seen)
    # Index 0 holds the minimum carried over from before this chunk.
    rate[0], std_error[0] = state[2:]
    level = rate + std_error
    is_new_min = level[1:] < np.fmin.accumulate(level)[:-1]
    min_idx = np.maximum.accumulate(is_new_min * np.arange(1, len(level)))
    return _DetectorTrace(
        n_seen[1:], n_errors[1:], rate[min_idx], std_error[min_idx], level[1:]
    )


class ErrorRateDetector(Fold):
    """DDM as a fold. The state is the row and error counts since the last reset, plus ``p_min`` and ``s_min``.

    Runs that were reset at different rows rarely converge, so frequent drifts make state prediction ineffective.
    However, each row is a single bit, so a sequential run of 64 blocks is no larger than one block of doubles.
    """

    inputs = ("_is_error",)
    outputs = {"_verdict": "int", "n_seen": "bigint", "n_errors": "bigint"}
    start = (0, 0, math.inf, math.inf)
    longest_leg = 64

    def run(
        self, state: State, errors: np.ndarray
    ) -> tuple[Sequence[np.ndarray], State]:
        outputs = np.empty((3, len(errors)), np.int64)
        offset = 0
        while offset < len(errors):
            trace = _compute_trace(state, errors[offset : offset + _LOOKAHEAD])
            is_drift = trace.exceeds(DRIFT_ERRORS)
            statuses = np.where(
                is_drift, DRIFT, trace.exceeds(WARNING_ERRORS) * WARNING
            )
            outputs[:, offset : offset + _LOOKAHEAD] = (
                statuses,
                trace.n_seen,
                trace.n_errors,
            )
            if is_drift.any():
                offset = offset + is_drift.argmax() + 1
                state = self.start
            else:
                offset = offset + _LOOKAHEAD
                state = trace.state_after(-1)
        return outputs, state

    def run_keys(self, offsets: np.ndarray, errors: np.ndarray) -> np.ndarray:
        """Run the detector per key. Keys with too few rows to test are only counted, in one vectorised pass."""
        sizes = np.diff(offsets)
        cumulative_errors = np.cumsum(np.append(0, errors))
        key_start = np.repeat(offsets[:-1], sizes)
        n_seen = np.arange(1, len(errors) + 1) - key_start
        outputs = np.array(
            [
                np.full(len(errors), STABLE),
                n_seen,
                cumulative_errors[1:] - cumulative_errors[key_start],
            ]
        )
        for key in np.flatnonzero(sizes >= MIN_TESTED_ROWS):
            key_rows = slice(offsets[key], offsets[key + 1])
            outputs[:, key_rows] = self.run(self.start, errors[key_rows])[0]
        return outputs

    def sketch(self, errors: np.ndarray) -> tuple[int, int]:
        return len(errors), int(errors.sum())

    def notes(
        self, initial_state: State, errors: np.ndarray
    ) -> tuple[tuple[float, float], float]:
        """Return the block's local ``(p_min, s_min)`` and its peak ``p + s``, which is NaN if it drifts on its own.

        The block is drift-free only if the peak is within the drift threshold of the earlier minimum.
        """
        trace = _compute_trace((*initial_state[:2], *self.start[2:]), errors)
        peak = (
            math.nan
            if trace.exceeds(DRIFT_ERRORS).any()
            else float(np.fmax.reduce(trace.level, initial=0))
        )
        return trace.state_after(-1)[2:], peak

    def predict(
        self,
        initial_state: State,
        sketch: tuple[int, int],
        speculative_run: SpeculativeRun | None,
    ) -> tuple[State, bool]:
        counts = (initial_state[0] + sketch[0], initial_state[1] + sketch[1])
        prior_min = initial_state[2:]
        if speculative_run and speculative_run.closing[0] < sketch[0]:
            # The speculative run was reset, and the actual run may reset at the same row.
            return speculative_run.closing, False
        if not speculative_run or speculative_run.opening[:2] != initial_state[:2]:
            return (*counts, *prior_min), False
        block_min, peak = speculative_run.notes
        is_drift_free = peak <= prior_min[0] + DRIFT_ERRORS * prior_min[1]
        return (
            *counts,
            *min(prior_min, block_min, key=lambda stats: stats[0] + stats[1]),
        ), is_drift_free
