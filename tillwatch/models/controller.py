"""Adaptive threshold controllers that keep the rolling rate of flagged events within a target band.

A controller's flag history expires quickly, but its threshold can persist indefinitely. The candidate states for
speculative runs therefore cover every threshold, each paired with a rate inside the band.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from tillwatch.ordering.coupling import CoupledFold
from tillwatch.ordering.folds import State

# Thresholds are integer percentages, so steps accumulate without floating-point error.
LOWEST_PCT, START_PCT, HIGHEST_PCT = 50, 70, 95
THRESHOLD_PCTS = range(LOWEST_PCT, HIGHEST_PCT + 1)

# The target band for the rate of flagged events.
LOW_RATE, HIGH_RATE = 0.001, 0.05

# In events: the rolling window size, the minimum needed to compute a rate, and the length of an evaluation cycle.
RATE_WINDOW = 1_000
MIN_RATE_ROWS = 100
CYCLE_ROWS = 100

_HISTORY_CYCLES = RATE_WINDOW // CYCLE_ROWS - 1
_LOOKAHEAD = 2_048


def step_threshold(pct: int | np.ndarray, rate: float | np.ndarray) -> int | np.ndarray:
    """Adjust the threshold by one step to move the rate towards the target band. A NaN rate leaves it unchanged."""
    return (
        pct
        + 1 * ((rate > HIGH_RATE) & (pct < HIGHEST_PCT))
        - 1 * ((rate < LOW_RATE) & (pct > LOWEST_PCT))
    )


class EventController(CoupledFold):
    """Adjusts the threshold after every event. State is (threshold, history length, bitmask of recent flags)."""

    inputs = ("_score",)
    outputs = {"rolling_rate": "double", "threshold_used": "double"}
    guesses = tuple((pct, RATE_WINDOW, 1) for pct in THRESHOLD_PCTS)

    def __init__(self, start_pct: int = START_PCT):
        if start_pct not in THRESHOLD_PCTS:
            raise ValueError(
                f"The threshold must lie between {LOWEST_PCT / 100} and {HIGHEST_PCT / 100}."
            )
        self.start = (start_pct, 0, 0)

    def run(
        self, state: State, scores: np.ndarray
    ) -> tuple[Sequence[np.ndarray], State]:
        """Process scores in speculative chunks, since the threshold stays flat or ramps for long stretches.
        Extrapolate its last step, compute the resulting flags and rates, and accept them up to the first misprediction.
        """
        pct, history_len, bitmask = state
        history = np.unpackbits(
            np.frombuffer(bitmask.to_bytes(RATE_WINDOW // 8), np.uint8)
        )
        # Cumulative flag counts: a full window of history, followed by the current rows.
        cum_flags = np.concatenate(
            [[0], np.cumsum(history, dtype=np.int64), np.zeros(len(scores), np.int64)]
        )
        window_sizes = np.minimum(
            history_len + np.arange(1.0, len(scores) + 1), RATE_WINDOW
        )
        window_sizes[window_sizes < MIN_RATE_ROWS] = np.nan
        rates = np.empty(len(scores))
        pcts = np.empty(len(scores), np.int64)
        pos, slope = 0, 0
        while pos < len(scores):
            chunk = slice(pos, min(pos + _LOOKAHEAD, len(scores)))
            predicted = np.clip(
                pct + slope * np.arange(chunk.stop - pos + 1), LOWEST_PCT, HIGHEST_PCT
            )
            totals = cum_flags[RATE_WINDOW + pos] + np.cumsum(
                scores[chunk] > predicted[:-1] / 100
            )
            cum_flags[RATE_WINDOW + 1 :][chunk] = totals
            rates[chunk] = (totals - cum_flags[1:][chunk]) / window_sizes[chunk]
            pcts[chunk] = step_threshold(predicted[:-1], rates[chunk])
            mismatches = np.flatnonzero(pcts[chunk] != predicted[1:])
            last_valid = mismatches[0] if len(mismatches) else chunk.stop - pos - 1
            pct = int(pcts[pos + last_valid])
            pos = pos + last_valid + 1
            slope = pct - predicted[last_valid]
        bitmask = int.from_bytes(
            np.packbits(np.diff(cum_flags[-RATE_WINDOW - 1 :])).tobytes()
        )
        return (rates, pcts / 100), (
            pct,
            min(history_len + len(scores), RATE_WINDOW),
            bitmask,
        )


class CycleController(CoupledFold):
    """Adjusts the threshold after every cycle. State is (threshold, flagged counts of recent cycles)."""

    inputs = ("n_rows", "_n_above")
    outputs = {
        "threshold_used": "double",
        "n_flagged": "int",
        "rolling_rate": "double",
        "next_threshold": "double",
    }
    start = (START_PCT, ())
    guesses = tuple((pct, (1,) * _HISTORY_CYCLES) for pct in THRESHOLD_PCTS)

    def run(
        self, state: State, sizes: np.ndarray, counts: np.ndarray
    ) -> tuple[Sequence[tuple], State]:
        (pct, history), output_rows = state, []
        for size, n_above in zip(sizes.tolist(), counts):
            n_flagged = int(n_above[pct - LOWEST_PCT])
            rate = (sum(history) + n_flagged) / (CYCLE_ROWS * len(history) + size)
            next_pct = step_threshold(pct, rate)
            output_rows.append((pct / 100, n_flagged, rate, next_pct / 100))
            pct = next_pct
            history = (*history, n_flagged)[-_HISTORY_CYCLES:]
        return list(zip(*output_rows)), (pct, history)
