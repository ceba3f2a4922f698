"""Adaptive windowing, ADWIN (Bifet and Gavaldà, "Learning from Time-Changing Data with Adaptive Windowing", 2007).

A window of recent values grows until some split produces two subwindows with significantly different means.
This signals a drift, and the oldest values are dropped until no significant split remains.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.typing import ArrayLike

from tillwatch.ordering.folds import Fold, State, SpeculativeRun

# The accepted false positive probability, and the minimum number of rows on each side of a split.
CONFIDENCE = 0.002
MIN_SUBWINDOW_ROWS = 5

_EDGES_PER_SCALE = 2
_LOOKAHEAD = 512
_TESTS_AT_ONCE = 1 << 18


def _is_significant_split(
    n_old: np.ndarray,
    sum_old: np.ndarray,
    n_all: ArrayLike,
    sum_all: ArrayLike,
    variance: ArrayLike,
) -> np.ndarray:
    """Test each split for significance, given the count and sum of the older subwindow and of the whole window.

    The paper's test is ``|difference of means| > sqrt(2 v L / m) + 2 L / (3 m)`` with ``m = n_old n_new / n_all``.
    Here it is multiplied by ``m`` and squared, which avoids a division and a square root per split.
    """
    log_term = np.log(2 * np.log(np.maximum(n_all, 2)) / CONFIDENCE)
    excess = np.abs(sum_old - n_old * (sum_all / n_all)) - 2 / 3 * log_term
    n_new = n_all - n_old
    means_differ = (
        excess * np.abs(excess) > 2 * variance * log_term / n_all * n_old * n_new
    )
    return means_differ & (np.minimum(n_old, n_new) >= MIN_SUBWINDOW_ROWS)


class _PrefixStats(NamedTuple):
    """The cumulative count, sum and variance for each prefix of a sequence of buckets."""

    counts: np.ndarray
    sums: np.ndarray
    variances: np.ndarray

    @classmethod
    def of(cls, n: np.ndarray, mean: np.ndarray, m2: np.ndarray) -> _PrefixStats:
        counts = np.cumsum(n, dtype=float)
        sums = np.cumsum(n * mean)
        deltas = mean - np.append(mean[0], (sums / counts)[:-1])
        return cls(
            counts, sums, np.cumsum(m2 + deltas**2 * n * (counts - n) / counts) / counts
        )

    def cuts(self, splits: ArrayLike, ends: ArrayLike) -> np.ndarray:
        """Test whether the windows ending at buckets ``ends`` have a significant split after buckets ``splits``."""
        return _is_significant_split(
            self.counts[splits], self.sums[splits], *(column[ends] for column in self)
        )

    def first_cut(self, start: int, stop: int) -> int | None:
        """Return the first bucket in ``[start, stop)`` at which the window has a significant split, or None.

        Splits are first pruned with a conservative bound, using the mean, variance and size across those windows
        that most favour significance. In a stationary stream this eliminates all but the newest splits, and only
        the remaining candidates are tested against every window.
        """
        counts, sums, variances = (column[start:stop] for column in self)
        n_old = self.counts[:stop]
        sum_old = self.sums[:stop]
        mean_bounds = (sums / counts).min(), (sums / counts).max()
        tests = (
            _is_significant_split(
                n_old, sum_old, counts[0], mean * counts[0], 0.999 * variances.min()
            )
            for mean in mean_bounds
        )
        candidates = np.flatnonzero(
            np.logical_or(*tests) | (counts[0] - n_old < MIN_SUBWINDOW_ROWS)
        )
        for ends in np.array_split(
            np.arange(start, stop),
            len(candidates) * (stop - start) // _TESTS_AT_ONCE + 1,
        ):
            has_drift = self.cuts(candidates, ends[:, None]).any(axis=1)
            if has_drift.any():
                return int(ends[has_drift.argmax()])
        return None


def _count_buckets_to_keep(n: np.ndarray, mean: np.ndarray, m2: np.ndarray) -> int:
    """Count the buckets that remain after a drift when the oldest are dropped until no split is significant.

    A few significant splits are used to rule out many shorter windows at once. All splits are retested only for a
    window in which none of those few is significant.
    """
    stats = _PrefixStats.of(n[::-1], mean[::-1], m2[::-1])
    end = len(n) - 2
    while len(significant_splits := np.flatnonzero(stats.cuts(np.arange(end), end))):
        probe_splits = significant_splits[[0, len(significant_splits) // 2], None]
        end = np.flatnonzero(~stats.cuts(probe_splits, np.arange(end)).any(axis=0))[-1]
    return int(end) + 1


def detect_bucket_drifts(
    n: np.ndarray, mean: np.ndarray, m2: np.ndarray, n_tested: int
) -> tuple[list[int], int]:
    """Detect drifts by growing a window bucket by bucket. The first ``n_tested`` buckets are already in the window.

    Returns the indices of the buckets where drift was detected, and the index of the oldest bucket still in the window.
    """
    drifts, start, size, stats = [], 0, int(n_tested), None
    while start + size < len(n):
        next_size = min(size + min(max(size, 16), _LOOKAHEAD), len(n) - start)
        if stats is None or next_size > len(stats.counts):
            stats = _PrefixStats.of(
                *(column[start : start + 2 * next_size] for column in (n, mean, m2))
            )
        drift_offset = stats.first_cut(size, next_size)
        if drift_offset is None:
            size = next_size
        else:
            drifts.append(start + drift_offset)
            size = _count_buckets_to_keep(
                *(column[start : start + drift_offset + 1] for column in (n, mean, m2))
            )
            start, stats = drifts[-1] + 1 - size, None
    return drifts, start


def _get_split_points(n_seen: np.ndarray, n_scales: int) -> np.ndarray:
    """Return the candidate split points after ``n_seen`` events: the latest odd multiples of each power of two.

    These are the bucket edges of an exponential histogram. They depend only on the event count, so each block of
    the stream can compute them without reading the preceding blocks.
    """
    scales = np.arange(n_scales)
    latest_odd = ((n_seen[:, None] >> scales) - 1) | 1
    return np.hstack(
        [(latest_odd - 2 * lag) << scales for lag in range(_EDGES_PER_SCALE)]
    )


class _BucketWindow(NamedTuple):
    """A window of event buckets: their edges as event counts, and each bucket's sum and sum of squares."""

    edges: np.ndarray
    sums: np.ndarray
    squares: np.ndarray

    @classmethod
    def of(cls, state: State) -> _BucketWindow:
        return cls(
            np.array(state[0]), np.array(state[1], float), np.array(state[2], float)
        )

    @classmethod
    def of_events(cls, n_before: int, values: np.ndarray) -> _BucketWindow:
        return cls(n_before + np.arange(len(values) + 1), values, values * values)

    def state(self) -> State:
        return tuple(tuple(column.tolist()) for column in self)

    def followed_by(self, other: _BucketWindow) -> _BucketWindow:
        return _BucketWindow(
            np.append(self.edges, other.edges[1:]), *map(np.append, self[1:], other[1:])
        )

    def compressed(self) -> _BucketWindow:
        """Merge adjacent buckets whose shared edge is no longer a candidate split point."""
        keep_mask = np.isin(
            self.edges[:-1],
            _get_split_points(self.edges[-1:], int(self.edges[-1]).bit_length()),
        )
        keep_mask[0] = True
        starts = np.flatnonzero(keep_mask)
        return _BucketWindow(
            self.edges[[*starts, -1]],
            np.add.reduceat(self.sums, starts),
            np.add.reduceat(self.squares, starts),
        )

    def cuts(self, ends: np.ndarray, splits: np.ndarray) -> np.ndarray:
        """Test whether the windows ending at edge indices ``ends`` split significantly at edge indices ``splits``."""
        counts = (self.edges - self.edges[0]).astype(float)
        totals, squares = (np.cumsum(np.append(0, column)) for column in self[1:])
        variance = np.maximum(
            squares[ends] / counts[ends] - (totals[ends] / counts[ends]) ** 2, 0
        )
        return _is_significant_split(
            counts[splits], totals[splits], counts[ends], totals[ends], variance
        )

    def shrunk(self) -> _BucketWindow:
        """Drop the oldest bucket, repeating until no split is significant."""
        window = _BucketWindow(*(column[1:] for column in self))
        return (
            window.shrunk()
            if window.cuts(-1, np.arange(len(window.edges))).any()
            else window
        )

    def size_and_mean(self) -> tuple[int, float]:
        size = self.edges[-1] - self.edges[0]
        return size, self.sums.sum() / size


class AdaptiveWindow(Fold):
    """An ADWIN detector that tests for drift after every event. State size is logarithmic in the window length."""

    inputs = ("value",)
    outputs = {
        "n_before": "bigint",
        "mean_before": "double",
        "n_after": "bigint",
        "mean_after": "double",
    }
    start = ((0,), (), ())

    def run(
        self, state: State, values: np.ndarray
    ) -> tuple[Sequence[np.ndarray], State]:
        window = _BucketWindow.of(state)
        outputs = np.full((4, len(values)), np.nan)
        pos = 0
        while pos < len(values):
            n_seen = window.edges[-1]
            chunk = values[pos : pos + _LOOKAHEAD]
            extended = window.followed_by(_BucketWindow.of_events(n_seen, chunk))
            ends = np.arange(len(window.edges), len(extended.edges))
            points = _get_split_points(
                extended.edges[ends],
                int(extended.edges[0] ^ extended.edges[-1]).bit_length(),
            )
            drifts = np.flatnonzero(
                extended.cuts(
                    ends[:, None], np.searchsorted(extended.edges, points)
                ).any(axis=1)
            )
            n_consumed = drifts[0] + 1 if len(drifts) else len(chunk)
            window = window.followed_by(
                _BucketWindow.of_events(n_seen, chunk[:n_consumed])
            ).compressed()
            pos = pos + n_consumed
            if len(drifts):
                before, window = window, window.shrunk()
                outputs[:, pos - 1] = *before.size_and_mean(), *window.size_and_mean()
        return outputs, window.state()

    def sketch(self, values: np.ndarray) -> int:
        return len(values)

    def notes(self, start_state: State, values: np.ndarray) -> _BucketWindow:
        return _BucketWindow.of_events(start_state[0][-1], values).compressed()

    def predict(
        self, start_state: State, sketch: int, speculative_run: SpeculativeRun | None
    ) -> tuple[State, bool]:
        if not speculative_run:
            return ((start_state[0][-1] + sketch,), (), ()), False
        if speculative_run.closing[0][0] > max(
            start_state[0][0], speculative_run.opening[0][0]
        ):
            return speculative_run.closing, False
        return (
            _BucketWindow.of(start_state)
            .followed_by(speculative_run.notes)
            .compressed()
            .state(),
            False,
        )

    def same(self, first: State, second: State) -> bool:
        """Compare states by their edges, which determine bucket contents. Sums differ only by summation order."""
        return first[0] == second[0]
