"""Tests for running state machines in blocks: splits preserve results, and predictions marked certain are correct."""

from collections.abc import Sequence
from itertools import accumulate

import numpy as np
import pytest

from tests import by_hand
from tillwatch.models.adaptive_window import AdaptiveWindow, detect_bucket_drifts
from tillwatch.models.controller import EventController
from tillwatch.models.error_rate import DRIFT, ErrorRateDetector
from tillwatch.ordering.folds import Fold, SpeculativeRun
from tillwatch.ordering.periods import PeriodAssigner

N_ROWS = 3_000


def levels(draw: np.random.Generator) -> np.ndarray:
    """Return a piecewise-constant series of six random levels between 0 and 1."""
    return np.repeat(draw.random(6), N_ROWS // 6)


def times_and_lengths(draw: np.random.Generator) -> list[np.ndarray]:
    return [
        np.cumsum(draw.integers(draw.choice([2, 5, 200]), size=N_ROWS)),
        np.full(N_ROWS, 300),
    ]


STATE_MACHINES = {
    "threshold": (EventController(), lambda draw: [draw.normal(levels(draw), 0.1)]),
    "error rate": (
        ErrorRateDetector(),
        lambda draw: [draw.random(N_ROWS) < 0.2 + levels(draw) / 10],
    ),
    "adaptive window": (AdaptiveWindow(), lambda draw: [draw.normal(3 * levels(draw))]),
    "periods": (PeriodAssigner(), times_and_lengths),
}


@pytest.mark.parametrize("name", STATE_MACHINES)
def test_split_run_matches_single_run(name):
    fold, make_columns = STATE_MACHINES[name]
    for rng in map(np.random.default_rng, range(20)):
        columns, split_index = make_columns(rng), rng.integers(1, N_ROWS)
        expected_output, expected_state = fold.run(fold.start, *columns)
        first_output, mid_state = fold.run(
            fold.start, *(column[:split_index] for column in columns)
        )
        second_output, end_state = fold.run(
            mid_state, *(column[split_index:] for column in columns)
        )
        np.testing.assert_allclose(
            np.hstack([first_output, second_output]), expected_output, rtol=1e-9
        )
        assert fold.same(end_state, expected_state)


def perturb_state(state: tuple, draw: np.random.Generator) -> tuple:
    """Return a mispredicted start state for a speculative run, with a different period start or minimum error rate."""
    return (
        (state[0] - int(draw.integers(50)), 0)
        if len(state) == 2
        else (*state[:2], draw.random(), 0.02)
    )


@pytest.mark.parametrize("name", ["error rate", "periods"])
def test_predictions_marked_certain_are_correct(name):
    (fold, make_columns), n_certain = STATE_MACHINES[name], 0
    for rng in map(np.random.default_rng, range(400)):
        columns, (low, high) = make_columns(rng), np.sort(
            rng.choice(np.arange(1, N_ROWS), 2, replace=False)
        )
        _, start_state = fold.run(fold.start, *(column[:low] for column in columns))
        block = [column[low:high] for column in columns]
        assumed_state = perturb_state(start_state, rng)
        for speculative_run in (
            None,
            SpeculativeRun(
                assumed_state,
                fold.run(assumed_state, *block)[1],
                fold.notes(assumed_state, *block),
            ),
        ):
            predicted_state, is_certain = fold.predict(
                start_state, fold.sketch(*block), speculative_run
            )
            n_certain += is_certain
            assert not is_certain or predicted_state == fold.run(start_state, *block)[1]
    assert n_certain > 100


def test_adaptive_window_state_size_is_logarithmic():
    _, (edges, _, _) = AdaptiveWindow().run(AdaptiveWindow.start, np.ones(200_000))
    assert (edges[0], edges[-1]) == (0, 200_000) and len(edges) < 40


@pytest.mark.parametrize("name", ["error rate", "periods"])
def test_multi_key_run_matches_per_key_runs(name):
    fold, make_columns = STATE_MACHINES[name]
    for rng in map(np.random.default_rng, range(10)):
        columns, offsets = make_columns(rng), np.unique(
            [0, *rng.integers(N_ROWS, size=100), N_ROWS]
        )
        groups = list(zip(*(np.split(column, offsets[1:-1]) for column in columns)))[
            ::-1
        ]
        actual = fold.run_keys(
            N_ROWS - offsets[::-1], *map(np.concatenate, zip(*groups))
        )
        np.testing.assert_array_equal(
            actual, np.hstack([fold.run(fold.start, *group)[0] for group in groups])
        )


def count_passes_to_converge(
    fold: Fold, templates: list[np.ndarray], template_ids: Sequence[int]
) -> int:
    """Count the passes, after the initial scan, to resolve the end states of blocks drawn from the given templates."""
    passes = []

    def run_pass(block_groups, process_group):
        passes.append(block_groups)
        group_results = (
            process_group(group, ([templates[template_ids[block]]] for block in group))
            for group in block_groups
        )
        return {
            block: result
            for results in group_results
            for block, result in results.items()
        }

    sequential_states = accumulate(
        template_ids,
        lambda state, template_id: fold.run(state, templates[template_id])[1],
        initial=fold.start,
    )
    assert (
        fold.closings(len(template_ids), {0: fold.start}, run_pass)
        == list(sequential_states)[1:]
    )
    return len(passes) - 1


class MemoizingController(EventController):
    """Controller that caches runs by state and input buffer, since test blocks repeat, and counts the rows processed."""

    def __init__(self):
        super().__init__()
        self.n_rows, self.known = 0, {}

    def run(self, state, scores):
        key = state, scores.ctypes.data, len(scores)
        if key not in self.known:
            self.n_rows, self.known[key] = (
                self.n_rows + len(scores),
                super().run(state, scores)[1],
            )
        return (), self.known[key]


@pytest.mark.parametrize("n_blocks", [200, 2_000])
def test_threshold_converges_within_three_passes(n_blocks):
    rng = np.random.default_rng(0)
    templates = [rng.normal(level, 0.1, 10_000) for level in rng.uniform(0.4, 0.7, 20)]
    assert (
        count_passes_to_converge(
            MemoizingController(), templates, rng.choice(20, n_blocks)
        )
        <= 3
    )


def test_long_block_rerun_stops_early_on_reaching_a_speculative_state():
    fold, (previous_block, block) = MemoizingController(), np.random.default_rng(
        0
    ).normal(0.6, 0.1, (2, 500_000))
    _, start_state = fold.run(fold.start, previous_block)
    fold.n_rows = 0
    matched_states, end_states = fold._until_met({start_state}, [block])
    assert not end_states and fold.n_rows < len(block)
    assert fold.run(start_state, block) == fold.run(matched_states[start_state], block)


@pytest.mark.parametrize(("n_levels", "most_passes"), [(1, 1), (100, 6), (2_000, 6)])
def test_error_detector_converges_over_200_blocks_at_any_drift_frequency(
    n_levels, most_passes
):
    rng = np.random.default_rng(0)
    fold = ErrorRateDetector()
    errors = rng.random(400_000) < np.repeat(
        rng.uniform(0.05, 0.4, n_levels), 400_000 // n_levels
    )
    errors = errors if n_levels > 1 else np.arange(400_000) % 5 == 0
    n_drifts = (fold.run(fold.start, errors)[0][0] == DRIFT).sum()
    assert n_drifts > 10 if n_levels > 1 else n_drifts == 0
    assert (
        count_passes_to_converge(fold, np.split(errors, 200), range(200)) <= most_passes
    )


def test_drift_detection_with_split_pruning_matches_exhaustive_search():
    for rng in map(np.random.default_rng, range(12)):
        means = np.repeat(rng.normal(0, 1, 4), 70) * rng.choice([0.3, 1, 30])
        buckets = [rng.normal(mean, 1, rng.integers(1, 9)) for mean in means]
        expected, window_start = [], 0
        for window_end in range(len(buckets)):
            previous_start = window_start
            while by_hand.has_change_point(
                np.concatenate(window := buckets[window_start : window_end + 1]),
                np.cumsum(list(map(len, window))),
            ):
                window_start += 1
            expected += [window_end] * (window_start > previous_start)
        moments = np.array(
            [
                (len(bucket), bucket.mean(), len(bucket) * bucket.var())
                for bucket in buckets
            ]
        )
        assert detect_bucket_drifts(*moments.T, n_tested=0) == (expected, window_start)


def test_mean_shift_after_stable_month_is_detected_immediately():
    counts = np.full(43_300, 100)
    means = np.random.default_rng(0).normal(0, 0.01, 43_300)
    means[43_200:] += 1
    drifts, window_start = detect_bucket_drifts(
        counts, means, 0.01 * counts, n_tested=0
    )
    assert drifts[0] == 43_200 and window_start == 43_200
