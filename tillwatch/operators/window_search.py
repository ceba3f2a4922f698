"""Running the adaptive window over a long backlog of minutes, in many tasks at once.

All that the window remembers is its oldest minute. So the backlog is cut into ranges that share the minutes' moments,
and each range is searched for cuts from the oldest minute that the ranges before it are expected to leave. In steady
traffic, where windows are long and tests costly, that holds at once. After a drift, the ranges behind it are searched
again, and every pass settles at least one.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from tillwatch.models.adaptive_window import detect_bucket_drifts

# A backlog under two weeks is faster to process serially than in one Spark pass. The broadcast is capped at 48 MB.
MIN_BACKLOG_MINUTES = 20_160
MAX_BROADCAST_MINUTES = 2_000_000

_MIN_RANGE_MINUTES = 1_440

# Fixed overhead of one drift test, expressed as an equivalent window length.
_BASE_COST_MINUTES = 50_000


class _RangeSearchResult(NamedTuple):
    """The drifts found in a range, with the window start before (``opening``) and after (``closing``) the range."""

    opening: int
    drifts: list[int]
    closing: int


def is_worth_sharing(n_minutes: int, n_tested: int) -> bool:
    """Return whether a feature's backlog is long enough to parallelize and its moments are small enough to broadcast."""
    return (
        n_minutes - n_tested >= MIN_BACKLOG_MINUTES
        and n_minutes <= MAX_BROADCAST_MINUTES
    )


def detect_drifts_in_parallel(
    spark: SparkSession, moments: np.ndarray, n_tested: int
) -> tuple[list[int], int]:
    """Run ``detect_bucket_drifts`` on the three rows of ``moments``, using up to one task per core."""
    n_minutes = moments.shape[1]
    n_ranges = min(
        spark.sparkContext.defaultParallelism,
        (n_minutes - n_tested) // _MIN_RANGE_MINUTES + 1,
    )
    # Test cost grows with window length, so later ranges are shorter to balance the load.
    cumulative_cost = np.linspace(
        (n_tested + _BASE_COST_MINUTES) ** 2,
        (n_minutes + _BASE_COST_MINUTES) ** 2,
        n_ranges + 1,
    )
    bounds = (
        np.rint(np.sqrt(cumulative_cost)).astype(int) - _BASE_COST_MINUTES
    ).tolist()
    broadcast_moments, searches = spark.sparkContext.broadcast(moments), {}

    def search_ranges(ranges: list[tuple[int, int]]) -> dict[int, _RangeSearchResult]:
        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for range_id, window_start in (
                ranges[task_id]
                for batch in batches
                for task_id in batch["id"].to_pylist()
            ):
                drifts, start_offset = detect_bucket_drifts(
                    *broadcast_moments.value[:, window_start : bounds[range_id + 1]],
                    bounds[range_id] - window_start,
                )
                result = _RangeSearchResult(
                    window_start,
                    [window_start + drift for drift in drifts],
                    window_start + start_offset,
                )
                yield pa.record_batch(
                    {"number": [range_id], "found": [json.dumps(result)]}
                )

        results = spark.range(len(ranges), numPartitions=len(ranges)).mapInArrow(
            search_partition, "number long, found string"
        )
        return {
            range_id: _RangeSearchResult(*json.loads(result_json))
            for range_id, result_json in results.collect()
        }

    while unresolved := _doubtful(searches, bounds[:-1]):
        searches |= search_ranges(unresolved)
    broadcast_moments.destroy()
    return (
        sorted(drift for result in searches.values() for drift in result.drifts),
        searches[n_ranges - 1].closing,
    )


def _doubtful(
    searches: dict[int, _RangeSearchResult], starts: list[int]
) -> list[tuple[int, int]]:
    """Return ``(range_id, window_start)`` for each range not yet searched from its currently expected window start."""
    window_start, unresolved = 0, []
    for range_id, range_start in enumerate(starts):
        result = searches.get(range_id, _RangeSearchResult(-1, [], 0))
        if result.opening != window_start:
            unresolved.append((range_id, window_start))
        # In a stale result, a single drift at the start of the range only means that the assumed window was too long.
        if result.opening == window_start or result.drifts not in ([], [range_start]):
            window_start = max(window_start, result.closing)
    return unresolved
