"""Top-N queries for the latest rows of a history, either overall or as of many points in time."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tillwatch.functions.clock import timestamp_literal
from tillwatch.ordering.blocks import BLOCK_COLUMN, RangeBlocks, constant_array
from tillwatch.session import freeze

_RANKS_PER_BUCKET = 250
_BLOCK_ROWS = 5_000

# Maximum number of (request, rank bucket) pairs to broadcast, which amounts to a few megabytes.
_MAX_BROADCAST_SHELVES = 100_000

# Maximum number of candidate rows in one task. Their lower time bound is refined using progressively smaller buckets.
_MAX_CANDIDATES = 100_000
_TIME_STEPS_MICROS = (60_000_000, 10_000, 1)


def get_latest_rows(
    rows: DataFrame,
    order: Sequence[str],
    limit: int,
    max_contenders: int = _MAX_CANDIDATES,
) -> DataFrame:
    """Return the latest ``limit`` rows by ``order``, whose first column is a timestamp. Nulls sort as the oldest.

    A plain ``ORDER BY ... LIMIT`` sends ``limit`` rows from every file to one task. Instead, row counts per time
    bucket give a lower bound that is pushed down to the scan, so older files contribute no rows.
    """
    time_col = order[0]
    for step in _TIME_STEPS_MICROS:
        bucket_start = F.expr(
            f"unix_micros({time_col}) - pmod(unix_micros({time_col}), {step}) AS start"
        )
        latest_buckets = (
            rows.filter(F.col(time_col).isNotNull())
            .groupBy(bucket_start)
            .count()
            .orderBy(F.desc("start"))
            .head(limit)
        )
        cumulative_counts = list(
            accumulate(bucket["count"] for bucket in latest_buckets)
        )
        cutoff_index = bisect_left(cumulative_counts, limit)
        if cutoff_index == len(cumulative_counts):
            break
        rows = rows.filter(
            F.col(time_col) >= timestamp_literal(latest_buckets[cutoff_index]["start"])
        )
        if cumulative_counts[cutoff_index] <= max_contenders:
            break
    return rows.orderBy(*map(F.desc, order)).limit(limit)


class RecentRows:
    """Point-in-time lookup of up to ``depth`` latest rows at or before each request's ``as_of`` timestamp.

    ``ORDER BY ... LIMIT`` would send the top rows of every file through one task and serve only one request.
    Instead, only the blocks that the requests need are ranked, once for all requests, and each request is
    joined to its rank range. ``order`` lists the timestamp column followed by its tie-breakers.
    ``prepare`` adds expensive columns and runs once per required row, even if multiple requests share that row.
    """

    def __init__(
        self,
        history: DataFrame,
        order: Sequence[str],
        requests: DataFrame,
        depth: int,
        prepare: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ):
        ranked, self._n_requests = _rank_candidate_rows(history, order, requests, depth)
        ranked = freeze(ranked)
        self._depth = depth
        self._requests = ranked.filter("_request IS NOT NULL").selectExpr(
            "_request.*", "_rank AS _newest"
        )
        rows = ranked.filter("_request IS NULL").withColumn(
            "_shelf", F.expr(f"_rank div {_RANKS_PER_BUCKET}")
        )
        self._rows = freeze(
            prepare(
                rows.drop("_request").join(self._shelves(depth), "_shelf", "left_semi")
            )
        )

    @property
    def requests(self) -> DataFrame:
        """All requests, each with its number of matching rows in ``n_samples``."""
        return self._requests.withColumn(
            "n_samples", F.expr(f"least(_newest, {self._depth})")
        ).drop("_newest")

    def rows(self, limit: int | None = None) -> DataFrame:
        """Join each request to its rows, optionally only the latest ``limit``. ``recency`` is 1 for the latest row."""
        limit = min(limit or self._depth, self._depth)
        return (
            self._rows.join(self._shelves(limit), "_shelf")
            .withColumn("recency", F.expr("int(_newest - _rank + 1)"))
            .filter(F.col("recency").between(1, limit))
            .drop("_shelf", "_rank", "_newest")
        )

    def _shelves(self, limit: int) -> DataFrame:
        """Explode each request into one row per rank bucket (``_shelf``) that it needs.

        The join hint is needed because Spark underestimates the size of the prepared rows and would broadcast them.
        """
        first_bucket = f"greatest(_newest - {limit - 1}, 0) div {_RANKS_PER_BUCKET}"
        last_bucket = f"_newest div {_RANKS_PER_BUCKET}"
        request_buckets = self._requests.selectExpr(
            "*", f"explode(sequence({first_bucket}, {last_bucket})) AS _shelf"
        )
        can_broadcast = (
            self._n_requests * (limit // _RANKS_PER_BUCKET + 2)
            <= _MAX_BROADCAST_SHELVES
        )
        return request_buckets.hint("broadcast" if can_broadcast else "merge")


def _rank_candidate_rows(
    history: DataFrame, order: Sequence[str], requests: DataFrame, depth: int
) -> tuple[DataFrame, int]:
    """Rank the requests and the history rows in the blocks they need by cumulative history row count.

    Return the ranked rows and the number of requests.
    """
    time_col, tie_breaker = order[:2]
    blocks = RangeBlocks(history, [time_col, tie_breaker], max_rows=_BLOCK_ROWS)
    # Each request sorts just before the rows at as_of + 1 microsecond, which makes as_of inclusive.
    request_markers = requests.selectExpr(
        "struct(*) AS _request",
        f"timestamp_micros(unix_micros(as_of) + 1) AS {time_col}",
    )
    assigned_rows = blocks.place(
        history.unionByName(request_markers, allowMissingColumns=True)
    )
    is_history_row = F.col("_request").isNull()

    block_counts = (
        assigned_rows.groupBy(BLOCK_COLUMN)
        .agg(F.count_if(is_history_row), F.count_if(~is_history_row))
        .collect()
    )
    block_sizes = {block: n_rows for block, n_rows, _ in block_counts}
    block_offsets = [
        0,
        *accumulate(block_sizes.get(block, 0) for block in range(blocks.count)),
    ]
    required_blocks = set()
    for block in (block for block, _, n_requests in block_counts if n_requests):
        required_blocks.update(
            range(
                max(bisect_right(block_offsets, block_offsets[block] - depth) - 1, 0),
                block + 1,
            )
        )
    candidates = assigned_rows.filter(
        f"{BLOCK_COLUMN} IN ({', '.join(map(str, [-1, *required_blocks]))})"
    )
    if min(required_blocks, default=0) > 0:
        # Logically redundant, but unlike the block ID filter, this predicate is pushed down to the scan.
        candidates = candidates.filter(
            F.col(time_col)
            >= timestamp_literal(blocks.cuts[min(required_blocks) - 1][0])
        )

    # Collapse duplicate rows for ranking, then restore at most ``depth`` copies, since no request can use more.
    cumulative_window = (
        Window.partitionBy(BLOCK_COLUMN)
        .orderBy(time_col, is_history_row, *order[1:])
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    rank = F.get(
        constant_array(block_offsets, LongType()), F.col(BLOCK_COLUMN)
    ) + F.sum("_copies").over(cumulative_window)
    ranked = (
        candidates.groupBy(*candidates.columns)
        .agg(F.count_if(is_history_row).alias("_copies"))
        .withColumn("_rank", rank)
        .withColumn(
            "_rank",
            F.expr(
                f"explode(sequence(_rank - greatest(least(_copies, {depth}) - 1, 0), _rank))"
            ),
        )
        .drop(BLOCK_COLUMN, "_copies")
    )
    return ranked, sum(n_requests for _, _, n_requests in block_counts)
