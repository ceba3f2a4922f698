"""Per-user 60-second sliding windows, computed in arrival order as a live service would see them.

An arriving payment is added to its user's window and permanently evicts the entries that are at least a minute
older than itself. Newer entries remain, so a late payment is compared against them too. A user's window is
reset after two minutes of inactivity.

A high-volume user's payments are split into blocks. An entry that outlives its own block is copied only to the
block that evicts it, and contributes to the blocks in between through a pre-aggregated summary. No task holds
an entire window.

Between batches, entries are stored in the pane of the batch they arrived in. Panes are immutable: each entry records
its batch's eviction watermark, which identifies the evicted entries in older panes. A batch loads individual rows only
for the entries that it may evict, and aggregates all others into one summary per user.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.clock import MICROS_PER_SECOND
from tillwatch.operators.enrichment import AMOUNT_SQL, WINDOW_SECONDS, with_features
from tillwatch.ordering.blocks import BLOCK_COLUMN, RangeBlocks
from tillwatch.ordering.folds import Fold, State, run_blocks
from tillwatch.ordering.running import running
from tillwatch.ordering.summaries import WindowFrame, Max, Moments
from tillwatch.schemas import ENVELOPE, Schema
from tillwatch.session import freeze, ship_package
from tillwatch.sources.panes import PANE_COLUMN

IDLE_SECONDS = 2 * WINDOW_SECONDS

# Pane retention. By then the user has either gone idle or paid at least a minute later, so an entry has been
# evicted unless some payment had an incorrect timestamp.
PANE_SECONDS = WINDOW_SECONDS + IDLE_SECONDS

WINDOW_ENTRIES_SCHEMA: Schema = ENVELOPE | {
    "user_id": "bigint",
    "ts": "timestamp",
    "amount": "double",
    "expels_to": "bigint",
}

_ORDER_COLUMNS = ("arrived_at", "_is_new", "msg_id")
_NOTHING, _EVERYTHING = 1 - 2**63, 2**63 - 1


def _find_eviction_rows(
    times: np.ndarray, earliest: np.ndarray, expels_to: np.ndarray
) -> np.ndarray:
    """For each entry, return the first row at or after ``earliest`` that evicts it, or the row count if none does."""
    range_max = [np.append(expels_to, _EVERYTHING)]
    for level in range(len(expels_to).bit_length() - 1):
        range_max.append(
            np.maximum(
                range_max[-1],
                np.append(range_max[-1][1 << level :], [_EVERYTHING] * (1 << level)),
            )
        )
    for level in reversed(range(len(range_max))):
        earliest = earliest + (range_max[level][earliest] < times) * (1 << level)
    return earliest


@np.errstate(over="ignore", invalid="ignore")
def _compute_row_moments(
    amounts: np.ndarray, low: np.ndarray, high: np.ndarray, n_rows: int
) -> tuple[np.ndarray, ...]:
    """Return each row's count, mean and sum of squared deviations, for entries live in rows ``[low, high)``.

    Each interval is split into aligned segments of 1, 2, 4 ... rows, and each row merges the segments that contain it.
    Entries are never subtracted, so a very large amount causes no precision loss after it is evicted.
    """
    n = np.zeros(n_rows, np.int64)
    mean = np.zeros(n_rows)
    m2 = np.zeros(n_rows)
    row_segment = np.arange(n_rows)
    while (is_active := low < high).any():
        amounts = amounts[is_active]
        low = low[is_active]
        high = high[is_active]
        is_odd = np.concatenate([low, high]) % 2 == 1
        segment_ids = np.concatenate([low, high - 1])[is_odd]
        values = np.tile(amounts, 2)[is_odd]
        count = np.bincount(segment_ids, minlength=n_rows)
        segment_mean = np.zeros(n_rows)
        segment_mean[segment_ids] = values
        segment_mean += np.bincount(
            segment_ids,
            values / count[segment_ids]
            - segment_mean[segment_ids] / count[segment_ids],
            n_rows,
        )
        segment_m2 = np.bincount(
            segment_ids, (values - segment_mean[segment_ids]) ** 2, n_rows
        )

        count = count[row_segment]
        segment_mean = segment_mean[row_segment]
        weight = count / np.maximum(n + count, 1)
        delta = np.where((n > 0) & (count > 0), segment_mean - mean, 0)
        m2 += segment_m2[row_segment] + delta**2 * n * weight
        n = n + count
        mean = mean + (segment_mean * weight - mean * weight)
        low = (low + 1) // 2
        high = high // 2
        row_segment = row_segment // 2
    return n, mean, np.nan_to_num(m2)


class _SlidingWindowFold(Fold):
    """Compute sliding window moments. The state is the timestamps and amounts of the entries in the window."""

    inputs = ("_time", "_expels_to", "_amount")
    outputs = {"_n": "bigint", "_mean": "double", "_m2": "double"}
    start = (np.empty(0, np.int64), np.empty(0))

    def run(
        self,
        state: State,
        times: np.ndarray,
        expels_to: np.ndarray,
        amounts: np.ndarray,
    ) -> tuple[tuple, State]:
        insert_rows = np.append(np.full(len(state[0]), -1), np.arange(len(times)))
        times = np.append(state[0], times)
        amounts = np.append(state[1], amounts)
        eviction_rows = _find_eviction_rows(times, insert_rows + 1, expels_to)
        is_retained = eviction_rows == len(expels_to)
        return _compute_row_moments(
            amounts, np.maximum(insert_rows, 0), eviction_rows, len(expels_to)
        ), (times[is_retained], amounts[is_retained])

    def run_keys(
        self,
        offsets: np.ndarray,
        times: np.ndarray,
        expels_to: np.ndarray,
        amounts: np.ndarray,
    ) -> tuple:
        """Process multiple users in one pass by clearing the window at each user's first row."""
        watermarks = expels_to.copy()
        watermarks[offsets[:-1]] = _EVERYTHING
        return self.run(self.start, times, watermarks, amounts)[0]


def enrich_arrivals(
    arrivals: DataFrame, panes: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Enrich payments that arrived after the entries in ``panes``. Return them and the entries for their new pane."""
    combined = arrivals.withColumn("_is_new", F.lit(True))
    prior_aggs = {"_previous": Max("arrived_at")}
    if panes is not None:
        combined = combined.unionByName(
            freeze(_load_window_state(panes, arrivals)), allowMissingColumns=True
        )
        prior_aggs["_kept"] = Max("_untouched")
    watermark_sql = f"""CASE
        WHEN NOT _is_new THEN {_NOTHING}
        WHEN {_within_idle_timeout_sql('_previous', 'unix_micros(arrived_at)')} THEN unix_micros(ts) - {WINDOW_SECONDS * MICROS_PER_SECOND}
        ELSE {_EVERYTHING}
    END AS _expels_to"""
    entries = freeze(
        running(combined, _ORDER_COLUMNS, ["user_id"], before=prior_aggs)
        .filter("ts IS NOT NULL")
        .selectExpr(
            *arrivals.columns,
            "_is_new",
            *prior_aggs,
            watermark_sql,
            "unix_micros(ts) AS _time",
            f"{AMOUNT_SQL} AS _amount",
        )
    )
    window_sql = (
        "_window" if panes is None else Moments("_amount").merged("_kept", "_window")
    )
    windowed = (
        _with_window_moments(entries)
        .filter("_is_new")
        .selectExpr(*arrivals.columns, f"{window_sql} AS _window")
    )
    return with_features(windowed, "_window"), _get_remaining_entries(
        entries.filter("_is_new")
    )


def get_carryover_entries(
    panes: DataFrame, new_entries: DataFrame, expiring_panes: Sequence[int], now: int
) -> DataFrame:
    """Return the few entries of expiring panes that are still live after ``new_entries``, to be stored with them."""
    all_panes = panes.unionByName(
        new_entries.withColumn(PANE_COLUMN, F.lit(_EVERYTHING))
    )
    watermarks = _compute_eviction_watermarks(all_panes).filter(
        _within_idle_timeout_sql("_last_arrival", f"{now}L")
    )
    live_entries = _filter_live_entries(
        panes.filter(F.col(PANE_COLUMN).isin(*expiring_panes)), watermarks
    )
    return live_entries.withColumn("expels_to", F.lit(_NOTHING)).select(
        *WINDOW_ENTRIES_SCHEMA
    )


def _within_idle_timeout_sql(arrival: str, as_of_micros: str) -> str:
    """Build a SQL predicate that is true if ``as_of_micros`` is within the idle timeout of ``arrival``."""
    return (
        f"{as_of_micros} - unix_micros({arrival}) < {IDLE_SECONDS * MICROS_PER_SECOND}"
    )


def _compute_eviction_watermarks(panes: DataFrame) -> DataFrame:
    """For each user and pane, compute the highest eviction watermark of later panes and the user's last arrival."""
    newest_first = f"PARTITION BY user_id ORDER BY {PANE_COLUMN} DESC"
    return panes.groupBy("user_id", PANE_COLUMN).agg(
        F.expr(
            f"max(max(expels_to)) {WindowFrame(newest_first, '1 PRECEDING')} AS _expelled_to"
        ),
        F.expr(
            f"max(max(arrived_at)) {WindowFrame(newest_first, 'UNBOUNDED FOLLOWING')} AS _last_arrival"
        ),
    )


def _filter_live_entries(entries: DataFrame, watermarks: DataFrame) -> DataFrame:
    return entries.join(watermarks, ["user_id", PANE_COLUMN]).filter(
        "(_expelled_to >= unix_micros(ts)) IS NOT true"
    )


def _load_window_state(panes: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Load the live entries that the arrivals may evict, plus one summary row per user for the rest.

    Summary rows have a null ``ts`` and hold their moments in ``_untouched``.
    """
    batch_bounds = arrivals.groupBy("user_id").agg(
        F.expr("min(arrived_at) AS _first"),
        F.expr("unix_micros(max(arrived_at)) AS _last"),
        F.expr(
            f"unix_micros(max(ts)) - {WINDOW_SECONDS * MICROS_PER_SECOND} AS _reach"
        ),
    )
    watermarks = (
        _compute_eviction_watermarks(panes)
        .join(batch_bounds, "user_id")
        .filter(_within_idle_timeout_sql("_last_arrival", "unix_micros(_first)"))
    )
    is_retained = (
        f"unix_micros(ts) > _reach AND {_within_idle_timeout_sql('_first', '_last')}"
    )
    return (
        _filter_live_entries(panes, watermarks)
        .groupBy(
            "user_id",
            F.expr(
                f"if({is_retained}, NULL, struct(msg_id, arrived_at, ts, amount)) AS _single"
            ),
        )
        .agg(
            F.max("arrived_at").alias("arrived_at"),
            F.expr(f"{Moments(AMOUNT_SQL).of_rows()} AS _moments"),
        )
        .selectExpr(
            *(
                "user_id",
                "arrived_at",
                "_single.msg_id",
                "_single.ts",
                "_single.amount",
                "false AS _is_new",
            ),
            "if(_single IS NULL, _moments, NULL) AS _untouched",
        )
    )


def _with_window_moments(entries: DataFrame) -> DataFrame:
    """Add each row's ``_window`` moments, merging the block-local result with the entries that span the block."""
    ship_package(entries.sparkSession)
    blocks = RangeBlocks(entries, _ORDER_COLUMNS, ["user_id"])
    local_moments = "struct(_n AS n, _mean AS mean, _m2 AS m2)"
    if blocks.count == 1:
        windowed = run_blocks(
            blocks.in_order(blocks.place(entries)),
            blocks.keys,
            _SlidingWindowFold(),
            {},
        )
        return windowed.withColumn("_window", F.expr(local_moments))

    carryover = freeze(_get_block_carryover(entries, blocks))
    replicated = carryover.filter(F.col("_expelled_in").isNotNull()).withColumns(
        {
            BLOCK_COLUMN: F.col("_expelled_in"),
            "_is_new": F.lit(False),
            "_expels_to": F.lit(_NOTHING),
        }
    )
    block_rows = blocks.place(entries).unionByName(
        replicated.drop("_expelled_in", "_spans_to"), allowMissingColumns=True
    )
    return (
        run_blocks(blocks.in_order(block_rows), blocks.keys, _SlidingWindowFold(), {})
        .join(
            F.broadcast(_compute_spanning_moments(carryover)),
            [BLOCK_COLUMN, "user_id"],
            "left",
        )
        .withColumn(
            "_window", F.expr(Moments("_amount").merged("_lasting", local_moments))
        )
    )


def _get_block_carryover(entries: DataFrame, blocks: RangeBlocks) -> DataFrame:
    """Return the entries still in the window at the end of their block, for users who continue into the next block."""
    split_user_rows = blocks.place_cut_keys(
        entries.select("user_id", *_ORDER_COLUMNS, "_time", "_expels_to", "_amount")
    )
    per_block = (
        split_user_rows.groupBy(BLOCK_COLUMN, "user_id").max("_expels_to").collect()
    )
    block_watermarks = {
        (block, user): expels_to for block, user, expels_to in per_block
    }
    later_rows = WindowFrame(
        f"PARTITION BY {BLOCK_COLUMN} ORDER BY {', '.join(f'{name} DESC' for name in _ORDER_COLUMNS)}",
        "1 PRECEDING",
    )
    return (
        blocks.gather(split_user_rows.filter(blocks.has_cut_key()))
        .withColumn("_is_expelled", F.expr(f"max(_expels_to) {later_rows} >= _time"))
        .filter("_is_expelled IS NOT true")
        .select(
            *split_user_rows.columns, _fate(blocks, block_watermarks).alias("_fate")
        )
        .select(*split_user_rows.columns, "_fate.*")
    )


def _fate(blocks: RangeBlocks, block_watermarks: dict[tuple[int, int], int]) -> Column:
    """Return a struct of the later block that evicts an entry (null if none) and the last block it fully spans."""
    later_blocks: dict[int, np.ndarray] = {}
    for (user,), boundaries in groupby(
        enumerate(blocks.cut_keys), key=lambda boundary: boundary[1]
    ):
        block_ids = [block_id for block_id, _ in boundaries]
        later_blocks[user] = np.array(
            [[n + 1, block_watermarks.get((n + 1, user), _NOTHING)] for n in block_ids]
        ).T

    @F.arrow_udf("struct<_expelled_in int, _spans_to int>")
    def find_eviction_block(
        block: pa.Array, user: pa.Array, time: pa.Array
    ) -> pa.Array:
        block, time = block.to_numpy(), time.to_numpy()
        eviction_block = np.empty(len(block), np.int32)
        is_retained = np.empty(len(block), bool)
        for block_id, first_row in zip(*np.unique(block, return_index=True)):
            block_ids, watermarks = later_blocks[user[first_row].as_py()]
            running_max = np.maximum.accumulate(watermarks[block_ids > block_id])
            in_block = block == block_id
            eviction_block[in_block] = (
                block_id + 1 + np.searchsorted(running_max, time[in_block])
            )
            is_retained[in_block] = eviction_block[in_block] > block_ids[-1]
        return pa.StructArray.from_arrays(
            [pa.array(eviction_block, mask=is_retained), eviction_block - 1],
            ["_expelled_in", "_spans_to"],
        )

    return find_eviction_block(BLOCK_COLUMN, "user_id", "_time")


def _compute_spanning_moments(carryover: DataFrame) -> DataFrame:
    """Compute the moments of the earlier entries that fully span each block. Returns at most one row per block."""
    moments = Moments("_amount")
    partial_aggs = (
        carryover.filter(f"_spans_to > {BLOCK_COLUMN}")
        .groupBy("user_id", F.col(BLOCK_COLUMN).alias("_from"), "_spans_to")
        .agg(F.expr(f"{moments.of_rows()} AS _part"))
        .withColumn(BLOCK_COLUMN, F.expr("explode(sequence(_from + 1, _spans_to))"))
    )
    running_moments = moments.of_parts(
        "_part", WindowFrame(f"PARTITION BY {BLOCK_COLUMN} ORDER BY _from, _spans_to")
    )
    total_moments = F.max_by("_so_far", "_so_far.n").alias("_lasting")
    return (
        partial_aggs.withColumn("_so_far", F.expr(running_moments))
        .groupBy(BLOCK_COLUMN, "user_id")
        .agg(total_moments)
    )


def _get_remaining_entries(entries: DataFrame) -> DataFrame:
    """Return the entries not evicted by a later arrival, excluding users who are idle at the end of the batch."""
    rows = entries.select(*_ORDER_COLUMNS, "user_id", "ts", "amount", "_expels_to")
    following_aggs = {
        "_expelled_to": Max("_expels_to"),
        "_last_arrival": Max("arrived_at"),
    }
    return (
        running(
            rows,
            _ORDER_COLUMNS,
            ["user_id"],
            through={"expels_to": Max("_expels_to")},
            after=following_aggs,
        )
        .withColumn("_now", rows.agg(F.unix_micros(F.max("arrived_at"))).scalar())
        .filter("(_expelled_to >= unix_micros(ts)) IS NOT true")
        .filter(_within_idle_timeout_sql("coalesce(_last_arrival, arrived_at)", "_now"))
        .select(*WINDOW_ENTRIES_SCHEMA)
    )
