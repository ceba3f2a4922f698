"""Find payments that were enriched before all events in their 60-second window had arrived.

The rows visible to a payment depend on both event time and arrival order, so a naive solution compares all pairs of
rows. Instead, this uses divide and conquer: a pane's rows are ranked by time and recursively split in half. Any two
rows are separated at exactly one level, where a running sum in arrival order lets each half aggregate the other.
A payment's window contains the pane's own rows ranked below it and the rows copied from the previous pane ("guest"
in column names) ranked above it. A pane of n rows costs O(n log n).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.operators.enrichment import (
    AMOUNT_SQL,
    WINDOW_SECONDS,
    filter_known_users,
)
from tillwatch.ordering.blocks import RangeBlocks
from tillwatch.ordering.running import running
from tillwatch.ordering.summaries import Count, Max, Sum
from tillwatch.ordering.trailing import (
    IS_OWN,
    OFFSET,
    PANE,
    assign_panes,
    with_trailing_summaries,
)
from tillwatch.schemas import ARRIVAL_ORDER
from tillwatch.session import freeze

_PANE_KEY = ("user_id", PANE)


def find_incomplete_windows(
    transactions: DataFrame, local_levels: int = 16
) -> DataFrame:
    """Return payments that arrived before their window was complete, with the observed and full-window aggregates.

    The lowest ``local_levels`` levels, covering sub-ranges of up to ``2 ** local_levels`` rows, run within one task.
    """
    payments = filter_known_users(transactions).selectExpr(
        "msg_id", "arrived_at", "user_id", "ts", f"{AMOUNT_SQL} AS amount"
    )
    window_aggs = {
        "n_full": Count(),
        "sum_full": Sum("amount"),
        "last": Max("struct(arrived_at, msg_id)"),
    }
    incomplete = freeze(
        with_trailing_summaries(
            payments, ["user_id"], "ts", WINDOW_SECONDS, window_aggs
        ).where("last.msg_id != msg_id")
    )

    affected_panes = (
        assign_panes(incomplete, "ts", WINDOW_SECONDS)
        .where(IS_OWN)
        .select(*_PANE_KEY)
        .distinct()
    )
    pane_rows = freeze(
        assign_panes(payments, "ts", WINDOW_SECONDS)
        .join(affected_panes, list(_PANE_KEY), "left_semi")
        .drop("ts")
    )
    blocks = RangeBlocks(pane_rows, [OFFSET, IS_OWN, *ARRIVAL_ORDER], _PANE_KEY)
    rank_aggs = {"before": {"rank": Count()}, "after": {"rest": Count()}}
    ranked = freeze(
        running(pane_rows, blocks.order, _PANE_KEY, **rank_aggs, blocks=blocks).drop(
            OFFSET
        )
    )
    observed_totals = (
        _aggregate_local_levels(ranked, local_levels, blocks.n_rows)
        .unionByName(_aggregate_distributed_levels(ranked, local_levels))
        .groupBy("msg_id")
        .agg(F.expr("sum(n) + 1 AS n_seen"), F.expr("sum(total) AS sum_earlier"))
    )
    return incomplete.join(observed_totals, "msg_id").selectExpr(
        "msg_id",
        "user_id",
        "n_seen",
        "n_full",
        "(amount + sum_earlier) / n_seen AS mean_seen",
        "sum_full / n_full AS mean_full",
        "last.arrived_at AS complete_at",
    )


def _aggregate_local_levels(ranked: DataFrame, n_levels: int, n_rows: int) -> DataFrame:
    """For each of a pane's own rows, count and sum the earlier arrivals in its window within the same sub-range.

    Sub-ranges are hashed into buckets so that one task processes many small ones at once.
    """

    def aggregate_bucket(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["arrival", "msg_id"])
        rank = pdf["rank"].to_numpy()
        is_own = pdf[IS_OWN].to_numpy()
        position = (
            pdf.groupby([*_PANE_KEY, "piece"]).ngroup().to_numpy() << n_levels
        ) + rank % (1 << n_levels)
        values = np.column_stack([np.ones(len(pdf)), pdf["amount"]])
        totals = np.zeros((len(pdf), 2))
        for level in range(min(n_levels, int(rank.max()).bit_length())):
            is_upper = (rank >> level) % 2 == 1
            masked = np.hstack(
                [
                    values * (is_own & ~is_upper)[:, None],
                    values * (~is_own & is_upper)[:, None],
                ]
            )
            lower_own, upper_copied = np.hsplit(
                pd.DataFrame(masked).groupby(position >> level + 1).cumsum().values, 2
            )
            totals += np.where(is_upper[:, None], lower_own, upper_copied)
        return pd.DataFrame(
            {
                "msg_id": pdf["msg_id"],
                "n": totals[:, 0].astype(int),
                "total": totals[:, 1],
            }
        )[is_own]

    subranges = ranked.selectExpr(
        "*",
        f"shiftright(rank, {n_levels}) AS piece",
        "unix_micros(arrived_at) AS arrival",
    )
    bucket_id = F.pmod(F.xxhash64(*_PANE_KEY, "piece"), F.lit((n_rows >> n_levels) + 1))
    buckets = (
        subranges.drop("arrived_at", "rest")
        .withColumn("bundle", bucket_id)
        .groupBy("bundle")
    )
    return buckets.applyInPandas(
        aggregate_bucket, "msg_id bigint, n bigint, total double"
    )


def _aggregate_distributed_levels(ranked: DataFrame, lowest_level: int) -> DataFrame:
    """Count and sum earlier arrivals across sub-ranges for panes that span several, with one result per row and level."""
    level_rows = (
        ranked.where(f"rank + rest >= {1 << lowest_level}")
        .selectExpr(
            "*",
            f"explode(sequence({lowest_level}, length(bin(rank + rest)) - 1)) AS level",
        )
        .selectExpr(
            "*",
            "shiftright(rank, level + 1) AS piece",
            "getbit(rank, level) = 1 AS is_upper",
        )
        .where(f"{IS_OWN} OR is_upper")
    )
    is_lower_own = f"{IS_OWN} AND NOT is_upper"
    is_copied = f"NOT {IS_OWN}"
    running_aggs = {
        "n_own": Count().only(is_lower_own),
        "sum_own": Sum("amount").only(is_lower_own),
        "n_guest": Count().only(is_copied),
        "sum_guest": Sum("amount").only(is_copied),
    }
    return (
        running(
            level_rows,
            ARRIVAL_ORDER,
            [*_PANE_KEY, "level", "piece"],
            before=running_aggs,
        )
        .where(IS_OWN)
        .selectExpr(
            "msg_id",
            "if(is_upper, n_own, n_guest) AS n",
            "if(is_upper, sum_own, sum_guest) AS total",
        )
    )
