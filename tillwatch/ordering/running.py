"""Running aggregates, global or per key, computed over range-partitioned blocks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.ordering.blocks import BLOCK_COLUMN, RangeBlocks
from tillwatch.ordering.summaries import WindowFrame, Summary

Summaries = Mapping[str, Summary]

_PART = "_part"
_IS_TIED = f"{_PART} % 2 = 1"


class _SummarySpec(NamedTuple):
    name: str
    summary: Summary
    direction: str
    end: str


def running(
    rows: DataFrame,
    order: Sequence[str],
    keys: Sequence[str] = (),
    *,
    before: Summaries | None = None,
    through: Summaries | None = None,
    after: Summaries | None = None,
    peers: bool = False,
    returned: str = "true",
    blocks: RangeBlocks | None = None,
) -> DataFrame:
    """Add per-key running aggregates over the rows before, up to and including, or after each row.

    Equivalent to a window over ``PARTITION BY keys ORDER BY order``, but each task processes one block.
    Contributions from other blocks are pre-aggregated into at most three rows per block and broadcast.

    ``order`` must be unique within a key unless ``peers`` is set. In that case it must be a single integer
    column, and rows with equal values get the same result.

    Rows that fail the ``returned`` predicate are filtered out early, so only ``after`` aggregates may include them.
    Pass ``blocks`` to reuse an existing range partitioning of the rows.
    """
    frames = [
        (after, "DESC", "1 PRECEDING"),
        (before, "ASC", "1 PRECEDING"),
        (through, "ASC", "CURRENT ROW"),
    ]
    specs = [
        _SummarySpec(*item, direction, end)
        for aggs, direction, end in frames
        for item in (aggs or {}).items()
    ]
    blocks = blocks or RangeBlocks(rows, order, keys)

    def build_local_agg_sql(spec: _SummarySpec) -> str:
        window_spec = _window_spec_sql(
            [*keys, BLOCK_COLUMN, _PART], order, spec.direction
        )
        agg_sql = spec.summary.of_rows(
            WindowFrame(window_spec, spec.end, "RANGE" if peers else "ROWS")
        )
        return f"if({_IS_TIED}, NULL, {agg_sql}) AS _local_{spec.name}"

    result_df = (
        blocks.gather(_assign_parts(blocks.place(rows), blocks, peers))
        .selectExpr(
            "*",
            *(build_local_agg_sql(spec) for spec in specs if spec.direction == "DESC"),
        )
        .filter(returned)
        .selectExpr(
            "*",
            *(build_local_agg_sql(spec) for spec in specs if spec.direction == "ASC"),
        )
    )
    if blocks.count == 1:
        # A single block has no carry-over, so add null columns of the matching types.
        result_df = result_df.selectExpr(
            "*",
            *(f"if(false, _local_{s.name}, NULL) AS _carried_{s.name}" for s in specs),
        )
    else:
        carry_over_df = _compute_carry_over(
            _assign_parts(blocks.place_cut_keys(rows), blocks, peers), keys, specs
        )
        result_df = result_df.join(
            F.broadcast(carry_over_df), F.expr(f"_owner = {_owner(keys)}"), "left"
        )
    return result_df.selectExpr(
        *rows.columns,
        *(
            f"{s.summary.merged(f'_carried_{s.name}', f'_local_{s.name}')} AS {s.name}"
            for s in specs
        ),
    )


def _window_spec_sql(
    partition_by: Sequence[str], order: Sequence[str], direction: str
) -> str:
    return f"PARTITION BY {', '.join(partition_by)} ORDER BY {', '.join(f'{name} {direction}' for name in order)}"


def _owner(keys: Sequence[str]) -> str:
    return f"struct({', '.join([_PART, *keys])})"


def _assign_parts(df: DataFrame, blocks: RangeBlocks, peers: bool) -> DataFrame:
    """Assign part IDs: ``2 * block`` by default, or ``2 * block + 1`` for peers tied with a block boundary.

    Any large peer group is tied with a boundary. Its rows all get the same result from the broadcast join,
    so they need not be co-located and are salted across all blocks to avoid skew.
    """
    if not peers:
        return df.withColumn(_PART, F.expr(f"2 * {BLOCK_COLUMN}"))
    salted_block = f"if({_IS_TIED}, pmod(hash({', '.join(df.columns)}), {blocks.count}), {BLOCK_COLUMN})"
    part_id = 2 * F.col(BLOCK_COLUMN) + blocks.is_at_cut().cast("int")
    return df.withColumn(_PART, part_id).withColumn(BLOCK_COLUMN, F.expr(salted_block))


def _compute_carry_over(
    df: DataFrame, keys: Sequence[str], specs: list[_SummarySpec]
) -> DataFrame:
    """For each part of a key that spans blocks, compute the aggregates carried over from the key's other parts."""

    def build_carry_over_sql(spec: _SummarySpec) -> str:
        # There are at most three rows per block, so a single partition is fine when there are no keys.
        window_spec = _window_spec_sql(
            keys or [f"{_PART} >= 0"], [_PART], spec.direction
        )
        preceding_sql = spec.summary.of_parts(
            f"_of_{spec.name}", WindowFrame(window_spec, "1 PRECEDING")
        )
        tied_sql = spec.summary.of_parts(
            f"_of_{spec.name}", WindowFrame(window_spec, spec.end)
        )
        return f"if({_IS_TIED}, {tied_sql}, {preceding_sql}) AS _carried_{spec.name}"

    partials_df = df.groupBy(_PART, *keys).agg(
        *(F.expr(f"{s.summary.of_rows()} AS _of_{s.name}") for s in specs)
    )
    return partials_df.selectExpr(
        f"{_owner(keys)} AS _owner", *map(build_carry_over_sql, specs)
    )
