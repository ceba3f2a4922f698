"""Deterministic range partitioning of rows into blocks of roughly equal size."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

BLOCK_COLUMN = "_block"

BLOCK_ROWS_SETTING = "spark.tillwatch.blockRows"
DEFAULT_BLOCK_ROWS = 2_000_000

# Below this size, task scheduling overhead exceeds the time to process a block.
MIN_BLOCK_ROWS = 20_000

# Larger inputs are always split, so that small test runs exercise the same query plan as large datasets.
MAX_UNSPLIT_ROWS = 2_000

# Bounds the size of all per-block data that is collected or broadcast.
MAX_BLOCKS = 50_000

_SAMPLES_PER_BLOCK = 32
_MIN_SAMPLES = 2_000

# The low 33 bits of monotonically_increasing_id() hold the row number within the partition.
_ROW_IDS_PER_PARTITION = 1 << 33


def constant_array(values: list, element_type: DataType) -> Column:
    """Build a large array literal from a single JSON string, which the optimizer parses once."""
    return F.from_json(F.lit(json.dumps(values)), ArrayType(element_type))


def with_count_below(
    rows: DataFrame,
    output_col: str,
    value_expr: str,
    sorted_values: list,
    element_type: DataType,
) -> DataFrame:
    """Add the number of elements in ``sorted_values`` that are less than ``value_expr``, using binary search.

    The search is unrolled because lambda expressions do not support code generation. Each step embeds only the
    pivots it can reach, so the list appears in the plan once. The final ``explode`` stops predicate pushdown from
    inlining the steps into each other when the result is used in a filter.
    """
    search_df = rows.selectExpr("*", f"{value_expr} AS _sought", f"0 AS {output_col}")
    for stride in (
        1 << bit for bit in reversed(range(len(sorted_values).bit_length()))
    ):
        pivots = constant_array(sorted_values[stride - 1 :: 2 * stride], element_type)
        is_above_pivot = F.get(pivots, output_col) < F.col("_sought")
        search_df = search_df.withColumn(
            output_col,
            F.expr(f"2 * {output_col}") + F.when(is_above_pivot, 1).otherwise(0),
        )
    return search_df.selectExpr(
        *rows.columns, f"explode(array({output_col})) AS {output_col}"
    )


def get_block_rows(spark: SparkSession) -> int:
    """Return the configured number of rows per task for order-dependent operations."""
    return int(spark.conf.get(BLOCK_ROWS_SETTING, str(DEFAULT_BLOCK_ROWS)))


def _choose_block_count(spark: SparkSession, n_rows: int, max_rows: float) -> int:
    """Return a block count that respects the configured block size and uses all cores unless the input is small."""
    configured_rows = get_block_rows(spark)
    if n_rows > configured_rows * MAX_BLOCKS:
        raise ValueError(
            f"{n_rows} rows need {BLOCK_ROWS_SETTING} of at least {math.ceil(n_rows / MAX_BLOCKS)}."
        )
    block_rows = min(max_rows, configured_rows)
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(n_rows / MIN_BLOCK_ROWS)
    )
    min_blocks = 1 if n_rows <= MAX_UNSPLIT_ROWS else 2
    return min(MAX_BLOCKS, max(min_blocks, parallelism, math.ceil(n_rows / block_rows)))


def _count_and_sample(sort_keys: DataFrame, block_rows: float) -> tuple[int, pa.Table]:
    """Return the row count and a weighted sample in one scan. ``_weight`` is the number of rows a sample represents.

    Each row is assigned a random number, and each partition returns its count and the rows with the lowest numbers:
    enough for the given block size, and at least a quota so that small inputs can be split across cores. During the
    scan, a partition keeps each row that would qualify if it were the last. Later partitions get smaller quotas.
    """
    n_cores = sort_keys.sparkSession.sparkContext.defaultParallelism
    quota = F.expr(
        f"{max(_MIN_SAMPLES / n_cores, _SAMPLES_PER_BLOCK) * 4 * n_cores}D / ({n_cores} + _partition)"
    )

    def sample_fraction(n_rows: Column) -> Column:
        return F.least(
            F.greatest(quota / n_rows, F.lit(_SAMPLES_PER_BLOCK / block_rows)),
            F.lit(1.0),
        )

    randomized = sort_keys.select(
        F.struct("*", F.rand(0).alias("_draw")).alias("_row"),
        F.spark_partition_id().alias("_partition"),
        (F.monotonically_increasing_id() % _ROW_IDS_PER_PARTITION + 1).alias("_so_far"),
    )
    candidates = F.collect_list(
        F.when(F.col("_row._draw") < sample_fraction(F.col("_so_far")), F.col("_row"))
    )
    partitions = (
        randomized.groupBy("_partition")
        .agg(F.count("*").alias("n"), candidates.alias("rows"))
        .withColumn("share", sample_fraction(F.col("n")))
        .selectExpr("n", "filter(rows, row -> row._draw < share) AS rows")
        .toArrow()
    )
    counts = partitions["n"].to_numpy()
    samples = partitions["rows"].combine_chunks()
    sample_sizes = samples.value_lengths().to_numpy()
    weights = pa.array(np.repeat(counts / np.maximum(sample_sizes, 1), sample_sizes))
    return int(counts.sum()), pa.Table.from_struct_array(
        samples.flatten()
    ).append_column("_weight", weights)


def _compute_quantile_boundaries(
    sample: pa.Table, columns: Sequence[str], n_blocks: int
) -> list[tuple]:
    sample = sample.sort_by(
        [(name, "ascending") for name in columns], null_placement="at_start"
    )
    cumulative_weights = np.cumsum(sample["_weight"].to_numpy())
    boundaries = sample.select(columns).take(
        np.searchsorted(
            cumulative_weights,
            np.arange(1, n_blocks) * cumulative_weights[-1] / n_blocks,
        )
    )
    return list(dict.fromkeys(tuple(row.values()) for row in boundaries.to_pylist()))


class RangeBlocks:
    """A range partitioner that splits rows at sampled quantiles of ``keys`` followed by ``order``.

    A hot key spans as many blocks as it needs, while small keys share a block. Each boundary in ``cuts`` is the
    inclusive upper bound of its block. Boundaries are literals, so a row's block depends only on that row, and
    tasks retried after an executor failure assign it to the same block. ``repartitionByRange`` does not
    guarantee this across two query plans over the same rows.
    """

    def __init__(
        self,
        rows: DataFrame,
        order: Sequence[str],
        keys: Sequence[str] = (),
        max_rows: float = math.inf,
    ):
        self.keys = list(keys)
        self.order = list(order)
        dtypes = dict(rows.dtypes)
        columns = self.keys + self.order
        sort_exprs = [
            f"unix_micros({name}) AS {name}" if dtypes[name] == "timestamp" else name
            for name in columns
        ]
        sort_keys = rows.selectExpr(*sort_exprs)

        self._key_hash = f"xxhash64({', '.join(['0', *self.keys])})"
        hashed = sort_keys.selectExpr("*", f"{self._key_hash} AS _hash")
        self.n_rows, sample = _count_and_sample(
            hashed, get_block_rows(rows.sparkSession)
        )
        target_blocks = _choose_block_count(rows.sparkSession, self.n_rows, max_rows)
        if len(sample) < min(self.n_rows, _SAMPLES_PER_BLOCK * target_blocks // 2):
            # Resample at a higher rate. This is only needed for blocks well below the configured size.
            _, sample = _count_and_sample(hashed, self.n_rows / target_blocks)
        quantiles = (
            _compute_quantile_boundaries(sample, hashed.columns, target_blocks)
            if target_blocks > 1
            else []
        )
        self.count = len(quantiles) + 1
        self.cuts = [quantile[:-1] for quantile in quantiles]
        self._cut_hashes = {quantile[-1] for quantile in quantiles}
        self._cut_structs = [dict(zip(columns, boundary)) for boundary in self.cuts]
        self._position = f"struct({', '.join(sort_exprs)})"
        self._position_type = sort_keys.schema

    @property
    def cut_keys(self) -> list[tuple]:
        """The boundary key of each block except the last. Only this key can continue into the next block."""
        return [boundary[: len(self.keys)] for boundary in self.cuts]

    def place(self, rows: DataFrame) -> DataFrame:
        """Add each row's block ID."""
        return with_count_below(
            rows, BLOCK_COLUMN, self._position, self._cut_structs, self._position_type
        )

    def gather(self, assigned_rows: DataFrame) -> DataFrame:
        """Repartition by block ID, with one partition per block."""
        return assigned_rows.repartitionById(self.count, BLOCK_COLUMN)

    def in_order(self, assigned_rows: DataFrame) -> DataFrame:
        """Repartition by block ID and sort within each partition."""
        return self.gather(assigned_rows).sortWithinPartitions(*self.keys, *self.order)

    def place_cut_keys(self, rows: DataFrame) -> DataFrame:
        """Filter to keys that may span multiple blocks (at most two per block) and add their block IDs."""
        return self.place(
            rows.filter(
                f"{self._key_hash} IN ({', '.join(map(str, sorted(self._cut_hashes)))})"
            )
        )

    def has_cut_key(self) -> Column:
        """Return whether a row's key matches the key of its assigned block's upper boundary."""
        if not self.keys:
            return F.col(BLOCK_COLUMN) < len(self.cuts)
        boundary = self._closing_cut()
        sort_key = F.expr(self._position)
        return boundary.dropFields(*self.order).eqNullSafe(
            sort_key.dropFields(*self.order)
        )

    def is_at_cut(self) -> Column:
        """Return whether a row's full sort key equals its assigned block's upper boundary."""
        return self._closing_cut().eqNullSafe(F.expr(self._position))

    def _closing_cut(self) -> Column:
        return F.get(
            constant_array(self._cut_structs, self._position_type), BLOCK_COLUMN
        )
