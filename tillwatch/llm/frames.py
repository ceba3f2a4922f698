"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce
from itertools import count
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.session import new_workspace_path

BUCKET_BYTES_SETTING = "spark.tillwatch.bucketBytes"
DEFAULT_BUCKET_BYTES = 8 << 20

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def bucket_bytes(spark: SparkSession) -> int:
    """Return the bytes of text a Python worker processes at once. This bounds memory and does not affect results."""
    return int(spark.conf.get(BUCKET_BYTES_SETTING, str(DEFAULT_BUCKET_BYTES)))


def bucket_count(spark: SparkSession, n_bytes: int) -> int:
    """Return the number of buckets needed for ``n_bytes`` of text, at least the session's shuffle partition count."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(n_bytes / bucket_bytes(spark)),
    )


def store(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame as Parquet in the shared workspace, where it survives executor loss.

    Unlike a checkpoint, Parquet supports column pruning and gives Spark size statistics for join planning.
    Upstream shuffle files are cleaned up immediately; otherwise they would fill disks until garbage collection runs.
    """
    spark = rows.sparkSession
    path = new_workspace_path(spark, purpose)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        rows.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)


def hint_large_side(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a side that grows with the corpus, so small test runs use the full-scale plan."""
    return rows.hint("merge")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it at every use."""
    return F.transform(F.array(value), body)[0]


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing existing columns with the same names."""
    temp_name = _unused_column_name(rows)
    with_struct = rows.withColumn(temp_name, struct_col)
    fields = with_struct.schema[temp_name].dataType.names
    return with_struct.withColumns(
        {field: F.col(temp_name)[field] for field in fields}
    ).drop(temp_name)


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: dict[str, Column],
    build_fields: Callable[[Column], Column],
) -> DataFrame:
    """Left join ``lookup`` and add the fields of ``build_fields(match)``, where ``match`` is the lookup row or null.

    The join is null-safe, and column names in ``lookup`` cannot collide with those in ``rows``. Both sides are shuffled
    exclusively for this join, which lets adaptive query execution split a skewed key across tasks.
    """
    # Compute the join keys first, so that a text column needed only to derive them is not shuffled.
    key_col = _unused_column_name(rows)
    keyed = rows.withColumn(
        key_col, F.struct(*(key.alias(field) for field, key in join_keys.items()))
    )
    match_col = _unused_column_name(keyed)
    condition = reduce(
        and_,
        (
            F.col(key_col)[field].eqNullSafe(F.col(match_col)[field])
            for field in join_keys
        ),
    )
    joined = keyed.join(
        lookup.select(F.struct("*").alias(match_col)), condition, "left"
    )
    return with_struct_fields(joined, build_fields(F.col(match_col))).drop(
        key_col, match_col
    )


def with_group_aggregates(rows: DataFrame, key: str, **aggregates: Column) -> DataFrame:
    """Add per-group aggregates to each row. Unlike a window, this does not require a whole group in one task."""
    aggregated = rows.groupBy(key).agg(
        *(value.alias(name) for name, value in aggregates.items())
    )
    return join_lookup(
        rows, aggregated, {key: F.col(key)}, lambda match: match.dropFields(key)
    )


def _unused_column_name(rows: DataFrame) -> str:
    existing_names = {name.lower() for name in rows.columns}
    return next(
        name for suffix in count() if (name := f"_spare{suffix}") not in existing_names
    )
