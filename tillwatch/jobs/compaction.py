"""Small-file compaction: rewrite closed day partitions into a few files clustered for the table's common lookups."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.schemas import to_ddl
from tillwatch.sources.files import Location, sort_by_write_order
from tillwatch.sources.tables import DAY_COLUMN, Table, history_table

MAX_FILE_ROWS = 1_000_000

# New files needed to trigger compaction of a live table's partition, so that each late arrival does not rewrite it.
COMPACTION_MIN_FILES = 100

# Lookups read whole row groups, so write several per file unless they would be too small to compress well.
_ROW_GROUPS_PER_FILE = 16
_MIN_ROW_GROUP_ROWS = 100

# Lists the files written by the last compaction. Any other file in the partition was added afterwards.
_COMPACTION_MANIFEST = "_compacted.json"


def compact_closed_days(
    spark: SparkSession, history: str, file_rows: int = MAX_FILE_ROWS
) -> DataFrame:
    """Compact every day partition except the latest, sorting by user and descending time. Row data is unchanged.

    Partitions with no new rows since their last compaction are skipped. Each partition is swapped in as a unit, so an
    interruption neither loses nor duplicates rows, and the next run resumes with the remaining partitions. Files added
    during a rewrite or swap are preserved. The original small files are retained in the table's ``_replaced``
    directory. Returns each compacted day with its file count before and after.
    """
    if file_rows < 1:
        raise ValueError("A file must be allowed at least one row.")
    table = history_table(spark, history)
    return _make_daily_df(
        spark,
        _compact_partitions(table, _list_partitions(table)[:-1], file_rows, 1),
        "files_before int, files_after int",
    )


def compact_fragmented_partitions(
    table: Table, today: int, min_files: int = COMPACTION_MIN_FILES
) -> None:
    """Compact partitions before ``today`` (days since the epoch) that have at least ``min_files`` uncompacted files."""
    _compact_partitions(
        table, _list_partitions(table, before=today), MAX_FILE_ROWS, min_files
    )


def user_history(spark: SparkSession, history: str, user_id: int) -> DataFrame:
    """Return a user's scored events, newest first. Reads of compacted partitions skip non-matching row groups."""
    return (
        history_table(spark, history)
        .read()
        .filter(F.col("user_id") == user_id)
        .orderBy(F.desc("ts"))
    )


def read_with_file_positions(spark: SparkSession, history: str) -> DataFrame:
    """Return all rows with ``file_no`` (per partition), ``row_no`` (per file) and the partition's ``compacted`` flag."""
    table, files = history_table(spark, history), []
    for day, partition_dir in _list_partitions(table):
        is_compacted = not _uncompacted_files(partition_dir)
        files += [
            (day, name, is_compacted, file_no)
            for file_no, name in enumerate(
                sort_by_write_order(partition_dir.names()), 1
            )
        ]
    table.location.make_folder()
    history_df = spark.read.schema(to_ddl(table.schema)).parquet(table.location.uri)
    with_metadata_df = history_df.selectExpr(
        "*", "_metadata.file_name", "_metadata.row_index + 1 AS row_no"
    )
    files_df = _make_daily_df(
        spark, files, "file_name string, compacted boolean, file_no int"
    )
    return with_metadata_df.join(files_df, [DAY_COLUMN, "file_name"]).drop("file_name")


def _compact_partitions(
    table: Table,
    partitions: Iterable[tuple[str, Location]],
    file_rows: int,
    min_files: int,
) -> list[tuple[str, int, int]]:
    table.finish_swaps()
    file_counts = []
    for day, partition_dir in partitions:
        if len(_uncompacted_files(partition_dir)) >= min_files:
            n_files_before = len(partition_dir.names())
            table.exchange_files(
                partition_dir.name,
                partial(_write_clustered, table, partition_dir, file_rows),
            )
            file_counts.append((day, n_files_before, len(partition_dir.names())))
    return file_counts


def _list_partitions(
    table: Table, before: float = math.inf
) -> list[tuple[str, Location]]:
    """Return the table's partitions as (day, directory) pairs in date order."""
    days = (day for epoch_day, day in table.days().items() if epoch_day < before)
    return [(unquote(day), table.location / f"{DAY_COLUMN}={day}") for day in days]


def _make_daily_df(
    spark: SparkSession, rows: list[tuple], columns_ddl: str
) -> DataFrame:
    df = spark.createDataFrame(rows, f"{DAY_COLUMN} string, {columns_ddl}")
    return df.withColumn(DAY_COLUMN, F.col(DAY_COLUMN).cast("date"))


def _uncompacted_files(partition_dir: Location) -> set[str]:
    manifest = partition_dir / _COMPACTION_MANIFEST
    return set(partition_dir.names()).difference(
        json.loads(manifest.read()) if manifest.exists() else ()
    )


def _write_clustered(
    table: Table, day: Location, file_rows: int, target: Location
) -> set[str]:
    """Write a clustered copy of the day partition to ``target`` and return the names of the input files."""
    data_schema = {
        name: dtype for name, dtype in table.schema.items() if name != DAY_COLUMN
    }
    df = day.spark.read.schema(to_ddl(data_schema)).parquet(day.uri)
    # Salt with the row's file position, so that even rows with the same user and timestamp are split across tasks.
    salted_df = df.withColumn(
        "_place", F.xxhash64("_metadata.file_name", "_metadata.row_index")
    )
    sort_cols = *(
        F.asc_nulls_first(name) for name in table.file_order if name != table.time
    ), F.desc(table.time)
    n_rows = df.count()
    n_ranges = max(math.ceil(n_rows / file_rows), 1)
    rows_per_group = max(
        math.ceil(n_rows / n_ranges / _ROW_GROUPS_PER_FILE), _MIN_ROW_GROUP_ROWS
    )
    clustered_df = (
        salted_df.repartitionByRange(n_ranges, *sort_cols, "_place")
        .sortWithinPartitions(*sort_cols)
        .drop("_place")
    )
    write_options = {
        "maxRecordsPerFile": file_rows,
        "parquet.block.row.count.limit": rows_per_group,
    }
    clustered_df.write.options(**write_options).parquet(target.uri)
    (target / _COMPACTION_MANIFEST).write(json.dumps(target.names()).encode())
    return {unquote(path).rsplit("/", 1)[-1] for path in df.inputFiles()}
