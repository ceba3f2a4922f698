"""Helpers for reading Parquet inputs with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.schemas import INPUT_TABLES, Schema, to_ddl


def read_parquet(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read a Parquet file or directory with the given schema. Columns missing from the files are null."""
    return spark.read.schema(to_ddl(schema)).parquet(path).selectExpr(*schema)


def input_path(data_dir: str, table: str) -> str:
    """Return the path of an input table in the data directory."""
    return f"{data_dir}/{table}.parquet"


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table from the data directory."""
    return read_parquet(spark, input_path(data_dir, table), INPUT_TABLES[table])


def empty_dataframe(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognises as an empty relation."""
    return (
        spark.range(0)
        .limit(0)
        .selectExpr(
            *(
                f"CAST(NULL AS {data_type}) AS {name}"
                for name, data_type in schema.items()
            )
        )
    )


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select the schema's columns in order and cast them to their declared types."""
    return df.selectExpr(
        *(
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in schema.items()
        )
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a file-based input with fewer partitions than cores, so expensive per-row work uses every core."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.inputFiles() and df.rdd.getNumPartitions() < parallelism
        else df
    )
