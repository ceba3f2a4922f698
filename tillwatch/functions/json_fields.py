"""Strict parsing of untrusted JSON objects, and JSON serialization of messages between services."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.clock import MICROS_PER_SECOND
from tillwatch.functions.numbers import finite_sql
from tillwatch.schemas import Schema, to_ddl

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_MESSAGE_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_NUMBER_PATTERN = r"r'^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$'"


def with_json_object(
    df: DataFrame, json_col: str, fields: Iterable[str], output_col: str
) -> DataFrame:
    """Parse the given top-level fields into a struct of variants; null unless the input is exactly one JSON object.

    Spark's parser stops after the first value and ignores trailing content. To detect that, the input is wrapped
    in an array followed by a sentinel holding its checksum, and is valid only if the sentinel parses as element two.
    """
    checksum = F.xxhash64(json_col)
    parsed_array = F.from_json(
        F.concat(
            F.lit("["),
            json_col,
            F.lit(',{"_seal":'),
            checksum.cast("string"),
            F.lit("}]"),
        ),
        f"array<struct<{to_ddl(dict.fromkeys([*fields, '_seal'], 'variant'))}>>",
        _STRICT_JSON_OPTIONS,
    )
    is_valid = f"size(_listed) = 2 AND try_variant_get(get(_listed, 1)._seal, '$', 'bigint') = xxhash64({json_col})"
    return (
        df.select("*", prevent_inlining(parsed_array).alias("_listed"))
        .withColumn(output_col, F.expr(f"if({is_valid}, get(_listed, 0), NULL)"))
        .drop("_listed")
    )


def prevent_inlining(column: Column) -> Column:
    """Prevent the optimizer from inlining an expensive expression into every filter that references it."""
    return F.explode(F.array(column))


def is_present_sql(variant: str) -> str:
    """Return a SQL predicate that checks whether a field is present and not JSON null."""
    return f"({variant} IS NOT NULL AND NOT is_variant_null({variant}))"


def parse_number_sql(variant: str, booleans: bool = False) -> str:
    """Return SQL that parses a finite number, a numeric string or optionally a boolean; anything else is null."""
    string_sql = cast_variant_sql(variant, "string")
    candidates = [
        f"try_cast(to_json({variant}) AS double)",
        f"if({string_sql} RLIKE {_NUMBER_PATTERN}, {finite_sql(f'try_cast({string_sql} AS double)')}, NULL)",
        f"int({cast_variant_sql(variant, 'boolean')})" if booleans else "NULL",
    ]
    return f"coalesce({', '.join(candidates)})"


def cast_variant_sql(variant: str, dtype: str) -> str:
    """Return SQL that casts a variant to the given Spark type, or yields null if its JSON type does not match."""
    type_checks = {
        "string": "= 'STRING'",
        "boolean": "= 'BOOLEAN'",
        "int": "= 'BIGINT'",
        "bigint": "= 'BIGINT'",
        "double": "NOT IN ('STRING', 'BOOLEAN')",
    }
    return f"if(schema_of_variant({variant}) {type_checks[dtype]}, try_variant_get({variant}, '$', '{dtype}'), NULL)"


def encode_message(schema: Schema) -> Column:
    """Serialize a row to one JSON line with a key per column. Non-finite numbers are not valid JSON and become null.

    ``ts`` is written as ``ingestion_timestamp`` (epoch seconds) for payments and ``timestamp`` (ISO 8601) otherwise.
    """
    fields = {
        name: f"{finite_sql(name) if dtype == 'double' else name} AS {name}"
        for name, dtype in schema.items()
    }
    if "ts" in schema:
        is_payment = "amount" in schema
        fields["ts"] = (
            "unix_micros(ts) * 0.000001 AS ingestion_timestamp"
            if is_payment
            else "ts AS timestamp"
        )
    return F.to_json(
        F.expr(f"struct({', '.join(fields.values())})"), _MESSAGE_JSON_OPTIONS
    )


def decode_messages(df: DataFrame, json_col: str, schema: Schema) -> DataFrame:
    """Deserialize ``encode_message`` output and add the schema's columns, which may be a subset of those encoded."""
    wire_schema = dict(schema)
    fields = {name: f"_message.{name}" for name in schema}
    if wire_schema.pop("ts", None):
        wire_schema |= {
            "timestamp": "timestamp",
            "ingestion_timestamp": "decimal(19, 6)",
        }
        ingestion_ts = f"timestamp_micros(bigint(_message.ingestion_timestamp * {MICROS_PER_SECOND}))"
        fields["ts"] = f"coalesce({ingestion_ts}, _message.timestamp) AS ts"
    parsed = F.from_json(json_col, to_ddl(wire_schema), {"timeZone": "UTC"})
    return df.select("*", prevent_inlining(parsed).alias("_message")).selectExpr(
        *df.columns, *fields.values()
    )
