"""Parse raw payment messages into typed transactions, recording a rejection reason for invalid ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.clock import MICROS_PER_SECOND
from tillwatch.functions.json_fields import (
    prevent_inlining,
    is_present_sql,
    parse_number_sql,
    cast_variant_sql,
    with_json_object,
)
from tillwatch.functions.risk import FIELD_DEFAULTS, field_or_default
from tillwatch.schemas import ENVELOPE, RAW_TRANSACTIONS, REJECTED_MESSAGES

# Numeric inputs to the feature service, in validation order.
NUMERIC_FIELDS = (
    "amount",
    "ingestion_timestamp",
    "transactions_last_hour",
    "hour_of_day",
)

_OTHER_FIELDS = {
    name: data_type
    for name, data_type in RAW_TRANSACTIONS.items()
    if name not in (*ENVELOPE, *NUMERIC_FIELDS, "ts")
}

# Approximate range of a timestamp, in seconds on either side of the epoch.
_MAX_EPOCH_SECONDS = 9.2e12


def decode_payloads(messages: DataFrame) -> DataFrame:
    """Parse each payload into transaction columns, setting ``reason`` and ``bad_field`` on rejected messages.

    Numeric fields may be encoded as strings. Any other field of the wrong JSON type is treated as missing, as is a
    number that overflows its column type. Missing fields are null, except ``ts``, which defaults to the arrival time.
    """
    event_time_sql = f"timestamp_micros(bigint(CAST(ingestion_timestamp AS decimal(19, 6)) * {MICROS_PER_SECOND}))"
    typed_columns = {
        "ts": F.expr(
            f"if(abs(ingestion_timestamp) <= {_MAX_EPOCH_SECONDS}, {event_time_sql}, arrived_at)"
        ),
        "hour_of_day": F.col("hour_of_day").try_cast("int"),
        "transactions_last_hour": F.col("transactions_last_hour").try_cast("int"),
    }
    validated = _with_parsed_fields(messages).withColumns(typed_columns | _verdict())
    return validated.selectExpr(*RAW_TRANSACTIONS, "reason", "bad_field", "payload")


def _with_parsed_fields(messages: DataFrame) -> DataFrame:
    """Add ``_json`` and one column per known field, which is null if the field cannot be parsed."""
    parsed = with_json_object(
        messages, "payload", [*NUMERIC_FIELDS, *_OTHER_FIELDS], "_json"
    )
    numeric_fields_sql = ", ".join(f"_json.{name}" for name in NUMERIC_FIELDS)
    numbers = F.expr(
        f"transform(array({numeric_fields_sql}), field -> {parse_number_sql('field')})"
    )
    return parsed.withColumn("_numbers", prevent_inlining(numbers)).selectExpr(
        "*",
        *(f"_numbers[{index}] AS {name}" for index, name in enumerate(NUMERIC_FIELDS)),
        *(
            f"{cast_variant_sql(f'_json.{name}', data_type)} AS {name}"
            for name, data_type in _OTHER_FIELDS.items()
        ),
    )


def _verdict() -> dict[str, Column]:
    """Build the ``reason`` and ``bad_field`` columns from the first validation check that fails."""
    checks = [
        ("_json IS NULL", "'bad_json'", "NULL"),
        ("user_id IS NULL", "'bad_user'", "'user_id'"),
    ]
    for name in NUMERIC_FIELDS:
        # A value that a variant cannot represent, such as an object with duplicate keys, still counts as present.
        is_present = f"nvl2(_json.{name}, {is_present_sql(f'_json.{name}')}, get_json_object(payload, '$.{name}') IS NOT NULL)"
        checks.append((f"{name} IS NULL AND {is_present}", "'bad_number'", f"'{name}'"))
    reason_cases = " ".join(
        f"WHEN {condition} THEN {reason}" for condition, reason, _ in checks
    )
    field_cases = " ".join(
        f"WHEN {condition} THEN {field}" for condition, _, field in checks
    )
    return {
        "reason": F.expr(f"CASE {reason_cases} END"),
        "bad_field": F.expr(f"CASE {field_cases} END"),
    }


def accepted(decoded: DataFrame) -> DataFrame:
    """Return the decoded messages that passed validation, as transactions."""
    return decoded.filter("reason IS NULL").selectExpr(*RAW_TRANSACTIONS)


def rejected(decoded: DataFrame) -> DataFrame:
    """Return the messages that failed validation, with their rejection reason and original payload."""
    return decoded.filter("reason IS NOT NULL").selectExpr(*REJECTED_MESSAGES)


def fill_defaults(transactions: DataFrame) -> DataFrame:
    """Fill missing fields with their default value, where one is defined."""
    return transactions.withColumns(
        {name: field_or_default(name) for name in FIELD_DEFAULTS}
    )
