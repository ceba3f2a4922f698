"""The eleven numeric model features, extracted from event columns or stored JSON."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.json_fields import parse_number_sql, with_json_object
from tillwatch.functions.numbers import finite_sql
from tillwatch.models.forest import FEATURES

# Fallback SQL expressions for history rows with no stored features. Unlisted features default to 0.
FALLBACK_FEATURES = {
    "amount": "amount",
    "amount_vs_user_avg": "amount_vs_user_avg",
    "location_match": "0.5",
    "device_known": "0.5",
    "hour_of_day": "12",
    "day_of_week": "3",
}

# Merchant categories with a dedicated model and threshold.
MERCHANT_SEGMENTS = (
    "grocery",
    "restaurant",
    "gas",
    "retail",
    "crypto",
    "wire_transfer",
)


def _clean_feature_sql(value: str) -> str:
    return finite_sql(f"double({value})", "0D")


def feature_columns() -> list[Column]:
    """Cast each feature to double. Booleans become 1 or 0; null and non-finite values become 0."""
    return [F.expr(f"{_clean_feature_sql(name)} AS {name}") for name in FEATURES]


def feature_vector() -> Column:
    """Return the cleaned features as an array column."""
    return F.expr(f"array({', '.join(map(_clean_feature_sql, FEATURES))})")


def features_json() -> Column:
    """Serialize the cleaned features to the JSON object stored in the history table."""
    return F.to_json(F.struct(*feature_columns()))


def with_stored_features(
    history_df: DataFrame, feature_names: Sequence[str] = FEATURES
) -> DataFrame:
    """Parse ``features_json`` into a ``features`` array, setting ``used_fallback`` if it is null, invalid or empty."""
    fields_sql = ", ".join(f"_stored.{name}" for name in feature_names)
    stored_sql = f"transform(array({fields_sql}), field -> coalesce({parse_number_sql('field', booleans=True)}, 0D))"
    fallback_sql = ", ".join(
        _clean_feature_sql(FALLBACK_FEATURES.get(name, "0")) for name in feature_names
    )
    return (
        with_json_object(history_df, "features_json", feature_names, "_stored")
        .withColumn(
            "used_fallback",
            F.expr(r"_stored IS NULL OR features_json RLIKE r'^\s*\{\s*\}'"),
        )
        .withColumn(
            "features",
            F.expr(f"if(used_fallback, array({fallback_sql}), {stored_sql})"),
        )
        .drop("_stored")
    )


def merchant_segment() -> Column:
    """Return the merchant category if it has a dedicated model, otherwise ``other``."""
    category = F.col("merchant_category")
    return F.when(category.isin(*MERCHANT_SEGMENTS), category).otherwise("other")
