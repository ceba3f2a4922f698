"""Batch feature enrichment of stored transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators.enrichment import round_features, enrich
from tillwatch.schemas import ENRICHED_FEATURES, RAW_TRANSACTIONS
from tillwatch.session import freeze, run_concurrently
from tillwatch.sources.inputs import read_parquet
from tillwatch.sources.tables import Table


def enrich_or_quarantine(
    spark: SparkSession, source: str, quarantine: str
) -> DataFrame:
    """Quarantine transactions with a null ``user_id`` and return the rest with unrounded features."""
    transactions_df = read_parquet(spark, source, RAW_TRANSACTIONS)
    quarantine_table = Table(spark, quarantine, RAW_TRANSACTIONS)
    _, enriched_df = run_concurrently(
        spark,
        lambda: quarantine_table.insert_new(
            transactions_df.filter("user_id IS NULL"), ["msg_id"]
        ),
        lambda: freeze(enrich(transactions_df)),
    )
    return enriched_df


def enrich_traffic(
    spark: SparkSession, source: str, output: str, quarantine: str
) -> DataFrame:
    """Add each user's 60-second amount statistics, risk flags and a raw risk score to stored transactions."""
    enriched_df = enrich_or_quarantine(spark, source, quarantine)
    Table(spark, output, ENRICHED_FEATURES, bulk=True).insert_new(
        round_features(enriched_df), ["msg_id"]
    )
    return enriched_df
