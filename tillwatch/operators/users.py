"""Per-user lifetime aggregates: the running average amount, the rule labels derived from it, and user profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.risk import label_rule
from tillwatch.operators.enrichment import AMOUNT_SQL, filter_known_users
from tillwatch.ordering.running import running
from tillwatch.ordering.summaries import Sum
from tillwatch.schemas import EVENT_ORDER, Schema

# Default average for a user's first payment.
NEW_USER_AVERAGE = 150.0

# Probability, in percent, that a payment during an attack is labelled as fraud even though no rule matches.
ATTACK_FRAUD_PERCENT = 15

LABELLED_PAYMENTS_SCHEMA: Schema = {
    "msg_id": "bigint",
    "user_id": "bigint",
    "n_before": "bigint",
    "user_avg": "double",
    "amount_vs_user_avg": "double",
    "label_rule": "string",
    "rule_label": "int",
}

USER_TOTALS_SCHEMA: Schema = {
    "user_id": "bigint",
    "n_payments": "bigint",
    "total_amount": "double",
}

USER_PROFILES_SCHEMA = USER_TOTALS_SCHEMA | {
    "first_ts": "timestamp",
    "last_ts": "timestamp",
    "last_msg_id": "bigint",
    "last_amount": "double",
}


def with_user_average(
    payments: DataFrame, order: Sequence[str], totals: DataFrame | None = None
) -> DataFrame:
    """Add ``n_before``, ``user_avg`` and ``amount_vs_user_avg``, computed from the user's earlier payments.

    ``totals`` holds the per-user aggregates of all payments that precede ``payments``.
    """
    rows = payments.selectExpr("*", "1L AS n_payments", f"{AMOUNT_SQL} AS total_amount")
    if totals is not None:
        # Totals have a null timestamp, so they sort first. Use a union because a join would skew on hot users.
        rows = rows.unionByName(totals, allowMissingColumns=True)
    return (
        running(
            rows,
            order,
            ["user_id"],
            before={"n_before": Sum("n_payments"), "_total": Sum("total_amount")},
        )
        .filter("msg_id IS NOT NULL")
        .withColumn(
            "user_avg",
            F.coalesce(F.try_divide("_total", "n_before"), F.lit(NEW_USER_AVERAGE)),
        )
        .withColumn(
            "amount_vs_user_avg",
            F.expr(f"if(user_avg > 0, {AMOUNT_SQL} / user_avg, 1D)"),
        )
        .drop("n_payments", "total_amount", "_total")
    )


def with_rule_labels(payments_with_avg: DataFrame) -> DataFrame:
    """Add ``label_rule`` and ``rule_label``. Random labels during attacks are hash-based, so reruns are deterministic."""
    sampled_fraud_sql = (
        f"phase <=> 'attack' AND pmod(xxhash64(msg_id), 100) < {ATTACK_FRAUD_PERCENT}"
    )
    payments_with_rule = payments_with_avg.withColumn(
        "label_rule", label_rule(F.expr(AMOUNT_SQL), F.col("user_avg"))
    )
    return payments_with_rule.withColumn(
        "rule_label", F.expr(f"int(label_rule != 'none' OR {sampled_fraud_sql})")
    )


def label_by_rules(transactions: DataFrame) -> DataFrame:
    """Apply the fraud rules to payments with a known user, in event-time order."""
    return with_rule_labels(
        with_user_average(filter_known_users(transactions), EVENT_ORDER)
    )


def add_to_profiles(profiles: DataFrame, payments: DataFrame) -> DataFrame:
    """Merge payments into the user profiles. Late-arriving payments never overwrite newer ``last_*`` values."""
    updates = payments.selectExpr(
        "user_id", "1L", AMOUNT_SQL, "ts", "ts", "msg_id", AMOUNT_SQL
    )
    merged = (
        profiles.union(updates)
        .groupBy("user_id")
        .agg(
            F.sum("n_payments").alias("n_payments"),
            F.sum("total_amount").alias("total_amount"),
            F.min("first_ts").alias("first_ts"),
            F.max(F.struct("last_ts", "last_msg_id", "last_amount")).alias("_last"),
        )
    )
    return merged.select("*", "_last.*").drop("_last")
