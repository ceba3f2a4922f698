"""Rule-based fraud signals: risk features for scoring and rules for labelling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Risk feature parameters.
HIGH_RISK_MERCHANTS = ("crypto", "wire_transfer")
UNUSUAL_HOURS = (0, 5)
HIGH_ZSCORE = 3
USUAL_PAYMENTS_PER_HOUR = 4
FEATURE_DECIMALS = 4

# Fraud rule thresholds. NIGHT_HOURS is narrower than the UNUSUAL_HOURS range used by the features.
SPIKE_FACTOR = 5
BURST_PAYMENTS_PER_HOUR = 10
RISKY_MERCHANT_AMOUNT = 1_000
NIGHT_HOURS = (1, 4)
NIGHT_AMOUNT = 500

# Default values for missing payment fields.
FIELD_DEFAULTS = {
    "amount": 0.0,
    "hour_of_day": 0,
    "merchant_category": "other",
    "location_match": True,
    "device_known": True,
    "transactions_last_hour": 1,
}


def field_or_default(field: str) -> Column:
    """Return a payment field, replacing null with its default value."""
    return F.coalesce(field, F.lit(FIELD_DEFAULTS[field]))


def is_high_risk_merchant() -> Column:
    """Return whether the merchant category exactly matches a high-risk category."""
    return field_or_default("merchant_category").isin(*HIGH_RISK_MERCHANTS)


def risk_features(zscore: Column) -> dict[str, Column]:
    """Return the non-windowed risk features, including ``risk_score_raw``, the count of risk signals (0 to 5)."""
    risky_merchant = is_high_risk_merchant().cast("int")
    odd_hour = field_or_default("hour_of_day").between(*UNUSUAL_HOURS).cast("int")
    is_outlier = F.round(zscore, FEATURE_DECIMALS) > HIGH_ZSCORE
    other_signals = [
        ~field_or_default("location_match"),
        ~field_or_default("device_known"),
        is_outlier,
    ]
    return {
        "tx_velocity_ratio": field_or_default("transactions_last_hour")
        / USUAL_PAYMENTS_PER_HOUR,
        "is_high_risk_merchant": risky_merchant,
        "is_odd_hour": odd_hour,
        "risk_score_raw": sum(
            (signal.cast("double") for signal in other_signals),
            risky_merchant + odd_hour,
        ),
    }


def label_rule(amount: Column, user_avg: Column) -> Column:
    """Return the name of the first matching fraud rule, or ``none``. A rule that evaluates to null does not match."""
    return (
        F.when(amount > SPIKE_FACTOR * user_avg, "amount_spike")
        .when(F.col("transactions_last_hour") > BURST_PAYMENTS_PER_HOUR, "velocity")
        .when(~F.col("location_match") & ~F.col("device_known"), "unknown_context")
        .when(
            is_high_risk_merchant() & (amount > RISKY_MERCHANT_AMOUNT), "risky_merchant"
        )
        .when(
            F.col("hour_of_day").between(*NIGHT_HOURS) & (amount > NIGHT_AMOUNT),
            "night",
        )
        .otherwise("none")
    )


def is_flagged() -> Column:
    """Return whether the scorer flagged the event, treating null as false."""
    return F.expr("is_anomaly <=> true")


def is_fraud() -> Column:
    """Return whether the event is labelled as fraud, treating null as false."""
    return F.expr("anomaly_label <=> 1")


def is_prediction_error() -> Column:
    """Return whether the prediction (1 or 0) differs from the label, treating nulls as 0."""
    return F.expr("int(is_anomaly <=> true) != coalesce(anomaly_label, 0)")
