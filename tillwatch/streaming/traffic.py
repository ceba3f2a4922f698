"""Streaming services over decoded payments: per-user spending, transaction velocity and traffic phase changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.phases import PHASES
from tillwatch.operators import users, velocity
from tillwatch.operators.enrichment import AMOUNT_SQL, filter_known_users
from tillwatch.operators.traffic import detect_phase_changes
from tillwatch.schemas import ARRIVAL_ORDER, PHASE_TRANSITIONS, RAW_TRANSACTIONS
from tillwatch.session import freeze
from tillwatch.sources.topics import PARQUET
from tillwatch.streaming.runner import Feed
from tillwatch.streaming.totals import LifetimeTotals

# Use decimals so that subtracting a batch's sum from the running total is exact. "rest" holds what they cannot represent.
_DECIMAL_AMOUNT_SQL = f"coalesce(try_cast({AMOUNT_SQL} AS decimal(26, 6)), 0)"
_PAYMENT_TOTALS = LifetimeTotals(
    "user_id",
    {
        "n_payments": "1L",
        "exact": _DECIMAL_AMOUNT_SQL,
        "rest": f"{AMOUNT_SQL} - {_DECIMAL_AMOUNT_SQL}",
    },
)


def start_labeller(spark: SparkSession, feed: Feed, output: str) -> StreamingQuery:
    """Label each payment by comparing its amount with the user's running average. User state never expires."""
    topic = feed.output(spark, output, users.LABELLED_PAYMENTS_SCHEMA, PARQUET)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        payments_df, prior_totals_df = _PAYMENT_TOTALS.separate(batch_df)
        user_totals_df = freeze(
            prior_totals_df.filter("n_payments > 0").selectExpr(
                "user_id", "n_payments", "exact + rest total_amount"
            )
        )
        topic.publish(
            freeze(
                users.with_rule_labels(
                    users.with_user_average(payments_df, ARRIVAL_ORDER, user_totals_df)
                )
            ),
            batch_id,
        )

    stream_df = _PAYMENT_TOTALS.beside(
        filter_known_users(feed.stream(spark, RAW_TRANSACTIONS, shares=2)).drop(
            "event_id", "ts"
        )
    )
    return feed.start(stream_df, process_batch, "update")


def start_velocity_counter(
    spark: SparkSession, feed: Feed, output: str
) -> StreamingQuery:
    """Count payments per user, resetting on the first one that arrives at least a minute after the last reset."""
    state = feed.state(spark)
    topic = feed.output(spark, output, velocity.COUNTED_PAYMENTS_SCHEMA, PARQUET)

    def process_batch(payments_df: DataFrame, batch_id: int) -> None:
        counted_df, counters_df = velocity.count_arrivals(
            payments_df,
            state.latest(before=batch_id).rows(velocity.VELOCITY_COUNTERS_SCHEMA),
        )
        topic.publish(counted_df, batch_id)
        state.save(batch_id, rows=counters_df)

    return feed.start(
        filter_known_users(
            feed.stream(spark, RAW_TRANSACTIONS, [*ARRIVAL_ORDER, "user_id"])
        ),
        process_batch,
    )


def start_phase_announcer(
    spark: SparkSession, feed: Feed, output: str
) -> StreamingQuery:
    """Publish a message whenever a payment's phase differs from that of the previous payment in arrival order."""
    state = feed.state(spark)
    topic = feed.output(spark, output, PHASE_TRANSITIONS)

    def process_batch(payments_df: DataFrame, batch_id: int) -> None:
        prior_state = {"n_before": 0, "phase_before": PHASES[0]} | state.latest(
            before=batch_id
        ).values()
        changes_df = freeze(
            detect_phase_changes(payments_df, ARRIVAL_ORDER, **prior_state)
        )
        topic.publish(changes_df, batch_id)
        (latest_phase,) = changes_df.agg(
            F.coalesce(
                F.max_by("phase", "event_number"), F.lit(prior_state["phase_before"])
            )
        ).first()
        state.save(
            batch_id,
            values={
                "n_before": prior_state["n_before"] + payments_df.count(),
                "phase_before": latest_phase,
            },
        )

    return feed.start(
        feed.stream(spark, RAW_TRANSACTIONS, [*ARRIVAL_ORDER, "ts", "phase"]),
        process_batch,
    )
