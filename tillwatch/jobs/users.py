"""Incremental updates to the user profiles table, one arrival day at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.clock import (
    SECONDS_PER_DAY,
    MICROS_PER_SECOND,
    timestamp_literal,
    utc_date,
)
from tillwatch.operators.enrichment import filter_known_users
from tillwatch.operators.history import filter_unseen_events
from tillwatch.operators.users import USER_PROFILES_SCHEMA, add_to_profiles
from tillwatch.schemas import ENVELOPE, RAW_TRANSACTIONS, Schema
from tillwatch.session import freeze, new_workspace_path
from tillwatch.sources.inputs import read_parquet
from tillwatch.sources.snapshots import Snapshots
from tillwatch.sources.tables import Table

_COUNTED_EVENTS_SCHEMA: Schema = {"event_id": "string", "load": "int"}
_PAYMENT_SCHEMA: Schema = {
    "event_id": "string",
    "user_id": "bigint",
    "ts": "timestamp",
    "amount": "double",
}
_PENDING_PAYMENTS_SCHEMA = ENVELOPE | _PAYMENT_SCHEMA | {"load_day": "int"}

# Deduplicate by event_id, falling back to msg_id when it is null.
_DEDUP_KEY_SQL = "coalesce('event ' || event_id, 'message ' || msg_id)"


def update_profiles(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Merge new payments into the user profiles by arrival day, counting each event only once.

    A load is committed once its profile snapshot exists, so an interrupted run resumes from the first uncommitted
    load. The latest merged day stays open: any rows added to it since are merged as a separate load.
    """
    profile_store = Snapshots(spark, f"{output}/profiles")
    counted_table = Table(
        spark,
        f"{output}/counted_events",
        _COUNTED_EVENTS_SCHEMA,
        partition="load",
        bulk=True,
    )

    payments_df = filter_known_users(
        read_parquet(spark, source, RAW_TRANSACTIONS)
    ).withColumn("event_id", F.expr(_DEDUP_KEY_SQL))
    if checkpoint := profile_store.latest().values():
        payments_df = payments_df.filter(
            F.col("arrived_at")
            >= timestamp_literal(
                checkpoint["day"] * SECONDS_PER_DAY * MICROS_PER_SECOND
            )
        )
    # Stage the payments by day so that the source is read only once, however many days are pending.
    staging_table = Table(
        spark,
        new_workspace_path(spark, "loads"),
        _PENDING_PAYMENTS_SCHEMA,
        partition="load_day",
        bulk=True,
    )
    staging_table.append(
        payments_df.withColumn("load_day", F.unix_date(utc_date("arrived_at")))
    )

    for day in sorted(map(int, staging_table.partitions())):
        snapshot = profile_store.latest()
        load_id = 0 if snapshot.step is None else snapshot.step + 1
        seen_df = counted_table.read().filter(F.col("load") < load_id)
        new_events_df = freeze(
            filter_unseen_events(
                staging_table.read().filter(F.col("load_day") == day), seen_df
            )
        )
        if not new_events_df.isEmpty():
            counted_table.replace_partitions(
                new_events_df.withColumn("load", F.lit(load_id))
            )
            profile_store.save(
                load_id,
                rows=add_to_profiles(
                    snapshot.rows(USER_PROFILES_SCHEMA), new_events_df
                ),
                values={"day": day},
            )
    staging_table.location.remove()
    return profile_store.latest().rows(USER_PROFILES_SCHEMA)
