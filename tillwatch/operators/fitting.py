"""Fit tree masses on whole tables: each task counts rows per slot, and Spark sums the partial counts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.clock import utc_date
from tillwatch.functions.features import feature_vector
from tillwatch.models.forest import (
    TREE_HEIGHT,
    N_SLOTS,
    Forest,
    as_matrix,
    seeded_forest,
)
from tillwatch.operators.enrichment import AMOUNT_SQL
from tillwatch.operators.scoring import score_with_assigned_model
from tillwatch.ordering.asof import with_asof_max
from tillwatch.schemas import MODEL, NODES_TYPE
from tillwatch.session import freeze, ship_package


def _count_rows_per_slot(
    events: DataFrame, group_key: Column, forest: Forest | None
) -> DataFrame:
    """Count the rows that reach each slot of the forest, per group. Defaults to the seeded forest.

    Each group produces at most 25 * 2^15 counts, regardless of its size.
    """
    ship_package(events.sparkSession)

    def count_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = forest or seeded_forest()
        for batch in batches:
            slots = (
                trees.slots(as_matrix(batch["features"]))
                + batch["group"].to_numpy()[:, None] * N_SLOTS
            )
            unique_slots, counts = np.unique(slots, return_counts=True)
            yield pa.record_batch(
                {
                    "group": unique_slots // N_SLOTS,
                    "slot": unique_slots % N_SLOTS,
                    "n": counts,
                }
            )

    vectors = events.select(
        group_key.cast("bigint").alias("group"), feature_vector().alias("features")
    )
    partial_counts = vectors.mapInArrow(
        count_slots, "group bigint, slot bigint, n bigint"
    )
    return partial_counts.groupBy("group", "slot").agg(F.sum("n").alias("n"))


def fit_models(events: DataFrame, version: Column) -> DataFrame:
    """Return a model table with one model per value of ``version``, fitted on all events with that value."""

    def build_forest(counts: pa.Table) -> pa.Table:
        nodes = (
            seeded_forest()
            .with_masses(counts["slot"].to_numpy(), counts["n"].to_numpy())
            .to_nodes()
        )
        return pa.table(
            {
                "version": counts["group"][:1],
                "nodes": pa.ListArray.from_arrays([0, len(nodes)], nodes),
            }
        )

    counts = _count_rows_per_slot(events, version, None)
    forests = counts.groupBy("group").applyInArrow(
        build_forest, f"version bigint, nodes {NODES_TYPE}"
    )
    amount_stats = events.groupBy(version.cast("bigint").alias("version")).agg(
        F.max("ts").alias("saved_at"),
        F.count("*").alias("amount_n"),
        F.expr(f"avg({AMOUNT_SQL}) AS amount_mean"),
        F.expr(f"coalesce(stddev_samp({AMOUNT_SQL}), 0D) AS amount_std"),
    )
    model_parts = amount_stats.unionByName(forests, allowMissingColumns=True)
    return model_parts.groupBy("version").agg(
        *(F.any_value(name, True).alias(name) for name in ("saved_at", *MODEL))
    )


def score_walk_forward(events: DataFrame) -> DataFrame:
    """Score each day's events with a model fitted on the latest earlier day with data, recorded in ``trained_on``."""
    with_day = events.withColumn("_day", F.unix_date(utc_date("ts")).cast("bigint"))
    models = freeze(fit_models(with_day, F.col("_day")))
    model_log = models.selectExpr("version + 1 AS since", "struct(version) AS entry")
    assigned = with_asof_max(with_day, "_day", model_log, "_model").withColumn(
        "model_version", F.col("_model.version")
    )
    scored = score_with_assigned_model(assigned.drop("_day", "_model"), models)
    return scored.withColumn(
        "trained_on", F.expr("date_from_unix_date(int(model_version))")
    ).drop("model_version")


def compute_daily_node_masses(events: DataFrame, forest: Forest) -> DataFrame:
    """Count the rows that reach each node of the forest per day, alongside the node's saved mass."""
    nodes = events.sparkSession.createDataFrame(
        pa.Table.from_struct_array(forest.to_nodes())
    )
    leaf_counts = _count_rows_per_slot(
        events, F.unix_date(utc_date("ts")), forest
    ).selectExpr(
        "date_from_unix_date(int(group)) AS event_date",
        f"int(shiftright(slot, {TREE_HEIGHT})) AS tree",
        f"int(slot % {1 << TREE_HEIGHT} + {1 << TREE_HEIGHT}) AS deepest",
        "n",
    )
    node_masses = (
        leaf_counts.selectExpr(
            "*",
            f"explode(transform(sequence(0, {TREE_HEIGHT}), up -> shiftright(deepest, up))) AS node",
        )
        .groupBy("event_date", "tree", "node")
        .agg(F.sum("n").alias("mass"))
    )
    daily_nodes = (
        node_masses.filter("node = 1")
        .select("event_date", "tree")
        .join(
            F.broadcast(
                nodes.selectExpr("tree", "node", "depth", "int(mass) AS saved_mass")
            ),
            "tree",
        )
    )
    return daily_nodes.join(
        node_masses, ["event_date", "tree", "node"], "left"
    ).selectExpr(
        "event_date", "tree", "node", "depth", "coalesce(mass, 0) AS mass", "saved_mass"
    )
