"""Batch scoring with saved models, without online learning."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwatch.functions.features import feature_vector, with_stored_features
from tillwatch.models.ensemble import (
    FIRST_VERSION,
    FIXED_THRESHOLD,
    Model,
    anomaly_score,
)
from tillwatch.models.forest import as_matrix
from tillwatch.ordering.asof import with_asof_max
from tillwatch.session import freeze, ship_package
from tillwatch.sources.model_store import MAX_LOADED_NODES, iter_model_groups


def _broadcast_models(spark: SparkSession, models: dict[int, Model]) -> Broadcast:
    ship_package(spark)
    return spark.sparkContext.broadcast(models)


def _with_scores(df: DataFrame, models_bc: Broadcast) -> DataFrame:
    """Score each row's ``features`` with the broadcast model for its ``model_version``, or 0 if there is none."""

    @F.arrow_udf("struct<tree double, deviation double>")
    def score(versions: pa.Array, vectors: pa.Array) -> pa.Array:
        versions = versions.to_numpy()
        features = as_matrix(vectors)
        scores = np.zeros((2, len(versions)))
        for version in models_bc.value.keys() & set(np.unique(versions)):
            model = models_bc.value[version]
            version_features = features[versions == version]
            scores[:, versions == version] = model.forest.scores(
                version_features
            ), model.deviation_scores(version_features)
        return pa.StructArray.from_arrays(list(scores), ["tree", "deviation"])

    return (
        df.withColumn("_scores", score("model_version", "features"))
        .withColumns(
            {
                "tree_score": F.col("_scores.tree"),
                "deviation_score": F.col("_scores.deviation"),
            }
        )
        .withColumn(
            "anomaly_score",
            anomaly_score(F.col("tree_score"), F.col("deviation_score")),
        )
        .withColumns(
            {
                "is_anomaly": F.col("anomaly_score") > FIXED_THRESHOLD,
                "threshold_used": F.lit(FIXED_THRESHOLD),
            }
        )
        .drop("_scores", "features")
    )


def _score_groups_sequentially(
    events: DataFrame,
    model_groups: Iterable[dict[int, Model]],
    assign_versions: Callable[[DataFrame, list[int]], DataFrame],
    summarise: Callable[[DataFrame], DataFrame] = lambda scored: scored,
) -> DataFrame:
    """For each model group, score the rows that ``assign_versions`` builds from the events and the group's versions.

    Each group's result is materialized and its broadcast destroyed before the next group is broadcast, so memory use
    is bounded by a single group.
    """
    spark = events.sparkSession
    features_df = events.withColumn("features", feature_vector())
    results, models_bc = [], None
    for models in model_groups:
        if results:
            results[-1] = freeze(results[-1])
            models_bc.destroy()
        models_bc = _broadcast_models(spark, models)
        results.append(
            summarise(
                _with_scores(assign_versions(features_df, list(models)), models_bc)
            )
        )
    return (
        reduce(DataFrame.unionByName, results)
        if results
        else _score_groups_sequentially(events, [{}], assign_versions, summarise)
    )


def score_with_all_models(
    events: DataFrame,
    model_groups: Iterable[dict[int, Model]],
    summarise: Callable[[DataFrame], DataFrame] = lambda scored: scored,
) -> DataFrame:
    """Return one row per event and model, with the model's version, scores and flag.

    ``summarise`` is applied to each model group's rows, so that only its result needs to be materialized.
    """

    def explode_versions(df: DataFrame, versions: list[int]) -> DataFrame:
        return df.withColumn(
            "model_version", F.explode(F.lit(versions).cast("array<bigint>"))
        )

    return _score_groups_sequentially(events, model_groups, explode_versions, summarise)


def score_with_assigned_model(
    events: DataFrame, models: DataFrame, max_nodes: int = MAX_LOADED_NODES
) -> DataFrame:
    """Score each event with the model for its ``model_version``. Events with no matching model are dropped."""
    model_groups = iter_model_groups(models, max_nodes)
    return _score_groups_sequentially(
        events,
        model_groups,
        lambda df, versions: df.filter(F.col("model_version").isin(versions)),
    )


def score_as_of_arrival(events: DataFrame, saved_models: DataFrame) -> DataFrame:
    """Score each event with the highest model version saved as of its arrival, using that version's first save.

    Events that arrive before any save get the untrained model: version 1, which scores everything 0.
    """
    version_log = saved_models.selectExpr(
        "unix_micros(saved_at) AS since", "struct(version) AS entry"
    )
    versioned = with_asof_max(events, "unix_micros(arrived_at)", version_log, "_saved")
    versioned = versioned.withColumn("model_version", F.col("_saved.version")).drop(
        "_saved"
    )
    min_version, max_version = versioned.agg(
        F.min("model_version"), F.max("model_version")
    ).first()
    required_models = (
        saved_models.filter(F.col("version").between(min_version, max_version))
        .withColumn(
            "_save",
            F.row_number().over(
                Window.partitionBy("version").orderBy("saved_at", "amount_n")
            ),
        )
        .filter("_save = 1")
    )
    unmatched = versioned.filter("model_version IS NULL").withColumns(
        {
            "model_version": F.lit(FIRST_VERSION).cast("bigint"),
            "features": feature_vector(),
        }
    )
    zero_scored = _with_scores(unmatched, _broadcast_models(events.sparkSession, {}))
    return score_with_assigned_model(versioned, required_models).unionByName(
        zero_scored
    )


def rescore(history: DataFrame, model: Model) -> DataFrame:
    """Rescore history rows from their stored features, replacing the model version, score, flag and threshold."""
    df = with_stored_features(history).withColumn(
        "model_version", F.lit(model.version).cast("bigint")
    )
    return _with_scores(
        df, _broadcast_models(history.sparkSession, {model.version: model})
    ).select(*history.columns)
