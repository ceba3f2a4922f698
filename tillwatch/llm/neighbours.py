"""Approximate nearest neighbour search by cosine similarity, using multiprobe p-stable LSH and exact reranking.

Buckets from all hash tables are assigned to size-bounded index partitions (cells), and oversized buckets are sharded.
Each query's probes are computed once, and the query is sent only to the cells that contain a probed bucket. Vectors in
unprobed buckets are not shuffled. Queries with too few or too distant candidates are retried with wider buckets.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.llm.frames import bucket_bytes, bucket_count, hint_large_side, store
from tillwatch.llm.multiprobe import IndexPartition, HashFamily, unit_vectors
from tillwatch.llm.texts import lists_to_ragged
from tillwatch.session import ship_package

# Maximum number of queries sampled to estimate the radius. The sample is sent to every task.
FIT_QUERIES = 128

# A result is accepted if its k-th neighbour is within this many radii. Unit vectors are at most 2 apart.
_TRUSTED_RADII = 1.25
_MAX_DISTANCE = 2.0

_SHARDS_PER_PARTITION = 4
_BATCH_ROWS = 256


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    family: HashFamily = HashFamily(),
    fit_queries: int = FIT_QUERIES,
) -> DataFrame:
    """Return each query's approximate ``k`` nearest vectors: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns. The score is the exact cosine similarity in double precision,
    with ties broken by the smaller id. A query never matches its own id, and gets fewer than ``k`` rows only if no more
    vectors exist. ``n_reranked`` is the number of similarities computed in the search round that produced the result.
    The hash family's radius is estimated from a sample of the queries against all vectors, unless ``fit_queries`` is 0.

    Rows are ignored if the id is null, or the vector is null, empty, all zeros, or has a null or non-finite
    component. Duplicate ids are resolved by keeping the lexicographically smallest vector. Vectors may have any
    dimension, but are only compared with vectors of the same dimension.
    """
    if k < 1:
        raise ValueError("Ask for at least one neighbour.")
    ship_package(vectors.sparkSession)
    # Ties are broken by the smaller id, so only the first k + 1 duplicates of a vector can appear in a result.
    duplicate_rank = F.row_number().over(
        Window.partitionBy("embedding").orderBy("vec_id")
    )
    vectors = store(
        _filter_valid_vectors(vectors)
        .withColumn("copy", duplicate_rank)
        .filter(F.col("copy") <= k + 1)
        .drop("copy"),
        "vectors",
    )
    pending_queries = store(_filter_valid_vectors(queries), "query-vectors")
    results = []
    min_radius = 1e-3

    while True:
        estimated_radius = (
            _estimate_neighbour_distance(vectors, pending_queries, k, fit_queries)
            if fit_queries
            else family.radius
        )
        radius = max(estimated_radius, min_radius)
        if radius >= _MAX_DISTANCE:
            results.append(
                _search_buckets(
                    vectors, pending_queries, k, replace(family, tables=1, hashes=0)
                )
            )
            break
        neighbours = store(
            _search_buckets(
                vectors, pending_queries, k, replace(family, radius=radius)
            ),
            "neighbours",
        )
        is_near = F.col("score") >= 1 - (_TRUSTED_RADII * radius) ** 2 / 2
        resolved_ids = hint_large_side(
            neighbours.filter((F.col("rank") == k) & is_near).select("query_id")
        )
        results.append(neighbours.join(resolved_ids, "query_id", "left_semi"))
        pending_queries = store(
            pending_queries.join(resolved_ids.toDF("vec_id"), "vec_id", "left_anti"),
            "query-vectors",
        )
        if pending_queries.isEmpty():
            break
        min_radius = 2 * radius
    return reduce(DataFrame.union, results)


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    valid_rows = rows.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists(vector, lambda value: value != 0)
    )
    deduplicated = valid_rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min(vector).alias("embedding")
    )
    return deduplicated.withColumn("length", F.size(vector))


def _search_buckets(
    vectors: DataFrame, queries: DataFrame, k: int, family: HashFamily
) -> DataFrame:
    """Return the ranked top ``k`` vectors for each query from the buckets it probes."""
    spark = vectors.sparkSession
    bucket_key = ["length", "bucket"]
    index_entries = store(
        _assign_buckets(vectors, family, family.buckets), "index-entries"
    )
    bucket_sizes = index_entries.groupBy(*bucket_key).agg(
        F.sum(8 * F.col("length") + 64).alias("n_bytes")
    )
    bucket_sizes = bucket_sizes.withColumn(
        "n_shards",
        F.ceil(F.col("n_bytes") * _SHARDS_PER_PARTITION / bucket_bytes(spark)),
    )
    probes = store(
        _assign_buckets(queries, family, family.probe_sequences).join(
            hint_large_side(bucket_sizes), bucket_key
        ),
        "probes",
    )
    probed_buckets = probes.drop("vec_id").distinct()
    n_cells = bucket_count(spark, probed_buckets.agg(F.sum("n_bytes")).first()[0] or 0)

    def partition_by_cell(shards: DataFrame, rows: DataFrame) -> DataFrame:
        """Replicate each row to every cell that contains one of its shards, along with those shards' buckets."""
        cell = F.pmod(F.xxhash64("bucket", "shard"), n_cells).cast("int").alias("cell")
        assignments = shards.groupBy("vec_id", cell).agg(
            F.collect_set("bucket").alias("buckets")
        )
        return rows.join(hint_large_side(assignments), "vec_id").repartition(
            n_cells, "length", "cell"
        )

    vector_shards = index_entries.join(
        hint_large_side(probed_buckets), bucket_key
    ).withColumn("shard", F.pmod(F.xxhash64("vec_id"), "n_shards"))
    query_shards = probes.withColumn(
        "shard", F.expr("explode(sequence(0L, n_shards - 1))")
    )

    def rerank(cell_vectors: pa.Table, cell_queries: pa.Table) -> pa.Table:
        results = [
            (
                np.empty(0, np.int64),
                np.empty(0, np.int64),
                np.empty(0),
                np.empty(0, np.int64),
            )
        ]
        if cell_vectors and cell_queries:
            index = IndexPartition(
                *_to_ids_and_matrix(cell_vectors),
                lists_to_ragged(cell_vectors["buckets"]),
            )
            probes = lists_to_ragged(cell_queries["buckets"])
            for i, (query_id, query) in enumerate(
                zip(*_to_ids_and_matrix(cell_queries))
            ):
                ids, scores, n_compared = index.search(query_id, query, probes[i], k)
                results.append(
                    (
                        np.full(len(ids), query_id),
                        ids,
                        scores,
                        n_compared * (np.arange(len(ids)) == 0),
                    )
                )
        return pa.table(
            list(map(np.concatenate, zip(*results))),
            names=["query_id", "vec_id", "score", "n"],
        )

    grouped_vectors, grouped_queries = (
        partition_by_cell(*side).groupBy("length", "cell")
        for side in ((vector_shards, vectors), (query_shards, queries))
    )
    query_window = Window.partitionBy("query_id")
    rank = F.row_number().over(query_window.orderBy(F.desc("score"), "vec_id"))
    return (
        grouped_vectors.cogroup(grouped_queries)
        .applyInArrow(rerank, "query_id long, vec_id long, score double, n long")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"), F.sum("n").alias("n"))
        .select(
            "query_id",
            rank.alias("rank"),
            "vec_id",
            "score",
            F.sum("n").over(query_window).alias("n_reranked"),
        )
        .filter(F.col("rank") <= k)
    )


def _assign_buckets(
    rows: DataFrame,
    family: HashFamily,
    bucket_fn: Callable[[np.ndarray], Iterable[np.ndarray]],
) -> DataFrame:
    """Pair each vector id with every bucket that ``bucket_fn`` returns for the vector's projections."""

    def hash_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, normalised in _iter_unit_vector_batches(batches):
            buckets = list(bucket_fn(family.project(normalised)))
            ids = np.repeat(ids, list(map(len, buckets)))
            lengths = np.full(len(ids), normalised.shape[1], np.int32)
            yield pa.record_batch(
                {"vec_id": ids, "length": lengths, "bucket": np.concatenate(buckets)}
            )

    return rows.mapInArrow(hash_batches, "vec_id long, length int, bucket long")


def _to_ids_and_matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return rows["vec_id"].to_numpy(), lists_to_ragged(rows["embedding"]).values.reshape(
        len(rows), -1
    )


def _iter_unit_vector_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ids and unit vectors in small batches, each with a single vector dimension."""
    for batch in batches:
        lengths = batch["length"].to_numpy()
        for length in np.unique(lengths):
            ids, vectors = _to_ids_and_matrix(pa.table(batch.filter(lengths == length)))
            for start in range(0, len(ids), _BATCH_ROWS):
                yield ids[start : start + _BATCH_ROWS], unit_vectors(
                    vectors[start : start + _BATCH_ROWS]
                )


def _estimate_neighbour_distance(
    vectors: DataFrame, queries: DataFrame, k: int, sample_size: int
) -> float:
    """Return the 90th percentile of the unit-vector distance from sampled queries to their exact k-th neighbour."""
    sampled_ids = (
        queries.select("vec_id")
        .orderBy(F.xxhash64("vec_id"), "vec_id")
        .limit(sample_size)
    )
    query_batches = list(
        _iter_unit_vector_batches(
            queries.join(F.broadcast(sampled_ids), "vec_id")
            .toArrow()
            .combine_chunks()
            .to_batches()
        )
    )

    def compute_top_k_scores(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        top_scores = [
            np.full((len(query_ids), k), -1.0) for query_ids, _ in query_batches
        ]
        for ids, normalised in _iter_unit_vector_batches(batches):
            for i, (query_ids, query_vectors) in enumerate(query_batches):
                if query_vectors.shape[1] == normalised.shape[1]:
                    cosines = np.where(
                        query_ids[:, None] == ids, -1, query_vectors @ normalised.T
                    )
                    top_scores[i] = np.partition(
                        np.hstack([top_scores[i], cosines]), -k
                    )[:, -k:]
        for (query_ids, _), cosines in zip(query_batches, top_scores):
            yield pa.record_batch(
                {"query_id": np.repeat(query_ids, k), "score": cosines.ravel()}
            )

    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score")))
    ranked = vectors.mapInArrow(
        compute_top_k_scores, "query_id long, score double"
    ).withColumn("rank", rank)
    cosines = [row.score for row in ranked.filter(F.col("rank") == k).collect()]
    return math.sqrt(max(2 - 2 * np.quantile(cosines or [-1.0], 0.1), 0))
