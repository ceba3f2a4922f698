"""Tests for multiprobe nearest-neighbour search against a brute-force reference."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, to_records, to_sorted_tuples
from tillwatch.llm import neighbours
from tillwatch.llm.multiprobe import IndexPartition, HashFamily, unit_vectors
from tillwatch.llm.neighbours import nearest_neighbours
from tillwatch.llm.queries import embedding_neighbours, read_table
from tillwatch.llm.texts import RaggedArray


def table(spark, rows):
    conflicting_columns = dict.fromkeys(
        ("shard", "block", "length", "score"), F.lit("extra")
    )
    return spark.createDataFrame(
        rows, "vec_id long, embedding array<double>"
    ).withColumns(conflicting_columns)


def generate_clustered_vectors(n: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    return rng.standard_normal((n // 30, 32))[
        rng.integers(n // 30, size=n)
    ] + 0.2 * rng.standard_normal((n, 32))


def recall(results, vectors: np.ndarray) -> float:
    """Return recall@5 and assert that scores are exact. Assumes IDs are row indices and every 50th row is a query."""
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    rows, hits = to_records(results), 0
    assert len(rows) == 5 * len(normalized[::50])
    for row in rows:
        similarities = normalized @ normalized[row["query_id"]]
        assert row["score"] == pytest.approx(similarities[row["vec_id"]], abs=1e-12)
        hits += (
            row["score"]
            >= np.sort(np.delete(similarities, row["query_id"]))[-5] - 1e-12
        )
    return hits / len(rows)


def test_recall_on_stored_embeddings(spark, data_dir):
    embeddings_df = read_table(spark, data_dir, "embeddings").orderBy("vec_id")
    assert (
        recall(
            embedding_neighbours(spark, data_dir),
            np.array([row["embedding"] for row in to_records(embeddings_df)]),
        )
        >= 0.9
    )


def test_recall_and_tie_breaking_with_many_shards_and_duplicate_vectors(
    spark, tiny_buckets
):
    vectors = generate_clustered_vectors(1500)
    vectors[::3] = vectors[0]
    embeddings_df = table(spark, list(enumerate(vectors.tolist())))
    results = nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id % 50 = 0")
    ).toArrow()
    assert recall(results, vectors) >= 0.9
    assert [row[2] for row in to_sorted_tuples(results) if row[0] == 150] == [
        0,
        3,
        6,
        9,
        12,
    ]


def test_probes_start_at_query_bucket_and_return_few_candidates_on_clustered_data():
    vectors = generate_clustered_vectors(3000)
    hash_family = HashFamily(radius=0.3)
    projections = hash_family.project(unit_vectors(vectors))
    partition = IndexPartition(
        np.arange(3000),
        vectors,
        RaggedArray(
            hash_family.buckets(projections).ravel(),
            hash_family.tables * np.arange(3001),
        ),
    )
    for query_buckets, probes in zip(
        hash_family.buckets(projections), hash_family.probe_sequences(projections[:20])
    ):
        assert (
            probes[0] in query_buckets
            and len(set(probes)) == len(probes) > hash_family.tables
        )
        assert len(partition.candidates(probes)) < 150


def test_reranks_few_rows_across_128_partitions_and_widens_search_only_for_outliers(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "bucket_count", lambda spark, n_bytes: 128)
    vectors = generate_clustered_vectors(9_000)
    vectors[[50, 100]] = np.random.default_rng(1).standard_normal((2, 32))
    embeddings_df = table(spark, list(enumerate(vectors.tolist())))
    results = nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id % 50 = 0")
    ).toArrow()
    assert recall(results, vectors) >= 0.95
    rerank_counts = dict(to_sorted_tuples(results, "query_id", "n_reranked"))
    assert np.mean(list(rerank_counts.values())) < 0.05 * len(vectors)
    assert (
        np.median(list(rerank_counts.values()))
        < 0.02 * len(vectors)
        < min(rerank_counts[50], rerank_counts[100])
    )


def test_high_dimensional_vectors_match_only_vectors_of_same_dimension(spark):
    high_dim_vector = np.random.default_rng(0).standard_normal(20_000)
    embeddings_df = table(
        spark,
        [
            (0, high_dim_vector.tolist()),
            (1, (2 * high_dim_vector).tolist()),
            (2, (-high_dim_vector).tolist()),
            (3, [1.0]),
        ],
    )
    assert_rows_equal(
        nearest_neighbours(embeddings_df, embeddings_df.filter("vec_id = 0"), k=1).drop(
            "n_reranked"
        ),
        [(0, 1, 1, 1.0)],
    )


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = 2 * [
        (0, [1.0, 0.0]),
        (1, [-1e300, 0.0]),
        (2, [0.0, 1e-300]),
        (3, [0.0, 2.0]),
        (3, [5.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    embeddings_df = table(
        spark, [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 4)]
    )
    neighbours_df = nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id NOT BETWEEN 1 AND 3")
    ).drop("n_reranked")
    assert_rows_equal(neighbours_df, [(0, 1, 2, 0.0), (0, 2, 3, 0.0), (0, 3, 1, -1.0)])
    assert neighbours_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        to_sorted_tuples(nearest_neighbours(table(spark, []), table(spark, []))) == []
    )
