"""Tests for embedding whitening, using a dense eigendecomposition as the reference."""

import math
from functools import reduce

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import to_records, to_sorted_tuples
from tillwatch.llm.queries import read_table, whitened_embeddings
from tillwatch.llm.spectra import Spectrum, add_rank_one
from tillwatch.llm.whitening import MAX_DIMENSION, WhiteningModel

SPECTRA = {
    "spread": lambda rng: rng.random(24),
    "zero": lambda rng: np.zeros(24),
    "tied": lambda rng: rng.integers(3, size=24).astype(float),
    "nearly tied": lambda rng: 1 + 1e-14 * rng.integers(50, size=24),
    "graded": lambda rng: 10.0 ** rng.uniform(-18, 6, 24),
}


def table(spark, vectors):
    extra_columns = dict.fromkeys(
        ("whitened", "vector", "length", "count", "part"), F.lit("extra")
    )
    return spark.createDataFrame(
        list(enumerate(vectors)), "vec_id long, embedding array<double>"
    ).withColumns(extra_columns)


@pytest.mark.parametrize("kind", SPECTRA)
def test_rank_one_update_returns_orthogonal_eigenpairs_of_updated_matrix(kind):
    for rng in map(np.random.default_rng, range(60)):
        eigenvalues, (eigenvectors, _) = np.sort(SPECTRA[kind](rng)), np.linalg.qr(
            rng.standard_normal((24, 24))
        )
        update = (
            rng.standard_normal(24)
            * rng.choice([0, 1e-15, 1e-8, 1], 24)
            * rng.choice([1e-6, 1, 1e6])
        )
        matrix = (
            eigenvectors
            @ (np.diag(eigenvalues) + np.outer(update, update))
            @ eigenvectors.T
        )
        eigenvalues, eigenvectors = add_rank_one(
            eigenvalues, eigenvectors, eigenvectors @ update
        )
        np.testing.assert_allclose(
            eigenvectors.T @ eigenvectors, np.eye(24), atol=1e-13
        )
        np.testing.assert_allclose(
            eigenvectors * eigenvalues @ eigenvectors.T,
            matrix,
            atol=1e-13 * eigenvalues[-1],
        )
        np.testing.assert_allclose(
            eigenvalues, np.linalg.eigvalsh(matrix), atol=1e-13 * eigenvalues[-1]
        )


def test_merged_row_and_block_spectra_match_scatter_matrix_without_refinement():
    rows = np.random.default_rng(0).standard_normal((300, 12)) * np.arange(12) + 1e6
    partial_spectra = [
        reduce(Spectrum.with_rows, rows[:40, None], Spectrum.empty(12)),
        Spectrum.empty(12),
    ]
    partial_spectra += map(Spectrum.empty(12).with_rows, np.split(rows[40:], [5, 100]))
    merged = reduce(Spectrum.merged, partial_spectra)
    assert merged.n == 300
    np.testing.assert_allclose(
        merged.vectors * merged.values @ merged.vectors.T / 300,
        np.cov(rows.T, ddof=0),
        atol=1e-7,
    )


def test_fit_is_accurate_across_partitions_with_large_offset_and_duplicates(spark):
    vectors = (
        np.random.default_rng(1).standard_normal((600, 20)) * np.linspace(1, 3, 20)
        + 1e8
    )
    vectors[::3] = vectors[0]
    df = table(spark, vectors.tolist()).repartition(11)
    model = WhiteningModel.fit(df, n_components=4)
    variances, eigenvectors = np.linalg.eigh(np.cov(vectors.T, ddof=0))
    np.testing.assert_allclose(model.explained, variances[:-5:-1] / variances.sum())
    whitened = np.array(
        [row["whitened"] for row in to_records(model.apply(df).orderBy("vec_id"))]
    )
    expected = (
        (vectors - vectors.mean(axis=0))
        @ eigenvectors[:, :-5:-1]
        / np.sqrt(variances[:-5:-1])
    )
    np.testing.assert_allclose(
        whitened, expected * np.sign((whitened * expected).sum(axis=0)), atol=1e-5
    )
    assert (
        model.identity_error(df)
        < 1e-9
        < 0.01
        < model.identity_error(df.filter("vec_id % 3 > 0"))
    )


def test_fit_skips_invalid_vectors_keeps_tied_variances_and_drops_zero_variance_components(
    spark,
):
    valid_vectors = [
        [1.0, 0.0, 5.0],
        [-1.0, 0.0, 5.0],
        [0.0, 1.0, 5.0],
        [0.0, -1.0, 5.0],
    ]
    invalid_vectors = [
        None,
        [],
        [1.0, None, 0.0],
        [math.nan] * 3,
        [math.inf] * 3,
        [1e300] * 3,
        [1.0],
        [1.0] * 50_000,
    ]
    df = table(spark, valid_vectors + invalid_vectors)
    model = WhiteningModel.fit(df, n_components=16)
    assert model.n == 4 and model.variances == pytest.approx([0.5, 0.5])
    result = to_records(model.apply(df).orderBy("vec_id"))
    assert [math.hypot(*row["whitened"]) for row in result[:4]] == pytest.approx(
        [math.sqrt(2)] * 4
    )
    assert [(row["whitened"], row["vector"]) for row in result[4:]] == [
        (None, "extra")
    ] * len(invalid_vectors)


@pytest.mark.parametrize("vectors", [[], [None], [[0.1, 0.7]] * 3])
def test_input_without_variance_yields_no_components(spark, tmp_path, vectors):
    table(spark, vectors).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert to_sorted_tuples(whitened_embeddings(spark, str(tmp_path))) == []


def test_rank_deficient_input_yields_no_spurious_components(spark):
    df = table(
        spark, (np.random.default_rng(0).integers(-20, 20, (10, 64)) + 1e6).tolist()
    )
    model = WhiteningModel.fit(df, n_components=16)
    assert len(model.variances) == 9 and model.identity_error(df) < 1e-12


def test_fit_rejects_vectors_above_max_dimension(spark):
    with pytest.raises(ValueError, match="entries"):
        WhiteningModel.fit(table(spark, [[1.0] * (MAX_DIMENSION + 1)]), n_components=1)


def test_whitened_embeddings_query_handles_duplicate_and_invalid_rows(
    spark, data_dir, tmp_path
):
    vectors = [
        row["embedding"]
        for row in to_records(read_table(spark, data_dir, "embeddings"))
    ]
    vectors += vectors[:1] * 200
    invalid_vectors = [
        None,
        *([value] * 64 for value in (None, math.nan, -math.inf, 1e30)),
    ]
    table(spark, vectors + invalid_vectors).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    result = (
        whitened_embeddings(spark, str(tmp_path))
        .orderBy("vec_id", "component")
        .toArrow()
    )
    columns = {
        name: result[name].to_numpy().reshape(len(vectors), 16)
        for name in result.column_names
    }

    quantized = np.floor(64 * np.array(vectors)).astype(np.int64) + 1_000_000
    unique_vectors = np.unique(quantized, axis=0)
    scaled_deviations = len(unique_vectors) * quantized - unique_vectors.sum(axis=0)
    variances, eigenvectors = np.linalg.eigh(np.cov(unique_vectors.T, ddof=0))
    expected = (
        scaled_deviations
        / len(unique_vectors)
        @ eigenvectors[:, :-17:-1]
        / np.sqrt(variances[:-17:-1])
    )
    signs = np.sign((columns["whitened"] * expected).sum(axis=0))
    np.testing.assert_allclose(columns["whitened"], expected * signs, atol=1e-7)
    np.testing.assert_allclose(
        columns["explained"][-1], variances[:-17:-1] / variances.sum()
    )
    assert (columns["deviation"].T == (scaled_deviations**2).sum(axis=1)).all() and (
        columns["n"] == len(unique_vectors)
    ).all()
    assert (columns["component"] == np.arange(1, 17)).all() and columns[
        "identity_error"
    ].max() < 1e-12


@pytest.mark.parametrize("n_vectors", [0, 40])
def test_reloaded_model_gives_identical_output_on_new_vectors(
    spark, tmp_path, n_vectors
):
    vectors = np.random.default_rng(5).standard_normal((50, 6)).tolist()
    model_dir = str(tmp_path / "fit")
    with pytest.raises(FileNotFoundError):
        WhiteningModel.load(spark, model_dir)
    fitted = WhiteningModel.fit(table(spark, vectors[:n_vectors]), 3)
    new_df = table(spark, [*vectors[40:], None])
    fitted.save(spark, model_dir)
    loaded = WhiteningModel.load(spark, model_dir)
    assert (
        loaded.n == n_vectors
        and loaded.apply(new_df).collect() == fitted.apply(new_df).collect()
    )


def test_incremental_updates_to_saved_model_match_full_fit(spark, tmp_path):
    vectors = (
        np.random.default_rng(6).standard_normal((200, 20)) * np.linspace(1, 3, 20)
        + 1e6
    )
    # Shift the last batch so that the top component of the full dataset is one the earlier fits discard.
    vectors[120:, 0] += 30
    invalid_vectors = [None, [math.nan] * 20, *[[1.0, 2.0]] * 300]
    model_dir = str(tmp_path / "fit")
    single_row_model = WhiteningModel.fit(table(spark, []), 3).extended(
        table(spark, vectors[:1].tolist())
    )
    single_row_model.extended(table(spark, vectors[1:120].tolist())).save(
        spark, model_dir
    )
    full_model = WhiteningModel.load(spark, model_dir).extended(
        table(spark, vectors[120:].tolist() + invalid_vectors)
    )

    variances, eigenvectors = np.linalg.eigh(np.cov(vectors.T, ddof=0))
    assert (single_row_model.n, len(single_row_model.variances), full_model.n) == (
        1,
        0,
        200,
    ) and full_model.extended(table(spark, invalid_vectors)) is full_model
    np.testing.assert_allclose(
        full_model.explained, variances[:-4:-1] / variances.sum()
    )
    np.testing.assert_allclose(
        np.abs(full_model.components.T @ eigenvectors[:, :-4:-1]), np.eye(3), atol=1e-8
    )
    assert full_model.identity_error(table(spark, vectors.tolist())) < 1e-9
