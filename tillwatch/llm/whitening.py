"""PCA whitening: project embeddings onto their principal components and scale each to unit variance.

Each partition maintains the spectrum of its vectors with centred rank-one updates, and the spectra are tree-reduced
using the same updates. A final pass computes the covariance in the leading subspace, and Rayleigh-Ritz refinement
removes the accumulated rounding error. Vectors are centred before any multiplication, so a large offset causes no loss
of precision. Only one spectrum and one small matrix are collected to the driver.

A model retains its full spectrum, so it can be updated incrementally without rescanning earlier vectors.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass, fields
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm.arrays import lengths_to_offsets
from tillwatch.llm.saved import load_arrays, save_arrays
from tillwatch.llm.spectra import Spectrum
from tillwatch.session import ship_package

# An update takes O(d^3) time and O(d^2) memory for vectors of dimension d.
MAX_DIMENSION = 2_048

# The number of matrix elements a task buffers per block, and the number of spectra it merges.
_BLOCK_ELEMENTS = 1 << 21
_FAN_IN = 8

# Extra directions beyond those requested, so that the refinement can resolve nearly tied eigenvalues.
_OVERSAMPLING_DIRECTIONS = 8

# Larger entries could overflow a sum of squares.
_MAX_ABS_ENTRY = 1e140

# Variances below this fraction of the largest are treated as rounding error.
_VARIANCE_TOLERANCE = 1e-14


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted whitening transform. ``components`` has one unit column per entry of the descending ``variances``.

    There are at most ``n_components`` components.
    """

    spectrum: Spectrum
    n_components: int
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @classmethod
    def fit(
        cls, df: DataFrame, n_components: int, column: str = "embedding"
    ) -> WhiteningModel:
        """Fit the leading principal components of a vector column, using the population covariance (divisor n).

        A vector is skipped if it is null or empty, has an entry that is null, non-finite or above 1e140 in magnitude,
        or does not have the most common dimension (ties go to the smaller). Raises ``ValueError`` if that dimension
        exceeds ``MAX_DIMENSION``. Duplicate rows each count. Directions with less than 1e-14 of the largest variance
        are dropped, so an empty table or a single vector yields no components. Tied variances get arbitrary orthogonal
        directions. Signs are chosen so that each component's largest-magnitude entry is positive.
        """
        if n_components < 1:
            raise ValueError("Ask for at least one component.")
        ship_package(df.sparkSession)
        dim_counts = (
            df.filter(_is_valid_vector(column))
            .select(F.size(column).alias("length"))
            .groupBy("length")
            .count()
        )
        dim, n = dim_counts.orderBy(F.desc("count"), "length").first() or (0, 0)
        if dim > MAX_DIMENSION:
            raise ValueError(
                f"Vectors may have {MAX_DIMENSION} entries, but these have {dim}."
            )
        unfitted = cls(
            Spectrum.empty(dim), n_components, np.zeros((dim, 0)), np.zeros(0), 0.0
        )
        return (
            unfitted._with_vectors(_select_valid_vectors(df, column, dim))
            if n
            else unfitted
        )

    def extended(self, df: DataFrame, column: str = "embedding") -> WhiteningModel:
        """Return a model fitted on both the previous and the new vectors, reading only the new ones.

        Rows are handled as in ``fit`` and are not deduplicated against earlier batches, but the dimension is fixed by
        the previous vectors. If no new vector is valid, the model is unchanged. Previously whitened vectors must be
        whitened again to be comparable.
        """
        if not self.n:
            return self.fit(df, self.n_components, column)
        ship_package(df.sparkSession)
        vectors = _select_valid_vectors(df, column, len(self.mean))
        return self if vectors.isEmpty() else self._with_vectors(vectors)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> WhiteningModel:
        """Load a saved model from ``folder``."""
        arrays = load_arrays(spark, folder, "whitening")
        spectrum = Spectrum(*(arrays.pop(field.name) for field in fields(Spectrum)))
        return cls(spectrum, **arrays)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a new folder. Vectors are comparable only if they were whitened by the same model."""
        arrays = asdict(self)
        spectrum = arrays.pop("spectrum")
        save_arrays(spark, folder, "whitening", **spectrum, **arrays)

    @property
    def n(self) -> int:
        """The number of fitted vectors."""
        return self.spectrum.n

    @property
    def mean(self) -> np.ndarray:
        """The mean of the fitted vectors."""
        return self.spectrum.mean

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def covers(self, column: str = "embedding") -> Column:
        """Return a predicate for rows whose vector is valid and matches the model's dimension."""
        return _is_valid_vector(column) & (F.size(column) == len(self.mean))

    def apply(self, df: DataFrame, column: str = "embedding") -> DataFrame:
        """Add a ``whitened`` column with one entry per component, or null for invalid or wrong-dimension vectors."""
        ship_package(df.sparkSession)
        mean = self.mean
        projection = self.components / np.sqrt(self.variances)

        @F.arrow_udf("array<double>")
        def whitened(vectors: pa.Array) -> pa.Array:
            is_null = vectors.is_null()
            offsets = lengths_to_offsets(
                projection.shape[1] * ~is_null.to_numpy(zero_copy_only=False)
            )
            projected = (_to_matrix(vectors, len(mean)) - mean) @ projection
            return pa.ListArray.from_arrays(offsets, projected.ravel(), mask=is_null)

        return df.withColumn(
            "whitened", whitened(F.when(self.covers(column), _as_doubles(column)))
        )

    def identity_error(self, df: DataFrame, column: str = "embedding") -> float:
        """Return the whitened covariance's maximum absolute deviation from the identity, or 0 with no components."""
        if not len(self.variances):
            return 0.0
        projection = self.components / np.sqrt(self.variances)
        covariance, _ = _compute_projected_covariance(
            _select_valid_vectors(df, column, len(self.mean)), self.mean, projection
        )
        return float(np.abs(covariance - np.eye(len(covariance))).max())

    def _with_vectors(self, vectors: DataFrame) -> WhiteningModel:
        """Return an updated model. Refinement scans the new vectors and uses the stored spectrum for the old ones."""
        old = self.spectrum
        new = _compute_spectrum(vectors, len(self.mean))
        spectrum = new.merged(old)
        basis, _ = np.linalg.qr(
            spectrum.vectors[:, ::-1][:, : self.n_components + _OVERSAMPLING_DIRECTIONS]
        )
        new_covariance, new_variance = _compute_projected_covariance(
            vectors, new.mean, basis
        )
        mean_shift = (new.mean - old.mean) * math.sqrt(old.n * new.n / spectrum.n)
        old_factor = (
            np.column_stack([old.vectors * np.sqrt(old.values), mean_shift]).T @ basis
        )
        total_variance = (
            float(
                new.n * new_variance
                + old.n * self.total_variance
                + mean_shift @ mean_shift
            )
            / spectrum.n
        )

        variances, rotation = np.linalg.eigh(
            (new.n * new_covariance + old_factor.T @ old_factor) / spectrum.n
        )
        top_indices = np.flatnonzero(variances > _VARIANCE_TOLERANCE * variances[-1])[
            ::-1
        ][: self.n_components]
        components = basis @ rotation[:, top_indices]
        components *= np.sign(
            components[np.abs(components).argmax(axis=0), np.arange(len(top_indices))]
        )
        return WhiteningModel(
            spectrum,
            self.n_components,
            components,
            variances[top_indices],
            total_variance,
        )


def _as_doubles(column: str) -> Column:
    return F.col(column).cast("array<double>")


def _is_valid_vector(column: str) -> Column:
    return (F.size(column) > 0) & F.forall(
        _as_doubles(column), lambda entry: F.abs(entry) <= _MAX_ABS_ENTRY
    )


def _select_valid_vectors(df: DataFrame, column: str, dim: int) -> DataFrame:
    return df.filter(_is_valid_vector(column) & (F.size(column) == dim)).select(
        _as_doubles(column).alias("vector")
    )


def _to_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors) - vectors.null_count, dim)


def _iter_matrix_blocks(
    batches: Iterable[pa.RecordBatch], dim: int
) -> Iterator[np.ndarray]:
    buffer: list[np.ndarray] = []
    for batch in batches:
        buffer.append(_to_matrix(batch["vector"], dim))
        if sum(matrix.size for matrix in buffer) >= _BLOCK_ELEMENTS:
            yield np.vstack(buffer)
            buffer = []
    if buffer:
        yield np.vstack(buffer)


def _compute_spectrum(vectors: DataFrame, dim: int) -> Spectrum:
    """Compute the spectrum of all vectors by tree reduction. Requires at least one vector."""
    schema = "part long, spectrum binary"

    def reduce_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spectrum = reduce(
            Spectrum.with_rows, _iter_matrix_blocks(batches, dim), Spectrum.empty(dim)
        )
        if spectrum.n:
            yield pa.record_batch({"spectrum": [pickle.dumps(spectrum)]})

    def merge_spectra(key: tuple[pa.Scalar], partials: pa.Table) -> pa.Table:
        spectra = (
            pickle.loads(serialized.as_py())
            for serialized in partials.sort_by("part")["spectrum"]
        )
        return pa.table(
            {
                "part": [key[0].as_py()],
                "spectrum": [pickle.dumps(reduce(Spectrum.merged, spectra))],
            }
        )

    spectra = vectors.mapInArrow(reduce_partition, "spectrum binary").withColumn(
        "part", F.spark_partition_id()
    )
    for _ in range(math.ceil(math.log(vectors.rdd.getNumPartitions(), _FAN_IN))):
        spectra = spectra.groupBy(F.expr(f"part div {_FAN_IN} AS parent")).applyInArrow(
            merge_spectra, schema
        )
    return reduce(
        Spectrum.merged, (pickle.loads(row.spectrum) for row in spectra.collect())
    )


def _compute_projected_covariance(
    vectors: DataFrame, mean: np.ndarray, directions: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the vectors' covariance along ``directions`` and their mean squared distance from ``mean``."""

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in _iter_matrix_blocks(batches, len(mean)):
            centred = block - mean
            # Prepend a column of ones so that the Gram matrix also contains the row count and the column sums.
            projected = np.column_stack([np.ones(len(block)), centred @ directions])
            cells = np.append(projected.T @ projected, np.vdot(centred, centred))
            yield pa.record_batch({"cell": np.arange(len(cells)), "value": cells})

    size = directions.shape[1] + 1
    totals = (
        vectors.mapInArrow(compute_partial_sums, "cell long, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    cells = np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), size * size + 1)
    moments = cells[:-1].reshape(size, size) / max(cells[0], 1)
    return moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:]), float(
        cells[-1] / max(cells[0], 1)
    )
