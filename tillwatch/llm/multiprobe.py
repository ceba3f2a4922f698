"""Locality-sensitive hashing with p-stable projections (Datar et al., 2004) and multi-probe search (Lv et al., 2007)."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tillwatch.llm.arrays import expand_ranges, segment_ids
from tillwatch.llm.texts import RaggedArray

# Lookup table for interpolating the standard normal CDF.
_Z_GRID = np.linspace(-8, 8, 1601)
_NORMAL_CDF = np.array([0.5 * math.erfc(-z / math.sqrt(2)) for z in _Z_GRID])


@dataclass(frozen=True)
class HashFamily:
    """LSH family of ``tables`` hash tables over unit vectors, tuned for neighbours about ``radius`` apart.

    Each bucket key combines ``hashes`` random Gaussian projections, quantized into slots of width
    ``slot_radii * radius``. A query probes buckets until such a neighbour would be found with probability
    ``success``, considering only the ``probes`` most likely buckets of each table.
    """

    radius: float = 1.0
    tables: int = 6
    hashes: int = 10
    slot_radii: float = 2.5
    probes: int = 256
    success: float = 0.97
    seed: int = 0

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Return the projections of each unit vector for each table, measured in slot widths."""
        rng = np.random.default_rng([self.seed, 0])
        directions = rng.standard_normal((vectors.shape[1], self.tables * self.hashes))
        projections = vectors @ directions / (
            self.slot_radii * self.radius
        ) + rng.random(directions.shape[1])
        return projections.reshape(len(vectors), self.tables, self.hashes)

    def buckets(self, projections: np.ndarray) -> np.ndarray:
        """Return one bucket key per table. Keys are linear in the slots, so an adjacent key takes one addition."""
        weights = self._weights()
        return (np.floor(projections).astype(np.int64) * weights[:, 1:]).sum(
            axis=-1
        ) + weights[:, 0]

    def probe_sequences(self, projections: np.ndarray) -> Iterator[np.ndarray]:
        """For each query, yield the buckets to probe across all tables, most likely to contain a neighbour first.

        A neighbour's projection is normally distributed around the query's, which gives the probability of each slot.
        A bucket's probability is the product over its slots, so keeping the top ``probes`` after each hash function
        also keeps the top buckets overall.
        """
        perturbations = np.array([-1, 0, 1])
        boundaries = np.arange(-1, 3) - (projections - np.floor(projections))[..., None]
        slot_probs = np.diff(
            np.interp(boundaries * self.slot_radii, _Z_GRID, _NORMAL_CDF)
        )

        weights = self._weights()[:, 1:]
        buckets = self.buckets(projections)[..., None]
        probs = np.ones(buckets.shape)
        for hash_index in range(self.hashes):
            shape = (len(projections), self.tables, -1)
            buckets = (
                buckets[..., None] + perturbations * weights[:, hash_index, None, None]
            ).reshape(shape)
            probs = (probs[..., None] * slot_probs[:, :, hash_index, None, :]).reshape(
                shape
            )
            if probs.shape[-1] > self.probes:
                top_indices = np.argpartition(-probs, self.probes)[..., : self.probes]
                buckets = np.take_along_axis(buckets, top_indices, -1)
                probs = np.take_along_axis(probs, top_indices, -1)

        # Buckets within a table are mutually exclusive, and tables are independent.
        sorted_indices = np.argsort(-probs)
        buckets = np.take_along_axis(buckets, sorted_indices, -1)
        probs = np.take_along_axis(probs, sorted_indices, -1)
        gains = np.diff(
            -np.log(np.maximum(1 - probs.cumsum(axis=-1), 1e-300)), prepend=0
        )
        for query_buckets, query_probs, query_gains in zip(buckets, probs, gains):
            order = np.argsort(-query_probs, axis=None)
            success_probs = -np.expm1(-query_gains.ravel()[order].cumsum())
            yield query_buckets.ravel()[
                order[: np.searchsorted(success_probs, self.success) + 1]
            ]

    def _weights(self) -> np.ndarray:
        return np.random.default_rng([self.seed, 1]).integers(
            1 << 62, size=(self.tables, self.hashes + 1)
        )


def rescale_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the rescaled float64 vectors and their L2 norms.

    Scaling by a power of two avoids overflow without changing cosine similarities.
    """
    vectors = vectors.astype(np.float64)
    vectors = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1))[1][:, None])
    return vectors, np.sqrt((vectors * vectors).sum(axis=1))


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """Normalise the vectors to unit length."""
    vectors, norms = rescale_vectors(vectors)
    return vectors / norms[:, None]


class IndexPartition:
    """One partition of the LSH index, built from vectors and those of their bucket keys that belong to it."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, buckets: RaggedArray):
        self.ids = ids
        self.vectors, self.lengths = rescale_vectors(vectors)
        order = np.argsort(buckets.values)
        self.buckets = buckets.values[order]
        self.rows = segment_ids(buckets.lengths)[order]

    def search(
        self, query_id: int, query: np.ndarray, probes: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the ids and cosine similarities of the top ``k`` rows in the probed buckets, and the number compared."""
        (vector,), (norm,) = rescale_vectors(query[None])
        rows = self.candidates(probes)
        rows = rows[self.ids[rows] != query_id]
        n_compared = len(rows)
        # Row-wise dot products give equal vectors bit-identical scores, which a matrix product does not guarantee.
        scores = np.einsum("ij,j->i", self.vectors[rows], vector) / (
            self.lengths[rows] * norm
        )
        if n_compared > k:
            meets_cutoff = scores >= np.partition(scores, -k)[-k]
            rows = rows[meets_cutoff]
            scores = scores[meets_cutoff]
        top_k = np.lexsort([self.ids[rows], -scores])[:k]
        return self.ids[rows[top_k]], scores[top_k], n_compared

    def candidates(self, buckets: np.ndarray) -> np.ndarray:
        """Return the distinct row indices in any of the given buckets."""
        starts = np.searchsorted(self.buckets, buckets)
        seen = np.zeros(len(self.ids), bool)
        seen[
            self.rows[
                expand_ranges(
                    starts,
                    np.searchsorted(self.buckets, buckets, side="right") - starts,
                )
            ]
        ] = True
        return np.flatnonzero(seen)
