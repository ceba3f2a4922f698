"""Naive Bayes language model over hashed character trigrams."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwatch.llm.arrays import expand_ranges, ngram_hashes, range_sums
from tillwatch.llm.texts import normalize_code_points, iter_text_slices, to_utf8_bytes
from tillwatch.session import ship_package

# The ISO 639 code for an undetermined language.
UNDETERMINED = "und"

_NGRAM_ORDER = 3
_HASH_BITS = 16

# Weight of the uniform distribution mixed into each language, which bounds the penalty for an unseen trigram.
_SMOOTHING = 0.1


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hashed letter trigrams, along with each text's start offset and trigram count."""
    letters = normalize_code_points(texts, "LM")
    hashes = (ngram_hashes(letters.values, _NGRAM_ORDER) >> (32 - _HASH_BITS)).astype(
        np.intp
    )
    return hashes, letters.starts, np.maximum(letters.lengths - _NGRAM_ORDER + 1, 0)


@dataclass(frozen=True)
class TrigramLanguageModel:
    """Per-language log-likelihood ratios of each trigram against a uniform background distribution.

    The background is the last entry of ``languages``, ``UNDETERMINED``. It scores highest when a text resembles none
    of the known languages.
    """

    languages: tuple[str, ...]
    log_ratios: np.ndarray

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        rows_per_language: int = 2000,
        max_languages: int = 200,
    ) -> TrigramLanguageModel:
        """Train on the most frequent ``lang`` labels, using at most ``rows_per_language`` distinct texts for each.

        Rows with a null label or text are ignored. If no rows remain, the model contains only ``UNDETERMINED``.
        """
        ship_package(labelled_df.sparkSession)
        valid_df = labelled_df.filter(
            (F.col("lang") != UNDETERMINED) & F.col("text").isNotNull()
        )
        row_counts = dict(
            valid_df.groupBy("lang")
            .count()
            .orderBy(F.desc("count"), "lang")
            .head(max_languages)
        )
        languages = sorted(row_counts)
        if not languages:
            return cls((UNDETERMINED,), np.empty((0, 1 << _HASH_BITS), np.float32))

        language_index = F.array_position(F.lit(languages), F.col("lang")) - 1
        row_count = F.get(
            F.lit([row_counts[language] for language in languages]),
            language_index.cast("int"),
        )
        candidates = valid_df.filter(
            F.pmod(F.xxhash64("text"), row_count) < 2 * rows_per_language
        )
        candidates = candidates.select(
            language_index.alias("language"), to_utf8_bytes().alias("text")
        ).distinct()
        row_number = F.row_number().over(
            Window.partitionBy("language").orderBy(F.hash("text"), "text")
        )
        sample = candidates.withColumn("place", row_number).filter(
            F.col("place") <= rows_per_language
        )

        def count_trigrams(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in (
                batch[row_slice]
                for batch in batches
                for row_slice in iter_text_slices(batch["text"])
            ):
                hashes, starts, counts = _hash_trigrams(chunk["text"])
                flat_indices = hashes[expand_ranges(starts, counts)] + np.repeat(
                    chunk["language"].to_numpy() << _HASH_BITS, counts
                )
                yield pa.record_batch(
                    list(np.unique(flat_indices, return_counts=True)),
                    names=["cell", "n"],
                )

        totals = (
            sample.mapInArrow(count_trigrams, "cell long, n long")
            .groupBy("cell")
            .agg(F.sum("n").alias("n"))
            .toArrow()
        )
        counts = np.zeros((len(languages), 1 << _HASH_BITS), np.float32)
        counts.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()
        ratios = counts / np.maximum(counts.mean(axis=1, keepdims=True), 1e-9)
        return cls(
            (*languages, UNDETERMINED), np.log((1 - _SMOOTHING) * ratios + _SMOOTHING)
        )

    def log_likelihoods(self, spark: SparkSession, text: Column) -> Column:
        """Score a binary text column, returning an array with one value per language, or null if it has no letters.

        Each letter appears in three trigrams, so the sums are divided by three to count its evidence only once.
        """
        ship_package(spark)
        broadcast_ratios = spark.sparkContext.broadcast(self.log_ratios)
        n_languages = len(self.languages)

        @F.arrow_udf("array<double>")
        def score(texts: pa.Array) -> pa.Array:
            sums = np.zeros((len(texts), n_languages))
            is_empty = np.empty(len(texts), bool)
            for row_slice in iter_text_slices(texts):
                hashes, starts, counts = _hash_trigrams(texts[row_slice])
                is_empty[row_slice] = counts == 0
                for language_index, log_ratios in enumerate(broadcast_ratios.value):
                    sums[row_slice, language_index] = (
                        range_sums(log_ratios[hashes], starts, starts + counts)
                        / _NGRAM_ORDER
                    )
            offsets = np.arange(len(texts) + 1, dtype=np.int32) * n_languages
            return pa.ListArray.from_arrays(
                offsets, sums.ravel(), mask=pa.array(is_empty)
            )

        return score(text)
