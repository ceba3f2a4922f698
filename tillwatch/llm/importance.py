"""Select documents that resemble a target corpus using importance resampling (DSIR; Xie et al., 2023).

The target and raw corpora are each modelled as a distribution over hashed unigrams and bigrams. A document's importance
weight is its likelihood ratio under the two models. Adding Gumbel noise to the log weights and taking the top k samples
k documents in proportion to their weights, without replacement.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.arrays import expand_ranges, ngram_hashes, range_sums
from tillwatch.llm.frames import join_lookup, hint_large_side, store
from tillwatch.llm.texts import (
    texts_to_ragged,
    is_whitespace,
    iter_text_slices,
    tokens,
    to_utf8_bytes,
)
from tillwatch.session import ship_package

HASH_BITS = 18

# Maximum number of labelled document ids broadcast to select the target set.
MAX_TARGET_ROWS = 200_000

# Smoothing pseudocount, added to a feature's target count and to its expected count in raw text of the same size.
# Without it, sampling noise in rare features would dominate the weights and penalize every long document.
_PRIOR_COUNT = 10.0

# Each pass of the search for the k-th largest key narrows it to one of this many quantile bins.
_QUANTILE_BINS = 512

# Tokens are runs of word bytes (class 1, including all non-ASCII) or punctuation (class 2). Case is preserved because
# all-caps text signals low quality.
_BYTE_CLASSES = np.array(
    [1 if value > 127 or chr(value).isalnum() else 2 for value in range(256)], np.uint8
)
_BYTE_CLASSES[is_whitespace(np.arange(256))] = 0


def select_target_docs(
    docs: DataFrame, target_ids: DataFrame, max_rows: int = MAX_TARGET_ROWS
) -> DataFrame:
    """Return documents whose ``doc_id`` is in ``target_ids``, uniformly downsampled to at most ``max_rows`` ids."""
    ids = target_ids.select("doc_id").dropna().distinct()
    sampled = ids.filter(F.pmod(F.xxhash64("doc_id"), max(ids.count(), 1)) < max_rows)
    return docs.join(
        F.broadcast(sampled.orderBy(F.hash("doc_id"), "doc_id").limit(max_rows)),
        "doc_id",
        "left_semi",
    )


def resample(
    docs: DataFrame,
    target: DataFrame,
    k: int,
    seed: int = 0,
    hash_bits: int = HASH_BITS,
) -> DataFrame:
    """Add ``log_weight``, ``sampling_key`` (log weight plus Gumbel noise) and ``selected`` (the top ``k`` keys).

    The raw model is fitted on all of ``docs`` and the target model on all of ``target``. The noise is derived from a
    hash of the seed, id and text, so runs are reproducible. Weights are computed once, materialized, and joined back
    on the id and that hash.

    Null or empty texts have no weight or key and are never selected. If fewer than ``k`` rows have a key, all of those
    are selected. Texts are never truncated. A null id is treated like any other id. Duplicate rows tie, and all rows
    tied with the k-th are selected. An empty target yields equal weights and therefore a uniform sample.
    """
    spark = docs.sparkSession
    ship_package(spark)
    # Every scored feature occurs in the raw corpus, so the raw model only needs an epsilon to avoid log(0).
    raw_counts = _feature_counts(docs, hash_bits) + 1e-12
    target_counts = _feature_counts(target, hash_bits)
    smoothed = (
        raw_counts
        * (target_counts + _PRIOR_COUNT)
        / (raw_counts * target_counts.sum() / raw_counts.sum() + _PRIOR_COUNT)
    )
    log_ratios_bc = spark.sparkContext.broadcast(
        np.log(smoothed / smoothed.sum()) - np.log(raw_counts / raw_counts.sum())
    )

    @F.arrow_udf("double")
    def log_weight(texts: pa.Array) -> pa.Array:
        sums = np.zeros(len(texts))
        n_features = np.zeros(len(texts), np.int64)
        for rows in iter_text_slices(texts):
            for feature_ids, starts, counts in _hashed_ngram_features(
                texts[rows], hash_bits
            ):
                sums[rows] += range_sums(
                    log_ratios_bc.value[feature_ids], starts, starts + counts
                )
                n_features[rows] += counts
        return pa.array(sums, mask=n_features == 0)

    row_hash = F.xxhash64(F.lit(seed), "doc_id", to_utf8_bytes())
    weighted = docs.select(
        "doc_id", row_hash.alias("draw"), log_weight(to_utf8_bytes()).alias("weight")
    )
    gumbel_noise = -F.log(-F.log((F.shiftrightunsigned("draw", 12) + 0.5) / 2.0**52))
    sampling_keys = store(
        weighted.withColumn("key", F.col("weight") + gumbel_noise), "sampling-keys"
    )
    cutoff = kth_largest(sampling_keys.select("key").dropna(), k)

    def build_output_fields(match: Column) -> Column:
        selected = F.coalesce(match["key"] >= cutoff, F.lit(False)).alias("selected")
        return F.struct(
            match["weight"].alias("log_weight"),
            match["key"].alias("sampling_key"),
            selected,
        )

    join_keys = {"doc_id": F.col("doc_id"), "draw": row_hash}
    return join_lookup(
        docs,
        hint_large_side(sampling_keys.dropDuplicates(list(join_keys))),
        join_keys,
        build_output_fields,
    )


def kth_largest(keys: DataFrame, k: int) -> float:
    """Return the exact k-th largest ``key``, infinity for k = 0, or negative infinity if there are fewer than k keys.

    Each pass bins the keys by approximate quantiles and narrows the search to the bin containing the k-th key. Only
    per-bin statistics are collected to the driver, regardless of k.
    """
    if k <= 0:
        return np.inf
    key = F.col("key")
    while True:
        bin_edges = keys.approxQuantile(
            "key", np.linspace(0, 1, _QUANTILE_BINS + 1).tolist(), 0.25 / _QUANTILE_BINS
        )
        if not bin_edges:
            return -np.inf

        @F.arrow_udf("long")
        def assign_bin(values: pa.Array) -> pa.Array:
            return pa.array(np.searchsorted(bin_edges, values.to_numpy()))

        bin_stats = keys.groupBy(assign_bin(key).alias("range")).agg(
            F.min(key), F.max(key), F.count(key)
        )
        for _, min_key, max_key, count in sorted(bin_stats.collect(), reverse=True):
            if count >= k:
                break
            k -= count
        else:
            return -np.inf
        if min_key == max_key or count == k:
            return min_key
        keys = keys.filter(key.between(min_key, max_key))


def _hashed_ngram_features(
    texts: pa.Array, hash_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield hashed feature ids with each text's start offset and feature count, for unigrams and then bigrams."""
    text_bytes = texts_to_ragged(texts)
    hashes = tokens(text_bytes, _BYTE_CLASSES[text_bytes.values]).hashes
    for order in (1, 2):
        feature_ids = (ngram_hashes(hashes.values, order) >> (64 - hash_bits)).astype(
            np.intp
        )
        yield feature_ids, hashes.starts, np.maximum(hashes.lengths - order + 1, 0)


def _feature_counts(docs: DataFrame, hash_bits: int) -> np.ndarray:
    """Count each hashed feature across all texts. Each task pre-aggregates and emits at most one row per feature."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(1 << hash_bits, np.int64)
        for texts in (
            batch["text"][rows]
            for batch in batches
            for rows in iter_text_slices(batch["text"])
        ):
            for feature_ids, starts, counts in _hashed_ngram_features(texts, hash_bits):
                np.add.at(totals, feature_ids[expand_ranges(starts, counts)], 1)
        yield pa.record_batch({"slot": np.flatnonzero(totals), "n": totals[totals > 0]})

    partial_counts = docs.select(to_utf8_bytes().alias("text")).mapInArrow(
        count_partition, "slot long, n long"
    )
    totals = partial_counts.groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(
        totals["slot"].to_numpy(), totals["n"].to_numpy(), 1 << hash_bits
    )
