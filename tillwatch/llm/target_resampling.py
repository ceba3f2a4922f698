"""Importance resampling of documents towards a target's word n-gram distribution (DSIR; Xie et al., 2023).

A 256-byte translation table lowercases UTF-8 text and maps separators to spaces, so ``bytes.split`` tokenizes it. The
CRC-32 of each n-gram seeds that of the next longer one, so n-grams are never materialised. Weights are integer sums in
thousandths of a nat, which makes them deterministic across machines and partitionings.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat
from operator import mod
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.frames import store
from tillwatch.llm.texts import to_utf8_bytes
from tillwatch.ordering.blocks import RangeBlocks
from tillwatch.ordering.running import running
from tillwatch.ordering.summaries import Count
from tillwatch.session import ship_package

# Cap the number of buckets, since per-bucket counts and log ratios are held on the driver.
MAX_BUCKETS = 1 << 20

# Keep digits, letters and non-ASCII bytes as word characters, lowercasing A-Z. Map every other byte to a space.
_WORD_TRANSLATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()

_UNITS_PER_NAT = 1_000
_PIECE_BYTES = 1 << 16


@dataclass(frozen=True)
class HashedNgramFeaturizer:
    """Hashes all n-grams of 1 to ``longest`` words into buckets, using CRC-32 modulo ``count``."""

    longest: int = 3
    count: int = 10_000

    def __post_init__(self) -> None:
        if self.longest < 1 or not 1 <= self.count <= MAX_BUCKETS:
            raise ValueError(
                f"Runs need at least one word, and there can be 1 to {MAX_BUCKETS} buckets."
            )

    def of(self, text: bytes) -> Iterator[tuple[int, list[int]]]:
        """Yield ``(n, bucket ids)`` pairs that together cover each n-gram of the text exactly once."""
        carryover: list[bytes] = []
        for words in _iter_word_chunks(text):
            words, n_carryover = carryover + words, len(carryover)
            prefixed_words = [b" " + word for word in words]
            checksums = list(map(crc32, words))
            for n in range(1, self.longest + 1):
                if n > 1:
                    checksums = list(map(crc32, prefixed_words[n - 1 :], checksums))
                yield n, list(
                    map(
                        mod,
                        checksums[max(n_carryover - n + 1, 0) :],
                        repeat(self.count),
                    )
                )
            carryover = words[max(len(words) - self.longest + 1, 0) :]

    def counts(self, docs: DataFrame) -> Counter[int]:
        """Count the n-grams per bucket across all documents. Each task emits at most one row per bucket."""

        def count_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals: Counter[int] = Counter()
            for text in (text for batch in batches for text in batch["text"]):
                for _, buckets in self.of(text.as_py()):
                    totals.update(buckets)
            if totals:
                yield pa.record_batch(
                    {"bucket": list(totals), "n": list(totals.values())}
                )

        ship_package(docs.sparkSession)
        partial_counts_df = docs.select(to_utf8_bytes().alias("text")).mapInArrow(
            count_partition, "bucket long, n long"
        )
        return Counter(dict(partial_counts_df.groupBy("bucket").sum("n").collect()))

    def gains(self, docs: DataFrame, target: DataFrame) -> list[int]:
        """Return each bucket's scaled log-likelihood ratio of ``target`` to ``docs``, with add-one smoothing."""
        raw_counts = self.counts(docs)
        target_counts = self.counts(target)
        n_raw = float(raw_counts.total() + self.count)
        n_target = float(target_counts.total() + self.count)
        ratios = (
            (target_counts[bucket] + 1) * n_raw / ((raw_counts[bucket] + 1) * n_target)
            for bucket in range(self.count)
        )
        return [math.floor(_UNITS_PER_NAT * math.log(ratio)) for ratio in ratios]


def importance_resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 5,
    min_words: int = 20,
    seed: int = 42,
    features: HashedNgramFeaturizer = HashedNgramFeaturizer(),
) -> DataFrame:
    """Score documents by their similarity to ``target`` and sample them with the Gumbel top-k trick.

    Returns one row per document: ``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank``.

    The weight is the sum of the log-likelihood ratios of the document's n-grams, and the score adds Gumbel noise
    derived from the seed and the id. Among documents with at least ``min_words`` words, the top ``percent`` by score
    are sampled, rounding the count down. They are ranked from 1, and all others get a null rank. Ranking is
    range-partitioned into blocks, so no task holds the whole sample.

    Null or empty text has no n-grams and a weight of 0, including in the target. Long texts are never truncated. Ties
    are broken by ascending id, nulls first; a null id gets the same noise as an empty string. Duplicate rows are each
    counted and get consecutive ranks. An empty target is treated as a uniform distribution over the buckets. Other
    columns are ignored.
    """
    if not 0 <= percent <= 100:
        raise ValueError("The share to draw must lie between 0 and 100 per cent.")
    log_ratios = features.gains(docs, target)

    def compute_text_stats(text: bytes) -> tuple[int, int, int]:
        n_words = n_features = weight = 0
        for n, buckets in features.of(text):
            n_words += len(buckets) * (n == 1)
            n_features += len(buckets)
            weight += sum(map(log_ratios.__getitem__, buckets))
        return n_words, n_features, weight

    def compute_weights(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stat_columns = zip(
                *(compute_text_stats(text.as_py()) for text in batch["text"])
            )
            yield pa.record_batch(
                [batch["doc_id"], *stat_columns],
                names=["doc_id", "n_words", "n_features", "weight"],
            )

    texts_df = docs.select(F.col("doc_id").cast("long"), to_utf8_bytes().alias("text"))
    weighted_df = texts_df.mapInArrow(
        compute_weights, "doc_id long, n_words long, n_features long, weight long"
    )
    scored_df = store(
        weighted_df.withColumn("score", F.col("weight") + _gumbel_noise(seed)),
        "target-scores",
    )

    is_eligible = F.col("n_words") >= min_words
    eligible_df = scored_df.filter(is_eligible).withColumn("_deficit", -F.col("score"))
    blocks = RangeBlocks(eligible_df, ["_deficit", "doc_id", "n_words"])
    ranked_df = running(
        eligible_df, blocks.order, through={"rank": Count()}, blocks=blocks
    ).drop("_deficit")
    sampled_df = ranked_df.withColumn(
        "rank", F.when(F.col("rank") <= percent * blocks.n_rows // 100, F.col("rank"))
    )
    return sampled_df.unionByName(
        scored_df.filter(~is_eligible), allowMissingColumns=True
    )


def select_sampled_documents(docs: DataFrame, draw: DataFrame) -> DataFrame:
    """Return the documents, with all their columns, whose id has a rank in the output of ``importance_resample``."""
    return docs.join(
        draw.filter("rank IS NOT NULL").select("doc_id"), "doc_id", "left_semi"
    )


def _iter_word_chunks(text: bytes) -> Iterator[list[bytes]]:
    """Yield a text's words in chunks of about ``_PIECE_BYTES`` bytes."""
    normalized = text.translate(_WORD_TRANSLATION_TABLE) + b" "
    start = 0
    while start < len(normalized):
        end = normalized.index(b" ", min(start + _PIECE_BYTES, len(normalized) - 1)) + 1
        yield normalized[start:end].split()
        start = end


def _gumbel_noise(seed: int) -> Column:
    digest = F.sha2(
        F.concat_ws("", F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256
    )
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 2.0**32
    return F.floor(-_UNITS_PER_NAT * F.log(-F.log(uniform)))
