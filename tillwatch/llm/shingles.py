"""Build each document's word shingle set and its prefix of rare shingles for set similarity joins.

With shingles ordered by ascending frequency, two similar sets must share a shingle in their prefixes: the prefix
filter (Chaudhuri et al., 2006). Frequencies are computed over the whole corpus. Each block of documents shuffles its
partial counts once to the shingles' buckets, and receives totals only for shingles that occur more than once.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillwatch.llm.arrays import (
    mark_group_starts,
    expand_ranges,
    ngram_hashes,
    groups,
    search_sorted_keys,
    mix64,
    lengths_to_offsets,
    range_sums,
)
from tillwatch.llm.frames import bucket_bytes, bucket_count, store
from tillwatch.llm.parcels import (
    PACKED_BLOCK_SCHEMA,
    ButterflyShuffle,
    shuffle_and_apply,
    pack_records,
    unpack_records,
)
from tillwatch.llm.texts import (
    RaggedArray,
    texts_to_ragged,
    iter_text_blocks,
    iter_text_slices,
    to_utf8_bytes,
    tokenize_words,
)
from tillwatch.session import freeze, ship_package

_DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "has_id": pa.uint8(), "text": pa.large_binary()}
)
_COUNT_SCHEMA = pa.schema(
    {"key": pa.uint64(), "count": pa.int64(), "block": pa.int64()}
)
_TOTAL_SCHEMA = pa.schema({"key": pa.uint64(), "count": pa.int64()})
_SET_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "digest": pa.binary(),
        "family": pa.int64(),
        "n_unique": pa.int64(),
        "prefix": pa.list_(pa.int64()),
        "shingles": pa.binary(),
    }
)
_LOWER_CASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def shingle_sets(texts: pa.Array | pa.ChunkedArray, width: int) -> RaggedArray:
    """Return each text's distinct shingles as sorted 64-bit hashes. Fewer than ``width`` words form one shingle."""
    text_bytes = texts_to_ragged(texts)
    word_hashes = tokenize_words(
        RaggedArray(_LOWER_CASE_TABLE[text_bytes.values], text_bytes.offsets)
    ).hashes
    padded_offsets = lengths_to_offsets(np.maximum(word_hashes.lengths, width))
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[expand_ranges(padded_offsets[:-1], word_hashes.lengths)] = word_hashes.values
    counts = np.maximum(word_hashes.lengths - width + 1, word_hashes.lengths > 0)
    shingles = RaggedArray(
        mix64(ngram_hashes(padded, width)[expand_ranges(padded_offsets[:-1], counts)]),
        lengths_to_offsets(counts),
    )
    for i in range(len(counts)):
        shingles[i].sort()
    is_distinct = mark_group_starts(shingles.values)
    is_distinct[shingles.starts[counts > 0]] = True
    return RaggedArray(
        shingles.values[is_distinct], lengths_to_offsets(is_distinct)[shingles.offsets]
    )


def build_sets_with_prefixes(
    docs: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Materialise one row per input row, with a unique ``set_id``, ``doc_id`` and ``n_shingles``.

    Rows that could match another also have ``shingles`` (the hashes as bytes), their ``digest``, ``n_unique`` (the
    number of shingles found in no other row), ``prefix`` (the remaining prefix shingles, rarest first) and ``family``
    (the minimum shared hash, which is usually the same for near-duplicates).
    """
    spark = docs.sparkSession
    ship_package(spark)
    max_block_bytes = bucket_bytes(spark)

    def pack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, block in enumerate(
            iter_text_blocks(batches, max_block_bytes),
            TaskContext.get().partitionId() << 24,
        ):
            yield pack_records(block, np.full(len(block), block_id)).append_column(
                "n_bytes", pa.array([block.nbytes])
            )

    doc_id = F.col("doc_id").cast("long")
    texts = docs.select(
        F.nvl(doc_id, F.lit(0)), doc_id.isNotNull(), to_utf8_bytes()
    ).toDF(*_DOCUMENT_SCHEMA.names)
    blocks = freeze(
        texts.mapInArrow(pack_blocks, f"{PACKED_BLOCK_SCHEMA}, n_bytes long")
    )
    n_blocks, n_bytes = blocks.selectExpr(
        "count(*)", "coalesce(sum(n_bytes), 0)"
    ).first()
    counts_shuffle = ButterflyShuffle.plan(
        spark, _COUNT_SCHEMA, bucket_count(spark, n_bytes)
    )
    totals_shuffle = ButterflyShuffle.plan(spark, _TOTAL_SCHEMA, n_blocks)
    counter = _ShingleCounter(
        width, threshold, counts_shuffle, min(64, n_bytes.bit_length() + 4)
    )

    counts = counts_shuffle.relayed(
        blocks.mapInArrow(counter.count_blocks, PACKED_BLOCK_SCHEMA)
    )
    totals = totals_shuffle.relayed(
        shuffle_and_apply(
            counts,
            counts_shuffle.buckets,
            partial(_sum_shingle_counts, back=totals_shuffle),
            PACKED_BLOCK_SCHEMA,
        )
    )
    cogrouped = blocks.groupBy("bucket").cogroup(totals.groupBy("bucket"))
    sets = cogrouped.applyInArrow(
        lambda block, block_totals: counter.describe_block(block, block_totals),
        from_arrow_schema(_SET_SCHEMA),
    )
    return store(
        sets.withColumn("set_id", F.monotonically_increasing_id()), "shingle-sets"
    )


@dataclass(frozen=True)
class _ShingleCounter:
    """Counts shingles, keyed by the top ``key_bits`` bits of their hash. Collisions can only add candidates."""

    width: int
    threshold: Fraction
    route: ButterflyShuffle
    key_bits: int

    def _keys(self, sets: RaggedArray) -> np.ndarray:
        return sets.values >> (64 - self.key_bits)

    def count_blocks(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Compute each key's document frequency per block, and range-partition the counts into buckets by key."""
        for packed_block in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            texts = unpack_records(packed_block, _DOCUMENT_SCHEMA)["text"]
            keys = np.concatenate(
                [
                    self._keys(shingle_sets(texts[row_slice], self.width))
                    for row_slice in iter_text_slices(texts)
                ]
            )
            keys.sort()
            group_starts, counts = groups(mark_group_starts(keys))
            keys = keys[group_starts]
            block_ids = np.full(len(group_starts), packed_block["bucket"][0].as_py())
            buckets = keys // ((1 << self.key_bits) // self.route.buckets + 1)
            yield self.route.send(
                pa.table([keys, counts, block_ids], _COUNT_SCHEMA), buckets
            )

    def describe_block(
        self, packed_block: pa.Table, packed_totals: pa.Table
    ) -> pa.Table:
        """Build the output rows of ``build_sets_with_prefixes`` for one block."""
        docs = unpack_records(packed_block, _DOCUMENT_SCHEMA)
        totals = unpack_records(packed_totals, _TOTAL_SCHEMA).sort_by("key")
        shared_keys = totals["key"].to_numpy()
        frequencies = totals["count"].to_numpy()
        rows = []
        for chunk in (docs[row_slice] for row_slice in iter_text_slices(docs["text"])):
            sets = shingle_sets(chunk["text"], self.width)
            key_indices, is_shared = search_sorted_keys(shared_keys, self._keys(sets))
            n_shared = (
                range_sums(is_shared, sets.starts, sets.ends).astype(int).tolist()
            )
            for i, doc in enumerate(chunk.drop_columns("text").to_pylist()):
                doc_slice = slice(sets.starts[i], sets.ends[i])
                shingles = sets.values[doc_slice].view(np.int64)
                rows.append(
                    {
                        "doc_id": doc["doc_id"] if doc["has_id"] else None,
                        "n_shingles": len(shingles),
                    }
                )
                n_shared_in_prefix = (
                    n_shared[i] - math.ceil(self.threshold * len(shingles)) + 1
                )
                if len(shingles) and n_shared_in_prefix > 0:
                    shared_shingles = shingles[is_shared[doc_slice]]
                    frequency_order = np.lexsort(
                        [
                            shared_shingles,
                            frequencies[key_indices[doc_slice][is_shared[doc_slice]]],
                        ]
                    )
                    rows[-1] |= {
                        "digest": hashlib.blake2b(shingles, digest_size=16).digest(),
                        "family": shared_shingles.min(),
                        "n_unique": len(shingles) - len(shared_shingles),
                        "prefix": shared_shingles[frequency_order[:n_shared_in_prefix]],
                        "shingles": shingles.tobytes(),
                    }
        return pa.Table.from_pylist(rows, _SET_SCHEMA)


def _sum_shingle_counts(
    batches: Iterable[pa.RecordBatch], back: ButterflyShuffle
) -> Iterator[pa.RecordBatch]:
    """Sum one bucket's partial counts by key, and send totals greater than one back to the contributing blocks."""
    counts = pa.concat_tables(
        [
            _COUNT_SCHEMA.empty_table(),
            *(unpack_records(batch, _COUNT_SCHEMA) for batch in batches),
        ]
    )
    counts = counts.take(np.argsort(counts["key"].to_numpy()))
    keys = counts["key"].to_numpy()
    group_starts, group_sizes = groups(mark_group_starts(keys))
    totals = np.repeat(
        np.add.reduceat(counts["count"].to_numpy(), group_starts), group_sizes
    )
    is_shared = totals > 1
    yield back.send(
        pa.table([keys[is_shared], totals[is_shared]], _TOTAL_SCHEMA),
        counts["block"].to_numpy()[is_shared],
    )
