"""Minimiser-based partitioning that co-locates equal windows of a corpus without shuffling each one individually.

A window's minimiser is the smallest hash of the shorter n-grams it contains, so equal windows always share a minimiser
and adjacent windows usually do. Consecutive windows with the same minimiser form a *run* (a super-k-mer), which is
shuffled to the minimiser's bucket as a single string. Hashes are used only for partitioning, never to test equality.

Two measures limit skew. Identical runs are deduplicated so that only the first is shuffled with its text, however many
copies there are. Windows whose minimiser is frequent across many different contexts are partitioned by their own hash.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field, replace
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.arrays import (
    mark_group_starts,
    expand_ranges,
    ngram_hashes,
    groups,
    search_sorted_keys,
    mix64,
    lengths_to_offsets,
    sliding_minima,
)
from tillwatch.llm.frames import (
    join_lookup,
    bucket_bytes,
    bucket_count,
    hint_large_side,
    store,
)
from tillwatch.llm.parcels import PACKED_BLOCK_SCHEMA, ButterflyShuffle, unpack_records
from tillwatch.llm.spans import merge_spans, spans_or_empty
from tillwatch.llm.texts import (
    byte_lengths,
    extract_byte_ranges,
    texts_to_ragged,
    iter_text_blocks,
    iter_text_slices,
    to_utf8_bytes,
    tokenize_words,
)
from tillwatch.session import ship_package

# A run of ``windows`` consecutive windows, beginning at window index ``start`` of its document. A run that is a known
# duplicate of an earlier one has empty text. Each bucket is processed one shard at a time.
RUN_SCHEMA = pa.schema(
    {
        "shard": pa.uint8(),
        "doc_id": pa.int64(),
        "variant": pa.int64(),
        "start": pa.int32(),
        "windows": pa.int32(),
        "text": pa.large_binary(),
    }
)
SPAN_SCHEMA = "doc_id long, variant long, start int, end int"

# Fraction of documents sampled to detect frequent minimisers, and the maximum number to broadcast (8 MB).
FREQUENT_SAMPLE_FRACTION = 0.02
MAX_FREQUENT = 1_000_000


@dataclass(frozen=True)
class Corpus:
    """A DataFrame of documents with its total text size and whether its ids are unique."""

    docs: DataFrame
    n_bytes: int
    has_unique_ids: bool

    @classmethod
    def of(cls, docs: DataFrame) -> Corpus:
        """Build a corpus by computing the total text size and checking id uniqueness."""
        ship_package(docs.sparkSession)
        n_bytes, has_unique_ids = docs.agg(
            F.sum(F.length(to_utf8_bytes())),
            F.count("doc_id") == F.count_distinct("doc_id"),
        ).first()
        return cls(docs, n_bytes or 0, has_unique_ids)

    @property
    def variant(self) -> Column:
        """Key that distinguishes texts sharing an id. With unique ids it is a constant, which compresses away."""
        return (
            F.lit(0).cast("long")
            if self.has_unique_ids
            else F.xxhash64(to_utf8_bytes())
        )

    def texts(self) -> DataFrame:
        """Return the UTF-8 bytes of each document with a non-null id, dropping duplicate rows."""
        docs_with_id = self.docs.filter(F.col("doc_id").isNotNull())
        texts = docs_with_id.select(
            F.col("doc_id").cast("long"),
            self.variant.alias("variant"),
            to_utf8_bytes().alias("text"),
        )
        return texts if self.has_unique_ids else texts.distinct()

    def with_spans(
        self, spans: DataFrame, build_struct: Callable[[Column], Column]
    ) -> DataFrame:
        """Merge ``spans`` (rows of ``SPAN_SCHEMA``) per document and add the fields of ``build_struct(merged spans)``."""
        merged = store(merge_spans(spans, "doc_id", "variant"), "repeated-spans")
        keys = {"doc_id": F.col("doc_id"), "variant": self.variant}
        return join_lookup(
            self.docs,
            hint_large_side(merged),
            keys,
            lambda match: build_struct(spans_or_empty(match["spans"])),
        )


@dataclass(frozen=True)
class WindowPartitioner:
    """Assigns each window of ``window`` bytes or words to a bucket and shard."""

    unit: Literal["byte", "word"]
    window: int
    buckets: int
    shards: int
    frequent: np.ndarray = field(default_factory=lambda: np.empty(0, np.uint64))

    def __post_init__(self) -> None:
        if self.window < 1:
            raise ValueError(f"A window must hold at least one {self.unit}.")

    @classmethod
    def plan(
        cls,
        corpus: Corpus,
        unit: Literal["byte", "word"],
        window: int,
        shards: int,
        capacity_bytes: int = 0,
    ) -> WindowPartitioner:
        """Create a partitioner sized for the corpus, or for ``capacity_bytes`` of similar text if that is larger."""
        spark = corpus.docs.sparkSession
        n_bytes = max(corpus.n_bytes, capacity_bytes)
        partitioner = cls(unit, window, bucket_count(spark, n_bytes), shards)
        limit = bucket_bytes(spark)
        if n_bytes <= limit:
            return partitioner

        def sum_bytes_by_minimiser(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in iter_text_blocks(batches, limit):
                runs, minimisers = partitioner.cut(block)
                loads = pa.table(
                    {
                        "key": minimisers.view(np.int64),
                        "load": byte_lengths(blank_duplicate_runs(runs)["text"]),
                    }
                )
                yield from loads.group_by("key").aggregate(
                    [("load", "sum")]
                ).to_batches()

        sample = (
            corpus.texts()
            .sample(FREQUENT_SAMPLE_FRACTION, seed=0)
            .mapInArrow(sum_bytes_by_minimiser, "key long, load_sum long")
        )
        loads = sample.groupBy("key").agg(F.sum("load_sum").alias("load"))
        hot_keys = loads.filter(
            F.col("load") > limit * FREQUENT_SAMPLE_FRACTION * corpus.n_bytes / n_bytes
        )
        keys = (
            store(hot_keys, "frequent-minimisers")
            .orderBy(F.desc("load"), "key")
            .limit(MAX_FREQUENT)
            .toArrow()["key"]
        )
        return replace(partitioner, frequent=np.sort(keys.to_numpy().view(np.uint64)))

    @property
    def gram(self) -> int:
        """Minimiser n-gram length. Shorter n-grams give longer runs, but more buckets need more distinct minimisers."""
        return math.ceil(
            self.window * min(math.log2(max(self.buckets, 64)) / 32, 2 / 3)
        )

    def cut(self, block: pa.Table) -> tuple[pa.Table, np.ndarray]:
        """Split a block of documents into runs and return them with their minimisers."""
        runs, minimisers = zip(
            *(
                self._cut_slice(block[row_slice])
                for row_slice in iter_text_slices(block["text"])
            )
        )
        return pa.concat_tables(runs), np.concatenate(minimisers)

    def _cut_slice(self, docs: pa.Table) -> tuple[pa.Table, np.ndarray]:
        texts = texts_to_ragged(docs["text"])
        words = tokenize_words(texts) if self.unit == "word" else None
        units = words.hashes if words else texts
        values = units.values if words else units.values.astype(np.uint32)

        keys = sliding_minima(
            ngram_hashes(values, self.gram), self.window - self.gram + 1
        )
        if len(self.frequent):
            starts, counts = groups(mark_group_starts(keys))
            is_frequent = np.repeat(
                search_sorted_keys(self.frequent, keys[starts].astype(np.uint64))[1],
                counts,
            )
            keys = np.where(is_frequent, ngram_hashes(values, self.window), keys)

        # Also split runs where windows start to cross a document boundary, and drop those windows.
        last_windows = units.ends - self.window
        is_run_start = mark_group_starts(keys)
        boundaries = np.concatenate([units.starts, last_windows + 1])
        is_run_start[
            boundaries[(boundaries >= 0) & (boundaries < len(is_run_start))]
        ] = True
        starts, counts = groups(is_run_start)
        doc_indices = np.searchsorted(units.ends, starts, side="right")
        in_bounds = starts <= last_windows[doc_indices]
        starts = starts[in_bounds]
        counts = counts[in_bounds]
        doc_indices = doc_indices[in_bounds]

        last_unit = starts + counts + self.window - 2
        first_byte = words.starts[starts] if words else starts
        end_byte = (
            words.starts[last_unit] + words.lengths[last_unit]
            if words
            else last_unit + 1
        )
        minimisers = keys[starts].astype(np.uint64)
        columns = {
            "shard": (mix64(minimisers) >> 40) % self.shards,
            "doc_id": docs["doc_id"].to_numpy()[doc_indices],
            "variant": docs["variant"].to_numpy()[doc_indices],
            "start": starts - units.starts[doc_indices],
            "windows": counts,
            "text": extract_byte_ranges(
                texts.values, first_byte, end_byte - first_byte
            ),
        }
        return pa.table(columns, RUN_SCHEMA), minimisers

    def parcels(self, corpus: Corpus) -> DataFrame:
        """Return all runs of the corpus, packed by bucket. Known duplicates are spread evenly by document id instead."""
        spark = corpus.docs.sparkSession
        limit = bucket_bytes(spark)
        shuffle = ButterflyShuffle.plan(spark, RUN_SCHEMA, self.buckets)
        broadcast_partitioner = spark.sparkContext.broadcast(self)

        def partition_runs(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in iter_text_blocks(batches, limit):
                runs, minimisers = broadcast_partitioner.value.cut(block)
                runs = blank_duplicate_runs(runs)
                keys = np.where(
                    byte_lengths(runs["text"]) > 0,
                    minimisers,
                    runs["doc_id"].to_numpy().view(np.uint64),
                )
                yield shuffle.send(
                    runs, mix64(keys) % broadcast_partitioner.value.buckets
                )

        # Sort for determinism, so that a retried task finds the same duplicates and partitions every run the same way.
        return shuffle.relayed(
            corpus.texts()
            .sortWithinPartitions("doc_id", "variant")
            .mapInArrow(partition_runs, PACKED_BLOCK_SCHEMA)
        )


def blank_duplicate_runs(runs: pa.Table) -> pa.Table:
    """Clear the text of each run that exactly duplicates a run in a document with a smaller id."""
    texts = runs["text"].combine_chunks()
    codes = texts.dictionary_encode().indices.to_numpy()
    doc_ids = runs["doc_id"].to_numpy()
    min_doc_ids = np.full(len(runs), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    blanked = pc.if_else(
        doc_ids > min_doc_ids[codes], pa.scalar(b"", texts.type), texts
    )
    return runs.set_column(RUN_SCHEMA.get_field_index("text"), "text", blanked)


def runs_to_spans(
    runs: pa.Table, window: int, is_repeated: np.ndarray | None = None
) -> pa.RecordBatch:
    """Return the spans covered by the runs' windows, restricted to the ``is_repeated`` mask if one is given."""
    counts = runs["windows"].to_numpy()
    run_indices = np.arange(len(runs))
    offsets_in_run = 0
    if is_repeated is not None:
        offsets = lengths_to_offsets(counts)
        is_group_start = mark_group_starts(is_repeated)
        is_group_start[offsets[:-1]] = True
        group_starts, counts = groups(is_group_start)
        group_starts, counts = (
            group_starts[is_repeated[group_starts]],
            counts[is_repeated[group_starts]],
        )
        run_indices = np.searchsorted(offsets, group_starts, side="right") - 1
        offsets_in_run = group_starts - offsets[run_indices]
    starts = runs["start"].to_numpy()[run_indices] + offsets_in_run
    return pa.record_batch(
        {
            "doc_id": runs["doc_id"].to_numpy()[run_indices],
            "variant": runs["variant"].to_numpy()[run_indices],
            "start": starts.astype(np.int32),
            "end": (starts + counts + window - 1).astype(np.int32),
        }
    )


def window_positions(
    runs: pa.Table, run_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and document id of each window, given the start offset of each run."""
    counts = runs["windows"].to_numpy()
    return expand_ranges(run_starts, counts), np.repeat(
        runs["doc_id"].to_numpy(), counts
    )


def search_bucket(
    parcels: Iterable[pa.RecordBatch],
    window: int,
    limit: int,
    find_repeats: Callable[[pa.Table], np.ndarray],
) -> Iterator[pa.RecordBatch]:
    """Yield the spans of the repeated windows in a bucket.

    ``find_repeats`` receives the runs of one shard, sorted by document id, and returns a mask of their repeated
    windows. Duplicate runs are flushed as the input is read, so memory usage scales with the bucket's distinct text.
    """
    buffered = RUN_SCHEMA.empty_table()
    flush_threshold = 6 * limit

    def flush_duplicates() -> pa.RecordBatch:
        nonlocal buffered, flush_threshold
        buffered = blank_duplicate_runs(buffered)
        is_duplicate = byte_lengths(buffered["text"]) == 0
        duplicates, buffered = buffered.filter(is_duplicate), buffered.filter(
            ~is_duplicate
        )
        flush_threshold = max(flush_threshold, 2 * buffered.nbytes)
        return runs_to_spans(duplicates, window)

    for block in iter_text_blocks(parcels, limit // 4):
        buffered = pa.concat_tables([buffered, unpack_records(block, RUN_SCHEMA)])
        if buffered.nbytes > flush_threshold:
            yield flush_duplicates()
    yield flush_duplicates()

    buffered = buffered.combine_chunks()
    shards = buffered["shard"].to_numpy()
    order = np.lexsort([buffered["doc_id"].to_numpy(), shards])
    for start, length in zip(*groups(mark_group_starts(shards[order]))):
        runs = buffered.take(order[start : start + length])
        yield runs_to_spans(runs, window, find_repeats(runs))
