"""Byte-level substring deduplication across documents, using tiered suffix arrays.

Suffixes are sharded by the minimiser of their leading bytes (see ``minimisers``), so a match never crosses shards.
Each shard processes its text in batches, in document order. Each batch's suffix array is scanned against the shard's
existing levels and then added as a new level; levels of similar size are merged.

``remove_repeated_bytes`` deduplicates a static corpus and discards the levels. ``SuffixIndex`` persists them for
incremental deduplication of a growing corpus.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm.arrays import mark_group_starts, groups, chunk_by_size
from tillwatch.llm.frames import bucket_bytes, let
from tillwatch.llm.minimisers import (
    SPAN_SCHEMA,
    Corpus,
    WindowPartitioner,
    search_bucket,
    window_positions,
)
from tillwatch.llm.parcels import shuffle_and_apply
from tillwatch.llm.spans import concat_bytes, covered_length, complement_spans
from tillwatch.llm.suffix_arrays import (
    TieredSuffixArray,
    SuffixArray,
    count_levels_to_merge,
)
from tillwatch.llm.texts import texts_to_ragged, to_utf8_bytes
from tillwatch.sources.files import Location

NUM_SHARDS = 128
BATCHES_PER_FULL_SHARD = 4

_LEVEL_SCHEMA = "bucket long, shard int, text binary, positions binary"
_SPAN_OR_LEVEL_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "variant": pa.int64(),
        "start": pa.int32(),
        "end": pa.int32(),
        "bucket": pa.int64(),
        "shard": pa.int32(),
        "text": pa.binary(),
        "positions": pa.binary(),
    }
)


def remove_repeated_bytes(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove every sequence of ``min_bytes`` consecutive bytes that also occurs in a document with a smaller id.

    Duplicates are detected against the original input, and repeats within a single document are kept. Adds
    ``n_bytes``, ``n_removed``, ``removed_spans`` (byte positions) and ``kept_bytes``. A removed span may split a
    multi-byte character; use ``make_valid_utf8`` to convert the result to text.

    Null text is treated as empty, and long texts are never truncated. Rows that share an id are not deduplicated
    against each other, and each gets its own result. Rows with a null id are excluded from matching.
    """
    corpus = Corpus.of(docs)
    partitioner = WindowPartitioner.plan(corpus, "byte", min_bytes, NUM_SHARDS)
    limit = bucket_bytes(docs.sparkSession)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return search_bucket(
            batches,
            min_bytes,
            limit,
            lambda runs: _index_shard_runs(TieredSuffixArray(min_bytes), runs, limit),
        )

    spans = shuffle_and_apply(
        partitioner.parcels(corpus), partitioner.buckets, search, SPAN_SCHEMA
    )
    return corpus.with_spans(spans, _remove_byte_spans)


@dataclass(frozen=True)
class StoredLevel:
    """A persisted level: a directory with one suffix array per shard, and the size in bytes of its source documents."""

    path: str
    n_bytes: int


@dataclass(frozen=True)
class SuffixIndex:
    """The persisted levels of all batches ingested so far, oldest first. Existing files are never modified."""

    routing: WindowPartitioner
    levels: tuple[StoredLevel, ...] = ()

    @classmethod
    def create(
        cls, sample_docs: DataFrame, capacity_bytes: int, min_bytes: int = 50
    ) -> SuffixIndex:
        """Create an empty index, sharded for ``capacity_bytes`` of documents similar to ``sample_docs``.

        Tasks need more memory once the index exceeds that capacity.
        """
        return cls(
            WindowPartitioner.plan(
                Corpus.of(sample_docs), "byte", min_bytes, NUM_SHARDS, capacity_bytes
            )
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> SuffixIndex:
        """Load the index snapshot saved by the ``add`` call that wrote to ``path``."""
        metadata = json.loads((Location(spark, path) / "_index.json").read())
        partitioner = WindowPartitioner(
            **metadata["routing"]
            | {"frequent": np.array(metadata["routing"]["frequent"], np.uint64)}
        )
        return cls(
            partitioner, tuple(StoredLevel(**level) for level in metadata["levels"])
        )

    def add(self, docs: DataFrame, path: str) -> tuple[DataFrame, SuffixIndex]:
        """Deduplicate a batch, treated as later than all previous ones, and write its level to a new directory.

        Returns the documents in the same format as ``remove_repeated_bytes``, and the updated index. Existing levels
        of similar size are merged into the new level; larger ones are only read.
        """
        spark, corpus = docs.sparkSession, Corpus.of(docs)
        n_retained = len(self.levels) - count_levels_to_merge(
            [level.n_bytes for level in self.levels], corpus.n_bytes
        )
        input_df = self.routing.parcels(corpus).withColumn(
            "level", F.lit(None).cast("int")
        )
        for level_id, level in enumerate(self.levels):
            level_df = (
                spark.read.schema(_LEVEL_SCHEMA)
                .parquet(level.path)
                .filter(F.col("shard").isNotNull())
            )
            input_df = input_df.unionByName(
                level_df.withColumn("level", F.lit(level_id)), allowMissingColumns=True
            )

        update = partial(
            _update_bucket,
            depth=self.routing.window,
            kept=n_retained,
            limit=bucket_bytes(spark),
        )
        shuffle_and_apply(
            input_df, self.routing.buckets, update, f"{SPAN_SCHEMA}, {_LEVEL_SCHEMA}"
        ).write.parquet(path)

        n_bytes = corpus.n_bytes + sum(
            level.n_bytes for level in self.levels[n_retained:]
        )
        index = SuffixIndex(
            self.routing, (*self.levels[:n_retained], StoredLevel(path, n_bytes))
        )
        (Location(spark, path) / "_index.json").write(
            json.dumps(asdict(index), default=np.ndarray.tolist).encode()
        )
        spans = (
            spark.read.schema(SPAN_SCHEMA)
            .parquet(path)
            .filter(F.col("start").isNotNull())
        )
        return corpus.with_spans(spans, _remove_byte_spans), index


def _index_shard_runs(
    shard_index: TieredSuffixArray, runs: pa.Table, limit: int
) -> np.ndarray:
    """Index a shard's runs in batches of whole documents and return a mask of the repeated suffixes."""
    doc_starts, run_counts = groups(mark_group_starts(runs["doc_id"].to_numpy()))
    suffix_counts = np.add.reduceat(
        runs["windows"].to_numpy(), doc_starts, dtype=np.int64
    )
    masks = []
    for doc_slice in chunk_by_size(
        suffix_counts, limit // (NUM_SHARDS * BATCHES_PER_FULL_SHARD)
    ):
        batch = runs.slice(doc_starts[doc_slice.start], run_counts[doc_slice].sum())
        text = texts_to_ragged(batch["text"])
        masks.append(
            shard_index.add(text.values, *window_positions(batch, text.starts))
        )
    return np.concatenate(masks)


def _update_bucket(
    rows: Iterable[pa.RecordBatch], depth: int, kept: int, limit: int
) -> Iterator[pa.RecordBatch]:
    """Yield a bucket's repeated spans, followed by the suffix arrays of its new level.

    ``rows`` holds both incoming text and stored suffix arrays. The first ``kept`` stored levels are only searched;
    the rest are also merged into the new level.
    """
    stored_by_shard: dict[int, list[SuffixArray]] = defaultdict(list)
    to_merge: dict[int, list[SuffixArray]] = defaultdict(list)
    bucket = None

    def iter_incoming_batches() -> Iterator[pa.RecordBatch]:
        nonlocal bucket
        for batch in rows:
            bucket = batch["bucket"][0].as_py()
            for row in batch.filter(pc.is_valid(batch["level"])).to_pylist():
                array = SuffixArray(
                    np.frombuffer(row["text"], np.uint8),
                    np.frombuffer(row["positions"], "<i4"),
                    depth,
                )
                stored_by_shard[row["shard"]].append(array)
                if row["level"] >= kept:
                    to_merge[row["shard"]].append(array)
            yield batch.filter(pc.is_null(batch["level"]))

    def build_level_row(shard: int, new_arrays: list[SuffixArray]) -> dict:
        array = reduce(SuffixArray.merge, [*to_merge.pop(shard, ()), *new_arrays])
        positions = array.positions.astype("<i4").tobytes()
        return {
            "bucket": bucket,
            "shard": shard,
            "text": array.text.tobytes(),
            "positions": positions,
        }

    def find_repeats(runs: pa.Table) -> np.ndarray:
        shard = runs["shard"][0].as_py()
        shard_index = TieredSuffixArray(depth, stored_by_shard.pop(shard, ()))
        is_repeated = _index_shard_runs(shard_index, runs, limit)
        level_rows.append(build_level_row(shard, shard_index.levels))
        return is_repeated

    level_rows: list[dict] = []
    for spans in search_bucket(iter_incoming_batches(), depth, limit, find_repeats):
        tables = [_SPAN_OR_LEVEL_SCHEMA.empty_table(), pa.table(spans)]
        yield from pa.concat_tables(tables, promote_options="default").to_batches()
    level_rows.extend(build_level_row(shard, []) for shard in list(to_merge))
    yield pa.RecordBatch.from_pylist(level_rows, _SPAN_OR_LEVEL_SCHEMA)


def _remove_byte_spans(spans: Column) -> Column:
    def build_result(text: Column) -> Column:
        kept_chunks = F.transform(
            complement_spans(spans, F.length(text)),
            lambda gap: F.substring(text, gap["start"] + 1, gap["end"] - gap["start"]),
        )
        return F.struct(
            F.length(text).cast("long").alias("n_bytes"),
            covered_length(spans).alias("n_removed"),
            spans.alias("removed_spans"),
            concat_bytes(kept_chunks).alias("kept_bytes"),
        )

    return let(to_utf8_bytes(), build_result)
