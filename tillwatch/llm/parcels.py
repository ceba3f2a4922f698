"""Shuffle small records efficiently by packing those for the same bucket into one compressed row.

A per-word or per-byte-window record is smaller than the overhead of a Spark row. Record tables consist of integer
columns, optionally followed by a single binary column named ``text``.

The bucket count grows with the corpus while the input block size is fixed, so packed rows would shrink to one record
each. ``ButterflyShuffle`` avoids this by routing them through intermediate relay buckets, each of which buffers about
one block of records and repacks it.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import count, groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm.arrays import mark_group_starts, groups, mix64
from tillwatch.llm.frames import bucket_bytes
from tillwatch.llm.texts import to_arrow_texts, byte_lengths, texts_to_ragged

PACKED_BLOCK_SCHEMA = "bucket long, numbers binary, text binary"

# Only one bucket has to fit in memory at a time, so a large corpus can use far fewer tasks than buckets.
MAX_BUCKETS_PER_TASK = 64

# Maximum number of packed rows per block. Above roughly this fan-out, packing costs more than an extra shuffle.
FAN_OUT_SETTING = "spark.tillwatch.parcelFanOut"
DEFAULT_FAN_OUT = 4_096

_DESTINATION_FIELD = pa.field("destination", pa.int64())
_BLOCKS_PER_BATCH = 64


def _record_dtype(schema: pa.Schema) -> np.dtype:
    """Return the structured dtype of a record's numeric fields, with ``text`` represented by its byte length."""
    return np.dtype(
        [
            (
                field.name,
                "<u4" if field.name == "text" else field.type.to_pandas_dtype(),
            )
            for field in schema
        ]
    )


def pack_records(records: pa.Table, buckets: np.ndarray) -> pa.RecordBatch:
    """Pack records into one compressed row per non-empty bucket, preserving their order within each bucket."""
    records = records.combine_chunks()
    numeric_fields = np.empty(len(records), _record_dtype(records.schema))
    for name, column in zip(records.column_names, records.columns):
        numeric_fields[name] = (
            byte_lengths(column) if name == "text" else column.to_numpy()
        )

    compressor = zstandard.ZstdCompressor(level=1)
    order = np.argsort(buckets, kind="stable")
    starts, lengths = groups(mark_group_starts(buckets[order]))
    packed_numbers, packed_texts = [], []
    for start, length in zip(starts, lengths):
        row_indices = order[start : start + length]
        # Transpose into byte planes: bytes of equal significance are similar and compress much better when adjacent.
        byte_planes = (
            numeric_fields.take(row_indices).view(np.uint8).reshape(length, -1).T
        )
        text = (
            texts_to_ragged(records["text"].take(row_indices)).values
            if "text" in numeric_fields.dtype.names
            else b""
        )
        packed_numbers.append(compressor.compress(byte_planes.tobytes()))
        packed_texts.append(compressor.compress(text))
    return pa.record_batch(
        {
            "bucket": buckets[order[starts]].astype(np.int64),
            "numbers": pa.array(packed_numbers, pa.binary()),
            "text": pa.array(packed_texts, pa.binary()),
        }
    )


def unpack_records(
    packed_rows: pa.RecordBatch | pa.Table, schema: pa.Schema
) -> pa.Table:
    """Decompress packed rows into a single table of records."""
    if not len(packed_rows):
        return schema.empty_table()
    decompressor = zstandard.ZstdDecompressor()

    def decompress_column(column: str) -> Iterator[bytes]:
        return map(decompressor.decompress, packed_rows[column].to_pylist())

    dtype = _record_dtype(schema)
    byte_planes = np.hstack(
        [
            np.frombuffer(buffer, np.uint8).reshape(dtype.itemsize, -1)
            for buffer in decompress_column("numbers")
        ]
    )
    numeric_fields = byte_planes.T.ravel().view(dtype)
    columns = {name: numeric_fields[name] for name in schema.names}
    if "text" in columns:
        columns["text"] = to_arrow_texts(
            b"".join(decompress_column("text")), numeric_fields["text"]
        )
    return pa.table(columns, schema)


def shuffle_and_apply(
    packed_rows: DataFrame,
    n_buckets: int,
    process_bucket: Callable[[Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Shuffle rows by ``bucket`` and call ``process_bucket`` once on each bucket's rows."""
    shuffle_partitions = int(
        packed_rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_tasks = math.ceil(
        n_buckets / min(max(n_buckets // shuffle_partitions, 1), MAX_BUCKETS_PER_TASK)
    )

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(*run)
            for batch in batches
            for run in zip(*groups(mark_group_starts(batch["bucket"].to_numpy())))
        )
        for _, bucket_chunks in groupby(
            chunks, lambda chunk: chunk["bucket"][0].as_py()
        ):
            yield from process_bucket(bucket_chunks)

    partitioned = packed_rows.repartitionById(
        n_tasks, (F.col("bucket") % n_tasks).cast("int")
    )
    return partitioned.sortWithinPartitions("bucket").mapInArrow(
        process_partition, schema
    )


@dataclass(frozen=True)
class ButterflyShuffle:
    """A multi-stage shuffle over a butterfly network to about ``buckets`` buckets, whose ids may be any integers.

    Each level has about as many relays as there are buckets. At each hop, the next relay's id takes one more leading
    digit from the hash of the destination bucket and keeps the remaining digits of the previous relay's id. This
    balances load across relays and makes routing independent of arrival order, which a task retry could change.
    """

    schema: pa.Schema
    buckets: int
    fan_out: int
    block_bytes: int

    def __post_init__(self) -> None:
        if self.fan_out < 2:
            raise ValueError("A block must be allowed at least two parcels.")

    @classmethod
    def plan(
        cls, spark: SparkSession, schema: pa.Schema, n_buckets: int
    ) -> ButterflyShuffle:
        """Create a shuffle from the session configuration. These settings do not affect results."""
        return cls(
            schema,
            n_buckets,
            int(spark.conf.get(FAN_OUT_SETTING, str(DEFAULT_FAN_OUT))),
            4 * bucket_bytes(spark),
        )

    @cached_property
    def widths(self) -> tuple[int, ...]:
        """The number of relays a bucket's records span at each level. Empty if all buckets fit within the fan-out."""
        hops = next(hops for hops in count(1) if self.fan_out**hops >= self.buckets)
        base = next(base for base in count(1) if base**hops >= self.buckets)
        return tuple(base**level for level in range(hops - 1, 0, -1))

    def send(self, records: pa.Table, buckets: np.ndarray) -> pa.RecordBatch:
        """Pack a block of records for the first hop."""
        if not self.widths:
            return pack_records(records, buckets)
        routed_records = records.add_column(
            0, _DESTINATION_FIELD, pa.array(buckets.astype(np.int64))
        )
        return self._towards(
            0, routed_records, int(mix64(buckets.astype(np.uint64)).sum())
        )

    def relayed(self, packed_rows: DataFrame) -> DataFrame:
        """Route the output of ``send`` through all relay levels, returning packed rows keyed by destination bucket."""
        for level in range(len(self.widths)):
            packed_rows = shuffle_and_apply(
                packed_rows,
                self._n_relays,
                partial(self.pass_on, level=level),
                PACKED_BLOCK_SCHEMA,
            )
        return packed_rows

    def pass_on(
        self, batches: Iterable[pa.RecordBatch], level: int
    ) -> Iterator[pa.RecordBatch]:
        """Unpack one relay's records and repack them for the next hop, one block at a time."""
        schema = self.schema.insert(0, _DESTINATION_FIELD)
        buffered = []
        buffered_bytes = 0
        for batch in batches:
            relay_id = batch["bucket"][0].as_py()
            for start in range(0, len(batch), _BLOCKS_PER_BATCH):
                buffered.append(
                    unpack_records(batch.slice(start, _BLOCKS_PER_BATCH), schema)
                )
                buffered_bytes += buffered[-1].nbytes
                if buffered_bytes >= self.block_bytes:
                    yield self._towards(level + 1, pa.concat_tables(buffered), relay_id)
                    buffered, buffered_bytes = [], 0
        if buffered:
            yield self._towards(level + 1, pa.concat_tables(buffered), relay_id)

    @property
    def _n_relays(self) -> int:
        return self.widths[0] * self.widths[-1]

    def _towards(
        self, level: int, routed_records: pa.Table, source_id: int
    ) -> pa.RecordBatch:
        buckets = routed_records[_DESTINATION_FIELD.name].to_numpy()
        if level == len(self.widths):
            return pack_records(
                routed_records.drop_columns(_DESTINATION_FIELD.name), buckets
            )
        bucket_hashes = mix64(buckets.astype(np.uint64)) % self._n_relays
        width = self.widths[level]
        return pack_records(
            routed_records, bucket_hashes - bucket_hashes % width + source_id % width
        )
