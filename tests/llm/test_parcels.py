"""Tests that the butterfly shuffle routes records to their buckets with bounded fan-out over any number of relay stages."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tests.llm.corpora import make_docs_df, generate_overlapping_docs
from tillwatch.llm.jaccard_join import JaccardJoin
from tillwatch.llm.parcels import (
    DEFAULT_FAN_OUT,
    FAN_OUT_SETTING,
    ButterflyShuffle,
    unpack_records,
)

RECORD_SCHEMA = pa.schema({"wanted": pa.int64(), "text": pa.large_binary()})


def make_records(buckets):
    return pa.table(
        [buckets, [b"to %d" % bucket if bucket % 5 else b"" for bucket in buckets]],
        RECORD_SCHEMA,
    )


def group_by_bucket(batches):
    combined = pa.concat_batches(batches)
    bucket_ids = combined["bucket"].to_numpy()
    return {
        bucket: combined.filter(bucket_ids == bucket)
        for bucket in np.unique(bucket_ids)
    }


@pytest.mark.parametrize(
    ("buckets", "relays"),
    [(1, 0), (4_096, 0), (4_097, 1), (13_000_000, 1), (1 << 25, 2)],
)
def test_uses_fewest_relay_stages_that_bound_fan_out(buckets, relays):
    shuffle = ButterflyShuffle(RECORD_SCHEMA, buckets, DEFAULT_FAN_OUT, 1 << 20)
    target_buckets = np.random.default_rng(0).integers(buckets, size=20_000)
    assert (
        len(shuffle.widths) == relays
        and len(shuffle.send(make_records(target_buckets), target_buckets))
        <= DEFAULT_FAN_OUT
    )


@pytest.mark.parametrize("fan_out", [8, 23])
def test_delivers_each_record_exactly_once_without_relay_skew(fan_out):
    rng = np.random.default_rng(1)
    shuffle = ButterflyShuffle(RECORD_SCHEMA, 512, fan_out, 1 << 20)
    targets_by_sender = [rng.integers(512, size=200) << 24 for _ in range(512)]
    batches = [
        shuffle.send(make_records(target_buckets), target_buckets)
        for target_buckets in targets_by_sender
    ]
    for level in range(len(shuffle.widths)):
        batches = [
            batch
            for bucket_batch in group_by_bucket(batches).values()
            for batch in shuffle.pass_on([bucket_batch], level)
        ]
        assert len(batches) > 400 and max(map(len, batches)) <= 3 * fan_out
    received = {
        bucket: unpack_records(bucket_batch, RECORD_SCHEMA)
        for bucket, bucket_batch in group_by_bucket(batches).items()
    }
    expected = zip(*np.unique(np.concatenate(targets_by_sender), return_counts=True))
    assert received == {
        bucket: make_records(np.full(count, bucket)) for bucket, count in expected
    }


def test_relay_buffer_is_bounded_and_empty_batches_are_handled():
    shuffle = ButterflyShuffle(RECORD_SCHEMA, 100, 10, 10_000)
    target_buckets = np.full(100, 7)
    forwarded_batches = list(
        shuffle.pass_on(
            [shuffle.send(make_records(target_buckets), target_buckets)] * 50, 0
        )
    )
    sizes = [len(unpack_records(batch, RECORD_SCHEMA)) for batch in forwarded_batches]
    assert sum(sizes) == 5_000 and max(sizes) <= 500
    assert len(shuffle.send(make_records(target_buckets[:0]), target_buckets[:0])) == 0


def test_relay_stages_preserve_shingle_prefixes(spark, tiny_buckets):
    def compute_prefixes():
        df = JaccardJoin.of(make_docs_df(spark, generate_overlapping_docs(5))).rows
        return df.select(
            "doc_id", "n_shingles", "n_unique", F.col("prefix").cast("string")
        )

    direct_shuffle_df = compute_prefixes()
    spark.conf.set(FAN_OUT_SETTING, 4)
    assert_rows_equal(compute_prefixes(), direct_shuffle_df)
