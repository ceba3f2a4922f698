"""Tests for substring and suffix-array deduplication against brute-force references."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, to_sorted_tuples
from tests.llm.brute_force import bytes_of, remove_repeated_spans, words_of
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_docs_df,
    generate_overlapping_docs,
    random_text,
)
from tillwatch.llm.frames import BUCKET_BYTES_SETTING
from tillwatch.llm.minimisers import Corpus, WindowPartitioner
from tillwatch.llm.parcels import FAN_OUT_SETTING
from tillwatch.llm.substring_dedup import remove_repeated_windows
from tillwatch.llm.suffix_arrays import TieredSuffixArray, SuffixArray
from tillwatch.llm.suffix_dedup import SuffixIndex, remove_repeated_bytes


def assert_word_dedup(spark, docs, window):
    deduped_df = remove_repeated_windows(
        make_docs_df(spark, docs).withColumn("n_removed", F.lit("old")), window
    )
    reference_rows = remove_repeated_spans(docs, words_of, window)
    expected = [
        (doc_id, n_words, n_words - len(kept_words), spans, " ".join(kept_words))
        for doc_id, n_words, spans, kept_words in reference_rows
    ]
    assert set(CONFLICTING_COLUMNS) < set(deduped_df.columns)
    assert_rows_equal(
        deduped_df.select(
            "doc_id", "n_words", "n_removed", "removed_spans", "kept_text"
        ),
        expected,
    )


def assert_byte_dedup(deduped_df, expected):
    rows = [
        (doc_id, n_bytes, n_bytes - len(kept_bytes), spans, bytes(kept_bytes))
        for doc_id, n_bytes, spans, kept_bytes in expected
    ]
    assert_rows_equal(
        deduped_df.select(
            "doc_id", "n_bytes", "n_removed", "removed_spans", "kept_bytes"
        ),
        rows,
    )


@pytest.mark.parametrize("window", [1, 4, 13])
def test_word_dedup_matches_brute_force_with_many_buckets(spark, tiny_buckets, window):
    assert_word_dedup(spark, generate_overlapping_docs(window), window)


@pytest.mark.parametrize("window", [5, 50])
def test_byte_dedup_matches_brute_force_with_many_buckets(spark, tiny_buckets, window):
    docs = generate_overlapping_docs(window)
    assert_byte_dedup(
        remove_repeated_bytes(make_docs_df(spark, docs), window),
        remove_repeated_spans(docs, bytes_of, window),
    )


def test_word_and_byte_dedup_match_brute_force_with_multi_stage_shuffle(
    spark, tiny_buckets
):
    spark.conf.set(FAN_OUT_SETTING, 3)
    docs = generate_overlapping_docs(6)
    assert_word_dedup(spark, docs, 13)
    assert_byte_dedup(
        remove_repeated_bytes(make_docs_df(spark, docs)),
        remove_repeated_spans(docs, bytes_of, 50),
    )


def test_finds_duplicates_at_end_of_long_texts(spark):
    rng = random.Random(1)
    shared_suffix = random_text(rng, 30)
    docs = [
        *generate_overlapping_docs(2),
        (7000, f"{random_text(rng, 90_000)} {shared_suffix}"),
        (7001, f"{'z' * 300_000} {shared_suffix}"),
    ]
    assert_word_dedup(spark, docs, 13)
    assert_byte_dedup(
        remove_repeated_bytes(make_docs_df(spark, docs)),
        remove_repeated_spans(docs, bytes_of, 50),
    )


@pytest.mark.parametrize("docs", [[], [(1, None), (2, "")], [(None, "a b c " * 20)]])
def test_handles_inputs_without_eligible_windows(spark, docs):
    assert_word_dedup(spark, docs, 13)
    assert_byte_dedup(
        remove_repeated_bytes(make_docs_df(spark, docs)),
        remove_repeated_spans(docs, bytes_of, 50),
    )


def test_phrase_in_every_document_does_not_skew_buckets(spark, tiny_buckets):
    rng = random.Random(3)
    phrase = random_text(rng, 12)
    docs = [
        (doc_id, f"{random_text(rng, 4)} {phrase} {random_text(rng, 4)}")
        for doc_id in range(20_000)
    ]
    spark.conf.set(BUCKET_BYTES_SETTING, 64 << 10)
    corpus = Corpus.of(make_docs_df(spark, docs))
    bucket_sizes_df = (
        WindowPartitioner.plan(corpus, "word", 13, 1)
        .parcels(corpus)
        .groupBy("bucket")
        .agg(F.sum(F.length("text")))
    )
    sizes = [size for _, size in bucket_sizes_df.collect()]
    assert len(sizes) > 30 and max(sizes) < 3 * np.mean(sizes)


@pytest.mark.parametrize("depth", [1, 7, 8, 9, 50])
def test_merge_scan_sorts_and_matches_strings_with_long_common_prefixes_and_null_bytes(
    depth,
):
    def build_suffix_array(text):
        offsets = {
            text[start : start + depth]: start for start in range(len(text) - depth + 1)
        }
        positions = np.array(
            [offsets[substring] for substring in sorted(offsets)], np.int64
        )
        return sorted(offsets), SuffixArray(
            np.frombuffer(text, np.uint8), positions, depth
        )

    for rng in map(random.Random, range(100)):
        texts = (
            bytes(rng.choices(b"\0a\xff", [30, 1, 1], k=rng.choice([0, depth, 300])))
            for _ in range(2)
        )
        (old_substrings, old_array), (new_substrings, new_array) = map(
            build_suffix_array, texts
        )
        order, matches = old_array.scan(new_array)
        assert [(old_substrings + new_substrings)[i] for i in order] == sorted(
            old_substrings + new_substrings
        )
        assert matches.tolist() == [
            substring in old_substrings for substring in new_substrings
        ]


def test_equal_size_batches_compact_into_sorted_power_of_two_levels():
    tiered_array = TieredSuffixArray(12)
    rng = np.random.default_rng(0)
    for batch_id in range(12):
        tiered_array.add(
            rng.integers(0, 256, 111, np.uint8), np.arange(100), np.full(100, batch_id)
        )
    assert [len(level.positions) for level in tiered_array.levels] == [
        800,
        200,
        100,
        100,
    ]
    for level in tiered_array.levels:
        suffixes = [level.text[start:].tobytes() for start in level.positions]
        assert suffixes == sorted(suffixes)


def test_incremental_dedup_with_persisted_index_matches_full_run(spark, tmp_path):
    rng = random.Random(4)
    passages = [random_text(rng, 20) for _ in range(30)]
    docs = [
        (doc_id, f"{random_text(rng, 10)} {rng.choice(passages)}")
        for doc_id in range(100)
    ]
    expected = remove_repeated_spans(docs, bytes_of, 50)
    index = SuffixIndex.create(make_docs_df(spark, docs[:20]), 1 << 20)
    level_counts = []
    for start in range(0, 100, 20):
        deduped_df, _ = index.add(
            make_docs_df(spark, docs[start : start + 20]), str(tmp_path / str(start))
        )
        assert_byte_dedup(deduped_df, expected[start : start + 20])
        index = SuffixIndex.open(spark, str(tmp_path / str(start)))
        level_counts.append(len(index.levels))
    assert level_counts == [1, 1, 2, 1, 2]
    assert (
        to_sorted_tuples(
            index.add(make_docs_df(spark, []), str(tmp_path / "nothing"))[0]
        )
        == []
    )
