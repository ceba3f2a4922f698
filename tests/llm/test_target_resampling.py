"""Tests for target resampling against a pure-Python reference that builds every n-gram. The texts are synthetic."""

import math
import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest

from tests.compare import assert_rows_equal, to_sorted_tuples
from tests.llm.corpora import make_docs_df, generate_overlapping_docs, random_text
from tillwatch.llm import target_resampling
from tillwatch.llm.queries import benchmark_like_sample, read_table
from tillwatch.llm.target_resampling import (
    HashedNgramFeaturizer,
    importance_resample,
    select_sampled_documents,
)


def tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def ngram_buckets(text, max_n=3):
    words = tokenize(text)
    ngrams = (
        words[start : start + n]
        for n in range(1, max_n + 1)
        for start in range(len(words) - n + 1)
    )
    return [crc32(" ".join(ngram).encode()) % 10_000 for ngram in ngrams]


def reference_resample(docs, target, percent=5):
    raw_counts, target_counts = (
        Counter(bucket for _, text in rows for bucket in ngram_buckets(text))
        for rows in (docs, target)
    )
    n_raw = raw_counts.total() + 10_000
    n_target = target_counts.total() + 10_000
    log_ratios = {
        bucket: math.floor(
            1000
            * math.log(
                (target_counts[bucket] + 1)
                * n_raw
                / (raw_counts[bucket] + 1)
                / n_target
            )
        )
        for bucket in raw_counts
    }
    rows, candidates = [], []
    for doc_id, text in docs:
        buckets = ngram_buckets(text)
        hash_key = f"42:{'' if doc_id is None else doc_id}"
        weight = sum(map(log_ratios.get, buckets))
        uniform = (int(sha256(hash_key.encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        rows.append(
            [
                doc_id,
                len(buckets),
                weight,
                weight + math.floor(-1000 * math.log(-math.log(uniform))),
                None,
            ]
        )
        candidates += rows[-1:] * (len(tokenize(text)) >= 20)
    candidates.sort(key=lambda row: (-row[3], -math.inf if row[0] is None else row[0]))
    for rank, row in enumerate(candidates[: percent * len(candidates) // 100], start=1):
        row[4] = rank
    return rows


@pytest.mark.parametrize("longest", [1, 3, 4])
@pytest.mark.parametrize("piece_bytes", [1, 7, 1 << 16])
def test_chained_checksums_hash_each_ngram_once_regardless_of_chunk_size(
    monkeypatch, longest, piece_bytes
):
    monkeypatch.setattr(target_resampling, "_PIECE_BYTES", piece_bytes)
    rng = random.Random(0)
    alphabet = [*map(chr, range(128)), "É", "語", "\x85", "\xa0"]
    for text in ("".join(rng.choices(alphabet, k=length)) for length in range(200)):
        actual = (
            bucket
            for _, buckets in HashedNgramFeaturizer(longest).of(text.encode())
            for bucket in buckets
        )
        assert Counter(actual) == Counter(ngram_buckets(text, longest))


@pytest.mark.parametrize("percent", [5, 100])
def test_ranks_edge_case_rows_duplicates_and_long_text_across_many_blocks(
    spark, block_rows, percent
):
    block_rows(25)
    docs = [
        *generate_overlapping_docs(1),
        (7_777, random_text(random.Random(0), 60_000)),
    ]
    target = generate_overlapping_docs(2, 20)
    ranked_df = importance_resample(
        make_docs_df(spark, docs), make_docs_df(spark, target), percent
    )
    assert_rows_equal(
        ranked_df.drop("n_words"), reference_resample(docs, target, percent)
    )


def test_breaks_ties_by_smallest_id_with_empty_target(spark):
    docs = [(doc_id, "la " * (19 + doc_id % 2)) for doc_id in range(800)]
    expected = reference_resample(docs, [], percent=50)
    assert len({row[3] for row in expected if row[4]}) < 200
    ranked_df = importance_resample(
        make_docs_df(spark, docs), make_docs_df(spark, []), percent=50
    )
    assert_rows_equal(ranked_df.drop("n_words"), expected)
    sampled_df = select_sampled_documents(make_docs_df(spark, docs), ranked_df)
    assert_rows_equal(
        sampled_df.select("doc_id", "text", "bucket"),
        [(*docs[row[0]], "extra") for row in expected if row[4]],
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        to_sorted_tuples(
            importance_resample(
                make_docs_df(spark, []), make_docs_df(spark, [(1, "a b")])
            )
        )
        == []
    )


def test_matches_reference_on_stored_documents(spark, data_dir, documents):
    benchmark = to_sorted_tuples(
        read_table(spark, data_dir, "benchmark"), "item_id", "text"
    )
    result = benchmark_like_sample(spark, data_dir)
    assert {dtype for _, dtype in result.dtypes} == {"bigint"}
    assert_rows_equal(
        result,
        reference_resample(to_sorted_tuples(documents, "doc_id", "text"), benchmark),
    )
