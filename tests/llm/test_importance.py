"""Tests for importance resampling: weights against reference counts, exact top-k, and held-out label accuracy."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.compare import to_records, to_sorted_tuples
from tests.llm.corpora import make_docs_df
from tillwatch.llm.importance import kth_largest, select_target_docs, resample
from tillwatch.llm.queries import quality_sample, read_table


def features(text: str) -> list:
    tokens = re.findall(r"\w+|[^\w\s]+", text)
    return [*tokens, *zip(tokens, tokens[1:])]


def test_weights_equal_target_to_raw_log_likelihood_ratio(spark):
    texts = [
        "the café is open.",
        "the café is shut, the end",
        "BUY!! NOW!!",
        "open",
        "the end " * 100_000,
    ]
    docs = make_docs_df(spark, list(enumerate(texts)))
    raw_counts, target_counts = (
        Counter(feature for text in corpus for feature in features(text))
        for corpus in (texts, texts[:2] * 50)
    )

    def raw_probability(count: int) -> float:
        return count / raw_counts.total()

    def lift(feature) -> float:
        return (target_counts[feature] + 10) / (
            raw_probability(raw_counts[feature]) * target_counts.total() + 10
        )

    normalizer = sum(
        raw_probability(count) * lift(feature) for feature, count in raw_counts.items()
    )

    def log_ratio(feature) -> float:
        return math.log(lift(feature) / normalizer)

    for row in to_records(
        resample(docs, make_docs_df(spark, list(enumerate(texts[:2] * 50))), 2)
    ):
        assert row["log_weight"] == pytest.approx(
            sum(map(log_ratio, features(row["text"])))
        )
        assert row["selected"] == (row["doc_id"] < 2)


def test_small_sample_follows_target_distribution(spark):
    docs = make_docs_df(spark, [(doc_id, "ab"[doc_id % 2]) for doc_id in range(20_000)])
    sample = resample(
        docs, make_docs_df(spark, list(enumerate("aaab" * 1000))), 600
    ).filter("selected")
    sample_counts = Counter(text for (text,) in to_sorted_tuples(sample, "text"))
    assert sample_counts.total() == 600 and 0.68 < sample_counts["a"] / 600 < 0.8


def test_selection_agrees_with_held_out_quality_labels(spark, data_dir, documents):
    labels = read_table(spark, data_dir, "labels")
    target = select_target_docs(
        documents, labels.filter("quality = 1 AND doc_id % 2 = 0"), max_rows=150
    )
    assert 100 < target.count() <= 150
    held_out = resample(documents, target, int(0.85 * documents.count())).join(
        labels.filter("doc_id % 2 = 1"), "doc_id"
    )
    assert (
        held_out.agg(F.avg(F.expr("int(selected = (quality = 1))"))).first()[0] > 0.93
    )


def test_selects_top_k_by_sampling_key(spark, data_dir):
    rows = sorted(
        to_records(quality_sample(spark, data_dir)),
        key=lambda row: -row["sampling_key"],
    )
    positive_rate = (
        read_table(spark, data_dir, "labels").agg(F.avg("quality")).first()[0]
    )
    assert [row["selected"] for row in rows] == [
        rank < round(positive_rate * len(rows)) for rank in range(len(rows))
    ]


def test_kth_largest_is_exact_with_ties_and_outliers(spark):
    rng = random.Random(0)
    keys = sorted(
        [rng.gauss(0, 1) ** 9 for _ in range(20_000)] + [0.5] * 10_000, reverse=True
    )
    keys_df = spark.createDataFrame([(key,) for key in keys], "key double")
    expected = {
        0: math.inf,
        1: keys[0],
        9000: 0.5,
        22_222: keys[22_221],
        30_001: -math.inf,
    }
    assert {k: kth_largest(keys_df, k) for k in expected} == expected


def test_handles_edge_case_rows_and_empty_inputs(spark):
    docs = make_docs_df(
        spark, [(1, None), (2, " "), (None, "a"), (None, "a")]
    ).withColumn("selected", F.lit("old"))
    rows = to_sorted_tuples(
        resample(docs, make_docs_df(spark, []), 1), "doc_id", "log_weight", "selected"
    )
    assert Counter(rows) == {
        (1, None, False): 1,
        (2, None, False): 1,
        (None, 0.0, True): 2,
    }
    assert to_sorted_tuples(resample(make_docs_df(spark, []), docs, 3)) == []


@pytest.mark.parametrize("labels", [[], [(1, None, None)]])
def test_selects_nothing_without_positive_labels(spark, tmp_path, labels):
    make_docs_df(spark, [(1, "a b"), (2, "c")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert to_sorted_tuples(
        quality_sample(spark, str(tmp_path)), "doc_id", "selected"
    ) == [(1, False), (2, False)]
