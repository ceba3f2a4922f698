"""Per-stage and end-to-end tests for the corpus pipeline. Synthetic documents are derived from stored ones."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.compare import to_records, to_sorted_tuples
from tests.llm.corpora import CONFLICTING_COLUMNS, mutate_words
from tillwatch.llm.frames import store
from tillwatch.llm.queries import read_table


def test_each_stage_removes_only_expected_documents(spark, data_dir, documents):
    rng = random.Random(0)
    english_words = " ".join(
        row.text for row in documents.filter("lang = 'en'").orderBy("doc_id").head(5)
    ).split()
    first, second, third, fourth, *footer_lines = (
        " ".join(rng.choices(english_words, k=150)) for _ in range(7)
    )
    footer = "\n".join(footer_lines)
    benchmark_text = read_table(spark, data_dir, "benchmark").first()["text"]
    texts = [
        f"{first}\n{footer}",
        f"{second}\n{footer}",
        footer,
        mutate_words(rng, second, 1),
        f"{third} {benchmark_text}",
    ]
    rows = [
        (doc_id, text, "fr", None, None)
        for doc_id, text in enumerate([*texts, None, "", "12"])
    ]
    docs = spark.createDataFrame(
        [*rows, rows[0], (None, fourth, None, "a", 0)], documents.schema
    )

    ids_after_stage = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == documents.dtypes
        docs = store(
            stage(
                spark,
                docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit(1))),
                data_dir,
            ),
            name,
        )
        ids_after_stage.append(
            [doc_id for (doc_id,) in to_sorted_tuples(docs, "doc_id")]
        )
    assert ids_after_stage == [
        [None, 0, 0, 1, 2, 3, 4],
        [None, 0, 0, 1, 3, 4],
        [None, 0, 1, 4],
        [None, 0, 1],
        [None, 0, 1],
    ]
    assert to_sorted_tuples(
        docs.filter("doc_id = 1"), "lang", "n_chars", "round_trip"
    ) == [("en", len(second), True)]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_empty_input_returns_no_rows(spark, data_dir, documents, name, stage):
    assert (
        to_sorted_tuples(store(stage(spark, documents.limit(0), data_dir), name)) == []
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_null_empty_and_long_texts(
    spark, data_dir, documents, name, stage
):
    english_words = " ".join(
        row.text for row in documents.filter("lang = 'en'").orderBy("doc_id").head(5)
    ).split()
    texts = [None, "", " ".join(random.Random(0).choices(english_words, k=100_000))]
    docs = spark.createDataFrame(
        [(doc_id, text, None, None, None) for doc_id, text in enumerate(texts)],
        documents.schema,
    )
    result = stage(spark, docs, data_dir)
    if name == "tokenize":
        assert to_sorted_tuples(
            result.filter("round_trip").selectExpr("doc_id", "n_tokens > 0")
        ) == [(0, 0), (1, 0), (2, 1)]
    else:
        assert (
            to_sorted_tuples(result, "doc_id", "text")
            == list(enumerate(texts))[2 if name == "language_id" else 0 :]
        )


def test_full_pipeline_keeps_most_documents_and_tokenizes_losslessly(
    spark, data_dir, documents
):
    rows = to_records(corpus_pipeline.run(spark, data_dir))
    assert 0.75 < len(rows) / documents.count() < 0.95
    assert all(
        row["round_trip"] and row["n_tokens"] == len(row["token_ids"]) > 0
        for row in rows
    )
