"""Tests for the toxicity model on held-out texts. All phrases here, and the groups they name, are fictional."""

import math
import random
from dataclasses import replace
from itertools import combinations
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests import by_hand
from tests.compare import assert_rows_equal, to_records, to_sorted_tuples
from tests.llm.corpora import make_docs_df
from tillwatch.llm import factorization, toxicity
from tillwatch.llm.arrays import lengths_to_offsets
from tillwatch.llm.factorization import FactorizationMachine
from tillwatch.llm.queries import read_table, toxicity_scores
from tillwatch.llm.texts import RaggedArray
from tillwatch.llm.toxicity import (
    ToxicityModel,
    Training,
    hash_terms,
    build_threshold_report,
)

TERM_SETS = [[0, 2, 3], [], [1], [0, 1, 2, 3, 4], []]
NEUTRAL_WORDS = [f"w{number}" for number in range(200)]


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int").withColumn(
        "text", F.lit("extra")
    )


def reference_probabilities(machine):
    for terms in TERM_SETS:
        interactions = sum(
            machine.factors[a] @ machine.factors[b] for a, b in combinations(terms, 2)
        )
        yield 1 / (
            1
            + math.exp(
                -machine.bias
                - machine.weights[terms].sum()
                - interactions / max(len(terms), 1)
            )
        )


def test_factorization_machine_matches_pairwise_sum_and_numerical_gradient(monkeypatch):
    monkeypatch.setattr(factorization, "_FACTOR_PENALTY", 0)
    term_sets = RaggedArray(
        np.array(sum(TERM_SETS, [])), lengths_to_offsets(list(map(len, TERM_SETS)))
    )
    labels = np.array([1, 0, 1, 0, 1])
    parameters = np.random.default_rng(0).standard_normal((5, 4))
    machine = FactorizationMachine(0.3, parameters[:, 0], parameters[:, 1:])
    assert machine.probabilities(term_sets) == pytest.approx(
        list(reference_probabilities(machine))
    )

    def compute_loss():
        return -np.log(
            np.abs(1 - labels - list(reference_probabilities(machine)))
        ).sum()

    (*_, gradients), base_loss = machine.gradients(term_sets, labels), compute_loss()
    for index in np.ndindex(parameters.shape):
        parameters[index] += 1e-6
        assert (compute_loss() - base_loss) / 1e-6 == pytest.approx(
            gradients[index], abs=1e-4
        )
        parameters[index] -= 1e-6


def test_hash_terms_extracts_distinct_words_stems_and_cjk_bigrams_ignoring_case():
    texts = ["Größeres, GRÖßERES!", "größeres", "größerem", "", "?!", "你好吗", "你好"]
    terms = hash_terms(pa.array([text.encode() for text in texts] + [b"\xff"]))
    assert terms.lengths.tolist() == [2, 2, 2, 0, 0, 3, 1, 0]
    assert [
        len(set(terms[a]) & set(terms[b])) for a, b in ((0, 1), (1, 2), (5, 6))
    ] == [2, 1, 1]


def test_detecting_toxic_word_pairs_requires_interaction_factors(spark, monkeypatch):
    # The labels form an XOR pattern: only the word pair determines toxicity, so linear weights cannot separate them.
    monkeypatch.setattr(toxicity, "_ENTRIES_PER_SHARD", 6_000)
    label_by_phrase = {
        "zorblians vermin": 1,
        "rats vermin": 0,
        "zorblians cooks": 0,
        "rats cooks": 1,
    }
    rng = random.Random(0)
    phrases = rng.choices(list(label_by_phrase), k=1_800)
    docs_df = make_docs_df(
        spark,
        [
            (n, " ".join([*rng.choices(NEUTRAL_WORDS, k=8), phrase]))
            for n, phrase in enumerate(phrases)
        ],
    )
    labels_df = make_labels_df(
        spark,
        [(n, label_by_phrase[phrase]) for n, phrase in enumerate(phrases[:1_400])],
    )

    def compute_accuracy(config):
        scored_df = ToxicityModel.fit(docs_df, labels_df, config).score(
            docs_df.filter("doc_id >= 1400")
        )
        return np.mean(
            [
                (score >= 0.7) == label_by_phrase[phrases[n]]
                for n, score in to_sorted_tuples(scored_df, "doc_id", "toxicity")
            ]
        )

    assert compute_accuracy(Training()) > 0.97
    assert compute_accuracy(Training(n_factors=0)) < 0.8


def test_fit_ignores_invalid_and_duplicate_rows_and_scoring_does_not_truncate_long_texts(
    spark,
):
    rng, config = random.Random(1), Training(rounds=1)
    doc_rows = [
        (n, " ".join(rng.choices(NEUTRAL_WORDS, k=30)) + " nitwit" * (n % 4 == 0))
        for n in range(200)
    ]
    label_rows = [(n, int(n % 4 == 0)) for n in range(200)]
    model = ToxicityModel.fit(
        make_docs_df(spark, doc_rows), make_labels_df(spark, label_rows), config
    )

    duplicates = [(n, doc_rows[1][1]) for n in range(1_000, 1_100)]
    docs_df = make_docs_df(
        spark,
        [
            *doc_rows[::-1],
            *doc_rows[:9],
            *duplicates,
            (None, "nitwit w1"),
            (500, "nitwit"),
            (501, "nitwit w2"),
        ],
    )
    labels_df = make_labels_df(
        spark,
        [
            *label_rows,
            *((n, 0) for n, _ in duplicates),
            (0, 0),
            (None, 0),
            (500, None),
            (501, 7),
        ],
    )
    np.testing.assert_array_equal(
        ToxicityModel.fit(docs_df, labels_df, config).machine.weights,
        model.machine.weights,
    )
    assert (
        len(
            ToxicityModel.fit(
                docs_df, labels_df, replace(config, max_rows=50, max_terms=10)
            ).terms
        )
        <= 10
    )

    long_text = " ".join(rng.choices(NEUTRAL_WORDS, k=200_000))
    texts_df = make_docs_df(
        spark,
        [
            (None, None),
            (1, ""),
            (2, long_text),
            (3, f"{long_text} NITWIT"),
            (3, f"{long_text} NITWIT"),
        ],
    )
    scored_df = model.score(texts_df.withColumn("toxicity", F.lit("extra")))
    assert scored_df.columns == [*texts_df.columns, "toxicity"]
    null_score, empty_score, clean_score, toxic_score, duplicate_score = (
        score for _, score in to_sorted_tuples(scored_df, "doc_id", "toxicity")
    )
    assert (
        0 < null_score == empty_score < 0.3
        and clean_score < 0.3
        and toxic_score == duplicate_score > 0.9
    )


@pytest.mark.parametrize(
    ("verdicts", "score"), [([], 0.5), ([(1, 0)], 1 / 3), ([(1, 1), (2, 1)], 0.75)]
)
def test_score_falls_back_to_class_prior_without_shared_terms(spark, verdicts, score):
    docs_df = make_docs_df(spark, [(1, None), (2, "w1")])
    model = ToxicityModel.fit(docs_df, make_labels_df(spark, verdicts))
    assert [
        row["toxicity"] for row in to_records(model.score(docs_df))
    ] == pytest.approx([score, score])
    assert to_sorted_tuples(model.score(make_docs_df(spark, []))) == []


def test_held_out_accuracy_on_stored_documents(spark, data_dir, documents):
    rows = to_records(toxicity_scores(spark, data_dir))
    labels_df = read_table(spark, data_dir, "labels")
    assert len(rows) == documents.count()
    assert all(
        row["held_out"] == (crc32(str(row["doc_id"]).encode()) % 3 == 1) for row in rows
    )
    label_by_id = dict(to_sorted_tuples(labels_df, "doc_id", "toxic"))
    held_out_rows = [
        row | {"toxic": label_by_id[row["doc_id"]]}
        for row in rows
        if row["held_out"] and row["doc_id"] in label_by_id
    ]
    assert (
        by_hand.roc_auc([(row["score"], row["toxic"]) for row in held_out_rows]) > 0.9
    )
    assert np.mean([row["predicted"] == row["toxic"] for row in held_out_rows]) > 0.94
    assert not any(row["predicted"] > row["toxic"] for row in held_out_rows)


def test_saved_model_matches_batch_scores_on_stream_and_cannot_be_overwritten(
    spark, tmp_path
):
    terms = hash_terms(pa.array([b"w1 w2 w3"])).values
    parameters = np.random.default_rng(2).standard_normal((3, 4))
    model = ToxicityModel(
        terms, FactorizationMachine(-0.4, parameters[:, 0], parameters[:, 1:])
    )
    model_dir, source_dir, output_dir, checkpoint_dir = (
        str(tmp_path / name) for name in ("model", "source", "output", "restart")
    )
    model.save(spark, model_dir)
    with pytest.raises(FileExistsError):
        model.save(spark, model_dir)

    docs_df = make_docs_df(spark, [(1, "w1 w2"), (2, "W3 w9"), (3, None)])
    docs_df.write.parquet(source_dir)
    scored_df = ToxicityModel.load(spark, model_dir).score(
        spark.readStream.schema(docs_df.schema).parquet(source_dir)
    )
    scored_df.writeStream.trigger(availableNow=True).start(
        output_dir, checkpointLocation=checkpoint_dir
    ).awaitTermination()
    assert_rows_equal(spark.read.parquet(output_dir), model.score(docs_df))


@pytest.mark.parametrize("n_rows", [0, 300])
def test_threshold_report_matches_reference_counts_at_threshold_boundaries(
    spark, n_rows
):
    rng = random.Random(3)
    scores = [
        (n, [n // 3 / 100, math.nextafter((n // 3 + 1) / 100, 0), rng.random()][n % 3])
        for n in range(n_rows)
    ]
    label_by_id = {n: int(rng.random() < score) for n, score in scores[10:]}
    scored_df = spark.createDataFrame(
        [*scores, *scores[:20], (None, 0.5), (11, None)], "doc_id long, toxicity double"
    )
    expected = []
    labeled_scores = [
        (score, label_by_id[n]) for n, score in scores + scores[:20] if n in label_by_id
    ]
    n_toxic = sum(toxic for _, toxic in labeled_scores)
    for threshold in (step / 100 for step in range(101)):
        flagged = [toxic for score, toxic in labeled_scores if score >= threshold]
        precision_recall = (
            sum(flagged) / total if total else None for total in (len(flagged), n_toxic)
        )
        expected.append((threshold, len(flagged), sum(flagged), *precision_recall))
    labels_df = make_labels_df(spark, [*label_by_id.items(), (None, 1), (0, None)])
    assert_rows_equal(
        build_threshold_report(
            scored_df.withColumn("toxic", F.lit("extra")), labels_df
        ),
        expected,
    )
