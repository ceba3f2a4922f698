"""Queries that run the corpus operators on full tables in a data directory. Each takes ``(spark, data_dir)``.

Where the output would duplicate the corpus, a query returns its SHA-256 digest, which is enough to compare two runs.
"""

from __future__ import annotations

import os
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm.bpe import Vocabulary, decode, encode
from tillwatch.llm.decontamination import mark_contaminated
from tillwatch.llm.frames import store
from tillwatch.llm.importance import select_target_docs, resample
from tillwatch.llm.jaccard_join import JaccardJoin
from tillwatch.llm.language_id import identify_languages, identify_page_languages
from tillwatch.llm.language_model import TrigramLanguageModel
from tillwatch.llm.line_dedup import remove_repeated_lines
from tillwatch.llm.neighbours import nearest_neighbours
from tillwatch.llm.substring_dedup import remove_repeated_windows
from tillwatch.llm.suffix_dedup import remove_repeated_bytes
from tillwatch.llm.target_resampling import importance_resample
from tillwatch.llm.toxicity import ToxicityModel
from tillwatch.llm.whitening import WhiteningModel
from tillwatch.sources.inputs import input_path

# Texts scoring at or above this threshold are classified as toxic.
TOXICITY_THRESHOLD = 0.7

# Embedding quantisation parameters: the scale (steps per unit) and the zero point.
GRID_STEPS, GRID_ZERO = 64, 1_000_000


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table from the data directory."""
    return spark.read.parquet(input_path(data_dir, table))


def load_default_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the 50k byte-level BPE vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Vocabulary.read(
        os.path.join(
            tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"
        )
    )


def get_reference_sql(query: str) -> str:
    """Return the reference DuckDB SQL for a query."""
    return (files(__package__) / f"{query}.sql").read_text(encoding="utf-8")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and list those items, to keep test data out of training."""
    flagged_docs = mark_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return flagged_docs.select("doc_id", "contaminated", "item_ids", "min_edits")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of the token ids and the decoded bytes."""
    vocabulary = load_default_vocabulary()
    token_ids = F.col("token_ids")
    return encode(read_table(spark, data_dir, "documents"), vocabulary).select(
        "doc_id",
        F.size(token_ids).cast("long").alias("n_tokens"),
        F.sha2(F.array_join(token_ids.cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2(decode(token_ids, vocabulary), 256).alias("decoded_sha256"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 50 == 0), k=5)


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents into connected components, using Jaccard similarity >= 0.9 on 3-word shingles."""
    return JaccardJoin.of(
        read_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    ).components()


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 50-byte substring that occurs in an earlier document, and return per-document statistics."""
    return remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), min_bytes=50
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def repeated_word_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 13-word window that occurs in an earlier document, and return per-document statistics."""
    deduplicated = remove_repeated_windows(
        read_table(spark, data_dir, "documents"), window=13
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen spans of three or more lines from each document."""
    deduplicated = remove_repeated_lines(read_table(spark, data_dir, "documents"))
    return deduplicated.select("doc_id", "n_lines", "n_removed", "kept_text")


def identified_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every web page (by ``page_id``) and every document (by ``doc_id``).

    Pages provide all language signals. Documents provide only text and source; their labels train the text model.
    """
    docs = read_table(spark, data_dir, "documents")
    model = TrigramLanguageModel.fit(docs)
    prediction_cols = ("language", "confidence", "accepted")
    pages = identify_page_languages(read_table(spark, data_dir, "pages"), model).select(
        "page_id", *prediction_cols
    )
    docs = identify_languages(docs, model, F.col("text"), F.col("source")).select(
        "doc_id", *prediction_cols
    )
    return docs.unionByName(pages, allowMissingColumns=True).select(
        "doc_id", "page_id", *prediction_cols
    )


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each document by its similarity to those labelled high quality, and flag those sampled for training.

    The sampling fraction equals the fraction of high-quality labels, so nothing is sampled if there are none.
    Toxic documents are excluded from the target set, but well-written ones are still sampled: see ``toxicity_scores``.
    """
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    target_docs = select_target_docs(
        docs, labels.filter("quality = 1 AND toxic IS DISTINCT FROM 1")
    )
    sample_fraction = (
        labels.agg(F.avg((F.col("quality") == 1).cast("double"))).first()[0] or 0.0
    )
    sample = resample(docs, target_docs, round(sample_fraction * docs.count()))
    return sample.select("doc_id", "log_weight", "sampling_key", "selected")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 16 whitened components of each quantised embedding, fitted on the ``n`` distinct embeddings.

    ``deviation`` is the exact squared distance from their mean, multiplied by n squared, or null on 64-bit overflow.
    ``explained`` reports each component's explained variance, and ``identity_error`` how far the whitened covariance is
    from the identity. Vectors with an element outside the 64-bit quantisation range are excluded.
    """
    element_expr = f"if(abs(c) < {2**62 // GRID_STEPS}, floor({GRID_STEPS} * double(c)) + {GRID_ZERO}, NULL)"
    quantise_expr = f"transform(embedding, c -> {element_expr}) AS embedding"
    vectors = store(
        read_table(spark, data_dir, "embeddings").selectExpr("vec_id", quantise_expr),
        "quantised",
    )
    distinct_vectors = store(vectors.select("embedding").distinct(), "distinct-vectors")
    whitening = WhiteningModel.fit(distinct_vectors, n_components=16)

    elements = distinct_vectors.filter(whitening.covers()).selectExpr(
        "posexplode(embedding)"
    )
    dimension_sums = F.lit(
        [
            total
            for _, total in sorted(
                elements.groupBy("pos").agg(F.try_sum("col")).collect()
            )
        ]
    )
    n = F.lit(whitening.n).cast("long")
    scaled_diffs = F.zip_with(
        "embedding",
        dimension_sums.cast("array<long>"),
        lambda x, s: F.try_subtract(F.try_multiply(n, x), s),
    )
    deviation = F.aggregate(
        scaled_diffs,
        F.lit(0).cast("long"),
        lambda acc, diff: F.try_add(acc, F.try_multiply(diff, diff)),
    )
    return (
        whitening.apply(vectors.filter(whitening.covers()))
        .select("vec_id", deviation.alias("deviation"), "whitened")
        .select(
            "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")
        )
        .select(
            "vec_id",
            (F.col("place") + 1).alias("component"),
            n.alias("n"),
            "deviation",
            "whitened",
            F.get(
                F.lit(whitening.explained.tolist()).cast("array<double>"), "place"
            ).alias("explained"),
            F.lit(whitening.identity_error(distinct_vectors)).alias("identity_error"),
        )
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. A third of the ids are ``held_out`` from training for model evaluation."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = ToxicityModel.fit(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (F.col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        predicted,
    )


def benchmark_like_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each document by its similarity to the benchmark texts, and rank the 5% that are sampled."""
    sample = importance_resample(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return sample.select("doc_id", "n_features", "weight", "score", "rank")
