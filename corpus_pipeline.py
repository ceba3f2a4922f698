"""Preprocess raw documents into token ids for training: filter by language, deduplicate, decontaminate and tokenize.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory with the labelled documents and
the benchmark. All stages but the last return only the ``documents`` columns. Empty input produces empty output, and
texts are never truncated. Rows are not dropped for having a null ``lang``, ``source`` or ``n_chars``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm.bpe import decode, encode
from tillwatch.llm.decontamination import mark_contaminated
from tillwatch.llm.frames import store
from tillwatch.llm.jaccard_join import drop_near_duplicates
from tillwatch.llm.language_id import identify_languages
from tillwatch.llm.language_model import TrigramLanguageModel
from tillwatch.llm.line_dedup import remove_repeated_lines
from tillwatch.llm.queries import load_default_vocabulary, read_table
from tillwatch.llm.texts import to_utf8_bytes

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Set ``lang`` to the detected language and drop documents not confidently identified as a known language.

    Null and empty texts are dropped. Duplicate rows and rows with a null id are treated like any other row.
    """
    model = TrigramLanguageModel.fit(read_table(spark, sf_dir, "documents"))
    identified_df = identify_languages(docs, model, F.col("text"), F.col("source"))
    return (
        identified_df.filter("accepted")
        .withColumn("lang", F.col("language"))
        .select(*DOCUMENT_COLUMNS)
    )


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen three-line spans and drop documents that become blank as a result.

    ``n_chars`` is recomputed. Null and empty texts, duplicate rows and rows with a null id are kept.
    """
    deduped_df = remove_repeated_lines(docs).filter(
        (F.col("n_removed") == 0) | F.col("kept_text").rlike(r"\S")
    )
    return deduped_df.withColumns(
        {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")}
    ).select(*DOCUMENT_COLUMNS)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles).

    Only one row is kept per id. Null and empty texts and rows with a null id are not clustered and are kept.
    """
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=5, threshold=0.8
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain benchmark text. Rows are checked independently; null and empty texts are kept."""
    marked_df = mark_contaminated(docs, read_table(spark, sf_dir, "benchmark"))
    return marked_df.filter(~F.col("contaminated")).select(*DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``token_ids`` and whether they decode back to its text. Null and empty texts have no tokens."""
    vocabulary = load_default_vocabulary()
    token_ids = F.col("token_ids")
    metadata_cols = ("doc_id", "lang", "source", "n_chars")
    encoded_df = encode(
        docs.withColumn("digest", F.sha2(to_utf8_bytes(), 256)),
        vocabulary,
        keep=(*metadata_cols, "digest"),
    )
    round_trip = F.sha2(decode(token_ids, vocabulary), 256) == F.col("digest")
    return encoded_df.select(
        *metadata_cols,
        F.size(token_ids).cast("long").alias("n_tokens"),
        token_ids,
        round_trip.alias("round_trip"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", cut_repeated_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet for the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
