"""Toxicity scoring with a factorization machine over hashed terms.

In addition to per-term weights, the model learns pairwise interactions, such as an insult combined with the name of
a group, where either term alone is harmless. Training uses iterative parameter mixing (McDonald, Hall and Mann, 2010):
in each round, tasks train on bounded-size shards from the same initial parameters, and Spark averages them per term.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwatch.llm.arrays import (
    mark_group_starts,
    hash_ranges,
    search_sorted_keys,
    lengths_to_offsets,
)
from tillwatch.llm.factorization import FactorizationMachine
from tillwatch.llm.frames import store
from tillwatch.llm.saved import load_arrays, save_arrays
from tillwatch.llm.texts import (
    SPACE_BYTE,
    RaggedArray,
    lists_to_ragged,
    normalize_code_points,
    iter_text_slices,
    to_utf8_bytes,
)
from tillwatch.session import ship_package

_HASH_BITS = 40
_STEM_LENGTH = 5

# Scripts from this code point upward may be written without spaces, so character bigrams are also used as terms.
_FIRST_UNSPACED_CODE_POINT = 0x2E80

_ENTRIES_PER_SHARD = 1 << 20

# With many neutral terms, some reach this likelihood-ratio statistic by chance, so their updates are heavily damped.
_SIGNIFICANCE_THRESHOLD = 10
_MIN_UPDATE_SCALE = 0.002


@dataclass(frozen=True)
class Training:
    """Training hyperparameters.

    Training uses a uniform sample of at most ``max_rows`` labels, which is broadcast. The vocabulary has at most
    ``max_terms`` terms: half are the most frequent, which may matter only in interactions, and the rest are the most
    predictive on their own. Each of the ``rounds`` iterates over a shard until ``min_steps`` steps have been taken.
    """

    max_rows: int = 50_000
    max_terms: int = 32_768
    n_factors: int = 8
    rounds: int = 3
    min_steps: int = 100
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.max_rows, self.max_terms // 2, self.rounds, self.min_steps) < 1
            or self.n_factors < 0
        ):
            raise ValueError(
                "Training needs a row, two terms, a round and a step at least."
            )


@dataclass(frozen=True)
class ToxicityModel:
    """A sorted vocabulary of term hashes and a factorization machine whose features are indexed in that order."""

    terms: np.ndarray
    machine: FactorizationMachine

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, training: Training = Training()
    ) -> ToxicityModel:
        """Train on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``), using only text as input.

        Rows with a null id or any other label are skipped, and an id with both labels is treated as toxic. Examples
        are deduplicated by term set and label. A null or empty text has no terms. With no training examples, every
        text scores 0.5.
        """
        ship_package(docs.sparkSession)
        examples = _build_training_examples(docs, labels, training)
        n, n_toxic, n_entries = examples.selectExpr(
            "count(*)", "count_if(toxic)", "sum(size(terms))"
        ).first()
        terms, update_scales = _select_vocabulary(
            examples, n, n_toxic, training.max_terms
        )
        prior_log_odds = math.log((n_toxic + 1) / (n - n_toxic + 1))
        machine = FactorizationMachine.untrained(
            len(terms), training.n_factors, prior_log_odds, training.seed
        )
        if len(terms):
            shards = _pack_shards(
                examples, terms, math.ceil(n_entries / _ENTRIES_PER_SHARD)
            )
            for i in range(training.rounds):
                machine = _run_parameter_mixing_round(
                    shards,
                    machine,
                    update_scales,
                    training.min_steps,
                    training.seed + i,
                )
        return cls(terms, machine)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ToxicityModel:
        """Load a saved model from ``folder``."""
        arrays = load_arrays(spark, folder, "toxicity")
        return cls(arrays.pop("terms"), FactorizationMachine(**arrays))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a new folder. Terms are stored as hashes, so no raw text is written."""
        save_arrays(spark, folder, "toxicity", terms=self.terms, **asdict(self.machine))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``toxicity`` score in [0, 1], computed from each row's full text only and without a shuffle.

        Identical texts get identical scores. Null, empty and fully out-of-vocabulary texts get the bias-only score.
        """
        ship_package(docs.sparkSession)
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            model = broadcast_model.value
            scores = np.empty(len(texts))
            for chunk in iter_text_slices(texts):
                scores[chunk] = model.machine.probabilities(
                    _to_term_indices(hash_terms(texts[chunk]), model.terms)
                )
            return pa.array(scores)

        return docs.withColumn("toxicity", toxicity(to_utf8_bytes()))


def build_threshold_report(scored_df: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute precision and recall on the labelled rows for each ``threshold`` in steps of 0.01. Use held-out labels.

    Returns ``n_flagged`` (rows with ``toxicity`` at or above the threshold), ``n_caught`` (true positives),
    ``precision`` and ``recall``. A ratio with a zero denominator is null. Labels are handled as in training, and rows
    without a score are skipped. Duplicate rows each count. The single-partition window sees only 101 aggregated rows.
    """
    scores = (
        scored_df.select(F.col("doc_id").cast("long"), "toxicity")
        .dropna()
        .join(_aggregate_labels(labels), "doc_id")
    )
    # Multiplying by 100 can round across a bin boundary, so compare against the threshold itself to pick the bin.
    nearest = F.round(F.col("toxicity") * 100).cast("long")
    step = nearest - (F.col("toxicity") < nearest / 100).cast("long")
    binned = scores.select(step.alias("step"), "toxic").union(
        scored_df.sparkSession.range(101).selectExpr("id", "NULL")
    )
    counts = binned.groupBy("step").agg(
        F.count("toxic").alias("n"), F.count_if("toxic").alias("n_toxic")
    )
    desc_window = Window.orderBy(F.desc("step"))
    n_toxic = F.sum("n_toxic").over(
        desc_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    n_flagged = F.sum("n").over(desc_window)
    n_true_positives = F.sum("n_toxic").over(desc_window)
    return counts.select(
        (F.col("step") / 100).alias("threshold"),
        n_flagged.alias("n_flagged"),
        n_true_positives.alias("n_caught"),
        F.try_divide(n_true_positives, n_flagged).alias("precision"),
        F.try_divide(n_true_positives, n_toxic).alias("recall"),
    )


def hash_terms(texts: pa.Array) -> RaggedArray:
    """Hash each text's distinct lowercased terms: words, stems (to match unseen forms) and unspaced-script bigrams."""
    normalized = normalize_code_points(texts, "LMN")
    spaces = np.flatnonzero(normalized.values == SPACE_BYTE)
    lengths = np.diff(spaces) - 1
    word_starts = spaces[:-1][lengths > 0] + 1
    lengths = lengths[lengths > 0]
    stem_starts = word_starts[lengths > _STEM_LENGTH]
    bigram_starts = np.flatnonzero(
        np.minimum(normalized.values[:-1], normalized.values[1:])
        >= _FIRST_UNSPACED_CODE_POINT
    )
    starts = np.concatenate([word_starts, stem_starts, bigram_starts])
    lengths = np.concatenate(
        [
            lengths,
            np.full(len(stem_starts), _STEM_LENGTH),
            np.full(len(bigram_starts), 2),
        ]
    )

    hashes = hash_ranges(normalized.values.view(np.uint8), 4 * starts, 4 * lengths) >> (
        64 - _HASH_BITS
    )
    text_indices = np.searchsorted(normalized.ends, starts, side="right")
    keys = np.sort(text_indices << _HASH_BITS | hashes.astype(np.int64))
    text_indices, terms = np.divmod(keys[mark_group_starts(keys)], 1 << _HASH_BITS)
    return RaggedArray(terms, np.searchsorted(text_indices, np.arange(len(texts) + 1)))


def _to_term_indices(hashes: RaggedArray, terms: np.ndarray) -> RaggedArray:
    """Map term hashes to vocabulary indices, dropping out-of-vocabulary terms."""
    indices, is_known = search_sorted_keys(terms, hashes.values)
    return RaggedArray(
        indices[is_known].astype(np.min_scalar_type(len(terms))),
        lengths_to_offsets(is_known)[hashes.offsets],
    )


def _aggregate_labels(labels: DataFrame) -> DataFrame:
    valid = (
        labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("double"))
        .dropna()
        .filter("toxic IN (0, 1)")
    )
    return valid.groupBy("doc_id").agg(F.expr("max(toxic) = 1 AS toxic"))


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, training: Training
) -> DataFrame:
    """Sample, deduplicate and materialize the labelled texts as ``terms``, ``toxic`` and a ``fingerprint`` of both."""
    doc_labels = _aggregate_labels(labels)
    candidates = doc_labels.filter(
        F.pmod(F.xxhash64("doc_id"), max(doc_labels.count(), 1)) < training.max_rows
    )
    sample = F.broadcast(
        candidates.orderBy(F.hash("doc_id"), "doc_id").limit(training.max_rows)
    )

    def extract_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[chunk]
            for batch in batches
            for chunk in iter_text_slices(batch["text"])
        ):
            term_hashes = hash_terms(rows["text"])
            terms = pa.ListArray.from_arrays(term_hashes.offsets, term_hashes.values)
            yield pa.record_batch({"terms": terms, "toxic": rows["toxic"]})

    labelled = docs.select(
        F.col("doc_id").cast("long"), to_utf8_bytes().alias("text")
    ).join(sample, "doc_id")
    examples = labelled.mapInArrow(
        extract_terms, "terms array<long>, toxic boolean"
    ).distinct()
    return store(
        examples.withColumn("fingerprint", F.xxhash64("terms", "toxic")),
        "toxicity-examples",
    )


def _select_vocabulary(
    examples: DataFrame, n: int, n_toxic: int, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vocabulary's term hashes and a scale factor for each term's weight updates.

    The scale grows with the term's log odds ratio, shrunk according to its statistical significance. Otherwise the
    many neutral terms in a long text would absorb weight that belongs to its few abusive terms.
    """
    counts = examples.select(F.explode("terms").alias("term"), "toxic").groupBy("term")
    counts = counts.agg(
        F.count("*").alias("n"), F.count_if("toxic").alias("n_toxic")
    ).filter("n > 1")
    prior = (n_toxic + 1) / (n + 2)
    toxic = F.col("n_toxic") + prior
    clean = F.col("n") - F.col("n_toxic") + 1 - prior
    log_odds_ratio = F.log(toxic / prior) - F.log(clean / (1 - prior))
    g_stat = 2 * (
        toxic * F.log(toxic / prior)
        + clean * F.log(clean / (1 - prior))
        - (F.col("n") + 1) * F.log1p("n")
    )
    evidence = (
        F.abs(log_odds_ratio) * (g_stat / (g_stat + _SIGNIFICANCE_THRESHOLD)) ** 4
    )
    terms = store(
        counts.select("term", "n", evidence.alias("evidence")), "toxicity-terms"
    )
    frequent, predictive = (
        terms.orderBy(F.desc(metric), "term").limit(limit // 2)
        for metric in ("n", "evidence")
    )
    vocabulary = frequent.union(predictive).toArrow()
    hashes, first_indices = np.unique(vocabulary["term"].to_numpy(), return_index=True)
    return hashes, _MIN_UPDATE_SCALE + vocabulary["evidence"].to_numpy()[first_indices]


def _pack_shards(examples: DataFrame, terms: np.ndarray, n_shards: int) -> DataFrame:
    """Partition examples by fingerprint and serialize each shard into one row, so training never reshuffles them."""

    def serialize_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("fingerprint")
        term_indices = _to_term_indices(lists_to_ragged(shard["terms"]), terms)
        return pa.table(
            {"shard": [pickle.dumps((term_indices, shard["toxic"].to_numpy()))]}
        )

    sharded = examples.withColumn("number", F.pmod("fingerprint", n_shards).cast("int"))
    packed = (
        sharded.repartitionById(n_shards, "number")
        .groupBy("number")
        .applyInArrow(serialize_shard, "shard binary")
    )
    return store(packed, "toxicity-shards")


def _run_parameter_mixing_round(
    shards: DataFrame,
    machine: FactorizationMachine,
    update_scales: np.ndarray,
    min_steps: int,
    seed: int,
) -> FactorizationMachine:
    """Train on each shard and average the parameters, weighting shards per term by their examples that contain it."""
    param_cols = [f"parameter_{i}" for i in range(1 + machine.factors.shape[1])]

    def train_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["shard"]):
            term_indices, labels = pickle.loads(shard.as_py())
            trained = machine.trained(
                term_indices, labels, update_scales, min_steps, seed
            )
            seen_terms, counts = np.unique(term_indices.values, return_counts=True)
            # Encode the bias as the weight of sentinel term -1.
            bias = np.eye(1, len(param_cols)) * trained.bias
            parameters = np.vstack(
                [bias, np.column_stack([trained.weights, trained.factors])[seen_terms]]
            )
            columns = (
                np.append(-1, seen_terms),
                np.append(len(labels), counts),
                *parameters.T,
            )
            yield pa.record_batch(list(columns), names=["term", "n", *param_cols])

    shard_params = shards.mapInArrow(
        train_shards,
        ", ".join(["term long", "n long", *(f"{name} double" for name in param_cols)]),
    )
    # Cast to single precision to mask rounding differences caused by the order in which shards are summed.
    means = shard_params.groupBy("term").agg(
        *(F.expr(f"float(sum(n * {name}) / sum(n)) AS {name}") for name in param_cols)
    )
    table = means.toArrow().sort_by("term")
    parameters = np.column_stack(
        [table[name].to_numpy() for name in param_cols]
    ).astype(float)
    return FactorizationMachine(
        parameters[0, 0], parameters[1:, 0].copy(), parameters[1:, 1:].copy()
    )
