"""Word-level substring deduplication across documents, using super-k-mer partitioning.

Runs of consecutive windows are shuffled to their minimiser's bucket (see ``minimisers``). There the words are
dictionary-encoded and the windows sorted so that duplicates are adjacent. The comparison is exact, not hash-based.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.arrays import groups, sort_strings
from tillwatch.llm.frames import bucket_bytes, let
from tillwatch.llm.minimisers import (
    SPAN_SCHEMA,
    Corpus,
    WindowPartitioner,
    search_bucket,
    window_positions,
)
from tillwatch.llm.parcels import shuffle_and_apply
from tillwatch.llm.spans import covered_length, elements_outside_spans
from tillwatch.llm.texts import WORD_PATTERN, to_utf8_bytes

NUM_SHARDS = 32


def remove_repeated_windows(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalisation. Duplicates are detected against the
    original input, and repeats within a single document are kept. Adds ``n_words``, ``n_removed``, ``removed_spans``
    (word positions) and ``kept_text`` (the remaining words, joined by single spaces).

    Null text is treated as empty, and long texts are never truncated. Rows that share an id are not deduplicated
    against each other, and each gets its own result. Rows with a null id are excluded from matching.
    """
    corpus = Corpus.of(docs)
    partitioner = WindowPartitioner.plan(corpus, "word", window, NUM_SHARDS)
    find_repeats = partial(_mark_repeated_windows, window=window)
    search = partial(
        search_bucket,
        window=window,
        limit=bucket_bytes(docs.sparkSession),
        find_repeats=find_repeats,
    )
    spans = shuffle_and_apply(
        partitioner.parcels(corpus), partitioner.buckets, search, SPAN_SCHEMA
    )
    return corpus.with_spans(spans, _remove_word_spans)


def _mark_repeated_windows(runs: pa.Table, window: int) -> np.ndarray:
    """Return a mask of the windows that also occur in a document with a smaller id."""
    words = pc.ascii_split_whitespace(
        runs["text"].combine_chunks().view(pa.large_string())
    )
    word_ids = words.flatten().dictionary_encode().indices.to_numpy()
    starts, doc_ids = window_positions(runs, words.offsets.to_numpy()[:-1])
    order, is_group_start = sort_strings(
        word_ids, starts * word_ids.itemsize, window * word_ids.itemsize
    )
    group_starts, group_sizes = groups(is_group_start)
    doc_ids = doc_ids[order]
    is_repeated = np.empty(len(order), bool)
    is_repeated[order] = doc_ids > np.repeat(
        np.minimum.reduceat(doc_ids, group_starts), group_sizes
    )
    return is_repeated


def _remove_word_spans(spans: Column) -> Column:
    return let(
        F.regexp_extract_all(to_utf8_bytes().cast("string"), F.lit(WORD_PATTERN), 0),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            covered_length(spans).alias("n_removed"),
            spans.alias("removed_spans"),
            F.array_join(elements_outside_spans(words, spans), " ").alias("kept_text"),
        ),
    )
