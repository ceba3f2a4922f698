"""Benchmark decontamination: flag documents that contain benchmark text, including partial and fuzzy matches."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.arrays import expand_ranges, lengths_to_offsets, segment_ids
from tillwatch.llm.frames import join_lookup, hint_large_side, store
from tillwatch.llm.qgram_search import PassageIndex, longest_safe_q
from tillwatch.llm.texts import (
    RaggedArray,
    byte_lengths,
    normalize_code_points,
    iter_text_slices,
    to_utf8_bytes,
)
from tillwatch.session import ship_package
from tillwatch.sources.inputs import empty_dataframe

# Total passage characters searched per scan. This keeps each broadcast index under 100 MB.
MAX_INDEX_CHARACTERS = 2_000_000

_ALPHANUMERIC_CATEGORIES = "LMN"
_MATCH_COLUMNS = {
    "doc_id": "long",
    "variant": "long",
    "passage": "string",
    "edits": "long",
    "is_proof": "boolean",
}


@dataclass(frozen=True)
class ContaminationRule:
    """Criteria for matching a document against a benchmark item.

    Both texts are lowercased, with non-alphanumeric runs collapsed to one space. Each item is split into passages of
    ``passage_chars`` to twice that many characters, with 50% overlap; a shorter item is a single passage. An item
    matches if any passage occurs with at most ``max_edit_rate`` edits per character. An item that occurs in full within
    that rate always has such a passage. Passages too short for the q-gram lemma to hold at ``q`` use a smaller q.

    Items under ``min_bytes`` of UTF-8 can occur by chance. They must match exactly, and count only as weak evidence
    unless they make up the entire document.
    """

    max_edit_rate: float = 0.1
    q: int = 8
    passage_chars: int = 100
    min_bytes: int = 20

    def __post_init__(self) -> None:
        if not (
            1 <= self.q <= self.min_bytes <= self.passage_chars <= 4096
            and 0 <= self.max_edit_rate * self.q < 1
        ):
            raise ValueError(
                "Need 1 <= q <= min_bytes <= passage_chars <= 4096, and under one edit in q characters."
            )

    def passages(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Split each benchmark item into normalized, overlapping passages."""
        for items in (
            batch[rows] for batch in batches for rows in iter_text_slices(batch["text"])
        ):
            normalized = normalize_code_points(items["text"], _ALPHANUMERIC_CATEGORIES)
            lengths = normalized.lengths - 2
            n_strides = 2 * np.maximum(lengths // self.passage_chars, 1)
            counts = np.where(lengths > 0, n_strides - 1, 0)
            item_idx, stride_idx = segment_ids(counts), expand_ranges(
                np.zeros_like(counts), counts
            )
            starts, ends = (
                normalized.starts[item_idx]
                + 1
                + i * lengths[item_idx] // n_strides[item_idx]
                for i in (stride_idx, stride_idx + 2)
            )
            text = normalized.values.tobytes().decode("utf-32-le")
            passages = pa.array(
                [text[start:end] for start, end in zip(starts, ends)], pa.string()
            )
            yield pa.record_batch(
                {"item_id": items["item_id"].take(item_idx), "passage": passages}
            )

    def indexes(self, passages: pa.Array) -> list[tuple[PassageIndex, pa.Array]]:
        """Group passages by the q-gram size they require and return an ``(index, passages)`` pair per group."""
        lengths = np.array([len(passage) for passage in passages.to_pylist()])
        max_edits = (lengths * self.max_edit_rate + 1e-9).astype(np.int64) * (
            byte_lengths(passages) >= self.min_bytes
        )
        q_values = np.minimum(longest_safe_q(lengths, max_edits), self.q)
        indexes = []
        for q in np.unique(q_values).tolist():
            group = passages.filter(q_values == q)
            code_points = np.frombuffer(
                "".join(group.to_pylist()).encode("utf-32-le"), np.uint32
            )
            ragged = RaggedArray(
                code_points, lengths_to_offsets(lengths[q_values == q])
            )
            indexes.append(
                (PassageIndex.build(ragged, q, max_edits[q_values == q]), group)
            )
        return indexes


def mark_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    index_characters: int = MAX_INDEX_CHARACTERS,
) -> DataFrame:
    """Add ``contaminated``, the sorted matching ``item_ids``, and ``min_edits`` for the closest matching passage.

    Weak matches do not mark a document as contaminated and are reported separately in ``weak_item_ids``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. The search itself does not shuffle documents. A benchmark
    too large for one index is split into shards, with one scan per shard; sharding does not affect the result.

    Null or empty documents and items never match. Texts are never truncated. Rows are processed independently, so null
    and duplicate document ids pass through unchanged. An item with a null id still marks a document as contaminated,
    but is not listed. Duplicate items are listed once.
    """
    spark = docs.sparkSession
    ship_package(spark)
    items = benchmark.select(
        F.col("item_id").cast("long"), to_utf8_bytes().alias("text")
    )
    passages = store(
        items.mapInArrow(rule.passages, "item_id long, passage string"),
        "benchmark-passages",
    )
    distinct_passages = passages.select("passage").distinct()
    n_shards = math.ceil(
        (distinct_passages.agg(F.sum(F.length("passage"))).first()[0] or 0)
        / index_characters
    )

    join_keys = {
        "doc_id": F.col("doc_id").cast("long"),
        "variant": F.xxhash64(to_utf8_bytes()),
    }
    texts = docs.select(
        *(key.alias(name) for name, key in join_keys.items()),
        to_utf8_bytes().alias("text"),
    )
    shard_id = F.pmod(F.hash("passage"), n_shards)
    shard_matches = (
        _find_matches(texts, distinct_passages.filter(shard_id == i), rule)
        for i in range(n_shards)
    )
    matches = reduce(
        DataFrame.union, shard_matches, empty_dataframe(spark, _MATCH_COLUMNS)
    ).join(passages, "passage")
    matches_by_doc = matches.groupBy(*join_keys).agg(
        F.expr("sort_array(collect_set(item_id) FILTER (WHERE is_proof)) AS item_ids"),
        F.expr("min(edits) FILTER (WHERE is_proof) AS min_edits"),
        F.expr(
            "sort_array(collect_set(item_id) FILTER (WHERE NOT is_proof)) AS weak_item_ids"
        ),
    )

    def build_output_fields(match: Column) -> Column:
        return F.struct(
            match["min_edits"].isNotNull().alias("contaminated"),
            F.coalesce(match["item_ids"], F.array()).alias("item_ids"),
            match["min_edits"].alias("min_edits"),
            F.coalesce(match["weak_item_ids"], F.array()).alias("weak_item_ids"),
        )

    return join_lookup(
        docs,
        hint_large_side(store(matches_by_doc, "leaks")),
        join_keys,
        build_output_fields,
    )


def _find_matches(
    texts: DataFrame, shard: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Search the texts for one shard of passages and materialize the matches."""
    passages = shard.toArrow()["passage"].combine_chunks()
    if not len(passages):
        return empty_dataframe(texts.sparkSession, _MATCH_COLUMNS)
    indexes_bc = texts.sparkSession.sparkContext.broadcast(rule.indexes(passages))

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs in (
            batch[rows] for batch in batches for rows in iter_text_slices(batch["text"])
        ):
            normalized = normalize_code_points(docs["text"], _ALPHANUMERIC_CATEGORIES)
            for index, indexed_passages in indexes_bc.value:
                for doc_idx, passage_idx, edits in index.search(normalized):
                    matched = indexed_passages.take(passage_idx)
                    is_whole_doc = (
                        index.passages.lengths[passage_idx]
                        == normalized.lengths[doc_idx] - 2
                    )
                    is_strong = is_whole_doc | (byte_lengths(matched) >= rule.min_bytes)
                    columns = [
                        docs["doc_id"].take(doc_idx),
                        docs["variant"].take(doc_idx),
                        matched,
                        edits,
                        is_strong,
                    ]
                    yield pa.record_batch(columns, names=list(_MATCH_COLUMNS))

    matches = store(
        texts.mapInArrow(
            scan, empty_dataframe(texts.sparkSession, _MATCH_COLUMNS).schema
        ),
        "benchmark-matches",
    )
    indexes_bc.destroy()
    return matches
