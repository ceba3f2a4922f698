"""Byte-level BPE tokenization, with merges applied by Spark higher-order functions over a literal rank map.

Texts are processed in blocks. Each block is dictionary-encoded into one row holding its distinct words and a list of
word indices per text. Spark encodes each distinct word once and reassembles each text's tokens by index, so texts are
never shuffled and frequent words cause no skew. Words that appear in most blocks are pre-encoded with the same fold
and broadcast as a cache; the choice of cached words does not affect the output.
"""

from __future__ import annotations

import base64
import heapq
import json
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tillwatch.functions.packing import compressed, expanded
from tillwatch.llm.frames import bucket_bytes, let, store
from tillwatch.llm.spans import concat_bytes
from tillwatch.llm.texts import (
    byte_lengths,
    texts_to_ragged,
    iter_text_blocks,
    to_utf8_bytes,
)
from tillwatch.llm.word_split import split_words
from tillwatch.session import ship_package

# The fold is quadratic in word length, so longer words use an equivalent heap-based implementation.
MAX_FOLDED_BYTES = 256

# Limits for the broadcast common-word cache: approximate sample size, number of words and word length.
COMMON_SAMPLE_BYTES = 128 << 20
MAX_COMMON_WORDS = 500_000
MAX_COMMON_WORD_BYTES = 24

# Each part of a word is packed into a long: token id in the low bits, rank of merging with the next part in the high.
_ID_BITS = 32
_NO_MERGE = ((1 << 31) - 1) << _ID_BITS
_SHARD_BITS = 7

_TOKENS_TYPE = pa.list_(pa.int32())
_WORDS_SCHEMA = "unmerged array<array<long>>, merged array<array<int>>"


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token bytes to merge ranks, which also serve as token ids."""

    ranks: dict[bytes, int]

    def __post_init__(self) -> None:
        if any(bytes([value]) not in self.ranks for value in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each single byte."
            )

    @classmethod
    def read(cls, path: str | Path) -> Vocabulary:
        """Load a ``.tiktoken`` file, in which each line holds a base64-encoded token and its rank."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    @property
    def n_maps(self) -> int:
        """The number of rank map shards: the smallest power of two greater than every token id."""
        return 1 << max(self.ranks.values()).bit_length()

    @cached_property
    def whole_words(self) -> pa.Table:
        """A lookup table of words that exactly match a token. An exact match takes precedence over merging."""
        tokens = pa.array([[rank] for rank in self.ranks.values()], _TOKENS_TYPE)
        return pa.table(
            {"word": pa.array(list(self.ranks), pa.binary()), "tokens": tokens}
        )

    @cached_property
    def merges(self) -> np.ndarray:
        """A ``(left_id, right_id, rank)`` row for each token reachable by merging.

        Bytes that end up in one token merge just as they would in isolation, so only one pair can produce each token.
        """
        candidates = (
            (*_merge_by_heap(piece, self.ranks, fewest=2), rank)
            for piece, rank in self.ranks.items()
        )
        return np.array([merge for merge in candidates if len(merge) == 3], np.int64)

    def never_joined(self) -> np.ndarray | None:
        """Return a mask of byte pairs that occur in no token. Splitting there leaves far fewer distinct words.

        Returns None if any token is unreachable by merging, since a word fragment could then be mistaken for a
        whole-word match of that token.
        """
        split_mask = np.ones(1 << 16, bool)
        split_mask[
            [
                first | second << 8
                for piece in self.ranks
                for first, second in pairwise(piece)
            ]
        ] = False
        return split_mask if len(self.merges) + 256 == len(self.ranks) else None

    def rank_map(self) -> Column:
        """Build a literal lookup from each mergeable pair to its packed part (merge rank and left token id).

        Spark map lookups are linear scans, so the lookup is sharded into an array of small maps. The shard index is
        derived from both token ids in such a way that the left id is a unique key within a shard.
        """
        shards = [[] for _ in range(self.n_maps)]
        for left, right, rank in self.merges.tolist():
            shards[(left << _SHARD_BITS ^ right) % len(shards)].append(
                rank << _ID_BITS | left
            )
        parts = _literal(shards, "array<array<long>>")
        return F.transform(
            parts,
            lambda shard: F.map_from_arrays(
                F.transform(shard, _extract_token_id), shard
            ),
        )

    def pieces(self) -> Column:
        """Build a literal array of token bytes, indexed by token id."""
        pieces = [None] * (max(self.ranks.values()) + 1)
        for piece, rank in self.ranks.items():
            pieces[rank] = _base64(piece)
        return _literal(pieces, "array<binary>")


def encode(
    docs: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Tokenize each document, returning the ``keep`` columns and ``token_ids``. No special tokens are added.

    Null or empty texts produce no tokens. Texts and words are never truncated. Invalid UTF-8 is treated as U+FFFD.
    Rows are encoded independently, so null and duplicate ids pass through unchanged.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.struct(*keep).alias("kept"), to_utf8_bytes().alias("text"))
    max_bytes = bucket_bytes(spark)
    word_tokens = _word_tokens(vocabulary)
    split_mask = vocabulary.never_joined()
    lookups_bc = spark.sparkContext.broadcast(
        (
            vocabulary,
            _build_common_word_cache(texts.select("text"), vocabulary, word_tokens),
        )
    )

    def index_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, word_cache = lookups_bc.value
        for block in iter_text_blocks(batches, max_bytes):
            words, word_indices = split_words(block["text"], split_mask)
            prepared = _prepared(words, vocabulary, *map(expanded, word_cache))
            # The fold fills the executor's JVM heap, so the Python worker must return unused memory to the OS.
            pa.default_memory_pool().release_unused()
            yield _to_single_row_batch(
                **prepared, texts=word_indices, kept=block["kept"].combine_chunks()
            )

    block_schema = StructType.fromDDL(f"{_WORDS_SCHEMA}, texts array<array<int>>")
    blocks = texts.mapInArrow(
        index_words, block_schema.add("kept", ArrayType(texts.schema["kept"].dataType))
    )
    encoded = let(
        word_tokens,
        lambda tokens: F.zip_with(
            "kept",
            "texts",
            lambda passthrough, word_indices: F.struct(
                passthrough.alias("kept"),
                F.flatten(F.transform(word_indices, lambda i: tokens[i])).alias(
                    "token_ids"
                ),
            ),
        ),
    )
    passthrough_columns = (
        F.col("kept")[name].alias(name) for name in keep if name != "token_ids"
    )
    return blocks.select(F.inline(encoded)).select(*passthrough_columns, "token_ids")


def decode(token_ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode token ids to bytes. Returns null if the array is null or contains a null or unknown id."""
    pieces_by_id = vocabulary.pieces()
    return let(
        F.transform(token_ids, lambda token_id: F.get(pieces_by_id, token_id)),
        lambda pieces: F.when(
            ~F.exists(pieces, lambda piece: piece.isNull()), concat_bytes(pieces)
        ),
    )


def _build_common_word_cache(
    texts: DataFrame, vocabulary: Vocabulary, word_tokens: Column
) -> list[bytes]:
    """Pre-encode the words found in the most sampled blocks, as compressed tables that only tasks decompress."""
    spark = texts.sparkSession
    split_mask = vocabulary.never_joined()
    max_bytes = bucket_bytes(spark)
    total_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 1
    sample = texts.sample(min(1.0, COMMON_SAMPLE_BYTES / total_bytes), seed=0)

    def extract_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, max_bytes):
            yield pa.record_batch({"word": split_words(block["text"], split_mask)[0]})

    def prepare_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _to_single_row_batch(
                **_prepared(batch["word"], vocabulary), word=batch["word"]
            )
            for batch in batches
        )

    def compress_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.table(
                {
                    "word": batch["word"].flatten(),
                    "tokens": batch["tokens"].flatten().cast(_TOKENS_TYPE),
                }
            )
            yield pa.record_batch({"content": [compressed(table)]})

    words = sample.mapInArrow(extract_words, "word binary").filter(
        F.length("word") <= MAX_COMMON_WORD_BYTES
    )
    common_words = (
        words.groupBy("word")
        .count()
        .orderBy(F.desc("count"), "word")
        .limit(MAX_COMMON_WORDS)
    )
    partitioned = common_words.select("word").repartition(
        spark.sparkContext.defaultParallelism, "word"
    )
    prepared = partitioned.sortWithinPartitions("word").mapInArrow(
        prepare_words, f"{_WORDS_SCHEMA}, word array<binary>"
    )
    # The driver re-renders the query plan after every shuffle, so finish the shuffles before adding the rank map, which
    # is a megabyte of plan text. Materializing also separates the two Python steps. In a single task they would start a
    # second worker per core, which the executor keeps alive along with all the memory it allocates in later jobs.
    materialized = store(prepared, "common-words")
    cache_df = materialized.select("word", word_tokens.alias("tokens")).mapInArrow(
        compress_batches, "content binary"
    )
    return [content for (content,) in cache_df.collect()]


def _word_tokens(vocabulary: Vocabulary) -> Column:
    """Build an expression for the token ids of each word in a row of ``_prepared`` output."""

    def encode_words(ranks: Column) -> Column:
        return F.zip_with(
            "merged",
            "unmerged",
            lambda cached, word: F.coalesce(
                cached, _fold_merges(word, ranks, vocabulary.n_maps)
            ),
        )

    return let(vocabulary.rank_map(), encode_words)


def _extract_token_id(part: Column) -> Column:
    return part.bitwiseAND((1 << _ID_BITS) - 1)


def _fold_merges(word: Column, ranks: Column, n_shards: int) -> Column:
    """Apply BPE to a word's byte ids, repeatedly merging the lowest-ranked adjacent pair (leftmost on ties).

    The minimum packed part identifies the next merge, and each merge changes the ranks of only two parts. A leading
    null sentinel gives every part a predecessor. It is dropped once no merges remain, which short-circuits the
    remaining iterations.
    """

    def lookup_part(token: Column, next_token: Column) -> Column:
        shard = ranks[
            F.shiftleft(token, _SHARD_BITS)
            .bitwiseXOR(next_token)
            .bitwiseAND(n_shards - 1)
        ]
        return F.coalesce(shard[token], token.bitwiseOR(_NO_MERGE))

    def merge_at(parts: Column, right: Column) -> Column:
        best = parts[right - 1]
        merged = F.shiftright(best, _ID_BITS)
        updated = F.array(
            lookup_part(_extract_token_id(parts[right - 2]), merged),
            lookup_part(merged, _extract_token_id(F.get(parts, right + 1))),
        )
        segments = F.array(
            F.slice(parts, 1, right - 2),
            updated,
            F.slice(parts, right + 2, MAX_FOLDED_BYTES),
        )
        return F.when(best < _NO_MERGE, F.flatten(segments)).otherwise(
            F.slice(parts, 2, MAX_FOLDED_BYTES)
        )

    def merge_best_pair(parts: Column, _: Column) -> Column:
        # array_position is 1-based, so the left part's position is the right part's 0-based index.
        merged = let(
            F.array_position(parts, F.array_min(parts)).cast("int"),
            lambda right: merge_at(parts, right),
        )
        return F.when(parts[0].isNull(), merged).otherwise(parts)

    def to_token_ids(parts: Column) -> Column:
        return F.transform(parts, lambda part: _extract_token_id(part).cast("int"))

    byte_parts = F.transform(
        word, lambda token, i: lookup_part(token, F.get(word, i + 1))
    )
    initial_parts = F.flatten(F.array(F.array(F.lit(None).cast("long")), byte_parts))
    return F.aggregate(word, initial_parts, merge_best_pair, to_token_ids)


def _merge_by_heap(word: bytes, ranks: dict[bytes, int], fewest: int = 1) -> list[int]:
    """Apply the same merges as ``_fold_merges`` in O(n log n), stopping early if only ``fewest`` tokens remain."""
    end_by_start = {start: start + 1 for start in range(len(word))}
    start_by_end = {end: start for start, end in end_by_start.items()}
    heap: list[tuple[int, int, int, int]] = []

    def push_candidate(boundary: int) -> None:
        if boundary in start_by_end and boundary in end_by_start:
            start = start_by_end[boundary]
            end = end_by_start[boundary]
            if (rank := ranks.get(word[start:end])) is not None:
                heapq.heappush(heap, (rank, start, boundary, end))

    for boundary in range(1, len(word)):
        push_candidate(boundary)
    while heap and len(end_by_start) > fewest:
        _, start, boundary, end = heapq.heappop(heap)
        if start_by_end.get(boundary) == start and end_by_start.get(boundary) == end:
            del start_by_end[boundary], end_by_start[boundary]
            start_by_end[end], end_by_start[start] = start, end
            push_candidate(start)
            push_candidate(end)
    return [ranks[word[start:end]] for start, end in end_by_start.items()]


def _prepared(
    words: pa.Array, vocabulary: Vocabulary, *cache_tables: pa.Table
) -> dict[str, pa.Array]:
    """Return ``merged`` token ids for single-token, overlong or cached words, and ``unmerged`` byte ids for others."""
    ranks = vocabulary.ranks
    long_words = words.filter(byte_lengths(words) > MAX_FOLDED_BYTES)
    tokens = pa.array(
        [_merge_by_heap(word, ranks) for word in long_words.to_pylist()], _TOKENS_TYPE
    )
    lookup = pa.concat_tables(
        [
            vocabulary.whole_words,
            pa.table({"word": long_words, "tokens": tokens}),
            *cache_tables,
        ]
    )
    lookup = lookup.filter(pc.is_in(lookup["word"], value_set=words))
    merged = (
        lookup["tokens"]
        .take(pc.index_in(words, value_set=lookup["word"].combine_chunks()))
        .combine_chunks()
    )

    unmerged = texts_to_ragged(pc.if_else(merged.is_null(), words, b""))
    byte_ids = np.array([ranks[bytes([value])] for value in range(256)])
    return {
        "unmerged": pa.ListArray.from_arrays(
            unmerged.offsets, byte_ids[unmerged.values]
        ),
        "merged": merged,
    }


def _to_single_row_batch(**columns: pa.Array) -> pa.RecordBatch:
    return pa.record_batch(
        {
            name: pa.ListArray.from_arrays([0, len(items)], items)
            for name, items in columns.items()
        }
    )


def _base64(piece: bytes) -> str:
    return base64.b64encode(piece).decode()


def _literal(value: list, data_type: str) -> Column:
    """Build an array literal that Spark constant-folds; ``lit`` would create one expression per element."""
    return F.from_json(F.lit(json.dumps(value, separators=(",", ":"))), data_type)
