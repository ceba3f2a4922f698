"""Vectorised text processing on flat arrays, which avoids per-word and per-character Python loops in tasks."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwatch.llm.arrays import (
    mark_group_starts,
    groups,
    hash_ranges,
    lengths_to_offsets,
    chunk_by_size,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE_BYTE = ord(" ")

# Bytes of text per slice, small enough for the derived arrays to fit in the CPU cache.
SLICE_BYTES = 256 << 10

# All letters and digits are in the first four Unicode planes.
_NUM_CODE_POINTS = 4 << 16


def to_utf8_bytes(column: str = "text") -> Column:
    """Return a text column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def byte_lengths(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the length of each text in bytes."""
    return pc.binary_length(texts).to_numpy().astype(np.int64)


def iter_text_slices(
    texts: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield slices of whole texts of about ``limit`` bytes. A fixed per-text overhead makes empty texts count too."""
    return chunk_by_size(byte_lengths(texts) + 16, limit)


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.Table]:
    """Rebatch a task's rows into tables of about ``limit`` bytes."""
    buffered, buffered_bytes = [], 0
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"], min(limit, SLICE_BYTES)):
            buffered.append(batch[row_slice])
            buffered_bytes += buffered[-1].nbytes
            if buffered_bytes >= limit:
                yield pa.Table.from_batches(buffered)
                buffered, buffered_bytes = [], 0
    if buffered:
        yield pa.Table.from_batches(buffered)


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length sequences stored contiguously: sequence ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        return self.offsets[:-1]

    @property
    def ends(self) -> np.ndarray:
        return self.offsets[1:]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]


def texts_to_ragged(texts: pa.Array | pa.ChunkedArray) -> RaggedArray:
    """Convert Arrow texts to a ragged array of bytes. The input must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.chunk(0) if texts.num_chunks == 1 else texts.combine_chunks()
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return RaggedArray(
        np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]
    )


def lists_to_ragged(lists: pa.ChunkedArray) -> RaggedArray:
    """Convert numeric Arrow lists to a ragged array. The input must not contain nulls."""
    combined = lists.combine_chunks()
    return RaggedArray(
        combined.flatten().to_numpy(),
        lengths_to_offsets(combined.value_lengths().to_numpy()),
    )


def to_arrow_texts(
    data: np.ndarray | pa.Buffer | bytes, lengths: np.ndarray
) -> pa.Array:
    """Build an Arrow binary array from concatenated bytes and the length of each text."""
    buffers = [None, pa.py_buffer(lengths_to_offsets(lengths)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)


def extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Extract byte ranges, which may overlap, into an Arrow binary array."""
    return to_arrow_texts(
        pa.LargeListViewArray.from_arrays(starts, lengths, data).flatten().to_numpy(),
        lengths,
    )


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes, which separate words."""
    return (data == SPACE_BYTE) | ((data >= 0x09) & (data <= 0x0D))


@dataclass(frozen=True)
class Tokens:
    """A tokenized batch of texts: the token hashes grouped by text, and the byte range of each token."""

    hashes: RaggedArray
    starts: np.ndarray
    lengths: np.ndarray


def tokens(texts: RaggedArray, byte_classes: np.ndarray) -> Tokens:
    """Tokenize texts into maximal runs of bytes of the same class. Class 0 marks separators, which are dropped."""
    is_run_start = mark_group_starts(byte_classes)
    is_run_start[texts.starts[texts.lengths > 0]] = True
    starts, lengths = groups(is_run_start)
    token_indices = np.flatnonzero(byte_classes[starts])
    starts = starts[token_indices]
    lengths = lengths[token_indices]
    hashes = hash_ranges(texts.values, starts, lengths)
    return Tokens(
        RaggedArray(hashes, np.searchsorted(starts, texts.offsets)), starts, lengths
    )


def tokenize_words(texts: RaggedArray) -> Tokens:
    """Split texts on ASCII whitespace, which is equivalent to matching ``WORD_PATTERN``."""
    return tokens(texts, ~is_whitespace(texts.values))


@cache
def _build_case_folding_table(categories: str) -> np.ndarray:
    characters = map(chr, range(_NUM_CODE_POINTS))
    folded = (
        (
            ord(char.lower()[0])
            if unicodedata.category(char)[0] in categories
            else SPACE_BYTE
        )
        for char in characters
    )
    return np.fromiter(folded, np.uint32)


def normalize_code_points(
    texts: pa.Array | pa.ChunkedArray, categories: str
) -> RaggedArray:
    """Return each text's lowercased code points, collapsing each run outside the Unicode ``categories`` to one space.

    Every result starts and ends with a space, so a text with no characters in ``categories`` becomes a single space.
    """
    padded = [f" {text.decode(errors='replace')} " for text in texts.to_pylist()]
    offsets = lengths_to_offsets(np.fromiter(map(len, padded), np.int64))
    code_points = _build_case_folding_table(categories).take(
        np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32), mode="clip"
    )
    is_space = code_points == SPACE_BYTE
    is_extra_space = is_space & np.roll(is_space, 1)
    is_extra_space[offsets[:-1]] = False
    return RaggedArray(
        code_points[~is_extra_space],
        offsets - np.searchsorted(np.flatnonzero(is_extra_space), offsets),
    )
