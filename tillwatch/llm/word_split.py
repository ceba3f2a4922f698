"""Pre-tokenization: split texts into the words that byte-level BPE encodes independently."""

from __future__ import annotations

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken

from tillwatch.llm.arrays import (
    mark_group_starts,
    groups,
    lengths_to_offsets,
    overlapping_view,
)
from tillwatch.llm.texts import SPACE_BYTE, to_arrow_texts, iter_text_slices

# The pre-tokenization regex of the public 50k byte-level vocabularies, and the contraction suffixes it splits off.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_OTHER, _LETTER, _NUMBER, _BLANK = range(4)


def split_words(
    texts: pa.Array | pa.ChunkedArray, split_mask: np.ndarray | None = None
) -> tuple[pa.Array, pa.Array]:
    """Return the distinct ``SPLIT_PATTERN`` matches in ``texts``, and each text as a list of indices into them.

    Match boundaries depend only on neighbouring characters, so the split is vectorised with no per-word Python loop.
    Matches are also split between any byte pair set in ``split_mask``, indexed by the pair as a little-endian uint16.
    """
    words, counts = zip(
        *(_split_slice(texts[chunk], split_mask) for chunk in iter_text_slices(texts))
    )
    encoded = pa.concat_arrays(words).dictionary_encode()
    word_indices = pa.ListArray.from_arrays(
        lengths_to_offsets(np.concatenate(counts)), encoded.indices
    )
    return encoded.dictionary.cast(pa.binary()), word_indices


@cache
def _build_character_class_table() -> np.ndarray:
    """Map each code point to its character class. Unicode keeps adding letters, so use tiktoken's classification."""
    char_classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    all_chars = (
        np.arange(len(char_classes), dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    byte_ranks = {bytes([value]): value for value in range(256)}
    for char_class, pattern in (
        (_LETTER, r"\p{L}"),
        (_NUMBER, r"\p{N}"),
        (_BLANK, r"\s"),
    ):
        # With no merges, the token ids are just the bytes of the matches.
        matcher = tiktoken.Encoding(
            pattern, pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        matched = bytes(matcher.encode_ordinary(all_chars)).decode()
        char_classes[np.frombuffer(matched.encode("utf-32-le"), "<u4")] = char_class
    return char_classes


def _split_slice(
    texts: pa.Array | pa.ChunkedArray, split_mask: np.ndarray | None
) -> tuple[pa.Array, np.ndarray]:
    strings = [text.decode(errors="replace") for text in texts.to_pylist()]
    joined = "".join(strings)
    offsets = lengths_to_offsets(list(map(len, strings)))
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    is_word_start = _mark_word_starts(code_points, offsets)

    utf8_bytes = np.frombuffer(joined.encode(), np.uint8)
    is_boundary = utf8_bytes & 0xC0 != 0x80
    is_boundary[is_boundary.copy()] = is_word_start
    if split_mask is not None:
        is_boundary[1:] |= split_mask[overlapping_view(utf8_bytes, "<u2")]
    word_starts, lengths = groups(is_boundary)
    text_starts = lengths_to_offsets([len(string.encode()) for string in strings])
    return to_arrow_texts(utf8_bytes, lengths), np.diff(
        np.searchsorted(word_starts, text_starts)
    )


def _mark_word_starts(code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first character of each word in the concatenated texts."""
    n = len(code_points)
    char_classes = _build_character_class_table()[code_points]
    is_text_start = np.zeros(n + 3, bool)
    is_text_start[offsets] = True
    is_word_start = is_text_start.copy()
    is_word_start[:n] |= mark_group_starts(char_classes)

    # Split off the last character of a whitespace run that precedes non-whitespace. A space prefixes the next word.
    run_ends = np.flatnonzero(
        (char_classes[:-1] == _BLANK)
        & (char_classes[1:] != _BLANK)
        & ~is_text_start[1:n]
    )
    is_word_start[run_ends] = True
    is_word_start[run_ends[code_points[run_ends] == SPACE_BYTE] + 1] = False

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_word_start[:n])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for i, letter in enumerate(suffix, 1):
            matches = matches[~is_text_start[matches + i]]
            matches = matches[code_points[matches + i] == ord(letter)]
        is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
            False,
            True,
        )
    return is_word_start[:n]
