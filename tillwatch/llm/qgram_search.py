"""Approximate substring search within an edit distance budget: a lossless q-gram filter, then banded alignment.

One edit changes at most q of a passage's q-grams, so a match with k edits preserves at least n - q + 1 - kq of them
(the q-gram lemma), on at most k + 1 adjacent diagonals. Shared q-grams are counted in diagonal bands that overlap by
half, so at least one band contains them all (Rasmussen, Stoye and Myers, 2006).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tillwatch.llm.arrays import (
    mark_group_starts,
    expand_ranges,
    ngram_hashes,
    lengths_to_offsets,
    segment_ids,
    chunk_by_size,
)
from tillwatch.llm.texts import RaggedArray

# Batch sizes for q-gram hits and candidate bands.
_HITS_AT_ONCE = 1 << 21
_BANDS_PER_BATCH = 1 << 11

# A hit is packed into one integer, with the diagonal in this many low bits and the passage index in the high bits.
_DIAGONAL_BITS = 40
_INFINITE_DISTANCE = 1 << 14


def longest_safe_q(lengths: np.ndarray, budgets: np.ndarray) -> np.ndarray:
    """Return the largest q for each passage that guarantees an intact q-gram within its edit budget."""
    return lengths // (budgets + 1)


@dataclass(frozen=True)
class PassageIndex:
    """An inverted index from q-gram hashes to positions in passages. Hash collisions can only add candidates."""

    passages: RaggedArray
    budgets: np.ndarray
    q: int
    hash_bits: int
    places: RaggedArray

    @classmethod
    def build(cls, passages: RaggedArray, q: int, budgets: np.ndarray) -> PassageIndex:
        """Index the passages, with ``budgets`` giving the maximum edit distance for each."""
        if (longest_safe_q(passages.lengths, budgets) < q).any():
            raise ValueError(f"Some passage could match without sharing any {q}-gram.")
        qgram_counts = passages.lengths - q + 1
        hash_bits = min(int(qgram_counts.sum()).bit_length() + 4, 23)
        slots = _qgram_slots(passages.values, q, hash_bits)[
            expand_ranges(passages.starts, qgram_counts)
        ]
        # Encode postings so that adding a text position to one gives the packed hit.
        postings = (segment_ids(qgram_counts) << _DIAGONAL_BITS) - expand_ranges(
            np.zeros_like(qgram_counts), qgram_counts
        )
        postings_by_slot = RaggedArray(
            postings[np.argsort(slots)],
            lengths_to_offsets(np.bincount(slots, minlength=1 << hash_bits)),
        )
        return cls(passages, budgets, q, hash_bits, postings_by_slot)

    @property
    def _half_band_bits(self) -> int:
        return int(self.budgets.max()).bit_length()

    def search(
        self, texts: RaggedArray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of matches as (text index, passage index, edit distance). A pair may occur more than once."""
        # Offset the texts far enough apart that no band spans two of them.
        max_passage_length = int(self.passages.lengths.max())
        margin = max_passage_length + (4 << self._half_band_bits)
        shifts = 2 * margin * np.arange(1, len(texts.starts) + 1)
        shifted_starts = texts.starts + shifts

        slots = _qgram_slots(texts.values, self.q, self.hash_bits)
        posting_starts = self.places.starts[slots]
        hit_counts = self.places.ends[slots] - posting_starts
        positions = np.flatnonzero(hit_counts)
        posting_starts = posting_starts[positions]
        hit_counts = hit_counts[positions]
        positions += np.repeat(
            shifts, np.diff(np.searchsorted(positions, texts.offsets))
        )

        for chunk in chunk_by_size(hit_counts, _HITS_AT_ONCE):
            chunk = slice(max(0, chunk.start - margin), chunk.stop)
            hits = self.places.values[
                expand_ranges(posting_starts[chunk], hit_counts[chunk])
            ] + np.repeat(positions[chunk], hit_counts[chunk])
            passage, diagonal = self._full_bands(hits)
            for start in range(0, len(passage), _BANDS_PER_BATCH):
                batch = slice(start, start + _BANDS_PER_BATCH)
                text = (
                    np.searchsorted(
                        shifted_starts, diagonal[batch] + margin, side="right"
                    )
                    - 1
                )
                distances = self._align(
                    texts, text, passage[batch], diagonal[batch] - shifted_starts[text]
                )
                within_budget = distances <= self.budgets[passage[batch]]
                yield text[within_budget], passage[batch][within_budget], distances[
                    within_budget
                ]

    def _full_bands(self, hits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the passage index and first diagonal of each band whose hit count meets the q-gram lemma threshold."""
        min_hits = self.passages.lengths + 1 - self.q * (self.budgets + 1)
        bits = self._half_band_bits
        half_bands = np.sort(hits >> bits)
        lookahead = int(min_hits.min()) - 1
        band_starts = np.flatnonzero(
            half_bands[lookahead:] - half_bands[: max(0, len(half_bands) - lookahead)]
            <= 1
        )
        band_starts = band_starts[mark_group_starts(half_bands[band_starts])]
        hit_counts = (
            np.searchsorted(half_bands, half_bands[band_starts] + 2) - band_starts
        )
        passage, diagonal = np.divmod(
            half_bands[band_starts] << bits, 1 << _DIAGONAL_BITS
        )
        is_candidate = hit_counts >= min_hits[passage]
        return passage[is_candidate], diagonal[is_candidate]

    def _align(
        self,
        texts: RaggedArray,
        text: np.ndarray,
        passage: np.ndarray,
        diagonal: np.ndarray,
    ) -> np.ndarray:
        """Return the minimum edit distance from each passage to a substring of its text, using banded alignment.

        A band starts at the half-band containing its first hit, so the alignment also covers the preceding half-band.
        """
        half_band = 1 << self._half_band_bits
        lengths = self.passages.lengths[passage]
        width = 3 * half_band
        n_rows = int(lengths.max())
        passage_chars = self.passages.values.take(
            np.add.outer(np.arange(n_rows), self.passages.starts[passage]), mode="clip"
        )
        positions = np.add.outer(np.arange(n_rows + width), diagonal - half_band)
        in_bounds = (positions >= 0) & (positions < texts.lengths[text])
        text_chars = np.where(
            in_bounds, texts.values.take(positions + texts.starts[text], mode="clip"), 0
        )

        gap_costs = np.arange(width, dtype=np.int16)[:, None]
        costs = np.zeros((width, len(passage)), np.int16)
        distances = np.full(len(passage), _INFINITE_DISTANCE)
        for row in range(n_rows):
            next_costs = costs + (text_chars[row : row + width] != passage_chars[row])
            np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
            costs = np.minimum.accumulate(next_costs - gap_costs) + gap_costs
            is_last_row = lengths == row + 1
            distances[is_last_row] = costs[:, is_last_row].min(axis=0)
        return distances


def _qgram_slots(characters: np.ndarray, q: int, bits: int) -> np.ndarray:
    return (ngram_hashes(characters, q) >> (32 - bits)).astype(np.intp)
