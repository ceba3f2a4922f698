"""NumPy helpers shared by the corpus operators: hashing, range operations and fixed-width string sorting."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit values."""
    mixed = values + GOLDEN_RATIO
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each concatenated segment, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return every index in the given ranges, in order."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index for each element of the concatenated segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def mark_group_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first element and wherever any key differs from its previous value."""
    is_group_start = np.zeros(len(keys[0]), bool)
    is_group_start[:1] = True
    for key in keys:
        is_group_start[1:] |= key[1:] != key[:-1]
    return is_group_start


def groups(is_group_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each group, given a mask of group starts."""
    starts = np.flatnonzero(is_group_start)
    return starts, np.diff(starts, append=len(is_group_start))


def range_sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum each range in double precision. Values outside a range do not affect its sum."""
    sums = np.zeros(len(starts))
    non_empty = ends > starts
    if non_empty.any():
        bounds = np.column_stack([starts[non_empty], ends[non_empty]]).ravel()
        sums[non_empty] = np.add.reduceat(
            values[: bounds[-1]], bounds[:-1], dtype=np.float64
        )[::2]
    return sums


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``limit``. An oversized item gets its own slice."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1,
        )
        yield slice(start, end)
        start = end


def overlapping_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a view of ``data`` with a one-byte stride, so that a ``dtype`` item starts at every byte offset."""
    count = max(0, data.nbytes - np.dtype(dtype).itemsize + 1)
    return np.ndarray(count, dtype, data, strides=(1,))


def hash_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return a 64-bit hash of each byte range, reading eight bytes at a time. Ranges must be non-empty."""
    words = overlapping_view(np.concatenate([data, np.zeros(7, np.uint8)]), "<u8")

    def hash_word(start: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        unused_bits = (8 * np.maximum(8 - remaining_bytes, 0)).astype(np.uint64)
        return mix64(
            (words[start] << unused_bits)
            + remaining_bytes.astype(np.uint64) * GOLDEN_RATIO
        )

    hashes = hash_word(starts, lengths)
    long_indices = np.flatnonzero(lengths > 8)
    if len(long_indices):
        tail_counts = (lengths[long_indices] - 1) // 8
        byte_offsets = 8 * expand_ranges(np.ones_like(tail_counts), tail_counts)
        tail_hashes = hash_word(
            np.repeat(starts[long_indices], tail_counts) + byte_offsets,
            np.repeat(lengths[long_indices], tail_counts) - byte_offsets,
        )
        hashes[long_indices] += np.add.reduceat(
            tail_hashes, lengths_to_offsets(tail_counts)[:-1]
        )
    return hashes


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts that grow a window from one element to ``width`` by merging it with a shifted copy each time."""
    window_size = 1
    while window_size < width:
        step = min(window_size, width - window_size)
        yield step
        window_size += step


def ngram_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` values. Values must be unsigned 32-bit or 64-bit integers."""
    bits = 8 * values.itemsize
    mix_multiplier, init_multiplier = (
        values.dtype.type(int(multiplier) >> (64 - bits) | 1)
        for multiplier in _MULTIPLIERS
    )
    hashes = values * init_multiplier
    for step in _doubling_steps(width):
        combined = hashes[:-step] * mix_multiplier
        combined ^= combined >> (bits // 2)
        combined += hashes[step:]
        hashes = combined
    return hashes


def sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    for step in _doubling_steps(width):
        values = np.minimum(values[:-step], values[step:])
    return values


def search_sorted_keys(
    sorted_keys: np.ndarray, query_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query key's insertion index in ``sorted_keys`` and a mask of the keys that were found."""
    indices = np.searchsorted(sorted_keys, query_keys)
    if not len(sorted_keys):
        return indices, np.zeros(len(query_keys), bool)
    return indices, sorted_keys.take(indices, mode="clip") == query_keys


def string_prefix_keys(data: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Return the prefixes of the ``width``-byte strings at ``starts`` as integers that preserve lexicographic order."""
    return overlapping_view(data, ">u8" if width >= 8 else "u1")[starts].astype(
        np.uint64
    )


def sort_strings(
    data: np.ndarray, starts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Argsort the ``width``-byte strings at ``starts`` lexicographically.

    Returns the sort order and a mask of where each group of equal strings starts in that order. For speed, prefixes
    are sorted as integers and only strings with equal prefixes are compared in full.
    """
    prefixes = string_prefix_keys(data, starts, width)
    order = np.argsort(prefixes)
    is_group_start = mark_group_starts(prefixes[order])
    tie_indices = np.flatnonzero(
        ~(is_group_start & np.append(is_group_start[1:], True))
    )
    tied_strings = overlapping_view(data, f"S{width}")[starts[order[tie_indices]]]
    tie_order = np.argsort(tied_strings, kind="stable")
    order[tie_indices] = order[tie_indices[tie_order]]
    is_group_start[tie_indices] = mark_group_starts(tied_strings.take(tie_order))
    return order, is_group_start
