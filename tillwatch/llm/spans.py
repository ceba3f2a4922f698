"""Column expressions for spans: zero-based, half-open ranges of a document's bytes, words or lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<start: int, end: int>>"


def _span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def merge_spans(spans_df: DataFrame, *keys: str) -> DataFrame:
    """Merge overlapping and adjacent ``start``/``end`` rows into one sorted ``spans`` array per key.

    With starts and ends sorted independently, a gap occurs exactly where a start exceeds the previous end.
    """
    bounds_df = spans_df.groupBy(*keys).agg(
        F.sort_array(F.collect_list("start")).alias("starts"),
        F.sort_array(F.collect_list("end")).alias("ends"),
    )
    merged_starts = F.filter(
        "starts", lambda start, i: F.coalesce(start > F.get("ends", i - 1), F.lit(True))
    )
    merged_ends = F.filter(
        "ends", lambda end, i: F.coalesce(end < F.get("starts", i + 1), F.lit(True))
    )
    return bounds_df.select(
        *keys, F.zip_with(merged_starts, merged_ends, _span).alias("spans")
    )


def spans_or_empty(spans: Column) -> Column:
    """Return the spans, replacing null with an empty array."""
    return F.coalesce(spans, F.array().cast(SPANS_TYPE))


def covered_length(spans: Column) -> Column:
    """Return the number of positions covered by merged spans."""
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )


def complement_spans(spans: Column, length: Column) -> Column:
    """Return the gaps that merged spans leave in a sequence of the given length."""
    gaps = F.zip_with(
        F.array_prepend(spans["end"], 0), F.array_append(spans["start"], length), _span
    )
    return F.filter(gaps, lambda gap: gap["start"] < gap["end"])


def elements_outside_spans(elements: Column, spans: Column) -> Column:
    """Return the array elements not covered by merged spans. The array must be bound by ``let``."""

    def slice_elements(gap: Column) -> Column:
        return F.transform(
            F.sequence(gap["start"], gap["end"] - 1), lambda i: elements[i]
        )

    remaining = F.flatten(
        F.transform(complement_spans(spans, F.size(elements)), slice_elements)
    )
    return F.when(F.size(spans) == 0, elements).otherwise(remaining)


def concat_bytes(chunks: Column) -> Column:
    """Concatenate an array of binary values in linear time. Neither cast validates UTF-8, so any bytes are safe."""
    return F.array_join(chunks.cast("array<string>"), "").cast("binary")
