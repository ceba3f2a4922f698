"""Line-level deduplication using sliding windows of consecutive lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.frames import join_lookup, hint_large_side, let, store
from tillwatch.llm.spans import (
    covered_length,
    elements_outside_spans,
    merge_spans,
    spans_or_empty,
)
from tillwatch.llm.texts import to_utf8_bytes

_WHITESPACE = " \t\v\f\r"


def remove_repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Keep the first occurrence of each sequence of ``window`` consecutive lines and remove all later occurrences.

    Occurrences are ordered by document id and then line number, so duplicates within a document are removed too.
    Windows are computed on the original input and compared by 128-bit digest, ignoring leading and trailing
    whitespace on each line. Blank lines are excluded from windows and are removed only if they fall inside a removed
    window. Adds ``n_lines``, ``n_removed``, ``removed_spans`` (line numbers) and ``kept_text``.

    A null text has no lines and stays null; an empty text stays empty. Texts are never truncated. Duplicate rows are
    treated as one document and all get the same result. Different texts with the same id are ordered by hash. Rows
    with a null id keep all their lines and do not affect other rows.
    """
    if window < 1:
        raise ValueError("A window must hold at least one line.")
    keys = {"doc_id": F.col("doc_id"), "variant": F.xxhash64(to_utf8_bytes())}
    texts = docs.filter(F.col("doc_id").isNotNull()).select(
        *(key.alias(name) for name, key in keys.items()), "text"
    )
    windows = store(
        texts.select(*keys, F.inline(_line_windows(window))), "line-windows"
    )

    position = F.struct("doc_id", "variant", "start")
    position_bounds = windows.groupBy("digest").agg(
        F.min(position).alias("first"), F.max(position).alias("last")
    )
    repeated_digests = store(
        position_bounds.filter(F.col("first") < F.col("last")).drop("last"),
        "repeated-line-windows",
    )
    duplicates = windows.join(hint_large_side(repeated_digests), "digest").filter(
        position > F.col("first")
    )
    spans = store(
        merge_spans(duplicates.select(*keys, "start", "end").distinct(), *keys),
        "repeated-lines",
    )
    return join_lookup(
        docs,
        hint_large_side(spans),
        keys,
        lambda match: _remove_line_spans(spans_or_empty(match["spans"])),
    )


def _split_lines() -> Column:
    text = F.col("text").cast("string")
    return F.when(text != "", F.split(text, "\n")).otherwise(F.array())


def _line_windows(window: int) -> Column:
    """Return the digest and line span of each window in a document."""

    def trim_and_number(line: Column, line_number: Column) -> Column:
        return F.struct(
            F.btrim(line, F.lit(_WHITESPACE)).alias("content"),
            line_number.alias("number"),
        )

    def build_windows(lines: Column) -> Column:
        def window_at(start: Column) -> Column:
            contents = (lines[start + offset]["content"] for offset in range(window))
            return F.struct(
                F.substring(
                    F.unhex(F.sha2(F.concat_ws("\n", *contents), 256)), 1, 16
                ).alias("digest"),
                lines[start]["number"].alias("start"),
                (lines[start + window - 1]["number"] + 1).alias("end"),
            )

        return F.when(
            F.size(lines) >= window,
            F.transform(F.sequence(F.lit(0), F.size(lines) - window), window_at),
        )

    return let(
        F.filter(
            F.transform(_split_lines(), trim_and_number),
            lambda line: line["content"] != "",
        ),
        build_windows,
    )


def _remove_line_spans(spans: Column) -> Column:
    return let(
        _split_lines(),
        lambda lines: F.struct(
            F.size(lines).cast("long").alias("n_lines"),
            covered_length(spans).alias("n_removed"),
            spans.alias("removed_spans"),
            F.when(
                F.col("text").isNotNull(),
                F.array_join(elements_outside_spans(lines, spans), "\n"),
            ).alias("kept_text"),
        ),
    )
