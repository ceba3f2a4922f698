"""Tests for line deduplication against hand-computed cases and a pure-Python reference."""

import random

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, to_sorted_tuples
from tests.llm.corpora import CONFLICTING_COLUMNS, make_docs_df, with_edge_case_rows
from tillwatch.llm.line_dedup import remove_repeated_lines
from tillwatch.llm.texts import to_utf8_bytes


def test_removes_only_later_occurrences_of_duplicate_windows(spark):
    cases = [
        (1, "a\nb\nc\nd", 0, "a\nb\nc\nd"),
        (1, "a\nb\nc\nd", 0, "a\nb\nc\nd"),
        (2, "x\na\nb\nc\nd\ny", 4, "x\ny"),
        (3, "a\nb\nz\nc\nd", 0, "a\nb\nz\nc\nd"),
        (4, "\n a\r\n\nb\t\nc\n", 4, "\n"),
        (5, "p\nq\nr\ns\np\nq\nr", 3, "p\nq\nr\ns"),
        (6, "b\nc\nd", 3, ""),
        (6, "b\nc\nd", 3, ""),
        (6, "ab\nc\nd", 0, "ab\nc\nd"),
        (7, "a\nb\nc\nmiddle\np\nq\nr", 6, "middle"),
        (8, "", 0, ""),
        (9, None, 0, None),
        (10, "\n\n\n\n", 0, "\n\n\n\n"),
        (None, "a\nb\nc", 0, "a\nb\nc"),
    ]
    deduped_df = remove_repeated_lines(
        make_docs_df(spark, [case[:2] for case in reversed(cases)])
    )
    assert set(CONFLICTING_COLUMNS) < set(deduped_df.columns)
    assert_rows_equal(
        deduped_df.select("doc_id", "text", "n_removed", "kept_text"), cases
    )


def reference_line_dedup(ordered_docs, window):
    seen, results = set(), {}
    for doc_id, text in dict.fromkeys(ordered_docs):
        lines, removed_indices = text.split("\n") if text else [], set()
        non_blank_lines = [
            (index, content)
            for index, line in enumerate(lines)
            if (content := line.strip(" \t\v\f\r"))
        ]
        for start in range(0 if doc_id is None else len(non_blank_lines) - window + 1):
            indices, contents = zip(*non_blank_lines[start : start + window])
            if contents in seen:
                removed_indices.update(range(indices[0], indices[-1] + 1))
            seen.add(contents)
        kept_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed_indices
        )
        results[doc_id, text] = (
            doc_id,
            len(lines),
            len(removed_indices),
            None if text is None else kept_text,
        )
    return [results[doc] for doc in ordered_docs]


@pytest.mark.parametrize("window", [1, 3])
def test_random_lines_match_reference(spark, window):
    rng = random.Random(window)
    lines = ["", " ", "a", " a\r", "A", "b\t", "é", "語", "a b", "\xa0", "c", "d"]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(14))) for _ in range(150)]
    docs = make_docs_df(spark, with_edge_case_rows(texts, rng))
    ordered_docs = [
        tuple(row)
        for row in docs.orderBy("doc_id", F.xxhash64(to_utf8_bytes()))
        .select("doc_id", "text")
        .collect()
    ]
    deduped_df = remove_repeated_lines(docs, window)
    assert_rows_equal(
        deduped_df.select("doc_id", "n_lines", "n_removed", "kept_text"),
        reference_line_dedup(ordered_docs, window),
    )


def test_removes_all_duplicates_from_long_document(spark):
    unique_lines = [f"own {i}" for i in range(30_000)]
    deduped_df = remove_repeated_lines(
        make_docs_df(spark, [(1, "a\nb\nc"), (2, "\na\nb\nc\n".join(unique_lines))])
    )
    assert to_sorted_tuples(deduped_df, "doc_id", "kept_text") == [
        (1, "a\nb\nc"),
        (2, "\n".join(unique_lines)),
    ]


def test_empty_input_returns_no_rows(spark):
    assert to_sorted_tuples(remove_repeated_lines(make_docs_df(spark, []))) == []
