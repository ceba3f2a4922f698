"""Tests for the corpus queries against their reference SQL."""

import pytest

from tests.compare import assert_rows_equal, run_sql
from tillwatch.llm import queries

QUERIES_WITH_SQL = (
    "repeated_bytes",
    "repeated_lines",
    "repeated_word_windows",
    "similar_document_groups",
)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_rows_equal(
        getattr(queries, name)(spark, data_dir),
        run_sql(data_dir, queries.get_reference_sql(name)),
    )
