"""Tests for the Jaccard join, signature trees and connected components against brute-force references."""

import random
from fractions import Fraction
from itertools import combinations, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows_equal, to_sorted_tuples
from tests.llm.brute_force import jaccard_edges, shingle_set, component_labels
from tests.llm.corpora import (
    make_docs_df,
    mutate_words,
    random_text,
    with_edge_case_rows,
)
from tillwatch.llm.components import connected_components
from tillwatch.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from tillwatch.llm.signature_tree import TreeLevel, find_similar_sets

SETS = st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1, max_size=40)


def generate_near_duplicates(seed: int):
    """Generate near-duplicates above and below the threshold, an overlap chain, short texts and shared boilerplate."""
    rng = random.Random(seed)
    base_texts = [random_text(rng, length) for length in (12, 60, 90, 150)]
    texts = [
        mutate_words(rng, base, rng.randint(0, 4))
        for base in base_texts
        for _ in range(25)
    ]
    chain_words = random_text(rng, 220).split()
    texts += [
        " ".join(chain_words[start : start + 70])
        for start in rng.sample(range(150), 60)
    ]
    texts += [" ".join(rng.choices("abAB", k=rng.randint(1, 14))) for _ in range(60)]
    texts += [
        f"{base_texts[1]} {random_text(rng, rng.randint(0, 12))}" for _ in range(30)
    ] + ["É b", "é b", "é\tB"]
    rng.shuffle(texts)
    return with_edge_case_rows(texts, rng)


@settings(deadline=None)
@given(SETS, SETS, st.sampled_from([Fraction(1, 3), Fraction(4, 5), Fraction(1)]))
def test_traversal_finds_exactly_the_similar_pairs(left, right, threshold):
    def to_arrays(sets):
        return [np.array(sorted(items)) for items in sets]

    def filter_similar(pairs):
        return [
            (i, j) for (i, a), (j, b) in pairs if len(a & b) >= threshold * len(a | b)
        ]

    cross_pairs = find_similar_sets(to_arrays(left), to_arrays(right), threshold)
    self_join_pairs = find_similar_sets(to_arrays(left), None, threshold)
    assert sorted(zip(*cross_pairs)) == filter_similar(
        product(enumerate(left), enumerate(right))
    )
    assert sorted(
        tuple(sorted(pair)) for pair in zip(*self_join_pairs)
    ) == filter_similar(combinations(enumerate(left), 2))


def test_traversal_prunes_most_pairs_of_unrelated_sets(monkeypatch):
    comparison_counts = []
    original_could_link = TreeLevel.could_link
    monkeypatch.setattr(
        TreeLevel,
        "could_link",
        lambda *args: comparison_counts.append(len(args[0]))
        or original_could_link(*args),
    )
    sets = [np.arange(20) + 100 * (i % 256) for i in range(512)]
    assert len(find_similar_sets(sets, None, Fraction(4, 5))[0]) == 256
    assert sum(comparison_counts) < 512 * 511 / 2 / 50


@pytest.mark.parametrize(("width", "threshold"), [(3, "0.9"), (5, "0.8")])
def test_components_and_edges_match_brute_force_with_small_tiles(
    spark, tiny_buckets, width, threshold
):
    docs = generate_near_duplicates(width)
    join = JaccardJoin.of(
        make_docs_df(spark, docs), width, float(threshold), tile_shingles=1500
    )
    labels = component_labels(jaccard_edges(docs, width, threshold))
    expected = [
        (doc_id, len(shingle_set(text, width)), labels.get(doc_id, doc_id))
        for doc_id, text in docs
    ]
    assert_rows_equal(join.components(), expected)

    non_null_docs = sorted((doc for doc in docs if None not in doc), reverse=True)
    representatives = {
        shingle_set(text, width): (doc_id, text) for doc_id, text in non_null_docs
    }
    assert_rows_equal(
        join.links(), jaccard_edges(list(representatives.values()), width, threshold)
    )


def test_keeps_one_row_per_duplicate_group(spark):
    rng = random.Random(0)
    long_text = random_text(rng, 100_000)
    expected = [
        (1, long_text),
        (3, "a b"),
        (5, None),
        (6, None),
        (7, ""),
        (None, "a b"),
        (None, "a b"),
    ]
    duplicates = [(2, mutate_words(rng, long_text, 500)), (3, "a b"), (4, "A  b")]
    docs = make_docs_df(spark, duplicates + expected)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_rows_equal(deduped_df.select("doc_id", "text"), expected)


def test_empty_input_returns_no_rows(spark):
    assert to_sorted_tuples(drop_near_duplicates(make_docs_df(spark, []))) == []


def test_connected_components_of_shuffled_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(200), 200)
    edges = {*zip(chain, chain[1:]), *((999, leaf) for leaf in range(500, 700))}
    components_df = connected_components(
        spark.createDataFrame(list(edges), "a long, b long")
    )
    assert_rows_equal(components_df, component_labels(edges).items())
