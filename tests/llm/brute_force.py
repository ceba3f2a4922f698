"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from fractions import Fraction
from itertools import combinations, groupby

from tests.llm.corpora import Docs


def words_of(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def bytes_of(text: str | None) -> bytes:
    return (text or "").encode()


def remove_repeated_spans(
    docs: Docs, tokenize: Callable[[str | None], Sequence], window: int
) -> list[tuple]:
    """Return the id, token count, removed spans and remaining tokens of each row."""
    min_doc_ids = {}
    for doc_id, text in docs:
        tokens = tokenize(text)
        for start in range(len(tokens) - window + 1 if doc_id is not None else 0):
            ngram = tokens[start : start + window]
            min_doc_ids[ngram] = min(doc_id, min_doc_ids.get(ngram, doc_id))
    results = []
    for doc_id, text in docs:
        tokens = tokenize(text)
        removed = [False] * len(tokens)
        for start in range(len(tokens) - window + 1 if doc_id is not None else 0):
            if min_doc_ids[tokens[start : start + window]] < doc_id:
                removed[start : start + window] = [True] * window
        runs = (
            list(indices)
            for is_removed, indices in groupby(range(len(tokens)), removed.__getitem__)
            if is_removed
        )
        spans = [{"start": indices[0], "end": indices[-1] + 1} for indices in runs]
        results.append(
            (
                doc_id,
                len(tokens),
                spans,
                [token for token, is_removed in zip(tokens, removed) if not is_removed],
            )
        )
    return results


def shingle_set(text: str | None, width: int) -> frozenset:
    words = words_of(bytes_of(text).lower().decode())
    return frozenset(
        words[start : start + width]
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def jaccard_edges(docs: Docs, width: int, threshold: str) -> set[tuple[int, int]]:
    doc_shingles = [
        (doc_id, shingle_set(text, width))
        for doc_id, text in docs
        if doc_id is not None
    ]
    return {
        (min(a, b), max(a, b))
        for (a, left), (b, right) in combinations(doc_shingles, 2)
        if left
        and a != b
        and len(left & right) >= Fraction(threshold) * len(left | right)
    }


def component_labels(edges: set[tuple[int, int]]) -> dict[int, int]:
    labels = {node: node for edge in edges for node in edge}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def substring_edit_distance(passage: str, text: str) -> int:
    """Return the minimum edit distance between the passage and any substring of the text."""
    costs = [0] * (len(text) + 1)
    for i, passage_char in enumerate(passage, 1):
        row = [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    costs[j] + (passage_char != text_char), costs[j + 1] + 1, row[j] + 1
                )
            )
        costs = row
    return min(costs)
