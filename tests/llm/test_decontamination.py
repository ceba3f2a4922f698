"""Tests for benchmark decontamination, checked against brute-force edit distance. Leaks and typos are synthetic."""

import random

import numpy as np
import pytest

from tests.compare import assert_rows_equal, to_records, to_sorted_tuples
from tests.llm.brute_force import substring_edit_distance
from tests.llm.corpora import make_docs_df, random_text
from tillwatch.llm import qgram_search
from tillwatch.llm.arrays import lengths_to_offsets
from tillwatch.llm.decontamination import ContaminationRule, mark_contaminated
from tillwatch.llm.qgram_search import PassageIndex
from tillwatch.llm.queries import benchmark_contamination, read_table
from tillwatch.llm.texts import RaggedArray


def with_typos(rng: random.Random, text: str, n_edits: int) -> str:
    edit_types = rng.choice([["insert"], ["delete"], ["insert", "delete", "replace"]])
    for edit_type in rng.choices(edit_types, k=n_edits):
        pos = rng.randrange(len(text))
        text = (
            text[:pos]
            + ("" if edit_type == "delete" else "x")
            + text[pos + (edit_type != "insert") :]
        )
    return text


def to_code_points(texts: list[str]) -> RaggedArray:
    return RaggedArray(
        np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32),
        lengths_to_offsets(list(map(len, texts))),
    )


def items(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


@pytest.mark.parametrize(
    ("q", "rate", "hits_at_once"), [(8, 0.1, 1 << 20), (4, 0.2, 50), (3, 0.0, 1 << 20)]
)
def test_qgram_filter_and_banded_alignment_find_all_matches(
    monkeypatch, q, rate, hits_at_once
):
    monkeypatch.setattr(qgram_search, "_HITS_AT_ONCE", hits_at_once)
    rng = random.Random(q)
    passages = [random_text(rng, length, "abc") for length in (6, 10, 16, 24)] + [
        "ab" * 20
    ]
    texts = [
        random_text(rng, rng.randint(0, 6), "abc")
        + with_typos(rng, passage, rng.randint(0, int(1.5 * rate * len(passage)) + 1))
        for passage in passages * 20
    ]
    texts += ["", passages[3][:60], passages[3][60:]]
    max_edits = np.array(
        [min(int(rate * len(passage)), len(passage) // q - 1) for passage in passages]
    )
    index = PassageIndex.build(to_code_points(passages), q, max_edits)
    actual = {}
    for text, passage, edits in (
        match
        for matches in index.search(to_code_points(texts))
        for match in zip(*matches)
    ):
        actual[text, passage] = min(edits, actual.get((text, passage), edits))
    distances = {
        (i, j): substring_edit_distance(pattern, text)
        for i, text in enumerate(texts)
        for j, pattern in enumerate(passages)
    }
    assert actual == {
        pair: edits for pair, edits in distances.items() if edits <= max_edits[pair[1]]
    }
    assert 30 < len(actual) < 100


@pytest.mark.parametrize("index_characters", [10**6, 1500])
def test_detects_exact_fuzzy_and_partial_leaks(spark, index_characters):
    rng = random.Random(0)
    short_item = random_text(rng, 18)
    long_item = random_text(rng, 300)
    null_id_item = random_text(rng, 20)
    benchmark_df = items(
        spark,
        [
            (1, short_item),
            (1, short_item),
            (2, long_item),
            (None, null_id_item),
            (3, None),
            (4, ""),
            (5, "a b"),
        ],
    )
    cases = [
        (1, f"{random_text(rng, 50)} {short_item} {random_text(rng, 50)}", True, [1]),
        (2, short_item.upper().replace(" ", ",\n"), True, [1]),
        (3, with_typos(rng, long_item, len(long_item) // 11), True, [2]),
        (
            4,
            f"{random_text(rng, 100_000)} {long_item[400:600]} {short_item}",
            True,
            [1, 2],
        ),
        (5, f"{random_text(rng, 20)} {long_item[400:450]} a b", False, []),
        (5, null_id_item, True, []),
        (5, null_id_item, True, []),
        (None, short_item, True, [1]),
        (None, None, False, []),
        (6, "", False, []),
    ]
    docs_df = make_docs_df(spark, [case[:2] for case in cases])
    marked_df = mark_contaminated(
        docs_df, benchmark_df, index_characters=index_characters
    )
    assert_rows_equal(
        marked_df.select("doc_id", "text", "contaminated", "item_ids"), cases
    )


def test_short_items_match_brute_force_at_ten_percent_edit_rate(spark):
    rng = random.Random(3)
    benchmark = [
        (length, "".join(rng.choices("abcdefgh", k=length)))
        for length in (1, 5, 9, *range(18, 43))
    ]
    texts = [
        f"yz{with_typos(rng, item, edits)}zy"
        for length, item in benchmark
        for edits in {0, length // 10}
    ]
    texts += [
        f"y{item[:7]}x{item[8:15]}x{item[16:23]}x{item[24:]}y" for _, item in benchmark
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        matched_ids = [
            length
            for length, item in benchmark
            if length >= 20 and substring_edit_distance(item, text) <= length // 10
        ]
        expected.append(
            (
                doc_id,
                bool(matched_ids),
                matched_ids,
                [size for size, item in benchmark if size < 20 and item in text],
            )
        )
    marked_df = mark_contaminated(
        make_docs_df(spark, list(enumerate(texts))), items(spark, benchmark)
    )
    assert_rows_equal(
        marked_df.select("doc_id", "contaminated", "item_ids", "weak_item_ids"),
        expected,
    )


def test_short_item_contaminates_if_informative_or_equal_to_whole_document(spark):
    question = "世界上最高的山峰位于哪两个国家的边界上"
    docs_df = make_docs_df(
        spark,
        [
            (1, question),
            (2, f"请问{question}呢"),
            (3, "Who is Bo?"),
            (4, "So who is Bo, then?"),
        ],
    )
    marked_df = mark_contaminated(
        docs_df, items(spark, [(1, question), (2, "who is bo")])
    )
    expected = [
        (1, True, [1], []),
        (2, True, [1], []),
        (3, True, [2], []),
        (4, False, [], [2]),
    ]
    assert_rows_equal(
        marked_df.select("doc_id", "contaminated", "item_ids", "weak_item_ids"),
        expected,
    )


def test_handles_empty_inputs(spark):
    assert (
        to_sorted_tuples(
            mark_contaminated(
                make_docs_df(spark, []), items(spark, [(1, "word " * 30)])
            )
        )
        == []
    )
    assert to_sorted_tuples(
        mark_contaminated(make_docs_df(spark, [(1, "a")]), items(spark, [])),
        "contaminated",
    ) == [(False,)]


def test_rejects_edit_rate_too_high_for_qgram_lemma():
    with pytest.raises(ValueError):
        ContaminationRule(max_edit_rate=0.2, q=8)


def test_flags_exactly_the_documents_containing_benchmark_items(
    spark, data_dir, documents
):
    benchmark = [
        item["text"].lower()
        for item in to_records(read_table(spark, data_dir, "benchmark"))
    ]
    leaked_ids = [
        (doc["doc_id"],)
        for doc in to_records(documents)
        if any(item in doc["text"].lower() for item in benchmark)
    ]
    assert leaked_ids
    assert_rows_equal(
        benchmark_contamination(spark, data_dir)
        .filter("contaminated")
        .select("doc_id"),
        leaked_ids,
    )
