"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

import hashlib
import random
import unicodedata

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, to_records, to_sorted_tuples
from tests.llm.corpora import make_docs_df, random_text, with_edge_case_rows
from tillwatch.functions.packing import expanded
from tillwatch.llm.bpe import Vocabulary, decode, encode
from tillwatch.llm.frames import store
from tillwatch.llm.queries import load_default_vocabulary, token_round_trip
from tillwatch.llm.word_split import SPLIT_PATTERN, split_words

FRAGMENTS = st.sampled_from([*"'''   \n\xa0stlrevSé7.🙂\0", "'ll", "'re", "'d"])

# Regex engines disagree on letters added in newer Unicode versions, so those are only tested against tiktoken.
ASSIGNED_CHARACTERS = st.characters(exclude_categories=("Cn", "Cs"))


def tiktoken_encoder(vocabulary: Vocabulary):
    ranks = vocabulary.ranks
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def assert_matches_tiktoken(spark, vocabulary, docs):
    encoder = tiktoken_encoder(vocabulary)
    encoded_df = encode(make_docs_df(spark, docs), vocabulary).withColumn(
        "decoded", decode(F.col("token_ids"), vocabulary)
    )
    assert_rows_equal(
        encoded_df,
        [(doc_id, encoder(text or ""), (text or "").encode()) for doc_id, text in docs],
    )


@settings(deadline=None, max_examples=1000)
@given(
    st.lists(
        st.lists(FRAGMENTS).map("".join) | st.text(ASSIGNED_CHARACTERS), min_size=1
    )
)
def test_split_words_matches_regex(texts):
    words, word_indices = split_words(pa.array([text.encode() for text in texts]))
    actual = [
        [words[index].as_py().decode() for index in indices]
        for indices in word_indices.to_pylist()
    ]
    assert actual == [regex.findall(SPLIT_PATTERN, text) for text in texts]


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, tiny_buckets):
    rng = random.Random(0)
    alphabet = "aAé語🙂'sStd1٣½ \t\n\r\x0b\x1c\x85  　​́\0.,-"
    texts = ["".join(rng.choices(alphabet, k=rng.randint(1, 200))) for _ in range(200)]
    texts += [
        "I'll say it's <|endoftext|>",
        "a" * 255,
        "a" * 50_001,
        " " * 3000 + "x",
        random_text(rng, 40_000),
    ]
    texts += [
        "".join(rng.choices("etaoinshr", k=length)) for length in (256, 257, 5000)
    ]
    assert_matches_tiktoken(
        spark, load_default_vocabulary(), with_edge_case_rows(texts, rng)
    )


def test_new_unicode_letters_and_digits_match_tiktoken(spark):
    unassigned = "".join(
        char for char in map(chr, range(1 << 18)) if unicodedata.category(char) == "Cn"
    )
    text = " ".join(f"{char}'s" for char in regex.findall(r"[\p{L}\p{N}]", unassigned))
    assert_matches_tiktoken(spark, load_default_vocabulary(), [(1, text)])


def test_shuffled_ranks_merge_one_pair_at_a_time(spark):
    rng = random.Random(1)
    tokens = sorted(
        {"".join(rng.choices("ab", k=rng.randint(2, 5))).encode() for _ in range(40)}
    )
    rng.shuffle(tokens)
    single_bytes = [bytes([value]) for value in range(256)]
    vocabulary = Vocabulary(
        {token: rank for rank, token in enumerate(single_bytes + tokens)}
    )
    assert_matches_tiktoken(
        spark,
        vocabulary,
        [
            (length, "".join(rng.choices("ab", k=length)))
            for length in [*range(30), 250, 400] * 4
        ],
    )


def test_handles_empty_input_and_invalid_token_ids(spark):
    vocabulary = Vocabulary({bytes([value]): value for value in range(256)})
    assert to_sorted_tuples(encode(make_docs_df(spark, []), vocabulary)) == []
    ids_df = spark.createDataFrame(
        [([200, 0],), ([],), ([256],), ([-1],), ([None],), (None,)], "ids array<int>"
    )
    decoded = [
        row[0] for row in ids_df.select(decode(F.col("ids"), vocabulary)).collect()
    ]
    assert decoded == [b"\xc8\0", b"", None, None, None, None]


def test_common_words_are_collected_compressed_without_shuffle(
    documents, monkeypatch, capsys
):
    calls = []

    def capture_plan(action):
        def wrapper(df):
            df.explain()
            calls.append((capsys.readouterr().out, action(df)))
            return calls[-1][1]

        return wrapper

    for name in ("collect", "toArrow"):
        monkeypatch.setattr(
            type(documents), name, capture_plan(getattr(type(documents), name))
        )
    encode(documents, load_default_vocabulary())
    [(n_shuffles, chunks)] = [
        (plan.count("Exchange"), rows)
        for plan, rows in calls
        if "map_from_arrays" in plan
    ]
    assert n_shuffles == 0
    assert (
        0
        < sum(len(payload) for (payload,) in chunks)
        < 0.7 * sum(expanded(payload).nbytes for (payload,) in chunks)
    )


def test_encode_uses_at_most_one_python_worker_per_task(spark, monkeypatch, capsys):
    docs_df = make_docs_df(spark, [(1, random_text(random.Random(0), 100))])
    stages = []

    def capture_plan(action):
        def wrapper(df, *args):
            df.explain()
            stages.extend(capsys.readouterr().out.split("Exchange"))
            return action(df, *args)

        return wrapper

    monkeypatch.setattr("tillwatch.llm.bpe.store", capture_plan(store))
    monkeypatch.setattr(type(docs_df), "collect", capture_plan(type(docs_df).collect))
    encode(docs_df, load_default_vocabulary()).collect()
    assert max(stage.count("MapInArrow") for stage in stages) == 1


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError):
        Vocabulary({b"a": 0})


def test_document_digests_match_tiktoken(spark, data_dir, documents):
    encoder = tiktoken_encoder(load_default_vocabulary())

    def build_expected_row(doc):
        ids = encoder(doc["text"])
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), doc["text"])
        )
        return doc["doc_id"], len(ids), *digests

    assert_rows_equal(
        token_round_trip(spark, data_dir),
        map(build_expected_row, to_records(documents)),
    )


def test_encode_overwrites_existing_token_ids_column(spark):
    vocabulary = load_default_vocabulary()
    docs_df = make_docs_df(spark, [(1, "a b")]).withColumn("token_ids", F.lit("extra"))
    assert_rows_equal(
        encode(docs_df, vocabulary, keep=("key", "token_ids")),
        [("extra", tiktoken_encoder(vocabulary)("a b"))],
    )
