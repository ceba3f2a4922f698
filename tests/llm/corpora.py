"""Small synthetic corpora for tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Docs = list[tuple[int | None, str | None]]

# Column names that the operators use internally, added to the input to check for name collisions.
CONFLICTING_COLUMNS = (
    "variant",
    "spans",
    "start",
    "end",
    "bucket",
    "digest",
    "host",
    "votes",
    "node",
    "key",
    "count",
    "_spare0",
)


def make_docs_df(spark: SparkSession, docs: Docs) -> DataFrame:
    """Create a documents DataFrame with ``CONFLICTING_COLUMNS`` added."""
    df = spark.createDataFrame(docs, "doc_id long, text string").coalesce(3)
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))


def random_text(rng: random.Random, n_words: int, alphabet: str = "abcdeéfgh語") -> str:
    """Generate ``n_words`` random words separated by spaces."""
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(1, 7))) for _ in range(n_words)
    )


def mutate_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words in the text."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def with_edge_case_rows(texts: list[str], rng: random.Random) -> Docs:
    """Assign random ids, then add null, empty and blank texts, duplicate rows, and null, reused and extreme ids."""
    ids = rng.sample(range(-50, 5 * len(texts)), len(texts))
    docs = list(zip(ids, texts))
    edge_cases = [
        (10**12, None),
        (10**12 + 1, ""),
        (10**12 + 2, " \t\n "),
        (None, texts[0]),
        (None, None),
    ]
    return (
        docs
        + edge_cases
        + docs[:3]
        + [(ids[5], texts[9]), (2**63 - 1, texts[1]), (-(2**63), texts[2])]
    )


def generate_overlapping_docs(seed: int, n_docs: int = 120) -> Docs:
    """Generate documents with shared passages, exact duplicates, repeating patterns and varied whitespace."""
    rng = random.Random(seed)
    passages = [random_text(rng, rng.randint(3, 40)) for _ in range(8)] + [
        "la " * 40,
        "\0" * 70,
        "x y\x1cz " * 20,
    ]

    def random_fragment() -> str:
        passage = rng.choice(passages)
        return rng.choice(
            [
                random_text(rng, rng.randint(1, 25)),
                passage,
                passage[rng.randrange(len(passage)) :],
            ]
        )

    texts = [
        rng.choice([" ", "\n", " \t"]).join(
            random_fragment() for _ in range(rng.randint(1, 5))
        )
        for _ in range(n_docs)
    ]
    texts += [texts[0]] * (n_docs // 2) + [
        passages[0].replace(" ", "\r\n"),
        passages[1].upper(),
    ]
    return with_edge_case_rows(texts, rng)
