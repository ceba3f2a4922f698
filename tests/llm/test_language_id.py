"""Tests for language identification: held-out accuracy and the effect of each signal. Sites and pages are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, to_sorted_tuples
from tests.llm.corpora import make_docs_df
from tillwatch.llm.language_id import identify_languages, identify_page_languages
from tillwatch.llm.language_model import TrigramLanguageModel
from tillwatch.llm.markup import (
    extract_declared_language,
    extract_domain,
    extract_host,
    extract_tld,
    extract_visible_text,
)
from tillwatch.llm.queries import identified_languages, read_table

GERMAN = "der und das ist " * 5
FRENCH = "les une est que " * 5
EITHER = "taxi"


@pytest.fixture(scope="module")
def two_languages(spark):
    rows = [
        ("de", GERMAN + EITHER),
        ("fr", FRENCH + EITHER),
        (None, "unlabelled"),
        ("es", None),
    ]
    return TrigramLanguageModel.fit(
        spark.createDataFrame(rows, "lang string, text string")
    )


def page(url, text, declared_lang=None):
    return url, (
        f'<html lang="{declared_lang}"><p>{text}</p>'
        if declared_lang
        else f"<html><p>{text}</p>"
    )


def verdicts(spark, model, pages):
    predictions_df = identify_page_languages(
        spark.createDataFrame(pages, "url string, html string"), model
    )
    return dict(
        to_sorted_tuples(
            predictions_df.select("url", F.when(F.col("accepted"), F.col("language")))
        )
    )


def test_accuracy_on_held_out_documents(documents):
    model = TrigramLanguageModel.fit(
        documents.filter("doc_id % 2 = 0"), rows_per_language=40
    )
    predictions_df = identify_languages(
        documents.filter("doc_id % 2 = 1"), model, F.col("text"), F.col("source")
    )
    assert (
        predictions_df.agg(F.avg(F.expr("int(accepted AND language = lang)"))).first()[
            0
        ]
        > 0.98
    )


def test_every_page_and_document_is_identified(spark, data_dir, documents):
    pages = read_table(spark, data_dir, "pages")
    ground_truth = dict(
        pages.select(
            "page_id", F.regexp_extract("url", r"//[^/]+/(\w\w)/", 1)
        ).collect()
    )
    predictions = to_sorted_tuples(
        identified_languages(spark, data_dir), "page_id", "language"
    )
    assert len(predictions) == len(ground_truth) + documents.count()
    assert sum(
        ground_truth.get(page_id) == language for page_id, language in predictions
    ) > 0.98 * len(ground_truth)


def test_url_and_markup_signals_resolve_ambiguous_text_without_overriding_clear_text(
    spark, two_languages
):
    unambiguous_pages = [
        page("http://a.x.test/", GERMAN),
        page("http://a.y.test/", FRENCH),
    ] * 30
    expected = {
        page("http://a.x.test/host", EITHER): "de",
        page("http://new.y.test/domain", EITHER): "fr",
        page("http://example.fr/suffix", EITHER): "fr",
        page("http://example.at/suffix", EITHER): "de",
        page("http://example.com/markup", EITHER, "FR-ca"): "fr",
        page("http://example.org/nothing", EITHER): None,
        page("http://a.x.test/clear", FRENCH, "de"): "fr",
        page(
            "http://a.x.test/unknown", "совсем другой язык без общих букв " * 3, "de"
        ): None,
    }
    predictions = verdicts(spark, two_languages, [*unambiguous_pages, *expected])
    assert {key: predictions[key[0]] for key in expected} == expected


def test_ignores_declared_language_uncorrelated_with_text(spark, two_languages):
    pages = [
        page(f"http://{n}.test/", text, "de")
        for n in range(200)
        for text in (GERMAN, FRENCH)
    ]
    assert (
        verdicts(spark, two_languages, [*pages, page("ambiguous", EITHER, "de")])[
            "ambiguous"
        ]
        is None
    )


def test_handles_edge_case_rows(spark, two_languages):
    cases = [
        (1, None, "und"),
        (2, "", "und"),
        (3, "12 %", "und"),
        (None, GERMAN, "de"),
        (None, GERMAN, "de"),
    ]
    cases.append((4, GERMAN * 100 + FRENCH * 10_000, "fr"))
    docs = make_docs_df(spark, [case[:2] for case in cases]).withColumn(
        "language", F.lit(0)
    )
    predictions_df = identify_languages(docs, two_languages, F.col("text"), F.lit(None))
    assert_rows_equal(
        predictions_df.select("doc_id", "text", "language", "accepted"),
        [(*case, case[2] != "und") for case in cases],
    )
    assert verdicts(spark, two_languages, [(None, None)]) == {None: None}


def test_handles_empty_input_and_empty_training_set(spark, two_languages):
    assert verdicts(spark, two_languages, []) == {}
    untrained_model = TrigramLanguageModel.fit(
        spark.createDataFrame([], "lang string, text string")
    )
    assert verdicts(spark, untrained_model, [page("a", GERMAN, "de")]) == {"a": None}


def test_parses_urls_and_html(spark):
    html = '<meta content="es, en" http-equiv=Content-Language><script>"</p>"</script>a&amp;<!-- <b> -->b<style>c'
    host = extract_host(F.lit("HTTPS://name@WWW.Example.co.uk.:8080/a?b=//c"))
    columns = (
        host,
        extract_domain(host),
        extract_tld(host),
        extract_declared_language(F.lit(html)),
        extract_visible_text(F.lit(html)),
    )
    *metadata, text = spark.range(1).select(*columns).first()
    assert (*metadata, text.split()) == (
        "www.example.co.uk",
        "example.co.uk",
        "uk",
        "es",
        ["a&", "b"],
    )


def test_visible_text_matches_exact_tag_names_and_decodes_html_entities(spark):
    cases = [
        ("<nav-bar>one</nav-bar>two", "one two"),
        ("<footer-links/>one<script src='a'/>two", "one two"),
        ("one<NAV class='a'>menu</nav >two<footer>end", "one two"),
        ("gr&ouml;&szlig;er &#20013;&#x6587; &lt;b&gt; R&D", "größer 中文 <b> R&D"),
        ("", ""),
        (None, None),
    ]
    pages = spark.createDataFrame([case[:1] for case in cases], "html string")
    assert_rows_equal(
        pages.select(
            "html",
            F.trim(F.regexp_replace(extract_visible_text(F.col("html")), " +", " ")),
        ),
        cases,
    )


def test_long_page_with_conflicting_columns_is_not_truncated(spark, two_languages):
    html = f"<nav-bar>{'<br>' * 200_000}<script>{FRENCH * 20_000}</script>{GERMAN}"
    pages = (
        make_docs_df(spark, [(1, html)])
        .withColumnRenamed("text", "html")
        .withColumn("url", F.lit("a.org"))
    )
    assert to_sorted_tuples(
        identify_page_languages(pages, two_languages), "language", "host"
    ) == [("de", "extra")]


def test_breaks_ties_alphabetically_by_language_code(spark):
    model = TrigramLanguageModel.fit(
        spark.createDataFrame(
            [("nn", GERMAN), ("nb", GERMAN)], "lang string, text string"
        )
    )
    predictions_df = identify_languages(
        make_docs_df(spark, [(1, GERMAN)]), model, F.col("text"), F.lit("a.org")
    )
    assert_rows_equal(
        predictions_df.select("language", "confidence", "accepted"),
        [("nb", 0.5, False)],
    )


def reference_posteriors(languages, rows):
    """Yield the most probable language and its posterior for each (three-label host, declared language, log likelihoods) row."""
    n = len(languages)
    host_paths = [tuple(host.split(".")[::-1]) for host, _, _ in rows]
    text_probs = [
        np.exp(np.array(log_likelihoods) - np.logaddexp.reduce(log_likelihoods))
        for _, _, log_likelihoods in rows
    ]
    declared_counts = 10 * np.where(np.eye(n), 0.9, 0.1 / (n - 1))
    for (_, declared_lang, _), probs in zip(rows, text_probs):
        if declared_lang:
            declared_counts[languages.index(declared_lang)] += probs

    def sum_probs_by_prefix(prefix):
        return sum(
            probs
            for path, probs in zip(host_paths, text_probs)
            if path[: len(prefix)] == prefix
        )

    for (_, declared_lang, _), path, probs in zip(rows, host_paths, text_probs):
        weights = sum_probs_by_prefix(()) + 1
        for depth in (1, 2, 3):
            prefix_counts = sum_probs_by_prefix(path[:depth])
            backoff_weights = (weights - prefix_counts) * [
                10 if depth == 1 and language == path[0] else 1
                for language in languages
            ]
            weights = prefix_counts + 10 * backoff_weights / backoff_weights.sum()
        joint = probs * (weights - probs)
        if declared_lang:
            joint *= declared_counts[
                languages.index(declared_lang)
            ] / declared_counts.sum(axis=0)
        yield languages[joint.argmax()], joint.max() / joint.sum()


def test_posteriors_match_reference_across_host_domain_and_tld(spark, two_languages):
    rng = random.Random(0)
    texts = [GERMAN, FRENCH, EITHER, EITHER, "der", "une", "das est"]
    hosts = [
        f"{subdomain}.{domain}.{tld}"
        for subdomain in "ab"
        for domain in ("xxxx", "yyyy")
        for tld in ("fr", "test")
    ]
    rows = [
        (n, rng.choice(hosts), rng.choice([None, "de", "fr"]), rng.choice(texts))
        for n in range(80)
    ]
    df = spark.createDataFrame(rows, "n long, site string, code string, text string")
    log_likelihoods = two_languages.log_likelihoods(spark, F.col("text").cast("binary"))
    scored_rows = [
        row[1:]
        for row in sorted(df.select("n", "site", "code", log_likelihoods).collect())
    ]
    expected = [
        (n, *prediction)
        for n, prediction in enumerate(
            reference_posteriors(two_languages.languages, scored_rows)
        )
    ]
    predictions_df = identify_languages(
        df, two_languages, F.col("text"), F.col("site"), F.col("code")
    )
    assert_rows_equal(predictions_df.select("n", "language", "confidence"), expected)
    assert sum(confidence < 0.95 for _, _, confidence in expected) > 10
