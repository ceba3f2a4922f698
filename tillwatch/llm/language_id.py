"""Bayesian language identification from the text, the declared language and the URL.

    P(language | all) ~ P(text | language) * P(declared | language) * P(language | host)

Only the first factor is trained on labelled data. The others are estimated from *votes*: the text-only posteriors,
summed over all rows by grouped aggregation. Priors are smoothed hierarchically: host towards domain, domain towards
TLD, and TLD towards the global distribution. Each level excludes the votes of the level below it, and each row
excludes its own vote (leave-one-out).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.json_fields import prevent_inlining
from tillwatch.llm.frames import join_lookup, let, store
from tillwatch.llm.language_model import UNDETERMINED, TrigramLanguageModel
from tillwatch.llm.markup import (
    extract_declared_language,
    extract_domain,
    extract_host,
    extract_tld,
    extract_visible_text,
)

# Country-code TLDs whose sites are mostly in one language.
TLDS_BY_LANGUAGE = {
    "de": ("at", "de"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "zh": ("cn", "tw"),
}


@dataclass(frozen=True)
class LanguageIdConfig:
    """Prior hyperparameters and the confidence threshold for accepting a prediction.

    ``prior_votes`` is the pseudo-count given to the prior inherited from the parent level. A country-code TLD
    multiplies the odds of its language by ``suffix_odds``. ``declared_reliability`` is the prior probability that a
    declared language is correct.
    """

    prior_votes: float = 10.0
    suffix_odds: float = 10.0
    declared_reliability: float = 0.9
    min_confidence: float = 0.65


def identify_page_languages(
    pages: DataFrame,
    model: TrigramLanguageModel,
    config: LanguageIdConfig = LanguageIdConfig(),
) -> DataFrame:
    """Run ``identify_languages`` on raw web pages with ``url`` and ``html`` columns."""
    html = F.col("html")
    return identify_languages(
        pages,
        model,
        extract_visible_text(html),
        extract_host(F.col("url")),
        extract_declared_language(html),
        config,
    )


def identify_languages(
    df: DataFrame,
    model: TrigramLanguageModel,
    text: Column,
    host: Column,
    declared: Column | None = None,
    config: LanguageIdConfig = LanguageIdConfig(),
) -> DataFrame:
    """Add the most likely ``language``, its posterior probability as ``confidence``, and an ``accepted`` flag.

    A row is accepted if its language is known to the model and the confidence is at least ``min_confidence``. Ties
    are broken alphabetically by language code. ``host`` can be any source identifier.

    Texts that are null, empty or contain no letters get ``und`` with confidence 0. Texts are never truncated. A null
    declared language contributes no evidence. Rows with a null host share one prior. Duplicate rows vote once per
    occurrence, and ids are ignored.
    """
    n_languages = len(model.languages)
    host = host.cast("string")
    text_scores = model.log_likelihoods(
        df.sparkSession, F.coalesce(text, F.lit("")).cast("binary")
    )
    # Encode the declared language as an index into the model's languages. Unknown codes share the last index.
    position = F.array_position(
        F.lit(list(model.languages)), F.lit(None) if declared is None else declared
    )
    declared_index = F.pmod(position - 1, F.lit(n_languages)).cast("int")

    row_votes = df.select(
        host.alias("host"),
        declared_index.alias("declared"),
        _posterior(text_scores).alias("votes"),
    )
    vote_totals = store(
        _sum_votes(row_votes, n_languages, "host", "declared"), "language-votes"
    )
    declared_given_language = _declaration_likelihoods(vote_totals, n_languages, config)
    host_priors = store(
        _host_weights(vote_totals, model.languages, config), "host-priors"
    )

    def predict_language(host_row: Column) -> Column:
        log_prior = F.zip_with(
            host_row["weights"],
            _posterior(text_scores),
            lambda weight, own: F.log(_subtract_clamped(weight, own)),
        )
        declared_scores = F.coalesce(
            F.get(declared_given_language, declared_index),
            F.array_repeat(F.lit(0.0), n_languages),
        )
        return prevent_inlining(
            let(
                _posterior(
                    _add_arrays(_add_arrays(text_scores, log_prior), declared_scores)
                ),
                build_prediction,
            )
        )

    def build_prediction(posterior: Column) -> Column:
        confidence = F.coalesce(F.array_max(posterior), F.lit(0.0))
        top_language = F.get(
            F.lit(list(model.languages)),
            (F.array_position(posterior, confidence) - 1).cast("int"),
        )
        language = F.coalesce(top_language, F.lit(UNDETERMINED))
        accepted = (language != UNDETERMINED) & (confidence >= config.min_confidence)
        return F.struct(
            language.alias("language"),
            confidence.alias("confidence"),
            accepted.alias("accepted"),
        )

    return join_lookup(df, host_priors, {"host": host}, predict_language)


def _host_weights(
    vote_totals: DataFrame, languages: tuple[str, ...], config: LanguageIdConfig
) -> DataFrame:
    """Compute each host's ``weights``: its own votes plus the smoothed prior inherited from its domain."""
    n_languages = len(languages)
    hosts = _sum_votes(vote_totals, n_languages, "host").withColumns(
        {"domain": extract_domain(F.col("host")), "suffix": extract_tld(F.col("host"))}
    )

    def smooth_votes(parent_weights: Column, odds: Column | None = None) -> Column:
        prior_weights = F.zip_with(parent_weights, "votes", _subtract_clamped)
        prior_weights = (
            prior_weights
            if odds is None
            else F.zip_with(prior_weights, odds, lambda weight, factor: weight * factor)
        )
        return F.zip_with(
            "votes",
            _normalise(prior_weights),
            lambda votes, prior: votes + config.prior_votes * prior,
        )

    global_weights = [
        votes + 1 for votes in _sum_votes(vote_totals, n_languages).first()["votes"]
    ]
    tld_matches = (
        F.col("suffix").isin(*TLDS_BY_LANGUAGE.get(language, ()))
        for language in languages
    )
    odds = F.array(
        *(
            F.when(is_match, config.suffix_odds).otherwise(1.0)
            for is_match in tld_matches
        )
    )
    level = _sum_votes(hosts, n_languages, "suffix").withColumn(
        "weights", smooth_votes(F.lit(global_weights), odds)
    )
    for key, child_level in (
        ("suffix", _sum_votes(hosts, n_languages, "suffix", "domain")),
        ("domain", hosts),
    ):
        level = join_lookup(
            child_level,
            level,
            {key: F.col(key)},
            lambda parent: F.struct(smooth_votes(parent["weights"]).alias("weights")),
        )
    return level.select("host", "weights")


def _declaration_likelihoods(
    vote_totals: DataFrame, n_languages: int, config: LanguageIdConfig
) -> Column:
    """Return log P(declared | language) as a literal matrix.

    A code that is declared regardless of the actual language carries little evidence.
    """
    error_prob = (1 - config.declared_reliability) / max(n_languages - 1, 1)
    votes = config.prior_votes * np.where(
        np.eye(n_languages, dtype=bool), config.declared_reliability, error_prob
    )
    for row in _sum_votes(
        vote_totals.filter(F.col("declared").isNotNull()), n_languages, "declared"
    ).collect():
        votes[row["declared"]] += row["votes"]
    return F.lit(np.log(np.maximum(votes / votes.sum(axis=0), 1e-300)).tolist())


def _sum_votes(df: DataFrame, n_languages: int, *keys: str) -> DataFrame:
    sums = (
        F.coalesce(F.sum(F.col("votes")[i]), F.lit(0.0)) for i in range(n_languages)
    )
    return df.groupBy(*keys).agg(F.array(*sums).alias("votes"))


def _subtract_clamped(weight: Column, own: Column) -> Column:
    """Subtract ``own`` from ``weight``, clamping so that rounding errors cannot make the result zero or negative."""
    return F.greatest(weight - own, F.lit(1e-9))


def _add_arrays(left: Column, right: Column) -> Column:
    return F.zip_with(left, right, lambda a, b: a + b)


def _normalise(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        total = F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)
        return let(
            total,
            lambda denominator: F.transform(values, lambda value: value / denominator),
        )

    return let(weights, divide_by_sum)


def _posterior(log_weights: Column) -> Column:
    def shifted_exp(values: Column) -> Column:
        return let(
            F.array_max(values),
            lambda max_value: F.transform(
                values, lambda value: F.exp(value - max_value)
            ),
        )

    return _normalise(let(log_weights, shifted_exp))
