"""Combine a row's language signals using Bayes' rule.

    P(language | signals) ~ P(text | language) * P(declared | language) * P(language | host)

Only the first factor needs labelled data. The others are estimated from all rows, each of which casts a
soft vote based on its text alone. A declaration therefore gets little weight where templates declare the
same language on every page. The host prior uses hierarchical smoothing: host votes are smoothed towards
the domain, the domain towards its suffix (TLD), and the suffix towards the whole corpus. A row's own vote
is excluded at the host, domain and suffix levels.

Distributions are arrays in the order of the model's languages.
"""

from collections.abc import Collection, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_repeat,
    coalesce,
    col,
    get,
    greatest,
    lit,
    lower,
    regexp_extract,
    substring_index,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, DoubleType

from tillhouse.functions.columns import with_columns_computed_once
from tillhouse.llm.documents import sanitize_text, anti_join_documents
from tillhouse.llm.expressions import array_literal
from tillhouse.llm.language.clues import document_clues
from tillhouse.llm.language.text_model import UNDETERMINED, TextModel
from tillhouse.llm.ragged import RaggedArray
from tillhouse.llm.tasks import Columns, map_column
from tillhouse.operators.balance import skew_safe_join
from tillhouse.sources.scratch import materialize

MIN_CONFIDENCE = 0.65
# Pseudo-count, in votes, that weights the parent level in a prior and the defaults below in the estimates.
PRIOR_VOTES = 20.0
# Priors, updated by the votes, that a declaration is correct and that a country's site uses its main language.
DECLARATION_TRUST = 0.9
COUNTRY_TRUST = 0.8
# Country-code TLDs of countries with one dominant language.
COUNTRY_SUFFIXES = {
    "de": ("at", "de"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "ko": ("kr",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "zh": ("cn", "tw"),
}

_HOST_LEVELS = ("suffix", "domain", "host")
# The registered domain: a host's last two labels, or three under second-level domains such as co.uk.
_DOMAIN_PATTERN = r"(?:^|\.)([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+))$"


def identify(
    signals: DataFrame, model: TextModel, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Replace the signals (text, declared, host) with ``language``, ``confidence``, ``text_language`` and ``kept``.

    ``confidence`` is the posterior probability of ``language``, and ``text_language`` is the text-only
    prediction. ``kept`` is true if the row is in one of the model's languages with at least
    ``min_confidence``. Texts are not truncated.

    Text that is null, empty or has no letters is ``UNDETERMINED`` with confidence 0, regardless of the other
    signals. Null or unknown declarations are ignored, and rows without a host share one prior. Ties are
    broken alphabetically by language. Duplicate rows each vote, and empty input returns an empty DataFrame.
    Other columns are passed through unless their names collide with an output column.
    """
    languages = model.languages
    language_names = lit(list(languages))
    passthrough_cols = signals.drop(
        "text", "declared", "host", "language", "confidence", "text_language", "kept"
    ).columns
    df = signals.select(
        *(
            signals[f"`{name}`"].alias(f"carried_{index}")
            for index, name in enumerate(passthrough_cols)
        ),
        sanitize_text().alias("text"),
        coalesce(
            array_position(language_names, lower("declared")) % len(languages), lit(0)
        ).alias("declared"),
        lower(sanitize_text("host")).alias("host"),
    )
    vote_schema = "has_letters boolean, vote array<double>"
    df = materialize(
        map_column(df, "text", partial(_compute_text_votes, model), vote_schema)
    )

    corpus_prior, declaration_probs = _estimate_corpus_probabilities(df, len(languages))
    df = _with_prior(
        skew_safe_join(df, _aggregate_votes_by_host(df, len(languages)), "host"),
        corpus_prior,
        languages,
    )
    declaration_likelihood = array_literal(
        declaration_probs.tolist(), ArrayType(DoubleType())
    )[col("declared")]
    df = with_columns_computed_once(
        df,
        {
            "odds": _multiply_arrays(
                _multiply_arrays(col("vote"), col("prior")), declaration_likelihood
            )
        },
    )

    def predict_language(scores_col: str) -> Column:
        top_language = get(
            language_names,
            (array_position(scores_col, array_max(scores_col)) - 1).cast("int"),
        )
        return when(col("has_letters"), top_language).otherwise(UNDETERMINED)

    confidence = when(
        col("has_letters"), F.round(array_max("odds") / _sum_array(col("odds")), 6)
    ).otherwise(0.0)
    return df.select(
        *(
            col(f"carried_{index}").alias(name)
            for index, name in enumerate(passthrough_cols)
        ),
        predict_language("odds").alias("language"),
        confidence.alias("confidence"),
        predict_language("vote").alias("text_language"),
        (
            (predict_language("odds") != UNDETERMINED) & (confidence >= min_confidence)
        ).alias("kept"),
    )


def keep_languages(
    documents: DataFrame,
    model: TextModel,
    wanted: Collection[str] | None = None,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Return the documents kept by ``identify``, limited to ``wanted`` languages if given, preserving all columns."""
    is_wanted = col("kept") & col("language").isin(
        list(model.languages if wanted is None else wanted)
    )
    return anti_join_documents(
        documents,
        identify(document_clues(documents), model, min_confidence).filter(~is_wanted),
    )


def _compute_text_votes(model: TextModel, texts: pa.Array) -> Columns:
    """Compute each text's likelihoods, normalized to sum to 1. Texts without letters get an all-zero vote."""
    has_letters, log_likelihoods = model.log_likelihoods(texts)
    votes = np.exp(log_likelihoods - log_likelihoods.max(axis=1, keepdims=True))
    votes *= (has_letters / votes.sum(axis=1))[:, None]
    return (
        has_letters,
        RaggedArray(
            votes.ravel(), np.arange(len(texts) + 1) * votes.shape[1]
        ).to_arrow(),
    )


def _estimate_corpus_probabilities(
    df: DataFrame, n_languages: int
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate ``P(language)`` and ``P(declared | language)``.

    The latter has one row for no declaration, followed by one row per declared language.
    """
    votes = np.zeros((n_languages, n_languages))
    for declared, vote_totals in (
        df.groupBy("declared").agg(_sum_votes("vote", n_languages)).collect()
    ):
        votes[declared] = vote_totals
    is_correct = np.eye(n_languages - 1, n_languages)
    smoothed_votes = votes[1:] + PRIOR_VOTES * (
        DECLARATION_TRUST * is_correct + (1 - DECLARATION_TRUST) / n_languages
    )
    declaration_probs = np.vstack(
        [np.ones(n_languages), smoothed_votes / smoothed_votes.sum(axis=0)]
    )
    return (votes.sum(axis=0) + 1) / (votes.sum() + n_languages), declaration_probs


def _aggregate_votes_by_host(df: DataFrame, n_languages: int) -> DataFrame:
    """Return one row per host with the vote totals at each level in ``_HOST_LEVELS``."""
    hosts = df.groupBy("host").agg(_sum_votes("vote", n_languages).alias("host_votes"))
    hosts = hosts.withColumn("domain", regexp_extract("host", _DOMAIN_PATTERN, 1))
    hosts = joined = materialize(
        hosts.withColumn("suffix", substring_index("domain", ".", -1))
    )
    for level in ("domain", "suffix"):
        level_votes = hosts.groupBy(level).agg(
            _sum_votes("host_votes", n_languages).alias(f"{level}_votes")
        )
        joined = skew_safe_join(joined, level_votes, level)
    return joined


def _with_prior(
    df: DataFrame, corpus_prior: np.ndarray, languages: Sequence[str]
) -> DataFrame:
    """Add a ``prior`` column holding ``P(language | host)``."""
    prior = lit(corpus_prior.tolist())
    for language in sorted(COUNTRY_SUFFIXES.keys() & languages):
        country_prior = (1 - COUNTRY_TRUST) * corpus_prior + COUNTRY_TRUST * (
            np.array(languages) == language
        )
        prior = when(
            col("suffix").isin(*COUNTRY_SUFFIXES[language]), lit(country_prior.tolist())
        ).otherwise(prior)
    for level in _HOST_LEVELS:
        other_votes = zip_with(
            f"{level}_votes", "vote", lambda total, own: greatest(total - own, lit(0.0))
        )
        smoothed = zip_with(
            other_votes,
            prior,
            lambda votes, parent_prior: votes + PRIOR_VOTES * parent_prior,
        )
        prior = _multiply_arrays(
            smoothed,
            array_repeat(1 / (_sum_array(other_votes) + PRIOR_VOTES), len(languages)),
        )
    return df.withColumn("prior", prior)


def _sum_votes(votes_col: str, n_languages: int) -> Column:
    return array(*(F.sum(col(votes_col)[index]) for index in range(n_languages)))


def _multiply_arrays(left: Column, right: Column) -> Column:
    return zip_with(left, right, lambda x, y: x * y)


def _sum_array(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
