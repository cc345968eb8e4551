"""Identify a page's language by combining evidence from its text, markup, URL and host.

    posterior = P(text | language) * P(declared | language) * P(language | host, domain, suffix)

Only the first factor is trained on labels. The others are estimated from the input by aggregating
text-only predictions, so a declared language is trusted to the extent that it agrees with the text
across the corpus.
"""

from __future__ import annotations

from collections.abc import Sequence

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
    element_at,
    exp,
    greatest,
    lit,
    ln,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    size,
    substring_index,
    transform,
    zip_with,
)

from marginwise.functions.arithmetic import constant_array
from marginwise.llm.batches import map_texts
from marginwise.llm.html_lines import parse_page
from marginwise.llm.language_model import LanguageModel
from marginwise.llm.urls import extract_host
from marginwise.operators.joins import lookup_join
from marginwise.session import materialize_table

UNDETERMINED = "und"

# Country-code TLDs, grouped by the language that most of their sites use.
_COUNTRY_SUFFIXES = {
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
_DOMAIN = r"(?:^|\.)([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+))$"
_SITE_LEVELS = ("suffix", "domain", "host")
_EVIDENCE_TYPE = pa.struct({"declared": pa.string(), "scores": pa.list_(pa.float64())})


def identify_languages(
    pages: DataFrame, model: LanguageModel, smoothing: float = 5.0
) -> DataFrame:
    """Predict the language of each page.

    Returns ``page_id``, ``url``, ``lang``, ``confidence``, ``text_lang`` and ``declared_lang``.

    Priors are smoothed hierarchically (host towards domain, suffix and then corpus), with a
    pseudocount of ``smoothing`` pages per level. Each level excludes the child being estimated, so
    a page never votes for itself. Texts are read once; only a few numbers per page are shuffled.

    A page without text has a null ``text_lang`` and is classified from the other evidence; long
    pages are parsed in full. Pages without a host are grouped as one host. Ties go to the first
    language in order, and a model without languages returns ``und``. Rows with null ids and
    duplicate rows are preserved and each contribute a vote. Other columns are ignored, and empty
    input produces empty output.
    """
    if smoothing <= 0:
        raise ValueError("smoothing must be positive")
    languages = model.languages or (UNDETERMINED,)
    labels = constant_array(languages, "string")
    evidence = materialize_table(_extract_evidence(pages, model, labels))

    # The first row holds the votes of pages that declare no known language.
    votes = np.zeros((len(languages) + 1, len(languages)))
    for declared, sums in _sum_votes(evidence, ["declared"], len(languages)).collect():
        votes[declared] = sums
    confusion = votes + 1 + smoothing * np.eye(*votes.shape, k=-1)
    declared_scores = np.log(confusion / confusion.sum(axis=0))
    corpus_prior = (votes.sum(axis=0) + 1) / (votes.sum() + len(languages))

    host_counts = _compute_smoothed_host_counts(
        evidence, languages, corpus_prior, smoothing
    )
    prior = _normalize_array(_subtract_arrays(col("counts"), col("votes")))
    markup_scores = constant_array(declared_scores.tolist(), "array<double>")[
        col("declared")
    ]
    posterior = _softmax(
        _add_arrays(_add_arrays(col("scores"), markup_scores), transform(prior, ln))
    )
    scored = lookup_join(evidence, host_counts, ["host"]).withColumn(
        "posterior", posterior
    )
    return scored.select(
        "page_id",
        "url",
        _argmax_label(labels, col("posterior")).alias("lang"),
        array_max("posterior").alias("confidence"),
        "text_lang",
        "declared_lang",
    )


def _extract_evidence(
    pages: DataFrame, model: LanguageModel, labels: Column
) -> DataFrame:
    def parse_and_score(markup: pa.StringArray) -> pa.Array:
        evidence = []
        for lines, declared in map(parse_page, markup.to_pylist()):
            text = " ".join(line.text for line in lines) if model.languages else ""
            evidence.append((declared, model.log_likelihoods(text) if text else None))
        return pa.array(evidence, _EVIDENCE_TYPE)

    host = regexp_replace(extract_host("url"), r"^.*@|\.?(?::\d*)?$", "")
    parsed_pages = pages.select(
        "page_id",
        "url",
        host.alias("host"),
        map_texts("html", parse_and_score, _EVIDENCE_TYPE).alias("found"),
    )
    scores = col("found.scores")
    zeros = array_repeat(lit(0.0), size(labels))
    primary_tag = regexp_extract(lower("found.declared"), r"^\s*([a-z]+)", 1)
    declared = nullif(primary_tag, lit(""))
    return parsed_pages.select(
        "page_id",
        "url",
        "host",
        regexp_extract("host", _DOMAIN, 1).alias("domain"),
        substring_index("host", ".", -1).alias("suffix"),
        declared.alias("declared_lang"),
        coalesce(array_position(labels, declared), lit(0))
        .cast("int")
        .alias("declared"),
        _argmax_label(labels, scores).alias("text_lang"),
        coalesce(scores, zeros).alias("scores"),
        coalesce(_softmax(scores), zeros).alias("votes"),
    )


def _compute_smoothed_host_counts(
    evidence: DataFrame,
    languages: Sequence[str],
    corpus_prior: np.ndarray,
    smoothing: float,
) -> DataFrame:
    """Return each host's summed votes plus the pseudocounts inherited from its parent levels."""
    num_languages = len(languages)
    votes = col("votes")
    host_votes = materialize_table(_sum_votes(evidence, _SITE_LEVELS, num_languages))
    pseudocounts = [
        smoothing
        * (prob + col("suffix").isin(*_COUNTRY_SUFFIXES.get(lang, ())).cast("int"))
        for lang, prob in zip(languages, corpus_prior.tolist(), strict=True)
    ]
    suffix_votes = _sum_votes(host_votes, _SITE_LEVELS[:1], num_languages)
    smoothed = suffix_votes.withColumn(
        "counts", _add_arrays(votes, array(pseudocounts))
    )
    for depth, level in enumerate(
        (_sum_votes(host_votes, _SITE_LEVELS[:2], num_languages), host_votes), start=1
    ):
        parent_prior = _normalize_array(_subtract_arrays(col("counts"), votes))
        counts = _add_arrays(
            votes, transform(parent_prior, lambda prob: smoothing * prob)
        )
        smoothed = lookup_join(
            level, smoothed.drop("votes"), _SITE_LEVELS[:depth]
        ).withColumn("counts", counts)
    return smoothed.select("host", "counts")


def _sum_votes(df: DataFrame, keys: Sequence[str], num_languages: int) -> DataFrame:
    sums = [F.sum(col("votes")[i]) for i in range(num_languages)]
    return df.groupBy(*keys).agg(array(sums).alias("votes"))


def _add_arrays(left: Column, right: Column) -> Column:
    return zip_with(left, right, lambda a, b: a + b)


def _subtract_arrays(left: Column, right: Column) -> Column:
    return zip_with(left, right, lambda a, b: greatest(a - b, lit(1e-12)))


def _normalize_array(values: Column) -> Column:
    def divide(total: Column) -> Column:
        return transform(values, lambda value: value / total)

    return aggregate(values, lit(0.0), lambda total, value: total + value, divide)


def _softmax(scores: Column) -> Column:
    """Compute the softmax without subtracting the maximum.

    The best text score is 0 and the other terms are moderate, so the sum cannot underflow.
    """
    return _normalize_array(transform(scores, exp))


def _argmax_label(labels: Column, values: Column) -> Column:
    return element_at(labels, array_position(values, array_max(values)).cast("int"))
