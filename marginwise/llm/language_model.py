"""Naive Bayes language identification model over hashed byte trigrams."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from marginwise.errors import InputError
from marginwise.llm.batches import slice_by_bytes
from marginwise.llm.text import coalesce_empty
from marginwise.workers import Batches, map_batches

MAX_LANGUAGES = 256

_NUM_BUCKETS = 1 << 16
_GRAM_BYTES = 3
_SMOOTHING_WEIGHT = 0.01
_COUNTS_SCHEMA = pa.schema({"cell": pa.int64(), "count": pa.int64()})


@dataclass(frozen=True)
class LanguageModel:
    """The log-probability of each trigram bucket (rows) in each of the ``languages`` (columns)."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    def log_likelihoods(self, text: str) -> np.ndarray:
        """Return the log-likelihood of ``text`` in each language, relative to the maximum.

        Each byte appears in three trigrams, so scores are scaled to count it only once.
        """
        buckets, counts = np.unique(_hash_trigrams(text.encode()), return_counts=True)
        scores = counts @ self.log_probabilities[buckets] / _GRAM_BYTES
        return scores - scores.max(initial=-np.inf)


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train a model on the trigram counts of every ``text`` that has a ``lang`` label.

    Each task emits one table of partial counts. Every language is interpolated with the average
    distribution using the same weight, so languages with more data have no advantage. Raises
    ``InputError`` if there are more than ``MAX_LANGUAGES`` distinct labels.
    """
    labelled = docs.filter(coalesce_empty("lang") != "")
    distinct_langs = (
        labelled.select("lang").distinct().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    lang_to_index = {lang: index for index, (lang,) in enumerate(distinct_langs)}
    if len(lang_to_index) > MAX_LANGUAGES:
        raise InputError(f"More than {MAX_LANGUAGES} language labels")

    def count_trigrams(batches: Batches) -> Batches:
        counts = np.zeros((len(lang_to_index), _NUM_BUCKETS), np.int64)
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"]):
                langs, texts = (
                    column[row_slice].to_pylist() for column in batch.columns
                )
                for lang, text in zip(langs, texts, strict=True):
                    np.add.at(counts[lang_to_index[lang]], _hash_trigrams(text), 1)
        cells = np.flatnonzero(counts)
        yield pa.record_batch([cells, counts.ravel()[cells]], schema=_COUNTS_SCHEMA)

    text_bytes = coalesce_empty("text").cast("binary").alias("text")
    texts = labelled.select(make_valid_utf8("lang"), text_bytes)
    totals = (
        map_batches(texts, count_trigrams, _COUNTS_SCHEMA)
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    counts = np.zeros((len(lang_to_index), _NUM_BUCKETS))
    counts.flat[totals[0].to_numpy()] = totals[1].to_numpy()

    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    background = (frequencies.sum(axis=0) + 1 / _NUM_BUCKETS) / (len(lang_to_index) + 1)
    smoothed = (1 - _SMOOTHING_WEIGHT) * frequencies + _SMOOTHING_WEIGHT * background
    return LanguageModel(
        tuple(lang_to_index), np.log(smoothed).T.astype(np.float32, order="C")
    )


def _hash_trigrams(text: bytes) -> np.ndarray:
    data = np.frombuffer(b" " + text.lower().replace(b"\n", b" ") + b" ", np.uint8)
    data = data.astype(np.uint32)
    return (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * 2_654_435_761 >> 16
