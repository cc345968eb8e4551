"""Document quality filters based on length, repetition and the proportion of content lines."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    floor,
    posexplode_outer,
    struct,
    xxhash64,
)

from marginwise.llm.batches import map_texts
from marginwise.llm.line_crf import LineCrf
from marginwise.llm.text_measures import (
    LINE_FEATURES,
    count_repeated_words,
    count_symbols,
    extract_line_features,
    split_nonblank_lines,
)

# Prior feature weights for the untrained line model. Positive weights favour content.
_PRIOR_WEIGHTS = {
    "bias": 1.5,
    "log_words": 1.0,
    "ends_sentence": 1.0,
    "symbols_per_word": -12.0,
    "shouts_per_word": -4.0,
    "capital_share": -6.0,
    "digit_share": -5.0,
    "stutter_share": -10.0,
    "is_repeat": -6.0,
    "is_notice": -6.0,
}
DEFAULT_LINE_MODEL = LineCrf(
    np.array([_PRIOR_WEIGHTS[name] for name in LINE_FEATURES]),
    np.array([[0, -0.5], [-0.5, 0]]),
)

_LINES_PER_RUN = 4
_LINES_PER_SEQUENCE = 16
_FEATURES_TYPE = pa.list_(pa.list_(pa.float64()))
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_METRICS_TYPE = pa.struct(
    {
        **dict.fromkeys(_COUNT_COLUMNS, pa.int64()),
        "content_share": pa.float64(),
        "is_content": pa.list_(pa.bool_()),
    }
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet to pass the quality filter."""

    min_words: int = 20
    max_repeat_percent: int = 30
    min_content_share: float = 0.5


def train_line_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 5_000,
    max_lines: int = 40_000,
) -> LineCrf:
    """Fit the line model to ``labels``, which gives a ``quality`` of 0 or 1 per ``doc_id``.

    Trains on at most ``max_lines`` lines from at most ``max_documents`` labelled ids, both sampled
    by hash. A line is labelled as content if its document has quality 1 and it is neither a repeat
    nor a notice. Short runs of lines from different documents are concatenated into sequences, so
    that the training data includes label transitions.

    Null, unmatched and conflicting labels are dropped, and rows are deduplicated. Returns
    ``DEFAULT_LINE_MODEL`` unless the sample contains both high- and low-quality documents.
    """
    sampled_labels = (
        labels.filter(col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
        .filter(col("quality").isin(0, 1))
        .orderBy(xxhash64("doc_id"))
        .limit(max_documents)
    )
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .distinct()
    )
    lines = examples.select(
        xxhash64("doc_id", "text").alias("document"),
        "quality",
        posexplode_outer(map_texts("text", _extract_features, _FEATURES_TYPE)).alias(
            "line", "features"
        ),
    ).filter(col("line").isNotNull())
    run_key = xxhash64("document", floor(col("line") / _LINES_PER_RUN))
    sample = (
        lines.orderBy(run_key, "line")
        .limit(max_lines)
        .select("quality", "features")
        .toArrow()
    )

    sample = sample[: len(sample) - len(sample) % _LINES_PER_SEQUENCE]
    is_high_quality = sample["quality"].to_numpy().reshape(-1, _LINES_PER_SEQUENCE) == 1
    if is_high_quality.all() or not is_high_quality.any():
        return DEFAULT_LINE_MODEL
    features = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(*is_high_quality.shape, -1)
    )
    flags = features[
        ..., [LINE_FEATURES.index("is_repeat"), LINE_FEATURES.index("is_notice")]
    ]
    return DEFAULT_LINE_MODEL.refit(
        features, (is_high_quality & ~flags.any(axis=-1)).astype(np.int64)
    )


def evaluate_quality(
    docs: DataFrame,
    model: LineCrf = DEFAULT_LINE_MODEL,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return each document's ``doc_id``, metrics, ``base_failed``, ``kept`` and line labels.

    ``word_chars`` counts code points in words, ``n_symbols`` the characters ``#*$%&|<>``,
    ``n_dup_lines`` the duplicates of earlier lines, and ``n_repeat_words`` the words in repeated
    8-grams. ``base_failed`` flags documents with too few words or too many repeated words.
    ``is_content`` labels each non-blank line, and ``content_share`` is the fraction of those lines'
    bytes labelled as content. Values equal to a threshold pass. No shuffle is needed.

    Null, empty and blank texts score 0 on every metric and fail; long texts are not truncated.
    Duplicate rows and rows with null ids are evaluated normally. Other columns are ignored, and
    empty input returns no rows.
    """
    metrics_df = docs.select("doc_id", _metrics_column(model).alias("measures"))
    return metrics_df.select(
        "doc_id",
        *[f"measures.{name}" for name in _COUNT_COLUMNS],
        _fails_base_rules(thresholds).alias("base_failed"),
        _passes_quality_filter(thresholds).alias("kept"),
        "measures.content_share",
        "measures.is_content",
    )


def drop_low_quality(
    docs: DataFrame,
    model: LineCrf = DEFAULT_LINE_MODEL,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with their columns and text unchanged."""
    metrics_df = docs.select(
        struct("*").alias("document"), _metrics_column(model).alias("measures")
    )
    return metrics_df.filter(_passes_quality_filter(thresholds)).select("document.*")


def _fails_base_rules(thresholds: QualityThresholds) -> Column:
    n_words = col("measures.n_words")
    n_repeated = col("measures.n_repeat_words")
    return (n_words < thresholds.min_words) | (
        100 * n_repeated > thresholds.max_repeat_percent * n_words
    )


def _passes_quality_filter(thresholds: QualityThresholds) -> Column:
    return ~_fails_base_rules(thresholds) & (
        col("measures.content_share") >= thresholds.min_content_share
    )


def _metrics_column(model: LineCrf) -> Column:
    def compute_batch_metrics(texts: pa.StringArray) -> pa.Array:
        return pa.array(
            [_compute_text_metrics(text, model) for text in texts.to_pylist()],
            _METRICS_TYPE,
        )

    return map_texts("text", compute_batch_metrics, _METRICS_TYPE)


def _compute_text_metrics(text: str, model: LineCrf) -> tuple:
    data = text.encode()
    words = data.split()
    lines = split_nonblank_lines(data)
    n_whitespace = len(data) - sum(map(len, words))
    is_content = model.decode(extract_line_features(lines))
    return (
        len(words),
        len(text) - n_whitespace,
        count_symbols(data),
        len(lines) - len(set(lines)),
        count_repeated_words(words),
        sum(map(len, compress(lines, is_content))) / max(sum(map(len, lines)), 1),
        is_content,
    )


def _extract_features(texts: pa.StringArray) -> pa.Array:
    encoded = texts.cast(pa.binary()).to_pylist()
    return pa.array(
        [
            extract_line_features(split_nonblank_lines(text)).tolist()
            for text in encoded
        ],
        _FEATURES_TYPE,
    )
