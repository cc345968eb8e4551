"""Test quality metrics and the line CRF against brute-force references. Junk texts are synthetic."""

import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from marginwise.llm.line_crf import LineCrf
from marginwise.llm.quality import (
    DEFAULT_LINE_MODEL,
    drop_low_quality,
    evaluate_quality,
    train_line_model,
)
from marginwise.llm.queries import read_table
from tests.comparison import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents_df, prose, split_words
from tests.physical_plans import get_physical_plan


def reference_quality_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[n : n + 8]) for n in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        n + k
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def make_numbered_words(start, count):
    return " ".join(f"w{n}" for n in range(start, start + count))


def make_menu_text(seed, num_entries):
    return " | ".join(split_words(prose(seed, num_entries)))


def test_quality_counts_and_base_thresholds_match_reference(spark):
    rng = random.Random(0)
    fragments = ["a ", "b ", "a\n", "é|\r\n"]
    texts = ["".join(rng.choices(fragments, [9, 3, 2, 1], k=n)) for n in range(90)]
    texts += [
        make_numbered_words(0, 19),
        make_numbered_words(0, 20),
        "x " * 8,
        "x " * 9,
    ]
    texts += [
        f"{make_numbered_words(0, 15)} {make_numbered_words(100, n)} {make_numbered_words(0, 15)}"
        for n in (69, 70)
    ]
    rows = [*EDGE_CASE_DOCUMENTS, *enumerate(texts)]
    quality_df = evaluate_quality(make_documents_df(spark, rows))
    actual = quality_df.collect()
    assert_rows_equal(
        [row[:7] for row in actual],
        [(row[0], *reference_quality_counts(row[1])) for row in rows],
    )
    assert not any(row.kept and row.base_failed for row in actual)
    assert evaluate_quality(make_documents_df(spark, [])).isEmpty()


def test_filters_documents_by_content_ratio(spark):
    mostly_content = "\n".join(
        [make_menu_text(1, 6), "", prose(2, 60), "All rights reserved"]
    )
    mostly_boilerplate = "\n".join(
        [make_menu_text(1, 40), prose(3, 25), make_menu_text(4, 40)]
    )
    docs = make_documents_df(
        spark,
        [
            (1, mostly_content),
            (2, mostly_boilerplate),
            (3, None),
            (None, mostly_content),
            (1, mostly_content),
        ],
    )
    labels = {
        row.doc_id: (row.is_content, row.kept)
        for row in evaluate_quality(docs).collect()
    }
    assert labels[1] == ([False, True, True, False], True)
    assert labels[2] == ([False, True, False], False)

    filtered_df = drop_low_quality(docs)
    assert get_physical_plan(filtered_df).count("ArrowEvalPython") == 1
    assert filtered_df.dtypes == docs.dtypes
    assert_rows_equal(
        filtered_df.select("doc_id", "text"),
        [(1, mostly_content), (1, mostly_content), (None, mostly_content)],
    )


@pytest.mark.parametrize("length", [1, 2, 7])
def test_viterbi_and_marginals_match_brute_force(length):
    rng = np.random.default_rng(length)
    label_sequences = np.array(list(product([0, 1], repeat=length)))
    for _ in range(20):
        model = LineCrf(rng.normal(size=3), rng.normal(size=(2, 2)))
        features = rng.normal(size=(length, 3))
        transition_scores = [
            sum(model.transitions[a, b] for a, b in pairwise(seq))
            for seq in label_sequences
        ]
        probabilities = np.exp(
            label_sequences @ (features @ model.weights) + transition_scores
        )
        probabilities /= probabilities.sum()
        content_marginals, transition_counts = model.marginals(features[None])
        assert (
            model.decode(features) == label_sequences[probabilities.argmax()].tolist()
        )
        assert content_marginals[0] == pytest.approx(probabilities @ label_sequences)
        transitions_to_content = (label_sequences[:, 1:] > label_sequences[:, :-1]).sum(
            axis=1
        )
        assert transition_counts[0, 1] == pytest.approx(
            probabilities @ transitions_to_content
        )


def test_fitted_crf_outperforms_per_line_baseline():
    rng = np.random.default_rng(0)
    labels = np.cumsum(rng.random((400, 16)) < 0.1, axis=1) % 2 ^ rng.integers(
        0, 2, (400, 1)
    )
    features = (2 * labels - 1 + rng.normal(size=labels.shape))[..., None]
    model = LineCrf(np.zeros(1), np.zeros((2, 2))).refit(features[:200], labels[:200])
    baseline_accuracy = np.mean((features[200:, :, 0] > 0) == labels[200:])
    assert (
        np.mean([model.decode(seq) for seq in features[200:]] == labels[200:])
        > baseline_accuracy + 0.05
    )


def test_predictions_match_held_out_labels(spark, data_root):
    docs, labels = (
        read_table(spark, f"{data_root}/sf0.01", t) for t in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 2 == 0
    model = train_line_model(docs, labels.filter(~is_held_out))
    assert model is not DEFAULT_LINE_MODEL
    base_passed_df = evaluate_quality(docs, model).filter("NOT base_failed")
    held_out_df = base_passed_df.join(labels.filter(is_held_out), "doc_id")
    keep_rates = dict(
        held_out_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.1


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []], ids=len)
def test_training_without_negative_examples_returns_default_model(spark, rows):
    labels = spark.sql(
        "VALUES (6, 1), (6, 1), (7, 0), (7, 1), (NULL, 0), (4, NULL), (1, 0), (404, 0) "
        "AS labels(doc_id, quality)"
    )
    assert (
        train_line_model(make_documents_df(spark, rows), labels) is DEFAULT_LINE_MODEL
    )
