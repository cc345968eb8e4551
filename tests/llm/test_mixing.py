"""Tests for corpus mixing: hand-computed source targets and exact token allocation."""

import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit

from marginwise.errors import InputError
from marginwise.llm import mixing
from marginwise.llm.mixing import MixConfig, allocate_tokens, mix_corpus
from tests.comparison import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents_df, prose, split_words

RECIPE = MixConfig((3, 1, 2), scale=1.5, max_epochs=2)


def compute_sizes(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    return sizes


def test_redistributes_excess_budget_from_capped_sources():
    # Split 1,500 tokens 3:1:2:3. "B" hits its cap immediately, "b" only after redistribution.
    targets = RECIPE.targets({None: 400, "b": 200, "a": 350, "B": 50})
    assert targets == {"B": 100, "a": 250, "b": 400, None: 750}
    named_targets = MixConfig({"a": 1, "b": 2, "absent": 9}, scale=0.5).targets(
        {"a": 10, "b": 10, "c": 2}
    )
    assert named_targets == {"a": Fraction(11, 3), "b": Fraction(22, 3), "c": 0}


def test_allocation_meets_budgets_exactly_and_is_deterministic(spark, many_partitions):
    rng = random.Random(0)
    sources = rng.choices(["a", "b", "c", "hot", None], [1, 1, 1, 3, 1], k=400)
    rows = [
        (n, prose(n, rng.randrange(1, 900)), source) for n, source in enumerate(sources)
    ]
    rows += EDGE_CASE_DOCUMENTS
    docs = make_documents_df(spark, rows)
    sizes = compute_sizes(rows)
    allocations = allocate_tokens(docs, RECIPE).collect()
    targets = RECIPE.targets(sizes)
    assert_rows_equal(
        [row[:4] for row in allocations],
        [
            (n, len(split_words(text)), sizes[s], float(targets[s]))
            for n, text, s in rows
        ],
    )
    for source, target in targets.items():
        source_rows = [row for row in allocations if row.source == source]
        epochs = round(target) // sizes[source]
        assert sum(row.taken for row in source_rows) == round(target)
        assert all(
            epochs * row.size <= row.taken <= min(epochs + 1, 2) * row.size
            for row in source_rows
        )
        assert sum(row.taken % (row.size or 1) > 0 for row in source_rows) <= 1
    assert_rows_equal(allocate_tokens(docs.repartition(5), RECIPE), allocations)


def test_budget_cutoff_within_duplicate_rows_with_explicit_token_counts(spark):
    docs = make_documents_df(spark, [(1, "same", "a")] * 5)
    allocations = allocate_tokens(docs, MixConfig([1], scale=0.5), size=lit(10))
    assert_rows_equal(allocations.select("taken"), zip([10, 10, 5, 0, 0]))


def test_per_source_budget_cutoffs_within_duplicate_rows_across_partitions(
    spark, many_partitions
):
    docs = make_documents_df(
        spark, [(1, "one two three", source) for source in ("a", None)] * 500
    )
    allocations = allocate_tokens(docs, MixConfig({"a": 2, None: 1}, scale=1 / 3))
    assert_rows_equal(
        allocations.groupBy("source", "taken").count(),
        [("a", 3, 222), ("a", 1, 1), ("a", 0, 277), (None, 3, 111), (None, 0, 389)],
    )


def test_upsampling_repeats_full_rows_and_truncates_last_copy(spark):
    docs = make_documents_df(
        spark, [(1, " one\ttwo  three\nfour ", "a"), (2, None, "a")]
    )
    mixed = mix_corpus(docs, MixConfig([1], scale=2.75))
    assert mixed.dtypes == docs.dtypes
    texts = [" one\ttwo  three\nfour "] * 2 + [" one\ttwo  three"]
    assert_rows_equal(
        mixed.select("text", col("size")["size"]), [(text, 1) for text in texts]
    )


def test_mix_meets_targets_for_edge_case_documents(spark):
    mixed = mix_corpus(make_documents_df(spark, EDGE_CASE_DOCUMENTS), RECIPE).select(
        "doc_id", "text", "source"
    )
    targets = RECIPE.targets(compute_sizes(EDGE_CASE_DOCUMENTS))
    assert compute_sizes(mixed.collect()) == {
        source: round(target) for source, target in targets.items()
    }


def test_handles_empty_input_and_rejects_too_many_sources(spark, monkeypatch):
    assert allocate_tokens(make_documents_df(spark, []), RECIPE).isEmpty()
    monkeypatch.setattr(mixing, "MAX_SOURCES", 2)
    with pytest.raises(InputError):
        allocate_tokens(make_documents_df(spark, EDGE_CASE_DOCUMENTS), RECIPE)
