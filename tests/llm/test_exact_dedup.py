"""Tests for exact deduplication against a pure-Python reference implementation."""

import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql.functions import coalesce, col, left, lit, sha2

from marginwise.llm import bloom, digest_runs, exact_dedup
from marginwise.llm.digest_runs import MergeTopology
from marginwise.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.comparison import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents_df


def reference_exact_dedup(rows, choose):
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids_by_text[text or ""].append(doc_id)
    for text, ids in ids_by_text.items():
        canonical_id = choose((x for x in ids if x is not None), default=None)
        for index, doc_id in enumerate(ids):
            digest = sha256(text.encode()).hexdigest()
            yield doc_id, canonical_id, len(ids), index == ids.index(
                canonical_id
            ), digest


@pytest.mark.parametrize(
    "keep, choose, fan_in", [("smallest", min, 2), ("largest", max, 16)]
)
def test_finds_duplicates_with_edge_cases_and_skew(
    spark, many_partitions, keep, choose, fan_in
):
    rng = random.Random(0)
    texts = [rng.choice(["hot", f"text {rng.randrange(300)}"]) for _ in range(900)]
    rows = [*EDGE_CASE_DOCUMENTS, *enumerate(texts, start=-450)]
    assert_rows_equal(
        find_exact_duplicates(make_documents_df(spark, rows), keep, fan_in),
        reference_exact_dedup(rows, choose),
    )


@pytest.mark.parametrize("filter_bytes", [1, 2**20])
def test_keeps_one_full_row_per_text_regardless_of_bloom_filter_size(
    spark, monkeypatch, filter_bytes
):
    monkeypatch.setattr(bloom, "MAX_FILTER_BYTES", filter_bytes)
    docs = make_documents_df(spark, EDGE_CASE_DOCUMENTS)
    deduplicated = drop_exact_duplicates(docs, "largest")
    assert deduplicated.dtypes == docs.dtypes
    assert_rows_equal(
        deduplicated.select(
            "doc_id", sha2(coalesce("text", lit("")), 256), col("row")["row"]
        ),
        [
            (row[0], row[4], 1)
            for row in reference_exact_dedup(EDGE_CASE_DOCUMENTS, max)
            if row[3]
        ],
    )


def test_digest_collision_raises(spark, monkeypatch):
    original_text_digest = exact_dedup.text_digest
    monkeypatch.setattr(
        exact_dedup,
        "text_digest",
        lambda text: original_text_digest(left(text, lit(1))),
    )
    with pytest.raises(exact_dedup.DigestCollisionError):
        find_exact_duplicates(make_documents_df(spark, [(1, "ab"), (2, "ac")]))


@pytest.mark.parametrize("nodes, fan_in", [(1, 2), (7, 2), (125, 5), (211, 16)])
def test_digest_routing_is_balanced_and_independent_of_start_node(nodes, fan_in):
    topology = MergeTopology.spanning(nodes, fan_in)
    assert topology.nodes >= nodes and topology.radix <= fan_in

    def route_digest(digest, node):
        run = np.zeros(1, digest_runs._ENTRY_DTYPE)
        run["digest"] = np.frombuffer(digest, "V32")
        for round_number in range(topology.rounds):
            node = topology.deal(run, node, round_number)["node"][0].as_py()
        return node

    for node in range(topology.nodes):
        digest = ((2 * node + 1) * 2**255 // topology.nodes).to_bytes(32)
        assert {
            route_digest(digest, start)
            for start in (0, topology.nodes // 2, topology.nodes - 1)
        } == {node}


def test_empty_input(spark):
    assert find_exact_duplicates(make_documents_df(spark, [])).isEmpty()
