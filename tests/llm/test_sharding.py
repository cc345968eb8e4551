"""Test sampled range boundaries and the shard assignments based on them."""

import random
from bisect import bisect_right
from collections import Counter, defaultdict
from itertools import pairwise

import pytest
from pyspark.sql.functions import col, lit

from marginwise.llm.key_ranges import compute_balanced_ranges, range_index
from marginwise.llm.sharding import assign_shards, write_shards
from marginwise.schemas import INTEGER, TEXT, make_schema
from marginwise.session import create_small_dataframe
from tests.comparison import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents_df
from tests.physical_plans import get_physical_plan

RECORDS_SCHEMA = make_schema(key=TEXT, size=INTEGER)


def assert_contiguous_slots(sharded_rows):
    slots_by_shard = defaultdict(list)
    for row in sharded_rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize(
    "splitters", [[], ["b"], ["", "a", "a\0", "b", "é", "\uffff", "😀"]]
)
def test_range_index_follows_code_point_order(spark, splitters):
    keys = ["", "a", "a\0", "ab", "b", "z", "é", "\uffff", "😀", "😁"]
    keys_df = create_small_dataframe(spark, zip(keys), make_schema(key=TEXT))
    actual = keys_df.select("key", range_index(col("key"), splitters))
    assert_rows_equal(actual, [(key, bisect_right(splitters, key)) for key in keys])


def test_only_single_key_ranges_exceed_size_limits(spark):
    rng = random.Random(0)
    records = (
        [(f"a{n:05}", 1) for n in range(2_000)]
        + [("hot", 5)] * 1_000
        + [("huge", 10**6)]
    )
    records += [(str(rng.random()), rng.randrange(1, 5_000)) for _ in range(1_000)]
    ranges = compute_balanced_ranges(
        create_small_dataframe(spark, records, RECORDS_SCHEMA), 40
    )
    total_size = sum(size for _, size in records)
    assert (sum(r.rows for r in ranges), sum(r.size for r in ranges)) == (
        len(records),
        total_size,
    )
    assert all(lower.last < upper.first for lower, upper in pairwise(ranges))
    assert all(
        r.first == r.last or (r.rows <= 100 and r.size <= total_size / 40)
        for r in ranges
    )
    assert len(ranges) < 200


def test_shards_are_balanced_with_skewed_text(spark):
    rng = random.Random(1)
    texts = [f"{n} " + "é" * rng.randrange(200) for n in range(2_000)] * 2 + [
        "x" * 200
    ] * 2_000
    docs = make_documents_df(spark, enumerate(texts)).select("doc_id", "text")
    sharded_df = assign_shards(docs, 8)
    sharded_rows = sharded_df.collect()
    assert sorted((row.doc_id, row.text) for row in sharded_rows) == list(
        enumerate(texts)
    )
    assert_contiguous_slots(sharded_rows)

    shard_sizes = Counter()
    shards_by_text = defaultdict(set)
    for row in sharded_rows:
        shard_sizes[row.shard] += len(row.text.encode()) + 1
        shards_by_text[row.text].add(row.shard)
    assert [shard_sizes[shard] for shard in range(8)] == pytest.approx(
        [shard_sizes.total() / 8] * 8, rel=0.03
    )
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        "x" * 200
    ]
    assert_rows_equal(assign_shards(docs.repartition(5), 8), sharded_rows)
    assert not any(
        keyword in get_physical_plan(sharded_df)
        for keyword in ("Python", "Arrow", "hashpartitioning")
    )


def test_shards_are_balanced_when_half_the_rows_are_duplicates(spark):
    rows = [(None, "same")] * 1_500 + [(n, f"{n:04}") for n in range(1_500)]
    sharded_df = assign_shards(make_documents_df(spark, rows), 8)
    sharded_rows = sharded_df.select("doc_id", "text", "shard", "slot").collect()
    assert Counter((row.doc_id, row.text) for row in sharded_rows) == Counter(rows)
    assert_contiguous_slots(sharded_rows)
    assert list(Counter(row.shard for row in sharded_rows).values()) == pytest.approx(
        [375] * 8, rel=0.04
    )


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_DOCUMENTS, EDGE_CASE_DOCUMENTS[:1], []], ids=len
)
def test_write_shards_preserves_edge_case_rows_and_columns(spark, tmp_path, rows):
    docs = make_documents_df(spark, rows).withColumns(
        {"shard": lit("old"), "slot": lit("old")}
    )
    stored_df = write_shards(docs, str(tmp_path / "shards"), 4)
    assert sorted(stored_df.columns) == sorted(docs.columns)
    assert_rows_equal(stored_df.select("doc_id", "text", "source"), rows)
    assert_contiguous_slots(stored_df.select("shard", "slot").collect())
