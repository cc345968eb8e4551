"""Test that batches merge into stored tables exactly once, wherever a run is interrupted."""

import random
from collections import Counter
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from marginwise.errors import MissingInputError
from marginwise.jobs.incremental import (
    IncrementalSummary,
    merge_incremental_batch,
    split_raw_tables,
)
from marginwise.jobs.price_changes import REJECTED_TABLE, merge_price_changes
from marginwise.jobs.publish import publish_summary
from marginwise.operators.joins import sum_by_key
from marginwise.operators.summary import build_summary
from marginwise.schemas import INTEGER, SUMMARY_TABLE, RawTables, make_schema
from marginwise.session import create_small_dataframe
from marginwise.sources.database import Database
from marginwise.sources.merge_table import MergeTable
from marginwise.sources.stored_table import Batch
from marginwise.sources.summary_store import load_summary
from tests.comparison import assert_rows_equal
from tests.stops import stopped
from tests.tables import make_df, generate_messy_tables, rows, write_raw_tables

COUNTS_SCHEMA = make_schema(key=INTEGER, times=INTEGER)


@pytest.fixture
def counts(spark, database):
    table = MergeTable(database, "counts", COUNTS_SCHEMA, ["key"], compact_after=3)
    table.create(
        create_small_dataframe(spark, [(1, 1), (2, 1), (None, 1)], COUNTS_SCHEMA)
    )
    return table


def add(table, batch_id, *keys):
    changes_df = create_small_dataframe(
        table.database.spark, [(key, 1) for key in keys], COUNTS_SCHEMA
    )
    table.merge(
        Batch(batch_id),
        changes_df,
        lambda stored_df: sum_by_key([stored_df, changes_df], ["key"]),
    )


def count_rows_per_file(database, table_name):
    paths = Path(database.table(table_name).folder).rglob("*.parquet")
    return Counter({path: pq.read_metadata(path).num_rows for path in paths})


def test_merge_is_idempotent_before_and_after_compaction(counts):
    batches = [
        ("a/b", [1, -1]),
        ("empty", []),
        ("c", [1, None]),
        ("d", [2]),
        ("e", [2]),
    ]
    for batch_id, keys in [batches[0], *batches, *batches]:
        add(counts, batch_id, *keys)
    assert counts.database.table("counts").version().additions == 2
    assert_rows_equal(
        counts.database.sql("FROM counts"), [(-1, 1), (1, 3), (2, 3), (None, 2)]
    )


def test_merge_writes_only_changed_keys(spark, counts):
    counts.create(spark.range(50_000).selectExpr("id AS key", "1 AS times"))
    before = count_rows_per_file(counts.database, "counts")
    add(counts, "batch", 7, 7, 49_000, 60_000)
    after = count_rows_per_file(counts.database, "counts")
    assert before <= after and (after - before).total() == 3


def test_deleted_key_can_be_reinserted(spark, counts):
    deletes_df = create_small_dataframe(spark, [(1, 0), (None, 0)], COUNTS_SCHEMA)
    counts.merge(
        Batch("remove"),
        deletes_df,
        lambda stored_df: stored_df.limit(0),
        may_delete=True,
    )
    assert_rows_equal(counts.read(), [(2, 1)])
    add(counts, "again", 1)
    assert_rows_equal(counts.read(), [(1, 1), (2, 1)])


@pytest.mark.parametrize("after", [False, True])
def test_interrupted_merge_can_be_retried_after_another_batch(counts, after):
    with stopped(after=after):
        add(counts, "first", 1, 30)
    add(counts, "second", 1)
    with stopped(after=after):
        counts.compact()
    add(counts, "first", 1, 30)
    assert_rows_equal(counts.read(), [(1, 3), (2, 1), (None, 1), (30, 1)])


def test_exists_is_false_on_schema_mismatch(counts):
    wider_schema = make_schema(key=INTEGER, times=INTEGER, extra=INTEGER)
    assert counts.exists()
    assert not MergeTable(counts.database, "counts", wider_schema, ["key"]).exists()


def test_empty_table_preserves_columns(database):
    MergeTable(database, "counts", COUNTS_SCHEMA, ["key"]).create()
    assert database.read("counts").columns == ["key", "times"]


def test_one_sale_rewrites_one_summary_row(shop, shop_raw, tmp_path):
    IncrementalSummary(shop).store_base(shop_raw)
    before = count_rows_per_file(shop, SUMMARY_TABLE)
    batch = {
        "store_sales": rows("vendor_no brand sales_dollars", (1, 11, 5), (1, None, 5))
    }
    merge_incremental_batch(
        shop, write_raw_tables(tmp_path / "delivery", batch), "monday"
    )
    assert (count_rows_per_file(shop, SUMMARY_TABLE) - before).total() == 1


def test_batch_joins_previously_unmatched_sales_and_propagates_new_freight(
    shop, tmp_path
):
    batch = {
        "purchases": rows(
            "vendor_number vendor_name brand purchase_price quantity dollars",
            (9, "Elm", 90, 5, 1, 5),
        ),
        "purchase_prices": rows("vendor_number brand price", (9, 90, 7)),
        "vendor_invoice": rows("vendor_number freight", (1, 8), (4, 0)),
    }
    folder = write_raw_tables(tmp_path / "delivery", batch)
    expected = [
        (10, 800, 20, "updated"),
        (11, 0, 20, "updated"),
        (20, 160, 0, "kept"),
        (30, 10, 0, "kept"),
        (40, 150, 3, "kept"),
        (50, 40, 2, "kept"),
        (50, 40, 2, "kept"),
        (90, 7, 0, "inserted"),
    ]
    for _ in range(2):
        merged_df = merge_incremental_batch(shop, folder, "monday")
        actual_df = merged_df.select(
            "brand", "total_sales_dollars", "freight_cost", "merge_action"
        )
        assert_rows_equal(actual_df, expected)


def test_rejects_batch_without_tables(shop, tmp_path):
    with pytest.raises(MissingInputError, match="holds none of the tables"):
        merge_incremental_batch(shop, str(tmp_path / "mistyped"), "monday")


def test_merges_interrupted_between_table_writes_match_full_rebuild(spark, database):
    raw = RawTables(
        **{
            name: make_df(spark, name, data)
            for name, data in generate_messy_tables(2).items()
        }
    )
    earlier_tables, last_batch = split_raw_tables(raw, datetime(2025, 12, 1))
    base_tables, middle_batch = split_raw_tables(earlier_tables, datetime(2025, 6, 1))
    summary = IncrementalSummary(database)
    summary.store_base(base_tables)
    with stopped(f"={SUMMARY_TABLE}/"):
        summary.merge("middle", middle_batch)
    summary.merge("middle", middle_batch)
    summary.merge("last", last_batch)
    assert_rows_equal(load_summary(database).rows, build_summary(raw))


def test_partially_replaced_or_republished_base_rejects_batches(shop, shop_raw):
    summary = IncrementalSummary(shop)
    summary.store_base(shop_raw)
    with stopped(f"={SUMMARY_TABLE}/"):
        summary.store_base(shop_raw)
    assert not summary.exists()
    summary.store_base(shop_raw)
    publish_summary(shop)
    with pytest.raises(MissingInputError):
        summary.merge("late", shop_raw)


def test_price_changes_are_applied_in_change_id_order(spark, shop):
    def make_changes(*values):
        records = rows("change_id vendor_number brand action price", *values)
        return make_df(spark, "price_list_changes", records)

    first_df = make_changes(
        (2, 1, 10, "replace", 20),
        (3, 1, 11, "withdraw", None),
        (4, 2, 20, "withdraw", None),
        (5, 2, 21, "add", None),
        (6, 4, 40, "WITHDRAW", None),
        (7, None, 40, "add", 1),
    )
    second_df = make_changes(
        (1, 1, 10, "withdraw", None), (8, 2, 20, "add", 6), (9, 5, 50, "add", 20)
    )
    with stopped(f"={SUMMARY_TABLE}/_versions/2"):
        merge_price_changes(shop, first_df, "first")
    for batch_df, batch_id in (
        (first_df, "first"),
        (second_df, "second"),
        (first_df, "first"),
    ):
        merged_df = merge_price_changes(shop, batch_df, batch_id)
    assert_rows_equal(
        merged_df.select(
            "brand", "actual_price", "total_purchase_quantity", "merge_action"
        ),
        [
            (10, 20, 60, "updated"),
            (20, 6, 20, "kept"),
            (21, 0, 10, "inserted"),
            (30, 0, 0, "kept"),
            (40, 10, 20, "kept"),
            *[(50, 20, 20, "updated")] * 2,
        ],
    )
    assert_rows_equal(load_summary(shop).rows, build_summary(shop.raw_tables()))
    rejected_df = shop.read(REJECTED_TABLE).select("change_id", "reason")
    assert_rows_equal(rejected_df, [(6, "unknown_action"), (7, "missing_key")])


def test_out_of_order_price_changes_match_sequential_application(spark, tmp_path):
    rng = random.Random(0)
    tables = generate_messy_tables(4)
    database = Database(spark, write_raw_tables(tmp_path, tables))
    price_list, changes = tables["purchase_prices"], []
    for change_id in range(120):
        key = {"vendor_number": rng.choice([1, 2, 4466]), "brand": rng.randrange(7, 20)}
        price_row = {**key, "price": change_id}
        action = rng.choice(["add", "replace", "withdraw"])
        changes.append({**price_row, "change_id": change_id, "action": action})
        if action != "add":
            price_list = [row for row in price_list if not key.items() <= row.items()]
        price_list = price_list + [price_row] * (action != "withdraw")
    rng.shuffle(changes)
    for batch_index in range(2):
        batch_df = make_df(spark, "price_list_changes", changes[batch_index::2])
        merged_df = merge_price_changes(database, batch_df, str(batch_index))
    raw = database.raw_tables()._replace(
        purchase_prices=make_df(spark, "purchase_prices", price_list)
    )
    assert_rows_equal(merged_df.drop("merge_action"), build_summary(raw))
    assert_rows_equal(database.raw("purchase_prices"), raw.purchase_prices)
