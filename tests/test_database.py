"""Tests for the file-backed database: loading, listing, SQL and interrupted writes."""

from datetime import date
from pathlib import Path

import pytest

from marginwise.errors import InputError, MissingInputError
from marginwise.jobs.ingest import ingest_folder
from marginwise.jobs.profile import PREVIEW_TABLE, catalog_database, profile_database
from marginwise.jobs.publish import publish_summary
from marginwise.schemas import SUMMARY_TABLE
from marginwise.sources.database import Database
from marginwise.sources.summary_store import load_summary, write_summary_csv
from tests.comparison import assert_rows_equal
from tests.stops import WRITE_STEPS, stopped
from tests.tables import write_files


def test_load_replaces_appends_and_ignores_empty_input(spark, database):
    def load_and_read_ids(df, mode):
        database.load("numbers", df, mode)
        return sorted(row.id for row in database.read("numbers").collect())

    database.load("numbers", spark.range(0), "replace")
    assert not database.exists("numbers")
    assert load_and_read_ids(spark.range(2), "append") == [0, 1]
    assert load_and_read_ids(spark.range(1, 3), "append") == [0, 1, 1, 2]
    assert load_and_read_ids(spark.range(0), "replace") == [0, 1, 1, 2]
    assert load_and_read_ids(spark.range(5, 7), "replace") == [5, 6]
    assert load_and_read_ids(spark.range(5, 7), "replace") == [5, 6]


def test_append_matches_columns_by_name_and_rejects_schema_mismatch(spark, database):
    database.load("pairs", spark.sql("SELECT 1 AS a, 'x' AS `b.c`"), "append")
    database.load("pairs", spark.sql("SELECT 'y' AS `b.c`, 2 AS a"), "append")
    with pytest.raises(InputError, match="Cannot append"):
        database.load("pairs", spark.sql("SELECT 'z' AS a, 'z' AS `b.c`"), "append")
    assert_rows_equal(database.read("pairs"), [(1, "x"), (2, "y")])


def test_rejects_append_to_external_raw_table(shop):
    with pytest.raises(InputError, match="outside the database"):
        shop.load("purchases", shop.read("purchases"), "append")


def test_uncommitted_write_does_not_create_table(spark, database):
    with stopped():
        database.replace("numbers", spark.range(3))
    assert database.tables() == []
    with pytest.raises(MissingInputError, match="numbers"):
        database.read("numbers")
    database.load("numbers", spark.range(7, 8), "append")
    assert_rows_equal(database.read("numbers"), [(7,)])


def test_failed_replace_preserves_existing_table(spark, database):
    database.replace("numbers", spark.range(2))
    failing_df = spark.range(8).filter(
        "assert_true(id < 7, 'stopped on purpose') IS NULL"
    )
    with pytest.raises(Exception, match="stopped on purpose"):
        database.replace("numbers", failing_df)
    assert database.tables() == ["numbers"]
    assert_rows_equal(database.read("numbers"), [(0,), (1,)])


@pytest.mark.parametrize("after", [False, True])
@pytest.mark.parametrize("step", WRITE_STEPS)
def test_writes_are_atomic_when_interrupted_at_any_step(spark, database, step, after):
    def read_ids():
        return sorted(row.id for row in database.read("numbers").collect())

    committed = step == "rename" and after
    for new_ids in ([7, 8], []):
        database.replace("numbers", spark.range(3))
        with stopped(step=step, after=after):
            database.replace("numbers", spark.range(7, 7 + len(new_ids)))
        expected = new_ids if committed else [0, 1, 2]
        assert read_ids() == expected
    with stopped(step=step, after=after):
        database.load("numbers", spark.range(20, 21), "append")
    database.load("numbers", spark.range(30, 31), "append")
    assert read_ids() == [*expected, *[20] * committed, 30]


def test_interrupted_publish_does_not_cause_fallback_to_stale_export(
    shop, shop_summary, tmp_path
):
    export_path = str(tmp_path / "export")
    write_summary_csv(shop_summary.limit(1), export_path)
    shop.replace(SUMMARY_TABLE, shop_summary)
    for step in WRITE_STEPS:
        with stopped(step=step, after=True):
            shop.replace(SUMMARY_TABLE, shop_summary)
        summary_df, source = load_summary(shop, export_path)
        assert (summary_df.count(), source) == (7, "table")


def test_reader_keeps_its_snapshot_when_table_is_replaced(spark, database):
    for size in range(1, 7):
        snapshot_df = database.replace("numbers", spark.range(size))
    database.replace("numbers", spark.range(9))
    assert snapshot_df.count() == 6
    assert spark.read.parquet(database.table("numbers").path()).count() == 9


@pytest.mark.parametrize("name", ["numbers", "a/ñ%=@ [x].parquet", ""])
def test_table_can_be_replaced_from_itself_or_emptied_without_affecting_others(
    spark, database, name
):
    database.replace("other", spark.range(9, 10))
    stored_df = database.replace(name, spark.range(2))
    stored_df = database.replace(name, stored_df.selectExpr("id + 1 AS next"))
    assert_rows_equal(database.read(name), [(1,), (2,)])
    database.replace(name, stored_df.filter("next > 5").selectExpr("'x' AS text"))
    assert (database.read(name).columns, database.read(name).count()) == (["text"], 0)
    assert database.tables() == [name, "other"]
    assert_rows_equal(database.read("other"), [(9,)])


def test_sql_can_query_raw_and_curated_tables(shop):
    publish_summary(shop)
    statement = """
        SELECT count(*) FROM store_sales
        WHERE brand IN (SELECT brand FROM vendor_sales_summary WHERE profit_margin >= ?)
    """
    assert_rows_equal(shop.sql(statement, [37.5]), [(4,)])


def test_sql_uses_the_same_raw_table_schema_as_jobs(database, tmp_path):
    folder = write_files(
        tmp_path / "extracts", {"sales.csv": "Brand,SalesDate\n7,2025-03-01\n"}
    )
    ingest_folder(database, folder)
    for name in ("sales", "STORE_SALES"):
        assert_rows_equal(
            database.sql(f"SELECT brand, sales_date FROM {name}"),
            [(7, date(2025, 3, 1))],
        )


def test_source_database_exposes_only_raw_and_external_tables(
    spark, database, tmp_path
):
    for name in ("purchases", SUMMARY_TABLE):
        database.replace(name, spark.range(1))
    spark.range(2).write.parquet(f"{database.location}/stock.parquet")
    downstream_db = Database(spark, str(tmp_path / "other"), database.location)
    assert downstream_db.tables() == ["purchases", "stock"]
    assert_rows_equal(downstream_db.sql("SELECT count(*) FROM stock"), [(2,)])


def test_catalog_uses_source_headers_for_ingested_tables(spark, database, tmp_path):
    extracts = {"Purchases.csv": "note,Quantity,note\nx,12 cs,NA\n,3\n"}
    ingest_folder(database, write_files(tmp_path / "extracts", extracts))
    spark.range(0).write.parquet(f"{database.location}/stock.parquet")
    for _ in range(2):
        catalog_df = catalog_database(database)
    assert_rows_equal(
        catalog_df,
        [
            ("purchases", 1, "note", "string", 2, 1),
            ("purchases", 2, "Quantity", "bigint", 2, 1),
            ("purchases", 3, "note", "double", 2, 2),
            ("stock", 1, "id", "bigint", 0, 0),
        ],
    )


def test_sql_parameters_are_bound_as_literals(shop):
    statement = "SELECT brand FROM purchases WHERE vendor_name = :name"
    assert_rows_equal(shop.sql(statement, {"name": "Cedar"}), [(40,)])
    # Simulated SQL injection attempt.
    assert_rows_equal(shop.sql(statement, {"name": "x' OR '1' = '1"}), [])


def test_profile_lists_every_table_and_stores_previews(spark, shop):
    shop.replace("no_rows", spark.range(0))
    Path(shop.location, "notes.txt").write_text("not a table")
    for _ in range(2):
        profile_df = profile_database(shop)
    assert_rows_equal(
        profile_df.select("table_name", "row_count", "column_count"),
        [
            ("no_rows", 0, 1),
            ("purchase_prices", 9, 6),
            ("purchases", 10, 11),
            ("store_sales", 7, 9),
            ("vendor_invoice", 4, 9),
        ],
    )
    assert profile_df.filter("table_name = 'purchase_prices'").first().column_names == (
        "vendor_number,brand,description,price,volume,purchase_price"
    )
    assert_rows_equal(
        shop.read(PREVIEW_TABLE).groupBy("table_name").count(),
        [
            ("purchase_prices", 5),
            ("purchases", 5),
            ("store_sales", 5),
            ("vendor_invoice", 4),
        ],
    )
