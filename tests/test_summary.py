"""Test the summary and its published outputs against manually calculated values."""

import logging
import math
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from marginwise.errors import InputError, MissingInputError
from marginwise.jobs import publish
from marginwise.operators import summary
from marginwise.schemas import SUMMARY_SCHEMA, SUMMARY_TABLE, TYPED_SUMMARY_SCHEMA
from marginwise.sources.database import Database
from marginwise.sources.summary_store import (
    load_summary,
    read_summary_csv,
    write_summary_csv,
)
from tests.comparison import assert_rows_equal
from tests.tables import SAMPLE_TABLES, make_df, write_files, write_raw_tables

EXPECTED_SAMPLE_SUMMARY = [
    (1, "Alder", 10, 9, 15, 60, 500, 50, 800, 32.5, 5, 12, 300, 37.5, 50 / 60, 1.6),
    (1, "Alder", 11, 5, 8, 20, 100, 0, 0, 0, 0, 12, -100, 0, 0, 0),
    (2, "Birch", 20, 4, 6, 20, 80, 25, 160, 6.4, 2.5, 0, 80, 50, 1.25, 2),
    (3, "0", 30, 2, 0, 0, 0, 2, 10, 5, 0.2, 0, 10, 100, 0, 0),
    (4, "Cedar", 40, 6, 10, 20, 120, 15, 150, 10, 1.5, 3, 30, 20, 0.75, 1.25),
    (5, "Dogwood", 50, 10, 20, 10, 100, 2, 40, 20, 0.2, 2, -60, -150, 0.2, 0.4),
    (5, "Dogwood", 50, 10, 20, 10, 100, 2, 40, 20, 0.2, 2, -60, -150, 0.2, 0.4),
]


def make_summary_row(**changes):
    return (
        dict(zip(SUMMARY_SCHEMA.names, EXPECTED_SAMPLE_SUMMARY[0], strict=True))
        | changes
    )


def test_summary_matches_expected_schema_and_rows(shop_summary):
    assert shop_summary.schema == SUMMARY_SCHEMA
    assert_rows_equal(shop_summary, EXPECTED_SAMPLE_SUMMARY)


def test_summary_does_not_depend_on_partitioning_or_join_strategy(
    shop_raw, many_partitions
):
    repartitioned = shop_raw._make(table.repartition(5) for table in shop_raw)
    assert_rows_equal(summary.build_summary(repartitioned), EXPECTED_SAMPLE_SUMMARY)


def test_publish_is_idempotent_and_logs_row_count(shop, caplog):
    publish.publish_summary(shop)
    with caplog.at_level(logging.INFO, "marginwise"):
        publish.publish_summary(shop)
    assert_rows_equal(shop.read(SUMMARY_TABLE), EXPECTED_SAMPLE_SUMMARY)
    assert "Published 7 rows" in caplog.text


def test_publish_reports_missing_tables_before_writing(spark, tmp_path):
    database = Database(
        spark, write_raw_tables(tmp_path, {"purchases": SAMPLE_TABLES["purchases"]})
    )
    with pytest.raises(
        MissingInputError, match="purchase_prices, store_sales, vendor_invoice"
    ):
        publish.publish_summary(database)
    assert database.tables() == ["purchases"]


def test_publish_reports_missing_columns(shop):
    shop.replace("purchases", shop.read("purchases").drop("dollars", "brand"))
    with pytest.raises(MissingInputError, match="purchases.brand, purchases.dollars"):
        publish.publish_summary(shop)


def test_summary_does_not_depend_on_raw_numeric_types(shop):
    casts = {
        "dollars": col("dollars").cast("double"),
        "brand": col("brand").cast("int"),
    }
    shop.replace("purchases", shop.read("purchases").withColumns(casts))
    assert_rows_equal(publish.publish_summary(shop), EXPECTED_SAMPLE_SUMMARY)


def test_unguarded_ratios_are_infinite_for_zero_denominators(shop):
    rows = {
        row.brand: row[-3:] for row in publish.publish_unguarded_summary(shop).collect()
    }
    assert rows[11] == (-math.inf, 0, 0)
    assert rows[30] == (100, math.inf, math.inf)
    assert not shop.exists(SUMMARY_TABLE)


def test_zero_over_zero_is_null_when_unguarded(spark):
    zero_row = make_summary_row(
        **dict.fromkeys([*summary.PURCHASE_TOTALS, *summary.SALES_TOTALS], 0)
    )
    unguarded_df = summary.with_kpis(
        make_df(spark, "summary", [zero_row]), guarded=False
    )
    assert unguarded_df.first()[-3:] == (None, None, None)


def test_typed_summary_rejects_duplicate_keys(shop):
    published_df = publish.publish_typed_summary(shop)
    assert shop.read(publish.TYPED_TABLE).schema == TYPED_SUMMARY_SCHEMA
    assert sorted(row.brand for row in published_df.collect()) == [10, 11, 20, 30, 40]
    rejected_df = shop.read(publish.REJECTED_TABLE).select("brand", "reason")
    assert_rows_equal(rejected_df, [(50, "repeated_key")] * 2)


def test_typed_summary_rejects_values_exceeding_type_limits(spark):
    rows = [
        make_summary_row(brand=1, vendor_name="𝔘" * 100, purchase_price=99_999_999.994),
        make_summary_row(brand=2, vendor_name="x" * 101),
        make_summary_row(brand=3, purchase_price=99_999_999.996),
        make_summary_row(brand=4, vendor_name="x" * 101, freight_cost=10**13),
    ]
    reasons_df = summary.with_rejection_reason(make_df(spark, "summary", rows)).select(
        "brand", "reason"
    )
    assert_rows_equal(
        reasons_df,
        [
            (1, ""),
            (2, "name_too_long"),
            (3, "out_of_range"),
            (4, "name_too_long,out_of_range"),
        ],
    )


def test_typed_summary_rounds_half_away_from_zero(spark):
    row = make_summary_row(
        purchase_price=1.005, actual_price=2.6749, profit_margin=-0.12499999999999
    )
    typed_row = summary.with_declared_types(make_df(spark, "summary", [row])).first()
    rounded = [
        typed_row.purchase_price,
        typed_row.actual_price,
        typed_row.profit_margin,
    ]
    assert rounded == [Decimal("1.01"), Decimal("2.67"), Decimal("-0.13")]


def test_csv_round_trip_preserves_special_characters_and_precision(spark, tmp_path):
    # Synthetic names that cover CSV quoting edge cases.
    preserved_names = [
        "0",
        'a,"b"',
        '"',
        '""',
        "a\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "a\n\nb",
        "#a",
        "酒  é",
    ]
    null_markers = ["", "N/A", "null"]
    precise_values = {
        "gross_profit": Decimal("12345678901234567890.12"),
        "profit_margin": 1e-7 / 3,
    }
    rows = [
        make_summary_row(vendor_name=name, **precise_values)
        for name in preserved_names + null_markers
    ]
    path = str(tmp_path / "export")
    for _ in range(2):
        write_summary_csv(make_df(spark, "summary", rows), path)
    reloaded_df = read_summary_csv(spark, path)
    assert reloaded_df.schema == SUMMARY_SCHEMA
    assert_rows_equal(
        reloaded_df.select("vendor_name"),
        zip(preserved_names + [None] * len(null_markers)),
    )
    assert reloaded_df.select(*precise_values).distinct().collect() == [
        tuple(precise_values.values())
    ]


@pytest.mark.parametrize("name", ["taken", "taken/notes.txt", "taken/part-0.csv"])
def test_export_does_not_overwrite_unrelated_files(shop_summary, tmp_path, name):
    write_files(tmp_path, {name: "keep me"})
    with pytest.raises(InputError, match="other than an earlier export"):
        write_summary_csv(shop_summary, str(tmp_path / "taken"))
    assert (tmp_path / name).read_text() == "keep me"


def test_load_summary_falls_back_from_table_to_csv_to_empty(shop, database, tmp_path):
    export_path = str(tmp_path / "export")

    def load_origin_and_count(source_db):
        df, origin = load_summary(source_db, export_path)
        assert df.schema == SUMMARY_SCHEMA
        return origin, df.count()

    assert load_origin_and_count(database) == ("none", 0)
    published_df = publish.publish_summary(shop)
    assert_rows_equal(
        publish.export_summary(shop, export_path), EXPECTED_SAMPLE_SUMMARY
    )
    assert load_origin_and_count(shop) == ("table", 7)
    assert load_origin_and_count(database) == ("csv", 7)
    database.replace(SUMMARY_TABLE, published_df.limit(0))
    assert load_origin_and_count(database) == ("table", 0)


def test_load_summary_reads_single_csv_with_pascal_case_header(database, tmp_path):
    header = [name.title().replace("_", "") for name in SUMMARY_SCHEMA.names]
    path = tmp_path / "summary.csv"
    path.write_text(
        "".join(
            ",".join(map(str, row)) + "\n" for row in [header, *EXPECTED_SAMPLE_SUMMARY]
        )
    )
    assert_rows_equal(load_summary(database, str(path)).rows, EXPECTED_SAMPLE_SUMMARY)
