"""Tests for folder ingestion and summary refresh, using synthetic extracts."""

import logging
from datetime import date

import pytest

from marginwise.errors import MissingInputError
from marginwise.jobs.ingest import ingest_folder
from marginwise.jobs.publish import refresh_summary
from marginwise.jobs.reload import reload_changed_extracts
from tests.comparison import assert_rows_equal
from tests.stops import stopped
from tests.tables import EXTRACTS, EXPECTED_EXTRACTS_SUMMARY, write_files


@pytest.fixture
def folder(tmp_path):
    return lambda files: write_files(tmp_path / "extracts", files)


def test_ingest_reports_each_file_and_continues_after_bad_files(
    database, folder, caplog
):
    path = folder(
        {
            "a b.csv": "n\n1\n",
            "a-b.CSV": "n\n2\n\n2\n",
            "a_b.csv": "n\n3,4\n",
            "header only.csv": "n\n",
            "open.csv": 'n\n1\n"2\n',
            "zero.csv": "",
            "notes.txt": "n\n1\n",
            "nested.csv/inner.csv": "n\n1\n",
        }
    )
    expected = [
        ("a b.csv", "a_b", "loaded", 1, 2),
        ("a-b.CSV", "a_b", "loaded", 2, 2),
        ("a_b.csv", "a_b", "failed", 0, 2),
        ("header only.csv", "header_only", "empty", 0, None),
        ("open.csv", "open", "failed", 0, None),
        ("zero.csv", "zero", "failed", 0, None),
    ]
    with caplog.at_level(logging.INFO, "marginwise"):
        for _ in range(2):
            assert_rows_equal(ingest_folder(database, path), expected)
            assert database.tables() == ["a_b"]
            assert_rows_equal(database.read("a_b"), [(2,), (2,)])
    assert all(name in caplog.text for name, *_ in expected)


@pytest.mark.parametrize(
    "content, status", [("n\n", "empty"), ("n\n5\n6,7\n", "failed")]
)
def test_empty_or_failed_file_leaves_table_unchanged(
    spark, database, folder, content, status
):
    database.replace("counts", spark.range(3))
    report = ingest_folder(database, folder({"counts.csv": content}))
    assert_rows_equal(report, [("counts.csv", "counts", status, 0, 3)])
    assert_rows_equal(database.read("counts"), [(0,), (1,), (2,)])


def test_write_failure_raises_without_loading_superseded_file(spark, database, folder):
    database.replace("a_b", spark.range(5, 6))
    path = folder(
        {"a b.csv": "n\n1\n", "a-b.csv": "n\n2\n", "other 10:30.csv": "n\n3\n"}
    )
    with stopped("=a_b/", step="parquet"):
        ingest_folder(database, path)
    assert_rows_equal(database.read("a_b"), [(5,)])
    assert_rows_equal(database.read("other_10:30"), [(3,)])


def test_reload_writes_only_changes_and_recovers_from_interruption(database, folder):
    def reload(changes):
        report = reload_changed_extracts(database, folder(changes))
        return report.drop(
            "file_name", "table_name", "byte_count", "checksum"
        ).collect()

    assert reload({"a b.csv": "n\n1\n", "a-b.csv": "n\n2\n3\n"}) == [
        (1, "loaded", "new", 1, False, 2),
        (1, "loaded", "new", 1, True, 2),
    ]
    initial_version = database.table("a_b").version()
    assert reload({"a b.csv": "n\n9\n", "a-b.csv": "n\n2\n3\n"}) == [
        (2, "loaded", "changed", 2, False, 2),
        (2, "loaded", "same", 1, False, 2),
    ]
    assert database.table("a_b").version() == initial_version
    assert reload({"a-b.csv": "n\n2,3\n"}) == [
        (3, "loaded", "same", 2, True, 1),
        (3, "failed", "changed", 2, False, 1),
    ]
    with stopped("extract_history"):
        reload({"a-b.csv": "n\n4\n"})
    assert reload({})[1] == (4, "loaded", "changed", 3, False, 1)
    assert_rows_equal(database.read("a_b"), [(4,)])
    note = database.table("a_b").version().note
    assert (note["file_name"], note["version"]) == ("a-b.csv", 3)


def test_missing_folder_raises_and_folder_without_csv_warns(database, folder, caplog):
    path = folder({"readme.txt": "nothing here"})
    assert ingest_folder(database, path).isEmpty()
    assert "no CSV files" in caplog.text
    with pytest.raises(FileNotFoundError):
        ingest_folder(database, f"{path}/absent")


def test_known_tables_store_dates_as_strings_and_infer_extra_columns(
    database, folder, caplog
):
    content = "pallets,purchase_date,dollars\n2,2025-03-01,5\n3,1 March,tbd\n"
    ingest_folder(database, folder({"Purchases.csv": content}))
    assert "1 values of purchase_date" in caplog.text and "'1 March'" in caplog.text
    columns = ["pallets", "purchase_date", "dollars"]
    stored_df = database.read("purchases").select(columns)
    assert [dtype for _, dtype in stored_df.dtypes] == [
        "bigint",
        "string",
        "decimal(18,2)",
    ]
    assert_rows_equal(stored_df, [(2, "2025-03-01", 5), (3, "1 March", None)])
    assert_rows_equal(
        database.raw("purchases").select(columns),
        [(2, date(2025, 3, 1), 5), (3, None, None)],
    )


def test_refresh_skips_ingestion_once_tables_exist(database, folder):
    assert_rows_equal(
        refresh_summary(database, folder(EXTRACTS)), EXPECTED_EXTRACTS_SUMMARY
    )
    changed_dir = folder({"vendor-invoice.CSV": "VendorNumber,Freight\n1,999\n"})
    assert_rows_equal(refresh_summary(database, changed_dir), EXPECTED_EXTRACTS_SUMMARY)
    assert_rows_equal(
        refresh_summary(database, f"{changed_dir}/absent"), EXPECTED_EXTRACTS_SUMMARY
    )


def test_refresh_reports_missing_extracts_before_loading(database, folder):
    with pytest.raises(
        MissingInputError, match="purchase_prices, store_sales, vendor_invoice"
    ):
        refresh_summary(database, folder({"Purchases.csv": EXTRACTS["Purchases.csv"]}))
    assert database.tables() == []


def test_refresh_rechecks_required_tables_after_ingestion(database, folder):
    with pytest.raises(MissingInputError, match="after ingestion: store_sales"):
        refresh_summary(database, folder(EXTRACTS | {"sales.csv": "VendorNo,Brand\n"}))
