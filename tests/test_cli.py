"""End-to-end CLI tests, from ingesting extracts to running queries."""

from uuid import uuid4

import pytest

from marginwise import cli
from marginwise.schemas import SUMMARY_TABLE
from tests.comparison import assert_rows_equal
from tests.tables import (
    EXTRACTS,
    EXPECTED_EXTRACTS_SUMMARY,
    MESSY_DELIVERY,
    write_delivery,
    write_files,
)


@pytest.fixture
def run(spark, tmp_path):
    def run_command(*args):
        output_path = str(tmp_path / uuid4().hex)
        assert cli.main([*args, "--output", output_path]) == 0
        return spark.read.parquet(output_path)

    return run_command


def test_ingest_publish_and_query_end_to_end(run, database, tmp_path):
    folder = write_files(tmp_path / "extracts", EXTRACTS)
    location = database.location
    assert run("ingest", location, folder).filter("status = 'loaded'").count() == 4
    assert_rows_equal(run("publish", location), EXPECTED_EXTRACTS_SUMMARY)
    assert_rows_equal(
        run("export", location, str(tmp_path / "export")), EXPECTED_EXTRACTS_SUMMARY
    )
    assert (
        run("dashboard", location, "--vendor", "Alder, Ltd", "--brand", "10").count()
        == 5
    )
    statement = "SELECT brand FROM vendor_sales_summary WHERE gross_profit > :p AND vendor_name = :n"
    assert_rows_equal(
        run("sql", location, statement, "--set", "p=9.5", "--set", "n=Alder, Ltd"),
        [(10,)],
    )
    by_brand_df = run("query", location, "vendor_sales_by_brand", "--set", "vendor=1")
    assert_rows_equal(by_brand_df, [(10, 50, 10, 5)])
    assert_rows_equal(
        run("publish", str(tmp_path / "other"), "--raw", location),
        EXPECTED_EXTRACTS_SUMMARY,
    )


def test_queries_read_stored_summary_and_raw_folder(
    run, database, shop_dir, shop_summary
):
    database.replace(SUMMARY_TABLE, shop_summary.filter("vendor_number IN (1, 4)"))

    def run_query(name, *options):
        return run("query", database.location, name, "--raw", shop_dir, *options)

    assert run_query("kpi_totals").first().row_count == 3
    assert run_query("freight_by_vendor").count() == 3
    audit_df = run_query("audit_report", "--vendor", "Alder", "--min-margin", "1")
    assert_rows_equal(audit_df.select("rank", "total_sales_dollars"), [(1, "$800")])
    drilldown_df = run_query("vendor_drilldown", "--set", "vendor_name=Cedar")
    assert_rows_equal(drilldown_df.select("brand", "vendor_sales"), [(40, 150)])
    panels_df = run(
        "audit", database.location, "--brand", "40", "--drill-into", "Cedar"
    )
    assert_rows_equal(
        panels_df.select("panel"), zip(["cards", "vendor_cards", "drilldown", "audit"])
    )


def test_rejects_command_lists_malformed_records_with_reasons(run, database, tmp_path):
    # Synthetic extracts with deliberately malformed records.
    extracts = {
        "good.csv": "a,b\n1\n",
        "bad.csv": 'a,b\n1,2,3\n4,5\n"6,7\n',
        "zero.csv": "",
    }
    folder = write_files(tmp_path / "extracts", extracts)
    (tmp_path / "extracts" / "latin.csv").write_bytes("a\ncafé\n".encode("latin-1"))
    assert_rows_equal(
        run("rejects", database.location, folder),
        [
            ("bad.csv", "extra_fields", "1,2,3"),
            ("bad.csv", "unclosed_quote", '"6,7'),
            ("latin.csv", "not_utf8", "caf\N{REPLACEMENT CHARACTER}"),
            ("zero.csv", "unreadable_header", None),
        ],
    )


def test_stream_processes_available_data(run, database, shop_dir):
    invoices_df = run("stream", database.location, "invoices", shop_dir)
    assert_rows_equal(invoices_df.select("po_number"), [(100,), (101,), (400,)])


def test_streamed_records_are_loaded_once(run, database, tmp_path):
    write_delivery(tmp_path, MESSY_DELIVERY)
    command = ["stream-extract", database.location, "store_sales", str(tmp_path)]
    assert cli.main([*command, "unlisted.csv"]) == cli.EXIT_INVALID_INPUT
    for _ in range(2):
        counts_df = run(*command, "Store-Sales.csv")
        assert_rows_equal(
            counts_df,
            [("loaded", 5), ("blank", 2), ("malformed", 2), ("bad_number", 3)],
        )


def test_results_are_printed_without_output_option(shop_dir, spark, capsys):
    assert (
        cli.main(["query", shop_dir, "unsold_stock_aging", "--set", "as_of=2025-06-30"])
        == 0
    )
    assert "age_band" in capsys.readouterr().out


def test_exit_code_identifies_failure_type(database, tmp_path, caplog):
    location = database.location
    assert cli.main(["publish", location]) == cli.EXIT_INVALID_INPUT
    assert "Missing raw tables: purchase_prices, purchases" in caplog.text
    for setting in ("x=1", "vendor=many"):
        args = ["query", location, "vendor_rows", "--set", setting]
        assert cli.main(args) == cli.EXIT_INVALID_INPUT
    assert "no parameter x" in caplog.text and "Cannot set vendor" in caplog.text
    folder = write_files(tmp_path / "extracts", {"zero.csv": ""})
    assert cli.main(["ingest", location, folder]) == cli.EXIT_SOME_FILES_FAILED
