"""Tests that streaming matches batch results across arrival orders, micro-batches and restarts."""

import os
import random
import time
from datetime import date

import pyarrow.parquet as pq
import pytest

from marginwise.errors import InputError
from marginwise.jobs.ingest import ingest_folder
from marginwise.jobs.retention import apply_retention
from marginwise.plans import sql
from marginwise.schemas import EXTRACT_RECORDS_SCHEMA, RAW_SCHEMAS
from marginwise.sources.summary_store import load_summary
from marginwise.streaming import extracts, invoices, sales
from marginwise.streaming.runner import read_parquet_stream
from tests.comparison import assert_rows_equal
from tests.stops import stopped
from tests.tables import (
    EXTRACTS,
    MESSY_DELIVERY,
    SAMPLE_TABLES,
    generate_messy_tables,
    rows,
    to_arrow,
    write_files,
    write_raw_tables,
)

JOBS = {
    "stream_summary_upsert": (
        sales.keep_summary_current,
        sales.live_summary,
        ["store_sales"],
    ),
    "stream_daily_vendor_sales": (
        sales.keep_daily_sales_current,
        sales.daily_vendor_sales,
        ["store_sales"],
    ),
    "stream_invoice_upsert": (
        invoices.keep_invoices_current,
        invoices.current_invoices,
        ["vendor_invoice"],
    ),
    "stream_invoice_match": (
        invoices.keep_matches_current,
        invoices.invoice_matches,
        ["purchases", "vendor_invoice"],
    ),
}


class FileStreamSource:
    """A directory-backed streaming source that reads one file per micro-batch."""

    def __init__(self, spark, folder, schema):
        folder.mkdir()
        self.folder, self.schema = folder, schema
        self.stream = read_parquet_stream(spark, str(folder), schema, bytes_per_batch=1)

    def deliver(self, records):
        """Write records to a new Parquet file with an mtime 30 days before the previous file's."""
        file_index = len(list(self.folder.iterdir()))
        staging_path = self.folder / "_in_transit"
        pq.write_table(to_arrow(self.schema, records), staging_path)
        mtime = time.time() - file_index * 30 * 24 * 3600
        os.utime(staging_path, (mtime, mtime))
        staging_path.rename(self.folder / f"{file_index}.parquet")


def test_summary_updates_are_visible_while_stream_is_running(spark, shop, tmp_path):
    source = FileStreamSource(spark, tmp_path / "sales", RAW_SCHEMAS["store_sales"])

    def read_brand_metrics():
        brand_df = load_summary(shop).rows.filter("brand = 10")
        return brand_df.select("total_sales_dollars", "gross_profit", "stock_turnover")

    query = sales.keep_summary_current(shop, source.stream, interval="100 milliseconds")
    try:
        assert_rows_equal(read_brand_metrics(), [(0, -500, 0)])
        source.deliver(SAMPLE_TABLES["store_sales"][:1])
        query.processAllAvailable()
        assert_rows_equal(read_brand_metrics(), [(450, -50, 0.5)])
    finally:
        query.stop()


def test_replayed_batch_writes_records_exactly_once(spark, database, tmp_path):
    header, lines = MESSY_DELIVERY["Store-Sales.csv"]
    records = rows("record_id record_text", *enumerate(lines))
    source = FileStreamSource(spark, tmp_path / "records", EXTRACT_RECORDS_SCHEMA)

    def run_ingestion():
        extracts.ingest_records(
            database, "store_sales", header, source.stream
        ).awaitTermination()

    source.deliver(records[1::2])
    run_ingestion()
    source.deliver(records[::2])
    with stopped("_blank/"):
        run_ingestion()
    run_ingestion()

    statuses = (
        ["loaded"] * 4
        + ["blank"] * 2
        + ["malformed"] * 2
        + ["bad_number"] * 3
        + ["loaded"]
    )
    outcomes_df = extracts.ingest_outcomes(database, "store_sales")
    assert_rows_equal(outcomes_df.select("record_id", "status"), enumerate(statuses))
    assert_rows_equal(
        database.raw("store_sales").select("brand", "sales_dollars", "sales_quantity"),
        [(7, 10.5, 2), (7, 10.5, 2), (7, 3.01, 2), (8, 100, None), (None, None, None)],
    )
    quarantined_df = database.read(extracts.IngestTables.of("store_sales").quarantined)
    assert_rows_equal(quarantined_df.select("record_text"), zip(lines[6:11]))


def test_stream_appends_to_loaded_table_and_preserves_extra_columns(
    spark, database, tmp_path
):
    initial_files = {"sales.csv": "Brand,pallets,status\n1,5,approved\n"}
    ingest_folder(database, write_files(tmp_path / "extracts", initial_files))
    source = FileStreamSource(spark, tmp_path / "records", EXTRACT_RECORDS_SCHEMA)
    source.deliver(
        rows("record_id record_text", (10, "open,2,6,007,x"), (11, "open,3,many"))
    )
    for _ in range(2):
        header = "status,brand,pallets,till.no,record_id"
        extracts.ingest_records(
            database, "store_sales", header, source.stream
        ).awaitTermination()
    stored_df = database.raw("store_sales")
    assert_rows_equal(
        stored_df.select("brand", "pallets", "status", "`till.no`", "record_id_2"),
        [(1, 5, "approved", None, None), (2, 6, "open", "007", "x")],
    )
    outcomes_df = extracts.ingest_outcomes(database, "store_sales").select(
        "record_id", "status"
    )
    assert_rows_equal(outcomes_df, [(10, "loaded"), (11, "bad_number")])


def test_stream_does_not_reinsert_archived_records(spark, database, tmp_path):
    ingest_folder(database, write_files(tmp_path / "extracts", EXTRACTS))
    source = FileStreamSource(spark, tmp_path / "records", EXTRACT_RECORDS_SCHEMA)

    def ingest_batch(*records):
        source.deliver(rows("record_id record_text", *records))
        query = extracts.ingest_records(
            database, "store_sales", "sales_date", source.stream
        )
        query.awaitTermination()

    ingest_batch((1, "2024-12-31"), (2, "2025-01-01"))
    apply_retention(database, date(2025, 1, 1))
    ingest_batch((3, "2025-01-02"))
    assert_rows_equal(
        database.raw("store_sales").select("record_id"), zip([None, 2, 3])
    )


def test_stream_does_not_shadow_external_table(spark, shop, tmp_path):
    source = FileStreamSource(spark, tmp_path / "records", EXTRACT_RECORDS_SCHEMA)
    with pytest.raises(InputError, match="outside the database"):
        extracts.ingest_records(shop, "store_sales", "brand", source.stream)
