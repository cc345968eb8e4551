"""Tests that archiving never loses or duplicates raw rows across cutoffs and interrupted runs."""

from datetime import date

import pytest

from marginwise.jobs.retention import ARCHIVE_MONTH, apply_retention, archive_table_name
from marginwise.plans import sql
from marginwise.plans.common import cast_decimals_to_double
from marginwise.schemas import RAW_DATES
from marginwise.sources.database import Database
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.stops import stopped
from tests.tables import (
    EMPTY_TABLES,
    make_df,
    generate_messy_tables,
    rows,
    write_raw_tables,
)


def test_retention_uses_event_date_and_falls_back_to_load_time(spark, tmp_path):
    sales = rows(
        "sales_date loaded_at sales_quantity",
        ("2024-12-31", "2025-02-01", 1),
        ("2024-12-31", "2025-02-01", 1),
        (None, "2024-11-30 23:59", 4),
        ("2025-01-01", None, 8),
        (None, None, None),
    )
    database = Database(
        spark, write_raw_tables(tmp_path, EMPTY_TABLES | {"store_sales": sales})
    )
    assert_rows_equal(
        apply_retention(database, date(2025, 1, 1)).drop("table_name"),
        [
            ("archive", date(2024, 12, 1), 2, 2, 0),
            ("archive", date(2024, 11, 1), 1, 4, 0),
            ("live", date(2025, 1, 1), 1, 8, 0),
            ("live", None, 1, 0, 0),
        ],
    )


@pytest.mark.parametrize("stop_after_archiving", [False, True])
def test_retention_is_idempotent_after_prior_and_interrupted_runs(
    spark, tmp_path, stop_after_archiving
):
    table_data = generate_messy_tables()
    for name, date_col in RAW_DATES.items():
        table_data[name] += [{date_col: "2023-05-05"}] * 2
    database = Database(spark, write_raw_tables(tmp_path, table_data))
    for cutoff in (date(2024, 1, 1), date(2025, 1, 1)):
        with stopped("_archive/", after=stop_after_archiving):
            apply_retention(database, date(2025, 8, 1))
        report = apply_retention(database, cutoff)
    assert_matches_sql(
        cast_decimals_to_double(report),
        sql.load_statements()["raw_retention"],
        tmp_path,
    )

    versions = [database.table(name).version() for name in RAW_DATES]
    apply_retention(database, date(2025, 1, 1))
    assert [database.table(name).version() for name in RAW_DATES] == versions
    for name in RAW_DATES:
        archived_df = database.read(archive_table_name(name)).drop(ARCHIVE_MONTH)
        assert_rows_equal(
            database.raw(name).union(archived_df),
            make_df(spark, name, table_data[name]),
        )
