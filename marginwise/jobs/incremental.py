"""Incrementally update the summary table from batches of new raw rows, without rescanning history.

Means and ratios are not additive, and the summary omits sales for vendor-brand pairs with no
purchases yet, so a separate table of additive totals is maintained. Each batch is merged into those
totals, and the summary rows of the affected pairs are recomputed from them. Only those pairs are
shuffled and written, regardless of history size. New freight affects all of a vendor's pairs.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, struct, when
from pyspark.sql.types import StructType

from marginwise.errors import MissingInputError
from marginwise.functions.arithmetic import all_not_null, coalesce_zero
from marginwise.operators import summary
from marginwise.operators.joins import sum_by_key, union_all
from marginwise.operators.summary import ROW_KEY
from marginwise.schemas import (
    INTEGER,
    MONEY_TOTAL,
    PAIR_KEY,
    RAW_SCHEMAS,
    SUMMARY_SCHEMA,
    SUMMARY_TABLE,
    TEXT,
    RawTables,
    make_schema,
)
from marginwise.session import materialize_table, create_small_dataframe
from marginwise.sources.database import Database
from marginwise.sources.merge_table import MergeTable
from marginwise.sources.stored_table import Batch

TOTALS_TABLE = f"{SUMMARY_TABLE}_totals"

# Pair-level totals have a null vendor_name; vendor-level freight has a null vendor_name and brand.
_TOTALS_SCHEMA = make_schema(
    vendor_number=INTEGER,
    vendor_name=TEXT,
    brand=INTEGER,
    line_count=INTEGER,
    paid_price_sum=MONEY_TOTAL,
    quantity=INTEGER,
    dollars=MONEY_TOTAL,
    listings=INTEGER,
    priced_listings=INTEGER,
    shelf_price_sum=MONEY_TOTAL,
    total_sales_quantity=INTEGER,
    total_sales_dollars=MONEY_TOTAL,
    total_sales_price=MONEY_TOTAL,
    total_excise_tax=MONEY_TOTAL,
    freight_cost=MONEY_TOTAL,
)
_TRACKED_SCHEMA = StructType(
    [
        *SUMMARY_SCHEMA,
        *make_schema(raw_vendor_name=TEXT, inserted_by=TEXT, updated_by=TEXT),
    ]
)
_PURCHASE_MEASURES = ["line_count", "paid_price_sum", "quantity", "dollars"]
_LISTING_MEASURES = ["listings", "priced_listings", "shelf_price_sum"]
# A row counts as updated when any of these columns changes.
_CHANGE_DETECTION_COLUMNS = [
    *summary.PURCHASE_TOTALS,
    *summary.SALES_TOTALS,
    "freight_cost",
]
_ROUNDING_TOLERANCE = 1e-6


class IncrementalSummary:
    """A database's summary table, maintained through incremental batch merges."""

    def __init__(self, database: Database) -> None:
        self.totals = MergeTable(database, TOTALS_TABLE, _TOTALS_SCHEMA, PAIR_KEY)
        self._summary = MergeTable(
            database, SUMMARY_TABLE, _TRACKED_SCHEMA, PAIR_KEY, self.totals
        )

    def exists(self) -> bool:
        """Return whether a baseline exists to merge into. A full summary publish discards it."""
        return self._summary.exists()

    def store_base(self, raw_tables: RawTables) -> None:
        """Build the baseline totals and summary from ``raw_tables``, replacing existing state."""
        self.totals.create(_compute_additive_totals(raw_tables))
        null_batch_id = lit(None).cast(TEXT)
        summary_df = _build_summary(self.totals.read())
        self._summary.create(
            summary_df.withColumns(
                {"inserted_by": null_batch_id, "updated_by": null_batch_id}
            )
        )

    def merge(self, batch_id: str, batch_tables: RawTables) -> DataFrame:
        """Merge a batch idempotently, keyed by ``batch_id``, and return the summary.

        ``merge_action`` indicates whether this batch 'inserted', last 'updated' or 'kept' each row.
        Each table records the batch independently, so retrying completes an interrupted merge.
        """
        changes_df = materialize_table(_compute_additive_totals(batch_tables))
        self._apply(
            Batch(batch_id),
            changes_df,
            lambda existing_df: sum_by_key([existing_df, changes_df], ROW_KEY),
        )
        merge_action = (
            when(col("inserted_by") == batch_id, "inserted")
            .when(col("updated_by") == batch_id, "updated")
            .otherwise("kept")
        )
        return self._summary.read().select(
            *SUMMARY_SCHEMA.names, merge_action.alias("merge_action")
        )

    def relist(self, batch: Batch, pairs_df: DataFrame, listings_df: DataFrame) -> None:
        """Replace the price list rows for ``pairs_df`` with ``listings_df``, once per ``batch``."""

        def replace_listings(existing_df: DataFrame) -> DataFrame:
            without_listings_df = existing_df.drop(*_LISTING_MEASURES)
            return sum_by_key(
                [without_listings_df, summary.listing_totals(listings_df)], ROW_KEY
            )

        self._apply(batch, pairs_df, replace_listings, may_delete=True)

    def compared_with(self, previous_prices_df: DataFrame) -> DataFrame:
        """Return the summary with each row's ``merge_action`` relative to a previous price list."""
        purchases_df = _select_measures(
            self.totals.read(), ROW_KEY, *_PURCHASE_MEASURES
        )
        metric_cols = ["actual_price", *summary.PURCHASE_TOTALS]
        previous_df = summary.join_price_list(
            purchases_df, summary.listing_totals(previous_prices_df)
        )
        previous_df = previous_df.withColumnRenamed("vendor_name", "raw_vendor_name")
        previous_df = previous_df.select(_row_key(), struct(*metric_cols).alias("was"))
        abs_diffs = [
            F.abs(col(name) - coalesce_zero(f"was.{name}")) for name in metric_cols
        ]
        merge_action = (
            when(col("was").isNull(), "inserted")
            .when(greatest(*abs_diffs) > _ROUNDING_TOLERANCE, "updated")
            .otherwise("kept")
        )
        joined_df = (
            self._summary.read()
            .select(_row_key(), "*")
            .join(previous_df, "key", "left")
        )
        return joined_df.select(
            *SUMMARY_SCHEMA.names, merge_action.alias("merge_action")
        )

    def _apply(
        self,
        batch: Batch,
        changes_df: DataFrame,
        update_totals: Callable[[DataFrame], DataFrame],
        may_delete: bool = False,
    ) -> None:
        """Update the totals for the changed pairs, then recompute the dependent summary rows."""
        if not self.exists():
            raise MissingInputError(
                "Store a base before merging; missing tables", [TOTALS_TABLE]
            )
        self.totals.merge(batch, changes_df, update_totals)

        has_brand = col("brand").isNotNull()
        freight_affected_df = self._summary.read().join(
            changes_df.filter(~has_brand), "vendor_number", "semi"
        )
        pairs_df = union_all(
            df.select(PAIR_KEY)
            for df in (changes_df.filter(has_brand), freight_affected_df)
        )
        pairs_df = materialize_table(pairs_df.distinct())
        pair_and_freight_keys_df = union_all(
            [pairs_df, pairs_df.select("vendor_number").distinct()]
        )

        def recompute_summary(existing_df: DataFrame) -> DataFrame:
            totals_df = materialize_table(self.totals.rows_of(pair_and_freight_keys_df))
            return _add_audit_columns(
                _build_summary(totals_df), existing_df, batch.source
            )

        self._summary.merge(batch, pairs_df, recompute_summary, may_delete)


def merge_incremental_batch(
    database: Database, batch_dir: str, batch_id: str
) -> DataFrame:
    """Merge new rows from ``batch_dir``, which may hold any of the raw tables, into the summary.

    The first merge uses the database's raw tables as the baseline, so they must not already contain
    this batch. The raw tables are not modified.
    """
    batch_db = Database(database.spark, batch_dir)
    missing_tables = batch_db.missing_raw_tables()
    if len(missing_tables) == len(RAW_SCHEMAS):
        raise MissingInputError(f"{batch_dir} holds none of the tables", missing_tables)
    batch_tables = {
        name: (
            create_small_dataframe(database.spark, [], schema)
            if name in missing_tables
            else batch_db.raw(name)
        )
        for name, schema in RAW_SCHEMAS.items()
    }
    incremental_summary = IncrementalSummary(database)
    if not incremental_summary.exists():
        incremental_summary.store_base(database.raw_tables())
    return incremental_summary.merge(batch_id, RawTables(**batch_tables))


def split_by_load_time(df: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    """Split into rows loaded before ``cutoff`` and the rest, including null load times."""
    loaded_at = col("loaded_at")
    cutoff_ts = lit(cutoff.isoformat()).cast("timestamp_ntz")
    return df.filter(loaded_at < cutoff_ts), df.filter(
        (loaded_at >= cutoff_ts) | loaded_at.isNull()
    )


def split_raw_tables(
    raw_tables: RawTables, cutoff: datetime
) -> tuple[RawTables, RawTables]:
    """Split the raw tables into a baseline loaded before ``cutoff`` and an incremental batch.

    The entire price list goes into the baseline.
    """
    splits = [
        (
            (df, df.limit(0))
            if name == "purchase_prices"
            else split_by_load_time(df, cutoff)
        )
        for name, df in raw_tables.by_name().items()
    ]
    baseline_dfs, incremental_dfs = zip(*splits, strict=True)
    return RawTables(*baseline_dfs), RawTables(*incremental_dfs)


def _compute_additive_totals(raw_tables: RawTables) -> DataFrame:
    sales_df = summary.sales_by_vendor_brand(raw_tables.store_sales)
    pair_totals_dfs = [
        summary.purchase_totals(raw_tables.purchases),
        summary.listing_totals(raw_tables.purchase_prices),
        sales_df.withColumnRenamed("vendor_no", "vendor_number"),
    ]
    freight_df = summary.freight_by_vendor(raw_tables.vendor_invoice).filter(
        all_not_null("vendor_number")
    )
    return union_all(
        [union_all(pair_totals_dfs).filter(all_not_null(*PAIR_KEY)), freight_df]
    )


def _select_measures(
    totals_df: DataFrame, key_cols: list[str], *measures: str
) -> DataFrame:
    return totals_df.select(*key_cols, *measures).dropna("all", subset=measures)


def _build_summary(totals_df: DataFrame) -> DataFrame:
    purchases_df = summary.join_price_list(
        _select_measures(totals_df, ROW_KEY, *_PURCHASE_MEASURES),
        _select_measures(totals_df, PAIR_KEY, *_LISTING_MEASURES),
    )
    joined_df = summary.add_sales_and_freight(
        purchases_df.withColumn("raw_vendor_name", col("vendor_name")),
        _select_measures(totals_df, PAIR_KEY, *summary.SALES_TOTALS),
        _select_measures(totals_df, ["vendor_number"], "freight_cost"),
    )
    return summary.with_kpis(summary.clean_summary(joined_df))


def _row_key() -> Column:
    """Build a null-safe join key: null vendor names compare equal inside a struct."""
    return struct(*PAIR_KEY, "raw_vendor_name").alias("key")


def _add_audit_columns(
    recomputed_df: DataFrame, existing_df: DataFrame, batch_id: str
) -> DataFrame:
    """Tag inserted and updated rows with ``batch_id``; unchanged rows keep their audit values."""
    join_key = _row_key()
    previous_df = existing_df.select(
        join_key,
        struct(*_CHANGE_DETECTION_COLUMNS).alias("was"),
        "inserted_by",
        "updated_by",
    )
    is_new = col("was").isNull()
    is_changed = col("was") != struct(*_CHANGE_DETECTION_COLUMNS)
    return (
        recomputed_df.select(join_key, "*")
        .join(previous_df, "key", "left")
        .withColumns(
            {
                "inserted_by": when(is_new, batch_id).otherwise(col("inserted_by")),
                "updated_by": when(is_changed, batch_id).otherwise(col("updated_by")),
            }
        )
    )
