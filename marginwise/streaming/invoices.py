"""Tables maintained incrementally from the invoice and purchase line streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, desc, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from marginwise.functions.arithmetic import (
    all_not_null,
    money_sum,
    coalesce_zero,
    sum_columns,
)
from marginwise.operators.joins import sum_by_key, union_all
from marginwise.schemas import (
    DATE,
    INTEGER,
    MONEY,
    MONEY_TOTAL,
    ORDER_KEY,
    TIMESTAMP,
    make_schema,
)
from marginwise.session import materialize
from marginwise.sources.database import Database
from marginwise.sources.merge_table import MergeTable
from marginwise.streaming.runner import make_batch_id, start, start_merge_query

# Deduplication keeps the invoice version that sorts highest by these columns; nulls sort lowest.
_DEDUP_ORDER = ["loaded_at", "invoice_date", "dollars", "freight", "quantity"]

# Lead with po_number for data locality: recent orders have adjacent numbers across vendors.
_STORED_KEY = ["po_number", "vendor_number"]

_CURRENT_SCHEMA = make_schema(
    vendor_number=INTEGER,
    po_number=INTEGER,
    invoice_date=DATE,
    quantity=INTEGER,
    dollars=MONEY,
    freight=MONEY,
    times_received=INTEGER,
    loaded_at=TIMESTAMP,
)
_DAY_KEY = [*ORDER_KEY, "day"]
_DAYS_SCHEMA = make_schema(
    vendor_number=INTEGER,
    po_number=INTEGER,
    day=DATE,
    lines=INTEGER,
    dollars=MONEY_TOTAL,
    invoices=INTEGER,
)
_MATCHES_SCHEMA = make_schema(
    vendor_number=INTEGER,
    po_number=INTEGER,
    line_count=INTEGER,
    matched_lines=INTEGER,
    unmatched_dollars=MONEY_TOTAL,
    first_invoice_date=DATE,
)


def current_invoices(database: Database) -> MergeTable:
    """Return the table maintained by ``keep_invoices_current``."""
    return MergeTable(database, "current_invoices", _CURRENT_SCHEMA, _STORED_KEY)


def invoice_matches(database: Database) -> MergeTable:
    """Return the table maintained by ``keep_matches_current``."""
    order_days = _order_days_table(database)
    return MergeTable(
        database, "invoice_matches", _MATCHES_SCHEMA, _STORED_KEY, source=order_days
    )


def keep_invoices_current(
    database: Database, invoices: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest invoice version for each order and count the versions received.

    Versions are ordered by load time, not arrival, so a late-arriving older version never
    overwrites a newer one.
    """
    versions = invoices.filter(all_not_null(*ORDER_KEY)).select(
        *ORDER_KEY, *_DEDUP_ORDER, lit(1).alias("times_received")
    )
    return start_merge_query(
        versions,
        current_invoices(database),
        _get_latest_invoices,
        lambda stored, changes: _get_latest_invoices(union_all([stored, changes])),
        interval,
    )


def keep_matches_current(
    database: Database,
    purchases: DataFrame,
    invoices: DataFrame,
    within_days: int = 30,
    interval: str | None = None,
) -> StreamingQuery:
    """Track each order's purchase lines and spend with no invoice in the next ``within_days`` days.

    Either stream may arrive first, with unbounded lateness. State is stored in the ``order_days``
    table as one row per order and day, which avoids a row-level join of lines to invoices.
    """
    order_days = _order_days_table(database)
    matches = invoice_matches(database)
    if not matches.exists():
        order_days.create()
        matches.create()

    events = union_all(
        [
            purchases.select(
                *ORDER_KEY,
                col("purchase_date").alias("day"),
                "dollars",
                lit(1).alias("lines"),
            ),
            invoices.select(
                *ORDER_KEY, col("invoice_date").alias("day"), lit(1).alias("invoices")
            ),
        ]
    ).filter(all_not_null(*_DAY_KEY))

    def process_batch(batch: DataFrame, batch_number: int) -> None:
        changes = materialize(
            batch.groupBy(_DAY_KEY).agg(
                *sum_columns("lines", "invoices"), money_sum("dollars").alias("dollars")
            )
        )
        batch_id = make_batch_id(batch_number)
        order_days.merge(
            batch_id, changes, lambda stored: sum_by_key([stored, changes], _DAY_KEY)
        )
        matches.merge(
            batch_id,
            changes,
            lambda _: _match_lines_to_invoices(
                order_days.rows_of(changes), within_days
            ),
        )

    return start(events, process_batch, order_days.progress_path, interval)


def _order_days_table(database: Database) -> MergeTable:
    return MergeTable(database, "order_days", _DAYS_SCHEMA, _STORED_KEY)


def _get_latest_invoices(versions: DataFrame) -> DataFrame:
    return (
        versions.groupBy(ORDER_KEY)
        .agg(
            F.max(struct(*_DEDUP_ORDER)).alias("latest"), *sum_columns("times_received")
        )
        .select(*ORDER_KEY, "latest.*", "times_received")
    )


def _match_lines_to_invoices(order_days: DataFrame, within_days: int) -> DataFrame:
    """Match each day's lines to the order's next invoice, 0 to ``within_days`` days later."""
    lookahead_window = Window.partitionBy(ORDER_KEY).orderBy(desc("day"))
    next_invoice = F.min(when(col("invoices") > 0, col("day"))).over(lookahead_window)
    is_matched = col("invoiced_on").isNotNull()
    return (
        order_days.withColumn("next_invoice", next_invoice)
        .filter(col("lines") > 0)
        .withColumn(
            "invoiced_on",
            when(datediff("next_invoice", "day") <= within_days, col("next_invoice")),
        )
        .groupBy(ORDER_KEY)
        .agg(
            F.sum("lines").alias("line_count"),
            coalesce_zero(F.sum(when(is_matched, col("lines")))).alias("matched_lines"),
            coalesce_zero(F.sum(when(~is_matched, col("dollars")))).alias(
                "unmatched_dollars"
            ),
            F.min("invoiced_on").alias("first_invoice_date"),
        )
    )
