"""Merge batches of changes into the price list and update the stored summary.

Changes apply in the order they were issued but may arrive out of order. The original listings and
all changes are therefore retained per vendor-brand pair, and each batch replays the history of the
pairs it affects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import StructType

from marginwise.functions.arithmetic import all_not_null
from marginwise.jobs.incremental import IncrementalSummary
from marginwise.operators.joins import lookup_join, union_all
from marginwise.schemas import INTEGER, PAIR_KEY, TEXT, make_schema
from marginwise.session import run_concurrently, materialize_table
from marginwise.sources.database import Database
from marginwise.sources.merge_table import MergeTable
from marginwise.sources.stored_table import Batch

HISTORY_TABLE = "purchase_prices_history"
REJECTED_TABLE = "price_list_changes_rejected"

_PRICE_LIST_TABLE = "purchase_prices"
_CHANGE_COLUMNS = make_schema(change_id=INTEGER, action=TEXT)


def merge_price_changes(
    database: Database, changes_df: DataFrame, batch_name: str
) -> DataFrame:
    """Merge a batch of changes, unless it was already applied, and return the summary.

    Each change has a ``change_id``, a pair key, an ``action`` and the listing columns. 'add'
    appends a listing for the pair, 'replace' overwrites all its listings and 'withdraw' deletes
    them. Invalid changes go to ``REJECTED_TABLE`` with a reason. The database's price list is also
    updated, so a full rebuild gives the same result. ``merge_action`` compares each row with the
    result for the original price list.

    Each table tracks applied batches independently, so rerunning an interrupted merge completes it.
    """
    prices_df = database.raw(_PRICE_LIST_TABLE)
    summary = IncrementalSummary(database)
    history_schema = StructType([*prices_df.schema, *_CHANGE_COLUMNS])
    history = MergeTable(database, HISTORY_TABLE, history_schema, PAIR_KEY)
    price_list = MergeTable(
        database, _PRICE_LIST_TABLE, prices_df.schema, PAIR_KEY, source=history
    )
    if not summary.exists():
        summary.store_base(database.raw_tables())
    if not price_list.exists():
        history.create(
            prices_df.withColumns(dict.fromkeys(_CHANGE_COLUMNS.names, lit(None)))
        )
        price_list.create(prices_df)

    batch = Batch(f"price changes:{batch_name}")
    checked_df = _with_rejection_reason(changes_df)
    valid_df = materialize_table(checked_df.filter(col("reason").isNull()))
    history.merge(
        batch, valid_df, lambda existing_df: union_all([existing_df, valid_df])
    )
    listings_df = materialize_table(get_current_listings(history.rows_of(valid_df)))
    changed_keys_df = valid_df.select(PAIR_KEY).distinct()
    run_concurrently(
        database.spark,
        [
            lambda: price_list.merge(
                batch, changed_keys_df, lambda _: listings_df, may_delete=True
            ),
            lambda: summary.relist(batch, changed_keys_df, listings_df),
            lambda: _write_rejected_changes(
                database, checked_df.filter(col("reason").isNotNull()), batch
            ),
        ],
    )
    return summary.compared_with(history.read().filter(col("change_id").isNull()))


def get_current_listings(history_df: DataFrame) -> DataFrame:
    """Return each pair's active listings, starting from its latest 'replace' or 'withdraw'.

    Original listings have a null ``change_id``.
    """
    action = col("action")
    change_id = col("change_id")
    cleared_by = col("cleared_by")
    resets = history_df.filter(action != "add").groupBy(PAIR_KEY)
    joined_df = lookup_join(
        history_df, resets.agg(F.max(change_id).alias("cleared_by")), PAIR_KEY
    )
    is_current = cleared_by.isNull() | (
        (change_id >= cleared_by) & (action != "withdraw")
    )
    return joined_df.filter(is_current).drop("cleared_by", *_CHANGE_COLUMNS.names)


def _with_rejection_reason(changes_df: DataFrame) -> DataFrame:
    is_valid_action = coalesce(
        col("action").isin("add", "replace", "withdraw"), lit(False)
    )
    reason = when(~all_not_null("change_id", *PAIR_KEY), "missing_key")
    return changes_df.withColumn(
        "reason", reason.when(~is_valid_action, "unknown_action")
    )


def _write_rejected_changes(
    database: Database, rejected_df: DataFrame, batch: Batch
) -> None:
    if not database.owns(REJECTED_TABLE):
        database.replace(REJECTED_TABLE, rejected_df.limit(0))
    database.table(REJECTED_TABLE).add(rejected_df, batch)
