"""Global ranks and running totals without moving all rows to a single partition."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from decimal import Decimal
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from marginwise.functions.arithmetic import constant_array, coalesce_zero
from marginwise.session import materialize

Number = int | float | Decimal


class Ranking(NamedTuple):
    """Ranked rows, the row count and the grand total of each accumulated column."""

    rows: DataFrame
    row_count: int
    totals: dict[str, Number]


def top_k(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the top ``k`` rows with a leading ``rank``. A per-task top-k avoids a full sort."""
    rank = row_number().over(Window.orderBy(*order_by)).cast("long")
    return df.orderBy(*order_by).limit(k).select(rank.alias("rank"), "*")


def rank_all(
    df: DataFrame,
    order_by: Sequence[Column | str],
    running_cols: Mapping[str, str] | None = None,
) -> Ranking:
    """Number all rows from 1 in a leading ``rank`` column, and add running totals.

    ``running_cols`` maps each running total's name to its source column. ``order_by`` should end
    in a unique key, which makes ranks deterministic and spreads skewed values across tasks.

    The rows are range-partitioned, sorted and materialized so that task retries see the same
    partition boundaries. Each partition is then ranked independently and offset by the preceding
    partitions. Only one row per partition is collected. Sampling the boundaries recomputes the
    last stage of ``df``, so materialize it first if that stage is a large join.
    """
    running_cols = running_cols or {}
    sorted_df = materialize(
        df.orderBy(*order_by).withColumns(
            {"_slice": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted_df.groupBy("_slice").agg(
        F.min("_place"),
        count("*"),
        *[coalesce_zero(F.sum(source)) for source in running_cols.values()],
    )
    stats_by_id = {
        partition_id: stats for partition_id, *stats in partition_stats.collect()
    }
    empty_stats = [0] * (2 + len(running_cols))
    ordered_stats = [
        stats_by_id.get(i, empty_stats) for i in range(max(stats_by_id, default=0) + 1)
    ]
    first_row_ids, counts, *partition_sums = zip(*ordered_stats, strict=True)

    def lookup_by_partition(values: Iterable[Number], dtype: str) -> Column:
        return constant_array(values, dtype)[col("_slice")]

    running_window = (
        Window.partitionBy("_slice")
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    rank_offsets = map(operator.sub, accumulate(counts, initial=1), first_row_ids)
    sum_dtypes = [dtype for _, dtype in partition_stats.dtypes[3:]]
    running_totals = [
        lookup_by_partition(accumulate(sums, initial=0), dtype)
        + coalesce_zero(F.sum(source).over(running_window))
        for source, sums, dtype in zip(
            running_cols.values(), partition_sums, sum_dtypes, strict=True
        )
    ]
    ranked_df = sorted_df.select(
        (col("_place") + lookup_by_partition(rank_offsets, "bigint")).alias("rank"),
        *df.columns,
        *[
            total.alias(name)
            for name, total in zip(running_cols, running_totals, strict=True)
        ],
    )
    return Ranking(
        ranked_df,
        sum(counts),
        dict(zip(running_cols.values(), map(sum, partition_sums), strict=True)),
    )
