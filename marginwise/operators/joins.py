"""Join and union helpers for tables with skewed keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from marginwise.functions.arithmetic import sum_columns


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a lookup table with one row per key onto ``df``, allowing hot keys to span tasks.

    Spark broadcasts ``lookup_df`` if it is small enough. Otherwise adaptive query execution (AQE)
    splits skewed partitions, but only if both join sides come directly from a shuffle and no
    downstream step relies on the join's partitioning. An aggregation on the same key, before or
    after the join, prevents this. Adding the key's hash to the join keys restores both conditions.
    """
    key_hash = F.hash(*[col(key).try_cast(df.schema[key].dataType) for key in keys])
    left, right = (side.withColumn("_key_hash", key_hash) for side in (df, lookup_df))
    return left.join(right, [*keys, "_key_hash"], how).drop("_key_hash")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls.

    Aggregating the union replaces a full outer join of per-table aggregates. It needs only one
    shuffle, and null keys form their own group.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def sum_by_key(dfs: Iterable[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Union the DataFrames and sum every non-key column per key."""
    df = union_all(dfs)
    return df.groupBy(*keys).agg(
        *sum_columns(*[name for name in df.columns if name not in keys])
    )
