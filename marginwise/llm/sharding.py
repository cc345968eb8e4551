"""Range-partition documents into equal-sized shards by sampling, using only built-in functions.

A document's sort key is its text hash followed by its id hash. This randomizes the corpus order
and keeps duplicates adjacent, while still allowing a very large duplicate group to be split.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lpad, octet_length, struct, xxhash64

from marginwise.functions.arithmetic import constant_array
from marginwise.llm.key_ranges import KeyRange, split_into_ranges, range_index
from marginwise.llm.text import coalesce_empty
from marginwise.session import get_shuffle_partitions

_HASH_DIGITS = 16


class _ShardPartition(NamedTuple):
    """A contiguous key range within a shard, sorted and written by a single task."""

    first_key: str
    shard: int
    first_slot: int


def stored_size(text: Column | str) -> Column:
    """Return the text's size in UTF-8 bytes, plus one for the trailing separator."""
    return octet_length(coalesce_empty(text)).cast("long") + 1


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    tolerance: float = 0.01,
    group_tolerance: float = 0.02,
) -> DataFrame:
    """Assign each document a ``shard`` and a consecutive, zero-based ``slot`` within it.

    A shard boundary deviates from its target by at most ``tolerance`` times the shard size, or one
    document if that is larger. It may deviate by up to ``group_tolerance`` to keep identical texts
    together. Texts are shuffled once, and multiple tasks can process the same shard.

    Null and empty texts have size 1, and long texts are never split. Null ids get no special
    handling. Rows with the same id and text are adjacent and can span shards like other duplicates.
    Existing ``shard`` and ``slot`` columns are replaced; all others are preserved. Some shards are
    empty if there are too few documents.
    """
    if num_shards < 1 or tolerance <= 0:
        raise ValueError("shards and tolerance must be positive")
    num_tasks = get_shuffle_partitions(docs.sparkSession)
    key = concat(_hex_hash(coalesce_empty("text")), _hex_hash(col("doc_id"))).alias(
        "key"
    )
    records = docs.drop("shard", "slot").select(
        struct("*").alias("document"), key, stored_size("text").alias("size")
    )
    records, ranges = split_into_ranges(
        records, max(math.ceil(num_shards / tolerance), num_tasks)
    )
    partitions = _parts(
        ranges,
        _compute_shard_boundaries(ranges, num_shards, group_tolerance),
        num_tasks,
    ) or [_ShardPartition("", 0, 0)]
    first_keys, shard_ids, first_slots = zip(*partitions, strict=True)

    partition_id = col("part")
    row_number = F.row_number().over(Window.partitionBy("shard", "part").orderBy("key"))
    return (
        records.withColumn("part", range_index(col("key"), first_keys[1:]))
        .withColumn("shard", constant_array(shard_ids, "int")[partition_id])
        .repartitionById(len(partitions), partition_id)
        .withColumn(
            "slot", constant_array(first_slots, "bigint")[partition_id] + row_number - 1
        )
        .select("document.*", "shard", "slot")
    )


def write_shards(
    docs: DataFrame, path: str, num_shards: int, tolerance: float = 0.01
) -> DataFrame:
    """Shard ``docs``, write them under ``shard=N`` in the new directory ``path``, and read back."""
    sharded = assign_shards(docs, num_shards, tolerance)
    sharded.write.partitionBy("shard").parquet(path, compression="zstd")
    return docs.sparkSession.read.schema(sharded.schema).parquet(path)


def _hex_hash(value: Column) -> Column:
    return lpad(F.hex(xxhash64(value)), _HASH_DIGITS, "0")


def _compute_shard_boundaries(
    ranges: Sequence[KeyRange], num_shards: int, group_tolerance: float
) -> list[int]:
    """Return the index of each shard's first range, followed by the total number of ranges."""
    offsets = [0, *accumulate(key_range.size for key_range in ranges)]
    group_boundaries = [
        index
        for index, (lower, upper) in enumerate(pairwise(ranges), start=1)
        if lower.last[:_HASH_DIGITS] != upper.first[:_HASH_DIGITS]
    ]
    shard_size = offsets[-1] / num_shards

    def find_nearest_split(splits: Sequence[int], target: float) -> int:
        position = bisect_left(splits, target, key=offsets.__getitem__)
        candidates = splits[max(position - 1, 0) : position + 1]
        return min(
            candidates, key=lambda split: abs(offsets[split] - target), default=0
        )

    def choose_boundary(target: float) -> int:
        split = find_nearest_split(group_boundaries, target)
        if abs(offsets[split] - target) <= group_tolerance * shard_size:
            return split
        return find_nearest_split(range(len(offsets)), target)

    return [
        0,
        *sorted(choose_boundary(shard_size * shard) for shard in range(1, num_shards)),
        len(ranges),
    ]


def _parts(
    ranges: Sequence[KeyRange], boundaries: Sequence[int], num_tasks: int
) -> list[_ShardPartition]:
    """Group each shard's ranges into partitions of about one task's share of rows or bytes."""
    target_rows = sum(key_range.rows for key_range in ranges) / num_tasks
    target_size = sum(key_range.size for key_range in ranges) / num_tasks
    partitions = []
    for shard, (start, end) in enumerate(pairwise(boundaries)):
        slot, rows, size = 0, math.inf, math.inf
        for key_range in ranges[start:end]:
            if rows >= target_rows or size >= target_size:
                partitions.append(_ShardPartition(key_range.first, shard, slot))
                rows = size = 0
            slot = slot + key_range.rows
            rows = rows + key_range.rows
            size = size + key_range.size
    return partitions
