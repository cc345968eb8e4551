"""Cutting text keys into ranges of even load by sampled splitters, in built-in functions only."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate, groupby
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat_ws,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    transform,
    when,
    xxhash64,
)

from marginwise.functions.arithmetic import constant_array
from marginwise.session import materialize_table

MAX_RANGES = 250_000
_SAMPLES_PER_RANGE = 8


class KeyRange(NamedTuple):
    """Consecutive keys: the lowest and highest, how many rows have them, and their total size."""

    first: str
    last: str
    rows: int
    size: int


def compute_balanced_ranges(records: DataFrame, count: int) -> list[KeyRange]:
    """Ranges over ``key``, in order, each with at most ``1 / count`` of the rows and of ``size``.

    Only a range with a single key can hold more. Keys are drawn with a chance that follows their
    share of both totals, and quantiles of the draw become splitters. The ranges are then measured
    exactly, and the overfull ones are split again by a fresh draw. What is collected is in
    proportion to ``count``, however many records there are. Sizes must be positive.
    """
    if count > MAX_RANGES:
        raise ValueError(
            f"{count} ranges are asked for; at most {MAX_RANGES} can be planned"
        )
    records = materialize_table(records.select("key", "size"))
    ranges = _collect_range_stats(records, [])
    if not ranges:
        return []
    all_rows = ranges[0].rows
    all_size = ranges[0].size
    load = (1 / all_rows + col("size") / all_size) * count

    draw = 0
    while overfull := {
        number: math.ceil((each.rows / all_rows + each.size / all_size) * count)
        for number, each in enumerate(ranges)
        if each.first != each.last
        and max(each.rows / all_rows, each.size / all_size) * count > 1
    }:
        draw += 1
        splitters = [each.first for each in ranges[1:]]
        placed = records.withColumn("range", range_index(col("key"), splitters))
        is_overfull = constant_array(
            [each in overfull for each in range(len(ranges))], "boolean"
        )
        drawn = _sample_keys(placed.filter(is_overfull[col("range")]), load, draw)
        for number, sample in groupby(sorted(drawn.collect()), itemgetter(0)):
            _, keys, loads = zip(*sample, strict=True)
            splitters += _choose_split_points(
                keys, loads, overfull[number], ranges[number].first
            )
        ranges = _collect_range_stats(records, sorted(set(splitters)))
    return ranges


def split_into_ranges(
    rows: DataFrame, count: int, *tie_breaks: str
) -> tuple[DataFrame, list[KeyRange]]:
    """The rows and their ``balanced_ranges``, of which only one with a single row is overfull.

    Rows that overfill a range with one ``key`` get their ``tie_breaks`` and a running number added
    to it. Those rows alone are stored, so that a retried task finds the same numbers.
    """
    ranges = compute_balanced_ranges(rows, count)
    most_rows = sum(each.rows for each in ranges) / count
    most_size = sum(each.size for each in ranges) / count
    repeated = [each for each in ranges if each.first == each.last and each.rows > 1]
    crowded = [
        each.first
        for each in repeated
        if each.rows > most_rows or each.size > most_size
    ]
    if not crowded:
        return rows, ranges
    key = col("key")
    nearest = get(constant_array(crowded, "string"), range_index(key, crowded) - 1)
    longer = concat_ws("\1", key, *tie_breaks, F.hex(monotonically_increasing_id()))
    numbered = materialize_table(
        rows.filter(key.eqNullSafe(nearest)).withColumn("key", longer)
    )
    rows = rows.filter(~key.eqNullSafe(nearest)).union(numbered)
    return rows, compute_balanced_ranges(rows, count)


def range_index(key: Column, splitters: Sequence[str]) -> Column:
    """How many of the sorted ``splitters`` are at most ``key``, by binary search."""
    table = constant_array(splitters, "string")
    bits = reversed(range(len(splitters).bit_length()))
    steps = constant_array([1 << bit for bit in bits], "int")

    def search(bound_key: Column) -> Column:
        def advance(passed: Column, step: Column) -> Column:
            reached = get(table, passed + step - 1) <= bound_key
            return when(reached, passed + step).otherwise(passed)

        return aggregate(steps, lit(0), advance)

    return transform(array(key), search)[0]


def _collect_range_stats(
    records: DataFrame, splitters: Sequence[str]
) -> list[KeyRange]:
    measured = records.groupBy(range_index(col("key"), splitters).alias("range")).agg(
        F.min("key"), F.max("key"), F.count("*"), F.sum("size")
    )
    return sorted(KeyRange(*row[1:]) for row in measured.collect())


def _sample_keys(records: DataFrame, load: Column, seed: int) -> DataFrame:
    """A weighted sample of keys, each with the load that it stands for."""
    luck = xxhash64(lit(seed), "key") / 2.0**64 + 0.5
    stands_for = greatest(load, lit(1 / _SAMPLES_PER_RANGE))
    drawn = records.filter(luck < load * _SAMPLES_PER_RANGE)
    return drawn.groupBy("range", "key").agg(F.sum(stands_for))


def _choose_split_points(
    keys: Sequence[str], loads: Sequence[float], pieces: int, first: str
) -> list[str]:
    """Splitters for even pieces. A heavy key, or the range's first, is also cut off behind."""
    passed = list(accumulate(loads))
    piece = passed[-1] / pieces
    chosen = {
        keys[bisect_left(passed, piece * number)] for number in range(1, max(pieces, 2))
    }
    heavy = {key for key, load in zip(keys, loads, strict=True) if load > piece / 2}
    return [*chosen, *heavy, *[key + "\0" for key in heavy | (chosen & {first})]]
