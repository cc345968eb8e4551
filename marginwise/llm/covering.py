"""Link 64-bit fingerprints within a Hamming radius using covering LSH (no false negatives).

The masks follow Pagh, "Locality-sensitive Hashing without False Negatives" (2016). Each bit is
assigned a non-zero binary vector of length ``radius + 1``, and each such vector defines a mask of
the bits whose vectors have an odd dot product with it. The vectors of ``radius`` differing bits
cannot span the space, so at least one mask excludes them all and puts the pair in the same bucket.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, explode, lit, map_from_arrays

from marginwise.functions.arithmetic import constant_array
from marginwise.operators.joins import union_all
from marginwise.session import materialize_table
from marginwise.workers import Batches, map_batches

_BUCKET_KEY = ["mask", "bits"]
_EDGE_SCHEMA = pa.schema({"one": pa.int64(), "other": pa.int64()})


def build_covering_masks(radius: int, fixed_bits: int = 0) -> list[int]:
    """Build signed masks such that any ``radius`` free bits are excluded by at least one mask.

    Every mask includes ``fixed_bits``; the remaining bits are free.
    """
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    free_bits = [bit for bit in range(64) if not fixed_bits >> bit & 1]

    def build_mask(vector: int) -> int:
        bits = fixed_bits % 2**64
        for i, bit in enumerate(free_bits):
            bits |= (vectors[i % len(vectors)] & vector).bit_count() % 2 << bit
        return bits - (bits >> 63 << 64)

    return sorted({build_mask(vector) for vector in vectors})


def find_near_duplicate_edges(
    fingerprints: DataFrame, radius: int, bucket_limit: int = 1024
) -> DataFrame:
    """Return edges that connect near-duplicates among distinct fingerprints.

    The connected components are the same as if every pair within ``radius`` had an edge, but each
    bucket emits only a spanning forest.

    Buckets with more than ``bucket_limit`` members are split by new masks over the bits on which
    their members may still differ. Each split halves those bits, so a few levels suffice, and no
    pair is missed.
    """
    if radius < 0 or bucket_limit < 2**radius:
        raise ValueError(
            "radius must not be negative, nor bucket_limit below 2 ** radius"
        )
    pending = fingerprints.select("fingerprint", lit(0).cast("long").alias("mask"))
    masks, final_buckets = [0], []
    while masks:
        buckets = _assign_buckets(materialize_table(pending), masks, radius)
        sizes = buckets.groupBy(*_BUCKET_KEY).count()
        oversized = materialize_table(
            sizes.filter(col("count") > bucket_limit).hint("rebalance")
        )
        final_buckets.append(buckets.join(oversized, _BUCKET_KEY, "left_anti"))
        pending = buckets.join(oversized, _BUCKET_KEY, "left_semi")
        masks = oversized.agg(collect_set("mask")).first()[0]
    sorted_df = (
        union_all(final_buckets)
        .repartition(*_BUCKET_KEY)
        .sortWithinPartitions(*_BUCKET_KEY, "fingerprint")
    )
    build_edges = partial(_build_bucket_edges, radius=radius)
    return map_batches(
        sorted_df.select(*_BUCKET_KEY, "fingerprint"), build_edges, _EDGE_SCHEMA
    )


def _assign_buckets(
    fingerprints: DataFrame, masks: list[int], radius: int
) -> DataFrame:
    child_masks = map_from_arrays(
        constant_array(masks, "bigint"),
        constant_array(
            [build_covering_masks(radius, mask) for mask in masks], "array<bigint>"
        ),
    )
    exploded = fingerprints.select(
        "fingerprint", explode(child_masks[col("mask")]).alias("mask")
    )
    return exploded.withColumn("bits", col("fingerprint").bitwiseAND(col("mask")))


def _build_bucket_edges(batches: Batches, radius: int) -> Batches:
    for bucket_ids, fingerprints in _iter_complete_buckets(batches):
        roots = _find_component_roots(bucket_ids, fingerprints.view(np.uint64), radius)
        non_root = roots != np.arange(len(roots))
        yield pa.record_batch(
            [fingerprints[non_root], fingerprints[roots[non_root]]], schema=_EDGE_SCHEMA
        )


def _iter_complete_buckets(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bucket ids and fingerprints, carrying each batch's last bucket over to the next."""
    carryover = np.empty((0, 3), np.int64)
    for batch in filter(len, batches):
        rows = np.concatenate(
            [
                carryover,
                np.column_stack([column.to_numpy() for column in batch.columns]),
            ]
        )
        bucket_ids = np.cumsum(
            np.append(False, (rows[1:, :2] != rows[:-1, :2]).any(axis=1))
        )
        last_bucket_start = np.searchsorted(bucket_ids, bucket_ids[-1])
        yield bucket_ids[:last_bucket_start], rows[:last_bucket_start, 2].copy()
        carryover = rows[last_bucket_start:]
    yield np.zeros(len(carryover), np.int64), carryover[:, 2].copy()


def _find_component_roots(
    bucket_ids: np.ndarray, fingerprints: np.ndarray, radius: int
) -> np.ndarray:
    """Return the lowest row index in each row's connected component within its bucket."""
    roots = np.arange(len(bucket_ids))
    bucket_ends = np.searchsorted(bucket_ids, bucket_ids, side="right")
    rows = np.flatnonzero(roots + 1 < bucket_ends)
    offset = 1
    while len(rows):
        matches = rows[
            np.bitwise_count(fingerprints[rows] ^ fingerprints[rows + offset]) <= radius
        ]
        while len(matches := matches[roots[matches] != roots[matches + offset]]):
            left = roots[matches]
            right = roots[matches + offset]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparents := roots[roots], roots):
                roots = grandparents
        offset += 1
        rows = rows[rows + offset < bucket_ends[rows]]
    return roots
