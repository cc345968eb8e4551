"""Find and remove near-duplicates using SimHash fingerprints and covering bit masks."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lower, lpad, struct
from xxhash import xxh64_intdigest

from marginwise.llm.batches import map_texts
from marginwise.llm.covering import find_near_duplicate_edges
from marginwise.llm.removal import filter_kept_documents, materialize_signatures
from marginwise.operators.components import connected_components
from marginwise.operators.joins import lookup_join

HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 65_535


def fingerprint(text: bytes, shingle_size: int) -> int:
    """Compute the SimHash: the bits set in more than half of the shingles' XXH64 hashes.

    Shingles are word n-grams, ASCII-lowercased and joined by spaces; every occurrence counts. A
    text with fewer than ``shingle_size`` words forms one shingle, and one with no words returns 0.
    """
    words = text.lower().split()
    width = min(shingle_size, len(words))
    shingles = map(
        b" ".join, zip(*[islice(words, n, None) for n in range(width)], strict=False)
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )


def find_near_duplicates(
    docs: DataFrame, shingle_size: int = 3, radius: int = 3, bucket_limit: int = 1024
) -> DataFrame:
    """Group near-duplicate documents and flag the row to keep in each group.

    Returns ``doc_id``, ``fingerprint`` (hex), ``component_id``, ``group_size`` and ``kept`` for
    each document.

    Fingerprints within Hamming distance ``radius`` share an edge, and each connected component is
    a group. Its ``component_id`` is its smallest document id, and that row is kept. Fingerprints
    are deduplicated before the search. ``bucket_limit`` bounds the work per task and does not
    affect the result.

    Null, empty and blank texts have fingerprint 0, which is matched like any other; long texts are
    not truncated. Null ids sort last. Duplicate rows all count, and exactly one row per group is
    kept even if ids tie. Other columns are ignored, and empty input returns no rows.
    """
    return _flag_duplicates(docs, shingle_size, radius, bucket_limit).select(
        "identity.doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        col("leader.identity.doc_id").alias("component_id"),
        "group_size",
        "kept",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 3, radius: int = 3, bucket_limit: int = 1024
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as kept, with all their columns."""
    return filter_kept_documents(
        docs, _flag_duplicates(docs, shingle_size, radius, bucket_limit)
    )


def _flag_duplicates(
    docs: DataFrame, shingle_size: int, radius: int, bucket_limit: int
) -> DataFrame:
    if shingle_size < 1:
        raise ValueError("shingle_words must be positive")

    def compute_fingerprints(texts: pa.StringArray) -> pa.Array:
        encoded = texts.cast(pa.binary()).to_pylist()
        return pa.array(
            [fingerprint(text, shingle_size) for text in encoded], pa.int64()
        )

    signatures = materialize_signatures(
        docs, map_texts("text", compute_fingerprints, pa.int64()).alias("fingerprint")
    )
    edges = find_near_duplicate_edges(
        signatures.select("fingerprint").distinct(), radius, bucket_limit
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    members = lookup_join(signatures, components, ["fingerprint"]).withColumn(
        "component", coalesce("component", "fingerprint")
    )
    sort_key = struct(col("identity.doc_id").isNull(), "identity", "row")
    groups = members.groupBy("component").agg(
        F.min(sort_key).alias("leader"), count("*").alias("group_size")
    )
    grouped = lookup_join(members, groups, ["component"])
    return grouped.withColumn("kept", col("row") == col("leader.row"))
