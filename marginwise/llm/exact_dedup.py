"""Exact deduplication by tree-merging sorted runs of SHA-256 digests."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    lower,
    octet_length,
    sha2,
    unhex,
    when,
)

from marginwise.llm.bloom import BloomFilter
from marginwise.llm.digest_runs import MergeTopology, find_duplicate_digests
from marginwise.llm.removal import filter_kept_documents, materialize_signatures
from marginwise.llm.text import coalesce_empty
from marginwise.operators.joins import lookup_join
from marginwise.session import materialize_table, get_shuffle_partitions

ENTRIES_PER_NODE = 500_000


class DigestCollisionError(RuntimeError):
    """Raised when different texts share a digest, since deduplicating on it would lose data."""


def find_exact_duplicates(
    docs: DataFrame, keep: str = "smallest", fan_in: int = 16
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per document.

    Among identical texts, the row with the ``smallest`` or ``largest`` id is kept. Nodes merge up
    to ``fan_in`` runs per round. Texts within each group are then compared byte by byte.

    Null and empty texts form one group, and long texts are hashed in full. Null ids rank last.
    Duplicate rows are all counted, and exactly one row per group is kept even if ids tie. Other
    columns are ignored, and empty input produces empty output.
    """
    return _flag_duplicates(docs, keep, fan_in).select(
        "identity.doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, keep: str = "smallest", fan_in: int = 16
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, with all their columns."""
    return filter_kept_documents(docs, _flag_duplicates(docs, keep, fan_in))


def text_digest(text: Column) -> Column:
    return unhex(sha2(text, 256))


def _flag_duplicates(docs: DataFrame, keep: str, fan_in: int) -> DataFrame:
    text = coalesce_empty("text")
    signatures = materialize_signatures(
        docs, text_digest(text).alias("digest"), octet_length(text).alias("length")
    )
    num_nodes = max(
        get_shuffle_partitions(docs.sparkSession),
        math.ceil(signatures.count() / ENTRIES_PER_NODE),
    )
    entries = signatures.select("digest", "length", "identity.doc_id", "row")
    groups = materialize_table(
        find_duplicate_digests(entries, MergeTopology.spanning(num_nodes, fan_in), keep)
    )
    _check_digest_collisions(docs, groups)

    is_unique = col("group_size").isNull()
    return lookup_join(signatures, groups, ["digest"]).select(
        "identity",
        "digest",
        when(is_unique, col("identity.doc_id"))
        .otherwise(col("keep_id"))
        .alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (is_unique | (col("row") == col("keep_row"))).alias("kept"),
    )


def _check_digest_collisions(docs: DataFrame, groups: DataFrame) -> None:
    """Verify that each group has one distinct text. A task shuffles each duplicated text once."""
    bloom_filter = BloomFilter.of(groups.select("digest"), groups.count(), 0.01)
    digest = text_digest(col("text"))
    texts = docs.select(coalesce_empty("text").alias("text")).filter(
        bloom_filter.might_contain(digest)
    )
    collisions = (
        texts.distinct().groupBy(F.hex(digest)).count().filter(col("count") > 1)
    )
    colliding_digest = collisions.agg(F.min(collisions[0])).first()[0]
    if colliding_digest:
        raise DigestCollisionError(
            f"Different texts share the digest {colliding_digest.lower()}"
        )
