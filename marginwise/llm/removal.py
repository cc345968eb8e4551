"""Apply deduplication results computed on compact signatures to the full documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    min_by,
    monotonically_increasing_id,
    struct,
    to_json,
    xxhash64,
)

from marginwise.llm.bloom import BloomFilter
from marginwise.llm.text import coalesce_empty
from marginwise.session import materialize_table


def document_identity() -> Column:
    """Return a composite key that distinguishes documents even with null or duplicate ids."""
    doc_id = col("doc_id").cast("long")
    text_hash = xxhash64(coalesce_empty("text"))
    return struct(doc_id.alias("doc_id"), text_hash.alias("text_hash"))


def materialize_signatures(docs: DataFrame, *columns: Column) -> DataFrame:
    """Materialize ``columns`` with each document's ``identity`` and a unique ``row`` id."""
    signatures = docs.select(document_identity().alias("identity"), *columns)
    return materialize_table(
        signatures.withColumn("row", monotonically_increasing_id())
    )


def filter_kept_documents(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return one row of ``docs`` for each ``identity`` marked as ``kept`` in ``keep_flags``.

    A Bloom filter of the ids with rows to drop lets unaffected documents skip the shuffle. Among
    rows with the same identity, the one whose JSON representation sorts first is kept.
    """
    affected_identities = materialize_table(
        keep_flags.groupBy("identity")
        .agg(bool_or("kept").alias("survives"), bool_and("kept").alias("untouched"))
        .filter(~col("untouched"))
    )
    bloom_filter = BloomFilter.of(
        affected_identities.select("identity.doc_id"), affected_identities.count(), 0.01
    )
    is_candidate = bloom_filter.might_contain(col("doc_id").cast("long"))
    deduplicated = (
        docs.filter(is_candidate)
        .select(document_identity().alias("identity"), struct("*").alias("document"))
        .groupBy("identity")
        .agg(min_by("document", to_json("document")).alias("document"))
        .join(affected_identities.filter(~col("survives")), "identity", "left_anti")
    )
    return docs.filter(~is_candidate).union(deduplicated.select("document.*"))
