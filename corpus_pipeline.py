"""Corpus pipeline: quality filtering, exact and near deduplication, source mixing, tokenization.

Each stage consumes the previous stage's output. Intermediate results are materialized as Parquet in
the shared directory, so losing an executor only reruns that executor's tasks. Empty input produces
empty output, and columns that a stage does not use are passed through regardless of their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from marginwise.llm.exact_dedup import drop_exact_duplicates
from marginwise.llm.mixing import mix_corpus
from marginwise.llm.pieces import encode_pieces
from marginwise.llm.quality import drop_low_quality, train_line_model
from marginwise.llm.queries import (
    HAMMING_RADIUS,
    DEDUP_KEEP_POLICY,
    MIX_CONFIG,
    PIECE_MODEL,
    SHINGLE_WORDS,
    read_table,
)
from marginwise.llm.simhash import drop_near_duplicates
from marginwise.llm.word_encoding import get_vocabulary_path
from marginwise.session import materialize_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, empty, short, repetitive or mostly boilerplate."""
    return drop_low_quality(
        docs, train_line_model(docs, read_table(spark, sf_dir, "labels"))
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest id (nulls last)."""
    return drop_exact_duplicates(docs, DEDUP_KEEP_POLICY)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop SimHash near-duplicates, keeping the smallest id in each cluster (nulls last)."""
    return drop_near_duplicates(docs, SHINGLE_WORDS, HAMMING_RADIUS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including the null source, to its target word share.

    One document copy per source may be truncated, so ``n_chars`` is recomputed.
    """
    return mix_corpus(docs, MIX_CONFIG).withColumn(
        "n_chars", length("text").cast("long")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids, with a parity check and a round-trip decode."""
    return encode_pieces(docs, get_vocabulary_path(PIECE_MODEL))


PIPELINE_STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("mix_sources", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = PIPELINE_STAGES
    for _, stage in upstream_stages:
        docs = materialize_table(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
