"""Queries that run each corpus operator with production settings on a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length, lit

from marginwise.llm.exact_dedup import find_exact_duplicates
from marginwise.llm.html_extraction import extract_main_text
from marginwise.llm.language_id import identify_languages
from marginwise.llm.language_model import train_language_model
from marginwise.llm.mixing import MixConfig, allocate_tokens
from marginwise.llm.pieces import encode_pieces
from marginwise.llm.quality import evaluate_quality, train_line_model
from marginwise.llm.sharding import stored_size, write_shards
from marginwise.llm.simhash import find_near_duplicates
from marginwise.llm.text import coalesce_empty
from marginwise.llm.token_files import read_token_files, write_token_files
from marginwise.llm.url_filter import build_domain_blocklist, classify_urls
from marginwise.llm.word_encoding import get_vocabulary_path
from marginwise.session import new_scratch_path

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
EOS_TOKEN_ID = 0
DEDUP_KEEP_POLICY = "largest"
NUM_SHARDS = 8
SHINGLE_WORDS = 3
HAMMING_RADIUS = 3
MIX_CONFIG = MixConfig(weights=(3, 1, 2), scale=1.5, max_epochs=2)
URL_RULES = """
SELECT * FROM (VALUES
    ('allow', 'org', '/'),
    ('block', 'example.org', '/es/'),
    ('block', 'example.org', '/en/1'),
    ('allow', 'com', '/fr/'),
    ('block', 'com', '/de/')
) AS rules(verdict, host, path)
"""


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def piece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode each document with SentencePiece and run parity and round-trip checks."""
    return encode_pieces(
        read_table(spark, sf_dir, "documents"), get_vocabulary_path(PIECE_MODEL)
    )


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group exact duplicates, marking the largest id in each group as the one to keep."""
    return find_exact_duplicates(
        read_table(spark, sf_dir, "documents"), DEDUP_KEEP_POLICY
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page using the URL rules, falling back to the domain blocklist."""
    pages = read_table(spark, sf_dir, "pages")
    return classify_urls(pages, spark.sql(URL_RULES), build_domain_blocklist(pages))


def shard_contents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the documents to equal-sized shards and return metadata for each stored document."""
    docs = read_table(spark, sf_dir, "documents")
    return write_shards(docs, new_scratch_path(spark, "shards"), NUM_SHARDS).select(
        "doc_id",
        stored_size("text").alias("size"),
        crc32(coalesce_empty("text")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def token_file_contents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write range-coded token files and return each stored document's offset, length and CRC."""
    docs = read_table(spark, sf_dir, "documents")
    path = new_scratch_path(spark, "tokens")
    write_token_files(docs, path, get_vocabulary_path(BYTE_TOKENIZER), EOS_TOKEN_ID)
    stored = read_token_files(spark, path, packed=True)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def quality_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a line model on the labels and return each document's metrics and filter result."""
    docs = read_table(spark, sf_dir, "documents")
    model = train_line_model(docs, read_table(spark, sf_dir, "labels"))
    return evaluate_quality(docs, model).drop("is_content")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the training mix."""
    return allocate_tokens(read_table(spark, sf_dir, "documents"), MIX_CONFIG)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_table(spark, sf_dir, "pages")).select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        "partner_url",
        "n_shared_lines",
        "n_deleted_lines",
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's SimHash fingerprint and near-duplicate group."""
    return find_near_duplicates(
        read_table(spark, sf_dir, "documents"), SHINGLE_WORDS, HAMMING_RADIUS
    )


def page_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identify each page's language using a model trained on the labelled documents."""
    model = train_language_model(read_table(spark, sf_dir, "documents"))
    return identify_languages(read_table(spark, sf_dir, "pages"), model)
