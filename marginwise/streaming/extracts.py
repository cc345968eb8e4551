"""Stream CSV records into a raw table, quarantining those that cannot be parsed."""

from __future__ import annotations

import operator
import zlib
from collections.abc import Mapping
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, struct, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DataType

from marginwise.errors import ExtractError
from marginwise.functions.csv_fields import parse_record, is_blank, typed
from marginwise.operators.joins import union_all
from marginwise.schemas import (
    EXTRACT_FILES_SCHEMA,
    EXTRACT_RECORDS_SCHEMA,
    EXTRACT_SCHEMAS,
    TEXT,
    canonical_table_name,
)
from marginwise.session import run_concurrently, create_small_dataframe
from marginwise.sources import files
from marginwise.sources.csv_extract import HeaderMapping
from marginwise.sources.database import Database, external_table_path
from marginwise.streaming.runner import make_batch_id, start, read_parquet_stream


class IngestTables(NamedTuple):
    """Names of an ingestion stream's output tables, which together account for every record."""

    loaded: str
    quarantined: str
    blank: str

    @classmethod
    def of(cls, table_name: str) -> IngestTables:
        return cls(table_name, f"{table_name}_unreadable", f"{table_name}_blank")


def classify_records(
    records_df: DataFrame, mapping: HeaderMapping, dtypes: Mapping[str, DataType]
) -> DataFrame:
    """Return each ``record_id`` and ``record_text`` with a status and ``values`` cast to ``dtypes``.

    The status is 'blank', 'malformed' (extra fields or an unclosed quote), 'bad_number' (a value
    such as ``12 cs`` that cannot be cast to its column's type) or 'loaded'.
    """
    parsed_df = mapping.split(
        records_df.select("record_id", col("record_text").alias("record"))
    )
    values = [
        expr(typed(mapping.text(name), dtype)).alias(name)
        for name, dtype in dtypes.items()
    ]
    cast_failures = [
        expr(mapping.text(name)).isNotNull() & col("values")[name].isNull()
        for name, dtype in dtypes.items()
        if dtype != TEXT
    ]
    status = (
        when(expr(is_blank("record")), "blank")
        .when(col("flaw").isNotNull(), "malformed")
        .when(reduce(operator.or_, cast_failures, lit(False)), "bad_number")
        .otherwise("loaded")
    )
    return parsed_df.withColumn("values", struct(values)).select(
        "record_id",
        col("record").alias("record_text"),
        status.alias("status"),
        "values",
    )


def ingest_records(
    database: Database,
    table_name: str,
    header_line: str,
    records_df: DataFrame,
    interval: str | None = None,
    stream_name: str = "",
) -> StreamingQuery:
    """Append a stream of ``record_id`` and ``record_text`` to one of the four raw tables.

    If the table already contains bulk-loaded history, its existing column types are preserved.
    Header fields found in neither the table nor the declared schema are added as strings. Each of
    the ``IngestTables`` tracks its committed micro-batches, so every record is stored exactly once.
    Different streams that write to the same table in sequence must each use a unique name.
    """
    header = parse_record(
        header_line.removeprefix("\N{BYTE ORDER MARK}").removesuffix("\r")
    )
    if header is None:
        raise ExtractError("the header leaves a quote open")
    mapping = HeaderMapping(
        header,
        EXTRACT_SCHEMAS[canonical_table_name(table_name)],
        reserved=["record_id"],
    )
    tables = IngestTables.of(database.name_to_extend(table_name))
    raw_table = database.table(tables.loaded)
    status = col("status")
    fields = [
        *mapping.declared,
        *(raw_table.version().schema if raw_table.exists() else ()),
    ]
    known_types = {field.name.lower(): field.dataType for field in fields}
    classified_df = classify_records(
        records_df,
        mapping,
        {n: known_types.get(n.lower(), TEXT) for n in mapping.columns},
    )

    def route_by_status(batch_df: DataFrame) -> dict[str, DataFrame]:
        return {
            tables.loaded: batch_df.filter(status == "loaded").select(
                "record_id", "values.*"
            ),
            tables.quarantined: batch_df.filter(
                status.isin("malformed", "bad_number")
            ).drop("values"),
            tables.blank: batch_df.filter(status == "blank").select("record_id"),
        }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        def append_to_table(name: str, df: DataFrame) -> None:
            database.table(name).add(df, make_batch_id(batch_id, stream_name))

        try:
            routed_dfs = route_by_status(batch_df.persist())
            run_concurrently(
                database.spark,
                [partial(append_to_table, *target) for target in routed_dfs.items()],
            )
        finally:
            batch_df.unpersist()

    # Overwriting the raw table resets the stream's checkpoint and the quarantine and blank tables.
    empty_dfs = route_by_status(
        create_small_dataframe(database.spark, [], classified_df.schema)
    )
    if not raw_table.exists():
        database.replace(tables.loaded, empty_dfs[tables.loaded])
    metadata = {"source_epoch": raw_table.version().epoch}
    for name in (tables.quarantined, tables.blank):
        side_table = database.table(name)
        if not side_table.exists() or side_table.version().note != metadata:
            side_table.commit(side_table.stage(empty_dfs[name]), note=metadata)
    checkpoint_name = f"{metadata['source_epoch']}-{zlib.crc32(stream_name.encode()):x}"
    return start(
        classified_df,
        process_batch,
        f"{raw_table.folder}/_progress/{checkpoint_name}",
        interval,
    )


def ingest_delivery(
    database: Database,
    table_name: str,
    input_dir: str,
    file_name: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Run ``ingest_records`` for one file in a directory's ``extract_records`` table.

    The file's header must be listed in ``extract_files`` before the stream starts.
    """
    spark = database.spark
    file_filter = col("file_name") == file_name
    listing_path = external_table_path(input_dir, "extract_files")
    if not files.exists(spark, listing_path):
        raise FileNotFoundError(f"No such table: {listing_path}")
    listing_df = spark.read.schema(EXTRACT_FILES_SCHEMA).parquet(
        files.escape_glob(listing_path)
    )
    header_row = listing_df.filter(file_filter & col("header_line").isNotNull()).first()
    if header_row is None:
        raise ExtractError(f"{input_dir} lists no header for {file_name}")
    records_df = read_parquet_stream(
        spark, external_table_path(input_dir, "extract_records"), EXTRACT_RECORDS_SCHEMA
    )
    file_records_df = records_df.filter(file_filter)
    return ingest_records(
        database,
        table_name,
        header_row.header_line,
        file_records_df,
        interval,
        file_name,
    )


def ingest_outcomes(database: Database, table_name: str) -> DataFrame:
    """Return every record processed by ``ingest_records``, with its status and declared columns."""
    tables = IngestTables.of(database.name_to_extend(table_name))
    loaded_df, quarantined_df, blank_df = map(database.read, tables)
    streamed_df = loaded_df.filter(col("record_id").isNotNull())
    declared_columns = EXTRACT_SCHEMAS[canonical_table_name(table_name)].names
    return union_all(
        [
            quarantined_df.select("record_id", "status"),
            blank_df.withColumn("status", lit("blank")),
            streamed_df.select(
                "record_id", lit("loaded").alias("status"), *declared_columns
            ),
        ]
    )
