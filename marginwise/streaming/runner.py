"""Helpers for reading tables as streams and processing their micro-batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from marginwise.schemas import RAW_SCHEMAS
from marginwise.session import materialize
from marginwise.sources import files
from marginwise.sources.database import external_table_path
from marginwise.sources.merge_table import MergeTable
from marginwise.sources.stored_table import Batch

# Cap the micro-batch size so that little work is lost if a query stops during a backlog.
MAX_BYTES_PER_BATCH = 64 * 2**30
# By default, Spark ignores late-arriving files more than a week older than the newest file.
_MAX_FILE_AGE = "36500d"


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    bytes_per_batch: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream."""
    parent_dir, _, name = files.escape_glob(path.rstrip("/")).rpartition("/")
    # The file source requires a directory or a glob, so wrap a single file name in glob braces.
    pattern = (
        f"{parent_dir}/{{{name}}}"
        if files.is_file(spark, path)
        else files.escape_glob(path)
    )
    options = {"maxBytesPerTrigger": bytes_per_batch, "maxFileAge": _MAX_FILE_AGE}
    return spark.readStream.schema(schema).options(**options).parquet(pattern)


def read_raw_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the four raw tables in ``data_dir`` as a stream, using its declared schema."""
    return read_parquet_stream(
        spark, external_table_path(data_dir, name), RAW_SCHEMAS[name]
    )


def make_batch_id(batch_number: int, stream_name: str = "") -> Batch:
    """Build the ID that a table uses to record a micro-batch from one of its streams."""
    return Batch(f"stream:{stream_name}", batch_number)


def start(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch and its number.

    The last micro-batch may be replayed after a restart.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.option("checkpointLocation", checkpoint_path)
    return writer.trigger(**trigger).foreachBatch(process_batch).start()


def start_merge_query(
    stream: DataFrame,
    table: MergeTable,
    reduce_batch: Callable[[DataFrame], DataFrame],
    combine: Callable[[DataFrame, DataFrame], DataFrame],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that reduces each micro-batch and merges it into ``table`` with ``combine``."""
    if not table.exists():
        table.create()

    def process_batch(batch: DataFrame, batch_number: int) -> None:
        changes = materialize(reduce_batch(batch))
        table.merge(
            make_batch_id(batch_number),
            changes,
            lambda stored: combine(stored, changes),
        )

    return start(stream, process_batch, table.progress_path, interval)
