"""Helpers for running this library's Python code on executors."""

from __future__ import annotations

import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from marginwise.session import new_scratch_path
from marginwise.sources import files

Batches = Iterator[pa.RecordBatch]

_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()
_ship_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on executors where it is not installed."""
    package_dir = Path(__file__).parent
    sc = spark.sparkContext
    with _ship_lock:
        if sc in _shipped_contexts or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        zip_path = new_scratch_path(spark, "library") + ".zip"
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for source in package_dir.rglob("*.py"):
                archive.write(source, source.relative_to(package_dir.parent))
        files.write(spark, zip_path, buffer.getvalue())
        fs, hadoop_path = files.get_filesystem_and_path(spark, zip_path)
        sc.addPyFile(fs.makeQualified(hadoop_path).toString())
        _shipped_contexts.add(sc)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: pa.Schema
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow record batches."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, from_arrow_schema(schema))
