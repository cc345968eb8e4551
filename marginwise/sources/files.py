"""Directory listing and small-file I/O on any Spark file system: HDFS, object stores or local."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

_COMPLETION_MARKER = "_SUCCESS"
_CHUNK_BYTES = 16 * 1024
# Hadoop cannot build the checksum file path for a local file whose name contains a colon.
_WITHOUT_LOCAL_CHECKSUMS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


class FileEntry(NamedTuple):
    """A file or subdirectory in a directory listing."""

    name: str
    path: str
    is_file: bool
    size: int


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file or a directory with a ``_SUCCESS`` marker."""
    return is_file(spark, path) or exists(spark, f"{path}/{_COMPLETION_MARKER}")


def list_folder(spark: SparkSession, folder: str) -> list[FileEntry]:
    """List a directory non-recursively, sorted by name in code-point order."""
    fs, hadoop_path = get_filesystem_and_path(spark, folder)
    if not fs.isDirectory(hadoop_path):
        raise FileNotFoundError(f"No such folder: {folder}")
    entries = [(status, status.getPath()) for status in fs.listStatus(hadoop_path)]
    return sorted(
        FileEntry(path.getName(), path.toString(), status.isFile(), status.getLen())
        for status, path in entries
    )


def iter_chunks(spark: SparkSession, path: str) -> Iterator[bytes]:
    """Lazily yield a file's bytes in chunks, from the beginning."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    stream = without_checksums(fs).open(hadoop_path)
    try:
        while chunk := bytes(stream.readNBytes(_CHUNK_BYTES)):
            yield chunk
    finally:
        stream.close()


def write(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a new file, creating parent directories as needed."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    stream = without_checksums(fs).create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def rename(spark: SparkSession, source: str, target: str) -> None:
    fs, hadoop_path = get_filesystem_and_path(spark, source)
    if not fs.rename(hadoop_path, get_filesystem_and_path(spark, target)[1]):
        raise OSError(f"Cannot rename {source} to {target}")


def read_lines(spark: SparkSession, path: str, line_end: str) -> DataFrame:
    """Read a single file with Spark's splittable text reader, regardless of its name.

    Spark treats paths as glob patterns and skips names that start with ``_`` or ``.``, even when
    requested explicitly. Files with unusual names are therefore read through a ViewFs mount.
    """
    reader = spark.read.option("lineSep", line_end)
    file_name = path.rpartition("/")[2]
    if re.fullmatch(r"[^_.:][^:]*", file_name) and escape_glob(path) == path:
        return reader.text(path)
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    mount = f"m{uuid4().hex}"
    target = fs.makeQualified(hadoop_path).toUri().toString()
    reader = reader.option(f"fs.viewfs.mounttable.{mount}.link./text", target)
    reader = reader.option("fs.viewfs.impl.disable.cache", True)
    return reader.options(**_WITHOUT_LOCAL_CHECKSUMS).text(f"viewfs://{mount}/text")


def escape_glob(path: str) -> str:
    """Escape wildcards in a path, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def without_checksums(fs: Any) -> Any:
    """Unwrap a local file system to bypass Hadoop's checksum files. Return others unchanged."""
    children = fs.getChildFileSystems() if fs.getUri().getScheme() == "file" else None
    return children[0] if children else fs
