"""A versioned Parquet table with atomic writes.

The table directory holds two copies that overwrites alternate between, each with numbered deltas.
Files become visible only when a new version manifest references them. A job can therefore fail
safely at any point, and a running query is not affected by the next write.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field, replace
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType

from marginwise.sources import files

# Tombstone column: in a delta of a keyed table, marks the row's key as deleted.
REMOVED = "_removed"
_ADDITION = "_addition"


class Batch(NamedTuple):
    """An idempotency key for a write: a name, or a source and its increasing batch number."""

    source: str
    number: int = 0


@dataclass(frozen=True)
class Version:
    """The manifest of one table version.

    ``epoch`` is the number of the version that last recreated the table. With a ``key``, a delta
    supersedes earlier rows with the same key; without one, it is appended. ``note`` holds
    writer-defined metadata.
    """

    number: int
    epoch: int
    copy: str
    columns: dict[str, Any]
    additions: int = 0
    key: list[str] = field(default_factory=list)
    batches: dict[str, int] = field(default_factory=dict)
    note: dict[str, Any] = field(default_factory=dict)

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self.columns)

    def includes(self, batch: Batch) -> bool:
        return self.batches.get(batch.source, -1) >= batch.number


class StoredTable:
    """A versioned table stored in ``folder``. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def exists(self) -> bool:
        return self._is_recorded(1)

    def version(self) -> Version:
        """Return the current version.

        Version numbers are contiguous, so an exponential search avoids listing them all.
        """
        upper_bound = 2
        while self._is_recorded(upper_bound):
            upper_bound *= 2
        next_version = bisect_left(
            range(upper_bound), True, upper_bound // 2 + 1, key=self._is_unused
        )
        return self._recorded(next_version - 1)

    def path(self) -> str:
        """Return the directory of plain Parquet files written by the last overwrite."""
        return self._copy_path(self.version())

    def read(self) -> DataFrame:
        version = self.version()
        base_path = files.escape_glob(self._copy_path(version))
        delta_paths = [
            f"{base_path}/_added/{number}" for number in range(1, version.additions + 1)
        ]
        if not version.key or not delta_paths:
            return self.spark.read.schema(version.schema).parquet(
                base_path, *delta_paths
            )

        metadata_fields = [
            StructField(_ADDITION, IntegerType()),
            StructField(REMOVED, BooleanType()),
        ]
        reader = self.spark.read.schema(StructType([*version.schema, *metadata_fields]))
        all_df = reader.parquet(base_path, *delta_paths)
        deltas_df = reader.parquet(*delta_paths)
        is_newer = deltas_df[_ADDITION] > coalesce(all_df[_ADDITION], lit(0))
        key_conditions = [
            all_df[name].eqNullSafe(deltas_df[name]) for name in version.key
        ]
        latest_df = all_df.join(deltas_df, [*key_conditions, is_newer], "left_anti")
        return latest_df.filter(col(REMOVED).isNull()).drop(_ADDITION, REMOVED)

    def stage(self, df: DataFrame) -> Version:
        """Write ``df`` to the inactive copy and return the uncommitted version that references it."""
        current = self.version() if self.exists() else None
        version_number = current.number + 1 if current else 1
        inactive_copy = "b" if current and current.copy == "a" else "a"
        staged = Version(
            version_number,
            version_number,
            inactive_copy,
            df.schema.toNullable().jsonValue(),
        )
        df.write.parquet(self._copy_path(staged), mode="overwrite")
        return staged

    def commit(self, version: Version, **overrides: Any) -> None:
        """Commit ``version`` as the current version, applying ``overrides`` to its fields."""
        if self._is_recorded(version.number):
            raise RuntimeError(f"Another job has written to {self.folder} meanwhile")
        temp_path = f"{self.folder}/_versions/draft-{uuid4().hex}"
        files.write(
            self.spark,
            temp_path,
            json.dumps(asdict(replace(version, **overrides))).encode(),
        )
        files.rename(self.spark, temp_path, self._record_path(version.number))

    def add(
        self,
        df: DataFrame,
        batch: Batch | None = None,
        note: Mapping[str, Any] | None = None,
    ) -> None:
        """Write ``df`` as a delta, unless ``batch`` is already committed.

        New columns are added to the schema and read as null in existing rows.
        """
        version = self.version()
        if batch and version.includes(batch):
            return
        known_columns = {REMOVED, *map(str.lower, version.schema.names)}
        new_fields = [
            f for f in df.schema.toNullable() if f.name.lower() not in known_columns
        ]
        delta_number = version.additions + 1
        delta_df = df.withColumn(_ADDITION, lit(delta_number)) if version.key else df
        delta_df.write.parquet(
            f"{self._copy_path(version)}/_added/{delta_number}", mode="overwrite"
        )
        self.commit(
            replace(version, number=version.number + 1, additions=delta_number),
            columns=StructType([*version.schema, *new_fields]).jsonValue(),
            batches=version.batches | dict([batch] if batch else []),
            note=version.note | dict(note or {}),
        )

    def rewrite(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Overwrite the table with ``df``, preserving its epoch and batch history."""
        current = self.version()
        batches = current.batches | dict([batch] if batch else [])
        self.commit(
            self.stage(df),
            epoch=current.epoch,
            key=current.key,
            batches=batches,
            note=current.note,
        )

    def take_back_addition(self) -> None:
        """Roll back the last write, which must have been an ``add``."""
        version_number = self.version().number
        self.commit(
            replace(self._recorded(version_number - 1), number=version_number + 1)
        )

    def _copy_path(self, version: Version) -> str:
        return f"{self.folder}/{version.copy}"

    def _record_path(self, version_number: int) -> str:
        return f"{self.folder}/_versions/{version_number}"

    def _is_recorded(self, version_number: int) -> bool:
        return files.exists(self.spark, self._record_path(version_number))

    def _is_unused(self, version_number: int) -> bool:
        return not self._is_recorded(version_number)

    def _recorded(self, version_number: int) -> Version:
        return Version(
            **json.loads(
                b"".join(
                    files.iter_chunks(self.spark, self._record_path(version_number))
                )
            )
        )
