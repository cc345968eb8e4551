"""A table that applies each batch of changes exactly once and writes only the affected rows."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from marginwise.functions.text import quote_identifier
from marginwise.operators.joins import union_all
from marginwise.session import create_small_dataframe
from marginwise.sources.database import Database
from marginwise.sources.stored_table import REMOVED, Batch

log = logging.getLogger(__name__)


class MergeTable:
    """A merge-on-read database table that supports upserts by key.

    Each batch writes new rows for its keys, which supersede the old rows at read time. The table is
    compacted every ``compact_after`` batches. Files are sorted by key, so the leading key column
    should be the one on which a batch's rows are clustered.

    A derived table declares its upstream table as ``source`` and is invalidated when that table is
    recreated.
    """

    def __init__(
        self,
        database: Database,
        name: str,
        schema: StructType,
        key: Sequence[str],
        source: MergeTable | None = None,
        compact_after: int = 32,
    ) -> None:
        self.database = database
        self.name = name
        self.schema = schema
        self.key = list(key)
        self._source = source
        self._compact_after = compact_after
        self._stored = database.table(name)

    @property
    def epoch(self) -> int:
        """A number that changes whenever the table is recreated."""
        return self._stored.version().epoch

    @property
    def progress_path(self) -> str:
        """The checkpoint location for a stream that writes to this table."""
        return f"{self._stored.folder}/_progress/{self.epoch}"

    def exists(self) -> bool:
        """Return whether the table exists with the expected schema, key and source epoch."""
        if not self._stored.exists() or (self._source and not self._source.exists()):
            return False
        version = self._stored.version()
        return (version.schema, version.key, version.note) == (
            self.schema,
            self.key,
            self._note(),
        )

    def create(self, df: DataFrame | None = None) -> None:
        """Create or recreate the table from ``df`` (empty by default), with no batch history."""
        if df is None:
            df = create_small_dataframe(self.database.spark, [], self.schema)
        self._stored.commit(
            self._stored.stage(self._filed(df)), key=self.key, note=self._note()
        )

    def read(self) -> DataFrame:
        return self._stored.read()

    def rows_of(self, changes_df: DataFrame) -> DataFrame:
        """Return the stored rows whose keys appear in ``changes_df``, which is evaluated twice.

        A range filter on the leading key column enables data skipping.
        """
        leading_key = col(self.key[0])
        min_key, max_key = changes_df.agg(
            F.min(leading_key), F.max(leading_key)
        ).first()
        keys_df = changes_df.select(struct(*self.key).alias("_wanted"))
        join_conditions = [
            col(name).eqNullSafe(col("_wanted")[name]) for name in self.key
        ]
        candidates_df = self.read().filter(
            leading_key.between(min_key, max_key) | leading_key.isNull()
        )
        return candidates_df.join(keys_df, join_conditions, "left_semi")

    def merge(
        self,
        batch: Batch,
        changes_df: DataFrame,
        update_fn: Callable[[DataFrame], DataFrame],
        may_delete: bool = False,
    ) -> None:
        """Upsert ``update_fn(rows_of(changes_df))``, unless ``batch`` is already committed.

        Keys for which ``update_fn`` returns no rows are unchanged, or deleted if ``may_delete``.
        """
        version = self._stored.version()
        if version.includes(batch):
            log.info("%s is already in %s", batch, self.name)
            return
        if version.additions >= self._compact_after:
            self.compact()
        delta_df = self._filed(update_fn(self.rows_of(changes_df)))
        if may_delete:
            delta_df = union_all(
                [delta_df, changes_df.select(*self.key, lit(True).alias(REMOVED))]
            )
        self._stored.add(delta_df, batch)
        log.info("Merged %s into %s", batch, self.name)

    def compact(self) -> None:
        """Compact all batches into one copy of plain Parquet files, keeping the batch history."""
        self._stored.rewrite(self._filed(self.read()))

    def _note(self) -> dict[str, int]:
        return {"source_epoch": self._source.epoch} if self._source else {}

    def _filed(self, df: DataFrame) -> DataFrame:
        columns = [
            col(quote_identifier(field.name)).cast(field.dataType)
            for field in self.schema
        ]
        return df.select(columns).sortWithinPartitions(self.key)
