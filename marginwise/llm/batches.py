"""Apply Python functions to text columns in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from marginwise.llm.text import to_valid_utf8
from marginwise.workers import ship_library

TEXT_BYTES_PER_CALL = 6 << 20
_ARROW_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def map_texts(
    text: Column | str,
    func: Callable[[pa.StringArray], pa.Array],
    return_type: pa.DataType,
) -> Column:
    """Apply ``func`` as an Arrow UDF that returns one value per text.

    Each call receives a few megabytes of complete, non-null texts. Sending a batch to Python holds
    several copies of it off-heap, so this sets a small Arrow batch size unless the session already
    configures one.
    """
    spark = SparkSession.active()
    ship_library(spark)
    if spark.conf.get(_ARROW_BATCH_CONFIG_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_CONFIG_KEY, _BATCH_BYTES)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in slice_by_bytes(batch):
                yield func(batch[batch_slice].cast(pa.string()))
        # The Python worker is reused after this task and would otherwise retain the memory.
        pa.default_memory_pool().release_unused()

    return arrow_udf(process_batches, from_arrow_type(return_type))(to_valid_utf8(text))


def slice_by_bytes(
    texts: pa.Array, target_bytes: int = TEXT_BYTES_PER_CALL
) -> list[slice]:
    """Return balanced, non-empty slices that exceed ``target_bytes`` by at most one text."""
    if not len(texts):
        return []
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    split_offsets = np.linspace(
        0, end_offsets[-1], end_offsets[-1] // target_bytes + 2
    )[1:-1]
    boundaries = sorted(
        {0, *np.searchsorted(end_offsets, split_offsets).tolist(), len(texts)}
    )
    return [slice(start, end) for start, end in pairwise(boundaries)]
