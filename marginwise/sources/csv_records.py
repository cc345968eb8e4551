"""Parallel reader for CSV records, including those with line breaks in quoted fields.

Spark's ``multiLine`` option reads a whole file in a single task. This module instead reads the file
as lines in regular input splits, and each task assembles the records of its own split. Whether a
split starts inside a quoted field depends on the other splits, so a first pass reduces each split
to a few bits that encode its quote state transitions. Only fragments of records that cross a split
boundary are shuffled.

A quoted field that is open at the end of a line continues if the next unescaped quote, at any
distance, ends a field. Otherwise the record ends at that line as malformed, and the following lines
are preserved.
"""

from __future__ import annotations

import re
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    collect_list,
    lit,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from marginwise.functions.arithmetic import constant_array
from marginwise.functions.csv_fields import (
    quote_ends_field,
    is_blank,
    opens_quote,
    stays_in_quoted_field,
)
from marginwise.session import materialize
from marginwise.sources import files
from marginwise.workers import Batches, map_batches

# Effect of the first unescaped quote in a line or split on an already open quoted field.
_NO_QUOTE, _STRAY, _CLOSES = range(3)
# Split context flags: starts inside a quoted field; the next unescaped quote after it closes one.
_STARTS_INSIDE, _CLOSED_LATER = 1, 2
_NUM_CONTEXTS = 4
# Additional flag: the record still open at the end of the split, if any, starts in that split.
_BEGINS_RECORD = 4
# A line's ``place`` stores its split index above this many low-order bits.
_LINE_BITS = 33

# The last two columns are bitmasks with one bit per context.
_SPLIT_STATE_SCHEMA = pa.schema(
    {
        "split": pa.int32(),
        "first_quote": pa.int8(),
        "ends_inside": pa.int8(),
        "leaves": pa.int8(),
    }
)
_FRAGMENT_SCHEMA = pa.schema(
    {"place": pa.int64(), "line": pa.binary(), "begun_in": pa.int32()}
)


def detect_line_separator(spark: SparkSession, path: str) -> str:
    """Return CR if the file's first line ends with a bare CR, otherwise LF."""
    last_byte = b""
    for chunk in files.iter_chunks(spark, path):
        if match := re.search(rb"\n|\r[^\r\n]", last_byte + chunk):
            return match[0][:1].decode()
        last_byte = chunk[-1:]
    return "\n"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``line`` of a file with a ``place`` sort key that is stable across passes."""
    text_df = files.read_lines(spark, path, detect_line_separator(spark, path))
    indexed_jdf = text_df.selectExpr(
        "monotonically_increasing_id() AS place", "value AS line"
    )._jdf
    # Spark recomputes input splits per query based on the available cores. An RDD pins the splits.
    rdd = indexed_jdf.queryExecution().toRdd()
    schema = indexed_jdf.schema()
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(rdd, schema, False), spark
    )


def single_line_records(lines: DataFrame) -> DataFrame:
    """Return one ``record`` per non-blank line, assuming no line ends inside a quoted field."""
    record_expr = (
        "if(endswith(line, char(13)), left(line, length(line) - 1), line) AS record"
    )
    return lines.filter(f"NOT {is_blank('line')}").selectExpr("place", record_expr)


def multi_line_records(lines: DataFrame) -> DataFrame:
    """Assemble each ``record`` from one or more lines. An oversized record fails the read."""
    flagged_df = lines.selectExpr(
        "place",
        "binary(line) AS line",
        f"{opens_quote('line')} AS opens",
        f"{stays_in_quoted_field('line')} AS stays",
        f"coalesce(int({quote_ends_field('line')}) + {_STRAY}, {_NO_QUOTE}) AS first_quote",
    )
    contexts = _contexts(flagged_df)
    fragments_df = map_batches(
        flagged_df, partial(_join_lines, contexts=contexts), _FRAGMENT_SCHEMA
    )
    fragments_df = fragments_df.withColumn("line", F.col("line").cast("string"))
    if not (contexts & _STARTS_INSIDE).any():
        return single_line_records(fragments_df)

    sorted_lines = sort_array(collect_list(struct("place", "line")))
    by_start_split = fragments_df.filter(F.col("begun_in").isNotNull()).groupBy(
        "begun_in"
    )
    merged_df = by_start_split.agg(
        F.min("place"), array_join(sorted_lines["line"], "\n")
    ).drop("begun_in")
    complete_df = fragments_df.filter(F.col("begun_in").isNull()).drop("begun_in")
    return single_line_records(complete_df.union(materialize(merged_df)))


def checksum(spark: SparkSession, file: files.FileEntry) -> str:
    """Compute a checksum of the whole file in parallel, independent of its partitioning."""
    lines = read_lines(spark, file.path)
    split_id = shiftright("place", _LINE_BITS).cast("int")
    counts = dict(lines.groupBy(split_id).count().collect())
    offsets = accumulate(
        (counts.get(n, 0) for n in range(max(counts, default=0))), initial=0
    )
    line_number = constant_array(offsets, "bigint")[split_id] + F.col("place") % (
        1 << _LINE_BITS
    )
    line_sep = lit(detect_line_separator(spark, file.path))
    hashes = [
        bit_xor(xxhash64(lit(seed), line_number, "line", line_sep)) for seed in range(2)
    ]
    parts = (file.size, *lines.agg(*hashes).first())
    return "".join(f"{(part or 0) % 2**64:016x}" for part in parts)


def _contexts(flagged_df: DataFrame) -> np.ndarray:
    """Resolve the context flags of every split on the driver.

    The result takes one byte per split, far less than Spark's own scheduling metadata.
    """
    quoted_df = flagged_df.filter(F.col("opens") | (F.col("first_quote") != _NO_QUOTE))
    states = map_batches(
        quoted_df.drop("place", "line"), _scan_split_quotes, _SPLIT_STATE_SCHEMA
    ).toArrow()
    _, first_quotes, ends_inside, exits_quotes = (
        col.to_numpy() for col in states.sort_by("split")
    )

    contexts = _has_closing_quote(first_quotes, False).astype(np.int8) * _CLOSED_LATER
    in_quotes = 0
    for split_id, closed_later in enumerate(contexts):
        context = closed_later | in_quotes * _STARTS_INSIDE
        contexts[split_id] = (
            context | (exits_quotes[split_id] >> context & 1) * _BEGINS_RECORD
        )
        in_quotes = ends_inside[split_id] >> context & 1
    return contexts


def _scan_split_quotes(batches: Batches) -> Batches:
    """Summarize a split's quote state transitions in a single row.

    The row holds the type of the first quote, the contexts in which the split ends inside a quoted
    field, and the contexts in which any of its line boundaries falls outside one.
    """
    opens, stays, first_quotes = _collect_quote_flags(list(batches))
    states = [
        _is_inside_quotes(opens, stays, first_quotes, context)
        for context in range(_NUM_CONTEXTS)
    ]
    split_state = (
        TaskContext.get().partitionId(),
        next(iter(first_quotes[first_quotes != _NO_QUOTE]), _NO_QUOTE),
        sum(int(in_quotes[-1]) << context for context, in_quotes in enumerate(states)),
        sum(
            int(not in_quotes.all()) << context
            for context, in_quotes in enumerate(states)
        ),
    )
    yield pa.record_batch(
        [[value] for value in split_state], schema=_SPLIT_STATE_SCHEMA
    )


def _join_lines(batches: Batches, contexts: np.ndarray) -> Batches:
    """Concatenate a split's lines into records.

    Fragments of a record that crosses a split boundary are tagged with the split where it starts.
    """
    batch_list = list(batches)
    if not batch_list:
        return
    lines = pa.concat_batches(batch_list)
    split_id = lines["place"][0].as_py() >> _LINE_BITS
    in_quotes = _is_inside_quotes(*_collect_quote_flags(batch_list), contexts[split_id])
    starts = np.append(0, np.flatnonzero(~in_quotes[1:-1]) + 1)
    record_lines = pa.ListArray.from_arrays(
        np.append(starts, len(lines)).astype(np.int32), lines["line"]
    )

    start_splits = np.full(len(starts), -1, np.int32)
    if in_quotes[-1]:
        start_splits[-1] = split_id
    if in_quotes[0]:
        start_splits[0] = np.flatnonzero(contexts[:split_id] & _BEGINS_RECORD)[-1]
    columns = [lines["place"].take(starts), pc.binary_join(record_lines, b"\n")]
    yield pa.record_batch(
        [*columns, pa.array(start_splits, mask=start_splits < 0)],
        schema=_FRAGMENT_SCHEMA,
    )


def _collect_quote_flags(batches: list[pa.RecordBatch]) -> list[np.ndarray]:
    column_types = {"opens": pa.bool_(), "stays": pa.bool_(), "first_quote": pa.int32()}
    return [
        pa.chunked_array([batch[name] for batch in batches], dtype).to_numpy()
        for name, dtype in column_types.items()
    ]


def _has_closing_quote(first_quotes: np.ndarray, closed_later: bool) -> np.ndarray:
    """Return, for each line or split, whether the next unescaped quote after it closes a field."""
    quote_types = np.append(first_quotes, _CLOSES if closed_later else _STRAY)
    quote_idx = np.flatnonzero(quote_types)
    return (
        quote_types[
            quote_idx[np.searchsorted(quote_idx, np.arange(1, len(quote_types)))]
        ]
        == _CLOSES
    )


def _is_inside_quotes(
    opens: np.ndarray, stays: np.ndarray, first_quotes: np.ndarray, context: int
) -> np.ndarray:
    """Return whether a quoted field is open before each line and after the last one.

    Each line preserves, toggles or overwrites this state. The state at any line is therefore the
    last value written, XORed with the parity of the toggles since then.
    """
    can_close = _has_closing_quote(first_quotes, bool(context & _CLOSED_LATER))
    starts_inside = bool(context & _STARTS_INSIDE)
    from_outside, from_inside = (
        np.append(starts_inside, ends_open & can_close) for ends_open in (opens, stays)
    )
    parity = np.logical_xor.accumulate(from_outside & ~from_inside)
    last_set_idx = np.maximum.accumulate(
        np.arange(len(parity)) * (from_outside == from_inside)
    )
    return (from_outside ^ parity)[last_set_idx] ^ parity
