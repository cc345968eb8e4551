"""Read CSV extracts as typed tables, matching declared columns by name and inferring the rest."""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, count, lit, make_valid_utf8
from pyspark.sql.types import DataType, StructType

from marginwise.errors import ExtractError
from marginwise.functions import csv_fields
from marginwise.functions.csv_fields import ValueKind
from marginwise.schemas import INTEGER, TEXT, make_schema
from marginwise.session import run_concurrently, create_small_dataframe
from marginwise.sources import csv_records, files

log = logging.getLogger(__name__)

_SUFFIX = ".csv"

INFERRED_COLUMNS_SCHEMA = make_schema(
    file_name=TEXT,
    position=INTEGER,
    column_name=TEXT,
    inferred_type=TEXT,
    value_count=INTEGER,
    missing_count=INTEGER,
)
REJECTED_RECORDS_SCHEMA = make_schema(file_name=TEXT, flaw=TEXT, record_text=TEXT)
UNREADABLE_HEADER = "unreadable_header"
_PARSE_ERRORS = (
    csv_fields.EXTRA_FIELDS,
    csv_fields.UNCLOSED_QUOTE,
    csv_fields.NOT_UTF8,
)


class InferredColumn(NamedTuple):
    """A column not in the declared schema; ``position`` is its zero-based index in the header."""

    position: int
    kind: DataType
    value_count: int


class HeaderMapping:
    """Mapping from declared schema columns to their positions in a CSV header.

    Columns are matched by exact name, falling back to a match that ignores case and separators, so
    ``VendorNumber`` maps to ``vendor_number``. Undeclared fields are appended to ``columns``, with
    a numeric suffix if their names are duplicated or ``reserved``.
    """

    def __init__(
        self,
        header: Sequence[str],
        declared: StructType | None = None,
        reserved: Sequence[str] = (),
    ) -> None:
        self.header = list(header)
        self.declared = declared or StructType()
        normalised_header = [_normalise_name(name) for name in header]
        self.positions = {
            name: (
                self.header.index(name)
                if name in header
                else normalised_header.index(_normalise_name(name))
            )
            for name in self.declared.names
            if _normalise_name(name) in normalised_header
        }
        self.undeclared = sorted(set(range(len(header))) - set(self.positions.values()))
        undeclared_names = [
            self.header[pos] or f"column_{pos + 1}" for pos in self.undeclared
        ]
        self.columns = _deduplicate_names(
            [*reserved, *self.declared.names, *undeclared_names]
        )[len(reserved) :]
        self.positions |= zip(
            self.columns[len(self.declared) :], self.undeclared, strict=True
        )

    def split(self, records: DataFrame) -> DataFrame:
        """Parse each ``record``, adding a string column per field and any error as ``flaw``."""
        field_count = len(self.header)
        error_expr = csv_fields.record_error("record", field_count)
        fields_expr = csv_fields.split_fields("record")
        value_exprs = [
            csv_fields.null_if_missing(f"get(fields, {pos})")
            for pos in range(field_count)
        ]
        return records.selectExpr("*", f"{fields_expr} AS fields").selectExpr(
            "* EXCEPT (fields)",
            f"{error_expr} AS flaw",
            *[
                f"{expr} AS {_field_column_name(pos)}"
                for pos, expr in enumerate(value_exprs)
            ],
        )

    def text(self, name: str) -> str:
        """Return SQL for a parsed column's string value; null if missing or not in the header."""
        return (
            _field_column_name(self.positions[name])
            if name in self.positions
            else "string(NULL)"
        )

    def typed(
        self, parsed_df: DataFrame, inferred_columns: Sequence[InferredColumn] = ()
    ) -> DataFrame:
        """Cast parsed fields to their types, selecting declared columns before inferred ones."""
        data_types = [field.dataType for field in self.declared] + [
            column.kind for column in inferred_columns
        ]
        cast_exprs = map(csv_fields.typed, map(self.text, self.columns), data_types)
        return parsed_df.selectExpr(*cast_exprs).toDF(*self.columns)


@dataclass(frozen=True)
class Extract:
    """The result of validating an entire CSV file; ``flaws`` counts malformed records by error."""

    layout: HeaderMapping
    records: DataFrame
    row_count: int
    flaws: dict[str, int]
    inferred: list[InferredColumn]

    @property
    def is_loadable(self) -> bool:
        return self.row_count > 0 and not self.flaws

    def rows(self) -> DataFrame:
        """Return the valid records, with declared columns followed by inferred columns."""
        valid_df = (
            self.records.filter(col("flaw").isNull()) if self.flaws else self.records
        )
        return self.layout.typed(valid_df, self.inferred)

    def flawed(self) -> DataFrame:
        """Return the malformed records excluded from ``rows``, with their parse errors."""
        return self.records.filter(col("flaw").isNotNull()).select("record", "flaw")


def list_extracts(spark: SparkSession, folder: str) -> list[files.FileEntry]:
    """List the files in a folder with a .csv extension (case-insensitive, non-recursive)."""
    return [
        entry
        for entry in files.list_folder(spark, folder)
        if entry.is_file and entry.name.lower().endswith(_SUFFIX)
    ]


def table_name(file_name: str) -> str:
    """The table that a file feeds: ``Purchase Prices.csv`` feeds ``purchase_prices``."""
    return re.sub("[ -]", "_", file_name[: -len(_SUFFIX)].strip().lower())


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the fields of a file's first non-blank record."""
    return _split_off_header(csv_records.read_lines(spark, path))[0]


def read_extract(
    spark: SparkSession,
    path: str,
    declared: StructType | None = None,
    stage: Callable[[DataFrame], object] | None = None,
) -> Extract:
    """Validate a file's records and infer undeclared column types from all their values.

    This takes a single pass without shuffling the data, unless a line has an unclosed quote. In
    that case, lines are first combined into multiline records.

    ``stage`` is a callback that writes rows to staging. If the file is loadable, its last call
    receives the file's rows. With no types to infer, staging and validation share a single pass.
    """
    lines_df = csv_records.read_lines(spark, path)
    header, is_data, multiline_df = _split_off_header(lines_df)
    layout = HeaderMapping(header, declared)
    single_pass = stage and not layout.undeclared
    validate = (
        partial(_validate_and_stage, stage=stage) if single_pass else _validate_records
    )

    extract = validate(
        (multiline_df or csv_records.single_line_records(lines_df)).filter(is_data),
        layout,
    )
    if multiline_df is None and csv_fields.UNCLOSED_QUOTE in extract.flaws:
        extract = validate(
            csv_records.multi_line_records(lines_df).filter(is_data), layout
        )
    if stage and not single_pass and extract.is_loadable:
        stage(extract.rows())

    if missing_columns := [
        name for name in layout.declared.names if name not in layout.positions
    ]:
        log.warning(
            "%s lacks the columns %s, which read as null",
            path,
            ", ".join(missing_columns),
        )
    if extract.flaws:
        log.warning("Left out unreadable records of %s: %s", path, extract.flaws)
    return extract


def infer_folder_schemas(spark: SparkSession, folder: str) -> DataFrame:
    """Return the inferred type, non-null count and null count per column of each loadable extract."""

    def profile_columns(entry: files.FileEntry) -> list[tuple]:
        try:
            extract = read_extract(spark, entry.path)
        except ExtractError as error:
            log.warning("Passing over %s: %s", entry.name, error)
            return []
        if not extract.is_loadable:
            return []
        names = extract.layout.header
        row_count = extract.row_count
        return [
            (
                entry.name,
                pos + 1,
                names[pos],
                data_type.simpleString(),
                value_count,
                row_count - value_count,
            )
            for pos, data_type, value_count in extract.inferred
        ]

    profiles = run_concurrently(
        spark, [partial(profile_columns, e) for e in list_extracts(spark, folder)]
    )
    return create_small_dataframe(spark, chain(*profiles), INFERRED_COLUMNS_SCHEMA)


def find_rejected_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return all records that prevent the folder's extracts from loading, for upstream correction.

    A file with an unreadable header produces one row with null record text. Invalid UTF-8 bytes
    are shown as the Unicode replacement character.
    """

    def find_rejected_in_file(entry: files.FileEntry) -> DataFrame | None:
        try:
            extract = read_extract(spark, entry.path)
        except ExtractError:
            header_error_row = (entry.name, UNREADABLE_HEADER, None)
            return create_small_dataframe(
                spark, [header_error_row], REJECTED_RECORDS_SCHEMA
            )
        if not extract.flaws:
            return None
        return extract.flawed().select(
            lit(entry.name), "flaw", make_valid_utf8("record")
        )

    rejected_dfs = run_concurrently(
        spark,
        [
            partial(find_rejected_in_file, entry)
            for entry in list_extracts(spark, folder)
        ],
    )
    empty_df = create_small_dataframe(spark, [], REJECTED_RECORDS_SCHEMA)
    return reduce(
        DataFrame.union, [df for df in rejected_dfs if df is not None], empty_df
    )


def _split_off_header(
    lines_df: DataFrame,
) -> tuple[list[str], Column, DataFrame | None]:
    """Return the header, a data row filter and, if the header spans lines, the multiline records."""
    header_row = csv_records.single_line_records(lines_df).first()
    multiline_df = None
    if header_row is None:
        raise ExtractError("the file has no header")
    if csv_fields.parse_record(header_row.record) is None:
        multiline_df = csv_records.multi_line_records(lines_df)
        header_row = multiline_df.filter(col("place") == header_row.place).first()
    header = csv_fields.parse_record(header_row.record)
    if header is None:
        raise ExtractError("the header leaves a quote open")
    return header, col("place") > header_row.place, multiline_df


def _validate_and_stage(
    records: DataFrame, layout: HeaderMapping, stage: Callable[[DataFrame], object]
) -> Extract:
    parsed_df = layout.split(records)
    observation = Observation()
    error_metrics = [
        F.expr(f"count_if(flaw = '{name}') AS {name}") for name in _PARSE_ERRORS
    ]
    stage(
        layout.typed(
            parsed_df.observe(observation, count("*").alias("all"), *error_metrics)
        )
    )
    counts = observation.get
    error_counts = {name: counts[name] for name in _PARSE_ERRORS if counts[name]}
    return Extract(
        layout, parsed_df, counts["all"] - sum(error_counts.values()), error_counts, []
    )


def _validate_records(records: DataFrame, layout: HeaderMapping) -> Extract:
    """Validate records in one pass, collecting one row per error type and per undeclared column."""
    parsed_df = layout.split(records)
    undeclared_expr = f"cast(array({', '.join(map(_field_column_name, layout.undeclared))}) AS array<string>)"
    explode_expr = (
        f"posexplode_outer(if(flaw IS NULL, {undeclared_expr}, NULL)) AS (number, text)"
    )
    stats = (
        parsed_df.selectExpr("flaw", explode_expr)
        .groupBy("flaw", "number")
        .agg(
            count("*").alias("records"),
            count("text").alias("filled"),
            bit_or(F.expr(csv_fields.infer_value_kind("text"))).alias("kinds"),
        )
        .collect()
    )
    error_counts = {row.flaw: row.records for row in stats if row.flaw}
    valid_stats = [row for row in stats if not row.flaw]
    type_flags = {row.number: row.kinds for row in valid_stats}
    non_null_counts = {row.number: row.filled for row in valid_stats}
    inferred_columns = [
        InferredColumn(
            pos,
            ValueKind(type_flags.get(i, 0)).column_type(),
            non_null_counts.get(i, 0),
        )
        for i, pos in enumerate(layout.undeclared)
    ]
    return Extract(
        layout,
        parsed_df,
        valid_stats[0].records if valid_stats else 0,
        error_counts,
        inferred_columns,
    )


def _field_column_name(position: int) -> str:
    return f"_field_{position}"


def _normalise_name(name: str) -> str:
    return re.sub(r"[\s_-]", "", name).lower()


def _deduplicate_names(names: Sequence[str]) -> list[str]:
    """Suffix duplicate names with ``_2``, ``_3``, etc., ignoring case as Spark does."""
    used_names: dict[str, str] = {}
    for name in names:
        candidate, suffix = name, 1
        while candidate.lower() in used_names:
            suffix += 1
            candidate = f"{name}_{suffix}"
        used_names[candidate.lower()] = candidate
    return list(used_names.values())
