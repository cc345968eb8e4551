"""Tests for reading CSV extracts. All file contents, including malformed ones, are synthetic."""

import csv
import io
import random
import re
from decimal import Decimal

import pytest

from marginwise.errors import ExtractError
from marginwise.functions.csv_fields import MISSING_MARKERS
from marginwise.schemas import INTEGER, MONEY, TEXT, make_schema
from marginwise.sources import csv_records, files
from marginwise.sources.csv_extract import (
    infer_folder_schemas,
    read_extract,
    table_name,
)
from tests.comparison import assert_rows_equal

THREE_STRING_SCHEMA = make_schema(a=TEXT, b=TEXT, c=TEXT)


@pytest.fixture
def extract(spark, tmp_path):
    def write_and_read(content, schema=THREE_STRING_SCHEMA, name="extract.csv"):
        (tmp_path / name).write_bytes(content.encode())
        return read_extract(spark, str(tmp_path / name), schema)

    return write_and_read


@pytest.fixture
def tiny_splits(configure):
    """Limit input splits to a few lines so that records span split boundaries."""
    configure(
        {"spark.sql.files.maxPartitionBytes": 48, "spark.sql.files.openCostInBytes": 0}
    )


def test_quoting(extract):
    content = 'a,b,c\n"x, y","say ""hi"" ",back\\slash\\\n 12" bottle ,"q"r,"""" \n'
    expected = [("x, y", 'say "hi" ', "back\\slash\\"), (' 12" bottle ', "qr", '" ')]
    assert_rows_equal(extract(content).rows(), expected)


def test_missing_markers_are_null_whether_quoted_or_not(extract):
    lines = [f'{marker},"{marker}", {marker}' for marker in MISSING_MARKERS]
    expected = [(None, None, f" {marker}") for marker in MISSING_MARKERS]
    assert_rows_equal(extract("\n".join(["a,b,c", *lines])).rows(), expected)


def test_blank_short_duplicate_and_malformed_records(extract, caplog):
    result = extract('\n \na,b,c\n1\n\n \t\n1,2,3,\na,b,c\n1\n"1",2,3,4\n1,"2\n')
    assert_rows_equal(
        result.rows(), [("1", None, None), ("a", "b", "c"), ("1", None, None)]
    )
    assert_rows_equal(
        result.flawed(),
        [
            ("1,2,3,", "extra_fields"),
            ('"1",2,3,4', "extra_fields"),
            ('1,"2', "unclosed_quote"),
        ],
    )
    assert (result.row_count, result.flaws) == (
        3,
        {"extra_fields": 2, "unclosed_quote": 1},
    )
    assert str(result.flaws) in caplog.text


def test_numeric_parsing(extract):
    cases = {
        " 12 ": (12, "12.00"),
        "+7": (7, "7.00"),
        "-0.005": (None, "-0.01"),
        "2.675": (None, "2.68"),
        ".5": (None, "0.50"),
        "1e2": (None, "100.00"),
        "9223372036854775807": (2**63 - 1, None),
        **dict.fromkeys(
            ["9223372036854775808", "12 cs", "1,204.00", "$4.50"], (None, None)
        ),
        **dict.fromkeys(["-", ".", "１２", "1d", "inf", "1e999999999"], (None, None)),
        **dict.fromkeys(["1e-999999999", "0e99999999999999"], (None, "0.00")),
        "5e-3": (None, "0.01"),
        f"1{'0' * 10_000}e-10000": (None, "1.00"),
    }
    lines = [",".join([f'"{text}"'] * 3) for text in cases]
    result = extract(
        "\n".join(["t,n,m", *lines]), make_schema(t=TEXT, n=INTEGER, m=MONEY)
    )
    assert {row.t: (row.n, row.m) for row in result.rows().collect()} == {
        text: (integer, money and Decimal(money))
        for text, (integer, money) in cases.items()
    }


def test_columns_are_matched_by_name(extract):
    schema = make_schema(po_number=INTEGER, brand=INTEGER, freight=MONEY)
    df = extract("x.y,brand,PONumber,,X.Y\nz,1,2,true,0.5\n", schema).rows()
    assert df.columns == ["po_number", "brand", "freight", "x.y", "column_4", "X.Y_2"]
    assert_rows_equal(df, [(2, 1, None, "z", True, 0.5)])


@pytest.mark.parametrize("end", ["\n", "\r\n", "\r"])
def test_byte_order_mark_and_line_endings(extract, end):
    content = end.join(["\ufeffa,b,c", '1,2,"3"', "", "4,5,6", ""])
    assert_rows_equal(extract(content).rows(), [("1", "2", "3"), ("4", "5", "6")])


def test_reads_multiline_header(extract):
    df = extract('"a\nb",c\n1,2\n', None).rows()
    assert (df.columns, df.collect()) == (["a\nb", "c"], [(1, 2)])


@pytest.mark.parametrize("split_bytes", [100_000, 2**27])
@pytest.mark.parametrize("end", ["\n", "\r"])
def test_reads_long_header_after_many_blank_lines(extract, configure, split_bytes, end):
    configure({"spark.sql.files.maxPartitionBytes": split_bytes})
    name = "n" * 300_000
    result = extract(end.join([*[" "] * 150_000, f"{name},b", "1,2", "3,4"]), None)
    assert result.layout.header == [name, "b"]
    assert_rows_equal(result.rows(), [(1, 2), (3, 4)])


@pytest.mark.parametrize("content", ["", "\n \n", 'a,"b\n1,2\n'], ids=len)
def test_rejects_file_without_readable_header(extract, content):
    with pytest.raises(ExtractError):
        extract(content)


@pytest.mark.parametrize(
    "name",
    [
        "_hidden.csv",
        ".a%20#.csv",
        "sales 10:30.csv",
        "[2024] {a,b}*?.csv",
        "100%20 é#.csv",
    ],
)
def test_files_with_special_characters_in_name_are_read_in_splits(
    extract, tiny_splits, name
):
    df = extract("a,b,c\n" + "1,2,3\n" * 30, name=name).rows()
    assert_rows_equal(df, [("1", "2", "3")] * 30)
    assert df.rdd.getNumPartitions() >= 4


def test_long_values_are_not_truncated(extract):
    value = 'ab"c,\n' * 40_000
    escaped = value.replace('"', '""')
    assert extract(f'a,b,c\n1,"{escaped}",3\n').rows().collect() == [("1", value, "3")]


@pytest.mark.parametrize("seed, line_end", [(1, "\n"), (2, "\n"), (3, "\r\n")])
def test_stdlib_csv_output_round_trips_across_splits(
    extract, tiny_splits, seed, line_end
):
    rng = random.Random(seed)
    tokens = [
        '"',
        '"',
        ",",
        "\n",
        "\n",
        "\r\n",
        "x",
        " ",
        "é",
        "long stretch without quotes\n" * 3,
    ]
    records = [
        ["".join(rng.choices(tokens, k=rng.randrange(5))) for _ in range(3)]
        for _ in range(60)
    ]
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end).writerows([["a", "b", "c"], *records])
    expected = [[value or None for value in record] for record in records]
    assert_rows_equal(extract(buffer.getvalue()).rows(), expected)


def test_unclosed_quote_invalidates_only_its_own_record(extract, tiny_splits):
    unquoted = [f"{n},b,c" for n in range(30)]
    lines = [
        "a,b,c",
        '0,"oops,c',
        *unquoted,
        '1,"fine",c',
        '2,"two',
        'lines",c',
        '3,"oops',
        *unquoted,
    ]
    result = extract("\n".join(lines))
    valid_rows = [line.split(",") for line in unquoted * 2]
    assert_rows_equal(
        result.rows(), [*valid_rows, ("1", "fine", "c"), ("2", "two\nlines", "c")]
    )
    assert_rows_equal(result.flawed().select("record"), [('0,"oops,c',), ('3,"oops',)])


def reference_parse_records(text):
    """Split CSV text into records.

    A quoted field continues past a line ending only if the next unescaped quote ends a field.
    """
    quoted_pattern = r'"(?:[^"]|"")*+"(?=[,\n]|\Z)|"(?:[^"\n]|"")*+"?[^,\n]*'
    field_pattern = rf"(?:{quoted_pattern}|[^,\n]*)"
    records = re.findall(rf"({field_pattern}(?:,{field_pattern})*)(?:\n|\Z)", text)
    return [(record,) for record in records if record.strip()]


@pytest.mark.parametrize("split_bytes", [37, 400, 2**27])
def test_records_are_independent_of_split_size(spark, tmp_path, configure, split_bytes):
    configure({"spark.sql.files.maxPartitionBytes": split_bytes})
    noise = "".join(
        random.Random(0).choices(['"', ',"', '",', ",", "\n", "\n", "x"], k=700)
    )
    long_record = '0,"closed far away\n' + "1,b,c\n" * 60 + '1,b,12"'
    text = f'{long_record}\n{noise}\n2,"two\nlines","never closed\n3,b,c'
    (tmp_path / "noise.csv").write_text(text)
    records_df = csv_records.multi_line_records(
        csv_records.read_lines(spark, f"{tmp_path}/noise.csv")
    )
    assert records_df.orderBy("place").select(
        "record"
    ).collect() == reference_parse_records(text)
    assert reference_parse_records(text)[0] == (long_record,)


def test_quote_in_unquoted_field_does_not_trigger_multiline_parsing(
    extract, monkeypatch
):
    monkeypatch.delattr(csv_records, "multi_line_records")
    assert_rows_equal(
        extract('a,b,c\n12" bottle,2,3\n').rows(), [('12" bottle', "2", "3")]
    )


def test_checksum_depends_on_content_not_split_size(spark, tmp_path, configure):
    body = "a\nb\nb\na\n" * 9
    variants = [body, body[:-1], f"{body}\n", f"\ufeff{body}", "b\na\na\nb\n" * 9, ""]
    variants += [body.replace("\n", "\r"), body.replace("\n", "\r\n")]
    for index, text in enumerate(variants):
        (tmp_path / f"{index}.csv").write_bytes(text.encode())
    entries = files.list_folder(spark, str(tmp_path))
    checksums = [csv_records.checksum(spark, entry) for entry in entries]
    assert len(set(checksums)) == len(variants)
    configure({"spark.sql.files.maxPartitionBytes": 10})
    assert csv_records.checksum(spark, entries[0]) == checksums[0]


def test_non_utf8_records_are_reported_as_malformed(spark, tmp_path):
    path = tmp_path / "latin.csv"
    path.write_bytes("name\nRosé\nBrut\n".encode("latin-1"))
    result = read_extract(spark, str(path))
    assert (result.flaws, result.rows().collect()) == ({"not_utf8": 1}, [("Brut",)])


def test_single_file_is_read_in_multiple_partitions(spark, tmp_path, tiny_splits):
    path = tmp_path / "long.csv"
    path.write_text('"x\ny"\n' * 100)
    lines_df = csv_records.read_lines(spark, str(path))
    assert lines_df.selectExpr("spark_partition_id()").distinct().count() > 10
    records_df = csv_records.multi_line_records(lines_df).select("record")
    assert_rows_equal(records_df.union(records_df).coalesce(3), [('"x\ny"',)] * 200)


def test_types_are_inferred_from_all_values(spark, tmp_path):
    columns = {
        "whole": (["1", " -2 ", '"+3"'], "bigint", 3),
        "too_big": (["1", "NA", "9223372036854775808"], "double", 2),
        "real": (["1", "2.", "3e-10000"], "double", 3),
        "flag": (["TRUE", "", "false"], "boolean", 2),
        "mixed": (["true", "1", "0"], "string", 3),
        "late_text": (["1", "2", "12B"], "string", 3),
        "day": (["2025-01-01"] * 3, "string", 3),
    }
    records = [
        ",".join(values[n] for values, _, _ in columns.values()) for n in range(3)
    ]
    (tmp_path / "good.csv").write_text(
        "\n".join([",".join([*columns, "lacking"]), *records])
    )
    (tmp_path / "flawed.csv").write_text("a\n1,2\n")
    (tmp_path / "header.csv").write_text("a\n")
    (tmp_path / "nothing.csv").write_text("")
    expected = [
        ("good.csv", position, name, data_type, non_null_count, 3 - non_null_count)
        for position, (name, (_, data_type, non_null_count)) in enumerate(
            columns.items(), start=1
        )
    ]
    assert_rows_equal(
        infer_folder_schemas(spark, str(tmp_path)),
        [*expected, ("good.csv", 8, "lacking", "double", 0, 3)],
    )


def test_table_names():
    assert table_name(" Vendor Notes .csv") == "vendor_notes"
    assert table_name("vendor-invoice.v2.CSV") == "vendor_invoice.v2"
