"""Small raw tables for the tests. All vendors and figures are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType

from marginwise.schemas import (
    DATE,
    EXTRACT_FILES_SCHEMA,
    EXTRACT_RECORDS_SCHEMA,
    INTEGER,
    RAW_SCHEMAS,
    SUMMARY_SCHEMA,
    TEXT,
    TIMESTAMP,
    make_schema,
)

Rows = list[dict]

_CHANGE_COLUMNS = make_schema(change_id=INTEGER, action=TEXT, loaded_at=TIMESTAMP)
SCHEMAS = RAW_SCHEMAS | {
    "summary": SUMMARY_SCHEMA,
    "price_list_changes": StructType(
        [*RAW_SCHEMAS["purchase_prices"], *_CHANGE_COLUMNS]
    ),
}


def rows(columns: str, *values: Sequence) -> Rows:
    """Build row dicts from space-separated column names. Omitted columns become null in a table."""
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def to_arrow(schema: StructType, records: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table, accepting plain numbers for decimals and ISO strings for dates and times."""

    def coerce_value(name: str, value: object) -> object:
        data_type = schema[name].dataType
        if value is not None and isinstance(data_type, DecimalType):
            return Decimal(str(value))
        if isinstance(value, str) and data_type in (DATE, TIMESTAMP):
            return (date if data_type == DATE else datetime).fromisoformat(value)
        return value

    converted = [
        {name: coerce_value(name, value) for name, value in row.items()}
        for row in records
    ]
    return pa.Table.from_pylist(converted, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, table_name: str, records: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame using the named table's schema from ``SCHEMAS``."""
    return spark.createDataFrame(
        to_arrow(SCHEMAS[table_name], records), SCHEMAS[table_name]
    )


def write_raw_tables(output_dir: Path, tables: Mapping[str, Rows]) -> str:
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, records in tables.items():
        pq.write_table(to_arrow(SCHEMAS[name], records), output_dir / f"{name}.parquet")
    return str(output_dir)


# Sample shop data, small enough to calculate expected results by hand.
SAMPLE_TABLES = {
    "purchases": rows(
        "vendor_number vendor_name brand purchase_price quantity dollars",
        (1, "Alder  ", 10, 10, 10, 100),
        (1, "Alder  ", 10, 8, 50, 400),
        (1, "Alder  ", 11, 5, 20, 100),  # never sold
        (1, "Alder  ", 12, 0, 5, 0),  # free goods
        (2, "\tBirch", 20, 4, 20, 80),  # more units sold than purchased; no invoice
        (2, "\tBirch", 21, 3, 10, 30),  # in the price list under another vendor
        (3, None, 30, 2, 0, 0),
        (4, "Cedar", 40, 6, 10, 60),  # duplicate key in the price list
        (5, "Dogwood", 50, 10, 10, 100),
        (5, "Dogwood ", 50, 10, 10, 100),
    ),
    "purchase_prices": rows(
        "vendor_number brand price purchase_price",
        (1, 10, 15, 9),
        (1, 11, 8, 5),
        (1, 12, 1, 0),
        (2, 20, 6, 4),
        (3, 21, 5, 3),
        (3, 30, None, 2),
        (4, 40, 9, 7),
        (4, 40, 11, 5),
        (5, 50, 20, 10),
    ),
    "store_sales": rows(
        "vendor_no brand sales_quantity sales_dollars sales_price excise_tax",
        (1, 10, 30, 450, 15, 3),
        (1, 10, 20, 350, 17.5, 2),
        (2, 20, 25, 160, 6.4, 2.5),
        (3, 30, 2, 10, 5, 0.2),
        (4, 40, 15, 150, 10, 1.5),
        (5, 50, 2, 40, 20, 0.2),
        (9, 90, 1, 7, 7, 0.1),  # never purchased
    ),
    "vendor_invoice": rows(
        "vendor_number po_number quantity dollars freight",
        (1, 100, 60, 500, 5),
        (1, 101, 25, 100, 7),
        (4, 400, 10, 60, 3),
        (5, None, 20, 200, 2),
    ),
}

EMPTY_TABLES = {name: [] for name in RAW_SCHEMAS}


def generate_messy_tables(seed: int = 1, num_rows: int = 600) -> dict[str, Rows]:
    """Generate tables from a few edge-case values, giving many nulls, ties, zeros and duplicates."""
    rng = random.Random(seed)
    vendors = [-3, 0, 1, 2, 3, 5, 8, 13, 4466, 4466, 4466, 4466, 9000, 2**40]
    vendor_names = [None, "", " ", "N/A", "0", "Ash", "ash"]
    vendor_names += ["\u3000Ash\xa0", 'A,"B"\\\nC', "É𝔘", "x" * 101]
    days = [
        date(2025, 12, 31) - timedelta(n)
        for n in (-1, 0, 30, 31, 90, 91, 180, 181, 365, 366)
    ]
    prices = [
        Decimal(p)
        for p in ("-1", "0", "0.01", "1.25", "2", "2", "2.5", "4", "4", "1234.57")
    ]

    def generate_row(schema: StructType) -> dict:
        vendor = rng.choice(vendors)
        day = rng.choice(days)
        price = rng.choice(prices)
        units = rng.choice([-6, 0, 1, 2, 6, 6, 6, 6, 12, 12, 63, 500])
        amount = price * units + rng.choice([0, 0, 0, Decimal("0.5")])
        values = {
            "vendor_number vendor_no": vendor,
            "vendor_name": (
                rng.choice(vendor_names) if vendor % 3 == 2 else f"Vendor {vendor}"
            ),
            "brand": rng.choice([7, 7, 2**33, *range(9, 20)]),
            "description remarks volume": rng.choice(["750", "Unknown"]),
            "store": rng.randrange(3),
            "po_number": rng.choice([1, 2, 3, 4, 2**35]),
            "purchase_date sales_date invoice_date": day,
            "purchase_price sales_price": price,
            "price freight excise_tax": rng.choice(prices),
            "quantity sales_quantity": units,
            "dollars sales_dollars": amount,
            "loaded_at": datetime.fromordinal(
                day.toordinal() + rng.choice([0, 1, 7, 8, 40])
            ),
        }
        column_values = {
            name: value for columns, value in values.items() for name in columns.split()
        }
        return {
            name: None if rng.random() < 0.06 else column_values[name]
            for name in schema.names
        }

    def generate_table(name: str, size: int) -> Rows:
        records = [generate_row(RAW_SCHEMAS[name]) for _ in range(size)]
        return [*records, *rng.sample(records, size // 10), {}]

    sizes = (num_rows, num_rows // 3, num_rows // 2, num_rows // 6)
    return {
        name: generate_table(name, size)
        for name, size in zip(RAW_SCHEMAS, sizes, strict=True)
    }


# Maps each file name to its header and records. The malformed records are intentional.
MESSY_DELIVERY = {
    "Store-Sales.csv": (
        "brand,sales_dollars,vendor_no,sales_quantity,excise_tax",
        [
            "7,10.50,1,2,0.10",
            "7,10.50,1,2,0.10",
            '"7", 3.005 ,"1",+2,NA',
            "8,1e2",
            "",
            " \t",
            "7,10.50,1,2,0.10,",
            '7,"10.50,1,2,0.10',
            "7,$4.50,1,2,0.10",
            "7,4.50,1,2.0,0.10",
            '7,4.50,1,2,"1,204.00"',
            ",,,,",
        ],
    ),
    "other.csv": ("a,b", ["1,2"]),
}


def write_delivery(
    output_dir: str | Path, files: Mapping[str, tuple[str | None, list[str]]]
) -> None:
    """Write extracts as two Parquet tables: one of file headers and one of ordered records."""
    headers = rows(
        "file_name header_line", *[(name, file[0]) for name, file in files.items()]
    )
    raw_records = [
        (name, text) for name, (_, records) in files.items() for text in records
    ]
    records = rows(
        "record_id file_name record_text",
        *[(3 * n, *record) for n, record in enumerate(raw_records)],
    )
    pq.write_table(
        to_arrow(EXTRACT_FILES_SCHEMA, headers), f"{output_dir}/extract_files.parquet"
    )
    pq.write_table(
        to_arrow(EXTRACT_RECORDS_SCHEMA, records),
        f"{output_dir}/extract_records.parquet",
    )


# A complete delivery of CSV extracts whose column and table names need normalizing.
EXTRACTS = {
    "Purchases.csv": (
        "Brand,VendorNumber,VendorName,PurchasePrice,Quantity,Dollars\n"
        '10,1,"Alder, Ltd ",4.00,10,40.00\n'
    ),
    "Purchase Prices.csv": "Brand,VendorNumber,Price\n10,1,10\n",
    "sales.csv": (
        "VendorNo,Brand,SalesQuantity,SalesDollars,SalesPrice,ExciseTax\n1,10,5,50,10,NA\n"
    ),
    "vendor-invoice.CSV": "VendorNumber,Freight\n1,2.50\n",
}
EXPECTED_EXTRACTS_SUMMARY = [
    (1, "Alder, Ltd", 10, 4, 10, 10, 40, 5, 50, 10, 0, 2.5, 10, 20, 0.5, 1.25)
]


def write_files(output_dir: Path, files: Mapping[str, str]) -> str:
    for name, content in files.items():
        (output_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / name).write_text(content, encoding="utf-8")
    return str(output_dir)
