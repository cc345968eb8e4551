"""Table names, keys and schemas for the raw tables and the summary built from them."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INTEGER = LongType()
TEXT = StringType()
REAL = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)

PAIR_KEY = ["vendor_number", "brand"]
VENDOR_KEY = ["vendor_number", "vendor_name"]
ORDER_KEY = ["vendor_number", "po_number"]


def make_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


class RawTables(NamedTuple):
    """The four unvalidated source tables. Any value may be null and rows may be duplicated."""

    purchases: DataFrame
    purchase_prices: DataFrame
    store_sales: DataFrame
    vendor_invoice: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return self._asdict()


RAW_SCHEMAS = {
    "purchases": make_schema(
        vendor_number=INTEGER,
        vendor_name=TEXT,
        brand=INTEGER,
        description=TEXT,
        store=INTEGER,
        po_number=INTEGER,
        purchase_date=DATE,
        purchase_price=MONEY,
        quantity=INTEGER,
        dollars=MONEY,
        loaded_at=TIMESTAMP,
    ),
    "purchase_prices": make_schema(
        vendor_number=INTEGER,
        brand=INTEGER,
        description=TEXT,
        price=MONEY,
        volume=TEXT,
        purchase_price=MONEY,
    ),
    "store_sales": make_schema(
        vendor_no=INTEGER,
        brand=INTEGER,
        store=INTEGER,
        sales_date=DATE,
        sales_quantity=INTEGER,
        sales_price=MONEY,
        sales_dollars=MONEY,
        excise_tax=MONEY,
        loaded_at=TIMESTAMP,
    ),
    "vendor_invoice": make_schema(
        vendor_number=INTEGER,
        vendor_name=TEXT,
        po_number=INTEGER,
        invoice_date=DATE,
        quantity=INTEGER,
        dollars=MONEY,
        freight=MONEY,
        remarks=TEXT,
        loaded_at=TIMESTAMP,
    ),
}

# Alternative table names used in deliveries, mapped to their canonical names.
RAW_ALIASES = {"sales": "store_sales"}


def canonical_table_name(name: str) -> str:
    """Resolve a table alias to its canonical name; return other names unchanged."""
    return RAW_ALIASES.get(name, name)


# The two join key columns of each raw table, with the vendor column first.
RAW_KEYS = {
    "purchases": PAIR_KEY,
    "purchase_prices": PAIR_KEY,
    "store_sales": ["vendor_no", "brand"],
    "vendor_invoice": ORDER_KEY,
}

# The quantity and monetary columns of each raw table.
RAW_MEASURES = {
    "purchases": ["purchase_price", "quantity", "dollars"],
    "purchase_prices": ["price", "purchase_price"],
    "store_sales": ["sales_quantity", "sales_price", "sales_dollars", "excise_tax"],
    "vendor_invoice": ["quantity", "dollars", "freight"],
}

# The business date column of each raw fact table.
RAW_DATES = {
    table: field.name
    for table, schema in RAW_SCHEMAS.items()
    for field in schema
    if field.dataType == DATE
}

# The CSV extract schema of each raw table. Dates are stored as raw strings so that an unexpected
# date format causes no data loss; they are parsed when the table is read.
EXTRACT_SCHEMAS = {
    table: make_schema(
        **{
            field.name: TEXT if field.dataType == DATE else field.dataType
            for field in schema
            if field.name not in ("loaded_at", "remarks")
        }
    )
    for table, schema in RAW_SCHEMAS.items()
}

# An extract delivery is represented as two tables: file headers and raw record text.
EXTRACT_FILES_SCHEMA = make_schema(file_name=TEXT, header_line=TEXT)
EXTRACT_RECORDS_SCHEMA = make_schema(
    record_id=INTEGER, file_name=TEXT, record_text=TEXT
)

SUMMARY_TABLE = "vendor_sales_summary"

# The raw columns that the summary is built from.
SUMMARY_INPUTS = {
    "purchases": [*PAIR_KEY, "vendor_name", *RAW_MEASURES["purchases"]],
    "purchase_prices": [*PAIR_KEY, "price"],
    "store_sales": [*RAW_KEYS["store_sales"], *RAW_MEASURES["store_sales"]],
    "vendor_invoice": ["vendor_number", "freight"],
}

SUMMARY_SCHEMA = make_schema(
    vendor_number=INTEGER,
    vendor_name=TEXT,
    brand=INTEGER,
    purchase_price=REAL,
    actual_price=REAL,
    total_purchase_quantity=INTEGER,
    total_purchase_dollars=MONEY_TOTAL,
    total_sales_quantity=INTEGER,
    total_sales_dollars=MONEY_TOTAL,
    total_sales_price=MONEY_TOTAL,
    total_excise_tax=MONEY_TOTAL,
    freight_cost=MONEY_TOTAL,
    gross_profit=MONEY_TOTAL,
    profit_margin=REAL,
    stock_turnover=REAL,
    sales_to_purchase_ratio=REAL,
)

# The summary schema for downstream systems that require fixed-width columns and a unique key.
TYPED_SUMMARY_SCHEMA = make_schema(
    vendor_number=INTEGER,
    vendor_name=TEXT,
    brand=INTEGER,
    purchase_price=DecimalType(10, 2),
    actual_price=DecimalType(10, 2),
    total_purchase_quantity=INTEGER,
    total_purchase_dollars=DecimalType(15, 2),
    total_sales_quantity=INTEGER,
    total_sales_dollars=DecimalType(15, 2),
    total_sales_price=DecimalType(15, 2),
    total_excise_tax=DecimalType(15, 2),
    freight_cost=DecimalType(15, 2),
    gross_profit=DecimalType(15, 2),
    profit_margin=DecimalType(15, 2),
    stock_turnover=DecimalType(15, 2),
    sales_to_purchase_ratio=DecimalType(15, 2),
)
MAX_VENDOR_NAME_LENGTH = 100
