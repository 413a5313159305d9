"""Column names, typed schemas, missing-value tokens and reason labels."""

from __future__ import annotations

from pyspark.sql import types as T

# Cell texts that mean "no value", as a CSV reader with default NA handling
# treats them (pandas' default NA token set). Matching is exact.
MISSING_TOKENS: tuple[str, ...] = (
    "",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "NULL",
    "null",
    "None",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Reasons a sale is held back; the first one that applies wins.
REASON_QUANTITY = "Quantity Sold Missing"
REASON_VENDOR = "Vendor ID Missing"

STATUS_VALID = "valid"
STATUS_HELD = "held"
STATUS_EXPIRED = "expired"
STATUS_ADDED = "added"
STATUS_RELEASED = "released"

# Of final rows: true for one of the rows that a priced sale was converted to.
FIRST_RATE = "first_rate"

SALE_COLUMNS = [
    "sale_id",
    "product_id",
    "quantity_sold",
    "vendor_id",
    "sale_date",
    "sale_amount",
    "sale_currency",
]
HOLD_COLUMNS = SALE_COLUMNS + ["reason_invalid"]
ENRICHED_COLUMNS = SALE_COLUMNS + ["product_name", "product_price"]
FINAL_COLUMNS = ENRICHED_COLUMNS + ["exchange_rate", "sale_amount_usd"]
CLEAN_COLUMNS = ["status"] + HOLD_COLUMNS

PRODUCT_COLUMNS = [
    "product_id",
    "product_name",
    "product_price",
    "product_price_currency",
    "product_updated_date",
]
VENDOR_COLUMNS = [
    "vendor_id",
    "vendor_name",
    "vendor_add_street",
    "vendor_add_city",
    "vendor_add_state",
    "vendor_add_country",
    "vendor_add_zip",
    "vendor_updated_date",
]
RATE_COLUMNS = ["currency", "currency_code", "exchange_rate", "currency_updated_date"]

_TYPES = {
    "drop_date": T.DateType(),
    "run_date": T.DateType(),
    "status": T.StringType(),
    "sale_id": T.StringType(),
    "product_id": T.StringType(),
    "quantity_sold": T.DoubleType(),
    "vendor_id": T.StringType(),
    "sale_date": T.TimestampNTZType(),
    "sale_amount": T.DoubleType(),
    "sale_currency": T.StringType(),
    "reason_invalid": T.StringType(),
    "product_name": T.StringType(),
    "product_price": T.IntegerType(),
    "exchange_rate": T.DoubleType(),
    "sale_amount_usd": T.DoubleType(),
}


def typed_schema(columns: list[str]) -> T.StructType:
    """StructType of the typed pipeline columns, in the given order."""
    return T.StructType([T.StructField(c, _TYPES[c], True) for c in columns])


def text_schema(columns: list[str]) -> T.StructType:
    """All-string StructType, as delimited files arrive."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


SALE_SCHEMA = typed_schema(SALE_COLUMNS)
HOLD_SCHEMA = typed_schema(HOLD_COLUMNS)
CLEAN_SCHEMA = typed_schema(CLEAN_COLUMNS)
ENRICHED_SCHEMA = typed_schema(ENRICHED_COLUMNS)
FINAL_SCHEMA = typed_schema(FINAL_COLUMNS)
