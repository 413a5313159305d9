"""Typing of raw delimited cells into the pipeline's schemas.

Raw drops, hold snapshots and dimension files carry every cell as text.
These functions apply the schema by position and name, turn missing-value
tokens into NULL and parse numbers and timestamps strictly, keeping every
row (a cell that does not parse becomes NULL, the line stays).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.missing import null_if_missing
from daybook.functions.parse import (
    parse_decimal,
    parse_iso_date,
    parse_sale_timestamp,
    parse_whole_int,
)
from daybook.schemas import (
    HOLD_COLUMNS,
    PRODUCT_COLUMNS,
    RATE_COLUMNS,
    SALE_COLUMNS,
    VENDOR_COLUMNS,
)

_TEXT_SALE_COLUMNS = ["sale_id", "product_id", "vendor_id", "sale_currency"]


_EXPR_CACHE: dict[tuple, list] = {}


def _sale_exprs(prefix_cols: list[str]) -> list:
    """Typing expressions of the seven sale columns (plus pass-through columns).

    The expressions refer to columns by name only, so one list serves every
    DataFrame with those columns; it is built once per Spark context instead
    of once per daily run (each function call is a round trip to the JVM).
    """
    from pyspark import SparkContext

    key = (id(SparkContext._active_spark_context), tuple(prefix_cols))
    cached = _EXPR_CACHE.get(key)
    if cached is None:
        cached = _EXPR_CACHE[key] = _build_sale_exprs(prefix_cols)
    return list(cached)


def _build_sale_exprs(prefix_cols: list[str]) -> list:
    # No missing token reads as a number or a date, so these cells need no other test.
    return [F.col(c) for c in prefix_cols] + [
        null_if_missing("sale_id").alias("sale_id"),
        null_if_missing("product_id").alias("product_id"),
        parse_decimal("quantity_sold").alias("quantity_sold"),
        null_if_missing("vendor_id").alias("vendor_id"),
        parse_sale_timestamp("sale_date").alias("sale_date"),
        parse_decimal("sale_amount").alias("sale_amount"),
        null_if_missing("sale_currency").alias("sale_currency"),
    ]


def type_sales(raw: DataFrame) -> DataFrame:
    """Raw sale lines (text cells) to the typed sale schema.

    Extra leading columns such as ``drop_date`` or ``run_date`` pass through.
    """
    prefix = [c for c in raw.columns if c not in SALE_COLUMNS]
    return raw.select(*_sale_exprs(prefix))


def type_hold(raw: DataFrame) -> DataFrame:
    """Raw hold rows to the typed hold schema; ``reason_invalid`` text is kept as stored."""
    prefix = [c for c in raw.columns if c not in HOLD_COLUMNS]
    return raw.select(*_sale_exprs(prefix), F.col("reason_invalid"))


def type_products(raw: DataFrame) -> DataFrame:
    """Product list: whole-number prices as int (else NULL), update day as a date."""
    df = raw.select(*PRODUCT_COLUMNS)
    return df.select(
        "product_id",
        "product_name",
        parse_whole_int("product_price").alias("product_price"),
        "product_price_currency",
        parse_iso_date("product_updated_date").alias("product_updated_date"),
    )


def type_vendors(raw: DataFrame) -> DataFrame:
    """Vendor dump: every column stays text (zips keep leading zeros); update day as a date."""
    df = raw.select(*VENDOR_COLUMNS)
    return df.withColumn("vendor_updated_date", parse_iso_date("vendor_updated_date"))


def type_rates(raw: DataFrame) -> DataFrame:
    """Rate list: ``currency_code`` exact text, ``exchange_rate`` trimmed text as a double."""
    df = raw.select(*RATE_COLUMNS)
    return df.withColumn("exchange_rate", parse_decimal("exchange_rate"))
