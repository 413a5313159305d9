"""Dimension files as the source systems deliver them: pipe-delimited text.

All cells are read as text and bound by position, so a zip such as
``00501`` or a price such as ``1500.0`` arrives exactly as written; typing
is done by ``daybook.operators.typed``. A quoted cell may hold line breaks;
files are read in parallel, each by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.missing import normalize_missing
from daybook.functions.parse import parse_iso_date
from daybook.operators.typed import type_products, type_rates, type_vendors
from daybook.schemas import PRODUCT_COLUMNS, RATE_COLUMNS, VENDOR_COLUMNS
from daybook.sources.delimited import text_reader, write_csv

PIPE = "|"


def read_product_list(spark: SparkSession, path: str) -> DataFrame:
    """Product price list: pipe-delimited with a header."""
    return text_reader(spark, PRODUCT_COLUMNS, sep=PIPE, spanning=True).csv(path)


def read_vendor_dump(spark: SparkSession, path: str) -> DataFrame:
    """Vendor master: pipe-delimited without a header; every column stays text."""
    return text_reader(spark, VENDOR_COLUMNS, sep=PIPE, header=False, spanning=True).csv(path)


def read_rate_list(spark: SparkSession, path: str) -> DataFrame:
    """Currency units per USD: pipe-delimited with a header; the rate stays text until typed."""
    return text_reader(spark, RATE_COLUMNS, sep=PIPE, spanning=True).csv(path)


def write_dimension(df: DataFrame, path: str, header: bool = True) -> None:
    """Write a dimension as pipe-delimited text (used to hand files to other systems)."""
    write_csv(df, path, sep=PIPE, header=header, spanning=True)


def reference_lists(products: DataFrame, vendors: DataFrame, rates: DataFrame) -> DataFrame:
    """All lines of the three lists in one table: ``list``, ``id``, ``name``, ``zip``, ``amount``, ``updated_date``.

    ``amount`` is a product's whole price or a currency's rate. Missing cells
    are NULL, and so are amounts and dates that can't be read; the line stays.
    """
    none = F.lit(None)
    products, vendors, rates = (normalize_missing(df, df.columns) for df in (products, vendors, rates))
    rates = rates.withColumn("currency_updated_date", parse_iso_date("currency_updated_date"))
    parts = [
        ("products", type_products(products), "product_id", "product_name", none, F.col("product_price"), "product_updated_date"),
        ("vendors", type_vendors(vendors), "vendor_id", "vendor_name", F.col("vendor_add_zip"), none, "vendor_updated_date"),
        ("rates", type_rates(rates), "currency_code", "currency", none, F.col("exchange_rate"), "currency_updated_date"),
    ]
    lists = [
        df.select(
            F.lit(name).alias("list"),
            F.col(key).alias("id"),
            F.col(label).alias("name"),
            postal.cast("string").alias("zip"),
            amount.cast("double").alias("amount"),
            F.col(updated).alias("updated_date"),
        )
        for name, df, key, label, postal, amount, updated in parts
    ]
    return lists[0].unionByName(lists[1]).unionByName(lists[2])
