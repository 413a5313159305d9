"""The pipeline's raw inputs as DataFrames, loaded from a folder of tables.

The inputs are kept as text exactly as the delimited source files carry
them; typing happens in ``daybook.operators.typed``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "sale_drops",
    "held_sales",
    "product_list",
    "vendor_dump",
    "usd_rates",
    "published_sales",
)


@dataclass(frozen=True)
class SalesInputs:
    """Raw inputs of the sales pipeline.

    drops      landing lines with ``drop_date`` and seven text cells
    held       the hold set left before the first run date (text cells + reason)
    products   product price list (text)
    vendors    vendor master (text)
    rates      currency units per USD (text)
    published  the warehouse table as published before the first run date (typed)
    paths      where each table was read from (used to fingerprint the inputs)
    """

    drops: DataFrame
    held: DataFrame
    products: DataFrame
    vendors: DataFrame
    rates: DataFrame
    published: DataFrame
    paths: tuple[str, ...] = ()


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def load_inputs(spark: SparkSession, folder: str) -> SalesInputs:
    """Read the six raw tables from ``folder/<name>.parquet``."""
    frames = {n: read_table(spark, folder, n) for n in TABLE_NAMES}
    return SalesInputs(
        drops=frames["sale_drops"],
        held=frames["held_sales"],
        products=frames["product_list"],
        vendors=frames["vendor_dump"],
        rates=frames["usd_rates"],
        published=frames["published_sales"],
        paths=tuple(table_path(folder, n) for n in TABLE_NAMES),
    )
