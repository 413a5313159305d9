"""Inputs as the source systems hand them over: text files in one delivery area.

Layout under one root::

    landing/drop_date=D/   sale lines of drop date D, pipe-delimited with header
    held_sales/            hold set of the previous system, comma-separated with header
    product_list/          pipe-delimited with header
    vendor_dump/           pipe-delimited without header
    usd_rates/             pipe-delimited with header

Quoted cells keep every character, line breaks included. Files are of bounded
size, so that they are read in parallel although none can be split.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import SparkSession

from daybook.schemas import HOLD_COLUMNS, PRODUCT_COLUMNS, RATE_COLUMNS, VENDOR_COLUMNS
from daybook.sources import fs
from daybook.sources.delimited import text_reader, write_csv
from daybook.sources.dimensions import read_product_list, read_rate_list, read_vendor_dump, write_dimension
from daybook.sources.landing import read_landing_dumps, write_landing_dumps
from daybook.sources.tables import SalesInputs


def deliver(spark: SparkSession, tables: SalesInputs, root: str) -> None:
    """Hand tables over as delivered files, once per ``root``: a finished delivery is left as it is."""
    finished = f"{root}/_progress/delivery"
    if fs.exists(spark, finished):
        return
    write_landing_dumps(tables.drops, f"{root}/landing")
    write_csv(tables.held.select(*HOLD_COLUMNS), f"{root}/held_sales", spanning=True)
    write_dimension(tables.products.select(*PRODUCT_COLUMNS), f"{root}/product_list")
    write_dimension(tables.vendors.select(*VENDOR_COLUMNS), f"{root}/vendor_dump", header=False)
    write_dimension(tables.rates.select(*RATE_COLUMNS), f"{root}/usd_rates")
    fs.write_text(spark, finished, "delivered")


def read_delivery(
    spark: SparkSession, root: str, tables: SalesInputs, days: Iterable[dt.date] | None = None
) -> SalesInputs:
    """The inputs with every delivered file read from ``root``; of the landing area, only the folders of ``days``.

    The published warehouse table isn't delivered and is taken from ``tables``.
    """
    return replace(
        tables,
        drops=read_landing_dumps(spark, f"{root}/landing", days),
        held=text_reader(spark, HOLD_COLUMNS, spanning=True).csv(f"{root}/held_sales"),
        products=read_product_list(spark, f"{root}/product_list"),
        vendors=read_vendor_dump(spark, f"{root}/vendor_dump"),
        rates=read_rate_list(spark, f"{root}/usd_rates"),
    )
