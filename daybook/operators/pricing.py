"""Pricing and currency conversion: stages two and three of a daily run."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.money import line_amount, usd_amount
from daybook.schemas import ENRICHED_COLUMNS, FINAL_COLUMNS, FIRST_RATE, SALE_COLUMNS


def price_sales(valid: DataFrame, products: DataFrame) -> DataFrame:
    """Inner-join valid sales to typed product rows on exact ``product_id``.

    ``sale_amount`` becomes price times quantity, replacing the amount the
    source sent. Unknown products drop out; a product listed on several rows
    prices the sale once per row. The product's own currency is ignored.
    Extra leading columns of ``valid`` (such as ``run_date``) pass through.

    The product list grows with the business, so no broadcast is forced:
    adaptive execution turns the join into a broadcast at run time when the
    list is small and keeps a shuffle join when it is not.
    """
    extra = [c for c in valid.columns if c not in SALE_COLUMNS]
    p = products.select(
        F.col("product_id").alias("_p_id"), "product_name", "product_price"
    )
    j = valid.join(p, valid["product_id"] == p["_p_id"], "inner")
    return j.select(
        *extra,
        *[
            line_amount(F.col("product_price"), F.col("quantity_sold")).alias(c)
            if c == "sale_amount"
            else F.col(c)
            for c in ENRICHED_COLUMNS
        ],
    )


def first_rates(rates: DataFrame) -> DataFrame:
    """The rates with ``first_rate``, true for one row of each currency code, so that a sale converted twice can be told once."""
    of_code = Window.partitionBy("currency_code").orderBy("exchange_rate")
    return rates.withColumn(FIRST_RATE, F.row_number().over(of_code) == 1)


def without_rate(sales: DataFrame, rates: DataFrame) -> DataFrame:
    """Sales that conversion loses, because no rate row has their exact currency code."""
    codes = rates.select(F.col("currency_code").alias("_code"))
    return sales.join(codes, sales["sale_currency"] == codes["_code"], "left_anti")


def convert_to_usd(enriched: DataFrame, rates: DataFrame) -> DataFrame:
    """Inner-join priced sales to typed rates on exact currency code and convert to USD.

    Codes compare as exact text, so ``usd`` or `` INR`` find nothing and a
    code listed twice doubles its sales. A NULL or zero rate keeps the row
    with a NULL USD amount. As with prices, Spark chooses the join by the
    sizes it finds. ``first_rate`` of the rates passes through.
    """
    first = [c for c in rates.columns if c == FIRST_RATE]
    extra = [c for c in enriched.columns if c not in ENRICHED_COLUMNS] + first
    r = rates.select(F.col("currency_code").alias("_code"), "exchange_rate", *first)
    j = enriched.join(r, enriched["sale_currency"] == r["_code"], "inner")
    return j.select(
        *extra,
        *ENRICHED_COLUMNS,
        "exchange_rate",
        usd_amount(F.col("sale_amount"), F.col("exchange_rate")).alias("sale_amount_usd"),
    ).select(*extra, *FINAL_COLUMNS)
