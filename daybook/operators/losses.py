"""Where sales are lost or mispriced between validation and publication.

The valid or priced rows are summed per join key first, so each audit
joins one row per product, vendor or currency, however hot the key. A column
``copies``, if there, says how often each row counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.operators.copies import COPIES, copies, n_rows


def unknown_vendors(valid: DataFrame, vendors: DataFrame) -> DataFrame:
    """Valid rows whose vendor id is absent from the vendor dump, per vendor id."""
    per = valid.groupBy("vendor_id").agg(n_rows(valid).alias("n_rows"))
    known = vendors.select(F.col("vendor_id").alias("_vid")).distinct()
    return per.join(known, per["vendor_id"] == known["_vid"], "left_anti")


def unpriced(valid: DataFrame, products: DataFrame) -> DataFrame:
    """Valid rows whose product id is absent from the product list (NULL is one group)."""
    per = valid.groupBy("product_id").agg(
        n_rows(valid).alias("n_rows"), F.sum(F.col("quantity_sold") * copies(valid)).alias("total_quantity")
    )
    known = products.select(F.col("product_id").alias("_pid")).distinct()
    return per.join(known, per["product_id"] == known["_pid"], "left_anti")


def unconverted(priced: DataFrame, rates: DataFrame) -> DataFrame:
    """Priced rows with no USD amount: 'no rate' (no code matches) or 'unusable rate' per bad match."""
    per = priced.groupBy("sale_currency").agg(
        n_rows(priced).alias("_n"), F.sum(F.col("sale_amount") * copies(priced)).alias("_amount")
    )
    r = rates.select(F.col("currency_code").alias("_code"), F.col("exchange_rate").alias("_rate"))
    j = per.join(r, per["sale_currency"] == r["_code"], "left")
    cause = F.when(F.col("_code").isNull(), F.lit("no rate")).when(
        F.col("_rate").isNull() | (F.col("_rate") == 0), F.lit("unusable rate")
    )
    return (
        j.select("sale_currency", cause.alias("cause"), "_n", "_amount")
        .where(F.col("cause").isNotNull())
        .groupBy("sale_currency", "cause")
        .agg(F.sum("_n").cast("bigint").alias("n_rows"), F.sum("_amount").alias("total_amount"))
    )


def price_currency_mismatch(valid: DataFrame, products: DataFrame) -> DataFrame:
    """Pairs the pricing forms whose list currency differs from the sale's (or either is NULL)."""
    per = valid.groupBy("product_id", "sale_currency").agg(n_rows(valid).alias("_n"))
    p = products.select(F.col("product_id").alias("_pid"), "product_price_currency")
    j = per.join(p, per["product_id"] == p["_pid"], "inner")
    differs = (
        F.col("product_price_currency").isNull()
        | F.col("sale_currency").isNull()
        | (F.col("product_price_currency") != F.col("sale_currency"))
    )
    return (
        j.where(differs)
        .groupBy("product_price_currency", "sale_currency")
        .agg(F.sum("_n").cast("bigint").alias("n_rows"))
    )


def amount_drift(valid: DataFrame, products: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Incoming amounts versus computed ones, per currency, over the pairs the pricing forms."""
    v = valid.where(F.col("sale_amount").isNotNull()).select(
        "product_id", "sale_currency", "quantity_sold", F.col("sale_amount").alias("_incoming"), copies(valid).alias(COPIES)
    )
    p = products.select(F.col("product_id").alias("_pid"), "product_price")
    j = v.join(p, v["product_id"] == p["_pid"], "inner")
    computed = F.col("product_price").cast("double") * F.col("quantity_sold")
    rows = j.select("sale_currency", "_incoming", computed.alias("_computed"), COPIES).where(
        F.col("_computed").isNotNull()
    )
    return rows.groupBy("sale_currency").agg(
        F.sum(COPIES).alias("n_rows"),
        F.sum(F.when(F.abs(F.col("_incoming") - F.col("_computed")) > tolerance, F.col(COPIES)).otherwise(0)).alias("n_differ"),
        F.sum(F.col("_incoming") * F.col(COPIES)).alias("incoming_total"),
        F.sum(F.col("_computed") * F.col(COPIES)).alias("computed_total"),
    )
