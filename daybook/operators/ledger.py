"""Sales at the prices and exchange rates in force on their day, and sales recovered from near-miss keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.money import line_amount, usd_amount
from daybook.functions.parse import parse_decimal, parse_iso_date, strip_outer_space
from daybook.operators.dimensions import history
from daybook.schemas import ENRICHED_COLUMNS, FINAL_COLUMNS, SALE_COLUMNS


def rate_periods(dated_rates: DataFrame) -> DataFrame:
    """Each rate with the days it is in force (``valid_from`` to before ``valid_to``), from raw dated rows.

    A rate holds until the currency's next date. Rows without a real date are
    left out, and equal rows count once; an unusable rate stays in force.
    """
    typed = dated_rates.select(
        "currency_code", parse_decimal("exchange_rate").alias("exchange_rate"), parse_iso_date("currency_updated_date").alias("rate_date")
    )
    return history(typed.where("rate_date is not null"), "currency_code", "rate_date").drop("is_current")


def in_force(rows: DataFrame, key: str, periods: DataFrame, period_key: str) -> DataFrame:
    """Left-join rows to the periods of their key that hold their sale day."""
    day = F.to_date(rows["sale_date"])
    holds = (periods["valid_from"] <= day) & (periods["valid_to"].isNull() | (day < periods["valid_to"]))
    return rows.join(periods, (rows[key] == periods[period_key]) & holds, "left")


def convert_at_sale_day(priced: DataFrame, periods: DataFrame) -> DataFrame:
    """Convert priced rows with the rates in force on their sale day; a row without one stays, with NULL amounts.

    Rates that share a date each give a row. ``rate_date`` is the date of the rate used.
    """
    extra = [c for c in priced.columns if c not in ENRICHED_COLUMNS]
    usd = usd_amount(F.col("sale_amount"), F.col("exchange_rate")).alias("sale_amount_usd")
    return in_force(priced, "sale_currency", periods, "currency_code").select(*extra, *ENRICHED_COLUMNS, "exchange_rate", usd, F.col("valid_from").alias("rate_date"))


def _last(c: str) -> list[Column]:
    """Sort keys that put NULL behind every value."""
    return [F.col(c).isNull().alias(f"no_{c}"), F.col(c)]


def one_row_per_sale(valid: DataFrame) -> DataFrame:
    """Of each sale id the row of its latest run date with the greatest quantity; rows without an id all stay.

    The choice is a minimum over a tuple, so rows are combined before the
    shuffle and a sale sent many times never gathers in one task. ``copies``
    don't matter: rows without an id match no held row, so each has one.
    """
    order = F.struct(
        (-F.unix_date("run_date")).alias("run"), (-F.col("quantity_sold")).alias("quantity"), *_last("vendor_id"), *_last("product_id"), *_last("sale_currency"), *_last("sale_date")
    )
    best = valid.where("sale_id is not null").groupBy("sale_id").agg(F.min(order).alias("best"))
    chosen = best.select(
        F.date_from_unix_date(-F.col("best.run")).alias("run_date"),
        "sale_id",
        "best.product_id",
        (-F.col("best.quantity")).alias("quantity_sold"),
        "best.vendor_id",
        "best.sale_date",
        "best.sale_currency",
    )
    return chosen.unionByName(valid.where("sale_id is null").select(*chosen.columns))


def ledger(valid: DataFrame, prices: DataFrame, rates: DataFrame) -> DataFrame:
    """Every valid sale once, at the price and rate in force on its sale day; of several in force, the highest.

    ``prices`` and ``rates`` have ``valid_from`` and ``valid_to``. No sale is dropped for lack of either.
    """
    span = ["valid_from", "valid_to"]
    price = prices.groupBy(F.col("product_id").alias("_product"), *span).agg(F.max("product_price").alias("product_price"))
    rate = rates.groupBy(F.col("currency_code").alias("_code"), *span).agg(F.max("exchange_rate").alias("exchange_rate"))
    priced = in_force(one_row_per_sale(valid), "product_id", price, "_product").drop("_product", *span)
    priced = priced.withColumn("sale_amount", line_amount(F.col("product_price"), F.col("quantity_sold")))
    converted = in_force(priced, "sale_currency", rate, "_code")
    return converted.withColumn("sale_amount_usd", usd_amount(F.col("sale_amount"), F.col("exchange_rate"))).select(
        "run_date", *SALE_COLUMNS, "product_price", "exchange_rate", "sale_amount_usd"
    )


def folded(c: str) -> Column:
    """A key without outer white space, a-z read as A-Z; other letters stay."""
    return F.translate(strip_outer_space(c), "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def _match_keys(rows: DataFrame, key: str, listed: DataFrame, listed_key: str, matched: str) -> tuple[DataFrame, DataFrame]:
    """Set ``key`` of the rows, and the lists' key, to texts that are equal where the keys match.

    A key with exact matches keeps just those; any other matches by its folded form.
    """
    known = listed.select(F.col(listed_key).alias("_known")).where("_known is not null").distinct()
    flagged = rows.join(known, rows[key] == known["_known"], "left")
    exact, loose = F.lit("="), F.lit("~")
    wanted = F.when(F.col("_known").isNotNull(), F.concat(exact, key)).otherwise(F.concat(loose, folded(key)))
    flagged = flagged.withColumns({f"_{key}": F.col(key), key: wanted, f"_exact_{key}": F.col("_known").isNotNull()}).drop("_known")
    both = listed.withColumn(matched, F.col(listed_key)).withColumn(listed_key, F.explode(F.array(F.concat(exact, listed_key), F.concat(loose, folded(listed_key)))))
    return flagged, both


def recover_unmatched(valid: DataFrame, products: DataFrame, rates: DataFrame) -> DataFrame:
    """Final rows of valid sales that exact keys lose, matched again without regard to case and outer white space.

    The sales' texts stay; ``matched_product_id`` and ``matched_currency_code``
    tell the lists' texts. Sales still lacking either match give no row.
    """
    extra = [c for c in valid.columns if c not in SALE_COLUMNS]
    rows, listed = _match_keys(valid, "product_id", products, "product_id", "matched_product_id")
    rows, coded = _match_keys(rows, "sale_currency", rates, "currency_code", "matched_currency_code")
    lost = rows.where("not (_exact_product_id and _exact_sale_currency)")
    names = listed.select(F.col("product_id").alias("_pid"), "product_name", "product_price", "matched_product_id")
    codes = coded.select(F.col("currency_code").alias("_code"), "exchange_rate", "matched_currency_code")
    found = lost.join(names, lost["product_id"] == names["_pid"])
    found = found.join(codes, found["sale_currency"] == codes["_code"])
    found = found.withColumns({"product_id": F.col("_product_id"), "sale_currency": F.col("_sale_currency"), "sale_amount": line_amount(F.col("product_price"), F.col("quantity_sold"))})
    found = found.withColumn("sale_amount_usd", usd_amount(F.col("sale_amount"), F.col("exchange_rate")))
    return found.select(*extra, *FINAL_COLUMNS, "matched_product_id", "matched_currency_code")
