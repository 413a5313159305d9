"""Data-quality audits of the raw inputs and of the pipeline's losses.

Each audit is a filter plus an aggregate, so it runs as one scan with a
map-side combine. Raw-line audits take the landing table as text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.missing import is_missing_token, normalize_missing, null_if_missing
from daybook.functions.parse import (
    DECIMAL_PATTERN,
    parse_decimal,
    parse_sale_timestamp,
    strip_outer_space,
)
from daybook.operators.typed import type_sales
from daybook.schemas import SALE_COLUMNS


def _normalized(drops: DataFrame) -> DataFrame:
    return normalize_missing(drops.select("drop_date", *SALE_COLUMNS), SALE_COLUMNS)


def currency_mix(drops: DataFrame) -> DataFrame:
    """Lines per drop date and currency text, with the share of the date's lines."""
    per = _normalized(drops).groupBy("drop_date", "sale_currency").agg(F.count(F.lit(1)).alias("n_lines"))
    totals = per.groupBy(F.col("drop_date").alias("_d")).agg(F.sum("n_lines").alias("_all"))
    j = per.join(totals, per["drop_date"] == totals["_d"], "inner")
    return j.select("drop_date", "sale_currency", "n_lines", (F.col("n_lines") / F.col("_all")).alias("share"))


def distinct_counts(drops: DataFrame, approx_rsd: float | None = None) -> DataFrame:
    """Per drop date: lines and distinct products, vendors and sale ids (exact, or HLL++)."""
    n = _normalized(drops)
    if approx_rsd is None:
        def cd(c):
            return F.count_distinct(c)
    else:
        def cd(c):
            return F.approx_count_distinct(c, rsd=approx_rsd)
    return n.groupBy("drop_date").agg(
        F.count(F.lit(1)).alias("n_lines"),
        cd("product_id").cast("bigint").alias("n_products"),
        cd("vendor_id").cast("bigint").alias("n_vendors"),
        cd("sale_id").cast("bigint").alias("n_sale_ids"),
    )


def resend_chains(drops: DataFrame) -> DataFrame:
    """Per sale id: lines, distinct drop dates, first and last drop."""
    n = _normalized(drops).where(F.col("sale_id").isNotNull())
    return n.groupBy("sale_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("drop_date").alias("n_drop_dates"),
        F.min("drop_date").alias("first_drop"),
        F.max("drop_date").alias("last_drop"),
    )


def resent_published(drops: DataFrame, published: DataFrame) -> DataFrame:
    """Per drop date: lines (and distinct ids) resending a sale id already in the warehouse."""
    ids = published.where(F.col("sale_id").isNotNull()).select(F.col("sale_id").alias("_id")).distinct()
    n = _normalized(drops)
    hit = n.join(ids, n["sale_id"] == ids["_id"], "left_semi")
    return hit.groupBy("drop_date").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_distinct("sale_id").alias("n_sale_ids")
    )


def _unpivot_cells(drops: DataFrame, columns: list[str]) -> DataFrame:
    """One row per (line, column): drop_date, column_name, cell."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("cell")) for c in columns])
    return drops.select("drop_date", F.explode(cells).alias("_c")).select(
        "drop_date", "_c.column_name", "_c.cell"
    )


def missing_tokens(drops: DataFrame) -> DataFrame:
    """How each column spells missing values: cells per (column, token); '(null)' is a true NULL."""
    cells = _unpivot_cells(drops, SALE_COLUMNS).where(is_missing_token(F.col("cell")))
    return cells.groupBy("column_name", F.coalesce("cell", F.lit("(null)")).alias("token")).agg(
        F.count(F.lit(1)).alias("n_cells")
    )


def duplicate_lines(drops: DataFrame) -> DataFrame:
    """Per drop date: lines, distinct lines (raw text, NULLs equal) and the repeats."""
    per_line = drops.groupBy("drop_date", *SALE_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    return per_line.groupBy("drop_date").agg(
        F.sum("_copies").cast("bigint").alias("n_lines"), F.count(F.lit(1)).alias("n_distinct")
    ).withColumn("n_repeated", F.col("n_lines") - F.col("n_distinct"))


def late_sales(drops: DataFrame, min_lag_days: int = 7) -> DataFrame:
    """Lines whose sale happened more than ``min_lag_days`` before the drop, per (drop date, lag)."""
    t = type_sales(drops.select("drop_date", *SALE_COLUMNS)).where(F.col("sale_date").isNotNull())
    lag = F.datediff("drop_date", F.to_date("sale_date")).cast("int")
    return (
        t.select("drop_date", lag.alias("lag_days"))
        .where(F.col("lag_days") > min_lag_days)
        .groupBy("drop_date", "lag_days")
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )


def quantity_anomalies(drops: DataFrame) -> DataFrame:
    """Lines whose quantity is present but zero, negative or fractional (they still pass)."""
    t = type_sales(drops.select("drop_date", *SALE_COLUMNS))
    q = F.col("quantity_sold")
    return t.where(q.isNotNull() & ((q <= 0) | (q != F.rint(q)))).select(
        "drop_date", "sale_id", "product_id", "vendor_id", "quantity_sold"
    )


def bad_cells(drops: DataFrame) -> DataFrame:
    """Cells that are present but do not type (quantity, amount, date), per date, column and text.

    Such cells become NULL in the typed lines and the run goes on; this
    report keeps them aside so the source can be fixed.
    """
    parsed = drops.select(
        "drop_date",
        F.struct(
            F.lit("quantity_sold").alias("column_name"),
            F.col("quantity_sold").alias("raw_value"),
            parse_decimal(null_if_missing("quantity_sold")).isNull().alias("_null"),
        ).alias("_q"),
        F.struct(
            F.lit("sale_amount").alias("column_name"),
            F.col("sale_amount").alias("raw_value"),
            parse_decimal(null_if_missing("sale_amount")).isNull().alias("_null"),
        ).alias("_a"),
        F.struct(
            F.lit("sale_date").alias("column_name"),
            F.col("sale_date").alias("raw_value"),
            parse_sale_timestamp(null_if_missing("sale_date")).isNull().alias("_null"),
        ).alias("_d"),
    )
    cells = parsed.select("drop_date", F.explode(F.array("_q", "_a", "_d")).alias("_c"))
    bad = cells.where(~is_missing_token(F.col("_c.raw_value")) & F.col("_c._null"))
    return bad.groupBy("drop_date", F.col("_c.column_name").alias("column_name"),
                       F.col("_c.raw_value").alias("raw_value")).agg(F.count(F.lit(1)).alias("n_lines"))


def rate_problems(rates: DataFrame) -> DataFrame:
    """Rate rows that convert nothing or ambiguously: no rate, zero rate, duplicate or bad code."""
    s = strip_outer_space(F.col("exchange_rate"))
    parsed = F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))
    dup = rates.groupBy(F.col("currency_code").alias("_code")).agg(F.count(F.lit(1)).alias("_n"))
    j = rates.join(dup, rates["currency_code"] == dup["_code"], "left")
    problems = F.array(
        F.when(parsed.isNull(), F.lit("no rate")),
        F.when(parsed == 0, F.lit("zero rate")),
        F.when(F.col("_n") > 1, F.lit("duplicate code")),
        F.when(~F.coalesce(F.col("currency_code").rlike(r"^[A-Z]{3}\z"), F.lit(False)), F.lit("bad code")),
    )
    return (
        j.select("currency_code", "exchange_rate", F.explode(problems).alias("problem"))
        .where(F.col("problem").isNotNull())
    )


def held_id_conflicts(held: DataFrame) -> DataFrame:
    """Held sale ids, as stored, with more than one row, which multiply the sale when it is resent."""
    return held.where(F.col("sale_id").isNotNull()).groupBy("sale_id").agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1)


def product_price_problems(products: DataFrame) -> DataFrame:
    """Product rows whose price cannot price a sale: missing, not a number, or not whole."""
    p = F.col("product_price")
    s = strip_outer_space(p)
    num = F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))
    problem = (
        F.when(is_missing_token(p), F.lit("missing"))
        .when(num.isNull(), F.lit("not a number"))
        .when(num != F.rint(num), F.lit("not whole"))
    )
    return products.select("product_id", "product_price", problem.alias("problem")).where(
        F.col("problem").isNotNull()
    )


def resend_quantity_changes(drops: DataFrame) -> DataFrame:
    """Sale ids whose lines with a quantity carry at least two different quantities."""
    t = type_sales(drops.select("drop_date", *SALE_COLUMNS)).where(
        F.col("sale_id").isNotNull() & F.col("quantity_sold").isNotNull()
    )
    return (
        t.groupBy("sale_id")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.min("quantity_sold").alias("min_quantity"),
            F.max("quantity_sold").alias("max_quantity"),
            F.count_distinct("drop_date").alias("n_drop_dates"),
        )
        .where(F.col("min_quantity") != F.col("max_quantity"))
    )
