"""Reports over published (final) sales rows, all declarative aggregates and windows.

Every function takes final rows with a ``run_date`` column (as the
backfill returns them) and returns a small aggregate; a column ``copies``,
if there, says how often each row counts. Aggregates are
partial-then-final (map-side combine), so a hot product or vendor adds one
row per partition to the shuffle, not all of its sales.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from daybook.operators.copies import copies, n_rows


# Bands of amounts in which the vendors of a product are ranked.
RANK_BANDS = 100


def _usd_sum(column: str = "sale_amount_usd", window: WindowSpec | None = None, times: Column | None = None) -> Column:
    """Sum of USD amounts in exact cents, so totals (and ranks on ties) do not depend on the
    order in which partitions are added up. Amounts too large for cents are added as doubles.
    ``times`` says how often each amount counts."""

    def total(c: Column) -> Column:
        return c if window is None else c.over(window)

    amount = F.col(column)
    large = F.when(F.abs(amount) >= 1e15, amount)
    exact = F.when(F.abs(amount) < 1e15, amount).cast("decimal(18,2)")
    if times is not None:
        large, exact = large * times, exact * times.cast("decimal(18,0)")
    cents = total(F.sum(exact)).cast("double")
    return F.when(total(F.count(large)) == 0, cents).otherwise(F.coalesce(cents, F.lit(0.0)) + total(F.sum(large)))


def daily_revenue(final: DataFrame) -> DataFrame:
    """Rows, units and USD per run date and currency."""
    return final.groupBy("run_date", "sale_currency").agg(
        n_rows(final).alias("n_rows"),
        F.sum(F.col("quantity_sold") * copies(final)).alias("total_quantity"),
        _usd_sum(times=copies(final)).alias("total_usd"),
    )


def revenue_by_product(final: DataFrame) -> DataFrame:
    """Rows, units and USD per product over all run dates."""
    return final.groupBy("product_id").agg(
        n_rows(final).alias("n_rows"),
        F.sum(F.col("quantity_sold") * copies(final)).alias("total_quantity"),
        _usd_sum(times=copies(final)).alias("total_usd"),
    )


def top_by_revenue(final: DataFrame, key: str, k: int = 10, with_share: bool = False) -> DataFrame:
    """The ``k`` keys with the largest USD total (NULL totals ignored), ties by key ascending.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k merged on one
    task, so only ``k`` rows per partition travel. ``share`` divides by the
    total over all keys, a scalar subquery evaluated once.
    """
    totals = final.groupBy(key).agg(_usd_sum(times=copies(final)).alias("total_usd")).where(F.col("total_usd").isNotNull())
    top = totals.orderBy(F.col("total_usd").desc(), F.col(key).asc()).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("total_usd").desc(), F.col(key).asc())).cast("int")
    )
    cols = ["rank", key, "total_usd"]
    if with_share:
        grand = totals.select(_usd_sum("total_usd")).scalar()
        ranked = ranked.withColumn("share", F.col("total_usd") / grand)
        cols.append("share")
    return ranked.select(*cols)


def top_products_per_day(final: DataFrame, k: int = 5) -> DataFrame:
    """Per run date, the ``k`` products with the largest USD total (ties by product id)."""
    day = (
        final.groupBy("run_date", "product_id")
        .agg(_usd_sum(times=copies(final)).alias("day_usd"))
        .where(F.col("day_usd").isNotNull())
    )
    w = Window.partitionBy("run_date").orderBy(F.col("day_usd").desc(), F.col("product_id").asc())
    return (
        day.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("run_date", "rank", "product_id", "day_usd")
    )


def _daily_usd(final: DataFrame, key: str) -> DataFrame:
    return final.groupBy(key, "run_date").agg(F.coalesce(_usd_sum(times=copies(final)), F.lit(0.0)).alias("day_usd"))


def running_revenue_by_product(final: DataFrame) -> DataFrame:
    """Per product and run date: that date's USD and the running total up to it."""
    w = Window.partitionBy("product_id").orderBy("run_date").rowsBetween(Window.unboundedPreceding, 0)
    cumulative = _usd_sum("day_usd", w)
    return _daily_usd(final, "product_id").withColumn("cumulative_usd", cumulative)


def vendor_day_over_day(final: DataFrame) -> DataFrame:
    """Per vendor and active run date: USD, the previous active date's USD and the change."""
    w = Window.partitionBy("vendor_id").orderBy("run_date")
    d = _daily_usd(final, "vendor_id")
    return d.select(
        "vendor_id",
        "run_date",
        "day_usd",
        F.lag("run_date").over(w).alias("prev_date"),
        F.lag("day_usd").over(w).alias("prev_usd"),
    ).withColumn("change_usd", F.col("day_usd") - F.col("prev_usd"))


def weekly_rollup(final: DataFrame) -> DataFrame:
    """Rows and USD per week (Monday start) and currency, with week subtotals and a grand total."""
    week = F.date_trunc("week", F.col("run_date")).cast("date")
    return (
        final.withColumn("week_start", week)
        .rollup("week_start", "sale_currency")
        .agg(n_rows(final).alias("n_rows"), _usd_sum(times=copies(final)).alias("total_usd"))
    )


def revenue_by_sale_day(final: DataFrame) -> DataFrame:
    """Rows and USD by the calendar day the sale happened (NULL day is one group)."""
    return final.groupBy(F.to_date("sale_date").alias("sale_day")).agg(
        n_rows(final).alias("n_rows"), _usd_sum(times=copies(final)).alias("total_usd")
    )


def late_correction_impact(final: DataFrame) -> DataFrame:
    """USD each run date adds to sale days more than one day before it."""
    day = F.to_date("sale_date")
    late = final.where(F.col("sale_date").isNotNull() & (day < F.date_sub("run_date", 1)))
    return late.groupBy("run_date", day.alias("sale_day")).agg(
        n_rows(final).alias("n_rows"), _usd_sum(times=copies(final)).alias("total_usd")
    )


def product_vendor_pairs(final: DataFrame) -> DataFrame:
    """Volume per (product, vendor) and each vendor's USD rank within the product.

    A product may be sold by a large share of all vendors, so its pairs are
    ranked in bands of amounts: the rank is that within the band plus the
    number of the product's pairs in higher bands. The bands' limits are
    approximate percentiles over all pairs; they deal the work and don't
    affect the ranks. Pairs without an amount tie for the last rank.
    """
    pairs = final.groupBy("product_id", "vendor_id").agg(
        n_rows(final).alias("n_rows"),
        F.sum(F.col("quantity_sold") * copies(final)).alias("total_quantity"),
        _usd_sum(times=copies(final)).alias("total_usd"),
    )
    shares = [k / RANK_BANDS for k in range(1, RANK_BANDS)]
    limits = pairs.select(F.percentile_approx("total_usd", shares).alias("limits")).scalar()
    higher = F.size(F.filter("_limits", lambda limit: limit > F.col("total_usd")))
    band = F.when(F.col("total_usd").isNull(), RANK_BANDS).otherwise(higher)
    banded = pairs.withColumn("_limits", limits).withColumn("_band", band).drop("_limits")
    before = Window.partitionBy("_product").orderBy("_band").rowsBetween(Window.unboundedPreceding, -1)
    sizes = banded.groupBy(F.col("product_id").alias("_product"), "_band").agg(F.count(F.lit(1)).alias("_n"))
    above = sizes.select(
        "_product", F.col("_band").alias("_of_band"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_above")
    )
    same = F.col("product_id").eqNullSafe(F.col("_product")) & (F.col("_band") == F.col("_of_band"))
    # All pairs without an amount have rank 1 in their band, so that band may be split in any way.
    part = F.when(F.col("total_usd").isNull(), F.pmod(F.hash("vendor_id"), F.lit(RANK_BANDS))).otherwise(0)
    within = Window.partitionBy("product_id", "_band", part).orderBy(F.col("total_usd").desc_nulls_last())
    ranked = banded.withColumn("_rank", F.rank().over(within)).join(above, same)
    return ranked.select(*pairs.columns, (F.col("_rank") + F.col("_above")).cast("int").alias("vendor_rank"))


def fanout(final: DataFrame) -> DataFrame:
    """Sale ids with more than one final row on a run date."""
    return (
        final.where(F.col("sale_id").isNotNull())
        .groupBy("run_date", "sale_id")
        .agg(n_rows(final).alias("n_rows"))
        .where(F.col("n_rows") > 1)
    )


def revenue_by_vendor_country(final: DataFrame, vendor_countries: DataFrame) -> DataFrame:
    """Rows and USD per vendor country, a vendor absent from the list counting under NULL.

    Sales are first summed per vendor, so the join to the vendor list moves
    one row per vendor; a vendor listing several countries counts under each.
    """
    per_vendor = final.groupBy("vendor_id").agg(
        n_rows(final).alias("_n"), _usd_sum(times=copies(final)).alias("_usd")
    )
    vc = vendor_countries.select(F.col("vendor_id").alias("_vid"), "vendor_add_country").distinct()
    j = per_vendor.join(vc, per_vendor["vendor_id"] == vc["_vid"], "left")
    return j.groupBy("vendor_add_country").agg(
        F.sum("_n").cast("bigint").alias("n_rows"), _usd_sum("_usd").alias("total_usd")
    )


def forecast_daily_units(final: DataFrame, span: list[dt.date], horizon: int = 7) -> DataFrame:
    """Seasonal-naive forecast of units per product for the ``horizon`` days after ``span``.

    The forecast for a day is the product's mean daily units on the same
    weekday over the span, days without sales counting as zero.
    """
    weekdays: dict[int, int] = {}
    for d in span:
        weekdays[d.isoweekday()] = weekdays.get(d.isoweekday(), 0) + 1
    last = max(span)
    days = [last + dt.timedelta(days=i) for i in range(1, horizon + 1)]
    future = F.array(
        *[
            F.struct(
                F.lit(d).alias("forecast_date"),
                F.lit(d.isoweekday()).alias("_dow"),
                F.lit(weekdays.get(d.isoweekday(), 0)).alias("_n_days"),
            )
            for d in days
        ]
    )
    by_dow = final.groupBy("product_id", F.dayofweek("run_date").alias("_sdow")).agg(
        F.sum(F.col("quantity_sold") * copies(final)).alias("_units")
    )
    # dayofweek counts Sunday=1 .. Saturday=7; isoweekday counts Monday=1 .. Sunday=7
    by_dow = by_dow.select(
        F.col("product_id").alias("_pid"),
        F.when(F.col("_sdow") == 1, 7).otherwise(F.col("_sdow") - 1).alias("_dow"),
        "_units",
    )
    grid = final.select("product_id").distinct().select("product_id", F.explode(future).alias("_f"))
    grid = grid.select("product_id", "_f.forecast_date", "_f._dow", "_f._n_days")
    j = grid.join(by_dow, (grid["product_id"] == by_dow["_pid"]) & (grid["_dow"] == by_dow["_dow"]), "left")
    return j.select(
        "product_id",
        "forecast_date",
        F.when(F.col("_n_days") > 0, F.coalesce(F.col("_units"), F.lit(0.0)) / F.col("_n_days"))
        .otherwise(F.lit(0.0))
        .alias("forecast_units"),
    )
