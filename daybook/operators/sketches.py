"""Approximate monitoring aggregates: HyperLogLog++ counts, quantile sketches, heavy hitters.

All are Spark's built-in mergeable sketches, combined map-side, so their
shuffle is a fixed-size sketch per group and partition whatever the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.functions.missing import normalize_missing

# Relative standard deviation of the HyperLogLog++ counts; 1% keeps nearly
# every count within 5% of the exact value.
DISTINCT_RSD = 0.01
# Size of stored distinct sketches, as a power of two: 0.8% standard deviation, 16 KB each.
SKETCH_BITS = 14
COUNTED = {"n_products": "product_id", "n_vendors": "vendor_id", "n_sale_ids": "sale_id"}
# Quantile sketch accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_distinct_per_vendor(drops: DataFrame) -> DataFrame:
    """Approximate distinct sale ids per vendor over all lines."""
    n = normalize_missing(drops.select("vendor_id", "sale_id"), ["vendor_id", "sale_id"])
    return n.where(F.col("vendor_id").isNotNull()).groupBy("vendor_id").agg(
        F.approx_count_distinct("sale_id", rsd=DISTINCT_RSD).cast("bigint").alias("n_sale_ids")
    )


def approx_usd_quantiles(final: DataFrame, probabilities=(0.5, 0.9, 0.99)) -> DataFrame:
    """Per currency: exact row count and sketch percentiles of the USD amount."""
    f = final.where(F.col("sale_amount_usd").isNotNull())
    q = F.percentile_approx("sale_amount_usd", list(probabilities), QUANTILE_ACCURACY)
    out = f.groupBy("sale_currency").agg(F.count(F.lit(1)).alias("n_rows"), q.alias("_q"))
    names = [f"p{int(round(p * 100))}" for p in probabilities]
    return out.select("sale_currency", "n_rows", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def heavy_hitters(drops: DataFrame, column: str = "product_id", report_share: float = 0.0075) -> DataFrame:
    """Values of ``column`` on at least ``report_share`` of all lines, with their line counts.

    Counts are combined map-side per value, so the shuffle carries one row
    per value and partition; the total is a scalar subquery. The default
    share sits between the 0.5% a hitter must exceed and the 1% it must
    reach to be reported.
    """
    n = normalize_missing(drops.select(column), [column])
    counts = n.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("est_lines"))
    total = drops.select(F.count(F.lit(1))).scalar()
    return counts.where(F.col("est_lines") >= F.lit(report_share) * total)


def store_distinct_sketches(drops: DataFrame, folder: str) -> None:
    """Write one summary per drop date: its number of lines and mergeable sketches of its distinct ids.

    Dates among ``drops`` replace their summaries; others stay.
    """
    columns = list(COUNTED.values())
    lines = normalize_missing(drops.select("drop_date", *columns), columns)
    summary = lines.groupBy("drop_date").agg(F.count("*").alias("n_lines"), *(F.hll_sketch_agg(c, F.lit(SKETCH_BITS)).alias(n) for n, c in COUNTED.items()))
    summary.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("drop_date").parquet(folder)


def read_distinct_sketches(spark: SparkSession, folder: str) -> DataFrame:
    sketches = ", ".join(f"{n} binary" for n in COUNTED)
    return spark.read.schema(f"n_lines long, {sketches}, drop_date date").parquet(folder)


def distinct_in_spans(summaries: DataFrame) -> DataFrame:
    """Lines and approximate distinct ids of every span of dates, from the dates' summaries alone.

    For each first date the later summaries are merged one after the other, so
    each span costs one merge.
    """
    dates = sorted(r[0] for r in summaries.select("drop_date").distinct().collect())
    if not dates:
        return summaries.selectExpr("drop_date AS from_date", "drop_date AS to_date", "n_lines", *(f"0L AS {n}" for n in COUNTED))
    first = F.filter(F.array(*map(F.lit, dates)), lambda d: d <= F.col("drop_date"))
    so_far = Window.partitionBy("from_date").orderBy("drop_date").rowsBetween(Window.unboundedPreceding, 0)
    merged = summaries.withColumn("from_date", F.explode(first)).select(
        "from_date",
        F.col("drop_date").alias("to_date"),
        F.sum("n_lines").over(so_far).alias("n_lines"),
        *(F.hll_union_agg(n).over(so_far).alias(n) for n in COUNTED),
    )
    return merged.select("from_date", "to_date", "n_lines", *(F.hll_sketch_estimate(n).alias(n) for n in COUNTED))
