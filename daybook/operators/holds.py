"""Reports over the chain of hold snapshots (one per run date)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def held_on(days: list[dt.date], added: DataFrame, released: DataFrame) -> DataFrame:
    """The hold set after each of ``days``, put together from what each run date added and released.

    ``added`` has the rows by the ``run_date`` that put them there, ``released``
    the sale ids whose earlier rows left on a ``run_date``. Rows without a sale
    id never leave and are held once.
    """
    with_id = added.where("sale_id is not null")
    left = released.groupBy("sale_id").agg(F.collect_set("run_date").alias("_left"))
    rows = with_id.join(left.hint("shuffle_hash"), "sale_id", "left").select(
        *added.columns, F.array_min(F.filter("_left", lambda d: d > F.col("run_date"))).alias("_until")
    )
    columns = [c for c in added.columns if c != "run_date"]
    without_id = added.where("sale_id is null").groupBy(*columns).agg(F.min("run_date").alias("run_date"))
    rows = rows.unionByName(without_id.withColumn("_until", F.lit(None).cast("date")))
    here = F.filter(F.array(*map(F.lit, days)), lambda d: (d >= F.col("run_date")) & (F.col("_until").isNull() | (d < F.col("_until"))))
    return rows.withColumn("run_date", F.explode(here)).drop("_until")


def hold_by_reason(holds: DataFrame) -> DataFrame:
    """Rows of each run date's hold snapshot, by reason."""
    return holds.groupBy("run_date", "reason_invalid").agg(F.count(F.lit(1)).alias("n_rows"))


def hold_aging(hold: DataFrame, as_of: dt.date) -> DataFrame:
    """Days each still-held sale has waited since its sale day, as of ``as_of``."""
    return hold.select(
        "sale_id",
        "reason_invalid",
        "sale_date",
        F.datediff(F.lit(as_of), F.to_date("sale_date")).cast("int").alias("age_days"),
    )


def release_latency(holds: DataFrame, valid: DataFrame) -> DataFrame:
    """Per sale id: first date it was held, first later date it was valid, and the days between.

    ``holds`` has (run_date, sale_id) for every snapshot including the one
    before the first run date; ``valid`` has (run_date, sale_id) of valid
    rows. An id counts only when it was held before it became valid. Both
    sides are reduced per id before they meet, so the join is one row per id.
    """
    first_held = (
        holds.where(F.col("sale_id").isNotNull())
        .groupBy(F.col("sale_id").alias("_id"))
        .agg(F.min("run_date").alias("first_held_date"))
    )
    v = valid.where(F.col("sale_id").isNotNull()).select("sale_id", "run_date").distinct()
    j = v.join(first_held, (v["sale_id"] == first_held["_id"]) & (v["run_date"] > first_held["first_held_date"]))
    out = j.groupBy("sale_id", "first_held_date").agg(F.min("run_date").alias("released_date"))
    return out.select(
        "sale_id",
        "first_held_date",
        "released_date",
        F.datediff("released_date", "first_held_date").cast("int").alias("latency_days"),
    )


def snapshot_diff(holds: DataFrame, days: list[dt.date]) -> DataFrame:
    """Per run date: sale ids that entered, left or stayed in the hold set since the day before.

    Each snapshot's distinct ids are joined (full outer, on id and date) to
    the previous date's ids shifted by one day, then counted per date.
    """
    ids = holds.where(F.col("sale_id").isNotNull()).select("run_date", "sale_id").distinct()
    cur = ids.select(F.col("run_date").alias("_d"), F.col("sale_id").alias("_id"), F.lit(True).alias("_cur"))
    prev = ids.select(
        F.date_add("run_date", 1).alias("_pd"), F.col("sale_id").alias("_pid"), F.lit(True).alias("_prev")
    )
    j = cur.join(prev, (cur["_d"] == prev["_pd"]) & (cur["_id"] == prev["_pid"]), "full_outer")
    day = F.coalesce("_d", "_pd").alias("run_date")
    flags = j.select(day, F.col("_cur").isNotNull().alias("c"), F.col("_prev").isNotNull().alias("p"))
    counted = flags.where(F.col("run_date").isin(days)).groupBy("run_date").agg(
        F.count(F.when(F.col("c") & ~F.col("p"), 1)).alias("n_entered"),
        F.count(F.when(~F.col("c") & F.col("p"), 1)).alias("n_left"),
        F.count(F.when(F.col("c") & F.col("p"), 1)).alias("n_stayed"),
    )
    # A date with nothing held on it or the day before has a row too.
    dates = holds.sparkSession.createDataFrame([(d,) for d in days], "run_date date")
    return dates.join(counted, "run_date", "left").na.fill(0)
