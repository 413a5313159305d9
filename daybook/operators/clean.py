"""Repair, validate and hold: the first stage of a daily run.

Today's landing lines are joined to the hold set left by the previous run
on ``sale_id``. A resent sale takes today's quantity and vendor when given,
else the held ones; every other column is today's. Complete rows are
valid; the rest are held with a reason. Held rows whose sale was not resent
(or that have no sale id at all) are carried to the new hold set unchanged.

Every step is a join, filter, union or distinct on the DataFrame API. What
repeats is counted before it is shuffled: held rows for the repair join, and
the ids of today's lines for telling which held rows carry over. A line
combined with many held rows stays one row with a count wherever the result is
the same, so an id that is sent and held often doesn't multiply the work.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.operators.copies import COPIES, repeated, with_copies
from daybook.schemas import (
    HOLD_COLUMNS,
    REASON_QUANTITY,
    REASON_VENDOR,
    SALE_COLUMNS,
    STATUS_HELD,
    STATUS_VALID,
)


# The dates of a sale id fit into one number.
DAYS_AT_ONCE = 63


def is_complete() -> Column:
    """A sale is valid when both quantity and vendor are present (any value passes)."""
    return F.col("quantity_sold").isNotNull() & F.col("vendor_id").isNotNull()


def reject_reason() -> Column:
    """First missing field wins: quantity, then vendor."""
    return F.when(F.col("quantity_sold").isNull(), F.lit(REASON_QUANTITY)).otherwise(
        F.lit(REASON_VENDOR)
    )


def combine_with_hold(landing: DataFrame, hold: DataFrame) -> DataFrame:
    """Left-join landing lines to held rows of the same ``sale_id``; backfill quantity and vendor.

    Stands for one row per (line, matching held row), or the line alone when
    nothing matches, with ``copies``; NULL ids match nothing. Only three hold
    columns are read, and held rows alike in them travel once with their
    number. A line that lacks nothing is the same with each held row, so it
    meets just the first of them and takes the number of all. Other columns of
    ``landing``, such as ``run_date``, pass through.

    Both sides grow with the business, so neither is sent whole to every task.
    """
    alike = hold.where(F.col("sale_id").isNotNull()).groupBy(
        F.col("sale_id").alias("_held_id"),
        F.col("quantity_sold").alias("_held_quantity"),
        F.col("vendor_id").alias("_held_vendor"),
    ).agg(F.count(F.lit(1)).alias("_held_rows"))
    of_id = Window.partitionBy("_held_id")
    held = alike.withColumns({
        "_first": F.row_number().over(of_id.orderBy("_held_quantity", "_held_vendor")) == 1,
        "_all_rows": F.sum("_held_rows").over(of_id),
    })
    lines = landing.withColumn("_complete", is_complete())
    meets = (lines["sale_id"] == held["_held_id"]) & (~lines["_complete"] | held["_first"])
    times = F.when(F.col("_complete"), F.col("_all_rows")).otherwise(F.col("_held_rows"))
    return lines.join(held.hint("shuffle_hash"), meets, "left").select(
        *[c for c in landing.columns if c not in SALE_COLUMNS],
        "sale_id",
        "product_id",
        F.coalesce("quantity_sold", "_held_quantity").alias("quantity_sold"),
        F.coalesce("vendor_id", "_held_vendor").alias("vendor_id"),
        "sale_date",
        "sale_amount",
        "sale_currency",
        F.coalesce(times, F.lit(1).cast("long")).alias(COPIES),
    )


def rejected_rows(counted: DataFrame) -> DataFrame:
    """Combined rows missing quantity or vendor, labelled with the first missing field, with ``copies``."""
    return counted.where(~is_complete()).select(*SALE_COLUMNS, reject_reason().alias("reason_invalid"), COPIES)


def valid_rows(counted: DataFrame) -> DataFrame:
    """Combined rows with quantity and vendor, in the columns of the hold set and with ``copies``."""
    none = F.lit(None).cast("string").alias("reason_invalid")
    return counted.where(is_complete()).select(*SALE_COLUMNS, none, COPIES)


def turns_of_ids(lines: DataFrame, hold: DataFrame, days: list[dt.date]) -> DataFrame:
    """The run dates that send each sale id, numbered per id in their order (``turn``).

    Only of ids that are held or sent incomplete at some time; the lines of all
    others are valid as they stand. ``lines`` have ``run_date``, one of ``days``,
    which span at most ``DAYS_AT_ONCE``: an id's dates are the bits of one
    number, so lines are combined before the only shuffle.
    """
    bit = F.expr(f"shiftleft(1L, datediff(run_date, DATE'{days[0]}'))")
    sent = lines.select("sale_id", bit.alias("_dates"), (~is_complete()).alias("_waits"))
    held = hold.select("sale_id", F.lit(0).cast("long").alias("_dates"), F.lit(True).alias("_waits"))
    ids = sent.unionByName(held).where("sale_id is not null").groupBy("sale_id").agg(F.bit_or("_dates").alias("_dates"), F.bool_or("_waits").alias("_waits"))
    dates = F.filter(F.array(*map(F.lit, days)), lambda d: F.getbit("_dates", F.datediff(d, F.lit(days[0]))) == 1)
    numbered = ids.where("_waits").select("sale_id", F.posexplode(dates).alias("_before", "run_date"))
    return numbered.select("sale_id", "run_date", (F.col("_before") + 1).alias("turn"))


def settled_rows(incomplete: DataFrame, hold: DataFrame) -> DataFrame:
    """Incomplete lines (with ``run_date``) after the held rows of their ids were used: valid, or held with a reason.

    Equal rows are one with their number in ``copies``, which is 1 for held rows.
    """
    counted = combine_with_hold(incomplete, hold).withColumn("reason_invalid", F.when(~is_complete(), reject_reason()))
    rows = counted.groupBy("run_date", *HOLD_COLUMNS).agg(F.sum(COPIES).alias(COPIES))
    return rows.withColumn(COPIES, F.when(F.col("reason_invalid").isNull(), F.col(COPIES)).otherwise(1))


def _ids(landing: DataFrame) -> DataFrame:
    """Each id once, so that one with many lines costs a row per task on the shuffle."""
    return landing.select(F.col("sale_id").alias("_resent_id")).where("_resent_id is not null").distinct()


def carried_rows(hold: DataFrame, landing: DataFrame) -> DataFrame:
    """Held rows whose ``sale_id`` is NULL or not resent today, with their old reason."""
    resent = _ids(landing).hint("shuffle_hash")
    return hold.join(resent, hold["sale_id"] == resent["_resent_id"], "left_anti").select(*HOLD_COLUMNS)


def released_rows(hold: DataFrame, landing: DataFrame) -> DataFrame:
    """Held rows whose ``sale_id`` reappears today, complete or not."""
    resent = _ids(landing).hint("shuffle_hash")
    return hold.join(resent, hold["sale_id"] == resent["_resent_id"], "left_semi").select(*HOLD_COLUMNS)


def new_hold(rejected: DataFrame, carried: DataFrame, hold_is_distinct: bool = False) -> DataFrame:
    """Today's rejects plus carried rows, each distinct row once (NULLs compare equal).

    When the input hold set is already distinct, a carried row with a sale
    id can equal no reject (its id was not resent today, every reject's id
    was) and no other carried row, so only the rejects and the carried rows
    without an id go through the distinct: the bulk of the hold set is not
    shuffled a second time.
    """
    if not hold_is_distinct:
        return rejected.unionByName(carried).distinct()
    with_id = carried.where(F.col("sale_id").isNotNull())
    without_id = carried.where(F.col("sale_id").isNull())
    return rejected.unionByName(without_id).distinct().unionByName(with_id)


@dataclass(frozen=True)
class CleanResult:
    """All intermediate frames of one clean run; nothing is executed until used.

    ``counted`` has every line combined with its held rows and ``counted_valid``
    the valid ones of these, both with ``copies``.
    """

    landing: DataFrame
    hold_in: DataFrame
    counted: DataFrame
    counted_valid: DataFrame
    counted_rejected: DataFrame
    carried: DataFrame
    released: DataFrame
    new_hold: DataFrame

    @property
    def combined(self) -> DataFrame:
        """One row per line and held row of its id, or the line alone."""
        return repeated(self.counted)

    @property
    def valid(self) -> DataFrame:
        """Combined rows with quantity and vendor; repeats stay repeated."""
        return repeated(self.counted_valid)

    @property
    def rejected(self) -> DataFrame:
        """Combined rows missing quantity or vendor, with the reason; repeats stay repeated."""
        return repeated(self.counted_rejected)

    def labelled_valid(self) -> DataFrame:
        """Valid rows with ``status`` and ``copies``."""
        return valid_rows(self.counted).select(F.lit(STATUS_VALID).alias("status"), *HOLD_COLUMNS, COPIES)

    def labelled(self) -> DataFrame:
        """Valid rows and the new hold set in one frame with ``status`` and ``copies``."""
        held = self.new_hold.select(F.lit(STATUS_HELD).alias("status"), *HOLD_COLUMNS)
        return self.labelled_valid().unionByName(with_copies(held))


def clean_day(landing: DataFrame, hold: DataFrame, hold_is_distinct: bool = False) -> CleanResult:
    """Run the repair/validate/hold stage for one day's typed landing lines.

    ``hold_is_distinct`` tells that no row of ``hold`` appears twice (true of
    every snapshot this stage writes), which lets the new hold set skip
    re-deduplicating the carried rows.
    """
    landing = landing.select(*SALE_COLUMNS)
    hold = hold.select(*HOLD_COLUMNS)
    counted = combine_with_hold(landing, hold)
    rejected = rejected_rows(counted)
    carried = carried_rows(hold, landing)
    return CleanResult(
        landing=landing,
        hold_in=hold,
        counted=counted,
        counted_valid=counted.where(is_complete()),
        counted_rejected=rejected,
        carried=carried,
        released=released_rows(hold, landing),
        new_hold=new_hold(rejected.drop(COPIES), carried, hold_is_distinct),
    )


def release_report(hold: DataFrame, landing: DataFrame) -> DataFrame:
    """Per held row: released (its id was resent today) or carried, with the resend count.

    Landing lines are pre-aggregated per id before the join, so a hot id
    costs one row on the shuffle instead of all of its lines.
    """
    resent = (
        landing.where(F.col("sale_id").isNotNull())
        .groupBy(F.col("sale_id").alias("_resent_id"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    j = hold.join(resent, hold["sale_id"] == resent["_resent_id"], "left")
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    return j.select(
        "sale_id",
        "reason_invalid",
        F.when(n > 0, F.lit("released")).otherwise(F.lit("carried")).alias("outcome"),
        n.alias("n_resent_lines"),
    )
