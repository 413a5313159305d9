"""Date-range backfill: the daily run for every date in order, resumable.

The hold set makes the dates of a sale depend on each other. A text lake
runs the clean stage date by date: each date reads the previous date's
snapshot and writes its own. A Parquet lake cleans all pending dates
together, in as many turns as a sale id has dates, and each date stores what
it changes in the hold set, not the whole set. Pricing and conversion do not
depend on other dates, so they run once over all pending dates, as two wide
jobs partitioned by run date.

Progress lives in the lake's completion markers. A restarted backfill
re-runs the clean stage from the first date without a marker (later dates
depend on it), and prices and converts exactly the dates whose outputs are
missing or were just re-cleaned; completed dates are never written again.
"""

from __future__ import annotations

import datetime as dt
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators.clean import DAYS_AT_ONCE, is_complete, settled_rows, turns_of_ids
from daybook.operators.copies import COPIES
from daybook.plans.daily import (
    Dimensions,
    clean_of_day,
    ensure_staged,
    landing_of_days,
    prepare_dimensions,
    run_daily,
    seed_hold,
)
from daybook.operators.pricing import convert_to_usd, first_rates, price_sales, without_rate
from daybook.schemas import SALE_COLUMNS, STATUS_ADDED, STATUS_RELEASED, STATUS_VALID
from daybook.sources import fs
from daybook.sources.lake import Lake
from daybook.sources.tables import SalesInputs

_LOCKS: dict[str, threading.Lock] = {}
_LOCKS_GUARD = threading.Lock()


def _lock_for(root: str) -> threading.Lock:
    with _LOCKS_GUARD:
        return _LOCKS.setdefault(root, threading.Lock())


def date_range(first: dt.date, last: dt.date) -> list[dt.date]:
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def run_clean_chain(lake: Lake, inputs: SalesInputs, days: list[dt.date]) -> list[dt.date]:
    """Clean every date from the first one without a completion marker; return those dates."""
    start = next((i for i, d in enumerate(days) if not lake.is_done("clean", d)), len(days))
    todo = days[start:]
    left = list(todo)
    while left:
        before = lake.latest_snapshot_before(left[0])
        if lake.fmt == "parquet" and before is not None and lake.hold_is_distinct(before):
            # A date that was run on its own between these has its own hold set.
            others = [d for d in lake.done_days("clean") if d > left[0] and d not in left]
            span = [d for d in left if (not others or d < others[0]) and (d - left[0]).days < DAYS_AT_ONCE]
            clean_span(lake, inputs, span, before)
        else:
            span = left[:1]
            lake.write_clean(span[0], clean_of_day(lake, inputs, span[0]).labelled())
        left = left[len(span):]
    return todo


def _saved(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def clean_span(lake: Lake, inputs: SalesInputs, days: list[dt.date], before: dt.date) -> None:
    """The clean stage of all ``days`` after the hold set left by ``before``, storing what each date changes in it.

    Sales don't affect each other, so the dates needn't run one after another:
    each turn takes every sale id's next date, whichever that is. Most ids are
    sent a few times, so all but the first turns are small. A complete line is
    valid whatever is held; only the number of its held rows counts. Where the
    lake has staged such lines, only their further copies are written.
    """
    work = f"{lake.root}/work/{uuid.uuid4().hex}"
    lines = landing_of_days(inputs, days, lake)
    held = lake.read_hold(before)
    turns = _saved(turns_of_ids(lines, held, days), f"{work}/turns", "turn")
    # Lines without a sale id meet nothing and go first.
    turn = F.coalesce("turn", F.lit(1)).alias("turn")
    incomplete = lines.where(~is_complete()).join(turns, ["sale_id", "run_date"], "left").select("run_date", *SALE_COLUMNS, turn)
    incomplete = _saved(incomplete, f"{work}/incomplete", "turn")
    last = max([1, *(int(n.split("=")[1]) for n in fs.list_names(lake.spark, f"{work}/turns") if n.startswith("turn="))])
    settled, released = [], []
    for n in range(1, last + 1):
        sent = turns.where(F.col("turn") == n).select("sale_id", "run_date")
        leaving = held.select("sale_id", "quantity_sold", "vendor_id").join(sent.hint("shuffle_hash"), "sale_id")
        released.append(_saved(leaving, f"{work}/released/turn={n}"))
        settled.append(_saved(settled_rows(incomplete.where(F.col("turn") == n).drop("turn"), released[-1]), f"{work}/settled/turn={n}"))
        held = settled[-1].where("reason_invalid is not null")
    settled, released = (lake.spark.read.schema(frames[0].schema).parquet(f"{work}/{name}").drop("turn") for name, frames in (("settled", settled), ("released", released)))

    several = released.groupBy("sale_id", "run_date").agg(F.count(F.lit(1)).alias(COPIES)).where(F.col(COPIES) > 1)
    staged = lake.staged()
    complete = lines.where(is_complete()).join(_saved(several, f"{work}/several"), ["sale_id", "run_date"], "inner" if staged else "left")
    none = F.lit(None).cast("string").alias("reason_invalid")
    times = F.col(COPIES) - 1 if staged else F.coalesce(COPIES, F.lit(1))
    valid = complete.select("run_date", F.lit(STATUS_VALID).alias("status"), *SALE_COLUMNS, none, times.alias(COPIES))
    status = F.when(F.col("reason_invalid").isNull(), STATUS_VALID).otherwise(STATUS_ADDED)
    changed = settled.withColumn("status", status).unionByName(released.withColumn("status", F.lit(STATUS_RELEASED)), allowMissingColumns=True)
    # Lines come by date already; the other rows are dealt by date, so that each has few files.
    lake.write_changes(days, valid.unionByName(changed.hint("rebalance", F.col("run_date"), F.col("status"))), beside_lines=staged)


def price_and_convert(lake: Lake, dims: Dimensions, days: list[dt.date], recleaned: list[dt.date]) -> None:
    """Price, then convert, every date that lacks its output or was just re-cleaned.

    A Parquet lake gets both in one pass: a priced row that was converted is
    stored once, with its amount in US dollars.
    """
    fresh = set(recleaned)
    if lake.fmt == "parquet":
        todo = [d for d in days if d in fresh or not (lake.is_done("enriched", d) and lake.is_done("final", d))]
        if todo:
            valid = lake.read_valid(todo, counted=True)
            final = convert_to_usd(price_sales(valid, dims.products), first_rates(dims.rates))
            lake.write_converted(todo, final, price_sales(without_rate(valid, dims.rates), dims.products))
        return
    to_price = [d for d in days if d in fresh or not lake.is_done("enriched", d)]
    if to_price:
        enriched = price_sales(lake.read_valid(to_price, counted=True), dims.products)
        lake.write_stage_days("enriched", enriched, to_price)
    fresh |= set(to_price)
    to_convert = [d for d in days if d in fresh or not lake.is_done("final", d)]
    if to_convert:
        final = convert_to_usd(lake.read_stage("enriched", to_convert, counted=True), dims.rates)
        lake.write_stage_days("final", final, to_convert, by_date=True)


def backfill(spark: SparkSession, inputs: SalesInputs, lake: Lake, days: list[dt.date]) -> DataFrame:
    """Run the daily job for every date of ``days`` in order; return all final rows with run_date.

    Safe to call again after a stop: it resumes where the markers say.
    """
    days = sorted(days)
    with _lock_for(lake.root):
        if days:
            ensure_staged(lake, inputs)
            seed_hold(lake, inputs, days[0])
            recleaned = run_clean_chain(lake, inputs, days)
            price_and_convert(lake, prepare_dimensions(inputs), days, recleaned)
    return lake.read_stage("final", days)


def hold_after(spark: SparkSession, inputs: SalesInputs, lake: Lake, days: list[dt.date]) -> DataFrame:
    """The hold set left after the last of ``days``, carrying it through every date in order."""
    days = sorted(days)
    with _lock_for(lake.root):
        ensure_staged(lake, inputs)
        seed_hold(lake, inputs, days[0])
        run_clean_chain(lake, inputs, days)
    return lake.read_hold(days[-1])


def rerun_date(spark: SparkSession, inputs: SalesInputs, lake: Lake, day: dt.date) -> DataFrame:
    """Rerun one already processed date from the snapshot of the date before it.

    Replaces that date's valid, hold, enriched and final folders and leaves
    every other date's outputs as they are; returns the rerun's final rows.
    """
    with _lock_for(lake.root):
        later = next((d for d in lake.done_days("clean") if d > day), None)
        if later is not None:
            lake.keep_hold(later)
        result = run_daily(spark, inputs, lake, day)
    del result
    return lake.read_stage("final", [day]).drop("run_date")
