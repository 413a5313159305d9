"""One daily run: clean, price and convert a run date, writing every stage.

``run_daily`` is the job's single entry point: it takes the run date and the
lake root, reads the day's landing lines and the latest hold snapshot
before the date, and writes the valid rows, the new hold snapshot, the
priced rows and the final rows for the date (replacing any earlier run of
the same date), optionally appending the final rows to the warehouse.
The three stages are chained in one lineage: nothing is read back from the
files it has just written until the final rows are returned.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators.clean import CleanResult, clean_day, is_complete, release_report
from daybook.operators.copies import COPIES, n_rows
from daybook.operators.pricing import convert_to_usd, price_sales
from daybook.operators.typed import type_hold, type_products, type_rates, type_sales
from daybook.schemas import SALE_COLUMNS, STATUS_VALID
from daybook.sources.lake import Lake
from daybook.sources.landing import lines_of_day
from daybook.sources.tables import SalesInputs


@dataclass(frozen=True)
class Dimensions:
    """Typed product list and rate list, ready to join."""

    products: DataFrame
    rates: DataFrame


def prepare_dimensions(inputs: SalesInputs) -> Dimensions:
    """Type the dimensions once per job."""
    return Dimensions(products=type_products(inputs.products), rates=type_rates(inputs.rates))


def landing_of_day(inputs: SalesInputs, day: dt.date, lake: Lake | None = None) -> DataFrame:
    """Typed landing lines of one drop date (``drop_date`` dropped).

    Read from the lake's date-partitioned copy of the drops or its landing
    dumps when they exist (only that date's folder is opened), else
    filtered from the drop table.
    """
    if lake is not None and lake.staged():
        return lake.staged_lines(day).select(*SALE_COLUMNS)
    if lake is not None and lake.landed():
        raw = lake.landing_lines([day])
    else:
        raw = lines_of_day(inputs.drops, day)
    return type_sales(raw).select(*SALE_COLUMNS)


def landing_of_days(inputs: SalesInputs, days: list[dt.date], lake: Lake) -> DataFrame:
    """Typed landing lines of many drop dates, with ``run_date``; from the lake's copies as ``landing_of_day``."""
    if lake.staged():
        lines = lake.staged_lines_of(days)
    elif lake.landed():
        lines = type_sales(lake.landing_lines(days))
    else:
        lines = type_sales(inputs.drops.where(F.col("drop_date").isin(days)))
    return lines.select(F.col("drop_date").alias("run_date"), *SALE_COLUMNS)


def ensure_staged(lake: Lake, inputs: SalesInputs) -> None:
    """Partition the drop table by date once per lake, unless dated dumps are already landed."""
    if not lake.staged() and not lake.landed():
        lake.stage_drops(inputs.drops)


def seed_hold(lake: Lake, inputs: SalesInputs, first_day: dt.date) -> None:
    """Import the hold set left by the previous system as the snapshot before ``first_day``.

    Only done when the lake has no snapshot before ``first_day`` yet.
    """
    if lake.latest_snapshot_before(first_day) is None:
        lake.write_hold_snapshot(first_day - dt.timedelta(days=1), type_hold(inputs.held))


def clean_of_day(lake: Lake, inputs: SalesInputs, day: dt.date) -> CleanResult:
    """The clean stage of ``day`` against the latest hold snapshot before it (lazy)."""
    prev = lake.latest_snapshot_before(day)
    hold = lake.read_hold(prev) if prev is not None else lake.read_hold_before(day)
    return clean_day(landing_of_day(inputs, day, lake), hold, lake.hold_is_distinct(prev))


@dataclass
class DailyResult:
    """Outputs of one daily run; frames are re-readable from the lake at any time."""

    run_date: dt.date
    clean: CleanResult
    enriched: DataFrame
    final: DataFrame

    def register_views(self, prefix: str = "") -> None:
        """Expose each stage as a temporary view for SQL: landing, hold_in, combined,
        released, carried, rejected, new_hold, valid, enriched, final; and their row
        counts as stage_counts."""
        frames = stage_frames(self.clean, self.enriched, self.final)
        for name, df in frames.items():
            df.createOrReplaceTempView(f"{prefix}{name}")
        self.stage_counts().createOrReplaceTempView(f"{prefix}stage_counts")

    def stage_counts(self) -> DataFrame:
        return stage_counts(self.clean, self.enriched, self.final)


def stage_frames(clean: CleanResult, enriched: DataFrame, final: DataFrame) -> dict[str, DataFrame]:
    return {
        "landing": clean.landing,
        "hold_in": clean.hold_in,
        "combined": clean.combined,
        "released": clean.released,
        "carried": clean.carried,
        "rejected": clean.rejected,
        "new_hold": clean.new_hold,
        "valid": clean.valid,
        "enriched": enriched,
        "final": final,
    }


def stage_counts(clean: CleanResult, enriched: DataFrame, final: DataFrame) -> DataFrame:
    """Row count per stage, one row each; stages that split the same rows are counted in one pass."""
    rows = F.count(F.lit(1))
    outcome = F.col("outcome")
    combined = {"combined": F.col(COPIES), "valid": F.when(is_complete(), F.col(COPIES)), "rejected": F.when(~is_complete(), F.col(COPIES))}
    passes = [
        clean.landing.agg(rows.alias("landing")),
        release_report(clean.hold_in, clean.landing).agg(
            rows.alias("hold_in"),
            F.count_if(outcome == "released").alias("released"),
            F.count_if(outcome == "carried").alias("carried"),
        ),
        clean.counted.agg(*(F.coalesce(F.sum(n), F.lit(0).cast("long")).alias(name) for name, n in combined.items())),
        clean.new_hold.agg(rows.alias("new_hold")),
        enriched.agg(n_rows(enriched).alias("enriched")),
        final.agg(n_rows(final).alias("final")),
    ]
    return reduce(DataFrame.union, [counts.unpivot([], counts.columns, "stage", "n_rows") for counts in passes])


def count_stages(clean: CleanResult, enriched: DataFrame, final: DataFrame) -> DataFrame:
    """``stage_counts`` computed now, with the combined and the priced rows each computed once."""
    kept = [df.persist(StorageLevel.MEMORY_AND_DISK) for df in (clean.counted, enriched)]
    try:
        counts = stage_counts(clean, enriched, final).collect()
    finally:
        for df in kept:
            df.unpersist()
    return final.sparkSession.createDataFrame(counts, "stage string, n_rows bigint")


def run_daily(
    spark: SparkSession,
    inputs: SalesInputs,
    lake: Lake,
    run_date: dt.date,
    dims: Dimensions | None = None,
    warehouse=None,
) -> DailyResult:
    """Run clean, price and convert for ``run_date`` and write every stage's folder.

    Reruns replace the date's folders (never append) and leave every other
    date untouched. With ``warehouse`` the final rows are appended to it.
    """
    dims = dims or prepare_dimensions(inputs)
    clean = clean_of_day(lake, inputs, run_date)
    labelled = clean.labelled().persist(StorageLevel.MEMORY_AND_DISK)
    try:
        lake.write_clean(run_date, labelled)
        valid = labelled.where(F.col("status") == STATUS_VALID).select(*SALE_COLUMNS, COPIES)
        enriched = price_sales(valid, dims.products).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            lake.write_stage_day("enriched", run_date, enriched)
            final = convert_to_usd(enriched, dims.rates)
            lake.write_stage_day("final", run_date, final)
        finally:
            enriched.unpersist()
    finally:
        labelled.unpersist()
    final_rows = lake.read_stage("final", [run_date]).drop("run_date")
    if warehouse is not None:
        warehouse.append(final_rows)
    # the lazily defined stage frames recompute from the inputs when used
    enriched_lazy = price_sales(clean.valid, dims.products)
    return DailyResult(run_date, clean, enriched_lazy, convert_to_usd(enriched_lazy, dims.rates))
