"""Entry points of the pipeline's jobs over a folder of input tables.

Each function takes a SparkSession and the folder holding the raw tables
(``sale_drops``, ``held_sales``, ``product_list``, ``vendor_dump``,
``usd_rates``, ``published_sales`` as Parquet) and returns a DataFrame.
Working folders (the lake, the warehouse copy) live under the cluster's
shared checkpoint folder, keyed by the inputs, so a job that is run again
over the same inputs resumes or replaces its own outputs.

The sales span starts on ``FIRST_RUN_DATE``: the held rows are the hold
set the previous system left the day before it.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators.clean import release_report as release_report_frame
from daybook.operators.typed import type_hold, type_products, type_rates, type_sales, type_vendors
from daybook.operators.warehouse import dedupe_rows
from daybook.plans.backfill import backfill, date_range, hold_after, rerun_date
from daybook.plans.daily import (
    clean_of_day,
    count_stages,
    prepare_dimensions,
    run_daily,
    seed_hold,
)
from daybook.operators.pricing import convert_to_usd, price_sales
from daybook.schemas import FINAL_COLUMNS, FINAL_SCHEMA, SALE_COLUMNS
from daybook.session import lake_for_inputs
from daybook.sources.delimited import restore_line_breaks, spell_line_breaks, text_reader, write_csv
from daybook.sources.delivery import deliver, read_delivery
from daybook.sources.dimensions import reference_lists
from daybook.sources.lake import type_stage_text
from daybook.sources.landing import lines_of_day
from daybook.sources.parts import PartedWarehouse
from daybook.sources.tables import SalesInputs, load_inputs
from daybook.sources.warehouse import TableWarehouse

FIRST_RUN_DATE = dt.date(2024, 3, 4)
LAST_RUN_DATE = dt.date(2024, 3, 31)


def span_days() -> list[dt.date]:
    return date_range(FIRST_RUN_DATE, LAST_RUN_DATE)


def _daily_lake(spark: SparkSession, inputs: SalesInputs, job: str = "daily"):
    """A lake for one run of a single-date job, so that no later run replaces
    the folders this run's result is still reading."""
    return lake_for_inputs(spark, inputs, f"{job}-{uuid.uuid4().hex[:12]}")


def _backfill_lake(spark: SparkSession, inputs: SalesInputs):
    """The lake that every report over the span shares; Parquet, so that reports read only their columns."""
    return lake_for_inputs(spark, inputs, "backfill", fmt="parquet")


def _job_warehouse(spark: SparkSession, inputs: SalesInputs) -> TableWarehouse:
    """The warehouse the daily jobs append to, a copy of the published table at first."""
    warehouse = TableWarehouse(spark, f"{lake_for_inputs(spark, inputs, 'jobs').root}/warehouse")
    if warehouse.version() is None:
        warehouse.replace(inputs.published)
    return warehouse


def delivered_inputs(spark: SparkSession, tables_dir: str, days: list[dt.date] | None = None) -> SalesInputs:
    """The inputs read from delivered text files; of the landing area, only the folders of ``days``.

    The files are written from the tables once per set of input tables.
    """
    tables = load_inputs(spark, tables_dir)
    root = lake_for_inputs(spark, tables, "delivery").root
    deliver(spark, tables, root)
    return read_delivery(spark, root, tables, days)


def first_final_rows(spark: SparkSession, inputs: SalesInputs) -> DataFrame:
    """Final rows of the first run date, from the backfill's lake; nothing is published."""
    return backfill(spark, inputs, _backfill_lake(spark, inputs), [FIRST_RUN_DATE]).drop("run_date")


def _clean_into(lake, inputs: SalesInputs, run_date: dt.date) -> None:
    seed_hold(lake, inputs, run_date)
    lake.write_clean(run_date, clean_of_day(lake, inputs, run_date).labelled())


def _price_into(lake, inputs: SalesInputs, run_date: dt.date) -> None:
    if not lake.is_done("clean", run_date):
        _clean_into(lake, inputs, run_date)
    dims = prepare_dimensions(inputs)
    valid = lake.read_valid([run_date]).drop("run_date")
    lake.write_stage_day("enriched", run_date, price_sales(valid, dims.products))


# ----- single-date jobs ------------------------------------------------------
def job_clean(spark: SparkSession, tables_dir: str, run_date: dt.date = FIRST_RUN_DATE) -> DataFrame:
    """Repair the day's landing lines from the previous hold set; write valid rows and the new hold.

    Returns the valid rows (status 'valid') and the new hold set (status
    'held') as written to the run date's folders.
    """
    inputs = delivered_inputs(spark, tables_dir, [run_date])
    lake = _daily_lake(spark, inputs, "job-clean")
    _clean_into(lake, inputs, run_date)
    return lake.read_clean(run_date)


def job_price(spark: SparkSession, tables_dir: str, run_date: dt.date = FIRST_RUN_DATE) -> DataFrame:
    """Price the day's valid rows (read from its valid folder) and replace its enriched folder."""
    inputs = delivered_inputs(spark, tables_dir, [run_date])
    lake = _daily_lake(spark, inputs, "job-price")
    _price_into(lake, inputs, run_date)
    return lake.read_stage("enriched", [run_date]).drop("run_date")


def job_convert(spark: SparkSession, tables_dir: str, run_date: dt.date = FIRST_RUN_DATE) -> DataFrame:
    """Convert the day's priced rows to USD, replace the final folder and append to the warehouse.

    The typed vendor dump is exposed as view ``daily_vendors``, to join to the final rows in SQL.
    """
    inputs = delivered_inputs(spark, tables_dir, [run_date])
    lake = _daily_lake(spark, inputs, "job-convert")
    _price_into(lake, inputs, run_date)
    type_vendors(inputs.vendors).createOrReplaceTempView("daily_vendors")
    dims = prepare_dimensions(inputs)
    enriched = lake.read_stage("enriched", [run_date]).drop("run_date")
    lake.write_stage_day("final", run_date, convert_to_usd(enriched, dims.rates))
    final = lake.read_stage("final", [run_date]).drop("run_date")
    _job_warehouse(spark, inputs).append(final)
    return final


def job_daily(spark: SparkSession, tables_dir: str, run_date: dt.date = FIRST_RUN_DATE) -> DataFrame:
    """Clean, price and convert one run date as one chained job; return its final rows.

    For a date after the first, the hold input is the snapshot the backfill
    chain left the day before, so the result matches a date-by-date run.
    The final rows are also appended to the jobs' warehouse table (a copy
    of the published table at first). Every stage can be queried in SQL as
    view ``daily_<stage>``, and the row counts as ``daily_stage_counts``.
    """
    inputs = delivered_inputs(spark, tables_dir, [run_date])
    lake = _daily_lake(spark, inputs, "job-daily")
    if run_date == FIRST_RUN_DATE:
        seed_hold(lake, inputs, run_date)
    else:
        before = run_date - dt.timedelta(days=1)
        tables = load_inputs(spark, tables_dir)
        held = hold_after(spark, tables, _backfill_lake(spark, tables), date_range(FIRST_RUN_DATE, before))
        lake.write_hold_snapshot(before, held)
    result = run_daily(spark, inputs, lake, run_date, warehouse=_job_warehouse(spark, inputs))
    result.register_views("daily_")
    type_vendors(inputs.vendors).createOrReplaceTempView("daily_vendors")
    return lake.read_stage("final", [run_date]).drop("run_date")


def stage_counts(spark: SparkSession, tables_dir: str, run_date: dt.date = FIRST_RUN_DATE) -> DataFrame:
    """Rows per stage of one daily run, so what entered, was held, priced and lost reconciles."""
    inputs = load_inputs(spark, tables_dir)
    lake = _daily_lake(spark, inputs, "stage-counts")
    seed_hold(lake, inputs, run_date)
    clean = clean_of_day(lake, inputs, run_date)
    dims = prepare_dimensions(inputs)
    enriched = price_sales(clean.counted_valid, dims.products)
    return count_stages(clean, enriched, convert_to_usd(enriched, dims.rates))


def release_report(spark: SparkSession, tables_dir: str, run_date: dt.date = FIRST_RUN_DATE) -> DataFrame:
    """For each held row, whether its sale was resent on the run date (released) or carried; ids are compared and kept as stored."""
    inputs = load_inputs(spark, tables_dir)
    return release_report_frame(inputs.held, lines_of_day(inputs.drops, run_date))


# ----- multi-date jobs -------------------------------------------------------
def backfill_date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every final row of every run date of the span, with its run date (resumable)."""
    inputs = load_inputs(spark, tables_dir)
    return backfill(spark, inputs, _backfill_lake(spark, inputs), span_days())


def hold_across_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hold set left after the last run date, carried through every date in order."""
    inputs = load_inputs(spark, tables_dir)
    return hold_after(spark, inputs, _backfill_lake(spark, inputs), span_days())


def rerun_run_date(spark: SparkSession, tables_dir: str, run_date: dt.date = dt.date(2024, 3, 10)) -> DataFrame:
    """Rerun one processed date after the whole span ran; replaces only that date's outputs."""
    inputs = load_inputs(spark, tables_dir)
    lake = _backfill_lake(spark, inputs)
    backfill(spark, inputs, lake, span_days())
    return rerun_date(spark, inputs, lake, run_date)


def final_rows(spark: SparkSession, inputs: SalesInputs, counted: bool = False) -> DataFrame:
    """Final rows of every run date of the span, with run_date, from the backfill's lake; ``counted`` as the lake reads them."""
    lake = _backfill_lake(spark, inputs)
    backfill(spark, inputs, lake, span_days())
    return lake.read_stage("final", span_days(), counted)


def valid_rows_all_dates(spark: SparkSession, inputs: SalesInputs, counted: bool = False) -> DataFrame:
    """Valid rows of every run date as the backfill produced them, with run_date."""
    lake = _backfill_lake(spark, inputs)
    backfill(spark, inputs, lake, span_days())
    return lake.read_valid(span_days(), counted)


def priced_rows_all_dates(spark: SparkSession, inputs: SalesInputs, counted: bool = False) -> DataFrame:
    """Priced (enriched) rows of every run date as the backfill produced them, with run_date."""
    lake = _backfill_lake(spark, inputs)
    backfill(spark, inputs, lake, span_days())
    return lake.read_stage("enriched", span_days(), counted)


# ----- lake and warehouse round trips ---------------------------------------
def final_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the first run date's final rows as a CSV folder with header and read them back."""
    inputs = load_inputs(spark, tables_dir)
    folder = f"{_daily_lake(spark, inputs, 'exports').root}/final_csv"
    write_csv(spell_line_breaks(first_final_rows(spark, inputs).select(*FINAL_COLUMNS)), folder)
    back = restore_line_breaks(text_reader(spark, FINAL_COLUMNS).csv(folder))
    return type_stage_text(back, FINAL_COLUMNS)


def _scratch_warehouse(spark: SparkSession, inputs: SalesInputs, name: str) -> TableWarehouse:
    lake = _daily_lake(spark, inputs, "warehouses")
    return TableWarehouse(spark, f"{lake.root}/{name}-{uuid.uuid4().hex[:12]}")


def publish_warehouse_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start from the published table, append the first date's final rows twice (as a rerun would)."""
    inputs = load_inputs(spark, tables_dir)
    final = first_final_rows(spark, inputs)
    wh = _scratch_warehouse(spark, inputs, "warehouse-append")
    wh.replace(inputs.published)
    wh.append(final)
    wh.append(final)
    return wh.read()


def merged_warehouse(spark: SparkSession, inputs: SalesInputs, feed: bool = False) -> PartedWarehouse:
    """The published table with every run date of the span merged by sale id; dates merged before aren't merged again.

    With ``feed`` it is a table of its own that keeps what each merge changed.
    """
    final = final_rows(spark, inputs, counted=True)
    warehouse = PartedWarehouse(spark, f"{_backfill_lake(spark, inputs).root}/warehouse{'-with-feed' if feed else ''}")
    if not warehouse.exists():
        warehouse.create(inputs.published, feed=feed)
    warehouse.merge(final, span_days())
    return warehouse


def upsert_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published table after merging every run date's final rows by sale id, in date order."""
    return merged_warehouse(spark, load_inputs(spark, tables_dir)).read()


def warehouse_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row that each run date's merge adds to or removes from the warehouse, for copies that follow it."""
    return merged_warehouse(spark, load_inputs(spark, tables_dir), feed=True).read_changes()


def read_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of the published table, repeats kept, read as parallel splits."""
    inputs = load_inputs(spark, tables_dir)
    return inputs.published.select(*[F.col(f.name).cast(f.dataType) for f in FINAL_SCHEMA.fields])


def dedupe_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published table with rows a rerun appended twice collapsed; replaced atomically."""
    inputs = load_inputs(spark, tables_dir)
    wh = _scratch_warehouse(spark, inputs, "warehouse-dedupe")
    wh.replace(inputs.published)
    wh.replace(dedupe_rows(wh.read()))
    return wh.read()


# ----- scans -----------------------------------------------------------------
def scan_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All delivered landing lines typed by position, with missing tokens as NULL."""
    inputs = delivered_inputs(spark, tables_dir)
    return type_sales(inputs.drops.select("drop_date", *SALE_COLUMNS))


def scan_run_date(spark: SparkSession, tables_dir: str, run_date: dt.date = dt.date(2024, 3, 15)) -> DataFrame:
    """Typed landing lines of one drop date; no other date's folder is opened."""
    inputs = delivered_inputs(spark, tables_dir, [run_date])
    return type_sales(inputs.drops.select("drop_date", *SALE_COLUMNS))


def scan_hold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delivered hold set, read from comma-separated text into the hold schema."""
    inputs = delivered_inputs(spark, tables_dir, [])
    return type_hold(inputs.held)


def load_reference_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of the delivered product list, vendor dump and rate list, typed, in one table.

    Each typed list is also exposed by name for SQL: ``reference_products``,
    ``reference_vendors`` and ``reference_rates``.
    """
    inputs = delivered_inputs(spark, tables_dir, [])
    for name, typed in (("products", type_products(inputs.products)), ("vendors", type_vendors(inputs.vendors)), ("rates", type_rates(inputs.rates))):
        typed.createOrReplaceTempView(f"reference_{name}")
    return reference_lists(inputs.products, inputs.vendors, inputs.rates)


def normalize_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing lines with every missing-value token replaced by NULL; other text unchanged."""
    from daybook.functions.missing import normalize_missing as normalize

    inputs = load_inputs(spark, tables_dir)
    return normalize(inputs.drops.select("drop_date", *SALE_COLUMNS), SALE_COLUMNS)


