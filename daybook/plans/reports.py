"""Entry points of the reports, audits and sketches over a folder of input tables.

Reports on published sales read the final rows the resumable backfill
writes for the whole span (running it first when needed), so a report
never recomputes a date that is already in the lake.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from daybook.operators import audits, holds, losses, reports, sketches
from daybook.operators.copies import repeated
from daybook.operators.dimensions import asof_price, attach_vendor, history, latest_rows
from daybook.operators.suggestions import nearest_ids
from daybook.operators.typed import type_products, type_rates, type_vendors
from daybook.operators.warehouse import inconsistent_rows, rerun_duplicates_by_day
from daybook.plans.backfill import backfill
from daybook.plans.runs import (
    LAST_RUN_DATE,
    _backfill_lake,
    final_rows,
    first_final_rows,
    priced_rows_all_dates,
    span_days,
    valid_rows_all_dates,
)
from daybook.sources.tables import load_inputs


def _final(spark: SparkSession, tables_dir: str) -> DataFrame:
    return final_rows(spark, load_inputs(spark, tables_dir), counted=True)


# ----- revenue reports -------------------------------------------------------
def daily_revenue_usd(spark, tables_dir):
    """Rows, units and USD per run date and currency over the span."""
    return reports.daily_revenue(_final(spark, tables_dir))


def revenue_by_product(spark, tables_dir):
    """Rows, units and USD per product over the span."""
    return reports.revenue_by_product(_final(spark, tables_dir))


def top_products_by_revenue(spark, tables_dir):
    """The ten products with the most USD revenue over the span."""
    return reports.top_by_revenue(_final(spark, tables_dir), "product_id", 10)


def top_vendors_by_revenue(spark, tables_dir):
    """The ten vendors with the most USD revenue over the span, with their share."""
    return reports.top_by_revenue(_final(spark, tables_dir), "vendor_id", 10, with_share=True)


def top_products_per_day(spark, tables_dir):
    """The five products with the most USD revenue on each run date."""
    return reports.top_products_per_day(_final(spark, tables_dir), 5)


def running_revenue_by_product(spark, tables_dir):
    """Each product's USD per run date and its running total."""
    return reports.running_revenue_by_product(_final(spark, tables_dir))


def vendor_day_over_day(spark, tables_dir):
    """Each vendor's USD per active run date against its previous active date."""
    return reports.vendor_day_over_day(_final(spark, tables_dir))


def weekly_rollup(spark, tables_dir):
    """USD per week and currency with weekly subtotals and a grand total."""
    return reports.weekly_rollup(_final(spark, tables_dir))


def revenue_by_sale_day(spark, tables_dir):
    """USD by the day sales happened."""
    return reports.revenue_by_sale_day(_final(spark, tables_dir))


def late_correction_impact(spark, tables_dir):
    """USD each run date adds to sale days already reported by earlier runs."""
    return reports.late_correction_impact(_final(spark, tables_dir))


def product_vendor_pairs(spark, tables_dir):
    """Volume per product and vendor, with the vendor's rank within the product."""
    return reports.product_vendor_pairs(_final(spark, tables_dir))


def fanout_audit(spark, tables_dir):
    """Sale ids with more than one final row on a run date."""
    return reports.fanout(_final(spark, tables_dir))


def revenue_by_vendor_country(spark, tables_dir):
    """USD per vendor country, from the current vendor list."""
    inputs = load_inputs(spark, tables_dir)
    current = latest_rows(type_vendors(inputs.vendors), "vendor_id", "vendor_updated_date")
    return reports.revenue_by_vendor_country(final_rows(spark, inputs, counted=True), current)


def vendor_enriched_sales(spark, tables_dir):
    """The first run date's final rows with the vendor's current name and address."""
    inputs = load_inputs(spark, tables_dir)
    current = latest_rows(type_vendors(inputs.vendors), "vendor_id", "vendor_updated_date")
    return attach_vendor(first_final_rows(spark, inputs), current)


def approx_usd_quantiles(spark, tables_dir):
    """Sketch percentiles (p50, p90, p99) of the USD amount per currency."""
    return sketches.approx_usd_quantiles(final_rows(spark, load_inputs(spark, tables_dir)))


def forecast_daily_units(spark, tables_dir):
    """Seasonal-naive forecast of each product's daily units for the week after the span."""
    return reports.forecast_daily_units(_final(spark, tables_dir), span_days())


# ----- hold chain reports ----------------------------------------------------
def _holds(spark, tables_dir, include_seed: bool):
    inputs = load_inputs(spark, tables_dir)
    lake = _backfill_lake(spark, inputs)
    days = span_days()
    backfill(spark, inputs, lake, days)
    seed_day = days[0] - dt.timedelta(days=1)
    return inputs, lake, lake.read_holds(([seed_day] if include_seed else []) + days)


def hold_reason_daily(spark, tables_dir):
    """Rows of each run date's hold set, by reason."""
    _, _, h = _holds(spark, tables_dir, include_seed=False)
    return holds.hold_by_reason(h)


def hold_aging(spark, tables_dir):
    """Age in days of the sales still held after the last run date."""
    inputs, lake, _ = _holds(spark, tables_dir, include_seed=False)
    return holds.hold_aging(lake.read_hold(LAST_RUN_DATE), LAST_RUN_DATE)


def release_latency(spark, tables_dir):
    """Days each sale spent held before it first became valid."""
    inputs, lake, h = _holds(spark, tables_dir, include_seed=True)
    return holds.release_latency(h, lake.read_valid(span_days(), counted=True))


def hold_snapshot_diff(spark, tables_dir):
    """Sale ids entering, leaving and staying in the hold set from one run date to the next."""
    _, _, h = _holds(spark, tables_dir, include_seed=True)
    return holds.snapshot_diff(h, span_days())


# ----- losses ----------------------------------------------------------------
def unknown_vendor_sales(spark, tables_dir):
    """Valid sales whose vendor is missing from the vendor dump, per vendor id."""
    inputs = load_inputs(spark, tables_dir)
    return losses.unknown_vendors(valid_rows_all_dates(spark, inputs, counted=True), inputs.vendors)


def unpriced_sales(spark, tables_dir):
    """Valid sales lost at the product join, per product id."""
    inputs = load_inputs(spark, tables_dir)
    return losses.unpriced(valid_rows_all_dates(spark, inputs, counted=True), inputs.products)


def suggest_product_ids(spark, tables_dir, limit=2):
    """The listed product that each unlisted product id in valid sales most likely means."""
    inputs = load_inputs(spark, tables_dir)
    lost = losses.unpriced(valid_rows_all_dates(spark, inputs, counted=True), inputs.products)
    return nearest_ids(lost.where("product_id is not null").select("product_id", "n_rows"), inputs.products, limit)


def unconverted_sales(spark, tables_dir):
    """Priced sales that get no USD amount, per currency and cause."""
    inputs = load_inputs(spark, tables_dir)
    return losses.unconverted(priced_rows_all_dates(spark, inputs, counted=True), type_rates(inputs.rates))


def price_currency_mismatch(spark, tables_dir):
    """Priced pairs whose list currency differs from the sale currency."""
    inputs = load_inputs(spark, tables_dir)
    return losses.price_currency_mismatch(valid_rows_all_dates(spark, inputs, counted=True), type_products(inputs.products))


def sale_amount_drift(spark, tables_dir):
    """Incoming versus computed sale amounts, per currency."""
    inputs = load_inputs(spark, tables_dir)
    return losses.amount_drift(valid_rows_all_dates(spark, inputs, counted=True), type_products(inputs.products))


def asof_priced_sales(spark, tables_dir):
    """Valid sales priced with the product price in force on their sale day."""
    inputs = load_inputs(spark, tables_dir)
    hist = history(type_products(inputs.products), "product_id", "product_updated_date")
    return repeated(asof_price(valid_rows_all_dates(spark, inputs, counted=True), hist))


# ----- dimensions ------------------------------------------------------------
def latest_products(spark, tables_dir):
    """The current row of each product, typed."""
    inputs = load_inputs(spark, tables_dir)
    return latest_rows(type_products(inputs.products), "product_id", "product_updated_date")


def latest_vendors(spark, tables_dir):
    """The current row of each vendor, zips kept as text."""
    inputs = load_inputs(spark, tables_dir)
    return latest_rows(type_vendors(inputs.vendors), "vendor_id", "vendor_updated_date")


def product_price_history(spark, tables_dir):
    """Dated versions of each product's row."""
    inputs = load_inputs(spark, tables_dir)
    h = history(type_products(inputs.products), "product_id", "product_updated_date")
    return h.select(
        "product_id", "product_name", "product_price", "product_price_currency", "valid_from", "valid_to", "is_current"
    )


def vendor_history(spark, tables_dir):
    """Dated versions of each vendor's name and address."""
    inputs = load_inputs(spark, tables_dir)
    return history(type_vendors(inputs.vendors), "vendor_id", "vendor_updated_date")


# ----- raw input audits ------------------------------------------------------
def currency_mix_daily(spark, tables_dir):
    """Share of landing lines per currency text on each drop date."""
    return audits.currency_mix(load_inputs(spark, tables_dir).drops)


def daily_distinct_counts(spark, tables_dir):
    """Exact distinct products, vendors and sale ids per drop date."""
    return audits.distinct_counts(load_inputs(spark, tables_dir).drops)


def approx_distinct_products_daily(spark, tables_dir):
    """HyperLogLog++ distinct products, vendors and sale ids per drop date."""
    return audits.distinct_counts(load_inputs(spark, tables_dir).drops, approx_rsd=sketches.DISTINCT_RSD)


def approx_distinct_sales_per_vendor(spark, tables_dir):
    """HyperLogLog++ distinct sale ids per vendor."""
    return sketches.approx_distinct_per_vendor(load_inputs(spark, tables_dir).drops)


def approx_top_products(spark, tables_dir):
    """Products on at least about 1% of all landing lines."""
    return sketches.heavy_hitters(load_inputs(spark, tables_dir).drops, "product_id")


def resend_chains(spark, tables_dir):
    """How often and over how many drops each sale id was sent."""
    return audits.resend_chains(load_inputs(spark, tables_dir).drops)


def resent_published_sales(spark, tables_dir):
    """Landing lines resending sales already in the warehouse, per drop date."""
    inputs = load_inputs(spark, tables_dir)
    return audits.resent_published(inputs.drops, inputs.published)


def warehouse_consistency(spark, tables_dir):
    """Warehouse rows whose amounts disagree with their own price, quantity and rate."""
    return inconsistent_rows(load_inputs(spark, tables_dir).published)


def warehouse_rerun_duplicates(spark, tables_dir):
    """Per sale day in the warehouse: rows, distinct rows and the surplus of double appends."""
    return rerun_duplicates_by_day(load_inputs(spark, tables_dir).published)


def missing_token_profile(spark, tables_dir):
    """How each landing column spells missing values."""
    return audits.missing_tokens(load_inputs(spark, tables_dir).drops)


def duplicate_lines(spark, tables_dir):
    """Exactly repeated landing lines per drop date."""
    return audits.duplicate_lines(load_inputs(spark, tables_dir).drops)


def late_sales(spark, tables_dir):
    """Lines whose sale happened more than a week before their drop, per drop date and lag."""
    return audits.late_sales(load_inputs(spark, tables_dir).drops)


def quantity_anomalies(spark, tables_dir):
    """Lines with a zero, negative or fractional quantity."""
    return audits.quantity_anomalies(load_inputs(spark, tables_dir).drops)


def validate_drop_cells(spark, tables_dir):
    """Present cells that do not type, per drop date, column and raw text."""
    return audits.bad_cells(load_inputs(spark, tables_dir).drops)


def rate_audit(spark, tables_dir):
    """Rate rows that convert nothing or ambiguously."""
    return audits.rate_problems(load_inputs(spark, tables_dir).rates)


def held_id_conflicts(spark, tables_dir):
    """Held sale ids with more than one row."""
    return audits.held_id_conflicts(load_inputs(spark, tables_dir).held)


def product_price_issues(spark, tables_dir):
    """Product rows whose price cannot price a sale."""
    return audits.product_price_problems(load_inputs(spark, tables_dir).products)


def resend_quantity_changes(spark, tables_dir):
    """Sales whose resent lines disagree on quantity."""
    return audits.resend_quantity_changes(load_inputs(spark, tables_dir).drops)


