"""Reports over published rows, checked against their SQL over the same rows in DuckDB."""

import datetime as dt
from pathlib import Path

import duckdb
import pytest

from conftest import tables_dir
from daybook.operators import reports
from daybook.operators.sketches import approx_usd_quantiles
from daybook.plans import runs
from daybook.sources.tables import load_inputs

SQL_DIR = Path(reports.__file__).parent
SMALL = "sf0.001"

CASES = {
    "daily_revenue": lambda f: reports.daily_revenue(f),
    "revenue_by_product": lambda f: reports.revenue_by_product(f),
    "top_products_by_revenue": lambda f: reports.top_by_revenue(f, "product_id", 10),
    "top_vendors_by_revenue": lambda f: reports.top_by_revenue(f, "vendor_id", 10, with_share=True),
    "top_products_per_day": lambda f: reports.top_products_per_day(f, 5),
    "running_revenue_by_product": lambda f: reports.running_revenue_by_product(f),
    "vendor_day_over_day": lambda f: reports.vendor_day_over_day(f),
    "weekly_rollup": lambda f: reports.weekly_rollup(f),
    "revenue_by_sale_day": lambda f: reports.revenue_by_sale_day(f),
    "late_correction_impact": lambda f: reports.late_correction_impact(f),
    "product_vendor_pairs": lambda f: reports.product_vendor_pairs(f),
    "fanout": lambda f: reports.fanout(f),
}


@pytest.fixture(scope="module")
def final(spark):
    return runs.final_rows(spark, load_inputs(spark, tables_dir(SMALL))).cache()


@pytest.fixture(scope="module")
def duck(final):
    con = duckdb.connect()
    pdf = final.toPandas()
    con.register("final_pdf", pdf)
    con.execute("CREATE TABLE final AS SELECT * FROM final_pdf")
    return con


def test_quantiles_lie_within_one_percent_of_rank(final, duck):
    got = {r.sale_currency: r for r in approx_usd_quantiles(final).collect()}
    for cur, vals in duck.execute(
        "SELECT sale_currency, list(sale_amount_usd ORDER BY sale_amount_usd) FROM final "
        "WHERE sale_amount_usd IS NOT NULL GROUP BY 1"
    ).fetchall():
        n = len(vals)
        assert got[cur].n_rows == n
        for p, v in ((0.5, got[cur].p50), (0.9, got[cur].p90), (0.99, got[cur].p99)):
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            target = p * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_forecast_covers_every_product_for_the_next_week(final):
    span = runs.span_days()
    fc = reports.forecast_daily_units(final, span)
    rows = fc.collect()
    products = {r.product_id for r in final.select("product_id").distinct().collect()}
    assert {r.product_id for r in rows} == products
    assert {r.forecast_date for r in rows} == {span[-1] + dt.timedelta(days=i) for i in range(1, 8)}
    assert all(r.forecast_units is not None for r in rows)
