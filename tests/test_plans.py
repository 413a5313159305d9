"""Physical-plan checks: pushdown, pruning, bounded broadcasts, no Python in the hot path."""

import datetime as dt

from conftest import tables_dir
from daybook.operators.pricing import convert_to_usd, price_sales
from daybook.operators.reports import product_vendor_pairs, revenue_by_vendor_country
from daybook.plans import runs
from daybook.plans.daily import landing_of_day, prepare_dimensions
from daybook.sources.tables import load_inputs

SMALL = "sf0.001"


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_run_date_scan_opens_only_its_folder(spark):
    files = runs.scan_run_date(spark, tables_dir(SMALL)).inputFiles()
    assert files and all("/drop_date=2024-03-15/" in f for f in files)


def test_run_date_filter_reaches_the_scan_of_a_table(spark):
    inputs = load_inputs(spark, tables_dir(SMALL))
    p = plan(landing_of_day(inputs, dt.date(2024, 3, 15)))
    assert "PushedFilters: [IsNotNull(drop_date), EqualTo(drop_date,2024-03-15)]" in p


def test_vendor_ranks_never_sort_a_whole_product(spark):
    # an invented product sold by every vendor, with ties and vendors without an amount
    amounts = [None if v % 10 == 0 else float(v // 3) for v in range(1000)]
    rows = [("P1", f"V{v}", 1.0, usd) for v, usd in enumerate(amounts)] + [("P2", "V1", 1.0, 5.0), (None, "V1", 1.0, None)]
    final = spark.createDataFrame(rows, "product_id string, vendor_id string, quantity_sold double, sale_amount_usd double")
    df = product_vendor_pairs(final)
    expected = {
        ("P1", f"V{v}"): 1 + sum(o is not None and (usd is None or o > usd) for o in amounts) for v, usd in enumerate(amounts)
    }
    expected |= {("P2", "V1"): 1, (None, "V1"): 1}
    assert {(r.product_id, r.vendor_id): r.vendor_rank for r in df.collect()} == expected
    logical = df._jdf.queryExecution().optimizedPlan().toString()
    ranking = [line for line in logical.splitlines() if "Window [rank(" in line]
    assert ranking and all("_band" in line for line in ranking)


def test_scan_reads_only_needed_columns(spark):
    inputs = load_inputs(spark, tables_dir(SMALL))
    p = plan(landing_of_day(inputs, dt.date(2024, 3, 4)).select("sale_id"))
    assert "ReadSchema: struct<drop_date:date,sale_id:string>" in p


def test_rates_are_broadcast_and_no_python_runs(spark):
    inputs = load_inputs(spark, tables_dir(SMALL))
    dims = prepare_dimensions(inputs)
    landing = landing_of_day(inputs, dt.date(2024, 3, 4))
    final = convert_to_usd(price_sales(landing, dims.products), dims.rates)
    final.collect()
    p = plan(final)
    assert "BroadcastHashJoin" in p or "BroadcastExchange" in p
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert marker not in p


def test_country_report_aggregates_before_the_join(spark):
    inputs = load_inputs(spark, tables_dir(SMALL))
    final = spark.createDataFrame(
        [("V1", 1.0), ("V1", 2.0), ("V2", None)], "vendor_id string, sale_amount_usd double"
    )
    vendors = spark.createDataFrame([("V1", "USA")], "vendor_id string, vendor_add_country string")
    df = revenue_by_vendor_country(final, vendors)
    logical = df._jdf.queryExecution().optimizedPlan().toString()
    assert logical.index("Join") < logical.rindex("Aggregate")
    assert {(r.vendor_add_country, r.n_rows) for r in df.collect()} == {("USA", 2), (None, 1)}
    del inputs
