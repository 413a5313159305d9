"""Odd values that a feed may hold, made up here: huge amounts, dates without held rows, line breaks behind values."""

import datetime as dt

from daybook.functions.parse import parse_decimal, parse_iso_date, parse_sale_timestamp
from daybook.operators import audits, holds, reports
from daybook.schemas import PRODUCT_COLUMNS, SALE_COLUMNS, text_schema
from pyspark.sql import functions as F

DAY = dt.date(2024, 3, 4)


def test_values_followed_by_a_line_break_do_not_parse(spark):
    df = spark.createDataFrame([("2024-03-05\n",), ("2024-03-05",)], "c string")
    assert [tuple(r) for r in df.select(parse_iso_date("c").isNull(), parse_sale_timestamp("c").isNull()).collect()] == [(True, True), (False, False)]
    assert df.select(parse_decimal(F.lit(" 5\n"))).first()[0] == 5.0  # outer white space around numbers goes


def test_one_huge_amount_does_not_stop_a_report(spark):
    rows = [(DAY, "P1", "V1", 1.0, 1e40), (DAY, "P1", "V1", 1.0, 0.1), (DAY, "P2", "V2", 1.0, 0.2)]
    final = spark.createDataFrame(rows, "run_date date, product_id string, vendor_id string, quantity_sold double, sale_amount_usd double")
    countries = spark.createDataFrame([("V1", "IN"), ("V2", "US")], "vendor_id string, vendor_add_country string")
    assert {r.vendor_add_country: r.total_usd for r in reports.revenue_by_vendor_country(final, countries).collect()} == {"IN": 1e40, "US": 0.2}
    assert {r.product_id: r.cumulative_usd for r in reports.running_revenue_by_product(final).collect()} == {"P1": 1e40, "P2": 0.2}
    assert [(r.vendor_id, r.share) for r in reports.top_by_revenue(final, "vendor_id", with_share=True).orderBy("rank").collect()] == [("V1", 1.0), ("V2", 0.2 / 1e40)]


def test_every_date_has_a_row_in_the_hold_diff(spark):
    held = spark.createDataFrame([(DAY, "S1")], "run_date date, sale_id string")
    days = [DAY + dt.timedelta(n) for n in range(3)]
    assert sorted(map(tuple, holds.snapshot_diff(held, days).collect())) == [(days[0], 1, 0, 0), (days[1], 0, 1, 0), (days[2], 0, 0, 0)]


def test_huge_whole_numbers_are_whole(spark):
    lines = spark.createDataFrame([(DAY, "S1", "P1", q, "V1", None, None, None) for q in ("1e20", "1.5")], "drop_date date, " + ", ".join(f"{c} string" for c in SALE_COLUMNS))
    assert [r.quantity_sold for r in audits.quantity_anomalies(lines).collect()] == [1.5]
    products = spark.createDataFrame([("P1", "n", p, "INR", None) for p in ("1e20", "12.5")], text_schema(PRODUCT_COLUMNS))
    assert [(r.product_price, r.problem) for r in audits.product_price_problems(products).collect()] == [("12.5", "not whole")]


def test_held_ids_are_reported_as_stored(spark):
    held = spark.createDataFrame([("NaN",), ("NaN",), (None,), (None,), ("S1",)], "sale_id string")
    assert [tuple(r) for r in audits.held_id_conflicts(held).collect()] == [("NaN", 2)]


def test_a_date_that_loses_all_rows_loses_its_old_ones(spark, scratch):
    from daybook.schemas import FINAL_SCHEMA
    from daybook.sources.lake import Lake

    row = ("S1", "P1", 1.0, "V1", None, 1.0, "EUR", "n", 1, 1.0, 1.0)
    days = [DAY, DAY + dt.timedelta(1)]
    rows = spark.createDataFrame([(d, *row) for d in days], "run_date date, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in FINAL_SCHEMA))
    for fmt in ("parquet", "csv"):
        lake = Lake(spark, f"{scratch}/{fmt}", fmt=fmt)
        lake.write_stage_days("final", rows, days)
        lake.write_stage_days("final", rows.where(F.col("run_date") == days[0]), days)
        assert [r.run_date for r in lake.read_stage("final", days).collect()] == [days[0]]
        assert lake.is_done("final", days[1])
