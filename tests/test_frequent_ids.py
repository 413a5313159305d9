"""A sale id that is sent and held very often; all rows are made up for the test."""

import datetime as dt
from collections import Counter

from daybook.operators.clean import clean_day
from daybook.operators.reports import daily_revenue, weekly_rollup
from daybook.operators.typed import type_hold, type_sales
from daybook.plans.backfill import backfill
from daybook.schemas import FINAL_SCHEMA, HOLD_COLUMNS, PRODUCT_COLUMNS, RATE_COLUMNS, SALE_COLUMNS, text_schema
from daybook.sources.lake import Lake
from daybook.sources.tables import SalesInputs

DAY = dt.date(2024, 3, 4)
N_LINES, N_HELD = 40, 300


def inputs(spark):
    drops = [(DAY, "0", "P1", str(n), "V1", "2024-03-01", None, "EUR") for n in range(1, N_LINES + 1)]
    drops += [(DAY, "0", "P1", None, "V1", "2024-03-01", None, "EUR"), (DAY, "A", "P1", "1", "V1", "2024-03-01", None, "EUR")]
    held = [("0", "P1", None, f"V{n}", "2024-02-20", None, "EUR", "Quantity Sold Missing") for n in range(N_HELD)]
    return SalesInputs(
        drops=spark.createDataFrame(drops, "drop_date date, " + ", ".join(f"{c} string" for c in SALE_COLUMNS)),
        held=spark.createDataFrame(held, text_schema(HOLD_COLUMNS)),
        products=spark.createDataFrame([("P1", "one", "5", "INR", "2024-01-01")], text_schema(PRODUCT_COLUMNS)),
        vendors=None,
        rates=spark.createDataFrame([("e", "EUR", "0.5", "2024-01-01")], text_schema(RATE_COLUMNS)),
        published=spark.createDataFrame([], FINAL_SCHEMA),
    )


def test_reports_count_every_copy(spark, scratch):
    lake = Lake(spark, scratch, fmt="parquet")
    final = backfill(spark, inputs(spark), lake, [DAY])
    counted = lake.read_stage("final", [DAY], counted=True)
    for report in (daily_revenue, weekly_rollup):
        assert Counter(map(tuple, report(counted).collect())) == Counter(map(tuple, report(final).collect()))
    assert daily_revenue(counted).first().n_rows == N_LINES * N_HELD + 1


def test_rejected_lines_are_held_once(spark):
    given = inputs(spark)
    clean = clean_day(type_sales(given.drops.drop("drop_date")), type_hold(given.held))
    assert clean.counted_rejected.count() == N_HELD == clean.rejected.count()
    assert clean.new_hold.count() == 1
