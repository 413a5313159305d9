"""Hold snapshots stored as what each date changes; all rows are made up for the test."""

import datetime as dt
from collections import Counter
from dataclasses import replace

from daybook.operators.clean import settled_rows
from daybook.plans import backfill as chain
from daybook.plans.backfill import backfill, rerun_date
from daybook.plans.daily import clean_of_day, ensure_staged, seed_hold
from daybook.schemas import FINAL_SCHEMA, HOLD_COLUMNS, PRODUCT_COLUMNS, RATE_COLUMNS, SALE_COLUMNS, text_schema
from daybook.sources.lake import Lake
from daybook.sources.tables import SalesInputs

DAYS = [dt.date(2024, 3, 4) + dt.timedelta(days=n) for n in range(4)]
N_HELD = 50


def inputs(spark):
    line = lambda day, sale, quantity, vendor: (DAYS[day], sale, "P1", quantity, vendor, "2024-03-01", None, "EUR")
    drops = [
        line(0, "A", None, "V1"), line(0, None, None, "V1"), line(0, "B", "1", "V1"),
        line(1, "A", None, None), line(1, None, None, "V1"), line(1, "H1", "2", None),
        line(2, "A", "3", None), line(2, "C", None, "V1"), line(2, "C", None, "V1"),
        line(3, "A", None, "V2"), line(3, "H2", None, None), line(3, "C", "5", None),
    ]
    held = [(f"H{n}", "P1", None, f"V{n}", "2024-02-20", None, "EUR", "Quantity Sold Missing") for n in range(N_HELD)]
    return SalesInputs(
        drops=spark.createDataFrame(drops, "drop_date date, " + ", ".join(f"{c} string" for c in SALE_COLUMNS)),
        held=spark.createDataFrame(held, text_schema(HOLD_COLUMNS)),
        products=spark.createDataFrame([("P1", "one", "5", "INR", "2024-01-01")], text_schema(PRODUCT_COLUMNS)),
        vendors=None,
        rates=spark.createDataFrame([("e", "EUR", "0.5", "2024-01-01")], text_schema(RATE_COLUMNS)),
        published=spark.createDataFrame([], FINAL_SCHEMA),
    )


def rows(frame):
    return Counter(map(tuple, frame.collect()))


def test_rows_that_stay_held_are_written_once_and_read_on_every_date(spark, scratch):
    given = inputs(spark)
    lake, whole = Lake(spark, f"{scratch}/lake", fmt="parquet"), Lake(spark, f"{scratch}/whole", fmt="parquet")
    backfill(spark, given, lake, DAYS)
    for day in DAYS[1:]:
        assert spark.read.parquet(f"{lake.stage_dir('clean', day)}").count() < 10

    ensure_staged(whole, given)
    seed_hold(whole, given, DAYS[0])
    for day in DAYS:
        whole.write_clean(day, clean_of_day(whole, given, day).labelled())
        assert rows(lake.read_hold(day)) == rows(whole.read_hold(day))
        assert rows(lake.read_clean(day)) == rows(whole.read_clean(day))
    expected = rows(whole.read_holds(DAYS))
    assert rows(lake.read_holds(DAYS)) == expected
    assert rows(lake.read_valid(DAYS)) == rows(whole.read_valid(DAYS))

    rerun_date(spark, given, lake, DAYS[1])
    assert rows(lake.read_holds(DAYS)) == expected


def test_dates_are_cleaned_in_as_many_turns_as_an_id_has_dates(spark, scratch, monkeypatch):
    days = [DAYS[0] + dt.timedelta(days=n) for n in range(9)]
    # Made-up lines: each id is sent on two of the dates after the first, twice on the second of them.
    lines = [
        (days[1 + (n + step) % 8], f"H{n}", "P1", quantity, vendor, "2024-03-01", None, "EUR")
        for n in range(24)
        for step, quantity, vendor in ((0, None, "V1"), (0, None, f"V{n % 3}"), (3, "2", None), (3, "4", "V2"))
    ]
    given = inputs(spark)
    given = replace(given, drops=spark.createDataFrame(lines, given.drops.schema))
    turns = []
    monkeypatch.setattr(chain, "settled_rows", lambda *frames: turns.append(1) or settled_rows(*frames))
    lake, whole = Lake(spark, f"{scratch}/lake", fmt="parquet"), Lake(spark, f"{scratch}/whole", fmt="parquet")
    chain.hold_after(spark, given, lake, days)
    assert len(turns) == 2

    seed_hold(whole, given, days[0])
    for day in days:
        whole.write_clean(day, clean_of_day(whole, given, day).labelled())
    assert rows(lake.read_holds(days)) == rows(whole.read_holds(days))
    assert rows(lake.read_valid(days)) == rows(whole.read_valid(days))


def test_sales_are_stored_once_though_every_stage_can_be_read(spark, scratch):
    # Made-up rates: one currency is listed twice, one is not listed. H1 is held by two rows when it is sent.
    given = inputs(spark)
    lines = [(DAYS[d], sale, "P1", "2", "V1", "2024-03-01", None, code) for d in (0, 1, 1) for sale, code in (("H1", "EUR"), (f"N{d}", "XXX"), (None, "INR"))]
    late = DAYS[0] + dt.timedelta(days=70)
    lines += [(late, "H2", "P1", None, "V1", "2024-03-01", None, "EUR"), (late, "L", "P1", "1", "V1", "2024-03-01", None, "EUR")]
    again = given.held.where("sale_id in ('H1', 'H2')").replace("V1", "V7", "vendor_id")
    given = replace(
        given,
        drops=spark.createDataFrame(lines, given.drops.schema),
        held=given.held.unionByName(again),
        rates=spark.createDataFrame([("e", "EUR", "0.5", "2024-01-01"), ("e", "EUR", "0.5", "2024-02-01"), ("i", "INR", None, "2024-01-01")], text_schema(RATE_COLUMNS)),
    )
    days = [*DAYS, late]
    lake, whole = Lake(spark, f"{scratch}/lake", fmt="parquet"), Lake(spark, f"{scratch}/whole")
    backfill(spark, given, lake, days)
    backfill(spark, given, whole, days)
    assert rows(lake.read_valid(days)) == rows(whole.read_valid(days))
    assert rows(lake.read_holds(days)) == rows(whole.read_holds(days))
    for stage in ("enriched", "final"):
        assert rows(lake.read_stage(stage, days)) == rows(whole.read_stage(stage, days))
    assert spark.read.parquet(f"{lake.stage_dir('clean', late)}/status=valid").where("sale_id = 'L'").isEmpty()
    assert {r[0] for r in spark.read.parquet(lake.stage_root("enriched")).select("sale_currency").distinct().collect()} == {"XXX"}

    rerun_date(spark, given, lake, DAYS[1])
    assert rows(lake.read_stage("enriched", days)) == rows(whole.read_stage("enriched", days))
    assert rows(lake.read_valid(days)) == rows(whole.read_valid(days))
