"""Whole runs on the small table set: oracle SQL, the hold chain, resume, rerun, round trips."""

import datetime as dt
from collections import Counter
from pathlib import Path

import pytest

from brute_chain import chain
from conftest import tables_dir
from oracle import assert_same
from daybook.plans import runs
from daybook.plans.backfill import backfill, date_range, rerun_date
from daybook.plans.daily import run_daily
from daybook.schemas import FINAL_COLUMNS
from daybook.sources.delimited import text_reader, write_csv
from daybook.sources.lake import Lake, type_stage_text
from daybook.sources.landing import read_landing_dumps, write_landing_dumps
from daybook.sources.tables import load_inputs

SQL_DIR = Path(runs.__file__).parent
SMALL = "sf0.001"


# the small scale and the copy of the tables with NULLs, repeated rows and repeated keys
SCALES = [SMALL, "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize(
    "name", sorted(p.stem for p in SQL_DIR.glob("*.sql"))
)
def test_query_matches_its_sql(spark, name, scale):
    fn = getattr(runs, name, None)
    if fn is None:
        from daybook.plans import reports

        fn = getattr(reports, name)
    d = tables_dir(scale)
    assert_same(fn(spark, d), d, (SQL_DIR / f"{name}.sql").read_text())


def test_daily_job_equals_its_stages_run_one_after_another(spark):
    d = tables_dir(SMALL)
    chained = runs.job_daily(spark, d)
    staged = runs.job_convert(spark, d)
    assert Counter(map(tuple, chained.collect())) == Counter(map(tuple, staged.collect()))


@pytest.mark.parametrize("scale", SCALES)
def test_hold_chain_matches_row_model(spark, scratch, scale):
    d = tables_dir(scale)
    inputs = load_inputs(spark, d)
    lake = Lake(spark, scratch)
    days = date_range(dt.date(2024, 3, 4), dt.date(2024, 3, 31))
    backfill(spark, inputs, lake, days)
    valid_all, holds = chain(d)
    got_hold = Counter(tuple(r) for r in lake.read_hold(days[-1]).collect())
    assert got_hold == Counter(holds[max(holds)])
    got_valid = Counter(tuple(r) for r in lake.read_valid(days).collect())
    assert got_valid == Counter((day,) + row for day, rows in valid_all.items() for row in rows)


def test_backfill_resumes_after_a_stop_with_the_same_result(spark, scratch):
    d = tables_dir(SMALL)
    inputs = load_inputs(spark, d)
    days = date_range(dt.date(2024, 3, 4), dt.date(2024, 3, 31))
    whole = Lake(spark, scratch + "/whole")
    expected = Counter(map(tuple, backfill(spark, inputs, whole, days).collect()))
    parted = Lake(spark, scratch + "/parted")
    backfill(spark, inputs, parted, days[:9])
    markers_before = {day: parted.is_done("final", day) for day in days[:9]}
    resumed = Counter(map(tuple, backfill(spark, inputs, parted, days).collect()))
    assert all(markers_before.values())
    assert resumed == expected


def test_rerun_replaces_only_its_date(spark, scratch):
    d = tables_dir(SMALL)
    inputs = load_inputs(spark, d)
    days = date_range(dt.date(2024, 3, 4), dt.date(2024, 3, 31))
    lake = Lake(spark, scratch)
    before = [tuple(r) for r in backfill(spark, inputs, lake, days).collect()]
    other = Counter(map(tuple, lake.read_stage("final", [days[7]]).collect()))
    again = rerun_date(spark, inputs, lake, days[6])
    expected_day = Counter(r[1:] for r in before if r[0] == days[6])
    assert Counter(map(tuple, again.collect())) == expected_day
    assert Counter(map(tuple, lake.read_stage("final", [days[7]]).collect())) == other


def test_first_run_without_snapshot_reads_empty_hold(spark, scratch):
    d = tables_dir(SMALL)
    inputs = load_inputs(spark, d)
    lake = Lake(spark, scratch)
    assert lake.read_hold_before(dt.date(2024, 3, 4)).count() == 0
    result = run_daily(spark, inputs, lake, dt.date(2024, 3, 4))
    assert result.clean.hold_in.count() == 0


def test_empty_hold_snapshot_is_replaced_and_read_as_empty(spark, scratch):
    lake = Lake(spark, scratch)
    day = dt.date(2024, 3, 4)
    hold = spark.createDataFrame(
        [("S1", "P1", None, "V1", None, None, "USD", "Quantity Sold Missing")],
        "sale_id string, product_id string, quantity_sold double, vendor_id string, sale_date timestamp_ntz, "
        "sale_amount double, sale_currency string, reason_invalid string",
    )
    lake.write_hold_snapshot(day, hold)
    assert lake.read_hold(day).count() == 1
    lake.write_hold_snapshot(day, hold.limit(0))
    assert lake.read_hold(day).count() == 0
    assert lake.read_hold_before(day + dt.timedelta(days=1)).count() == 0


def test_final_csv_round_trip_keeps_odd_names_and_nulls(spark, scratch):
    rows = [
        # invented product names: a comma, quotes, outer spaces, non-ASCII letters, empty and NULL
        ("S1", "P1", 1.0, "V1", dt.datetime(2024, 3, 1, 4, 5, 6), 2.5, "USD", ' a, "b" ', 3, 1.0, 2.5),
        ("S2", "P2", 2.0, "V2", None, None, "INR", "Crème brûlée", None, 83.12, None),
        ("S3", "P3", 1e-7, "V3", dt.datetime(2024, 3, 2), 1.0, "EUR", "", 1, 0.9188, 1.09),
        ("S4", "P4", 3.0, "V4", dt.datetime(2024, 3, 2), 1.0, " INR", None, 1, 0.9188, 1.09),
        ("S5", "P5", 3.0, "V5", dt.datetime(2024, 3, 2), 1.0, "USD", "x" * 400, 1, 1.0, 1.0),
    ]
    df = spark.createDataFrame(rows, ", ".join(
        f"{c} {t}" for c, t in zip(FINAL_COLUMNS, ["string", "string", "double", "string", "timestamp_ntz", "double",
                                                    "string", "string", "int", "double", "double"])))
    write_csv(df, scratch + "/final")
    back = type_stage_text(text_reader(spark, FINAL_COLUMNS).csv(scratch + "/final"), FINAL_COLUMNS)
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, df.collect()))


def test_landing_dumps_round_trip_by_position_and_prune(spark, scratch):
    lines = spark.createDataFrame(
        [(dt.date(2024, 3, 4), "S1", "P1", " 4 ", "V1", "2024-03-01", "", "USD"),
         (dt.date(2024, 3, 5), "S2", "P|2", "NaN", "", "03/05/2024", None, " INR")],
        "drop_date date, a string, b string, c string, d string, e string, f string, g string",
    ).toDF("drop_date", "sale_id", "product_id", "quantity_sold", "vendor_id", "sale_date", "sale_amount", "sale_currency")
    write_landing_dumps(lines, scratch + "/landing")
    one = read_landing_dumps(spark, scratch + "/landing", [dt.date(2024, 3, 5)])
    got = one.collect()
    assert len(got) == 1 and got[0].product_id == "P|2" and got[0].sale_currency == " INR"
    assert got[0].sale_amount is None and got[0].vendor_id == ""
    assert read_landing_dumps(spark, scratch + "/landing").count() == 2


def test_daily_run_from_landing_dumps_equals_run_from_table(spark, scratch):
    d = tables_dir(SMALL)
    inputs = load_inputs(spark, d)
    day = dt.date(2024, 3, 4)
    from_table = Lake(spark, scratch + "/table")
    from_dumps = Lake(spark, scratch + "/dumps")
    from_dumps.land(inputs.drops)
    assert from_dumps.landed()
    a = run_daily(spark, inputs, from_table, day)
    b = run_daily(spark, inputs, from_dumps, day)
    assert Counter(map(tuple, from_dumps.read_clean(day).collect())) == Counter(
        map(tuple, from_table.read_clean(day).collect())
    )
    assert Counter(map(tuple, from_dumps.read_stage("final", [day]).collect())) == Counter(
        map(tuple, from_table.read_stage("final", [day]).collect())
    )
    del a, b
