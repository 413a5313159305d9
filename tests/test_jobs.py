"""The daily jobs: their views and outputs, and reports that leave the warehouse alone."""

import datetime as dt
from collections import Counter

import duckdb
from brute_chain import chain
from conftest import tables_dir
from daybook.plans import reports, runs
from daybook.sources.delimited import restore_line_breaks, spell_line_breaks, text_reader, write_csv
from daybook.sources.tables import load_inputs

SMALL = "sf0.001"


def rows(df):
    return Counter(map(tuple, df.collect()))


def test_job_result_outlives_other_runs_and_reports_do_not_publish(spark):
    d = tables_dir(SMALL)
    result = runs.job_daily(spark, d)
    before = rows(result)
    warehouse = runs._job_warehouse(spark, load_inputs(spark, d))
    published = warehouse.read().count()
    enriched = reports.vendor_enriched_sales(spark, d)
    assert rows(enriched.select(*result.columns)) == before
    assert rows(runs.final_csv_roundtrip(spark, d)) == before
    assert warehouse.read().count() == published
    runs.job_daily(spark, d)
    assert rows(result) == before


def test_each_stage_of_the_daily_job_is_a_view(spark):
    d = tables_dir(SMALL)
    final = runs.job_daily(spark, d)
    counts = {r.stage: r.n_rows for r in spark.table("daily_stage_counts").collect()}
    assert len(counts) == 10 and counts["final"] == final.count()
    for stage, n in counts.items():
        assert spark.sql(f"SELECT count(*) FROM daily_{stage}").first()[0] == n, stage
    assert spark.table("daily_vendors").count() == load_inputs(spark, d).vendors.count()


def test_later_run_date_starts_from_the_hold_set_of_the_day_before(spark):
    d = tables_dir(SMALL)
    day = dt.date(2024, 3, 6)
    runs.job_daily(spark, d, day)
    valid, _ = chain(d)
    assert rows(spark.table("daily_valid")) == Counter(valid[day])


def test_appending_twice_keeps_the_published_rows_and_both_copies(spark):
    d = tables_dir(SMALL)
    inputs = load_inputs(spark, d)
    day = rows(runs.first_final_rows(spark, inputs))
    published = rows(runs.read_warehouse(spark, d))
    assert rows(runs.publish_warehouse_append(spark, d)) == published + day + day


def test_approximate_sales_per_vendor_are_near_the_exact_counts(spark):
    d = tables_dir(SMALL)
    got = {r[0]: r[1] for r in reports.approx_distinct_sales_per_vendor(spark, d).collect()}
    raw = duckdb.sql(f"SELECT vendor_id, count(DISTINCT sale_id) FROM '{d}/sale_drops.parquet' GROUP BY 1").fetchall()
    exact = {vendor: n for vendor, n in raw if vendor in got}
    assert got.keys() == exact.keys()
    # missing spellings of sale ids make the raw count larger by a few at most
    assert all(abs(got[v] - exact[v]) <= 3 + 0.1 * exact[v] for v in got)


def test_line_breaks_and_backslashes_survive_text_files(spark, scratch):
    # invented cells with every mix of breaks, backslashes and the letters that spell them
    cells = ["a\nb", "a\r\nb", "\\n", "\\\n", "\n\\", "\\\\n\n", "\\", "", None, "r\\r\r", "plain"]
    df = spark.createDataFrame([(str(k), c) for k, c in enumerate(cells)], "k string, cell string")
    write_csv(spell_line_breaks(df), scratch + "/cells")
    assert rows(restore_line_breaks(text_reader(spark, ["k", "cell"]).csv(scratch + "/cells"))) == rows(df)


def test_span_in_the_shared_lake_matches_row_model(spark):
    d = tables_dir(SMALL)
    inputs = load_inputs(spark, d)
    valid, holds = chain(d)
    assert rows(runs.hold_across_days(spark, d)) == Counter(holds[max(holds)])
    expected = Counter((day,) + row for day, found in valid.items() for row in found)
    assert rows(runs.valid_rows_all_dates(spark, inputs)) == expected
    # a rerun of one date leaves the same final rows
    final = rows(runs.final_rows(spark, inputs))
    day = dt.date(2024, 3, 10)
    again = rows(runs.rerun_run_date(spark, d, day))
    assert again == Counter({row[1:]: n for row, n in final.items() if row[0] == day})
    assert rows(runs.final_rows(spark, inputs)) == final
