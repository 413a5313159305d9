"""Loss and pricing-check reports, checked against their SQL over the same valid and priced rows."""

from pathlib import Path

import duckdb
import pytest

from conftest import tables_dir
from oracle import TABLES, canonical
from daybook.operators import losses
from daybook.operators.typed import type_products, type_rates
from daybook.plans import runs
from daybook.sources.tables import load_inputs

SQL_DIR = Path(losses.__file__).parent
SMALL = "sf0.001"


@pytest.fixture(scope="module")
def frames(spark):
    inputs = load_inputs(spark, tables_dir(SMALL))
    valid = runs.valid_rows_all_dates(spark, inputs).cache()
    priced = runs.priced_rows_all_dates(spark, inputs).cache()
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{Path(tables_dir(SMALL)) / (t + '.parquet')}')")
    vp, pp = valid.toPandas(), priced.toPandas()
    con.register("valid_pdf", vp)
    con.register("priced_pdf", pp)
    con.execute("CREATE TABLE valid AS SELECT * FROM valid_pdf")
    con.execute("CREATE TABLE priced AS SELECT * FROM priced_pdf")
    return inputs, valid, priced, con


def check(df, con, name):
    cur = con.execute((SQL_DIR / f"{name}.sql").read_text())
    assert [c.lower() for c in df.columns] == [d[0].lower() for d in cur.description]
    assert canonical([tuple(r) for r in df.collect()]) == canonical(cur.fetchall())


def test_unknown_vendors(frames):
    inputs, valid, _, con = frames
    check(losses.unknown_vendors(valid, inputs.vendors), con, "unknown_vendors")


def test_unpriced(frames):
    inputs, valid, _, con = frames
    check(losses.unpriced(valid, inputs.products), con, "unpriced")


def test_unconverted(frames):
    inputs, _, priced, con = frames
    check(losses.unconverted(priced, type_rates(inputs.rates)), con, "unconverted")


def test_price_currency_mismatch(frames):
    inputs, valid, _, con = frames
    check(losses.price_currency_mismatch(valid, type_products(inputs.products)), con, "price_currency_mismatch")


def test_amount_drift(frames):
    inputs, valid, _, con = frames
    check(losses.amount_drift(valid, type_products(inputs.products)), con, "amount_drift")


def test_approximate_distinct_counts_within_five_percent(spark):
    from daybook.plans import reports

    d = tables_dir(SMALL)
    exact = {r.drop_date: r for r in reports.daily_distinct_counts(spark, d).collect()}
    for r in reports.approx_distinct_products_daily(spark, d).collect():
        e = exact[r.drop_date]
        assert r.n_lines == e.n_lines
        for c in ("n_products", "n_vendors", "n_sale_ids"):
            assert abs(getattr(r, c) - getattr(e, c)) <= 0.05 * getattr(e, c)


def test_heavy_hitters_bounds(spark):
    from daybook.plans import reports

    d = tables_dir(SMALL)
    drops = load_inputs(spark, d).drops
    total = drops.count()
    exact = {r.product_id: r.n for r in drops.groupBy("product_id").agg({"*": "count"}).toDF("product_id", "n").collect()}
    got = {r.product_id: r.est_lines for r in reports.approx_top_products(spark, d).collect()}
    for pid, n in exact.items():
        if pid is not None and n >= 0.01 * total and pid not in ("NaN", "nan", "NA", "", "N/A", "NULL", "null", "None"):
            assert pid in got
    for pid, est in got.items():
        assert exact[pid] >= 0.005 * total
        assert abs(est - exact[pid]) <= 0.001 * total
