"""The clean stage on the hand-made golden scenario and its edge cases."""

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from daybook.operators.clean import clean_day, release_report
from daybook.operators.copies import repeat_rows
from daybook.operators.pricing import convert_to_usd, price_sales
from daybook.operators.typed import type_hold, type_products, type_rates, type_sales
from daybook.schemas import HOLD_COLUMNS, PRODUCT_COLUMNS, RATE_COLUMNS, SALE_COLUMNS

HOLD_TEXT = [
    # invented rows: four held sales, three missing a quantity and one missing a vendor
    ("S003", "P1", None, "V1", "2020-06-01", None, "INR", "Quantity Sold Missing"),
    ("S008", "P3", None, "V3", "2020-06-02", None, "USD", "Quantity Sold Missing"),
    ("S010", "P4", "2.0", "NaN", "2020-06-02", None, "USD", "Vendor ID Missing"),
    ("S018", "P2", None, "V2", "2020-06-03", None, "INR", "Quantity Sold Missing"),
]
LANDING_TEXT = [
    ("S003", "P1", "4", "", "2020-06-01", "", "INR"),
    ("S010", "P4", "NA", "V4", "2020-06-02", "", "USD"),
    ("S032", "P2", "nan", "V2", "2020-06-05", "", "INR"),
    ("S033", "P3", "3", "V3", "2020-06-05", "999", "USD"),
]
PRODUCTS_TEXT = [
    ("P1", "Kettle", "1500", "INR", "2020-05-01"),
    ("P2", "Lamp", "800", "INR", "2020-05-01"),
    ("P3", "Cable", "12", "USD", "2020-05-01"),
    ("P4", "Router", "60.0", "USD", "2020-05-01"),
]
RATES_TEXT = [("Indian Rupee", "INR", "75.5", "2020-06-01"), ("US Dollar", "USD", "1", "2020-06-01")]


def frames(spark, landing=LANDING_TEXT, hold=HOLD_TEXT):
    text = ", ".join(f"{c} string" for c in SALE_COLUMNS)
    l = type_sales(spark.createDataFrame(landing, text))
    h = type_hold(spark.createDataFrame(hold, text + ", reason_invalid string"))
    return l, h


def test_golden_scenario(spark):
    landing, hold = frames(spark)
    res = clean_day(landing, hold)
    assert sorted(r.sale_id for r in res.released.collect()) == ["S003", "S010"]
    assert sorted(r.sale_id for r in res.carried.collect()) == ["S008", "S018"]
    new_hold = sorted((r.sale_id, r.reason_invalid) for r in res.new_hold.collect())
    assert new_hold == [
        ("S008", "Quantity Sold Missing"),
        ("S018", "Quantity Sold Missing"),
        ("S032", "Quantity Sold Missing"),
    ]
    valid = {r.sale_id: (r.quantity_sold, r.vendor_id) for r in res.valid.collect()}
    assert valid == {"S003": (4.0, "V1"), "S010": (2.0, "V4"), "S033": (3.0, "V3")}
    products = type_products(spark.createDataFrame(PRODUCTS_TEXT, ", ".join(f"{c} string" for c in PRODUCT_COLUMNS)))
    rates = type_rates(spark.createDataFrame(RATES_TEXT, ", ".join(f"{c} string" for c in RATE_COLUMNS)))
    final = convert_to_usd(price_sales(res.valid, products), rates)
    got = {r.sale_id: (r.sale_amount, r.exchange_rate, r.sale_amount_usd) for r in final.collect()}
    assert got == {"S003": (6000.0, 75.5, 79.47), "S010": (120.0, 1.0, 120.0), "S033": (36.0, 1.0, 36.0)}


def test_both_missing_gives_quantity_reason_and_zero_or_negative_pass(spark):
    landing, hold = frames(
        spark,
        landing=[("A", "P1", None, None, "2020-06-05", None, "USD"), ("B", "P1", "0", "VX9", None, None, "USD"),
                 ("C", "P1", "-2", "V1", None, None, "USD")],
        hold=[],
    )
    res = clean_day(landing, hold)
    assert [(r.sale_id, r.reason_invalid) for r in res.new_hold.collect()] == [("A", "Quantity Sold Missing")]
    assert sorted(r.sale_id for r in res.valid.collect()) == ["B", "C"]


def test_null_id_hold_row_stays_held_and_two_held_rows_double_the_sale(spark):
    hold = [
        (None, "P1", None, "V1", "2020-06-01", None, "USD", "Quantity Sold Missing"),
        ("D", "P1", None, "V1", "2020-06-01", None, "USD", "Quantity Sold Missing"),
        ("D", "P1", None, "V2", "2020-06-02", None, "USD", "Quantity Sold Missing"),
    ]
    landing = [("D", "P1", "5", None, "2020-06-05", None, "USD"), (None, "P1", "1", "V1", None, None, "USD")]
    l, h = frames(spark, landing=landing, hold=hold)
    res = clean_day(l, h)
    assert sorted(r.vendor_id for r in res.valid.where("sale_id = 'D'").collect()) == ["V1", "V2"]
    assert [r.sale_id for r in res.new_hold.collect()] == [None]
    assert res.valid.where("sale_id IS NULL").count() == 1


def test_repeated_rejects_are_held_once_and_repeated_valid_rows_stay(spark):
    landing = [("E", "P1", None, "V1", "2020-06-05", None, "USD")] * 2 + [("F", "P1", "1", "V1", None, None, "USD")] * 2
    l, h = frames(spark, landing=landing, hold=[])
    res = clean_day(l, h)
    assert res.new_hold.count() == 1
    assert res.valid.count() == 2


def test_repair_join_equals_pairing_lines_with_held_rows_for_a_hot_id(spark):
    rng = random.Random(8)
    pick = lambda n: "HOT" if rng.random() < 1 / 3 else rng.choice([None, *(f"S{k}" for k in range(n))])
    hold = [(pick(40), "P1", *rng.choice([(None, "V1"), (None, "V2"), ("2", None), (None, None)]), None, None, "USD", "x") for _ in range(150)]
    landing = [(pick(40), "P1", rng.choice([None, "4"]), rng.choice([None, "V9"]), None, None, rng.choice(["USD", "INR"])) for _ in range(200)]
    l, h = frames(spark, landing=landing, hold=hold)
    held = [(r.sale_id, r.quantity_sold, r.vendor_id) for r in h.collect()]
    expected = Counter()
    for r in l.collect():
        for _, quantity, vendor in [x for x in held if x[0] is not None and x[0] == r.sale_id] or [(None, None, None)]:
            row = r.asDict() | {"quantity_sold": quantity if r.quantity_sold is None else r.quantity_sold, "vendor_id": r.vendor_id or vendor}
            expected[tuple(row.values())] += 1
    assert Counter(map(tuple, clean_day(l, h).combined.collect())) == expected
    resent = {r[0] for r in landing}
    carried = Counter(r[0] for r in hold if r[0] is None or r[0] not in resent)
    assert Counter(r.sale_id for r in clean_day(l, h).carried.collect()) == carried


def test_rows_repeat_beyond_one_array(spark):
    rows = spark.createDataFrame([("a", 1), ("b", 10_000), ("c", 20_001)], "name string, n long")
    assert {r["name"]: r["count"] for r in repeat_rows(rows, F.col("n")).groupBy("name").count().collect()} == {"a": 1, "b": 10_000, "c": 20_001}


def test_empty_landing_carries_every_held_row(spark):
    l, h = frames(spark, landing=[])
    res = clean_day(l, h)
    assert res.new_hold.count() == len(HOLD_TEXT)
    assert res.valid.count() == 0


def test_release_report_counts_resent_lines(spark):
    l, h = frames(spark, landing=LANDING_TEXT + [LANDING_TEXT[0]])
    got = {r.sale_id: (r.outcome, r.n_resent_lines) for r in release_report(h, l).collect()}
    assert got == {"S003": ("released", 2), "S010": ("released", 1), "S008": ("carried", 0), "S018": ("carried", 0)}


def test_held_columns_are_typed(spark):
    _, h = frames(spark)
    assert h.columns == HOLD_COLUMNS
    r = h.where("sale_id = 'S010'").collect()[0]
    assert (r.quantity_sold, r.vendor_id, r.sale_date) == (2.0, None, dt.datetime(2020, 6, 2))
