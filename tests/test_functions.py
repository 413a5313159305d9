"""Column functions: missing tokens, strict parsing, money arithmetic."""

import datetime as dt

from pyspark.sql import functions as F

from daybook.functions import (
    is_missing_token,
    normalize_missing,
    null_if_missing,
    parse_decimal,
    parse_sale_timestamp,
    parse_whole_int,
    usd_amount,
)
from daybook.schemas import MISSING_TOKENS


def test_every_token_is_missing_and_near_misses_are_not(spark):
    near = [" NaN", "NAN", "nan ", "N / A", "0", "none", "-"]
    df = spark.createDataFrame([(t,) for t in MISSING_TOKENS] + [(t,) for t in near] + [(None,)], "c string")
    got = {r.c: (r.m, r.n) for r in df.select("c", is_missing_token("c").alias("m"), null_if_missing("c").alias("n")).collect()}
    for t in MISSING_TOKENS:
        assert got[t] == (True, None)
    for t in near:
        assert got[t] == (False, t)
    assert got[None] == (True, None)


def test_token_test_on_computed_column_matches_named_column(spark):
    df = spark.createDataFrame([("NaN",), ("x",), ("",)], "c string")
    rows = df.select(is_missing_token(F.col("c")).alias("a"), is_missing_token("c").alias("b")).collect()
    assert all(r.a == r.b for r in rows)


def test_normalize_missing_keeps_other_columns(spark):
    df = spark.createDataFrame([(1, "NA", "keep")], "k int, a string, b string")
    assert normalize_missing(df, ["a"]).collect()[0].asDict() == {"k": 1, "a": None, "b": "keep"}


def test_parse_decimal_is_strict(spark):
    cases = {
        "4": 4.0, "4.0": 4.0, " 4 ": 4.0, "-3": -3.0, "0": 0.0, ".5": 0.5, "1e3": 1000.0,
        "2 pcs": None, "1,5": None, "two": None, "--": None, "3x": None,
        "Infinity": None, "1.5d": None, "0x1p3": None, "": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.v for r in df.select("s", parse_decimal("s").alias("v")).collect()}
    assert got == cases


def test_parse_whole_int(spark):
    cases = {"1500": 1500, "1500.0": 1500, " 7 ": 7, "12.5": None, "abc": None, None: None, "3000000000": None}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.v for r in df.select("s", parse_whole_int("s").alias("v")).collect()}
    assert got == cases


def test_parse_sale_timestamp(spark):
    cases = {
        "2024-03-01": dt.datetime(2024, 3, 1),
        "2024-03-01 04:54:22": dt.datetime(2024, 3, 1, 4, 54, 22),
        "2024-02-29": dt.datetime(2024, 2, 29),
        "2024-02-30": None,
        "2023-02-29": None,
        "03/05/2024": None,
        "20240311": None,
        "03-2024": None,
        "yesterday": None,
        "2024-03-01 25:00:00": None,
        "2024-03-01T04:54:22": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.v for r in df.select("s", parse_sale_timestamp("s").alias("v")).collect()}
    assert got == cases


def test_usd_amount_rounds_half_away_from_zero_and_nulls_unusable_rates(spark):
    rows = [(1.005, 1.0), (-0.125, 1.0), (450.0, 83.12), (10.0, 0.0), (10.0, None), (None, 2.0)]
    df = spark.createDataFrame(rows, "a double, r double")
    got = [r.u for r in df.select(usd_amount(F.col("a"), F.col("r")).alias("u")).collect()]
    assert got == [1.01, -0.13, 5.41, None, None, None]
