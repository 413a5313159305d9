"""Reports over all stages of the span, each against a row-by-row model of the chain."""

import datetime as dt
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest

from brute_chain import chain, nm, num, typed
from conftest import tables_dir
from daybook.plans import runs

SMALL = "sf0.001"
SEED, LAST = dt.date(2024, 3, 3), dt.date(2024, 3, 31)


def records(name):
    df = pd.read_parquet(f"{tables_dir(SMALL)}/{name}.parquet")
    return df.astype(object).where(df.notna(), None).to_dict("records")


def usd(amount, rate):
    if amount is None or not rate:
        return None
    return float(Decimal(repr(amount / rate)).quantize(Decimal("0.01"), ROUND_HALF_UP))


def iso(text):
    try:
        return dt.date.fromisoformat(text) if text and re.fullmatch(r"\d{4}-\d\d-\d\d", text) else None
    except ValueError:
        return None


def whole(text):
    value = num(text)
    return int(value) if value is not None and value == int(value) else None


class Model:
    """All stages of the span, row by row."""

    def __init__(self):
        self.valid, self.holds = chain(tables_dir(SMALL))
        self.holds[SEED] = [typed(r) + (r["reason_invalid"],) for r in records("held_sales")]
        self.lines = defaultdict(list)
        for r in records("sale_drops"):
            self.lines[r["drop_date"]].append(typed(r))
        self.days = sorted(self.lines)
        self.products, self.rates = records("product_list"), records("usd_rates")
        by_id, by_code = defaultdict(list), defaultdict(list)
        for p in self.products:
            by_id[p["product_id"]].append((p["product_name"], whole(p["product_price"])))
        for r in self.rates:
            by_code[r["currency_code"]].append(num(r["exchange_rate"]))
        self.priced, self.final = defaultdict(list), defaultdict(list)
        for day, rows in self.valid.items():
            for r in rows:
                for name, price in by_id.get(r[1], []):
                    priced = (*r[:5], None if price is None else price * r[2], r[6], name, price)
                    self.priced[day].append(priced)
                    self.final[day] += [(*priced, rate, usd(priced[5], rate)) for rate in by_code.get(r[6], [])]


@pytest.fixture(scope="module")
def model():
    return Model()


def got(df):
    return Counter(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect())


def want(rows):
    return Counter(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows)


def versions(rows, key, date, value):
    """(key, from, to, value) of all distinct dated rows."""
    found = defaultdict(set)
    for r in rows:
        if iso(r[date]):
            found[r[key]].add((iso(r[date]), value(r)))
    for k, dated in found.items():
        starts = sorted({d for d, _ in dated})
        for d, v in dated:
            later = [s for s in starts if s > d]
            yield k, d, later[0] if later else dt.date.max, v


def within(periods, key, moment):
    return [(start, v) for start, end, v in periods[key] if moment and start <= moment.date() < end]


def by_key(rows):
    out = defaultdict(list)
    for k, *rest in rows:
        out[k].append(tuple(rest))
    return out


def test_reference_lists(spark):
    def date(text):
        return iso(nm(text))

    expected = [("products", nm(r["product_id"]), nm(r["product_name"]), None, whole(r["product_price"]), date(r["product_updated_date"])) for r in records("product_list")]
    expected += [("vendors", nm(r["vendor_id"]), nm(r["vendor_name"]), nm(r["vendor_add_zip"]), None, date(r["vendor_updated_date"])) for r in records("vendor_dump")]
    expected += [("rates", nm(r["currency_code"]), nm(r["currency"]), None, num(r["exchange_rate"]), date(r["currency_updated_date"])) for r in records("usd_rates")]
    assert got(runs.load_reference_lists(spark, tables_dir(SMALL))) == want(expected)
    assert spark.sql("SELECT count(*) FROM reference_vendors").first()[0] == len(records("vendor_dump"))
