"""Hold-chain reports checked against the row-by-row model of the chain."""

import datetime as dt
from collections import Counter

import pytest

from brute_chain import chain, typed
from conftest import tables_dir
from daybook.plans import reports

SMALL = "sf0.001"
LAST = dt.date(2024, 3, 31)


@pytest.fixture(scope="module")
def model():
    import pandas as pd

    d = tables_dir(SMALL)
    valid_all, holds = chain(d)
    seed = {typed(r) + (r["reason_invalid"],) for _, r in pd.read_parquet(f"{d}/held_sales.parquet").iterrows()}
    holds = dict(holds)
    holds[dt.date(2024, 3, 3)] = seed
    return valid_all, holds


def test_hold_reason_daily(spark, model):
    _, holds = model
    expected = Counter()
    for day, rows in holds.items():
        if day >= dt.date(2024, 3, 4):
            for r in rows:
                expected[(day, r[7])] += 1
    got = {(r.run_date, r.reason_invalid): r.n_rows for r in reports.hold_reason_daily(spark, tables_dir(SMALL)).collect()}
    assert got == dict(expected)


def test_hold_snapshot_diff(spark, model):
    _, holds = model
    ids = {d: {r[0] for r in rows if r[0] is not None} for d, rows in holds.items()}
    expected = {}
    for d in sorted(ids):
        prev = d - dt.timedelta(days=1)
        if prev in ids:
            expected[d] = (len(ids[d] - ids[prev]), len(ids[prev] - ids[d]), len(ids[d] & ids[prev]))
    got = {r.run_date: (r.n_entered, r.n_left, r.n_stayed) for r in reports.hold_snapshot_diff(spark, tables_dir(SMALL)).collect()}
    assert got == expected


def test_release_latency(spark, model):
    valid_all, holds = model
    held_on = {}
    for d, rows in holds.items():
        for r in rows:
            if r[0] is not None:
                held_on.setdefault(r[0], set()).add(d)
    expected = {}
    for v in sorted(valid_all):
        for row in valid_all[v]:
            sid = row[0]
            if sid is None or sid in expected:
                continue
            before = [h for h in held_on.get(sid, ()) if h < v]
            if before:
                first = min(before)
                expected[sid] = (first, v, (v - first).days)
    got = {r.sale_id: (r.first_held_date, r.released_date, r.latency_days)
           for r in reports.release_latency(spark, tables_dir(SMALL)).collect()}
    assert got == expected


def test_hold_aging(spark, model):
    _, holds = model
    expected = Counter(
        (r[0], r[7], r[4], (LAST - r[4].date()).days if r[4] is not None else None) for r in holds[LAST]
    )
    got = Counter(tuple(r) for r in reports.hold_aging(spark, tables_dir(SMALL)).collect())
    assert got == expected
