"""Expiry of held sales, the warehouse's change feed and suggested ids, on small rows made up here."""

import datetime as dt
import random
from collections import Counter

import pytest

from daybook.operators.suggestions import nearest_ids
from daybook.plans.backfill import hold_after

QUANTITY, VENDOR = "Quantity Sold Missing", "Vendor ID Missing"


def expiring_chain(lines, hold, cutoffs, default=30):
    """Row-by-row model: the hold set after the last date and what each date archives."""
    archive = []
    for day in sorted(lines):
        sent = {r[0] for r in lines[day]} - {None}
        held = set()
        for r in lines[day]:
            for h in [h for h in hold if h[0] is not None and h[0] == r[0]] or [(None,) * 8]:
                quantity, vendor = h[2] if r[2] is None else r[2], h[3] if r[3] is None else r[3]
                if quantity is None or vendor is None:
                    held.add((*r[:2], quantity, vendor, *r[4:], QUANTITY if quantity is None else VENDOR))
        carried = {h for h in hold if h[0] not in sent}
        old = {h for h in carried if h[4] and (day - h[4].date()).days > cutoffs.get(h[7], default)}
        archive += [("expired", *h, day) for h in old]
        hold = held | (carried - old)
    return Counter([("held", *h, None) for h in hold] + archive)


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("limit", [1, 2])
def test_nearest_ids_equal_brute_force(spark, limit):
    rng = random.Random(limit)

    def edited(text):
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(text) + 1)
            text = text[:at] + rng.choice(["", "a", "é", "😀", " "]) + text[at + rng.randrange(2) :]
        return text

    listed = ["", "a", "😀b"] + ["".join(rng.choices("abA😀", k=rng.choice([2, 4, 8, 22, 23, 24, 25, 26, 27, 40]))) for _ in range(80)]
    ids = sorted({edited(rng.choice(listed)) for _ in range(250)} - set(listed)) + ["x" * 5000]
    wrong = spark.createDataFrame([(i, 1) for i in ids] + [(None, 2)], "product_id string, n_rows long")
    found = nearest_ids(wrong, spark.createDataFrame([(i,) for i in [*listed, *listed, None]], "product_id string"), limit)
    expected = {(None, 2, None, 0, None)}
    for i in ids:
        near = {t: distance(i, t) for t in set(listed) if abs(len(t) - len(i)) <= limit}
        least = min(near.values(), default=limit + 1)
        best = [t for t, d in near.items() if d == least <= limit]
        expected.add((i, 1, least if best else None, len(best), best[0] if len(best) == 1 else None))
    got = found.collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)
    assert any(len(i or "") > 26 and s for i, _, _, _, s in expected)
