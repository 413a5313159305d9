"""Row-by-row Python model of the date-by-date hold chain, used as the expected result."""
import datetime as dt
import re

import pandas as pd
TOK = {'', 'NaN', 'nan', '-NaN', '-nan', 'NA', 'N/A', 'n/a', '<NA>', 'NULL', 'null', 'None', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'}
NUM = re.compile(r'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
TS = re.compile(r'^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$')
def nm(x): return None if x is None or x in TOK else x
def num(x):
    x = nm(x)
    if x is None: return None
    s = x.strip()
    return float(s) if NUM.match(s) else None
def valid_ts(x):
    x = nm(x)
    if x is None or not TS.match(x): return None
    try:
        return dt.datetime.fromisoformat(x)
    except ValueError:
        return None
def typed(r):
    return (nm(r['sale_id']), nm(r['product_id']), num(r['quantity_sold']), nm(r['vendor_id']), valid_ts(r['sale_date']), num(r['sale_amount']), nm(r['sale_currency']))
def chain(d):
    drops = pd.read_parquet(f'{d}/sale_drops.parquet')
    held = pd.read_parquet(f'{d}/held_sales.parquet')
    hold = set()
    for _, r in held.iterrows():
        hold.add(typed(r) + (r['reason_invalid'],))
    by_date = {k: [typed(r) for _, r in g.iterrows()] for k, g in drops.groupby('drop_date')}
    valid_all = {}
    holds = {}
    for day in sorted(by_date):
        lines = by_date[day]
        hidx = {}
        for h in hold:
            if h[0] is not None: hidx.setdefault(h[0], []).append(h)
        ids = {l[0] for l in lines if l[0] is not None}
        valid, rej = [], set()
        for l in lines:
            ms = hidx.get(l[0], []) if l[0] is not None else []
            for h in (ms or [None]):
                q = l[2] if l[2] is not None else (h[2] if h else None)
                v = l[3] if l[3] is not None else (h[3] if h else None)
                row = (l[0], l[1], q, v, l[4], l[5], l[6])
                if q is not None and v is not None: valid.append(row)
                else: rej.add(row + ('Quantity Sold Missing' if q is None else 'Vendor ID Missing',))
        carried = {h for h in hold if h[0] is None or h[0] not in ids}
        hold = rej | carried
        valid_all[day] = valid; holds[day] = hold
    return valid_all, holds
