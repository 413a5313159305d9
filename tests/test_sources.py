"""Dimension files and the lake's text round trips."""

import datetime as dt
from daybook.operators.typed import type_products, type_rates, type_vendors
from daybook.sources.dimensions import read_product_list, read_rate_list, read_vendor_dump


def test_headerless_vendor_dump_keeps_zip_text(spark, scratch):
    path = scratch + "/vendor_dump.dat"
    with open(path, "w") as f:
        # invented vendors
        f.write("V1|North Supply|1 Main St|Springfield|NY|USA|00501|2020-05-01\n")
        f.write("V2|South Supply|2 Hill Rd|Pune|MH|India|411001|2020-05-01\n")
    rows = type_vendors(read_vendor_dump(spark, path)).orderBy("vendor_id").collect()
    assert [r.vendor_add_zip for r in rows] == ["00501", "411001"]
    assert len(rows) == 2


def test_product_list_and_rates_with_header(spark, scratch):
    p = scratch + "/products.dat"
    with open(p, "w") as f:
        f.write("Product_ID|Product_Name|Product_Price|Product_Price_Currency|Product_updated_date\n")
        f.write("P1| Kettle, \"big\" |1500.0|INR|2020-05-01\n")
        f.write("P2|Lamp|12.5|INR|2020-05-01\n")
    prods = {r.product_id: r for r in type_products(read_product_list(spark, p)).collect()}
    assert prods["P1"].product_price == 1500 and prods["P2"].product_price is None
    assert prods["P1"].product_name == ' Kettle, "big" '
    r = scratch + "/rates.dat"
    with open(r, "w") as f:
        f.write("Currency|Currency_Code|Exchange_Rate|Currency_Updated_Date\n")
        f.write("Swiss Franc|CHF| 0.8839 |2024-03-01\nSouth Korean Won|KRW|n/a|2024-03-01\n")
    rates = {x.currency_code: x.exchange_rate for x in type_rates(read_rate_list(spark, r)).collect()}
    assert rates == {"CHF": 0.8839, "KRW": None}


def test_delivered_files_keep_every_character(spark, scratch):
    import datetime as dt
    import random
    from collections import Counter

    from daybook.schemas import HOLD_COLUMNS, PRODUCT_COLUMNS, RATE_COLUMNS, SALE_COLUMNS, VENDOR_COLUMNS, text_schema
    from daybook.sources import delimited
    from daybook.sources.delivery import deliver, read_delivery
    from daybook.sources.tables import SalesInputs

    # Odd cells made up here: line breaks, quotes, delimiters, outer spaces, letters of several scripts.
    rng = random.Random(4)
    parts = ["\n", "\r", "\r\n", '"', "|", ",", " ", "\\", "a", "é", "日本", "\t", "00501", "#", "'"]

    def table(columns, n):
        cells = [tuple(rng.choice([None, "", "x", "".join(rng.choices(parts, k=rng.randint(1, 5)))]) for _ in columns) for _ in range(n)]
        return spark.createDataFrame(cells, text_schema(columns))

    drops = table(SALE_COLUMNS, 300).selectExpr("date_add(date'2024-03-04', pmod(hash(*), 3)) AS drop_date", "*")
    held, products, vendors, rates = (table(c, 200) for c in (HOLD_COLUMNS, PRODUCT_COLUMNS, VENDOR_COLUMNS, RATE_COLUMNS))
    tables = SalesInputs(drops, held, products, vendors, rates, None)
    delimited.LINES_PER_FILE = 40
    try:
        deliver(spark, tables, scratch)
    finally:
        delimited.LINES_PER_FILE = 250_000
    back = read_delivery(spark, scratch, tables)
    for name in ("drops", "held", "products", "vendors", "rates"):
        sent, read = (Counter(map(tuple, getattr(t, name).collect())) for t in (tables, back))
        assert sent == read, name
    assert len(back.products.inputFiles()) >= 5
    day = dt.date(2024, 3, 5)
    assert read_delivery(spark, scratch, tables, [day]).drops.count() == drops.where(f"drop_date = '{day}'").count()
