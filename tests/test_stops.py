"""A stopped rewrite never passes for a finished one, and reports and reads stand odd values."""

import datetime as dt

import pytest
from daybook.operators.reports import revenue_by_product
from daybook.schemas import FINAL_SCHEMA
from daybook.sources import fs
from daybook.sources.lake import Lake
from daybook.sources.warehouse import day_predicates

DAY, NEXT = dt.date(2024, 3, 4), dt.date(2024, 3, 5)


def held_rows(spark):
    columns = "status string, sale_id string, product_id string, quantity_sold double, vendor_id string, sale_date timestamp_ntz, sale_amount double, sale_currency string, reason_invalid string"
    return spark.createDataFrame([("held", "S1", "P1", None, "V1", None, None, "USD", "Quantity Sold Missing")], columns)


def test_stopped_rewrite_of_the_hold_set_is_noticed(spark, scratch, monkeypatch):
    lake = Lake(spark, scratch)
    lake.write_clean(DAY, held_rows(spark))
    assert lake.read_hold_before(NEXT).count() == 1

    def stop(*args, **kwargs):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(lake, "_write", stop)
        with pytest.raises(KeyboardInterrupt):
            lake.write_clean(DAY, held_rows(spark))
    assert not lake.is_done("clean", DAY) and lake.done_days("clean") == []
    with pytest.raises(RuntimeError, match="run that date again"):
        lake.read_hold_before(NEXT)
    lake.write_clean(DAY, held_rows(spark))
    assert [r.sale_id for r in lake.read_hold_before(NEXT).collect()] == ["S1"]


def test_missing_output_of_a_finished_date_is_an_error(spark, scratch):
    lake = Lake(spark, scratch)
    lake.mark_done("clean", [DAY])
    with pytest.raises(RuntimeError, match="missing"):
        lake.read_hold(DAY)


def test_replaced_text_file_is_whole(spark, scratch):
    for text in ("first", "second"):
        fs.write_text(spark, f"{scratch}/pointer", text)
        assert fs.read_text(spark, f"{scratch}/pointer") == text
    assert [n for n in fs.list_names(spark, scratch) if not n.startswith(".")] == ["pointer"]


def test_one_huge_amount_does_not_stop_a_report(spark):
    rows = spark.createDataFrame([("P1", 1.0, 1e37), ("P1", 1.0, 0.1), ("P2", 1.0, 0.1), ("P2", 1.0, 0.2), ("P3", 1.0, None)], "product_id string, quantity_sold double, sale_amount_usd double")
    assert {r.product_id: r.total_usd for r in revenue_by_product(rows).collect()} == {"P1": 1e37, "P2": 0.3, "P3": None}


def test_day_predicates_cover_every_row_once():
    assert day_predicates([NEXT, None, DAY]) == [
        "sale_date >= '2024-03-04' AND sale_date < '2024-03-05'",
        "sale_date >= '2024-03-05' AND sale_date < '2024-03-06'",
        "sale_date IS NULL",
    ]
    assert "sale_date" in FINAL_SCHEMA.fieldNames()
