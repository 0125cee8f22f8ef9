import datetime as dt
from decimal import Decimal

from rivulet.plans import sales

def _ticks(spark, rows):
    return spark.createDataFrame(rows, "sale_id bigint, category string, price double, sold_at timestamp")


def test_top_three_is_true_top_k(spark):
    t0 = dt.datetime(2026, 11, 10, 1, 0, 0)
    rows = [(i, "c", float(v), t0 + dt.timedelta(seconds=i)) for i, v in enumerate([10, 20, 30, 40, 50])]
    out = sales.top_sales_with_total(_ticks(spark, rows)).orderBy("rank").collect()
    assert [r.price for r in out] == [50.0, 40.0, 30.0]
    assert {r.category_total for r in out} == {Decimal("150.00")}


def test_local_day_boundary(spark):
    rows = [
        (1, "a", 1.0, dt.datetime(2026, 11, 10, 15, 59, 59)),
        (2, "a", 2.0, dt.datetime(2026, 11, 10, 16, 0, 0)),
    ]
    out = sales.local_day_totals(_ticks(spark, rows)).orderBy("day").collect()
    assert [r.day for r in out] == [dt.date(2026, 11, 10), dt.date(2026, 11, 11)]


def test_board_dedupes_sales_and_skips_nulls(spark):
    t = dt.datetime(2026, 11, 10, 2, 0, 0)
    rows = [
        (1, "a", 5.0, t),
        (1, "a", 5.0, t),
        (2, None, 9.0, t),
        (3, "b", None, t),
        (4, "b", 1.25, t),
        (5, "C", 7.0, t),
        (6, "c", 0.5, t),
        (7, "d", -2.0, t),
    ]
    out = sales.sales_board(_ticks(spark, rows)).orderBy("rank").collect()
    assert [(r.category, r.category_total) for r in out] == [
        ("C", Decimal("7.00")),
        ("a", Decimal("5.00")),
        ("b", Decimal("1.25")),
    ]
    assert {r.day_total for r in out} == {Decimal("11.75")}
