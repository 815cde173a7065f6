"""Stock, sales and names worked out by hand or planted. All rows are made up."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfwise.plans.toy_chain import arranged, balance, relisted, stock_money, survival, unusual
from shelfwise.sources.tables import RAW_SCHEMAS

START = dt.date(2022, 1, 1)


def day(n: int) -> dt.date:
    return START + dt.timedelta(days=n)


def _table(spark, name, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS[name])


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_balance_and_restocking(spark):
    counts = _table(spark, "stock_counts", [(1, 7, day(0), 5), (1, 7, day(0), 4), (1, 7, day(9), 6), (1, 7, day(9), None), (1, 8, day(0), None)])
    sales = _table(spark, "toy_sales", [
        (1, day(-3), 1, 7, 9), (2, day(2), 1, 7, 5), (2, day(2), 1, 7, 5), (3, day(12), 1, 7, 6), (4, day(12), 1, 7, None), (5, day(1), 2, 7, 1),
    ])
    deliveries = _table(spark, "stock_deliveries", [(1, day(6), 1, 7, 3), (1, day(6), 1, 7, 2)])
    found = balance.running_stock_balance(counts, deliveries, sales)
    assert [tuple(r) for r in found.orderBy("stock_date").collect()] == [
        (1, 7, day(0), 0, 0, 5, 5, None), (1, 7, day(2), 0, 5, None, 0, None), (1, 7, day(6), 3, 0, None, 3, None),
        (1, 7, day(9), 0, 0, 6, 6, -3), (1, 7, day(12), 0, 6, None, 0, None),
    ]
    products = _table(spark, "toy_products", [(7, "Kite", None, None, None)])
    assert _rows(balance.restocking_times(found, products)) == [(7, "Kite", 2, 1, 4.0, 4)]


def test_survival_recovers_a_cut_off_distribution(spark):
    rng = random.Random(6)
    rows = []
    for store in range(1_500):
        at = rng.randrange(30)
        while at < 60:
            rows.append(("Mall", str(store), "Kite", day(at)))
            at += rng.randint(1, 40)
    outs = spark.createDataFrame(rows, "store_location string, store_city string, product_name string, sale_date date")
    found = {r.days: r.survival for r in survival.survival_from(outs, day(59)).collect()}
    # Gaps are equally likely from 1 to 40 days, but histories end after 60.
    for days in (5, 10, 20, 30):
        assert found[days] == pytest.approx(1 - days / 40, abs=0.04)
    closed_only = sorted((b[3] - a[3]).days for a, b in zip(rows, rows[1:]) if a[1] == b[1])
    assert sum(g > 20 for g in closed_only) / len(closed_only) < 0.42


def test_unusual_days_are_the_planted_ones(spark):
    rng = random.Random(7)
    rows = []
    for n in range(300):
        usual = 100 + 60 * (day(n).weekday() >= 5) + n // 3
        units = {120: 900, 200: 0}.get(n, usual + rng.randrange(-6, 7))
        if units:
            rows.append((n, day(n), 1, 1, units))
    products = _table(spark, "toy_products", [(1, "Kite", "Toys", None, None)])
    found = unusual.unusual_sales_days(_table(spark, "toy_sales", rows), products).collect()
    assert {(r.sale_date, r.units) for r in found} == {(day(120), 900), (day(200), 0)}


def test_transfers_follow_both_lines(spark):
    stores = _table(spark, "toy_stores", [(i, "S", "Alba" if i < 9 else "Bel", None, None) for i in range(1, 10)])
    stock = _table(spark, "stock_levels", [(1, 7, 4), (2, 7, 3), (3, 7, 0), (4, 7, 0), (5, 7, None), (6, 7, 9), (9, 7, 50), (8, 7, 0)])
    sales = _table(spark, "toy_sales", [(1, day(100), 3, 7, 5), (2, day(100), 4, 7, 9), (3, day(10), 8, 7, 5), (4, day(100), 6, 7, 1)])
    plan = stock_money.stock_transfer_plan(stock, sales, stores)
    assert _rows(plan) == [("Alba", 7, 1, 3, 4), ("Alba", 7, 2, 3, 1), ("Alba", 7, 2, 4, 2)]


def test_money_in_stock(spark):
    stores = _table(spark, "toy_stores", [(1, "One", "Alba", None, None)])
    stock = _table(spark, "stock_levels", [(1, 1, 10), (1, 1, 10), (1, 2, 4), (1, 3, 9), (2, 3, None)])
    products = _table(spark, "toy_products", [(1, "A", None, "$2.00", "$5.00"), (2, "B", None, "$1.50", None), (3, "C", None, "N/A", "$9.00")])
    sales = _table(spark, "toy_sales", [(1, day(0), 1, 1, 3), (2, day(9), 1, 1, 2), (3, day(9), 1, 3, 2)])
    assert _rows(stock_money.store_stock_money(stock, sales, products, stores)) == [
        (1, "One", "Alba", Decimal("26.00"), Decimal("6.00"), 1.0, 26.0), (2, None, None, Decimal("0.00"), Decimal("0.00"), 0.0, None),
    ]
    empty = _table(spark, "stock_levels", [(1, 1, 0), (1, 3, 0), (1, 2, 0)])
    assert _rows(stock_money.lost_sales_estimate(empty, sales, products)) == [(1, 1, 5, 0.5, 1.5), (1, 3, 2, 0.2, None)]


def test_similar_names_meet(spark):
    names = ["Mega  Marbles", "mega marbles", "Mega Marble", "Marbles", "Yo", "yo ", "Yo!", "Kite"]
    products = _table(spark, "toy_products", [(i, n, None, None, None) for i, n in enumerate(names)])
    found = {(r.product_id, r.other_product_id): round(r.similarity, 3) for r in relisted.relisted_products(products).collect()}
    assert found == {(0, 1): 1.0, (0, 2): 0.9, (1, 2): 0.9, (4, 5): 1.0}


def test_stored_tables_join_without_a_shuffle(spark, scratch):
    stock = _table(spark, "stock_levels", [(i % 50, i % 7, i) for i in range(900)])
    sales = _table(spark, "toy_sales", [(i, day(0), i % 40, i % 9, 1) for i in range(700)])
    for _ in range(2):
        counts = _rows(arranged.store_stock_and_sales(stock, sales, scratch, buckets=4))
        assert counts == [("stock_levels", 900, 350), ("toy_sales", 700, 360)]
    one, other = arranged.open_stock_and_sales(spark, scratch)
    assert one.exceptAll(stock).count() == 0 and other.count() == 700
    joined = one.hint("merge").join(other, ["store_id", "product_id"]).groupBy("store_id", "product_id").agg(F.sum("units"))
    assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
