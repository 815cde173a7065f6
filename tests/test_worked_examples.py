"""Small invented inputs with results worked out by hand.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfwise.plans.invoices import cleaning, customers, ranking, summaries
from shelfwise.plans.meals import conversion
from shelfwise.plans.toy_chain import sales as sales_plans
from shelfwise.plans.toy_chain import stock
from shelfwise.sources.tables import RAW_SCHEMAS

D = dt.date


@pytest.fixture(scope="module")
def chain(spark):
    products = spark.createDataFrame(
        [(1, "Kite", "Toys", "$4.00 ", "$10.00 "), (2, "Yoyo", "Toys", "$1.00", "$3.00 ")],
        RAW_SCHEMAS["toy_products"],
    )
    stores = spark.createDataFrame(
        [(1, "Store One", "Alba", "Downtown", D(2000, 1, 1))], RAW_SCHEMAS["toy_stores"]
    )
    stock_rows = spark.createDataFrame([(1, 1, 2), (1, 2, 5)], RAW_SCHEMAS["stock_levels"])
    sales_days = [
        (D(2018, 1, 1), [2]), (D(2018, 1, 4), [1, 3]), (D(2018, 1, 5), [1, 1]),
        (D(2018, 1, 12), [2]), (D(2018, 1, 20), [5]), (D(2018, 1, 29), [2]), (D(2018, 2, 5), [2]),
    ]
    rows, sale_id = [], 0
    for day, units in sales_days:
        for u in units:
            sale_id += 1
            rows.append((sale_id, day, 1, 1, u))
    sales = spark.createDataFrame(rows, RAW_SCHEMAS["toy_sales"])
    return stock_rows, stores, sales, products


def test_profit_and_seasons_in_order(spark):
    products = spark.createDataFrame(
        [(1, "Kite", "Toys", "$4.00 ", "$10.00 "), (2, "Yoyo", "Toys", "$1.00", "$3.00 "), (3, "Cards", "Games", "$2.00", "$5.00")],
        RAW_SCHEMAS["toy_products"],
    )
    stores = spark.createDataFrame(
        [(1, "One", "Alba", "Downtown", None), (2, "Two", "Alba", "Airport", None)], RAW_SCHEMAS["toy_stores"]
    )
    sales = spark.createDataFrame(
        [(1, D(2022, 1, 3), 1, 1, 2), (2, D(2022, 1, 5), 1, 2, 4), (3, D(2022, 2, 2), 1, 3, 3), (4, D(2022, 1, 9), 2, 3, 5), (5, D(2021, 1, 9), 2, 1, 1)],
        RAW_SCHEMAS["toy_sales"],
    )

    def rows(df):
        return [tuple(r) for r in df.collect()]

    assert rows(sales_plans.category_profit(sales, products)) == [("Toys", 26, 7), ("Games", 24, 8)]
    assert rows(sales_plans.category_location_profit(sales, products, stores)) == [
        ("Games", "Airport", 15, 5), ("Toys", "Airport", 6, 1), ("Toys", "Downtown", 20, 6), ("Games", "Downtown", 9, 3),
    ]
    assert rows(sales_plans.category_vs_location_max(sales, products, stores)) == [
        ("Games", 15, 5, "Airport", 5), ("Toys", 6, 1, "Airport", 5), ("Toys", 20, 6, "Downtown", 6), ("Games", 9, 3, "Downtown", 6),
    ]
    assert rows(sales_plans.price_point_vs_location_max(sales, products, stores)) == [
        ("Games", 15, 5, "Airport", 5), ("Toys", 6, 1, "Airport", 5),
        ("Toys", 12, 2, "Downtown", 4), ("Games", 9, 3, "Downtown", 4), ("Toys", 8, 4, "Downtown", 4),
    ]
    seasons = sales_plans.category_seasonality(sales, products).select("product_category", "month", "year", "total_units_sold")
    assert rows(seasons) == [("Games", 1, 2022, 5), ("Games", 2, 2022, 3), ("Toys", 1, 2021, 1), ("Toys", 1, 2022, 6)]


def test_ledger_rows(chain):
    ledger = stock.stock_ledger(*chain).collect()
    assert len(ledger) == 10
    assert sum(1 for r in ledger if r.sale_id is None and r.product_name == "Yoyo") == 1


def test_monthly_stockouts_february_only(chain):
    rows = stock.monthly_stockouts(*chain).collect()
    assert [(r.year, r.month, r.stock_available, r.units_sold, r.stock_left) for r in rows] == [
        (2018, 2, 2, 2, 0)
    ]
    oversold = stock.monthly_stockouts_with_oversold(*chain).collect()
    assert {(r.month, r.stock_available, r.units_sold) for r in oversold} == {(1, 16, 17), (2, 2, 2)}


def test_daily_stockouts_and_gaps(chain):
    days = [D(r.year, r.month, r.day) for r in stock.daily_stockouts(*chain).collect()]
    assert days == [D(2018, 1, 1), D(2018, 1, 4), D(2018, 1, 12), D(2018, 1, 29), D(2018, 2, 5)]
    gaps = {r.sale_date: r.days_diff_nostock for r in stock.stockout_gaps(*chain).collect()}
    assert gaps == {
        D(2018, 1, 1): None, D(2018, 1, 4): 3, D(2018, 1, 12): 8, D(2018, 1, 29): 17, D(2018, 2, 5): 7
    }
    rapid = sorted(r.sale_date for r in stock.rapid_stockouts(*chain).collect())
    assert rapid == [D(2018, 1, 4), D(2018, 2, 5)]
    mean = stock.mean_days_between_stockouts(*chain).collect()
    assert [r.avg_time_to_nostock for r in mean] == [8]


def test_month_end_value(chain):
    rows = stock.month_end_stock(*chain, value_at="price").collect()
    assert [(r.sale_date, r.money_left_store) for r in rows] == [(D(2018, 1, 20), Decimal("-30.00"))]
    cost = stock.month_end_stock(*chain, value_at="cost").collect()
    assert [r.money_left_store for r in cost] == [Decimal("-12.00")]


def test_stock_once_counts_each_row_once(chain):
    rows = stock.monthly_stockouts_stock_once(*chain).collect()
    # January: stock 2 once against 17 units; February: 2 against 2.
    assert [(r.month, r.stock_available, r.units_sold) for r in rows] == [(2, 2, 2)]


@pytest.fixture(scope="module")
def clean_lines(spark):
    raw = spark.createDataFrame(
        [
            ("100", "A", "a", 2, "2011-01-01 10:00:59", "1.50", "12345.0", "X"),
            ("100", "A", "a", 2, "2011-01-01 10:05:00", "1.50", "12345.0", "X"),
            ("101", "B", None, 4, "2011-01-01 10:01:00", "2.345", "12345.0", "X"),
            ("C102", "A", "a", -1, "2011-01-02 09:00:00", "1.50", "12345.0", "X"),
            ("103", "C", "c", 4, "2011-01-03 09:00:00", "1.00", "22222.0", "X"),
            ("104", "D", "d", 1, "2011-01-04 09:00:00", "0.001", "22222.0", "X"),
            ("105", "A", "a", 9, "2011-01-05 09:00:00", "1.50", None, "X"),
        ],
        RAW_SCHEMAS["invoice_lines"],
    )
    return cleaning.clean_invoice_lines(raw)


def test_clean_lines(clean_lines):
    rows = {(r.invoice_no, r.stock_code): r for r in clean_lines.collect()}
    assert set(rows) == {("100", "A"), ("101", "B"), ("C102", "A"), ("103", "C")}
    assert rows[("100", "A")].invoice_date == dt.datetime(2011, 1, 1, 10, 0, 59)
    assert rows[("101", "B")].unit_price == Decimal("2.35")
    assert rows[("C102", "A")].is_cancelled == 1
    assert rows[("100", "A")].customer_id == "12345"


def test_paretos(clean_lines):
    prod = {r.stock_code: (r.product_sales, r.all_sales, r.sales_ptc, r.cum_sales)
            for r in ranking.product_pareto(clean_lines).collect()}
    assert prod == {
        "B": (4, 10, Decimal("40.00000"), Decimal("80.00000")),
        "C": (4, 10, Decimal("40.00000"), Decimal("80.00000")),
        "A": (2, 10, Decimal("20.00000"), Decimal("100.00000")),
    }
    canc = ranking.cancellation_pareto(clean_lines).collect()
    assert [(r.stock_code, r.product_cancelled, r.all_cancelled, r.sales_ptc, r.cum_cancellation)
            for r in canc] == [("A", -1, -1, Decimal("100.00000"), Decimal("100.00000"))]


def test_customer_spend(clean_lines):
    spend = {r.customer_id: (r.total_amount, r.total_transactions, r.avg_amount)
             for r in customers.customer_spend(clean_lines).collect()}
    assert spend == {
        "12345": (Decimal("26.75"), 3, Decimal("8.92")),
        "22222": (Decimal("4.00"), 1, Decimal("4.00")),
    }
    line = {r.customer_id: r.total_amount for r in customers.customer_line_spend(clean_lines).collect()}
    assert line == {"12345": Decimal("10.90"), "22222": Decimal("4.00")}


def test_purchase_gaps_and_one_time(clean_lines):
    gaps = customers.purchase_gaps(clean_lines).collect()
    assert [(r.invoice_no, r.total_invoices, r.mins_diff) for r in gaps] == [("100", 1, 1)]
    once = customers.one_time_customers(clean_lines).collect()
    assert [(r.customer_id, r.invoice_no) for r in once] == [("22222", "103")]


def test_country_monthly_revenue(clean_lines):
    rows = [tuple(r) for r in summaries.country_monthly_revenue(clean_lines).collect()]
    # 2 x 1.50 + 4 x 2.35 + 4 x 1.00 bought; one line of -1 x 1.50 cancelled.
    assert rows == [("X", 2011, 1, 3, Decimal("16.40"), 1, Decimal("-1.50"))]


@pytest.fixture(scope="module")
def outcomes(spark):
    meals = spark.createDataFrame(
        [
            ("o1", D(2018, 1, 1), "m1", "co", "['A B']", Decimal("10.00"), "Dinner"),
            ("o2", D(2018, 1, 2), "m2", "co", "['A B']", Decimal("20.00"), "Dinner"),
            ("o3", D(2018, 1, 3), "m3", "co", "['A B']", Decimal("40.00"), "Dinner"),
            ("o4", None, "m4", "co", "['A B']", Decimal("50.00"), "Dinner"),
            ("o5", D(2018, 1, 5), "m5", "co", "['A B']", Decimal("70.00"), "Dinner"),
        ],
        RAW_SCHEMAS["meal_invoices"],
    )
    leads = spark.createDataFrame(
        [(f"o{i}", "co", "Co", Decimal("100.00"), c) for i, c in [(1, 0), (2, 0), (3, 1), (4, 1)]],
        RAW_SCHEMAS["order_leads"],
    )
    team = spark.createDataFrame([("co", "Rep", "r1", "Co")], RAW_SCHEMAS["sales_team"])
    return conversion.meeting_outcomes(meals, leads, team)


def test_meeting_outcomes(outcomes):
    got = {r.order_id: r.converted for r in outcomes.collect()}
    assert got == {"o1": 0, "o2": 0, "o3": 1, "o4": None, "o5": None}


def test_conversion_rates(outcomes):
    by_meal = {r.converted: r.conv_rate for r in conversion.conversion_by_meal(outcomes).collect()}
    assert by_meal == {None: Decimal("40.00"), 0: Decimal("40.00"), 1: Decimal("20.00")}
    gap = {r.converted: (r.total_meals, r.avg_meal_price, r.diff_meal_price, r.money_spend)
           for r in conversion.conversion_price_gap(outcomes).collect()}
    assert gap == {None: (2, 60.0, None, None), 0: (2, 15.0, -45.0, -90.0), 1: (1, 40.0, 25.0, 25.0)}
    by_rep = {r.converted: (r.count_meetings, r.conv_rate)
              for r in conversion.conversion_by_rep(outcomes).collect()}
    assert by_rep == {None: (0, Decimal("0.00")), 0: (2, Decimal("66.67")), 1: (1, Decimal("33.33"))}


def test_rep_meal_mix(outcomes):
    rows = [tuple(r) for r in conversion.rep_meal_mix(outcomes).collect()]
    # Five dinners, three with a known outcome, one of them converted.
    assert rows == [("r1", "Rep", "Dinner", 5, 3, 1, Decimal("33.33"))]


def test_empty_inputs(spark, chain):
    stock_rows, stores, sales, products = chain
    none = sales.where(F.lit(False))
    assert stock.daily_stockouts(stock_rows, stores, none, products).count() == 0
    assert stock.stock_ledger(stock_rows, stores, none, products).count() == 2
