"""Cohorts, cancellations, product names and meal returns, worked out by hand.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from shelfwise.plans.invoices import cleaning, journeys, summaries
from shelfwise.plans.meals.conversion import company_meal_return
from shelfwise.sources.tables import RAW_SCHEMAS


def _lines(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS["invoice_lines"])


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_cohorts_count_customers_by_months_since_first_purchase(spark):
    lines = _lines(spark, [
        ("1", "A", "X", 2, "2022-12-31 23:59:00", "1.50", "11111.0", "Land"),
        ("2", "A", "X", 1, "2022-12-01 00:00:00", "1.00", "22222.0", "Land"),
        ("3", "A", "X", 3, "2023-02-01 00:00:00", "2.00", "11111.0", "Isle"),
        ("4", "A", "X", 1, "2023-02-02 00:00:00", "5.00", "33333.0", "Land"),
        ("C5", "A", "X", -1, "2022-11-02 00:00:00", "5.00", "33333.0", "Land"),
    ])
    december, february = dt.date(2022, 12, 1), dt.date(2023, 2, 1)
    assert _rows(journeys.customer_cohorts(cleaning.clean_invoice_lines(lines))) == [
        (december, 0, 2, 2, Decimal("100.00"), Decimal("4.00")),
        (december, 2, 2, 1, Decimal("50.00"), Decimal("6.00")),
        (february, 0, 1, 1, Decimal("100.00"), Decimal("5.00")),
    ]


def test_purchases_of_products_never_cancelled_are_set_aside(spark):
    lines = _lines(spark, [
        ("1", "A", "X", 2, "2022-12-01 10:00:00", "1.50", "11111.0", "Land"),
        ("2", "B", "X", 2, "2022-12-01 10:00:00", "1.50", "11111.0", "Land"),
        ("3", "A", "X", 2, "2022-12-01 10:00:00", "1.50", "22222.0", "Land"),
        ("C4", "A", "X", -2, "2022-12-02 10:00:00", "1.50", "11111.0", "Land"),
    ])
    events = journeys._cancelled_product_events(cleaning.clean_invoice_lines(lines))
    assert _rows(events.select("invoice_no", "purchase_invoice_no")) == [("C4", None), (None, "1")]


def test_cancelled_lines_find_the_last_purchase_before_them(spark):
    lines = _lines(spark, [
        ("10", "A", "X", 1, "2022-05-01 10:00:00", "1.00", "11111.0", "Land"),
        ("11", "A", "X", 1, "2022-05-01 10:05:30", "1.00", "11111.0", "Land"),
        ("9", "A", "X", 1, "2022-05-01 10:05:30", "1.00", "11111.0", "Land"),
        ("12", "A", "X", 1, "2022-05-02 10:00:00", "1.00", "11111.0", "Land"),
        ("C13", "A", "X", -1, "2022-05-01 10:07:00", "1.00", "11111.0", "Land"),
        ("C14", "A", "X", -1, "2022-05-02 10:00:00", "1.00", "11111.0", "Land"),
        ("C15", "B", "X", -1, "2022-05-02 10:00:00", "1.00", "11111.0", "Land"),
        ("C16", "A", "X", -1, "2022-05-02 09:59:00", "1.00", "11111.0", "Land"),
        ("C17", "A", "X", -1, "2022-05-09 10:00:00", "1.00", "11111.0", "Land"),
        ("C18", "A", "X", -1, "2022-04-30 10:00:00", "1.00", "11111.0", "Land"),
    ])
    found = journeys.cancellation_origins(cleaning.clean_invoice_lines(lines))
    assert {r.invoice_no: (r.purchase_invoice_no, r.minutes_to_cancel) for r in found.collect()} == {
        "C13": ("9", 2), "C14": ("12", 0), "C15": (None, None),
        "C16": ("9", 23 * 60 + 54), "C17": ("12", 7 * 24 * 60), "C18": (None, None),
    }


def test_directory_takes_the_most_frequent_name(spark):
    names = [("A", " mug "), ("A", "MUG"), ("A", "CUP"), ("A", None), ("B", "b"), ("B", "a"), ("C", "  "), ("C", None)]
    lines = _lines(spark, [("1", code, name, 1, "2022-05-01 10:00:00", "1.00", None, "Land") for code, name in names])
    assert _rows(summaries.product_directory(lines)) == [("A", "MUG", 2, 1), ("B", "A", 1, 1), ("C", None, 0, 0)]


def test_meal_return_counts_each_meal_and_order_once(spark):
    day = dt.date(2022, 5, 1)
    meals = spark.createDataFrame(
        [("o1", day, "m1", "c1", None, Decimal(10), "Lunch"), ("o1", day, "m1", "c1", None, None, "Lunch"),
         ("o2", None, "m2", "c1", None, Decimal(30), "Lunch"), ("o3", day, "m3", "c2", None, None, "Lunch")],
        RAW_SCHEMAS["meal_invoices"],
    )
    leads = spark.createDataFrame(
        [("o1", "c1", "C", Decimal(100), 0), ("o1", "c1", "C", Decimal(100), 1), ("o7", "c1", "C", Decimal(50), None),
         ("o8", "c9", "D", Decimal(70), 1)],
        RAW_SCHEMAS["order_leads"],
    )
    assert _rows(company_meal_return(meals, leads)) == [("c1", 2, 40, 2, 1, 100, 2.5), ("c2", 1, 0, 0, 0, 0, None)]
