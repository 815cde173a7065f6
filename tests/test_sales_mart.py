"""The sales table from a few rows made up for the test."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

from shelfwise.plans.toy_chain.mart import write_sales_mart
from shelfwise.sources.tables import RAW_SCHEMAS


def test_each_sale_once_and_unmatched_ones_set_aside(spark):
    day = dt.date(2022, 1, 31)
    sales = [(1, day, 1, 1, 2), (1, day, 1, 1, None), (2, day, 9, 1, 1), (3, day, 1, 9, 1), (4, day, 1, 2, 3), (5, day, 1, 1, None)]
    products = [(1, "Kite", "Toys", "$4.00 ", "$1,010.00 "), (2, "Yoyo", None, "N/A", "$3.00")]
    path = tempfile.mkdtemp(prefix="shelfwise-mart-") + "/mart"
    found = write_sales_mart(
        spark.createDataFrame(sales, RAW_SCHEMAS["toy_sales"]),
        spark.createDataFrame(products, RAW_SCHEMAS["toy_products"]),
        spark.createDataFrame([(1, "One", "Alba", "Downtown", None)], RAW_SCHEMAS["toy_stores"]),
        path,
    )
    assert {r.sale_id: (r.units, r.revenue, r.profit) for r in found.collect()} == {
        1: (2, Decimal(2020), Decimal(2012)), 4: (3, Decimal(9), None), 5: (None, None, None),
    }
    aside = spark.read.parquet(path).where("part = 'quarantine'").select("sale_id", "reason").collect()
    assert sorted(map(tuple, aside)) == [(2, "unknown store"), (3, "unknown product")]
