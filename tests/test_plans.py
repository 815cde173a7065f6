"""Physical plans: no Python UDFs, no Cartesian products, and windows without a
partition key only over inputs whose size is bounded by construction.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfwise.jobs import invoices, meals, toy_chain
from shelfwise.plans.invoices import cleaning
from shelfwise.plans.invoices.cleaning import clean_invoice_lines
from shelfwise.sources.tables import RAW_SCHEMAS, read_table

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]

# Jobs allowed a single-partition exchange, and the bounded input it carries.
SINGLE_PARTITION_OK = {
    "cumulative_units": "one row per calendar month",
    "product_pareto": "one row per running-total bucket",
    "cancellation_pareto": "one row per running-total bucket",
    "product_revenue_pareto": "one row per running-total bucket",
    "customer_segments": "one row per cluster",
    "stage_stock_and_sales": "one partial count per task",
}


def _jobs():
    for module in (toy_chain, invoices, meals):
        for name in sorted(dir(module)):
            fn = getattr(module, name)
            if not name.startswith("_") and callable(fn) and getattr(fn, "__module__", "") == module.__name__:
                yield name, fn


@pytest.mark.parametrize("name,job", list(_jobs()), ids=lambda v: v if isinstance(v, str) else "")
def test_plan_shape(spark, data_dir, name, job):
    df = job(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    for marker in FORBIDDEN:
        assert marker not in plan, f"{name} plans {marker}"
    if name not in SINGLE_PARTITION_OK:
        assert "SinglePartition" not in plan, f"{name} moves all rows to one task"


def test_filters_and_columns_reach_the_scan(spark, data_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        clean = clean_invoice_lines(read_table(spark, f"{data_dir}/sf0.001", "invoice_lines"))
        plan = clean._jdf.queryExecution().executedPlan().toString()
        monthly = toy_chain.monthly_units(spark, f"{data_dir}/sf0.001")
        scan = monthly._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "IsNotNull(customer_id)" in plan.split("PushedFilters:")[1].split("]")[0]
    assert "ReadSchema: struct<sale_date:date,units:int>" in scan


def test_lines_are_dealt_out_before_copies_are_combined(spark, data_dir):
    """Else a task would hold all lines of its part of the input at once."""
    clean = clean_invoice_lines(read_table(spark, f"{data_dir}/sf0.001", "invoice_lines"))
    plan = clean._jdf.queryExecution().executedPlan().toString()
    below_exchange = plan[plan.rindex("Exchange hashpartitioning"):]
    assert "Aggregate" not in below_exchange and "Sort" not in below_exchange


def test_more_lines_make_more_partitions_not_larger_ones(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "LINES_PER_TASK", 100)
    # Made up for the test: no line is a copy of another.
    rows = [(str(n), f"S{n}", f"D{n}", n, "2022-03-01 10:05:00", f"{n}.50", f"{n}.0", f"C{n}") for n in range(1, 4001)]
    lines = spark.createDataFrame(rows, RAW_SCHEMAS["invoice_lines"])
    sizes = [r["count"] for r in clean_invoice_lines(lines).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 4000 and max(sizes) < 200
