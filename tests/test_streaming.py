"""Streams over arrival files: late rows, restarts and replayed batches.

All rows are made up for the tests; each list of rows is one arriving file.
"""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal
from pathlib import Path

from pyspark.sql import functions as F

from shelfwise.plans.invoices.cleaning import clean_invoice_lines
from shelfwise.plans.toy_chain.sales import daily_units
from shelfwise.plans.toy_chain.stock import daily_stockouts
from shelfwise.sources.tables import RAW_SCHEMAS
from shelfwise.streaming import jobs

D = dt.date


def _arrive(spark, folder, rows, table):
    spark.createDataFrame(rows, RAW_SCHEMAS[table]).coalesce(1).write.mode("append").parquet(folder)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _folders():
    root = tempfile.mkdtemp(prefix="shelfwise-stream-")
    return f"{root}/in", f"{root}/table", f"{root}/checkpoint"


def test_daily_units_late_rows_and_restart(spark):
    source, table, checkpoint = _folders()
    first = [(1, D(2022, 1, 1), 1, 1, 2), (2, D(2022, 1, 2), 1, 1, None)]
    second = [(3, D(2022, 2, 10), 1, 1, 4), (4, D(2022, 1, 1), 1, 2, 3)]  # sale 4 is late
    third = [(5, D(2022, 1, 2), 2, 1, 7), (5, D(2022, 1, 2), 2, 1, 7)]  # sent twice
    _arrive(spark, source, first, "toy_sales")
    jobs.stream_daily_units(spark, source, table, checkpoint)
    _arrive(spark, source, second, "toy_sales")
    _arrive(spark, source, third, "toy_sales")
    got = jobs.stream_daily_units(spark, source, table, checkpoint)
    everything = spark.createDataFrame(first + second + third, RAW_SCHEMAS["toy_sales"])
    assert _rows(got) == _rows(daily_units(everything))
    assert dict((r.sale_date, r.total_units_sold_day) for r in got.collect())[D(2022, 1, 1)] == 5


def test_replayed_batch_is_not_counted_twice(spark):
    _, table, _ = _folders()
    per_batch = jobs.daily_units_batch(table)
    batch = spark.createDataFrame([(1, D(2022, 1, 1), 1, 1, 2)], RAW_SCHEMAS["toy_sales"])
    per_batch(batch, 0)
    per_batch(batch, 1)
    per_batch(batch, 1)  # batch 1 replayed after a stop
    assert [r.total_units_sold_day for r in jobs.current_daily_units(spark, table).collect()] == [4]


def test_a_new_checkpoint_adds_to_what_is_there(spark):
    source, table, checkpoint = _folders()
    _arrive(spark, source, [(1, D(2022, 1, 1), 1, 1, 5)], "toy_sales")
    jobs.stream_daily_units(spark, source, table, checkpoint)
    other, _, new_checkpoint = _folders()
    _arrive(spark, other, [(2, D(2022, 1, 1), 1, 1, 7)], "toy_sales")
    assert _rows(jobs.stream_daily_units(spark, other, table, new_checkpoint)) == [(D(2022, 1, 1), 12)]


def test_parts_in_the_base_are_not_read_again(spark):
    source, table, checkpoint = _folders()
    for units in (1, 2, 4):
        _arrive(spark, source, [(units, D(2022, 1, 1), 1, 1, units)], "toy_sales")
        result = jobs.stream_daily_units(spark, source, table, checkpoint)
    assert _rows(result) == [(D(2022, 1, 1), 7)]
    left = jobs.parts_and_base(spark, table).select(jobs.STREAM).distinct().collect()
    assert [r[0] for r in left] == ["base"]


def test_covered_batches_are_known_without_reading_rows(spark):
    table = tempfile.mkdtemp(prefix="shelfwise-stream-")
    # Made up for the test: files that hold no rows, so only their places tell the batches.
    for stream, batch in [("stream-a", 2), ("stream-a", 10), ("stream-b", 0)]:
        folder = Path(table, "parts", f"{jobs.STREAM}={stream}", f"{jobs.BATCH}={batch}")
        folder.mkdir(parents=True)
        (folder / "part-0.parquet").write_text("not a table")
    jobs._cover_parts(spark, table, f"{table}/base/1")
    assert _rows(spark.read.parquet(f"{table}/base/1/covered")) == [("stream-a", 10), ("stream-b", 0)]


def test_run_without_new_files_keeps_the_result(spark):
    source, table, checkpoint = _folders()
    _arrive(spark, source, [(1, D(2022, 1, 1), 1, 1, 2)], "toy_sales")
    first = _rows(jobs.stream_daily_units(spark, source, table, checkpoint))
    assert first == _rows(jobs.stream_daily_units(spark, source, table, checkpoint)) == [(D(2022, 1, 1), 2)]


def test_stockouts_enter_and_leave(spark):
    source, table, checkpoint = _folders()
    stock = spark.createDataFrame([(1, 1, 3)], RAW_SCHEMAS["stock_levels"])
    stores = spark.createDataFrame([(1, "S", "City", "Downtown", None)], RAW_SCHEMAS["toy_stores"])
    products = spark.createDataFrame([(1, "Kite", "Toys", "$1.00", "$2.00")], RAW_SCHEMAS["toy_products"])
    _arrive(spark, source, [(1, D(2022, 1, 1), 1, 1, 3), (2, D(2022, 1, 2), 1, 1, 2)], "toy_sales")
    first = jobs.stream_daily_stockouts(spark, source, stock, stores, products, table, checkpoint)
    assert [(r.day, r.stock_left) for r in first.collect()] == [(1, 0)]
    # A late sale on day 1 withdraws its stock-out; one on day 2 completes that day's.
    late = [(3, D(2022, 1, 1), 1, 1, 1), (4, D(2022, 1, 2), 1, 1, 4)]
    _arrive(spark, source, late, "toy_sales")
    got = jobs.stream_daily_stockouts(spark, source, stock, stores, products, table, checkpoint)
    all_sales = spark.createDataFrame(
        [(1, D(2022, 1, 1), 1, 1, 3), (2, D(2022, 1, 2), 1, 1, 2)] + late, RAW_SCHEMAS["toy_sales"]
    )
    expected = daily_stockouts(stock, stores, all_sales, products)
    assert _rows(got) == _rows(expected)
    assert [r.day for r in got.collect()] == [2]


def test_clean_lines_late_earlier_copy_replaces(spark):
    source, table, checkpoint = _folders()
    first = [
        ("500", "A", "X", 1, "2022-03-01 10:05:00", "1.50", "12345.0", "Land"),
        ("501", "B", "Y", 2, "2022-03-01 11:00:00", "0.001", "12345.0", "Land"),
    ]
    second = [
        ("500", "A", "X", 1, "2022-03-01 10:01:00", "1.50", "12345.0", "Land"),
        ("C502", "A", "X", -1, "2022-03-02 09:00:00", "1.50", "22222.0", "Land"),
        ("503", "A", "X", 1, "2022-03-02 09:00:00", "1.50", None, "Land"),
    ]
    _arrive(spark, source, first, "invoice_lines")
    jobs.stream_clean_invoice_lines(spark, source, table, checkpoint)
    _arrive(spark, source, second, "invoice_lines")
    got = jobs.stream_clean_invoice_lines(spark, source, table, checkpoint)
    everything = spark.createDataFrame(first + second, RAW_SCHEMAS["invoice_lines"])
    assert _rows(got) == _rows(clean_invoice_lines(everything))
    kept = got.where(F.col("invoice_no") == "500").first()
    assert kept.invoice_date == dt.datetime(2022, 3, 1, 10, 1) and kept.unit_price == Decimal("1.50")


def test_earlier_clean_lines_are_not_dealt_out_again(spark):
    source, table, checkpoint = _folders()
    # Made up for the test: the second file brings an earlier copy of line 3.
    line = lambda n, minute: (str(n), "A", None, n, f"2022-03-01 10:{minute:02}:00", "1.50", "12345.0", "Land")
    first, second = [line(n, 30) for n in range(20)], [line(3, 10), line(50, 30)]
    _arrive(spark, source, first, "invoice_lines")
    jobs.stream_clean_invoice_lines(spark, source, table, checkpoint)
    jobs.clean_lines_batch(table, "other")(spark.createDataFrame(second, RAW_SCHEMAS["invoice_lines"]), 0)
    lines, _ = jobs.current_clean_lines(spark, table)
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Bucketed: true" in plan
    got = jobs.fold_clean_lines(spark, table)
    assert _rows(got) == _rows(clean_invoice_lines(spark.createDataFrame(first + second, RAW_SCHEMAS["invoice_lines"])))


def test_clean_lines_outgrow_their_buckets(spark, monkeypatch):
    source, table, checkpoint = _folders()
    monkeypatch.setattr(jobs, "LINES_PER_TASK", 5)
    # Made up for the test: each file repeats half of the one before at an earlier time.
    files = [
        [(str(n), "A", "X", n, f"2022-03-01 10:{50 - k}:00", "1.50", "12345.0", "Land") for n in range(20 * k, 20 * k + 40)]
        for k in range(5)
    ]
    for rows in files:
        _arrive(spark, source, rows, "invoice_lines")
        got = jobs.stream_clean_invoice_lines(spark, source, table, checkpoint)
    everything = spark.createDataFrame([r for rows in files for r in rows], RAW_SCHEMAS["invoice_lines"])
    assert _rows(got) == _rows(clean_invoice_lines(everything))


def test_clean_lines_join_a_base_without_buckets(spark):
    _, table, _ = _folders()
    # Made up for the test: the second batch brings an earlier copy of line 1.
    first = [(str(n), "A", "X", n, "2022-03-01 10:30:00", "1.50", "12345.0", "Land") for n in range(3)]
    second = [("1", "A", "X", 1, "2022-03-01 10:10:00", "1.50", "12345.0", "Land")]
    per_batch = jobs.clean_lines_batch(table, "stream")
    per_batch(spark.createDataFrame(first, RAW_SCHEMAS["invoice_lines"]), 0)
    jobs.fold_parts(jobs.parts_and_base(spark, table).drop(jobs.STREAM, jobs.BATCH), table)
    per_batch(spark.createDataFrame(second, RAW_SCHEMAS["invoice_lines"]), 1)
    everything = spark.createDataFrame(first + second, RAW_SCHEMAS["invoice_lines"])
    assert _rows(jobs.fold_clean_lines(spark, table)) == _rows(clean_invoice_lines(everything))
