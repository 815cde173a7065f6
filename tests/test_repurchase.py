"""Chances to buy again, on customers made up by the rule that the model assumes."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from shelfwise.functions.special import log_gamma, log_gamma_of
from shelfwise.plans.invoices.repurchase import fit_buying_model, purchase_histories, repurchase_calibration, repurchase_chance

LINE = "invoice_no string, is_cancelled int, stock_code string, invoice_date timestamp_ntz, customer_id string"
START = dt.datetime(2022, 1, 1, 12)


def _lines(spark, customers: int):
    rng = random.Random(11)
    rows = []
    for customer in range(customers):
        rate, leave = rng.gammavariate(1.5, 1 / 40), rng.betavariate(1, 6)
        at = rng.uniform(0, 200)
        while at < 365:
            rows.append(("1", 0, "A", START + dt.timedelta(days=int(at)), str(customer)))
            if rng.random() < leave:
                break
            at += 1 + rng.expovariate(rate)
    return spark.createDataFrame(rows, LINE)


def test_log_gamma(spark):
    values = [0.01, 0.5, 1.0, 3.7, 50.0, 4_000.0]
    found = spark.createDataFrame([(v,) for v in values], "x double").select(log_gamma(F.col("x"))).collect()
    assert [r[0] for r in found] == pytest.approx([math.lgamma(v) for v in values], abs=1e-9)
    assert list(log_gamma_of(values)) == pytest.approx([math.lgamma(v) for v in values], abs=1e-9)


def test_the_search_needs_few_jobs(spark):
    """A long way in one direction, as here to customers who hardly ever leave, is found in few steps."""
    rows = [("1", 0, "A", START + dt.timedelta(days=30 * i + c % 7), str(c)) for c in range(60) for i in range(12)]
    histories = purchase_histories(spark.createDataFrame(rows, LINE))
    spark.sparkContext.setJobGroup("fit", "fit")
    try:
        fit_buying_model(histories, (START + dt.timedelta(days=365)).date())
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("fit"))
    assert 0 < jobs <= 30, jobs


def test_chances_are_calibrated_on_held_out_months(spark):
    rows = repurchase_calibration(_lines(spark, 4_000)).collect()
    assert sum(r.customers for r in rows) > 3_500
    for r in rows:
        if r.customers >= 100:
            assert r.mean_chance == pytest.approx(r.share_bought, abs=0.08)
    assert max(r.share_bought for r in rows if r.customers >= 100) - min(r.share_bought for r in rows if r.customers >= 100) > 0.4


def test_a_later_last_purchase_never_lowers_the_chance(spark):
    lines = _lines(spark, 600)
    by_history = {}
    for r in repurchase_chance(lines).collect():
        assert 0 <= r.chance <= 1
        by_history.setdefault((r.purchase_days, r.first_purchase), []).append((r.last_purchase, r.chance))
    for some in by_history.values():
        chances = [chance for _, chance in sorted(some)]
        assert chances == sorted(chances)


def test_no_lines(spark):
    assert repurchase_chance(spark.createDataFrame([], LINE)).collect() == []
    assert repurchase_calibration(spark.createDataFrame([], LINE)).collect() == []
