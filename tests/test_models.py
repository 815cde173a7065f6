"""Analyses without a fixed answer: checked by held-out accuracy, recovery of
planted structure, or error bounds against exact counts.

Rows built inside these tests are made up.
"""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfwise.jobs import invoices as invoice_jobs
from shelfwise.jobs import meals as meal_jobs
from shelfwise.plans.invoices import cleaning
from shelfwise.plans.meals import propensity
from shelfwise.plans.meals.conversion import meeting_outcomes
from shelfwise.plans.toy_chain.forecast import daily_units_forecast
from shelfwise.plans.toy_chain.stock import stock_days_of_cover
from shelfwise.sources.tables import RAW_SCHEMAS, read_table

D = dt.date


def _actual_daily(sales, start, end):
    return (
        sales.where((F.col("sale_date") > F.lit(start)) & (F.col("sale_date") <= F.lit(end)))
        .groupBy("store_id", "product_id", F.col("sale_date").alias("forecast_date"))
        .agg(F.sum("units").cast("double").alias("actual"))
    )


def test_forecast_beats_zero_on_held_out_weeks(spark, data_dir):
    sales = read_table(spark, f"{data_dir}/sf0.01", "toy_sales")
    last = sales.agg(F.max("sale_date")).first()[0]
    cut = last - dt.timedelta(days=28)
    forecast = daily_units_forecast(sales.where(F.col("sale_date") <= F.lit(cut)), as_of=cut)
    joined = forecast.join(_actual_daily(sales, cut, last), ["store_id", "product_id", "forecast_date"], "left")
    # The forecast is a mean, so it is judged by squared error against zero-filled actuals.
    actual = F.coalesce("actual", F.lit(0.0))
    errors = joined.select(
        F.pow(F.col("forecast_units") - actual, 2).alias("model"),
        F.pow(actual, 2).alias("zero"),
    ).agg(F.avg("model"), F.avg("zero")).first()
    assert errors[0] < errors[1]


def test_forecast_beats_each_pairs_own_mean_on_held_out_weeks(spark, data_dir):
    sales = read_table(spark, f"{data_dir}/sf0.01", "toy_sales")
    first, last = sales.agg(F.min("sale_date"), F.max("sale_date")).first()
    cut = last - dt.timedelta(days=28)
    before = sales.where(F.col("sale_date") <= F.lit(cut))
    own = before.groupBy("store_id", "product_id").agg((F.sum("units") / ((cut - first).days + 1)).alias("own"))
    forecast = daily_units_forecast(sales, as_of=cut).join(own, ["store_id", "product_id"])
    joined = forecast.join(_actual_daily(sales, cut, last), ["store_id", "product_id", "forecast_date"], "left")
    actual = F.coalesce("actual", F.lit(0.0))
    errors = joined.agg(
        F.avg(F.pow(F.col("forecast_units") - actual, 2)),
        F.avg(F.pow(F.coalesce("own", F.lit(0.0)) - actual, 2)),
    ).first()
    assert errors[0] < errors[1]


def test_forecast_knows_the_season(spark):
    days = [D(2020, 1, 1) + dt.timedelta(days=i) for i in range(670)]
    sales = spark.createDataFrame([(i, d, 1, 1, 9 if d.month == 12 else 3) for i, d in enumerate(days)], RAW_SCHEMAS["toy_sales"])
    got = {r.forecast_date: r.forecast_units for r in daily_units_forecast(sales, horizon_days=45).collect()}
    assert got[D(2021, 12, 10)] == pytest.approx(9.0, rel=0.05) and got[days[-1] + dt.timedelta(days=1)] == pytest.approx(3.0, rel=0.05)


def test_forecast_reproduces_a_weekly_pattern(spark):
    start = D(2022, 1, 3)  # a Monday
    rows = [(i, start + dt.timedelta(days=i), 1, 1, 7 if (start + dt.timedelta(days=i)).weekday() == 0 else 1)
            for i in range(56)]
    sales = spark.createDataFrame(rows, RAW_SCHEMAS["toy_sales"])
    got = {r.forecast_date: r.forecast_units for r in daily_units_forecast(sales, horizon_days=14).collect()}
    assert len(got) == 14
    for day, units in got.items():
        assert units == pytest.approx(7.0 if day.weekday() == 0 else 1.0)


def test_propensity_learns_meal_signal(spark):
    rng = random.Random(9)
    meals, leads = [], []
    for i in range(3000):
        kind = rng.choice(["Breakfast", "Lunch", "Dinner"])
        p = {"Breakfast": 0.1, "Lunch": 0.5, "Dinner": 0.9}[kind]
        oid, company = f"o{i:05d}", f"c{rng.randint(0, 300):04d}"
        meals.append((oid, D(2022, 1, 1), f"m{i}", company, "['A B']", Decimal("50.00"), kind))
        # A tenth of the meals have an open lead, and another tenth none.
        if i % 10 != 1:
            leads.append((oid, company, "Co", Decimal("10.00"), int(rng.random() < p) if i % 10 else None))
    lead_table = spark.createDataFrame(leads, RAW_SCHEMAS["order_leads"])
    outcomes = meeting_outcomes(
        spark.createDataFrame(meals, RAW_SCHEMAS["meal_invoices"]),
        lead_table,
        spark.createDataFrame([], RAW_SCHEMAS["sales_team"]),
    )
    fitted = propensity.fit_propensity(propensity.propensity_features(outcomes))
    assert fitted.holdout_auc is not None and fitted.holdout_auc > 0.8
    scored = propensity.conversion_propensity(outcomes, lead_table)
    assert scored.count() == 300
    mean = {r.meal_type: r.p for r in scored.groupBy("meal_type").agg(F.avg("p_convert").alias("p")).collect()}
    assert mean["Breakfast"] < mean["Lunch"] < mean["Dinner"]


@pytest.mark.parametrize("reps", [0, 30])
def test_propensity_learns_nothing_from_coin_flips(spark, reps):
    rng = random.Random(10 + reps)
    meals, leads = [], []
    for i in range(6000):
        oid, company = f"o{i:05d}", f"c{rng.randint(0, 600):04d}"
        meals.append((oid, D(2022, 1, 1), f"m{i}", company, "['A B']", Decimal("50.00"), rng.choice(["Lunch", "Dinner"])))
        leads.append((oid, company, "Co", Decimal("10.00"), rng.randint(0, 1)))
    team = [(f"c{c:04d}", "R", f"r{c % reps}", "Co") for c in range(601)] if reps else []
    outcomes = meeting_outcomes(
        spark.createDataFrame(meals, RAW_SCHEMAS["meal_invoices"]),
        spark.createDataFrame(leads, RAW_SCHEMAS["order_leads"]),
        spark.createDataFrame(team, RAW_SCHEMAS["sales_team"]),
    )
    fitted = propensity.fit_propensity(propensity.propensity_features(outcomes))
    assert 0.45 <= fitted.holdout_auc <= 0.55


def test_a_meetings_own_outcome_does_not_change_its_features(spark):
    team = spark.createDataFrame([("c1", "A", "r1", "Co"), ("c1", "B", "r2", "Co")], RAW_SCHEMAS["sales_team"])
    meals = [(f"o{i}", D(2022, 1, 1), f"m{i}", "c1", "['A B']", Decimal("50.00"), "Lunch") for i in (1, 1, 2, 3)]
    rates = []
    for outcome in (0, 1):
        leads = [("o1", "c1", "Co", Decimal(1), outcome), ("o2", "c1", "Co", Decimal(1), 1), ("o4", "c2", "Co", Decimal(1), 0)]
        other = ("o4", D(2022, 1, 1), "m4", "c2", "['A B']", Decimal("50.00"), "Lunch")
        outcomes = meeting_outcomes(
            spark.createDataFrame([*meals, other], RAW_SCHEMAS["meal_invoices"]),
            spark.createDataFrame(leads, RAW_SCHEMAS["order_leads"]),
            team,
        )
        rows = propensity.propensity_features(outcomes).where("order_id = 'o1'").collect()
        assert len(rows) == 2
        rates.append(sorted((r.sales_rep_id, r.company_rate, r.rep_rate) for r in rows))
    assert rates[0] == rates[1]


def test_days_of_cover(spark):
    stock = spark.createDataFrame([(1, 1, 14), (1, 1, 14), (1, 2, 5)], RAW_SCHEMAS["stock_levels"])
    sales = spark.createDataFrame(
        [(i, D(2022, 1, 1) + dt.timedelta(days=i), 1, 1, 1) for i in range(28)], RAW_SCHEMAS["toy_sales"]
    )
    got = {r.product_id: (r.stock_on_hand, r.daily_rate, r.days_of_cover) for r in stock_days_of_cover(stock, sales).collect()}
    assert got == {1: (14, 1.0, 14.0), 2: (5, 0.0, None)}


def test_every_pair_whose_store_and_product_sell_has_a_cover(spark):
    stock = spark.createDataFrame([(1, 1, 14), (1, 2, 6), (2, 1, 0), (3, 1, 4)], RAW_SCHEMAS["stock_levels"])
    rows = [(1, D(2020, 1, 1), 1, 1, 5), (2, D(2021, 1, 1), 2, 2, 5), (3, D(2022, 1, 1), 2, 2, 1)]
    got = {(r.store_id, r.product_id): r for r in stock_days_of_cover(stock, spark.createDataFrame(rows, RAW_SCHEMAS["toy_sales"])).collect()}
    assert got[1, 2].days_of_cover > 0 and got[2, 1].days_of_cover == 0
    assert got[3, 1].days_of_cover is None
    assert stock_days_of_cover(stock, spark.createDataFrame([], RAW_SCHEMAS["toy_sales"])).count() == 4


def test_approximate_counts_within_bounds(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    clean = cleaning.clean_invoice_lines(read_table(spark, tables, "invoice_lines"))
    exact = {r.country: r.n for r in clean.groupBy("country").agg(F.count_distinct("customer_id").alias("n")).collect()}
    for r in invoice_jobs.approx_distinct_customers_by_country(spark, tables).collect():
        assert abs(r.approx_customers - exact[r.country]) <= 0.05 * exact[r.country]
    bought = clean.where(F.col("is_cancelled") == 0)
    exact_day = {r.day: r.n for r in bought.groupBy(F.to_date("invoice_date").alias("day"))
                 .agg(F.count_distinct("customer_id").alias("n")).collect()}
    for r in invoice_jobs.approx_daily_active_customers(spark, tables).collect():
        assert abs(r.approx_customers - exact_day[r.day]) <= 0.05 * exact_day[r.day]
    n = bought.count()
    counts = {r.stock_code: r.c for r in bought.groupBy("stock_code").agg(F.count(F.lit(1)).alias("c")).collect()}
    top = {r.stock_code: r.approx_lines for r in invoice_jobs.approx_top_stock_codes(spark, tables).collect()}
    assert {c for c, k in counts.items() if k >= 0.01 * n} <= set(top)
    for code, approx in top.items():
        assert counts[code] >= 0.009 * n and abs(approx - counts[code]) <= 0.001 * n


def test_meal_price_quantiles_rank_error(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    meals = read_table(spark, tables, "meal_invoices").where(F.col("meal_price").isNotNull())
    prices = {}
    for r in meals.select("type_of_meal", "meal_price").collect():
        prices.setdefault(r.type_of_meal, []).append(float(r.meal_price))
    for r in meal_jobs.approx_meal_price_quantiles(spark, tables).collect():
        values = sorted(prices[r.type_of_meal])
        n = len(values)
        assert r.n == n
        for q, got in [(0.5, r.p50), (0.9, r.p90)]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1
