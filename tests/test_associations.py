"""Baskets, recommendations and tests of factors. All rows are made up."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.functions.distributions import chi_squared_tail
from shelfwise.operators.numbering import numbered_values
from shelfwise.plans.invoices import associations, recommendations
from shelfwise.plans.invoices.associations import product_associations
from shelfwise.plans.invoices.recommendations import product_recommendations
from shelfwise.plans.meals.factor_tests import conversion_factor_tests

LINE = "invoice_no string, is_cancelled int, stock_code string, invoice_date timestamp_ntz, customer_id string"
DAY = dt.datetime(2022, 5, 1)


def _clean(spark, baskets):
    rows = [(str(i), 0, code, DAY, "1") for i, codes in enumerate(baskets) for code in codes]
    return spark.createDataFrame([*rows, ("C1", 1, "A", DAY, "1"), ("C1", 1, "B", DAY, "1")], LINE)


def test_pairs_equal_a_plain_count(spark):
    rng = random.Random(8)
    baskets = [[str(int(rng.paretovariate(0.7))) for _ in range(rng.randrange(1, 12))] for _ in range(300)]
    # One basket holds thousands of codes, nearly all of them rare.
    baskets.append([str(i) for i in range(4_000)])
    sets = [set(b) for b in baskets]
    alone = Counter(code for b in sets for code in b)
    frequent = {c for c, n in alone.items() if n * 100 >= len(sets)}
    both = Counter(pair for b in sets for pair in permutations(b & frequent, 2))
    expected = {pair: n for pair, n in both.items() if n * 100 >= len(sets)}
    found = product_associations(_clean(spark, baskets)).collect()
    assert {(r.stock_code, r.bought_with): r.baskets for r in found} == expected and len(found) == len(expected)
    for r in found:
        assert r.confidence == pytest.approx(r.baskets / alone[r.stock_code])
        assert r.lift == pytest.approx(r.confidence / (alone[r.bought_with] / len(sets)))


def test_single_products_have_no_pairs(spark):
    assert product_associations(_clean(spark, [["A"], ["B"], ["A", "A"]])).collect() == []
    assert product_associations(_clean(spark, [])).collect() == []


def test_lines_move_only_after_rare_codes_are_dropped(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(associations, "materialize", lambda df: kept.append(df) or df)
    product_associations(_clean(spark, [["A", "B"], ["A", "B"]]))
    assert "Exchange" not in kept[0]._jdf.queryExecution().executedPlan().toString()


def test_repeated_lines_and_missing_values_in_baskets(spark):
    # B has enough lines but too few baskets; lines without an invoice number are one basket.
    baskets = [["A", "C", None]] * 150 + [["B"] * 300 + ["A"], [None], ["D"]]
    clean = _clean(spark, baskets).union(_clean(spark, [["A", "C", "C"]]).withColumn("invoice_no", F.lit(None)))
    found = {(r.stock_code, r.bought_with): tuple(r)[2:] for r in product_associations(clean).collect()}
    lift = pytest.approx(151 * 154 / (152 * 151))
    assert found == {("A", "C"): (151, 151 / 152, lift), ("C", "A"): (151, 1.0, lift)}


def test_values_are_numbered_without_gaps(spark):
    values = spark.range(3_000).selectExpr("cast(id % 1000 as string) as v").repartition(7)
    found = numbered_values(values, "v", "n").collect()
    assert [r.v for r in sorted(found, key=lambda r: r.n)] == sorted(str(i) for i in range(1_000))
    assert sorted(r.n for r in found) == list(range(1_000))


def test_recommendations_beat_the_most_popular_products(spark):
    rng = random.Random(2)
    bought, later = {}, {}
    for customer in range(300):
        # Each customer likes one of six ranges of 30 products, and everyone buys the staples.
        liked = [f"P{customer % 6}-{i}" for i in range(30)]
        basket = rng.sample(liked, 16)
        bought[f"{customer:05d}"] = set(basket[:12]) | {f"S{rng.randrange(12)}" for _ in range(6)}
        later[f"{customer:05d}"] = set(basket[12:])
    bought["00000"] |= {f"P{g}-{i}" for g in range(6) for i in range(30)} - later["00000"]
    rows = [(c, 0, code, DAY, c) for c, codes in bought.items() for code in codes]
    found: dict[str, list[str]] = {}
    for r in product_recommendations(spark.createDataFrame(rows, LINE), per_customer=5).orderBy("rank").collect():
        found.setdefault(r.customer_id, []).append(r.stock_code)
    assert set(found) >= set(list(bought)[1:]) and all(len(set(codes)) == 5 for c, codes in found.items() if c != "00000")
    assert all(not set(codes) & bought[c] for c, codes in found.items())
    popular = [code for code, _ in Counter(code for codes in bought.values() for code in codes).most_common()]
    hits = sum(len(set(codes) & later[c]) for c, codes in found.items())
    by_popularity = sum(len(set([p for p in popular if p not in bought[c]][:5]) & later[c]) for c in bought)
    assert hits > 2 * by_popularity


@pytest.mark.parametrize(
    ("statistic", "degrees", "tail"),
    # From printed tables of the distribution.
    [(3.841, 1, 0.05), (6.635, 1, 0.01), (18.307, 10, 0.05), (124.342, 100, 0.05), (77.929, 100, 0.95), (0, 3, 1.0)],
)
def test_chi_squared_tail(statistic, degrees, tail):
    assert chi_squared_tail(statistic, degrees) == pytest.approx(tail, abs=2e-5)


def _outcomes(spark, rows):
    schema = "type_of_meal string, participants string, sales_rep_id string, converted int"
    return spark.createDataFrame(rows, schema)


def test_factors_by_hand(spark):
    # Lunch converts 20 of 30 meetings, dinner 10 of 30: expected 15 in each cell, so
    # the statistic is 4 * 25 / 15. One representative makes no test possible.
    rows = [("Lunch", "['A']", "r", i < 20) for i in range(30)] + [("Dinner", "['A', 'B']", "r", i < 10) for i in range(30)]
    rows = [(*r[:3], int(r[3])) for r in rows] + [("Lunch", None, None, None), (None, "['A']", None, 1)]
    found = {r.factor: tuple(r)[1:] for r in conversion_factor_tests(_outcomes(spark, rows)).collect()}
    assert found["type_of_meal"] == (60, pytest.approx(100 / 15), 1, pytest.approx(0.009823, abs=1e-6))
    assert found["sales_rep_id"] == (60, 0.0, 0, 1.0)
    assert found["n_participants"][0] == 61 and found["n_participants"][2] == 1


def test_factors_without_meetings(spark):
    assert {tuple(r)[1:] for r in conversion_factor_tests(_outcomes(spark, [])).collect()} == {(0, 0.0, 0, 1.0)}


def test_scoring_is_dealt_out_by_the_number_of_customers(spark):
    """However few bytes the customers take: their products are scored in several tasks."""
    customers = spark.range(2500).withColumnRenamed("id", "_customer")
    assert recommendations._dealt_out(customers, 2500).rdd.getNumPartitions() == 3


def test_best_products_come_from_all_shelves_without_those_bought(spark, monkeypatch):
    """Each customer gets the best of all products left, however many they have bought."""
    monkeypatch.setattr(recommendations, "CUSTOMERS_PER_TASK", 4)
    monkeypatch.setattr(recommendations, "PRODUCTS_PER_SHELF", 7)
    rng = random.Random(5)
    # Small whole numbers give many equal scores, of which smaller product numbers come first.
    likes, traits = ([[float(rng.randrange(-2, 3)) for _ in range(3)] for _ in range(n)] for n in (10, 30))
    bought = {c: set(rng.sample(range(30), n)) for c, n in enumerate([0, 1, 5, 12, 22, 26, 28, 29, 30, 3])}
    found = recommendations._best_unbought(
        spark.createDataFrame([*enumerate(likes)], "_customer int, tastes array<float>"),
        spark.createDataFrame([*enumerate(traits)], "_product int, tastes array<float>"),
        spark.createDataFrame([(c, p) for c, some in bought.items() for p in some], "_customer int, _product int"),
        n_customers=10, n_products=30, per_customer=5,
    ).collect()
    scores = np.array(likes) @ np.array(traits).T
    expected = {
        (c, rank, p, scores[c, p])
        for c, some in bought.items()
        for rank, p in enumerate(sorted(set(range(30)) - some, key=lambda p: (-scores[c, p], p))[:5], 1)
    }
    assert {(r["_customer"], r["rank"], r["_product"], r["rating"]) for r in found} == expected
    assert len(found) == len(expected)
