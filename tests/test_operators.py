"""Operators checked against brute-force Python versions on generated rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from shelfwise.operators.profile import column_profile, value_counts
from shelfwise.operators.running import running_total
from shelfwise.operators.sequence import next_event


def _brute_running(rows, descending):
    out = {}
    for key, _ in rows:
        if key is None:
            continue
        if descending:
            out[key] = sum(v for k, v in rows if k is not None and k >= key)
        else:
            out[key] = sum(v for k, v in rows if k is not None and k <= key)
    return out


def _check_running(spark, rows, descending, keys_per_bucket):
    df = spark.createDataFrame(rows, "k bigint, v bigint")
    got = running_total(df, "k", "v", "cum", descending=descending, keys_per_bucket=keys_per_bucket)
    expected = _brute_running(rows, descending)
    result = got.collect()
    assert len(result) == len(rows)
    for row in result:
        if row.k is not None:
            assert row.cum == expected[row.k], (row, expected[row.k])


def test_running_total_one_bucket_with_ties(spark):
    rows = [(5, 1), (3, 2), (5, 4), (1, 8), (9, 16), (3, 32)]
    _check_running(spark, rows, descending=True, keys_per_bucket=1_000)
    _check_running(spark, rows, descending=False, keys_per_bucket=1_000)


def test_running_total_many_buckets(spark):
    rng = random.Random(3)
    rows = [(rng.randint(-50, 400), rng.randint(-5, 20)) for _ in range(600)]
    _check_running(spark, rows, descending=True, keys_per_bucket=25)
    _check_running(spark, rows, descending=False, keys_per_bucket=25)


def test_next_event_across_days(spark):
    rng = random.Random(11)
    base = dt.datetime(2022, 3, 1)
    rows = set()
    for customer in ["a", "b", "hot", None]:
        n = 300 if customer == "hot" else 15
        for _ in range(n):
            rows.add((customer, base + dt.timedelta(minutes=rng.randint(0, 60 * 24 * 20))))
    rows = sorted(rows, key=repr)
    df = spark.createDataFrame(rows, "c string, t timestamp_ntz")
    got = {(r.c, r.t): r.nxt for r in next_event(df, ["c"], "t", "nxt").collect()}
    by_customer = defaultdict(list)
    for c, t in rows:
        by_customer[c].append(t)
    for c, times in by_customer.items():
        times.sort()
        for i, t in enumerate(times):
            want = times[i + 1] if i + 1 < len(times) else None
            assert got[(c, t)] == want


def test_value_counts_counts_non_null(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,), ("b ",), ("b",)], "c string")
    got = {r.c: r.n for r in value_counts(df, "c", "n").collect()}
    assert got == {"a": 2, None: 0, "b ": 1, "b": 1}


def test_column_profile_matches_python(spark):
    rows = [("x", 1), ("x", None), (None, 2), ("X", 2), ("x ", 3)]
    df = spark.createDataFrame(rows, "s string, n int")
    got = {r.column_name: (r.total_rows, r.null_count, r.distinct_count) for r in column_profile(df).collect()}
    for i, name in enumerate(["s", "n"]):
        values = [r[i] for r in rows]
        distinct = len(Counter(v for v in values if v is not None))
        assert got[name] == (len(rows), values.count(None), distinct)


def test_null_keys_come_last_in_a_descending_running_total(spark):
    df = spark.createDataFrame([(5, 1), (3, 2), (None, 100)], "k int, v int")
    got = {r.k: r.cum for r in running_total(df, "k", "v", "cum", descending=True).collect()}
    assert got == {5: 1, 3: 3, None: 103}
