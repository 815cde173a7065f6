"""Scalar helpers: amounts, exact ratios, minute boundaries, quoted names."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfwise.functions.calendar import minute_boundaries, parse_timestamp
from shelfwise.functions.money import is_unreadable_amount, parse_amount
from shelfwise.functions.numeric import percent, rounded_ratio
from shelfwise.functions.text import count_quoted_names


def test_parse_amount(spark):
    rows = [
        ("$9.99 ", Decimal("9.99"), False),
        ("$9.99", Decimal("9.99"), False),
        ("$1,299.00 ", Decimal("1299.00"), False),
        ("1.005", Decimal("1.01"), False),
        ("-2.345", Decimal("-2.35"), False),
        ("N/A", None, True),
        ("TBD ", None, True),
        (None, None, False),
    ]
    df = spark.createDataFrame([(r[0],) for r in rows], "t string")
    out = df.select(parse_amount(F.col("t")).alias("v"), is_unreadable_amount(F.col("t")).alias("bad"))
    assert out.schema["v"].dataType.simpleString() == "decimal(10,2)"
    got = [(r.v, r.bad) for r in out.collect()]
    assert got == [(r[1], r[2]) for r in rows]


def _expected_ratio(n: int, d: int, factor: int, scale: int) -> Decimal | None:
    if d == 0:
        return None
    exact = Decimal(factor * n) / Decimal(d)
    quant = Decimal(1).scaleb(-scale)
    magnitude = (abs(Decimal(factor * n)) / abs(Decimal(d))).quantize(quant, rounding=ROUND_HALF_UP)
    return magnitude if exact >= 0 else -magnitude


@settings(max_examples=25, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(-10**15, 10**15), st.integers(-10**12, 10**12)),
        min_size=1, max_size=30,
    )
)
def test_rounded_ratio_is_exact(spark, pairs):
    df = spark.createDataFrame(pairs, "n bigint, d bigint")
    out = df.select(
        percent(F.col("n"), F.col("d"), 5, "decimal(38,5)").alias("p"),
        rounded_ratio(F.col("n"), F.col("d"), 2, "decimal(38,2)").alias("r"),
    ).collect()
    for (n, d), row in zip(pairs, out):
        assert row.p == _expected_ratio(n, d, 100, 5)
        assert row.r == _expected_ratio(n, d, 1, 2)


def test_rounded_ratio_halves_and_decimal_inputs(spark):
    df = spark.createDataFrame(
        [(Decimal("26.75"), 3), (Decimal("-0.05"), 2), (Decimal("1.00"), 0), (None, 4)],
        "amount decimal(38,2), n bigint",
    )
    out = df.select(
        rounded_ratio(F.col("amount"), F.col("n"), 2, "decimal(18,2)", num_scale=2).alias("a")
    )
    assert [r.a for r in out.collect()] == [Decimal("8.92"), Decimal("-0.03"), None, None]


def test_percent_of_double_rounding_trap(spark):
    # 100 * 1 / 20000001 = 0.0000049999...: rounding to 6 places first would give 0.00001.
    df = spark.createDataFrame([(1, 20000001)], "n bigint, d bigint")
    assert df.select(percent(F.col("n"), F.col("d"), 5, "decimal(10,5)")).first()[0] == Decimal("0.00000")


def test_minute_boundaries_count_clock_minutes(spark):
    df = spark.createDataFrame(
        [
            ("2022-03-01 10:00:59", "2022-03-01 10:01:00", 1),
            ("2022-03-01 10:00:00", "2022-03-01 10:00:59", 0),
            ("2022-03-27 01:59:59", "2022-03-27 03:00:00", 61),
            ("1969-12-31 23:59:59", "1970-01-01 00:00:00", 1),
        ],
        "a string, b string, want int",
    )
    out = df.select(
        minute_boundaries(parse_timestamp(F.col("a")), parse_timestamp(F.col("b"))).alias("m"), "want"
    ).collect()
    assert [r.m for r in out] == [r.want for r in out]


def test_minute_boundaries_ignore_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        df = spark.createDataFrame([("2022-03-27 01:59:59", "2022-03-27 03:00:00")], "a string, b string")
        got = df.select(minute_boundaries(parse_timestamp(F.col("a")), parse_timestamp(F.col("b")))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == 61


def test_parse_timestamp_is_zone_free(spark):
    df = spark.createDataFrame([("2022-03-01 10:00:59",), ("garbage",)], "t string")
    out = df.select(parse_timestamp(F.col("t")).alias("ts"))
    assert out.schema["ts"].dataType.simpleString() == "timestamp_ntz"
    assert [r.ts for r in out.collect()] == [dt.datetime(2022, 3, 1, 10, 0, 59), None]


def test_count_quoted_names(spark):
    df = spark.createDataFrame(
        [("['Ana Bel', 'Tor Vo']",), ("['Solo']",), ("[]",), (None,)], "p string"
    )
    assert [r[0] for r in df.select(count_quoted_names(F.col("p"))).collect()] == [2, 1, 0, None]
