"""Daily unit forecasts per store and product.

Each pair has one daily rate, pooled over the whole sales history (see
:mod:`.rates`). The calendar scales it: how much the chain sells on a weekday,
and in a month of the year beyond what its weekdays explain. Both are taken over
all stores and products, from one figure per calendar day.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.plans.toy_chain.rates import PAIR, sales_history, with_daily_rates


def calendar_factors(units_by_day: dict[dt.date, int], days: list[dt.date]) -> list[float]:
    """Expected units of each of ``days`` relative to an average day.

    Days without sales count as zero. A month that the history lacks has no
    season.
    """
    if not units_by_day or not sum(units_by_day.values()):
        return [1.0] * len(days)
    first, last = min(units_by_day), max(units_by_day)
    known = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    mean = sum(units_by_day.values()) / len(known)

    def relative(key, expected) -> dict[int, float]:
        sold, usual = defaultdict(float), defaultdict(float)
        for day in known:
            sold[key(day)] += units_by_day.get(day, 0)
            usual[key(day)] += expected(day)
        return {k: sold[k] / usual[k] if usual[k] else 1.0 for k in usual}

    weekday = relative(dt.date.weekday, lambda day: mean)
    month = relative(lambda day: day.month, lambda day: mean * weekday[day.weekday()])
    return [weekday.get(day.weekday(), 1.0) * month.get(day.month, 1.0) for day in days]


def daily_units_forecast(
    sales: DataFrame, horizon_days: int = 28, as_of: dt.date | None = None, prior_days: float = 56.0
) -> DataFrame:
    """Forecast units for each pair that ever sold, on each of the
    ``horizon_days`` days after ``as_of`` (default: the last sale date). Sales
    after ``as_of`` are not looked at.

    Columns: store_id, product_id, forecast_date, weekday, forecast_units.
    """
    history = sales_history(sales.where(F.col("sale_date") <= F.lit(as_of)) if as_of else sales)
    last = as_of or history.last_day
    days = [last + dt.timedelta(days=i + 1) for i in range(horizon_days)] if last else []
    factors = calendar_factors(history.units_by_day, days)
    ahead = F.array(*(F.struct(F.lit(d).alias("day"), F.lit(f).alias("factor")) for d, f in zip(days, factors, strict=True)))
    if not days:
        ahead = F.lit(None).cast("array<struct<day: date, factor: double>>")
    rates = with_daily_rates(history.pairs.select(*PAIR), history, prior_days)
    return rates.select(*PAIR, "daily_rate", F.explode(ahead).alias("ahead")).select(
        *PAIR,
        F.col("ahead.day").alias("forecast_date"),
        F.dayofweek("ahead.day").alias("weekday"),
        (F.col("daily_rate") * F.col("ahead.factor")).alias("forecast_units"),
    )
