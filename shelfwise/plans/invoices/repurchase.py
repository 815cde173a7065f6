"""The chance that a customer buys again.

Each customer is taken to buy on random days at a steady rate of their own, and to
leave for good with some chance after any purchase. Rates follow a gamma
distribution over all customers and the chance of leaving a beta distribution
(Batislam and others, 2007). So a pause says much about a customer who used to buy
every week, and little about one who buys twice a year.

The likelihood needs only the number of purchase days and the first and last of
them. Customers who agree in these are counted together, and the four parameters are
found by evaluating many candidates in one pass over the counts.
"""

from __future__ import annotations

import datetime as dt
import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.special import log_gamma_of
from shelfwise.plans.invoices.cleaning import purchases
from shelfwise.sources.staging import materialize

HORIZON_DAYS = 90
# Passes of the search for which one job finds the likelihoods, if all go one way.
AHEAD = 7
# Candidates whose likelihoods a task finds at a time; each needs a few numbers for each customer.
CANDIDATES = 32


@dataclass(frozen=True)
class BuyingModel:
    """``rate`` and ``scale`` of the gamma distribution, ``leave`` and ``stay`` of the
    beta distribution."""

    rate: float = 1.0
    scale: float = 30.0
    leave: float = 1.0
    stay: float = 5.0


def purchase_histories(clean: DataFrame) -> DataFrame:
    """Number of purchase days of each customer, with the first and the last."""
    days = purchases(clean).select("customer_id", F.to_date("invoice_date").alias("day")).distinct()
    return days.groupBy("customer_id").agg(
        F.count("day").alias("purchase_days"), F.min("day").alias("first_purchase"), F.max("day").alias("last_purchase")
    )


def _figures(as_of: dt.date) -> list[Column]:
    """Repeat purchases, and days from the first purchase to the last and to ``as_of``."""
    return [
        (F.col("purchase_days") - 1).cast("double").alias("x"),
        F.datediff("last_purchase", "first_purchase").cast("double").alias("seen"),
        F.datediff(F.lit(as_of), "first_purchase").cast("double").alias("known"),
    ]


def _log_likelihoods(x: np.ndarray, seen: np.ndarray, known: np.ndarray, counts: np.ndarray, tried: np.ndarray) -> np.ndarray:
    """The log-likelihood of all customers under each row of ``tried``: r, alpha, a and b.

    Few numbers of purchases differ, so terms of these alone are found once for each.
    """
    different, place = np.unique(x, return_inverse=True)
    totals = []
    for some in np.array_split(tried, -(-len(tried) // CANDIDATES)):
        r, alpha, a, b = (v[:, None] for v in some.T)
        buying = log_gamma_of(r + different) - log_gamma_of(r) + r * np.log(alpha)
        # Never left, or left after the last purchase.
        staying = log_gamma_of(b + different + 1) - log_gamma_of(b) + log_gamma_of(a + b) - log_gamma_of(a + b + different + 1)
        here = -(r + x) * np.log(alpha + known)
        gone = np.log(a / (b + different))[:, place] - (r + x) * np.log(alpha + seen)
        totals.append(((buying + staying)[:, place] + np.logaddexp(here, gone)) @ counts)
    return np.concatenate(totals)


def _around(point: tuple[float, ...], step: float) -> dict[tuple[float, ...], float]:
    """The candidates a long and a short step away from ``point``, with the step's size.

    Logarithms are rounded, so that a candidate is the same from whichever side it is reached.
    """
    moves = [(size, d) for size in (step, step / 4) for d in itertools.product((0, -1, 1), repeat=4)]
    tried = {tuple(round(p + size * x, 9) for p, x in zip(point, move, strict=True)): size for size, move in moves}
    return {t: size for t, size in tried.items() if all(-9 < p < 12 for p in t)}


def fit_buying_model(histories: DataFrame, as_of: dt.date) -> BuyingModel:
    """The most likely parameters, to a few percent.

    Each pass tries a long and a short step from the best parameters so far in all 80
    directions. Steps shrink once a short one, or none, is the best. Only one figure for
    each candidate reaches the driver.
    """
    # Dealt out again, as a few bytes for each customer would otherwise end up in one task.
    tasks = histories.sparkSession.sparkContext.defaultParallelism
    alike = histories.select(*_figures(as_of)).groupBy("x", "seen", "known").count()
    alike = materialize(alike.repartition(tasks, "x", "seen", "known"))
    start = BuyingModel()
    best = tuple(round(math.log(v), 9) for v in (start.rate, start.scale, start.leave, start.stay))
    step, move, totals = 1.0, None, {}
    anyone = not alike.isEmpty()
    while step > 0.04 and anyone:
        tried = _around(best, step)
        if not tried.keys() <= totals.keys():
            # Passes often go on in one direction, so what they would need is found ahead.
            ahead = [tuple(p + i * d for p, d in zip(best, move, strict=True)) for i in range(1, AHEAD + 1)] if move else []
            wanted = list(dict.fromkeys(t for point in (best, *ahead) for t in _around(point, step)))
            totals = dict(zip(wanted, _total_likelihoods(alike, np.exp(np.array(wanted))), strict=True))
        winner = max(tried, key=totals.get)
        if winner == best or tried[winner] < step:
            step /= 4
        move = tuple(w - p for w, p in zip(winner, best, strict=True)) if winner != best else None
        best = winner
    return BuyingModel(*(math.exp(p) for p in best))


def _total_likelihoods(alike: DataFrame, tried: np.ndarray) -> np.ndarray:
    """The log-likelihood of each candidate, summed over the tasks."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = (batch.column(c).to_numpy().astype("float64") for c in ("x", "seen", "known", "count"))
            yield pa.record_batch({"i": np.arange(len(tried)), "part": _log_likelihoods(*columns, tried)})

    parts = alike.mapInArrow(of_batches, "i long, part double").groupBy("i").agg(F.sum("part").alias("total"))
    found = {r.i: r.total for r in parts.collect()}
    return np.array([found[i] for i in range(len(tried))])


def with_chance(histories: DataFrame, model: BuyingModel, as_of: dt.date, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Add ``chance``: that the customer buys within ``horizon_days`` after ``as_of``."""
    x, seen, known = _figures(as_of)
    shape = F.lit(model.rate) + x
    left = model.leave / (model.stay + x) * ((model.scale + known) / (model.scale + seen)) ** shape
    buys = 1 - ((model.scale + known) / (model.scale + known + horizon_days)) ** shape
    return histories.withColumn("chance", buys / (1 + left))


def _last_day(histories: DataFrame) -> dt.date:
    return histories.agg(F.max("last_purchase")).first()[0] or dt.date(1970, 1, 1)


def repurchase_chance(clean: DataFrame) -> DataFrame:
    """Chance of each customer to buy in the 90 days after the last purchase of all."""
    histories = materialize(purchase_histories(clean))
    as_of = _last_day(histories)
    return with_chance(histories, fit_buying_model(histories, as_of), as_of)


def repurchase_calibration(clean: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Chances learnt without the last days, beside who did buy in them.

    One row for each tenth of the scale: customers, the mean chance that they got, and
    the share that bought.
    """
    days = purchases(clean).withColumn("_day", F.to_date("invoice_date"))
    last = days.agg(F.max("_day")).first()[0] or dt.date(1970, 1, 1)
    cut = last - dt.timedelta(days=horizon_days)
    histories = materialize(purchase_histories(days.where(F.col("_day") <= F.lit(cut))))
    chances = with_chance(histories, fit_buying_model(histories, cut), cut, horizon_days)
    later = days.where(F.col("_day") > F.lit(cut)).select("customer_id", F.lit(1.0).alias("_bought")).distinct()
    tenth = F.least(F.floor(F.col("chance") * 10), F.lit(9)).cast("int").alias("tenth")
    return chances.join(later, "customer_id", "left").groupBy(tenth).agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("chance").alias("mean_chance"),
        F.avg(F.coalesce("_bought", F.lit(0.0))).alias("share_bought"),
    )
