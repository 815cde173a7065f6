"""Conversion propensity of leads, learnt with Spark ML logistic regression.

Features of a meeting: its meal type, meal price, number of participants,
the company's meeting count, and the conversion rates of its company and its
representative. Rates are smoothed towards the overall rate so a company with
one meeting does not get 0% or 100%.

A rate must not tell the outcome that it is to predict. Orders are dealt into
folds, one of which is held out for evaluation. The rates of a fold come from the
meetings of the other folds, and never from held-out ones. Subtracting a meeting's
own outcome from its group's total would not do: the difference shows what it was.

Company and representative figures are aggregations joined back on their
key, never windows over a company, so a company with a very large number of
meals does not land in one task. Folds follow from a hash of the order id, which
is stable across runs and partitionings.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.text import count_quoted_names
from shelfwise.sources.staging import materialize

SMOOTHING = 5.0
FOLDS = 5
HELD_OUT = 0


@dataclass
class PropensityModel:
    model: PipelineModel
    holdout_auc: float | None
    train_rows: int
    holdout_rows: int


def _known(col: str = "converted") -> Column:
    return F.col(col).isNotNull().cast("int")


def _won(col: str = "converted") -> Column:
    return F.coalesce((F.col(col) == 1).cast("int"), F.lit(0))


def _fold() -> Column:
    return F.pmod(F.xxhash64("order_id"), F.lit(FOLDS)).cast("int")


def _other_folds() -> list[tuple[Column, Column]]:
    """For each fold, conversions and known outcomes of all others but the held-out one."""
    return [
        tuple(F.sum(F.when(~F.col("fold").isin(HELD_OUT, fold), value).otherwise(0)) for value in (_won(), _known()))
        for fold in range(FOLDS)
    ]


def _rates_by_fold(meetings: DataFrame, group: str, name: str, priors: list[float]) -> DataFrame:
    """The conversion rates of each group: an array with one for each fold, smoothed
    towards that fold's prior."""
    rates = [
        (won + F.lit(SMOOTHING * prior)) / (known + F.lit(SMOOTHING))
        for (won, known), prior in zip(_other_folds(), priors, strict=True)
    ]
    return meetings.groupBy(group).agg(F.array(*rates).alias(name))


def propensity_features(outcomes: DataFrame) -> DataFrame:
    """One row per meeting and representative with model features, ``label``
    (null when unknown) and ``holdout`` (true for the evaluation rows).

    Repeated rows count once, and a meeting with two representatives counts once
    for its company.
    """
    base = outcomes.select(
        "order_id",
        "company_id",
        "sales_rep_id",
        "converted",
        F.coalesce(F.initcap(F.trim("type_of_meal")), F.lit("Unknown")).alias("meal_type"),
        F.col("meal_price").cast("double").alias("_price"),
        count_quoted_names(F.col("participants")).alias("_people"),
    )
    rows = ["order_id", "company_id", "sales_rep_id"]
    once = [F.max(c).alias(c) for c in ("converted", "meal_type", "_price", "_people")]
    base = materialize(base.groupBy(*rows).agg(*once).withColumn("fold", _fold()))
    meetings = base.groupBy("order_id", "company_id", "fold").agg(F.max("converted").alias("converted"))
    overall = meetings.agg(*(F.coalesce(F.try_divide(won, known), F.lit(0.0)) for won, known in _other_folds()))
    priors = [float(rate) for rate in overall.first()]

    sizes = meetings.groupBy("company_id").agg(F.count(F.lit(1)).alias("company_meetings"))
    company = sizes.join(_rates_by_fold(meetings, "company_id", "company_rates", priors), "company_id")
    rep = _rates_by_fold(base, "sales_rep_id", "rep_rates", priors)
    joined = base.join(company, "company_id", "left").join(
        rep, base["sales_rep_id"].eqNullSafe(rep["sales_rep_id"]), "left"
    ).drop(rep["sales_rep_id"])
    return joined.select(
        "order_id",
        "company_id",
        "sales_rep_id",
        "meal_type",
        F.coalesce("_price", F.lit(0.0)).alias("meal_price"),
        F.col("_price").isNull().cast("double").alias("price_missing"),
        F.coalesce("_people", F.lit(0)).cast("double").alias("participants"),
        F.log1p(F.col("company_meetings").cast("double")).alias("company_log_meetings"),
        F.get("company_rates", F.col("fold")).alias("company_rate"),
        F.get("rep_rates", F.col("fold")).alias("rep_rate"),
        F.col("converted").cast("double").alias("label"),
        (F.col("fold") == HELD_OUT).alias("holdout"),
    )


NUMERIC_FEATURES = [
    "meal_price", "price_missing", "participants", "company_log_meetings", "company_rate",
    "rep_rate",
]


def _pipeline(max_iter: int, reg_param: float) -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="meal_type", outputCol="_meal_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["_meal_idx"], outputCols=["_meal_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=["_meal_vec", *NUMERIC_FEATURES], outputCol="features"),
        LogisticRegression(
            featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg_param,
            standardization=True,
        ),
    ])


def fit_propensity(features: DataFrame, max_iter: int = 30, reg_param: float = 0.01) -> PropensityModel:
    """Fit on known, non-held-out meetings; report the held-out ROC AUC."""
    known = features.where(F.col("label").isNotNull())
    train = known.where(~F.col("holdout"))
    test = known.where(F.col("holdout"))
    model = _pipeline(max_iter, reg_param).fit(train)
    n_test = test.count()
    auc = None
    if n_test and test.select("label").distinct().count() == 2:
        auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(test))
    return PropensityModel(model, auc, train.count(), n_test)


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    scored = model.transform(features)
    return scored.select(
        "order_id",
        "company_id",
        "sales_rep_id",
        "meal_type",
        "meal_price",
        "participants",
        F.col("label").cast("int").alias("converted"),
        vector_to_array("probability")[1].alias("p_convert"),
    )


def conversion_propensity(outcomes: DataFrame, leads: DataFrame) -> DataFrame:
    """Probability of conversion for every open lead with a meal: leads whose own
    outcome is not known yet. The model is fitted on the known outcomes.
    """
    features = materialize(propensity_features(outcomes))
    fitted = fit_propensity(features)
    waiting = leads.where(F.col("converted").isNull()).select("order_id", "company_id")
    open_leads = features.where(F.col("label").isNull()).join(waiting, ["order_id", "company_id"], "left_semi")
    return score(fitted.model, open_leads).drop("converted")
