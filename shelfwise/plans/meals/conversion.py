"""Business meals, the leads they may convert into, and conversion rates.

``meeting_outcomes`` attaches to each meal its lead (same order and company)
and the company's representatives; the rate analyses then count meetings per
meal type, outcome and representative. Outcomes are 1 (converted), 0 (not
converted) or null (unknown: no lead, or the meal has no date).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.numeric import percent
from shelfwise.functions.text import count_quoted_names

OUTCOME_COLUMNS = [
    "order_id", "invoice_date", "meal_id", "company_id", "participants", "meal_price",
    "type_of_meal", "company_name", "order_value", "sales_rep", "sales_rep_id", "converted",
]
RATE_TYPE = "decimal(38,2)"


def meeting_outcomes(meals: DataFrame, leads: DataFrame, team: DataFrame) -> DataFrame:
    """Each meal with its lead's company name, order value and outcome, and the
    company's sales representative.

    A meal without a date matches no lead (the test sits in the join
    condition, so the meal stays with null lead fields). Repeated leads and
    companies with two representatives multiply rows, and keys match as exact
    text. Spark broadcasts the representative table while it is small and
    otherwise sort-merge joins it on company.
    """
    m = meals.alias("m")
    lead = leads.alias("l")
    cond = (
        (F.col("m.order_id") == F.col("l.order_id"))
        & (F.col("m.company_id") == F.col("l.company_id"))
        & F.col("m.invoice_date").isNotNull()
    )
    with_lead = m.join(lead, cond, "left").select(
        "m.*", "l.company_name", "l.order_value", "l.converted"
    )
    reps = team.select("company_id", "sales_rep", "sales_rep_id")
    return with_lead.join(reps, "company_id", "left").select(*OUTCOME_COLUMNS)


def conversion_by_meal(outcomes: DataFrame) -> DataFrame:
    """Each outcome's percentage of its meal type's meetings, unknown outcomes
    included in the denominator. Rows without a meal type count nothing, so
    their rate is null.
    """
    counts = outcomes.groupBy("type_of_meal", "converted").agg(
        F.count("type_of_meal").alias("_n")
    )
    per_type = Window.partitionBy("type_of_meal")
    return counts.select(
        "type_of_meal",
        "converted",
        percent(F.col("_n"), F.sum("_n").over(per_type), 2, RATE_TYPE).alias("conv_rate"),
    )


def conversion_price_gap(outcomes: DataFrame) -> DataFrame:
    """Meetings and mean meal price per (meal type, outcome), with the price
    difference from the previous outcome (unknown, then 0, then 1) and the
    meetings times that difference.
    """
    stats = outcomes.groupBy("type_of_meal", "converted").agg(
        F.count("type_of_meal").alias("total_meals"),
        F.try_divide(
            F.sum("meal_price").cast("double"), F.count("meal_price").cast("double")
        ).alias("avg_meal_price"),
    )
    previous = Window.partitionBy("type_of_meal").orderBy(F.col("converted").asc_nulls_first())
    diff = F.col("avg_meal_price") - F.lag("avg_meal_price").over(previous)
    return (
        stats.withColumn("diff_meal_price", diff)
        .withColumn("money_spend", F.col("total_meals") * F.col("diff_meal_price"))
        .orderBy(F.col("type_of_meal"), F.col("converted").asc_nulls_first())
    )


def conversion_by_rep(outcomes: DataFrame) -> DataFrame:
    """Each representative's share of known outcomes per outcome.

    The unknown-outcome row counts 0 meetings. A representative without any
    known outcome has a null rate.
    """
    counts = outcomes.groupBy("sales_rep", "sales_rep_id", "converted").agg(
        F.count("converted").alias("count_meetings")
    )
    per_rep = Window.partitionBy("sales_rep_id")
    return counts.withColumn(
        "conv_rate",
        percent(F.col("count_meetings"), F.sum("count_meetings").over(per_rep), 2, RATE_TYPE),
    ).orderBy(
        F.col("converted").desc_nulls_last(),
        F.col("conv_rate").desc_nulls_last(),
        F.col("sales_rep").asc_nulls_first(),
    )


def rep_converted_value(outcomes: DataFrame) -> DataFrame:
    """Per representative: meetings, conversions and the order value won."""
    won = F.col("converted") == 1
    return outcomes.groupBy("sales_rep_id", "sales_rep").agg(
        F.count(F.lit(1)).alias("meetings"),
        F.count(F.when(won, F.lit(1))).alias("conversions"),
        F.sum(F.when(won, F.col("order_value"))).alias("converted_value"),
    )


def rep_meal_mix(outcomes: DataFrame) -> DataFrame:
    """Per representative and meal type: meetings, known outcomes,
    conversions and the conversion rate of the known outcomes.

    Shows which meal types each representative uses and which of them win
    orders. A cell without any known outcome has a null rate.
    """
    return (
        outcomes.groupBy("sales_rep_id", "sales_rep", "type_of_meal")
        .agg(
            F.count(F.lit(1)).alias("meetings"),
            F.count("converted").alias("known"),
            F.count(F.when(F.col("converted") == 1, F.lit(1))).alias("conversions"),
        )
        .withColumn("conv_rate", percent(F.col("conversions"), F.col("known"), 2, RATE_TYPE))
        .orderBy(
            F.col("sales_rep_id").asc_nulls_first(),
            F.col("sales_rep").asc_nulls_first(),
            F.col("type_of_meal").asc_nulls_first(),
        )
    )


def conversion_by_participants(outcomes: DataFrame) -> DataFrame:
    """Conversion rate by the number of people at the meal."""
    return (
        outcomes.withColumn("n_participants", count_quoted_names(F.col("participants")))
        .groupBy("n_participants")
        .agg(
            F.count(F.lit(1)).alias("meetings"),
            F.count("converted").alias("known"),
            F.count(F.when(F.col("converted") == 1, F.lit(1))).alias("conversions"),
        )
        .withColumn("conv_rate", percent(F.col("conversions"), F.col("known"), 2, RATE_TYPE))
        .orderBy(F.col("n_participants").asc_nulls_first())
    )


# Rank accuracy of the percentile sketch: an error of at most n / 10000 ranks.
QUANTILE_ACCURACY = 10_000


def approx_meal_price_quantiles(meals: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of meal price per meal type,
    from mergeable per-task sketches.
    """
    priced = meals.where(F.col("meal_price").isNotNull())
    stats = priced.groupBy("type_of_meal").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("meal_price", [0.5, 0.9], QUANTILE_ACCURACY).alias("_q"),
    )
    return stats.select(
        "type_of_meal",
        "n",
        F.col("_q")[0].cast("double").alias("p50"),
        F.col("_q")[1].cast("double").alias("p90"),
    )


def company_meal_return(meals: DataFrame, leads: DataFrame) -> DataFrame:
    """Per company with meals, the money spent on them beside the orders won.

    A meal or order sent several times counts once, with its greatest amount;
    an order is won if any of its rows converted. Orders without a meal count.
    """
    spend = (
        meals.groupBy("company_id", "meal_id")
        .agg(F.max("meal_price").alias("price"))
        .groupBy("company_id")
        .agg(F.count("*").alias("meals"), F.sum("price").alias("meal_spend"))
    )
    won = F.col("won") == 1
    orders = (
        leads.groupBy("company_id", "order_id")
        .agg(F.max("order_value").alias("value"), F.max((F.col("converted") == 1).cast("int")).alias("won"))
        .groupBy("company_id")
        .agg(
            F.count("*").alias("orders"),
            F.count_if(won).alias("won_orders"),
            F.sum(F.when(won, F.col("value"))).alias("won_value"),
        )
    )

    def filled(name: str, kind: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0)).cast(kind).alias(name)

    both = spend.join(orders, "company_id", "left").select(
        "company_id",
        "meals",
        filled("meal_spend", RATE_TYPE),
        filled("orders", "long"),
        filled("won_orders", "long"),
        filled("won_value", RATE_TYPE),
    )
    spent = F.nullif(F.col("meal_spend").cast("double"), F.lit(0.0))
    return both.withColumn("value_per_spend", F.col("won_value").cast("double") / spent)
