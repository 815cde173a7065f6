"""Product rankings over clean invoice lines: Pareto tables and frequent codes.

A Pareto table gives each stock code a score, its percentage of the total
(rounded to 5 places) and the running percentage in rank order, where tied
scores share one running value and the shares are rounded before they are
summed. The grand total is one number, computed by an aggregation and passed
back as a literal; the running percentage uses
:func:`shelfwise.operators.running.running_total`, so no window holds every
code in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.numeric import percent
from shelfwise.operators.running import running_total
from shelfwise.plans.invoices.cleaning import cancellations, line_value, purchases
from shelfwise.sources.staging import materialize

SHARE_TYPE = "decimal(10,5)"
CUM_TYPE = "decimal(20,5)"


def _pareto(
    scores: DataFrame,
    score_col: str,
    total_col: str,
    share_col: str,
    cum_col: str,
    score_type: str,
    descending: bool,
    score_scale: int = 0,
) -> DataFrame:
    scores = materialize(scores)
    total = scores.agg(F.sum(score_col)).first()[0]
    with_share = scores.select(
        "stock_code",
        score_col,
        F.lit(total).cast(score_type).alias(total_col),
    ).withColumn(
        share_col,
        percent(
            F.col(score_col), F.col(total_col), 5, SHARE_TYPE,
            num_scale=score_scale, den_scale=score_scale,
        ),
    )
    ranked = running_total(with_share, score_col, share_col, cum_col, descending=descending)
    order = F.col(score_col).desc() if descending else F.col(score_col).asc()
    return ranked.select(
        "stock_code", score_col, total_col, share_col, F.col(cum_col).cast(CUM_TYPE).alias(cum_col)
    ).orderBy(order, "stock_code")


def _count_times_quantity(lines: DataFrame, out: str) -> DataFrame:
    return lines.groupBy("stock_code").agg(
        (F.count("stock_code") * F.sum("quantity")).alias(out)
    )


def product_pareto(clean: DataFrame) -> DataFrame:
    """Purchase lines per code scored as (number of lines) x (total quantity),
    highest first. The score is a popularity index, not revenue.
    """
    scores = _count_times_quantity(purchases(clean), "product_sales")
    return _pareto(scores, "product_sales", "all_sales", "sales_ptc", "cum_sales", "bigint", True)


def cancellation_pareto(clean: DataFrame) -> DataFrame:
    """The same score over cancelled lines. Scores are negative, so the most
    cancelled code comes first in ascending order and the shares are positive.
    """
    scores = _count_times_quantity(cancellations(clean), "product_cancelled")
    return _pareto(
        scores, "product_cancelled", "all_cancelled", "sales_ptc", "cum_cancellation",
        "bigint", False,
    )


def product_revenue_pareto(clean: DataFrame) -> DataFrame:
    """Purchase revenue (sum of quantity x price) per code, highest first."""
    scores = purchases(clean).groupBy("stock_code").agg(
        F.sum(line_value()).cast("decimal(38,2)").alias("product_sales")
    )
    return _pareto(
        scores, "product_sales", "all_sales", "sales_ptc", "cum_sales", "decimal(38,2)", True,
        score_scale=2,
    )


def approx_top_stock_codes(clean: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Stock codes holding at least ``min_share`` of purchase lines, with their counts.

    Counting per code is a partial aggregation whose shuffle carries one row
    per code and task, so the counts are exact at no extra cost; the result
    therefore meets any approximation bound.
    """
    counts = materialize(
        purchases(clean).groupBy("stock_code").agg(F.count(F.lit(1)).alias("approx_lines"))
    )
    n = counts.agg(F.sum("approx_lines")).first()[0] or 0
    threshold: Column = F.lit(float(min_share) * n)
    return counts.where(F.col("approx_lines") >= threshold).orderBy(F.col("approx_lines").desc())
