"""Invoice-line analyses as jobs: ``job(spark, tables_dir)`` reads the raw
``invoice_lines`` table from ``tables_dir`` and returns a lazy DataFrame.

Analyses of clean lines compute the cleansing in the same plan; to run
several of them over one cleansing, stage it once with
:func:`clean_invoice_lines` (see also ``shelfwise.jobs.reports``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.plans.invoices import (
    associations,
    cleaning,
    customers,
    journeys,
    ranking,
    recommendations,
    repurchase,
    segments,
    summaries,
)
from shelfwise.sources.staging import stage
from shelfwise.sources.tables import read_table


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "invoice_lines")


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_invoice_lines(_raw(spark, tables_dir))


def clean_invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean lines, staged as a table below the shared folder."""
    return stage(_clean(spark, tables_dir), "clean_invoice_lines")


def product_pareto(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.product_pareto(_clean(spark, tables_dir))


def cancellation_pareto(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.cancellation_pareto(_clean(spark, tables_dir))


def product_revenue_pareto(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.product_revenue_pareto(_clean(spark, tables_dir))


def approx_top_stock_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.approx_top_stock_codes(_clean(spark, tables_dir))


def customer_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_spend(_clean(spark, tables_dir))


def customer_line_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_line_spend(_clean(spark, tables_dir))


def purchase_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.purchase_gaps(_clean(spark, tables_dir))


def one_time_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.one_time_customers(_clean(spark, tables_dir))


def one_time_invoice_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.one_time_invoice_customers(_clean(spark, tables_dir))


def customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.customer_segments(_clean(spark, tables_dir))


def country_sales_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.country_sales_summary(_clean(spark, tables_dir))


def country_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.country_monthly_revenue(_clean(spark, tables_dir))


def monthly_cancellation_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.monthly_cancellation_rate(_clean(spark, tables_dir))


def invoice_lines_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.invoice_lines_profile(_raw(spark, tables_dir))


def approx_distinct_customers_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.approx_distinct_customers_by_country(_clean(spark, tables_dir))


def approx_daily_active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.approx_daily_active_customers(_clean(spark, tables_dir))


def product_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.product_directory(_raw(spark, tables_dir))


def customer_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journeys.customer_cohorts(_clean(spark, tables_dir))


def cancellation_origins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journeys.cancellation_origins(_clean(spark, tables_dir))


def product_associations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return associations.product_associations(_clean(spark, tables_dir))


def product_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recommendations.product_recommendations(_clean(spark, tables_dir))


def repurchase_chance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chances, after a trial without the last 90 days.

    The trial's calibration is staged as the view ``repurchase_calibration``.
    """
    clean = stage(_clean(spark, tables_dir), "clean_invoice_lines")
    stage(repurchase.repurchase_calibration(clean), "repurchase_calibration")
    return repurchase.repurchase_chance(clean)
