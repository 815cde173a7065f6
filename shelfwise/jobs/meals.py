"""Meal-conversion analyses as jobs: ``job(spark, tables_dir)`` reads
``meal_invoices``, ``order_leads`` and ``sales_team`` from ``tables_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.plans.meals import conversion, factor_tests, propensity
from shelfwise.sources.staging import stage
from shelfwise.sources.tables import read_table


def _outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conversion.meeting_outcomes(
        read_table(spark, tables_dir, "meal_invoices"),
        read_table(spark, tables_dir, "order_leads"),
        read_table(spark, tables_dir, "sales_team"),
    )


def meeting_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The joined meetings, staged as a table below the shared folder."""
    return stage(_outcomes(spark, tables_dir), "meeting_outcomes")


def conversion_by_meal(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conversion.conversion_by_meal(_outcomes(spark, tables_dir))


def conversion_price_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conversion.conversion_price_gap(_outcomes(spark, tables_dir))


def conversion_by_rep(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conversion.conversion_by_rep(_outcomes(spark, tables_dir))


def rep_converted_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conversion.rep_converted_value(_outcomes(spark, tables_dir))


def rep_meal_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conversion.rep_meal_mix(_outcomes(spark, tables_dir))


def conversion_by_participants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conversion.conversion_by_participants(_outcomes(spark, tables_dir))


def approx_meal_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conversion.approx_meal_price_quantiles(read_table(spark, tables_dir, "meal_invoices"))


def conversion_propensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    leads = read_table(spark, tables_dir, "order_leads")
    return propensity.conversion_propensity(_outcomes(spark, tables_dir), leads)


def company_meal_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conversion.company_meal_return(
        read_table(spark, tables_dir, "meal_invoices"), read_table(spark, tables_dir, "order_leads")
    )


def conversion_factor_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return factor_tests.conversion_factor_tests(_outcomes(spark, tables_dir))
