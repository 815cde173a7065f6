"""Store-chain analyses as jobs: ``job(spark, tables_dir)`` reads the raw tables
from ``tables_dir`` and returns the analysis as a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.plans.toy_chain import arranged, balance, catalog, forecast, mart, relisted, stock_money, survival, unusual
from shelfwise.plans.toy_chain import sales as sales_plans
from shelfwise.plans.toy_chain import stock as stock_plans
from shelfwise.session import new_folder
from shelfwise.sources import ingest
from shelfwise.sources.staging import stage
from shelfwise.sources.tables import read_table, read_tables


def _sales_products(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "toy_sales"), read_table(spark, tables_dir, "toy_products")


def _sales_products_stores(spark: SparkSession, tables_dir: str):
    return (
        read_table(spark, tables_dir, "toy_sales"),
        read_table(spark, tables_dir, "toy_products"),
        read_table(spark, tables_dir, "toy_stores"),
    )


def _stock_inputs(spark: SparkSession, tables_dir: str):
    return (
        read_table(spark, tables_dir, "stock_levels"),
        read_table(spark, tables_dir, "toy_stores"),
        read_table(spark, tables_dir, "toy_sales"),
        read_table(spark, tables_dir, "toy_products"),
    )


# Catalog and directory profiles.

def products_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.products_per_category(read_table(spark, tables_dir, "toy_products"))


def product_name_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.product_name_counts(read_table(spark, tables_dir, "toy_products"))


def unit_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.unit_margin(read_table(spark, tables_dir, "toy_products"))


def stores_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.stores_per_city(read_table(spark, tables_dir, "toy_stores"))


# Units, profit and seasonality.

def daily_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_plans.daily_units(read_table(spark, tables_dir, "toy_sales"))


def monthly_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_plans.monthly_units(read_table(spark, tables_dir, "toy_sales"))


def cumulative_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_plans.cumulative_units(read_table(spark, tables_dir, "toy_sales"))


def category_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_plans.category_profit(*_sales_products(spark, tables_dir))


def category_location_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_plans.category_location_profit(*_sales_products_stores(spark, tables_dir))


def price_point_vs_location_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_plans.price_point_vs_location_max(*_sales_products_stores(spark, tables_dir))


def category_vs_location_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_plans.category_vs_location_max(*_sales_products_stores(spark, tables_dir))


def category_seasonality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_plans.category_seasonality(*_sales_products(spark, tables_dir))


def seasonality_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_plans.seasonality_pivot(*_sales_products(spark, tables_dir))


def category_monthly_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_plans.category_monthly_profit(*_sales_products(spark, tables_dir))


def store_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_plans.store_profit(*_sales_products_stores(spark, tables_dir))


def top_product_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_plans.top_product_per_city(*_sales_products_stores(spark, tables_dir))


# Stock-outs and stock value.

def stock_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger, staged as a table below the shared folder for reuse."""
    ledger = stock_plans.stock_ledger(*_stock_inputs(spark, tables_dir))
    return stage(ledger, "stock_ledger")


def monthly_stockouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stock_plans.monthly_stockouts(*_stock_inputs(spark, tables_dir))


def monthly_stockouts_with_oversold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stock_plans.monthly_stockouts_with_oversold(*_stock_inputs(spark, tables_dir))


def monthly_stockouts_stock_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stock_plans.monthly_stockouts_stock_once(*_stock_inputs(spark, tables_dir))


def daily_stockouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stock_plans.daily_stockouts(*_stock_inputs(spark, tables_dir))


def stockout_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stock_plans.stockout_gaps(*_stock_inputs(spark, tables_dir))


def rapid_stockouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stock_plans.rapid_stockouts(*_stock_inputs(spark, tables_dir))


def mean_days_between_stockouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stock_plans.mean_days_between_stockouts(*_stock_inputs(spark, tables_dir))


def month_end_stock_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stock_plans.month_end_stock(*_stock_inputs(spark, tables_dir), value_at="price")


def month_end_stock_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stock_plans.month_end_stock(*_stock_inputs(spark, tables_dir), value_at="cost")


def site_stockout_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stock_plans.site_stockout_rate(*_stock_inputs(spark, tables_dir))


def sales_without_stock_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stock_plans.sales_without_stock_row(
        read_table(spark, tables_dir, "toy_sales"), read_table(spark, tables_dir, "stock_levels")
    )


def stock_days_of_cover(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stock_plans.stock_days_of_cover(
        read_table(spark, tables_dir, "stock_levels"), read_table(spark, tables_dir, "toy_sales")
    )


def daily_units_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.daily_units_forecast(read_table(spark, tables_dir, "toy_sales"))


def stockout_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    return survival.stockout_survival(*_stock_inputs(spark, tables_dir))


def unusual_sales_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unusual.unusual_sales_days(*_sales_products(spark, tables_dir))


def relisted_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return relisted.relisted_products(read_table(spark, tables_dir, "toy_products"))


def store_stock_money(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = read_tables(spark, tables_dir, "stock_levels", "toy_sales", "toy_products", "toy_stores")
    return stock_money.store_stock_money(*tables)


def lost_sales_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stock_money.lost_sales_estimate(*read_tables(spark, tables_dir, "stock_levels", "toy_sales", "toy_products"))


def stock_transfer_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stock_money.stock_transfer_plan(*read_tables(spark, tables_dir, "stock_levels", "toy_sales", "toy_stores"))


def running_stock_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return balance.running_stock_balance(*read_tables(spark, tables_dir, "stock_counts", "stock_deliveries", "toy_sales"))


def restocking_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return balance.restocking_times(running_stock_balance(spark, tables_dir), read_table(spark, tables_dir, "toy_products"))


# Loading.

def ingest_toy_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = spark.read.parquet(f"{tables_dir.rstrip('/')}/toy_products.parquet")
    return ingest.ingest_toy_products(raw, new_folder(spark, "ingest")).table


def _ingest_as_is(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    raw = spark.read.parquet(f"{tables_dir.rstrip('/')}/{table}.parquet")
    return ingest.ingest_as_is(raw, table, new_folder(spark, "ingest")).table


def ingest_toy_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ingest_as_is(spark, tables_dir, "toy_stores")


def ingest_stock_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ingest_as_is(spark, tables_dir, "stock_levels")


def ingest_toy_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ingest_as_is(spark, tables_dir, "toy_sales")


def sales_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales table, written below the shared folder."""
    return mart.write_sales_mart(*_sales_products_stores(spark, tables_dir), new_folder(spark, "sales-mart"))


def stage_stock_and_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock and sales, stored by store and product in the session's warehouse."""
    tables = read_tables(spark, tables_dir, "stock_levels", "toy_sales")
    return arranged.store_stock_and_sales(*tables, f"{spark.conf.get('spark.sql.warehouse.dir')}/store-chain")
