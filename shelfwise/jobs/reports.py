"""Whole studies in one run: every analysis of a study, written to a folder.

Each report stages the intermediate that several analyses share (the
site-day stock balances, the clean invoice lines, the joined meetings) once
as a table, computes every analysis from it, writes each result as Parquet
below ``out_dir`` and returns one row per result: its name, row count and
path. ``out_dir`` defaults to a fresh folder below ``spark.checkpoint.dir``. The
shared intermediate is removed once all results are written.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.plans.invoices import cleaning, customers, ranking, segments, summaries
from shelfwise.plans.meals import conversion, propensity
from shelfwise.plans.toy_chain import catalog, forecast, sales as sales_plans, stock as stock_plans
from shelfwise.session import new_folder
from shelfwise.sources import ingest
from shelfwise.sources.staging import materialize, release, stage
from shelfwise.sources.tables import read_table


# Results written at the same time. Most results are small, so their jobs
# are short and leave executors idle; several in flight keep them busy.
CONCURRENT_WRITES = 4


def _write_all(spark: SparkSession, results: dict[str, DataFrame], out_dir: str, staged: DataFrame) -> DataFrame:
    def write(item: tuple[str, DataFrame]) -> DataFrame:
        name, df = item
        path = f"{out_dir}/{name}"
        df.write.mode("errorifexists").parquet(path)
        return (
            spark.read.parquet(path)
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("analysis"), "rows", F.lit(path).alias("path"))
        )

    with ThreadPoolExecutor(max_workers=CONCURRENT_WRITES) as pool:
        rows = list(pool.map(write, results.items()))
    release(staged)
    return reduce(DataFrame.unionByName, rows)


def toy_chain_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Profit, seasonality, stock-out and stock-value results of the store chain."""
    out_dir = out_dir or new_folder(spark, "reports/toy_chain")
    raw_products = read_table(spark, tables_dir, "toy_products")
    ingested = ingest.ingest_toy_products(raw_products, f"{out_dir}/ingested")
    products = raw_products
    stores = read_table(spark, tables_dir, "toy_stores")
    stock = read_table(spark, tables_dir, "stock_levels")
    sales = read_table(spark, tables_dir, "toy_sales")

    daily = stage(stock_plans.site_balances(stock, stores, sales, products, "day"), "site_day_balances")
    monthly = stock_plans.monthly_from_daily(daily)
    gaps = stock_plans.stockout_gaps_from(daily)
    results = {
        "products_quarantine": spark.read.parquet(ingested.quarantine_path),
        "products_per_category": catalog.products_per_category(products),
        "product_name_counts": catalog.product_name_counts(products),
        "unit_margin": catalog.unit_margin(products),
        "stores_per_city": catalog.stores_per_city(stores),
        "daily_units": sales_plans.daily_units(sales),
        "monthly_units": sales_plans.monthly_units(sales),
        "cumulative_units": sales_plans.cumulative_units(sales),
        "category_profit": sales_plans.category_profit(sales, products),
        "category_location_profit": sales_plans.category_location_profit(sales, products, stores),
        "price_point_vs_location_max": sales_plans.price_point_vs_location_max(
            sales, products, stores
        ),
        "category_vs_location_max": sales_plans.category_vs_location_max(sales, products, stores),
        "store_profit": sales_plans.store_profit(sales, products, stores),
        "top_product_per_city": sales_plans.top_product_per_city(sales, products, stores),
        "category_seasonality": sales_plans.category_seasonality(sales, products),
        "seasonality_pivot": sales_plans.seasonality_pivot(sales, products),
        "category_monthly_profit": sales_plans.category_monthly_profit(sales, products),
        "monthly_stockouts": stock_plans.monthly_stockouts_from(monthly),
        "monthly_stockouts_with_oversold": stock_plans.monthly_stockouts_from(
            monthly, include_oversold=True
        ),
        "monthly_stockouts_stock_once": stock_plans.monthly_stockouts_stock_once(
            stock, stores, sales, products
        ),
        "daily_stockouts": stock_plans.daily_stockouts_from(daily),
        "stockout_gaps": gaps,
        "site_stockout_rate": stock_plans.site_stockout_rate_from(daily),
        "rapid_stockouts": stock_plans.rapid_stockouts_from(gaps),
        "mean_days_between_stockouts": stock_plans.mean_days_between_stockouts_from(gaps),
        "month_end_stock_value": stock_plans.month_end_stock_from(daily, products, "price"),
        "month_end_stock_cost": stock_plans.month_end_stock_from(daily, products, "cost"),
        "sales_without_stock_row": stock_plans.sales_without_stock_row(sales, stock),
        "stock_days_of_cover": stock_plans.stock_days_of_cover(stock, sales),
        "daily_units_forecast": forecast.daily_units_forecast(sales),
    }
    return _write_all(spark, results, out_dir, daily)


def invoice_lines_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the raw lines, stage them, then rank products and describe customers."""
    out_dir = out_dir or new_folder(spark, "reports/invoice_lines")
    raw = read_table(spark, tables_dir, "invoice_lines")
    clean = stage(cleaning.clean_invoice_lines(raw), "clean_invoice_lines")
    per_customer = materialize(customers.per_customer(clean))
    results = {
        "invoice_lines_profile": summaries.invoice_lines_profile(raw),
        "product_pareto": ranking.product_pareto(clean),
        "cancellation_pareto": ranking.cancellation_pareto(clean),
        "product_revenue_pareto": ranking.product_revenue_pareto(clean),
        "approx_top_stock_codes": ranking.approx_top_stock_codes(clean),
        "customer_spend": customers.customer_spend_from(per_customer),
        "customer_line_spend": customers.customer_line_spend_from(per_customer),
        "purchase_gaps": customers.purchase_gaps(clean),
        "one_time_customers": customers.one_time_customers(clean),
        "one_time_invoice_customers": customers.one_time_invoice_customers(clean),
        "country_sales_summary": summaries.country_sales_summary(clean),
        "monthly_cancellation_rate": summaries.monthly_cancellation_rate(clean),
        "country_monthly_revenue": summaries.country_monthly_revenue(clean),
        "approx_distinct_customers_by_country": summaries.approx_distinct_customers_by_country(
            clean
        ),
        "approx_daily_active_customers": summaries.approx_daily_active_customers(clean),
        "customer_segments": segments.customer_segments(clean),
    }
    return _write_all(spark, results, out_dir, clean)


def meal_conversion_report(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join meals, leads and representatives, then rate conversion."""
    out_dir = out_dir or new_folder(spark, "reports/meal_conversion")
    meals = read_table(spark, tables_dir, "meal_invoices")
    leads = read_table(spark, tables_dir, "order_leads")
    outcomes = stage(
        conversion.meeting_outcomes(
            meals,
            leads,
            read_table(spark, tables_dir, "sales_team"),
        ),
        "meeting_outcomes",
    )
    results = {
        "conversion_by_meal": conversion.conversion_by_meal(outcomes),
        "conversion_price_gap": conversion.conversion_price_gap(outcomes),
        "conversion_by_rep": conversion.conversion_by_rep(outcomes),
        "rep_converted_value": conversion.rep_converted_value(outcomes),
        "rep_meal_mix": conversion.rep_meal_mix(outcomes),
        "conversion_by_participants": conversion.conversion_by_participants(outcomes),
        "approx_meal_price_quantiles": conversion.approx_meal_price_quantiles(meals),
        "conversion_propensity": propensity.conversion_propensity(outcomes, leads),
    }
    return _write_all(spark, results, out_dir, outcomes)
