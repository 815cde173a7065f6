"""The toy catalog and store directory: typing and profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.money import is_unreadable_amount, parse_amount
from shelfwise.operators.profile import value_counts

AMOUNT_COLUMNS = ("product_cost", "product_price")


def typed_products(products: DataFrame) -> DataFrame:
    """The catalog with cost and price as decimal(10,2); unreadable text is null."""
    return products.select(
        "product_id",
        "product_name",
        "product_category",
        *[parse_amount(F.col(c)).alias(c) for c in AMOUNT_COLUMNS],
    )


def split_readable_products(products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the raw catalog into typed readable rows and a quarantine.

    The quarantine keeps the raw row and names the first unreadable amount
    column in ``failed_column``; together the two parts hold every row once.
    """
    failed = F.coalesce(
        *[F.when(is_unreadable_amount(F.col(c)), F.lit(c)) for c in AMOUNT_COLUMNS]
    )
    flagged = products.withColumn("failed_column", failed)
    readable = typed_products(flagged.where(F.col("failed_column").isNull()).drop("failed_column"))
    quarantine = flagged.where(F.col("failed_column").isNotNull())
    return readable, quarantine


def margin(products_typed: DataFrame) -> DataFrame:
    """product_id with ``margin`` = price - cost, null when either is null."""
    return products_typed.select(
        "product_id",
        "product_name",
        "product_category",
        "product_price",
        "product_cost",
        (F.col("product_price") - F.col("product_cost")).alias("margin"),
    )


def products_per_category(products: DataFrame) -> DataFrame:
    """Rows per category value; the null category shows 0, as ``COUNT(c)``."""
    return value_counts(products, "product_category", "total_categories")


def product_name_counts(products: DataFrame) -> DataFrame:
    """Rows per product name; a count above one means a re-listed name."""
    return value_counts(products, "product_name", "total_products")


def unit_margin(products: DataFrame) -> DataFrame:
    """Each catalog row's price minus cost, exact, null when an amount is unreadable."""
    typed = typed_products(products)
    return typed.select(
        "product_name",
        (F.col("product_price") - F.col("product_cost")).alias("profit_per_product"),
    )


def stores_per_city(stores: DataFrame) -> DataFrame:
    """Stores per city, largest first."""
    counts = value_counts(stores, "store_city", "total_stores", counted="store_id")
    return counts.orderBy(F.col("total_stores").desc())
