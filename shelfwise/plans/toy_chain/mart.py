"""The chain's sales table for further analysis, with unmatched sales set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.money import parse_amount

MART_COLUMNS = [
    "sale_id", "sale_date", "store_id", "store_city", "store_location", "product_id",
    "product_name", "product_category", "units", "revenue", "profit",
]


def priced_sales(sales: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Each sale once, with its store, product, revenue, profit and ``reason``.

    Of the rows of a sale, the greatest by date, store, product and units stands
    for it, with null units lowest. ``reason`` is null, or says whether the
    store or the product is unknown. An amount that cannot be read is null.
    """
    row = F.max(F.struct("sale_date", "store_id", "product_id", "units")).alias("row")
    once = sales.groupBy("sale_id").agg(row).select("sale_id", "row.*")
    price, cost = parse_amount(F.col("product_price")), parse_amount(F.col("product_cost"))
    known_products = products.select(
        "product_id", "product_name", "product_category", price.alias("price"), (price - cost).alias("margin"),
        F.lit(True).alias("has_product"),
    )
    known_stores = stores.select("store_id", "store_city", "store_location", F.lit(True).alias("has_store"))
    reason = F.when(F.col("has_store").isNull(), "unknown store").when(F.col("has_product").isNull(), "unknown product")
    return (
        once.join(known_products, "product_id", "left")
        .join(known_stores, "store_id", "left")
        .withColumn("revenue", (F.col("units") * F.col("price")).cast("decimal(38,2)"))
        .withColumn("profit", (F.col("units") * F.col("margin")).cast("decimal(38,2)"))
        .select(*MART_COLUMNS, reason.alias("reason"))
    )


def write_sales_mart(sales: DataFrame, products: DataFrame, stores: DataFrame, path: str) -> DataFrame:
    """Write the sales table below a new ``path`` and return it.

    ``part=sales`` and ``part=quarantine`` are written in one pass, each divided
    by month of sale. Rows are first gathered by month, and large months are split, so
    that files have a good size. Raises if both together do not hold every sale once.
    """
    spark = sales.sparkSession
    part = F.when(F.col("reason").isNull(), "sales").otherwise("quarantine")
    priced = priced_sales(sales, products, stores).withColumns(
        {"part": part, "sale_month": F.date_format("sale_date", "yyyy-MM")}
    )
    priced.hint("rebalance", "part", "sale_month").write.partitionBy("part", "sale_month").parquet(path)
    written = spark.read.schema(priced.schema).parquet(path)
    found, expected = written.count(), sales.select("sale_id").distinct().count()
    if found != expected:
        raise ValueError(f"{found} sales were written to {path}, but there are {expected}")
    return written.where(F.col("part") == "sales").select(*MART_COLUMNS)
