"""The chain's stock and sales as lasting tables, arranged alike."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.plans.toy_chain.rates import PAIR
from shelfwise.sources.bucketed import open_bucketed, write_bucketed

TABLES = ("stock_levels", "toy_sales")


def open_stock_and_sales(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The stored tables; they join on store and product without a shuffle."""
    stock, sales = (open_bucketed(spark, root, table, PAIR) for table in TABLES)
    return stock, sales


def store_stock_and_sales(stock: DataFrame, sales: DataFrame, root: str, buckets: int | None = None) -> DataFrame:
    """Store both tables below ``root`` in the place of earlier ones, and count them.

    ``buckets`` is the session's number of shuffle partitions by default. The counts
    come from joining the stored tables: rows, and different pairs of store and product.
    """
    spark = stock.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    for table, rows in zip(TABLES, (stock, sales), strict=True):
        write_bucketed(rows, root, table, PAIR, buckets)
    sides = [side.groupBy(*PAIR).agg(F.count(F.lit(1)).alias(name)) for side, name in zip(open_stock_and_sales(spark, root), TABLES, strict=True)]
    pairs = sides[0].join(sides[1], PAIR, "full")
    counts = [F.struct(F.lit(t).alias("table_name"), F.coalesce(F.sum(t), F.lit(0)).alias("rows_stored"), F.count(t).alias("store_products")) for t in TABLES]
    return pairs.agg(F.array(*counts).alias("both")).select(F.explode("both").alias("one")).select("one.*")
