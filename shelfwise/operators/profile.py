"""Value counts and column profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def value_counts(df: DataFrame, col: str, out_col: str, counted: str | None = None) -> DataFrame:
    """One row per distinct value of ``col`` (null included) with the number of
    rows where ``counted`` (default ``col``) is not null, as SQL's ``COUNT(c)``.
    """
    return df.groupBy(col).agg(F.count(F.col(counted or col)).alias(out_col))


def column_profile(df: DataFrame, name_col: str = "column_name") -> DataFrame:
    """Rows, nulls and exact distinct non-null values for every column of ``df``.

    All columns are unpivoted to (column, value) text pairs and counted in one
    aggregation, so the work is one scan and one shuffle of distinct pairs
    regardless of the number of columns. Text is compared exactly.
    """
    cols = df.columns
    as_text = df.select(*[F.col(c).cast("string").alias(c) for c in cols])
    pairs = as_text.unpivot([], cols, name_col, "_value")
    per_value = pairs.groupBy(name_col, "_value").agg(F.count(F.lit(1)).alias("_n"))
    return per_value.groupBy(name_col).agg(
        F.sum("_n").alias("total_rows"),
        F.coalesce(F.sum(F.when(F.col("_value").isNull(), F.col("_n"))), F.lit(0)).alias(
            "null_count"
        ),
        F.count("_value").alias("distinct_count"),
    )
