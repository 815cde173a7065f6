"""Products that were probably listed twice under the same or a similar name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.similarity import similar_sets

PIECE_CHARS = 3


def compared_form(name: Column) -> Column:
    """Lower case, with white space as single spaces and none at either end."""
    return F.trim(F.regexp_replace(F.lower(name), r"(?U)\s+", " "))


def name_pieces(form: Column) -> Column:
    """The different runs of three characters; a shorter text is its own piece."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(form) - PIECE_CHARS + 1, F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda i: F.substring(form, i, F.lit(PIECE_CHARS))))


def relisted_products(products: DataFrame, min_percent: int = 70) -> DataFrame:
    """Pairs of catalog rows whose names share ``min_percent`` of their pieces.

    Names that differ in case or white space only are equal, with similarity 1.
    Equal names are compared with others once, not for each of their products.
    """
    named = products.select("product_id", "product_name", compared_form(F.col("product_name")).alias("_form"))
    forms = named.select("_form").distinct().withColumn("_pieces", name_pieces(F.col("_form")))
    similar = similar_sets(forms, "_form", "_pieces", min_percent)
    other = named.select(*(F.col(c).alias(f"_other{c}") for c in named.columns))
    same = named.join(other, (F.col("_form") == F.col("_other_form")) & (F.col("product_id") < F.col("_otherproduct_id")))
    alike = named.join(similar, F.col("_form") == F.col("first")).join(other, F.col("second") == F.col("_other_form"))
    a, b = (F.struct(F.col(f"{p}product_id").alias("id"), F.col(f"{p}product_name").alias("name")) for p in ("", "_other"))
    pairs = same.select(a.alias("a"), b.alias("b"), F.lit(1.0).alias("similarity")).unionByName(
        alike.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"), "similarity")
    )
    return pairs.select(
        F.col("a.id").alias("product_id"), F.col("b.id").alias("other_product_id"),
        F.col("a.name").alias("product_name"), F.col("b.name").alias("other_product_name"), "similarity",
    )
