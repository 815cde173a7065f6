"""Products that a customer is likely to buy next.

Purchases say what customers like, but not what they dislike. Spark ML's
alternating least squares for implicit feedback learns a few hidden tastes of each
customer and product from them; a product bought on more days weighs more.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.numbering import numbered_values
from shelfwise.plans.invoices.cleaning import purchases
from shelfwise.sources.staging import materialize

# Customer ids and product codes are numbered for the model, which takes ints.
_PAIR = ["_customer", "_product"]

# Work of one task: pairs that a step of the fit goes through, and customers whose
# products are scored. Both are few bytes for much work, so their size tells little.
PAIRS_PER_TASK = 1_000_000
CUSTOMERS_PER_TASK = 1_000

# A larger catalog is scored in several shelves, to bound the memory of a task.
PRODUCTS_PER_SHELF = 4_096


def product_recommendations(
    clean: DataFrame, per_customer: int = 10, tastes: int = 16, strength: float = 10.0, seed: int = 7
) -> DataFrame:
    """Up to ``per_customer`` products for each customer, best first, none of which
    the customer has bought.

    ``tastes`` is the number of hidden factors, and ``strength`` how much more a
    purchase counts than no purchase. Columns: customer_id, rank, stock_code, score.
    """
    days = purchases(clean).groupBy("customer_id", "stock_code").agg(
        F.count_distinct(F.to_date("invoice_date")).alias("days")
    )
    days = materialize(days)
    customers = materialize(numbered_values(days, "customer_id", "_customer"))
    products = materialize(numbered_values(days, "stock_code", "_product"))
    bought = materialize(
        days.join(customers, "customer_id").join(products, "stock_code")
        .select(*(F.col(c).cast("int").alias(c) for c in _PAIR), F.log1p(F.col("days").cast("double")).alias("weight"))
    )
    schema = "customer_id string, rank int, stock_code string, score double"
    n_pairs = bought.count()
    if not n_pairs:
        return clean.sparkSession.createDataFrame([], schema)
    # Products are few, but a step goes through all their purchases: these decide the blocks.
    model = ALS(
        userCol="_customer", itemCol="_product", ratingCol="weight", implicitPrefs=True, rank=tastes,
        alpha=strength, regParam=0.05, maxIter=8, seed=seed,
        numUserBlocks=int(clean.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        numItemBlocks=max(2, _tasks(n_pairs, PAIRS_PER_TASK)),
    ).fit(bought)
    likes = model.userFactors.select(F.col("id").alias("_customer"), F.col("features").alias("tastes"))
    traits = model.itemFactors.select(F.col("id").alias("_product"), F.col("features").alias("tastes"))
    found = materialize(_best_unbought(likes, traits, bought, customers.count(), products.count(), per_customer))
    named = found.join(customers, "_customer").join(products, "_product")
    return named.select("customer_id", "rank", "stock_code", F.col("rating").cast("double").alias("score"))


def _tasks(n: int, per_task: int) -> int:
    return -(-n // per_task)


def _dealt_out(rows: DataFrame, n_customers: int, *by: str) -> DataFrame:
    """``rows`` in as many partitions as scoring needs, which Spark then keeps."""
    return rows.repartition(_tasks(n_customers, CUSTOMERS_PER_TASK), *by)


def _best_unbought(
    likes: DataFrame, traits: DataFrame, bought: DataFrame, n_customers: int, n_products: int, per_customer: int
) -> DataFrame:
    """The best products that each customer has not bought, ranked.

    ``likes`` and ``traits`` hold the tastes of customers and products, numbered below
    ``n_customers`` and ``n_products``. Groups of customers meet the products of one shelf.
    What a customer has bought is left out before the best are chosen, so customers
    with many products need no longer lists than others.
    """
    block = ["_group", "_shelf"]
    n_groups, n_shelves = _tasks(n_customers, CUSTOMERS_PER_TASK), _tasks(n_products, PRODUCTS_PER_SHELF)
    group = F.floor(F.col("_customer") / CUSTOMERS_PER_TASK).cast("int").alias("_group")
    shelf = F.floor(F.col("_product") / PRODUCTS_PER_SHELF).cast("int").alias("_shelf")
    owned = bought.groupBy("_customer", shelf).agg(F.collect_list("_product").alias("owned"))
    on_all_shelves = likes.select("*", group, _each_below(n_shelves).alias("_shelf"))
    customers = on_all_shelves.join(owned, ["_customer", "_shelf"], "left")
    products = traits.select("*", shelf, _each_below(n_groups).alias("_group"))
    left, right = (_dealt_out(side, n_customers * n_shelves, *block).groupBy(*block) for side in (customers, products))
    best = left.cogroup(right).applyInArrow(_scorer(per_customer), "_customer int, _product int, rating float")
    in_order = Window.partitionBy("_customer").orderBy(F.col("rating").desc(), "_product")
    return best.withColumn("rank", F.row_number().over(in_order)).where(F.col("rank") <= per_customer)


def _each_below(n: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))


def _scorer(per_customer: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Chooses the best products of a shelf for a group of customers.

    Of products with equal scores, those with smaller numbers come first.
    """

    def matrix(rows: pa.Table) -> np.ndarray:
        return rows["tastes"].combine_chunks().flatten().to_numpy().astype(float).reshape(rows.num_rows, -1)

    def best(customers: pa.Table, products: pa.Table) -> pa.Table:
        n_best = min(per_customer, products.num_rows)
        row = column = np.zeros(0, dtype=int)
        scores = np.zeros((0, 0), dtype=np.float32)
        products = products.sort_by("_product")
        numbers = products["_product"].to_numpy()
        if customers.num_rows and n_best:
            # Rounded after adding, so a score does not depend on the order of its parts.
            scores = (matrix(customers) @ matrix(products).T).astype(np.float32)
            owned = customers["owned"].combine_chunks()
            n_owned = owned.value_lengths().fill_null(0).to_numpy()
            of_customer = np.repeat(np.arange(customers.num_rows), n_owned)
            scores[of_customer, np.searchsorted(numbers, owned.flatten().to_numpy())] = -np.inf
            least = np.partition(scores, -n_best, axis=1)[:, [-n_best]]
            better, equal = scores > least, scores == least
            room = n_best - better.sum(axis=1, keepdims=True)
            row, column = np.nonzero((better | equal & (equal.cumsum(axis=1) <= room)) & (scores > -np.inf))
        return pa.table({
            "_customer": customers["_customer"].to_numpy()[row], "_product": numbers[column], "rating": scores[row, column],
        })

    return best
