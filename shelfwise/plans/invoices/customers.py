"""Customer behaviour over clean invoice lines.

One wholesale customer may hold a large share of all lines, so nothing here
windows over a whole customer: per-customer figures come from partial
aggregations, first per (customer, timestamp) and then per customer, and
the next-purchase lookup splits each customer's timeline by day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.calendar import minute_boundaries
from shelfwise.functions.numeric import rounded_ratio
from shelfwise.operators.sequence import next_event
from shelfwise.plans.invoices.cleaning import line_value, purchases

AMOUNT_TYPE = "decimal(38,2)"
AVG_TYPE = "decimal(18,2)"


def _per_purchase_time(lines: DataFrame) -> DataFrame:
    """Sums per (customer, country, timestamp), the grain of a transaction."""
    return lines.groupBy("customer_id", "country", "invoice_date").agg(
        F.sum("quantity").alias("_qty"),
        F.sum("unit_price").alias("_price"),
        F.sum(line_value()).alias("_value"),
        F.count(F.lit(1)).alias("_lines"),
    )


def per_customer(clean: DataFrame) -> DataFrame:
    """Sums and purchase times per (customer, country), from which both spend tables follow."""
    return _per_purchase_time(clean).groupBy("customer_id", "country").agg(
        F.sum("_qty").alias("_qty"),
        F.sum("_price").alias("_price"),
        F.sum("_value").alias("_value"),
        F.sum("_lines").alias("_lines"),
        F.count("invoice_date").alias("total_transactions"),
    )


def customer_spend(clean: DataFrame) -> DataFrame:
    """Per (customer, country), cancellations included: total_amount as
    (sum of quantities) x (sum of prices), the number of distinct purchase
    times, and the amount per purchase time. The product of sums inflates
    customers with many lines; :func:`customer_line_spend` gives true spend.
    Ordered by country, then by the mean line value, highest first.
    """
    return customer_spend_from(per_customer(clean))


def customer_spend_from(per: DataFrame) -> DataFrame:
    total = (F.col("_qty") * F.col("_price")).cast(AMOUNT_TYPE)
    return (
        per.select(
            "customer_id",
            "country",
            total.alias("total_amount"),
            "total_transactions",
            F.try_divide(F.col("_value"), F.col("_lines")).alias("_mean_line"),
        )
        .withColumn(
            "avg_amount",
            rounded_ratio(
                F.col("total_amount"), F.col("total_transactions"), 2, AVG_TYPE, num_scale=2
            ),
        )
        .orderBy(F.col("country"), F.col("_mean_line").desc())
        .select("customer_id", "country", "total_amount", "avg_amount", "total_transactions")
    )


def customer_line_spend(clean: DataFrame) -> DataFrame:
    """Per (customer, country): the sum of line values (refunds reduce it), the
    number of distinct purchase times and the spend per purchase time.
    """
    return customer_line_spend_from(per_customer(clean))


def customer_line_spend_from(per: DataFrame) -> DataFrame:
    return (
        per.select(
            "customer_id",
            "country",
            F.col("_value").cast(AMOUNT_TYPE).alias("total_amount"),
            "total_transactions",
        )
        .withColumn(
            "avg_amount",
            rounded_ratio(
                F.col("total_amount"), F.col("total_transactions"), 2, AVG_TYPE, num_scale=2
            ),
        )
        .select("customer_id", "country", "total_amount", "avg_amount", "total_transactions")
        .orderBy(F.col("country"), F.col("avg_amount").desc())
    )


def purchase_gaps(clean: DataFrame) -> DataFrame:
    """Minutes from each purchase time of a customer to the customer's next one.

    One row per (customer, timestamp) with a later purchase; the invoice and
    country shown are those of the line greatest in (invoice_no, country)
    order at that time, and ``total_invoices`` counts the lines at that time.
    Minutes are clock-minute boundaries crossed; gaps of zero are dropped.
    """
    per_time = purchases(clean).groupBy("customer_id", "invoice_date").agg(
        F.count(F.lit(1)).alias("total_invoices"),
        F.max(F.struct("invoice_no", "country")).alias("_last"),
    )
    with_next = next_event(per_time, ["customer_id"], "invoice_date", "lagged_invoice_date")
    return (
        with_next.where(F.col("lagged_invoice_date").isNotNull())
        .select(
            "customer_id",
            F.col("_last.country").alias("country"),
            F.col("_last.invoice_no").alias("invoice_no"),
            "total_invoices",
            "invoice_date",
            "lagged_invoice_date",
            minute_boundaries(F.col("invoice_date"), F.col("lagged_invoice_date")).alias(
                "mins_diff"
            ),
        )
        .where(F.col("mins_diff") != 0)
        .orderBy("customer_id", "invoice_date")
    )


def one_time_customers(clean: DataFrame) -> DataFrame:
    """Customers with exactly one purchase line, with its country and invoice."""
    per = purchases(clean).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.min("country").alias("country"),
        F.min("invoice_no").alias("invoice_no"),
    )
    return per.where(F.col("_lines") == 1).select("customer_id", "country", "invoice_no")


def one_time_invoice_customers(clean: DataFrame) -> DataFrame:
    """Customers whose purchase lines all carry one invoice number, one row per
    distinct (customer, country, invoice).
    """
    triples = purchases(clean).select("customer_id", "country", "invoice_no").distinct()
    single = (
        triples.groupBy("customer_id")
        .agg(F.min("invoice_no").alias("_lo"), F.max("invoice_no").alias("_hi"))
        .where(F.col("_lo") == F.col("_hi"))
        .select("customer_id")
    )
    return triples.join(single, "customer_id", "left_semi")
