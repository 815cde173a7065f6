"""What customers do after a purchase: buy again in later months, or cancel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.calendar import minute_boundaries
from shelfwise.functions.numeric import percent
from shelfwise.plans.invoices.cleaning import cancellations, line_value, purchases
from shelfwise.sources.staging import materialize


def customer_cohorts(clean: DataFrame) -> DataFrame:
    """Customers still buying, and their revenue, per month after the first purchase.

    A cohort is the month of a customer's earliest purchase line. Months in
    which nobody of a cohort bought are absent. Lines are summed per customer
    and month first, so a customer with very many lines is a few rows after that.
    """
    months = purchases(clean).groupBy("customer_id", F.trunc("invoice_date", "month").alias("month")).agg(
        F.sum(line_value()).alias("revenue")
    )
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    after = F.months_between("month", "cohort_month").cast("int")
    active = (
        months.withColumn("cohort_month", cohort)
        .groupBy("cohort_month", after.alias("months_after"))
        .agg(F.count("*").alias("active_customers"), F.sum("revenue").cast("decimal(38,2)").alias("revenue"))
    )
    # Everyone buys in the first month of their cohort.
    size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_size", size).select(
        "cohort_month",
        "months_after",
        "cohort_size",
        "active_customers",
        percent(F.col("active_customers"), F.col("cohort_size"), 2, "decimal(5,2)").alias("retention"),
        "revenue",
    )


def _cancelled_product_events(clean: DataFrame) -> DataFrame:
    """Cancelled lines, and purchases of those products by those customers.

    ``cancels`` is 1 for the former. Purchases have one row for each time, with the
    greatest invoice number. Most products are never cancelled, so few rows are left.
    """
    pair = ["customer_id", "stock_code"]
    cancelled = cancellations(clean).select(*pair, "invoice_date", "invoice_no", "quantity", F.lit(1).alias("cancels"))
    wanted = cancelled.select(F.col("customer_id").alias("_customer"), F.col("stock_code").alias("_code")).distinct()
    same = F.col("customer_id").eqNullSafe(F.col("_customer")) & F.col("stock_code").eqNullSafe(F.col("_code"))
    bought = purchases(clean).join(wanted, same, "left_semi").groupBy(*pair, "invoice_date").agg(
        F.max("invoice_no").alias("purchase_invoice_no"), F.lit(0).alias("cancels")
    )
    return cancelled.unionByName(bought, allowMissingColumns=True)


def cancellation_origins(clean: DataFrame) -> DataFrame:
    """Each cancelled line with the customer's last purchase of the same product.

    The purchase may be at the time of the cancelled line but not later; of
    several invoices at that time, the greatest number counts. Without such a
    purchase its columns are null.

    Purchases and cancelled lines are put in one order per customer, product and
    day and read once, so no pairs of them are formed. A line without a purchase
    before it on its day takes the last one of the days before, which is found over
    one row per day. Both read the events from the shared folder, so that the lines are
    cleaned once.
    """
    pair = ["customer_id", "stock_code"]
    events = materialize(_cancelled_product_events(clean))
    purchase = F.when(F.col("cancels") == 0, F.struct("invoice_date", "purchase_invoice_no"))
    events = events.withColumns({"day": F.to_date("invoice_date"), "purchase": purchase})
    so_far = Window.partitionBy(*pair, "day").orderBy("invoice_date", "cancels").rowsBetween(Window.unboundedPreceding, 0)
    days_before = Window.partitionBy(*pair).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (
        events.groupBy(*pair, "day")
        .agg(F.max("purchase").alias("last_of_day"))
        .select(*pair, "day", F.last("last_of_day", ignorenulls=True).over(days_before).alias("earlier"))
        .where(F.col("earlier").isNotNull())
    )
    return (
        events.withColumn("same_day", F.last("purchase", ignorenulls=True).over(so_far))
        .where(F.col("cancels") == 1)
        .join(earlier, [*pair, "day"], "left")
        .withColumn("origin", F.coalesce("same_day", "earlier"))
        .select(
            "invoice_no",
            "stock_code",
            "customer_id",
            "quantity",
            "invoice_date",
            F.col("origin.purchase_invoice_no").alias("purchase_invoice_no"),
            F.col("origin.invoice_date").alias("purchase_date"),
            minute_boundaries(F.col("origin.invoice_date"), F.col("invoice_date")).alias("minutes_to_cancel"),
        )
    )
