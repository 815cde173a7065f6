"""Cleansing the online shop's raw invoice lines.

Raw lines arrive as text. A clean line has a customer, is not a repeat of
another line, has a typed timestamp and a price rounded to cents that is not
zero, and carries ``is_cancelled``: 1 for invoice numbers starting with C.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.calendar import parse_timestamp
from shelfwise.functions.text import starts_with_letter

# Columns that make two raw lines repeats of each other: everything but the
# timestamp, compared as received (raw price and customer text, nulls equal).
REPEAT_KEY = [
    "invoice_no", "stock_code", "description", "quantity", "unit_price", "customer_id", "country",
]

CLEAN_COLUMNS = [
    "invoice_no", "is_cancelled", "stock_code", "description", "quantity",
    "invoice_date", "unit_price", "customer_id", "country",
]

CUSTOMER_ID_WIDTH = 5

# Lines that one task sorts to find copies: about 150 MB.
LINES_PER_TASK = 1_000_000


def cancelled_flag(invoice_no: Column) -> Column:
    return F.when(starts_with_letter(invoice_no, "C"), F.lit(1)).otherwise(F.lit(0))


def typed_line(
    lines: DataFrame, id_width: int = CUSTOMER_ID_WIDTH, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Type one deduplicated line; ``invoice_date`` must already be a timestamp.

    Columns named in ``keep`` are carried through unchanged.
    """
    return lines.select(
        "invoice_no",
        cancelled_flag(F.col("invoice_no")).alias("is_cancelled"),
        "stock_code",
        "description",
        "quantity",
        "invoice_date",
        F.col("unit_price").try_cast("decimal(10,2)").alias("unit_price"),
        F.substring("customer_id", 1, id_width).alias("customer_id"),
        "country",
        *keep,
    ).where(~F.col("unit_price").eqNullSafe(F.lit(0)))


def earliest_copies(lines: DataFrame) -> DataFrame:
    """One row per repeat key with the earliest timestamp among its copies.

    Few lines are copies, so combining them before the shuffle would hold nearly all
    lines of an input file in memory. They are dealt out by key first; a task then
    sorts one shuffle partition, which Spark can spill, and keeps the first copies.
    More lines make more partitions, not larger ones; counting them reads one column.
    """
    timed = lines.select(*REPEAT_KEY, parse_timestamp(F.col("invoice_date")).alias("invoice_date"))
    copies = Window.partitionBy(*REPEAT_KEY).orderBy(F.col("invoice_date").asc_nulls_last())
    dealt = _dealt_by_key(timed, lines.count())
    return dealt.withColumn("_copy", F.row_number().over(copies)).where(F.col("_copy") == 1).drop("_copy")


def _dealt_by_key(lines: DataFrame, n_lines: int) -> DataFrame:
    """``lines`` with copies in the same partition, of ``LINES_PER_TASK`` on average at most."""
    needed = -(-n_lines // LINES_PER_TASK)
    if needed <= int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return lines.repartition(*REPEAT_KEY)  # Spark may join small partitions
    return lines.repartition(needed, *REPEAT_KEY)


def clean_invoice_lines(raw: DataFrame, id_width: int = CUSTOMER_ID_WIDTH) -> DataFrame:
    """Lines with a customer, repeats removed, typed, flagged and without zero prices.

    Repeats are found on the raw text before typing; the zero test uses the
    rounded price, so ``0.001`` goes while negative prices and ``A``
    adjustments stay. Customer ids keep their first ``id_width`` characters
    (``12345.0`` gives ``12345``), so longer ids may merge.
    """
    with_customer = raw.where(F.col("customer_id").isNotNull())
    return typed_line(earliest_copies(with_customer), id_width).select(*CLEAN_COLUMNS)


def purchases(clean: DataFrame) -> DataFrame:
    return clean.where(F.col("is_cancelled") == 0)


def cancellations(clean: DataFrame) -> DataFrame:
    return clean.where(F.col("is_cancelled") == 1)


def line_value() -> Column:
    """Quantity times unit price of one line."""
    return F.col("quantity") * F.col("unit_price")
