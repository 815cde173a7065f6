"""Streaming versions of three analyses, kept current as files arrive.

Each reads a folder of Parquet files as a stream. Every micro-batch is reduced
by itself and written as one part below ``<table_dir>/parts``, so the cost of a
batch does not depend on how much came before it, and a late row counts however
late it is. Progress is kept in ``checkpoint_dir``.

A part is known by its batch number and by an id that lies with the checkpoint.
A batch that runs again after a stop appends the same rows under the same name and
is counted once. A new checkpoint starts again at batch 0, but under another id.

At the end of each run, the base table and the parts written since are combined to a
new base below ``<table_dir>/base``, and the result that follows from it is written to
a new folder below ``<table_dir>/results`` and returned. Parts in the base are not read
again. The result equals the batch analysis of all rows.

* daily units: parts are sums per day.
* daily stock-outs: parts are balances per site and day, so a late sale may put
  a day on the stock-out list or take it off.
* clean invoice lines: parts are lines with a customer and a price; of the copies
  of a line, the earliest is kept, whichever batch brought it. The result is its own
  base. It lies in buckets by line, so only new lines are dealt out to combine both.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.calendar import parse_timestamp
from shelfwise.plans.invoices.cleaning import (
    CLEAN_COLUMNS,
    LINES_PER_TASK,
    typed_line,
)
from shelfwise.plans.toy_chain.sales import daily_units
from shelfwise.plans.toy_chain.stock import (
    SITE,
    balances_for_sites,
    daily_stockout_view,
    stock_sites,
)
from shelfwise.session import latest_complete, path_exists
from shelfwise.sources.bucketed import open_buckets, write_buckets
from shelfwise.sources.tables import RAW_SCHEMAS

STREAM, BATCH = "stream_id", "batch_id"


def read_stream(
    spark: SparkSession, source_dir: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A file stream over ``source_dir`` with the raw schema of ``table``."""
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def run_until_caught_up(
    stream: DataFrame,
    per_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
) -> None:
    """Process every file available now, then stop; the checkpoint keeps the
    position for the next run.
    """
    query = (
        stream.writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_id(spark: SparkSession, checkpoint_dir: str) -> str:
    """The id of the stream that keeps its progress in ``checkpoint_dir``."""
    path = f"{checkpoint_dir}/stream-id"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        spark.createDataFrame([(f"stream-{uuid.uuid4()}",)], "value string").coalesce(1).write.mode("append").text(path)
    return spark.read.text(path).agg(F.min("value")).first()[0]


def append_part(part: DataFrame, batch_id: int, table_dir: str, stream: str) -> None:
    """Append the reduced rows of one micro-batch."""
    named = part.withColumns({STREAM: F.lit(stream), BATCH: F.lit(batch_id).cast("long")})
    named.write.mode("append").partitionBy(STREAM, BATCH).parquet(f"{table_dir}/parts")


def _new_name() -> str:
    """A folder name that sorts after all earlier ones."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def latest_base(spark: SparkSession, table_dir: str) -> str | None:
    return latest_complete(spark, f"{table_dir}/base", "covered/_SUCCESS")


def parts_since(spark: SparkSession, table_dir: str, base: str | None) -> DataFrame:
    """All parts that ``base`` does not hold."""
    parts = spark.read.parquet(f"{table_dir}/parts")
    if base is None:
        return parts
    # One row for each checkpoint: the last of its batches that the base holds.
    for r in spark.read.parquet(f"{base}/covered").collect():
        parts = parts.where(~((F.col(STREAM) == r[STREAM]) & (F.col(BATCH) <= r[BATCH])))
    return parts


def parts_and_base(spark: SparkSession, table_dir: str) -> DataFrame:
    """The base, if there is one, as one more part, and all parts written since."""
    base = latest_base(spark, table_dir)
    parts = parts_since(spark, table_dir, base)
    if base is None:
        return parts
    rows = spark.read.parquet(f"{base}/rows").withColumns({STREAM: F.lit("base"), BATCH: F.lit(-1)})
    return parts.unionByName(rows)


def fold_parts(combined: DataFrame, table_dir: str) -> DataFrame:
    """Write the combination of all parts as the new base, and read it from there.

    Runs when a stream has stopped, so every part is complete.
    """
    spark, base = combined.sparkSession, f"{table_dir}/base/{_new_name()}"
    combined.write.parquet(f"{base}/rows")
    _cover_parts(spark, table_dir, base)
    return spark.read.parquet(f"{base}/rows")


def _cover_parts(spark: SparkSession, table_dir: str, base: str) -> None:
    """Note that ``base`` holds all parts; this makes it the latest base.

    The batches stand in the folders' names, so files are listed and none is opened for its rows.
    """
    files = spark.read.format("binaryFile").load(f"{table_dir}/parts")
    covered = files.groupBy(STREAM).agg(F.max(BATCH).alias(BATCH))
    covered.write.parquet(f"{base}/covered")


def summed_parts(spark: SparkSession, table_dir: str, keys: list[str], sums: list[str]) -> DataFrame:
    """The ``sums`` of all batches per key, with each batch counted once."""
    once = parts_and_base(spark, table_dir).groupBy(*keys, STREAM, BATCH).agg(F.max(F.struct(*sums)).alias("part"))
    return once.groupBy(*keys).agg(*(F.sum(f"part.{name}").alias(name) for name in sums))


def publish(result: DataFrame, table_dir: str) -> DataFrame:
    """Write ``result`` to a new folder, the last by name, and read it from there."""
    path = f"{table_dir}/results/{_new_name()}"
    result.write.parquet(path)
    return result.sparkSession.read.parquet(path)


# Daily units.

def daily_units_batch(table_dir: str, stream: str = "stream") -> Callable[[DataFrame, int], None]:
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        append_part(daily_units(batch), batch_id, table_dir, stream)
    return per_batch


def current_daily_units(spark: SparkSession, table_dir: str) -> DataFrame:
    return summed_parts(spark, table_dir, ["sale_date"], ["total_units_sold_day"])


def stream_daily_units(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Add every new sales file in ``source_dir`` to the daily units and return them."""
    stream = read_stream(spark, source_dir, "toy_sales", max_files_per_trigger)
    run_until_caught_up(stream, daily_units_batch(table_dir, stream_id(spark, checkpoint_dir)), checkpoint_dir)
    return publish(fold_parts(current_daily_units(spark, table_dir), table_dir), table_dir)


# Daily stock-outs.

def stockouts_batch(table_dir: str, sites: DataFrame, stream: str) -> Callable[[DataFrame, int], None]:
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        balances = balances_for_sites(sites, batch, "day")
        append_part(balances.select(*SITE, "sale_date", "stock_available", "units_sold"), batch_id, table_dir, stream)
    return per_batch


def current_balances(spark: SparkSession, table_dir: str) -> DataFrame:
    """The site-day balances of all batches."""
    return summed_parts(spark, table_dir, [*SITE, "sale_date"], ["stock_available", "units_sold"])


def stockouts_of(balances: DataFrame) -> DataFrame:
    left = balances.withColumn("stock_left", F.col("stock_available") - F.col("units_sold"))
    return daily_stockout_view(left.where(F.col("stock_left") == 0))


def stream_daily_stockouts(
    spark: SparkSession,
    source_dir: str,
    stock: DataFrame,
    stores: DataFrame,
    products: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Add every new sales file in ``source_dir`` to the site-day balances and
    return the stock-out list. The other tables are read whole.
    """
    sites = stock_sites(stock, stores, products).persist()
    try:
        stream = read_stream(spark, source_dir, "toy_sales", max_files_per_trigger)
        run_until_caught_up(stream, stockouts_batch(table_dir, sites, stream_id(spark, checkpoint_dir)), checkpoint_dir)
    finally:
        sites.unpersist()
    return publish(stockouts_of(fold_parts(current_balances(spark, table_dir), table_dir)), table_dir)


# Clean invoice lines.

# Lines are copies of each other by their raw price and customer text, from
# which the typed values follow.
_RAW = {"raw_unit_price": "unit_price", "raw_customer_id": "customer_id"}
_LINE = ["invoice_no", "stock_code", "description", "quantity", *_RAW, "country"]

# A table gets more buckets than its lines need, so that it is dealt out anew only
# after it has grown this many times.
ROOM_TO_GROW = 4


def clean_lines_batch(table_dir: str, stream: str) -> Callable[[DataFrame, int], None]:
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        timed = batch.where(F.col("customer_id").isNotNull()).withColumns(
            {"invoice_date": parse_timestamp(F.col("invoice_date"))} | {raw: F.col(text) for raw, text in _RAW.items()}
        )
        lines = typed_line(timed, keep=tuple(_RAW)).select(*_LINE, "invoice_date")
        append_part(lines, batch_id, table_dir, stream)
    return per_batch


def _lines_in_base(spark: SparkSession, table_dir: str, base: str) -> tuple[DataFrame, int]:
    """The lines of ``base`` and the number of their buckets; 0 if they lie in none."""
    name = base.rsplit("/", 1)[1]
    if name.count("-") < 2:  # written before lines were kept in buckets
        return spark.read.parquet(f"{base}/rows"), 0
    table, buckets = f"clean_lines_{name.replace('-', '_')}", int(name.rsplit("-", 1)[1])
    return open_buckets(spark, f"{table_dir}/results/{name}", table, _LINE, buckets), buckets


def current_clean_lines(spark: SparkSession, table_dir: str) -> tuple[DataFrame, int]:
    """The earliest copy of each line of all batches, and the number of partitions
    that lines are dealt into. Lines of the base stay in their buckets.
    """
    columns = [*_LINE, "invoice_date"]
    base = latest_base(spark, table_dir)
    new = parts_since(spark, table_dir, base).select(*columns)
    old, buckets = _lines_in_base(spark, table_dir, base) if base else (None, 0)
    n_lines = new.count() + (old.count() if base else 0)
    if buckets and n_lines <= buckets * LINES_PER_TASK:
        lines = new.repartition(buckets, *_LINE).unionByName(old.select(*columns))
    else:
        buckets = ROOM_TO_GROW * max(1, -(-n_lines // LINES_PER_TASK))
        lines = (new.unionByName(old.select(*columns)) if base else new).repartition(buckets, *_LINE)
    return lines.groupBy(*_LINE).agg(F.min("invoice_date").alias("invoice_date")), buckets


def fold_clean_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """Write the clean lines of all batches as the new result, which is also the next base."""
    lines, buckets = current_clean_lines(spark, table_dir)
    name = f"{_new_name()}-{buckets}"
    typed = typed_line(lines.withColumns({text: F.col(raw) for raw, text in _RAW.items()}), keep=tuple(_RAW))
    write_buckets(typed, f"{table_dir}/results/{name}", _LINE, buckets)
    _cover_parts(spark, table_dir, f"{table_dir}/base/{name}")
    return spark.read.parquet(f"{table_dir}/results/{name}").select(*CLEAN_COLUMNS)


def stream_clean_invoice_lines(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Add every new file of invoice lines in ``source_dir`` and return the clean lines."""
    stream = read_stream(spark, source_dir, "invoice_lines", max_files_per_trigger)
    run_until_caught_up(stream, clean_lines_batch(table_dir, stream_id(spark, checkpoint_dir)), checkpoint_dir)
    return fold_clean_lines(spark, table_dir)
