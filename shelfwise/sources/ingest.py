"""Loading the raw store-chain tables into typed tables.

Each loader checks the input schema before anything is written, so a table
with a missing or retyped column fails without leaving partial output.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.money import parse_amount
from shelfwise.plans.toy_chain.catalog import AMOUNT_COLUMNS, split_readable_products
from shelfwise.sources.tables import RAW_SCHEMAS, check_schema


@dataclass
class IngestResult:
    table: DataFrame
    path: str
    quarantine_path: str | None = None
    rows_loaded: int | None = None
    rows_quarantined: int | None = None


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def ingest_toy_products(raw: DataFrame, out_dir: str) -> IngestResult:
    """Write the typed catalog to ``out_dir/products`` and rows with unreadable
    amounts, raw, to ``out_dir/products_quarantine`` with the failing column.
    """
    checked = check_schema(raw, RAW_SCHEMAS["toy_products"], "toy_products")
    readable, quarantine = split_readable_products(checked)
    products_path = f"{out_dir}/products"
    quarantine_path = f"{out_dir}/products_quarantine"
    quarantine.write.mode("errorifexists").parquet(quarantine_path)
    table = _write(readable, products_path)
    return IngestResult(table, products_path, quarantine_path)


def ingest_as_is(raw: DataFrame, table: str, out_dir: str) -> IngestResult:
    """Write a raw table unchanged after checking its schema."""
    checked = check_schema(raw, RAW_SCHEMAS[table], table)
    path = f"{out_dir}/{table}"
    return IngestResult(_write(checked, path), path)


#: The table that each of the chain's files holds.
CHAIN_FILES = {"products": "toy_products", "stores": "toy_stores", "inventory": "stock_levels", "sales": "toy_sales"}
#: Header names, in lower case, that differ from the column's own.
HEADER_NAMES = {"sale_date": "date"}
_MALFORMED = "_malformed"
# Stands for an unquoted empty field while a file is read, so that a quoted one
# stays an empty text.
_NO_VALUE = "\x00no value\x00"


def _csv_texts(spark: SparkSession, path: str, table: str) -> DataFrame:
    """The columns of ``table`` as text, found by header name in any order and case.

    A row with too few or too many fields is kept whole in ``_malformed``.
    """
    reader = spark.read.options(
        header=True, multiLine=True, escape='"', nullValue=_NO_VALUE, columnPruning=False,
        columnNameOfCorruptRecord=_MALFORMED,
    )
    found = reader.csv(path).schema
    header = {name.strip().lower(): name for name in found.names}
    source = {}
    for column in RAW_SCHEMAS[table].names:
        source[column] = header.get(column) or header.get(HEADER_NAMES.get(column, ""))
    if missing := [column for column, name in source.items() if name is None]:
        raise ValueError(f"{table}: {path} has no column {', '.join(missing)}")
    # If the path holds several files, they must agree on the header.
    raw = reader.option("enforceSchema", False).schema(T.StructType([*found.fields, T.StructField(_MALFORMED, T.StringType())]))
    return raw.csv(path).select(*(F.col(f"`{name}`").alias(column) for column, name in source.items()), _MALFORMED)


def _typed(field: T.StructField) -> Column:
    if field.name in AMOUNT_COLUMNS:
        return parse_amount(F.col(field.name))
    return F.col(field.name).try_cast(field.dataType)


def _load_texts(texts: DataFrame, table: str, out_dir: str) -> IngestResult:
    """Write the readable rows typed, and the others as they came.

    Rows are counted in the written tables, whose files know their number of rows.
    """
    fields = RAW_SCHEMAS[table].fields
    unread = (F.when(F.col(f.name).isNotNull() & _typed(f).isNull(), F.lit(f.name)) for f in fields)
    failed = F.coalesce(F.when(F.col(_MALFORMED).isNotNull(), F.lit("number of fields")), *unread)
    judged = texts.withColumn("failed_column", failed)
    target, quarantine = f"{out_dir}/{table}", f"{out_dir}/{table}_quarantine"
    readable = judged.where(F.col("failed_column").isNull())
    loaded = _write(readable.select(*(_typed(f).alias(f.name) for f in fields)), target)
    aside = _write(judged.where(F.col("failed_column").isNotNull()), quarantine)
    return IngestResult(loaded, target, quarantine, loaded.count(), aside.count())


def ingest_csv(spark: SparkSession, path: str, table: str, out_dir: str) -> IngestResult:
    """Load headed CSV of a raw table into ``out_dir/<table>``.

    ``path`` is a file or a folder of files with the same header. Columns are
    matched by their header names, in any order and case; a missing one fails the
    load before anything is written. An unquoted empty field is null, a quoted one
    an empty text. Texts may hold commas, doubled quotes and line breaks, so a file
    is read by one task: split large exports into several files.

    A row with a value that cannot be read as its column's type goes, as text, to
    ``out_dir/<table>_quarantine`` with the name of the failing column. Product
    amounts are currency text, read as by :func:`ingest_toy_products`.
    """
    return _load_texts(_csv_texts(spark, path, table), table, out_dir)


def load_chain_csv(spark: SparkSession, paths: dict[str, str], out_dir: str) -> DataFrame:
    """Load the chain's products, stores, inventory and sales from CSV.

    ``paths`` gives the file or folder for each name in ``CHAIN_FILES``. All headers
    are checked before the first table is written. Each file is loaded as by
    :func:`ingest_csv`; the result counts its rows.
    """
    if missing := [name for name in CHAIN_FILES if name not in paths]:
        raise ValueError(f"no path for {', '.join(missing)}")
    texts = {name: _csv_texts(spark, paths[name], table) for name, table in CHAIN_FILES.items()}
    counts = []
    for name, table in CHAIN_FILES.items():
        result = _load_texts(texts[name], table, out_dir)
        loaded, aside = result.rows_loaded, result.rows_quarantined
        counts.append((name, loaded + aside, loaded, aside))
    return spark.createDataFrame(counts, "file_name string, rows_read long, rows_loaded long, rows_quarantined long")
