"""The raw tables: their expected schemas and a checked reader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Raw schemas as received. Amounts of the toy catalog and most invoice fields
# arrive as text and are typed by the analyses.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "toy_products": T.StructType([
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("product_cost", T.StringType()),
        T.StructField("product_price", T.StringType()),
    ]),
    "toy_stores": T.StructType([
        T.StructField("store_id", T.LongType()),
        T.StructField("store_name", T.StringType()),
        T.StructField("store_city", T.StringType()),
        T.StructField("store_location", T.StringType()),
        T.StructField("store_open_date", T.DateType()),
    ]),
    "stock_levels": T.StructType([
        T.StructField("store_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("stock_on_hand", T.IntegerType()),
    ]),
    "toy_sales": T.StructType([
        T.StructField("sale_id", T.LongType()),
        T.StructField("sale_date", T.DateType()),
        T.StructField("store_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("units", T.IntegerType()),
    ]),
    "stock_deliveries": T.StructType([
        T.StructField("delivery_id", T.LongType()),
        T.StructField("delivery_date", T.DateType()),
        T.StructField("store_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("units", T.IntegerType()),
    ]),
    "stock_counts": T.StructType([
        T.StructField("store_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("count_date", T.DateType()),
        T.StructField("stock_on_hand", T.IntegerType()),
    ]),
    "invoice_lines": T.StructType([
        T.StructField("invoice_no", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("invoice_date", T.StringType()),
        T.StructField("unit_price", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("country", T.StringType()),
    ]),
    "meal_invoices": T.StructType([
        T.StructField("order_id", T.StringType()),
        T.StructField("invoice_date", T.DateType()),
        T.StructField("meal_id", T.StringType()),
        T.StructField("company_id", T.StringType()),
        T.StructField("participants", T.StringType()),
        T.StructField("meal_price", T.DecimalType(10, 2)),
        T.StructField("type_of_meal", T.StringType()),
    ]),
    "order_leads": T.StructType([
        T.StructField("order_id", T.StringType()),
        T.StructField("company_id", T.StringType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("order_value", T.DecimalType(12, 2)),
        T.StructField("converted", T.IntegerType()),
    ]),
    "sales_team": T.StructType([
        T.StructField("company_id", T.StringType()),
        T.StructField("sales_rep", T.StringType()),
        T.StructField("sales_rep_id", T.StringType()),
        T.StructField("company_name", T.StringType()),
    ]),
}


class SchemaMismatch(ValueError):
    """A table lacks an expected column or holds it with another type."""


def check_schema(df: DataFrame, expected: T.StructType, table: str) -> DataFrame:
    """Return ``df`` narrowed to the expected columns, in order, or raise.

    Only names and types are compared; nullability is not, since Parquet
    marks every column nullable. Extra columns are dropped, so pruning keeps
    them out of the scan.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in expected.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"{field.name} is {actual[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))
    return df.select(*[field.name for field in expected.fields])


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table from ``tables_dir`` and check its schema."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return check_schema(df, RAW_SCHEMAS[name], name)


def read_tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, name) for name in names]
