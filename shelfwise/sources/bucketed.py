"""Lasting tables arranged by key, which join without being rearranged.

A table is written in buckets: a row's bucket follows from its key, so two tables
with the same key and number of buckets join bucket by bucket. Every run writes a
new folder below the table's own and leaves the earlier ones, since other sessions
may still read them. :func:`open_bucketed` opens the latest complete one, also in
a session without a shared catalog.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from shelfwise.session import full_path, latest_complete


def _name(root: str, table: str) -> str:
    """A catalog name that differs for tables of the same name below other roots."""
    return f"{table}_{uuid.uuid5(uuid.NAMESPACE_URL, root).hex[:12]}"


def write_bucketed(df: DataFrame, root: str, table: str, keys: list[str], buckets: int) -> DataFrame:
    """Write ``df`` below ``root/table`` in ``buckets`` buckets by ``keys``, and open it.

    Rows are dealt by key before they are written, so each bucket is one sorted file.
    """
    version = f"{time.time_ns():020d}-{buckets}"
    write_buckets(df.repartition(buckets, *keys), f"{root.rstrip('/')}/{table}/{version}", keys, buckets)
    return open_bucketed(df.sparkSession, root, table, keys)


def write_buckets(dealt: DataFrame, path: str, keys: list[str], buckets: int) -> None:
    """Write rows that are already dealt by ``keys`` into ``buckets`` partitions to the new folder ``path``."""
    spark, written = dealt.sparkSession, f"written_{uuid.uuid4().hex}"
    dealt.write.bucketBy(buckets, *keys).sortBy(*keys).option("path", full_path(spark, path)).saveAsTable(written)
    # Only the entry of this session goes; the files of an external table stay.
    spark.sql(f"DROP TABLE {written}")


def open_bucketed(spark: SparkSession, root: str, table: str, keys: list[str]) -> DataFrame:
    """The latest complete version of a table that :func:`write_bucketed` wrote."""
    folder = f"{root.rstrip('/')}/{table}"
    path = latest_complete(spark, folder)
    if path is None:
        raise FileNotFoundError(f"{folder} holds no complete table")
    version = path.rsplit("/", 1)[1]
    name = f"{_name(root, table)}_{version.replace('-', '_')}"
    return open_buckets(spark, path, name, keys, int(version.rsplit("-", 1)[1]))


def open_buckets(spark: SparkSession, path: str, name: str, keys: list[str], buckets: int) -> DataFrame:
    """The folder that :func:`write_buckets` wrote, as the table ``name`` of this session."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(path).schema.fields)
    by = ", ".join(f"`{k}`" for k in keys)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
        f"CLUSTERED BY ({by}) SORTED BY ({by}) INTO {buckets} BUCKETS LOCATION '{full_path(spark, path)}'"
    )
    return spark.table(name)
