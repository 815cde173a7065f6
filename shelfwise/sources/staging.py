"""Staged tables: keep an intermediate result for reuse by later analyses.

A staged table is written as Parquet below the cluster's shared folder and
read back, so later analyses start from the file instead of recomputing its
lineage, and a lost executor costs nothing. ``release`` removes only folders
that ``stage`` created in this process.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfwise.session import new_folder, remove_path, shared_dir

_STAGED: dict[str, str] = {}


def stage(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write ``df`` to a fresh folder (or ``path``) and return the written table.

    The table is also registered as a temporary view called ``name`` so SQL
    users can query it.
    """
    spark = df.sparkSession
    target = path or new_folder(spark, f"staged/{name}")
    df.write.mode("errorifexists").parquet(target)
    _STAGED[target] = name
    staged = spark.read.parquet(target)
    staged.createOrReplaceTempView(name)
    return staged


def _plain(path: str) -> str:
    """A path without its scheme and with one leading slash, for comparison."""
    if ":" in path.split("/", 1)[0]:
        path = path.split(":", 1)[1]
    return "/" + path.lstrip("/")


def release(df: DataFrame) -> None:
    """Drop a staged table's view and delete its folder, if ``stage`` made it.

    A view that a newer table has taken over stays.
    """
    spark = df.sparkSession
    files = [_plain(f) for f in df.inputFiles()]
    for target in list(_STAGED):
        prefix = _plain(target).rstrip("/") + "/"
        if any(f.startswith(prefix) for f in files):
            newest = [t for t, name in _STAGED.items() if name == _STAGED[target]][-1]
            name = _STAGED.pop(target)
            if newest == target:
                spark.catalog.dropTempView(name)
            remove_path(spark, target)


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a small intermediate to the shared folder and cut its lineage.

    Used where several jobs read the same aggregate (a total, a row count and
    the main result), so the expensive input is computed once.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
