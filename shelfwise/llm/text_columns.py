"""Result columns computed from a text column in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Texts handled at a time inside a batch that Spark sends, to bound memory.
SLICE_BYTES = 1 << 19
#: Rows that Spark sends to Python at a time, unless the session has a setting.
ROWS_PER_BATCH = 1_000
_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def slices(texts: pa.Array) -> Iterator[list[str]]:
    """The texts of a batch in lists of about ``SLICE_BYTES``; a null is empty."""
    some, size = [], 0
    for value in texts:
        text = value.as_py() or ""
        some.append(text)
        size += len(text)
        if size >= SLICE_BYTES:
            yield some
            some, size = [], 0
    if some:
        yield some


def with_text_columns(
    df: DataFrame,
    text: str,
    schema: str,
    compute: Callable[[], Callable[[list[str]], Iterable[tuple]]],
) -> DataFrame:
    """Add the columns of ``schema``, computed from the texts alone.

    ``compute()`` runs once in each task and returns a function from a list of
    texts to their result rows. Only the text column is sent to Python.

    Spark's usual batches of 10,000 rows are large for whole texts. If the
    session leaves their size open, it is set to ``ROWS_PER_BATCH``.
    """
    settings = df.sparkSession.conf
    if settings.get(_BATCH_SETTING, "0") == "0":
        settings.set(_BATCH_SETTING, str(ROWS_PER_BATCH))
    fields = [f.split()[0] for f in schema.split(", ")]

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        rows_of = None
        for batch in batches:
            rows_of = rows_of or compute()
            columns: list[list] = [[] for _ in fields]
            for some in slices(batch):
                for row in rows_of(some):
                    for column, value in zip(columns, row, strict=True):
                        column.append(value)
            yield pa.StructArray.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names=fields
            )
        # The worker goes on to other tasks, and should not keep what this one needed.
        pa.default_memory_pool().release_unused()

    kinds = arrow_types(schema)
    found = F.arrow_udf(run, schema)(F.col(text))
    kept = [c for c in df.columns if c not in fields]
    return df.withColumn("__found", found).select(*kept, *(f"__found.{f}" for f in fields))


def arrow_types(schema: str) -> list[pa.DataType]:
    """The Arrow types of the fields in ``schema``."""
    plain = {
        "int": pa.int32(), "long": pa.int64(), "double": pa.float64(), "string": pa.string(),
        "boolean": pa.bool_(), "array<int>": pa.list_(pa.int32()), "array<long>": pa.list_(pa.int64()),
        "array<double>": pa.list_(pa.float64()), "array<string>": pa.list_(pa.string()),
        "array<array<double>>": pa.list_(pa.list_(pa.float64())),
    }
    return [plain[f.split(" ", 1)[1]] for f in schema.split(", ")]
