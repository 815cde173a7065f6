"""Lines that many documents share, found with DataFrame expressions only.

Lines are compared by key: without white space at either end, ``A-Z`` in lower
case. Two 64-bit hashes stand for a key. The hashes are dealt to tasks by range
and sorted by document and position, so each task streams over its lines and
counts the first one of every document. A line that is in a third of all
documents spreads over many ranges.

The result is a keep bitmap per document, which is all that has to move. Texts
are read again only where :func:`kept_text` rebuilds them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.row_numbers import with_row_numbers
from shelfwise.session import new_folder

WHITE_SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Keys that hold more than this share of all repeated lines join by broadcast.
#: There are at most 10,000 of them, with 40 bytes each.
HOT_SHARE = 1 / 10_000
_HASHES = ["__hash", "__check"]
_WORD_BITS = 64


def lines_of(text: Column) -> Column:
    """The lines of a text; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _written(df: DataFrame, kind: str) -> DataFrame:
    """``df`` as a table in the shared folder, so that Spark knows its size."""
    path = new_folder(df.sparkSession, kind)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _hashed_lines(rows: DataFrame, text: str, min_chars: int) -> DataFrame:
    """``__hash, __check, __row, __place`` of each line whose key is long enough."""
    lines = rows.select("__row", F.posexplode(lines_of(F.col(text))).alias("__place", "__line"))
    key = F.translate(F.btrim("__line", F.lit(WHITE_SPACE)), UPPER, LOWER)
    keyed = lines.select("__row", "__place", key.alias("__key")).where(F.length("__key") >= min_chars)
    return keyed.select(
        F.xxhash64("__key").alias("__hash"), F.xxhash64(F.lit(1), "__key").alias("__check"), "__row", "__place"
    )


def _common_keys(lines: DataFrame, min_documents: int) -> DataFrame:
    """Hashes in at least ``min_documents`` documents, with their first line."""
    in_document = Window.partitionBy(*_HASHES, "__row").orderBy("__place")
    firsts = (
        lines.repartitionByRange(*_HASHES, "__row")
        .sortWithinPartitions(*_HASHES, "__row", "__place")
        .withColumn("__nth", F.row_number().over(in_document))
        .where("__nth = 1")
    )
    found = firsts.groupBy(*_HASHES).agg(
        F.count(F.lit(1)).alias("__documents"), F.min(F.struct("__row", "__place")).alias("__first")
    )
    return found.where(F.col("__documents") >= min_documents)


def _common_lines(lines: DataFrame, common: DataFrame) -> DataFrame:
    """The lines with common keys; the few hot keys never meet in one task."""
    hot_from = (common.agg(F.sum("__documents")).first()[0] or 0) * HOT_SHARE
    is_hot = F.col("__documents") > hot_from
    hot = lines.join(F.broadcast(common.where(is_hot)), _HASHES)
    return hot.unionByName(lines.join(common.where(~is_hot), _HASHES))


def find_common_lines(
    docs: DataFrame,
    text: str = "text",
    doc_id: str = "doc_id",
    min_documents: int = 10,
    min_chars: int = 1,
    keep_first: bool = False,
) -> DataFrame:
    """Add ``n_lines``, ``n_dropped`` and ``keep_bitmap`` to every document.

    Lines whose key has at least ``min_chars`` characters and is in at least
    ``min_documents`` documents are dropped: all of them, or with ``keep_first``
    all but the first in the order of ``doc_id``.

    ``keep_bitmap`` lists 64 lines to a word, ``(word, bits)``, lowest bit first,
    where a set bit keeps its line. Words whose lines all stay are left out; it is
    null if the whole document stays.

    A null text has one empty line. Null and repeated ids are documents of their
    own. Columns of the result's names are replaced.
    """
    kept = [c for c in docs.columns if c not in ("n_lines", "n_dropped", "keep_bitmap")]
    rows = with_row_numbers(docs, doc_id, "__row")
    lines = _written(_hashed_lines(rows, text, min_chars), "line-hashes")
    common = _written(_common_keys(lines, min_documents), "common-lines")
    dropped = _common_lines(lines, common)
    if keep_first:
        dropped = dropped.where(F.struct("__row", "__place") != F.col("__first"))
    bit = F.expr(f"shiftleft(1L, __place % {_WORD_BITS})")
    words = (
        dropped.groupBy("__row", F.expr(f"__place div {_WORD_BITS}").cast("int").alias("word"))
        .agg(F.bitwise_not(F.bit_or(bit)).alias("bits"))
        .groupBy("__row")
        .agg(
            F.sum(_WORD_BITS - F.bit_count("bits")).alias("n_dropped"),
            F.array_sort(F.collect_list(F.struct("word", "bits"))).alias("keep_bitmap"),
        )
    )
    # Bitmaps grow with the documents. They are merged at any size, so that a table
    # just above the broadcast limit costs no more for each document than one below.
    bitmaps = _written(words, "keep-bitmaps").hint("merge")
    return rows.join(bitmaps, "__row", "left").select(
        *kept,
        F.size(lines_of(F.col(text))).cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
        "keep_bitmap",
    )


def kept_text(text: Column, keep_bitmap: Column) -> Column:
    """The lines that ``keep_bitmap`` keeps, joined as they were."""

    def dropped_in(word: Column) -> Column:
        start = word["word"] * _WORD_BITS
        places = F.sequence(start, start + (_WORD_BITS - 1))
        return F.filter(places, lambda place: F.getbit(word["bits"], place % _WORD_BITS) == 0)

    def rebuilt(parts: Column) -> Column:
        every = F.sequence(F.lit(0), F.size(parts["lines"]) - 1)
        places = F.array_except(every, parts["dropped"])
        return F.array_join(F.transform(places, lambda place: F.get(parts["lines"], place)), "\n")

    # An array of one element holds the parts, so that they are made once per text.
    dropped = F.flatten(F.transform(keep_bitmap, dropped_in))
    parts = F.array(F.struct(lines_of(text).alias("lines"), dropped.alias("dropped")))
    whole = F.coalesce(text, F.lit(""))
    return F.when(keep_bitmap.isNull(), whole).otherwise(F.get(F.transform(parts, rebuilt), F.lit(0)))
