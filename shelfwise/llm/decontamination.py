"""Benchmark decontamination: a Wu-Manber search for benchmark passages.

Texts become words joined by single spaces. A window is ten consecutive words
of a benchmark item, or a shorter item as a whole. The windows are searched for
all at once (Wu and Manber, 1994): the last block of bytes in the search frame
looks up how far the frame may move; where it may not move, the block's bucket
lists the windows that can end there, and these are compared directly.
"""

from __future__ import annotations

import math
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable
from functools import reduce

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.text_columns import with_text_columns
from shelfwise.sources.staging import materialize

WINDOW_WORDS = 10
#: Bytes of windows searched for, and sent to executors, in one pass. In a worker
#: they take about six times as much.
PASS_BYTES = 16 << 20

# Words are runs of ASCII digits, letters and non-ASCII characters; A-Z count as a-z.
_WORD_BYTES = bytes(
    b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else b + 32 if 0x41 <= b <= 0x5A else 0x20
    for b in range(256)
)


def words(text: str) -> list[bytes]:
    return text.encode().translate(_WORD_BYTES).split()


def item_windows(text: str, size: int = WINDOW_WORDS) -> set[bytes]:
    """The distinct windows of an item, each with a space before and after it."""
    found = words(text)
    return {
        b" " + b" ".join(found[i : i + size]) + b" " for i in range(max(1, len(found) - size + 1)) if found
    }


class _Tables:
    """Shift table and buckets for patterns of similar length.

    A shift takes one byte, at a place that follows from the block's hash. Blocks that
    share a place share the smaller shift, which is slower but never wrong.
    """

    def __init__(self, patterns: list[bytes]) -> None:
        self.frame = min(map(len, patterns))
        # The block length that Wu and Manber advise, log of twice the patterns'
        # bytes; four counts as the alphabet, since letters are far from even.
        advised = math.ceil(math.log(2 * sum(map(len, patterns)), 4))
        self.block = min(self.frame, max(2, advised))
        self.far = min(255, self.frame - self.block + 1)
        first = self.frame - self.block + 1 - self.far
        # Patterns of one item overlap, so there are about as many blocks as patterns.
        self.mask = (1 << (16 * len(patterns)).bit_length()) - 1
        self.shift = bytearray([self.far]) * (self.mask + 1)
        self.bucket: dict[bytes, list[bytes]] = defaultdict(list)
        for pattern in patterns:
            for i in range(self.far):
                place = hash(pattern[first + i : first + i + self.block]) & self.mask
                if self.shift[place] > self.far - 1 - i:
                    self.shift[place] = self.far - 1 - i
            self.bucket[pattern[self.frame - self.block : self.frame]].append(pattern)

    def search(self, text: bytes) -> Iterable[tuple[int, bytes]]:
        block, mask, shift = self.block, self.mask, self.shift
        at, last = self.frame - block, len(text) - block
        while at <= last:
            end = text[at : at + block]
            step = shift[hash(end) & mask]
            if step:
                at += step
                continue
            start = at - self.frame + block
            for pattern in self.bucket.get(end, ()):
                if text.startswith(pattern, start):
                    yield start, pattern
            at += 1


class PatternSearch:
    """All occurrences of many byte strings. Short ones do not slow the long ones."""

    def __init__(self, patterns: Iterable[bytes]) -> None:
        by_length = defaultdict(list)
        for pattern in patterns:
            by_length[len(pattern).bit_length()].append(pattern)
        self.tables = [_Tables(some) for some in by_length.values()]

    def search(self, text: bytes) -> Iterable[tuple[int, bytes]]:
        for tables in self.tables:
            yield from tables.search(text)


def _find_hits(windows: dict[bytes, list]) -> Callable[[list[str]], Iterable[tuple]]:
    search = PatternSearch(windows)

    def rows(texts: list[str]) -> Iterable[tuple]:
        for text in texts:
            found = words(text)
            line = b" " + b" ".join(found) + b" "
            hits = list(search.search(line))
            if not hits:
                yield len(found), [], []
                continue
            spaces = np.flatnonzero(np.frombuffer(line, np.uint8) == 0x20)
            starts = np.searchsorted(spaces, [at for at, _ in hits])
            ends = starts + [pattern.count(b" ") - 1 for _, pattern in hits]
            edge = np.zeros(len(found) + 1, np.int64)
            np.add.at(edge, starts, 1)
            np.add.at(edge, ends, -1)
            items = {item for pattern in {p for _, p in hits} for item in windows[pattern] if item is not None}
            yield len(found), np.flatnonzero(np.cumsum(edge)[:-1]).tolist(), sorted(items)

    return rows


#: The last search that this worker built, by the name of its pass. Workers serve
#: many tasks, and building the tables of a large benchmark takes seconds.
_BUILT: dict[str, Callable] = {}


def _search_of_pass(name: str, sent: Broadcast) -> Callable[[list[str]], Iterable[tuple]]:
    if name not in _BUILT:
        _BUILT.clear()
        _BUILT[name] = _find_hits(sent.value)
    return _BUILT[name]


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window_words: int = WINDOW_WORDS,
    pass_bytes: int = PASS_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``hit_words`` (positions) and ``hit_items`` (ids as text).

    A word is hit if it lies in any occurrence of a window. The windows are
    sent to the executors in passes of about ``pass_bytes``, so that a large
    benchmark takes more passes and not more memory. Each pass reads the texts and
    writes only its hits, once for equal texts.

    A null or empty text has no words. Items without words are not searched for;
    those without an id hit words, but are not in ``hit_items``. Items that share a
    window are all reported. Repeated documents and items change nothing, and an empty
    benchmark hits nothing.
    """
    spread = F.udf(lambda value: [bytearray(w) for w in item_windows(value or "", window_words)], "array<binary>")
    windows = benchmark.select(
        F.col(item_id).cast("string").alias("item"), F.explode(spread(item_text)).alias("window")
    ).distinct()
    windows = materialize(windows)
    total = windows.agg(F.sum(F.octet_length("window") + F.coalesce(F.octet_length("item"), F.lit(0)))).first()[0] or 0
    passes = max(1, math.ceil(total / pass_bytes))

    def search_pass(texts: DataFrame, column: str, k: int) -> tuple[DataFrame, Broadcast]:
        some = defaultdict(list)
        for row in windows.where(F.pmod(F.xxhash64("window"), F.lit(passes)) == k).collect():
            some[bytes(row["window"])].append(row["item"])
        sent, name = texts.sparkSession.sparkContext.broadcast(dict(some)), f"{uuid.uuid4()}"
        schema = "n_words long, hit_words array<int>, hit_items array<string>"
        return with_text_columns(texts, column, schema, lambda: _search_of_pass(name, sent)), sent

    out, _ = search_pass(docs, text, 0)
    if passes == 1:
        return out
    # Hits depend on the text alone, so its digest is enough to bring them back.
    digest = F.sha2(F.col(text), 256)
    texts = docs.select(F.col(text).alias("text"), digest.alias("__digest"))
    further = []
    for k in range(1, passes):
        found, sent = search_pass(texts, "text", k)
        hits = found.where(F.size("hit_words") > 0).select("__digest", "hit_words", "hit_items")
        further.append(materialize(hits.dropDuplicates(["__digest"])))
        sent.unpersist()
    more = reduce(DataFrame.unionByName, further).groupBy("__digest").agg(
        F.flatten(F.collect_list("hit_words")).alias("__words"), F.flatten(F.collect_list("hit_items")).alias("__items")
    )
    none = F.array()
    return (
        out.withColumn("__digest", digest)
        .join(more, "__digest", "left")
        .withColumn("hit_words", F.array_sort(F.array_union("hit_words", F.coalesce("__words", none.cast("array<int>")))))
        .withColumn("hit_items", F.array_sort(F.array_union("hit_items", F.coalesce("__items", none.cast("array<string>")))))
        .drop("__digest", "__words", "__items")
    )
