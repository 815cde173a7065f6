"""Removal of repeated passages with distributed suffix sorting.

A window is a string of ``WINDOW`` bytes. Windows that occur earlier in the
corpus are repeats, and every byte of a repeat is removed.

Each window is filed under its anchor, the string of ``GRAM`` bytes with the
smallest hash inside it. Equal windows have equal anchors at equal places, so
they meet in one task. Neighbouring windows mostly share their anchor and travel
as one stretch of text, first only as a hash. Stretches with equal hashes repeat
each other. Of those that lie close together in the input only the earliest goes to
its anchor's task, so that thousands of copies do not meet there. Only if
different stretches share an anchor, some of their windows may still be equal: then
their text is fetched, and the suffixes that begin at the anchor are sorted, to the
right and, read backwards, to the left. Two windows are equal if both suffixes agree
for long enough.

Some anchors, such as a phrase of a license, have too many different stretches to
sort in one task. Each window of these is filed by two hashes of its own instead.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.row_numbers import with_row_numbers
from shelfwise.llm.suffix_order import common_prefix, deep_shallow_order

WINDOW = 100
GRAM = 32
_PLACES = WINDOW - GRAM + 1
#: Stretches whose suffixes are sorted at a time. An anchor's stay together, and
#: anchors with more have their windows compared by hash.
SORTED_AT_A_TIME = 20_000
_SLICE_BYTES = 4 << 20
_BASE = 0x9E3779B97F4A7C15
_COUNT_BITS = 8


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def _rolling(data: np.ndarray) -> dict[int, np.ndarray]:
    """Hashes of all strings of 4, 32 and 64 bytes, by length."""
    found = {1: data.astype(np.uint64) + np.uint64(1)}
    for size in (1, 2, 4, 8, 16, 32):
        half = found[size]
        found[2 * size] = half[:-size] * np.uint64(pow(_BASE, size, 1 << 64)) + half[size:]
    return {size: found[size] for size in (4, 32, 64)}


def stretches(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """The stretches of texts that lie one after another in ``data``.

    ``ends`` are the texts' ends. Returns for each stretch its anchor's hash, its
    own hash, its first window and its number of windows.
    """
    none = np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    if len(data) < WINDOW:
        return none
    hashes = _rolling(data)
    grams = _mixed(hashes[GRAM])
    low, size = grams, 1
    while 2 * size <= _PLACES:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    low = np.minimum(low[: len(low) - (_PLACES - size)], low[_PLACES - size :])
    # Windows that would reach into the next text are no windows.
    inside = np.zeros(len(low) + 1, np.int64)
    begins = np.append(0, ends[:-1])
    whole = ends - begins >= WINDOW
    np.add.at(inside, begins[whole], 1)
    np.add.at(inside, ends[whole] - WINDOW + 1, -1)
    inside = np.cumsum(inside)[:-1] > 0
    # A stretch ends where another anchor is smaller or its own one drops out.
    new = inside.copy()
    new[1:] &= (low[1:] != low[:-1]) | (grams[: len(low) - 1] == low[:-1])
    new[begins[whole]] = True
    first = np.flatnonzero(new)
    if not len(first):
        return none
    last = np.append(first[1:] - 1, len(low) - 1)
    text_end = ends[np.searchsorted(ends, first, side="right")]
    last = np.minimum(last, text_end - WINDOW)

    def whole_window(at: np.ndarray) -> np.ndarray:
        out = hashes[64][at] * np.uint64(pow(_BASE, 32, 1 << 64)) + hashes[32][at + 64]
        return out * np.uint64(pow(_BASE, 4, 1 << 64)) + hashes[4][at + 96]

    # The first and the last window cover a stretch.
    own = _mixed(_mixed(whole_window(first)) + whole_window(last)) + (last - first).astype(np.uint64)
    return low[first], own, first, last - first + 1


def _repeated_windows(texts: list[bytes], groups: np.ndarray) -> list[tuple[int, int, int]]:
    """Windows that an earlier text of the same group has too.

    ``texts`` are stretches in the order of the corpus, ``groups`` the numbers of
    their anchors. Returns ``(text, first window, windows)``.
    """
    n = len(texts)
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64, n)
    begins = np.cumsum(sizes) - sizes
    grams = _mixed(_rolling(np.append(data, np.zeros(64, np.uint8)))[GRAM])
    anchor = np.argmin(grams[begins[:, None] + np.arange(_PLACES)], axis=1)
    right = [t[a : a + WINDOW].ljust(WINDOW, b"\0") for t, a in zip(texts, anchor.tolist(), strict=True)]
    left = [t[:a][::-1].ljust(_PLACES, b"\0") for t, a in zip(texts, anchor.tolist(), strict=True)]
    by_group = np.argsort(groups, kind="stable")
    cuts = np.flatnonzero(np.diff(groups[by_group])) + 1
    ranks, agree = [], []
    for strings in (right, left):
        order: list[int] = []
        common = []
        for group in np.split(by_group, cuts):
            some = deep_shallow_order(strings, group.tolist())
            common += [-1, *(common_prefix(strings[a], strings[b]) for a, b in zip(some, some[1:], strict=False))]
            order += some
        ranks.append(np.array(order))
        agree.append(np.array(common))
    repeated = np.zeros((n, _PLACES), bool)
    windows = sizes - WINDOW + 1
    for before in range(_PLACES):
        # Windows with so many bytes before the anchor are equal if the suffixes
        # fall into the same class on both sides.
        mine = np.flatnonzero((before <= anchor) & (before > anchor - windows))
        classes = np.zeros((2, n), np.int64)
        for side, needed in enumerate((WINDOW - before, before)):
            classes[side, ranks[side]] = np.cumsum(agree[side] < needed)
        _, first = np.unique(classes[0, mine] * (n + 1) + classes[1, mine], return_index=True)
        again = np.delete(mine, first)
        repeated[again, anchor[again] - before] = True
    edges = np.diff(np.pad(repeated, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    (text, start), (_, stop) = np.nonzero(edges == 1), np.nonzero(edges == -1)
    return list(zip(text.tolist(), start.tolist(), (stop - start).tolist(), strict=True))


def _set_repeats_apart(anchor: np.ndarray, own: np.ndarray, doc: np.ndarray, place: np.ndarray) -> None:
    """Mark the stretches that repeat another one of these rows, in place.

    They are repeats whatever the rest of the corpus holds, and need not meet their
    anchor's other stretches. Their place is inverted, which makes it negative, and
    their document stands in for the anchor, which spreads them evenly.
    """
    order = np.lexsort((place, doc, own))
    same = (own[order][1:] == own[order][:-1]) & (anchor[order][1:] == anchor[order][:-1])
    repeats = order[1:][same]
    place[repeats] = ~place[repeats]
    anchor[repeats] = _mixed(doc[repeats].view(np.uint64))
    own[repeats] = 0


def _file_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches ``(anchor, own, doc, place)`` of the texts ``(doc, text)``."""
    for batch in batches:
        docs, texts, size, at = [], [], 0, 0
        for at, (doc, text) in enumerate(zip(batch.column(0), batch.column(1), strict=True), 1):
            raw = (text.as_py() or "").encode()
            if len(raw) >= WINDOW:
                docs.append(doc.as_py())
                texts.append(raw)
                size += len(raw)
            if texts and (size >= _SLICE_BYTES or at == batch.num_rows):
                ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))
                anchor, own, first, count = stretches(np.frombuffer(b"".join(texts), np.uint8), ends)
                text_of = np.searchsorted(ends, first, side="right")
                place = (first - np.append(0, ends)[text_of]) << _COUNT_BITS | count
                doc_of = np.array(docs, np.int64)[text_of]
                _set_repeats_apart(anchor, own, doc_of, place)
                columns = anchor.view(np.int64), own.view(np.int64), doc_of, place
                yield pa.record_batch([pa.array(c) for c in columns], names=["anchor", "own", "doc", "place"])
                docs, texts, size = [], [], 0


def _compare_hashes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows in order of (anchor, own, doc, place), those that matter further.

    ``repeat`` is true if an equal stretch came before, or if the row was set apart
    as a repeat. Otherwise the stretch is the first of its kind, and shares its
    anchor with another kind.
    """
    held: list[np.ndarray] | None = None
    shared = False
    for batch in batches:
        rows = [c.to_numpy() for c in batch.columns]
        apart = rows[3] < 0
        if apart.any():
            yield _picked([*rows[:3], ~rows[3]], np.flatnonzero(apart), True)
            rows = [r[~apart] for r in rows]
        if not len(rows[0]):
            continue
        # The last first-of-its-kind of the batch before waits for its neighbour.
        rows = [np.append(h, r) for h, r in zip(held, rows, strict=True)] if held else rows
        anchor, own = rows[0], rows[1]
        same_anchor = np.append(False, anchor[1:] == anchor[:-1])
        repeat = np.append(False, same_anchor[1:] & (own[1:] == own[:-1]))
        firsts = np.flatnonzero(~repeat)
        joined = anchor[firsts[1:]] == anchor[firsts[:-1]]
        among = np.append(shared, joined) | np.append(joined, False)
        yield _picked(rows, firsts[:-1][among[:-1]], False)
        yield _picked(rows, np.flatnonzero(repeat), True)
        held, shared = [r[firsts[-1:]] for r in rows], bool(among[-1])
    if held and shared:
        yield _picked(held, np.array([0]), False)


def _picked(rows: list[np.ndarray], which: np.ndarray, repeat: bool) -> pa.RecordBatch:
    return pa.record_batch(
        [*(pa.array(rows[k][which]) for k in (0, 2, 3)), pa.array(np.full(len(which), repeat))],
        names=["anchor", "doc", "place", "repeat"],
    )


def _crowded_anchors(batches: Iterable[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Anchors with more than ``most`` rows, of rows in order of the anchor."""
    last, before = None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        anchors, times = np.unique(batch["anchor"].to_numpy(), return_counts=True)
        times[0] += before if anchors[0] == last else 0
        last, before = anchors[-1], times[-1]
        yield pa.record_batch([pa.array(anchors[times > most])], names=["anchor"])


def _compare_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated windows among stretches ``(anchor, doc, first, text)`` in order of the anchor."""
    waiting: list[pa.RecordBatch] = []

    def done(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.sort_by([("doc", "ascending"), ("first", "ascending")])
        docs, first = rows["doc"].to_numpy(), rows["first"].to_numpy()
        found = np.array(_repeated_windows(rows["text"].to_pylist(), rows["anchor"].to_numpy()), np.int64).reshape(-1, 3)
        place = (first[found[:, 0]] + found[:, 1]) << _COUNT_BITS | found[:, 2]
        return pa.record_batch([pa.array(docs[found[:, 0]]), pa.array(place)], names=["doc", "place"])

    for batch in batches:
        waiting.append(batch)
        if sum(b.num_rows for b in waiting) < SORTED_AT_A_TIME:
            continue
        rows = pa.Table.from_batches(waiting)
        anchor = rows["anchor"].to_numpy()
        whole = int(np.searchsorted(anchor, anchor[-1]))
        if whole:
            yield done(rows.slice(0, whole))
            waiting = rows.slice(whole).combine_chunks().to_batches()
    if sum(b.num_rows for b in waiting):
        yield done(pa.Table.from_batches(waiting))


def _cut_out(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Texts without the bytes of their repeated windows."""
    for texts, places in batches:
        out = []
        for text, place in zip(texts, places, strict=True):
            raw = (text.as_py() or "").encode()
            found = np.sort(np.array(place.as_py() or [], np.int64))
            if not len(found):
                out.append((len(raw), 0, 0, raw))
                continue
            start = found >> _COUNT_BITS
            stop = np.maximum.accumulate(start + (found & ((1 << _COUNT_BITS) - 1)) + WINDOW - 1)
            gap = np.flatnonzero(start[1:] > stop[:-1])
            begins, ends = start[np.append(0, gap + 1)].tolist(), stop[np.append(gap, len(stop) - 1)].tolist()
            kept = b"".join(raw[a:b] for a, b in zip([0, *ends], [*begins, len(raw)], strict=True))
            out.append((len(raw), len(raw) - len(kept), len(begins), kept))
        columns = zip(*out, strict=True) if out else ([], [], [], [])
        kinds = pa.int64(), pa.int64(), pa.int64(), pa.binary()
        yield pa.StructArray.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, kinds, strict=True)],
            names=["n_bytes", "n_removed", "n_spans", "kept_bytes"],
        )


def _compared(filed: DataFrame) -> DataFrame:
    return (
        filed.repartition("anchor")
        .sortWithinPartitions("anchor", "own", "doc", "place")
        .mapInArrow(_compare_hashes, "anchor long, doc long, place long, repeat boolean")
    )


def _single_windows(fetched: DataFrame) -> DataFrame:
    """Each window of the stretches ``(doc, first, text)`` as a stretch of its own, filed by its hash."""
    at = F.explode(F.sequence(F.lit(0), F.octet_length("text") - WINDOW)).alias("at")
    window = F.substring("text", F.col("at") + 1, F.lit(WINDOW))
    return fetched.select("doc", "first", "text", at).select(
        F.xxhash64(window).alias("anchor"),
        F.xxhash64(F.lit(1), window).alias("own"),
        "doc",
        (F.shiftleft(F.col("first") + F.col("at"), _COUNT_BITS) + 1).alias("place"),
    )


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_bytes`` to each document.

    Every UTF-8 byte of the text is removed that lies in a string of ``WINDOW``
    bytes which also begins earlier: in a document with a smaller id, or further
    up in the same one. ``n_spans`` counts the runs of removed bytes. The kept
    bytes may start or end inside a character.

    A null text is empty, and texts shorter than a window stay whole. Rows that
    share an id are ordered by a hash; of equal rows one keeps its text. Rows
    without an id come first.
    """
    results = ("n_bytes", "n_removed", "n_spans", "kept_bytes")
    numbered = with_row_numbers(docs.drop(*results), doc_id, "__doc")
    texts = numbered.select("__doc", F.col(text).alias("__text"))
    filed = texts.mapInArrow(_file_windows, "anchor long, own long, doc long, place long")
    compared = _compared(filed)
    different, most = compared.where("not repeat"), SORTED_AT_A_TIME
    crowded = different.mapInArrow(lambda batches: _crowded_anchors(batches, most), "anchor long").distinct()
    wanted = (
        different.join(F.broadcast(crowded.withColumn("crowded", F.lit(True))), "anchor", "left")
        .groupBy("doc")
        .agg(F.collect_list(F.struct("anchor", "place", "crowded")).alias("wanted"))
    )
    first = F.shiftright("place", _COUNT_BITS)
    length = F.col("place").bitwiseAND((1 << _COUNT_BITS) - 1) + WINDOW - 1
    fetched = (
        texts.join(wanted, F.col("__doc") == F.col("doc"))
        .select("doc", F.col("__text").cast("binary").alias("raw"), F.explode("wanted").alias("w"))
        .select("doc", "raw", "w.anchor", "w.place", "w.crowded")
        .select("crowded", "anchor", "doc", first.alias("first"), F.substring("raw", (first + 1).cast("int"), length.cast("int")).alias("text"))
    )
    few = fetched.where("crowded is null").drop("crowded")
    sorted_out = few.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_compare_texts, "doc long, place long")
    by_window = _compared(_single_windows(fetched.where("crowded"))).where("repeat").select("doc", "place")
    repeats = (
        compared.where("repeat").select("doc", "place").unionByName(sorted_out).unionByName(by_window)
        .groupBy("doc")
        .agg(F.collect_list("place").alias("__places"))
    )
    cut = F.arrow_udf(_cut_out, "n_bytes long, n_removed long, n_spans long, kept_bytes binary")
    kept = [c for c in numbered.columns if c != "__doc"]
    return (
        numbered.join(repeats, F.col("__doc") == F.col("doc"), "left")
        .withColumn("__cut", cut(F.col(text), F.col("__places")))
        .select(*kept, *(f"__cut.{c}" for c in results))
    )
