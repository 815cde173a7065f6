"""Benchmark passages against a comparison of all word windows."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from shelfwise.llm.decontamination import find_benchmark_passages
from tests.llm.texts import ODD_TEXTS, documents, prose


def split(text: str | None) -> list[str]:
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def expected(rows: list[tuple], items: list[tuple]) -> dict:
    windows: dict[tuple, set] = {}
    for item, text in items:
        found = split(text)
        for i in range(max(1, len(found) - 9)):
            if found:
                windows.setdefault(tuple(found[i : i + 10]), set()).update([] if item is None else [str(item)])
    sizes = {len(w) for w in windows}
    out = {}
    for doc_id, text in rows:
        found, hit, names = split(text), set(), set()
        for size in sizes:
            for i in range(len(found) - size + 1):
                if (w := tuple(found[i : i + size])) in windows:
                    hit.update(range(i, i + size))
                    names |= windows[w]
        out[doc_id] = len(found), sorted(hit), sorted(names)
    return out


@pytest.mark.parametrize("pass_bytes", [4_000, 1 << 20])
def test_finds_all_windows(spark, pass_bytes):
    rng = random.Random(8)
    items = [(i, prose(rng, rng.choice([1, 4, 9, 10, 11, 40]))) for i in range(40)]
    items += [(100, items[5][1]), (None, prose(rng, 30)), (101, None), (102, "?!"), (103, "B"), (104, "2 b, 2 b; 2 b")]
    some = list(ODD_TEXTS)
    for _ in range(80):
        passage = rng.choice(items[:40])[1]
        cut = rng.randrange(len(passage))
        some.append(prose(rng, 20) + rng.choice([passage, passage[:cut], passage[cut:].upper(), ""]) + " " + prose(rng, 20))
    some += ["2 b 2 b 2 b 2 b 2 b 2", f"x {items[-5][1]} x", "long " * 100_000 + items[3][1]]
    assert items[-5][0] is None
    rows = list(enumerate(some))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = documents(spark, rows).withColumn("hit_items", F.lit("old"))
    found = find_benchmark_passages(docs, benchmark, pass_bytes=pass_bytes).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_words, r.hit_words, r.hit_items) for r in found} == expected(rows, items)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    found = find_benchmark_passages(documents(spark, [(1, "a b"), (1, None)]), none).collect()
    assert sorted((r.n_words, r.hit_words, r.hit_items) for r in found) == [(0, [], []), (2, [], [])]
    assert find_benchmark_passages(documents(spark, []), none).collect() == []
