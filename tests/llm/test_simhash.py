"""Fingerprints and components against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import xxhash
from pyspark.sql import functions as F

from shelfwise.llm.components import connected_components
from shelfwise.llm.simhash import blocks_for, near_duplicates
from tests.llm.texts import ODD_TEXTS, documents, prose


def slow_fingerprint(text: str | None) -> int:
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(rows: list[tuple], radius: int = 4) -> dict:
    codes = {i: slow_fingerprint(t) for i, t in rows}
    top = {i: i for i in codes}
    changed = True
    while changed:
        changed = False
        for a in codes:
            for b in codes:
                if (codes[a] ^ codes[b]).bit_count() <= radius and top[a] < top[b]:
                    top[b], changed = top[a], True
    return {i: (f"{codes[i]:016x}", top[i]) for i in codes}


def test_groups_equal_those_of_all_pairs(spark):
    rng = random.Random(5)
    some = list(ODD_TEXTS)
    for _ in range(25):
        base = prose(rng, rng.randrange(60, 400)).split(" ")
        for _ in range(rng.randrange(1, 8)):
            base = list(base)
            base[rng.randrange(len(base))] = rng.choice(["other", "word"])
            some.append(" ".join(base))
    rng.shuffle(some)
    rows = [(3 * i - 50, t) for i, t in enumerate(some)]
    wanted = smallest_reachable(rows)
    assert len({top for _, top in wanted.values()}) < len(rows) - 20
    found = near_duplicates(documents(spark, rows).withColumn("component_id", F.lit("old"))).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == wanted
    assert len(found) == len(rows)
    more_blocks = near_duplicates(documents(spark, rows), blocks=8).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in more_blocks} == wanted


def test_shards_stay_small_in_large_corpora():
    assert [blocks_for(n) for n in (0, 10**6, 10**8, 10**9, 10**11)] == [6, 6, 6, 7, 8]
    assert blocks_for(10**9, radius=0) == 2


def test_repeated_rows_and_missing_ids(spark):
    found = near_duplicates(documents(spark, [(None, "a b"), (4, "a b"), (4, "a b"), (None, "lone text")])).collect()
    assert sorted((str(r.doc_id), str(r.component_id)) for r in found) == [
        ("4", "4"), ("4", "4"), ("None", "4"), ("None", "None"),
    ]
    assert near_duplicates(documents(spark, [])).collect() == []


def test_a_long_chain_is_one_component(spark):
    rng = random.Random(6)
    names = rng.sample(range(10_000), 300)
    links = [*zip(names, names[1:], strict=False), (20_001, 20_000), (20_000, 20_000)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {n: min(names) for n in names} | {20_000: 20_000, 20_001: 20_000}
    assert len(found) == 302
