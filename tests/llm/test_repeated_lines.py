"""Common lines against a plain count in Python. All texts are made up."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shelfwise.llm.repeated_lines import find_common_lines, kept_text
from tests.llm.texts import ODD_TEXTS, documents

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows, min_documents, min_chars, keep_first):
    holders, first = defaultdict(set), {}
    for doc_id, text in sorted(rows):
        for place, line in enumerate((text or "").split("\n")):
            key = line.strip(" \t\n\x0b\x0c\r").translate(LOWER)
            holders[key].add(doc_id)
            first.setdefault(key, (doc_id, place))
    found = {}
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = []
        for place, line in enumerate(lines):
            key = line.strip(" \t\n\x0b\x0c\r").translate(LOWER)
            common = len(key) >= min_chars and len(holders[key]) >= min_documents
            if not common or (keep_first and first[key] == (doc_id, place)):
                kept.append(line)
        found[doc_id] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return found


def texts_with_shared_lines():
    rng = random.Random(5)
    shared = ["Home | About", "  HOME | about\t", "Éa", "éa", "x ", "x", "All rights reserved", "\x1f", ""]
    rows = []
    for i in range(120):
        own = [f"line {rng.randrange(200)}" for _ in range(rng.randrange(6))]
        some = rng.choices(shared, k=rng.randrange(5))
        rows.append((i * 7, "\n".join(rng.sample(own + some, len(own) + len(some)))))
    # One document has over 64 lines, with common ones at the ends of the words.
    long = [f"own {i}" for i in range(300)]
    for place in (0, 63, 64, 191, 299):
        long[place] = "home | about"
    return [*rows, (900, "\n".join(long)), (901, "home | about\n" * 70), *((1000 + i, t) for i, t in enumerate(ODD_TEXTS))]


@pytest.mark.parametrize(("min_documents", "min_chars", "keep_first"), [(3, 1, False), (10, 3, False), (2, 1, True)])
def test_equals_plain_count(spark, min_documents, min_chars, keep_first):
    rows = texts_with_shared_lines()
    found = find_common_lines(
        documents(spark, rows), min_documents=min_documents, min_chars=min_chars, keep_first=keep_first
    ).withColumn("kept", kept_text(F.col("text"), F.col("keep_bitmap")))
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.kept) for r in found.collect()} == expected(
        rows, min_documents, min_chars, keep_first
    )


def test_null_and_repeated_ids_are_documents_of_their_own(spark):
    rows = [(None, "a\nb"), (None, "a"), (1, "a\nc"), (1, "a\nc"), (2, None)]
    docs = documents(spark, rows).withColumn("n_lines", F.lit("replaced"))
    found = find_common_lines(docs, min_documents=4)
    assert sorted((r.n_lines, r.n_dropped) for r in found.collect()) == [(1, 0), (1, 1), (2, 1), (2, 1), (2, 1)]


def test_empty_table(spark):
    assert find_common_lines(documents(spark, [(1, "a")]).limit(0)).collect() == []
