"""Repeated passages against a search of every window."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfwise.llm import repeated_passages
from shelfwise.llm.repeated_passages import WINDOW, remove_repeated_passages
from shelfwise.llm.suffix_order import deep_shallow_order
from tests.llm.texts import ODD_TEXTS, documents, prose


def expected(rows: list[tuple]) -> dict:
    seen: set[bytes] = set()
    out = {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        raw = (text or "").encode()
        removed = bytearray(len(raw))
        for i in range(len(raw) - WINDOW + 1):
            window = raw[i : i + WINDOW]
            if window in seen:
                removed[i : i + WINDOW] = b"\1" * WINDOW
            seen.add(window)
        spans = sum(b and not a for a, b in zip(b"\0" + removed, removed, strict=False))
        out[doc_id] = len(raw), sum(removed), spans, bytes(b for b, gone in zip(raw, removed, strict=True) if not gone)
    return out


def corpus(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    shared = [prose(rng, n) for n in (8, 14, 25, 60, 300)]
    texts = list(ODD_TEXTS)
    for _ in range(60):
        parts = [prose(rng, rng.randrange(1, 40)) for _ in range(3)]
        for _ in range(rng.randrange(3)):
            passage = rng.choice(shared)
            cut = rng.randrange(len(passage) // 2)
            parts.insert(rng.randrange(4), passage[cut : cut + rng.randrange(50, 400)])
        texts.append("".join(parts))
    texts += [texts[-1]] * 4 + [texts[-2] + "!", "ab" * 150, "ab" * 333, "b" + "ab" * 200, "x" * 2_000]
    rng.shuffle(texts)
    return [(7 * i - 40, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("seed", [1, 2])
def test_removes_what_a_search_of_all_windows_finds(spark, seed):
    rows = corpus(seed)
    found = remove_repeated_passages(documents(spark, rows)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept_bytes)) for r in found} == expected(rows)
    assert len(found) == len(rows)


def test_a_phrase_in_many_different_texts_is_not_held_in_one_task(spark, monkeypatch):
    most, compare_texts = 20, repeated_passages._compare_texts

    def checked(batches):
        rows = list(batches)
        times = Counter(anchor for batch in rows for anchor in batch["anchor"].to_pylist())
        assert max(times.values(), default=0) <= most
        yield from compare_texts(rows)

    monkeypatch.setattr(repeated_passages, "SORTED_AT_A_TIME", most)
    monkeypatch.setattr(repeated_passages, "_compare_texts", checked)
    rng = random.Random(5)
    phrase, longer = prose(rng, 12)[:48], prose(rng, 40)[:130]
    rows = [(i, prose(rng, 30) + (longer if i % 3 else phrase) + prose(rng, 30)) for i in range(150)] + corpus(6)[:40]
    rows = [(i, text) for i, (_, text) in enumerate(rows)]
    found = remove_repeated_passages(documents(spark, rows)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept_bytes)) for r in found} == expected(rows)


def test_copies_do_not_meet_in_one_task(spark, monkeypatch):
    compare_hashes = repeated_passages._compare_hashes

    def checked(batches):
        rows = [batch for batch in batches if batch.num_rows]
        times = Counter(anchor for batch in rows for anchor in batch["anchor"].to_pylist())
        assert max(times.values(), default=0) < 200
        yield from compare_hashes(rows)

    monkeypatch.setattr(repeated_passages, "_compare_hashes", checked)
    passage = prose(random.Random(9), 40)
    rows = [(i, passage if i % 50 else f"{i} {passage}") for i in range(2_000)]
    found = remove_repeated_passages(documents(spark, rows).repartition(8)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept_bytes)) for r in found} == expected(rows)


def test_repeated_and_missing_ids_keep_one_copy(spark):
    passage = prose(random.Random(3), 60)
    docs = documents(spark, [(None, passage), (None, passage), (5, passage), (5, passage), (5, None)])
    found = remove_repeated_passages(docs.withColumn("n_spans", F.lit("old"))).collect()
    assert len(found) == 5
    assert sorted(r.n_removed for r in found) == [0, 0] + [len(passage.encode())] * 3
    assert sum(r.doc_id is None and r.n_removed == 0 for r in found) == 1


def test_an_empty_table_stays_empty(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_suffixes_come_out_in_order():
    rng = random.Random(4)
    strings = [bytes(rng.choice(b"ab") for _ in range(40)) for _ in range(200)]
    strings += [s[:30] + bytes(10) for s in strings[:50]] + strings[:20]
    order = deep_shallow_order(strings, list(range(len(strings))))
    assert [strings[i] for i in order] == sorted(strings)
    assert sorted(order) == list(range(len(strings)))
