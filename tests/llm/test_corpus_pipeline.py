"""The corpus pipeline on small tables that the test writes."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from tests.llm.test_toxicity import labelled
from tests.llm.texts import ODD_TEXTS, documents, prose, save


@pytest.fixture
def tables(spark, scratch) -> str:
    rng = random.Random(14)
    known = labelled(rng, 300)
    leak = prose(rng, 40)
    copy = prose(rng, 200)
    rows = [(i, text) for i, (text, _) in enumerate(known)]
    rows += [(1_000, prose(rng, 60) + leak), (1_001, copy), (1_002, copy + " more"), (1_003, f"{prose(rng, 90)} a.b@mail.example")]
    rows += [(2_000 + i, t) for i, t in enumerate(ODD_TEXTS)] + [(2_000, None), (None, "no id"), (None, None)]
    save(documents(spark, rows), scratch, "documents")
    save(spark.createDataFrame([(i, None, y) for i, (_, y) in enumerate(known)], "doc_id long, quality int, toxic int"), scratch, "labels")
    save(spark.createDataFrame([(1, leak), (2, None), (None, "x")], "item_id long, text string"), scratch, "benchmark")
    return scratch


def test_each_stage_takes_effect(spark, tables):
    out = corpus_pipeline.run(spark, tables).collect()
    kept = {r.doc_id: r for r in out}
    assert not [i for i in range(0, 300, 3) if i in kept]
    assert len([i for i in range(300) if i in kept]) >= 195
    assert 1_000 not in kept and 1_001 in kept and 1_002 not in kept
    assert kept[1_003].text.endswith("<EMAIL>") and kept[1_003].n_chars == len(kept[1_003].text)
    assert all(r.token_ids or not (r.text or "").strip() for r in out)


def test_stages_return_the_columns_of_documents(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, tables).dtypes == docs.dtypes
        assert stage(spark, docs.limit(0), tables).collect() == []
