"""Held-out accuracy of the toxicity model on made-up insults."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from shelfwise.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.texts import ODD_TEXTS, documents, prose


def labelled(rng: random.Random, n: int) -> list[tuple[str, int]]:
    """Prose, a third of it with made-up insults strewn in."""
    out = []
    for i in range(n):
        text = prose(rng, 80).split(" ")
        if i % 3 == 0:
            for _ in range(4):
                text[rng.randrange(len(text))] = rng.choice(["grobnik", "Grobniks", "flurpface", "zonkbrain"])
        out.append((" ".join(text), int(i % 3 == 0)))
    return out


def test_held_out_texts_are_told_apart(spark):
    rng = random.Random(12)
    known = spark.createDataFrame([*labelled(rng, 600), (None, 1), ("odd", None), ("odd", 5)], "text string, toxic int")
    model = fit_toxicity(known)
    fresh = labelled(rng, 300)
    found = score_toxicity(documents(spark, [(i, t) for i, (t, _) in enumerate(fresh)]), model).collect()
    right = sum((r.toxicity >= 0.7) == bool(fresh[r.doc_id][1]) for r in found)
    assert right >= 0.97 * len(fresh)


def test_odd_texts_get_a_score(spark):
    model = fit_toxicity(spark.createDataFrame(labelled(random.Random(13), 60), "text string, toxic int"))
    docs = documents(spark, list(enumerate(ODD_TEXTS))).withColumn("toxicity", F.lit("old"))
    found = {r.doc_id: r.toxicity for r in score_toxicity(docs, model).collect()}
    assert len(found) == len(ODD_TEXTS) and all(0 <= s <= 1 for s in found.values())
    assert found[0] == found[1] and found[ODD_TEXTS.index("word")] == found[ODD_TEXTS.index("word") + 1]
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_without_labels_of_both_kinds_all_score_alike(spark):
    none = fit_toxicity(spark.createDataFrame([], "text string, toxic int"))
    clean = fit_toxicity(spark.createDataFrame([("a text", 0)] * 3, "text string, toxic int"))
    docs = documents(spark, [(1, "a text"), (2, None)])
    assert {r.toxicity for r in score_toxicity(docs, none).collect()} == {0.5}
    assert len({r.toxicity for r in score_toxicity(docs, clean).collect()}) == 1
