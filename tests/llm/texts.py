"""Small corpora for the tests. All texts are made up."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [a + b for a in ("ba", "Ko", "mi", "ta", "xu", "Ré", "sol", "ny") for b in ("", "rin", "lo", "ké", "m", "st")]


def prose(rng: random.Random, n_words: int, words: list[str] = WORDS) -> str:
    """Random sentences over several lines."""
    out = []
    for i in range(n_words):
        out.append(rng.choice(words) + (rng.choice([".\n", ". ", ", "]) if i % 9 == 8 else " "))
    return "".join(out)


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """``documents`` from pairs of id and text, in several partitions."""
    filled = [(i, t, None if i is None else "xx", "made", None if t is None else len(t)) for i, t in rows]
    return spark.createDataFrame(filled, SCHEMA).repartition(3)


def save(df: DataFrame, folder: str, name: str) -> None:
    df.write.parquet(f"{folder}/{name}.parquet")


#: Texts at the edge of what a text can be.
ODD_TEXTS = [
    None, "", " ", "\n \n\t", "a", "é", " ", " x\u0085y", "x" * 300, "ab " * 400, "\x00\x1f\x7f", "😀 😀 👨‍👩‍👧",
    "éà" * 60, "word", "word", "A-Z 0 . @ + % | <s> </s> <unk> <|endoftext|>", "漢字かな交じり文。" * 30,
]
