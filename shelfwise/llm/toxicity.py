"""Toxicity scores from character n-grams and a linear model.

Each hashed n-gram has a naive Bayes log-count ratio: how much likelier it is in
toxic texts than in others. The ratios scale the n-grams' presence, and a
logistic regression learns the weights of the scaled features (Wang and
Manning, 2012).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.text_columns import slices, with_text_columns
from shelfwise.sources.staging import materialize

GRAM_LENGTHS = (3, 4, 5)
HASH_BITS = 20
#: Most labelled rows that the model is fitted on.
TRAINING_ROWS = 20_000
#: N-grams that get a weight: those whose ratio is the clearest. More of them drown the
#: few that tell toxic texts of a rare language; together with the penalty on weights
#: this number was chosen by cross-validation.
FEATURES = 1_024
PENALTY = 1e-3
#: Characters whose n-grams are held at a time, to bound memory.
BLOCK_CHARS = 1 << 17

_MIX = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class ToxicityModel:
    """``weights`` by hashed n-gram: log-count ratio times learned weight."""

    weights: np.ndarray
    intercept: float


def _pieces(texts: list[str]) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    """The texts in blocks of about ``BLOCK_CHARS``: numbers of texts, and characters.

    A long text is cut into pieces that overlap, so that no n-gram is lost.
    """
    owners, codes, size = [], [], 0
    for number, text in enumerate(texts):
        whole = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        for at in range(0, max(1, len(whole) - GRAM_LENGTHS[-1] + 1), BLOCK_CHARS):
            owners.append(number)
            codes.append(whole[at : at + BLOCK_CHARS + GRAM_LENGTHS[-1] - 1])
            size += len(codes[-1])
            if size >= BLOCK_CHARS:
                yield owners, codes
                owners, codes, size = [], [], 0
    if owners:
        yield owners, codes


def _grams(owners: list[int], pieces: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, the hashes and the numbers of the texts they start in."""
    sizes = np.array([len(c) for c in pieces], np.int64)
    codes = np.concatenate([*pieces, np.zeros(1, np.uint32)]).astype(np.uint64) + np.uint64(1)
    # A blank of white space counts as one space, whichever it is.
    codes[(codes >= 10) & (codes <= 14)] = 33
    owner = np.repeat(np.array(owners, np.int64), sizes)
    end = np.repeat(np.cumsum(sizes), sizes)
    rolling = codes
    done = 1
    for length in GRAM_LENGTHS:
        while done < length:
            rolling = rolling[:-1] * _MIX + codes[done:]
            done += 1
        n = min(len(rolling), len(owner))
        inside = np.arange(n) + length <= end[:n]
        hashes = (rolling[:n] * _MIX) >> np.uint64(64 - HASH_BITS)
        yield hashes[inside].astype(np.int64), owner[:n][inside]


def _distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order. Sorting is far faster here than ``np.unique``."""
    values = np.sort(values)
    return values[np.append(values[:1] == values[:1], values[1:] != values[:-1])]


def _present(texts: list[str], wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs (text number, n-gram) among the ``wanted`` n-grams."""
    found = [np.zeros(0, np.int64)]
    for owners, pieces in _pieces(texts):
        pairs = []
        for hashes, owner in _grams(owners, pieces):
            some = wanted[hashes]
            pairs.append(owner[some] << HASH_BITS | hashes[some])
        found.append(_distinct(np.concatenate(pairs)))
    # A text that was cut may have a pair in two blocks.
    pairs = _distinct(np.concatenate(found))
    return pairs >> HASH_BITS, pairs & ((1 << HASH_BITS) - 1)


def _clearest_ratios(counts: DataFrame, toxic: int, other: int, features: int) -> dict[int, float]:
    """The log-count ratios of the n-grams furthest from 0 for their standard error."""
    ratio = F.log((F.col("toxic") + 1) / F.lit(toxic + 2)) - F.log((F.col("other") + 1) / F.lit(other + 2))
    error = F.sqrt(1 / (F.col("toxic") + 1) + 1 / (F.col("other") + 1))
    best = (
        counts.select("gram", ratio.alias("ratio"), F.abs(ratio / error).alias("clear"))
        .orderBy(F.desc("clear"), "gram")
        .limit(features)
    )
    return {row["gram"]: row["ratio"] for row in best.collect()}


def sample_rows(df: DataFrame, column: str, rows: int) -> DataFrame:
    """About ``rows`` rows, or all if there are fewer, picked by a hash of ``column``."""
    share = min(1.0, rows / max(1, df.count()))
    return df.where(F.pmod(F.xxhash64(column), F.lit(1_000_000)) < int(share * 1_000_000))


def fit_toxicity(
    labelled: DataFrame,
    text: str = "text",
    label: str = "toxic",
    training_rows: int | None = TRAINING_ROWS,
    features: int = FEATURES,
    penalty: float = PENALTY,
) -> ToxicityModel:
    """Learn from rows with a text and a label of 1 (toxic) or 0.

    At most about ``training_rows`` rows are used, picked by a hash of their
    text, or all if that is None; other labels and rows without text are left
    out. If one of the two
    labels is missing, every text scores that label's share of 0 or 1, and 0.5
    if there are no rows at all.
    """
    # Imported here, since scoring in the executors' Python needs none of it.
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.linalg import Vectors, VectorUDT

    rows = labelled.select(F.col(text).alias("text"), F.col(label).cast("int").alias("label")).where(
        "text is not null and label in (0, 1)"
    )
    if training_rows is not None:
        rows = sample_rows(rows, "text", training_rows)
    rows = materialize(rows.repartition(F.xxhash64("text")))
    totals = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    toxic, other = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not other:
        score = (toxic + 0.5) / (toxic + other + 1)
        return ToxicityModel(np.zeros(1 << HASH_BITS, np.float32), float(np.log(score / (1 - score))))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, 1 << HASH_BITS), np.int64)
        everything = np.ones(1 << HASH_BITS, bool)
        for batch in batches:
            labels, at = batch.column(1).to_numpy(), 0
            for some in slices(batch.column(0)):
                owner, gram = _present(some, everything)
                np.add.at(sums, (labels[at : at + len(some)][owner], gram), 1)
                at += len(some)
        gram = np.flatnonzero(sums.any(axis=0))
        yield pa.record_batch(
            [pa.array(gram), pa.array(sums[1][gram]), pa.array(sums[0][gram])], names=["gram", "toxic", "other"]
        )

    counts = rows.mapInArrow(count, "gram long, toxic long, other long").groupBy("gram").agg(
        F.sum("toxic").alias("toxic"), F.sum("other").alias("other")
    )
    ratios = _clearest_ratios(counts, toxic, other, features)
    grams = np.array(sorted(ratios), np.int64)
    scale = np.array([ratios[g] for g in grams.tolist()])
    wanted = np.zeros(1 << HASH_BITS, bool)
    wanted[grams] = True

    @F.udf(VectorUDT())
    def scaled(value):
        _, found = _present([value], wanted)
        places = np.searchsorted(grams, found)
        return Vectors.sparse(len(grams), places, scale[places])

    examples = materialize(rows.select("label", scaled("text").alias("features")))
    fitted = LogisticRegression(labelCol="label", regParam=penalty, maxIter=60, standardization=False).fit(examples)
    weights = np.zeros(1 << HASH_BITS, np.float32)
    weights[grams] = fitted.coefficients.toArray() * scale
    return ToxicityModel(weights, float(fitted.intercept))


def _scorer(model: ToxicityModel) -> Callable[[list[str]], Iterable[tuple]]:
    wanted = model.weights != 0

    def rows(texts: list[str]) -> Iterable[tuple]:
        owner, gram = _present(texts, wanted)
        sums = np.bincount(owner, model.weights[gram], len(texts)) + model.intercept
        return ((score,) for score in (1 / (1 + np.exp(-np.clip(sums, -500, 500)))).tolist())

    return rows


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``toxicity``, from 0 to 1, higher for texts that are likelier toxic.

    The whole text counts. A null or empty text has no n-grams and gets the
    model's base score. Equal texts score alike.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    return with_text_columns(docs, text, "toxicity double", lambda: _scorer(sent.value))
