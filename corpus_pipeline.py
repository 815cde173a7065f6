"""A training corpus from raw documents, in five stages.

Toxic documents go, one document of each group of near duplicates stays,
documents with benchmark passages go, personal data is redacted, and the rest
is encoded to tokens. Each stage takes ``(spark, docs, tables_dir)``; its result
is written as Parquet and read again as the next one's ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import bpe, decontamination, personal_data, queries, simhash, toxicity
from shelfwise.llm.row_numbers import with_row_numbers
from shelfwise.session import new_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    scored = toxicity.score_toxicity(docs, queries.fit_on_labels(spark, docs, tables_dir))
    return scored.where(F.col("toxicity") < queries.TOXIC_FROM).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    numbered = with_row_numbers(docs, "doc_id", "__row")
    groups = simhash.near_duplicates(numbered, doc_id="__row")
    # As a written table the copies' numbers have a known size, so that Spark can
    # tell whether they fit a broadcast and the texts may stay where they are.
    path = new_folder(spark, "copies")
    groups.where(F.col("__row") != F.col("component_id")).select("__row").write.parquet(path)
    return numbered.join(spark.read.parquet(path), "__row", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    found = decontamination.find_benchmark_passages(docs, benchmark)
    return found.where(F.size("hit_words") == 0).select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with the kind of each span of personal data in its place."""
    found = personal_data.find_personal_data(docs, personal_data.fit_span_model(docs))
    text = F.when(F.col("text").isNotNull(), F.col("redacted_text"))
    changed = found.withColumn("text", text)
    return changed.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents with their token ids and the text that these decode to."""
    return bpe.encode_documents(docs, queries.tokenizer_file(queries.WORD_TOKENIZER), decode=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_folder(spark, f"corpus/{name}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
