"""The corpus operators applied to the tables of a folder.

Each function takes ``(spark, tables_dir)``, reads ``documents``, ``pages``,
``embeddings``, ``labels`` or ``benchmark`` whole and returns one row per
document or page, or per vector and component.
Texts, spans and ids become digests here; the operators return them in full.
Tokenizer files are read from the folder named by ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import (
    bpe,
    decontamination,
    embedding_whitening,
    line_cleaning,
    personal_data,
    repeated_lines,
    repeated_passages,
    sharding,
    simhash,
    toxicity,
    warc,
)
from shelfwise.llm import token_counts as tokens
from shelfwise.session import new_folder

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
TOKEN_LIMIT = 4_096
SHARDS = 40
SHARD_ROW_BYTES = 16
TOXIC_FROM = 0.7
COMPONENTS = 32
# Vector entries become whole numbers: 64 steps to one, moved above zero.
ENTRY_STEPS, ENTRY_OFFSET = 64, 1_000_000


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _joined_digest(values: Column, separator: str) -> Column:
    return F.sha2(F.array_join(values.cast("array<string>"), separator), 256)


def deduplicated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes removed from each document because the corpus has them earlier."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return repeated_passages.remove_repeated_passages(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256")
    )


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of each document, and whether they exceed a context of 4,096."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    counted = tokens.count_tokens(docs, tokenizer_file(PIECE_MODEL))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return bpe.encode_documents(docs, tokenizer_file(WORD_TOKENIZER), decode=True).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        _joined_digest(F.col("token_ids"), " ").alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of each document and the group that it belongs to."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"))


def line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text measures and the verdict of line-first cleaning for each document."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_cleaning.clean_lines(docs).drop("text", "cleaned_text")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of each document among 40 shards, chosen by its id."""
    docs = _table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + SHARD_ROW_BYTES).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    return sharding.assign_shards(docs, "doc_id", SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of the strict formats in each document, and all spans found."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs, personal_data.fit_span_model(docs))

    def times(kind: str) -> Column:
        matching = F.filter("strict_spans", lambda span: span.startswith(f"{kind}:"))
        return F.size(matching).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *(times(kind) for kind in ("email", "ip", "card", "phone")),
        _joined_digest(F.col("strict_spans"), ",").alias("base_sha256"),
        F.array_join("all_spans", ",").alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that lie in passages of the benchmark."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontamination.find_benchmark_passages(docs, _table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("hit_items").cast("long").alias("n_items"),
        _joined_digest(F.col("hit_items"), ",").alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page as read back from the web archives that it was written to."""
    path = new_folder(spark, "archives")
    warc.write_archives(_table(spark, tables_dir, "pages"), path)
    return warc.assemble_captures(warc.read_records(spark, path)).select(
        "page_id", "response.payload_bytes", "response.payload_digest", "response.record_type", "refers_to"
    )


def is_held_out(doc_id: str = "doc_id") -> Column:
    """Documents whose labels are kept from the toxicity model: a third of all."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 3 == 1


def fit_on_labels(spark: SparkSession, docs: DataFrame, tables_dir: str) -> toxicity.ToxicityModel:
    """The toxicity model learnt from the labels of ``docs`` that are not held out.

    The labels are sampled before they meet the texts, so few texts move.
    """
    labels = _table(spark, tables_dir, "labels").select("doc_id", "toxic")
    labels = labels.where(~is_held_out() & F.col("toxic").isin(0, 1))
    some = toxicity.sample_rows(labels, "doc_id", toxicity.TRAINING_ROWS)
    return toxicity.fit_toxicity(docs.select("doc_id", "text").join(some, "doc_id"), training_rows=None)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and decision for each document."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, fit_on_labels(spark, docs, tables_dir))
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"),
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vector on the 32 widest components of all vectors, scaled to variance 1.

    ``deviation`` is n squared times the squared distance from the mean; it is
    exact, and null beyond the range of a long.
    """
    vectors = _table(spark, tables_dir, "embeddings").where(embedding_whitening.is_complete(F.col("embedding")))
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * ENTRY_STEPS) + ENTRY_OFFSET)
    rows = vectors.select("vec_id", steps.alias("steps"))
    fitted = embedding_whitening.fit_whitening(rows, "steps", COMPONENTS)
    whitened = embedding_whitening.whiten(rows, fitted, "steps")
    error = embedding_whitening.identity_error(whitened)

    n = F.lit(fitted.n).cast("long")
    sums = F.lit(fitted.sums).cast("array<long>")
    from_mean = F.zip_with("steps", sums, lambda x, s: F.try_subtract(F.try_multiply(x, n), s))
    squared = F.aggregate(from_mean, F.lit(0).cast("long"), lambda total, x: F.try_add(total, F.try_multiply(x, x)))
    shares = F.lit([float(v) / fitted.total_variance for v in fitted.variances]).cast("array<double>")
    placed = whitened.select("vec_id", squared.alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
    return placed.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def without_common_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document without the lines that ten documents or more have."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = repeated_lines.find_common_lines(docs)
    kept = repeated_lines.kept_text(F.col("text"), F.col("keep_bitmap"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2(kept, 256).alias("kept_sha256"))
