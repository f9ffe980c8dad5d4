"""The corpus pipeline: from raw documents to packed training sequences.

``STAGES`` lists its steps in order. Each takes the documents that the step before
it kept and returns what it makes of them; the last returns token pieces with
their places in training sequences. Other columns than ``doc_id`` and ``text`` may have
any names and pass through all steps but the last. No documents give no pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import contamination, credentials, jobs, near_duplicates, packing, quality, tokens
from pitwall.llm.texts import stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that break a quality rule or that the learned verdict rejects; null and empty texts go."""
    trees = quality.fit_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    found = docs.select(F.struct("*").alias("doc"), quality.quality("text", trees).alias("found"))
    return found.filter(quality.passes(F.col("found"))).select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies, with every repeat of its row."""
    return near_duplicates.without_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that repeat benchmark passages."""
    return contamination.without_benchmark_text(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put a mark in place of every secret and, where the table has it, set the number of characters anew."""
    redacted = credentials.redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize the documents and pack their pieces, with their ids, into training sequences."""
    pieces = tokens.token_pieces(docs, jobs.tokenizer_file(), jobs.SEQUENCE_TOKENS, jobs.END_ID)
    return packing.pack(stored(pieces), jobs.SEQUENCE_TOKENS)  # stored: a task then runs one Python worker at a time


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("contamination", drop_benchmark_text),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored documents, each to the written result of the one before."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir))
    return STAGES[-1][1](spark, docs, tables_dir)
