"""The text operators applied to stored tables: ``documents``, ``benchmark`` and ``labels``.

Each job takes a session and the folder that holds ``<table>.parquet`` and returns
one row per document, or per piece of one, with production settings. Tokenizer
files lie in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import contamination, credentials, importance, language, licenses, near_duplicates, packing, private_data, quality, search, sharding, tokens, toxicity
from pitwall.llm.texts import fold, span_list

TOKENIZER = "byte_bpe_50k.json"
#: Tokens of a training sequence, and the id that ends each document.
SEQUENCE_TOKENS, END_ID = 1024, 2


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token pieces placed in training sequences, with a checksum of their ids."""
    pieces = tokens.token_pieces(_table(spark, tables_dir, "documents"), tokenizer_file(), SEQUENCE_TOKENS, END_ID)
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), SEQUENCE_TOKENS)


def _span_digest(docs: DataFrame, found: Column, kinds: tuple[str, ...]) -> DataFrame:
    """Counts of the fixed findings by kind, a hash of their list, and the list of all findings."""
    fixed = F.filter("found", lambda span: span.by_pattern)
    of_kind = F.transform(fixed, lambda span: span.kind)
    counts = [(F.size(fixed) - F.size(F.array_remove(of_kind, kind))).cast("long").alias(f"n_{kind}") for kind in kinds]
    return docs.select("doc_id", found.alias("found")).select(
        "doc_id", *counts, F.sha2(span_list(fixed).cast("binary"), 256).alias("base_sha256"), span_list(F.col("found")).alias("spans"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses, card and phone numbers in every document."""
    return _span_digest(_table(spark, tables_dir, "documents"), private_data.private_data("text"), private_data.KINDS)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal and the group of near copies it belongs to."""
    found = near_duplicates.near_duplicates(_table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def leaked_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passwords, keys and tokens in every document."""
    return _span_digest(_table(spark, tables_dir, "documents"), credentials.secrets("text"), credentials.KINDS[:3])


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in every document."""
    found = _table(spark, tables_dir, "documents").select("doc_id", licenses.license_notices("text").alias("notices"))
    return found.select("doc_id", F.size("notices").cast("long").alias("n_notices"), "notices")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main language of every document, learned from three quarters of them."""
    docs = _table(spark, tables_dir, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    learned = language.fit_languages(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.identify_language("text", learned).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), F.col("found.share").alias("score"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items."""
    found = contamination.benchmark_overlap(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document, and whether it is worth keeping."""
    docs = _table(spark, tables_dir, "documents")
    trees = quality.fit_quality(docs, _table(spark, tables_dir, "labels"))
    found = docs.select("doc_id", quality.quality("text", trees).alias("found"))
    return found.select(
        "doc_id", *[f"found.{name}" for name in quality.COUNTS], quality.breaks_rules(F.col("found")).alias("base_failed"),
        quality.passes(F.col("found")).alias("kept"), "found.score")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is toxic, learned from two thirds of the labels."""
    docs = _table(spark, tables_dir, "documents")
    held_out = fold(F.col("doc_id"), 3) == 1
    model = toxicity.fit_toxicity(docs, _table(spark, tables_dir, "labels").filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity("text", model).alias("score"))
    return found.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document."""
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    found = _table(spark, tables_dir, "documents").select("doc_id", n_bytes, tokens.token_count("text", tokenizer_file()).alias("n_tokens"))
    return found.withColumn("over_limit", F.col("n_tokens") > 512)


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 16) -> DataFrame:
    """Every document's place in shards of even size; equal texts lie together, apart from where a shard ends."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("order"))
    return sharding.shard(docs, shards, F.col("size"), [F.col("order"), F.col("doc_id")]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def importance_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much every document resembles the benchmark, and the twentieth of them drawn by it."""
    return importance.importance_draw(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def best_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that answer each benchmark item best."""
    return search.ranked_search(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
