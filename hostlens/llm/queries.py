"""The operators over a folder of tables.

Each function takes a session and the folder holding ``documents``,
``labels``, ``benchmark``, ``pages`` and ``embeddings`` as Parquet, and returns
one row per input row or query, as its docstring says.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.llm import (byte_bpe, decontaminate, html_text, lexical_search, near_duplicates, quality,
                          secret_scan, top_k, toxicity, url_filter)
from hostlens.llm.learning import is_held_out
from hostlens.session import apply_conf
from hostlens.sources.tables import table_path

#: The vocabulary of the encoder, a file in the folder that TOKENIZER_DIR names.
VOCABULARY = "byte_bpe_50k.tiktoken"

QUALITY_FOLDS, QUALITY_HELD_OUT, GOOD = 4, 2, 0.7
TOXICITY_FOLDS, TOXICITY_HELD_OUT, TOXIC = 5, 0, 0.5

URL_RULES = [url_filter.Rule(url_filter.ALLOW, "com/"), url_filter.Rule(url_filter.BLOCK, "example.com/en/"),
             url_filter.Rule(url_filter.ALLOW, "www.example.com/en/"), url_filter.Rule(url_filter.BLOCK, "net/es/"),
             url_filter.Rule(url_filter.BLOCK, "net/fr/")]

#: Vectors whose id is a multiple of the first number ask for so many nearest ones.
QUERY_EVERY, NEAREST = 50, 5

#: Documents found for each benchmark item.
RANKED = 10


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    apply_conf(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def vocabulary() -> bytes:
    return byte_bpe.read_rank_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256``: digests of every document's token ids and of their decoding."""
    encoded = table(spark, tables_dir, "documents").select("doc_id", byte_bpe.round_trip("text", vocabulary()).alias("own"))
    return encoded.select(
        "doc_id", F.size("own.ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("own.ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("own.decoded", 256).alias("decoded_sha256"))


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, n_words, n_hit, n_items, items_sha256, contaminated``, and the ``spans`` found, per document."""
    found = decontaminate.contamination(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "spans")


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, held_out, score, predicted``: the chance that each document is of good quality."""
    documents = table(spark, tables_dir, "documents")
    weights = quality.train(documents, table(spark, tables_dir, "labels"), QUALITY_FOLDS, QUALITY_HELD_OUT)
    return (documents.select("doc_id", is_held_out("doc_id", QUALITY_FOLDS, QUALITY_HELD_OUT).alias("held_out"),
                             quality.score("text", weights).alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD).cast("int")))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, held_out, score, predicted``: how likely each document is toxic."""
    documents = table(spark, tables_dir, "documents")
    insults = toxicity.train(documents, table(spark, tables_dir, "labels"), TOXICITY_FOLDS, TOXICITY_HELD_OUT)
    return (documents.select("doc_id", is_held_out("doc_id", TOXICITY_FOLDS, TOXICITY_HELD_OUT).alias("held_out"),
                             toxicity.score("text", insults).alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC).cast("int")))


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``page_id, url, text, n_chars``: the main text of every page."""
    pages = table(spark, tables_dir, "pages")
    return (pages.select("page_id", "url", html_text.extract("html").alias("text"))
            .withColumn("n_chars", F.length("text").cast("bigint")))


def judge_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``page_id, host, path, rule, verdict`` of every page's address."""
    return url_filter.judge(table(spark, tables_dir, "pages"), URL_RULES)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``query_id, rank, vec_id, score``: the nearest vectors of every ``QUERY_EVERY``-th id."""
    return top_k.top_k(table(spark, tables_dir, "embeddings"), F.pmod("vec_id", F.lit(QUERY_EVERY)) == 0, NEAREST)


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, class_id``: every document's group of near-duplicates, named by its smallest id."""
    return near_duplicates.near_duplicates(table(spark, tables_dir, "documents"))


def rank_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``item_id, rank, doc_id, score``: the documents that match each benchmark item best."""
    return lexical_search.search(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"), RANKED)


def scan_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, n_assign, n_access, n_hex, base_sha256, spans``: the secrets of every document, as ``kind:start:end``."""
    documents = table(spark, tables_dir, "documents")
    found = documents.select("doc_id", secret_scan.secrets("text", secret_scan.train(documents)).alias("found"))
    number = lambda kind: F.size(F.filter("found", lambda span: span["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    text = lambda spans: F.array_join(F.transform(spans, lambda span: F.concat_ws(
        ":", span["kind"], span["start"].cast("string"), span["end"].cast("string"))), ",")
    return found.select("doc_id", *map(number, secret_scan.PATTERNS),
                        F.sha2(text(F.filter("found", lambda span: span["kind"] != secret_scan.MODEL)), 256).alias("base_sha256"),
                        text(F.col("found")).alias("spans"))
