"""From raw documents to training tokens.

``run`` applies the stages in order to the ``documents`` table of a folder.
Every stage takes all documents that the one before it kept, and its output is
written to the shared checkpoint folder and read back, so a lost executor never
costs an earlier stage.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.llm import byte_bpe, decontaminate, near_duplicates, quality, queries, toxicity
from hostlens.operators.materialize import settle


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on their labels, accepts."""
    weights = quality.train(docs, queries.table(spark, sf_dir, "labels"), queries.QUALITY_FOLDS,
                            queries.QUALITY_HELD_OUT)
    return docs.filter(quality.score(docs["text"], weights) >= queries.GOOD)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a toxic clause, by insults learnt from their labels."""
    insults = toxicity.train(docs, queries.table(spark, sf_dir, "labels"), queries.TOXICITY_FOLDS,
                             queries.TOXICITY_HELD_OUT)
    return docs.filter(toxicity.score(docs["text"], insults) < queries.TOXIC)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near-duplicates."""
    return near_duplicates.keep_one(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontaminate.remove_contaminated(docs, queries.table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids, and whether they decode to its text again."""
    text = F.coalesce(docs["text"], F.lit(""))
    return (docs.select("doc_id", "lang", "source", text.alias("text"),
                        byte_bpe.round_trip(text, queries.vocabulary()).alias("own"))
            .select("doc_id", "lang", "source", F.size("own.ids").alias("n_tokens"), F.col("own.ids").alias("token_ids"),
                    (F.col("own.decoded") == F.encode("text", "UTF-8")).alias("exact")))


STAGES = [
    ("quality classifier", keep_good),
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The tokens of the documents that pass every stage."""
    docs = queries.table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = settle(spark, partial(stage, spark, docs, sf_dir))
    return docs
