"""Drawing the training rows of the text classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents a classifier learns from, at most.
TRAINING_DOCUMENTS = 16_000

#: Independent learners, each on its share of the training documents.
LEARNERS = 4


def is_held_out(doc_id: Column | str, folds: int, fold: int) -> Column:
    """Whether a document is kept out of training: CRC-32 of its id as text, modulo the number of folds."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def training_rows(documents: DataFrame, labels: DataFrame, label: str, folds: int, fold: int,
                  at_most: int = TRAINING_DOCUMENTS) -> DataFrame:
    """``text, label, learner`` of labelled documents outside the held-out fold.

    When there are more than about ``at_most``, a share of them is drawn by a
    hash of their ids, so the sample is even and the same in every run.
    """
    usable = (labels.select("doc_id", F.col(label).cast("int").alias("label"))
              .filter(F.col("label").isin(0, 1) & ~is_held_out("doc_id", folds, fold)))
    share = min(1.0, at_most / max(1, usable.count()))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    chosen = usable.filter(draw < int(share * 1_000_000)).withColumn("learner", F.pmod(F.hash("doc_id"), F.lit(LEARNERS)))
    return (documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .join(F.broadcast(chosen), "doc_id").select("text", "label", "learner"))
