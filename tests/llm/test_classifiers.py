"""Quality and toxicity on labelled texts that the tests make up, measured on texts kept out of training."""

import random

import pytest
from pyspark.sql import functions as F

from hostlens.llm import learning, quality, toxicity


@pytest.fixture(scope="module")
def labelled(spark, documents):
    """Plain texts, some garbled and some with made-up insults; the invented words stand for any language."""
    draw = random.Random(4)
    words = ["".join(draw.choice("aeiourtnslm") for _ in range(draw.randint(2, 7))) for _ in range(400)]
    rows, labels = [], []
    for doc_id in range(900):
        text = [draw.choice(words) for _ in range(draw.randint(30, 90))]
        good, toxic = draw.random() < 0.7, draw.random() < 0.3
        if not good:
            text = [f"{word}%%" for word in text] if draw.random() < 0.5 else [text[0]] * 40
        if toxic:
            text.insert(draw.randint(0, len(text)), draw.choice(["blorgfex", "blorgind", "zwickel"]))
        rows.append((doc_id, " ".join(text)))
        labels.append((doc_id, int(good), int(toxic)))
    labels += [(0, None, None), (5000, 1, 1), (None, 0, 0)]
    return (documents([*rows, (2000, None), (2001, ""), (None, "a text")]),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))


def _right(documents, labels, score, label, folds, fold):
    """Share of held-out documents that the score puts on the right side of 0.5."""
    scored = documents.select("doc_id", score.alias("score"))
    assert scored.filter("score IS NULL OR score < 0 OR score > 1").count() == 0
    held_out = scored.join(labels.filter(learning.is_held_out("doc_id", folds, fold) & F.col(label).isNotNull()), "doc_id")
    return held_out.select(F.avg(((F.col("score") >= 0.5) == (F.col(label) == 1)).cast("int"))).first()[0]


def test_quality(labelled):
    documents, labels = labelled
    weights = quality.train(documents, labels, 4, 2)
    assert _right(documents, labels, quality.score("text", weights), "quality", 4, 2) > 0.95


def test_toxicity(labelled):
    documents, labels = labelled
    insults = toxicity.train(documents, labels, 5, 0)
    assert {"zwickel ", "blor"} <= set(insults)
    assert _right(documents, labels, toxicity.score("text", insults), "toxic", 5, 0) > 0.97


def test_clauses():
    """Target, negation and report change the weight of an insult; a threat needs no learnt word."""
    reader = toxicity.Reader({"zwickel ": 5.0})
    plain = reader.clause("what a zwickel")
    assert reader.clause("you are a zwickel") > plain > reader.clause("not a zwickel")
    assert plain > reader.clause("the paper said zwickel")
    assert reader.score("Fine words. I will destroy you!") > 0.5 > reader.score("It will destroy trees. You?")
    assert reader.score(None) == reader.score("") == reader.score("zwickels") < 0.1


def test_no_training_rows(spark, documents):
    nothing = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    docs = documents([(1, "a text")])
    assert docs.select(quality.score("text", quality.train(docs, nothing, 4, 2)).alias("s")).first().s == 0.5
    assert toxicity.train(docs, nothing, 5, 0) == {}
