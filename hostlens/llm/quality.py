"""Text quality: logistic regression on hashed word n-grams, learnt online.

A text becomes the bag of its words, punctuation runs and neighbouring pairs of
these, hashed into ``2 ** BITS`` features; a word equal to one of the two before
it is written as a repeat mark, so stuttering text shows whatever it repeats.  The
weights follow the regularised leader (FTRL-proximal), one document at a time.
Several learners each take a share of the training rows; their mean is the
model, 1 MB whatever the corpus, and a text's score is the sparse dot product of
its features with it.

A feature's value grows with the logarithm of its count, and the values of a text
have length one, so long texts do not outweigh short ones.  NULL, empty and blank texts have no features and get
the score of the intercept.  Documents whose label is neither 0 nor 1 teach
nothing; without any training row every score is 0.5.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.llm.learning import training_rows

BITS = 18
PASSES = 3

#: FTRL-proximal: learning rate, its smoothing, and the two penalties.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.1

_WORDS = re.compile(r"\w+|[^\w\s]+").findall
_REPEAT = 1


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed n-grams of a text and their values; feature 0 is the intercept."""
    words = _WORDS(text or "")
    hashes = np.fromiter(map(crc32, map(str.encode, words)), np.uint64, len(words))
    repeats = np.zeros(len(words), bool)
    for back in (1, 2):
        repeats[back:] |= hashes[back:] == hashes[:-back]
    hashes[repeats] = _REPEAT
    pairs = hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:]
    grams = np.concatenate([hashes, pairs]) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(64 - BITS)
    at, times = np.unique(np.append(grams.astype(np.int64), 0), return_counts=True)
    values = 1 + np.log(times)
    return at, values / np.sqrt(values @ values)


def _chance(weight: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(weight, -35, 35))))


def learn(texts: list[str], labels: list[int]) -> np.ndarray:
    """Weights after ``PASSES`` passes over the texts in an order drawn from a fixed seed."""
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)
    rows, order = [features(text) for text in texts], np.random.default_rng(0)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        return np.where(np.abs(z[at]) > L1, -(z[at] - np.sign(z[at]) * L1) / ((BETA + np.sqrt(n[at])) / ALPHA + L2), 0)

    for _ in range(PASSES):
        for row in order.permutation(len(rows)):
            at, values = rows[row]
            own = weights(at)
            gradient = (_chance(own @ values) - labels[row]) * values
            grown = np.sqrt(n[at] + gradient ** 2)
            z[at] += gradient - (grown - np.sqrt(n[at])) / ALPHA * own
            n[at] += gradient ** 2
    return weights(slice(None)).astype(np.float32)


def train(documents: DataFrame, labels: DataFrame, folds: int, fold: int) -> np.ndarray:
    """The mean weights of the learners, trained on ``labels.quality`` outside the held-out fold."""
    def learner(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["text", "label"])
        return pd.DataFrame({"weights": [learn(rows["text"].tolist(), rows["label"].tolist()).tobytes()]})

    rows = training_rows(documents, labels, "quality", folds, fold)
    models = rows.groupBy("learner").applyInPandas(learner, "weights binary").collect()  # 1 MB for each learner
    return np.mean([np.frombuffer(row["weights"], np.float32) for row in models] or [np.zeros(1 << BITS, np.float32)],
                   axis=0)


def score(text: Column | str, weights: np.ndarray) -> Column:
    """The chance, from 0 to 1, that a text is of good quality."""
    shared = SparkSession.active().sparkContext.broadcast(weights.astype(np.float32))

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = shared.value
        for texts in batches:
            rows = map(features, texts)
            yield pd.Series([_chance(own[at] @ values) for at, values in rows], dtype="float64")

    return scored(text)
