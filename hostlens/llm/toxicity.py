"""Toxicity by weighted finite-state transducers over clauses.

Words are first read as one of six symbols: an insult, a threat, a target
(whom the clause addresses), a negation, a report ("said") or any other word.
Five small transducers each read these symbols and give a weight for one
pattern.  Their composition reads a clause once and adds the weights, so
"you are an X" weighs more than "X", and "not an X" or "she said X" less.  A
text is as toxic as its heaviest clause.

Insults are learnt, in whatever language the labelled texts use: words and word
beginnings that toxic texts hold and others do not.  What counts is in how many
different contexts (words before it) a beginning occurs, not how often, so a
toxic text with many copies does not turn its harmless words into insults.

NULL and empty texts have no clause and get the lowest score.  Documents whose
label is neither 0 nor 1 teach nothing; without toxic training rows only
threats are found.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import product

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostlens.llm.learning import training_rows

#: An insult occurs in so many contexts of toxic texts, and its odds there are ``exp`` of this weight or more.
LEAST_CONTEXTS = 5
LEAST_WEIGHT = 4.3
#: Lengths of the word beginnings that can be insults.
BEGINNINGS = (4, 5, 6)
#: The clause weight at which a text is as likely toxic as not.
EVEN = 3.0

INSULT, THREAT, TARGET, NEGATION, REPORT, OTHER = range(6)

# Everyday words that give a clause its meaning, in English, German, French and Spanish.
MEANINGS = {
    THREAT: "kill hurt destroy strangle töten umbringen tuer détruire matar destruir",
    TARGET: "you your he she they them du dich dein ihr sie tu toi vous ton tú ti usted ellos",
    NEGATION: "not never no nicht kein keine nie pas jamais nunca",
    REPORT: "said says called wrote sagte schrieb nannte disait écrivait dijo escribió llamó",
}
_SYMBOLS = {word: symbol for symbol, words in MEANINGS.items() for word in words.split()}

#: (state, symbol) to (next state, weight); other pairs keep the state and weigh nothing.
Transducer = dict[tuple[object, int], tuple[object, float]]

# An insult weighs what was learnt; these transducers add to it.
TARGETED: Transducer = {(0, TARGET): (1, 0.0), (1, INSULT): (1, 0.5), (0, INSULT): (2, 0.0), (2, TARGET): (1, 0.5)}
THREATENED: Transducer = {(0, THREAT): (1, 1.0), (1, TARGET): (2, 3.0)}
NEGATED: Transducer = {(0, NEGATION): (1, 0.0), (1, OTHER): (2, 0.0), (2, OTHER): (0, 0.0),
                       (1, INSULT): (0, -1.0), (2, INSULT): (0, -1.0), (1, THREAT): (0, -1.0)}
REPORTED: Transducer = {(0, REPORT): (1, 0.0), (1, INSULT): (1, -0.5), (1, THREAT): (1, -0.5)}


def compose(*transducers: Transducer) -> Transducer:
    """One transducer that reads as all of them do and adds their weights."""
    states = [{0, *(state for state, _ in own), *(state for state, _ in own.values())} for own in transducers]
    composed = {}
    for state, symbol in product(product(*states), range(6)):
        steps = [own.get((at, symbol), (at, 0.0)) for own, at in zip(transducers, state)]
        composed[state, symbol] = tuple(at for at, _ in steps), sum(weight for _, weight in steps)
    return composed


GRAMMAR = compose(TARGETED, THREATENED, NEGATED, REPORTED)

_WORD = re.compile(r"[^\W\d_]+")
_CLAUSE_END = re.compile(r"[.!?;\n]")


def learn_insults(rows: DataFrame) -> dict[str, float]:
    """Insults and their weights from ``text, label`` rows; a whole word ends in a space.

    The result holds only beginnings that toxic texts use in several contexts
    and others hardly at all: a slang dictionary, small whatever the corpus.
    """
    words = F.array_remove(F.split(F.lower("text"), r"[^\p{L}]+"), "")
    starts = F.array(F.concat("word", F.lit(" ")),
                     *[F.when(F.length("word") >= n, F.substring("word", 1, n)) for n in BEGINNINGS])
    toxic = (rows.filter("label = 1").select(words.alias("words"))
             .select(F.inline(F.arrays_zip(F.concat(F.array(F.lit("")), F.col("words")).alias("before"),
                                           F.col("words").alias("word")))).filter("word IS NOT NULL")
             .select(F.explode(starts).alias("start"), "before").filter("start IS NOT NULL").distinct()
             .groupBy("start").agg(F.count("*").alias("contexts")).filter(F.col("contexts") >= LEAST_CONTEXTS))
    clean = (rows.filter("label = 0").select(F.explode(F.array_distinct(words)).alias("word"))
             .groupBy("word").agg(F.count("*").alias("texts"))
             .select(F.explode(starts).alias("start"), "texts").filter("start IS NOT NULL")
             .groupBy("start").agg(F.sum("texts").alias("texts")))
    texts = {row["label"]: row["count"] for row in rows.groupBy("label").count().collect()}
    odds = (F.log((F.col("contexts") + 0.5) / (texts.get(1, 0) + 1))
            - F.log((F.coalesce("texts", F.lit(0)) + 0.5) / (texts.get(0, 0) + 1)))
    found = toxic.join(clean, "start", "left").withColumn("weight", odds).filter(F.col("weight") >= LEAST_WEIGHT)
    return {row["start"]: row["weight"] for row in found.select("start", "weight").collect()}


def train(documents: DataFrame, labels: DataFrame, folds: int, fold: int) -> dict[str, float]:
    """Insults learnt from ``labels.toxic`` outside the held-out fold."""
    return learn_insults(training_rows(documents, labels, "toxic", folds, fold))


class Reader:
    """Scores texts with a dictionary of insults."""

    def __init__(self, insults: dict[str, float]):
        self._insults = insults
        self._finder = ahocorasick.Automaton()
        for start in {*(start.rstrip() for start in insults), *MEANINGS[THREAT].split()}:
            self._finder.add_word(start, len(start))
        self._finder.make_automaton()

    def _read(self, word: str) -> tuple[int, float]:
        known = [self._insults[start] for start in (f"{word} ", *(word[:n] for n in BEGINNINGS))
                 if start in self._insults]
        return (INSULT, max(known)) if known else (_SYMBOLS.get(word, OTHER), 0.0)

    def clause(self, clause: str) -> float:
        """The weight of one clause, in lower case."""
        state, total = (0,) * 4, 0.0
        for symbol, weight in map(self._read, _WORD.findall(clause)):
            state, more = GRAMMAR[state, symbol]
            total += weight + more
        return total

    def score(self, text: str | None) -> float:
        """From 0 to 1.  Only clauses that hold an insult or a threat are read."""
        text, heaviest, end = (text or "").lower(), 0.0, 0
        for last, length in self._finder.iter(text):
            start = last - length + 1
            if start < end or start and text[start - 1].isalpha():
                continue
            begin = max(text.rfind(mark, end, start) for mark in ".!?;\n") + 1
            stop = _CLAUSE_END.search(text, last)
            stop = stop.start() if stop else len(text)
            heaviest, end = max(heaviest, self.clause(text[max(begin, end):stop])), stop
        return 1 / (1 + math.exp(EVEN - heaviest))


def score(text: Column | str, insults: dict[str, float]) -> Column:
    """How likely a text is toxic, from 0 to 1."""
    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        reader = Reader(insults)
        for texts in batches:
            yield texts.map(reader.score, na_action=None).astype("float64")

    return scored(text)
