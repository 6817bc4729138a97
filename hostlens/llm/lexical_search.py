"""Ranked search of many texts for many items at once, sharing the work of common terms.

Terms are runs of letters, digits and characters beyond ASCII; only A-Z are lower-cased.
With ``N`` documents that hold a term, ``L`` terms in all of them, ``n`` in one and ``df``
documents holding a term, a document scores for each distinct term of an item

    floor(1000 ln((2N + 2) / (2df + 1))) * (10^9 tf div (1000 tf + 8m)),   m = 10 + 90nN div L

in whole numbers.  Rare terms weigh more, repeated ones less and less, and long
documents less than short ones.

*Shared terms.*  What a set of terms adds to a document's score is the same for every
item that holds them all.  So the items are first rewritten: the two parts that most
items share become one new part, again and again, until no two items share a pair.  The
parts form a graph in which each is the sum of two simpler ones.  A block of documents
computes every part once, level by level, and an item is the sum of the few parts left.

*Passes.*  The documents are read once, into a table of the items' terms in each with
their numbers.  Frequencies are counted on it and documents scored from it.  Each task
keeps the best documents for every item, and those of all tasks are merged.

Items go in slices of at most ``SLICE_TERMS`` terms, so what a task holds is bounded
whatever their number.  NULL texts have no terms.  Equal scores rank by ascending
``doc_id``; rows with equal ids are ranked each on its own, and a document without
``doc_id`` comes first among equals.  Items of equal id are one item with the terms of all.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hostlens.operators.materialize import materialize

SLICE_TERMS = 50_000

#: Documents scored together, and bytes of one text whose terms are held at once.
BLOCK = 128
PIECE = 1 << 20

#: Places between two terms that are tried as a shared pair.
NEAR = 16

_TERMS = re.compile(rb"[0-9a-z\x80-\xff]+")
COUNTED = "doc_id bigint, n bigint, terms array<int>, tfs array<int>"
FOUND = "item int, doc_id bigint, score bigint"

_NO_ID = np.iinfo(np.int64).min


def terms(text: bytes | None) -> Iterator[list[bytes]]:
    """The terms of a text in order, in lists of bounded size."""
    text, start = (text or b"").lower(), 0
    while start < len(text):
        end = start + PIECE
        if end < len(text):
            # A piece ends where a term does.
            end = _TERMS.match(text, end).end() if _TERMS.match(text, end) else end
        yield _TERMS.findall(text, start, end)
        start = end


def share(items: list[set[int]], n_terms: int) -> tuple[list[tuple[int, int]], list[list[int]]]:
    """The pairs of parts that make up each new part, numbered from ``n_terms`` on, and the parts left of each item.

    Parts are ordered by the items that hold them, so parts held by the same items are
    close to each other in each.  Every round joins the most frequent pairs of at most
    ``NEAR`` places apart that do not overlap; its work grows with the length of the
    items, not with its square.
    """
    items, pairs = [set(item) for item in items], []
    while True:
        holders = defaultdict(list)
        for number, item in enumerate(items):
            for part in item:
                holders[part].append(number)
        counted = Counter()
        for item in items:
            shared = sorted((-len(holders[part]), holders[part], part) for part in item if len(holders[part]) > 1)
            counted.update((one[-1], other[-1]) for apart in range(1, NEAR + 1) for one, other in zip(shared, shared[apart:]))
        taken = set()
        for (one, other), times in sorted(counted.items(), key=lambda pair: (-pair[1], pair[0])):
            if times < 2:
                break
            if one not in taken and other not in taken:
                taken |= {one, other}
                for number in holders[one]:
                    if {one, other} <= items[number]:
                        items[number] = items[number] - {one, other} | {n_terms + len(pairs)}
                pairs.append((one, other))
        if not taken:
            return pairs, [sorted(item) for item in items]


def levels(pairs: list[tuple[int, int]], n_terms: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """New parts and the two parts of each, in groups that only need earlier ones."""
    depth, grouped = [0] * n_terms, defaultdict(list)
    for number, (one, other) in enumerate(pairs, n_terms):
        depth.append(1 + max(depth[one], depth[other]))
        grouped[depth[-1]].append((number, one, other))
    return [tuple(np.array(grouped[level]).T) for level in sorted(grouped)]


class _Best:
    """The best documents of each item among those seen."""

    def __init__(self, items: int, k: int):
        self.k, self.to_beat = k, np.zeros(items, np.int64)
        self.rows = np.empty((3, 0), np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        item, at = np.nonzero((scores > 0) & (scores >= self.to_beat[:, None]))
        rows = np.hstack([self.rows, [item, ids[at], scores[item, at]]])
        rows = rows[:, np.lexsort((rows[1], -rows[2], rows[0]))]
        begins = np.flatnonzero(np.append(True, rows[0, 1:] != rows[0, :-1])) if rows.size else np.empty(0, int)
        rank = np.arange(rows.shape[1]) - np.repeat(begins, np.diff([*begins, rows.shape[1]]))
        last = rank == self.k - 1
        self.to_beat[rows[0, last]] = rows[2, last]
        self.rows = rows[:, rank < self.k]


def _searched(table: DataFrame, weights: list[int], items: list[set[int]], documents: int, length: int, k: int) -> DataFrame:
    """``FOUND``: the best documents of each item in every task; items hold places in ``weights``."""
    pairs, left = share(items, len(weights))
    steps = levels(pairs, len(weights))
    # One part that is always zero keeps items without a term in place.
    zero = len(weights) + len(pairs)
    parts = np.array([part for item in left for part in (item or [zero])])
    begins = np.cumsum([0, *(max(1, len(item)) for item in left)])[:-1]
    weight_of = np.array(weights, np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(len(items), k)
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                ids, n, own, tfs = batch.slice(at, BLOCK).columns
                sizes = np.diff(own.offsets.to_numpy())
                term, tf = own.flatten().to_numpy(), tfs.flatten().to_numpy().astype(np.int64)
                m = 10 + 90 * n.to_numpy().astype(np.int64) * documents // length
                values = np.zeros((zero + 1, len(ids)), np.int64)
                values[term, np.repeat(np.arange(len(ids)), sizes)] = weight_of[term] * (
                    10 ** 9 * tf // (1000 * tf + 8 * np.repeat(m, sizes)))
                for made, one, other in steps:
                    values[made] = values[one] + values[other]
                best.add(np.add.reduceat(values[parts], begins), ids.fill_null(_NO_ID).to_numpy())
        item, doc_id, score = best.rows
        yield pa.RecordBatch.from_arrays([pa.array(item.astype(np.int32)), pa.array(doc_id, mask=doc_id == _NO_ID), pa.array(score)],
                                         names=["item", "doc_id", "score"])

    return table.mapInArrow(run, FOUND)


def _counted(documents: DataFrame, known: dict[bytes, int]) -> DataFrame:
    """``COUNTED`` of every document with a term: how many it has, and how often it holds the known ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary())):
                n, tfs = 0, Counter()
                for piece in terms(text.as_py()):
                    n += len(piece)
                    tfs.update(filter(known.__contains__, piece))
                if n:
                    rows.append((doc_id, n, list(map(known.__getitem__, tfs)), list(tfs.values())))
            types = pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32())
            columns = zip(*rows) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, types)],
                                             names=["doc_id", "n", "terms", "tfs"])

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, COUNTED)


def search(documents: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents for each item, those with a score above 0."""
    total = items.select(F.sum(F.length("text"))).first()[0] or 0
    # A term takes two characters at least, with the space after it.
    slices = max(1, -(-total // (2 * SLICE_TERMS)))
    found = [_search_slice(documents, items.filter(F.pmod(F.xxhash64("item_id"), F.lit(slices)) == at), k) for at in range(slices)]
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return (reduce(DataFrame.unionByName, found).withColumn("rank", rank).filter(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))


def _search_slice(documents: DataFrame, items: DataFrame, k: int) -> DataFrame:
    held, known = defaultdict(set), {}
    for row in items.select("item_id", "text").collect():  # a slice
        for piece in terms((row["text"] or "").encode()):
            held[row["item_id"]].update(known.setdefault(term, len(known)) for term in piece)
    table = materialize(_counted(documents, known))
    size = table.agg(F.count("*").alias("documents"), F.sum("n").alias("length")).first()
    frequency = {row["term"]: row["df"] for row in  # at most one row for each term of the slice
                 table.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df")).collect()}
    weights = [math.floor(1000 * math.log((2 * size["documents"] + 2) / (2 * frequency.get(term, 0) + 1))) for term in range(len(known))]
    ids = sorted(held, key=str)
    best = _searched(table, weights, [held[item] for item in ids], size["documents"], size["length"] or 1, k)
    names = items.sparkSession.createDataFrame(list(enumerate(ids)), f"item int, item_id {dict(items.dtypes)['item_id']}")
    return best.join(F.broadcast(names), "item").select("item_id", "doc_id", "score")
