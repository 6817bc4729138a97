"""Exact nearest vectors by inner product, from sorted lists read in order.

Every component of a vector is scaled to the whole number ``floor(SCALE * x)``.
Each component gives two sorted lists of all candidates, largest first and smallest
first; a query weighs the one that its own sign favours.  All lists are read to
the same depth.  What was read of a candidate bounds its score from below, what the
lists have reached bounds the rest from above, and no list is entered out of order.
Candidates that cannot reach the ``k`` best lower bounds of any query are left out;
reading stops when few remain or at the last depth, and their scores are resolved.

The bounds of a block of queries and a block of candidates are matrix products, so
the work runs at the speed of those.  Blocks hold a bounded number of vectors; the
best of each are merged for every query.

Vectors with a component beyond ``LARGEST`` are scored apart from the others, in whole
numbers of any size; scores beyond 64 bits count as the largest or smallest such number.

Vectors that are NULL, or hold a component that is NULL or not finite, take no part.
Only vectors of equal length are compared; empty ones all score 0.  Rows with the query's
own id are not its neighbours.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCALE = 256
LARGEST = 2.0 ** 20

#: Vectors in a block, on average.
QUERIES = 2048
CANDIDATES = 4096

#: Depths at which bounds are compared, as shares of the lists.
DEPTHS = (0.25, 0.5, 0.75)


def _two_lists(vectors: np.ndarray) -> np.ndarray:
    return np.hstack([vectors, -vectors])


def scaled(vectors: np.ndarray) -> np.ndarray:
    """``floor(SCALE * x)`` of every component, which are no larger than ``LARGEST``."""
    return np.floor(vectors.astype(np.float64) * SCALE)


def _whole(vectors: np.ndarray) -> np.ndarray:
    """The same as Python's whole numbers, for components of any size."""
    of = lambda x: int(x) * SCALE if abs(x) > LARGEST and x.is_integer() else math.floor(x * SCALE)
    return np.array([[of(float(x)) for x in row] for row in vectors], object).reshape(vectors.shape)


def nearest_of_any_size(queries: np.ndarray, query_ids: np.ndarray, candidates: np.ndarray, ids: np.ndarray,
                        k: int) -> list[tuple[int, int, int]]:
    """``query id, id, score`` of the ``k`` best of each query, and of the few others that were scored apart."""
    large = [np.abs(vectors).max(axis=1, initial=0) > LARGEST for vectors in (queries, candidates)]
    found = []
    if not (large[0].all() or large[1].all()):
        found = nearest(scaled(queries[~large[0]]), query_ids[~large[0]], scaled(candidates[~large[1]]), ids[~large[1]], k)
    for own, others in ((large[0], np.ones(len(ids), bool)), (~large[0], large[1])):
        if own.any() and others.any():
            scores = _whole(queries[own]) @ _whole(candidates[others]).T if queries.shape[1] else np.zeros((own.sum(), others.sum()))
            for query, row in zip(query_ids[own].tolist(), scores):
                best = heapq.nsmallest(k, ((-score, i) for score, i in zip(row, ids[others].tolist()) if i != query))
                found += [(query, i, int(max(-(1 << 63), min((1 << 63) - 1, -score)))) for score, i in best]
    return found


def nearest(queries: np.ndarray, query_ids: np.ndarray, candidates: np.ndarray, ids: np.ndarray,
            k: int) -> list[tuple[int, int, int]]:
    """``query id, id, score`` of each query's ``k`` best candidates, ties to the smaller id."""
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(candidates).max(initial=0)) * queries.shape[1] * 2
    exact = np.float32 if largest < 2 ** 24 else np.float64 if largest < 2 ** 53 else np.int64
    weights = np.maximum(_two_lists(queries.astype(exact)), 0)
    entries = _two_lists(candidates.astype(exact))
    own = query_ids[:, None] == ids
    for depth in DEPTHS:
        if len(ids) <= 4 * k or not queries.shape[1]:
            break
        lists = np.sort(entries, axis=0)[::-1]
        reached = lists[int(depth * len(ids))]
        lower = weights @ np.where(entries >= reached, entries, lists[-1]).T
        upper = weights @ np.maximum(entries, reached).T
        lower[own] = np.iinfo(np.int64).min
        to_beat = np.partition(lower, -k, axis=1)[:, -k, None]
        able = ((upper >= to_beat) & ~own).any(axis=0)
        entries, ids, own = entries[able], ids[able], own[:, able]
    scores = (weights @ entries.T).astype(np.int64)
    found = []
    for query, row, same in zip(query_ids, scores, own):
        others = np.flatnonzero(~same)
        if len(others) > k:
            least = np.partition(row[others], -k)[-k]
            others = others[row[others] >= least]
        best = others[np.lexsort((ids[others], -row[others]))[:k]]
        found += zip([int(query)] * len(best), ids[best].tolist(), row[best].tolist())
    return found


def top_k(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best other vectors for each vector that ``is_query`` selects."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable_vectors = (vectors.filter(F.col("vec_id").isNotNull() & usable)
                      .select("vec_id", F.col("embedding").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks")))
    sizes = usable_vectors.agg(F.count("*").alias("all"), F.count_if("asks").alias("queries")).first()
    parts = {True: max(1, -(-sizes["queries"] // QUERIES)), False: max(1, -(-sizes["all"] // CANDIDATES))}

    def block(asks: bool) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(parts[asks])).cast("int")

    def every(asks: bool) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts[asks] - 1)))

    length = F.size("vector").alias("length")
    both = (usable_vectors.filter("asks").select("vec_id", "vector", length, F.lit(True).alias("asks"),
                                         block(True).alias("of_queries"), every(False).alias("of_all"))
            .union(usable_vectors.select("vec_id", "vector", length, F.lit(False), every(True), block(False))))

    def best(rows: pd.DataFrame) -> pd.DataFrame:
        queries, others = rows[rows["asks"]], rows[~rows["asks"]]
        found = [] if queries.empty or others.empty else nearest_of_any_size(
            np.stack(queries["vector"]), queries["vec_id"].to_numpy(), np.stack(others["vector"]),
            others["vec_id"].to_numpy(), k)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"], dtype="int64")

    found = both.groupBy("length", "of_queries", "of_all").applyInPandas(best, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
