"""Finding and removing benchmark passages in training documents.

Words are runs of letters, digits and characters beyond ASCII; A-Z and a-z
count as equal.  A benchmark item is cut into windows of ``WINDOW``
neighbouring words, a shorter item is one window of its own.  A document is
contaminated where any window occurs in it.

The scan hashes few windows.  Of any ``m`` neighbouring words, one run of
``k = ceil(m / 2)`` starts at a place divisible by ``m - k + 1``, so a document
is probed at these places only, against the hashed runs of the benchmark, which
are broadcast.  Around every probe that meets one, the windows are compared as
text.  No occurrence is missed and none is reported by a hash alone.  Texts are
scanned in pieces of ``PIECE`` words that overlap by a window less one word, so
the time grows with the length of a text and not faster.

The broadcast is bounded: a benchmark of more than ``BROADCAST_WORDS`` words is
applied in several passes over slices of its items.

NULL texts and texts without words have no words and no hits.  Items without
words have no window.  Rows of one id and one text count as one document.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostlens.operators.materialize import broadcast_if_small, materialize

WINDOW = 10
PIECE = 128
BROADCAST_WORDS = 2_000_000

_OUTSIDE_WORDS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_BETWEEN_WORDS = f"[{_OUTSIDE_WORDS}]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column | str) -> Column:
    """The words of a text in order, in their own case."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _BETWEEN_WORDS), "")


def _first_words(most: int) -> str:
    """Pattern of up to so many words and what stands between them; it never steps back, however long a word is."""
    return f"(?:[^{_OUTSIDE_WORDS}]++[{_OUTSIDE_WORDS}]*+){{1,{most}}}+"


def _pieces(documents: DataFrame) -> DataFrame:
    """``doc_id, text_hash, n_words, before, words``: texts in overlapping pieces, ``before`` being the words ahead of one.

    A text without words is one piece without words.
    """
    following = lambda at: F.regexp_extract(F.get("runs", at + 1), _first_words(WINDOW - 1), 0)
    return (documents.select("doc_id", F.xxhash64("text").alias("text_hash"),
                             F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(_first_words(PIECE)), F.lit(0)).alias("runs"))
            .select("doc_id", "text_hash", "runs",
                    (F.greatest(F.size("runs") - 1, F.lit(0)) * PIECE
                     + F.size(words(F.get("runs", F.size("runs") - 1)))).alias("n_words"))
            .select("doc_id", "text_hash", "n_words", F.posexplode_outer(
                F.transform("runs", lambda run, at: F.concat(run, F.coalesce(following(at), F.lit(""))))).alias("at", "piece"))
            .select("doc_id", "text_hash", "n_words", (F.coalesce("at", F.lit(0)) * PIECE).alias("before"),
                    words("piece").alias("words")))


def _run(of: Column, start: Column, length: Column | int) -> Column:
    return F.array_join(F.slice(of, start, length), " ")


def _probe(run: Column) -> Column:
    """Equal for equal runs; lower() folds more letters than A-Z, which only adds comparisons."""
    return F.xxhash64(F.lower(run))


def _half(length: Column) -> Column:
    return F.ceil(length / 2).cast("int")


def _starts(n: Column, length: Column | int, step: Column | int = 1) -> Column:
    """Places 1, 1 + step, ... at which a run of this length still fits."""
    last = n - length + 1
    return F.when(last >= 1, F.sequence(F.lit(1), last, F.lit(step))).otherwise(F.array().cast("array<int>"))


def _places(n: Column, length: int) -> Column:
    """Where to probe for windows of this length, each place and the length in one number."""
    half = -(-length // 2)
    return F.transform(_starts(n, half, length - half + 1), lambda at: at * 16 + length)


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """``window, length, items``: every distinct window and the ids of its items as sorted strings."""
    length = F.least(F.col("n"), F.lit(WINDOW))
    return (benchmark.select(F.col("item_id").cast("string").alias("item"), words(F.col("text")).alias("words"))
            .withColumn("n", F.size("words")).filter("n > 0")
            .select("item", "words", length.alias("length"), F.explode(_starts(F.col("n"), length)).alias("start"))
            .select("item", "length", F.translate(_run(F.col("words"), F.col("start"), F.col("length")),
                                                  _UPPER, _LOWER).alias("window"))
            .groupBy("window", "length").agg(F.sort_array(F.collect_set("item")).alias("items")))


def _hits(documents: DataFrame, windows: DataFrame, lengths: list[int]) -> DataFrame:
    """One row per document (``start`` 0) and one per occurrence of a window in it."""
    parts = windows.withColumn("words", F.split("window", " ")).withColumn("half", _half(F.col("length")))
    runs = (parts.select("words", "half", F.col("length").alias("__length"),
                         F.explode(_starts(F.col("length"), F.col("half"))).alias("at"))
            .select("__length", _probe(_run(F.col("words"), F.col("at"), F.col("half"))).alias("__probe"))
            .distinct())
    # Place 0 of the first piece keeps the document itself.
    document = F.when(F.col("before") == 0, F.array(F.lit(0))).otherwise(F.array().cast("array<int>"))
    places = [_places(F.col("n"), length) for length in lengths]
    probes = (_pieces(documents).withColumn("n", F.size("words"))
              .withColumn("place", F.explode(F.concat(document, *places)))
              .withColumn("length", F.col("place") % 16).withColumn("at", F.floor(F.col("place") / 16).cast("int"))
              .withColumn("probe", F.when(F.col("at") > 0, _probe(
                  _run(F.col("words"), F.col("at"), _half(F.col("length")))))))
    met = (probes.join(F.broadcast(runs), (F.col("probe") == F.col("__probe")) & (F.col("length") == F.col("__length")),
                       "left")
           .filter((F.col("at") == 0) | F.col("__probe").isNotNull()))
    first = F.greatest(F.lit(1), F.col("at") - F.col("length") + _half(F.col("length")))
    last = F.least(F.col("at"), F.col("n") - F.col("length") + 1)
    around = (F.when(F.col("at") == 0, F.array(F.lit(0))).when(first <= last, F.sequence(first, last))
              .otherwise(F.array().cast("array<int>")))
    candidates = (met.withColumn("start", F.explode(around))
                  .select("doc_id", "text_hash", "n_words", "before", "start", "length",
                          F.when(F.col("start") > 0, F.translate(
                              _run(F.col("words"), F.col("start"), F.col("length")), _UPPER, _LOWER)).alias("found")))
    return (candidates.join(F.broadcast(windows.select("window", "items")), F.col("found") == F.col("window"), "left")
            .filter((F.col("start") == 0) | F.col("items").isNotNull())
            .select("doc_id", "text_hash", "n_words", "items",
                    F.when(F.col("start") > 0, F.struct(
                        (F.col("before") + F.col("start")).alias("start"),
                        (F.col("before") + F.col("start") + F.col("length")).alias("end")))
                    .alias("span")))


def _covered(spans: Column) -> Column:
    """Words inside any of the sorted spans."""
    return F.aggregate(
        spans, F.struct(F.lit(0).alias("end"), F.lit(0).alias("words")),
        lambda seen, span: F.struct(
            F.greatest(seen["end"], span["end"]).alias("end"),
            (seen["words"] + F.greatest(F.lit(0), span["end"] - F.greatest(seen["end"], span["start"])))
            .alias("words")))["words"]


def contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document its hits: ``doc_id, text_hash, n_words, n_hit, items, spans``.

    ``items`` are the ids, sorted as strings, of the items with a window in the
    document; ``spans`` are the windows found, as word places ``start`` (from 1)
    and ``end`` (exclusive).
    """
    total = benchmark.select(F.sum(F.size(words(F.col("text")))).alias("words")).first()["words"] or 0
    passes = max(1, -(-total // BROADCAST_WORDS))
    slices = [benchmark.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == at) for at in range(passes)]
    found = []
    for part in slices:
        windows = benchmark_windows(part)
        lengths = sorted(row["length"] for row in windows.select("length").distinct().collect())  # at most WINDOW
        found.append(_hits(documents, windows, lengths))
    return (reduce(DataFrame.unionByName, found).groupBy("doc_id", "text_hash", "n_words")
            .agg(F.sort_array(F.collect_set("span")).alias("spans"),
                 F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
            .select("doc_id", "text_hash", F.col("n_words").cast("bigint"),
                    _covered(F.col("spans")).cast("bigint").alias("n_hit"), "items", "spans"))


def remove_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, with all their columns, that hold no window of the benchmark."""
    leaks = materialize(contamination(documents.select("doc_id", "text"), benchmark).filter("n_hit > 0")
                        .select(F.col("doc_id").alias("__leak_id"), F.col("text_hash").alias("__leak_hash")))
    return documents.join(broadcast_if_small(leaks), documents["doc_id"].eqNullSafe(F.col("__leak_id"))
                          & (F.xxhash64(documents["text"]) == F.col("__leak_hash")), "left_anti")
