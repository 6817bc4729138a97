"""Groups of near-duplicate documents by weighted min-hashing with darts.

A document is the bag of its shingles, ``SHINGLE`` neighbouring words each; a
shorter one is a single shingle.  Two documents are linked when the weighted
Jaccard similarity of their bags is ``SIMILAR`` or more, and linked documents,
directly or through others, form a class.

*Signatures.*  Every occurrence of a shingle is a region of weight one.  Hashed
darts hit it at random times, the same in every document that holds it; each
dart carries one of ``COORDINATES`` coordinates, and the earliest dart of each is
kept.  Two bags keep the same dart in a coordinate with a chance equal to their
similarity.  Only darts up to a time that shrinks with the size of the document
are thrown, so a long text costs no more darts than a short one.

*Links.*  Texts with equal words are one text from here on.  Texts that agree in
all coordinates of a band share a bucket, and each is first paired with the smallest
id there; texts close to each other meet in most of the bands.  Where a bucket then
still holds several classes, its texts meet again by their rarest shingles: two
similar texts share one so early in both that few unlike ones do.  Each is paired
with one text for each shingle, another for most, and what is of different classes
even then with each other, so no link between classes is lost and no large class is
paired within itself.  Pairs are checked on their whole bags before they count as links;
the bags of texts that share no bucket with another are not read again.

*Classes.*  A document with several links hands all but the smallest on to the
documents they lead to, until every document has one link; these are then
followed to the end.  Every join reads written tables, so Spark splits the keys
of large groups.

The class of a document is the smallest ``doc_id`` in it.  Documents without words
are in no group, whatever their number.  A NULL ``doc_id`` is its own class.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostlens.operators.materialize import broadcast_if_small, materialize, settle

SHINGLE = 5
SIMILAR = 0.8
COORDINATES = 64
BANDS = 16

SIGNATURE = "doc_id bigint, words binary, n_cells int, bands array<bigint>, cells array<int>"

_WORDS = re.compile(r"\w+").findall
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def cells(words: list[str]) -> np.ndarray:
    """One hash for each occurrence of each shingle, sorted; a second occurrence differs from the first."""
    hashes = np.fromiter(map(crc32, map(str.encode, words)), np.uint64, len(words))
    size = min(SHINGLE, len(words))
    shingles = np.zeros(len(words) - size + 1, np.uint64)
    for place in range(size):
        shingles = _mix(shingles + _STEP + hashes[place:place + len(shingles)])
    shingles.sort()
    at = np.arange(len(shingles))
    first = np.maximum.accumulate(np.where(np.append(True, shingles[1:] != shingles[:-1]), at, 0))
    return np.sort(_mix(shingles + (at - first).astype(np.uint64) * _STEP))


def _darts(regions: np.ndarray, until: float) -> tuple[np.ndarray, np.ndarray]:
    """The darts that hit the regions before a time, and their times."""
    together = max(1, int(until))
    passed, thrown, darts, times = np.zeros(len(regions)), 0, [], []
    while len(regions):
        numbers = np.arange(thrown, thrown + together, dtype=np.uint64) * _STEP
        dart = _mix(regions[:, None] + numbers)
        time = passed[:, None] - np.log((dart >> np.uint64(11)) * 2.0 ** -53 + 2.0 ** -54).cumsum(axis=1)
        early = time < until
        darts.append(dart[early])
        times.append(time[early])
        more = early[:, -1]
        regions, passed, thrown = regions[more], time[more, -1], thrown + together
    return np.concatenate(darts), np.concatenate(times)


def signature(regions: np.ndarray) -> np.ndarray:
    """The earliest dart of each coordinate."""
    until = COORDINATES * (np.log(COORDINATES) + 3) / len(regions)
    while True:
        darts, times = _darts(regions, until)
        order = np.argsort(-times)
        kept = np.zeros(COORDINATES, np.uint64)
        coordinates = _mix(darts + _STEP) % np.uint64(COORDINATES)
        kept[coordinates[order]] = darts[order]
        if kept.all():
            return kept
        until *= 2


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("doc_id", pa.int64()), ("words", pa.binary()), ("n_cells", pa.int32()),
                        ("bands", pa.list_(pa.int64())), ("cells", pa.list_(pa.int32()))])
    for batch in batches:
        rows = []
        for text in batch["text"]:
            words = _WORDS((text.as_py() or "").lower())
            if words:
                own = cells(words)
                bands = np.zeros(BANDS, np.uint64)
                for column in signature(own).reshape(BANDS, -1).T:
                    bands = _mix(bands + _STEP + column)
                short = np.unique(own.astype(np.uint32)).view(np.int32)
                rows.append((blake2b(" ".join(words).encode(), digest_size=16).digest(), len(short),
                             bands.view(np.int64), short))
            else:
                rows.append((None, 0, None, None))
        columns = [pa.array(column, kind.type) for column, kind in zip(zip(*rows), list(schema)[1:])]
        yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), *columns], schema=schema)


def signatures(documents: DataFrame) -> DataFrame:
    """``SIGNATURE`` of every document: its words' digest, band hashes and bag."""
    return documents.select("doc_id", "text").mapInArrow(_signatures, SIGNATURE)


def _similar(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """``doc_id, to_id`` of the pairs whose whole bags are similar."""
    own = texts.select("doc_id", "cells")
    other = texts.select(F.col("doc_id").alias("to_id"), F.col("cells").alias("to_cells"))
    shared = F.size(F.array_intersect("cells", "to_cells"))
    return (materialize(pairs.distinct()).join(own, "doc_id").join(other, "to_id")
            .filter(shared >= SIMILAR * (F.size("cells") + F.size("to_cells") - shared))
            .select("doc_id", "to_id"))


def _with_class(rows: DataFrame, classes: DataFrame) -> DataFrame:
    return rows.join(classes, "doc_id", "left").withColumn("class_id", F.coalesce("class_id", "doc_id"))


def _members(texts: DataFrame) -> DataFrame:
    return texts.select("doc_id", "n_cells", F.posexplode("bands").alias("band", "bucket"))


def _buckets(texts: DataFrame) -> DataFrame:
    """``band, bucket, first`` of the buckets that hold several texts."""
    return (_members(texts).groupBy("band", "bucket")
            .agg(F.min(F.struct("doc_id", "n_cells")).alias("first"), F.count("*").alias("texts"))
            .filter("texts > 1").select("band", "bucket", "first"))


def _links_to_first(members: DataFrame, bags: DataFrame) -> DataFrame:
    """Links to the smallest id of each bucket."""
    sizes = F.least("n_cells", "first.n_cells") / F.greatest("n_cells", "first.n_cells")
    return _similar(members.filter((F.col("doc_id") != F.col("first.doc_id")) & (sizes >= SIMILAR))
                    .select("doc_id", F.col("first.doc_id").alias("to_id")), bags)


def _undecided(members: DataFrame, bags: DataFrame, classes: DataFrame) -> DataFrame:
    """The bags of the texts in buckets that hold several classes."""
    placed = materialize(_with_class(members.select("doc_id", "band", "bucket"), classes))
    mixed = materialize(placed.groupBy("band", "bucket").agg(F.min("class_id").alias("low"), F.max("class_id").alias("high"))
                        .filter("low < high").select("band", "bucket"))
    return bags.join(materialize(placed.join(mixed, ["band", "bucket"]).select("doc_id").distinct()), "doc_id")


def _rarest(texts: DataFrame) -> DataFrame:
    """``doc_id, n_cells, cell, left``: the rarest shingles that a similar text can have first in common with each.

    ``left`` counts the shingles from this one on, so it bounds what two texts share that meet here first.
    """
    each = materialize(texts.select("doc_id", "n_cells", F.explode("cells").alias("cell")))
    repeated = materialize(each.groupBy("cell").agg(F.count("*").alias("texts")).filter("texts > 1"))
    # Shingles of one text only are its rarest, so the repeated ones are its last.
    return (each.join(repeated, "cell").groupBy("doc_id", "n_cells")
            .agg(F.sort_array(F.collect_list(F.struct("texts", "cell"))).alias("ranked"))
            .select("doc_id", "n_cells", F.size("ranked").alias("repeated"), F.posexplode("ranked").alias("at", "ranked"))
            .select("doc_id", "n_cells", "ranked.cell", (F.col("repeated") - F.col("at")).alias("left"))
            .filter(F.col("left") >= SIMILAR * F.col("n_cells") - 1e-6))


def _can_link(one: str, other: str) -> Column:
    """Whether two texts of different classes that share a rare shingle can be similar."""
    of = lambda name: (F.col(f"{one}.{name}"), F.col(f"{other}.{name}"))
    return (F.least(*of("left")) * (1 + SIMILAR) >= SIMILAR * sum(of("n_cells")) - 1e-6) & (
        F.col(f"{one}.class_id") != F.col(f"{other}.class_id"))


def _pair(one: str, other: str) -> list[Column]:
    ids = F.col(f"{one}.doc_id"), F.col(f"{other}.doc_id")
    return [F.greatest(*ids).alias("doc_id"), F.least(*ids).alias("to_id")]


def _early() -> Column:
    """Whether the smaller of two similar texts can have this shingle first in common with the larger."""
    return F.col("left") * (1 + SIMILAR) >= 2 * SIMILAR * F.col("n_cells") - 1e-6


def _links_by_shingle(rare: DataFrame, classes: DataFrame, texts: DataFrame) -> DataFrame:
    """Links to one text for each rare shingle, drawn by hash so that a text meets many of a large group."""
    members = materialize(_with_class(rare, classes))
    drawn = F.struct(F.xxhash64("cell", "doc_id").alias("draw"), "doc_id", "n_cells", "left", "class_id")
    first = materialize(members.groupBy("cell").agg(
        F.min(F.when(_early(), drawn)).alias("first"),
        F.min("class_id").alias("low"), F.max("class_id").alias("high")).filter("low < high").select("cell", "first"))
    return _similar(members.alias("own").join(first, "cell").filter(_can_link("own", "first"))
                    .select(*_pair("own", "first")), texts)


def _links_between_classes(rare: DataFrame, classes: DataFrame, texts: DataFrame) -> DataFrame:
    """All links between texts of different classes that share a rare shingle."""
    members = materialize(_with_class(rare, classes))
    largest = materialize(members.groupBy("cell", "class_id").agg(F.count("*").alias("texts")).groupBy("cell")
                          .agg(F.max_by("class_id", F.struct("texts", "class_id")).alias("largest"), F.count("*").alias("classes"))
                          .filter("classes > 1").select("cell", "largest"))
    # One of two classes is not the largest, so that one need not be paired within itself.
    others = materialize(members.join(largest, "cell").filter("class_id != largest").drop("largest"))
    pairs = [one.alias("own").join(other.alias("other"), (F.col("own.cell") == F.col("other.cell")) & _can_link("own", "other"))
             .select(*_pair("own", "other")) for one, other in ((others, members.filter(_early())), (others.filter(_early()), members))]
    return _similar(pairs[0].union(pairs[1]), texts)


def links(members: DataFrame, bags: DataFrame) -> DataFrame:
    """``doc_id, to_id`` of similar texts, ``to_id`` the smaller.

    They lead from each text to all that share a bucket with it and are similar, directly
    or through others.  ``members`` are the texts of each bucket with several, ``bags``
    the shingles of these texts.
    """
    found = materialize(_links_to_first(members, bags))
    classes = follow(found)
    rare = materialize(_rarest(_undecided(members, bags, classes)))
    more = materialize(_links_by_shingle(rare, classes, bags))
    if not more.isEmpty():
        found = found.union(more)
        classes = follow(found)
    return found.union(_links_between_classes(rare, classes, bags)).distinct()


def follow(found: DataFrame) -> DataFrame:
    """``doc_id, class_id`` of every linked document but the smallest of its class."""
    found = materialize(found)
    while True:
        lowest = materialize(found.groupBy("doc_id").agg(F.min("to_id").alias("low_id")))
        handed = materialize(found.join(lowest, "doc_id").filter("to_id != low_id")
                             .select(F.col("to_id").alias("doc_id"), F.col("low_id").alias("to_id")).distinct())
        if handed.isEmpty():
            break
        found = materialize(lowest.withColumnRenamed("low_id", "to_id").union(handed).distinct())
    classes = lowest.withColumnRenamed("low_id", "class_id")
    while True:
        further = classes.select(F.col("doc_id").alias("class_id"), F.col("class_id").alias("next_id"))
        step = materialize(classes.join(further, "class_id", "left").select("doc_id", "class_id", "next_id"))
        if step.filter("next_id IS NOT NULL").isEmpty():
            return classes
        classes = step.select("doc_id", F.coalesce("next_id", "class_id").alias("class_id"))


def _classes(documents: DataFrame) -> DataFrame:
    signed = materialize(signatures(documents))
    # Equal words have equal bands, so the least row of a text is that of its smallest id.
    texts = materialize(signed.filter("words IS NOT NULL AND doc_id IS NOT NULL").groupBy("words")
                        .agg(F.min(F.struct("doc_id", "n_cells", "bands")).alias("first")).select("words", "first.*"))
    buckets = materialize(_buckets(texts))
    members = materialize(_members(texts).join(buckets, ["band", "bucket"]))
    # Few texts share a bucket with another; only their bags are ever moved.
    close = broadcast_if_small(materialize(members.select("doc_id").distinct()))
    bags = materialize(signed.select("doc_id", "words", "n_cells", "cells").join(close, "doc_id", "left_semi"))
    # An id may have several texts, or the same one again.
    if bags.count() > bags.select("doc_id").distinct().count():
        bags = materialize(bags.join(texts.select("doc_id", "words"), ["doc_id", "words"], "left_semi").dropDuplicates(["doc_id"]))
    linked = follow(links(members, bags)).select("doc_id", "class_id")
    of_text = materialize(texts.select("doc_id", "words").join(linked, "doc_id", "left")
                          .select("words", F.coalesce("class_id", "doc_id").alias("class_id")))
    return (signed.select("doc_id", "words").join(of_text, "words", "left")
            .select("doc_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("class_id", "doc_id")).alias("class_id")))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """``doc_id, class_id`` for every document."""
    return settle(documents.sparkSession, lambda: _classes(documents))


def keep_one(documents: DataFrame) -> DataFrame:
    """The documents, with all their columns, without those whose class has a smaller id; equal rows of one id stay one."""
    classes = near_duplicates(documents)
    dropped = materialize(classes.filter("class_id < doc_id").select(F.col("doc_id").alias("__id")).distinct())
    kept = documents.join(broadcast_if_small(dropped), documents["doc_id"] == F.col("__id"), "left_anti")
    repeated = classes.groupBy(F.col("doc_id").alias("__id")).agg(F.count("*").alias("__rows")).filter("__rows > 1")
    repeated = materialize(repeated.filter("__id IS NOT NULL").select("__id"))
    if repeated.isEmpty():
        return kept
    same = documents["doc_id"] == F.col("__id")
    return kept.join(repeated, same, "left_anti").unionByName(
        kept.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"]))
