"""Fixity audit of WARC files kept in two replicas.

Every record is hashed where it lies; only hashes travel.  The records of a file
are grouped by ordered ranges of their byte offsets, ``FANOUT`` times longer on
every level, and a range's hash is that of its parts in order, up to one root for
each file.  The audit compares roots and descends only into ranges whose hashes
differ, so files that agree cost one comparison, and a damaged byte is traced
through a handful of ranges to its record.

A record is ``changed`` when its bytes differ between the replicas, and
``missing`` or ``added`` when only the first or the second has it at that offset.
NULL content has a hash of its own.  Rows that repeat are one record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostlens.operators.materialize import materialize

#: Bytes of the lowest ranges, and how many times longer each level's ranges are.
RANGE = 1 << 20
FANOUT = 64
#: Levels below the root; the highest ranges cover 4 GiB, longer than WARC files are kept.
LEVELS = 3

#: Pages in one WARC file: about a gigabyte of them.
FILE_PAGES = 5_000


def page_records(pages: DataFrame) -> DataFrame:
    """``page_id, file, record``: every page as a WARC resource record, in the file its id belongs to."""
    body = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    head = F.concat(F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"), F.col("page_id").cast("string"),
                    F.lit(">\r\nWARC-Target-URI: "), F.coalesce("url", F.lit("")),
                    F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"),
                    F.lit("\r\n\r\n"))
    record = F.concat(F.encode(head, "UTF-8"), body, F.encode(F.lit("\r\n\r\n"), "UTF-8"))
    file = F.format_string("pages-%08d.warc", F.floor(F.col("page_id") / FILE_PAGES))
    return pages.select("page_id", file.alias("file"), record.alias("record"))


def hashed(records: DataFrame) -> DataFrame:
    """``page_id, file, length, hash`` of records; their content goes no further."""
    return records.select("page_id", "file", F.coalesce(F.octet_length("record"), F.lit(0)).cast("bigint").alias("length"),
                          F.coalesce(F.sha2("record", 256), F.lit("null")).alias("hash"))


def located(hashes: DataFrame) -> DataFrame:
    """Add the ``offset`` of each record in its file, where records lie in the order of their ids."""
    before = Window.partitionBy("file").orderBy("page_id").rowsBetween(Window.unboundedPreceding, -1)
    return hashes.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))


def _range_at(level: int) -> Column:
    """The range of a level that an offset belongs to; above all levels there is one, the file."""
    return F.floor(F.col("offset") / (RANGE * FANOUT ** (level - 1))) if level <= LEVELS else F.lit(0).cast("bigint")


def tree(records: DataFrame) -> list[DataFrame]:
    """The hash tree of a replica's records: records first, then ranges, last the roots.

    Each level has ``file, part, offset, length, hash`` and the range ``above`` it.  A
    range gathers the hashes of its parts only: ``FANOUT`` of them, or as many records
    as fit into the lowest range.
    """
    parts = records.select("file", F.col("offset").alias("part"), "offset", "length", "hash").distinct()
    levels = [materialize(parts.withColumn("above", _range_at(1)))]
    for level in range(1, LEVELS + 2):
        hashes = F.sort_array(F.collect_list(F.struct("offset", "hash")))
        ranges = (levels[-1].groupBy("file", F.col("above").alias("part"))
                  .agg(F.min("offset").alias("offset"), F.sum("length").alias("length"),
                       F.sha2(F.to_json(hashes), 256).alias("hash")))
        levels.append(materialize(ranges.withColumn("above", _range_at(level + 1))))
    return levels


def audit(replica: DataFrame, other: DataFrame) -> DataFrame:
    """``file, offset, length, finding`` of every record in which two replicas differ.

    Both hold ``file, offset, length, hash`` for each record.
    """
    suspects = None
    for one, two in zip(reversed(tree(replica)), reversed(tree(other))):
        if suspects is not None:
            one, two = (side.join(suspects, ["file", "above"], "left_semi") for side in (one, two))
        two = two.select("file", "part", F.col("hash").alias("other_hash"), F.col("length").alias("other_length"))
        differing = (one.select("file", "part", "hash", "length").join(two, ["file", "part"], "full")
                     .filter(~F.col("hash").eqNullSafe(F.col("other_hash"))))
        differing = materialize(differing)
        suspects = differing.select("file", F.col("part").alias("above"))
    finding = (F.when(F.col("other_hash").isNull(), "missing").when(F.col("hash").isNull(), "added")
               .otherwise("changed"))
    return differing.select("file", F.col("part").alias("offset"), F.coalesce("length", "other_length").alias("length"),
                            finding.alias("finding"))
