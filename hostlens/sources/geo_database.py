"""Reading binary geo databases in the public MaxMind DB format, version 2.0.

A database is a binary search tree over address bits, a data section and, at the
end, its metadata.  A node is two records, for the next bit 0 and 1; a record
leads to another node, to a data record or nowhere.

Spark walks the tree with its nodes as rows.  Each node starts with the bit that
leads to it from its parent.  Every round then joins a node to the ancestor it has
reached and takes over that one's way, so the known part of each way doubles and
seven rounds reach the root from any depth, whatever the number of nodes.  A round
takes only nodes that others have reached, and these soon are few; on the way back
each node takes over the whole way of its ancestor.  Only the metadata and the data
records, a few for each country, are decoded in Python.

IPv4 blocks lie below 96 zero bits.  The same part of the tree can be reached
through other prefixes, such as ``2002::/16``; those are blocks too, except in
``::ffff:0:0/96``, whose addresses are IPv4 addresses here.

A download that broke off, or is damaged, gives no block at all; ``database_files``
says why.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.functions import ip
from hostlens.operators.geo import with_network_text
from hostlens.operators.materialize import materialize

DATABASE_SUFFIX = ".mmdb"

MARKER = b"\xab\xcd\xefMaxMind.com"
#: The metadata starts within so many bytes of the end.
METADATA_BYTES = 128 * 1024
#: Zero bytes between the tree and the data section.
SEPARATOR = 16
ADDRESS_BITS = 128

# Why a file cannot be read.
NO_METADATA = "no_metadata"
UNSUPPORTED = "unsupported"
TREE_CUT = "tree_cut"
BAD_RECORD = "bad_record"

NODES_IN_CHUNK = 4096
#: Data records are decoded in groups of so many bytes of the data section.
DATA_GROUP = 1 << 20

_IPV4_WAY = "0" * 96
_MAPPED_WAY = "0" * 80 + "1" * 16

METADATA = "struct<node_count:bigint,node_bytes:int,ip_version:int,built:bigint,error:string>"
_ARROW_METADATA = pa.struct([("node_count", pa.int64()), ("node_bytes", pa.int32()), ("ip_version", pa.int32()),
                             ("built", pa.int64()), ("error", pa.string())])
COUNTRIES = "array<struct<pointer:bigint,country:string,bad:boolean>>"
_ARROW_COUNTRIES = pa.list_(pa.struct([("pointer", pa.int64()), ("country", pa.string()), ("bad", pa.bool_())]))

_POINTER, _TEXT, _MAP, _ARRAY, _BOOLEAN = 1, 2, 7, 11, 14
_NUMBERS = (5, 6, 8, 9, 10)


def decode(data: bytes, at: int) -> tuple[object, int]:
    """The value at a place of a data section, and the place after it; bytes for types that no lookup needs."""
    kind, size = data[at] >> 5, data[at] & 31
    at += 1
    if kind == _POINTER:
        width = (size >> 3) + 1
        high = (size & 7) << 8 * width if width < 4 else 0
        target = high + int.from_bytes(data[at:at + width]) + (0, 2048, 526336, 0)[width - 1]
        return decode(data, target)[0], at + width
    if kind == 0:
        kind = 7 + data[at]
        at += 1
    if size > 28:
        width = size - 28
        size = (29, 285, 65821)[width - 1] + int.from_bytes(data[at:at + width])
        at += width
    if kind == _BOOLEAN:
        return bool(size), at
    if kind in (_MAP, _ARRAY):
        values = []
        for _ in range(size * (2 if kind == _MAP else 1)):
            value, at = decode(data, at)
            values.append(value)
        return dict(zip(values[::2], values[1::2])) if kind == _MAP else values, at
    raw = data[at:at + size]
    if len(raw) < size:
        raise IndexError("the data section ends within a value")
    value = raw.decode() if kind == _TEXT else int.from_bytes(raw) if kind in _NUMBERS else raw
    return value, at + size


_DAMAGE = (IndexError, ValueError, TypeError, KeyError, AttributeError, RecursionError)


def _metadata(tails: pa.Array) -> pa.Array:
    rows = []
    for tail in tails.to_pylist():
        start = (tail or b"").rfind(MARKER)
        if start < 0:
            rows.append({"error": NO_METADATA})
            continue
        try:
            known = decode(tail[start + len(MARKER):], 0)[0]
            usable = known["record_size"] in (24, 28, 32) and known["ip_version"] in (4, 6)
            rows.append({"node_count": known["node_count"], "node_bytes": known["record_size"] // 4,
                         "ip_version": known["ip_version"], "built": known["build_epoch"],
                         "error": None if usable else UNSUPPORTED})
        except _DAMAGE:
            rows.append({"error": NO_METADATA})
    return pa.array(rows, _ARROW_METADATA)


def _countries(sections: pa.Array, pointers: pa.Array) -> pa.Array:
    """The English country name of each data record, NULL where it has none."""
    found = []
    for section, places in zip(sections, pointers):
        data, own = section.as_py(), []
        for place in places.as_py():
            try:
                country = (decode(data, place)[0].get("country") or {}).get("names") or {}
                own.append({"pointer": place, "country": country.get("en"), "bad": False})
            except _DAMAGE:
                own.append({"pointer": place, "country": None, "bad": True})
        found.append(own)
    return pa.array(found, _ARROW_COUNTRIES)


def read_geo_databases(spark: SparkSession, path: str) -> DataFrame:
    """``file, content`` of a database file, or of every one below a folder."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*" + DATABASE_SUFFIX)
    return files.load(path).select(F.col("path").alias("file"), "content")


def _opened(databases: DataFrame) -> DataFrame:
    """Each file's metadata beside its bytes."""
    metadata = F.arrow_udf(_metadata, METADATA)(F.substring("content", -METADATA_BYTES, METADATA_BYTES))
    tree = F.col("node_count") * F.col("node_bytes")
    return (databases.select("file", "content", metadata.alias("meta"))
            .select("file", "content", "meta.*").withColumn("tree_bytes", tree)
            .withColumn("error", F.when(F.col("error").isNotNull(), F.col("error"))
                        .when(tree + SEPARATOR > F.length("content"), F.lit(TREE_CUT))))


def _edges(opened: DataFrame) -> DataFrame:
    """``file, parent, bit, target`` for both records of every node; a target of -1 holds no data, a lower one data.

    The tree is cut into chunks of nodes that are dealt out anew, so one large file
    keeps many tasks busy.
    """
    size = NODES_IN_CHUNK * F.col("node_bytes")
    chunks = F.transform(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("node_count") - 1) / NODES_IN_CHUNK)), lambda chunk: F.substring(
        "content", (chunk * size + 1).cast("int"), F.least(size, F.col("tree_bytes") - chunk * size).cast("int")))
    dealt = (opened.filter(F.col("error").isNull() & (F.col("node_count") > 0))
             .select("file", "node_count", "node_bytes", F.posexplode(chunks).alias("chunk", "bytes"))
             .repartition("file", "chunk"))
    in_chunk = F.sequence(F.lit(0), (F.length("bytes") / F.col("node_bytes")).cast("int") - 1)
    nodes = dealt.select("file", "node_count", "node_bytes", (F.col("chunk") * NODES_IN_CHUNK).cast("bigint").alias("first"), F.posexplode(
        F.transform(in_chunk, lambda node: F.hex(F.substring("bytes", node * F.col("node_bytes") + 1, F.col("node_bytes"))))).alias("at", "node"))
    # A node of seven bytes keeps the highest digit of each record in its middle byte.
    digits, odd = F.col("node_bytes"), F.col("node_bytes") == 7
    left = F.when(odd, F.concat(F.substring("node", 7, 1), F.substring("node", 1, 6))).otherwise(F.substring("node", F.lit(1), digits))
    right = F.when(odd, F.substring("node", 8, 7)).otherwise(F.substring("node", digits + 1, digits))
    record = F.conv("record", 16, 10).cast("bigint")
    return (nodes.select("file", "node_count", (F.col("first") + F.col("at")).alias("parent"),
                         F.posexplode(F.array(left, right)).alias("bit", "record"))
            .select("file", "parent", F.col("bit").cast("string").alias("bit"),
                    F.when(record < F.col("node_count"), record).otherwise(F.col("node_count") - record - 1).alias("target")))


def _ways(edges: DataFrame) -> DataFrame:
    """``file, node, way``: the bits from the root to every node, once for each way that leads there."""
    steps = materialize(edges.filter("target >= 0").select("file", F.col("target").alias("node"), F.col("parent").alias("up"),
                                                           F.col("bit").alias("way")))
    root = edges.filter("parent = 0").select("file", F.lit(0).cast("bigint").alias("node"), F.lit("").alias("way")).distinct()
    return _from_root(steps).select("file", "node", "way").union(root)


def _from_root(steps: DataFrame) -> DataFrame:
    """Steps ``file, node, up, way``, each the bits that lead to a node from one ``up`` above it, made to start at the root.

    Only nodes that a step starts at need a longer step of their own; the others
    are led to the root by one join at the end.
    """
    below_root = steps.filter("up > 0")
    if below_root.isEmpty():
        return steps
    starts = below_root.select("file", F.col("up").alias("node")).distinct()
    longer = materialize(_lengthened(steps.join(starts, ["file", "node"], "left_semi"), steps))
    return _lengthened(steps, _from_root(longer))


def _lengthened(steps: DataFrame, above: DataFrame) -> DataFrame:
    """Steps joined to those in ``above`` that lead to where they start; steps from the root stay as they are."""
    above = above.select("file", F.col("node").alias("up"), F.col("up").alias("further"), F.col("way").alias("before"))
    return (steps.filter("up > 0").join(above, ["file", "up"])
            .select("file", "node", F.col("further").alias("up"), F.concat("before", "way").alias("way"))
            .filter(F.length("way") < ADDRESS_BITS).union(steps.filter("up = 0")))


def _hex(bits: F.Column, width: int) -> F.Column:
    padded = F.rpad(bits, width, "0")
    return F.concat(*[F.lpad(F.lower(F.conv(F.substring(padded, at + 1, 32), 2, 16)), 8, "0") for at in range(0, width, 32)])


def address_space(databases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The whole address space of every readable database, cut into blocks, and what is known of all files.

    Blocks: ``file, family, prefix_len, hex, last_hex, country, held``; those of one
    file never overlap, and ``held`` says whether the database holds anything on
    them.  Files: ``file, built, error``.  ``databases`` has the columns ``file`` and
    ``content``.
    """
    opened = materialize(_opened(databases))
    edges = materialize(_edges(opened))
    leaves = (edges.filter("target < 0").withColumnRenamed("parent", "node").join(_ways(edges), ["file", "node"])
              .select("file", F.concat("way", "bit").alias("way"), F.when(F.col("target") < -1, -F.col("target") - 1 - SEPARATOR).alias("pointer")))
    leaves = materialize(leaves.join(opened.select("file", "ip_version"), "file"))
    groups = (leaves.filter("pointer IS NOT NULL").select("file", "pointer").distinct()
              .groupBy("file", F.floor(F.col("pointer") / DATA_GROUP)).agg(F.collect_list("pointer").alias("pointers")))
    section = F.substring("content", (F.col("tree_bytes") + SEPARATOR + 1).cast("int"), F.length("content"))
    records = materialize(groups.join(opened.select("file", section.alias("section")), "file")
                          .select("file", F.inline(F.arrow_udf(_countries, COUNTRIES)("section", "pointers"))))
    bad = records.filter("bad").select("file", F.lit(BAD_RECORD).alias("bad_record")).distinct()
    files = materialize(opened.join(bad, "file", "left").select(
        "file", F.timestamp_seconds("built").alias("built"), F.coalesce("error", "bad_record").alias("error")))

    way = F.col("way")
    is_ipv4 = (F.col("ip_version") == 4) | way.startswith(_IPV4_WAY) | F.lit(_IPV4_WAY).startswith(way)
    in_ipv4 = F.when(F.col("ip_version") == 4, way).otherwise(F.substring("way", 97, 32))
    family = F.when(is_ipv4, 4).otherwise(6)
    blocks = (leaves.filter(~way.startswith(_MAPPED_WAY)).join(records.select("file", "pointer", "country"), ["file", "pointer"], "left")
              .join(files.filter("error IS NULL").select("file"), "file")
              .select("file", family.alias("family"), F.when(is_ipv4, F.length(in_ipv4)).otherwise(F.length(way)).alias("prefix_len"),
                      F.when(is_ipv4, _hex(in_ipv4, 32)).otherwise(_hex(way, 128)).alias("hex"), "country",
                      F.col("pointer").isNotNull().alias("held")))
    return materialize(blocks.withColumn("last_hex", ip.last_hex(F.col("hex"), F.col("prefix_len")))), files


def geo_database_import(databases: DataFrame) -> DataFrame:
    """``file, built, network, family, prefix_len, first_address, last_address, country`` of every block of readable databases.

    ``network`` and ``country`` of one file are what the geo lookups take; ``country``
    is its English name, NULL for a block that has none.
    """
    blocks, files = address_space(databases)
    named = with_network_text(blocks.filter("held"))
    named = ip.with_ip_text(ip.with_ip_text(named, "family", "hex", "first_address"), "family", "last_hex", "last_address")
    return (named.join(files.select("file", "built"), "file")
            .select("file", "built", "network", "family", "prefix_len", "first_address", "last_address", "country"))


def database_files(databases: DataFrame) -> DataFrame:
    """``file, built, blocks, countries, error``: what every file holds, or why it cannot be read."""
    blocks, files = address_space(databases)
    held = blocks.filter("held").groupBy("file").agg(F.count("*").alias("blocks"), F.count_distinct("country").alias("countries"))
    return files.join(held, "file", "left").select("file", "built", F.coalesce("blocks", F.lit(0)).alias("blocks"),
                                                   F.coalesce("countries", F.lit(0)).alias("countries"), "error")
