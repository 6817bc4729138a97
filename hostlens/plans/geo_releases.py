"""What changes from one release of a geo database to the next.

Files in one folder are releases of one database, ordered by build time and then
path.  Each readable release is compared with the one just before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hostlens.functions import ip
from hostlens.operators import geo
from hostlens.operators.materialize import materialize
from hostlens.plans import reports
from hostlens.sources.geo_database import address_space

#: IPv6 ranges that only repeat IPv4 ones: their first hex digits and length.
REPEATS = (("20010000", 32), ("2002", 16))


def release_pairs(files: DataFrame) -> DataFrame:
    """``old_file, new_file``: each readable release and the one before it."""
    in_order = Window.partitionBy(F.regexp_extract("file", "^(.*)/", 1)).orderBy("built", "file")
    return (files.filter("error IS NULL").select(F.lag("file").over(in_order).alias("old_file"), F.col("file").alias("new_file"))
            .filter("old_file IS NOT NULL"))


def _sides(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """The rows of each release, once as the old and once as the new one of a pair."""
    side = [F.struct(F.col(name).alias("file"), F.lit(name == "old_file").alias("is_old")) for name in ("old_file", "new_file")]
    return pairs.select("old_file", "new_file", F.inline(F.array(*side))).join(rows, "file").drop("file")


def _known(is_old: bool) -> F.Column:
    """The country on one side of a pair, in a struct so that a NULL country differs from no row."""
    return F.max(F.when(F.col("is_old") == is_old, F.struct("country")))


def geo_release_changes(databases: DataFrame) -> DataFrame:
    """``old_file, new_file, family, first_address, last_address, old_country, new_country`` of each changed address range.

    Ranges are as long as both countries stay the same, whatever the blocks.  The
    blocks of a release cover the whole address space, gaps included, so at every
    address where one starts in either release, the last start in each gives its
    country.  This sweep runs in slices of the address space, 256 for IPv4 and 4,096
    for IPv6; ranges that touch the edge of a slice, two a slice at most, are then
    joined to those beyond it.
    """
    blocks, files = address_space(databases)
    repeated = F.lit(False)
    for digits, length in REPEATS:
        repeated |= (F.col("family") == 6) & F.col("hex").startswith(digits) & (F.col("prefix_len") >= length)
    blocks = blocks.withColumn("country", F.when(~repeated, F.col("country")))

    digits, width = F.when(F.col("family") == 4, 2).otherwise(3), F.when(F.col("family") == 4, 8).otherwise(32)
    number = lambda address: F.conv(F.substring(address, F.lit(1), digits), 16, 10).cast("int")
    start = F.lpad(F.lower(F.hex("slice")), digits, F.lit("0"))
    wide = F.col("prefix_len") < digits * 4
    starts = (_sides(release_pairs(files), blocks).withColumn("slice", F.explode(F.sequence(number("hex"), number("last_hex"))))
              .select("old_file", "new_file", "family", "slice", "is_old", "country",
                      F.when(wide, F.rpad(start, width, F.lit("0"))).otherwise(F.col("hex")).alias("first"),
                      F.when(wide, F.rpad(start, width, F.lit("f"))).otherwise(F.col("last_hex")).alias("last"))
              .groupBy("old_file", "new_file", "family", "slice", "first")
              .agg(F.min("last").alias("last"), _known(True).alias("old"), _known(False).alias("new")))
    slice_of = ["old_file", "new_file", "family", "slice"]
    in_slice = Window.partitionBy(*slice_of).orderBy("first")
    known = F.struct(F.last("old", True).over(in_slice)["country"].alias("old_country"),
                     F.last("new", True).over(in_slice)["country"].alias("new_country"))
    ranges = _runs(starts.withColumn("known", known), slice_of, F.lit(True)).filter(
        ~F.col("known.old_country").eqNullSafe(F.col("known.new_country")))
    edges = ranges.withColumns({"opens": F.substring("first", digits + 1, F.lit(32)) == F.repeat(F.lit("0"), width - digits),
                                "closes": F.substring("last", digits + 1, F.lit(32)) == F.repeat(F.lit("f"), width - digits)})
    edges = materialize(edges)
    in_order = Window.partitionBy(*slice_of[:3]).orderBy("first")
    meets = F.col("opens") & F.lag("closes").over(in_order) & (F.lag("slice").over(in_order) == F.col("slice") - 1)
    joined = _runs(edges.filter("opens OR closes"), slice_of[:3], meets)
    changed = edges.filter("NOT opens AND NOT closes").select(*joined.columns).union(joined)
    named = ip.with_ip_text(ip.with_ip_text(changed, "family", "first", "first_address"), "family", "last", "last_address")
    return named.select("old_file", "new_file", "family", "first_address", "last_address", "known.old_country", "known.new_country")


def _runs(ranges: DataFrame, group: list[str], meets: F.Column) -> DataFrame:
    """Neighbouring ranges of a group that meet and have the same countries, as one."""
    in_order = Window.partitionBy(*group).orderBy("first")
    same = F.coalesce(meets & F.lag("known").over(in_order).eqNullSafe(F.col("known")), F.lit(False))
    return (ranges.withColumn("begins", (~same).cast("int")).withColumn("run", F.sum("begins").over(in_order)).groupBy(*group, "run")
            .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.first("known").alias("known")).drop("run"))


def _probes(places: DataFrame, held: DataFrame) -> DataFrame:
    """Each row of ``family, hex`` once for every length of a block that may hold it, with the ``network`` it would lie in."""
    # At most 33 + 129 rows.
    lengths = F.broadcast(geo.prefix_lengths(held))
    return places.join(lengths, "family").withColumn("network", ip.network_hex(F.col("hex"), F.col("prefix_len")))


def by_smallest_block(addresses: DataFrame, held: DataFrame) -> DataFrame:
    """``family, hex, length, cnt, hosts``: the addresses that a block of any release holds, added up by the smallest such block.

    Blocks lie within one another or apart, so all addresses with one smallest block
    have the same country as each other in every release.
    """
    networks = held.select("family", "prefix_len", F.col("hex").alias("network")).distinct()
    smallest = (_probes(addresses, held).join(networks, ["family", "prefix_len", "network"])
                .groupBy("family", "hex", "cnt", "hosts").agg(F.max("prefix_len").alias("length")))
    return (smallest.groupBy("family", ip.network_hex(F.col("hex"), F.col("length")).alias("hex"), "length")
            .agg(F.sum("cnt").alias("cnt"), F.sum("hosts").alias("hosts")))


def geo_release_impact(access_lines: DataFrame, dns_records: DataFrame, databases: DataFrame) -> DataFrame:
    """``old_file, new_file, old_country, new_country, cnt, hosts``: requests by their country before and after each release.

    Every request whose host resolves counts once for each pair of releases.  Each
    distinct address is looked up once in all releases together, and only blocks are
    compared for each pair, so many releases do not multiply the addresses.  Addresses
    that neither release holds are what remains of the total.
    """
    addresses = materialize(reports.resolved_hosts(access_lines, dns_records).filter("hex IS NOT NULL").groupBy("family", "hex")
                            .agg(F.sum("cnt").alias("cnt"), F.count_distinct("host_key").alias("hosts")))
    blocks, files = address_space(databases)
    held = blocks.filter("held")
    pairs = materialize(release_pairs(files))
    places = materialize(by_smallest_block(addresses, held))
    located = (_probes(places, held).filter("prefix_len <= length")
               .join(held.select("file", "family", "prefix_len", F.col("hex").alias("network"), "country"), ["family", "prefix_len", "network"])
               .select("file", "family", "hex", "length", "country", "cnt", "hosts"))
    both = (_sides(pairs, located).groupBy("old_file", "new_file", "family", "hex", "length")
            .agg(_known(True)["country"].alias("old_country"), _known(False)["country"].alias("new_country"),
                 F.first("cnt").alias("cnt"), F.first("hosts").alias("hosts")))
    found = materialize(both.groupBy("old_file", "new_file", "old_country", "new_country")
                        .agg(F.sum("cnt").alias("cnt"), F.sum("hosts").alias("hosts")))
    counted = found.groupBy("old_file", "new_file").agg(F.sum("cnt").alias("cnt"), F.sum("hosts").alias("hosts"))
    rest = lambda name: F.coalesce(addresses.select(F.sum(name)).scalar(), F.lit(0)) - F.coalesce(name, F.lit(0))
    nowhere = pairs.join(counted, ["old_file", "new_file"], "left").select(
        "old_file", "new_file", F.lit(None).cast("string").alias("old_country"), F.lit(None).cast("string").alias("new_country"),
        rest("cnt").alias("cnt"), rest("hosts").alias("hosts"))
    return (found.union(nowhere.filter("cnt > 0")).groupBy("old_file", "new_file", "old_country", "new_country")
            .agg(F.sum("cnt").cast("bigint").alias("cnt"), F.sum("hosts").cast("bigint").alias("hosts")))
