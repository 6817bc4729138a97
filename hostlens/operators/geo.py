"""The CIDR geo table: validation, address lookup and nesting.

A block is valid when its text is exactly ``ADDRESS/LENGTH``: four decimal
parts 0-255 with a length 0-32, or an IPv6 literal (no brackets) with a length
0-128, and no address bit set beyond the length.  A network that valid rows
give two different countries (NULL counts as one) is ambiguous and left out.

Longest-prefix lookup without a range join.  A block of length ``L`` holds an
address exactly when the address with its bits after ``L`` cleared equals the
block's network address.  So each address is paired with the prefix lengths
that occur in its family (at most 33 for IPv4 and 129 for IPv6, in practice a
few dozen), masked to each, and equi-joined to the blocks on
``(family, prefix_len, network hex)``.  Per address, the matching block with
the longest prefix wins.  The table of prefix lengths is broadcast: its size
is bounded by those 162 rows whatever the data.  The block table itself is
left to Spark: adaptive execution broadcasts it when it is small (a country
table usually is) and shuffles it otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostlens.functions import ip
from hostlens.operators.materialize import materialize

SYNTAX = "syntax"
HOST_BITS = "host_bits"
AMBIGUOUS = "ambiguous"


def parsed_networks(geo_networks: DataFrame) -> DataFrame:
    """Every geo row with ``family, hex, prefix_len`` and ``error`` (NULL if valid)."""
    return ip.with_network(geo_networks, "network")


def _country_values(country):
    """Distinct country values of a group, NULL counting as a value."""
    return F.count_distinct(country) + F.max(F.when(country.isNull(), 1).otherwise(0))


def geo_blocks(geo_networks: DataFrame) -> DataFrame:
    """Valid, unambiguous blocks: ``family, prefix_len, hex, last_hex, country``.

    One row per canonical network; repeated rows count once.
    """
    valid = parsed_networks(geo_networks).filter(F.col("error").isNull())
    grouped = (valid.groupBy("family", "prefix_len", "hex")
               .agg(_country_values(F.col("country")).alias("countries"),
                    F.max("country").alias("country")))
    return materialize(grouped.filter(F.col("countries") == 1)
                       .withColumn("last_hex", ip.last_hex(F.col("hex"), F.col("prefix_len")))
                       .select("family", "prefix_len", "hex", "last_hex", "country"))


def with_network_text(blocks: DataFrame, out: str = "network") -> DataFrame:
    """Add the canonical network text ``address/length`` of each block."""
    df = ip.with_ip_text(blocks, "family", "hex", "__net_addr")
    return df.withColumn(out, F.concat("__net_addr", F.lit("/"), F.col("prefix_len").cast("string"))).drop("__net_addr")


def geo_table_load(geo_networks: DataFrame) -> DataFrame:
    """``network, family, prefix_len, first_address, last_address, country``."""
    blocks = with_network_text(geo_blocks(geo_networks))
    blocks = ip.with_ip_text(blocks, "family", "hex", "first_address")
    blocks = ip.with_ip_text(blocks, "family", "last_hex", "last_address")
    return blocks.select("network", "family", "prefix_len", "first_address", "last_address", "country")


def geo_invalid_networks(geo_networks: DataFrame) -> DataFrame:
    """Rows left out of the block table, per network text: ``network, rows, reason``."""
    parsed = parsed_networks(geo_networks)
    ambiguous = (parsed.filter(F.col("error").isNull())
                 .groupBy("family", "prefix_len", "hex")
                 .agg(_country_values(F.col("country")).alias("countries"))
                 .filter(F.col("countries") > 1)
                 .select("family", "prefix_len", "hex", F.lit(True).alias("is_ambiguous")))
    flagged = parsed.join(ambiguous, ["family", "prefix_len", "hex"], "left")
    reason = F.coalesce(F.col("error"), F.when(F.col("is_ambiguous"), F.lit(AMBIGUOUS)))
    return (flagged.withColumn("reason", reason)
            .filter(F.col("reason").isNotNull())
            .groupBy("network")
            .agg(F.count(F.lit(1)).alias("rows"), F.first("reason").alias("reason"))
            .select("network", "rows", "reason"))


def prefix_lengths(blocks: DataFrame) -> DataFrame:
    """The distinct ``(family, prefix_len)`` of the blocks: at most 33 + 129 rows."""
    return blocks.select("family", "prefix_len").distinct()


def locate(addresses: DataFrame, blocks: DataFrame) -> DataFrame:
    """Add the most specific block holding each address.

    ``addresses`` must have one row per ``(family, hex)``; other columns ride
    along.  Adds ``network`` (canonical text), ``country``, ``block_len`` and
    ``in_geo``; the block columns are NULL when no block holds the address.
    A block with a NULL country still wins over a wider one.
    """
    columns = addresses.columns
    lens = F.broadcast(prefix_lengths(blocks).withColumnRenamed("prefix_len", "__len"))
    probes = (addresses.join(lens, "family", "left")
              .withColumn("__key", ip.network_hex(F.col("hex"), F.col("__len"))))
    named = with_network_text(blocks).select(
        "family", F.col("prefix_len").alias("__len"), F.col("hex").alias("__key"),
        F.col("network").alias("__network"), F.col("country").alias("__country"),
        F.col("prefix_len").alias("__block_len"))
    matched = probes.join(named, ["family", "__len", "__key"], "left")
    best = F.max_by(F.struct(F.col("__network").alias("network"), F.col("__country").alias("country"),
                             F.col("__block_len").alias("block_len")), F.col("__block_len"))
    return (matched.groupBy(*columns).agg(best.alias("__best"))
            .select(*columns, F.col("__best.network").alias("network"),
                    F.col("__best.country").alias("country"),
                    F.col("__best.block_len").alias("block_len"),
                    F.col("__best.network").isNotNull().alias("in_geo")))


def geo_overlaps(geo_networks: DataFrame) -> DataFrame:
    """Every pair of blocks where ``inner`` lies strictly inside ``outer``.

    Each block is masked to every shorter prefix length of its family and
    equi-joined to the blocks, so the work is proportional to the pairs
    found, never to all pairs of blocks.
    """
    blocks = with_network_text(geo_blocks(geo_networks))
    lens = F.broadcast(prefix_lengths(blocks).withColumnRenamed("prefix_len", "__len"))
    inner = (blocks.join(lens, "family")
             .filter(F.col("__len") < F.col("prefix_len"))
             .withColumn("__key", ip.network_hex(F.col("hex"), F.col("__len")))
             .select("family", "__len", "__key", F.col("network").alias("inner"),
                     F.col("country").alias("inner_country")))
    outer = blocks.select("family", F.col("prefix_len").alias("__len"), F.col("hex").alias("__key"),
                          F.col("network").alias("outer"), F.col("country").alias("outer_country"))
    return (inner.join(outer, ["family", "__len", "__key"])
            .select("outer", "inner", "outer_country", "inner_country"))
