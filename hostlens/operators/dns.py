"""Name resolution against a DNS snapshot table.

Live DNS answers change between task retries and need the network, so names
are resolved against a captured snapshot instead.  Rules:

* names compare after ASCII lower-casing and removing one trailing dot;
* only A, AAAA and CNAME rows count; an address row whose value is not an
  address literal is ignored;
* a name with address rows resolves to the one with the lowest ``ord``; ties
  go to IPv4 before IPv6, then to the numerically smaller address;
* a name without address rows follows its lowest-``ord`` CNAME (ties: the
  smallest target), at most eight CNAMEs deep.  A loop, a name with neither
  kind of row, or a longer chain leaves the starting name unresolved.

Chains are followed as a bounded frontier of joins: one join per hop, over
only the names still travelling, so the work shrinks with every hop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostlens.functions import ip
from hostlens.functions.names import fold_name
from hostlens.operators.materialize import materialize

ADDRESS_TYPES = ("A", "AAAA")
CNAME_TYPE = "CNAME"
MAX_CNAME_HOPS = 8

# Reasons a name stays unresolved.
LOOP = "loop"
DEAD_END = "dead_end"
TOO_LONG = "too_long"


def address_records(dns_records: DataFrame) -> DataFrame:
    """Valid A/AAAA rows: ``name`` (folded), ``ord``, ``family``, ``hex``."""
    rows = (dns_records.filter(F.col("rtype").isin(*ADDRESS_TYPES))
            .select(fold_name(F.col("name")).alias("name"), "ord", "value"))
    rows = ip.with_ip(rows, "value")
    return rows.filter(F.col("family").isNotNull()).select("name", "ord", "family", "hex")


def dns_nodes(dns_records: DataFrame) -> DataFrame:
    """One row per folded name: its own chosen address and its next CNAME hop.

    Columns ``name, family, hex, addresses, next``: family/hex are NULL when
    the name has no address rows, ``addresses`` counts its distinct addresses
    and ``next`` is NULL when it has no CNAME.
    """
    names = dns_records.select(fold_name(F.col("name")).alias("name")).distinct()
    own = (address_records(dns_records)
           .groupBy("name")
           .agg(F.min(F.struct("ord", "family", "hex")).alias("best"),
                F.count_distinct("family", "hex").alias("addresses")))
    cnames = (dns_records.filter(F.col("rtype") == CNAME_TYPE)
              .select(fold_name(F.col("name")).alias("name"), "ord",
                      fold_name(F.col("value")).alias("target"))
              .groupBy("name")
              .agg(F.min(F.struct("ord", "target")).alias("hop")))
    return (names.join(own, "name", "left").join(cnames, "name", "left")
            .select("name", F.col("best.family").alias("family"), F.col("best.hex").alias("hex"),
                    F.coalesce("addresses", F.lit(0)).alias("addresses"),
                    F.col("hop.target").alias("next")))


def primary_addresses(dns_records: DataFrame) -> DataFrame:
    """Every folded name with its chosen address after following CNAMEs.

    Columns ``name, family, hex, hops, reason, has_cname``: ``family``/``hex``
    and ``hops`` are NULL for an unresolved name, and ``reason`` says why
    (``loop``, ``dead_end`` or ``too_long``; NULL when resolved or when the
    name has neither address nor CNAME rows of its own).
    """
    nodes = materialize(dns_nodes(dns_records))
    travels = F.col("family").isNull() & F.col("next").isNotNull()
    # Names that resolve through their own rows, or have neither kind of row.
    direct = nodes.filter(~travels).select(
        "name", "family", "hex", F.when(F.col("family").isNotNull(), F.lit(0)).alias("hops"),
        F.lit(None).cast("string").alias("reason"), F.lit(False).alias("has_cname"))

    hop_nodes = nodes.select(F.col("name").alias("__at"), F.col("family").alias("n_family"),
                             F.col("hex").alias("n_hex"), F.col("next").alias("n_next"))
    # Only names still travelling are carried from hop to hop; a name whose
    # chain has ended is set aside with its outcome.
    open_ = nodes.filter(travels).select(
        F.col("name").alias("start"), F.col("next").alias("cur"), F.lit(1).alias("hops"),
        F.array("name").alias("seen"))
    ended = []
    for _ in range(MAX_CNAME_HOPS):
        if open_.isEmpty():
            break
        outcome = (F.when(F.array_contains(F.col("seen"), F.col("cur")), F.lit(LOOP))
                   .when(F.col("n_family").isNotNull(), F.lit("resolved"))
                   .when(F.col("n_next").isNull(), F.lit(DEAD_END))
                   .when(F.col("hops") >= MAX_CNAME_HOPS, F.lit(TOO_LONG)))
        step = materialize(open_.join(hop_nodes, F.col("cur") == F.col("__at"), "left")
                           .withColumn("outcome", outcome))
        resolved = F.col("outcome") == "resolved"
        ended.append(step.filter(F.col("outcome").isNotNull()).select(
            F.col("start").alias("name"),
            F.when(resolved, F.col("n_family")).alias("family"), F.when(resolved, F.col("n_hex")).alias("hex"),
            F.when(resolved, F.col("hops")).alias("hops"), F.when(~resolved, F.col("outcome")).alias("reason"),
            F.lit(True).alias("has_cname")))
        open_ = step.filter(F.col("outcome").isNull()).select(
            "start", F.col("n_next").alias("cur"), (F.col("hops") + 1).alias("hops"),
            F.concat("seen", F.array("cur")).alias("seen"))
    out = direct
    for chained in ended:
        out = out.unionByName(chained)
    return materialize(out.withColumns({"hops": F.col("hops").cast("int"), "family": F.col("family").cast("int")}))


def dns_primary_address(dns_records: DataFrame) -> DataFrame:
    """``name, address, family, hops``: one row per folded name in the snapshot."""
    primary = ip.with_ip_text(primary_addresses(dns_records), "family", "hex", "address")
    return primary.select("name", "address", "family", "hops")


def dns_multi_address(dns_records: DataFrame) -> DataFrame:
    """Names with two or more distinct addresses of their own, and the one used."""
    nodes = dns_nodes(dns_records).filter(F.col("addresses") >= 2).select("name", "addresses")
    chosen = ip.with_ip_text(primary_addresses(dns_records), "family", "hex", "chosen")
    return (nodes.join(chosen.select("name", "chosen"), "name", "left")
            .select("name", F.col("addresses").cast("bigint"), "chosen"))


def dns_broken_chains(dns_records: DataFrame) -> DataFrame:
    """Names without address rows whose CNAME chain never reaches an address."""
    return (primary_addresses(dns_records)
            .filter(F.col("has_cname") & F.col("family").isNull())
            .select("name", "reason"))
