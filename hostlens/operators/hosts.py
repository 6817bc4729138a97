"""Client hosts: keys, resolution and lookup outcome.

All host work happens once per distinct host text, never per log line.  The
line table is first reduced to request counts per host, so a proxy that sends
a third of all requests is one row here; its lines collapse in the partial
aggregation before any shuffle.

Host key: an address literal is keyed by its canonical address (so
``010.004.002.001`` and ``10.4.2.1`` are one key), the empty host stays the
empty string, and a name is keyed by its folded form (ASCII lower case, one
trailing dot removed).

Resolution: a literal is its own address, the empty host is the loopback
address and a name takes its address from the DNS snapshot.  Outcome of a
request: ``unknown_host`` when its host does not resolve, ``unknown_ip`` when
no geo block holds the address, ``no_country`` when the most specific block
has no country, ``located`` otherwise; lines with no field are ``malformed``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostlens.functions import ip
from hostlens.functions.names import fold_name
from hostlens.operators import dns, geo
from hostlens.operators.materialize import materialize

LOCATED = "located"
UNKNOWN_HOST = "unknown_host"
UNKNOWN_IP = "unknown_ip"
NO_COUNTRY = "no_country"
MALFORMED = "malformed"

KIND_IPV4 = "ipv4"
KIND_IPV6 = "ipv6"
KIND_NAME = "name"
KIND_EMPTY = "empty"

_BYTE = "(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_GROUP = "(0|[1-9a-f][0-9a-f]{0,3})"
#: Hosts whose key is their folded text: names, IPv4 addresses, and IPv6 addresses without zero groups to shorten.
_FOLDS_TO_KEY = rf"^([^:]*[^0-9.:][^:]*|{_BYTE}(\.{_BYTE}){{3}}|(?!.*\b0:0\b){_GROUP}(:{_GROUP}){{7}})\z"


def with_host_key(hosts: DataFrame, host: str = "host") -> DataFrame:
    """Add ``lit_family``, ``lit_hex`` (address literal), ``host_key`` and ``kind``."""
    df = ip.with_ip(hosts, host, "lit_family", "lit_hex")
    df = ip.with_ip_text(df, "lit_family", "lit_hex", "__lit_text")
    h = F.col(host)
    return (df.withColumns({
        "host_key": F.when(F.col("lit_family").isNotNull(), F.col("__lit_text"))
                     .when(h == "", F.lit(""))
                     .otherwise(fold_name(h)),
        "kind": F.when(F.col("lit_family") == 4, F.lit(KIND_IPV4))
                 .when(F.col("lit_family") == 6, F.lit(KIND_IPV6))
                 .when(h == "", F.lit(KIND_EMPTY))
                 .otherwise(F.lit(KIND_NAME)),
    }).drop("__lit_text"))


def with_line_host_key(lines: DataFrame, host: str = "host") -> DataFrame:
    """Add ``host_key`` to log lines, which are many more than hosts.

    Most hosts are told by their characters to need no parsing; the lines of the others
    are read apart, as the address parser takes its time for every row that it sees.
    """
    folds = F.coalesce(F.col(host).rlike(_FOLDS_TO_KEY), F.lit(False))
    others = with_host_key(lines.filter(~folds), host).drop("lit_family", "lit_hex", "kind")
    return lines.filter(folds).withColumn("host_key", fold_name(F.col(host))).unionByName(others)


def _unmatched(text: F.Column) -> F.Column:
    """A join key that meets no other, spread like the text; NULL keys would all go to one partition."""
    return F.concat(F.lit("\0"), text)


def resolve(hosts: DataFrame, primary: DataFrame, host: str = "host") -> DataFrame:
    """Add ``family``, ``hex`` and ``address`` of each host (NULL if unresolved).

    ``hosts`` has one row per distinct host text; ``primary`` is the output of
    :func:`hostlens.operators.dns.primary_addresses`.  The DNS join is an
    ordinary equi-join on the folded name: both sides can be large, so the
    strategy is left to Spark.
    """
    df = with_host_key(hosts, host)
    h = F.col(host)
    df = df.withColumn("__name", F.when(F.col("lit_family").isNull() & (h != ""), fold_name(h)).otherwise(_unmatched(h)))
    names = primary.filter(F.col("family").isNotNull()).select(
        F.col("name").alias("__name"), F.col("family").alias("__dns_family"), F.col("hex").alias("__dns_hex"))
    df = df.join(names, "__name", "left")
    df = df.withColumns({
        "family": F.when(F.col("lit_family").isNotNull(), F.col("lit_family"))
                   .when(h == "", F.lit(4))
                   .otherwise(F.col("__dns_family")).cast("int"),
        "hex": F.when(F.col("lit_family").isNotNull(), F.col("lit_hex"))
                .when(h == "", F.lit(ip.LOOPBACK_HEX))
                .otherwise(F.col("__dns_hex")),
    })
    df = ip.with_ip_text(df, "family", "hex", "address")
    return df.drop("__name", "__dns_family", "__dns_hex")


def outcome_of(address: F.Column, in_geo: F.Column, country: F.Column) -> F.Column:
    return (F.when(address.isNull(), F.lit(UNKNOWN_HOST))
            .when(~in_geo, F.lit(UNKNOWN_IP))
            .when(country.isNull(), F.lit(NO_COUNTRY))
            .otherwise(F.lit(LOCATED)))


def classify(resolved: DataFrame, blocks: DataFrame) -> DataFrame:
    """Add ``network``, ``country``, ``in_geo`` and ``outcome`` to resolved hosts.

    Each distinct address is looked up once and joined back; the join back is
    on the address, so hosts sharing one address share one lookup.
    """
    addresses = resolved.filter(F.col("hex").isNotNull()).select("family", "hex").distinct()
    located = geo.locate(addresses, blocks).select("family", "hex", "network", "country", "in_geo")
    place = F.concat_ws("/", "family", "hex")
    located = located.select(place.alias("__place"), "network", "country", "in_geo")
    df = (resolved.withColumn("__place", F.when(F.col("hex").isNotNull(), place).otherwise(_unmatched(F.col("host_key"))))
          .join(located, "__place", "left").drop("__place"))
    df = df.withColumn("in_geo", F.coalesce(F.col("in_geo"), F.lit(False)))
    df = df.withColumn("outcome", outcome_of(F.col("address"), F.col("in_geo"), F.col("country")))
    # The network of a block without a country stays visible; the country only
    # for located requests.
    return df.withColumn("network", F.when(F.col("in_geo"), F.col("network")))


def host_dimension(host_counts: DataFrame, dns_records: DataFrame, geo_networks: DataFrame,
                   host: str = "host") -> DataFrame:
    """Classify per-host rows: adds key, kind, address, block, country, outcome."""
    primary = dns.primary_addresses(dns_records)
    blocks = geo.geo_blocks(geo_networks)
    return materialize(classify(materialize(resolve(host_counts, primary, host)), blocks))


def report_keys_ip_hostname(outcome: F.Column, country: F.Column) -> F.Column:
    """Keys a request adds to the combined report: country and KNOWN HOST, or UNKNOWN HOST."""
    return (F.when(outcome == LOCATED, F.array(country, F.lit("KNOWN HOST")))
            .when(outcome == UNKNOWN_HOST, F.array(F.lit("UNKNOWN HOST")))
            .otherwise(F.array().cast("array<string>")))
