"""Request reports over access log lines, as DataFrame plans.

Every report follows the same shape, chosen so that the expensive steps run
on as few rows as possible:

1. parse each line and keep one row per ``(file, offset)``; only short
   columns cross this shuffle;
2. count lines per raw host text: the partial aggregation folds a busy
   host's lines into one row per partition before the shuffle;
3. resolve and locate each distinct host once (the host dimension);
4. roll the per-host counts up into the report.

The line-level outputs (``request_classify`` and friends) join lines to the
host dimension with a salted join, so a host that sends a third of all
requests is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostlens.functions import fields
from hostlens.operators import counts, dns, geo, hosts, parse, skew
from hostlens.operators.hosts import LOCATED, MALFORMED, NO_COUNTRY, UNKNOWN_HOST, UNKNOWN_IP
from hostlens.operators.materialize import materialize

HOST_KNOWN = "HOST_KNOWN"
HOST_UNKNOWN = "HOST_UNKNOWN"
TOP_HOSTS = 10
HEAVY_HITTER_SHARE = 0.01
APPROX_DISTINCT_RSD = 0.01


# ---------------------------------------------------------------- building blocks

def host_counts(parsed: DataFrame, *extra: str) -> DataFrame:
    """Lines per raw host (and ``extra`` columns) among lines with a field."""
    return (parse.lines_with_host(parsed)
            .groupBy("host", *extra)
            .agg(F.count(F.lit(1)).alias("cnt")))


def host_keys(access_lines: DataFrame) -> DataFrame:
    """Per raw host: ``host, cnt, host_key, kind`` (no DNS needed)."""
    return hosts.with_host_key(host_counts(parse.log_parse(access_lines)))


def resolved_hosts(access_lines: DataFrame, dns_records: DataFrame) -> DataFrame:
    """Per raw host: counts, key, kind and resolved address."""
    primary = dns.primary_addresses(dns_records)
    return hosts.resolve(host_counts(parse.log_parse(access_lines)), primary)


def host_dimension(access_lines: DataFrame, dns_records: DataFrame, geo_networks: DataFrame) -> DataFrame:
    """Per raw host: counts, key, kind, address, block, country and outcome."""
    return hosts.host_dimension(host_counts(parse.log_parse(access_lines)), dns_records, geo_networks)


# ---------------------------------------------------------------- roll-ups of a host dimension

def resolve_report(resolved: DataFrame) -> DataFrame:
    """HOST_KNOWN and HOST_UNKNOWN requests of per-host counts with an ``address``."""
    return counts.sum_counts(resolved, F.when(F.col("address").isNull(), F.lit(HOST_UNKNOWN)).otherwise(F.lit(HOST_KNOWN)))


def country_report(dim: DataFrame) -> DataFrame:
    """Located requests per country of a host dimension."""
    return counts.sum_counts(dim.filter(F.col("outcome") == LOCATED), "country")


def combined_report(dim: DataFrame) -> DataFrame:
    """Countries, KNOWN HOST and UNKNOWN HOST of a host dimension, from one pass with ``explode``."""
    return counts.sum_counts(dim.select(
        F.explode(hosts.report_keys_ip_hostname(F.col("outcome"), F.col("country"))).alias("key"), "cnt"))


# ---------------------------------------------------------------- the four commands

def status_count(access_lines: DataFrame, *by: Column) -> DataFrame:
    """Requests per raw status text; lines without a status field are left out.

    ``by`` holds columns over ``file``, such as its server: one pass then makes the report of each.
    """
    lines = parse.lines_with_status(parse.log_parse(access_lines))
    return counts.count_by_key(lines, "status", *by)


def status_count_strict(access_lines: DataFrame) -> DataFrame:
    """Like :func:`status_count`, but evaluating it fails on a line without a status.

    The check sits in the grouping key, so it cannot be optimised away, and
    the error names the file and offset of an offending line.
    """
    parsed = parse.log_parse(access_lines)
    key = (F.when(F.col("n_fields") < fields.MIN_FIELDS_WITH_STATUS,
                  F.raise_error(F.concat(F.lit("line without a status field: "), F.col("file"),
                                         F.lit(" at offset "), F.col("offset").cast("string"))))
           .otherwise(F.col("status")))
    return counts.count_by_key(parsed, key.cast("string"))


def resolve_hostname_count(access_lines: DataFrame, dns_records: DataFrame) -> DataFrame:
    """Requests whose host resolves (HOST_KNOWN) or not (HOST_UNKNOWN)."""
    return resolve_report(resolved_hosts(access_lines, dns_records))


def country_count(access_lines: DataFrame, dns_records: DataFrame, geo_networks: DataFrame) -> DataFrame:
    """Located requests per country name."""
    return country_report(host_dimension(access_lines, dns_records, geo_networks))


def ip_hostname_count(access_lines: DataFrame, dns_records: DataFrame, geo_networks: DataFrame) -> DataFrame:
    """Country counts plus KNOWN HOST and UNKNOWN HOST totals in one key column.

    A located request adds to its country and to KNOWN HOST, an unresolved one
    to UNKNOWN HOST; requests to unknown addresses or blocks without a country
    add nothing.
    """
    return combined_report(host_dimension(access_lines, dns_records, geo_networks))


# ---------------------------------------------------------------- host reports

def host_request_count(access_lines: DataFrame) -> DataFrame:
    """Requests per host key."""
    keyed = host_keys(access_lines)
    return (keyed.groupBy("host_key").agg(F.sum("cnt").cast("bigint").alias("cnt")))


def top_hosts(access_lines: DataFrame, n: int = TOP_HOSTS) -> DataFrame:
    """The ``n`` host keys with most requests; ties by key bytes.

    ``orderBy(...).limit(n)`` runs as a per-partition top-n and a merge of
    those, never a global sort; the rank is numbered over the ``n`` rows left.
    """
    order = [F.col("cnt").desc(), F.col("host_key").asc()]
    top = host_request_count(access_lines).orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "host_key", "cnt")


def approx_top_hosts(access_lines: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Host keys sending at least ``share`` of all requests, with their counts.

    Per-host counting already runs as a map-side partial aggregation, so the
    shuffle carries one row per distinct host and partition; counting those
    exactly costs no more than a sketch would, and an exact count meets any
    error bound.  The threshold is a scalar subquery over the same counts.
    """
    per_key = host_request_count(access_lines)
    total = per_key.select(F.sum("cnt")).scalar()
    return (per_key.filter(F.col("cnt") >= total * F.lit(share))
            .select("host_key", F.col("cnt").cast("double").alias("est_cnt")))


def host_kind_count(access_lines: DataFrame) -> DataFrame:
    """Requests by kind of host field: ipv4, ipv6, name or empty."""
    return (host_keys(access_lines).groupBy("kind").agg(F.sum("cnt").cast("bigint").alias("cnt")))


def ip_normalize(access_lines: DataFrame) -> DataFrame:
    """Per distinct host text: address family and canonical address of a literal."""
    distinct_hosts = parse.lines_with_host(parse.log_parse(access_lines)).select("host").distinct()
    keyed = hosts.with_host_key(distinct_hosts)
    return keyed.select("host", F.col("lit_family").alias("family"),
                        F.when(F.col("lit_family").isNotNull(), F.col("host_key")).alias("address"))


def host_resolve(access_lines: DataFrame, dns_records: DataFrame) -> DataFrame:
    """Per distinct host text: the address it resolves to, and its family."""
    return resolved_hosts(access_lines, dns_records).select("host", "address", "family")


def unknown_host_count(access_lines: DataFrame, dns_records: DataFrame) -> DataFrame:
    """Host keys that do not resolve, with their requests."""
    resolved = resolved_hosts(access_lines, dns_records).filter(F.col("address").isNull())
    return resolved.groupBy("host_key").agg(F.sum("cnt").cast("bigint").alias("cnt"))


def distinct_hostname_count(access_lines: DataFrame, dns_records: DataFrame) -> DataFrame:
    """Distinct host keys that resolve (HOST_KNOWN) and that do not (HOST_UNKNOWN)."""
    per_key = (resolved_hosts(access_lines, dns_records)
               .groupBy("host_key").agg(F.max(F.col("address").isNotNull()).alias("known")))
    key = F.when(F.col("known"), F.lit(HOST_KNOWN)).otherwise(F.lit(HOST_UNKNOWN))
    return per_key.groupBy(key.alias("key")).agg(F.count(F.lit(1)).alias("hosts"))


def host_outcome(access_lines: DataFrame, dns_records: DataFrame, geo_networks: DataFrame) -> DataFrame:
    """One row per host key: address, outcome, country and requests."""
    dim = host_dimension(access_lines, dns_records, geo_networks)
    return (dim.groupBy("host_key")
            .agg(F.max("address").alias("address"), F.max("outcome").alias("outcome"),
                 F.max(F.when(F.col("outcome") == LOCATED, F.col("country"))).alias("country"),
                 F.sum("cnt").cast("bigint").alias("cnt")))


def outcome_count(access_lines: DataFrame, dns_records: DataFrame, geo_networks: DataFrame) -> DataFrame:
    """Distinct lines per lookup outcome, ``malformed`` for lines with no field."""
    # The lines with no field are the count of the NULL host.
    per_host = materialize(parse.log_parse(access_lines).groupBy("host").agg(F.count(F.lit(1)).alias("cnt")))
    dim = hosts.host_dimension(parse.lines_with_host(per_host), dns_records, geo_networks)
    per_outcome = dim.groupBy("outcome").agg(F.sum("cnt").cast("bigint").alias("cnt"))
    malformed = per_host.filter(F.col("host").isNull()).select(F.lit(MALFORMED).alias("outcome"), "cnt")
    return per_outcome.unionByName(malformed)


def unlocated_address_count(access_lines: DataFrame, dns_records: DataFrame, geo_networks: DataFrame) -> DataFrame:
    """Resolved addresses that no geo block holds, with their requests."""
    dim = host_dimension(access_lines, dns_records, geo_networks).filter(F.col("outcome") == UNKNOWN_IP)
    return (dim.groupBy("address", "family").agg(F.sum("cnt").cast("bigint").alias("cnt")))


def no_country_block_hits(access_lines: DataFrame, dns_records: DataFrame, geo_networks: DataFrame) -> DataFrame:
    """Blocks without a country that are the most specific block for some requests."""
    dim = host_dimension(access_lines, dns_records, geo_networks).filter(F.col("outcome") == NO_COUNTRY)
    per_address = dim.groupBy("network", "hex").agg(F.sum("cnt").alias("cnt"))
    return (per_address.groupBy("network")
            .agg(F.count(F.lit(1)).alias("addresses"), F.sum("cnt").cast("bigint").alias("cnt")))


# ---------------------------------------------------------------- country reports

def country_status_count(access_lines: DataFrame, dns_records: DataFrame, geo_networks: DataFrame) -> DataFrame:
    """Located requests per country and raw status text."""
    per_status = materialize(host_counts(parse.log_parse(access_lines), "status"))
    per_host = per_status.groupBy("host").agg(F.sum("cnt").alias("cnt"))
    dim = hosts.host_dimension(per_host, dns_records, geo_networks)
    located = dim.filter(F.col("outcome") == LOCATED).select("host", "country")
    return (per_status.filter(F.col("status").isNotNull()).join(located, "host")
            .groupBy("country", "status").agg(F.sum("cnt").cast("bigint").alias("cnt")))


def country_share(access_lines: DataFrame, dns_records: DataFrame, geo_networks: DataFrame) -> DataFrame:
    """Each country's located requests and their share of all located requests."""
    per_country = country_count(access_lines, dns_records, geo_networks)
    total = per_country.select(F.sum("cnt")).scalar()
    return per_country.select(F.col("key").alias("country"), "cnt",
                              (F.col("cnt") / total).cast("double").alias("share"))


def distinct_hosts_by_country(access_lines: DataFrame, dns_records: DataFrame, geo_networks: DataFrame) -> DataFrame:
    """Per country: distinct host keys and requests located there."""
    dim = host_dimension(access_lines, dns_records, geo_networks).filter(F.col("outcome") == LOCATED)
    per_key = dim.groupBy("country", "host_key").agg(F.sum("cnt").alias("cnt"))
    return (per_key.groupBy("country")
            .agg(F.count(F.lit(1)).alias("hosts"), F.sum("cnt").cast("bigint").alias("cnt")))


def approx_distinct_hosts_by_country(access_lines: DataFrame, dns_records: DataFrame,
                                     geo_networks: DataFrame, rsd: float = APPROX_DISTINCT_RSD) -> DataFrame:
    """Per country, a HyperLogLog++ estimate of the distinct host keys.

    The sketch is merged from partial aggregates, so no shuffle by host key
    is needed; it depends only on the set of keys, not on row order or copies.
    """
    dim = host_dimension(access_lines, dns_records, geo_networks).filter(F.col("outcome") == LOCATED)
    return (dim.groupBy("country")
            .agg(F.approx_count_distinct("host_key", rsd).cast("double").alias("hosts_est")))


def geo_lookup(access_lines: DataFrame, dns_records: DataFrame, geo_networks: DataFrame) -> DataFrame:
    """Per distinct resolved client address: its most specific block and country."""
    resolved = resolved_hosts(access_lines, dns_records)
    addresses = resolved.filter(F.col("hex").isNotNull()).select("family", "hex", "address").distinct()
    located = geo.locate(addresses, geo.geo_blocks(geo_networks))
    return located.select("address", "network", "country", "in_geo")


# ---------------------------------------------------------------- line-level outputs

def request_classify(access_lines: DataFrame, dns_records: DataFrame, geo_networks: DataFrame) -> DataFrame:
    """Every distinct line with its host, address, block, country and outcome.

    The short columns of the parsed log are written once and read for the counts
    per host and for the lines.
    """
    parsed = materialize(parse.log_parse(access_lines).select("file", "offset", "host"))
    dim = hosts.host_dimension(host_counts(parsed), dns_records, geo_networks).select(
        "host", "cnt", "address", "network", "country", "outcome")
    joined = skew.salted_left_join(parse.lines_with_host(parsed), dim, "host", "cnt").drop("cnt")
    no_field = parsed.filter(F.col("host").isNull()).select(
        "file", "offset", "host", F.lit(None).cast("string").alias("address"),
        F.lit(None).cast("string").alias("network"), F.lit(None).cast("string").alias("country"),
        F.lit(MALFORMED).alias("outcome"))
    columns = ["file", "offset", "host", "address", "network", "country", "outcome"]
    return joined.select(*columns).unionByName(no_field.select(*columns))


def located_requests(access_lines: DataFrame, dns_records: DataFrame, geo_networks: DataFrame) -> DataFrame:
    """Lines whose host resolves into a block with a country."""
    classified = request_classify(access_lines, dns_records, geo_networks)
    return (classified.filter(F.col("outcome") == LOCATED)
            .select("file", "offset", "host", "address", "network", "country"))


def lookup_rejects(access_lines: DataFrame, dns_records: DataFrame, geo_networks: DataFrame) -> DataFrame:
    """Lines with a field whose lookup failed, with the reason."""
    classified = request_classify(access_lines, dns_records, geo_networks)
    return (classified.filter(F.col("outcome").isin(UNKNOWN_HOST, UNKNOWN_IP, NO_COUNTRY))
            .select("file", "offset", "host", "outcome"))


# DuckDB SQL over a view ``access_lines`` stating what status_count returns.
STATUS_COUNT_SQL = """
WITH lines AS (
  SELECT DISTINCT file, "offset", line FROM access_lines
), cleaned AS (
  SELECT CASE WHEN "offset" = 0 AND starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS line
  FROM lines
), split AS (
  SELECT line, regexp_replace(line, '\\t+$', '') AS txt FROM cleaned
), counted AS (
  SELECT txt, CASE WHEN line = '' THEN 1 WHEN txt = '' THEN 0
                   ELSE length(txt) - length(replace(txt, chr(9), '')) + 1 END AS n_fields
  FROM split
)
SELECT string_split(txt, chr(9))[6] AS key, CAST(count(*) AS BIGINT) AS cnt
FROM counted WHERE n_fields >= 6 GROUP BY 1
"""
