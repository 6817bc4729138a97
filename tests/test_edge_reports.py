"""The four reports on a small hand-built log with one case per rule.

All hosts, names, addresses and countries here are made up for the test.
"""

import os

import pytest
from pyspark.sql import functions as F

from hostlens.operators import geo, hosts
from hostlens.plans import command, reports

DNS = [
    ("a.example.com", "A", "198.51.100.7", 0, 300),
    ("a.example.com", "A", "203.0.113.9", 1, 300),
    ("b.example.com", "A", "203.0.113.200", 0, 300),
    ("lan.example.com", "A", "10.0.0.5", 0, 300),
]
GEO = [
    ("198.51.100.0/24", "United States"),
    ("203.0.113.0/24", "Germany"),
    ("203.0.113.128/25", "Japan"),
    ("2001:db8::/32", "Åland"),
    ("192.0.2.0/24", None),
]
# (host, status, outcome, country)
REQUESTS = [
    ("host", "response", "unknown_host", None),
    ("a.example.com", "200", "located", "United States"),
    ("A.EXAMPLE.COM", "304", "located", "United States"),
    ("b.example.com", "200", "located", "Japan"),
    ("lan.example.com", "200", "unknown_ip", None),
    ("gone.example.invalid", "404", "unknown_host", None),
    ("203.0.113.127", "200", "located", "Germany"),
    ("203.0.113.128", "200", "located", "Japan"),
    ("2001:db8::1", "302", "located", "Åland"),
    ("[2001:DB8:0:0:0:0:0:2]", "200", "located", "Åland"),
    ("::ffff:198.51.100.255", "500", "located", "United States"),
    ("198.51.25607", "200", "located", "United States"),
    ("999.1.1.1", "404", "unknown_host", None),
    ("", "200", "unknown_ip", None),
    ("198.51.101.0", "", "unknown_ip", None),
]


@pytest.fixture
def tables(spark):
    lines = [("/logs/www-01/a.log", i * 100, f"{h}\t-\t0\tGET\t/\t{s}\t1") for i, (h, s, _, _) in
             enumerate(REQUESTS)]
    # The first delivery of the file repeats two lines; copies count once.
    lines += lines[:2]
    access = spark.createDataFrame(lines, "file string, offset bigint, line string")
    dns = spark.createDataFrame(DNS, "name string, rtype string, value string, ord int, ttl int")
    geo_df = spark.createDataFrame(GEO, "network string, country string")
    return access, dns, geo_df


def _as_dict(df):
    return {r.key: r.cnt for r in df.collect()}


def test_status_count(tables):
    access, _, _ = tables
    assert _as_dict(reports.status_count(access)) == {
        "": 1, "200": 8, "302": 1, "304": 1, "404": 2, "500": 1, "response": 1}


def test_resolve_hostname_count(tables):
    access, dns, _ = tables
    assert _as_dict(reports.resolve_hostname_count(access, dns)) == {"HOST_KNOWN": 12, "HOST_UNKNOWN": 3}


def test_country_count(tables):
    access, dns, geo_df = tables
    assert _as_dict(reports.country_count(access, dns, geo_df)) == {
        "Germany": 1, "Japan": 2, "United States": 4, "Åland": 2}


def test_ip_hostname_count(tables):
    access, dns, geo_df = tables
    assert _as_dict(reports.ip_hostname_count(access, dns, geo_df)) == {
        "Germany": 1, "Japan": 2, "KNOWN HOST": 9, "UNKNOWN HOST": 3, "United States": 4, "Åland": 2}


def test_every_line_gets_its_outcome(tables):
    access, dns, geo_df = tables
    got = {r.host: (r.outcome, r.country) for r in reports.request_classify(access, dns, geo_df).collect()}
    assert got == {h: (o, c) for h, _, o, c in REQUESTS}


def test_no_country_block(spark, tables):
    access, dns, geo_df = tables
    extra = spark.createDataFrame([("/logs/www-01/b.log", 0, "192.0.2.1\t-\t0\tGET\t/\t200\t1")],
                                  "file string, offset bigint, line string")
    outcome = {r.outcome: r.cnt for r in reports.outcome_count(access.unionByName(extra), dns, geo_df).collect()}
    assert outcome["no_country"] == 1
    hits = reports.no_country_block_hits(access.unionByName(extra), dns, geo_df).collect()
    assert [(r.network, r.addresses, r.cnt) for r in hits] == [("192.0.2.0/24", 1, 1)]


def test_geo_table_rules(spark):
    rows = [("10.0.0.0/8", "A"), ("10.0.0.0/8", "A"), ("10.1.0.0/16", None), ("10.1.0.1/16", "B"),
            (" 10.2.0.0/16", "C"), ("10.3.0.0", "C"), ("300.0.0.0/8", "C"), ("10.4.0.0/33", "C"),
            ("10.5.0.0/16", "D"), ("10.5.0.0/16", "E"), ("2001:db8::/32", "F"), ("2001:db8::/129", "F"),
            ("2001:dg8::/32", "F")]
    df = spark.createDataFrame(rows, "network string, country string")
    loaded = {r.network: (r.prefix_len, r.first_address, r.last_address, r.country)
              for r in geo.geo_table_load(df).collect()}
    assert loaded == {"10.0.0.0/8": (8, "10.0.0.0", "10.255.255.255", "A"),
                      "10.1.0.0/16": (16, "10.1.0.0", "10.1.255.255", None),
                      "2001:db8::/32": (32, "2001:db8::", "2001:db8:ffff:ffff:ffff:ffff:ffff:ffff", "F")}
    invalid = {r.network: (r.rows, r.reason) for r in geo.geo_invalid_networks(df).collect()}
    assert invalid == {"10.1.0.1/16": (1, "host_bits"), " 10.2.0.0/16": (1, "syntax"), "10.3.0.0": (1, "syntax"),
                       "300.0.0.0/8": (1, "syntax"), "10.4.0.0/33": (1, "syntax"), "10.5.0.0/16": (2, "ambiguous"),
                       "2001:db8::/129": (1, "syntax"), "2001:dg8::/32": (1, "syntax")}
    pairs = {(r.outer, r.inner) for r in geo.geo_overlaps(df).collect()}
    assert pairs == {("10.0.0.0/8", "10.1.0.0/16")}


def test_empty_input_gives_no_rows(spark):
    empty = spark.createDataFrame([], "file string, offset bigint, line string")
    assert reports.status_count(empty).collect() == []


def test_host_keys(spark):
    df = spark.createDataFrame([("Host.Example.",), ("010.004.002.001",), ("",), ("bÜcher.example",),
                                ("2001:DB8::1",)], "host string")
    got = {r.host: (r.host_key, r.kind) for r in hosts.with_host_key(df).collect()}
    assert got == {"Host.Example.": ("host.example", "name"), "010.004.002.001": ("10.4.2.1", "ipv4"),
                   "": ("", "empty"), "bÜcher.example": ("bÜcher.example", "name"),
                   "2001:DB8::1": ("2001:db8::1", "ipv6")}


def test_hot_host_is_salted(spark):
    lines = [("/logs/f.log", i, "hot.example\t-\t0\tGET\t/\t200\t1") for i in range(300)]
    lines += [("/logs/f.log", 1000 + i, f"h{i}.example\t-\t0\tGET\t/\t200\t1") for i in range(20)]
    access = spark.createDataFrame(lines, "file string, offset bigint, line string")
    dns = spark.createDataFrame([("hot.example", "A", "203.0.113.1", 0, 1)],
                                "name string, rtype string, value string, ord int, ttl int")
    geo_df = spark.createDataFrame([("203.0.113.0/24", "Germany")], "network string, country string")
    classified = reports.request_classify(access, dns, geo_df)
    per_outcome = {r.outcome: r["count"] for r in classified.groupBy("outcome").count().collect()}
    assert per_outcome == {"located": 300, "unknown_host": 20}
    assert classified.select(F.countDistinct("file", "offset")).first()[0] == 320
