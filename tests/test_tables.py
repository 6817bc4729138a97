"""Reports over the sample tables: SQL oracles, invariants and plan shape."""

import collections
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from hostlens.operators import parse
from hostlens.plans import files, reports
from hostlens.sources.tables import Tables


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for name in ["access_lines", "log_files", "dns_records", "geo_networks"]:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    return con


def _same(rows, expected):
    def norm(row):
        return tuple(v.replace(tzinfo=None) if getattr(v, "tzinfo", None) else v for v in row)
    assert collections.Counter(map(norm, rows)) == collections.Counter(map(norm, expected))


def test_parse_against_sql(spark, folder, duck):
    t = Tables(spark, folder)
    _same(parse.log_parse(t.access_lines).collect(), duck.execute(parse.LOG_PARSE_SQL).fetchall())
    _same(parse.malformed_lines(t.access_lines).collect(), duck.execute(parse.MALFORMED_LINES_SQL).fetchall())
    _same(reports.status_count(t.access_lines).collect(), duck.execute(reports.STATUS_COUNT_SQL).fetchall())


def test_file_checks_against_sql(spark, folder, duck):
    t = Tables(spark, folder)
    _same(files.file_line_count(t.access_lines, t.log_files).collect(),
          duck.execute(files.FILE_LINE_COUNT_SQL).fetchall())
    _same(files.delivery_lag(t.log_files).collect(), duck.execute(files.DELIVERY_LAG_SQL).fetchall())


def test_report_invariants(spark, folder):
    t = Tables(spark, folder)
    lines, dns, geo = t.access_lines, t.dns_records, t.geo_networks
    distinct = lines.select("file", "offset").distinct().count()
    parsed = parse.log_parse(lines)
    with_field = parsed.filter(F.col("host").isNotNull()).count()
    status = {r.key: r.cnt for r in reports.status_count(lines).collect()}
    assert sum(status.values()) + parse.malformed_lines(lines).count() == distinct
    resolve = {r.key: r.cnt for r in reports.resolve_hostname_count(lines, dns).collect()}
    assert sum(resolve.values()) == with_field
    countries = {r.key: r.cnt for r in reports.country_count(lines, dns, geo).collect()}
    combined = {r.key: r.cnt for r in reports.ip_hostname_count(lines, dns, geo).collect()}
    outcome = {r.outcome: r.cnt for r in reports.outcome_count(lines, dns, geo).collect()}
    assert combined.pop("KNOWN HOST") == sum(countries.values()) == outcome.get("located", 0)
    assert combined.pop("UNKNOWN HOST") == resolve.get("HOST_UNKNOWN", 0) == outcome.get("unknown_host", 0)
    assert combined == countries
    assert resolve.get("HOST_KNOWN", 0) == sum(outcome.get(k, 0) for k in ["located", "unknown_ip", "no_country"])
    assert sum(outcome.values()) == distinct
    hosts = {r.host_key: r.cnt for r in reports.host_request_count(lines).collect()}
    assert sum(hosts.values()) == with_field
    by_country = {r.country: (r.hosts, r.cnt) for r in reports.distinct_hosts_by_country(lines, dns, geo).collect()}
    assert {c: v[1] for c, v in by_country.items()} == countries
    approx = {r.country: r.hosts_est for r in reports.approx_distinct_hosts_by_country(lines, dns, geo).collect()}
    for country, (exact, _) in by_country.items():
        assert abs(approx[country] - exact) <= 0.05 * exact
    located = reports.located_requests(lines, dns, geo).count()
    rejects = reports.lookup_rejects(lines, dns, geo).count()
    assert located + rejects == with_field


def test_report_plans_have_no_pairwise_joins(spark, folder):
    t = Tables(spark, folder)
    for df in [reports.ip_hostname_count(t.access_lines, t.dns_records, t.geo_networks),
               reports.request_classify(t.access_lines, t.dns_records, t.geo_networks)]:
        plan = df._jdf.queryExecution().executedPlan().toString()
        for bad in ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]:
            assert bad not in plan
