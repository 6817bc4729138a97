"""Jobs over a folder of input tables.

Each function takes a session and the folder holding ``access_lines``,
``log_files``, ``dns_records`` and ``geo_networks`` as Parquet, and returns
the job's result as a DataFrame.  Jobs with lookups write their intermediate
tables when they are called.
"""

from __future__ import annotations

import os
from secrets import token_bytes

from pyspark.sql import DataFrame, SparkSession

from hostlens.operators import dns, geo, parse
from hostlens.operators.materialize import materialize
from hostlens.plans import clients, files, geo_releases, paths, reports, traffic
from hostlens.sources import geo_database
from hostlens.sources.tables import Tables


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


# Line parsing and quarantine.

def log_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse.log_parse(_t(spark, tables_dir).access_lines)


def malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse.malformed_lines(_t(spark, tables_dir).access_lines)


# The four report commands.

def status_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.status_count(_t(spark, tables_dir).access_lines)


def status_count_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.status_count_strict(_t(spark, tables_dir).access_lines)


def resolve_hostname_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.resolve_hostname_count(t.access_lines, t.dns_records)


def country_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.country_count(t.access_lines, t.dns_records, t.geo_networks)


def ip_hostname_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.ip_hostname_count(t.access_lines, t.dns_records, t.geo_networks)


# Hosts.

def host_request_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.host_request_count(_t(spark, tables_dir).access_lines)


def top_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_hosts(_t(spark, tables_dir).access_lines)


def approx_top_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_top_hosts(_t(spark, tables_dir).access_lines)


def host_kind_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.host_kind_count(_t(spark, tables_dir).access_lines)


def ip_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.ip_normalize(_t(spark, tables_dir).access_lines)


def host_resolve(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.host_resolve(t.access_lines, t.dns_records)


def unknown_host_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.unknown_host_count(t.access_lines, t.dns_records)


def distinct_hostname_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.distinct_hostname_count(t.access_lines, t.dns_records)


def host_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.host_outcome(t.access_lines, t.dns_records, t.geo_networks)


def outcome_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.outcome_count(t.access_lines, t.dns_records, t.geo_networks)


def unlocated_address_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.unlocated_address_count(t.access_lines, t.dns_records, t.geo_networks)


def no_country_block_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.no_country_block_hits(t.access_lines, t.dns_records, t.geo_networks)


# Countries.

def country_status_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.country_status_count(t.access_lines, t.dns_records, t.geo_networks)


def country_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.country_share(t.access_lines, t.dns_records, t.geo_networks)


def distinct_hosts_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.distinct_hosts_by_country(t.access_lines, t.dns_records, t.geo_networks)


def approx_distinct_hosts_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.approx_distinct_hosts_by_country(t.access_lines, t.dns_records, t.geo_networks)


def geo_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.geo_lookup(t.access_lines, t.dns_records, t.geo_networks)


# Line-level lookups.

def request_classify(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.request_classify(t.access_lines, t.dns_records, t.geo_networks)


def located_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.located_requests(t.access_lines, t.dns_records, t.geo_networks)


def lookup_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.lookup_rejects(t.access_lines, t.dns_records, t.geo_networks)


# Visits and broken links.

def client_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return traffic.client_visits(t.access_lines, t.dns_records, t.geo_networks)


def missing_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.missing_pages(_t(spark, tables_dir).access_lines)


def response_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.response_size_quantiles(_t(spark, tables_dir).access_lines)


# Clients over time and under other names.


def visit_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return paths.visit_paths(_t(spark, tables_dir).access_lines)


def clients_in_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clients.clients_in_period(materialize(clients.hourly_clients(_t(spark, tables_dir).access_lines)))


def name_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return clients.name_groups(t.access_lines, t.dns_records)


def shareable_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The copy, written as a table; its key is that of HOSTLENS_SECRET, or a new one that is not kept."""
    t = _t(spark, tables_dir)
    secret = os.environ.get("HOSTLENS_SECRET", "").encode() or token_bytes(32)
    return materialize(clients.shareable_requests(t.access_lines, t.dns_records, t.geo_networks, secret))


# DNS snapshot.

def dns_primary_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dns.dns_primary_address(_t(spark, tables_dir).dns_records)


def dns_multi_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dns.dns_multi_address(_t(spark, tables_dir).dns_records)


def dns_broken_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dns.dns_broken_chains(_t(spark, tables_dir).dns_records)


# Geo table.

def geo_table_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geo.geo_table_load(_t(spark, tables_dir).geo_networks)


def geo_invalid_networks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geo.geo_invalid_networks(_t(spark, tables_dir).geo_networks)


def geo_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geo.geo_overlaps(_t(spark, tables_dir).geo_networks)


# Binary geo databases.

def geo_database_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geo_database.geo_database_import(_t(spark, tables_dir).geo_databases)


def geo_database_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geo_database.database_files(_t(spark, tables_dir).geo_databases)


def geo_release_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geo_releases.geo_release_changes(_t(spark, tables_dir).geo_databases)


def geo_release_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return geo_releases.geo_release_impact(t.access_lines, t.dns_records, t.geo_databases)


# Deliveries.

def file_line_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return files.file_line_count(t.access_lines, t.log_files)


def delivery_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files.delivery_lag(_t(spark, tables_dir).log_files)


def status_hour_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return files.status_hour_count(t.access_lines, t.log_files)


def late_line_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return files.late_line_count(t.access_lines, t.log_files)


def error_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return files.error_bursts(t.access_lines, t.log_files)
