"""Readers for the Parquet tables the jobs take as input.

Each reader selects and types the columns a job uses, so Spark prunes every
other column at the scan.

* ``access_lines(file, offset, line)``: one row per delivered log line; rows
  that agree in ``(file, offset)`` are copies of one line.
* ``log_files(file, server, log_hour, arrived_at)``: one row per delivery.
* ``dns_records(name, rtype, value, ord, ttl)``: a raw DNS snapshot.
* ``geo_networks(network, country)``: CIDR blocks and their country names.
* ``geo_databases(file, content)``: downloaded binary geo databases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.session import apply_conf, bound_shuffle_tasks

ACCESS_LINES = "access_lines"
LOG_FILES = "log_files"
DNS_RECORDS = "dns_records"
GEO_NETWORKS = "geo_networks"
GEO_DATABASES = "geo_databases"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_access_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(
        F.col("file").cast("string"), F.col("offset").cast("bigint"), F.col("line").cast("string"))


def read_log_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(
        F.col("file").cast("string"), F.col("server").cast("string"),
        F.col("log_hour").cast("timestamp"), F.col("arrived_at").cast("timestamp"))


def read_dns_records(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(
        F.col("name").cast("string"), F.col("rtype").cast("string"), F.col("value").cast("string"),
        F.col("ord").cast("int"), F.col("ttl").cast("int"))


def read_geo_networks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(
        F.col("network").cast("string"), F.col("country").cast("string"))


class Tables:
    """The input tables of one folder, read lazily by name, in a session with the library's settings."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        apply_conf(spark)
        bound_shuffle_tasks(spark)
        self.spark = spark
        self.tables_dir = tables_dir

    def path(self, name: str) -> str:
        return table_path(self.tables_dir, name)

    @property
    def access_lines(self) -> DataFrame:
        return read_access_lines(self.spark, self.path(ACCESS_LINES))

    @property
    def log_files(self) -> DataFrame:
        return read_log_files(self.spark, self.path(LOG_FILES))

    @property
    def dns_records(self) -> DataFrame:
        return read_dns_records(self.spark, self.path(DNS_RECORDS))

    @property
    def geo_networks(self) -> DataFrame:
        return read_geo_networks(self.spark, self.path(GEO_NETWORKS))

    @property
    def geo_databases(self) -> DataFrame:
        return self.spark.read.parquet(self.path(GEO_DATABASES)).select(F.col("file").cast("string"), F.col("content").cast("binary"))
