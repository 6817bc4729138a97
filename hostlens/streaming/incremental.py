"""Keeping the combined report current one arrival day at a time.

Log files arrive late and sometimes twice.  A file's lines enter the report
with the UTC day of its first delivery; a later delivery adds nothing.  Days
are processed in order; after each day the stored report equals the combined
country and host report over every line entered so far.

State lives in one folder with one version, ``v=N``, for each batch:

* ``v=N/files/``: the log files whose lines entered with this batch;
* ``v=N/report/``: the report after it.  It is written last, so a version
  without a finished report does not count and is written again.

A run takes the files that no version holds, whatever their day, so files that
arrive between two runs are never missed and none is counted twice.

Hosts are looked up once per run, however many days they sent requests on; a day
then adds a few rows for each country to the report.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.operators import counts, hosts, parse
from hostlens.operators.materialize import materialize
from hostlens.session import scratch_dir
from hostlens.sources import fs
from hostlens.sources.tables import Tables

REPORT_SCHEMA = "key string, cnt bigint"


def _finished(spark: SparkSession, state_dir: str) -> list[int]:
    """The numbers of the versions with a finished report, in order."""
    numbers = [int(name[2:]) for name in fs.list_dirs(spark, state_dir) if re.fullmatch(r"v=\d+", name)]
    return sorted(n for n in numbers if fs.exists(spark, f"{state_dir}/v={n}/report/_SUCCESS"))


def new_host_counts(access_lines: DataFrame, arrived: DataFrame) -> DataFrame:
    """``day, host, cnt`` of the lines of new files; ``arrived`` has one row ``file, day`` for each.

    Lines of other files are left out before repeated ones are.  Spark broadcasts
    the table of new files while it is small, so a daily run shuffles only the new
    lines, whatever the size of the log.
    """
    lines = parse.with_fields(access_lines).select("file", "offset", "host").join(arrived, "file")
    return (parse.lines_with_host(lines.dropDuplicates(parse.LINE_KEY))
            .groupBy("day", "host").agg(F.count(F.lit(1)).alias("cnt")))


def ip_hostname_count_incremental(spark: SparkSession, access_lines: DataFrame, log_files: DataFrame,
                                  dns_records: DataFrame, geo_networks: DataFrame, state_dir: str) -> DataFrame:
    """Add the files not entered yet, one arrival day at a time; return the stored report."""
    state_dir = state_dir.rstrip("/")
    versions = _finished(spark, state_dir)
    arrived = log_files.groupBy("file").agg(F.to_date(F.min("arrived_at")).alias("day"))
    if versions:
        entered = spark.read.parquet(*[f"{state_dir}/v={n}/files" for n in versions])
        arrived = arrived.join(entered, "file", "left_anti")
    arrived = materialize(arrived)
    staged = materialize(new_host_counts(access_lines, arrived))
    known = hosts.host_dimension(staged.select("host").distinct(), dns_records, geo_networks)
    report_key = F.explode(hosts.report_keys_ip_hostname(F.col("outcome"), F.col("country"))).alias("key")
    daily = materialize(staged.join(known, "host").select("day", report_key, "cnt")
                        .groupBy("day", "key").agg(F.sum("cnt").cast("bigint").alias("cnt")))

    latest = versions[-1] if versions else None
    # One entry for each calendar day.
    for day in sorted(row.day for row in arrived.select("day").distinct().collect()):
        merged = daily.filter(F.col("day") == F.lit(day)).select("key", "cnt")
        if latest is not None:
            merged = counts.report_merge([spark.read.parquet(f"{state_dir}/v={latest}/report"), merged])
        latest = 0 if latest is None else latest + 1
        (arrived.filter(F.col("day") == F.lit(day)).select("file")
         .write.mode("overwrite").parquet(f"{state_dir}/v={latest}/files"))
        merged.write.mode("overwrite").parquet(f"{state_dir}/v={latest}/report")
    if latest is None:
        return spark.createDataFrame([], REPORT_SCHEMA)
    return spark.read.parquet(f"{state_dir}/v={latest}/report").select("key", "cnt")


def ip_hostname_count_incremental_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run every day of a table folder into a fresh state folder."""
    t = Tables(spark, tables_dir)
    return ip_hostname_count_incremental(spark, t.access_lines, t.log_files, t.dns_records, t.geo_networks,
                                         scratch_dir(spark, "incremental-report"))
