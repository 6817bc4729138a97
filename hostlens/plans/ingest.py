"""Loading delivered log lines into a clean line table.

The line table holds one row per ``(file, offset)`` with the line as
delivered, its file's server and hour, and the parsed host, status and field
count.  Lines with fewer than six fields also go to a quarantine table.

Both tables are merged, not overwritten: incoming lines whose key is already
stored are dropped with an anti-join and only new keys are appended.  Running
the job again on the same or a grown input therefore leaves exactly one row
per key and never changes a stored row.  Each table is merged on its own, so
a run that stopped between the two writes is completed by the next run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.functions import fields
from hostlens.operators import parse
from hostlens.session import scratch_dir
from hostlens.sources import fs
from hostlens.sources.tables import Tables

LINE_COLUMNS = ["file", "offset", "line", "server", "log_hour", "host", "status", "n_fields", "malformed"]
QUARANTINE_COLUMNS = ["file", "offset", "line", "n_fields"]


def clean_lines(access_lines: DataFrame, log_files: DataFrame) -> DataFrame:
    """One row per distinct line with its file's server and hour and its fields."""
    # The whole line is kept, so its fields are cut out behind the shuffle.
    lines = parse.with_fields(access_lines.dropDuplicates(parse.LINE_KEY))
    per_file = log_files.groupBy("file").agg(F.max("server").alias("server"), F.min("log_hour").alias("log_hour"))
    return (lines.join(per_file, "file", "left")
            .withColumn("malformed", F.col("n_fields") < fields.MIN_FIELDS_WITH_STATUS)
            .select(*LINE_COLUMNS))


def _merge(spark: SparkSession, incoming: DataFrame, path: str) -> None:
    """Append the rows of ``incoming`` whose ``(file, offset)`` is not stored yet."""
    if fs.exists(spark, path):
        stored = spark.read.parquet(path).select(*parse.LINE_KEY)
        incoming = incoming.join(stored, parse.LINE_KEY, "left_anti")
    incoming.write.mode("append").option("compression", "zstd").parquet(path)


def ingest_access_lines(spark: SparkSession, access_lines: DataFrame, log_files: DataFrame,
                        table_dir: str) -> DataFrame:
    """Merge the lines into ``table_dir``/lines and ``table_dir``/quarantine; return the line table."""
    lines_path = f"{table_dir.rstrip('/')}/lines"
    quarantine_path = f"{table_dir.rstrip('/')}/quarantine"
    _merge(spark, clean_lines(access_lines, log_files), lines_path)
    _merge(spark, parse.malformed_lines(access_lines).select(*QUARANTINE_COLUMNS), quarantine_path)
    return spark.read.parquet(lines_path).select(*LINE_COLUMNS)


def ingest_access_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest a table folder's lines into a fresh line table below the checkpoint folder."""
    t = Tables(spark, tables_dir)
    return ingest_access_lines(spark, t.access_lines, t.log_files, scratch_dir(spark, "line-table"))
