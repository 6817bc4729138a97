"""Cutting the lineage of reused intermediate tables.

A table that is built by several stages and read more than once is written as
Parquet below the session's shared checkpoint folder and read back.  Later
plans stay small, the table is computed once, and the loss of an executor
costs a re-read, not a recomputation from the source.  Parquet rather than an
RDD checkpoint: it is written in one pass, is compressed, and carries file
sizes the adaptive planner uses to choose joins.

A DataFrame built on such a table reads it when an action runs, so the files
must outlive the plan.  ``settle`` writes the result of several steps and deletes
the tables that they wrote on the way.  ``release`` deletes all those of a session
once its results are written; the commands call it at their end.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.session import scratch_dir
from hostlens.sources import fs

#: Rows of ids that are sent to every executor, some 50 MB; beside a table of long texts this saves its shuffle.
BROADCAST_ROWS = 2_000_000

_written: dict[str, list[str]] = {}


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new folder below the checkpoint folder and read it back."""
    spark = df.sparkSession
    path = scratch_dir(spark, "table")
    _written.setdefault(spark.sparkContext.applicationId, []).append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(table: DataFrame, most_rows: int = BROADCAST_ROWS) -> DataFrame:
    """A written table of ids, marked for broadcast if it has at most so many rows; Spark shuffles it otherwise."""
    return F.broadcast(table) if table.count() <= most_rows else table


def settle(spark: SparkSession, build: Callable[[], DataFrame]) -> DataFrame:
    """The DataFrame that ``build`` returns, as a written table, without the tables that ``build`` wrote."""
    written = _written.setdefault(spark.sparkContext.applicationId, [])
    before = len(written)
    result = materialize(build())
    for path in written[before:-1]:
        fs.delete_tree(spark, path)
    del written[before:-1]
    return result


def release(spark: SparkSession) -> None:
    """Delete every table ``materialize`` wrote in this session; results built on them become unreadable."""
    for path in _written.pop(spark.sparkContext.applicationId, []):
        fs.delete_tree(spark, path)
