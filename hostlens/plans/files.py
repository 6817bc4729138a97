"""Checks on log file deliveries.

A log file can be delivered more than once, the first delivery sometimes cut
short; every delivered line is a row of the line table.  These jobs show how
many deliveries, rows and distinct lines each file has and how late it came.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostlens.functions import fields
from hostlens.operators import parse

MICROS_PER_SECOND = 1_000_000

#: A status that reports a fault of the server.
SERVER_ERROR = r"^5[0-9]{2}\z"
#: An hour is compared with those of so many days before it, if there are at least so many.
BASELINE_DAYS, LEAST_HOURS = 28, 5
#: How many times its usual deviation the errors of an hour must exceed the expected ones.
BURST = 5.0


def file_line_count(access_lines: DataFrame, log_files: DataFrame) -> DataFrame:
    """Per file: server, deliveries, rows, distinct lines and lines without a status.

    Lines are first reduced to one row per ``(file, offset)`` with the number
    of copies, then rolled up per file; a file holding a third of all rows is
    folded by the partial aggregation of the second step.
    """
    per_line = (parse.with_fields(access_lines)
                .groupBy("file", "offset")
                .agg(F.count(F.lit(1)).alias("copies"), F.first("n_fields").alias("n_fields")))
    per_file = (per_line.groupBy("file")
                .agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("lines"),
                     F.sum(F.when(F.col("n_fields") < fields.MIN_FIELDS_WITH_STATUS, 1).otherwise(0))
                     .alias("no_status_lines")))
    deliveries = (log_files.groupBy("file")
                  .agg(F.max("server").alias("server"), F.count(F.lit(1)).alias("deliveries")))
    joined = per_file.join(deliveries, "file", "full_outer")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "file", "server",
        F.coalesce(F.col("deliveries"), zero).cast("bigint").alias("deliveries"),
        F.coalesce(F.col("rows"), zero).cast("bigint").alias("rows"),
        F.coalesce(F.col("lines"), zero).cast("bigint").alias("lines"),
        F.coalesce(F.col("no_status_lines"), zero).cast("bigint").alias("no_status_lines"))


def delivery_lag(log_files: DataFrame) -> DataFrame:
    """Per file: deliveries, first and last arrival, and lag of the first after its hour.

    ``lag_seconds`` is first arrival minus the end of the file's hour, in whole
    seconds rounded toward negative infinity (negative when early).
    """
    per_file = (log_files.groupBy("file")
                .agg(F.min("log_hour").alias("log_hour"), F.count(F.lit(1)).alias("deliveries"),
                     F.min("arrived_at").alias("first_arrival"), F.max("arrived_at").alias("last_arrival")))
    hour_end = F.unix_micros(F.col("log_hour")) + 3600 * MICROS_PER_SECOND
    lag_micros = F.unix_micros(F.col("first_arrival")) - hour_end
    lag_seconds = (lag_micros - F.pmod(lag_micros, F.lit(MICROS_PER_SECOND))) / MICROS_PER_SECOND
    return per_file.select("file", "log_hour", F.col("deliveries").cast("bigint"), "first_arrival",
                           "last_arrival", lag_seconds.cast("bigint").alias("lag_seconds"))


# DuckDB SQL over views ``access_lines`` and ``log_files`` stating what
# file_line_count returns.
FILE_LINE_COUNT_SQL = """
WITH per_line AS (
  SELECT file, "offset", count(*) AS copies, any_value(line) AS line FROM access_lines GROUP BY 1, 2
), counted AS (
  SELECT file, "offset", copies,
         CASE WHEN "offset" = 0 AND starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS clean
  FROM per_line
), fields AS (
  SELECT file, copies,
         CASE WHEN clean = '' THEN 1 WHEN regexp_replace(clean, '\\t+$', '') = '' THEN 0
              ELSE length(regexp_replace(clean, '\\t+$', ''))
                   - length(replace(regexp_replace(clean, '\\t+$', ''), chr(9), '')) + 1 END AS n_fields
  FROM counted
), per_file AS (
  SELECT file, sum(copies) AS rows, count(*) AS lines,
         sum(CASE WHEN n_fields < 6 THEN 1 ELSE 0 END) AS no_status_lines
  FROM fields GROUP BY 1
), deliveries AS (
  SELECT file, max(server) AS server, count(*) AS deliveries FROM log_files GROUP BY 1
)
SELECT coalesce(p.file, d.file) AS file, d.server,
       CAST(coalesce(d.deliveries, 0) AS BIGINT) AS deliveries,
       CAST(coalesce(p.rows, 0) AS BIGINT) AS rows,
       CAST(coalesce(p.lines, 0) AS BIGINT) AS lines,
       CAST(coalesce(p.no_status_lines, 0) AS BIGINT) AS no_status_lines
FROM per_file p FULL OUTER JOIN deliveries d ON p.file = d.file
"""

# DuckDB SQL over a view ``log_files`` stating what delivery_lag returns.
DELIVERY_LAG_SQL = """
SELECT file, min(log_hour) AS log_hour, CAST(count(*) AS BIGINT) AS deliveries,
       min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival,
       CAST(floor((epoch_us(min(arrived_at)) - epoch_us(min(log_hour)) - 3600000000) / 1000000.0) AS BIGINT)
         AS lag_seconds
FROM log_files GROUP BY file
"""


def _first_hours(log_files: DataFrame) -> DataFrame:
    return log_files.groupBy("file").agg(F.min("log_hour").alias("log_hour"))


def status_hour_count(access_lines: DataFrame, log_files: DataFrame) -> DataFrame:
    """``log_hour, status, cnt``: distinct lines per hour of their file and raw status, to see bursts of errors.

    Lines are counted per file before the hours are joined, so the join sees a few rows for each file.
    """
    per_file = (parse.lines_with_status(parse.log_parse(access_lines)).groupBy("file", "status")
                .agg(F.count(F.lit(1)).alias("cnt")))
    return (per_file.join(_first_hours(log_files), "file", "left")
            .groupBy("log_hour", "status").agg(F.sum("cnt").alias("cnt")))


def late_line_count(access_lines: DataFrame, log_files: DataFrame) -> DataFrame:
    """``file, log_hour, timed_lines, late_lines``: lines of each file whose request time lies before its hour.

    A request time is a third field of one to ten digits, in epoch seconds.
    """
    lines = (access_lines.select("file", "offset", parse.request_time(F.col("line"), F.col("offset")).alias("time"))
             .dropDuplicates(["file", "offset"]))
    # At most one count for each second of a file; the hour is compared after the join.
    per_time = lines.groupBy("file", "time").agg(F.count(F.lit(1)).alias("cnt"))
    hour = F.unix_timestamp("log_hour")
    count = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("cnt"))), F.lit(0))
    return (per_time.join(_first_hours(log_files), "file", "left").groupBy("file", "log_hour")
            .agg(count(F.col("time").isNotNull()).alias("timed_lines"), count(F.col("time") < hour).alias("late_lines"))
            .withColumn("late_lines", F.when(F.col("log_hour").isNotNull(), F.col("late_lines"))))


def _median(values: Column, size: Column) -> Column:
    """The median of an array of ``size`` numbers, one at least; ``values`` is written, and so computed, only once."""
    n_middle = 2 - size % 2
    middle = F.slice(F.sort_array(values), F.floor((size + 1) / 2).cast("int"), n_middle)
    return F.aggregate(middle, F.lit(0.0), lambda total, value: total + value) / n_middle


def error_bursts(access_lines: DataFrame, log_files: DataFrame, least: float = BURST) -> DataFrame:
    """``server, log_hour, requests, errors, usual_share, score``: hours in which a server failed unusually often.

    The usual share of errors is the median over the server's own hours of the last
    ``BASELINE_DAYS`` days, so earlier bursts do not raise it.  An hour deviates by its
    errors beyond that share, over the root of the expected number plus one, which makes
    busy and quiet hours comparable.  Its score is this deviation over the median one
    of the hours before it, or over 1 where that is less.

    A line belongs to the hour of its file, as in ``status_hour_count``; lines without a
    status, hours without lines and files that are not listed take no part.  Lines are
    counted per file first, so the window holds one row for each server and hour, and
    looks back on 672 of them at most.  The window itself finds the usual share: as an
    expression over ``past``, Spark would compute it again for each of these hours.
    """
    is_error = F.col("status").rlike(SERVER_ERROR)
    per_file = (parse.lines_with_status(parse.log_parse(access_lines)).groupBy("file")
                .agg(F.count("*").alias("requests"), F.count_if(is_error).alias("errors")))
    listed = log_files.groupBy("file").agg(F.max("server").alias("server"), F.min("log_hour").alias("log_hour"))
    hours = (per_file.join(listed.filter("server IS NOT NULL AND log_hour IS NOT NULL"), "file").groupBy("server", "log_hour")
             .agg(F.sum("requests").alias("requests"), F.sum("errors").alias("errors")))
    before = Window.partitionBy("server").orderBy(F.unix_timestamp("log_hour")).rangeBetween(-BASELINE_DAYS * 86_400, -1)
    deviation = lambda errors, requests: (errors - F.col("usual_share") * requests) / F.sqrt(F.col("usual_share") * requests + 1)
    own = deviation(F.col("errors"), F.col("requests"))
    deviations = F.transform("past", lambda hour: F.abs(deviation(hour["errors"], hour["requests"])))
    return (hours.withColumns({"past": F.collect_list(F.struct("errors", "requests")).over(before),
                               "usual_share": F.percentile(F.col("errors") / F.col("requests"), F.lit(0.5)).over(before)})
            .filter(F.size("past") >= LEAST_HOURS)
            .withColumn("usual", _median(deviations, F.size("past")))
            .withColumn("score", own / F.greatest("usual", F.lit(1.0))).filter(F.col("score") >= least)
            .select("server", "log_hour", "requests", "errors", "usual_share", "score"))
