"""Parsing and de-duplication of delivered log lines.

A log file delivered twice shows up twice in the line table, so every report
counts a line once per ``(file, offset)``.  The de-duplication is the widest
shuffle of every job, so the line is parsed first and only the short columns
(file, offset, host, status, field count) cross the shuffle; the long text of
the line, with its referer and user agent, never does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostlens.functions import fields

LINE_KEY = ["file", "offset"]


def with_fields(lines: DataFrame) -> DataFrame:
    """Add ``host``, ``status`` and ``n_fields`` to rows with ``line`` and ``offset``."""
    df = lines.withColumn("__line", fields.without_bom(F.col("line"), F.col("offset")))
    df = df.withColumn("n_fields", fields.n_fields(F.col("__line")))
    df = df.withColumns({
        "host": fields.field(F.col("__line"), fields.HOST_FIELD, F.col("n_fields")),
        "status": fields.field(F.col("__line"), fields.STATUS_FIELD, F.col("n_fields")),
    })
    return df.drop("__line")


def request_time(line: Column, offset: Column) -> Column:
    """Epoch seconds of a line's third field, if that is one to ten digits, else NULL."""
    time = F.regexp_extract(fields.without_bom(line, offset), "^[^\t]*\t[^\t]*\t([0-9]{1,10})(?:\t|\\z)", 1)
    return F.when(time != "", time.cast("bigint"))


def log_parse(access_lines: DataFrame) -> DataFrame:
    """One row per distinct line: ``file, offset, host, status, n_fields``.

    ``host`` is NULL exactly when the line has no field (it is only tabs) and
    ``status`` exactly when it has fewer than six.
    """
    parsed = with_fields(access_lines).select("file", "offset", "host", "status", "n_fields")
    return parsed.dropDuplicates(LINE_KEY)


def malformed_lines(access_lines: DataFrame, least_fields: int = fields.MIN_FIELDS_WITH_STATUS) -> DataFrame:
    """Distinct lines with too few fields for a report: its quarantine.

    A report by status needs six fields, one by host a single field.  Filtering
    before de-duplicating keeps well-formed lines out of the shuffle.
    """
    bad = with_fields(access_lines).filter(F.col("n_fields") < least_fields)
    return bad.select("file", "offset", "line", "n_fields").dropDuplicates(LINE_KEY)


def lines_with_host(parsed: DataFrame) -> DataFrame:
    """Lines that have at least one field, so a host (possibly empty)."""
    return parsed.filter(F.col("host").isNotNull())


def lines_with_status(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("n_fields") >= fields.MIN_FIELDS_WITH_STATUS)


# DuckDB SQL over a view ``access_lines`` stating what log_parse returns.
LOG_PARSE_SQL = """
WITH lines AS (
  SELECT DISTINCT file, "offset", line FROM access_lines
), cleaned AS (
  SELECT file, "offset",
         CASE WHEN "offset" = 0 AND starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS line
  FROM lines
), split AS (
  SELECT file, "offset", line, regexp_replace(line, '\\t+$', '') AS txt FROM cleaned
), counted AS (
  SELECT *, CASE WHEN line = '' THEN 1 WHEN txt = '' THEN 0
                 ELSE length(txt) - length(replace(txt, chr(9), '')) + 1 END AS n_fields
  FROM split
)
SELECT file, "offset",
       CASE WHEN n_fields >= 1 THEN string_split(txt, chr(9))[1] END AS host,
       CASE WHEN n_fields >= 6 THEN string_split(txt, chr(9))[6] END AS status,
       CAST(n_fields AS INTEGER) AS n_fields
FROM counted
"""

# DuckDB SQL over a view ``access_lines`` stating what malformed_lines returns.
MALFORMED_LINES_SQL = """
WITH lines AS (
  SELECT DISTINCT file, "offset", line FROM access_lines
), split AS (
  SELECT file, "offset", line,
         CASE WHEN "offset" = 0 AND starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS clean
  FROM lines
), counted AS (
  SELECT file, "offset", line,
         CASE WHEN clean = '' THEN 1 WHEN regexp_replace(clean, '\\t+$', '') = '' THEN 0
              ELSE length(regexp_replace(clean, '\\t+$', ''))
                   - length(replace(regexp_replace(clean, '\\t+$', ''), chr(9), '')) + 1 END AS n_fields
  FROM split
)
SELECT file, "offset", line, CAST(n_fields AS INTEGER) AS n_fields FROM counted WHERE n_fields < 6
"""
