"""Column expressions that split a raw access log line into fields.

A line is split at every tab and trailing empty fields are dropped, the way a
plain ``String.split`` on a tab behaves: an empty line has one empty field and
a line made only of tabs has none.  Nothing is trimmed or unquoted.

The expressions avoid building an array of all fields: logs in the combined
format carry long referer and user-agent fields that no report reads, so the
host (field 0) and status (field 5) are cut out with ``substring_index``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "﻿"

# Fields of a well-formed line: 0 host, 1 ident, 2 time, 3 method, 4 path,
# 5 HTTP status, 6 bytes; combined-format servers add 7 referer, 8 user agent.
HOST_FIELD = 0
METHOD_FIELD = 3
PATH_FIELD = 4
STATUS_FIELD = 5
BYTES_FIELD = 6
REFERER_FIELD = 7
#: A response size; anything else in its field is none.
SIZE = r"^[0-9]{1,12}\z"
MIN_FIELDS_WITH_STATUS = STATUS_FIELD + 1


def without_bom(line: Column, offset: Column) -> Column:
    """Drop a byte-order mark that opens a file (a line at byte offset 0)."""
    opens_file = (offset == 0) & line.startswith(BYTE_ORDER_MARK)
    return F.when(opens_file, line.substr(F.lit(2), F.length(line))).otherwise(line)


def field_text(line: Column) -> Column:
    """The line with its trailing run of tabs removed (trailing empty fields).

    Few lines end in a tab, and trimming goes through all characters of a line.
    """
    return F.when(line.endswith("\t"), F.rtrim(line, F.lit("\t"))).otherwise(line)


def n_fields(line: Column) -> Column:
    """Number of fields after trailing empty ones are dropped."""
    text = field_text(line)
    tabs = F.length(text) - F.length(F.replace(text, F.lit("\t"), F.lit("")))
    return (F.when(line == "", F.lit(1))
            .when(text == "", F.lit(0))
            .otherwise(tabs + 1)).cast("int")


def field(line: Column, index: int, count: Column | None = None) -> Column:
    """Field ``index`` (from 0) of the line, NULL when the line is too short."""
    count = n_fields(line) if count is None else count
    # Trailing empty fields lie behind every field that counts.
    piece = F.substring_index(F.substring_index(line, "\t", index + 1), "\t", -1)
    return F.when(count > index, piece)
