"""What clients did: their visits, the pages they asked for in vain, and how much they were sent."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hostlens.functions import fields
from hostlens.operators import hosts, parse
from hostlens.operators.materialize import materialize

#: A visit ends when its host sends nothing for more than so many seconds.
VISIT_GAP = 1800

NOT_FOUND = "404"

#: Shares of the responses whose sizes are reported, and the inverse of the allowed error.
SIZE_SHARES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
SIZE_ACCURACY = 1000


def number_visits(slots: DataFrame) -> DataFrame:
    """Add ``visit``, which counts the visits of a host key, to its slots with their ``first`` and ``last`` request times."""
    in_order = Window.partitionBy("host_key").orderBy("slot")
    pause = F.col("first") - F.lag("last").over(in_order)
    return (slots.withColumn("starts", F.coalesce(pause > VISIT_GAP, F.lit(True)).cast("int"))
            .withColumn("visit", F.sum("starts").over(in_order)).drop("starts"))


def client_visits(access_lines: DataFrame, dns_records: DataFrame, geo_networks: DataFrame) -> DataFrame:
    """``host_key, started_at, ended_at, requests, country``: one row per visit of a client host.

    Lines in one slot of ``VISIT_GAP`` seconds always belong to one visit, so they
    are counted per host and slot first.  The window that joins slots to visits
    then holds at most 48 rows a day for a host, however many requests it sends.
    Lines without a request time are left out; ``country`` is NULL unless the
    host is located.
    """
    timed = (parse.with_fields(access_lines).withColumn("time", parse.request_time(F.col("line"), F.col("offset")))
             .filter("time IS NOT NULL").select("file", "offset", "host", "time").dropDuplicates(parse.LINE_KEY))
    slots = materialize(timed.groupBy("host", F.floor(F.col("time") / VISIT_GAP).alias("slot"))
                        .agg(F.count(F.lit(1)).alias("cnt"), F.min("time").alias("first"), F.max("time").alias("last")))
    clients = hosts.host_dimension(slots.groupBy("host").agg(F.sum("cnt").alias("cnt")), dns_records, geo_networks)
    clients = clients.select("host", "host_key",
                             F.when(F.col("outcome") == hosts.LOCATED, F.col("country")).alias("country"))
    per_slot = (slots.join(clients, "host").groupBy("host_key", "slot")
                .agg(F.sum("cnt").alias("cnt"), F.min("first").alias("first"), F.max("last").alias("last"),
                     F.max("country").alias("country")))
    return (number_visits(per_slot).groupBy("host_key", "visit")
            .agg(F.timestamp_seconds(F.min("first")).alias("started_at"), F.timestamp_seconds(F.max("last")).alias("ended_at"),
                 F.sum("cnt").cast("bigint").alias("requests"), F.max("country").alias("country"))
            .drop("visit"))


def missing_pages(access_lines: DataFrame) -> DataFrame:
    """``page, cnt, hosts, referer``: pages answered with 404, to repair the links that lead there.

    ``page`` is the path without its query, ``hosts`` the number of distinct
    host keys and ``referer`` the page that most requests came from; among equals
    the smallest text, and NULL if none names one.

    Hosts and referers are counted as rows of one table, a row per page and
    value, so the log is read once and a page with many requests folds early.
    """
    line = fields.without_bom(F.col("line"), F.col("offset"))
    referer = fields.field(line, fields.REFERER_FIELD)
    failed = (parse.with_fields(access_lines).filter(F.col("status") == NOT_FOUND)
              .select("file", "offset", "host",
                      F.substring_index(fields.field(line, fields.PATH_FIELD), "?", 1).alias("page"),
                      F.when(~referer.isin("", "-"), referer).alias("referer"))
              .dropDuplicates(parse.LINE_KEY)
              .groupBy("page", "host", "referer").agg(F.count(F.lit(1)).alias("cnt")))
    value = lambda is_host, column: F.struct(F.lit(is_host).alias("is_host"), F.col(column).alias("value"))
    values = (hosts.with_host_key(failed)
              .select("page", "cnt", F.explode(F.array(value(True, "host_key"), value(False, "referer"))).alias("one"))
              .groupBy("page", "one.is_host", "one.value").agg(F.sum("cnt").alias("cnt")))
    is_referer = ~F.col("is_host") & F.col("value").isNotNull()
    most = F.min(F.when(is_referer, F.struct((-F.col("cnt")).alias("order"), "value")))
    return (values.groupBy("page")
            .agg(F.sum(F.when(F.col("is_host"), F.col("cnt"))).cast("bigint").alias("cnt"),
                 F.count_if("is_host").alias("hosts"), most["value"].alias("referer")))


def response_size_quantiles(access_lines: DataFrame) -> DataFrame:
    """``page, responses, bytes, p50, p95, p99``: how much was sent for each page, and how large its responses are.

    Lines without a size are left out.  Sizes are summarised in quantile sketches, which
    merge before the shuffle, so a page with very many responses is one row per task; a
    size is off by at most a thousandth of the page's responses.
    """
    field = lambda index: fields.field(F.col("line"), index, F.col("n_fields"))
    sizes = (parse.with_fields(access_lines).filter(field(fields.BYTES_FIELD).rlike(fields.SIZE))
             .select("file", "offset", F.substring_index(field(fields.PATH_FIELD), "?", 1).alias("page"),
                     field(fields.BYTES_FIELD).cast("bigint").alias("size")).dropDuplicates(parse.LINE_KEY))
    found = F.percentile_approx("size", list(SIZE_SHARES.values()), SIZE_ACCURACY)
    return (sizes.groupBy("page").agg(F.count("*").alias("responses"), F.sum("size").alias("bytes"), found.alias("found"))
            .select("page", "responses", "bytes", *[F.get("found", F.lit(at)).alias(name) for at, name in enumerate(SIZE_SHARES)]))
