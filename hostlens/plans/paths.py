"""Sequences of pages that many visits share, to see how clients move through a site.

Paths grow by one page a pass: two shared paths that overlap in all but one page make a
candidate, and only places where a shared path starts are looked at again.  A part of a
path has at least as many visits as the path, so none is missed.  Every place is a row of
its own, so a visit of very many requests is spread over all tasks.  There are as many
passes as pages in the longest shared path.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hostlens.functions import fields
from hostlens.operators import hosts, parse
from hostlens.operators.materialize import materialize
from hostlens.plans import traffic

#: Paths of fewer visits are not reported.
LEAST_VISITS = 10


def visit_steps(access_lines: DataFrame, least_pages: int = 1) -> DataFrame:
    """``visit, at, page``: the pages of each visit, numbered in order of request time, file and offset.

    Visits of fewer pages are left out.  Pages are numbered within slots of time first;
    only the slots of a host are then put in order in one place, not its requests.
    """
    page = F.substring_index(fields.field(F.col("line"), fields.PATH_FIELD, F.col("n_fields")), "?", 1)
    timed = (hosts.with_line_host_key(parse.with_fields(access_lines))
             .withColumn("time", parse.request_time(F.col("line"), F.col("offset"))).filter("time IS NOT NULL")
             .select("host_key", F.floor(F.col("time") / traffic.VISIT_GAP).alias("slot"), "time", page.alias("page"), *parse.LINE_KEY))
    in_order = Window.partitionBy("host_key", "slot").orderBy("time", "file", "offset")
    # Copies of a line have its host and time, so they follow one another here and need no shuffle of their own.
    is_copy = F.struct(*parse.LINE_KEY).eqNullSafe(F.lag(F.struct(*parse.LINE_KEY)).over(in_order))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = materialize(timed.withColumn("is_copy", is_copy)
                         .withColumn("place", F.count(F.when(~F.col("is_copy"), F.col("page"))).over(so_far))
                         .filter("NOT is_copy").select("host_key", "slot", "time", "page", "place"))
    slots = traffic.number_visits(placed.groupBy("host_key", "slot").agg(
        F.min("time").alias("first"), F.max("time").alias("last"), F.max("place").alias("pages")))
    before = F.sum("pages").over(Window.partitionBy("host_key").orderBy("slot")) - F.col("pages")
    of_visit = F.sum("pages").over(Window.partitionBy("host_key", "visit"))
    slots = (slots.withColumn("before", before).withColumn("of_visit", of_visit).filter(F.col("of_visit") >= least_pages)
             .select("host_key", "slot", "visit", "before"))
    return (placed.filter("page IS NOT NULL").join(slots, ["host_key", "slot"])
            .select(F.struct("host_key", "visit").alias("visit"), (F.col("before") + F.col("place")).alias("at"), "page"))


def _shared(places: DataFrame, what: list[str], least_visits: int) -> DataFrame:
    """Values of ``what`` found in enough visits, each with its number of visits and an id."""
    return materialize(places.select(*what, "visit").distinct().groupBy(*what).agg(F.count(F.lit(1)).alias("visits"))
                       .filter(F.col("visits") >= least_visits).withColumn("id", F.monotonically_increasing_id()))


def shared_paths(steps: DataFrame, least_visits: int = LEAST_VISITS) -> DataFrame:
    """``path, visits``: runs of two or more pages that at least so many visits contain.

    A path is left out if a longer one that contains it has as many visits.
    """
    pages = _shared(steps, ["page"], least_visits)
    starts = materialize(steps.join(pages, "page").select("visit", "at", "id"))
    paths = pages.select("id", F.array("page").alias("path"), "visits")
    found = [paths.limit(0)]
    while True:
        following = starts.select("visit", (F.col("at") - 1).alias("at"), F.col("id").alias("tail"))
        pairs = materialize(starts.withColumnRenamed("id", "head").join(following, ["visit", "at"]))
        longer = _shared(pairs, ["head", "tail"], least_visits)
        contained = longer.select(F.explode(F.array("head", "tail")).alias("id"), "visits").distinct()
        if len(found) > 1:
            found[-1] = materialize(paths.join(contained, ["id", "visits"], "left_anti"))
        if longer.isEmpty():
            return reduce(DataFrame.unionByName, found).select("path", "visits")
        starts = materialize(pairs.join(longer, ["head", "tail"]).select("visit", "at", "id"))
        heads = paths.select(F.col("id").alias("head"), "path")
        tails = paths.select(F.col("id").alias("tail"), F.slice("path", -1, 1).alias("page"))
        paths = materialize(longer.join(heads, "head").join(tails, "tail")
                            .select("id", F.concat("path", "page").alias("path"), "visits"))
        found.append(paths)


def visit_paths(access_lines: DataFrame) -> DataFrame:
    """``path, visits``: sequences of pages that at least ``LEAST_VISITS`` visits share."""
    return shared_paths(materialize(visit_steps(access_lines, least_pages=2)))
