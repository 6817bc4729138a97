"""Visits and missing pages, over small made-up logs and against plain Python."""

import datetime as dt
import os
from collections import Counter, defaultdict

from hostlens.plans import jobs, reports, traffic
from hostlens.sources.tables import Tables

LINES = "file string, offset long, line string"
START = 1_780_000_000


def _at(seconds):
    return dt.datetime.fromtimestamp(START + seconds, dt.timezone.utc).replace(tzinfo=None)


def test_visits_end_after_a_pause_longer_than_half_an_hour(spark):
    times = {"one.example": [0, 1800, 3601], "ONE.example.": [5401, 7202], "10.9.9.9": [5]}
    lines = [("/a", n, f"{host}\t-\t{START + time}") for n, (host, time) in
             enumerate((host, time) for host, own in times.items() for time in own)]
    lines += [lines[0], ("/a", 90, "one.example\t-\tsoon"), ("/a", 91, "one.example")]
    dns = spark.createDataFrame([("one.example", "A", "10.0.0.2", 0, 5)], "name string, rtype string, value string, ord int, ttl int")
    geo = spark.createDataFrame([("10.0.0.0/24", "Here")], "network string, country string")
    visits = traffic.client_visits(spark.createDataFrame(lines, LINES), dns, geo).collect()
    assert sorted(map(tuple, visits)) == [
        ("10.9.9.9", _at(5), _at(5), 1, None), ("one.example", _at(0), _at(1800), 2, "Here"),
        ("one.example", _at(3601), _at(5401), 2, "Here"), ("one.example", _at(7202), _at(7202), 1, "Here")]


def test_missing_pages(spark):
    rows = [("a.example", "/x?q=1", "404", "/from"), ("A.example.", "/x", "404", "/from"), ("b.example", "/x?", "404", "/also"),
            ("c.example", "/x", "404", "/also"), ("a.example", "/X", "404", "-"), ("a.example", "", "404", ""),
            ("a.example", "/x", "200", "/from"), ("a.example", "/x", " 404", "/from")]
    lines = [("/a", n, f"{host}\t-\t1\tGET\t{path}\t{status}\t1\t{referer}\tagent")
             for n, (host, path, status, referer) in enumerate(rows)]
    lines += [lines[1], ("/b", 0, "a.example\t-\t1\tGET\t/short\t404")]
    found = traffic.missing_pages(spark.createDataFrame(lines, LINES)).collect()
    assert sorted(map(tuple, found)) == [("", 1, 1, None), ("/X", 1, 1, None), ("/short", 1, 1, None), ("/x", 4, 3, "/also")]


def test_tables_against_plain_python(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    tables = Tables(spark, folder)
    lines = {(r.file, r.offset): r.line.removeprefix("﻿").rstrip("\t").split("\t") for r in tables.access_lines.collect()}
    pages, sources = Counter(), defaultdict(Counter)
    for line in lines.values():
        if len(line) > 5 and line[5] == "404":
            page = line[4].partition("?")[0]
            pages[page] += 1
            if len(line) > 7 and line[7] not in ("", "-"):
                sources[page][line[7]] += 1
    best = {page: min(own, key=lambda one: (-own[one], one.encode())) for page, own in sources.items()}
    found = jobs.missing_pages(spark, folder).collect()
    assert {r.page: (r.cnt, r.referer) for r in found} == {page: (cnt, best.get(page)) for page, cnt in pages.items()}

    timed = sum(len(line) > 2 and line[2].isascii() and line[2].isdigit() and len(line[2]) <= 10 for line in lines.values())
    visits = jobs.client_visits(spark, folder).collect()
    assert sum(r.requests for r in visits) == timed
    located = {r.host_key: r.country for r in reports.host_outcome(tables.access_lines, tables.dns_records,
                                                                  tables.geo_networks).collect()}
    assert all(r.country == located[r.host_key] for r in visits)
