"""Paths that visits share, against every run of pages counted in plain Python."""

import os
import random
from collections import defaultdict

import pytest

from hostlens.operators import hosts
from hostlens.plans import jobs, paths, traffic
from hostlens.sources.tables import Tables

LINES = "file string, offset long, line string"


def _expected(visits, least):
    """Every run of pages with enough visits that no longer run with as many contains."""
    holders = defaultdict(set)
    for visit, pages in enumerate(visits):
        for start in range(len(pages)):
            for end in range(start + 2, len(pages) + 1):
                holders[tuple(pages[start:end])].add(visit)
    counts = {path: len(held) for path, held in holders.items() if len(held) >= least}
    contained = {(part, visits) for path, visits in counts.items() for part in (path[1:], path[:-1])}
    return {path: visits for path, visits in counts.items() if (path, visits) not in contained}


def _found(df):
    rows = df.collect()
    found = {tuple(r.path): r.visits for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("pages", ["aab", "abcdefgh"])
def test_shared_paths_of_made_up_visits(spark, pages):
    draw = random.Random(len(pages))
    visits = [[draw.choice(pages) for _ in range(draw.randint(0, 9))] for _ in range(25)] + [list("abcdef")] * 3
    steps = [(visit, at, page) for visit, own in enumerate(visits) for at, page in enumerate(own)]
    found = _found(paths.shared_paths(spark.createDataFrame(steps, "visit long, at long, page string"), 3))
    assert found == _expected(visits, 3)
    assert max(map(len, found)) >= 4


def test_steps_follow_time_then_file_then_offset(spark):
    gap = traffic.VISIT_GAP
    rows = [("/b", 0, "one.example", 10, "/late?x=1?y"), ("/a", 9, "ONE.example.", 10, "/early"), ("/a", 5, "one.example", 11, "/early"),
            ("/a", 20, "one.example", 11 + gap, "/kept"), ("/a", 30, "one.example", 12 + 2 * gap, "/next"), ("/a", 40, "10.0.0.1", 12, "")]
    lines = [(file, offset, f"{host}\t-\t{time}\tGET\t{path}\t200") for file, offset, host, time, path in rows]
    lines += [lines[0], ("/a", 50, f"one.example\t-\t{12 + gap}\tGET"), ("/a", 60, "one.example\t-\tsoon\tGET\t/untimed\t200")]
    steps = paths.visit_steps(spark.createDataFrame(lines, LINES)).collect()
    visits = defaultdict(list)
    for r in sorted(steps, key=lambda r: r["at"]):
        visits[tuple(r.visit)].append(r.page)
    # The line without a page keeps the visit going for the line after it.
    assert dict(visits) == {("one.example", 1): ["/early", "/late", "/early", "/kept", "/next"], ("10.0.0.1", 1): [""]}


def test_lines_and_hosts_have_the_same_keys(spark):
    texts = ["", "One.Example.", "one.example", "a..", "é.Example", "10.4.2.1", "010.004.002.001", "10.4.2.256", "10.1", "7", "10.4.2.1.", "1.2.3.4\n",
             "2001:db8:1:2:3:4:5:6", "2001:DB8:1:2:3:4:5:6", "2001:db8:0:0:3:4:5:6", "2001:db8:0:2:0:4:5:0", "2001:db8:a0:0:3:4:5:6", "0:0:0:0:0:ffff:a04:201",
             "2001:db8::1", "[::1]", "::ffff:10.4.2.1", "1:2:3:4:5:6:0:0", "0:1:2:3:4:5:6:7", "01:2:3:4:5:6:7:8", "a:b", "0.0.0.0", None]
    lines = spark.createDataFrame([(text,) for text in texts], "host string")
    keys = lambda df: {r.host: r.host_key for r in df.collect()}
    assert keys(hosts.with_line_host_key(lines)) == keys(hosts.with_host_key(lines))


def test_one_shuffle_orders_lines_and_drops_copies(spark, monkeypatch):
    """A visit of one page holds no path, so it can be left out."""
    written = []
    monkeypatch.setattr(paths, "materialize", lambda df: written.append(df) or df)
    lines = [("/a", at, f"{host}\t-\t{at}\tGET\t/{at}\t200") for at, host in enumerate(["one.example", "two.example", "one.example"])]
    steps = paths.visit_steps(spark.createDataFrame([*lines, lines[0]], LINES), least_pages=2)
    assert written[0]._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert sorted((r.visit.host_key, r["at"], r.page) for r in steps.collect()) == [("one.example", 1, "/0"), ("one.example", 2, "/2")]


def test_no_shared_path(spark):
    assert paths.visit_paths(spark.createDataFrame([], LINES)).collect() == []


def test_tables_against_plain_python(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    visits = defaultdict(list)
    for r in sorted(paths.visit_steps(Tables(spark, folder).access_lines).collect(), key=lambda r: r["at"]):
        visits[tuple(r.visit)].append(r.page)
    assert _found(jobs.visit_paths(spark, folder)) == _expected(list(visits.values()), paths.LEAST_VISITS)
