"""Hours with unusually many errors, over a made-up log and against plain Python."""

import datetime as dt
import random
from statistics import median

from hostlens.plans import files

START = dt.datetime(2026, 6, 1)


def _tables(spark, hours):
    """A log with one file for each server and hour, of so many requests and errors; the first file came twice."""
    lines, deliveries = [], []
    for server, hour, requests, errors in hours:
        file = f"/{server}/{hour}"
        deliveries.append((file, server, START + dt.timedelta(hours=hour)))
        lines += [(file, at, f"h\t-\t1\tGET\t/\t{503 if at < errors else 200}\t1") for at in range(requests)]
    lines += [lines[0], ("/unlisted", 0, "h\t-\t1\tGET\t/\t500"), (file, 10_000, "h\t-\t1"), (file, 10_001, "h\t-\t1\tGET\t/\t5000")]
    return (spark.createDataFrame(lines, "file string, offset long, line string"),
            spark.createDataFrame([deliveries[0], *deliveries], "file string, server string, log_hour timestamp"))


def test_scores_are_those_of_plain_python(spark):
    draw = random.Random(5)
    hours = [(server, hour, requests := draw.randint(1, 60), draw.randint(0, requests // 4))
             for server in ("a", "b") for hour in (0, 3, 4, 5, 6, 7, 9, 12, 672, 673, 674, 676, 679, 680)]
    got = files.error_bursts(*_tables(spark, hours), least=float("-inf")).collect()
    server, hour, requests, errors = hours[-1]
    hours[-1] = server, hour, requests + 1, errors  # a status that only begins like an error
    expected = {}
    for server, hour, requests, errors in hours:
        past = [(e, n) for s, h, n, e in hours if s == server and hour - 28 * 24 <= h < hour]
        if len(past) >= files.LEAST_HOURS:
            share = median(e / n for e, n in past)
            far = lambda e, n: (e - share * n) / (share * n + 1) ** 0.5
            expected[server, START + dt.timedelta(hours=hour)] = (
                requests, errors, round(share, 9), round(far(errors, requests) / max(1, median(abs(far(*one)) for one in past)), 9))
    assert len(got) == len(expected) > 10
    assert {(r.server, r.log_hour): (r.requests, r.errors, round(r.usual_share, 9), round(r.score, 9)) for r in got} == expected


def test_only_bursts_are_reported(spark):
    """An early burst hides no later one, and a busy hour with its usual share is none."""
    quiet = [("a", hour, 100, 2) for hour in range(8)]
    tables = _tables(spark, [*quiet, ("a", 8, 100, 60), ("a", 9, 1000, 20), ("a", 10, 100, 40), ("b", 0, 9, 9)])
    assert sorted((r.log_hour.hour, r.errors) for r in files.error_bursts(*tables).collect()) == [(8, 60), (10, 40)]
    assert files.error_bursts(tables[0].limit(0), tables[1]).collect() == []


def test_many_hours(spark):
    """The usual share is found once for each hour, not again for each hour that it is compared with."""
    hours = spark.range(60 * 24).selectExpr("concat('/a/', id) AS file", "timestamp_seconds(id * 3600) AS log_hour", "id")
    lines = hours.selectExpr("file", "0L AS offset", "concat('h\t-\t1\tGET\t/\t', if(id % 10 = 0, '503', '200')) AS line")
    bursts = files.error_bursts(lines, hours.selectExpr("file", "'a' AS server", "log_hour"), least=float("-inf"))
    plan = bursts._jdf.queryExecution().optimizedPlan().toString()
    assert max(line.count("sort_array") for line in plan.splitlines()) == 1
    assert bursts.count() == 60 * 24 - files.LEAST_HOURS
