"""Reports over small made-up logs: late files, restarts, hours, and commands on text folders."""

import datetime as dt
import gzip
import os

import pytest

from hostlens.plans import command, files, reports
from hostlens.streaming import incremental

HOUR = dt.datetime(2026, 6, 1, 12)
SECOND = int(dt.datetime(2026, 6, 1, 12, tzinfo=dt.timezone.utc).timestamp())


def _line(host, status="200", time=SECOND):
    return f"{host}\t-\t{time}\tGET\t/\t{status}\t1"


@pytest.fixture(scope="module")
def tables(spark):
    lines = [("/a", 0, _line("one.example")), ("/a", 9, _line("ONE.example.", "404")), ("/a", 9, _line("ONE.example.", "404")),
             ("/b", 0, _line("10.0.0.1", "404", SECOND - 1)), ("/b", 9, "only\tthree\tfields"), ("/b", 20, "\t\t"),
             ("/c", 0, _line("gone.example", " 404", "soon")), ("/d", 0, _line("10.9.9.9"))]
    log_files = [("/a", HOUR, HOUR), ("/a", HOUR, HOUR + dt.timedelta(days=2)), ("/b", HOUR, HOUR + dt.timedelta(days=1)),
                 ("/c", HOUR, HOUR)]
    return (spark.createDataFrame(lines, "file string, offset long, line string"),
            spark.createDataFrame(log_files, "file string, log_hour timestamp, arrived_at timestamp"),
            spark.createDataFrame([("one.example", "A", "10.0.0.2", 0, 5)],
                                  "name string, rtype string, value string, ord int, ttl int"),
            spark.createDataFrame([("10.0.0.0/24", "Here")], "network string, country string"))


def _report(df):
    return {row[0]: row[1] for row in df.collect()}


def test_incremental_takes_in_files_that_arrive_between_runs(spark, tables, scratch):
    lines, log_files, dns, geo = tables

    def run(*names):
        return _report(incremental.ip_hostname_count_incremental(
            spark, lines, log_files.filter(log_files["file"].isin(*names)), dns, geo, scratch))

    assert run("/b") == {"Here": 1, "KNOWN HOST": 1, "UNKNOWN HOST": 1}
    # Both arrived on an earlier day than the file entered first.
    assert run("/a", "/b", "/c") == {"Here": 3, "KNOWN HOST": 3, "UNKNOWN HOST": 2}
    assert run("/a", "/b", "/c") == {"Here": 3, "KNOWN HOST": 3, "UNKNOWN HOST": 2}


def test_only_new_lines_are_shuffled(spark, tables, scratch):
    """Lines of other files are gone before the first exchange of the plan."""
    lines, _, _, _ = tables
    lines.write.parquet(f"{scratch}/lines")
    spark.createDataFrame([("/b", HOUR.date())], "file string, day date").write.parquet(f"{scratch}/arrived")
    new = incremental.new_host_counts(spark.read.parquet(f"{scratch}/lines"), spark.read.parquet(f"{scratch}/arrived"))
    assert {(r.host, r.cnt) for r in new.collect()} == {("10.0.0.1", 1), ("only", 1)}
    plan = new._jdf.queryExecution().sparkPlan().toString()
    assert plan.index("Aggregate") < plan.index("BroadcastHashJoin")  # read from the result down to the scans
    assert "SortMergeJoin" not in plan


def test_unfinished_version_is_written_again(spark, tables, scratch):
    lines, log_files, dns, geo = tables
    state = (spark, lines, log_files, dns, geo, scratch)
    expected = _report(incremental.ip_hostname_count_incremental(*state))
    os.remove(f"{scratch}/v=1/report/_SUCCESS")
    assert _report(incremental.ip_hostname_count_incremental(*state)) == expected


def test_status_by_hour_and_late_lines(tables):
    lines, log_files, _, _ = tables
    rows = {(r.log_hour, r.status): r.cnt for r in files.status_hour_count(lines, log_files).collect()}
    assert rows == {(HOUR, "200"): 1, (HOUR, "404"): 2, (HOUR, " 404"): 1, (None, "200"): 1}
    late = {r.file: (r.log_hour, r.timed_lines, r.late_lines) for r in files.late_line_count(lines, log_files).collect()}
    assert late == {"/a": (HOUR, 2, 0), "/b": (HOUR, 1, 1), "/c": (HOUR, 0, 0), "/d": (None, 1, None)}


def test_hosts_without_broadcast(spark, tables):
    """Literals and unresolved hosts keep their outcome when both lookups shuffle."""
    lines, _, dns, geo = tables
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = _report(reports.outcome_count(lines, dns, geo))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert found == {"located": 3, "unknown_host": 2, "unknown_ip": 1, "malformed": 1}


def test_command_on_text_logs(spark, tables, scratch):
    _, _, dns, geo = tables
    os.makedirs(f"{scratch}/logs/sub")
    with open(f"{scratch}/logs/sub/a.log", "w", newline="") as file:
        file.write("\n".join([_line("one.example"), _line("10.0.0.1", "4\r04"), "too\tshort", "\t\t", ""]))
    dns.write.parquet(f"{scratch}/dns")
    geo.write.parquet(f"{scratch}/geo")
    expected = {"status-count": ("200\t1\n4\r04\t1\n", ["\t\t", "too\tshort"]),
                "ip-hostname-count": ("Here\t2\nKNOWN HOST\t2\nUNKNOWN HOST\t1\n", ["\t\t"])}
    for name, (report, unusable) in expected.items():
        output = f"{scratch}/{name}"
        arguments = [name, f"{scratch}/logs", output, "--dns", f"{scratch}/dns", "--geo", f"{scratch}/geo"]
        assert command.main(arguments, spark) == 0
        parts = [part for part in sorted(os.listdir(output)) if part.startswith("part-")]
        assert b"".join(open(f"{output}/{part}", "rb").read() for part in parts).decode() == report
        assert sorted(row.line for row in spark.read.parquet(f"{output}-quarantine").collect()) == unusable
        assert command.main(arguments, spark) == 1


def test_hosts_are_looked_up_once_for_all_days(spark, tables, scratch, monkeypatch):
    lines, log_files, dns, geo = tables
    looked_up, resolve = [], incremental.hosts.resolve
    monkeypatch.setattr(incremental.hosts, "resolve", lambda *args: looked_up.append(1) or resolve(*args))
    incremental.ip_hostname_count_incremental(spark, lines, log_files, dns, geo, scratch)
    assert os.path.exists(f"{scratch}/v=1/report/_SUCCESS") and len(looked_up) == 1
