"""What crosses the shuffles of jobs over whole logs."""

from pyspark.sql import functions as F

from hostlens.operators import parse
from hostlens.plans import command, ingest, reports
from hostlens.sources.tables import Tables


def _below_shuffle(df):
    """The steps of a plan before its first shuffle."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan[plan.rindex("Exchange hashpartitioning(file"):]


def _lines(spark):
    rows = [(f"/logs/{server}/1", at, f"h\t-\t1\tGET\t/\t{200 + at % 2}\t1") for server in "ab" for at in range(5)]
    return spark.createDataFrame([*rows, rows[0], ("/logs/a/1", 9, "h\t-"), ("/logs/a/1", 3 << 20, rows[0][2])],
                                 "file string, offset long, line string")


def test_usable_lines_are_shuffled_without_their_text(spark, scratch, monkeypatch):
    _lines(spark).write.parquet(f"{scratch}/lines")
    monkeypatch.setattr(command, "materialize", lambda df: df)
    parsed = command.parsed_lines(spark, f"{scratch}/lines", "parquet")
    assert "THEN line" in _below_shuffle(parsed)
    assert [(r.offset, r.line) for r in parsed.filter("line IS NOT NULL").collect()] == [(9, "h\t-")]
    assert parsed.count() == 12


def test_ingested_lines_are_shuffled_without_their_fields(spark, scratch):
    files = spark.sql("SELECT '/logs/a/1' AS file, 'a' AS server, timestamp'2026-06-01' AS log_hour")
    assert "substring_index" not in _below_shuffle(ingest.clean_lines(_lines(spark), files))
    stored = ingest.ingest_access_lines(spark, _lines(spark), files, scratch)
    assert stored.count() == stored.select("file", "offset").distinct().count() == 12
    assert [(r.offset, r.line) for r in spark.read.parquet(f"{scratch}/quarantine").collect()] == [(9, "h\t-")]


def test_one_pass_counts_the_statuses_of_each_server(spark):
    counted = reports.status_count(_lines(spark), F.split("file", "/")[2].alias("server"))
    assert {(r.server, r.key, r.cnt) for r in counted.collect()} == {
        ("a", "200", 4), ("a", "201", 2), ("b", "200", 3), ("b", "201", 2)}


def test_shuffles_of_a_log_start_with_many_partitions(spark, scratch):
    """So a larger log gives more tasks; a session's own number of partitions would give larger ones."""
    _lines(spark).write.parquet(f"{scratch}/access_lines.parquet")
    parsed = parse.log_parse(Tables(spark, scratch).access_lines)
    assert ", 400)" in _below_shuffle(parsed).splitlines()[0]
    assert parsed.count() == 12
