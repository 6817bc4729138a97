"""Cutting a log line into its fields."""

from pyspark.sql import functions as F

from hostlens.functions import fields


def test_fields_of_lines_that_end_in_tabs(spark):
    lines = ["", "\t\t", "a", "\ta", "a\t\tb\t\t", "a\tb\tc\td\te\tf\tg\t", "a\tb\tc\td\te\tf\tg\th"]
    line, indexes = F.col("line"), range(8)
    got = spark.createDataFrame([(text,) for text in lines], "line string").select(
        "line", fields.n_fields(line).alias("n"), F.array(*[fields.field(line, index) for index in indexes]).alias("found"))
    for row in got.collect():
        kept = row.line.rstrip("\t")
        expected = kept.split("\t") if kept or not row.line else []
        assert row.n == len(expected)
        assert row.found == [expected[index] if index < len(expected) else None for index in indexes]


def test_a_field_is_cut_without_trimming_the_line(spark):
    """Trimming goes through the whole line, once for each field."""
    assert "rtrim" not in str(fields.field(F.col("line"), fields.PATH_FIELD, F.col("n_fields")))
