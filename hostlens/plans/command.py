"""The report commands: run one report by name and write its folder.

Usage::

    spark-submit report.py <command> <input> <output> --dns DNS --geo GEO

Commands: ``status-count``, ``resolve-hostname-count`` (also accepted as
``known-hostname-count``), ``country-count``, ``ip-hostname-count``, and
``all-reports``, which writes each of the four below the output folder.  The
input is a folder of plain-text log files or, with ``--format parquet``, a
Parquet line table (``file, offset, line``).  The output folder gets one text
file of ``key<TAB>count`` lines ordered by key bytes; the lines that the report
cannot use go to a Parquet table beside it, ``<output>-quarantine``.  Existing
folders are refused.  Exit codes: 0 on success, 1 when the job fails, 2 on a
usage error (nothing is written then).

``--geo`` takes a Parquet table of networks or a binary database, ``*.mmdb``.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.functions.fields import MIN_FIELDS_WITH_STATUS
from hostlens.operators import counts, dns, hosts, parse
from hostlens.operators.materialize import materialize, release
from hostlens.plans import reports
from hostlens.session import build_session, scratch_dir
from hostlens.sources import fs, geo_database
from hostlens.sources.reports import OutputExistsError, read_report, write_report
from hostlens.sources.tables import Tables, read_access_lines, read_dns_records, read_geo_networks
from hostlens.sources.text import log_scan

STATUS_COUNT = "status-count"
RESOLVE_HOSTNAME_COUNT = "resolve-hostname-count"
KNOWN_HOSTNAME_COUNT = "known-hostname-count"
COUNTRY_COUNT = "country-count"
IP_HOSTNAME_COUNT = "ip-hostname-count"
ALL_REPORTS = "all-reports"
COMMANDS = (STATUS_COUNT, RESOLVE_HOSTNAME_COUNT, KNOWN_HOSTNAME_COUNT, COUNTRY_COUNT, IP_HOSTNAME_COUNT)
NEEDS_DNS = (RESOLVE_HOSTNAME_COUNT, KNOWN_HOSTNAME_COUNT, COUNTRY_COUNT, IP_HOSTNAME_COUNT)
NEEDS_GEO = (COUNTRY_COUNT, IP_HOSTNAME_COUNT)

USAGE = ("usage: hostlens <command> <input> <output> [--dns PATH] [--geo PATH] [--format text|parquet]\n"
         "commands: " + ", ".join((*COMMANDS, ALL_REPORTS)))

EXIT_OK = 0
EXIT_FAILED = 1
EXIT_USAGE = 2


class UsageError(ValueError):
    """Bad command name or arguments."""


def parsed_lines(spark: SparkSession, path: str, input_format: str) -> DataFrame:
    """The log as a written table of ``file, offset, host, status, n_fields`` and, where a report cannot use it, ``line``.

    Every report and quarantine of a run reads this table, so the log is parsed
    once.  Lines of text files have no byte offset and need none: each is read once
    and gets a distinct number.
    """
    if input_format == "text":
        scanned = log_scan(spark, path)
        # Decided from the names of the files alone; none is opened.
        if not scanned.filter(F.lower("file").endswith(".parquet")).isEmpty():
            raise UsageError(f"{path} holds Parquet files; read them with --format parquet")
        parsed = parse.with_fields(scanned.select("file", F.monotonically_increasing_id().alias("offset"), "line"))
    else:
        parsed = parse.with_fields(read_access_lines(spark, path))
    unusable = F.col("n_fields") < MIN_FIELDS_WITH_STATUS
    parsed = parsed.select("file", "offset", "host", "status", "n_fields", F.when(unusable, F.col("line")).alias("line"))
    # Repeated lines are dropped last, so the text of a usable line never crosses the shuffle.
    return materialize(parsed if input_format == "text" else parsed.dropDuplicates(parse.LINE_KEY))


def geo_table(spark: SparkSession, path: str) -> DataFrame:
    """``network, country`` from a Parquet table or a binary database file."""
    if not path.endswith(geo_database.DATABASE_SUFFIX):
        return read_geo_networks(spark, path)
    databases = geo_database.read_geo_databases(spark, path)
    blocks = materialize(geo_database.geo_database_import(databases).select("network", "country"))
    if blocks.isEmpty():
        raise ValueError(f"{path} holds no geo database that can be read")
    return blocks


def build_reports(commands: Iterable[str], parsed: DataFrame, dns_records: DataFrame | None = None,
                  geo_networks: DataFrame | None = None) -> dict[str, DataFrame]:
    """The report of each command over parsed lines; those with lookups share one table of hosts."""
    for command in commands:
        if command in NEEDS_DNS and dns_records is None:
            raise UsageError(f"{command} needs a DNS snapshot (--dns)")
        if command in NEEDS_GEO and geo_networks is None:
            raise UsageError(f"{command} needs a geo table (--geo)")
    if any(command in NEEDS_GEO for command in commands):
        known = hosts.host_dimension(reports.host_counts(parsed), dns_records, geo_networks)
    elif any(command in NEEDS_DNS for command in commands):
        known = hosts.resolve(reports.host_counts(parsed), dns.primary_addresses(dns_records))
    built = {}
    for command in commands:
        if command == STATUS_COUNT:
            built[command] = counts.count_by_key(parse.lines_with_status(parsed), "status")
        elif command in (RESOLVE_HOSTNAME_COUNT, KNOWN_HOSTNAME_COUNT):
            built[command] = reports.resolve_report(known)
        elif command == COUNTRY_COUNT:
            built[command] = reports.country_report(known)
        else:
            built[command] = reports.combined_report(known)
    return built


def write_reports(spark: SparkSession, outputs: dict[str, str], input_path: str, dns_path: str | None = None,
                  geo_path: str | None = None, input_format: str = "text") -> dict[str, DataFrame]:
    """Write the report of each command to its folder, its quarantine beside it; the reports as written."""
    outputs = {command: path.rstrip("/") for command, path in outputs.items()}
    unknown = [command for command in outputs if command not in COMMANDS]
    if unknown:
        raise UsageError(f"unknown command: {unknown[0]!r}")
    for path in outputs.values():
        for folder in (path, path + "-quarantine"):
            if fs.exists(spark, folder):
                raise OutputExistsError(f"output folder already exists: {folder}")
    parsed = parsed_lines(spark, input_path, input_format)
    built = build_reports(outputs, parsed, read_dns_records(spark, dns_path) if dns_path else None,
                          geo_table(spark, geo_path) if geo_path else None)
    for command, path in outputs.items():
        write_report(built[command], path)
        least = MIN_FIELDS_WITH_STATUS if command == STATUS_COUNT else 1
        (parsed.filter(F.col("n_fields") < least).select("file", "offset", "line", "n_fields")
         .write.parquet(path + "-quarantine"))
    return {command: read_report(spark, path) for command, path in outputs.items()}


def run_all_reports(spark: SparkSession, input_path: str, output_path: str, dns_path: str | None,
                    geo_path: str | None, input_format: str = "text") -> DataFrame:
    """Write all four reports, each with its quarantine, below a new folder; ``report, key, cnt`` as written."""
    if not (dns_path and geo_path):
        raise UsageError(f"{ALL_REPORTS} needs a DNS snapshot (--dns) and a geo table (--geo)")
    output_path = output_path.rstrip("/")
    if fs.exists(spark, output_path):
        raise OutputExistsError(f"output folder already exists: {output_path}")
    outputs = {name: f"{output_path}/{name}" for name in (STATUS_COUNT, RESOLVE_HOSTNAME_COUNT, COUNTRY_COUNT, IP_HOSTNAME_COUNT)}
    written = write_reports(spark, outputs, input_path, dns_path, geo_path, input_format)
    return reduce(DataFrame.unionByName, [report.select(F.lit(name).alias("report"), "key", "cnt")
                                          for name, report in written.items()])


def report_command_job(spark: SparkSession, tables_dir: str, command: str = IP_HOSTNAME_COUNT) -> DataFrame:
    """Run a report command over a table folder into a fresh output folder."""
    t = Tables(spark, tables_dir)
    output = scratch_dir(spark, "report-" + command)
    return write_reports(spark, {command: output}, t.path("access_lines"), t.path("dns_records"),
                         t.path("geo_networks"), "parquet")[command]


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="hostlens", usage=USAGE, add_help=True)
    parser.add_argument("command")
    parser.add_argument("input")
    parser.add_argument("output")
    parser.add_argument("--dns")
    parser.add_argument("--geo")
    parser.add_argument("--format", choices=("parquet", "text"), default="text")
    return parser


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    """Command-line entry: returns the process exit code."""
    argv = sys.argv[1:] if argv is None else argv
    try:
        args = _parser().parse_args(argv)
    except SystemExit:
        return EXIT_USAGE
    if args.command not in (*COMMANDS, ALL_REPORTS):
        print(USAGE, file=sys.stderr)
        return EXIT_USAGE
    spark = spark or build_session("hostlens " + args.command)
    try:
        if args.command == ALL_REPORTS:
            run_all_reports(spark, args.input, args.output, args.dns, args.geo, args.format)
        else:
            write_reports(spark, {args.command: args.output}, args.input, args.dns, args.geo, args.format)
    except UsageError as err:
        print(f"{err}\n{USAGE}", file=sys.stderr)
        return EXIT_USAGE
    except Exception as err:
        print(f"{args.command} failed: {err}", file=sys.stderr)
        return EXIT_FAILED
    finally:
        release(spark)
    return EXIT_OK
