"""hostlens: request reports over web server access logs, built on Spark.

The library reads tab-separated access log lines, resolves each client host
against a DNS snapshot table, locates the address in a CIDR geo table and
counts requests by HTTP status, by resolvability and by country.  Every step is
a DataFrame transformation; lookups are joins, never per-row service calls.

Layout:
    functions/  column expressions (log fields, IP literals, DNS names)
    sources/    readers and writers (tables, text logs, key/count reports)
    operators/  DataFrame -> DataFrame building blocks (parse, DNS, geo, ...)
    plans/      complete jobs over a folder of tables, and the command line
    streaming/  Structured Streaming and incremental versions of the reports
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
