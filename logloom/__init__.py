"""logloom: batch analytics over web access logs, free text and simple record files, on Spark.

The package turns raw nginx access-log lines into typed tables, cleans them, totals traffic
per client, counts words, loads JSON Lines and comma-separated records with inferred,
run-time or class-derived schemas, and filters, joins, groups and sorts the results.
Everything is expressed with Spark's DataFrame and SQL APIs so that Catalyst plans it.

Layout:
    functions/   column expressions (tokenizer, strict number parsing, log stamps)
    sources/     readers for parquet tables, text folders, day folders, JSON Lines, delimited text
    operators/   DataFrame -> DataFrame operators, one module per subject
    sinks/       text, CSV, traffic-table and JDBC writers
    plans/       end-to-end jobs that take a table folder and return a DataFrame
    streaming/   Structured Streaming versions of the cleaning, traffic and word-count jobs

``python -m logloom --help`` lists the jobs that run from the command line on files.
"""

__version__ = "0.1.0"
