"""Command line: ``spark-submit`` (or ``python -m logloom``) one of the jobs.

    python -m logloom traffic-export --log-root /logs/weblogs --day 2021/11/22 --target /warehouse/upflow
    python -m logloom traffic-export --log-root /logs/weblogs --day 2021/11/22 \\
        --jdbc-url jdbc:mysql://db/stats --jdbc-table upflow --jdbc-properties db.json
    python -m logloom log-clean --input /logs/weblogs --output /clean/logs [--quoted]
    python -m logloom word-count --input /texts --output /counts
    python -m logloom roster --input /rosters --output /young --rejects /rosters-rejected --limit 18
    python -m logloom people-report --input /people --output /people-report

Each command reads files, writes its results under the given folders and prints one JSON
line with row counts. Folders are created by the job and must not exist yet.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession

from logloom.operators import access_log as logs
from logloom.operators import words
from logloom.plans import access_log_jobs, people_jobs, roster_jobs
from logloom.sinks import text as text_sink
from logloom.sinks import traffic_table
from logloom.sources.text import read_day_folder, read_text_lines


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="logloom", description="Run one logloom job.")
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("traffic-export", help="bytes per client IP for one day folder, stored once")
    p.add_argument("--log-root", required=True, help="root of the yyyy/MM/dd log tree")
    p.add_argument("--day", required=True, help="day folder, yyyy/MM/dd")
    p.add_argument("--target", help="traffic table folder (partitioned by load)")
    p.add_argument("--append", action="store_true", help="plain insert instead of exactly once")
    p.add_argument("--jdbc-url", help="append to a database table instead")
    p.add_argument("--jdbc-table", help="database table name")
    p.add_argument("--max-connections", type=int, default=8, help="database connections open at a time")
    p.add_argument("--jdbc-properties", help="JSON file of JDBC connection properties (user, password, driver)")

    p = sub.add_parser("log-clean", help="ip,date,url,bytes lines of every log line with 11+ tokens")
    p.add_argument("--input", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--quoted", action="store_true", help="write quoted CSV instead of plain lines")

    p = sub.add_parser("word-count", help="count space-separated words")
    p.add_argument("--input", required=True)
    p.add_argument("--output", required=True)

    p = sub.add_parser("roster", help="roster records aged at most --limit")
    p.add_argument("--input", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--rejects", required=True)
    p.add_argument("--limit", type=int, default=18)

    p = sub.add_parser("people-report", help="schema and answers over JSON Lines people files")
    p.add_argument("--input", required=True)
    p.add_argument("--output", required=True)
    return parser


def run(spark: SparkSession, argv: list[str]) -> dict:
    args = _parser().parse_args(argv)
    if args.command == "traffic-export":
        if args.jdbc_url:
            props = {}
            if args.jdbc_properties:
                with open(args.jdbc_properties, encoding="utf-8") as fh:
                    props = json.load(fh)
            totals = access_log_jobs.day_traffic(read_day_folder(spark, args.log_root, args.day))
            traffic_table.append_jdbc(totals, args.jdbc_url, args.jdbc_table or "upflow", props, max_connections=args.max_connections)
            rejected = {r.reason: r.lines for r in access_log_jobs.rejected_in_files(spark, args.log_root, args.day).collect()}
            return {"command": args.command, "target": args.jdbc_table, "rejected": rejected}
        if not args.target:
            raise SystemExit("--target or --jdbc-url is required")
        stored = access_log_jobs.export_day_traffic_from_files(
            spark, args.log_root, args.day, args.target, exactly_once=not args.append
        )
        rejected = {r.reason: r.lines for r in access_log_jobs.rejected_in_files(spark, args.log_root, args.day).collect()}
        return {"command": args.command, "ips": stored.count(), "rejected": rejected}
    if args.command == "log-clean":
        lines = read_text_lines(spark, args.input).withColumnRenamed("value", "line")
        if args.quoted:
            text_sink.write_quoted_csv(logs.clean_log_fields(lines), args.output)
        else:
            text_sink.write_lines(logs.clean_log_lines(lines), args.output)
        return {"command": args.command, "output": args.output}
    if args.command == "word-count":
        counts = words.word_counts(read_text_lines(spark, args.input))
        counts.write.parquet(args.output)
        return {"command": args.command, "words": spark.read.parquet(args.output).count()}
    if args.command == "roster":
        young = roster_jobs.roster_by_age_from_files(spark, args.input, args.limit, args.rejects)
        young.write.parquet(args.output)
        return {"command": args.command, "records": spark.read.parquet(args.output).count()}
    counts = people_jobs.people_report(read_text_lines(spark, args.input), args.output)
    return {"command": args.command, "ages": counts.count()}


def main(argv: list[str] | None = None) -> None:
    args = sys.argv[1:] if argv is None else argv
    _parser().parse_args(args)  # usage errors and --help before any Spark start-up
    spark = SparkSession.builder.appName("logloom").getOrCreate()
    print(json.dumps(run(spark, args)))


if __name__ == "__main__":
    main()
