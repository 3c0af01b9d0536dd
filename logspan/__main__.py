"""Command-line entry for the two batch jobs.

    python -m logspan analyse INPUT OUTPUT [--top-n 10] [--encoding utf-8]
    python -m logspan summary INPUT OUTPUT [--top-n 10] [--encoding latin-1]

On a cluster, submit ``logspan/__main__.py`` with the package shipped, e.g.
``spark-submit --py-files logspan.zip logspan/__main__.py analyse ...``.

``analyse`` parses the log files at INPUT, stores the valid records as
Parquet at OUTPUT and prints the valid and malformed counts, the top GET
paths, the ten busiest dates, every status and the size range.  ``summary``
writes the one-row traffic report as JSON at OUTPUT.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from logspan.operators.report import summary_report
from logspan.plans.jobs import analyse_log_files
from logspan.sources.sinks import write_summary_json
from logspan.sources.text import read_text_lines


def _positive(text: str) -> int:
    value = int(text)
    if value <= 0:
        raise argparse.ArgumentTypeError("must be a positive integer")
    return value


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="logspan", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for name, encoding in (("analyse", "utf-8"), ("summary", "latin-1")):
        cmd = sub.add_parser(name)
        cmd.add_argument("input", help="log file, folder or glob (gzip allowed)")
        cmd.add_argument("output", help="output folder")
        cmd.add_argument("--top-n", type=_positive, default=10)
        cmd.add_argument("--encoding", default=encoding, choices=["utf-8", "latin-1"])
    return parser


def main(argv: list[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"logspan-{args.command}").getOrCreate()
    if args.command == "analyse":
        result = analyse_log_files(spark, args.input, args.output, args.top_n, args.encoding)
        print(f"Valid records: {result.valid_lines:,}")
        print(f"Malformed lines: {result.malformed_lines:,}")
        for title, df in (("Most requested GET paths", result.top_get_paths),
                          ("Busiest days", result.busiest_days),
                          ("HTTP status codes", result.status_counts),
                          ("Response sizes", result.size_stats)):
            print(f"\n{title}")
            df.show(max(1000, args.top_n), truncate=False)
    else:
        report = summary_report(read_text_lines(spark, args.input, args.encoding), args.top_n)
        write_summary_json(report, args.output)
        for line in report.toJSON().collect():
            print(line)
    return 0


if __name__ == "__main__":
    sys.exit(main())
