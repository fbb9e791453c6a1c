"""Run one job from the command line.

    python -m statura people_reports.height_stats_by_gender /data/heights --show 20
    python -m statura line_reports.height_means_report /data/heights --out /reports/means

The job is ``<module>.<function>`` under ``statura.plans``; it is called with
the session and the data folder, plus ``--param name=value`` pairs (values
are read as Python literals when possible).  The result is shown, or written
as Parquet to ``--out`` (failing if it exists).
"""

from __future__ import annotations

import argparse
import ast
import importlib

from pyspark.sql import SparkSession


def _value(text: str):
    try:
        return ast.literal_eval(text)
    except (ValueError, SyntaxError):
        return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m statura", description="Run one statura job.")
    parser.add_argument("job", help="<module>.<function> under statura.plans, e.g. people_reports.height_stats_by_gender")
    parser.add_argument("data_dir", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--param", action="append", default=[], help="job parameter as name=value (repeatable)")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"statura.plans.{module_name}"), function_name)
    params = dict(p.split("=", 1) for p in args.param)
    spark = SparkSession.builder.appName(f"statura {args.job}").getOrCreate()
    result = job(spark, args.data_dir, **{k: _value(v) for k, v in params.items()})
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
