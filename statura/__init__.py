"""statura: PySpark analytics for tables that pair a category with a numeric measure.

The library reads raw height-measurement inputs (text lines, whole quoted CSV files,
typed tables and reading streams), validates and parses them with Spark's
built-in expressions, and computes counts, sums, mergeable means, extremes,
threshold counts, deviations, quantiles, rankings, upserts and model fits.

Layout:
    functions/  column expressions (strict parsing, CSV records, draws, time)
    sources/    readers, writers, the versioned snapshot table, work folders
    operators/  reusable DataFrame operators (aggregates, ordering, ...)
    plans/      the jobs: one function per report, taking (spark, data_dir)
    streaming/  Structured Streaming jobs over arriving files and readings

Run a job from the command line with
``python -m statura <module>.<function> <data_dir> [--param name=value] [--out folder]``.
"""

__version__ = "0.1.0"
