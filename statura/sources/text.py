"""Text sources and sinks: line files, whole files and '(key,value)' pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statura.sources.folders import scan_folder


def scan_text_lines(spark: SparkSession, path: str, line_sep: str | None = "\n") -> DataFrame:
    """One ``line`` row per text line (blank lines included), with its file path.

    Lines end at ``line_sep`` (LF by default, so a carriage return before it
    stays part of the line); ``None`` accepts LF, CR and CRLF.
    """
    reader = spark.read.option("lineSep", line_sep) if line_sep is not None else spark.read
    return reader.text(path).select(
        F.col("_metadata.file_path").alias("path"), F.col("value").alias("line")
    )


def scan_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """One ``(path, content)`` row per file, subfolders included; each file must fit one task's memory.

    Empty files and names starting with ``_`` or ``.`` are skipped by Spark.
    """
    return spark.read.option("recursiveFileLookup", "true").text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("path"), F.col("value").alias("content")
    )


def load_text_folder(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """All text files of a folder and its subfolders as numbered lines: src_file, line_no, line.

    Lines end at LF, CR or CRLF; ``src_file`` is the path within the folder and
    ``line_no`` counts from 1 in each file.  Files whose own name starts with
    ``_`` or ``.`` are skipped.  Large files are read by several tasks: the
    lines go to ``<out_dir>/lines`` with their order within the split that held
    them, and the line counts of a file's earlier splits are added on reading.
    """
    scanned = scan_folder(spark, folder, f"{out_dir}/copies", skipped=("_", "."))
    split = scanned.select(F.col("file").alias("src_file"), "split", F.monotonically_increasing_id().alias("at"), F.col("value").alias("line"))
    split.write.parquet(f"{out_dir}/lines")
    lines = spark.read.schema(split.schema).parquet(f"{out_dir}/lines")
    sizes = lines.groupBy("src_file", "split").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    before = Window.partitionBy("src_file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("src_file", "split", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1).alias("offset"))
    offsets.write.parquet(f"{out_dir}/splits")  # written, so that its size decides how it is joined
    offsets = spark.read.schema(offsets.schema).parquet(f"{out_dir}/splits")
    return lines.join(offsets, ["src_file", "split"]).select("src_file", (F.col("at") + F.col("offset")).alias("line_no"), "line")


def write_text_lines(df: DataFrame, line: str, path: str, mode: str = "errorifexists") -> None:
    """Write one column as a folder of text files; by default fail if it exists."""
    df.select(F.col(line).alias("value")).write.mode(mode).text(path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read back a text folder as a ``line`` column."""
    return spark.read.text(path, lineSep="\n").select(F.col("value").alias("line"))


def pair_line(key: Column, value: Column) -> Column:
    """The '(key,value)' text of a pair; NULL parts are written as 'null'."""
    return F.concat(
        F.lit("("),
        F.coalesce(key.cast("string"), F.lit("null")),
        F.lit(","),
        F.coalesce(value.cast("string"), F.lit("null")),
        F.lit(")"),
    )


def write_pairs_text(df: DataFrame, key: str, value: str, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write each (key, value) row as a '(key,value)' line and return the written lines."""
    lines = df.select(pair_line(F.col(key), F.col(value)).alias("line"))
    write_text_lines(lines, "line", path, mode)
    return read_text_lines(df.sparkSession, path)
