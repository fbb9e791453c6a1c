"""Folders of files that users upload, whatever the files are called.

Spark passes over files and folders whose names look temporary (``.name``,
``_name``, ``name._COPYING_``).  Uploads may have such names, so they are
looked for here: hidden folders are read as folders of their own, and the few
hidden files are copied to names that Spark reads.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from operator import or_

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statura.sources.files import open_input, open_output

HIDDEN = "{.*,_*,*._COPYING_}"
COPY_BYTES = 1 << 23
STARTS, ENDS = "starts", "ends"  # copies of files hidden by how their name starts or ends


def _escaped(path: str) -> str:
    """A path as a pattern that matches it alone."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


def _qualified(spark: SparkSession, folder: str):
    """File system and full path of a folder."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return system, system.makeQualified(path).toString().rstrip("/")


def path_within(path: Column, root: str) -> Column:
    """The part of a scanned file's path that follows the full path ``root``."""
    plain = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))  # scans give it as a URI, where a plus sign stands for itself
    return F.substring(plain, len(root) + 2, 1 << 30)


def hidden_entries(spark: SparkSession, folder: str) -> tuple[list[str], list[str]]:
    """Full paths of the folders and of the files below ``folder`` that Spark would pass over."""
    system, root = _qualified(spark, folder)
    new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    folders, files, level = [], [], _escaped(root)
    while len(system.globStatus(new_path(level)) or []):
        for found in system.globStatus(new_path(f"{level}/{HIDDEN}")) or []:
            (folders if found.isDirectory() else files).append(found.getPath().toString())
        level += "/*"
    return folders, files


def _copied(spark: SparkSession, root: str, files: list[str], copies_dir: str) -> None:
    """Copy files to the same places below ``copies_dir``, with an ``f`` before every name and after those hidden by their end."""
    pairs = []
    for file in files:
        inner = "".join(f"/f{name}" for name in file[len(root) + 1 :].split("/"))
        pairs.append((file, f"{copies_dir}/{ENDS}{inner}f" if file.endswith("._COPYING_") else f"{copies_dir}/{STARTS}{inner}"))

    def copy(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for source, target in batch.itertuples(index=False):
                with open_input(source) as inp, open_output(target) as out:
                    while block := inp.read(COPY_BYTES):
                        out.write(block)
            yield batch

    work = spark.createDataFrame(pairs, "source string, target string").repartition(len(pairs))
    work.mapInPandas(copy, work.schema).write.format("noop").mode("overwrite").save()


def scan_folder(spark: SparkSession, folder: str, copies_dir: str, skipped: tuple[str, ...] = ("_",), wholetext: bool = False) -> DataFrame:
    """Text of all files in a folder and its subfolders: file (path within the folder), split, value.

    A row is a line (ended by LF, CR or CRLF) or, with ``wholetext``, a file.
    Files whose own name starts with one of ``skipped`` are left out; every
    other name is read, also in hidden folders.  Empty files give no row.
    """
    _, root = _qualified(spark, folder)
    folders, files = hidden_entries(spark, folder)
    files = [file for file in files if not file.rpartition("/")[2].startswith(skipped)]

    def scan(paths: list[str], start: str) -> DataFrame:
        rows = spark.read.option("recursiveFileLookup", "true").text([_escaped(p) for p in paths], wholetext=wholetext)
        return rows.select(path_within(F.col("_metadata.file_path"), start).alias("file"), F.col("_metadata.file_block_start").alias("split"), "value")

    rows = scan([root, *folders], root)
    if files:
        _copied(spark, root, files, copies_dir)
        start = _qualified(spark, copies_dir)[1]
        name = F.regexp_replace(F.regexp_replace("file", rf"^{ENDS}/(.*)f$", "/$1"), f"^{STARTS}/", "/")
        rows = rows.unionByName(scan([start], start).withColumn("file", F.substring(F.replace(name, F.lit("/f"), F.lit("/")), 2, 1 << 30)))
    name = F.regexp_extract("file", r"([^/]*)$", 1)
    return rows.where(~reduce(or_, (name.startswith(start) for start in skipped), F.lit(False)))
