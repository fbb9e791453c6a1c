"""A versioned Parquet table with atomic replacement.

Each version is written whole to its own folder ``v=<number>``; Spark's
output committer writes ``_SUCCESS`` last, so a version becomes visible only
once it is complete.  Readers take the highest complete version, so a reader
never sees a half-written table, and a writer that fails leaves the previous
version current.  Writing a version that is already committed does nothing,
which makes replayed writes (for example a restarted streaming batch)
idempotent.

Old versions are kept; removing them is a retention decision for the owner
of the folder.  A table has one writer at a time (a job or a streaming
query); readers may be many.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_PREFIX = "v="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists."""
    fs, hpath, _ = _fs(spark, path)
    return fs.exists(hpath)


def version_path(path: str, version: int) -> str:
    return f"{path.rstrip('/')}/{_PREFIX}{version:012d}"


def latest_version(spark: SparkSession, path: str, upto: int | None = None) -> int | None:
    """The highest version (up to ``upto``) whose folder holds a ``_SUCCESS`` marker.

    Looks from the newest down, so a long history costs one listing and
    usually one check.
    """
    fs, hpath, _ = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    names = [status.getPath().getName() for status in fs.listStatus(hpath) if status.isDirectory()]
    versions = (int(name[len(_PREFIX):]) for name in names if name.startswith(_PREFIX))
    for version in sorted((v for v in versions if upto is None or v <= upto), reverse=True):
        if is_committed(spark, version_path(path, version)):
            return version
    return None


def read_current(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The current version of the table, or None when nothing is committed yet."""
    version = latest_version(spark, path)
    if version is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(version_path(path, version))


def read_before(spark: SparkSession, path: str, version: int, schema=None) -> DataFrame | None:
    """The latest committed version numbered below ``version``, or None.

    A replayed write of version v rebuilds it from the versions before v, so
    replays give the same table as the first attempt.
    """
    earlier = latest_version(spark, path, version - 1)
    if earlier is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(version_path(path, earlier))


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Whether a Spark write to ``folder`` completed (its ``_SUCCESS`` marker exists)."""
    fs, hpath, jvm = _fs(spark, folder)
    return fs.exists(jvm.org.apache.hadoop.fs.Path(hpath, "_SUCCESS"))


def write_once(df: DataFrame, folder: str) -> bool:
    """Write ``df`` to ``folder`` unless an earlier attempt already committed it.

    Used for outputs keyed by a batch or version number, whose content is
    fixed by that number: a replay finds the committed folder and skips it.
    Only an uncommitted attempt (no ``_SUCCESS``) of this same output is
    replaced.  Returns whether it wrote.
    """
    if is_committed(df.sparkSession, folder):
        return False
    df.write.mode("overwrite").parquet(folder)
    return True


def write_version(df: DataFrame, path: str, version: int | None = None) -> int:
    """Write ``df`` as a new version (the next number unless given) and return it.

    A given version that is already committed is left as it is.
    """
    spark = df.sparkSession
    if version is None:
        current = latest_version(spark, path)
        version = 0 if current is None else current + 1
    write_once(df, version_path(path, version))
    return version
