"""Headerless CSV sinks and sources with a fixed, round-trip-safe dialect.

Written values are not trimmed; a value holding a comma, quote or line break
is quoted with doubled inner quotes; NULL is an empty unquoted field and the
empty string a quoted empty field; timestamps are ISO 8601 in UTC with
microseconds.  Reading uses the same options, with ``multiLine`` so quoted
line breaks survive (such files are read whole by one task each).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# Spark's reader maps a quoted empty field to its emptyValue and then treats it
# as NULL when that equals nullValue; reading quoted empties as this private-use
# character first keeps the empty string apart from NULL.
_EMPTY_MARK = "\ue000"

_WRITE_OPTIONS = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "timeZone": "UTC",
    "lineSep": "\n",
}

_READ_OPTIONS = {
    "header": "false",
    "lineSep": "\n",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "timeZone": "UTC",
}


def write_csv_records(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a table as a folder of headerless CSV files."""
    df.write.mode(mode).options(**_WRITE_OPTIONS).csv(path)


def scan_csv_records(
    spark: SparkSession, path: str, schema: StructType, multiline: bool = True, mode: str = "FAILFAST", escape: str = '"'
) -> DataFrame:
    """Read headerless quoted CSV with an explicit schema.

    An unquoted empty field reads as NULL and a quoted empty field as the empty
    string.  Pass ``multiline=False`` for large files without quoted line
    breaks so Spark can split them across tasks.  ``mode`` is Spark's
    malformed-record policy: FAILFAST (default, right for round trips),
    PERMISSIVE or DROPMALFORMED.  ``escape`` is the character that escapes a
    quote inside a quoted field (a doubled quote by default).
    """
    options = dict(_READ_OPTIONS, multiLine=str(multiline).lower(), nullValue="", emptyValue=_EMPTY_MARK, mode=mode, escape=escape)
    raw = spark.read.options(**options).schema(schema).csv(path)
    return raw.select(
        *[
            F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, StringType)
            else F.col(f.name)
            for f in schema.fields
        ]
    )
