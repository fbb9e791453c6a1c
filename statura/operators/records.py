"""Row-level operators on raw delimited lines and parsed pairs.

All are narrow transformations (no shuffle) built from column expressions,
so Spark pipelines them into the scan and pushes simple predicates down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statura.functions.fields import field_at, strict_int


def extract_field(df: DataFrame, line: str, index: int, out: str = "field") -> DataFrame:
    """One zero-based field per line; NULL when the line has fewer fields."""
    return df.select(field_at(line, index).alias(out))


def cast_to_int(df: DataFrame, col: str, on_error: str = "raise", out: str | None = None) -> DataFrame:
    """Text to 32-bit integers under the strict rule; ``on_error`` is 'raise' or 'null'."""
    return df.withColumn(out or col, strict_int(col, on_error))


def parse_key_value(
    df: DataFrame, line: str = "line", key_index: int = 1, value_index: int = 2, on_error: str = "raise"
) -> DataFrame:
    """Split lines into (key STRING, value INT): the key verbatim, the value strictly parsed.

    ``on_error="raise"`` fails on an invalid value, ``"null"`` keeps the row
    with a NULL value and ``"drop"`` leaves such rows out.
    """
    mode = "null" if on_error == "drop" else on_error
    parsed = df.select(field_at(line, key_index).alias("key"), strict_int(field_at(line, value_index), mode).alias("value"))
    return parsed.where(F.col("value").isNotNull()) if on_error == "drop" else parsed


def filter_contains(df: DataFrame, line: str, token: str) -> DataFrame:
    """Rows whose text holds ``token`` as a case-sensitive substring."""
    return df.where(F.col(line).contains(token))


def filter_key_equals(df: DataFrame, key: str, wanted: str) -> DataFrame:
    """Rows whose key equals ``wanted`` exactly (pushed down to Parquet scans)."""
    return df.where(F.col(key) == F.lit(wanted))
