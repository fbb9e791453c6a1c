"""Grouped and global summaries of a numeric measure.

All of them are plain ``groupBy().agg()`` plans, so Spark aggregates
partially on each partition before the shuffle: a key holding a third of all
rows costs one small partial state per partition, not a skewed task.  Sums
and counts are 64-bit; means are computed as ``total / n`` from the exact
64-bit sum.  Deviations are population deviations (divide by n).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _grouped(df: DataFrame, keys: Sequence[str], *aggs: Column) -> DataFrame:
    return df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)


def _mean(total: str = "total", n: str = "n") -> Column:
    """total / n as a double; NULL when n is 0 or the total is NULL."""
    return F.try_divide(F.col(total).cast("double"), F.col(n))


def measure_summary(df: DataFrame, keys: Sequence[str], value: str, threshold: int = 200) -> DataFrame:
    """Full report per key group: n, total, mean, lowest, highest, stdev, at_least.

    NULL values are ignored; a group exists only when it has a value.  With no
    keys the result is one row (n 0 and NULL statistics on empty input).
    ``at_least`` counts values >= threshold (inclusive).
    """
    v = F.col(value)
    rows = df.where(v.isNotNull()) if keys else df
    out = _grouped(
        rows,
        keys,
        F.count(v).alias("n"),
        F.sum(v).cast("bigint").alias("total"),
        F.min(v).alias("lowest"),
        F.max(v).alias("highest"),
        F.stddev_pop(v).alias("stdev"),
        F.count_if(v >= F.lit(threshold)).alias("at_least"),
    )
    return out.select(*keys, "n", "total", _mean().alias("mean"), "lowest", "highest", "stdev", "at_least")


def sum_by_key(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """64-bit total of the non-NULL values per key (NULL when a group has none)."""
    return _grouped(df, keys, F.sum(F.col(value)).cast("bigint").alias("total"))


def sum_count_by_key(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Mergeable mean state per key: (total, n) of the non-NULL values."""
    v = F.col(value)
    return _grouped(df, keys, F.sum(v).cast("bigint").alias("total"), F.count(v).alias("n"))


def global_mean(df: DataFrame, value: str) -> DataFrame:
    """(n, mean) over all rows: one row, n 0 and mean NULL on empty input."""
    return sum_count_by_key(df, [], value).select("n", _mean().alias("mean"))


def mean_by_key(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Mean of the non-NULL values per key."""
    return sum_count_by_key(df, keys, value).select(*keys, _mean().alias("mean"))


def merge_mean_states(states: DataFrame, keys: Sequence[str], total: str = "total", n: str = "n") -> DataFrame:
    """Merge (total, n) states into (total, n, mean) per key; order and split do not matter."""
    merged = _grouped(
        states,
        keys,
        F.sum(F.col(total)).cast("bigint").alias("total"),
        F.coalesce(F.sum(F.col(n)), F.lit(0)).cast("bigint").alias("n"),
    )
    return merged.select(*keys, "total", "n", _mean().alias("mean"))


def count_at_least(df: DataFrame, value: str, threshold: int = 200) -> DataFrame:
    """One row: number of rows whose value is >= threshold."""
    return df.agg(F.count_if(F.col(value) >= F.lit(threshold)).alias("n"))


def summary_stats(df: DataFrame, value: str) -> DataFrame:
    """One row: n, mean and population standard deviation of a value."""
    v = F.col(value)
    return df.agg(F.count(v).alias("n"), F.avg(v.cast("double")).alias("mean"), F.stddev_pop(v).alias("stdev"))


def zero_below_threshold(df: DataFrame, value: str, threshold: int = 200) -> DataFrame:
    """Keep every row, replacing values under the threshold with 0 (NULL stays NULL)."""
    v = F.col(value)
    return df.withColumn(value, F.when(v < F.lit(threshold), F.lit(0)).otherwise(v))
