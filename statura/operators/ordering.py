"""Sorting, top-k and dense global positions.

``top_k`` compiles to ``TakeOrderedAndProject`` (each partition keeps only k
rows).  ``top_k_per_group`` filters a ``row_number`` window, which Spark turns
into a partial ``WindowGroupLimit`` before the shuffle, so at most k rows per
group and input partition move, however skewed the groups are.
``with_global_position`` numbers every row of a global sort without pulling
rows into one partition: it range-sorts, tags each row with its partition and
offset, materialises that, and adds per-partition start offsets (one row per
partition, a bounded broadcast).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statura.sources.workdir import staged


def value_order(value: str, ascending: bool = True, tie_break: Sequence[str] = ()) -> list[Column]:
    """Order by value (NULLs last either way), then by tie-break columns ascending."""
    v = F.col(value)
    first = v.asc_nulls_last() if ascending else v.desc_nulls_last()
    return [first, *[F.col(c).asc_nulls_last() for c in tie_break]]


def sort_values(df: DataFrame, value: str, ascending: bool = True, tie_break: Sequence[str] = ()) -> DataFrame:
    """Global sort on a value, duplicates kept."""
    return df.orderBy(*value_order(value, ascending, tie_break))


def first_by_order(df: DataFrame, value: str, ascending: bool = True, tie_break: Sequence[str] = ()) -> DataFrame:
    """The lowest (or highest) row; no row on empty input."""
    return sort_values(df, value, ascending, tie_break).limit(1)


def head_rows(df: DataFrame, n: int, order_by: Sequence[Column | str] | None = None) -> DataFrame:
    """The first n rows; deterministic only when ``order_by`` is given."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first k rows in ``order`` with their rank 1..k."""
    limited = df.orderBy(*order).limit(k)
    # At most k rows reach this window, so one partition is enough.
    return limited.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first k rows of each key group in ``order``, numbered 1..k."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


_POS = "_pos"
_PART = "_part"
_ROW_BITS = 33


def with_global_position(df: DataFrame, order: Sequence[Column], staging_path: str, position: str = "rank") -> DataFrame:
    """Every row with its 1-based position in a global sort.

    The sorted rows are tagged with ``monotonically_increasing_id`` (partition
    index in the high bits, row index in the low bits) and written to
    ``staging_path`` so the tags stay fixed; positions are then the
    partition's start offset plus the row index.
    """
    _tagged(df, order).write.mode("errorifexists").parquet(staging_path)
    return _positioned(df.sparkSession.read.parquet(staging_path), position)


def write_in_order(df: DataFrame, order: Sequence[Column], path: str, mode: str = "errorifexists", position: str = "rank") -> None:
    """Write a global sort with 1-based positions; files in order of their names hold them in order.

    The rows are shuffled once: the sorted partitions stay on the executors'
    disks while they are counted and are then written as they lie.
    """
    tagged = _tagged(df, order).persist(StorageLevel.DISK_ONLY)
    try:
        _positioned(tagged, position).select(position, *df.columns).write.mode(mode).parquet(path)
    finally:
        tagged.unpersist()


def _tagged(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    return df.orderBy(*order).withColumn(_POS, F.monotonically_increasing_id())


def _positioned(tagged: DataFrame, position: str) -> DataFrame:
    """Tagged rows, in their order, with positions instead of tags."""
    rows = tagged.withColumn(_PART, F.shiftright(F.col(_POS), _ROW_BITS))
    counts = rows.groupBy(_PART).agg(F.count(F.lit(1)).alias("_cnt"))
    # One row per sort partition: a small, bounded table.
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PART, F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_offset"))
    row_in_part = F.col(_POS).bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return (
        rows.join(F.broadcast(offsets), _PART)
        .withColumn(position, F.col("_offset") + row_in_part + F.lit(1))
        .drop(_POS, _PART, "_offset")
    )


def with_value_before(df: DataFrame, key: str, order: Sequence[Column], value: str, before: str = "before", split_keys: bool = True) -> DataFrame:
    """Every row with the last ``value`` that is not NULL among the earlier rows of its key.

    ``order`` is ascending with NULLs first.  The rows are dealt out by ranges
    of key and order, and each range is looked at alone; where a key goes on
    from one range to the next, a table of at most one row per range brings the
    value along.

    Where no key has many rows, ``split_keys=False`` keeps those of a key
    together.  Nothing is staged then, and further steps per key need no
    shuffle of their own.
    """
    if not split_keys:
        earlier = Window.partitionBy(key).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        return df.withColumn(before, F.last(value, ignorenulls=True).over(earlier))
    ranges = staged(df.repartitionByRange(key, *order).withColumn(_PART, F.spark_partition_id()), "ranges")
    inside = Window.partitionBy(_PART, key).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    at = F.when(F.col(value).isNotNull(), F.struct(*order))
    ends = ranges.groupBy(F.col(key).alias("_key"), F.col(_PART).alias("_to")).agg(F.max_by(value, at).alias("_end"))
    ranges_before = Window.partitionBy("_key").orderBy("_to").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.withColumn("_carried", F.last("_end", ignorenulls=True).over(ranges_before)).drop("_end").where("_carried IS NOT NULL")
    found = ranges.withColumn(before, F.last(value, ignorenulls=True).over(inside))
    joined = found.join(F.broadcast(carried), (F.col(_PART) == F.col("_to")) & F.col(key).eqNullSafe(F.col("_key")), "left")
    return joined.withColumn(before, F.coalesce(before, "_carried")).drop(_PART, "_key", "_to", "_carried")
