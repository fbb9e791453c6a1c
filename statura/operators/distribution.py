"""Histograms, percentile ranks and quantiles of an integer measure.

Exact rank statistics are computed from a per-group histogram of distinct
values (one row per key and value, built with partial aggregation), not by
sorting rows: a window then runs over at most the number of distinct values
of a group, so a group holding a third of all rows costs no more than a small
one.  The histogram is joined back to rows on (key, value); Spark's adaptive
execution broadcasts it when its measured size is small and falls back to a
shuffle join when it is not.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statura.sources.workdir import staged


def _null_safe_on(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]]) -> Column:
    cond = None
    for lcol, rcol in pairs:
        c = left[lcol].eqNullSafe(right[rcol])
        cond = c if cond is None else cond & c
    return cond


def bin_start(value: Column, width: int) -> Column:
    """floor(value / width) * width, toward minus infinity, in integer arithmetic."""
    return (value - F.pmod(value, F.lit(width))).cast("int")


def histogram(df: DataFrame, keys: Sequence[str], value: str, width: int = 1) -> DataFrame:
    """(keys..., bin, n) for every non-empty bin of the non-NULL values."""
    v = F.col(value)
    return (
        df.where(v.isNotNull())
        .groupBy(*keys, bin_start(v, width).alias("bin"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def value_counts(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """(keys..., value, _eq, _below, _n): counts of each distinct non-NULL value.

    _below counts smaller values of the group and _n all values of the group.
    """
    v = F.col(value)
    hist = df.where(v.isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_eq"))
    by_value = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    return hist.withColumn("_below", F.coalesce(F.sum("_eq").over(by_value), F.lit(0))).withColumn(
        "_n", F.sum("_eq").over(whole)
    )


def percentile_rank(df: DataFrame, keys: Sequence[str], value: str, pct: str = "pct") -> DataFrame:
    """Each row with a value, plus pct = (below + 0.5 * equal) / n within its group."""
    counts = value_counts(df, keys, value)
    stats = counts.select(
        *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
        F.col(value).alias("_v"),
        ((F.col("_below") + F.lit(0.5) * F.col("_eq")) / F.col("_n")).alias(pct),
    )
    stats = staged(stats, "ranks")  # of known size, so that the rows need no shuffle
    rows = df.where(F.col(value).isNotNull())
    on = _null_safe_on(rows, stats, [(k, f"_k{i}") for i, k in enumerate(keys)] + [(value, "_v")])
    return rows.join(stats, on).drop(*[f"_k{i}" for i in range(len(keys))], "_v")


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: dict[str, float | Fraction]) -> DataFrame:
    """Nearest-rank quantiles per group: the smallest x_k with k >= p * n.

    Probabilities are compared as exact fractions, so p * n is never rounded.
    """
    counts = value_counts(df, keys, value).withColumn("_cum", F.col("_below") + F.col("_eq"))
    aggs = []
    for name, p in probs.items():
        frac = Fraction(p).limit_denominator(1_000_000) if isinstance(p, float) else Fraction(p)
        reached = F.col("_cum") * F.lit(frac.denominator) >= F.col("_n") * F.lit(frac.numerator)
        aggs.append(F.min(F.when(reached, F.col(value))).alias(name))
    return counts.groupBy(*keys).agg(*aggs)


def approx_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, probs: dict[str, float], accuracy: int = 10_000
) -> DataFrame:
    """Quantiles per group from a mergeable sketch in one pass (rank error about n / accuracy)."""
    v = F.col(value)
    sketch = F.percentile_approx(v, F.array(*[F.lit(p) for p in probs.values()]), accuracy).alias("_q")
    out = df.where(v.isNotNull()).groupBy(*keys).agg(sketch)
    return out.select(*keys, *[F.col("_q")[i].alias(name) for i, name in enumerate(probs)])
