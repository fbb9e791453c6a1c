"""Substring-token counts over raw lines, computed in a single scan.

A line matches a token when the token occurs anywhere in it (case-sensitive),
so a line can count for several tokens and every token gets a row even with
no match.  That rules out a ``groupBy``; instead one global aggregation holds
one conditional aggregate per token, and ``inline`` turns that one row into a
row per token.  The partial aggregation means no shuffle of the lines at all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statura.functions.fields import field_at, strict_int


def count_matching(df: DataFrame, line: str, tokens: Sequence[str]) -> DataFrame:
    """(token, n): number of lines containing each token."""
    aggs = [F.count_if(F.col(line).contains(t)).alias(f"n{i}") for i, t in enumerate(tokens)]
    one_row = df.agg(*aggs) if aggs else df.limit(0).agg(F.count(F.lit(1)).alias("n0"))
    rows = F.array(*[F.struct(F.lit(t).alias("token"), F.col(f"n{i}").alias("n")) for i, t in enumerate(tokens)])
    return one_row.select(F.inline(rows))


def profile_aggregates(line: str, tokens: Sequence[str], value_index: int = 2) -> list[Column]:
    """Per token ``i`` the columns n<i>, lo<i> and hi<i> of ``category_profile``."""
    value = strict_int(field_at(line, value_index))
    aggs = []
    for i, t in enumerate(tokens):
        hit = F.col(line).contains(t)
        aggs += [
            F.count_if(hit).alias(f"n{i}"),
            F.min(F.when(hit, value)).alias(f"lo{i}"),
            F.max(F.when(hit, value)).alias(f"hi{i}"),
        ]
    return aggs


def category_profile(df: DataFrame, line: str, tokens: Sequence[str], value_index: int = 2) -> DataFrame:
    """(token, n, lowest, highest) over the lines containing each token.

    lowest and highest range over the value field of matching lines where
    that field passes the strict 32-bit integer rule.
    """
    one_row = df.agg(*profile_aggregates(line, tokens, value_index))
    rows = F.array(
        *[
            F.struct(
                F.lit(t).alias("token"),
                F.col(f"n{i}").alias("n"),
                F.col(f"lo{i}").alias("lowest"),
                F.col(f"hi{i}").alias("highest"),
            )
            for i, t in enumerate(tokens)
        ]
    )
    return one_row.select(F.inline(rows))
