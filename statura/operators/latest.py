"""Pick one row per key by an ordering, and merge updates into a keyed table.

The winner of each key is found with ``min`` over a struct whose fields
encode the ordering, a plain aggregation: Spark combines partial minima on
every partition before the shuffle, so a key with millions of rows never
gathers them in one place (unlike a window partitioned by the key).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, IntegralType, TimestampNTZType, TimestampType


@dataclass(frozen=True)
class Order:
    """One ordering term: the winner is the row that comes first."""

    column: str
    descending: bool = False
    nulls_last: bool = True


def _key_fields(df: DataFrame, term: Order, i: int) -> list[Column]:
    c = F.col(term.column)
    dtype = df.schema[term.column].dataType
    if term.descending:
        # Reverse the order exactly: bitwise NOT for integers and times (never
        # overflows, unlike negating the smallest value), negation otherwise.
        if isinstance(dtype, (TimestampType, TimestampNTZType)):
            base = F.bitwise_not(F.unix_micros(c.cast("timestamp")))
        elif isinstance(dtype, IntegralType):
            base = F.bitwise_not(c.cast("bigint"))
        elif isinstance(dtype, FractionalType):
            base = -c
        else:
            raise TypeError(f"descending order needs a numeric or time column, not {dtype} ({term.column})")
    else:
        base = c
    # min() puts NULL first within a struct field; a leading flag moves it last.
    null_flag = c.isNull() if term.nulls_last else c.isNotNull()
    return [null_flag.alias(f"_o{i}n"), base.alias(f"_o{i}")]


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Order], columns: Sequence[str]) -> DataFrame:
    """One row per key: the first row in ``order``; returns keys + ``columns``."""
    fields = [f for i, t in enumerate(order) for f in _key_fields(df, t, i)]
    payload = [F.col(c).alias(f"_p_{c}") for c in columns]
    best = df.groupBy(*keys).agg(F.min(F.struct(*fields, *payload)).alias("_best"))
    return best.select(*keys, *[F.col(f"_best._p_{c}").alias(c) for c in columns])
