"""Reproducible random draws derived from a row id.

``F.rand``/``F.randn`` depend on partitioning, so draws are taken from a hash
of ``"seed:tag:id"`` instead: the first eight hex digits of its MD5 give an
integer h, and ``u = (h + 0.5) / 2**32`` is uniform on (0, 1).  Two uniforms
give a standard normal by the Box-Muller transform.  The same id always gets
the same draw, on any cluster and any number of partitions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def unit_uniform(seed: int, tag: str, id_col: Column) -> Column:
    """Uniform draw in (0, 1) from md5('seed:tag:id')."""
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(tag), id_col.cast("string"))
    h = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    return (h + F.lit(0.5)) / F.lit(TWO_POW_32)


def standard_normal(seed: int, id_col: Column) -> Column:
    """Standard normal draw z = sqrt(-2 ln u_a) * cos(2 pi u_b)."""
    ua = unit_uniform(seed, "a", id_col)
    ub = unit_uniform(seed, "b", id_col)
    return F.sqrt(F.lit(-2.0) * F.log(ua)) * F.cos(F.lit(2.0 * math.pi) * ub)


def pick_index(seed: int, tag: str, id_col: Column, size: int) -> Column:
    """Uniform integer in [0, size) from the hashed uniform with the given tag."""
    return F.floor(unit_uniform(seed, tag, id_col) * F.lit(size)).cast("int")


def row_uniform(seed: int, cols: list[Column]) -> Column:
    """Uniform in [0, 1) from a 64-bit hash of the seed and whole row values.

    Identical rows get identical values, whatever the partitioning.
    """
    h = F.xxhash64(F.lit(seed).cast("bigint"), *cols)
    # Keep the low 53 bits so the quotient is exact in a double.
    return (F.pmod(h, F.lit(1 << 53))).cast("double") / F.lit(float(1 << 53))
