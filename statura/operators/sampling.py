"""Reproducible Bernoulli sampling that depends only on a seed and row values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statura.functions.draws import row_uniform


def bernoulli_sample(df: DataFrame, fraction: float, seed: int = 42, columns: Sequence[str] | None = None) -> DataFrame:
    """Keep each row with probability ``fraction``, decided by a hash of its values.

    The same fraction applies within every group, so the sample is
    stratified by any column; identical rows decide alike, and reruns return
    the same rows for any partitioning.  No shuffle is involved.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    cols = [F.col(c) for c in (columns or df.columns)]
    return df.where(row_uniform(seed, cols) < F.lit(fraction))
