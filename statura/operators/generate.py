"""Reproducible synthetic populations and draws from a per-category normal model.

A model table holds one row per category with ``mean`` and ``sd``.  It is
joined to the rows, so Spark broadcasts it while it is small and nothing
limits the number of categories.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statura.functions.draws import pick_index, standard_normal


def assign_random_category(df: DataFrame, id_col: str, categories: Sequence[str], seed: int = 42, out: str = "category") -> DataFrame:
    """Add a category drawn uniformly from ``categories`` by hashing the id (tag 'k')."""
    idx = pick_index(seed, "k", F.col(id_col), len(categories))
    return df.withColumn(out, F.get(F.array(*[F.lit(c) for c in categories]), idx))


def sample_normal_by_key(
    df: DataFrame, id_col: str, key: str, params: DataFrame, seed: int = 42, out: str = "draw", params_key: str = "gender"
) -> DataFrame:
    """Add ``draw = mean + sd * z``, the model chosen by key and z hashed from the id; NULL for an unknown key."""
    model = params.select(F.col(params_key).alias("_key"), F.col("mean").alias("_mean"), F.col("sd").alias("_sd"))
    draw = F.col("_mean") + F.col("_sd") * standard_normal(seed, F.col(id_col))
    return df.join(model, df[key] == model["_key"], "left").withColumn(out, draw).drop("_key", "_mean", "_sd")


def generate_population(
    n: int, params: DataFrame, seed: int = 42, num_partitions: int | None = None, first: Sequence[str] = (), key: str = "gender"
) -> DataFrame:
    """(id, gender, height) for ids 1..n: a uniform category, then a truncated normal height.

    The category index is floor(u('k') * categories), counted from 0 over the
    names in ``first``, then the others by name; heights are cut toward zero.
    Output does not depend on partitioning, so any slice of ids can be
    regenerated on its own.
    """
    known = F.array(*[F.lit(name) for name in first]).cast("array<string>")
    place = F.array_position(known, F.col(key))
    order = Window.orderBy(F.when(place > 0, place).asc_nulls_last(), key)  # one row per category
    numbered = params.select((F.row_number().over(order) - 1).alias("_index"), F.col(key).alias("gender"), "mean", "sd")
    ids = params.sparkSession.range(1, n + 1, numPartitions=num_partitions)
    drawn = ids.withColumn("_index", pick_index(seed, "k", F.col("id"), params.count())).join(numbered, "_index")
    height = F.col("mean") + F.col("sd") * standard_normal(seed, F.col("id"))
    return drawn.select("id", "gender", height.cast("int").alias("height"))
