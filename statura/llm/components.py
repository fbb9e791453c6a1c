"""Connected components of a graph held as a table of links.

Randomised contraction: in each round every node takes over the neighbour (or
itself) that comes first in a random order, links are redrawn between the
nodes taken over, and links within one node vanish.  The graph shrinks by a
constant factor a round whatever its shape, and a node with a third of all
links costs no more than partial sums and splittable joins.
"""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statura.sources.workdir import staged


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Columns ``id`` and ``component_id`` (smallest id reachable) for every linked node.

    ``links`` holds pairs of 64-bit ids in any direction, repeats allowed;
    rows with a null or with equal ids link nothing.  No links give no rows.
    """
    links = staged(links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a != b"), "links")
    order, steps = random.Random(17), []
    while not links.isEmpty():
        mask = F.lit(order.getrandbits(63))
        both = links.union(links.select("b", "a"))
        first = F.least(F.col("a").bitwiseXOR(mask), F.min(F.col("b").bitwiseXOR(mask)))
        step = staged(both.groupBy("a").agg(first.bitwiseXOR(mask).alias("to")), "contraction")
        steps.append(step)
        moved = links.join(step, "a").select("b", F.col("to").alias("x"))
        moved = moved.join(step.withColumnRenamed("a", "b"), "b").where("x != to")
        links = staged(moved.select(F.least("x", "to").alias("a"), F.greatest("x", "to").alias("b")).distinct(), "links")
    if not steps:
        return links.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
    label = steps.pop()
    while steps:
        later = label.select(F.col("a").alias("to"), F.col("to").alias("last"))
        label = staged(steps.pop().join(later, "to", "left").select("a", F.coalesce("last", "to").alias("to")), "labels")
    smallest = staged(label.groupBy("to").agg(F.min(F.least("a", "to")).alias("component_id")), "smallest")
    return label.join(smallest, "to").select(F.col("a").alias("id"), "component_id")


def settle(root: np.ndarray, x: np.ndarray, y: np.ndarray) -> None:
    """Join the groups of linked rows; ``root`` holds the first row of each row's group."""
    while True:
        x, y = root[x], root[y]
        apart = x != y
        if not apart.any():
            return
        x, y = x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(root, up := root[root]):
            root[:] = up
