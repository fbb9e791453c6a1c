"""Near-duplicate embeddings: all pairs of equal label with a high cosine.

Vectors that may be that close are brought together by random hyperplanes:
in each of several tables, vectors with the same signs share a bucket.  The
number of tables is set so that a pair at the very threshold is missed with
the given small probability, and closer pairs far more rarely.

In a bucket, each vector has a binary code, the signs after a random rotation,
and a stored correction factor.  Together they give an unbiased estimate of
the cosine with a confidence bound; only pairs whose bound reaches the
threshold are computed exactly, in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statura.llm.components import connected_components, settle
from statura.sources.tables import read_table
from statura.sources.workdir import staged

MISSED = 0.001  # probability of missing a pair exactly at the threshold
BUCKET_ROWS = 512  # intended size of a bucket
PART_ROWS = 2048  # larger buckets are cut into parts, and each pair of parts meets in a group of its own
CONFIDENCE = 4.0  # standard deviations of the estimate
ROUNDING = 1e-5  # of estimates, which are in single precision
STRIP = 256


@lru_cache(maxsize=4)
def rotation(dimensions: int, seed: int) -> np.ndarray:
    q, r = np.linalg.qr(np.random.default_rng(seed).normal(size=(dimensions, dimensions)))
    return q * np.sign(np.diag(r))


def plan_tables(largest_label: int, threshold: float) -> tuple[int, int]:
    """Bits of a bucket key and number of tables."""
    bits = max(4, math.ceil(math.log2(max(1, largest_label) / BUCKET_ROWS)))
    same = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, math.ceil(math.log(MISSED) / math.log(1 - same))


def encoder(bits: int, tables: int):
    """Adds code, correction factor and bucket keys to vectors."""

    def encode(vectors: np.ndarray) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        turned = unit @ rotation(unit.shape[1], 0)
        codes = [row.tobytes() for row in np.packbits(turned > 0, axis=1)]
        factors = np.abs(turned).sum(axis=1) / math.sqrt(unit.shape[1])
        planes = np.random.default_rng(1).normal(size=(tables * bits, unit.shape[1]))
        signs = (unit @ planes.T > 0).reshape(len(unit), tables, bits)
        return codes, factors, signs @ (1 << np.arange(bits))

    def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, rows in batch.groupby(batch["vector"].map(len)):
                codes, factors, keys = encode(np.stack(rows["vector"]).astype(np.float64))
                yield rows.assign(code=codes, factor=factors, keys=list(keys))

    return of_batches


def linker(threshold: float):
    """Links within one group of a bucket: per vector the weight of its partners and the first of its component."""

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        vectors = np.stack(rows["vector"]).astype(np.float64)
        n, d = vectors.shape
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        turned = (unit @ rotation(d, 0)).astype(np.float32)
        signs = np.unpackbits(np.frombuffer(b"".join(rows["code"]), np.uint8).reshape(n, -1), axis=1, count=d) * np.float32(2) - 1
        factor = rows["factor"].to_numpy()
        signs /= (factor * math.sqrt(d)).astype(np.float32)[:, None]
        margin = CONFIDENCE * np.sqrt(np.maximum(0, 1 - factor**2) / factor**2 / max(1, d - 1)) + ROUNDING
        keys, own, table = np.stack(rows["keys"]), rows["own"].to_numpy(), rows["table"].iloc[0]
        across = own.min() != own.max()
        copies, ids = rows["copies"].to_numpy(), rows["id"].to_numpy()
        partners, root = np.zeros(n, dtype=np.int64), np.arange(n)
        for start in range(0, n, STRIP):
            strip = slice(start, start + STRIP)
            # Each side's code estimates the cosine; a pair is checked when either bound allows it, so both see the same links.
            likely = signs[strip] @ turned.T >= (threshold - margin[strip, None]).astype(np.float32)
            likely |= turned[strip] @ signs.T >= (threshold - margin).astype(np.float32)
            likely &= np.arange(n)[strip, None] != np.arange(n)
            if across:  # pairs within a part are found in its own group
                likely &= own[strip, None] != own
            for earlier in range(table):  # each pair counts in the first table that brings it together
                likely &= keys[strip, earlier, None] != keys[:, earlier]
            columns = np.flatnonzero(likely.any(axis=0))
            close = likely[:, columns] & (unit[strip] @ unit[columns].T >= threshold)
            partners[strip] += close @ copies[columns]
            x, y = np.nonzero(close)
            settle(root, x + start, columns[y])
        linked = partners > 0
        return pd.DataFrame({"id": ids[linked], "links": partners[linked], "root": ids[root[linked]]})

    return link


def linked_vectors(
    vectors: DataFrame, threshold: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """One row per vector: id, n_links (other vectors linked directly), component_id (smallest id reachable).

    Vectors are linked when their labels are equal and their cosine is at
    least ``threshold``.  Null labels, and vectors that are null, empty, zero
    or hold null or non-finite components, link with nothing; vectors of
    different lengths do not link.  Repeated rows are linked copies.
    """
    held = "array<float>" if dict(vectors.dtypes)[vector_col] == "array<float>" else "array<double>"
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast(held).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    distinct = rows.where(usable).groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    distinct = staged(distinct, "distinct")
    largest = distinct.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    bits, tables = plan_tables(largest, threshold)

    schema = ", ".join(f"{name} {kind}" for name, kind in distinct.dtypes)
    coded = staged(distinct.mapInPandas(encoder(bits, tables), f"{schema}, code binary, factor double, keys array<int>"), "codes")
    filed = coded.select("*", F.posexplode("keys").alias("table", "key"))
    bucket = ["label", "table", "key"]
    large = coded.select("label", F.posexplode("keys").alias("table", "key")).groupBy(bucket).count().where(F.col("count") > PART_ROWS)
    large = staged(large.select(*bucket, F.ceil(F.col("count") * 2 / PART_ROWS).cast("int").alias("parts")), "large-buckets")
    filed = filed.join(large, bucket, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    filed = filed.withColumn("own", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    filed = filed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    filed = filed.withColumn("part", F.least("own", "other") * F.col("parts") + F.greatest("own", "other"))
    groups = filed.groupBy(*bucket, "part", F.size("vector").alias("size"))
    found = staged(groups.applyInPandas(linker(threshold), f"id {dict(rows.dtypes)['id']}, links long, root {dict(rows.dtypes)['id']}"), "links")

    components = connected_components(found, "id", "root")
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    known = distinct.join(counts, "id", "left").join(components, "id", "left")
    known = known.select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component_id", "id").alias("component_id"))
    placed = rows.where(usable).join(staged(known, "known"), ["label", "vector"]).select("id", F.col("links").alias("n_links"), "component_id")
    return placed.union(rows.where(~usable).select("id", F.lit(0).cast("long"), "id"))


def embedding_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and component of every embedding; the one with the component's smallest id is kept."""
    found = linked_vectors(read_table(spark, data_dir, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
