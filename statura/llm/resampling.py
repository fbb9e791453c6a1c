"""Drawing the documents that look most like a target set of texts.

Runs of one to three words are hashed into buckets.  How much more frequent a
bucket is in the target than in the documents is its gain, and a document's
weight is the sum of its gains.  Weights with Gumbel noise, hashed from the
document id, are scores; the highest ones form a random draw in proportion to
the exponentials of the weights, the same for any partitioning.

The lowest drawn score is found exactly by weighted medians of medians: each
partition gives the median of its remaining keys, the weighted median of
these splits all keys, and the side without the cutoff, at least a quarter of
them, is discarded.  Only the drawn documents are sorted.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statura.llm.words import words
from statura.operators.ordering import with_global_position
from statura.sources.tables import read_table
from statura.sources.workdir import fresh_dir, staged

LAST = (1 << 63) - 1
KEY = ["loss", "order", "row"]  # ascending: the highest score first, then the smallest id, then one of equal rows


def feature_buckets(tokens: list[bytes], buckets: int) -> np.ndarray:
    """Bucket of every run of one to three consecutive words, repeats included."""
    following = [b" " + token for token in tokens[1:]]
    singles = list(map(crc32, tokens))
    pairs = list(map(crc32, following, singles))  # goes on from the checksum of the word before
    return np.fromiter(chain(singles, pairs, map(crc32, following[1:], pairs)), np.int64) % buckets


def bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """Number of features in each bucket over all rows of a table with one text column."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.iloc[:, 0]:
                total += np.bincount(feature_buckets(words(text), buckets), minlength=buckets)
        yield pd.DataFrame({"bucket": np.arange(buckets), "n": total})

    found = texts.mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(buckets, np.int64)
    for bucket, n in found.collect():  # one row per bucket
        counts[bucket] = n
    return counts


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares in the target and in the source."""
    s_all, t_all = int(source.sum()) + len(source), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all))) for s, t in zip(source.tolist(), target.tolist())], np.int64)


def noise(key: str, seed: int) -> int:
    """Thousandths of a standard Gumbel draw hashed from a key."""
    h = int(hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))


def middle(keys: np.ndarray) -> list[int] | None:
    """The median row of a table of keys."""
    order = np.lexsort(keys.T[::-1])
    return keys[order[(len(keys) - 1) // 2]].tolist() if len(keys) else None


def medians(keys: DataFrame, pivot: tuple[int, ...] | None) -> dict[bool, list[tuple[int, tuple[int, ...]]]]:
    """Number and median of each partition's keys, apart for those before (True) and those after the pivot."""

    def of_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.concat(batches, ignore_index=True) if (batches := list(batches)) else pd.DataFrame(columns=["before", *KEY])
        for side, rows in held.groupby("before"):
            yield pd.DataFrame([(side, len(rows), middle(rows[KEY].to_numpy(np.int64)))], columns=["before", "n", "median"])

    rows = keys.select(F.lit(True) if pivot is None else comes_before(pivot), *KEY).toDF("before", *KEY)
    if pivot is not None:
        rows = rows.where(~F.struct(*KEY).eqNullSafe(key_literal(pivot)))
    found: dict[bool, list] = {True: [], False: []}
    for before, n, median in rows.mapInPandas(of_partition, "before boolean, n long, median array<long>").collect():  # two rows per partition at most
        found[before].append((n, tuple(median)))
    return found


def key_literal(key: tuple[int, ...]) -> Column:
    return F.struct(*(F.lit(x).cast("long").alias(name) for name, x in zip(KEY, key)))


def comes_before(key: tuple[int, ...]) -> Column:
    return F.struct(*KEY) < key_literal(key)


def cutoff(keys: DataFrame, k: int) -> tuple[int, ...]:
    """The ``k``-th key (from 1) of a written table of distinct keys."""
    sides, pivot, side, stored = medians(keys, None), None, True, None
    while True:
        remaining = sum(n for n, _ in sides[side])
        stored = stored or remaining
        if pivot is not None:
            keys = keys.where((F.col("loss") <= pivot[0]) & comes_before(pivot) if side else (F.col("loss") >= pivot[0]) & (F.struct(*KEY) > key_literal(pivot)))
        if remaining * 8 <= stored:  # later rounds read what is left only
            keys, stored = staged(keys, "remaining-keys"), remaining
        passed = 0
        for n, pivot in sorted(sides[side], key=lambda m: m[1]):
            passed += n
            if passed * 2 >= remaining:
                break
        sides = medians(keys, pivot)
        before = sum(n for n, _ in sides[True])
        if k == before + 1:
            return pivot
        side = k <= before
        k -= 0 if side else before + 1


def resampled(
    docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42, buckets: int = 10_000, id_col: str = "doc_id", text_col: str = "text", target_col: str = "text"
) -> DataFrame:
    """One row per document: id, n_features, weight, score, rank (null where it was not drawn).

    ``percent`` of the documents with at least ``min_words`` words are drawn,
    rounded down.  Ids are 64-bit integers; ties go to the smaller id, null
    ids come last, and repeated rows are documents of their own.  Null and
    empty texts have no features and weight 0.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    gain = gains(bucket_counts(texts.select("text"), buckets), bucket_counts(target.select(target_col), buckets))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for key, text in zip(batch["key"], batch["text"]):
                tokens = words(text)
                features = feature_buckets(tokens, buckets)
                weight = int(gain[features].sum())
                found.append((len(features), weight, weight + noise(key, seed), len(tokens) >= min_words))
            yield pd.DataFrame(found, columns=["n_features", "weight", "score", "long_enough"]).assign(id=batch["id"].astype("Int64"))

    rows = texts.select("id", F.coalesce(F.col("id").cast("string"), F.lit("")).alias("key"), "text")
    scored = rows.mapInPandas(score, "id long, n_features long, weight long, score long, long_enough boolean")
    order = {"loss": -F.col("score"), "order": F.coalesce("id", F.lit(LAST)), "row": F.monotonically_increasing_id()}
    scored = staged(scored.withColumns(order), "scores")
    candidates = scored.where("long_enough")
    k = candidates.count() * percent // 100
    columns = ["id", "n_features", "weight", "score"]
    if not k:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    last = cutoff(candidates.select(*KEY), k)
    drawn = F.col("long_enough") & (F.struct(*KEY) <= key_literal(last))
    winners = with_global_position(scored.where(drawn), [F.col(c) for c in KEY], fresh_dir(docs.sparkSession, "winners"))
    return winners.select(*columns, "rank").unionByName(scored.where(~drawn).select(*columns, F.lit(None).cast("long").alias("rank")))


def document_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score of every document against the benchmark's texts, with the rank of those drawn."""
    return resampled(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")).withColumnRenamed("id", "doc_id")
