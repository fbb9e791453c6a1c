"""Jobs over delivered partial mean states (``mean_states``).

A state (total, n) is the sum and count of heights of one measuring batch
and gender.  States merge by adding both parts, in any order or split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statura.operators import summary
from statura.operators.latest import Order
from statura.operators.upsert import upsert_first
from statura.sources.tables import read_table
from statura.sources.workdir import fresh_dir


def merge_mean_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """All delivered states merged per gender: total, n and mean (NULL when n is 0)."""
    states = read_table(spark, data_dir, "mean_states", ["gender", "total", "n"])
    return summary.merge_mean_states(states, ["gender"])


MERGE_MEAN_STATES_SQL = """
SELECT gender, CAST(sum(total) AS BIGINT) AS total, CAST(sum(n) AS BIGINT) AS n,
       CASE WHEN sum(n) = 0 THEN NULL ELSE sum(total) / sum(n) END AS mean
FROM mean_states GROUP BY gender
"""


def mean_state_upsert(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Upsert deliveries into a state table keyed by (batch_id, gender), latest delivery winning,
    then merge the kept states per gender: batches, total, n and mean.
    """
    deliveries = read_table(spark, data_dir, "mean_states", ["batch_id", "gender", "total", "n", "delivered_at"])
    table = state_dir or fresh_dir(spark, "mean-state-table")
    current = upsert_first(
        table, deliveries, ["batch_id", "gender"], [Order("delivered_at", descending=True)], ["total", "n", "delivered_at"]
    )
    merged = current.groupBy("gender").agg(
        F.count(F.lit(1)).alias("batches"), F.sum("total").cast("bigint").alias("total"), F.sum("n").cast("bigint").alias("n")
    )
    return merged.select("gender", "batches", "total", "n", F.try_divide(F.col("total").cast("double"), F.col("n")).alias("mean"))


MEAN_STATE_UPSERT_SQL = """
WITH k AS (SELECT batch_id, gender, total, n,
                  row_number() OVER (PARTITION BY batch_id, gender ORDER BY delivered_at DESC) AS rn FROM mean_states)
SELECT gender, count(*) AS batches, CAST(sum(total) AS BIGINT) AS total, CAST(sum(n) AS BIGINT) AS n,
       CASE WHEN sum(n) = 0 THEN NULL ELSE sum(total) / sum(n) END AS mean
FROM k WHERE rn = 1 GROUP BY gender
"""
