"""Model fits over people heights: robust statistics, clustering, mixtures, classification."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statura.operators import fitting
from statura.sources.tables import read_table


def _heights(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    return read_table(spark, data_dir, "people", list(cols)).where(F.col("height").isNotNull())


def sigma_clipped_stats_by_gender(spark: SparkSession, data_dir: str, k: float = 3.0) -> DataFrame:
    """Per gender: mean and deviation after repeatedly dropping heights beyond k deviations."""
    out = fitting.sigma_clip(_heights(spark, data_dir, "gender", "height"), "gender", "height", k)
    return out.select("gender", "n", "mean", "stdev", "rounds", "removed")


def gaussian_mixture_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-component normal mixture of all heights in 50..250 cm, gender ignored."""
    return fitting.gaussian_mixture(_heights(spark, data_dir, "height"), "height", 50, 250)


def two_means_height_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two clusters of all heights by 1-D k-means from the lowest and highest height."""
    return fitting.two_means(_heights(spark, data_dir, "height"), "height")


def gender_posterior_by_height(spark: SparkSession, data_dir: str) -> DataFrame:
    """P(M) and P(F) for each height 100..250 from normal models fitted per gender."""
    fit_rows = _heights(spark, data_dir, "gender", "height")
    post = fitting.normal_posterior(spark, fit_rows, "gender", "height", "M", "F", 100, 250)
    return post.select("height", F.col("p_pos").alias("p_m"), F.col("p_neg").alias("p_f"))


GENDER_POSTERIOR_BY_HEIGHT_SQL = """
WITH f AS (SELECT * FROM people WHERE gender IN ('M', 'F') AND height BETWEEN 100 AND 250),
p AS (SELECT count(*) FILTER (WHERE gender = 'M') AS nm, count(*) FILTER (WHERE gender = 'F') AS nf,
             avg(height) FILTER (WHERE gender = 'M') AS mm, stddev_pop(height) FILTER (WHERE gender = 'M') AS sm,
             avg(height) FILTER (WHERE gender = 'F') AS mf, stddev_pop(height) FILTER (WHERE gender = 'F') AS sf FROM f),
d AS (SELECT CAST(range AS INTEGER) AS height,
             nm * exp(-0.5 * ((range - mm) / sm) ^ 2) / sm AS a, nf * exp(-0.5 * ((range - mf) / sf) ^ 2) / sf AS b
      FROM range(100, 251), p)
SELECT height, a / (a + b) AS p_m, b / (a + b) AS p_f FROM d
"""


def gender_from_height_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted gender and P(M) for every measurement with a height, monotone in height."""
    rows = _heights(spark, data_dir, "id", "gender", "height")
    scored = fitting.isotonic_classifier(rows, rows.select("id", "height"), "gender", "height", "M", "F", 100, 250)
    predicted = F.when(F.col("p_pos") >= 0.5, F.lit("M")).otherwise(F.lit("F"))
    return scored.select("id", "height", predicted.alias("predicted"), F.col("p_pos").alias("p_m"))
