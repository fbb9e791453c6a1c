"""Jobs that compare people data with the population model (``group_params``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statura.operators.generate import sample_normal_by_key
from statura.sources.tables import read_table


def synthetic_height_substitute(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Every people row with a reproducible synthetic height drawn from its gender's model.

    Draws hash the id, so rows of one person get the same draw; a gender
    without a model gets NULL.
    """
    people = read_table(spark, data_dir, "people", ["id", "gender"])
    drawn = sample_normal_by_key(people, "id", "gender", read_table(spark, data_dir, "group_params"), seed)
    return drawn.select("id", "gender", "draw", F.col("draw").cast("int").alias("synthetic"))


SYNTHETIC_HEIGHT_SUBSTITUTE_SQL = """
WITH d AS (SELECT id, gender,
    (CAST('0x' || substr(md5('42:a:' || id), 1, 8) AS BIGINT) + 0.5::DOUBLE) / 4294967296 AS ua,
    (CAST('0x' || substr(md5('42:b:' || id), 1, 8) AS BIGINT) + 0.5::DOUBLE) / 4294967296 AS ub FROM people)
SELECT d.id, d.gender, p.mean + p.sd * sqrt(-2 * ln(ua)) * cos(2 * pi() * ub) AS draw,
       CAST(trunc(p.mean + p.sd * sqrt(-2 * ln(ua)) * cos(2 * pi() * ub)) AS INTEGER) AS synthetic
FROM d LEFT JOIN group_params p ON d.gender = p.gender
"""


def population_fit_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed share, mean and deviation per model gender, with pass flags at five standard errors.

    People rows are scanned once and reduced to one row per gender before the
    join with the model; the total N, over the model's genders, is a window
    over that result.
    """
    params = read_table(spark, data_dir, "group_params", ["gender", "mean", "sd", "share"])
    people = read_table(spark, data_dir, "people", ["gender", "height"]).where(F.col("height").isNotNull())
    stats = people.groupBy("gender").agg(
        F.count(F.lit(1)).alias("n"), F.sum("height").alias("_total"), F.stddev_pop("height").alias("stdev")
    )
    j = params.withColumnRenamed("mean", "_pm").withColumnRenamed("sd", "_psd").withColumnRenamed("share", "_ps").join(
        stats, "gender", "left"
    )
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    # One row per model gender, so this window is small by construction.
    total = F.sum(n).over(Window.partitionBy())
    j = j.withColumn("_N", total)
    # try_divide throughout: n and N are 0 when no measurement matches the model.
    share = F.try_divide(n.cast("double"), F.col("_N"))
    mean = F.try_divide(F.col("_total").cast("double"), n)
    has = n > 0
    share_se = F.sqrt(F.try_divide(F.col("_ps") * (F.lit(1.0) - F.col("_ps")), F.col("_N").cast("double")))
    share_ok = has & (F.abs(share - F.col("_ps")) <= F.lit(5.0) * share_se)
    mean_ok = has & (F.abs(mean - (F.col("_pm") - F.lit(0.5))) <= F.lit(5.0) * F.try_divide(F.col("_psd"), F.sqrt(n)))
    sd_ok = has & (F.abs(F.col("stdev") - F.col("_psd")) <= F.lit(5.0) * F.try_divide(F.col("_psd"), F.sqrt(F.lit(2.0) * n)))
    return j.select(
        "gender",
        n.alias("n"),
        share.alias("share"),
        mean.alias("mean"),
        "stdev",
        (F.col("_pm") - F.lit(0.5)).alias("expected_mean"),
        F.col("_psd").alias("expected_sd"),
        F.coalesce(share_ok, F.lit(False)).alias("share_ok"),
        F.coalesce(mean_ok, F.lit(False)).alias("mean_ok"),
        F.coalesce(sd_ok, F.lit(False)).alias("sd_ok"),
    )


POPULATION_FIT_CHECK_SQL = """
WITH s AS (SELECT gender, count(*) AS n, avg(height) AS mean, stddev_pop(height) AS stdev
           FROM people WHERE height IS NOT NULL AND gender IN (SELECT gender FROM group_params) GROUP BY gender),
t AS (SELECT sum(n) AS total FROM s)
SELECT p.gender, coalesce(s.n, 0) AS n, coalesce(s.n, 0) / t.total AS share, s.mean, s.stdev,
       p.mean - 0.5 AS expected_mean, p.sd AS expected_sd,
       coalesce(s.n > 0 AND abs(coalesce(s.n, 0) / t.total - p.share) <= 5 * sqrt(p.share * (1 - p.share) / t.total), false) AS share_ok,
       coalesce(s.n > 0 AND abs(s.mean - (p.mean - 0.5)) <= 5 * p.sd / sqrt(s.n), false) AS mean_ok,
       coalesce(s.n > 0 AND abs(s.stdev - p.sd) <= 5 * p.sd / sqrt(2 * s.n), false) AS sd_ok
FROM group_params p LEFT JOIN s USING (gender), t
"""
