"""Writers: round trips, global order, folder layout and the population generator."""

from __future__ import annotations

import math
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from statura.operators.generate import generate_population
from statura.plans import csv_files


def test_generator_is_partition_independent_and_fits_model(spark):
    models = spark.createDataFrame([("F", 160.0, 10.0), ("M", 180.0, 10.0)], "gender string, mean double, sd double")
    a = generate_population(10_000, models, seed=42, num_partitions=1, first=["M", "F"])
    b = generate_population(10_000, models, seed=42, num_partitions=7, first=["M", "F"])
    assert a.exceptAll(b).count() == 0
    stats = {r.gender: r for r in a.groupBy("gender").agg(F.count("*").alias("n"), F.avg("height").alias("m"), F.stddev_pop("height").alias("s")).collect()}
    assert abs(stats["M"].n - 5000) <= 250 and abs(stats["F"].n - 5000) <= 250
    assert abs(stats["M"].m - 179.5) <= 0.7 and abs(stats["F"].m - 159.5) <= 0.7
    assert abs(stats["M"].s - 10) <= 0.5 and abs(stats["F"].s - 10) <= 0.5
    tall = a.where("height >= 200").count()
    assert abs(tall - 114) <= 53
    assert a.agg(F.min("id"), F.max("id"), F.count_distinct("id")).first() == (1, 10_000, 10_000)


def test_any_number_of_models(spark):
    models = spark.range(12_000).selectExpr("CAST(id AS STRING) AS gender", "CAST(id AS DOUBLE) AS mean", "0D AS sd")
    people = generate_population(5_000, models)
    assert people.count() == 5_000
    assert people.where("CAST(gender AS INT) != height").count() == 0


def test_csv_preview_takes_first_files(spark, odd_dir):
    rows = csv_files.quoted_csv_preview(spark, odd_dir).collect()
    assert len(rows) == 5
    assert [(r.path, r.record_no) for r in rows] == sorted((r.path, r.record_no) for r in rows)
    assert all(not r.path.rsplit("/", 1)[-1].startswith("_") for r in rows)


def test_csv_summary_has_a_row_per_file(spark, odd_dir):
    summary = csv_files.csv_file_summary(spark, odd_dir)
    files = csv_files.visible_files(spark.read.parquet(f"{odd_dir}/height_files.parquet"))
    assert summary.select("path").distinct().count() == files.count()
    bad = summary.where((F.col("n") > 0) & (F.abs(F.col("mean")) > 10_000)).count()
    assert bad == 0 and not any(math.isnan(r.mean) for r in summary.where("mean IS NOT NULL").collect())
