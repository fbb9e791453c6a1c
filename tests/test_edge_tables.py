"""Jobs on data folders built here: every table empty, and a handful of awkward rows."""

from __future__ import annotations

import datetime as dt

import pytest

from statura.plans import csv_files, feed_reports, line_reports, mean_states, model_checks, models, people_reports, people_tables

TABLES = ["people", "height_lines", "height_files", "height_readings", "mean_states"]
SQL_MODULES = [people_reports, line_reports, mean_states, people_tables, model_checks, feed_reports, models]
OTHER_JOBS = [
    people_reports.approx_height_quantiles_by_gender,
    people_reports.approx_distinct_people,
    people_reports.stratified_sample_by_gender,
    models.sigma_clipped_stats_by_gender,
    models.gaussian_mixture_fit,
    models.two_means_height_split,
    models.gender_from_height_classifier,
    csv_files.quoted_csv_preview,
    csv_files.quoted_csv_load,
    csv_files.csv_file_summary,
    csv_files.csv_height_means_by_gender,
]
T = dt.datetime(2026, 3, 1, 12, 0, 0)


def _sql_jobs():
    for mod in SQL_MODULES:
        for name in sorted(dir(mod)):
            if name.endswith("_SQL") and not name.startswith("_") and hasattr(mod, name[:-4].lower()):
                yield getattr(mod, name[:-4].lower()), getattr(mod, name)


def _write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")


@pytest.fixture(scope="module")
def empty_dir(spark, small_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in TABLES:
        spark.read.parquet(f"{small_dir}/{name}.parquet").limit(0).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    spark.read.parquet(f"{small_dir}/group_params.parquet").write.parquet(f"{folder}/group_params.parquet")
    return folder


@pytest.fixture(scope="module")
def tiny_dir(spark, small_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tiny"))
    schema = lambda name: spark.read.parquet(f"{small_dir}/{name}.parquet").schema
    # Made-up rows: single-row groups (zero deviation), NULLs, repeats, an outlier.
    _write(spark, folder, "people", [
        (1, "M", 180, "site-01", T), (1, "M", 180, "site-01", T), (2, "F", None, None, None),
        (3, None, 170, "site-02", T), (4, "U", 0, "site-02", None), (5, "M", 1800, None, T),
    ], schema("people"))
    _write(spark, folder, "height_lines", [
        ("a.csv", 1, "1,M,180"), ("a.csv", 2, ""), ("a.csv", 3, "id,gender,height"), ("b.csv", 1, "2,M,180"),
        ("b.csv", 2, "x,F,+150\r"), ("b.csv", 3, "3,F,150,"), ("c.csv", 9, "4,,2147483647"),
    ], schema("height_lines"))
    _write(spark, folder, "height_files", [("u/x.csv", '1,M,180,"a,b"\n2,F,,\n'), ("u/_p.csv", "3,M,170,n\n"), ("u/e.csv", "")], schema("height_files"))
    _write(spark, folder, "height_readings", [
        (1, 1, "st-001", "M", 185, T, T + dt.timedelta(seconds=5)), (1, 1, "st-001", "M", 185, T, T + dt.timedelta(hours=5)),
        (2, 9, None, None, None, T, T - dt.timedelta(seconds=3)),
    ], schema("height_readings"))
    _write(spark, folder, "mean_states", [(1, "M", 360, 2, T), (1, "M", 540, 3, T + dt.timedelta(days=1)), (2, None, 0, 0, T)], schema("mean_states"))
    spark.read.parquet(f"{small_dir}/group_params.parquet").write.parquet(f"{folder}/group_params.parquet")
    return folder


@pytest.mark.parametrize("which", ["empty_dir", "tiny_dir"])
def test_other_jobs_run_on_edge_tables(spark, request, which):
    folder = request.getfixturevalue(which)
    for job in OTHER_JOBS:
        job(spark, folder).collect()
