"""Algebraic laws the jobs must satisfy, checked on the clean and the odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from statura.plans import line_reports, people_reports


@pytest.fixture(params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_file_states_add_up_to_the_means_report(spark, data_dir, scratch_dir):
    states = line_reports.file_mean_states(spark, data_dir).groupBy("gender").agg(F.sum("total").alias("t"), F.sum("n").alias("n"))
    report = line_reports.height_means_report(spark, data_dir, out_dir=scratch_dir).where("section = 'by_gender'")
    got = {r.gender: (r.t, r.n) for r in states.collect()}
    assert got == {r.gender: (r.total, r.n) for r in report.collect()}


def test_histogram_counts_every_height(spark, data_dir):
    hist = people_reports.height_histogram_by_gender(spark, data_dir, width=5)
    people = spark.read.parquet(f"{data_dir}/people.parquet")
    assert hist.agg(F.sum("n")).first()[0] == people.where("height IS NOT NULL").count()
    assert hist.where(F.col("bin") % 5 != 0).count() == 0


def test_value_counts_cover_the_table(spark, data_dir):
    counts = people_reports.gender_value_counts(spark, data_dir).agg(F.sum("rows"), F.sum("with_height")).first()
    people = spark.read.parquet(f"{data_dir}/people.parquet")
    assert counts[0] == people.count() and counts[1] == people.where("height IS NOT NULL").count()


def test_file_audit_identities(spark, data_dir):
    audit = line_reports.file_line_audit(spark, data_dir)
    assert audit.where("valid + invalid != lines OR blank > invalid").count() == 0
    assert audit.agg(F.sum("lines")).first()[0] == spark.read.parquet(f"{data_dir}/height_lines.parquet").count()


def test_tall_pairs_counts(spark, data_dir, scratch_dir):
    lines = line_reports.tall_pairs_text_export(spark, data_dir, out_dir=f"{scratch_dir}/tall")
    report = {r.section: r.n for r in line_reports.height_means_report(spark, data_dir, out_dir=f"{scratch_dir}/m").collect() if r.gender is None or r.section == "stats_M"}
    assert lines.count() == report["all"]
    assert lines.where(~F.col("line").endswith(",0)")).count() == report["at_least_200"]


def test_token_counts_are_monotone(spark, data_dir):
    got = {r.token: r.n for r in line_reports.gender_count_by_token(spark, data_dir).collect()}
    assert got["M"] >= got["FEMALE"] and got["F"] >= got["FEMALE"]
