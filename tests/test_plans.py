"""Physical plans: one scan where one suffices, pruned reads, bounded top-k, JVM-only work."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from statura.plans import combined_reports, csv_files, feed_reports, line_reports, mean_states, model_checks, people_reports, people_tables
from statura.sources import split_write

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_means_report_scans_lines_once(spark, small_dir):
    job = line_reports.means_job(spark.read.parquet(f"{small_dir}/height_lines.parquet"))
    p = plan(job.report)
    assert p.count("FileScan parquet") == 1
    assert p.count("Exchange hashpartitioning") == 1


def test_token_reports_need_no_shuffle_of_lines(spark, small_dir):
    for df in (line_reports.gender_count_by_token(spark, small_dir), line_reports.extremes_job(spark.read.parquet(f"{small_dir}/height_lines.parquet")).report):
        p = plan(df)
        assert p.count("FileScan parquet") == 1
        assert "Exchange hashpartitioning" not in p


def test_scans_read_only_needed_columns(spark, small_dir):
    p = plan(people_reports.height_stats_by_gender(spark, small_dir))
    assert "ReadSchema: struct<gender:string,height:int>" in p
    assert "PushedFilters: [IsNotNull(height)]" in p


def test_top_k_is_bounded(spark, small_dir):
    from statura.operators.ordering import first_by_order

    assert "TakeOrderedAndProject" in plan(people_reports.tallest_people_top_k(spark, small_dir))
    people = spark.read.parquet(f"{small_dir}/people.parquet")
    assert "TakeOrderedAndProject" in plan(first_by_order(people, "height", tie_break=["id"]))
    p = plan(people_reports.tallest_by_gender_top_k(spark, small_dir))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_latest_per_key_uses_aggregation_not_window(spark, small_dir):
    people = spark.read.parquet(f"{small_dir}/people.parquet")
    p = plan(people_tables.latest_people(people))
    # A struct holding strings is not a fixed-width buffer, so Spark aggregates
    # it by sorting; it is still combined map-side before the shuffle.
    assert "Window" not in p and "partial_min" in p


@pytest.mark.parametrize("job", [people_reports.height_outlier_flags, people_reports.height_percentile_rank])
def test_people_are_not_shuffled_for_their_statistics(spark, mid_dir, job):
    key = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(key, "60k")  # below the size of people
    try:
        p = plan(job(spark, mid_dir))
    finally:
        spark.conf.unset(key)
    assert "BroadcastHashJoin" in p and "Exchange hashpartitioning" not in p


@pytest.mark.parametrize(
    "job",
    [
        people_reports.height_stats_by_gender,
        people_reports.height_percentile_rank,
        people_reports.exact_height_quantiles_by_gender,
        people_reports.height_outlier_flags,
        people_reports.duplicate_id_report,
        people_reports.approx_distinct_people,
        people_reports.stratified_sample_by_gender,
        line_reports.bad_line_report,
        line_reports.file_line_audit,
        line_reports.repeated_line_report,
        csv_files.quoted_csv_preview,
        mean_states.merge_mean_states,
        model_checks.synthetic_height_substitute,
        model_checks.population_fit_check,
        feed_reports.late_reading_counts,
    ],
)
def test_no_python_in_plans(spark, small_dir, job):
    p = plan(job(spark, small_dir))
    assert not any(node in p for node in PYTHON_NODES), job.__name__


@pytest.mark.parametrize("job", [csv_files.csv_file_summary, csv_files.csv_height_means_by_gender, csv_files.quoted_csv_preview])
def test_csv_files_are_parsed_once(spark, small_dir, job):
    # Two record patterns and one field pattern make one parse of a file.
    optimized = job(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert optimized.count("regexp_extract_all") == 3


def test_site_drift_scans_people_once(spark, small_dir):
    p = plan(people_reports.site_monthly_drift(spark, small_dir))
    assert p.count("FileScan parquet") == 1


def test_survey_heights_of_a_person_stay_in_rows_of_their_own(spark, small_dir):
    p = plan(combined_reports.station_bias_against_survey(spark, small_dir))
    assert "collect_set" not in p and "Window" in p


def test_rows_and_quarantine_are_written_without_a_sort(spark, scratch_dir):
    tagged = spark.range(10).selectExpr("id", "id % 3 = 0 AS ok")
    split_write.write_rows_and_quarantine(tagged, "ok", f"{scratch_dir}/split")
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    done = spark._jsparkSession.sharedState().statusStore().executionsList()
    plans = [p for i in range(done.size()) if f"{scratch_dir}/split" in (p := done.apply(i).physicalPlanDescription())]
    assert plans and not any("Sort" in p for p in plans)  # a sort holds all rows of a task in memory
    assert {r.kind: r.n for r in spark.read.parquet(f"{scratch_dir}/split").groupBy("kind").agg(F.count("*").alias("n")).collect()} == {"rows": 4, "quarantine": 6}
