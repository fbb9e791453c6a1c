"""Generic operators on small rows built here, checked against plain Python."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from statura.operators import ordering, records, summary, tokens
from statura.operators.generate import assign_random_category, sample_normal_by_key
from statura.sources.text import scan_text_lines, scan_whole_files, write_pairs_text, write_text_lines

# Made-up raw lines for the test.
LINES = ["1,M,180", "2,F,160", "3,M,200", "4,F,150", "5,FEMALE,165", "6,m,170", "7,M,201"]


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame([(l,) for l in LINES], "line string")


def test_parse_extract_cast_filter(spark, lines):
    kv = records.parse_key_value(lines)
    assert [(r.key, r.value) for r in kv.collect()] == [(l.split(",")[1], int(l.split(",")[2])) for l in LINES]
    assert [r.field for r in records.extract_field(lines, "line", 2).collect()] == [l.split(",")[2] for l in LINES]
    bad = spark.createDataFrame([("1,M,x",)], "line string")
    assert records.parse_key_value(bad, on_error="drop").count() == 0
    with pytest.raises(Exception):
        records.parse_key_value(bad).collect()
    assert records.filter_contains(lines, "line", "M").count() == 4
    assert records.filter_key_equals(kv, "key", "M").count() == 3
    assert records.cast_to_int(spark.createDataFrame([("+7",)], "s string"), "s").first().s == 7


def test_summaries(spark, lines):
    kv = records.parse_key_value(lines)
    assert summary.global_mean(kv, "value").first().n == 7
    assert summary.count_at_least(kv, "value", 200).first().n == 2
    stats = summary.summary_stats(records.filter_key_equals(kv, "key", "M"), "value").first()
    assert stats.n == 3 and stats.mean == pytest.approx(581 / 3)
    zeroed = summary.zero_below_threshold(kv, "value", 200)
    assert sorted(r.value for r in zeroed.collect()) == [0, 0, 0, 0, 0, 200, 201]
    prof = {r.token: (r.n, r.lowest, r.highest) for r in tokens.category_profile(lines, "line", ["M", "F", "Q"]).collect()}
    assert prof == {"M": (4, 165, 201), "F": (3, 150, 165), "Q": (0, None, None)}
    counts = {r.token: r.n for r in tokens.count_matching(lines, "line", ["M", "m"]).collect()}
    assert counts == {"M": 4, "m": 1}


def test_ordering(spark, lines):
    kv = records.parse_key_value(lines).withColumn("id", F.monotonically_increasing_id())
    desc = [r.value for r in ordering.sort_values(kv, "value", ascending=False, tie_break=["id"]).collect()]
    assert desc == sorted(desc, reverse=True)
    assert ordering.first_by_order(kv, "value").first().value == 150
    assert ordering.head_rows(kv, 2, [F.col("value")]).count() == 2


def test_value_before_crosses_ranges(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        # One key has nearly all rows and long stretches without a value.
        rows = [(None if i % 50 == 3 else 7 if i % 40 else i, i, i if i % 230 == 7 else None) for i in range(2000)]
        df = spark.createDataFrame(rows, "k int, at int, v int")
        got = {r["at"]: r["before"] for r in ordering.with_value_before(df, "k", [F.col("at")], "v").collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    last, expected = {}, {}
    for k, at, v in rows:
        expected[at] = last.get(k)
        last[k] = last.get(k) if v is None else v
    assert got == expected


def test_random_category_and_normal_draws(spark):
    ids = spark.range(1, 2001)
    cats = assign_random_category(ids, "id", ["M", "F"], seed=7)
    share = cats.where("category = 'M'").count() / 2000
    assert 0.45 < share < 0.55
    models = spark.createDataFrame([("M", 180.0, 10.0)], "gender string, mean double, sd double")
    drawn = sample_normal_by_key(cats, "id", "category", models, seed=7)
    assert drawn.where("category = 'F' AND draw IS NOT NULL").count() == 0
    m = drawn.where("category = 'M'").agg(F.avg("draw")).first()[0]
    assert abs(m - 180) < 1.5


def test_text_round_trips(spark, scratch_dir, lines):
    write_text_lines(lines, "line", f"{scratch_dir}/lines")
    back = sorted(r.line for r in scan_text_lines(spark, f"{scratch_dir}/lines").collect())
    assert back == sorted(LINES)
    kv = records.parse_key_value(lines)
    pairs = sorted(r.line for r in write_pairs_text(kv, "key", "value", f"{scratch_dir}/pairs").collect())
    assert pairs == sorted(f"({l.split(',')[1]},{l.split(',')[2]})" for l in LINES)
    whole = scan_whole_files(spark, f"{scratch_dir}/lines")
    assert sum(r.content.count("\n") for r in whole.collect()) == len(LINES)


def test_whole_file_scan_skips_empty_and_hidden_files(spark, scratch_dir):
    import os

    folder = f"{scratch_dir}/files"
    os.makedirs(folder)
    # Made-up upload files: one with a final newline, one without, an empty one and a hidden one.
    contents = {"a.csv": "1,M,180\n2,F,160\n", "b.csv": "3,M,200", "empty.csv": "", "_x.csv": "4,F,150\n"}
    for name, text in contents.items():
        with open(f"{folder}/{name}", "w") as fh:
            fh.write(text)
    got = {os.path.basename(r.path): r.content for r in scan_whole_files(spark, folder).collect()}
    assert got == {"a.csv": contents["a.csv"], "b.csv": contents["b.csv"]}
    lines = sorted(r.line for r in scan_text_lines(spark, folder).collect())
    assert lines == ["1,M,180", "2,F,160", "3,M,200"]


def test_profile_extremes_equal_first_by_order(spark, lines):
    prof = {r.token: r for r in tokens.category_profile(lines, "line", ["M", "F"]).collect()}
    for token in ("M", "F"):
        kv = records.parse_key_value(records.filter_contains(lines, "line", token), on_error="drop")
        assert prof[token].lowest == ordering.first_by_order(kv, "value").first().value
        assert prof[token].highest == ordering.first_by_order(kv, "value", ascending=False).first().value


def test_command_line_runner_writes_a_job_result(spark, small_dir, scratch_dir):
    from statura.__main__ import main

    main(["people_reports.sum_by_gender", small_dir, "--out", f"{scratch_dir}/sums"])
    assert spark.read.parquet(f"{scratch_dir}/sums").count() == spark.read.parquet(f"{small_dir}/people.parquet").select("gender").distinct().count()


def test_command_line_parameters_reach_the_job(spark, small_dir, scratch_dir):
    from statura.__main__ import main

    main(["people_reports.height_stats_overall", small_dir, "--param", "threshold=190", "--out", f"{scratch_dir}/o"])
    got = spark.read.parquet(f"{scratch_dir}/o").first().at_least
    people = spark.read.parquet(f"{small_dir}/people.parquet")
    assert got == people.where("height >= 190").count()
