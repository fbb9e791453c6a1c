"""Strict line parsing: awkward lines, rule order and 64-bit totals."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from statura.functions.fields import failure_reason, field_count, line_key, line_value, strict_int
from statura.operators import summary
from statura.plans.line_reports import load_lines, means_job, parse_lines

# Deliberately malformed lines, made up for the test: line, key, value (None = invalid).
AWKWARD = [
    ("1,M,180,extra", "M", 180),
    ("2,F,+160", "F", 160),
    ("3,F,-5", "F", -5),
    ("4,m,007", "m", 7),
    ("5,FEMALE,165", "FEMALE", 165),
    ("6,,170", "", 170),
    ("7,M, 180", "M", None),
    ("8,M,180.5", "M", None),
    ("9,M,", "M", None),
    ("10,M", "M", None),
    ("11,M,2147483648", "M", None),
    ("id,gender,height", "gender", None),
    ("12,M,１８０", "M", None),
    ("13,M,180\r", "M", None),
    ("", None, None),
    ("14;M;180", None, None),
    ("15,M,-2147483648", "M", -2147483648),
]


def test_a_final_carriage_return_is_part_of_the_last_field(spark):
    lines = spark.createDataFrame([("1,M,\r",), ("a,,\r",), ("1,M\r,205",), ("1,M,",)], "line string")
    assert [r[0] for r in lines.select(failure_reason("line")).collect()] == ["bad_height", "bad_id", None, "few_fields"]


def test_awkward_lines(spark):
    df = spark.createDataFrame([(l,) for l, _, _ in AWKWARD], "line string")
    got = df.select(line_key("line").alias("k"), line_value("line").alias("v")).collect()
    for (line, key, value), row in zip(AWKWARD, got):
        assert row.v == value, line
        if value is not None:
            assert row.k == key, line


def test_reason_order(spark):
    cases = [
        ("", "few_fields"),
        ("1,M,", "few_fields"),
        ("1,,", "few_fields"),
        (",,5", "bad_id"),
        ("-1,M,180", "bad_id"),
        ("9223372036854775808,M,180", "bad_id"),
        ("9223372036854775807,M,180", None),
        ("id,gender,height", "bad_id"),
        ("1,M,abc", "bad_height"),
        ("1,M,180,,", None),
        (",,,", "few_fields"),
    ]
    df = spark.createDataFrame([(l,) for l, _ in cases], "line string")
    got = [r.r for r in df.select(failure_reason("line").alias("r")).collect()]
    assert got == [r for _, r in cases]


def test_field_count_drops_trailing_empty_fields(spark):
    df = spark.createDataFrame([("a,b,,",), ("",), (",,a",), ("a",)], "line string")
    assert [r.n for r in df.select(field_count("line").alias("n")).collect()] == [2, 1, 3, 1]


def test_raise_mode_fails_on_bad_value(spark):
    df = spark.createDataFrame([("12x",)], "s string")
    with pytest.raises(Exception):
        df.select(strict_int("s", on_error="raise")).collect()


def test_totals_are_64_bit(spark):
    df = spark.createDataFrame([("k", 2147483647), ("k", 1)], "key string, value int")
    assert summary.sum_by_key(df, ["key"], "value").first().total == 2147483648


# A made-up ten-line file with values below, on and above 200 and a tie.
GOLDEN = ["1,M,180", "2,F,160", "3,M,200", "4,F,150", "5,M,170", "6,F,165", "7,M,201", "8,F,165", "9,M,199", "10,M,190"]


def test_golden_means_report(spark):
    lines = spark.createDataFrame([("g.csv", i + 1, l) for i, l in enumerate(GOLDEN)], "src_file string, line_no long, line string")
    rows = {(r.section, r.gender): r for r in means_job(lines).report.collect()}
    assert rows[("all", None)].n == 10 and rows[("all", None)].total == 1780 and rows[("all", None)].mean == 178.0
    assert rows[("by_gender", "M")].mean == 190.0 and rows[("by_gender", "F")].total == 640
    assert rows[("at_least_200", None)].n == 2
    assert rows[("stats_M", "M")].stdev == pytest.approx(11.561430, abs=1e-6)


def test_means_report_on_empty_input(spark):
    lines = spark.createDataFrame([("g.csv", 1, "id,gender,height")], "src_file string, line_no long, line string")
    rows = {r.section: r for r in means_job(lines).report.collect()}
    assert rows["all"].n == 0 and rows["all"].total is None and rows["all"].mean is None
    assert "by_gender" not in rows


def test_load_and_quarantine_partition_the_input(spark, small_dir):
    lines = spark.read.parquet(f"{small_dir}/height_lines.parquet")
    good, bad = load_lines(lines)
    assert good.count() + bad.count() == lines.count()
    assert bad.where(F.col("line") == "id,gender,height").count() == lines.where(F.col("line") == "id,gender,height").count()


def test_parse_lines_marks_validity(spark):
    df = parse_lines(spark.createDataFrame([("1,M,180",), ("x",)], "line string"))
    assert [r.valid for r in df.collect()] == [True, False]


def test_strict_int_matches_python_on_random_texts(spark):
    import random
    import re

    rng = random.Random(11)
    # Made-up texts mixing signs, digits, spaces, full-width digits and letters.
    alphabet = ["+", "-", "0", "1", "7", "9", " ", "x", "１", ".", "\r"]
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12))) for _ in range(3000)]
    texts += ["2147483647", "2147483648", "-2147483648", "-2147483649", "+0", "0000000000000000000012"]

    def expected(t):
        if not re.fullmatch(r"[+-]?[0-9]+", t, flags=re.ASCII):
            return None
        v = int(t)
        return v if -(2**31) <= v < 2**31 else None

    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.v for r in df.select(strict_int("s").alias("v")).collect()]
    assert got == [expected(t) for t in texts]
