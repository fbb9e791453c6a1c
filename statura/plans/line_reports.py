"""Jobs over raw text lines (``height_lines``: src_file, line_no, line).

A line is meant to be ``id,gender,height``.  It is *valid* when, split at
every comma with trailing empty fields dropped, it has at least three fields
and the third is ASCII digits with an optional sign within 32-bit range; its
key is the second field verbatim and its value that integer.  Loading typed
rows additionally requires the first field to be a 64-bit id.  Everything is
evaluated with built-in expressions inside the scan's generated code; the
reports then need at most one small, partially aggregated shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from statura.functions.fields import failure_reason, line_id, line_key, line_value
from statura.operators import summary, tokens
from statura.sources.split_write import ROWS, read_kind, write_rows_and_quarantine
from statura.sources.tables import read_table
from statura.sources.text import load_text_folder, pair_line, read_text_lines
from statura.sources.workdir import fresh_dir

LINES = "height_lines"


def parse_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``key``, ``value`` (strict INT or NULL) and ``valid`` to raw lines."""
    return (
        lines.withColumn("key", line_key(line))
        .withColumn("value", line_value(line))
        .withColumn("valid", F.col("value").isNotNull())
    )


def _lines(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    return read_table(spark, data_dir, LINES, list(cols) or None)


# ---------------------------------------------------------------- means job


_SECTIONS_TYPE = "array<struct<section:string,gender:string,n:bigint,total:bigint,mean:double,stdev:double>>"


@dataclass(frozen=True)
class MeansJob:
    """Outputs of the means job: the report, invalid lines and a preview."""

    report: DataFrame
    quarantine: DataFrame
    preview: DataFrame


def means_report(values: DataFrame, threshold: int = 200, stats_key: str = "M") -> DataFrame:
    """Report sections from (key, value) pairs; rows with a NULL value count nowhere.

    One shuffle: a ``rollup`` over the key yields a row per key and a
    grand-total row, and the grand-total row also carries the threshold
    count and the statistics of ``stats_key``.  A single NULL-valued
    sentinel row (ignored by every aggregate) guarantees the grand-total row
    on empty input.  ``inline`` then turns each rollup row into its sections.
    """
    sentinel = values.sparkSession.range(1).select(F.lit(None).cast("string").alias("key"), F.lit(None).cast("int").alias("value"))
    v, is_key = F.col("value"), F.col("key") == F.lit(stats_key)
    rolled = values.select("key", "value").unionByName(sentinel).rollup("key").agg(
        F.count(v).alias("n"),
        F.sum(v).cast("bigint").alias("total"),
        F.count_if(v >= F.lit(threshold)).alias("at_least"),
        F.count(F.when(is_key, v)).alias("k_n"),
        F.sum(F.when(is_key, v)).cast("bigint").alias("k_total"),
        F.stddev_pop(F.when(is_key, v)).alias("k_stdev"),
        F.grouping("key").alias("_all"),
    )

    def section(name, gender, n, total, mean, stdev):
        return F.struct(
            F.lit(name).alias("section"),
            gender.cast("string").alias("gender"),
            n.cast("bigint").alias("n"),
            total.cast("bigint").alias("total"),
            mean.cast("double").alias("mean"),
            stdev.cast("double").alias("stdev"),
        )

    none = F.lit(None)
    mean = F.try_divide(F.col("total").cast("double"), F.col("n"))
    k_mean = F.try_divide(F.col("k_total").cast("double"), F.col("k_n"))
    overall = F.array(
        section("all", none, F.col("n"), F.col("total"), mean, none),
        section(f"at_least_{threshold}", none, F.col("at_least"), none, none, none),
        section(f"stats_{stats_key}", F.lit(stats_key), F.col("k_n"), none, k_mean, F.col("k_stdev")),
    )
    per_key = F.array(section("by_gender", F.col("key"), F.col("n"), F.col("total"), mean, none))
    sections = F.when(F.col("_all") == 1, overall).when(F.col("n") > 0, per_key).otherwise(F.array().cast(_SECTIONS_TYPE))
    return rolled.select(F.inline(sections))


def means_job(lines: DataFrame, threshold: int = 200, stats_key: str = "M", preview_rows: int = 10) -> MeansJob:
    """Overall and per-key count, total and mean, count >= threshold, and stats of one key.

    Invalid lines carry a NULL value, which every aggregate skips, so the
    report needs no separate filter and Spark splits each line only once.
    """
    parsed = parse_lines(lines)
    report = means_report(parsed, threshold, stats_key)
    quarantine = parsed.where(~F.col("valid")).select("src_file", "line_no", "line")
    preview = parsed.where("valid").orderBy("src_file", "line_no").limit(preview_rows).select("src_file", "line_no", "key", "value")
    return MeansJob(report, quarantine, preview)


PAIR_SCHEMA = StructType(
    [
        StructField("src_file", StringType()),
        StructField("line_no", LongType()),
        StructField("key", StringType()),
        StructField("value", IntegerType()),
        StructField("line", StringType()),
    ]
)


def height_means_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, threshold: int = 200, preview_rows: int = 10
) -> DataFrame:
    """The means job over raw lines, parsing every line once.

    One pass writes the parsed pairs (``<out>/lines/kind=rows``: src_file,
    line_no, key, value) and the quarantine (``<out>/lines/kind=quarantine``:
    src_file, line_no, line); the first valid pairs in file order go to
    ``<out>/preview``; the report is computed from the parsed pairs.
    """
    out = out_dir or fresh_dir(spark, "height-means")
    parsed = parse_lines(_lines(spark, data_dir, "src_file", "line_no", "line"))
    tagged = parsed.select(
        "src_file", "line_no", "key", "value", F.when(~F.col("valid"), F.col("line")).alias("line"), F.col("valid").alias("_ok")
    )
    write_rows_and_quarantine(tagged, "_ok", f"{out}/lines")
    pairs = read_kind(spark, f"{out}/lines", PAIR_SCHEMA, ROWS, ["src_file", "line_no", "key", "value"])
    pairs.orderBy("src_file", "line_no").limit(preview_rows).write.mode("errorifexists").parquet(f"{out}/preview")
    return means_report(pairs, threshold)


_VALID_LINES_SQL = """
WITH f AS (SELECT src_file, line_no, line, string_split(line, ',') AS p FROM height_lines),
v AS (SELECT src_file, line_no, p[2] AS key, TRY_CAST(p[3] AS INTEGER) AS value FROM f
      WHERE regexp_full_match(coalesce(p[3], ''), '[+-]?[0-9]+') AND TRY_CAST(p[3] AS INTEGER) IS NOT NULL)
"""

HEIGHT_MEANS_REPORT_SQL = _VALID_LINES_SQL + """
SELECT 'all' AS section, NULL AS gender, count(*) AS n, CAST(sum(value) AS BIGINT) AS total, avg(value) AS mean, NULL::DOUBLE AS stdev FROM v
UNION ALL SELECT 'by_gender', key, count(*), CAST(sum(value) AS BIGINT), avg(value), NULL FROM v GROUP BY key
UNION ALL SELECT 'at_least_200', NULL, count(*) FILTER (WHERE value >= 200), NULL, NULL, NULL FROM v
UNION ALL SELECT 'stats_M', 'M', count(*), NULL, avg(value), stddev_pop(value) FROM v WHERE key = 'M'
"""


# ------------------------------------------------------------- extremes job


@dataclass(frozen=True)
class ExtremesJob:
    report: DataFrame
    quarantine: DataFrame


def extremes_job(lines: DataFrame, token_list: Sequence[str] = ("M", "F")) -> ExtremesJob:
    """Per token: lines containing it, and the lowest and highest valid value among them."""
    report = tokens.category_profile(lines, "line", list(token_list))
    any_hit = None
    for t in token_list:
        hit = F.col("line").contains(t)
        any_hit = hit if any_hit is None else any_hit | hit
    bad = lines.where(any_hit & line_value("line").isNull()) if token_list else lines.limit(0)
    return ExtremesJob(report, bad.select("src_file", "line_no", "line"))


def height_extremes_report(
    spark: SparkSession, data_dir: str, token_list: Sequence[str] = ("M", "F"), out_dir: str | None = None
) -> DataFrame:
    """The extremes job; writes matching lines with a bad value to a quarantine.

    Report and quarantine each scan the lines: both then stay in generated
    code, which is faster than gathering the report during the write.
    """
    job = extremes_job(_lines(spark, data_dir, "src_file", "line_no", "line"), token_list)
    job.quarantine.write.mode("errorifexists").parquet(out_dir or fresh_dir(spark, "height-extremes-quarantine"))
    return job.report


HEIGHT_EXTREMES_REPORT_SQL = """
WITH f AS (SELECT line, string_split(line, ',')[3] AS h FROM height_lines),
g AS (SELECT line, CASE WHEN regexp_full_match(coalesce(h, ''), '[+-]?[0-9]+') THEN TRY_CAST(h AS INTEGER) END AS value FROM f),
t AS (SELECT * FROM (VALUES ('M'), ('F')) t(token))
SELECT token, count(line) AS n, min(value) AS lowest, max(value) AS highest
FROM t LEFT JOIN g ON contains(g.line, t.token) GROUP BY token
"""


def text_folder_reports(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Load a folder of text files and run the means and extremes jobs on it; returns the numbered lines.

    Writes ``<out_dir>/means`` and ``<out_dir>/extremes``, the two reports.
    """
    lines = load_text_folder(spark, folder, f"{out_dir}/loaded")
    means_job(lines).report.write.parquet(f"{out_dir}/means")
    extremes_job(lines).report.write.parquet(f"{out_dir}/extremes")
    return lines


# ------------------------------------------------------------ other reports


def file_mean_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mergeable (total, n) of valid values per source file and key."""
    parsed = parse_lines(_lines(spark, data_dir, "src_file", "line")).withColumnRenamed("key", "gender")
    # Invalid lines have a NULL value: they add nothing and their groups end with n = 0.
    return summary.sum_count_by_key(parsed, ["src_file", "gender"], "value").where(F.col("n") > 0)


FILE_MEAN_STATES_SQL = _VALID_LINES_SQL + """
SELECT src_file, key AS gender, CAST(sum(value) AS BIGINT) AS total, count(*) AS n FROM v GROUP BY 1, 2
"""


def tag_lines(lines: DataFrame) -> DataFrame:
    """Raw lines with their typed fields and the first rule they break (``reason``, NULL if valid)."""
    return lines.select(
        "src_file",
        "line_no",
        "line",
        line_id("line").alias("id"),
        line_key("line").alias("gender"),
        line_value("line").alias("height"),
        failure_reason("line").alias("reason"),
    )


def load_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw lines into typed rows (src_file, line_no, id, gender, height) and a quarantine.

    The quarantine holds src_file, line_no, line and the first rule broken.
    """
    tagged = tag_lines(lines)
    good = tagged.where(F.col("reason").isNull()).select(*LOADED_COLUMNS)
    bad = tagged.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
    return good, bad


LOADED_COLUMNS = ["src_file", "line_no", "id", "gender", "height"]
QUARANTINE_COLUMNS = ["src_file", "line_no", "line", "reason"]
TAGGED_SCHEMA = StructType(
    [
        StructField("src_file", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
        StructField("id", LongType()),
        StructField("gender", StringType()),
        StructField("height", IntegerType()),
        StructField("reason", StringType()),
    ]
)


def write_loaded_lines(lines: DataFrame, out: str, mode: str = "errorifexists") -> None:
    """Parse once and write typed rows and quarantined lines as two kinds of one output."""
    tagged = tag_lines(lines)
    accepted = F.col("reason").isNull()
    slim = tagged.select(
        "src_file",
        "line_no",
        F.when(~accepted, F.col("line")).alias("line"),
        "id",
        "gender",
        "height",
        "reason",
        accepted.alias("_ok"),
    )
    write_rows_and_quarantine(slim, "_ok", out, mode)


def height_lines_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load raw lines into a typed table, quarantining lines that fail the strict parse.

    One pass writes ``<out>/kind=rows`` and ``<out>/kind=quarantine``; returns the rows.
    """
    out = out_dir or fresh_dir(spark, "height-lines-load")
    write_loaded_lines(_lines(spark, data_dir, "src_file", "line_no", "line"), out)
    return read_kind(spark, out, TAGGED_SCHEMA, ROWS, LOADED_COLUMNS)


_REASONS_SQL = """
WITH f AS (SELECT src_file, line_no, line, string_split(line, ',') AS p,
                  len(string_split(regexp_replace(line, ',+$', ''), ',')) AS nf FROM height_lines),
r AS (SELECT src_file, line_no, line, p,
        CASE WHEN nf < 3 THEN 'few_fields'
             WHEN NOT regexp_full_match(p[1], '[0-9]+') OR TRY_CAST(p[1] AS BIGINT) IS NULL THEN 'bad_id'
             WHEN NOT regexp_full_match(p[3], '[+-]?[0-9]+') OR TRY_CAST(p[3] AS INTEGER) IS NULL THEN 'bad_height'
        END AS reason FROM f)
"""

HEIGHT_LINES_LOAD_SQL = _REASONS_SQL + """
SELECT src_file, line_no, CAST(p[1] AS BIGINT) AS id, p[2] AS gender, CAST(p[3] AS INTEGER) AS height
FROM r WHERE reason IS NULL
"""


def bad_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line that fails the strict parse, with the first rule it breaks."""
    return load_lines(_lines(spark, data_dir, "src_file", "line_no", "line"))[1]


BAD_LINE_REPORT_SQL = _REASONS_SQL + "SELECT src_file, line_no, line, reason FROM r WHERE reason IS NOT NULL"


def file_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source file: lines, valid lines, invalid lines and blank lines."""
    parsed = parse_lines(_lines(spark, data_dir, "src_file", "line"))
    per_file = parsed.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if("valid").alias("valid"), F.count_if(F.col("line") == "").alias("blank")
    )
    return per_file.select("src_file", "lines", "valid", (F.col("lines") - F.col("valid")).alias("invalid"), "blank")


FILE_LINE_AUDIT_SQL = """
WITH f AS (SELECT src_file, line, string_split(line, ',')[3] AS h FROM height_lines),
g AS (SELECT src_file, line, regexp_full_match(coalesce(h, ''), '[+-]?[0-9]+') AND TRY_CAST(h AS INTEGER) IS NOT NULL AS ok FROM f)
SELECT src_file, count(*) AS lines, count(*) FILTER (WHERE ok) AS valid, count(*) FILTER (WHERE NOT ok) AS invalid,
       count(*) FILTER (WHERE line = '') AS blank
FROM g GROUP BY src_file
"""


def repeated_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact line texts received two or more times: copies, files holding them, first file."""
    lines = _lines(spark, data_dir, "src_file", "line").where(F.col("line") != "")
    per_line = lines.groupBy("line").agg(
        F.count(F.lit(1)).alias("copies"), F.count_distinct("src_file").alias("files"), F.min("src_file").alias("first_file")
    )
    return per_line.where(F.col("copies") >= 2)


REPEATED_LINE_REPORT_SQL = """
SELECT line, count(*) AS copies, count(DISTINCT src_file) AS files, min(src_file) AS first_file
FROM height_lines WHERE line <> '' GROUP BY line HAVING count(*) >= 2
"""


def gender_count_by_token(spark: SparkSession, data_dir: str, token_list: Sequence[str] = ("M", "F", "FEMALE", "m")) -> DataFrame:
    """Lines containing each token (case-sensitive substring), one scan for all tokens."""
    return tokens.count_matching(_lines(spark, data_dir, "line"), "line", list(token_list))


GENDER_COUNT_BY_TOKEN_SQL = """
SELECT token, count(line) AS n FROM (VALUES ('M'), ('F'), ('FEMALE'), ('m')) t(token)
LEFT JOIN height_lines ON contains(line, token) GROUP BY token
"""


def tall_pairs_text_export(
    spark: SparkSession, data_dir: str, threshold: int = 200, out_dir: str | None = None, mode: str = "errorifexists"
) -> DataFrame:
    """Valid pairs as '(key,v)' text lines, v zeroed under the threshold; returns the written lines."""
    valid = parse_lines(_lines(spark, data_dir, "line")).where("valid")
    zeroed = summary.zero_below_threshold(valid, "value", threshold)
    out = out_dir or fresh_dir(spark, "tall-pairs")
    zeroed.select(pair_line(F.col("key"), F.col("value")).alias("value")).write.mode(mode).text(out)
    return read_text_lines(spark, out)


TALL_PAIRS_TEXT_EXPORT_SQL = _VALID_LINES_SQL + """
SELECT '(' || key || ',' || CAST(CASE WHEN value >= 200 THEN value ELSE 0 END AS VARCHAR) || ')' AS line FROM v
"""
