"""Reports over the typed ``people`` table (one row per measurement).

Common rules: gender is compared verbatim (case and spaces matter) and NULL
gender is a group of its own; rows with a NULL height are ignored by the
height statistics; repeated rows count every time.  Each report reads only
the columns it needs, so the Parquet scan prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statura.functions.times import utc_date
from statura.operators import distribution, ordering, summary
from statura.operators.sampling import bernoulli_sample
from statura.sources.tables import read_table
from statura.sources.workdir import staged

PEOPLE = "people"
QUARTILES_AND_P99 = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def _people(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    return read_table(spark, data_dir, PEOPLE, list(cols) or None)


def height_stats_by_gender(spark: SparkSession, data_dir: str, threshold: int = 200) -> DataFrame:
    """n, total, mean, lowest, highest, population stdev and count >= threshold per gender."""
    return summary.measure_summary(_people(spark, data_dir, "gender", "height"), ["gender"], "height", threshold)


HEIGHT_STATS_BY_GENDER_SQL = """
SELECT gender, count(height) AS n, CAST(sum(height) AS BIGINT) AS total,
       sum(height) / count(height) AS mean, min(height) AS lowest, max(height) AS highest,
       stddev_pop(height) AS stdev, count(*) FILTER (WHERE height >= 200) AS at_least
FROM people WHERE height IS NOT NULL GROUP BY gender
"""


def height_stats_overall(spark: SparkSession, data_dir: str, threshold: int = 200) -> DataFrame:
    """The same full report over every measurement with a height, as one row."""
    return summary.measure_summary(_people(spark, data_dir, "height"), [], "height", threshold)


HEIGHT_STATS_OVERALL_SQL = """
SELECT count(height) AS n, CAST(sum(height) AS BIGINT) AS total,
       sum(height) / nullif(count(height), 0) AS mean, min(height) AS lowest, max(height) AS highest,
       stddev_pop(height) AS stdev, count(*) FILTER (WHERE height >= 200) AS at_least
FROM people
"""

def _tallest_first() -> list:
    """Height descending, then id, then measured_at ascending (NULL last)."""
    return [F.col("height").desc_nulls_last(), F.col("id").asc_nulls_last(), F.col("measured_at").asc_nulls_last()]


def tallest_people_top_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k highest measurements, ties by id then measured_at, ranked 1..k."""
    rows = _people(spark, data_dir, "id", "gender", "height", "measured_at").where(F.col("height").isNotNull())
    top = ordering.top_k(rows, _tallest_first(), k)
    return top.select(F.col("rank").cast("int"), "id", "gender", "height", "measured_at")


TALLEST_PEOPLE_TOP_K_SQL = """
SELECT CAST(row_number() OVER (ORDER BY height DESC, id, measured_at NULLS LAST) AS INTEGER) AS rank,
       id, gender, height, measured_at
FROM people WHERE height IS NOT NULL
ORDER BY height DESC, id, measured_at NULLS LAST LIMIT 10
"""


def tallest_by_gender_top_k(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k highest measurements within each gender value, ranked 1..k."""
    rows = _people(spark, data_dir, "id", "gender", "height", "measured_at").where(F.col("height").isNotNull())
    top = ordering.top_k_per_group(rows, ["gender"], _tallest_first(), k)
    return top.select("gender", F.col("rank").cast("int"), "id", "height", "measured_at")


TALLEST_BY_GENDER_TOP_K_SQL = """
SELECT gender, rank, id, height, measured_at FROM (
  SELECT gender, CAST(row_number() OVER (PARTITION BY gender ORDER BY height DESC, id, measured_at NULLS LAST) AS INTEGER) AS rank,
         id, height, measured_at
  FROM people WHERE height IS NOT NULL) WHERE rank <= 3
"""


def height_histogram_by_gender(spark: SparkSession, data_dir: str, width: int = 1) -> DataFrame:
    """Rows per (gender, height bin); bins start at floor(h / width) * width."""
    return distribution.histogram(_people(spark, data_dir, "gender", "height"), ["gender"], "height", width)


HEIGHT_HISTOGRAM_BY_GENDER_SQL = """
SELECT gender, CAST(floor(height / 1) * 1 AS INTEGER) AS bin, count(*) AS n
FROM people WHERE height IS NOT NULL GROUP BY 1, 2
"""


def height_percentile_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every measurement with its percentile rank of height within its gender."""
    rows = _people(spark, data_dir, "id", "gender", "height", "measured_at")
    return distribution.percentile_rank(rows, ["gender"], "height").select("id", "gender", "height", "measured_at", "pct")


HEIGHT_PERCENTILE_RANK_SQL = """
SELECT id, gender, height, measured_at,
  (count(*) OVER (PARTITION BY gender ORDER BY height RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
   - 0.5 * count(*) OVER (PARTITION BY gender, height)) / count(*) OVER (PARTITION BY gender) AS pct
FROM people WHERE height IS NOT NULL
"""


def daily_mean_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and mean height per gender and UTC day of measurement."""
    rows = _people(spark, data_dir, "gender", "height", "measured_at").where(
        F.col("height").isNotNull() & F.col("measured_at").isNotNull()
    )
    states = summary.sum_count_by_key(rows.withColumn("day", utc_date(F.col("measured_at"))), ["day", "gender"], "height")
    return states.select("day", "gender", "n", (F.col("total") / F.col("n")).alias("mean"))


DAILY_MEAN_BY_GENDER_SQL = """
SELECT CAST(timezone('UTC', measured_at) AS DATE) AS day, gender, count(*) AS n, avg(height) AS mean
FROM people WHERE height IS NOT NULL AND measured_at IS NOT NULL GROUP BY 1, 2
"""


def site_mean_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean and population stdev of height per site and gender."""
    rows = _people(spark, data_dir, "site", "gender", "height")
    return summary.measure_summary(rows, ["site", "gender"], "height").select("site", "gender", "n", "mean", "stdev")


SITE_MEAN_BY_GENDER_SQL = """
SELECT site, gender, count(*) AS n, avg(height) AS mean, stddev_pop(height) AS stdev
FROM people WHERE height IS NOT NULL GROUP BY 1, 2
"""


def gender_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and rows with a height for each exact stored gender value, NULL included."""
    rows = _people(spark, data_dir, "gender", "height")
    return rows.groupBy("gender").agg(F.count(F.lit(1)).alias("rows"), F.count("height").alias("with_height"))


GENDER_VALUE_COUNTS_SQL = """
SELECT gender, count(*) AS rows, count(height) AS with_height FROM people GROUP BY gender
"""


def height_outlier_flags(spark: SparkSession, data_dir: str, limit: float = 4.0) -> DataFrame:
    """Measurements more than ``limit`` population deviations from their gender's mean.

    Per-gender statistics are written first and joined back null-safely on
    gender: their size is then known and people need no shuffle.
    """
    rows = _people(spark, data_dir, "id", "gender", "height", "measured_at").where(F.col("height").isNotNull())
    stats = rows.groupBy("gender").agg(
        (F.sum("height") / F.count("height")).alias("_mean"), F.stddev_pop("height").alias("_sd")
    ).withColumnRenamed("gender", "_g")
    stats = staged(stats, "height-stats")
    joined = rows.join(stats, rows["gender"].eqNullSafe(stats["_g"]))
    # try_divide: a group with a single distinct height has a zero deviation.
    z = F.try_divide(F.col("height") - F.col("_mean"), F.col("_sd"))
    return joined.where((F.col("_sd") > 0) & (F.abs(z) > F.lit(limit))).select(
        "id", "gender", "height", "measured_at", z.alias("z")
    )


HEIGHT_OUTLIER_FLAGS_SQL = """
WITH s AS (SELECT gender, avg(height) AS m, stddev_pop(height) AS sd FROM people WHERE height IS NOT NULL GROUP BY gender)
SELECT p.id, p.gender, p.height, p.measured_at, (p.height - s.m) / s.sd AS z
FROM people p JOIN s ON p.gender IS NOT DISTINCT FROM s.gender
WHERE p.height IS NOT NULL AND s.sd > 0 AND abs((p.height - s.m) / s.sd) > 4
"""


def sum_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """64-bit total height per gender value (NULL for a group with no heights)."""
    return summary.sum_by_key(_people(spark, data_dir, "gender", "height"), ["gender"], "height")


SUM_BY_GENDER_SQL = "SELECT gender, CAST(sum(height) AS BIGINT) AS total FROM people GROUP BY gender"


def sum_count_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mergeable mean state (total, n) per gender value."""
    return summary.sum_count_by_key(_people(spark, data_dir, "gender", "height"), ["gender"], "height")


SUM_COUNT_BY_GENDER_SQL = (
    "SELECT gender, CAST(sum(height) AS BIGINT) AS total, count(height) AS n FROM people GROUP BY gender"
)


def duplicate_id_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person ids with two or more rows: rows, distinct whole rows, distinct heights, time span.

    Exact repeats are first collapsed with a partial aggregation on the whole
    row, which shrinks the data before the shuffle by id.
    """
    cols = ["id", "gender", "height", "site", "measured_at"]
    rows = _people(spark, data_dir, *cols)
    distinct_rows = rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("_c"))
    per_id = distinct_rows.groupBy("id").agg(
        F.sum("_c").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct("height").alias("heights"),
        F.min("measured_at").alias("first_at"),
        F.max("measured_at").alias("last_at"),
    )
    return per_id.where(F.col("rows") >= 2)


DUPLICATE_ID_REPORT_SQL = """
SELECT id, count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT gender, height, site, measured_at FROM people q WHERE q.id = p.id)) AS distinct_rows,
       count(DISTINCT height) AS heights, min(measured_at) AS first_at, max(measured_at) AS last_at
FROM people p GROUP BY id HAVING count(*) >= 2
"""


def exact_height_quantiles_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest-rank p25, p50, p75 and p99 of height per gender, each an observed height."""
    rows = _people(spark, data_dir, "gender", "height")
    return distribution.exact_quantiles(rows, ["gender"], "height", QUARTILES_AND_P99)


EXACT_HEIGHT_QUANTILES_BY_GENDER_SQL = """
WITH c AS (
  SELECT gender, height,
         count(*) OVER (PARTITION BY gender ORDER BY height RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
         count(*) OVER (PARTITION BY gender) AS n
  FROM people WHERE height IS NOT NULL)
SELECT gender,
       min(height) FILTER (WHERE cum * 100 >= 25 * n) AS p25,
       min(height) FILTER (WHERE cum * 100 >= 50 * n) AS p50,
       min(height) FILTER (WHERE cum * 100 >= 75 * n) AS p75,
       min(height) FILTER (WHERE cum * 100 >= 99 * n) AS p99
FROM c GROUP BY gender
"""


def approx_height_quantiles_by_gender(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Sketch-based p25, p50, p75 and p99 of height per gender in one bounded-memory pass."""
    rows = _people(spark, data_dir, "gender", "height")
    return distribution.approx_quantiles(rows, ["gender"], "height", QUARTILES_AND_P99, accuracy)


def approx_distinct_people(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct person ids per gender value and overall, in one pass.

    A rollup computes the per-gender sketches and the overall one from the
    same scan; ``grouping`` tells the overall row from the NULL-gender group.
    """
    rows = _people(spark, data_dir, "id", "gender")
    rolled = rows.rollup("gender").agg(
        F.approx_count_distinct("id", rsd).alias("people"), F.grouping("gender").alias("_all")
    )
    scope = F.when(F.col("_all") == 1, F.lit("all")).otherwise(F.lit("gender"))
    return rolled.select(scope.alias("scope"), "gender", "people")


EXACT_DISTINCT_PEOPLE_SQL = """
SELECT 'gender' AS scope, gender, count(DISTINCT id) AS people FROM people GROUP BY gender
UNION ALL SELECT 'all', NULL, count(DISTINCT id) FROM people
"""


def stratified_sample_by_gender(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible sample taking the same fraction of every gender, decided per row."""
    rows = _people(spark, data_dir, "id", "gender", "height", "site", "measured_at")
    return bernoulli_sample(rows, fraction, seed)



def site_monthly_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, gender and UTC month: count and mean height, and the drift from the site's mean.

    Rows need a height and a measurement time; NULL site and NULL gender are
    groups of their own.  The site mean (per site and gender, over all
    months) is merged from the monthly (total, n) states, so the people
    table is scanned once.
    """
    rows = _people(spark, data_dir, "site", "gender", "height", "measured_at").where(
        F.col("height").isNotNull() & F.col("measured_at").isNotNull()
    )
    month = F.trunc(utc_date(F.col("measured_at")), "month")
    monthly = summary.sum_count_by_key(rows.withColumn("month", month), ["site", "gender", "month"], "height")
    # The window runs over the monthly aggregate (a few rows per site and gender), not over rows.
    site = Window.partitionBy("site", "gender")
    site_mean = F.sum("total").over(site).cast("double") / F.sum("n").over(site)
    mean = F.col("total").cast("double") / F.col("n")
    return monthly.select(
        "site", "gender", "month", "n", mean.alias("mean"), site_mean.alias("site_mean"), (mean - site_mean).alias("drift")
    )


SITE_MONTHLY_DRIFT_SQL = """
WITH r AS (SELECT site, gender, height, date_trunc('month', CAST(timezone('UTC', measured_at) AS DATE)) AS month
           FROM people WHERE height IS NOT NULL AND measured_at IS NOT NULL),
m AS (SELECT site, gender, CAST(month AS DATE) AS month, count(*) AS n, sum(height) AS total FROM r GROUP BY 1, 2, 3),
s AS (SELECT site, gender, sum(total) / sum(n) AS site_mean FROM m GROUP BY 1, 2)
SELECT m.site, m.gender, m.month, m.n, m.total / m.n AS mean, s.site_mean, m.total / m.n - s.site_mean AS drift
FROM m JOIN s ON m.site IS NOT DISTINCT FROM s.site AND m.gender IS NOT DISTINCT FROM s.gender
"""
