"""Jobs that clean the people table and judge how repeatable its heights are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statura.operators.ordering import with_value_before
from statura.sources.tables import read_table
from statura.sources.workdir import fresh_dir

PEOPLE = ["id", "gender", "height", "site", "measured_at"]


def clean_gender(gender: Column) -> Column:
    """'M' or 'F' for their spellings (any case, white space around), NULL for everything else."""
    name = F.upper(F.regexp_replace(gender, r"^[ \t\r\n]+|[ \t\r\n]+\z", ""))
    return F.when(name.isin("M", "MALE"), "M").when(name.isin("F", "FEMALE"), "F")


def clean_height(height: Column) -> Column:
    """Centimetres from 100 to 250; ten times as much is taken for millimetres, anything else is NULL."""
    return F.when(height.between(100, 250), height).when(height.between(1000, 2500), F.floor(height / 10)).cast("int")


def cleaned_people(people: DataFrame) -> DataFrame:
    """People with cleaned genders and heights, equal rows once."""
    return people.withColumns({"gender": clean_gender(F.col("gender")), "height": clean_height(F.col("height"))}).select(*PEOPLE).distinct()


def people_clean_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """People with one spelling per gender and heights in centimetres, equal rows once.

    Writes ``<out>/people`` and ``<out>/changes``, which lists every gender or
    height that was changed or emptied with its id, old and new value.
    """
    people = read_table(spark, data_dir, "people", PEOPLE)
    both = people.withColumns({"new_gender": clean_gender(F.col("gender")), "new_height": clean_height(F.col("height"))})
    out = out_dir or fresh_dir(spark, "people-clean")
    changes = [
        F.when(~F.col(c).eqNullSafe(F.col(f"new_{c}")), F.struct(F.lit(c).alias("field"), F.col(c).cast("string").alias("old"), F.col(f"new_{c}").cast("string").alias("new")))
        for c in ("gender", "height")
    ]
    changed = both.select("id", F.explode(F.array_compact(F.array(*changes))).alias("change")).select("id", "change.*")
    changed.write.parquet(f"{out}/changes")
    cleaned = cleaned_people(people)
    cleaned.write.parquet(f"{out}/people")
    return spark.read.schema(cleaned.schema).parquet(f"{out}/people")


PEOPLE_CLEAN_LOAD_SQL = r"""
SELECT DISTINCT id,
  CASE WHEN upper(trim(gender, E' \t\r\n')) IN ('M', 'MALE') THEN 'M' WHEN upper(trim(gender, E' \t\r\n')) IN ('F', 'FEMALE') THEN 'F' END AS gender,
  CASE WHEN height BETWEEN 100 AND 250 THEN height WHEN height BETWEEN 1000 AND 2500 THEN height // 10 END AS height, site, measured_at
FROM people
"""


def remeasurement_error_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site: repeated measurements, their mean change in height and the technical error of measurement.

    A repeat is compared with the same person's measurement just before it,
    wherever that was taken, however many rows a person has.
    """
    people = read_table(spark, data_dir, "people", ["id", "height", "site", "measured_at"])
    rows = people.where(F.col("measured_at").isNotNull() & F.col("height").between(100, 250)).distinct()
    in_time = [F.col("measured_at"), F.col("height"), F.col("site").isNull(), F.col("site")]
    repeats = with_value_before(rows, "id", in_time, "height").select("site", (F.col("height") - F.col("before")).alias("d")).where("d IS NOT NULL")
    return repeats.groupBy("site").agg(
        F.count("*").alias("repeats"), F.avg("d").alias("mean_change"), F.sqrt(F.sum(F.col("d") * F.col("d")) / (2 * F.count("*"))).alias("error_cm")
    )


REMEASUREMENT_ERROR_BY_SITE_SQL = """
WITH r AS (SELECT DISTINCT id, height, site, measured_at FROM people WHERE measured_at IS NOT NULL AND height BETWEEN 100 AND 250),
d AS (SELECT site, height - lag(height) OVER (PARTITION BY id ORDER BY measured_at, height, site NULLS LAST) AS d FROM r)
SELECT site, count(*) AS repeats, avg(d) AS mean_change, sqrt(sum(d * d) / (2 * count(*))) AS error_cm FROM d WHERE d IS NOT NULL GROUP BY site
"""
