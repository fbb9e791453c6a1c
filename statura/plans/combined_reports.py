"""Reports that bring the survey's sources together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statura.operators.ordering import with_value_before
from statura.plans.csv_files import csv_load
from statura.plans.line_reports import tag_lines
from statura.plans.people_cleaning import PEOPLE, clean_gender, clean_height, cleaned_people
from statura.sources.tables import read_table


def all_sources_height_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, total and mean height per source and gender, and per gender over all sources.

    Each measurement counts once per source: equal lines, equal CSV records
    and equal people rows are one measurement, a reading is its first
    delivery and a batch state its latest.  Genders and heights are cleaned as
    in the people load.  Each source is reduced to a row per gender before
    the sources are added up.
    """
    lines = tag_lines(read_table(spark, data_dir, "height_lines", ["src_file", "line_no", "line"]))
    files = csv_load(read_table(spark, data_dir, "height_files", ["path", "content"]))[0]
    readings = read_table(spark, data_dir, "height_readings", ["reading_id", "gender", "height", "received_at"])
    states = read_table(spark, data_dir, "mean_states", ["batch_id", "gender", "total", "n", "delivered_at"])
    measured = {
        "lines": lines.where("reason IS NULL").select("line", "gender", "height").distinct(),
        "files": files.select("id", "gender", "height", "note").distinct(),
        "people": cleaned_people(read_table(spark, data_dir, "people", PEOPLE)),
        "readings": readings.groupBy("reading_id").agg(F.min_by(F.struct("gender", "height"), "received_at").alias("r")).select("r.*"),
    }
    sums = [
        rows.select(clean_gender(F.col("gender")).alias("gender"), clean_height(F.col("height")).alias("height"))
        .groupBy("gender").agg(F.count("height").alias("n"), F.sum("height").alias("total"))
        .select(F.lit(source).alias("source"), "gender", "n", "total")
        for source, rows in measured.items()
    ]
    latest = states.groupBy("batch_id", "gender").agg(F.max_by(F.struct("n", "total"), "delivered_at").alias("s"))
    sums.append(latest.select(F.lit("batches").alias("source"), clean_gender(F.col("gender")).alias("gender"), "s.n", "s.total"))
    each = reduce(DataFrame.union, sums).withColumn("source", F.explode(F.array("source", F.lit("all"))))
    added = each.groupBy("source", "gender").agg(F.sum("n").cast("bigint").alias("n"), F.sum("total").cast("bigint").alias("total"))
    return added.where("n > 0").withColumn("mean", F.col("total") / F.col("n"))


def station_bias_against_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: how far its readings lie from the same persons' latest earlier survey heights.

    ``readings`` counts first deliveries with a height of 100 to 250 cm,
    ``compared`` those with a survey height; ``bias`` and ``sd`` are mean and
    population standard deviation of reading minus survey height.  Survey
    heights and readings are put in one order per person, in which each reading
    takes the last survey height before it, however many rows a person has.
    """
    readings = read_table(spark, data_dir, "height_readings", ["reading_id", "person_id", "station", "height", "measured_at", "received_at"])
    first = readings.groupBy("reading_id").agg(F.min_by(F.struct("person_id", "station", "height", "measured_at"), "received_at").alias("r"))
    counted = first.select("r.*", F.xxhash64("reading_id").alias("tie")).where(F.col("height").between(100, 250))
    people = read_table(spark, data_dir, "people", ["id", "height", "measured_at"])
    usable = people.where(F.col("height").between(100, 250) & F.col("measured_at").isNotNull() & F.col("id").isNotNull())
    surveyed = usable.groupBy(F.col("id").alias("person_id"), "measured_at").agg(F.max("height").alias("survey"))
    both = surveyed.withColumn("reading", F.lit(False)).unionByName(counted.withColumn("reading", F.lit(True)), allowMissingColumns=True)
    in_time = [F.col(c) for c in ("measured_at", "reading", "tie")]
    compared = with_value_before(both, "person_id", in_time, "survey").where("reading").select("station", (F.col("height") - F.col("before")).alias("d"))
    return compared.groupBy("station").agg(
        F.count("*").alias("readings"), F.count("d").alias("compared"), F.avg("d").alias("bias"), F.stddev_pop("d").alias("sd")
    )


STATION_BIAS_AGAINST_SURVEY_SQL = """
WITH r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY reading_id ORDER BY received_at) AS rn FROM height_readings)
           WHERE rn = 1 AND height BETWEEN 100 AND 250),
d AS (SELECT r.station, r.height - (SELECT arg_max(p.height, (p.measured_at, p.height)) FROM people p
        WHERE p.id = r.person_id AND p.height BETWEEN 100 AND 250 AND p.measured_at <= r.measured_at) AS d FROM r)
SELECT station, count(*) AS readings, count(d) AS compared, avg(d) AS bias, stddev_pop(d) AS sd FROM d GROUP BY station
"""
