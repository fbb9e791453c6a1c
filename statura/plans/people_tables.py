"""The current-people table: one row per person, kept up to date.

The table is a versioned snapshot (see ``sources.snapshot``): every job
writes a complete new version and readers switch to it atomically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statura.operators.latest import Order, first_per_key
from statura.sources import snapshot
from statura.sources.tables import read_table
from statura.sources.workdir import fresh_dir

PERSON_COLUMNS = ["gender", "height", "site", "measured_at"]
# The latest measurement wins: greatest measured_at (NULL counts as earliest),
# then a non-NULL and larger height, then gender and site ascending, NULL last.
LATEST_MEASUREMENT = [
    Order("measured_at", descending=True, nulls_last=True),
    Order("height", descending=True, nulls_last=True),
    Order("gender"),
    Order("site"),
]
# The newest reading wins: greatest measured_at, then reading_id, then received_at.
NEWEST_READING = [Order("measured_at", descending=True), Order("reading_id", descending=True), Order("received_at", descending=True)]


def latest_people(people: DataFrame) -> DataFrame:
    """One row per id: its latest measurement, values kept as stored."""
    return first_per_key(people, ["id"], LATEST_MEASUREMENT, PERSON_COLUMNS)


def people_latest_by_id(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Reduce measurements to one current row per person and publish it as a new table version."""
    people = read_table(spark, data_dir, "people", ["id", *PERSON_COLUMNS])
    table = table_dir or fresh_dir(spark, "current-people")
    version = snapshot.write_version(latest_people(people), table)
    return spark.read.parquet(snapshot.version_path(table, version))


PEOPLE_LATEST_BY_ID_SQL = """
SELECT id, gender, height, site, measured_at FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY measured_at DESC NULLS LAST, height DESC NULLS LAST,
                                gender ASC NULLS LAST, site ASC NULLS LAST) AS rn FROM people) WHERE rn = 1
"""


def newest_readings(readings: DataFrame) -> DataFrame:
    """Per person_id, its newest reading with a height: gender, height, measured_at."""
    with_height = readings.where(F.col("height").isNotNull())
    return first_per_key(with_height, ["person_id"], NEWEST_READING, ["gender", "height", "measured_at"])


def merge_readings(base: DataFrame, newest: DataFrame) -> DataFrame:
    """Apply each person's newest reading to the base rows (update if newer, insert if unknown).

    Both sides are already aggregated by person, so the full outer join
    reuses their hash partitioning on the id.
    """
    b = base.alias("b")
    r = newest.alias("r")
    joined = b.join(r, F.col("b.id") == F.col("r.person_id"), "full_outer")
    known = F.col("b.id").isNotNull()
    newer = F.col("r.person_id").isNotNull() & (F.col("b.measured_at").isNull() | (F.col("r.measured_at") > F.col("b.measured_at")))
    return joined.select(
        F.coalesce(F.col("b.id"), F.col("r.person_id")).alias("id"),
        F.when(~known, F.col("r.gender")).when(newer, F.coalesce(F.col("r.gender"), F.col("b.gender"))).otherwise(F.col("b.gender")).alias("gender"),
        F.when(~known | newer, F.col("r.height")).otherwise(F.col("b.height")).alias("height"),
        F.col("b.site").alias("site"),
        F.when(~known | newer, F.col("r.measured_at")).otherwise(F.col("b.measured_at")).alias("measured_at"),
    )


def people_height_upsert(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge station readings into the current-people table and publish the merged version.

    When the table has no version yet, the merge starts from the latest row
    per person of ``people``.  Merging the same readings again leaves the
    table unchanged.
    """
    table = table_dir or fresh_dir(spark, "current-people")
    base = snapshot.read_current(spark, table)
    if base is None:
        # No stored table yet: start from the latest row per person.
        base = latest_people(read_table(spark, data_dir, "people", ["id", *PERSON_COLUMNS]))
    readings = read_table(spark, data_dir, "height_readings", ["reading_id", "person_id", "gender", "height", "measured_at", "received_at"])
    version = snapshot.write_version(merge_readings(base, newest_readings(readings)), table)
    return spark.read.parquet(snapshot.version_path(table, version))


PEOPLE_HEIGHT_UPSERT_SQL = """
WITH b AS (""" + PEOPLE_LATEST_BY_ID_SQL + """),
r AS (SELECT person_id, gender, height, measured_at FROM (
  SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY measured_at DESC, reading_id DESC, received_at DESC) AS rn
  FROM height_readings WHERE height IS NOT NULL) WHERE rn = 1)
SELECT coalesce(b.id, r.person_id) AS id,
  CASE WHEN b.id IS NULL THEN r.gender
       WHEN r.person_id IS NOT NULL AND (b.measured_at IS NULL OR r.measured_at > b.measured_at) THEN coalesce(r.gender, b.gender)
       ELSE b.gender END AS gender,
  CASE WHEN b.id IS NULL OR (r.person_id IS NOT NULL AND (b.measured_at IS NULL OR r.measured_at > b.measured_at)) THEN r.height ELSE b.height END AS height,
  b.site AS site,
  CASE WHEN b.id IS NULL OR (r.person_id IS NOT NULL AND (b.measured_at IS NULL OR r.measured_at > b.measured_at)) THEN r.measured_at ELSE b.measured_at END AS measured_at
FROM b FULL OUTER JOIN r ON b.id = r.person_id
"""
