"""Reports that follow persons over repeated measurements."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statura.operators.ordering import top_k_per_group, with_value_before
from statura.plans.feed_reports import first_deliveries
from statura.sources.tables import read_table
from statura.sources.workdir import fresh_dir, staged

USABLE = "height BETWEEN 100 AND 250"


def height_periods(measured: DataFrame, split_persons: bool) -> DataFrame:
    """Periods of unchanged height from rows of person_id, height and measured_at.

    ``split_persons`` spreads the rows of one person over tasks by time.
    Otherwise one shuffle and two sorts do: structs are aggregated in sorted
    order, the order that the steps after them need too.
    """
    in_time = [F.col("measured_at")]
    rows = measured if split_persons else measured.repartition("person_id")
    rows = rows.groupBy("person_id", "measured_at").agg(F.max(F.struct("height")).alias("top")).select("person_id", "measured_at", "top.height")
    changes = with_value_before(rows, "person_id", in_time, "height", "last_height", split_persons)
    changes = changes.withColumn("start", F.when(~F.col("height").eqNullSafe(F.col("last_height")), F.col("measured_at")))
    runs = with_value_before(changes, "person_id", in_time, "start", "started", split_persons).withColumn("valid_from", F.coalesce("start", "started"))
    latest_first = (-F.unix_micros("valid_from")).alias("latest_first")
    periods = runs.groupBy("person_id", latest_first).agg(F.max(F.struct("valid_from", "height")).alias("run"), F.count("*").alias("measurements"))
    periods = periods.select("person_id", "latest_first", "run.*", "measurements")
    history = with_value_before(periods, "person_id", [F.col("latest_first")], "valid_from", "valid_to", split_persons)
    return history.select("person_id", "valid_from", "valid_to", "height", "measurements")


def person_height_history(spark: SparkSession, data_dir: str, out_dir: str | None = None, most_rows: int = 100_000) -> DataFrame:
    """Periods of unchanged height per person, from survey and station measurements.

    ``valid_to`` is the start of the person's next period, NULL for the last
    one.  Measurements of a person at the same time count as one, with the
    greatest height; a reading is its first delivery.  Persons with more than
    ``most_rows`` measurements are split over tasks by time.
    """
    people = read_table(spark, data_dir, "people", ["id", "height", "measured_at"]).withColumnRenamed("id", "person_id")
    readings = first_deliveries(read_table(spark, data_dir, "height_readings", ["reading_id", "person_id", "height", "measured_at", "received_at"]))
    measured = people.unionByName(readings.select(people.columns)).where(USABLE).where("measured_at IS NOT NULL")
    measured = staged(measured, "measurements")
    often = staged(measured.groupBy("person_id").agg(F.count("*").alias("n")).where(F.col("n") > most_rows).select("person_id"), "measured-often")

    history = height_periods(measured.join(often, "person_id", "left_anti"), split_persons=False)
    if not often.isEmpty():
        history = history.unionByName(height_periods(measured.join(often, "person_id", "left_semi"), split_persons=True))
    out = out_dir or fresh_dir(spark, "height-history")
    history.write.parquet(out)
    return spark.read.schema(history.schema).parquet(out)


PERSON_HEIGHT_HISTORY_SQL = """
WITH r AS (SELECT person_id, height, measured_at FROM height_readings QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY received_at) = 1),
m AS (SELECT person_id, measured_at, max(height) AS height FROM (SELECT id AS person_id, height, measured_at FROM people UNION ALL SELECT * FROM r)
      WHERE height BETWEEN 100 AND 250 AND measured_at IS NOT NULL GROUP BY ALL),
c AS (SELECT *, height IS DISTINCT FROM lag(height) OVER (PARTITION BY person_id ORDER BY measured_at) AS changed FROM m),
n AS (SELECT *, count(*) FILTER (changed) OVER (PARTITION BY person_id ORDER BY measured_at) AS run FROM c),
p AS (SELECT person_id, min(measured_at) AS valid_from, min(height) AS height, count(*) AS measurements FROM n GROUP BY person_id, run)
SELECT person_id, valid_from, lead(valid_from) OVER (PARTITION BY person_id ORDER BY valid_from) AS valid_to, height, measurements FROM p
"""


def gender_gap_interval(spark: SparkSession, data_dir: str, z: float = 1.96) -> DataFrame:
    """Mean height of M minus that of F, with a confidence interval that takes persons, not rows, as independent.

    Each person's rows are reduced to two counts and sums, so the interval
    needs one pass over the persons however often somebody was measured.
    """
    people = read_table(spark, data_dir, "people").where(USABLE).where("gender IN ('M', 'F')").distinct()
    of = {g: F.when(F.col("gender") == g, F.col("height")) for g in "MF"}
    sums = [column for g, height in of.items() for column in (F.count(height).alias(f"n{g}"), F.coalesce(F.sum(height), F.lit(0)).alias(f"total{g}"))]
    persons = staged(people.groupBy("id").agg(*sums), "persons")
    count, *sides = persons.agg(F.count("*"), *(F.coalesce(F.sum(c), F.lit(0)) for c in ("nM", "totalM", "nF", "totalF"))).first()
    columns = "persons long, gap double, low double, high double"
    if not (sides[0] and sides[2]):
        return spark.createDataFrame([(count, None, None, None)], columns)
    mean = {"M": sides[1] / sides[0], "F": sides[3] / sides[2]}
    share = {g: (F.col(f"total{g}") - F.col(f"n{g}") * mean[g]) / n for g, n in (("M", sides[0]), ("F", sides[2]))}
    width = z * math.sqrt(persons.agg(F.sum((share["M"] - share["F"]) ** 2)).first()[0])
    gap = mean["M"] - mean["F"]
    return spark.createDataFrame([(count, gap, gap - width, gap + width)], columns)


GENDER_GAP_INTERVAL_SQL = """
WITH p AS (SELECT DISTINCT * FROM people WHERE height BETWEEN 100 AND 250 AND gender IN ('M', 'F')),
g AS (SELECT avg(height) FILTER (gender = 'M') AS m, avg(height) FILTER (gender = 'F') AS f, count(*) FILTER (gender = 'M') AS nm, count(*) FILTER (gender = 'F') AS nf FROM p),
u AS (SELECT id, sum(CASE gender WHEN 'M' THEN (height - m) / nm ELSE (f - height) / nf END) AS u FROM p, g GROUP BY id)
SELECT (SELECT count(*) FROM u) AS persons, m - f AS gap, m - f - 1.96 * (SELECT sqrt(sum(u * u)) FROM u) AS low, m - f + 1.96 * (SELECT sqrt(sum(u * u)) FROM u) AS high FROM g
"""


def time_to_remeasurement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product-limit estimate of how long persons wait for their second measurement.

    Persons measured once still wait at the end of the data and count as at
    risk until then.  One row per number of whole days after which somebody
    was measured again.
    """
    people = read_table(spark, data_dir, "people", ["id", "height", "measured_at"])
    times = people.where("height IS NOT NULL AND measured_at IS NOT NULL").select("id", F.unix_micros("measured_at").alias("at")).distinct()
    first_two = top_k_per_group(times, ["id"], [F.col("at")], 2)
    end = people.where("height IS NOT NULL").agg(F.unix_micros(F.max("measured_at"))).first()[0]
    waits = first_two.groupBy("id").agg(F.min("at").alias("start"), F.max("at").alias("next"), (F.count("*") == 2).alias("again"))
    until = F.when(F.col("again"), F.col("next")).otherwise(F.lit(end))
    days = F.expr(f"(until - start) div {24 * 3600 * 1_000_000}")
    by_length = waits.withColumn("until", until).groupBy(days.alias("days")).agg(F.count("*").alias("n"), F.count_if("again").alias("remeasured"))
    # One row per length in days reaches these windows, however many persons there are.
    longer, shorter = Window.orderBy(F.desc("days")), Window.orderBy("days")
    risk = by_length.withColumn("at_risk", F.sum("n").over(longer))
    shares = risk.where("remeasured > 0").withColumn("waiting_share", F.product(1 - F.col("remeasured") / F.col("at_risk")).over(shorter))
    return shares.select("days", "at_risk", "remeasured", "waiting_share")


TIME_TO_REMEASUREMENT_SQL = """
WITH t AS (SELECT DISTINCT id, epoch_us(measured_at) AS moment FROM people WHERE height IS NOT NULL AND measured_at IS NOT NULL),
w AS (SELECT id, min(moment) AS a, (list_sort(list(moment)))[2] AS b FROM t GROUP BY id),
d AS (SELECT (coalesce(b, (SELECT max(moment) FROM t)) - a) // 86400000000 AS days, b IS NOT NULL AS again FROM w),
l AS (SELECT days, count(*) AS n, count(*) FILTER (again) AS remeasured FROM d GROUP BY days),
r AS (SELECT days, CAST(sum(n) OVER (ORDER BY days DESC) AS BIGINT) AS at_risk, remeasured FROM l)
SELECT days, at_risk, remeasured, product(1 - remeasured / at_risk) OVER (ORDER BY days) AS waiting_share FROM r WHERE remeasured > 0
"""


def persons_shared_by_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many persons each two sites both measured, and their share of the smaller site's persons.

    Shows which sites can be compared on the same persons.  Persons are first
    counted by the set of sites they visited, so pairs are formed once per
    distinct set.  Rows without a site count nowhere; pairs of sites without
    a common person have no row.
    """
    people = read_table(spark, data_dir, "people", ["id", "site"]).where("site IS NOT NULL")
    visited = people.groupBy("id").agg(F.array_sort(F.collect_set("site")).alias("sites"))  # at most one entry per site
    sets = visited.groupBy("sites").agg(F.count("*").alias("persons"))
    firsts = sets.select("sites", "persons", F.posexplode("sites").alias("place", "site_a"))
    later = F.slice("sites", F.col("place") + 1, F.size("sites"))  # a site with itself gives all its persons
    counts = firsts.select("site_a", F.explode(later).alias("site_b"), "persons").groupBy("site_a", "site_b").agg(F.sum("persons").alias("persons"))
    counts = staged(counts, "shared-persons")
    sizes = counts.where("site_a = site_b")
    pairs = counts.where("site_a < site_b").withColumnRenamed("persons", "shared")
    for side in ("site_a", "site_b"):
        pairs = pairs.join(sizes.select(side, F.col("persons").alias(f"persons_{side[-1]}")), side)
    smaller = F.least("persons_a", "persons_b")
    return pairs.select("site_a", "site_b", "persons_a", "persons_b", "shared", (F.col("shared") / smaller).alias("share_of_smaller"))


PERSONS_SHARED_BY_SITES_SQL = """
WITH v AS (SELECT DISTINCT id, site FROM people WHERE site IS NOT NULL),
n AS (SELECT site, count(*) AS persons FROM v GROUP BY site),
s AS (SELECT a.site AS site_a, b.site AS site_b, count(*) AS shared FROM v a JOIN v b ON a.id = b.id AND a.site < b.site GROUP BY ALL)
SELECT site_a, site_b, x.persons AS persons_a, y.persons AS persons_b, shared, shared / least(x.persons, y.persons) AS share_of_smaller
FROM s JOIN n x ON x.site = site_a JOIN n y ON y.site = site_b
"""
