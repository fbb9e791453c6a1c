"""Reports that watch the reading feed (``height_readings``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statura.functions.times import MICROS_PER_MINUTE, MICROS_PER_SECOND, micros_between, utc_date
from statura.sources.tables import read_table


def first_deliveries(readings: DataFrame) -> DataFrame:
    """Each reading once, as it was delivered first; ``received_at`` is left out."""
    rest = [c for c in readings.columns if c not in ("reading_id", "received_at")]
    return readings.groupBy("reading_id").agg(F.min_by(F.struct(*rest), "received_at").alias("first")).select("reading_id", "first.*")


def late_reading_counts(spark: SparkSession, data_dir: str, allowed_lateness_s: int = 7200) -> DataFrame:
    """Per station and UTC day of measurement: rows, late rows, early rows and the largest delay.

    Every delivery counts, repeats included.  A row is late when
    received_at - measured_at exceeds the allowed lateness and early when it
    was received before it was measured.
    """
    readings = read_table(spark, data_dir, "height_readings", ["station", "measured_at", "received_at"])
    delay = micros_between(F.col("measured_at"), F.col("received_at"))
    return readings.groupBy("station", utc_date(F.col("measured_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(delay > F.lit(allowed_lateness_s * MICROS_PER_SECOND)).alias("late"),
        F.count_if(delay < F.lit(0)).alias("early"),
        (F.max(delay) / F.lit(float(MICROS_PER_SECOND))).alias("max_delay_s"),
    )


LATE_READING_COUNTS_SQL = """
SELECT station, CAST(timezone('UTC', measured_at) AS DATE) AS day, count(*) AS rows,
       count(*) FILTER (WHERE received_at - measured_at > INTERVAL 2 HOUR) AS late,
       count(*) FILTER (WHERE received_at < measured_at) AS early,
       max(epoch_us(received_at) - epoch_us(measured_at)) / 1e6 AS max_delay_s
FROM height_readings GROUP BY 1, 2
"""


def station_sessions(spark: SparkSession, data_dir: str, pause_minutes: int = 60) -> DataFrame:
    """Bursts of measuring per station: a session ends when no measurement follows within the pause.

    Repeated deliveries count once; readings without a station are left out.
    Readings are first added up in slots as long as the pause.  Those of one
    slot always share a session, so only slots are put in order, one row each
    however busy the station is.
    """
    pause = pause_minutes * MICROS_PER_MINUTE
    readings = read_table(spark, data_dir, "height_readings", ["reading_id", "station", "height", "measured_at", "received_at"])
    slot = F.expr(f"unix_micros(measured_at) - pmod(unix_micros(measured_at), {pause})")
    slots = first_deliveries(readings.where("station IS NOT NULL")).groupBy("station", slot.alias("slot")).agg(
        F.min("measured_at").alias("first"), F.max("measured_at").alias("last"), F.count("*").alias("n"), F.count("height").alias("heights"), F.sum("height").alias("total")
    )
    in_time = Window.partitionBy("station").orderBy("slot")
    starts = F.coalesce(micros_between(F.lag("last").over(in_time), F.col("first")) > pause, F.lit(True))
    sessions = slots.withColumn("starts", starts.cast("int")).withColumn("session", F.sum("starts").over(in_time)).groupBy("station", "session")
    return sessions.agg(
        F.min("first").alias("started_at"), F.max("last").alias("ended_at"), F.sum("n").alias("readings"), (F.sum("total") / F.sum("heights")).alias("mean_height")
    ).drop("session")


STATION_SESSIONS_SQL = """
WITH firsts AS (
    SELECT DISTINCT ON (reading_id) station, measured_at, height FROM height_readings
    WHERE station IS NOT NULL ORDER BY reading_id, received_at),
marked AS (
    SELECT *, coalesce(measured_at - lag(measured_at) OVER (PARTITION BY station ORDER BY measured_at) > INTERVAL 1 HOUR, true) AS starts FROM firsts),
numbered AS (
    SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY station ORDER BY measured_at) AS session FROM marked)
SELECT station, min(measured_at), max(measured_at), count(*), avg(height) FROM numbered GROUP BY station, session
"""
