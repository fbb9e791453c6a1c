"""Streaming jobs over station readings (``height_readings`` arriving as files).

A reading may be delivered several times; copies share everything but
``received_at``.  Jobs whose output does not include ``received_at`` drop
repeats with Spark's own streaming deduplication on ``reading_id`` (any copy
gives the same values); ``dedup_readings`` keeps exactly the earliest copy
with a streaming aggregation.  All state lives in Spark's state store.

Deduplication state holds every reading id seen, which keeps results exact
however late a repeat arrives; on large clusters use the RocksDB state store
provider so that state lives on local disk instead of the JVM heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from statura.functions.times import MICROS_PER_HOUR, micros_between, utc_hour_start
from statura.operators.latest import Order
from statura.operators.upsert import accumulate_delta, read_accumulated, read_upserted, upsert_delta
from statura.sources import snapshot
from statura.streaming.common import batch_folder


def first_delivery_updates(readings: DataFrame) -> DataFrame:
    """Per reading_id: its earliest copy so far and when the id was first and last seen.

    A streaming aggregation keeps, per id, the earliest copy (``min_by`` on
    received_at), the first and last batch timestamps in which the id
    appeared and the latest arrival time.  Run in update mode, each
    micro-batch emits the ids it touched; ``new_first_deliveries`` keeps those
    seen for the first time.  Batch timestamps increase from batch to batch
    (each is taken when the batch is planned, after the previous one
    finished) and are replayed from the offset log after a restart.
    """
    cols = [c for c in readings.columns if c != "reading_id"]
    return (
        readings.withColumn("_t", F.current_timestamp())
        .groupBy("reading_id")
        .agg(
            F.min_by(F.struct(*cols), "received_at").alias("_first"),
            F.min("_t").alias("_t0"),
            F.max("_t").alias("_t1"),
            F.max("received_at").alias("_arrived"),
        )
    )


def new_first_deliveries(batch: DataFrame) -> DataFrame:
    """From one micro-batch of ``first_delivery_updates``: readings new in it, as their first copy."""
    return batch.where(F.col("_t0") == F.col("_t1")).select("reading_id", "_first.*")


def dedup_readings(readings: DataFrame, out_dir: str, checkpoint_dir: str):
    """Writer that appends each reading once, as its earliest delivery, to ``out_dir``.

    Each micro-batch writes its own folder once; a replayed batch finds it
    committed and writes nothing again.
    """

    def append_new(batch: DataFrame, batch_id: int) -> None:
        snapshot.write_once(new_first_deliveries(batch), batch_folder(out_dir, batch_id))

    return (
        first_delivery_updates(readings)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(append_new)
    )


def read_deduped(spark, out_dir: str, schema) -> DataFrame:
    """The deduplicated readings written by ``dedup_readings``."""
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(out_dir)


ALERT_COLUMNS = ["reading_id", "person_id", "station", "height", "measured_at"]


def tall_alerts(readings: DataFrame, out_dir: str, checkpoint_dir: str, threshold: int = 200):
    """Writer that appends one alert per reading whose first delivery has height >= threshold."""

    def append_new(batch: DataFrame, batch_id: int) -> None:
        tall = new_first_deliveries(batch).where(F.col("height") >= F.lit(threshold))
        snapshot.write_once(tall.select(*ALERT_COLUMNS), batch_folder(out_dir, batch_id))

    return (
        first_delivery_updates(readings)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(append_new)
    )


def read_tall_alerts(spark, out_dir: str) -> DataFrame:
    """The alerts written by ``tall_alerts``."""
    return read_deduped(spark, out_dir, StructType(READING_FIELDS)).select(*ALERT_COLUMNS)


MEANS_SCHEMA = StructType([StructField("gender", StringType()), StructField("n", LongType()), StructField("total", LongType())])


def running_means(readings: DataFrame, table_dir: str, checkpoint_dir: str, compact_every: int = 10):
    """Writer keeping per-gender (n, total) over the first delivery of each reading.

    Each micro-batch adds the counts of the readings that are new in it as a
    delta (merge-on-read).
    """

    def add(batch: DataFrame, batch_id: int) -> None:
        first = new_first_deliveries(batch).where(F.col("height").isNotNull())
        counts = first.groupBy("gender").agg(F.count(F.lit(1)).alias("n"), F.sum("height").alias("total"))
        accumulate_delta(table_dir, counts, ["gender"], ["n", "total"], batch_id, compact_every)

    return (
        first_delivery_updates(readings)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(add)
    )


def read_running_means(spark, table_dir: str) -> DataFrame:
    """The current per-gender running table with its mean."""
    cur = read_accumulated(spark, table_dir, MEANS_SCHEMA, ["gender"], ["n", "total"])
    return cur.select("gender", "n", "total", (F.col("total") / F.col("n")).alias("mean"))


READING_FIELDS = [
    StructField("reading_id", LongType()),
    StructField("person_id", LongType()),
    StructField("station", StringType()),
    StructField("gender", StringType()),
    StructField("height", IntegerType()),
    StructField("measured_at", TimestampType()),
    StructField("received_at", TimestampType()),
]
LATEST_COLUMNS = ["reading_id", "gender", "height", "measured_at"]
LATEST_SCHEMA = StructType(
    [
        StructField("person_id", LongType()),
        StructField("reading_id", LongType()),
        StructField("gender", StringType()),
        StructField("height", IntegerType()),
        StructField("measured_at", TimestampType()),
    ]
)
# The newest reading wins: greatest measured_at, then greatest reading_id.
NEWEST_FIRST = [Order("measured_at", descending=True), Order("reading_id", descending=True)]


def latest_per_person(readings: DataFrame, table_dir: str, checkpoint_dir: str, compact_every: int = 10):
    """Writer that upserts each person's newest reading (greatest measured_at, then reading_id).

    Merge-on-read: each micro-batch writes only its own per-person winners;
    every ``compact_every`` batches a compacted base is written.  Read the
    table with ``read_latest_per_person``.
    """
    with_height = readings.where(F.col("height").isNotNull()).select("person_id", *LATEST_COLUMNS)

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_delta(table_dir, batch, ["person_id"], NEWEST_FIRST, LATEST_COLUMNS, batch_id, compact_every)

    return with_height.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(merge)


def read_latest_per_person(spark, table_dir: str) -> DataFrame:
    """The current latest-reading table: person_id, reading_id, gender, height, measured_at."""
    return read_upserted(spark, table_dir, LATEST_SCHEMA, ["person_id"], NEWEST_FIRST, LATEST_COLUMNS)


WINDOW_COLUMNS = "window_start TIMESTAMP, gender STRING, n BIGINT, total BIGINT, highest INT"


def hourly_stats(readings: DataFrame, out_dir: str, state_dir: str, late_dir: str, checkpoint_dir: str, lateness_s: int = 7200):
    """Writer of hourly event-time statistics per gender, appending each window once it is final.

    Only the first delivery of a reading counts.  It is late, and goes to the
    side output instead of the windows, when it arrived more than
    ``lateness_s`` after it was measured.  Files arrive in received_at order,
    so once the newest arrival is ``t`` no future on-time reading can fall
    before ``t - lateness``: windows ending by then are final and appended;
    open windows stay in a versioned state table keyed by the batch id.
    ``flush_open_windows`` closes the rest at the end of input.

    Spark's ``withWatermark`` is not used for this: its watermark follows the
    largest event time seen, while lateness here is each reading's own
    arrival delay, and windows still open when the input ends must be
    emitted, which append mode never does.
    """
    lateness = F.lit(lateness_s * 1_000_000)

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Read the micro-batch once: its rows go to a per-batch folder first.
        arrivals = batch_folder(f"{state_dir}/arrivals", batch_id)
        snapshot.write_once(batch.select((F.col("_t0") == F.col("_t1")).alias("_new"), "_arrived", "reading_id", "_first.*"), arrivals)
        rows = spark.read.parquet(arrivals)
        first = rows.where("_new").drop("_new", "_arrived")
        late = micros_between(F.col("measured_at"), F.col("received_at")) > lateness
        partial = (
            first.where(~late & F.col("height").isNotNull())
            .groupBy(utc_hour_start(F.col("measured_at")).alias("window_start"), "gender")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("height").cast("bigint").alias("total"), F.max("height").alias("highest"))
        )
        prev = snapshot.read_before(spark, f"{state_dir}/windows", batch_id)
        both = partial if prev is None else prev.unionByName(partial)
        state = both.groupBy("window_start", "gender").agg(
            F.sum("n").alias("n"), F.sum("total").cast("bigint").alias("total"), F.max("highest").alias("highest")
        )
        prev_clock = snapshot.read_before(spark, f"{state_dir}/clock", batch_id)
        clock_rows = rows.select(F.unix_micros("_arrived").alias("t"))
        if prev_clock is not None:
            clock_rows = clock_rows.unionByName(prev_clock.select("t"))
        clock = clock_rows.agg(F.max("t").alias("t"))
        watermark = clock.select("t").scalar() - lateness
        final = F.unix_micros("window_start") + F.lit(MICROS_PER_HOUR) <= watermark
        state = state.withColumn("final", F.coalesce(final, F.lit(False))).persist()
        try:
            snapshot.write_once(state.where("final").drop("final"), batch_folder(out_dir, batch_id))
            snapshot.write_once(first.where(late), batch_folder(late_dir, batch_id))
            snapshot.write_version(state.where(~F.col("final")).drop("final"), f"{state_dir}/windows", batch_id)
            snapshot.write_version(clock, f"{state_dir}/clock", batch_id)
        finally:
            state.unpersist()

    return (
        first_delivery_updates(readings)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(process)
    )


def flush_open_windows(spark, out_dir: str, state_dir: str) -> None:
    """At the end of input, append the windows still open (once: a repeated flush adds nothing)."""
    cur = snapshot.read_current(spark, f"{state_dir}/windows")
    if cur is not None:
        snapshot.write_once(cur, f"{out_dir.rstrip('/')}/batch_id=final")


def read_late_readings(spark, late_dir: str) -> DataFrame:
    """Late first deliveries of the hourly job: the reading, the window it missed and its delay in seconds."""
    late = spark.read.schema(StructType(READING_FIELDS)).option("recursiveFileLookup", "true").parquet(late_dir)
    delay = micros_between(F.col("measured_at"), F.col("received_at")) / F.lit(1_000_000.0)
    return late.select(
        *[f.name for f in READING_FIELDS],
        utc_hour_start(F.col("measured_at")).alias("missed_window"),
        delay.alias("delay_s"),
    )


def read_hourly_stats(spark, out_dir: str) -> DataFrame:
    """Finished windows: window_start, gender, n, mean, highest.

    Appended rows are mergeable states, so they are merged per window and
    gender: if a file ever arrives out of received_at order and a window gets
    a second appended part, the result is still exact.
    """
    rows = spark.read.schema(WINDOW_COLUMNS).option("recursiveFileLookup", "true").parquet(out_dir)
    merged = rows.groupBy("window_start", "gender").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total"), F.max("highest").alias("highest")
    )
    return merged.select("window_start", "gender", "n", (F.col("total") / F.col("n")).alias("mean"), "highest")


STATION_KEYS = ["station", "hour"]
DELIVERIES_SCHEMA = StructType(
    [StructField("station", StringType()), StructField("hour", TimestampType()), StructField("deliveries", LongType())]
)
FIRST_SCHEMA = StructType(
    [
        StructField("station", StringType()),
        StructField("hour", TimestampType()),
        StructField("readings", LongType()),
        StructField("late", LongType()),
    ]
)


def station_deliveries(readings: DataFrame, table_dir: str, checkpoint_dir: str, compact_every: int = 10):
    """Writer counting every delivery per station and UTC hour of arrival.

    Counts are additive across micro-batches, so no streaming state is
    needed: each batch adds its own counts as a delta (merge-on-read).
    """

    def add(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("station", utc_hour_start(F.col("received_at")).alias("hour")).agg(
            F.count(F.lit(1)).alias("deliveries")
        )
        accumulate_delta(table_dir, counts, STATION_KEYS, ["deliveries"], batch_id, compact_every)

    return readings.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(add)


def station_first_deliveries(readings: DataFrame, table_dir: str, checkpoint_dir: str, lateness_s: int = 7200, compact_every: int = 10):
    """Writer counting first deliveries, and late ones among them, per station and UTC hour of arrival."""
    lateness = F.lit(lateness_s * 1_000_000)

    def add(batch: DataFrame, batch_id: int) -> None:
        first = new_first_deliveries(batch)
        late = micros_between(F.col("measured_at"), F.col("received_at")) > lateness
        counts = first.groupBy("station", utc_hour_start(F.col("received_at")).alias("hour")).agg(
            F.count(F.lit(1)).alias("readings"), F.count_if(late).alias("late")
        )
        accumulate_delta(table_dir, counts, STATION_KEYS, ["readings", "late"], batch_id, compact_every)

    return (
        first_delivery_updates(readings)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(add)
    )


def read_station_health(spark, deliveries_dir: str, first_dir: str) -> DataFrame:
    """station, hour, deliveries, readings, repeats and late, from the two station tables."""
    d = read_accumulated(spark, deliveries_dir, DELIVERIES_SCHEMA, STATION_KEYS, ["deliveries"])
    f = read_accumulated(spark, first_dir, FIRST_SCHEMA, STATION_KEYS, ["readings", "late"])
    joined = d.alias("d").join(
        f.alias("f"), F.col("d.station").eqNullSafe(F.col("f.station")) & (F.col("d.hour") == F.col("f.hour")), "left"
    )
    readings_n = F.coalesce(F.col("f.readings"), F.lit(0)).cast("bigint")
    return joined.select(
        F.col("d.station").alias("station"),
        F.col("d.hour").alias("hour"),
        F.col("d.deliveries").cast("bigint").alias("deliveries"),
        readings_n.alias("readings"),
        (F.col("d.deliveries") - readings_n).cast("bigint").alias("repeats"),
        F.coalesce(F.col("f.late"), F.lit(0)).cast("bigint").alias("late"),
    )
