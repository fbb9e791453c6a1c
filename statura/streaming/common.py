"""Stream sources, schemas and the run-until-drained helper."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

READINGS_SCHEMA = StructType(
    [
        StructField("reading_id", LongType()),
        StructField("person_id", LongType()),
        StructField("station", StringType()),
        StructField("gender", StringType()),
        StructField("height", IntegerType()),
        StructField("measured_at", TimestampType()),
        StructField("received_at", TimestampType()),
    ]
)

LINES_SCHEMA = StructType(
    [StructField("src_file", StringType()), StructField("line_no", LongType()), StructField("line", StringType())]
)


def landing_stream(spark: SparkSession, landing_dir: str, schema: StructType, max_files_per_trigger: int | None = 1) -> DataFrame:
    """A stream of the Parquet files arriving in ``landing_dir``, oldest first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def start_query(writer: DataStreamWriter, spark: SparkSession | None = None, state_partitions: int | None = None):
    """Start a streaming query, optionally fixing its number of state partitions.

    Stateful operators keep ``spark.sql.shuffle.partitions`` partitions of
    state for the life of a checkpoint (restarts reuse the recorded number),
    so it is chosen once, at the first start, from the expected state size.
    The session setting is changed only while the query starts.
    """
    if spark is None or state_partitions is None:
        return writer.start()
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, before)


def run_until_drained(writer: DataStreamWriter, spark: SparkSession | None = None, state_partitions: int | None = None) -> None:
    """Process everything available now (in as many batches as the source allows), then stop."""
    query = start_query(writer.trigger(availableNow=True), spark, state_partitions)
    query.awaitTermination()


def batch_folder(path: str, batch_id: int) -> str:
    """Output folder of one micro-batch; written once, so a replayed batch adds nothing twice."""
    return f"{path.rstrip('/')}/batch_id={batch_id}"
