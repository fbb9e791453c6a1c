"""Streaming ingest of uploaded line files.

Each arriving file holds whole source files of raw lines (src_file, line_no,
line).  Every micro-batch is parsed strictly once and written as typed rows
and quarantined lines (two kinds of one output) into a folder named by the
batch id; a batch replayed after a failure finds its committed folder and
skips it (or replaces its own uncommitted attempt), so no row is lost or
doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from statura.plans.line_reports import QUARANTINE_COLUMNS, TAGGED_SCHEMA, write_loaded_lines
from statura.sources.split_write import QUARANTINE, ROWS
from statura.streaming.common import batch_folder

_OUTPUT_SCHEMA = StructType([*TAGGED_SCHEMA.fields, StructField("batch_id", StringType()), StructField("kind", StringType())])


def ingest_lines(lines: DataFrame, out_dir: str, checkpoint_dir: str):
    """Writer that parses each micro-batch and appends valid rows and quarantined lines."""

    def process(batch: DataFrame, batch_id: int) -> None:
        write_loaded_lines(batch, batch_folder(out_dir, batch_id), mode="once")

    return lines.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(process)


def _ingested(spark: SparkSession, out_dir: str, kind: str) -> DataFrame:
    return spark.read.schema(_OUTPUT_SCHEMA).parquet(out_dir).where(F.col("kind") == kind)


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    """The ingested rows: src_file, line_no, gender, height."""
    return _ingested(spark, out_dir, ROWS).select("src_file", "line_no", "gender", "height")


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """The quarantined lines: src_file, line_no, line, reason."""
    return _ingested(spark, out_dir, QUARANTINE).select(*QUARANTINE_COLUMNS)
