"""Write a table's accepted rows and its rejected rows in one pass.

Load jobs produce typed rows and a quarantine from the same parse.  Writing
them as two partitions (``kind=rows`` and ``kind=quarantine``) of one output
lets Spark route every row in a single scan of the input instead of parsing
it twice; readers select one kind with partition pruning.  Each task keeps a
file of either kind open, so rows are written as they come, without a sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from statura.sources.snapshot import is_committed

ROWS = "rows"
QUARANTINE = "quarantine"
_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def write_rows_and_quarantine(tagged: DataFrame, accepted: str, path: str, mode: str = "errorifexists") -> None:
    """Write ``tagged`` once, split by the boolean column ``accepted`` into ``kind`` partitions.

    ``mode="once"`` skips a folder that an earlier attempt already committed
    (for outputs keyed by a micro-batch id).
    """
    kind = F.when(F.col(accepted), F.lit(ROWS)).otherwise(F.lit(QUARANTINE))
    out = tagged.withColumn("kind", kind).drop(accepted)
    if mode == "once":
        if is_committed(tagged.sparkSession, path):
            return
        mode = "overwrite"
    conf = tagged.sparkSession.conf
    before = conf.get(_OPEN_FILES)
    conf.set(_OPEN_FILES, "2")  # one per kind
    try:
        out.write.mode(mode).partitionBy("kind").parquet(path)
    finally:
        conf.set(_OPEN_FILES, before)


def read_kind(spark: SparkSession, path: str, schema: StructType, kind: str, columns: list[str]) -> DataFrame:
    """One kind of a split output (empty when that kind has no rows)."""
    full = StructType([*schema.fields, StructField("kind", StringType())])
    return spark.read.schema(full).parquet(path).where(F.col("kind") == kind).select(*columns)
