"""Keyed upserts, latest-per-key style.

``upsert_first`` combines the current snapshot version with incoming rows
and, per key, keeps the first row under an ordering; the result becomes the
next version (a full rewrite, right for batch merges).  ``upsert_delta`` is
the merge-on-read form for streams: each batch writes only its own winners,
and a compacted base is written every few batches.  Both are plain
aggregations (see ``latest.first_per_key``), and applying the same updates
twice yields the same table, so replays are safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from statura.operators.latest import Order, first_per_key
from statura.sources import snapshot


def upsert_first(
    table_path: str, updates: DataFrame, keys: Sequence[str], order: Sequence[Order], columns: Sequence[str], version: int | None = None
) -> DataFrame:
    """Merge ``updates`` into the table at ``table_path`` keeping the first row per key.

    With ``version`` given, the merge starts from the latest version below it,
    so writing the same version twice is idempotent.  Returns the written
    version as read back from storage.
    """
    spark = updates.sparkSession
    current = snapshot.read_current(spark, table_path) if version is None else snapshot.read_before(spark, table_path, version)
    incoming = updates.select(*keys, *columns)
    combined = incoming if current is None else current.select(*keys, *columns).unionByName(incoming)
    written = snapshot.write_version(first_per_key(combined, keys, order, columns), table_path, version)
    return spark.read.parquet(snapshot.version_path(table_path, written))


def _deltas(spark, table_path: str, schema: StructType, after: int | None, upto: int | None) -> DataFrame | None:
    """Delta rows with after < batch_id <= upto (partition pruning on the batch id)."""
    folder = f"{table_path.rstrip('/')}/deltas"
    if not snapshot.exists(spark, folder):
        return None
    full = StructType([*schema.fields, StructField("batch_id", LongType())])
    rows = spark.read.schema(full).parquet(folder)
    if after is not None:
        rows = rows.where(F.col("batch_id") > after)
    if upto is not None:
        rows = rows.where(F.col("batch_id") <= upto)
    return rows.drop("batch_id")


def upsert_delta(
    table_path: str,
    updates: DataFrame,
    keys: Sequence[str],
    order: Sequence[Order],
    columns: Sequence[str],
    batch_id: int,
    compact_every: int = 10,
) -> None:
    """Merge-on-read upsert: write this batch's winners as a delta, compact now and then.

    Each call writes only the first row per key of ``updates`` to
    ``deltas/batch_id=<n>`` (written once, so replays add nothing), which
    costs in proportion to the batch, not the table.  Every
    ``compact_every`` batches the latest base version and the newer deltas
    are merged into a new base version numbered by the batch.  Nothing is
    deleted; readers use ``read_upserted``.
    """
    spark = updates.sparkSession
    winners = first_per_key(updates.select(*keys, *columns), keys, order, columns)
    snapshot.write_once(winners, f"{table_path.rstrip('/')}/deltas/batch_id={batch_id}")
    if (batch_id + 1) % compact_every == 0:
        current = read_upserted(spark, table_path, winners.schema, keys, order, columns, upto=batch_id)
        snapshot.write_version(current, f"{table_path.rstrip('/')}/base", batch_id)


def read_upserted(
    spark, table_path: str, schema: StructType, keys: Sequence[str], order: Sequence[Order], columns: Sequence[str], upto: int | None = None
) -> DataFrame:
    """Current table of ``upsert_delta``: the latest base merged with the deltas written after it."""
    base_path = f"{table_path.rstrip('/')}/base"
    version = snapshot.latest_version(spark, base_path, upto)
    base = spark.read.schema(schema).parquet(snapshot.version_path(base_path, version)) if version is not None else None
    deltas = _deltas(spark, table_path, schema, version, upto)
    parts = [p.select(*keys, *columns) for p in (base, deltas) if p is not None]
    if not parts:
        return spark.createDataFrame([], schema)
    both = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return first_per_key(both, keys, order, columns)


def accumulate_delta(
    table_path: str, counts: DataFrame, keys: Sequence[str], sums: Sequence[str], batch_id: int, compact_every: int = 10
) -> None:
    """Merge-on-read accumulation of additive counts per key.

    Each call writes this batch's per-key sums to ``deltas/batch_id=<n>``
    (written once); every ``compact_every`` batches the base and newer
    deltas are summed into a new base version.  Readers use
    ``read_accumulated``.
    """
    per_key = counts.groupBy(*keys).agg(*[F.sum(c).cast("bigint").alias(c) for c in sums])
    snapshot.write_once(per_key, f"{table_path.rstrip('/')}/deltas/batch_id={batch_id}")
    if (batch_id + 1) % compact_every == 0:
        total = read_accumulated(counts.sparkSession, table_path, per_key.schema, keys, sums, upto=batch_id)
        snapshot.write_version(total, f"{table_path.rstrip('/')}/base", batch_id)


def read_accumulated(
    spark, table_path: str, schema: StructType, keys: Sequence[str], sums: Sequence[str], upto: int | None = None
) -> DataFrame:
    """Current totals of ``accumulate_delta``: the latest base plus the deltas written after it."""
    base_path = f"{table_path.rstrip('/')}/base"
    version = snapshot.latest_version(spark, base_path, upto)
    base = spark.read.schema(schema).parquet(snapshot.version_path(base_path, version)) if version is not None else None
    deltas = _deltas(spark, table_path, schema, version, upto)
    parts = [p.select(*keys, *sums) for p in (base, deltas) if p is not None]
    if not parts:
        return spark.createDataFrame([], schema)
    both = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return both.groupBy(*keys).agg(*[F.sum(c).cast("bigint").alias(c) for c in sums])
