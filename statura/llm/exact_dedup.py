"""Exact deduplication of documents as a stateful stream.

Every document's digest passes through a stream whose disk-backed state keeps,
for each digest ever seen and without expiry, how many documents had it, the
id of the one to keep and where its content lies.  A later run over new files
with the same state folder continues from there, and files it is given again
change nothing.  Documents that share a digest, also with one of an earlier
run, are then compared byte by byte, so a collision never merges two texts.

Texts are equal when they are identical after deleting spaces, tabs, line
ends, vertical tabs and form feeds.  Of equal texts the longest original (in
code points) stays, then the one with the smallest id, then the first stored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statura.sources.snapshot import exists
from statura.sources.tables import read_table
from statura.sources.workdir import fresh_dir, staged
from statura.streaming.common import batch_folder, run_until_drained

STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "200",
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",  # open stores hold disk space ahead of need
}


WRITTEN = "located-documents"


def place() -> Column:
    """File and position where a row is stored."""
    return F.concat_ws("#", F.col("_metadata.file_path"), F.col("_metadata.row_index"))


def squeezed(text: Column) -> Column:
    """The text without its white space; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    for space in " \t\n\v\f\r":
        text = F.replace(text, F.lit(space), F.lit(""))
    return text


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _is_parquet_scan(docs: DataFrame) -> bool:
    """Whether every row is one stored row of a Parquet file."""
    plan = docs._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter", "SubqueryAlias"):
        plan = plan.children().head()
    return plan.nodeName() == "LogicalRelation" and plan.toString().strip().endswith("parquet")


def with_locator(docs: DataFrame) -> DataFrame:
    """Columns ``row`` (the whole document) and ``at`` (file and position where it is stored).

    Tables that are not plain scans of Parquet files are written first, so
    that every row has a place of its own.
    """
    if "_metadata" in map(str.lower, docs.columns) or not _is_parquet_scan(docs):
        return staged(docs.select(F.struct("*").alias("row")), WRITTEN).select("row", place().alias("at"))
    return docs.select(F.struct("*").alias("row"), place().alias("at"))


def keepers(fingerprints: DataFrame, state_dir: str) -> DataFrame:
    """Pass new fingerprints through the state; all digests with their size and document to keep.

    Documents that an earlier run has passed on are known by their place and not counted again.
    """
    spark = fingerprints.sparkSession
    landing, changes = f"{state_dir}/landing", f"{state_dir}/changes"
    if exists(spark, landing):
        before = spark.read.schema(fingerprints.schema).parquet(landing)
        fingerprints = fingerprints.join(before.select("at"), "at", "left_anti").select(fingerprints.columns)
    fingerprints.write.mode("append").parquet(landing)
    groups = (
        spark.readStream.schema(fingerprints.schema).parquet(landing)
        .groupBy("digest")
        .agg(F.count("*").alias("group_size"), F.min(F.struct(-F.col("length"), F.col("id").isNull(), "id", "at")).alias("keep"))
    )

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_folder(changes, batch_id))

    before = {key: spark.conf.get(key, None) for key in STATE_STORE}
    for key, value in STATE_STORE.items():
        spark.conf.set(key, value)
    try:
        writer = groups.writeStream.outputMode("update").option("checkpointLocation", f"{state_dir}/state").foreachBatch(write_changes)
        run_until_drained(writer)
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    latest = spark.read.schema(groups.schema).parquet(changes).groupBy("digest")
    latest = latest.agg(F.max("group_size").alias("group_size"), F.min("keep").alias("keep"))
    return staged(latest.select("digest", "group_size", F.col("keep.id").alias("keep_id"), F.col("keep.at").alias("keep_at")), "keepers")


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    digest: Callable[[Column], Column] = sha256,
    state_dir: str | None = None,
) -> DataFrame:
    """One row per document: id, at, digest, keep_id, keep_at, group_size.

    A document stays when ``at`` equals ``keep_at``.  Null and blank texts are
    equal to each other; repeated rows are copies even when they repeat the
    id; a null id comes after all others.  An empty table gives no rows.
    """
    return located_duplicates(with_locator(docs), id_col, text_col, digest, state_dir)


def fingerprinted(located: DataFrame, id_col: str, text_col: str, digest: Callable[[Column], Column]) -> DataFrame:
    """Columns id, at, length, squeezed (the text that counts) and its digest."""
    text = F.col("row")[text_col]
    rows = located.select(F.col("row")[id_col].alias("id"), "at", F.char_length(F.coalesce(text, F.lit(""))).alias("length"), squeezed(text).alias("squeezed"))
    return rows.withColumn("digest", digest(F.col("squeezed")))


def earlier_documents(fingerprints: DataFrame, repeated: DataFrame, state_dir: str) -> list[DataFrame]:
    """Documents of earlier runs, read from where they are stored, whose digest may be among the repeated ones."""
    spark = fingerprints.sparkSession
    landed = spark.read.schema(fingerprints.schema).parquet(f"{state_dir}/landing")
    old = landed.join(fingerprints.select("at"), "at", "left_anti").join(repeated, F.xxhash64("digest") == F.col("mark"), "left_semi")
    old = staged(old.select("at"), "earlier")
    files = [r[0] for r in old.select(F.substring_index("at", "#", 1)).distinct().collect()]  # one row per file
    written = [f for f in files if f"/{WRITTEN}-" in f]
    found = [spark.read.parquet(*written).select("row", place().alias("at"))] if written else []
    if plain := [f for f in files if f not in written]:
        found.append(spark.read.parquet(*plain).select(F.struct("*").alias("row"), place().alias("at")))
    return [docs.join(old, "at", "left_semi") for docs in found]


def located_duplicates(located: DataFrame, id_col: str, text_col: str, digest: Callable[[Column], Column] = sha256, state_dir: str | None = None) -> DataFrame:
    """``exact_duplicates`` of documents that already have their locator."""
    rows = fingerprinted(located, id_col, text_col, digest)
    fingerprints = staged(rows.drop("squeezed"), "fingerprints")
    groups = keepers(fingerprints, state_dir or fresh_dir(located.sparkSession, "dedup-state"))

    # Only documents that share a digest are compared; grouping by the whole text compares their bytes.
    repeated = groups.where("group_size > 1")
    if state_dir:
        repeated = repeated.join(fingerprints, "digest", "left_semi")
    repeated = staged(repeated.select(F.xxhash64("digest").alias("mark")), "repeated")
    hits = rows.join(repeated, F.xxhash64("digest") == F.col("mark"), "left_semi")
    for docs in earlier_documents(fingerprints, repeated, state_dir) if state_dir else []:
        hits = hits.unionByName(fingerprinted(docs, id_col, text_col, digest))
    texts = hits.groupBy("digest", "squeezed").agg(F.count("*").alias("n"))
    collided = staged(texts.groupBy("digest").agg(F.count("*").alias("texts")).where("texts > 1").select("digest"), "collisions")
    found = fingerprints.join(groups, "digest").select("id", "at", "digest", "keep_id", "keep_at", "group_size")
    if collided.isEmpty():
        return found
    exact = hits.join(collided, "digest")
    best = F.min(F.struct(-F.col("length"), F.col("id").isNull(), "id", "at"))
    apart = exact.groupBy("digest", "squeezed").agg(F.count("*").alias("group_size"), best.alias("keep"))
    apart = exact.join(apart, ["digest", "squeezed"]).join(fingerprints.select("at"), "at", "left_semi")
    apart = apart.select("id", "at", "digest", F.col("keep.id").alias("keep_id"), F.col("keep.at").alias("keep_at"), "group_size")
    return found.join(collided, "digest", "left_anti").select(apart.columns).unionByName(apart)


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that stay, with all their columns.

    Null, empty and blank texts are equal to each other; repeated rows and ids
    are copies, a null id comes after all others, and an empty table stays empty.
    """
    located = with_locator(docs)
    kept = located_duplicates(located, id_col, text_col).where("at = keep_at").select("at")
    return located.join(kept, "at", "left_semi").select("row.*")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the copy that stays, the number of equal documents and the text's digest."""
    found = exact_duplicates(read_table(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", (F.col("at") == F.col("keep_at")).alias("kept"), F.col("digest").alias("text_sha256"))
