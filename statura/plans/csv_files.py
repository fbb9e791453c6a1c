"""Jobs over whole uploaded CSV files (``height_files``: path, content).

Each row is one file.  Records are split out of ``content`` inside the JVM
(see ``functions.csv_records``); files whose name starts with ``_`` are
skipped.  A record is *good* when it has exactly four fields, is not
malformed, its first field is an id (ASCII digits within 64-bit range) and
its third field is empty or a strict 32-bit integer.  Per-file figures are
computed within each file's row with higher-order functions, so they need no
shuffle; files are bounded in size while their number grows with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from statura.functions.csv_records import record_fields, split_records
from statura.functions.fields import strict_bigint_unsigned, strict_int
from statura.sources.folders import scan_folder
from statura.sources.split_write import ROWS, read_kind, write_rows_and_quarantine
from statura.sources.tables import read_table
from statura.sources.workdir import fresh_dir

FILES = "height_files"
# A file has at least one record exactly when some line is not empty.
_HAS_NONEMPTY_LINE = r"[^\r\n]|\r(?!\n)"


def visible_files(files: DataFrame, path: str = "path") -> DataFrame:
    """Files whose name (text after the last '/') does not start with '_'."""
    name = F.regexp_extract(F.col(path), r"([^/]*)$", 1)
    return files.where(~name.startswith("_"))


def _typed(rec: Column) -> Column:
    """A parsed record struct: raw text, fields, typed values and the good flag."""
    fields = record_fields(rec["raw"], rec["malformed"])
    return F.struct(rec["raw"].alias("raw"), rec["malformed"].alias("malformed"), fields.alias("fields"))


def _with_types(r: Column) -> Column:
    f = r["fields"]
    third = F.get(f, 2)
    id_ = strict_bigint_unsigned(F.get(f, 0))
    height = F.when(third == "", F.lit(None).cast("int")).otherwise(strict_int(third))
    good = (~r["malformed"]) & (F.size(f) == 4) & id_.isNotNull() & ((third == "") | height.isNotNull())
    return F.struct(
        r["raw"].alias("raw"),
        r["fields"].alias("fields"),
        good.alias("good"),
        id_.alias("id"),
        F.get(f, 1).alias("gender"),
        height.alias("height"),
        F.nullif(F.get(f, 3), F.lit("")).alias("note"),
    )


def parse_files(files: DataFrame, path: str = "path", content: str = "content") -> DataFrame:
    """(path, records): every visible file with its array of parsed, typed records."""
    recs = F.transform(F.transform(split_records(F.col(content)), _typed), _with_types)
    return visible_files(files, path).select(F.col(path).alias("path"), recs.alias("records"))


def file_records(parsed: DataFrame) -> DataFrame:
    """One row per record: path, record_no (1-based, blank lines not counted) and the record fields.

    ``posexplode_outer`` plus a NULL filter, rather than ``posexplode``: for
    the plain generator Spark infers a ``size(records) > 0`` filter below it,
    which would evaluate the whole parse of every file a second time.
    """
    return (
        parsed.select("path", F.posexplode_outer("records").alias("pos", "r"))
        .where(F.col("pos").isNotNull())
        .select("path", (F.col("pos") + 1).cast("bigint").alias("record_no"), "r.*")
    )


def quoted_csv_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first n records, taking files by path and records in file order.

    Only the first n visible files that hold a record can contribute, so only
    those are parsed; the scan for them is a bounded top-n.
    """
    files = read_table(spark, data_dir, FILES, ["path", "content"])
    first = visible_files(files).where(F.col("content").rlike(_HAS_NONEMPTY_LINE)).orderBy("path").limit(n)
    recs = file_records(parse_files(first))
    return recs.orderBy("path", "record_no").limit(n).select("path", "record_no", "fields")


def csv_load(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Good records as (path, record_no, id, gender, height, note), and the quarantine."""
    recs = file_records(parse_files(files))
    good = recs.where("good").select(*GOOD_COLUMNS)
    bad = recs.where(~F.col("good")).select(*QUARANTINE_COLUMNS)
    return good, bad


GOOD_COLUMNS = ["path", "record_no", "id", "gender", "height", "note"]
QUARANTINE_COLUMNS = ["path", "record_no", "raw"]
RECORD_SCHEMA = StructType(
    [
        StructField("path", StringType()),
        StructField("record_no", LongType()),
        StructField("id", LongType()),
        StructField("gender", StringType()),
        StructField("height", IntegerType()),
        StructField("note", StringType()),
        StructField("raw", StringType()),
    ]
)


def quoted_csv_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse every uploaded CSV file into a typed table, quarantining bad records.

    One pass writes ``<out>/kind=rows`` (typed good records) and
    ``<out>/kind=quarantine`` (path, record_no and raw text); returns the rows.
    """
    recs = file_records(parse_files(read_table(spark, data_dir, FILES, ["path", "content"])))
    good = F.col("good")
    tagged = recs.select(
        "path",
        "record_no",
        F.when(good, F.col("id")).alias("id"),
        F.when(good, F.col("gender")).alias("gender"),
        F.when(good, F.col("height")).alias("height"),
        F.when(good, F.col("note")).alias("note"),
        F.when(~good, F.col("raw")).alias("raw"),
        good.alias("_ok"),
    )
    out = out_dir or fresh_dir(spark, "quoted-csv-load")
    write_rows_and_quarantine(tagged, "_ok", out)
    return read_kind(spark, out, RECORD_SCHEMA, ROWS, GOOD_COLUMNS)


def csv_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: records, good records, and count and mean height per gender of good records.

    A file without any good record with a height gets one row with gender NULL.
    """
    parsed = parse_files(read_table(spark, data_dir, FILES, ["path", "content"]))
    records = parsed.select("path", F.explode_outer("records").alias("r"))
    counted = F.coalesce(F.col("r.good") & F.col("r.height").isNotNull(), F.lit(False))
    groups = records.groupBy("path", counted.alias("counted"), F.when(counted, F.col("r.gender")).alias("gender")).agg(
        F.count("r").alias("all"), F.count_if("r.good").alias("good"), F.sum("r.height").alias("total")
    )
    # The window runs over the few groups of a file.
    file = Window.partitionBy("path")
    whole = groups.select(
        "path", "gender", "counted", "total", F.col("all").alias("n"),
        F.sum("all").over(file).alias("records"), F.sum("good").over(file).alias("good"), F.max("counted").over(file).alias("any"),
    )
    return whole.where(F.col("counted") == F.col("any")).select(
        "path", "gender", "records", "good", F.when(F.col("counted"), F.col("n")).otherwise(F.lit(0)).cast("bigint").alias("n"),
        F.when(F.col("counted"), F.col("total") / F.col("n")).alias("mean"),
    )


def csv_height_means_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, 64-bit total and mean height per gender over the good records of all CSV files.

    The means job for the CSV intake path: only good records with a height
    count; gender is the unquoted field verbatim.  Per-file records are
    exploded inside each file's row and aggregated with a partial
    aggregation, so no file's records are gathered in one place.
    """
    recs = file_records(parse_files(read_table(spark, data_dir, FILES, ["path", "content"])))
    good = recs.where(F.col("good") & F.col("height").isNotNull())
    sums = good.groupBy("gender").agg(F.count(F.lit(1)).alias("n"), F.sum("height").cast("bigint").alias("total"))
    return sums.select("gender", "n", "total", (F.col("total") / F.col("n")).alias("mean"))


LINE_SCHEMA = StructType([StructField("path", StringType()), StructField("line_no", LongType()), StructField("record_no", LongType()), StructField("line", StringType())])


def csv_folder_to_lines(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Convert a folder of uploaded CSV files to plain ``id,gender,height`` lines: path, line_no, line.

    Good records without a height, or with a comma or line end in the gender,
    cannot be such a line.  They go to ``<out_dir>/records/kind=quarantine``
    with path and record_no.  ``<out_dir>/text`` holds the lines as text, in a
    folder per upload; their order is that of the records.
    """
    files = scan_folder(spark, folder, f"{out_dir}/copies", wholetext=True).select(F.col("file").alias("path"), F.col("value").alias("content"))
    good = file_records(parse_files(files)).where("good")
    fits = F.col("height").isNotNull() & ~F.col("gender").rlike(r"[,\r\n]")
    in_file = Window.partitionBy("path").orderBy("record_no")  # one upload's records, which one task has parsed together
    tagged = good.select("path", "record_no", F.concat_ws(",", "id", "gender", "height").alias("line"), fits.alias("_ok"))
    numbered = tagged.select("path", F.count_if("_ok").over(in_file).alias("line_no"), "record_no", F.when(F.col("_ok"), F.col("line")).alias("line"), "_ok")
    write_rows_and_quarantine(numbered, "_ok", f"{out_dir}/records")
    lines = read_kind(spark, f"{out_dir}/records", LINE_SCHEMA, ROWS, ["path", "line_no", "line"])
    ordered = lines.repartition("path").sortWithinPartitions("path", "line_no")
    ordered.select("path", F.col("line").alias("value")).write.partitionBy("path").text(f"{out_dir}/text")
    return lines
