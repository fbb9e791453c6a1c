"""How far the sources of each language differ in the terms they use.

Terms are runs of letters and characters beyond ASCII, with A-Z lower-cased.
Arrow splits and counts them batch by batch; Spark adds up the partial counts
and keeps, for each language, the terms that enough of its documents hold.
The kept terms lie in columnar shards, each read by one task that compares
all sources of a language over its terms.

Shares are whole billionths and all arithmetic is in integers, so results do
not depend on the order of summing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statura.operators.ordering import top_k_per_group
from statura.sources.tables import read_table
from statura.sources.workdir import staged

BETWEEN_TERMS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
SLICE_BYTES = 1 << 23  # text counted at once
SHARD_TERMS = 20_000
MATRIX_CELLS = 1 << 21
COUNTS = "lang string, source string, term string, n long, docs long"
DIVERGENCES = "lang string, source string, part string, item string, value long"


def term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by language and source, for every slice of a batch."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False).astype(np.int64))
        cuts = [0, *(np.flatnonzero(np.diff(ends // SLICE_BYTES)) + 1).tolist(), len(ends)]
        for start, end in zip(cuts, cuts[1:]):
            part = batch.slice(start, end - start)
            split = pc.split_pattern_regex(pc.ascii_lower(part.column("text")), BETWEEN_TERMS)
            terms = pc.list_flatten(split).dictionary_encode()
            table = pa.table({"doc": pc.list_parent_indices(split), "code": terms.indices})
            table = table.group_by(["doc", "code"]).aggregate([([], "count_all")])
            for name in ("lang", "source"):
                table = table.append_column(name, part.column(name).take(table["doc"].combine_chunks()).dictionary_encode().indices)
            table = table.append_column("row", table["doc"])
            table = table.group_by(["lang", "source", "code"]).aggregate([("count_all", "sum"), ([], "count_all"), ("row", "min")])
            term, row = terms.dictionary.take(table["code"].combine_chunks()), table["row_min"].combine_chunks()
            columns = [part.column("lang").take(row), part.column("source").take(row), term, table["count_all_sum"].combine_chunks(), table["count_all"].combine_chunks()]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "docs"]).filter(pc.not_equal(term, ""))


def shares(counts: np.ndarray, total: np.ndarray | int, terms: int) -> np.ndarray:
    """1 + floor(10^9 * (count + 2) / (total + 2 * terms)), three digits at a time so that nothing overflows."""
    whole = total + 2 * terms
    share, rest = np.divmod(counts + 2, whole)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, whole)
        share = share * 1000 + digits
    return share + 1


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def compare(terms: pa.Table, groups: pa.Table) -> pa.Table:
    """Divergences of all sources of one language over the terms of one shard."""
    lang, vocabulary, lang_total = (groups[name][0].as_py() for name in ("lang", "terms", "lang_total"))
    sources, totals = groups["source"].combine_chunks(), groups["total"].to_numpy()
    n, between = len(sources), np.zeros((len(sources), len(sources)), np.int64)
    found = {"source": [], "item": [], "value": []}
    step = max(1, MATRIX_CELLS // n)
    for start in range(0, len(terms), step):
        part = terms.slice(start, step)
        used = part["sources"].combine_chunks()
        row, cells = pc.list_parent_indices(used).to_numpy(), pc.list_flatten(used)
        column = pc.index_in(cells.field("source"), sources).to_numpy()
        counts = np.zeros((n, len(part)), np.int64)
        counts[column, row] = cells.field("n").to_numpy()
        p, q = shares(counts, totals[:, None], vocabulary), shares(counts.sum(axis=0), lang_total, vocabulary)
        for one in range(n):
            between[one] += distance(p[one], p).sum(axis=1)
        column, row = np.nonzero((counts > 0) & (p > q))
        found["source"].append(sources.take(pa.array(column)))
        found["item"].append(part["term"].combine_chunks().take(pa.array(row)))
        found["value"].append(pa.array(distance(p[column, row], q[row])))
    one, other = np.nonzero(~np.eye(n, dtype=bool))
    pairs = [sources.take(pa.array(one)), sources.take(pa.array(other)), pa.array(between[one, other])]
    columns = [pa.concat_arrays([*found[name], pair]) for name, pair in zip(found, pairs)]
    kind = np.repeat(["term", "pair"], [len(columns[0]) - len(one), len(one)])
    return pa.table({"lang": pa.array([lang] * len(kind), pa.string()), "source": columns[0], "part": pa.array(kind.tolist(), pa.string()), "item": columns[1], "value": columns[2]})


def source_divergences(docs: DataFrame, min_docs: int = 10, top_terms: int = 10, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Columns lang, source, part, item, value, rank: how each source differs within its language.

    Part ``pair`` ranks all other sources of the language by their distance
    from this one, part ``term`` the terms that this source uses more than the
    language as a whole (the first ``top_terms``).  Ties go to the item that
    comes first.  Nulls count as empty; sources without terms are compared
    like any other, and a lone source has no pairs.  An empty table gives no rows.
    """
    rows = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))))
    counts = rows.mapInArrow(term_counts, COUNTS).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    kept = counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("sources"))  # one entry per source
    kept = staged(kept.where(F.col("docs") >= min_docs).drop("docs"), "kept-terms")

    used = kept.select("lang", F.explode("sources").alias("use")).groupBy("lang", "use.source").agg(F.sum("use.n").alias("total"))
    by_lang = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum(F.aggregate("sources", F.lit(0).cast("long"), lambda a, s: a + s["n"])).alias("lang_total"))
    groups = rows.select("lang", "source").distinct().join(used, ["lang", "source"], "left").join(by_lang, "lang", "left").na.fill(0)
    groups = groups.withColumn("shards", F.ceil(F.col("terms") / SHARD_TERMS) + 1)
    shards = groups.select("lang", "shards").distinct()
    kept = kept.join(shards, "lang").withColumn("shard", F.pmod(F.xxhash64("term"), "shards")).drop("shards")
    groups = groups.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1))).drop("shards")
    found = staged(kept.groupBy("lang", "shard").cogroup(groups.groupBy("lang", "shard")).applyInArrow(compare, DIVERGENCES), "divergences")

    order = [F.desc("value"), F.asc("item")]
    terms = top_k_per_group(found.where("part = 'term'"), ["lang", "source", "part"], order, top_terms)
    pairs = found.where("part = 'pair'").groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    return pairs.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(*order))).unionByName(terms)


def document_source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divergence of every source of the documents from the others of its language."""
    return source_divergences(read_table(spark, data_dir, "documents"))


DOCUMENT_SOURCE_AUDIT_SQL = r"""
WITH docs AS (
  SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
    regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
  FROM documents),
uses AS (SELECT doc_id, lang, source, unnest(terms) AS term FROM docs),
kept AS (SELECT lang, term FROM uses GROUP BY ALL HAVING count(DISTINCT doc_id) >= 10),
size AS (SELECT lang, count(*) AS v FROM kept GROUP BY lang),
counts AS (SELECT lang, source, term, count(*) AS n FROM uses SEMI JOIN kept USING (lang, term) GROUP BY ALL),
groups AS (SELECT DISTINCT lang, source FROM docs),
cells AS (
  SELECT g.lang, g.source, k.term, coalesce(c.n, 0)::HUGEINT AS n,
    sum(coalesce(c.n, 0)) OVER (PARTITION BY g.lang, g.source) AS total,
    sum(coalesce(c.n, 0)) OVER (PARTITION BY g.lang, k.term) AS lang_n,
    sum(coalesce(c.n, 0)) OVER (PARTITION BY g.lang) AS lang_total
  FROM groups g JOIN kept k USING (lang) LEFT JOIN counts c ON c.lang = g.lang AND c.source = g.source AND c.term = k.term),
shares AS (
  SELECT lang, source, term, n, 1 + 1000000000 * (n + 2) // (total + 2 * v) AS p, 1 + 1000000000 * (lang_n + 2) // (lang_total + 2 * v) AS q
  FROM cells JOIN size USING (lang)),
pairs AS (
  SELECT g.lang, g.source, 'pair' AS part, o.source AS item, coalesce(sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)), 0) AS value
  FROM groups g JOIN groups o ON o.lang = g.lang AND o.source <> g.source
  LEFT JOIN shares a ON a.lang = g.lang AND a.source = g.source
  LEFT JOIN shares b ON b.lang = g.lang AND b.source = o.source AND b.term = a.term
  GROUP BY ALL),
terms AS (SELECT lang, source, 'term' AS part, term AS item, (p - q) * (p - q) // (p + q) AS value FROM shares WHERE n > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank
FROM (SELECT * FROM pairs UNION ALL SELECT * FROM terms)
QUALIFY part = 'pair' OR rank <= 10
"""
