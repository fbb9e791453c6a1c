"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has a bit set where more than half of the document's word
shingles have it set in their hash.  Two documents are linked when their
fingerprints differ in at most ``max_bits`` bits.  All such pairs are found by
joining the binary trie of fingerprints with itself: pairs of nodes go down
together, add up the bits in which their prefixes differ and end when the
budget is spent.

To share the trie among tasks, the 64 bits are cut into ``max_bits + 1``
blocks.  Two linked fingerprints agree in at least one block, so each
fingerprint is filed once under each of its blocks, which then form the shared
top of a trie over the other bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from statura.llm.components import connected_components, settle
from statura.llm.exact_dedup import with_locator
from statura.sources.tables import read_table
from statura.sources.workdir import staged

SEED = 42
GROUP_ROWS = 50_000  # rows of one trie held at once; larger tries meet in pairs of parts
CHUNK_ROWS = 200_000  # rows of neighbouring tries walked together
PAIRS_AT_ONCE = 1 << 20


def fingerprint(text: str | None, words: int) -> int:
    """SimHash of a whole text over shingles of ``words`` words; 0 for a text without words.

    Words end at ASCII white space and A-Z are lower-cased.  Fewer words than
    a shingle needs form one shingle together.  Repeats count each time.
    """
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return 0
    shingles = map(b" ".join, zip(*(tokens[i:] for i in range(words)))) if len(tokens) >= words else [b" ".join(tokens)]
    hashes = np.array([xxh64_intdigest(s, SEED) for s in shingles], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """``docs`` with ``fingerprint`` (64 bits in a signed integer) in place of ``text``."""
    schema = docs.drop("text").schema.add("fingerprint", "long")

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), words) for t in batch.column("text")], dtype=np.uint64)
            kept = [batch.column(name) for name in schema.names[:-1]]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(found.view(np.int64))], schema.names)

    return docs.mapInArrow(of_batches, schema)


def trie_links(values: np.ndarray, starts: np.ndarray, first_bit: int, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of sorted 64-bit values, within each of several tries, that differ in at most ``max_bits`` bits.

    ``starts`` are the bounds of the tries; the values of a trie agree in the
    ``first_bit`` bits that come first.
    """
    depth_ones = np.zeros((64, len(values) + 1), dtype=np.int32)
    for bit in range(first_bit, 64):
        np.cumsum((values >> np.uint64(63 - bit)) & np.uint64(1), out=depth_ones[bit, 1:])
    lo, hi = starts[:-1], starts[1:]
    keep = hi - lo > 1
    stack = [(first_bit, lo[keep], hi[keep], lo[keep], hi[keep], np.zeros(keep.sum(), dtype=np.int8))]
    while stack:
        bit, a0, a1, b0, b1, spent = stack.pop()
        if len(a0) > PAIRS_AT_ONCE:  # depth first, so that the open pairs stay few
            half = len(a0) // 2
            stack += [(bit, *(x[:half] for x in (a0, a1, b0, b1, spent))), (bit, *(x[half:] for x in (a0, a1, b0, b1, spent)))]
            continue
        leaf = (a1 - a0 == 1) & (b1 - b0 == 1)
        x, y = a0[leaf], b0[leaf]
        near = (x != y) & (np.bitwise_count(values[x] ^ values[y]) <= max_bits)
        if near.any():
            yield x[near], y[near]
        a0, a1, b0, b1, spent = (x[~leaf] for x in (a0, a1, b0, b1, spent))
        if bit == 64 or not len(a0):
            continue
        ones = depth_ones[bit]
        a, b = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0])
        same = a0 == b0  # a node with itself: its two children meet once
        children = []
        for l0, l1, r0, r1, differs in ((a0, a, b0, b, 0), (a, a1, b, b1, 0), (a0, a, b, b1, 1), (a, a1, b0, b, 1)):
            alive = (l1 > l0) & (r1 > r0) & (spent + differs <= max_bits)
            if differs and l0 is a:
                alive &= ~same
            children.append((l0[alive], l1[alive], r0[alive], r1[alive], spent[alive] + np.int8(differs)))
        stack.append((bit + 1, *(np.concatenate(x) for x in zip(*children))))


def _trie_groups(max_bits: int, block_bits: int):
    """Reads filed fingerprints in trie order; gives a link from each row to the first of its group."""

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        prints, turn = rows["fingerprint"].to_numpy(), (rows["block"].to_numpy() * block_bits).astype(np.uint64)
        values = prints.view(np.uint64)
        values = (values << turn) | (values >> (np.uint64(64) - turn) % np.uint64(64))  # the shared block first
        top = rows[["block", "part", "bucket"]].to_numpy()
        starts = np.flatnonzero(np.r_[True, (top[1:] != top[:-1]).any(axis=1), True])
        order = np.lexsort((values, np.repeat(np.arange(len(starts) - 1), np.diff(starts))))
        values, prints, root = values[order], prints[order], np.arange(len(values))
        for x, y in trie_links(values, starts, block_bits, max_bits):
            settle(root, x, y)
        linked = root != np.arange(len(root))
        return pd.DataFrame({"a": prints[linked], "b": prints[root[linked]]})

    def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= CHUNK_ROWS:
                rows = pd.concat(held, ignore_index=True)
                top = rows[["block", "part", "bucket"]].to_numpy()
                whole = int(np.flatnonzero((top != top[-1]).any(axis=1))[-1]) + 1 if (top != top[-1]).any() else 0
                if whole:
                    yield links(rows.iloc[:whole])
                held = [rows.iloc[whole:]]
        if held:
            yield links(pd.concat(held, ignore_index=True))

    return of_batches


def linked_groups(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Columns ``id`` (a fingerprint) and ``component_id`` for distinct fingerprints that have a link."""
    bits = 64 // (max_bits + 1)
    turned = [F.shiftrightunsigned("fingerprint", 64 - bits * (block + 1)) for block in range(max_bits + 1)]
    rows = distinct.select("fingerprint", F.posexplode(F.array(*(t.bitwiseAND(F.lit((1 << bits) - 1)) for t in turned))).alias("block", "bucket"))

    # A trie too large for one task is cut into parts, and each pair of parts meets in a task of its own.
    large = rows.groupBy("block", "bucket").count().where(F.col("count") > GROUP_ROWS)
    large = staged(large.select("block", "bucket", F.ceil(F.col("count") * 2 / GROUP_ROWS).cast("int").alias("parts")), "large-tries")
    rows = rows.join(large, ["block", "bucket"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    rows = rows.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    rows = rows.withColumn("part", F.least("own", "other") * F.col("parts") + F.greatest("own", "other"))
    keys = ["block", "part", "bucket"]
    ordered = rows.select("fingerprint", *keys).repartition(*keys).sortWithinPartitions(*keys)
    return connected_components(ordered.mapInPandas(_trie_groups(max_bits, bits), "a long, b long"))


def grouped(docs: DataFrame, words: int, max_bits: int) -> DataFrame:
    """``docs`` with ``fingerprint`` and ``component`` (a fingerprint of its group) in place of ``text``."""
    prints = staged(fingerprints(docs, words), "fingerprints")
    distinct = staged(prints.select("fingerprint").distinct(), "distinct")
    groups = linked_groups(distinct, max_bits).withColumnRenamed("id", "fingerprint")
    known = distinct.join(groups, "fingerprint", "left")
    known = staged(known.select("fingerprint", F.coalesce("component_id", "fingerprint").alias("component")), "components")
    return prints.join(known, "fingerprint")


def near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, fingerprint, component_id (smallest id reachable over links).

    Null texts count as empty; texts without words have fingerprint 0 and are
    linked like any other.  Repeated rows and repeated ids are documents of
    their own.  A group of null ids has a null component_id.  An empty table
    gives no rows.
    """
    found = grouped(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), words, max_bits)
    smallest = staged(found.groupBy("component").agg(F.min("id").alias("component_id")), "smallest")
    return found.join(smallest, "component").select("id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each group, the one with the smallest id, with all its columns."""
    located = with_locator(docs)
    found = grouped(located.select(F.col("row")[id_col].alias("id"), "at", F.col("row")[text_col].alias("text")), words, max_bits)
    first = found.groupBy("component").agg(F.min(F.struct(F.col("id").isNull(), "id", "at")).alias("first"))
    return located.join(first.select("first.at"), "at", "left_semi").select("row.*")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
