"""Benchmark passages in training documents, found through suffix arrays.

The documents of each batch form shards of word ids, and the suffixes of a
shard that begin like some benchmark passage are sorted.  Every suffix of every benchmark item is
looked up there by binary search, which gives all places where at least
``window`` of its words stand verbatim; each match is then followed to its
end.  An item shorter than the window has to occur whole.

Benchmarks can be of any size: they are written to the shared folder once,
and tasks read them from there in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from statura.llm.words import words
from statura.sources.files import open_input
from statura.sources.tables import read_table
from statura.sources.workdir import staged

SHARD_WORDS = 1 << 20
GAP = [b""]
BLOCK_ITEMS = 20_000  # benchmark items looked up at once
OTHER = 0  # id of words that the benchmark does not have, and of the gap between documents


def suffix_order(ids: np.ndarray, queries: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes of ``ids`` in the order of their first words.

    Suffixes whose first (up to three) words begin no query are left out, as
    none can match them.  ``ids`` are padded by the length of a query.
    """
    window = queries.shape[1]
    depth, n = min(3, sizes.min()), len(ids) - window
    begins = np.zeros(1 << 22, bool)

    def slot(columns: list[np.ndarray]) -> np.ndarray:
        return sum(column * factor for column, factor in zip(columns, (1, 40_503, 2_654_435))) & (len(begins) - 1)

    begins[slot([queries[:, j] for j in range(depth)])] = True
    places = np.flatnonzero(begins[slot([ids[j : j + n] for j in range(depth)])])
    return places[np.lexsort([ids[places + j] for j in reversed(range(window))])]


def search(ids: np.ndarray, order: np.ndarray, queries: np.ndarray, sizes: np.ndarray, after: bool) -> np.ndarray:
    """For each query, how many suffixes come before it; with ``after``, also counting those that start with it.

    A query is the first ``sizes`` ids of its row; ``ids`` are padded by the length of a row.
    """
    columns = np.arange(queries.shape[1])
    low, high = np.zeros(len(queries), np.int64), np.full(len(queries), len(order))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        found = ids[order[np.minimum(middle, len(order) - 1)][:, None] + columns]
        differs = (found != queries) & (columns < sizes[:, None])
        at = differs.argmax(axis=1)[:, None]
        equal = ~differs.any(axis=1)
        before = np.where(equal, after, np.take_along_axis(found < queries, at, 1)[:, 0])
        low, high = np.where(open_ & before, middle + 1, low), np.where(open_ & ~before, middle, high)
    return low


def matches(ids: np.ndarray, items: list[np.ndarray], window: int) -> Iterator[tuple[np.ndarray, ...]]:
    """All longest common passages of a shard and benchmark items: item, start in it, start in the shard, words."""
    padded = np.concatenate([ids, np.full(window, OTHER)])
    text = np.concatenate([np.r_[item, np.full(window, OTHER)] for item in items])
    lengths = np.array([len(item) for item in items])
    starts = np.cumsum(lengths + window) - lengths - window
    suffixes = np.maximum(lengths - window, 0) + 1
    item = np.repeat(np.arange(len(items)), suffixes)
    inside = np.arange(len(item)) - np.repeat(np.cumsum(suffixes) - suffixes, suffixes)
    first = starts[item] + inside
    queries, sizes = text[first[:, None] + np.arange(window)], np.minimum(lengths[item], window)
    order = suffix_order(padded, queries, sizes)
    low, high = (search(padded, order, queries, sizes, after) for after in (False, True))

    found = np.flatnonzero(high > low)
    for part in np.array_split(found, max(1, int((high - low).sum()) // SHARD_WORDS)):
        times = (high - low)[part]
        query = np.repeat(part, times)
        place = order[np.repeat(low[part] - np.cumsum(times) + times, times) + np.arange(len(query))]
        earlier = (inside[query] > 0) & (place > 0) & (padded[place - 1] == text[first[query] - 1])  # part of a longer match
        query, place = query[~earlier], place[~earlier]
        size = sizes[query]
        growing = np.arange(len(query))
        while len(growing):
            end = place[growing] + size[growing]
            growing, end = growing[end < len(ids)], end[end < len(ids)]
            growing = growing[(ids[end] == text[first[query[growing]] + size[growing]]) & (ids[end] != OTHER)]
            size[growing] += 1
        yield item[query], inside[query], place, size


class Examined:
    """A batch of documents: words, words in benchmark passages, and those passages, by document."""

    def __init__(self, texts: list[str | None], blocks: Iterator[tuple[list, list[list[bytes]]]], window: int, reach: int):
        documents = [words(text) for text in texts]
        self.n_words = np.array([len(document) for document in documents], np.int64)
        starts = np.cumsum(self.n_words + 1) - self.n_words - 1
        edges = np.zeros(int(self.n_words.sum()) + len(texts) + 1, np.int64)
        found: list[set] = [set() for _ in texts]
        for keys, items in blocks:
            vocabulary = {word: n for n, word in enumerate(set(chain.from_iterable(items)), OTHER + 1)}
            known = [np.array([vocabulary[w] for w in item], np.int64) for item in items]
            with_gaps = chain.from_iterable(chain(document, GAP) for document in documents)
            joined = np.fromiter(map(vocabulary.get, with_gaps, repeat(OTHER)), np.int64, len(edges) - 1)
            for at in range(0, len(joined), SHARD_WORDS):
                before = max(at - 1, 0)  # shards overlap by the word before and the longest item after
                for match in matches(joined[before : at + SHARD_WORDS + reach], known, window):
                    own = (match[2] + before >= at) & (match[2] + before < at + SHARD_WORDS)
                    item, inside, place, size = (x[own] for x in match)
                    place = place + before
                    np.add.at(edges, place, 1)
                    np.add.at(edges, place + size, -1)
                    document = np.searchsorted(starts, place, "right") - 1
                    for d, i, a, p, n in zip(*(x.tolist() for x in (document, item, inside, place - starts[document], size))):
                        found[d].add((keys[i], a, p, n))
        hit = np.concatenate([[0], np.cumsum(np.cumsum(edges[:-1]) > 0)])
        self.n_hit = hit[starts + self.n_words] - hit[starts]
        self.passages = [[dict(zip(("item", "item_start", "start", "words"), p)) for p in sorted(of, key=lambda p: p[2:])] for of in found]


def _examiner(benchmark: DataFrame, window: int, item_col: str, text_col: str):
    """A function from texts to ``Examined``, to be used in tasks."""
    items = staged(benchmark.select(F.col(item_col).alias("item"), F.col(text_col).alias("text")).where("text IS NOT NULL"), "benchmark")
    longest = items.agg(F.max(F.octet_length("text"))).first()[0] or 0
    files = items.inputFiles()

    def blocks() -> Iterator[tuple[list, list[list[bytes]]]]:
        for path in files:
            with open_input(path) as file:
                for batch in pq.ParquetFile(file).iter_batches(BLOCK_ITEMS):
                    rows = [(key, w) for key, text in zip(*(c.to_pylist() for c in batch.columns)) if (w := words(text))]
                    if rows:
                        yield tuple(map(list, zip(*rows)))

    return lambda texts: Examined(texts, blocks(), window, longest // 2 + 1)  # a word and its gap take two bytes


def benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """One row per document: id, n_words, n_hit (words inside benchmark passages), passages.

    ``passages`` are the longest verbatim matches: the item, where the match
    starts in the item and in the document, and its length, all in words.
    Null texts have no words, items without words never match, and repeated
    rows are documents of their own.  Empty tables give no passages.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    types = {name: dict(table.dtypes)[name] for table, name in ((rows, "id"), (benchmark, item_col))}
    schema = f"id {types['id']}, n_words long, n_hit long, passages array<struct<item: {types[item_col]}, item_start: long, start: long, words: long>>"
    examine = _examiner(benchmark, window, item_col, item_text_col)
    item = to_arrow_type(benchmark.schema[item_col].dataType)
    passage = pa.list_(pa.struct([("item", item), ("item_start", pa.int64()), ("start", pa.int64()), ("words", pa.int64())]))

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = examine(batch.column("text").to_pylist())
            columns = [batch.column("id"), pa.array(found.n_words), pa.array(found.n_hit), pa.array(found.passages, passage)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_words", "n_hit", "passages"])

    return rows.mapInArrow(of_batches, schema)


def without_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 10, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns."""
    examine = _examiner(benchmark, window, item_col, item_text_col)
    at = docs.columns.index(text_col)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(examine(batch.column(at).to_pylist()).n_hit == 0))

    return docs.mapInArrow(of_batches, docs.schema)


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document its words, those inside benchmark passages, and the items these come from."""
    found = benchmark_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("passages", lambda p: p["item"].cast("string"))))
    return found.select(
        F.col("id").alias("doc_id"), "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
