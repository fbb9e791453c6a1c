"""Token ids of documents in binary shards with constant-time access by document id.

A shard is two files.  ``<name>.ids`` holds the raw ids of its documents in
ascending order of document id, as 16-bit integers where the vocabulary
allows it and 32-bit ones elsewhere, little-endian.  ``<name>.index.npz`` says where
each document lies: a minimal perfect hash gives every document id of the
shard its own slot, which holds a fingerprint of the id (so that a foreign id
is recognised) and the document's position.  No id has to be searched for.
"""

from __future__ import annotations

import io
import os
import uuid
from collections.abc import Iterator
from itertools import accumulate
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statura.llm.encoders import text_encoder
from statura.sources.files import open_input, open_output
from statura.sources.tables import read_table
from statura.sources.workdir import fresh_dir, staged

SHARD_DOCUMENTS = 20_000  # intended documents per shard
READ_TOKENS = 1 << 20


def mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """64-bit hashes of integer keys."""
    with np.errstate(over="ignore"):
        x = keys.astype(np.int64).view(np.uint64) + np.uint64(seed + 1) * np.uint64(0x9E3779B97F4A7C15)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Minimal perfect hash of distinct integers.

    Each level is a bit field twice as long as its number of keys; a key that
    has its bit to itself stays, the others go on to the next level.  A key's
    slot is the number of set bits before its own.
    """

    def __init__(self, bits: np.ndarray, sizes: np.ndarray):
        self.bits, self.sizes = bits, sizes
        self.rank = np.concatenate([[0], np.cumsum(bits)])

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            size = 2 * len(keys)
            at = (mixed(keys, len(levels)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(alone)
            keys = keys[~alone[at]]
        return cls(np.concatenate(levels or [np.zeros(0, bool)]), np.array([len(level) for level in levels], dtype=np.int64))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; some slot or -1 for keys that the hash was not built from."""
        found, start = np.full(len(keys), -1, dtype=np.int64), 0
        for level, size in enumerate(self.sizes.tolist()):
            at = start + (mixed(keys, level) % np.uint64(size)).astype(np.int64)
            here = (found < 0) & self.bits[at]
            found[here] = self.rank[at[here]]
            start += size
        return found


def fingerprint(keys: np.ndarray) -> np.ndarray:
    return (mixed(keys, 1 << 20) >> np.uint64(32)).astype(np.uint32)


def write_shard(path: str, documents: Iterator[tuple[int | None, np.ndarray]], dtype: np.dtype) -> tuple[int, int]:
    """Write documents, already in order of id (nulls first); how many there were and how many ids."""
    keys, lengths = [], []
    with open_output(f"{path}.ids") as out:
        for key, ids in documents:
            out.write(ids.astype(dtype, copy=False).tobytes())
            keys.append(key)
            lengths.append(len(ids))
    nulls = sum(k is None for k in keys)
    distinct, first = np.unique(np.array(keys[nulls:], dtype=np.int64), return_index=True)
    hashed = PerfectHash.build(distinct)
    order = np.argsort(hashed.slots(distinct))
    arrays = io.BytesIO()
    np.savez(
        arrays, width=dtype.itemsize, nulls=nulls, bits=np.packbits(hashed.bits), sizes=hashed.sizes,
        prints=fingerprint(distinct)[order], records=first[order] + nulls, keys=np.array(keys[nulls:], dtype=np.int64), ends=np.cumsum(lengths, dtype=np.int64),
    )
    with open_output(f"{path}.index.npz") as out:
        out.write(arrays.getvalue())
    return len(keys), sum(lengths)


class Shard:
    """An open shard."""

    def __init__(self, path: str):
        with open_input(f"{path}.index.npz") as f:
            index = dict(np.load(io.BytesIO(f.read())))
        sizes = index["sizes"]
        self.hash = PerfectHash(np.unpackbits(index["bits"], count=int(sizes.sum())).astype(bool), sizes)
        self.prints, self.records, self.keys, self.nulls = index["prints"], index["records"], index["keys"], int(index["nulls"])
        self.bounds = np.concatenate([[0], index["ends"]])
        self.dtype = np.dtype(f"<u{int(index['width'])}")
        self.file = open_input(f"{path}.ids")

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Position of the (first) document of each id in the shard, -1 where it has none."""
        slots = self.hash.slots(keys)
        known = slots >= 0
        known[known] = self.prints[slots[known]] == fingerprint(keys[known])
        return np.where(known, self.records[slots] if len(self.records) else -1, -1)

    def read(self, first: int, last: int) -> np.ndarray:
        """Ids of the documents from position ``first`` up to ``last``."""
        start, end = self.bounds[first], self.bounds[last]
        self.file.seek(int(start) * self.dtype.itemsize)
        return np.frombuffer(self.file.read(int(end - start) * self.dtype.itemsize), self.dtype)

    def ids(self, key: int) -> np.ndarray | None:
        """Ids of the (first) document with this id."""
        at = int(self.find(np.array([key]))[0])
        return None if at < 0 else self.read(at, at + 1)

    def positions(self) -> np.ndarray:
        """Position of every document in order, looked up by id; documents that repeat an id follow its first."""
        first = self.find(self.keys)
        repeats = np.arange(len(first)) - np.searchsorted(self.keys, self.keys)
        return np.concatenate([np.arange(self.nulls), first + repeats])


def write_shards(docs: DataFrame, out_dir: str, tokenizer_path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text", documents: int = SHARD_DOCUMENTS) -> DataFrame:
    """Encode and write all documents; one row per shard: part, path, documents, tokens, in order of ``part``.

    Each document is its ids without special tokens, then ``end_id``; null and
    empty texts are the end id alone.  Ids are 64-bit integers, nulls come
    first.  Only shards of finished tasks are listed.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    shards = max(docs.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // documents))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part = text_encoder(tokenizer_path), TaskContext.get().partitionId()
        path = f"{out_dir}/shard-{part:06d}-{uuid.uuid4().hex[:8]}"
        encoded = ((None if pd.isna(key) else int(key), encoder.encode(text, end_id)) for batch in batches for key, text in zip(batch["id"], batch["text"]))
        n, tokens = write_shard(path, encoded, encoder.dtype)
        yield pd.DataFrame({"part": [part], "path": [path], "documents": [n], "tokens": [tokens]})

    ordered = rows.repartitionByRange(shards, "id").sortWithinPartitions("id")
    return staged(ordered.mapInPandas(write, "part int, path string, documents long, tokens long"), "shards")


def read_shards(shards: DataFrame) -> DataFrame:
    """One row per document from the files: id, start (ids of all documents before it), n_tokens, ids_crc32 (of 32-bit ids)."""
    listed = sorted(shards.collect(), key=lambda s: s["part"])  # one row per shard
    starts = accumulate((s["tokens"] for s in listed), initial=0)
    spark = shards.sparkSession
    work = spark.createDataFrame([(s["path"], start) for s, start in zip(listed, starts)], "path string, start long")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path, start in (row for batch in batches for row in zip(batch["path"], batch["start"])):
            shard = Shard(path)
            at, keys = shard.positions(), pd.array([None] * shard.nulls + shard.keys.tolist(), dtype="Int64")
            first = 0
            while first < len(at):
                last = max(first + 1, int(np.searchsorted(shard.bounds, shard.bounds[first] + READ_TOKENS)) - 1)
                ids = shard.read(first, last).astype("<u4")
                cuts = shard.bounds[np.append(at[first:last], last)] - shard.bounds[first]
                yield pd.DataFrame({
                    "id": keys[first:last], "start": start + shard.bounds[at[first:last]], "n_tokens": np.diff(cuts),
                    "ids_crc32": [crc32(ids[a:b]) for a, b in zip(cuts[:-1], cuts[1:])],
                })
                first = last

    return work.repartition(max(1, len(listed))).mapInPandas(read, "id long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents written as ids of the lower-case vocabulary, each ended by id 2, and read back."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    shards = write_shards(read_table(spark, data_dir, "documents"), fresh_dir(spark, "token-shards"), path, 2)
    return read_shards(shards).withColumnRenamed("id", "doc_id")
