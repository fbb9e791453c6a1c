"""Byte-level BPE encoding and decoding of whole texts, long ones in parallel.

Merges never cross the pieces into which the split pattern cuts a text.  A
long text is therefore cut into overlapping chunks that different tasks split
and encode.  A chunk may start in the middle of a piece, but soon its piece
bounds fall on those of the chunk before it; from the first bound they share
both go on alike, and there they are stitched together.  Where an overlap
holds no shared bound, the text around it is split again as one.

Decoding concatenates the bytes of the tokens.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from statura.llm.byte_pairs import SPLIT_PATTERN, byte_encoding
from statura.sources.tables import read_table
from statura.sources.workdir import staged

CHUNK = 1 << 16  # characters of a long text encoded by one task at a time
OVERLAP = 256
LOOKAHEAD = 2  # characters after a piece that can still change where it ends
ROWS = 256  # short texts that a worker process holds as Python objects at a time
MAX_PIECES = 1 << 18  # pieces remembered per worker process; then the memory starts afresh


class _PieceIds(dict):
    """Packed ids of each piece, encoded on first use."""

    def __init__(self, encoding: tiktoken.Encoding):
        super().__init__()
        self.encode = encoding.encode_ordinary

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= MAX_PIECES:
            self.clear()
        self[piece] = ids = array("I", self.encode(piece)).tobytes()
        return ids


class PieceEncoder:
    """Splits texts into pieces and encodes them."""

    def __init__(self, path: str):
        self.encoding = byte_encoding(path)
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.ids = _PieceIds(self.encoding)

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian 32-bit integers."""
        return b"".join(map(self.ids.__getitem__, self.split(text)))

    def chunk(self, start: int, text: str) -> Chunk:
        pieces = self.split(text)
        ids = [self.ids[p] for p in pieces]
        return Chunk(start, text, np.array([*accumulate(map(len, pieces), initial=start)]), np.array([*accumulate(map(len, ids), initial=0)]), b"".join(ids))


class Chunk:
    """An encoded stretch of a text: ``bounds`` of its pieces in the text and ``offsets`` of their ids."""

    def __init__(self, start: int, text: str, bounds: np.ndarray, offsets: np.ndarray, ids: bytes):
        self.start, self.text, self.bounds, self.offsets, self.ids = start, text, bounds, offsets, ids

    def between(self, first: int, last: int | None) -> bytes:
        """Ids of the pieces from one bound up to another (or the end)."""
        until = len(self.ids) if last is None else self.offsets[np.searchsorted(self.bounds, last)]
        return self.ids[self.offsets[np.searchsorted(self.bounds, first)] : until]

    def meets(self, later: Chunk) -> int | None:
        """The first bound that both chunks share and that no unseen character can move."""
        sure = self.bounds[self.bounds <= self.start + len(self.text) - LOOKAHEAD]
        shared = np.intersect1d(sure, later.bounds[:-1])
        return int(shared[0]) if len(shared) else None


def stitch(chunks: list[Chunk], encoder: PieceEncoder) -> bytes:
    """Ids of the whole text from its chunks in order."""
    out, current, first, at, step = [], chunks[0], 0, 1, 1
    while at < len(chunks):
        bound = current.meets(chunks[at])
        if bound is not None and bound >= first:
            out.append(current.between(first, bound))
            current, first, at, step = chunks[at], bound, at + 1, 1
            continue
        text = current.text[first - current.start :]
        for later in chunks[at : at + step]:
            text += later.text[first + len(text) - later.start :]
        current, at, step = encoder.chunk(first, text), at + step, step * 2  # twice as much each time keeps the work linear
    return b"".join(out) + current.between(first, None)


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    return PieceEncoder(path)


def with_binary(batches: Iterator[pa.RecordBatch], source: str, out: str, convert: Callable) -> Iterator[pa.RecordBatch]:
    """The rows with ``out``, the converted values of the column ``source``, a few rows at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            rows = batch.slice(at, ROWS)
            made = pa.array([convert(value) for value in rows.column(source).to_pylist()], pa.binary())
            kept = [name for name in rows.schema.names if name != out]
            yield pa.RecordBatch.from_arrays([*map(rows.column, kept), made], [*kept, out])


def encoded(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text", chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """Columns ``id`` and ``ids`` (little-endian 32-bit integers) for every document.

    Ids equal those of the tiktoken library for the whole text without special
    tokens.  Null and empty texts have no ids; repeated rows are encoded each.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    key = rows.schema["id"].dataType.simpleString()
    length = F.char_length("text")

    def short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in with_binary(batches, "text", "ids", piece_encoder(ranks_path).encode):
            yield batch.select(["id", "ids"])

    def chunks_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (row for batch in batches for row in batch.itertuples(index=False)):
            starts = range(0, len(row.text), chunk)
            yield pd.DataFrame({"id": row.id, "at": row.at, "start": starts, "text": [row.text[s : s + chunk + overlap] for s in starts]})

    def long(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = piece_encoder(ranks_path)
        for batch in batches:
            done = [encoder.chunk(start, text) for start, text in zip(batch["start"], batch["text"])]
            yield batch.assign(bounds=[c.bounds for c in done], offsets=[c.offsets for c in done], ids=[c.ids for c in done])

    def whole(parts: pd.DataFrame) -> pd.DataFrame:
        parts = parts.sort_values("start")
        chunks = [Chunk(*part) for part in parts[["start", "text", "bounds", "offsets", "ids"]].itertuples(index=False)]
        return pd.DataFrame({"id": parts["id"].iloc[:1], "ids": [stitch(chunks, piece_encoder(ranks_path))]})

    # Numbered in storage, so that the chunks of a text find together again.
    texts = staged(rows.where(length > chunk).withColumn("at", F.monotonically_increasing_id()), "long-texts")
    cut = texts.mapInPandas(chunks_of, f"id {key}, at long, start long, text string")
    parts = cut.repartition("at", "start").mapInPandas(long, f"id {key}, at long, start long, text string, bounds array<long>, offsets array<long>, ids binary")
    stitched = parts.groupBy("at").applyInPandas(whole, f"id {key}, ids binary")
    return rows.where(length <= chunk).select("id", "text").mapInArrow(short, f"id {key}, ids binary").unionByName(stitched)


def decoded(texts: DataFrame, ranks_path: str) -> DataFrame:
    """``texts`` with ``bytes``, the concatenated bytes of the tokens in ``ids``."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = byte_encoding(ranks_path).decode_bytes
        return with_binary(batches, "ids", "bytes", lambda packed: decode(np.frombuffer(packed, "<u4").tolist()))

    kept = [field for field in texts.schema.fields if field.name != "bytes"]
    return texts.mapInArrow(join, StructType(kept).add("bytes", BinaryType()))


def document_token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digest of every document's ids in the multilingual vocabulary, and digest of what they decode to."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    done = decoded(encoded(read_table(spark, data_dir, "documents"), ranks), ranks)
    n_tokens = (F.octet_length("ids") / 4).cast("long")
    return done.select(F.col("id").alias("doc_id"), n_tokens.alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("bytes", 256).alias("decoded_sha256"))
