"""Packs tokenised documents into training sequences of a fixed length.

Documents are cut at window bounds; what remains of each, its tail, has to
share a sequence with other tails.  Few tail lengths go together often, so the
work is planned on their histogram: list the short combinations of length
classes that fill a window, find by non-negative least squares how often to
use each so that the histogram is used up, round, and deal the tails out.
Tails left over are laid end to end into the gaps and into further sequences.

Each task packs its documents in blocks of bounded size, so no document moves
and no plan depends on the size of the corpus.  The end of a block is closed
with sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statura.llm.byte_pairs import byte_encoding
from statura.sources.tables import read_table

CLASSES = 64  # length classes in a window
BLOCK_TOKENS = 1 << 22  # tokens packed together
PIECES = "id {id}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"

Piece = tuple[int, int, int]  # document, start, length


@lru_cache(maxsize=1)
def combinations(classes: int = CLASSES) -> np.ndarray:
    """Counts per class (columns) of all ways to fill a window with two or three tails."""
    ways = [(a, classes - a) for a in range(1, classes // 2 + 1)]
    ways += [(a, b, classes - a - b) for a in range(1, classes // 3 + 1) for b in range(a, (classes - a) // 2 + 1)]
    matrix = np.zeros((classes + 1, len(ways)))
    for column, way in enumerate(ways):
        np.add.at(matrix[:, column], list(way), 1)
    return matrix


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The x >= 0 that minimises |ax - b|, by the active-set method."""
    x, used = np.zeros(a.shape[1]), np.zeros(a.shape[1], dtype=bool)
    tolerance = 1e-9 * max(1.0, np.abs(b).max(initial=0)) * len(b)
    while True:
        gain = np.where(used, -np.inf, a.T @ (b - a @ x))
        if gain.max(initial=-np.inf) <= tolerance:
            return x
        used[int(gain.argmax())] = True
        while True:
            fit = np.zeros_like(x)
            fit[used] = np.linalg.lstsq(a[:, used], b, rcond=None)[0]
            below = used & (fit <= 1e-12)
            if not below.any():
                break
            room = x[below] / np.maximum(x[below] - fit[below], 1e-300)
            x += room.min() * (fit - x)
            used &= ~(below & (x <= 1e-12))
            x[~used] = 0
        if (x == fit).all():
            return x
        x = fit


def pack(lengths: list[int], window: int) -> Iterator[list[Piece]]:
    """Sequences for documents of the given lengths; all are full but a few with lengths of powers of two."""
    tails: list[list[Piece]] = [[] for _ in range(CLASSES + 1)]
    width = window // CLASSES
    for document, length in enumerate(lengths):
        whole = length - length % window
        for start in range(0, whole, window):
            yield [(document, start, window)]
        if length > whole:
            tails[-(-(length - whole) // width)].append((document, whole, length - whole))

    matrix = combinations()
    counts = nonnegative_least_squares(matrix, np.array([len(t) for t in tails], dtype=float))
    planned: list[list[Piece]] = []
    for column in np.argsort(-counts, kind="stable"):
        classes = np.repeat(np.arange(CLASSES + 1), matrix[:, column].astype(int))
        for _ in range(round(counts[column])):
            if all(len(tails[c]) >= n for c, n in zip(*np.unique(classes, return_counts=True))):
                planned.append([tails[c].pop() for c in classes])
    rest = deque(piece for c in reversed(tails) for piece in c)
    left = sum(p[2] for p in rest)

    def take(room: int) -> Iterator[Piece]:
        while room:
            document, start, length = rest.popleft()
            if length > room:
                rest.appendleft((document, start + room, length - room))
                length = room
            room -= length
            yield document, start, length

    while planned:
        sequence = planned.pop()
        gap = window - sum(p[2] for p in sequence)
        if gap > left:  # nothing is left for the gap: these tails fill others' gaps
            rest.extend(sequence)
            left += window - gap
        else:
            left -= gap
            yield sequence + list(take(gap))
    while left:
        room = window if left >= window else 1 << (left.bit_length() - 1)
        left -= room
        yield list(take(room))


def packed(docs: DataFrame, ranks_path: str, end_id: int, window: int = 2048, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document and where it lies in which sequence.

    ``window`` is a power of two from 64 up.  Every token lies in exactly one
    piece; null and empty texts are the end token alone.  ``offset`` runs
    without gaps from 0 in each sequence.  Repeated rows are packed each.
    """
    if window < CLASSES or window & (window - 1):
        raise ValueError("window must be a power of two, 64 or more")

    def pieces(held: list[tuple[object, np.ndarray]], first: int) -> pd.DataFrame:
        rows = []
        for sequence, of in enumerate(pack([len(ids) for _, ids in held], window), first):
            offset = 0
            for document, start, length in of:
                key, ids = held[document]
                rows.append((key, start, length, crc32(ids[start : start + length]), len(ids), sequence, offset))
                offset += length
        return pd.DataFrame(rows, columns=["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])

    def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = byte_encoding(ranks_path).encode_ordinary
        held: list[tuple[object, np.ndarray]] = []
        tokens, first = 0, TaskContext.get().partitionId() << 40  # sequence ids of a task never meet another's
        for batch in batches:
            for key, text in zip(batch["id"], batch["text"]):
                ids = np.array([*encode(text or ""), end_id], dtype="<u4")
                held.append((key, ids))
                tokens += len(ids)
                if tokens >= BLOCK_TOKENS:
                    yield (done := pieces(held, first))
                    first, tokens, held = int(done["sequence_id"].max()) + 1, 0, []
        if held:
            yield pieces(held, first)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(of_batches, PIECES.format(id=rows.schema["id"].dataType.simpleString()))


def packed_documents(docs: DataFrame, tokenizer_dir: str | None = None, end_id: int = 1, window: int = 2048) -> DataFrame:
    """Documents in sequences of 2048 tokens of the English byte-level vocabulary, each ended by id 1."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packed(docs, ranks, end_id, window).withColumnRenamed("id", "doc_id")


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences."""
    return packed_documents(read_table(spark, data_dir, "documents"))
