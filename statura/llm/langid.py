"""Language identification with averaged subword embeddings.

A text is the mean of the embeddings of its letter n-grams, hashed into a
fixed table; a linear softmax over that mean gives the language.  Embeddings
and softmax are trained together by stochastic gradient descent in numpy on a
bounded sample of labelled documents.  A part of the sample that training does
not see calibrates the scores and sets the score under which a prediction is
rejected.  The scores only weigh the known languages against each other, so a
text is also rejected when its n-grams are much rarer in all of them than those
of the held-out documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statura.sources.tables import read_table
from statura.sources.workdir import staged

UNKNOWN = "und"
BUCKETS = 1 << 15
SIZES = (1, 2, 3, 4)
BLOCK = 1 << 18  # characters looked at together
SAMPLE_PER_LANGUAGE = 800  # expected number of labelled documents per language to learn from


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or a space where it is no letter."""
    chars = map(chr, range(0x110000))
    return np.array([ord(c.lower()[0]) if c.isalpha() else 32 for c in chars], dtype=np.uint32)


def grams(text: str | None) -> Iterator[np.ndarray]:
    """Table rows of the n-grams within the words of a whole text (word bounds included), block by block."""
    text = text or ""
    for start in range(0, len(text), BLOCK):
        raw = text[max(0, start - max(SIZES) + 1) : start + BLOCK].encode("utf-32-le", "surrogatepass")
        c = _letters()[np.frombuffer(raw, dtype="<u4")]
        c = c[(c != 32) | np.r_[True, c[:-1] != 32]] if len(c) else c
        if not (c != 32).any():
            continue
        hashed, found = np.zeros(len(c), dtype=np.uint32), []
        for n in SIZES:
            if len(c) < n:
                break
            hashed = hashed[: len(c) - n + 1] * np.uint32(0x01000193) + c[n - 1 :] + np.uint32(n)
            inside = np.ones(len(hashed), dtype=bool)
            for i in range(1, n - 1):  # a bound may only come first or last
                inside &= c[i : i + len(hashed)] != 32
            if n == 1:
                inside = c != 32
            mixed = hashed[inside] * np.uint32(0x9E3779B1)
            found.append(mixed >> np.uint32(32 - 15))
        yield np.concatenate(found)


@dataclass
class LanguageModel:
    """``table`` holds every n-gram's share in the score of each language and, last, its rarity.

    ``rarest`` has the highest mean rarity accepted in each language; a text of
    n n-grams may exceed it by ``spread`` / sqrt(n), since short ones vary more.
    """

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    sharpness: float = 1.0
    threshold: float = 0.0
    rarest: np.ndarray | None = None
    spread: float = 0.0

    def judge(self, text: str | None) -> tuple[str, float, bool]:
        """The likeliest language, its calibrated probability and whether to accept it; ``und`` and 0 without a letter."""
        total, n = np.zeros(len(self.languages) + 1), 0
        for rows in grams(text):
            total += self.table[rows].sum(axis=0, dtype=np.float64)
            n += len(rows)
        if not n or not self.languages:
            return UNKNOWN, 0.0, False
        shares = softmax(self.sharpness * (total[:-1] / n + self.bias))
        best = int(shares.argmax())
        known = total[-1] / n <= self.rarest[best] + self.spread / np.sqrt(n)
        return self.languages[best], float(shares[best]), bool(known and shares[best] >= self.threshold)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its calibrated probability."""
        return self.judge(text)[:2]


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def rarities(inputs: list[tuple[np.ndarray, np.ndarray]], target: np.ndarray) -> np.ndarray:
    """Minus the logarithm of every n-gram's share, on average over the languages.

    With equal parts of all languages, texts that mix them are no rarer.
    """
    shares = []
    for lang in np.unique(target):
        counts = np.full(BUCKETS, 0.5)
        for i in np.flatnonzero(target == lang):
            counts[inputs[i][0]] += inputs[i][1]
        shares.append(counts / counts.sum())
    return -np.log(np.mean(shares, axis=0))


def rarity_limits(inputs: list[tuple[np.ndarray, np.ndarray]], target: np.ndarray, rarity: np.ndarray, languages: int) -> tuple[np.ndarray, float]:
    """``rarest`` and ``spread`` of a model, from held-out documents.

    The limit lies well above the 95th percentile, so that a few odd documents
    do not move it, and higher where few were held out; a language without any
    has none.
    """
    sizes = np.array([c.sum() for _, c in inputs])
    means = np.array([rarity[r] @ c for r, c in inputs]) / sizes
    squares = np.array([((rarity[r] - m) ** 2) @ c for (r, c), m in zip(inputs, means)]) / sizes
    # Each letter starts an n-gram of every size, and these are rare together.
    spread = float(np.sqrt(len(SIZES) * squares.mean()))
    limits = np.full(languages, np.inf)
    for lang in np.unique(target):
        own = (means - spread / np.sqrt(sizes))[target == lang]
        middle, high = np.quantile(own, [0.5, 0.95])
        limits[lang] = high + max(0.5, 3 * (high - middle)) + 2 / np.sqrt(len(own))
    return limits, spread


def train(samples: pd.DataFrame, dimensions: int = 16, epochs: int = 8, rate: float = 2.0, seed: int = 1) -> LanguageModel:
    """Fit on rows of ``lang``, ``rows`` (distinct n-gram rows) and ``counts``.

    Every fifth document is held out to scale the scores, to set the threshold,
    which lies well below the lowest score of a right prediction, and to limit
    how rare the n-grams of a text may be.
    """
    samples = samples.sort_values(["lang", "id"], ignore_index=True)
    languages = sorted(samples["lang"].unique())
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 1)), np.zeros(0))
    rng = np.random.default_rng(seed)
    target = samples["lang"].map({lang: i for i, lang in enumerate(languages)}).to_numpy()
    inputs = [(np.asarray(r), np.asarray(c, dtype=np.float32) / np.sum(c)) for r, c in zip(samples["rows"], samples["counts"])]
    held = np.arange(len(samples)) % 5 == 4
    vectors = rng.normal(0, 1, (BUCKETS, dimensions)).astype(np.float32)
    weights, bias = np.zeros((dimensions, len(languages)), dtype=np.float32), np.zeros(len(languages), dtype=np.float32)
    learn = np.flatnonzero(~held)
    steps, done = epochs * len(learn), 0
    for _ in range(epochs):
        for i in rng.permutation(learn):
            rows, share = inputs[i]
            mean = share @ vectors[rows]
            slope = softmax(mean @ weights + bias)
            slope[target[i]] -= 1
            step = rate * (1 - done / steps)
            back = weights @ slope
            weights -= step * np.outer(mean, slope)
            bias -= 0.1 * step * slope
            vectors[rows] -= step * np.outer(share, back)
            done += 1
    model = LanguageModel(languages, vectors @ weights, bias)
    check = np.flatnonzero(held) if held.any() else learn
    scores = np.stack([inputs[i][1] @ model.table[inputs[i][0]] for i in check]) + bias
    grid = 2.0 ** np.arange(-4, 5, 0.25)
    loss = [-np.log(np.maximum(softmax(s * scores)[np.arange(len(check)), target[check]], 1e-12)).mean() for s in grid]
    model.sharpness = float(grid[int(np.argmin(loss))])
    shares = softmax(model.sharpness * scores)
    right = shares.max(axis=1)[shares.argmax(axis=1) == target[check]]
    model.threshold = float(min(0.5, 0.8 * right.min())) if len(right) else 0.0
    counted = [(np.asarray(r), np.asarray(c, dtype=np.float64)) for r, c in zip(samples["rows"], samples["counts"])]
    rarity = rarities([counted[i] for i in learn], target[learn])
    model.rarest, model.spread = rarity_limits([counted[i] for i in check], target[check], rarity, len(languages))
    model.table = np.column_stack([model.table, rarity]).astype(np.float32)
    return model


def learn_languages(docs: DataFrame, id_col: str, text_col: str, lang_col: str, usable: Column, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Train on about ``per_language`` documents of each language, chosen by a hash of their id.

    Only rows that are ``usable`` and have a language count.
    """
    draw = F.pmod(F.xxhash64(F.col(id_col), F.lit(7)), F.lit(1_000_000)) / 1_000_000
    columns = F.col(id_col).cast("string").alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), draw.alias("draw")
    labelled = docs.where(usable & F.col(lang_col).isNotNull()).select(*columns)
    sizes = staged(labelled.groupBy("lang").agg(F.count("*").alias("n")), "languages")

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.unique(np.concatenate([*grams(t), np.empty(0, np.uint32)]), return_counts=True) for t in batch["text"]]
            out = batch[["id", "lang"]].assign(rows=[r.astype(np.int32) for r, _ in found], counts=[c.astype(np.int32) for _, c in found])
            yield out[[len(r) > 0 for r, _ in found]]

    rows = labelled.join(sizes, "lang").where(F.col("draw") < per_language / F.col("n")).select("id", "lang", "text")
    return train(rows.mapInPandas(counted, "id string, lang string, rows array<int>, counts array<int>").toPandas())


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``accepted`` in place of ``text``; only texts go to Python."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # one row per hash bucket, whatever the corpus

    @F.pandas_udf("lang_pred string, score double, accepted boolean")
    def judged(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.judge(t) for t in texts], columns=["lang_pred", "score", "accepted"])

    return docs.withColumn("text", judged("text")).select(*docs.drop("text").columns, "text.*")


def taught(id_col: str = "doc_id") -> Column:
    """Two thirds of the documents, by the checksum of their id; the others are held out."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 != 1


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language and score of every document; a third of them is held out from training."""
    docs = read_table(spark, data_dir, "documents")
    model = learn_languages(docs, "doc_id", "text", "lang", taught())
    found = with_language(docs.select("doc_id", (~taught()).alias("held_out"), "text"), model)
    return found.select("doc_id", "held_out", "lang_pred", "score", "accepted")


def keep_known_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The documents whose language is recognised; texts without a letter and rejected ones go.

    Null languages are not learned from; with no labelled document at all,
    nothing can be recognised and every document stays.
    """
    model = learn_languages(docs, id_col, text_col, lang_col, taught(id_col))
    if not model.languages:
        return docs
    rows = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    return with_language(rows, model).where("accepted").select("row.*")
