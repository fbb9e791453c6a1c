"""Finds secrets in documents, by pattern and by how random a string looks.

Patterns find assigned passwords and tokens, access keys and long hexadecimal
strings.  Other long strings are judged by two character Markov models, one of
random strings and one of ordinary identifiers and words: a string whose
characters follow each other much more as in random ones is a secret too.
Both models learn from the whole corpus, however rare its secrets are: the
strings that a pattern finds are the random ones and the words around them the
ordinary ones (but for long ones with digits, which may be secrets that no
pattern knows).
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statura.sources.tables import read_table

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ASSIGNED = ("password", "passwd", "secret", "token", "api_key", "apikey")  # every match of ASSIGN begins with one of them, in any case
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
LONG = 20  # characters of a string that may be a key
STRINGS = re.compile(rf"[A-Za-z0-9+/_=-]{{{LONG},}}")
PIECES = re.compile(r"[A-Za-z0-9+]+")  # between the separators / _ = and -
WORDS = re.compile(r"[A-Za-z0-9+/_=-]{3,}")
DIGIT = re.compile(r"[0-9]")

SMOOTHING = 0.5
MIN_PER_CHARACTER = 1.0  # log-likelihood ratio, in nats
COUNTED_AT_ONCE = 1 << 16  # characters of text whose strings are counted together
MIN_DISTINCT = 8  # different characters; rules such as ------ are no secrets

Span = tuple[int, int, str]


def assignments(text: str) -> list[re.Match]:
    """Matches of ``ASSIGN``; a plain search for the names spares most texts the much slower pattern."""
    lower = text.lower()
    return [*ASSIGN.finditer(text)] if any(name in lower for name in ASSIGNED) else []


def base_spans(text: str) -> list[Span]:
    """Pattern matches as (start, end, kind) in code points."""
    found = [(*m.span(), "assign") for m in assignments(text) if len(m[2]) >= 6]
    found += [(*m.span(), "access") for m in ACCESS.finditer(text)]
    return found + [(*m.span(), "hex") for m in HEX.finditer(text)]


def joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1])))


def codes(string: str) -> np.ndarray:
    return np.frombuffer(string.encode("ascii"), dtype=np.uint8)


def transitions(strings: list[str]) -> np.ndarray:
    """How often each character follows each other one."""
    c = codes("\n".join(strings)).astype(np.int64)
    counts = np.bincount(c[:-1] * 128 + c[1:], minlength=128 * 128).reshape(128, 128)
    counts[ord("\n")] = counts[:, ord("\n")] = 0  # from one string to the next
    return counts


def ratio_table(random: np.ndarray, ordinary: np.ndarray) -> np.ndarray:
    """Log-likelihood ratio of every character pair; zero without ordinary strings.

    Without random samples all characters count as equally likely in them.
    """
    used = np.zeros(128, dtype=bool)
    used[codes("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-")] = True

    def log_share(counts: np.ndarray) -> np.ndarray:
        # Rarely seen characters fall back on how often a character comes at all.
        overall = (counts.sum(axis=0) + SMOOTHING) * used
        prior = overall / overall.sum()
        smooth = counts + 20 * prior
        return np.log(np.where(used, smooth / smooth.sum(axis=1, keepdims=True), 1))

    if not ordinary.sum():
        return np.zeros((128, 128))
    return log_share(random) - log_share(ordinary)


def random_stretches(string: str, scores: np.ndarray) -> list[tuple[int, int]]:
    """Where a string looks random, as (start, end); ``scores`` has a value for each pair of neighbours.

    That is all of it or, where other words hide a key, the stretches between
    separators that no neighbouring piece would take further above the
    threshold (maximal scoring subsequences, found in one pass).
    """
    if len(set(string)) >= MIN_DISTINCT and scores.mean() >= MIN_PER_CHARACTER:
        return [(0, len(string))]
    above = np.r_[0, np.cumsum(scores - MIN_PER_CHARACTER)].tolist()
    runs: list[tuple[int, int, int]] = []  # start, end and the nearest run before that starts lower
    for piece in PIECES.finditer(string):
        start, end = piece.span()
        if above[end - 1] <= above[start]:
            continue
        lower = len(runs) - 1
        while True:
            while lower >= 0 and above[runs[lower][0]] >= above[start]:
                lower = runs[lower][2]
            if lower < 0 or above[runs[lower][1] - 1] >= above[end - 1]:
                break
            start, before = runs[lower][0], runs[lower][2]
            del runs[lower:]
            lower = before
        runs.append((start, end, lower))
    return [(start, end) for start, end, _ in runs if end - start >= LONG and len(set(string[start:end])) >= MIN_DISTINCT]


def random_spans(text: str, table: np.ndarray, known: list[Span]) -> list[Span]:
    """Stretches of long strings that look random, outside the spans found before."""
    found, known = [], sorted(known)
    for m in STRINGS.finditer(text):
        at, rests = m.start(), []
        for start, end, _ in known:
            if start < m.end() and end > at:
                rests.append((at, start))
                at = end
        for start, end in [*rests, (at, m.end())]:
            if end - start >= LONG:
                c = codes(text[start:end])
                found += [(start + a, start + b, "random") for a, b in random_stretches(text[start:end], table[c[:-1], c[1:]])]
    return found


def sample_strings(text: str) -> tuple[list[str], list[str]]:
    """The strings of a text that patterns find, and its ordinary words."""
    assigned, words = assignments(text), WORDS.findall(text)
    if not assigned and max(map(len, words), default=0) < LONG:  # too short for access keys and hexadecimal strings
        return [], words
    values = [m[2] for m in assigned if len(m[2]) >= 6] + ACCESS.findall(text) + HEX.findall(text)
    rest = ASSIGN.sub(" ", text) if assigned else text
    words = WORDS.findall(HEX.sub(" ", ACCESS.sub(" ", rest)))
    return values, [w for w in words if len(w) < LONG or not DIGIT.search(w)]


def learn_strings(docs: DataFrame, text_col: str) -> np.ndarray:
    """The ratio table, from the strings of all documents."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tables = {True: np.zeros((128, 128), dtype=np.int64), False: np.zeros((128, 128), dtype=np.int64)}
        strings, size = {True: [], False: []}, 0

        def count() -> None:
            for secret, found in strings.items():
                tables[secret] += transitions(found)
                found.clear()

        for batch in batches:
            for text in batch["text"].dropna():
                values, words = sample_strings(text)
                strings[True] += values
                strings[False] += words
                size += len(text)
                if size >= COUNTED_AT_ONCE:
                    count()
                    size = 0
        count()
        for secret, table in tables.items():
            a, b = np.nonzero(table)
            yield pd.DataFrame({"secret": secret, "a": a, "b": b, "n": table[a, b]})

    counts = docs.select(F.col(text_col).alias("text")).mapInPandas(counted, "secret boolean, a int, b int, n long")
    tables = {True: np.zeros((128, 128)), False: np.zeros((128, 128))}
    for r in counts.groupBy("secret", "a", "b").agg(F.sum("n").alias("n")).collect():  # at most two rows per pair of characters
        tables[r["secret"]][r["a"], r["b"]] = r["n"]
    return ratio_table(tables[True], tables[False])


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, n_assign, n_access, n_hex, base (pattern spans), spans (all).

    Spans read ``kind:start:end`` in code points, end exclusive, joined by
    commas in order of start, then kind.  Null and empty texts have none.
    """
    table = learn_strings(docs, text_col)

    def scanned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            base = [base_spans(t or "") for t in batch["text"]]
            out = batch[["id"]].assign(**{f"n_{kind}": np.array([sum(s[2] == kind for s in b) for b in base], dtype=np.int64) for kind in KINDS[:3]})
            every = [b + random_spans(t or "", table, b) for t, b in zip(batch["text"], base)]
            yield out.assign(base=[joined(b) for b in base], spans=[joined(e) for e in every])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(scanned, f"id {rows.schema['id'].dataType.simpleString()}, n_assign long, n_access long, n_hex long, base string, spans string")


def redacted(text: str | None, table: np.ndarray, mark: str) -> str | None:
    """The text with each stretch of secrets replaced by ``mark``."""
    if text is None:
        return None
    spans, parts, at = base_spans(text), [], 0
    for start, end, _ in sorted(spans + random_spans(text, table, spans)):
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join(parts) + text[at:] if parts else text


def redact_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length_col: str = "n_chars", mark: str = "[secret]") -> DataFrame:
    """All documents with their secrets replaced, and ``length_col``, where there is one, brought up to date."""
    table = learn_strings(docs, text_col)

    def cleaned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(text=[redacted(t, table, mark) for t in batch["text"]])

    rows = docs.select(F.struct(*(F.col(c) for c in docs.columns if c != text_col)).alias("row"), F.col(text_col).alias("text"))
    text = F.col("text")
    columns = {c: F.col("row")[c] for c in docs.columns if c != text_col} | {text_col: text}
    if length_col in docs.columns:
        columns[length_col] = F.coalesce(F.char_length(text), F.col("row")[length_col]).cast(docs.schema[length_col].dataType)
    return rows.mapInPandas(cleaned, rows.schema).select(*(columns[c].alias(c) for c in docs.columns))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by pattern, a digest of the pattern spans and all spans."""
    found = find_secrets(read_table(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_assign", "n_access", "n_hex", F.sha2("base", 256).alias("base_sha256"), "spans")
