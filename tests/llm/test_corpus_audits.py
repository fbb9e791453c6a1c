"""Source audit, benchmark passages and target resampling against brute force, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter
from zlib import crc32

import pytest

from statura.llm import decontaminate, resampling, source_audit
from statura.llm.words import words
from tests.oracle import duck, same_rows

DOCS = "doc_id long, text string, lang string, source string, id string, item string, value long, term string"


def docs(spark, rows):
    """(id, text[, lang, source]) rows as documents with more columns, some named like columns of the operators."""
    return spark.createDataFrame([(i, t, *(rest or ("en", "web")), "x", "y", 7, "z") for i, t, *rest in rows], DOCS)


def test_words_are_runs_of_letters_digits_and_other_characters():
    assert words("Don't  STOP_me ÄÖ2x\x00\x1f-9") == [b"don", b"t", b"stop", b"me", "ÄÖ2x".encode(), b"9"]
    assert words(None) == words(" .\x7f") == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_source_audit_matches_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    ok, msg = same_rows(source_audit.document_source_audit(spark, data_dir), duck(data_dir), source_audit.DOCUMENT_SOURCE_AUDIT_SQL)
    assert ok, msg


def test_sources_without_terms_are_compared_and_repeated_rows_count(spark):
    rows = [(1, "Sea sea, Ünit", "en", "a")] * 2 + [(2, "sea hill", "en", "b"), (3, None, "en", "c"), (4, "x" * 300_000 + " sea", "en", "a"), (5, "hill", None, None)]
    got = source_audit.source_divergences(docs(spark, rows), min_docs=2).collect()
    kept = {"a": {"sea": 5, "Ünit": 2}, "b": {"sea": 1}, "c": {}}

    def share(source, term):
        counts = kept[source]
        return 1 + 10**9 * (counts.get(term, 0) + 2) // (sum(counts.values()) + 4)

    def distance(p, q):
        return (p - q) ** 2 // (p + q)

    pairs = {(a, b): sum(distance(share(a, t), share(b, t)) for t in ("sea", "Ünit")) for a in kept for b in kept if a != b}
    assert {(r.source, r.item): r.value for r in got if r.part == "pair"} == pairs
    assert {r.lang for r in got} == {"en"}
    assert source_audit.source_divergences(docs(spark, [])).count() == 0


def test_shares_stay_exact_for_large_counts():
    count, total = 7_654_321_987_654, 9_000_000_000_000_001
    got = source_audit.shares(source_audit.np.array([count]), total, 12_345)[0]
    assert got == 1 + 10**9 * (count + 2) // (total + 2 * 12_345)


def slow_passages(text, items, window):
    """Words of a text inside a window of some item, and those items."""
    tokens, hit, found = words(text), set(), set()
    for key, item in items:
        item = words(item)
        size = min(window, len(item))
        windows = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} if item else set()
        for at in range(len(tokens)):
            if tuple(tokens[at : at + size]) in windows:
                hit.update(range(at, at + size))
                found.add(key)
    return len(tokens), len(hit), found


def random_corpus(seed):
    rng = random.Random(seed)
    text = lambda n: " ".join(rng.choice("abc") for _ in range(n))
    items = [(i, text(rng.randrange(1, 20))) for i in range(12)] + [(50, None), (51, " . "), (52, "c")]
    return items, [(i, text(rng.randrange(0, 60))) for i in range(80)] + [(7, None), (8, "..."), (8, "..."), (None, text(40))]


def test_passages_match_brute_force(spark):
    items, rows = random_corpus(3)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for window in (4, 10):
        got = decontaminate.benchmark_passages(docs(spark, rows), benchmark, window).collect()
        want = [(i, *slow_passages(t, items, window)) for i, t in rows]
        key = lambda r: (r[0] is None, r[0] or 0, r[1], r[2])
        assert sorted(((r.id, r.n_words, r.n_hit, {p.item for p in r.passages}) for r in got), key=key) == sorted(want, key=key)
    assert decontaminate.benchmark_passages(docs(spark, []), benchmark).count() == 0
    assert {r.n_hit for r in decontaminate.benchmark_passages(docs(spark, rows), benchmark.limit(0)).collect()} == {0}


@pytest.mark.parametrize("shard", [7, 1000])
def test_passages_are_longest_matches_wherever_shards_are_cut(monkeypatch, shard):
    monkeypatch.setattr(decontaminate, "SHARD_WORDS", shard)
    item = [w.encode() for w in "one two three four five six seven eight".split()]
    texts = ["zero two three four five six zero", None, "one two three", "seven eight nine " + " ".join(map(bytes.decode, item))]
    found = decontaminate.Examined(texts, iter([([5], [item])]), 3, 9)
    passage = lambda item_start, start, n: {"item": 5, "item_start": item_start, "start": start, "words": n}
    assert found.passages == [[passage(1, 1, 5)], [], [passage(0, 0, 3)], [passage(0, 3, 8)]]
    assert found.n_hit.tolist() == [5, 0, 3, 8]


def test_documents_with_passages_go_and_others_keep_their_columns(spark):
    items, rows = random_corpus(4)
    benchmark = spark.createDataFrame(items[:8], "item_id long, text string")
    kept = decontaminate.without_benchmark(docs(spark, rows), benchmark)
    assert kept.columns == docs(spark, rows).columns
    want = [(i, t) for i, t in rows if not slow_passages(t, items[:8], 10)[1]]
    assert sorted(map(str, ((r.doc_id, r.text) for r in kept.collect()))) == sorted(map(str, want))


def slow_draw(rows, target, percent, min_words):
    def features(text):
        tokens = words(text)
        return [crc32(b" ".join(tokens[i : i + n])) % 10_000 for n in (1, 2, 3) for i in range(len(tokens) - n + 1)]

    source, wanted = (Counter(f for t in texts for f in features(t)) for texts in ([t for _, t in rows], target))
    s_all, t_all = source.total() + 10_000, wanted.total() + 10_000
    found = []
    for key, text in rows:
        used = features(text)
        weight = sum(math.floor(1000 * math.log((wanted[f] + 1) * s_all / ((source[f] + 1) * t_all))) for f in used)
        h = int(hashlib.sha256(f"42:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        found.append([key, len(used), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    long_enough = [r for r, (_, text) in zip(found, rows) if len(words(text)) >= min_words]
    long_enough.sort(key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    for rank, row in enumerate(long_enough[: len(long_enough) * percent // 100], 1):
        row[4] = rank
    return found


@pytest.mark.parametrize("percent", [0, 5, 40, 100])
def test_draw_matches_brute_force(spark, percent):
    rng = random.Random(percent)
    rows = [(i, " ".join(rng.choice("sea hill Tree ärm 42".split()) for _ in range(rng.randrange(40)))) for i in range(150)]
    rows += [(3, "again " * 25)] * 9 + [(200, None), (201, ""), (None, "hill " * 21), (-5, "tree " * 60_000)]
    target = ["sea hill", None, "hill hill sea 42"]
    got = resampling.resampled(docs(spark, rows).repartition(5), spark.createDataFrame([(t,) for t in target], "text string"), percent)
    assert sorted(map(str, map(list, got.collect()))) == sorted(map(str, slow_draw(rows, target, percent, 20)))


def test_draw_from_an_empty_table(spark):
    assert resampling.resampled(docs(spark, []), docs(spark, [])).collect() == []


def test_registered_jobs_name_their_columns(spark, small_dir):
    found = decontaminate.document_contamination(spark, small_dir)
    assert found.columns == ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
    clean = found.where("NOT contaminated").first()
    assert (clean.n_items, clean.items_sha256) == (0, hashlib.sha256(b"").hexdigest())
    drawn = resampling.document_draw(spark, small_dir)
    assert [(f.name, f.dataType.simpleString()) for f in drawn.schema] == [(n, "bigint") for n in ("doc_id", "n_features", "weight", "score", "rank")]
