"""Exact and near-duplicate documents and vectors against brute force, on small rows made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from statura.llm import exact_dedup, simhash, vector_links
from statura.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, source string, n_chars long, digest string, row string"


def docs(spark, rows):
    return spark.createDataFrame([(i, t, None, "s", None, "x", "y") for i, t in rows], DOCS)


ODD = [(1, "a b"), (2, "ab"), (3, " a\tb\n"), (4, None), (5, ""), (6, " \r\n\v\f"), (7, "a\u00a0b"), (8, "ab"), (9, "long " * 30_000), (9, "long " * 30_000), (None, "ab")]


def expected_copies(rows):
    groups = {}
    for i, t in rows:
        key = "".join(c for c in t or "" if c not in " \t\n\v\f\r")
        groups.setdefault(key, []).append((-len(t or ""), i is None, i))
    return {key: (min(g)[2], len(g)) for key, g in groups.items()}


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda text: F.substring(F.sha2(text, 256), 1, 1)])
def test_copies_are_found_even_when_digests_collide(spark, digest):
    rows = ODD + [(100 + i, f"text {i % 37}") for i in range(80)]
    want = expected_copies(rows)
    got = exact_dedup.exact_duplicates(docs(spark, rows), digest=digest).collect()
    assert len(got) == len(rows)
    by_id = {r.id: (r.keep_id, r.group_size) for r in got}
    assert by_id == {i: want["".join(c for c in t or "" if c not in " \t\n\v\f\r")] for i, t in rows}
    assert sum(r.at == r.keep_at for r in got) == len(want)


def test_one_copy_stays_with_all_columns(spark):
    kept = exact_dedup.drop_exact_duplicates(docs(spark, ODD))
    assert kept.columns == docs(spark, ODD).columns
    assert sorted(r.doc_id for r in kept.collect()) == [3, 6, 7, 9]
    assert exact_dedup.exact_duplicates(docs(spark, [])).count() == 0


def test_state_continues_with_new_files(spark, scratch_dir):
    state = f"{scratch_dir}/state"
    exact_dedup.exact_duplicates(docs(spark, [(5, "same"), (6, "other")]), state_dir=state).count()
    later = exact_dedup.exact_duplicates(docs(spark, [(7, "same"), (2, "sa me")]), state_dir=state)
    assert {(r.id, r.keep_id, r.group_size) for r in later.collect()} == {(7, 2, 3), (2, 2, 3)}


def test_rows_made_from_one_stored_row_are_documents_of_their_own(spark, scratch_dir):
    stored = [(1, ["one text", "another", "one text", "another"]), (2, ["one  text"])]
    spark.createDataFrame(stored, "doc_id long, texts array<string>").write.parquet(f"{scratch_dir}/stored")
    rows = spark.read.parquet(f"{scratch_dir}/stored").select("doc_id", F.explode("texts").alias("text"), F.lit(3).alias("_metadata"))
    kept = exact_dedup.drop_exact_duplicates(rows)
    assert kept.columns == rows.columns
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(1, "another"), (2, "one  text")]
    assert simhash.drop_near_duplicates(rows).count() == 2


@pytest.mark.parametrize("made", [False, True])
def test_a_repeated_run_counts_nothing_twice_and_reads_earlier_texts(spark, scratch_dir, made):
    state, weak = f"{scratch_dir}/state", lambda text: F.lit("same")

    def run(name, rows):
        rows = spark.createDataFrame(rows, "doc_id long, text string")
        if not made:
            rows.write.mode("ignore").parquet(f"{scratch_dir}/{name}")
            rows = spark.read.parquet(f"{scratch_dir}/{name}")
        return {(r.id, r.keep_id, r.group_size) for r in exact_dedup.exact_duplicates(rows, digest=weak, state_dir=state).collect()}

    assert run("a", [(1, "x"), (2, "x"), (3, "y")]) == {(1, 1, 2), (2, 1, 2), (3, 3, 1)}
    if not made:
        assert run("a", [(1, "x"), (2, "x"), (3, "y")]) == {(1, 1, 2), (2, 1, 2), (3, 3, 1)}
    assert run("b", [(4, "x"), (0, "z"), (5, "y y")]) == {(4, 1, 3), (0, 0, 1), (5, 5, 1)}


def slow_fingerprint(text, words):
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    shingles = [b" ".join(tokens[i : i + words]) for i in range(max(1, len(tokens) - words + 1))]
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_follow_their_definition():
    for text in ("", None, "A b", "one Two three four one two three", "É é x\x1cy  z", "w " * 200):
        assert simhash.fingerprint(text, 3) == slow_fingerprint(text, 3)


def groups_of(values, linked):
    root = list(range(len(values)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(values)):
        for j in range(i):
            if linked(values[i], values[j]):
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return [find(i) for i in range(len(values))]


@pytest.mark.parametrize("group_rows", [simhash.GROUP_ROWS, 20])
def test_trie_join_finds_every_link(spark, monkeypatch, group_rows):
    monkeypatch.setattr(simhash, "GROUP_ROWS", group_rows)
    draw = random.Random(4)
    values = {0, (1 << 64) - 1}
    for _ in range(12):
        centre = draw.getrandbits(64)
        for _ in range(12):  # chains of near values, so that groups hang together by single links
            centre ^= 1 << draw.randrange(64) | 1 << draw.randrange(64)
            values.add(centre)
    values = sorted(int(np.uint64(v).view(np.int64)) for v in values)
    want = groups_of(values, lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 3)
    found = {r.id: r.component_id for r in simhash.linked_groups(spark.createDataFrame([(v,) for v in values], "fingerprint long"), 3).collect()}
    assert [found.get(v, v) for v in values] == [values[i] for i in want]


def test_one_near_duplicate_stays(spark):
    text = " ".join(f"word{i}" for i in range(400))
    rows = [(3, text), (1, text + " end"), (2, "something else altogether here"), (4, None), (5, " "), (6, "so ein Text"), (None, text), (6, "another text with its id")]
    found = {(r.id, r.component_id) for r in simhash.near_duplicates(docs(spark, rows)).collect()}
    assert found == {(3, 1), (1, 1), (None, 1), (2, 2), (4, 4), (5, 4), (6, 6)}
    kept = simhash.drop_near_duplicates(docs(spark, rows))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 4, 6, 6] and kept.columns == docs(spark, rows).columns
    assert simhash.near_duplicates(docs(spark, [])).count() == 0


def test_components_of_odd_graphs(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(1, 40)] + [(7, 7), (None, 3), (200, 201), (201, 200)]
    got = {r.id: r.component_id for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(61)}, **{100 + i: 100 for i in range(40)}, 200: 200, 201: 200}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("part_rows", [vector_links.PART_ROWS, 32])
def test_vector_links_match_brute_force(spark, monkeypatch, part_rows):
    monkeypatch.setattr(vector_links, "PART_ROWS", part_rows)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 32))
    vectors = np.concatenate([c + rng.normal(size=(25, 32)) * 0.2 for c in centres] + [centres[:1]] * 5)
    labels = [i % 2 for i in range(len(vectors))]
    rows = [(i, v.tolist(), n, 0) for i, (v, n) in enumerate(zip(vectors, labels))]
    odd = [(900, None, 1, 0), (901, [0.0] * 32, 1, 0), (902, [float("nan")] * 32, 1, 0), (903, [None] * 32, 1, 0), (904, vectors[0].tolist(), None, 0), (905, [1.0], 0, 0), (906, [], 0, 0), (907, [float("inf")] * 32, 0, 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int, links int")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    close = (unit @ unit.T >= 0.93) & (np.array(labels)[:, None] == np.array(labels))
    roots = groups_of(range(len(vectors)), lambda i, j: close[i, j])
    want = {(i, int(close[i].sum()) - 1, roots[i]) for i in range(len(vectors))} | {(r[0], 0, r[0]) for r in odd}
    got = {tuple(r) for r in vector_links.linked_vectors(table).collect()}
    assert len(got & want) >= 0.98 * len(want) and {r for r in got if r[0] >= 900} == {r for r in want if r[0] >= 900}
    assert vector_links.linked_vectors(table.limit(0)).count() == 0
