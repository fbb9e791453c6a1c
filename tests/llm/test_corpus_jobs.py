"""Every corpus job and the pipeline on a small table folder made up for the tests: columns, digests and hex forms."""

from __future__ import annotations

import base64
import hashlib
import re
from zlib import crc32

import numpy as np
import pytest

import corpus_pipeline
from statura.llm import bpe_chunks, exact_dedup, langid, packing, secret_scan, simhash, token_shards, url_filter, vector_links, warc
from statura.llm.byte_pairs import byte_encoding

SENTENCES = {"en": "the small boat sails over the quiet water near our town", "de": "das kleine Boot segelt über das ruhige Wasser bei unserer Stadt"}
KEY = "AKIA" + "Q7ZP3M9XK2T5W8RB"  # an invented access key


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    docs = [(i, f"{SENTENCES[lang]} {i} " + " ".join(SENTENCES[lang].split()[i % 7 :]) * (i % 5), lang, "web", 0) for i in range(60) for lang in [("en", "de")[i % 2]]]
    docs += [(100, None, "en", None, None), (101, docs[4][1].replace(" ", "  "), "en", "web", 0), (102, f"{SENTENCES['en']} {KEY} today", "en", "web", 0)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").repartition(3).write.parquet(f"{root}/documents.parquet")
    pages = [(1, "http://WWW.Example.com/en/a?x", "<p>ä</p>"), (2, "http://b.net/es/", "<p>ä</p>"), (3, None, None)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{root}/pages.parquet")
    vectors = [(1, [1.0, 0.0], 1), (2, [1.0, 0.1], 1), (3, [0.0, 1.0], 1), (4, None, 1)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>, label int").write.parquet(f"{root}/embeddings.parquet")
    return root


def texts(spark, folder):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def test_copies_carry_the_digest_of_the_text_without_white_space(spark, folder):
    found = {r.doc_id: r for r in exact_dedup.document_copies(spark, folder).collect()}
    for key, text in texts(spark, folder).items():
        assert found[key].text_sha256 == hashlib.sha256(re.sub(r"[ \t-\r]", "", text).encode()).hexdigest()
    assert (found[4].keep_id, found[4].group_size, found[4].kept, found[101].kept) == (101, 2, False, True)


def test_token_digests_are_of_32_bit_ids(spark, folder, tokenizer_dir):
    encoding = byte_encoding(f"{tokenizer_dir}/byte_bpe_multi_50k.tiktoken")
    found = {r.doc_id: tuple(r) for r in bpe_chunks.document_token_digests(spark, folder, tokenizer_dir).collect()}
    for key, text in texts(spark, folder).items():
        ids = encoding.encode_ordinary(text)
        assert found[key] == (key, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(text.encode()).hexdigest())


def test_token_files_and_sequences_hold_every_document(spark, folder, tokenizer_dir):
    files = token_shards.document_token_files(spark, folder, tokenizer_dir).orderBy("doc_id").collect()
    starts = np.cumsum([0] + [r.n_tokens for r in files])
    assert [r.start for r in files] == starts[:-1].tolist()
    assert {r.doc_id: r.ids_crc32 for r in files}[100] == crc32(np.array([2], "<u4").tobytes())
    pieces = packing.document_sequences(spark, folder).collect()
    held = {}
    for r in pieces:
        held[r.doc_id] = held.get(r.doc_id, 0) + r.length
        assert r.offset + r.length <= 2048
    assert held == {r.doc_id: r.doc_tokens for r in pieces} and held[100] == 1


def test_page_jobs(spark, folder):
    verdicts = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.page_verdicts(spark, folder).collect()}
    assert verdicts[1] == ("www.example.com", "/en/a", "www.example.com/en/", "allow")
    assert verdicts[2] == ("b.net", "/es/", "net/es/", "block")
    assert verdicts[3][:3] == ("", "", None)
    digest = lambda text: base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()
    records = sorted(tuple(r) for r in warc.page_records(spark, folder).collect())
    assert records == [(1, 9, digest("<p>ä</p>"), "response", None), (2, 9, digest("<p>ä</p>"), "revisit", 1), (3, 0, digest(""), "response", None)]


def test_languages_secrets_fingerprints_and_vectors(spark, folder):
    known = texts(spark, folder)
    languages = {r.doc_id: r for r in langid.document_languages(spark, folder).collect()}
    assert all(r.held_out == (crc32(str(key).encode()) % 3 == 1) and 0 <= r.score <= 1 for key, r in languages.items())
    assert languages[100].lang_pred == "und" and all(languages[i].lang_pred == ("en", "de")[i % 2] for i in range(60))
    secrets = {r.doc_id: r for r in secret_scan.document_secrets(spark, folder).collect()}
    start = known[102].index(KEY)
    assert (secrets[102].n_access, secrets[102].base_sha256) == (1, hashlib.sha256(f"access:{start}:{start + 20}".encode()).hexdigest())
    assert secrets[5].spans == "" and secrets[5].base_sha256 == hashlib.sha256(b"").hexdigest()
    prints = {r.doc_id: r for r in simhash.document_fingerprints(spark, folder).collect()}
    assert prints[100].fingerprint == "0" * 16 and prints[101].fingerprint == prints[4].fingerprint and prints[101].component_id == prints[4].component_id <= 4
    vectors = sorted(tuple(r) for r in vector_links.embedding_links(spark, folder).collect())
    assert vectors == [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True), (4, 0, 4, True)]


def test_pipeline_packs_what_the_stages_keep(spark, folder):
    pieces = corpus_pipeline.run(spark, folder).collect()
    kept = {r[0] for r in pieces}
    assert kept <= set(texts(spark, folder)) and 100 not in kept and not {4, 101} <= kept
    assert {name for name, _ in corpus_pipeline.STAGES} == {"language", "exact_dedup", "near_dedup", "secrets", "packing"}


def test_most_close_vectors_are_found(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(1500, 64))
    vectors = np.concatenate([base, base + rng.normal(size=base.shape) * 0.385]).astype(np.float32)  # cosines spread around the threshold
    labels = np.tile(rng.integers(0, 2, len(base)), 2)
    rows = [(i, label, vector) for i, (label, vector) in enumerate(zip(labels.tolist(), vectors.tolist()))]
    found = {r.id: r.n_links for r in vector_links.linked_vectors(spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>")).collect()}
    unit = vectors / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    close = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    want = close.sum(axis=1) - 1
    assert want.sum() > 1000 and all(found[i] <= want[i] for i in found)
    assert sum(found.values()) >= 0.98 * want.sum()
