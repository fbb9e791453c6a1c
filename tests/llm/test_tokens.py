"""Tokenising, packing and token files against the tokenizer libraries, on texts made up for the tests."""

from __future__ import annotations

import os
import random
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from statura.llm import bpe_chunks, packing, token_shards
from statura.llm.byte_pairs import byte_encoding
from statura.llm.encoders import TextEncoder

ALPHABET = list("aab  \n\n'''srelltdvmAZ.,!123é") + [chr(c) for c in (9, 11, 13, 0x1C, 0x1F, 0x85, 0xA0, 0x3000, 0x301, 0x4E00, 0x1F600, 0x661, 0x130, 0x3A3)]
ODD = [None, "", " ", "word", "  a  b ", "İstanbul ΣΣ. x", "éİ{$ ΑΣ!? a_b__ don't!!! él***", "<|endoftext|> it's 's", "x" * 3_000, "Ein Satz, der geht.\nNoch einer. " * 3_000, "same", "same"]


def texts(n, seed=1):
    draw = random.Random(seed)
    return ["".join(draw.choices(ALPHABET, k=draw.randrange(1, 60))) for _ in range(n)]


def packed(ids):
    return np.array(ids, dtype="<u4").tobytes()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_units_encode_like_whole_texts(tokenizer_dir, name):
    whole = Tokenizer.from_file(f"{tokenizer_dir}/{name}")
    whole.encode_special_tokens = True
    encoder = TextEncoder(f"{tokenizer_dir}/{name}")
    for text in texts(3_000) + [t for t in ODD if t is not None]:
        assert encoder.encode(text).tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text[:80])


def test_rank_file_and_tokenizer_file_agree(tokenizer_dir):
    whole = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    whole.encode_special_tokens = True
    encode = byte_encoding(f"{tokenizer_dir}/byte_bpe_50k.tiktoken").encode_ordinary
    for text in texts(3_000, 2) + [t for t in ODD if t is not None]:
        assert encode(text) == whole.encode(text, add_special_tokens=False).ids


def test_chunks_stitch_anywhere(tokenizer_dir):
    encoder = bpe_chunks.piece_encoder(f"{tokenizer_dir}/byte_bpe_multi_50k.tiktoken")
    draw = random.Random(3)
    for text in texts(3_000, 3):
        n, overlap = draw.randrange(3, 12), draw.randrange(0, 10)
        chunks = [encoder.chunk(at, text[at : at + n + overlap]) for at in range(0, len(text), n)]
        assert bpe_chunks.stitch(chunks, encoder) == packed(encoder.encoding.encode_ordinary(text)), repr(text)


def test_long_texts_round_trip(spark, tokenizer_dir):
    ranks = f"{tokenizer_dir}/byte_bpe_multi_50k.tiktoken"
    rows = list(enumerate(ODD)) + [(3, "a repeated id")]
    table = spark.createDataFrame([(i, t, b"x") for i, t in rows], "doc_id long, text string, ids binary")
    done = bpe_chunks.decoded(bpe_chunks.encoded(table, ranks, chunk=1_000, overlap=50), ranks).collect()
    encode = byte_encoding(ranks).encode_ordinary
    assert sorted((r.id, bytes(r.ids), bytes(r.bytes)) for r in done) == sorted((i, packed(encode(t or "")), (t or "").encode()) for i, t in rows)
    assert bpe_chunks.encoded(table.limit(0), ranks).count() == 0


@pytest.mark.parametrize("lengths", [[], [1], [2048], [1500] * 900, [5] * 5_000, [900] * 77 + [40] * 50, [random.Random(5).randrange(1, 5_000) for _ in range(2_000)]])
def test_packing_wastes_nothing(lengths):
    sequences = list(packing.pack(lengths, 2048))
    sizes = [sum(piece[2] for piece in s) for s in sequences]
    assert sum(sizes) == sum(lengths) and all(size == 2048 or size & (size - 1) == 0 for size in sizes) and sum(size != 2048 for size in sizes) <= 11
    covered = sorted(piece for s in sequences for piece in s)
    ends = [0] * len(lengths)
    for document, start, length in covered:
        assert start == ends[document] and length > 0
        ends[document] += length
    assert ends == lengths


def test_least_squares_matches_a_known_solution():
    a = np.array([[1.0, 0, 2], [0, 1, 1]])
    assert np.allclose(a @ packing.nonnegative_least_squares(a, np.array([4.0, 3])), [4, 3])
    assert packing.nonnegative_least_squares(a, np.array([-1.0, -2])).tolist() == [0, 0, 0]


def test_pieces_rebuild_the_documents(spark, tokenizer_dir):
    table = spark.createDataFrame([(i, t, 0) for i, t in enumerate(ODD)], "doc_id long, text string, start int")
    encode = byte_encoding(f"{tokenizer_dir}/byte_bpe_50k.tiktoken").encode_ordinary
    rows = packing.packed_documents(table, tokenizer_dir).collect()
    for i, text in enumerate(ODD):
        ids = [*encode(text or ""), 1]
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert sum(r.length for r in pieces) == len(ids) == pieces[0].doc_tokens
        assert all(r.ids_crc32 == crc32(packed(ids[r.start : r.start + r.length])) for r in pieces)
    for sequence in {r.sequence_id for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
    assert packing.packed_documents(table.limit(0), tokenizer_dir).count() == 0


def test_perfect_hash_gives_each_key_its_own_slot():
    keys = np.unique(np.random.default_rng(1).integers(-(2**63), 2**63 - 1, 20_000))
    hashed = token_shards.PerfectHash.build(keys)
    assert sorted(hashed.slots(keys)) == list(range(len(keys)))
    assert token_shards.PerfectHash.build(keys[:0]).slots(keys[:3]).tolist() == [-1, -1, -1]


def test_token_files_are_read_back_by_key(spark, scratch_dir, tokenizer_dir):
    rows = [(i * 7, t, "x") for i, t in enumerate(ODD)] + [(None, "no id", "x"), (14, "a repeated id", "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, path string")
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    shards = token_shards.write_shards(table, f"{scratch_dir}/shards", path, 2, documents=4)
    encoder = TextEncoder(path)
    got = token_shards.read_shards(shards).orderBy("start").collect()
    assert [r.id for r in got] == sorted((r[0] for r in rows), key=lambda i: (i is not None, i))
    assert [r.start for r in got] == [sum(r.n_tokens for r in got[:i]) for i in range(len(got))]
    want = sorted((i, crc32(encoder.encode(t, 2).astype("<u4").tobytes())) for i, t, _ in rows if i is not None)
    assert sorted((r.id, r.ids_crc32) for r in got if r.id is not None) == want
    found = {}
    for s in shards.collect():
        shard = token_shards.Shard(s["path"])
        found |= {i: ids.tolist() for i in [*range(0, 80, 7), 5, 6] if (ids := shard.ids(i)) is not None}
    assert 5 not in found and found[21] == encoder.encode("word", 2).tolist()
    assert token_shards.read_shards(token_shards.write_shards(table.limit(0), f"{scratch_dir}/none", path, 2)).count() == 0


def test_word_ids_equal_the_library_in_all_scripts():
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    library, encoder, rng = Tokenizer.from_file(path), TextEncoder(path), random.Random(8)
    library.encode_special_tokens = True
    scripts = [(32, 127), (160, 592), (768, 832), (880, 1536), (2304, 3584), (4352, 4608), (12352, 12544), (64285, 64336)]
    texts = ["\u098f\u099f\u09be \u09b9\u09af\u09bc, \u09a4\u09be\u0987", "\u09df, \u0958.", " a  b \n c ", "x ", " "]
    for _ in range(3000):
        script = range(*rng.choice(scripts))
        texts.append("".join(chr(rng.choice([*rng.sample(script, 3), 32, 44, 10])) for _ in range(12)))
    for text in texts:
        assert encoder.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids, text
