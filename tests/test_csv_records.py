"""The JVM record splitter against a character-by-character model of the dialect."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from statura.functions.csv_records import record_fields, split_records
from tests.csv_model import parse

# Made-up file contents, some deliberately malformed (bad quotes, stray text).
CASES = [
    '1,M,180\n2,"F,x",160\n3,"say ""hi""",170\n4,"two\nlines",175\n5,,150\n6,"",151\n\n7,M\n8,F,165,extra\n9,"a\\"b",166\n',
    "a,b\r\nc,d\r\n\r\ne,f",
    "",
    "\n\n",
    "x",
    '1,"unterminated\n2,ok\n',
    '1,"a"b,"c\nd"\n',
    '"q"\r\n"r"x\r\ns',
    ",\n,,\n",
    'a\rb,c\n',
    '"multi\r\nline",z\r\n',
]


def _split(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "content string")
    recs = F.transform(split_records("content"), lambda r: F.struct(r["raw"], r["malformed"], record_fields(r["raw"], r["malformed"])))
    return [[(x[0], x[1], list(x[2])) for x in row[0]] for row in df.select(recs).collect()]


def test_dialect_cases(spark):
    for text, got in zip(CASES, _split(spark, CASES)):
        assert got == parse(text), repr(text)


def test_named_cases(spark):
    got = _split(spark, [CASES[0]])[0]
    fields = [f for _, _, f in got]
    assert fields[1] == ["2", "F,x", "160"]
    assert fields[2] == ["3", 'say "hi"', "170"]
    assert fields[3] == ["4", "two\nlines", "175"]
    assert fields[5] == ["6", "", "151"]
    assert got[8] == ('9,"a\\"b",166', True, ['9,"a\\"b",166'])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_real_files(spark, data_root, folder):
    files = spark.read.parquet(f"{data_root}/{folder}/height_files.parquet").orderBy("path").collect()
    got = _split(spark, [r.content for r in files])
    for row, recs in zip(files, got):
        assert recs == parse(row.content), row.path


def test_random_texts_match_the_model(spark):
    import random

    rng = random.Random(7)
    # Made-up random texts over the characters that matter to the dialect.
    alphabet = ['a', 'b', ',', '"', '"', '\n', '\r', '\r\n', '\\', ' ', 'é']
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 30))) for _ in range(3000)]
    for text, got in zip(texts, _split(spark, texts)):
        assert got == parse(text), repr(text)
