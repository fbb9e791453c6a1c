"""CSV file jobs against a brute-force reading of the same files with the Python model."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

from statura.plans import csv_files
from tests.csv_model import parse


def _int(text: str, lo: int, hi: int, signed: bool):
    if not re.fullmatch(r"[+-]?[0-9]+" if signed else r"[0-9]+", text):
        return None
    v = int(text)
    return v if lo <= v <= hi else None


def _expected(files):
    good, summary, preview, quarantine = [], [], [], 0
    for path, content in sorted(files):
        if path.rsplit("/", 1)[-1].startswith("_"):
            continue
        recs = parse(content)
        mine = []
        for k, (raw, bad, f) in enumerate(recs, 1):
            if len(preview) < 5:
                preview.append((path, k, f))
            ok = not bad and len(f) == 4
            i = _int(f[0], 0, 2**63 - 1, False) if ok else None
            h = None if not ok or f[2] == "" else _int(f[2], -(2**31), 2**31 - 1, True)
            if ok and i is not None and (f[2] == "" or h is not None):
                mine.append((path, k, i, f[1], h, f[3] or None))
            else:
                quarantine += 1
        good += mine
        by = defaultdict(list)
        for r in mine:
            if r[4] is not None:
                by[r[3]].append(r[4])
        if by:
            summary += [(path, g, len(recs), len(mine), len(hs), sum(hs) / len(hs)) for g, hs in by.items()]
        else:
            summary.append((path, None, len(recs), len(mine), 0, None))
    return good, summary, preview, quarantine


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_csv_jobs_match_brute_force(spark, data_root, folder, scratch_dir):
    data_dir = f"{data_root}/{folder}"
    files = [(r.path, r.content) for r in spark.read.parquet(f"{data_dir}/height_files.parquet").collect()]
    good, summary, preview, quarantine = _expected(files)

    out = f"{scratch_dir}/load"
    got = [tuple(r) for r in csv_files.quoted_csv_load(spark, data_dir, out_dir=out).collect()]
    assert sorted(got) == sorted(good)
    assert spark.read.parquet(f"{out}/kind=quarantine").count() == quarantine

    key = lambda r: (r[0], r[1] or "")
    got = sorted((tuple(r) for r in csv_files.csv_file_summary(spark, data_dir).collect()), key=key)
    want = sorted(summary, key=key)
    assert [g[:5] for g in got] == [w[:5] for w in want]
    assert all((g[5] is None and w[5] is None) or abs(g[5] - w[5]) < 1e-9 for g, w in zip(got, want))

    got = [(r.path, r.record_no, list(r.fields)) for r in csv_files.quoted_csv_preview(spark, data_dir).collect()]
    assert got == preview


def test_csv_means_by_gender(spark, odd_dir):
    files = [(r.path, r.content) for r in spark.read.parquet(f"{odd_dir}/height_files.parquet").collect()]
    good = _expected(files)[0]
    want = defaultdict(list)
    for r in good:
        if r[4] is not None:
            want[r[3]].append(r[4])
    got = {r.gender: (r.n, r.total, r.mean) for r in csv_files.csv_height_means_by_gender(spark, odd_dir).collect()}
    assert got == {g: (len(hs), sum(hs), sum(hs) / len(hs)) for g, hs in want.items()}


def test_csv_load_without_writing_matches_the_written_load(spark, odd_dir, scratch_dir):
    files = spark.read.parquet(f"{odd_dir}/height_files.parquet")
    good, bad = csv_files.csv_load(files)
    written = csv_files.quoted_csv_load(spark, odd_dir, out_dir=f"{scratch_dir}/load")
    assert good.exceptAll(written).count() == 0 and written.exceptAll(good).count() == 0
    assert bad.count() == spark.read.parquet(f"{scratch_dir}/load/kind=quarantine").count()
