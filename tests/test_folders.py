"""Jobs over a user's own folders of text and CSV files, and over all sources together."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from statura.plans.combined_reports import all_sources_height_means
from statura.plans.csv_files import csv_folder_to_lines
from statura.plans.line_reports import text_folder_reports


def test_text_lines_are_numbered_across_splits(spark, scratch_dir):
    folder = Path(scratch_dir, "in +put%20")  # a name that a URI would write differently
    texts = {
        "big.csv": "".join(f"{i},M,{150 + i % 60}\n" for i in range(5_000)),
        "sub/ends.txt": "1,F,160\r\n\r\n2,F,161\r3,F,162\n\nlast",
        "empty.txt": "",
        "_part.txt": "9,M,190\n",
        ".hidden": "9,M,190\n",
    }
    for name, text in texts.items():
        Path(folder, name).parent.mkdir(parents=True, exist_ok=True)
        Path(folder, name).write_bytes(text.encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "7001b")
    try:
        found = text_folder_reports(spark, str(folder), f"{scratch_dir}/out").orderBy("src_file", "line_no").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    want = [("big.csv", i + 1, line) for i, line in enumerate(texts["big.csv"].splitlines())]
    want += [("sub/ends.txt", i + 1, line) for i, line in enumerate(["1,F,160", "", "2,F,161", "3,F,162", "", "last"])]
    assert [tuple(r) for r in found] == want
    means = {(r.section, r.gender): r.n for r in spark.read.parquet(f"{scratch_dir}/out/means").collect()}
    assert means["by_gender", "M"] == 5_000 and means["by_gender", "F"] == 3
    assert {r.token: r.n for r in spark.read.parquet(f"{scratch_dir}/out/extremes").collect()} == {"M": 5_000, "F": 3}


def test_csv_folder_sets_aside_what_is_no_line(spark, scratch_dir):
    folder = Path(scratch_dir, "in/site")
    folder.mkdir(parents=True)
    (folder / "a.csv").write_bytes(b'id,gender,height,note\n07,M,+180,"x, y"\n8,F,,\n9,"M,F",170,\n10,,0165,\n7,M,180,z\n')
    (folder / "_partial-b.csv").write_bytes(b"1,M,170,\n")
    (folder / "empty.csv").write_bytes(b"")
    found = csv_folder_to_lines(spark, f"{scratch_dir}/in", f"{scratch_dir}/out").orderBy("line_no").collect()
    assert [tuple(r) for r in found] == [("site/a.csv", 1, "7,M,180"), ("site/a.csv", 2, "10,,165"), ("site/a.csv", 3, "7,M,180")]
    aside = spark.read.parquet(f"{scratch_dir}/out/records/kind=quarantine").collect()
    assert sorted((r.path, r.record_no) for r in aside) == [("site/a.csv", 3), ("site/a.csv", 4)]
    assert [r.value for r in spark.read.text(f"{scratch_dir}/out/text").collect()] == ["7,M,180", "10,,165", "7,M,180"]


HIDDEN = ["_d/e.csv", ".f/g.csv", ".f/_h/fi.csv", ".f/.j.csv", "k._COPYING_", "_l=1/m.csv", "ff/_n=1.csv", "_metadata", ".c.csv", "a+b%20/[x]*.csv"]


def test_names_that_look_temporary_are_read(spark, scratch_dir):
    folder = Path(scratch_dir, "in {x}")
    for n, name in enumerate(HIDDEN):
        Path(folder, name).parent.mkdir(parents=True, exist_ok=True)
        Path(folder, name).write_text(f"{n},M,170,\n")
    found = csv_folder_to_lines(spark, str(folder), f"{scratch_dir}/csv").collect()
    assert sorted((r.path, r.line) for r in found) == sorted((name, f"{n},M,170") for n, name in enumerate(HIDDEN) if not Path(name).name.startswith("_"))
    lines = text_folder_reports(spark, str(folder), f"{scratch_dir}/text").collect()
    assert sorted(r.src_file for r in lines) == sorted(name for name in HIDDEN if Path(name).name[0] not in "_.")


def test_each_measurement_counts_once_per_source(spark, scratch_dir):
    t = [dt.datetime(2026, 1, day, tzinfo=dt.timezone.utc) for day in range(1, 5)]
    tables = {
        "height_lines": ([("a", 1, "1,M,180"), ("b", 1, "1,M,180"), ("b", 2, "2,male,1750"), ("b", 3, "3,M,")], "src_file string, line_no long, line string"),
        "height_files": ([("a.csv", "1,F,160,\n1,F,160,\n2,F,,\n"), ("_b.csv", "3,F,161,\n")], "path string, content string"),
        "people": ([(1, " f", 170, "s", t[0]), (1, "F", 170, "s", t[0]), (2, None, 999, "s", t[0])], "id long, gender string, height int, site string, measured_at timestamp"),
        "height_readings": ([(1, "M", 150, t[1]), (1, "M", 190, t[0]), (2, "x", 200, t[0])], "reading_id long, gender string, height int, received_at timestamp"),
        "mean_states": ([("b1", "M", 300, 2, t[0]), ("b1", "M", 540, 3, t[1]), ("b1", "m", 170, 1, t[0]), ("b2", "F", 0, 0, t[0])], "batch_id string, gender string, total long, n long, delivered_at timestamp"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/{name}.parquet")
    found = {(r.source, r.gender): (r.n, r.total) for r in all_sources_height_means(spark, scratch_dir).collect()}
    assert found == {
        ("lines", "M"): (2, 355), ("files", "F"): (1, 160), ("people", "F"): (1, 170), ("readings", "M"): (1, 190), ("readings", None): (1, 200),
        ("batches", "M"): (4, 710), ("all", "M"): (7, 1255), ("all", "F"): (2, 330), ("all", None): (1, 200),
    }
