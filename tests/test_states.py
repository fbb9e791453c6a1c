"""Mean states, upserts and the current-people table."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from statura.operators import summary
from statura.operators.latest import Order, first_per_key
from statura.operators.upsert import upsert_first
from statura.plans import people_tables
from statura.sources import snapshot


def test_merge_is_split_independent(spark, odd_dir):
    people = spark.read.parquet(f"{odd_dir}/people.parquet")
    direct = summary.mean_by_key(people, ["gender"], "height")
    parts = summary.sum_count_by_key(people.withColumn("part", F.pmod("id", F.lit(7))), ["gender", "part"], "height")
    merged = summary.merge_mean_states(parts, ["gender"]).select("gender", "mean")
    got = {r.gender: r.mean for r in merged.collect()}
    for r in direct.collect():
        assert (got[r.gender] is None and r.mean is None) or abs(got[r.gender] - r.mean) < 1e-9


def test_keyless_merge_counts_zero_on_empty(spark):
    empty = spark.createDataFrame([], "total bigint, n bigint")
    row = summary.merge_mean_states(empty, []).first()
    assert row.n == 0 and row.mean is None


def test_first_per_key_orders_nulls_and_directions(spark):
    rows = [(1, None, 5, "b"), (1, None, 7, None), (1, None, 7, "a"), (2, 3, None, "z"), (2, 3, 1, "z")]
    df = spark.createDataFrame(rows, "k int, t int, h int, g string")
    got = {r.k: (r.h, r.g) for r in first_per_key(df, ["k"], [Order("t", True), Order("h", True), Order("g")], ["h", "g"]).collect()}
    assert got == {1: (7, "a"), 2: (1, "z")}


def test_upsert_is_idempotent(spark, scratch_dir):
    table = f"{scratch_dir}/t"
    updates = spark.createDataFrame([(1, "x", 10), (1, "y", 20), (2, "z", 5)], "k int, v string, ts int")
    order = [Order("ts", descending=True)]
    first = upsert_first(table, updates, ["k"], order, ["v", "ts"]).orderBy("k").collect()
    again = upsert_first(table, updates, ["k"], order, ["v", "ts"]).orderBy("k").collect()
    assert first == again == sorted(first)
    assert snapshot.latest_version(spark, table) == 1


def test_latest_by_id_is_a_fixed_point(spark, odd_dir, scratch_dir):
    people = spark.read.parquet(f"{odd_dir}/people.parquet")
    once = people_tables.latest_people(people)
    twice = people_tables.latest_people(once)
    assert once.count() == people.select("id").distinct().count()
    assert once.exceptAll(twice).count() == 0


def test_upsert_repeat_changes_nothing(spark, odd_dir, scratch_dir):
    table = f"{scratch_dir}/current"
    first = people_tables.people_height_upsert(spark, odd_dir, table_dir=table)
    readings = spark.read.parquet(f"{odd_dir}/height_readings.parquet")
    again = people_tables.merge_readings(first, people_tables.newest_readings(readings))
    assert first.exceptAll(again).count() == 0 and again.exceptAll(first).count() == 0


def test_a_long_history_costs_one_check(spark, scratch_dir, monkeypatch):
    table = f"{scratch_dir}/long"
    for version in range(8):
        snapshot.write_version(spark.range(1), table, version)
    checked = []
    real = snapshot.is_committed
    monkeypatch.setattr(snapshot, "is_committed", lambda spark, folder: checked.append(folder) or real(spark, folder))
    assert snapshot.latest_version(spark, table) == 7 and len(checked) == 1
    assert snapshot.latest_version(spark, table, upto=3) == 3 and len(checked) == 2


def test_uncommitted_versions_are_invisible(spark, scratch_dir):
    table = f"{scratch_dir}/snap"
    snapshot.write_version(spark.createDataFrame([(1,)], "x int"), table)
    # A half-written version: files present, no commit marker.
    spark.createDataFrame([(2,)], "x int").write.parquet(snapshot.version_path(table, 1))
    os.remove(snapshot.version_path(table, 1) + "/_SUCCESS")
    assert snapshot.latest_version(spark, table) == 0
    assert [r.x for r in snapshot.read_current(spark, table).collect()] == [1]
    assert snapshot.read_before(spark, table, 0) is None


def test_global_positions_over_many_partitions(spark, scratch_dir):
    from statura.operators.ordering import with_global_position

    df = spark.range(0, 5000, numPartitions=13).select((F.col("id") % 97).alias("v"), F.col("id"))
    ranked = with_global_position(df, [F.col("v").desc(), F.col("id")], f"{scratch_dir}/stage").collect()
    order = sorted(ranked, key=lambda r: r["rank"])
    assert [r["rank"] for r in order] == list(range(1, 5001))
    keys = [(-r.v, r.id) for r in order]
    assert keys == sorted(keys)


def test_first_per_key_descending_extremes_and_decimals(spark):
    rows = [(1, -9223372036854775808, "1.25"), (1, 9223372036854775807, "1.20"), (2, 5, "1.5"), (2, 5, "1.75")]
    df = spark.createDataFrame(rows, "k int, v bigint, d string").withColumn("d", F.col("d").cast("decimal(10,2)"))
    got = {r.k: (r.v, str(r.d)) for r in first_per_key(df, ["k"], [Order("v", True), Order("d", True)], ["v", "d"]).collect()}
    assert got == {1: (9223372036854775807, "1.20"), 2: (5, "1.75")}


def test_state_upsert_in_any_split_matches_all_at_once(spark, odd_dir, scratch_dir):
    states = spark.read.parquet(f"{odd_dir}/mean_states.parquet")
    keys, order, cols = ["batch_id", "gender"], [Order("delivered_at", descending=True)], ["total", "n", "delivered_at"]
    at_once = upsert_first(f"{scratch_dir}/all", states, keys, order, cols)
    # Newest half first, then the older half: later deliveries must still win.
    halves = states.withColumn("_h", F.pmod(F.xxhash64("batch_id", "delivered_at"), F.lit(2)))
    upsert_first(f"{scratch_dir}/inc", halves.where("_h = 1").drop("_h"), keys, order, cols)
    incremental = upsert_first(f"{scratch_dir}/inc", halves.where("_h = 0").drop("_h"), keys, order, cols)
    assert at_once.exceptAll(incremental).count() == 0 and incremental.exceptAll(at_once).count() == 0
    assert at_once.count() == states.select("batch_id", "gender").distinct().count()
