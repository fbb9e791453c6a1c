"""Streaming jobs on small made-up feeds, stopped and restarted between arrivals."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from statura.streaming import line_ingest, readings
from statura.streaming.common import LINES_SCHEMA, READINGS_SCHEMA, landing_stream, run_until_drained

T0 = dt.datetime(2026, 5, 1, 8, 0, 0)


def _r(rid, pid, gender, height, measured_min, received_min, station="st-001"):
    return (rid, pid, station, gender, height, T0 + dt.timedelta(minutes=measured_min), T0 + dt.timedelta(minutes=received_min))


# Made-up deliveries in arrival order: repeats (exact and re-sent later),
# a late reading, clock skew, NULL height and NULL gender.
ARRIVALS = [
    [_r(1, 10, "M", 180, 0, 1), _r(2, 11, "F", 160, 2, 3), _r(2, 11, "F", 160, 2, 3), _r(3, 12, "M", 201, 4, 4)],
    [_r(1, 10, "M", 180, 0, 30), _r(4, 10, "M", 182, 50, 51), _r(5, 13, None, 170, 52, 51)],
    [_r(6, 14, "F", None, 60, 61), _r(7, 15, "F", 999, 10, 200), _r(3, 12, "M", 201, 4, 240)],
    [_r(8, 11, "F", 162, 300, 301), _r(9, 16, "m", 150, 302, 303)],
]


def _land(spark, landing, batch):
    spark.createDataFrame(batch, READINGS_SCHEMA).coalesce(1).write.mode("append").parquet(landing)


def _run_in_two_parts(spark, root, make_writer):
    """Land half the files, drain, 'restart' with the same checkpoint, land the rest, drain."""
    landing = f"{root}/landing"
    for part in (ARRIVALS[:2], ARRIVALS[2:]):
        for batch in part:
            _land(spark, landing, batch)
        run_until_drained(make_writer(landing_stream(spark, landing, READINGS_SCHEMA)))


def _first(rows):
    best = {}
    for r in rows:
        if r[0] not in best or r[6] < best[r[0]][6]:
            best[r[0]] = r
    return best


ALL = [r for b in ARRIVALS for r in b]


def test_dedup_writes_first_delivery_once(spark, scratch_dir):
    _run_in_two_parts(spark, scratch_dir, lambda s: readings.dedup_readings(s, f"{scratch_dir}/out", f"{scratch_dir}/ck"))
    got = sorted(tuple(r) for r in readings.read_deduped(spark, f"{scratch_dir}/out", READINGS_SCHEMA).collect())
    assert got == sorted(_first(ALL).values())


def test_tall_alerts_once_per_reading(spark, scratch_dir):
    _run_in_two_parts(spark, scratch_dir, lambda s: readings.tall_alerts(s, f"{scratch_dir}/out", f"{scratch_dir}/ck"))
    got = sorted(r.reading_id for r in readings.read_tall_alerts(spark, f"{scratch_dir}/out").collect())
    assert got == [3, 7]


def test_only_the_first_delivery_counts(spark, scratch_dir):
    # Made-up repeats that bring another height, also after a restart.
    arrivals = [[_r(1, 1, "M", 180, 0, 1), _r(1, 1, "M", 210, 0, 2), _r(2, 2, "M", None, 0, 3)], [_r(1, 1, "M", 220, 0, 9), _r(2, 2, "M", 205, 0, 9), _r(3, 3, "M", 200, 0, 9)]]
    landing = f"{scratch_dir}/landing"
    for batch in arrivals:
        _land(spark, landing, batch)
        run_until_drained(readings.tall_alerts(landing_stream(spark, landing, READINGS_SCHEMA), f"{scratch_dir}/alerts", f"{scratch_dir}/ck1"))
        run_until_drained(readings.running_means(landing_stream(spark, landing, READINGS_SCHEMA), f"{scratch_dir}/means", f"{scratch_dir}/ck2"))
    assert [r.reading_id for r in readings.read_tall_alerts(spark, f"{scratch_dir}/alerts").collect()] == [3]
    assert [tuple(r) for r in readings.read_running_means(spark, f"{scratch_dir}/means").collect()] == [("M", 2, 380, 190.0)]


def test_running_means(spark, scratch_dir):
    _run_in_two_parts(spark, scratch_dir, lambda s: readings.running_means(s, f"{scratch_dir}/t", f"{scratch_dir}/ck"))
    got = {r.gender: (r.n, r.total) for r in readings.read_running_means(spark, f"{scratch_dir}/t").collect()}
    want = {}
    for r in _first(ALL).values():
        if r[4] is not None:
            n, t = want.get(r[3], (0, 0))
            want[r[3]] = (n + 1, t + r[4])
    assert got == want


@pytest.mark.parametrize("compact_every", [1, 2, 10])
def test_latest_per_person(spark, scratch_dir, compact_every):
    _run_in_two_parts(
        spark, scratch_dir, lambda s: readings.latest_per_person(s, f"{scratch_dir}/t", f"{scratch_dir}/ck", compact_every)
    )
    got = {r.person_id: r.reading_id for r in readings.read_latest_per_person(spark, f"{scratch_dir}/t").collect()}
    assert got == {10: 4, 11: 8, 12: 3, 13: 5, 15: 7, 16: 9}


def test_hourly_windows_drop_late_readings(spark, scratch_dir):
    out, state, late = f"{scratch_dir}/out", f"{scratch_dir}/state", f"{scratch_dir}/late"
    _run_in_two_parts(spark, scratch_dir, lambda s: readings.hourly_stats(s, out, state, late, f"{scratch_dir}/ck"))
    readings.flush_open_windows(spark, out, state)
    got = sorted(
        ((r.window_start, r.gender, r.n, r.highest) for r in readings.read_hourly_stats(spark, out).collect()),
        key=lambda t: (t[0], t[1] or ""),
    )
    h8, h13 = T0, T0 + dt.timedelta(hours=5)
    assert got == [(h8, None, 1, 170), (h8, "F", 1, 160), (h8, "M", 3, 201), (h13, "F", 1, 162), (h13, "m", 1, 150)]
    late_rows = readings.read_late_readings(spark, late).collect()
    assert [(r.reading_id, r.missed_window, r.delay_s) for r in late_rows] == [(7, T0, 190 * 60.0)]


def test_line_ingest_survives_restart(spark, scratch_dir):
    landing = f"{scratch_dir}/landing"
    files = [
        [("a.csv", 1, "1,M,180"), ("a.csv", 2, "id,gender,height"), ("a.csv", 3, "2,F,+160")],
        [("b.csv", 1, ""), ("b.csv", 2, "3,m,007")],
        [("c.csv", 5, "x,M,170"), ("c.csv", 6, "4,F,2147483648")],
    ]
    for i, part in enumerate([files[:1], files[1:]]):
        for f in part:
            spark.createDataFrame(f, LINES_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        src = landing_stream(spark, landing, LINES_SCHEMA)
        run_until_drained(line_ingest.ingest_lines(src, f"{scratch_dir}/out", f"{scratch_dir}/ck"))
    got = sorted(tuple(r) for r in line_ingest.read_ingested(spark, f"{scratch_dir}/out").collect())
    assert got == [("a.csv", 1, "M", 180), ("a.csv", 3, "F", 160), ("b.csv", 2, "m", 7)]
    quarantined = line_ingest.read_quarantine(spark, f"{scratch_dir}/out")
    assert quarantined.count() == 4 and quarantined.where(F.col("reason") == "few_fields").count() == 1


@pytest.mark.parametrize("compact_every", [1, 10])
def test_station_health(spark, scratch_dir, compact_every):
    _run_in_two_parts(spark, f"{scratch_dir}/a", lambda s: readings.station_deliveries(s, f"{scratch_dir}/d", f"{scratch_dir}/ck1", compact_every))
    _run_in_two_parts(
        spark, f"{scratch_dir}/b", lambda s: readings.station_first_deliveries(s, f"{scratch_dir}/f", f"{scratch_dir}/ck2", compact_every=compact_every)
    )
    got = {(r.station, r.hour): (r.deliveries, r.readings, r.repeats, r.late) for r in readings.read_station_health(spark, f"{scratch_dir}/d", f"{scratch_dir}/f").collect()}
    h8, h9, h11, h12, h13 = (T0 + dt.timedelta(hours=h) for h in (0, 1, 3, 4, 5))
    assert got == {
        ("st-001", h8): (7, 5, 2, 0),
        ("st-001", h9): (1, 1, 0, 0),
        ("st-001", h11): (1, 1, 0, 1),
        ("st-001", h12): (1, 0, 1, 0),
        ("st-001", h13): (2, 2, 0, 0),
    }


def test_hourly_windows_survive_an_out_of_order_file(spark, scratch_dir):
    landing, out, state, late = f"{scratch_dir}/landing", f"{scratch_dir}/out", f"{scratch_dir}/state", f"{scratch_dir}/late"
    # Made-up feed: the second file arrives later than a newer one.
    first = [_r(1, 1, "M", 180, 0, 1), _r(2, 2, "M", 190, 200, 201)]
    stale = [_r(3, 3, "M", 170, 10, 40)]
    for batch in (first, stale):
        _land(spark, landing, batch)
        run_until_drained(readings.hourly_stats(landing_stream(spark, landing, READINGS_SCHEMA), out, state, late, f"{scratch_dir}/ck"))
    readings.flush_open_windows(spark, out, state)
    got = {r.window_start: (r.n, r.highest) for r in readings.read_hourly_stats(spark, out).collect()}
    assert got == {T0: (2, 180), T0 + dt.timedelta(hours=3): (1, 190)}
