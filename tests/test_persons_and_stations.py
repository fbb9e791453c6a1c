"""Reports over repeated measurements against plain computations, on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from statura.plans import feed_reports, person_reports, station_reports
from statura.streaming.common import READINGS_SCHEMA

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
PEOPLE = "id long, gender string, height int, site string, measured_at timestamp"


def at(hours):
    return T0 + dt.timedelta(hours=hours)


def reading(i, person, station, height, measured=0, received=None):
    return (i, person, station, "M", height, at(measured), at(measured if received is None else received))


def write(spark, folder, people=(), readings=()):
    spark.createDataFrame(list(people), PEOPLE).write.parquet(f"{folder}/people.parquet")
    spark.createDataFrame(list(readings), READINGS_SCHEMA).write.parquet(f"{folder}/height_readings.parquet")


def test_history_joins_runs_over_both_sources(spark, scratch_dir):
    people = [(1, "M", 180, "a", at(0)), (1, "M", 180, "a", at(0)), (1, "M", 181, "b", at(5)), (1, "M", 999, "b", at(6)), (1, "M", 150, "b", None), (2, "F", None, "b", at(1))]
    readings = [reading(1, 1, "s", 180, 2), reading(1, 1, "s", 180, 2, 50), reading(2, 1, None, 170, 5), reading(3, 1, "s", 180, 9), reading(4, 3, "s", 160, 4)]
    write(spark, scratch_dir, people, readings)
    got = person_reports.person_height_history(spark, scratch_dir).collect()
    found = sorted((r.person_id, r.valid_from.timestamp(), r.valid_to and r.valid_to.timestamp(), r.height, r.measurements) for r in got)
    t = lambda h: at(h).timestamp()
    assert found == [(1, t(0), t(5), 180, 2), (1, t(5), t(9), 181, 1), (1, t(9), None, 180, 1), (3, t(4), None, 160, 1)]


def test_history_is_the_same_however_persons_are_split(spark, scratch_dir):
    rng = random.Random(3)
    rows = [(1 if i % 3 else i % 40, "M", rng.choice([None, 99, 170, 171]), "a", at(rng.randrange(400))) for i in range(900)]
    write(spark, scratch_dir, rows, [reading(i, i % 9, "s", rng.choice([170, 171]), rng.randrange(400)) for i in range(100)])
    whole, split = (person_reports.person_height_history(spark, scratch_dir, most_rows=n).collect() for n in (10_000, 50))
    assert len(whole) > 200 and sorted(map(str, whole)) == sorted(map(str, split))


def test_history_of_ordinary_persons_takes_one_shuffle_and_two_sorts(spark):
    rows = spark.createDataFrame([(1, 180, at(0)), (None, 170, at(1)), (None, 170, at(2))], "person_id long, height int, measured_at timestamp")
    periods = person_reports.height_periods(rows, split_persons=False)
    plan = periods._jdf.queryExecution().executedPlan().toString()
    assert (plan.count("Exchange"), plan.count(" Sort ["), plan.count("HashAggregate")) == (1, 2, 0)
    assert sorted((r.person_id or 0, r.height, r.measurements) for r in periods.collect()) == [(0, 170, 2), (1, 180, 1)]


def test_gap_without_one_gender_is_null(spark, scratch_dir):
    write(spark, scratch_dir, [(1, "M", 180, "a", at(0)), (2, "m", 150, "a", at(0)), (3, None, 150, "a", at(0))])
    assert [tuple(r) for r in person_reports.gender_gap_interval(spark, scratch_dir).collect()] == [(1, None, None, None)]


def test_pairs_of_sites_count_each_common_person_once(spark, scratch_dir):
    visits = [(1, "a"), (1, "b"), (1, "b"), (1, "c"), (2, "b"), (2, "a"), (3, "b"), (3, None), (4, "d"), (5, "")]
    write(spark, scratch_dir, [(person, "M", None, site, None) for person, site in visits])
    got = person_reports.persons_shared_by_sites(spark, scratch_dir).collect()
    assert sorted(map(tuple, got)) == [("a", "b", 2, 3, 2, 1.0), ("a", "c", 2, 1, 1, 1.0), ("b", "c", 3, 1, 1, 1.0)]


def test_waits_without_rows(spark, scratch_dir):
    write(spark, scratch_dir)
    assert person_reports.time_to_remeasurement(spark, scratch_dir).collect() == []
    assert person_reports.persons_shared_by_sites(spark, scratch_dir).collect() == []
    assert station_reports.station_person_effects(spark, scratch_dir).collect() == []
    assert station_reports.station_change_points(spark, scratch_dir).collect() == []


@pytest.mark.parametrize("seed", [1, 2])
def test_station_values_solve_the_least_squares_problem(spark, scratch_dir, seed):
    rng = random.Random(seed)
    rows = [(f"s{s}", p) for p in range(40) for s in rng.sample(range(6), rng.choice([1, 1, 2, 3]))]
    rows += [("t1", 900), ("t2", 900), ("t2", 901), ("lone", 902)]  # groups of their own
    readings = [reading(i, p, s, 150 + p % 30 + int(s[1:]) if s != "lone" else 171) for i, (s, p) in enumerate(rows)]
    readings += [reading(1000, 1, None, 200), reading(1001, 1, "s1", 999)]
    write(spark, scratch_dir, readings=readings)
    got = {r.station: r for r in station_reports.station_person_effects(spark, scratch_dir).collect()}
    names, persons = sorted({s for s, _ in rows}), sorted({p for _, p in rows})
    design = np.zeros((len(rows), len(names) + len(persons)))
    heights = np.array([r[4] for r in readings[: len(rows)]], float)
    for i, (s, p) in enumerate(rows):
        design[i, names.index(s)] = design[i, len(names) + persons.index(p)] = 1
    solved = dict(zip(names, np.linalg.lstsq(design, heights, rcond=None)[0]))
    for group in ([n for n in names if n[0] == "s"], ["t1", "t2"], ["lone"]):
        inside = [i for i, (s, _) in enumerate(rows) if s in group]
        shift = heights[inside].mean() - np.mean([solved[rows[i][0]] for i in inside])
        for name in group:
            assert got[name].linked_to == group[0]
            assert got[name].adjusted_mean == pytest.approx(solved[name] + shift, abs=1e-4)
    assert got["lone"].adjusted_mean == got["lone"].plain_mean == 171
    assert set(got) == set(names)


def test_sessions_end_with_a_pause_of_over_an_hour(spark, scratch_dir):
    times = {"a": [0.9, 1.1, 2.1, 3.2, 3.3, 9], "b": [0, 1, 2, 3, 4.5], None: [0, 5]}
    readings = [reading(i, i, s, None if hour == 9 else 170 + int(hour), hour) for i, (s, hour) in enumerate((s, h) for s, hours in times.items() for h in hours)]
    readings += [reading(0, 0, "a", 170, 0.9, 40)] * 2  # delivered again
    write(spark, scratch_dir, readings=readings)
    got = [((r.started_at.timestamp() - T0.timestamp()) / 3600, r.readings, r.mean_height) for r in feed_reports.station_sessions(spark, scratch_dir).orderBy("station", "started_at").collect()]
    assert got == [(0.9, 3, 171), (3.2, 2, 173), (9, 1, None), (0, 4, 171.5), (4.5, 1, 174)]


@pytest.mark.parametrize("seed", range(6))
def test_periods_cost_least(seed):
    rng = random.Random(seed)
    days = [[rng.gauss(3 * (i > 4), 1) for _ in range(rng.randrange(1, 5))] for i in range(9)]
    if seed == 0:
        days = [[0.0], [0.0, 0.0], [0.0]]  # every split costs nothing: one period wins
    penalty = 0.0 if seed == 0 else 1.5

    def cost(starts):
        parts = [sum(days[a:b], []) for a, b in zip(starts, [*starts[1:], len(days)])]
        return sum(sum((x - sum(p) / len(p)) ** 2 for x in p) for p in parts) + penalty * (len(starts) - 1)

    choices = [[0, *c] for n in range(len(days)) for c in itertools.combinations(range(1, len(days)), n)]
    want = min(choices, key=lambda s: (round(cost(s), 9), len(s), s))
    sums = (np.array([f(d) for d in days], float) for f in (len, sum, lambda d: sum(x * x for x in d)))
    assert station_reports.best_periods(*sums, penalty) == want


def test_a_moved_instrument_starts_a_period(spark, scratch_dir):
    rng = random.Random(5)
    readings, person_heights = [], {p: 150 + p for p in range(30)}
    for day, p in itertools.product(range(20), range(30)):
        for station in ("moved", "steady"):
            readings.append(reading(len(readings), p, station, person_heights[p] + rng.choice([-1, 0, 1]) + (4 if station == "moved" and day >= 12 else 0), 24 * day))
    write(spark, scratch_dir, readings=readings)
    found = defaultdict(list)
    for r in station_reports.station_change_points(spark, scratch_dir).orderBy("station", "first_day").collect():
        found[r.station].append((r.first_day.day, r.last_day.day, r.readings))
        heights = [x[4] for x in readings if x[2] == r.station and r.first_day <= x[5].date() <= r.last_day]
        assert math.isclose(r.mean_height, sum(heights) / len(heights))
    assert found["moved"] == [(1, 12, 360), (13, 20, 240)]


def _drain_in_two_parts(spark, folder, arrivals, schema, start):
    """Land half of the files, drain, restart with the same checkpoint, land the rest and drain again."""
    for part in (arrivals[:2], arrivals[2:]):
        for batch in part:
            spark.createDataFrame(batch, schema).coalesce(1).write.mode("append").parquet(folder)
        start()
        yield
