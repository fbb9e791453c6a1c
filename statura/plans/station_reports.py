"""Reports that compare measuring stations by the persons they share."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statura.functions.times import utc_date
from statura.plans.feed_reports import first_deliveries
from statura.sources.tables import read_table
from statura.sources.workdir import staged

USABLE = "height BETWEEN 100 AND 250 AND station IS NOT NULL"
SOLVED = 1e-7  # remaining share of the normal equations' right side


def station_person_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mean height each station would show if all had measured the same mix of persons.

    Heights are fitted as station value plus person value by least squares.
    Person values follow from station values, so only the latter are solved
    for, by conjugate gradients: each step sends one number per station to the
    persons that several stations measured and adds up one number per station.
    Stations are compared within ``linked_to``, the group that shared persons
    connect; its mean height stays as it is.
    """
    readings = read_table(spark, data_dir, "height_readings", ["reading_id", "person_id", "station", "height", "received_at"])
    counted = first_deliveries(readings).where(USABLE)
    cells = staged(counted.groupBy("person_id", "station").agg(F.count("*").alias("n"), F.sum("height").alias("total")), "cells")
    stations = cells.groupBy("station").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).orderBy("station").collect()  # one row per station
    numbers = spark.createDataFrame([(s["station"], i) for i, s in enumerate(stations)], "station string, i int")
    entries = F.collect_list(F.struct("i", "n", "total")).alias("cells")  # at most one entry per station
    persons = cells.join(numbers, "station").groupBy("person_id").agg(entries, F.sum("n").alias("n"), F.sum("total").alias("total"))
    persons = staged(persons.where(F.size("cells") > 1), "persons")

    def per_station(of_person: Column, of_cell: Callable[[Column, Column], Column], add: Callable[[str], Column], start: np.ndarray) -> np.ndarray:
        """``start``, changed where a station shares persons: ``of_cell(cell, of_person)`` added up over its cells."""
        parts = persons.select(F.transform("cells", lambda c: F.struct(c["i"].alias("i"), of_cell(c, of_person).alias("x"))).alias("cells"))
        found = start.copy()
        for i, x in parts.select(F.inline("cells")).groupBy("i").agg(add("x")).collect():  # one row per station
            found[i] = x
        return found

    def value_of(x: np.ndarray) -> Callable[[Column], Column]:
        """The number that ``x`` holds for a cell's station."""
        return lambda c: F.get(F.lit(x), c["i"])

    n, total = (np.array([s[c] for s in stations], float) for c in ("n", "total"))
    none = np.zeros(len(stations))

    def normal(x: np.ndarray) -> np.ndarray:
        """The normal equations' left side: what ``x`` leaves at each station once person means are taken out."""
        of = value_of(x)
        mean = F.aggregate("cells", F.lit(0.0), lambda a, c: a + c["n"] * of(c)) / F.col("n")
        return per_station(mean, lambda c, m: c["n"] * (of(c) - m), F.sum, none)

    rest = per_station(F.col("total") / F.col("n"), lambda c, m: c["total"] - c["n"] * m, F.sum, none)
    values, step = none.copy(), rest / np.maximum(n, 1)
    size = aim = rest @ step
    while size > aim * SOLVED**2 and size > 0:
        sent = normal(step)
        length = size / (step @ sent)
        values, rest = values + length * step, rest - length * sent
        before, size = size, rest @ (rest / n)
        step = rest / n + size / before * step

    group, known = np.arange(len(stations)), None
    while not np.array_equal(group, known):  # each round passes the first station on to all that share a person
        known = group
        group = per_station(F.array_min(F.transform("cells", value_of(known))), lambda c, first: first, F.min, known)
    groups = max(group, default=0) + 1
    group_n = np.bincount(group, n, groups)[group]
    shift = (np.bincount(group, total, groups)[group] - np.bincount(group, n * values, groups)[group]) / group_n
    rows = [(s["station"], stations[g]["station"], s["n"], s["total"] / s["n"], float(v)) for s, g, v in zip(stations, group, values + shift)]
    return spark.createDataFrame(rows, "station string, linked_to string, readings long, plain_mean double, adjusted_mean double")


def best_periods(n: np.ndarray, total: np.ndarray, squares: np.ndarray, penalty: float) -> list[int]:
    """First days of the periods that cost least: squared deviations from each period's mean, plus ``penalty`` per change.

    Days come as count, sum and sum of squares.  On equal cost fewer periods
    win, then earlier changes.
    """
    days = len(n)
    sums = [np.concatenate([[0], np.cumsum(x)]) for x in (n, total, squares)]
    cost, periods, ends = np.zeros(days + 1), np.zeros(days + 1, int), np.zeros(days + 1, int)
    slack = 1e-9 * (1 + sums[2][-1])
    for day in reversed(range(days)):
        count, added, squared = (x[day + 1 :] - x[day] for x in sums)
        later = cost[day + 1 :] + np.where(np.arange(day + 1, days + 1) < days, penalty, 0)
        costs = np.maximum(squared - added**2 / count, 0) + later
        best = np.flatnonzero(costs <= costs.min() + slack)
        best = best[periods[day + 1 :][best] == periods[day + 1 :][best].min()]
        ends[day] = day + 1 + best[0]
        cost[day], periods[day] = costs[best[0]], periods[ends[day]] + 1
    starts = [0]
    while ends[starts[-1]] < days:
        starts.append(int(ends[starts[-1]]))
    return starts


def station_change_points(spark: SparkSession, data_dir: str, strictness: float = 3.0) -> DataFrame:
    """Periods in which a station measures the same persons alike; a new one starts when its instrument shifts.

    Readings are compared with the person's mean over all stations.  They are
    added up per station and day before the days are split, so a task holds
    one row per day of a station, not its readings.
    """
    readings = read_table(spark, data_dir, "height_readings", ["reading_id", "person_id", "station", "height", "measured_at", "received_at"])
    counted = staged(first_deliveries(readings).where(USABLE), "first-deliveries")
    persons = counted.groupBy("person_id").agg(F.avg("height").alias("expected"), F.count("*").alias("n")).where("n > 1").drop("n")
    compared = counted.join(staged(persons, "persons"), "person_id").withColumn("deviation", F.col("height") - F.col("expected"))
    sums = [F.sum(c).alias(name) for c, name in (("height", "heights"), ("expected", "expected"), ("deviation", "total"), (F.col("deviation") ** 2, "squares"))]
    days = compared.groupBy("station", utc_date(F.col("measured_at")).alias("day")).agg(F.count("*").alias("n"), *sums)

    def split(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("day", ignore_index=True)
        n = rows["n"].sum()
        variance = max(rows["squares"].sum() / n - (rows["total"].sum() / n) ** 2, 0)
        starts = best_periods(*(rows[c].to_numpy(float) for c in ("n", "total", "squares")), strictness * variance * math.log(n))
        found = rows.groupby(np.searchsorted(starts, rows.index, "right")).agg(
            station=("station", "first"), first_day=("day", "first"), last_day=("day", "last"), readings=("n", "sum"), heights=("heights", "sum"), expected=("expected", "sum")
        )
        found["mean_height"], found["expected_height"] = found["heights"] / found["readings"], found["expected"] / found["readings"]
        return found.drop(columns=["heights", "expected"])

    return days.groupBy("station").applyInPandas(split, "station string, first_day date, last_day date, readings long, mean_height double, expected_height double")
