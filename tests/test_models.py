"""Fits and approximate jobs against brute-force computations on collected heights."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from statura.plans import models, people_reports


@pytest.fixture(scope="module")
def odd_people(spark, odd_dir):
    return spark.read.parquet(f"{odd_dir}/people.parquet").collect()


def _by_gender(rows):
    out = defaultdict(list)
    for r in rows:
        if r.height is not None:
            out[r.gender].append(r.height)
    return out


def test_sigma_clip_matches_brute_force(spark, odd_dir, odd_people):
    got = {r.gender: r for r in models.sigma_clipped_stats_by_gender(spark, odd_dir).collect()}
    for g, hs in _by_gender(odd_people).items():
        kept, rounds = list(hs), 0
        while True:
            m = sum(kept) / len(kept)
            sd = math.sqrt(sum((x - m) ** 2 for x in kept) / len(kept))
            nxt = [x for x in kept if abs(x - m) <= 3 * sd]
            if len(nxt) == len(kept):
                break
            kept, rounds = nxt, rounds + 1
        r = got[g]
        assert (r.n, r.rounds, r.removed) == (len(kept), rounds, len(hs) - len(kept)), g
        assert r.mean == pytest.approx(m) and r.stdev == pytest.approx(sd)


def test_two_means_matches_brute_force(spark, odd_dir, odd_people):
    hs = [r.height for r in odd_people if r.height is not None]
    c1, c2, prev = float(min(hs)), float(max(hs)), None
    while True:
        a = [h for h in hs if abs(h - c1) <= abs(h - c2)]
        b = [h for h in hs if abs(h - c1) > abs(h - c2)]
        if prev == (len(a), len(b)):
            break
        prev = (len(a), len(b))
        c1 = sum(a) / len(a) if a else c1
        c2 = sum(b) / len(b) if b else c2
    got = {r.cluster: r for r in models.two_means_height_split(spark, odd_dir).collect()}
    assert got[1].n == len(a) and got[2].n == len(b)
    assert got[1].centre == pytest.approx(c1) and got[2].centre == pytest.approx(c2)
    assert (got[1].lowest, got[1].highest) == (min(a), max(a))
    assert got[1].boundary == pytest.approx((c1 + c2) / 2)


def test_mixture_is_a_likelihood_optimum(spark, odd_dir, odd_people):
    x = np.array([r.height for r in odd_people if r.height is not None and 50 <= r.height <= 250], dtype=float)
    got = sorted(models.gaussian_mixture_fit(spark, odd_dir).collect(), key=lambda r: r.component)
    assert sum(r.weight for r in got) == pytest.approx(1.0)
    # Independent EM on raw values, started from the generating model.
    p, m, s = 0.5, [160.0, 180.0], [10.0, 10.0]
    for _ in range(3000):
        d1 = p * np.exp(-0.5 * ((x - m[0]) / s[0]) ** 2) / s[0]
        d2 = (1 - p) * np.exp(-0.5 * ((x - m[1]) / s[1]) ** 2) / s[1]
        r = d1 / (d1 + d2)
        p = r.mean()
        m = [float((r * x).sum() / r.sum()), float(((1 - r) * x).sum() / (1 - r).sum())]
        s = [math.sqrt(float((r * (x - m[0]) ** 2).sum() / r.sum())), math.sqrt(float(((1 - r) * (x - m[1]) ** 2).sum() / (1 - r).sum()))]
    ll = float(np.log(p * np.exp(-0.5 * ((x - m[0]) / s[0]) ** 2) / (s[0] * math.sqrt(2 * math.pi))
                      + (1 - p) * np.exp(-0.5 * ((x - m[1]) / s[1]) ** 2) / (s[1] * math.sqrt(2 * math.pi))).sum())
    assert got[0].weight == pytest.approx(p, abs=0.01) and got[0].mean == pytest.approx(m[0], abs=0.2)
    assert got[1].sd == pytest.approx(s[1], abs=0.2) and got[0].sd == pytest.approx(s[0], abs=0.2)
    assert got[0].log_likelihood == pytest.approx(ll, rel=1e-4)


def test_classifier_is_monotone_and_accurate(spark, odd_dir, odd_people):
    pred = models.gender_from_height_classifier(spark, odd_dir)
    rows = pred.select("height", "p_m", "predicted").distinct().collect()
    by_h = sorted(rows, key=lambda r: r.height)
    assert all(a.p_m <= b.p_m for a, b in zip(by_h, by_h[1:]))
    assert pred.count() == sum(1 for r in odd_people if r.height is not None)
    train = [(r.height, r.gender) for r in odd_people if r.gender in ("M", "F") and r.height is not None and 100 <= r.height <= 250]
    p_of = {r.height: r.p_m for r in rows}
    acc = sum((p_of[h] >= 0.5) == (g == "M") for h, g in train) / len(train)
    best = max(sum((h > t) == (g == "M") for h, g in train) for t in range(99, 251)) / len(train)
    assert acc >= best - 0.01


def test_approx_quantiles_within_rank_error(spark, odd_dir, odd_people):
    got = {r.gender: r for r in people_reports.approx_height_quantiles_by_gender(spark, odd_dir).collect()}
    for g, hs in _by_gender(odd_people).items():
        hs = sorted(hs)
        n = len(hs)
        r = got[g]
        assert r.p25 <= r.p50 <= r.p75 <= r.p99
        for name, p in people_reports.QUARTILES_AND_P99.items():
            v = getattr(r, name)
            lo = sum(1 for h in hs if h < v) + 1
            hi = sum(1 for h in hs if h <= v)
            exact_rank = max(1, math.ceil(p * n - 1e-9))
            assert lo - 0.01 * n - 1 <= exact_rank <= hi + 0.01 * n + 1, (g, name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_within_three_percent(spark, data_root, folder):
    from tests.oracle import duck

    data_dir = f"{data_root}/{folder}"
    got = {(r.scope, r.gender): r.people for r in people_reports.approx_distinct_people(spark, data_dir).collect()}
    exact = {(r[0], r[1]): r[2] for r in duck(data_dir).execute(people_reports.EXACT_DISTINCT_PEOPLE_SQL).fetchall()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= max(0.03 * n, 2), k


def test_stratified_sample_is_reproducible_and_in_bounds(spark, odd_dir, odd_people):
    a = people_reports.stratified_sample_by_gender(spark, odd_dir, fraction=0.1)
    b = people_reports.stratified_sample_by_gender(spark, odd_dir, fraction=0.1).repartition(5)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    kept = {r.gender: r["count"] for r in a.groupBy("gender").count().collect()}
    sizes = defaultdict(int)
    for r in odd_people:
        sizes[r.gender] += 1
    for g, m in sizes.items():
        assert abs(kept.get(g, 0) - 0.1 * m) <= 5 * math.sqrt(m * 0.1 * 0.9) + 1, g


def test_percentile_rank_laws(spark, odd_dir):
    pct = people_reports.height_percentile_rank(spark, odd_dir)
    assert pct.where((F.col("pct") <= 0) | (F.col("pct") > 1)).count() == 0
    per = pct.groupBy("gender", "height").agg(F.min("pct").alias("lo"), F.max("pct").alias("hi")).collect()
    assert all(r.lo == r.hi for r in per)


def test_two_means_reports_both_clusters_when_values_are_equal(spark):
    from statura.operators.fitting import two_means

    df = spark.createDataFrame([(170,), (170,), (170,)], "height int")
    got = sorted(tuple(r) for r in two_means(df, "height").collect())
    assert got == [(1, 170.0, 3, 170, 170, 170.0), (2, 170.0, 0, None, None, 170.0)]
