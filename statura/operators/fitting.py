"""Model fits over an integer measure.

Every fit first reduces rows to a histogram of distinct values with Spark
(a partial aggregation, so skewed groups cost nothing extra); the iterative
part then runs on that summary, whose size is the number of distinct values,
not the number of rows:

* ``sigma_clip``: per-group fixed point; each round is one Spark
  aggregation over the histogram joined to a one-row-per-group state.
* ``two_means``: 1-D k-means rounds, each one Spark aggregation over the
  persisted histogram; only the two centres reach the driver.
* ``gaussian_mixture``: EM over a histogram whose size is bounded by the
  value range given (at most ``high - low + 1`` rows), so it is read whole.
* ``normal_posterior`` and ``isotonic_classifier``: closed form and Spark ML.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statura.sources.workdir import shared_root


def value_histogram(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """(keys..., value, c): count of each distinct non-NULL value per group."""
    v = F.col(value)
    return df.where(v.isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("c"))


# ------------------------------------------------------------ sigma clipping


def sigma_clip(df: DataFrame, key: str, value: str, k: float = 3.0) -> DataFrame:
    """Per group: n, mean, stdev (population), rounds and removed after iterative k-sigma clipping.

    Each pass keeps the values within k deviations of the previous pass's
    mean, then recomputes mean and deviation; a group stops when a pass
    drops nothing.  Every round is one Spark aggregation over the persisted
    per-group histogram joined to a small state table (one row per group,
    holding each past pass's mean and deviation as bounds).  A round always
    appends the new bound; when the next round keeps as many values, that
    bound dropped nothing and the group is done.  The state is checkpointed
    each round to cut its lineage, and only the number of unfinished groups
    reaches the driver.  Moments are exact integer sums, so the variance is
    exact before its square root.  A NULL key is its own group.
    """
    shared_root(df.sparkSession)  # checkpoint() below needs the shared folder
    hist = value_histogram(df, [key], value).select(
        F.col(key).alias("g"), F.col(value).cast("decimal(38,0)").alias("v"), F.col("c").cast("decimal(38,0)").alias("c")
    ).persist()
    bound_type = "array<struct<mean:double,sd:double>>"
    state = hist.groupBy("g").agg(F.sum("c").cast("bigint").alias("start")).select(
        "g",
        "start",
        F.array().cast(bound_type).alias("bounds"),
        F.lit(None).cast("bigint").alias("prev_n"),
        F.lit(0).alias("rounds"),
        F.lit(False).alias("done"),
    )
    v_dbl = F.col("v").cast("double")
    while True:
        joined = hist.join(state.select(F.col("g").alias("_g"), "bounds"), hist["g"].eqNullSafe(F.col("_g")))
        kept = F.forall("bounds", lambda b: F.abs(v_dbl - b["mean"]) <= F.lit(k) * b["sd"])
        moments = (
            joined.where(kept)
            .groupBy("_g")
            .agg(F.sum("c").alias("_n"), F.sum(F.col("c") * F.col("v")).alias("_s1"), F.sum(F.col("c") * F.col("v") * F.col("v")).alias("_s2"))
        )
        n, s1, s2 = F.col("_n"), F.col("_s1"), F.col("_s2")
        # n * s2 - s1^2 is an exact integer; only the final divisions round.
        var = (n * s2 - s1 * s1).cast("double") / (n * n).cast("double")
        stats = moments.select(
            "_g",
            n.cast("bigint").alias("n"),
            (s1.cast("double") / n.cast("double")).alias("mean"),
            F.sqrt(F.greatest(var, F.lit(0.0))).alias("sd"),
        )
        cur = state.join(stats, state["g"].eqNullSafe(stats["_g"]))
        same = F.col("prev_n").isNotNull() & (F.col("n") == F.col("prev_n"))
        fewer = F.col("prev_n").isNotNull() & (F.col("n") < F.col("prev_n"))
        state = cur.select(
            "g",
            "start",
            F.when(F.col("done") | same, F.col("bounds")).otherwise(F.concat("bounds", F.array(F.struct("mean", "sd")))).alias("bounds"),
            F.col("n").alias("prev_n"),
            (F.col("rounds") + F.when(~F.col("done") & fewer, 1).otherwise(0)).alias("rounds"),
            (F.col("done") | same).alias("done"),
            "n",
            "mean",
            "sd",
        ).checkpoint()
        if state.where(~F.col("done")).isEmpty():
            break
        state = state.drop("n", "mean", "sd")
    hist.unpersist()
    return state.select(
        F.col("g").alias(key),
        "n",
        "mean",
        F.col("sd").alias("stdev"),
        F.col("rounds").cast("int").alias("rounds"),
        (F.col("start") - F.col("n")).alias("removed"),
    )


# ---------------------------------------------------------------- two means


def two_means(df: DataFrame, value: str) -> DataFrame:
    """1-D k-means with two clusters started at the lowest and highest value.

    Assignment goes to the nearer centre, ties to the first; centres move to
    their cluster means (kept when a cluster is empty); rounds stop when no
    assignment changes.  Returns cluster, centre, n, lowest, highest, boundary.
    With c1 <= c2 the first cluster is all values up to a boundary, so an
    assignment is unchanged exactly when the first cluster's size is.
    """
    spark = df.sparkSession
    hist = value_histogram(df, [], value).select(F.col(value).alias("v"), "c").persist()
    lo_hi = hist.agg(F.min("v"), F.max("v")).first()
    if lo_hi[0] is None:
        hist.unpersist()
        return spark.createDataFrame([], "cluster INT, centre DOUBLE, n BIGINT, lowest INT, highest INT, boundary DOUBLE")
    c1, c2 = float(lo_hi[0]), float(lo_hi[1])
    previous = None
    while True:
        first = F.abs(F.col("v") - F.lit(c1)) <= F.abs(F.col("v") - F.lit(c2))
        row = hist.agg(
            F.sum(F.when(first, F.col("c"))).alias("n1"),
            F.sum(F.when(first, F.col("c") * F.col("v"))).alias("s1"),
            F.sum(F.when(~first, F.col("c"))).alias("n2"),
            F.sum(F.when(~first, F.col("c") * F.col("v"))).alias("s2"),
        ).first()
        assignment = row["n1"] or 0
        if assignment == previous:
            break
        previous = assignment
        if row["n1"]:
            c1 = row["s1"] / row["n1"]
        if row["n2"]:
            c2 = row["s2"] / row["n2"]
    hist.unpersist()
    first = F.abs(F.col("v") - F.lit(c1)) <= F.abs(F.col("v") - F.lit(c2))
    per_cluster = (
        value_histogram(df, [], value)
        .select(F.col(value).alias("v"), "c")
        .groupBy(F.when(first, F.lit(1)).otherwise(F.lit(2)).alias("cluster"))
        .agg(F.sum("c").cast("bigint").alias("n"), F.min("v").cast("int").alias("lowest"), F.max("v").cast("int").alias("highest"))
    )
    # Both clusters are reported; one left empty keeps its centre and n = 0.
    centres = spark.createDataFrame([(1, c1), (2, c2)], "cluster INT, centre DOUBLE")
    return centres.join(per_cluster, "cluster", "left").select(
        "cluster",
        "centre",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        "lowest",
        "highest",
        F.lit((c1 + c2) / 2.0).alias("boundary"),
    )


# -------------------------------------------------------- gaussian mixture


def _normal_logpdf(x: np.ndarray, mean: float, sd: float) -> np.ndarray:
    return -0.5 * ((x - mean) / sd) ** 2 - math.log(sd) - 0.5 * math.log(2 * math.pi)


def _mixture_loglik(x, w, p, m, s) -> float:
    a = math.log(p) + _normal_logpdf(x, m[0], s[0])
    b = math.log(1 - p) + _normal_logpdf(x, m[1], s[1])
    return float((w * np.logaddexp(a, b)).sum())


def _em(x: np.ndarray, w: np.ndarray, p: float, m: list[float], s: list[float], tol: float = 1e-12):
    """EM for a two-component normal mixture on weighted points."""
    total = w.sum()
    ll = -math.inf
    while True:
        a = math.log(p) + _normal_logpdf(x, m[0], s[0])
        b = math.log(1 - p) + _normal_logpdf(x, m[1], s[1])
        r = np.exp(a - np.logaddexp(a, b))
        w1 = w * r
        w2 = w * (1 - r)
        n1, n2 = w1.sum(), w2.sum()
        if n1 <= 0 or n2 <= 0:
            return None
        p = n1 / total
        m = [float((w1 * x).sum() / n1), float((w2 * x).sum() / n2)]
        s = [math.sqrt(float((w1 * (x - m[0]) ** 2).sum() / n1)), math.sqrt(float((w2 * (x - m[1]) ** 2).sum() / n2))]
        if min(s) < 1e-3:
            return None
        new_ll = _mixture_loglik(x, w, p, m, s)
        if abs(new_ll - ll) <= tol * abs(new_ll):
            ll = new_ll
            break
        ll = new_ll
    return ll, p, m, s


def fit_two_normals(values: np.ndarray, weights: np.ndarray, min_sd: float = 0.5):
    """Best EM fit from several starts; degenerate spikes (sd < min_sd) are rejected."""
    order = np.argsort(values)
    x, w = values[order].astype(float), weights[order].astype(float)
    cum = np.cumsum(w) / w.sum()
    mean = float((w * x).sum() / w.sum())
    sd = math.sqrt(float((w * (x - mean) ** 2).sum() / w.sum())) or 1.0
    starts = []
    for lo_q, hi_q in [(0.25, 0.75), (0.1, 0.9), (0.4, 0.6), (0.05, 0.5), (0.5, 0.95)]:
        lo = float(x[np.searchsorted(cum, lo_q)])
        hi = float(x[min(np.searchsorted(cum, hi_q), len(x) - 1)])
        if hi == lo:
            hi = lo + sd
        starts.append((0.5, [lo, hi], [sd / 2, sd / 2]))
    best = None
    for p, m, s in starts:
        fit = _em(x, w, p, m, s)
        if fit is None or min(fit[3]) < min_sd:
            continue
        if best is None or fit[0] > best[0]:
            best = fit
    return best


def gaussian_mixture(df: DataFrame, value: str, low: int = 50, high: int = 250) -> DataFrame:
    """Two-component normal mixture (maximum likelihood) of the values in [low, high].

    The values are integers, so their histogram has at most high - low + 1
    rows; that bounded summary is the only thing read into the driver, where
    EM runs on weighted points.  Returns component (1 = smaller mean),
    weight, mean, sd and the total log-likelihood.
    """
    spark = df.sparkSession
    v = F.col(value)
    hist = value_histogram(df.where((v >= low) & (v <= high)), [], value)
    rows = hist.limit(high - low + 2).collect()
    if len(rows) > high - low + 1:
        raise ValueError("measure is not integer-valued: histogram exceeds the value range")
    schema = "component INT, weight DOUBLE, mean DOUBLE, sd DOUBLE, log_likelihood DOUBLE"
    if not rows:
        return spark.createDataFrame([], schema)
    x = np.array([r[0] for r in rows], dtype=float)
    w = np.array([r[1] for r in rows], dtype=float)
    fit = fit_two_normals(x, w)
    if fit is None:
        return spark.createDataFrame([], schema)
    ll, p, m, s = fit
    comps = sorted([(m[0], p, s[0]), (m[1], 1 - p, s[1])])
    return spark.createDataFrame(
        [(i + 1, float(c[1]), float(c[0]), float(c[2]), float(ll)) for i, c in enumerate(comps)], schema
    )


# ----------------------------------------------------- posterior, classifier


def normal_posterior(
    spark: SparkSession, fit_rows: DataFrame, key: str, value: str, positive: str, negative: str, low: int, high: int
) -> DataFrame:
    """P(positive | value) for each integer value in [low, high] from per-class normal fits.

    Priors, means and population deviations come from one global
    aggregation over ``fit_rows`` (a single row, read once); the value range
    is then generated by Spark with those numbers as literals.
    """
    k, v = F.col(key), F.col(value).cast("double")
    pos, neg = k == F.lit(positive), k == F.lit(negative)
    p = (
        fit_rows.where((pos | neg) & (F.col(value) >= low) & (F.col(value) <= high))
        .agg(
            F.count_if(pos).alias("n_pos"),
            F.count_if(neg).alias("n_neg"),
            F.avg(F.when(pos, v)).alias("m_pos"),
            F.stddev_pop(F.when(pos, v)).alias("s_pos"),
            F.avg(F.when(neg, v)).alias("m_neg"),
            F.stddev_pop(F.when(neg, v)).alias("s_neg"),
        )
        .first()
    )
    h = F.col("id").cast("double")

    def log_term(n, m, s) -> Column:
        if not n or m is None or not s:
            return F.lit(None).cast("double")
        return F.lit(math.log(n) - math.log(s)) - F.lit(0.5) * ((h - F.lit(m)) / F.lit(s)) ** 2

    a = log_term(p["n_pos"], p["m_pos"], p["s_pos"])
    b = log_term(p["n_neg"], p["m_neg"], p["s_neg"])
    p_pos = F.lit(1.0) / (F.lit(1.0) + F.exp(b - a))
    return spark.range(low, high + 1).select(F.col("id").cast("int").alias(value), p_pos.alias("p_pos")).select(
        value, "p_pos", (F.lit(1.0) - F.col("p_pos")).alias("p_neg")
    )


def isotonic_classifier(
    train: DataFrame, score: DataFrame, key: str, value: str, positive: str, negative: str, low: int, high: int
) -> DataFrame:
    """Monotone P(positive | value), learned by isotonic regression; adds ``p_pos`` to ``score``.

    Training rows are first reduced to one weighted row per distinct value
    (the share of positives and the row count), then Spark ML fits a
    non-decreasing step function.  Thresholding it at 0.5 is the most
    accurate rule of the form "value above a cut".
    """
    from pyspark.ml.regression import IsotonicRegression

    k = F.col(key)
    labelled = train.where(k.isin(positive, negative) & (F.col(value) >= low) & (F.col(value) <= high))
    per_value = labelled.groupBy(value).agg(
        (F.count_if(k == F.lit(positive)) / F.count(F.lit(1))).alias("label"), F.count(F.lit(1)).cast("double").alias("weight")
    )
    model = IsotonicRegression(featuresCol="x", labelCol="label", weightCol="weight", isotonic=True).fit(
        per_value.select(F.col(value).cast("double").alias("x"), "label", "weight")
    )
    scored = model.transform(score.withColumn("x", F.col(value).cast("double")))
    return scored.withColumnRenamed("prediction", "p_pos").drop("x")
