"""Splits, encoding, scoring, fitting, clustering, imputation, CSV and streaming on small tables."""

from __future__ import annotations

import math
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelkit.operators import cluster as C
from parcelkit.operators import evaluate as EV
from parcelkit.operators import impute as IM
from parcelkit.operators import regression as R
from parcelkit.operators import split as S
from parcelkit.operators import stats as ST
from parcelkit.sources import csv as CSV
from parcelkit.streaming import latest as L


def test_exact_split_sizes_and_stability(spark):
    df = spark.range(10).withColumnRenamed("id", "k")
    a = {r.k: r.split for r in S.three_way_split(df, "k", seed=123).collect()}
    counts = {s: sum(1 for v in a.values() if v == s) for s in ("train", "validate", "test")}
    assert counts == {"train": 5, "validate": 3, "test": 2}
    b = {r.k: r.split for r in S.three_way_split(df.repartition(7), "k", seed=123).collect()}
    assert a == b
    big = spark.range(2000).withColumnRenamed("id", "k")
    x = {r.k: r.split for r in S.three_way_split(big, "k", seed=123).collect()}
    y = {r.k: r.split for r in S.three_way_split(big, "k", seed=124).collect()}
    assert x != y
    assert sum(v == "test" for v in x.values()) == 400 and sum(v == "validate" for v in x.values()) == 480


def test_error_report_formulas(spark):
    df = spark.createDataFrame([("train", 0.1, 0.104), ("train", 0.2, 0.15), ("train", 0.3, 0.36)],
                               "split string, y double, p double")
    r = EV.error_report(df, "y", ["p"]).collect()[0]
    assert math.isclose(r.sse, 0.0061, abs_tol=1e-12) and math.isclose(r.ess, 0.037316, abs_tol=1e-12)
    assert math.isclose(r.tss, 0.043416, abs_tol=1e-12) and math.isclose(r.rmse, 0.045092, abs_tol=1e-6)


def test_histogram_closes_last_bin(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (10.0,)], "v double")
    h = {r.bin: r["count"] for r in EV.equal_width_histogram(df, ["v"]).collect()}
    assert h[1] == 1 and h[6] == 1 and h[10] == 1 and sum(h.values()) == 3 and len(h) == 10
    const = spark.createDataFrame([(2.0,), (2.0,)], "v double")
    rows = EV.equal_width_histogram(const, ["v"]).collect()
    assert sum(r["count"] for r in rows) == 2 and min(r.lower for r in rows) == 1.5


def test_seeded_sample_is_partition_independent(spark):
    df = spark.range(500).withColumn("c", F.lit("m"))
    a = sorted(r.id for r in EV.seeded_sample(df, 50, 123, ["id", "c"]).collect())
    b = sorted(r.id for r in EV.seeded_sample(df.repartition(9), 50, 123, ["id", "c"]).collect())
    assert a == b and len(set(a)) == 50


def _linear_data(spark, n=400, seed=3):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 3)) * np.array([1.0, 10.0, 100.0])
    y = 0.5 + x @ np.array([0.3, -0.02, 0.001]) + rng.normal(scale=0.1, size=n)
    rows = [(float(a), float(b), float(c), float(t)) for (a, b, c), t in zip(x, y)]
    return spark.createDataFrame(rows, "a double, b double, c double, y double"), x, y


def test_ols_ridge_lasso_against_numpy(spark):
    df, x, y = _linear_data(spark)
    m = R.moments(df, ["a", "b", "c"], "y")
    X = np.column_stack([np.ones(len(y)), x])
    beta = np.linalg.lstsq(X, y, rcond=None)[0]
    ols = R.fit_ols(m)
    assert np.allclose([ols.intercept, *ols.coef], beta, rtol=1e-8, atol=1e-10)
    xc, yc = x - x.mean(0), y - y.mean()
    ridge = R.fit_ridge(m, 2.0)
    expect = np.linalg.solve(xc.T @ xc / len(y) + 2.0 * np.eye(3), xc.T @ yc / len(y))
    assert np.allclose(ridge.coef, expect, rtol=1e-9)
    lasso = R.fit_lasso(m, 0.05)
    grad = xc.T @ (yc - xc @ lasso.coef) / len(y)
    for g, b in zip(grad, lasso.coef):
        assert (abs(g) <= 0.05 + 1e-9) if b == 0 else math.isclose(g, 0.05 * np.sign(b), abs_tol=1e-9)


def test_pca_regression_is_sign_free_projection(spark):
    df, x, y = _linear_data(spark)
    m = R.moments(df, ["a", "b", "c"], "y")
    model = R.fit_pca_regression(m, 2)
    xc = x - x.mean(0)
    w, v = np.linalg.eigh(np.cov(xc.T, bias=True))
    top = v[:, np.argsort(w)[::-1][:2]]
    z = xc @ top
    gamma = np.linalg.lstsq(np.column_stack([np.ones(len(y)), z]), y, rcond=None)[0]
    pred = gamma[0] + z @ gamma[1:]
    mine = model.intercept + x @ model.coef
    assert np.allclose(mine, pred, atol=1e-9)


def test_rfe_drops_weakest_first(spark):
    df, _, _ = _linear_data(spark)
    ranks = dict(R.rfe_ranking(R.moments(df, ["a", "b", "c"], "y"), 1))
    assert ranks["a"] == 1 and sorted(ranks.values()) == [1, 2, 3]


def test_anova_matches_direct_computation(spark):
    rows = [("a", 1.0), ("a", 2.0), ("a", 3.0), ("b", 2.0), ("b", 4.0), ("c", 7.0), ("c", 9.0), ("c", 8.0)]
    k, n, f, dfb, dfw, p = ST.anova_numbers(spark.createDataFrame(rows, "g string, v double"), "g", "v")
    groups = {}
    for g, v in rows:
        groups.setdefault(g, []).append(v)
    grand = np.mean([v for _, v in rows])
    ssb = sum(len(vs) * (np.mean(vs) - grand) ** 2 for vs in groups.values())
    ssw = sum(((np.array(vs) - np.mean(vs)) ** 2).sum() for vs in groups.values())
    assert (k, n, dfb, dfw) == (3, 8, 2, 5)
    assert math.isclose(f, (ssb / 2) / (ssw / 5), rel_tol=1e-12)
    assert 0 < p < 0.01
    assert math.isclose(ST.f_sf(1.0, 10, 10), 0.5, rel_tol=1e-9)
    # With two numerator degrees of freedom the tail has a closed form: (1 + 2x/d2)^(-d2/2).
    assert math.isclose(ST.f_sf(3.0, 2, 5), (1 + 2 * 3.0 / 5) ** -2.5, rel_tol=1e-12)


def test_kmeans_fixed_point_and_partition_independence(spark):
    rng = np.random.default_rng(5)
    pts = np.vstack([rng.normal(c, 0.05, size=(60, 2)) for c in ([0, 0], [1, 0], [0, 1], [1, 1])])
    df = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(pts)], "id long, x0 double, x1 double")
    centers = C.fit_kmeans(df.select("x0", "x1"), ["x0", "x1"], 4, seed=123)
    got = {r.id: r.cluster for r in C.assign(df, ["x0", "x1"], centers).collect()}
    again = C.fit_kmeans(df.repartition(5).select("x0", "x1"), ["x0", "x1"], 4, seed=123)
    assert np.array_equal(centers, again)
    labels = np.array([got[i] for i in range(len(pts))])
    assert set(labels) == {0, 1, 2, 3}
    means = np.array([pts[labels == c].mean(0) for c in range(4)])
    d = ((pts[:, None, :] - means[None, :, :]) ** 2).sum(-1)
    assert (d[np.arange(len(pts)), labels] <= d.min(1) + 1e-9).all()


def test_imputer_fills_only_gaps(spark):
    rng = np.random.default_rng(11)
    a = rng.normal(size=300)
    b = 2 * a + rng.normal(scale=0.1, size=300)
    c = -a + rng.normal(scale=0.1, size=300)
    rows = [(i, float(x), None if i % 7 == 0 else float(y), None if i % 11 == 0 else float(z))
            for i, (x, y, z) in enumerate(zip(a, b, c))]
    df = spark.createDataFrame(rows, "id long, a double, b double, c double")
    imp, filled = IM.IterativeImputer.fit(df, ["a", "b", "c"])
    out = {r.id: r for r in filled.collect()}
    assert all(r.b is not None and r.c is not None for r in out.values())
    for i, x, y, z in rows:
        if y is not None:
            assert out[i].b == y
        if z is not None:
            assert out[i].c == z
    gap = [i for i, *_ in rows if i % 7 == 0]
    err = np.mean([abs(out[i].b - b[i]) for i in gap])
    assert err < 0.3
    steps = len(imp.steps)
    again = {r.id: r for r in imp.transform(df).collect()}
    assert len(imp.steps) == steps and all(again[i].b == out[i].b for i in out)


def test_csv_round_trip_keeps_awkward_text(spark):
    # Made-up text values exercising separators, quotes, line breaks, empty text and NULL.
    rows = [(1, 'a,b', 1.0 / 3, None), (2, 'say "hi"', 1e-300, "2017-01-02"), (3, "two\nlines", None, None),
            (4, "", 123456789.125, None), (5, None, -0.0, None)]
    df = spark.createDataFrame(rows, "id long, s string, x double, d string").withColumn("d", F.to_date("d"))
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "out")
    back = CSV.round_trip_csv(df, path).collect()
    assert sorted(map(tuple, back)) == sorted(map(tuple, df.collect()))
    again = CSV.round_trip_csv(df, path)
    assert again.count() == df.count()


def test_stream_merges_batches_with_late_rows(spark):
    src = tempfile.mkdtemp(prefix="stream-src-")
    state = tempfile.mkdtemp(prefix="stream-state-")
    schema = "id long, parcelid long, logerror double, transactiondate string"
    batches = [
        [(1, 7, 0.1, "2017-05-01"), (2, 8, 0.2, "2017-05-01")],
        [(3, 7, 0.3, "2017-06-01"), (4, 8, 0.4, "2017/04/01")],
        [(5, 7, 0.5, "2017-06-01"), (6, 8, None, None), (5, 7, 0.5, "2017-06-01")],
    ]
    for i, rows in enumerate(batches[:2]):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{src}/b{i}")
    got1 = L.latest_sales_stream(spark, f"{src}/*", state_root=state)
    assert sorted(r.id for r in got1.collect()) == [2, 3]
    spark.createDataFrame(batches[2], schema).coalesce(1).write.parquet(f"{src}/b2")
    got2 = L.latest_sales_stream(spark, f"{src}/*", state_root=state)
    assert sorted(r.id for r in got2.collect()) == [2, 3, 5, 5]


def test_stream_in_id_order_with_restart_equals_batch(spark, sf01, duck01):
    from compare import assert_same_rows
    from parcelkit.operators import relational
    sales = spark.read.parquet(os.path.join(sf01, "predictions_2017.parquet"))
    src = tempfile.mkdtemp(prefix="stream-src-")
    state = tempfile.mkdtemp(prefix="stream-state-")
    cuts = [0, 3000, 6000, 9000, 20000]
    for i, (lo, hi) in enumerate(zip(cuts, cuts[1:])):
        part = sales.where((F.col("id") > lo) & (F.col("id") <= hi))
        part.coalesce(1).write.parquet(f"{src}/part{i}")
        if i == 1:
            # Stop after the first two files have arrived; the restart must pick up from there.
            L.latest_sales_stream(spark, f"{src}/*", state_root=state, max_files_per_trigger=1, fan_in=3)
    got = L.latest_sales_stream(spark, f"{src}/*", state_root=state, max_files_per_trigger=1, fan_in=3)
    assert len(L.committed_batches(spark, f"{state}/table")) == 4
    assert_same_rows(got.toPandas(), duck01.execute(relational.LATEST_PER_KEY_SQL).df())


def test_cluster_column_matches_assignments(spark):
    from pyspark.sql import functions as F
    from parcelkit.plans import modeling as MD
    rng = np.random.default_rng(9)
    rows = [(i, float(x), "a" if i % 3 else "b") for i, x in enumerate(rng.normal(size=120))]
    df = spark.createDataFrame(rows, "id long, x double, c string")
    a = {r.id: r.cluster for r in MD.cluster_assignments(df, "x", F.col("c"), 3).collect()}
    b = {r.id: r.k for r in df.select("id", MD.cluster_column(df, "x", F.col("c"), 3).alias("k")).collect()}
    assert a == b


def test_least_squares_takes_the_shortest_of_many_solutions(spark):
    """A constant and a repeated feature, on dollar-scale columns, against a scaled solution in NumPy."""
    rng = np.random.default_rng(3)
    dollars, rooms = rng.normal(4e5, 1e5, 400), rng.normal(2, 1, 400)
    x = np.column_stack([dollars, np.full(400, 1990.0), rooms, rooms])
    y = 1e-7 * dollars + 0.01 * rooms + rng.normal(0, 0.01, 400)
    df = spark.createDataFrame([(*map(float, r), float(t)) for r, t in zip(x, y)], "a double, b double, c double, d double, y double")
    coef = R.fit_ols(R.moments(df, ["a", "b", "c", "d"], "y")).coef
    slim = np.linalg.lstsq(np.column_stack([(dollars - dollars.mean()) / 1e5, rooms - rooms.mean()]), y - y.mean(), rcond=None)[0]
    assert np.allclose(coef, [slim[0] / 1e5, 0.0, slim[1] / 2, slim[1] / 2], rtol=1e-7, atol=1e-12)


def test_dates_with_mixed_separators_are_not_dates(spark):
    from parcelkit.functions import parse_sale_date

    df = spark.createDataFrame([("2017-01-05",), ("2017/01/05",), ("2017-01/05",), ("x",), (None,)], "d string")
    assert [r[0] is not None for r in df.select(parse_sale_date("d")).collect()] == [True, True, False, False, False]


def test_csv_keeps_spaces_around_text(spark, tmp_path):
    from parcelkit.sources import csv as CSV

    rows = [(1, " lead"), (2, "trail "), (3, " "), (4, ""), (5, None)]
    back = CSV.round_trip_csv(spark.createDataFrame(rows, "id int, t string"), f"file://{tmp_path}/t")
    assert sorted(map(tuple, back.collect())) == rows


def test_kmeans_uses_all_distinct_vectors_and_ends_at_a_fixed_point(spark):
    from parcelkit.operators import cluster as C

    df = spark.range(25_000).selectExpr("id / 24999D AS x", "CAST(id % 2 AS double) AS f")
    centers = C.fit_kmeans(df, ["x", "f"], 3)
    means = C.assign(df, ["x", "f"], centers).groupBy("cluster").agg({"x": "avg", "f": "avg"}).orderBy("cluster").toPandas()
    assert np.allclose(means[["avg(x)", "avg(f)"]].to_numpy(), centers, atol=1e-9)
