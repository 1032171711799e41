"""Lasso paths, Tweedie models, the imputer and grouped quantiles against direct computations."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from parcelkit.operators import cluster as C
from parcelkit.operators import impute as IM
from parcelkit.operators import quantiles as Q
from parcelkit.operators import regression as R
from parcelkit.operators.tweedie import fit_tweedie
from parcelkit.plans import home_values as HV
from parcelkit.plans import housing as H
from parcelkit.plans import jobs
from parcelkit.plans import modeling as MD
from parcelkit.sources import tables as T


def moments_of(x: np.ndarray, y: np.ndarray) -> R.Moments:
    xc, yc = x - x.mean(0), y - y.mean()
    return R.Moments(len(y), [f"f{i}" for i in range(x.shape[1])], x.mean(0), float(y.mean()), xc.T @ xc / len(y),
                     xc.T @ yc / len(y), float(yc @ yc / len(y)))


def test_every_turning_point_is_optimal():
    rng = np.random.default_rng(0)
    for t in range(200):
        k = int(rng.integers(1, 7))
        x = rng.normal(size=(40, k)) @ rng.normal(size=(k, k)) * 10.0 ** rng.integers(-2, 5, k)
        if k > 3 and t % 5 == 0:
            x[:, 3] = 2 * x[:, 0]
        if k > 2 and t % 7 == 0:
            x[:, 2] = 5.0
        y = x @ (rng.normal(size=k) / np.maximum(x.std(0), 1e-9)) + rng.normal(size=40)
        path = R.lasso_path(moments_of(x, y))
        penalties = [a for a, _ in path]
        assert penalties == sorted(penalties, reverse=True) and penalties[-1] == 0 and not path[0][1].any()
        between = [((a + b) / 2, (p + q) / 2) for (a, p), (b, q) in zip(path, path[1:])]
        xc, yc = x - x.mean(0), y - y.mean()
        for alpha, coef in path + between:
            slack = 1e-7 * np.maximum(x.std(0), 1e-12) * max(y.std(), 1)
            slope = xc.T @ (yc - xc @ coef) / len(y)
            assert (np.abs(slope) <= alpha + slack).all()
            assert (np.abs(slope - alpha * np.sign(coef)) <= slack)[coef != 0].all()


def test_path_rows_choose_the_best_penalty(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(300, 3))
    y = x @ [1.0, 0.2, 0.0] + rng.normal(size=300)
    split = np.where(np.arange(300) % 3 == 0, "validate", "train")
    frame = spark.createDataFrame(pd.DataFrame({"a": x[:, 0], "b": x[:, 1], "c": x[:, 2], "y": y, "split": split}))
    rows = MD.scored_lasso_path(frame, ["a", "b", "c"], "y").toPandas()
    held, train = split == "validate", split == "train"
    for r in rows.itertuples():
        coef = np.array([r.a, r.b, r.c])
        error = y[held] - (y[train].mean() + (x[held] - x[train].mean(0)) @ coef)
        assert np.isclose(r.validate_rmse, np.sqrt((error**2).mean()))
    assert rows["chosen"].sum() == 1 and rows["chosen"].idxmax() == rows["validate_rmse"].idxmin()
    alone = MD.scored_lasso_path(frame.where("split = 'train'"), ["a", "b", "c"], "y").toPandas()
    assert alone["validate_rmse"].isna().all() and not alone["chosen"].any()


@pytest.mark.parametrize("power, alpha", [(1, 0.0), (1.5, 0.0), (1.5, 0.5), (2, 0.0)])
def test_tweedie_fits_meet_their_conditions(spark, power, alpha):
    rng = np.random.default_rng(2)
    x = np.column_stack([rng.normal(3, 1, 800), rng.uniform(0, 2e5, 800), np.full(800, 7.0)])
    mu = np.exp(1 + 0.3 * x[:, 0] + 4e-6 * x[:, 1])
    y = rng.poisson(mu).astype(float) if power < 2 else rng.gamma(2, mu / 2) + 1e-9
    df = spark.createDataFrame(pd.DataFrame({"a": x[:, 0], "b": x[:, 1], "c": x[:, 2], "y": y}))
    model = fit_tweedie(df, ["a", "b", "c"], "y", power, alpha)
    expected = np.exp(model.intercept + x @ model.coef)
    slope = (expected - y) * expected ** (1 - power)
    conditions = [slope.mean(), *((slope[:, None] * x).mean(0) + alpha * model.coef)[:2]]
    assert np.allclose(np.array(conditions) / [1, 3, 1e5], 0, atol=1e-9 * np.abs(slope).mean()) and model.coef[2] == 0
    predicted = df.select(model.predict().alias("p")).toPandas()["p"]
    assert np.allclose(predicted, expected)


def test_tweedie_refuses_impossible_targets(spark):
    df = spark.createDataFrame([(1.0, 0.0), (2.0, 3.0)], "a double, y double")
    for power in (0.5, 2):
        with pytest.raises(ValueError):
            fit_tweedie(df, ["a"], "y", power)


def test_home_values_ignore_what_is_held_out(spark, sf01):
    homes = HV.single_family(T.parcels(spark, sf01), T.read_table(spark, sf01, "propertylandusetype"))
    split = homes.selectExpr("*", "IF(id % 4 = 0, 'test', 'train') AS split")
    other = split.selectExpr("* EXCEPT (taxvaluedollarcnt)", "IF(split = 'test', 1D, taxvaluedollarcnt) AS taxvaluedollarcnt")
    a, b = (HV.estimate_values(s).toPandas().set_index("id").sort_index() for s in (split, other))
    models = list(HV.VALUE_MODELS)
    assert np.allclose(a[models], b[models], rtol=1e-9, equal_nan=True) and a["tweedie_1"].notna().any()
    low, high = H.PLAUSIBLE_RANGES["home_value"]
    fitted = a[(a["split"] == "train") & a["tweedie_1"].notna() & (a["taxvaluedollarcnt"] > 0) & a["taxvaluedollarcnt"].between(low, high)]
    assert np.isclose(fitted["tweedie_1"].sum(), fitted["taxvaluedollarcnt"].sum(), rtol=1e-9)


def plain_imputer(x: np.ndarray, rounds: int) -> np.ndarray:
    """Rounds of regressions over the whole matrix, one column after another."""
    gaps, out = np.isnan(x), np.where(np.isnan(x), np.nanmean(x, 0), x)
    order = [j for j in np.argsort(gaps.sum(0), kind="stable") if gaps[:, j].any()]
    for _ in range(rounds):
        for j in order:
            others = [i for i in range(x.shape[1]) if i != j]
            rows = out[~gaps[:, j]]
            model = IM.bayesian_ridge(moments_of(rows[:, others], rows[:, j]))
            out[gaps[:, j], j] = model.intercept + out[gaps[:, j]][:, others] @ model.coef
    return out


def test_imputer_equals_row_by_row_rounds(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(500, 4)) @ rng.normal(size=(4, 4)) * [1, 10, 1e3, 1e-2] + [5, 0, 1e6, 1]
    x[rng.random(x.shape) < [0.3, 0.0, 0.1, 0.2]] = np.nan
    x[0] = np.nan
    frame = pd.DataFrame(x, columns=list("abcd")).assign(k=range(500))
    imputer, filled = IM.IterativeImputer.fit(spark.createDataFrame(frame), list("abcd"))
    got = filled.toPandas().sort_values("k")
    assert np.allclose(got[list("abcd")], plain_imputer(x, imputer.rounds), rtol=1e-9)
    again = imputer.transform(spark.createDataFrame(frame)).toPandas().sort_values("k")
    assert np.allclose(again[list("abcd")], got[list("abcd")], rtol=1e-12)


def test_grouped_quantiles_match_numpy(spark):
    rng = np.random.default_rng(4)
    n, probs = 30_000, [0.0, 0.25, 0.5, 0.9, 1.0]
    group = np.where(rng.random(n) < 0.35, 0, rng.integers(0, 2000, n))  # one group holds a third of the rows
    v = np.where(rng.random(n) < 0.3, rng.integers(0, 5, n), rng.normal(size=n))
    v[::50] = np.nan
    frame = pd.DataFrame({"g": group, "h": np.where(group % 7 == 0, None, "x"), "v": v, "w": -3 * v})
    found = Q.grouped_quantiles(spark.createDataFrame(frame).repartition(9), ["g", "h"], ["v", "w"], probs).toPandas()
    groups = {g: rows for g, rows in frame.dropna(subset=["v"]).groupby("g")}
    assert len(found) == 2 * len(groups)
    for r in found.itertuples():
        values = groups[r.g][r.column_name]
        assert r.n == len(values) and np.allclose(r.quantiles, np.quantile(values, probs), rtol=1e-12, atol=1e-12)


def test_segments_cover_every_sale(spark, sf01):
    sales = H.in_range_sales(H.clean_dataset_keyed(H.acquire_with_keys(spark, sf01))).toPandas()
    sales = sales.drop_duplicates(["property_id", "sale_id"]).dropna(subset=["logerror"])
    found = jobs.segment_error_report(spark, sf01).toPandas()
    day = pd.to_datetime(sales["transaction_date"])
    starts = {"week": day - pd.to_timedelta(day.dt.weekday, "D"), "quarter": day.dt.to_period("Q").dt.start_time}
    segments = {**{n: s.dt.strftime("%Y-%m-%d") for n, s in starts.items()}, "zoning": sales["county_zoning_code"]}
    for name, segment in segments.items():
        want = sales.groupby(segment).agg(n=("logerror", "size"), e=("logerror", "median"), v=("home_value", "median"), lat=("latitude", "mean"))
        got = found[found["segmentation"] == name].set_index("segment").sort_index()
        assert list(got.index) == list(want.index) and (got["n"] == want["n"]).all()
        assert np.allclose(got["median_logerror"], want["e"], atol=1e-12)
        assert np.allclose(got["median_home_value"], want["v"], equal_nan=True) and np.allclose(got["latitude"] * 1e6, want["lat"])


def test_keys_do_not_change_which_sales_are_clean(spark, sf01):
    acquired = H.acquire_with_keys(spark, sf01)
    assert H.clean_dataset_keyed(acquired).count() == H.clean_dataset(acquired.drop("sale_id")).count()


def test_dates_with_a_sign_are_no_dates(spark):
    from parcelkit.functions import parse_sale_date

    rows = spark.createDataFrame([("-2017-01-05",), ("+2017-01-05",), (" 2017-01-05",), ("2017/01/05",), ("",)], "t string")
    assert [r[0] is None for r in rows.select(parse_sale_date("t")).collect()] == [True, True, True, False, True]


@pytest.mark.parametrize("max_cells", [300, 10**6])
def test_clusters_end_at_a_fixed_point_with_few_or_many_cells(spark, max_cells):
    """An outlier squeezes most values into a thousandth of the range, and borders cut cells."""
    rng = np.random.default_rng(6)
    x = np.append(rng.lognormal(0, 1, 20_000) / 1e4, 1.0)
    x[:300] += 0.4
    frame = pd.DataFrame({"x": x, "f": rng.integers(0, 2, len(x)).astype(float)})
    df = spark.createDataFrame(frame)
    centers = C.fit_kmeans(df, ["x", "f"], 5, max_cells=max_cells)
    assert np.array_equal(centers, C.fit_kmeans(df.repartition(7), ["x", "f"], 5, max_cells=max_cells))
    gaps = ((frame.to_numpy()[:, None] - centers) ** 2).sum(-1)
    owner = gaps.argmin(1)
    assert set(owner) == set(range(5))
    assert np.allclose(frame.groupby(owner).mean(), centers, atol=1e-12)


def test_rounds_read_only_cells_that_a_border_cuts(spark, monkeypatch):
    read = []
    split = C._split_sums
    monkeypatch.setattr(C, "_split_sums", lambda points, flags, cells, cut, centers: (
        read.append(cells.weight[cut].sum()), split(points, flags, cells, cut, centers))[1])
    df = spark.range(50_000).selectExpr("id / 49999D AS x", "CAST(id % 3 = 0 AS double) AS f")
    C.fit_kmeans(df, ["x", "f"], 4, max_cells=1000)
    assert read and max(read) < 50_000 / 50
