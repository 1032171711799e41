"""Jobs whose results SQL cannot state easily, against brute-force pandas / NumPy at sf0.01."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest

from parcelkit.operators import relational
from parcelkit.plans import jobs

from compare import assert_same_rows


@pytest.fixture(scope="module")
def parcels(sf01):
    return pd.read_parquet(os.path.join(sf01, "properties_2017.parquet"))


@pytest.fixture(scope="module")
def sales(sf01):
    return pd.read_parquet(os.path.join(sf01, "predictions_2017.parquet"))


def _numeric(df, exclude):
    return [c for c in df.columns if pd.api.types.is_numeric_dtype(df[c]) and c not in exclude]


def _q(values, p):
    v = np.sort(values[~np.isnan(values)])
    return float(np.quantile(v, p)) if len(v) else None


def test_iqr_bounds(spark, sf01, parcels):
    got = {r.feature: r for r in jobs.iqr_bounds(spark, sf01).collect()}
    cols = _numeric(parcels, {"id", "parcelid", "latitude", "longitude"})
    assert sorted(got) == sorted(cols) and len(cols) == 48
    for c in cols:
        v = parcels[c].astype(float).to_numpy()
        v = v[~np.isnan(v)]
        r = got[c]
        if len(v) == 0:
            assert r.iqr is None and r.lower_outliers == 0 and r.upper_outliers == 0
            continue
        q1, q3 = np.quantile(v, [0.25, 0.75])
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        assert math.isclose(r.iqr, q3 - q1, rel_tol=1e-12, abs_tol=1e-9)
        assert math.isclose(r.lower_bound, round(lo, 5), abs_tol=1e-9)
        assert math.isclose(r.upper_bound, round(hi, 5), abs_tol=1e-9)
        assert r.lower_outliers == int((v < lo).sum()) and r.upper_outliers == int((v > hi).sum())


def test_upper_outlier_summary_and_excess(spark, sf01, parcels):
    rows = jobs.upper_outlier_summary(spark, sf01).toPandas()
    cols = _numeric(parcels, {"id", "parcelid"})
    expect = []
    fences = {}
    for c in cols:
        v = parcels[c].astype(float).to_numpy()
        v = v[~np.isnan(v)]
        if len(v) == 0:
            continue
        q1, q3 = np.quantile(v, [0.25, 0.75])
        fences[c] = q3 + 1.5 * (q3 - q1)
        k = int((v > fences[c]).sum())
        if k:
            expect.append((c, fences[c], k))
    expect.sort(key=lambda t: (-t[2], t[0]))
    want = pd.DataFrame([(c, f, k, i + 1) for i, (c, f, k) in enumerate(expect)],
                        columns=["feature", "upper_bound", "total_outliers", "position"])
    assert_same_rows(rows, want)
    excess = jobs.upper_excess_columns(spark, sf01).select("id", "lotsizesquarefeet_outliers_upper").toPandas()
    merged = excess.merge(parcels[["id", "lotsizesquarefeet"]], on="id")
    v = merged["lotsizesquarefeet"].astype(float)
    want_ex = np.where(v.isna(), np.nan, np.maximum(v - fences["lotsizesquarefeet"], 0.0))
    got_ex = merged["lotsizesquarefeet_outliers_upper"].astype(float).to_numpy()
    assert np.array_equal(np.isnan(want_ex), np.isnan(got_ex))
    assert np.allclose(want_ex[~np.isnan(want_ex)], got_ex[~np.isnan(got_ex)])


def _non_null(df):
    out = df.notna()
    for c in df.columns:
        if pd.api.types.is_float_dtype(df[c]):
            out[c] = out[c] & ~np.isnan(df[c].astype(float))
    return out


def test_pruning_rules(spark, sf01, parcels):
    nn = _non_null(parcels)
    n = len(parcels)
    frac = 1 - nn.mean()
    report = {r.column_name: r for r in jobs.drop_sparse_columns(spark, sf01).collect()}
    for c in parcels.columns:
        assert math.isclose(report[c].null_fraction, frac[c], abs_tol=1e-12)
        assert report[c].kept == (not frac[c] > 0.2)

    def check(job, kept_cols, threshold):
        counts = nn[kept_cols].sum(axis=1)
        want = pd.DataFrame({"id": parcels["id"], "non_null_count": counts})[counts >= threshold]
        got = getattr(jobs, job)(spark, sf01).toPandas()
        assert_same_rows(got, want.reset_index(drop=True))

    check("drop_sparse_rows", list(parcels.columns), 32)
    kept = [c for c in parcels.columns if (n - nn[c].sum()) / n <= 1 - 0.8]
    check("drop_nulls", kept, int(0.75 * len(kept)))
    kept = [c for c in parcels.columns if nn[c].sum() >= round(0.5 * n)]
    check("handle_missing", kept, round(0.75 * len(kept)))
    rest = [c for c in parcels.columns if c not in ("taxdelinquencyflag", "taxdelinquencyyear", "censustractandblock")]
    kept = [c for c in rest if nn[c].sum() >= round(0.5 * n)]
    check("data_prep", kept, round(0.75 * len(kept)))


def test_null_profile(spark, sf01, parcels):
    nn = _non_null(parcels)
    nulls = (~nn).sum()
    order = sorted(parcels.columns, key=lambda c: (-int(nulls[c]), c))
    want = pd.DataFrame([(c, int(nulls[c]), nulls[c] / len(parcels), i + 1) for i, c in enumerate(order)],
                        columns=["feature", "total_null", "feature_null_pct", "position"])
    assert_same_rows(jobs.null_profile(spark, sf01).toPandas(), want)


def test_clean_dataset_and_followers(spark, sf01, duck01):
    acquired = duck01.execute(relational.ACQUIRE_LATEST_ENRICHED_SQL).df()
    nn = _non_null(acquired)
    frac = 1 - nn.mean()
    kept = [c for c in acquired.columns if not frac[c] > 0.2]
    rows = acquired[nn[kept].sum(axis=1) >= int(0.8 * len(kept))]
    x = rows["calculatedfinishedsquarefeet"].astype(float)
    rows = rows[(x >= 50) & ~np.isnan(x)]
    got = jobs.clean_dataset(spark, sf01).toPandas()
    assert len(got) == len(rows)
    assert sorted(got["parcel_id"]) == sorted(rows["parcelid"].astype(str))
    assert set(got["county_by_fips"].dropna()) <= {"LA County", "Orange County", "Ventura County", "6071"}
    sink = jobs.csv_sink(spark, sf01).toPandas()
    assert_same_rows(sink, got)
    ranged = jobs.filter_ranges(spark, sf01).toPandas()
    assert len(ranged) <= len(got) and ranged["logerror"].dropna().between(-0.12, 0.14).all()
    capped = jobs.cap_outliers(spark, sf01).toPandas()
    v = got["home_value"].astype(float).to_numpy()
    q1, q3 = np.nanquantile(v, [0.25, 0.75])
    want = np.clip(v, q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))
    assert np.allclose(np.sort(capped["home_value_capped"].astype(float).dropna()), np.sort(want[~np.isnan(want)]))



def test_approx_quartiles_rank_error(spark, sf01, parcels, sales):
    got = {r.column_name: r for r in jobs.approx_quartiles(spark, sf01).collect()}
    data = {"logerror": sales["logerror"]}
    data.update({c: parcels[c] for c in ["bathroomcnt", "bedroomcnt", "calculatedfinishedsquarefeet",
                                         "lotsizesquarefeet", "yearbuilt", "taxvaluedollarcnt"]})
    for c, s in data.items():
        v = s.astype(float).to_numpy()
        v = v[~np.isnan(v)]
        n = len(v)
        r = got[c]
        assert r.n == n
        for p, q in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            assert q in set(v)
            assert (v < q).sum() <= p * n + 0.001 * n and (v <= q).sum() >= p * n - 0.001 * n


def test_three_way_split_sizes(spark, sf01, parcels):
    got = jobs.three_way_split(spark, sf01).toPandas()
    n = len(parcels)
    test = math.ceil(0.2 * n)
    val = math.ceil(0.3 * (n - test))
    counts = got["split"].value_counts().to_dict()
    assert counts == {"train": n - test - val, "validate": val, "test": test}
    assert got["id"].is_unique and len(got) == n


@pytest.mark.parametrize("job,group", [("logerror_by_month_test", "month"), ("logerror_by_size_test", "size"),
                                       ("logerror_by_era_test", "era"), ("logerror_by_county_test", "county")])
def test_anova_jobs_match_numpy(spark, sf01, job, group):
    from parcelkit.plans import housing as H
    from pyspark.sql import functions as F
    rows = jobs.filter_ranges(spark, sf01)
    g = {"month": F.date_format("transaction_date", "MMMM"), "size": H.size_bin("living_sq_feet"),
         "era": H.era_bin("home_age"), "county": F.col("county_by_fips")}[group]
    pdf = rows.select(g.alias("g"), "logerror").toPandas().dropna()
    stats = pdf.groupby("g")["logerror"]
    grand = pdf["logerror"].mean()
    ssb = float((stats.count() * (stats.mean() - grand) ** 2).sum())
    ssw = float(((pdf["logerror"] - stats.transform("mean")) ** 2).sum())
    k, n = stats.ngroups, len(pdf)
    r = getattr(jobs, job)(spark, sf01).collect()[0]
    assert (r.groups, r.n, r.df_between, r.df_within) == (k, n, k - 1, n - k)
    assert math.isclose(r.f_statistic, (ssb / (k - 1)) / (ssw / (n - k)), rel_tol=1e-9)


def test_pipeline_jobs_properties(spark, sf01):
    imputed_cols = jobs.IMPUTE_COLUMNS
    train = jobs.impute_iterative(spark, sf01).toPandas()
    holdout = jobs.impute_holdout(spark, sf01).toPandas()
    split = jobs._split_sales(spark, sf01).toPandas().set_index("sale_id")
    for frame in (train, holdout):
        assert frame[imputed_cols].notna().all().all()
        before = split.loc[frame["sale_id"], imputed_cols].reset_index(drop=True)
        after = frame[imputed_cols].reset_index(drop=True)
        observed = before.notna()
        assert ((before == after) | ~observed).all().all()
    n = len(split)
    test = math.ceil(0.2 * n)
    val = math.ceil(0.3 * (n - test))
    assert (len(train), len(holdout)) == (n - test - val, test + val)
    prepared = jobs.prepare_model_frames(spark, sf01).toPandas()
    flags = [c for c in prepared.columns if c.startswith("transaction_month_")]
    assert flags and prepared[flags].notna().all().all() and (prepared[flags].sum(axis=1) <= 1).all()
    assert not set(jobs.ENCODED_FEATURES) & set(prepared.columns)
    for models in (jobs.evaluate_models(spark, sf01).toPandas(), jobs.evaluate_cluster_models(spark, sf01).toPandas()):
        assert len(models) == 18 and set(models["model"]) == {"baseline", *jobs.MODELS} and (models["rmse"] > 0).all()
        assert models.groupby("split")["n"].nunique().eq(1).all() and models.loc[models.model == "linear", "n"].sum() == n
        train = models[models["split"] == "train"].set_index("model")["rmse"]
        assert train["linear"] <= train["baseline"] + 1e-12 and train["polynomial"] <= train["linear"] + 1e-12
    clusters = jobs.one_hot_clusters(spark, sf01).toPandas()
    assert len(clusters) == n and set(clusters["split"]) == {"train", "validate", "test"}
    ranks = jobs.cluster_feature_ranking(spark, sf01).toPandas()
    assert (ranks["ranking"] == 1).sum() == 3 and sorted(ranks["ranking"])[-1] == len(ranks) - 2
