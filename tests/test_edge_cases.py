"""Boundary cases of the operators on small tables built here."""

from __future__ import annotations

import datetime as dt

import pytest

from parcelkit import functions as PF
from parcelkit.operators import features as FT
from parcelkit.operators import missing as M
from parcelkit.operators import outliers as O
from parcelkit.operators import quantiles as Q
from parcelkit.operators import relational as R
from parcelkit.plans import housing as H

D = dt.date


def test_latest_keeps_ties_and_drops_dateless(spark):
    df = spark.createDataFrame(
        [(1, 10, "2017-03-01"), (2, 10, "2017/06/01"), (3, 10, "2017-06-01"), (4, 20, None), (5, 20, "junk")],
        "id long, parcelid long, transactiondate string")
    out = R.latest_per_key(R.with_sale_date(df), "parcelid", "transaction_date").select("id").collect()
    assert sorted(r.id for r in out) == [2, 3]


def test_acquire_cutoff_applies_after_latest(spark):
    parcels = spark.createDataFrame([(1, 7, 1.0, 2.0, 40)],
                                    "id long, parcelid long, latitude double, longitude double, "
                                    "propertylandusetypeid int")
    sales = spark.createDataFrame([(1, 7, 0.1, "2017-05-01"), (2, 7, 0.2, "2018-01-05")],
                                  "id long, parcelid long, logerror double, transactiondate string")
    land = spark.createDataFrame([(40, "Single Family Residential")], "propertylandusetypeid int, propertylandusedesc string")
    out = R.acquire_latest_enriched(parcels, sales, {"propertylandusetypeid": land})
    assert out.count() == 0
    sales2 = sales.where("id = 1")
    assert R.acquire_latest_enriched(parcels, sales2, {"propertylandusetypeid": land}).count() == 1


def test_date_parsing(spark):
    df = spark.createDataFrame([("2017-01-05",), ("2017/02/28",), (None,), ("junk",), ("2017-13-01",)], "s string")
    got = [r[0] for r in df.select(PF.parse_sale_date("s")).collect()]
    assert got == [D(2017, 1, 5), D(2017, 2, 28), None, None, None]
    months = [r[0] for r in df.select(PF.month_name(PF.parse_sale_date("s"))).collect()]
    assert months == ["January", "February", None, None, None]


def test_quarter_flags_never_null(spark):
    df = spark.createDataFrame([(D(2017, 3, 5),), (D(2017, 10, 1),), (None,)], "d date")
    rows = df.select(*[c.alias(n) for n, c in PF.quarter_flags("d").items()]).collect()
    assert [tuple(r)[:3] for r in rows] == [(True, False, False), (False, False, False), (False, False, False)]
    assert [r.transaction_quarter for r in rows] == ["Q1", "Q4", None]


def test_exact_decimal_text_and_county_names(spark):
    df = spark.createDataFrame([(60371066.461001,), (6.0371234001E7,), (None,), (float("nan"),), (6071.0,), (6037.0,)],
                               "x double")
    text = [r[0] for r in df.select(PF.plain_decimal_text("x", 6)).collect()]
    assert text == ["60371066.461001", "60371234.001", None, None, "6071", "6037"]
    names = [r[0] for r in df.select(H.county_name("x")).collect()]
    assert names[-2:] == ["6071", "LA County"] and names[2:4] == [None, None]


def test_bins_are_right_closed_with_lowest_edge(spark):
    df = spark.createDataFrame([(360.0,), (1241.0,), (1241.5,), (3855.0,), (3855.1,), (359.9,), (None,)], "x double")
    got = [r[0] for r in df.select(H.size_bin("x")).collect()]
    assert got == ["360-1241", "360-1241", "1241-1566", "2037-3855", None, None, None]


def _nullish_table(spark):
    # Column a: 2 nulls in 10 rows; column b: complete.
    rows = [(i, None if i < 2 else float(i), float(i)) for i in range(10)]
    return spark.createDataFrame(rows, "id long, a double, b double")


def test_pruning_boundaries_differ(spark):
    df = _nullish_table(spark)
    kept, _ = M.sparse_column_report(df, 0.20)
    assert "a" in kept
    assert "a" in M.handle_missing(df, 0.8, 0.0).columns
    assert "a" not in M.drop_nulls(df, 0.8, 0.0).columns


def test_remove_columns_fails_on_unknown(spark):
    df = _nullish_table(spark)
    with pytest.raises(KeyError):
        M.remove_columns(df, ["a", "nope"])
    assert M.remove_columns(df, ["a"]).columns == ["id", "b"]


def test_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,), (float("nan"),)], "x double")
    n, (q1, med, q3) = Q.exact_quantiles(df, ["x"])["x"]
    assert (n, q1, med, q3) == (4, 1.75, 2.5, 3.25)


def test_quartiles_narrowing_path_matches_numpy(spark, monkeypatch):
    import numpy as np
    rng = np.random.default_rng(7)
    vals = np.round(rng.normal(size=3000), 1).tolist()
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    monkeypatch.setattr(Q, "MAX_COLLECTED_GROUPS", 20)
    n, qs = Q.exact_quantiles(df, ["x"])["x"]
    assert n == 3000
    assert np.allclose(qs, np.quantile(vals, [0.25, 0.5, 0.75]))


def _outlier_frame(spark):
    return spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (100.0,), (None,)], "x double")


def test_iqr_fences_and_counts(spark):
    r = O.iqr_bounds(_outlier_frame(spark)).collect()[0]
    assert (r.lower_bound, r.upper_bound, r.lower_outliers, r.upper_outliers) == (-1.0, 7.0, 0, 1)


def test_cap_and_upper_excess(spark):
    df = _outlier_frame(spark)
    capped = [r[0] for r in O.cap_outliers(df, ["x"]).collect()]
    assert capped == [1.0, 2.0, 3.0, 4.0, 7.0, None]
    excess = [r[1] for r in O.upper_excess_columns(df, ["x"]).collect()]
    assert excess == [0.0, 0.0, 0.0, 0.0, 93.0, None]


def test_upper_summary_empty_without_outliers(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,)], "x double")
    assert O.upper_outlier_summary(df).count() == 0


def test_filter_ranges_lets_nulls_pass(spark):
    df = spark.createDataFrame([(-0.12,), (0.14,), (0.141,), (None,)], "logerror double")
    kept = [r[0] for r in FT.filter_ranges(df, {"logerror": (-0.12, 0.14)}).collect()]
    assert kept == [-0.12, 0.14, None]


def test_filter_minimum_rejects_null_and_nan(spark):
    df = spark.createDataFrame([(50.0,), (49.9,), (None,), (float("nan"),)], "x double")
    assert [r[0] for r in FT.filter_minimum(df, "x", 50).collect()] == [50.0]


def test_null_profile_counts_nan(spark):
    df = spark.createDataFrame([(1, float("nan"), None), (2, 1.0, "a")], "id long, x double, s string")
    rows = {r.feature: r for r in M.null_profile(df).collect()}
    assert rows["x"].total_null == 1 and rows["s"].total_null == 1 and rows["id"].total_null == 0
    assert rows["s"].position == 1 and rows["x"].position == 2 and rows["x"].feature_null_pct == 0.5


def test_hot_key_join_equals_plain_join(spark):
    from parcelkit.operators import skew
    # Made-up rows: key 1 holds most of the big side.
    big = spark.createDataFrame([(1, i) for i in range(300)] + [(k, k) for k in range(2, 40)], "k long, v long")
    other = spark.createDataFrame([(1, "a"), (1, "b")] + [(k, str(k)) for k in range(2, 30)], "k long, w string")
    plain = sorted(map(tuple, big.join(other, "k").collect()))
    assert skew.hot_keys(skew.key_counts(big, "k"), "k", 30) == {1: 300}
    assert sorted(map(tuple, skew.hot_key_join(big, other, "k", rows_per_task=30).select("k", "v", "w").collect())) == plain
    salted = skew.hot_key_join(big, other, "k", rows_per_task=40, max_broadcast_cells=0)
    assert sorted(map(tuple, salted.select("k", "v", "w").collect())) == plain
    semi = skew.hot_key_join(big, other, "k", "left_semi", rows_per_task=40, max_broadcast_cells=0)
    assert sorted(map(tuple, semi.collect())) == sorted(map(tuple, big.join(other, "k", "left_semi").collect()))


def test_hot_key_join_on_two_columns(spark):
    from parcelkit.operators import skew
    # Made-up rows: one (k, d) pair repeated many times, like re-delivered copies of one sale.
    big = spark.createDataFrame([(1, 5, i) for i in range(300)] + [(k, k % 3, k) for k in range(2, 60)],
                                "k long, d long, v long")
    other = spark.createDataFrame([(1, 5)] + [(k, k % 3) for k in range(2, 40)], "k long, d long")
    want = sorted(map(tuple, big.join(other, ["k", "d"], "left_semi").collect()))
    got = skew.hot_key_join(big, other, ["k", "d"], "left_semi", rows_per_task=30)
    assert sorted(map(tuple, got.collect())) == want
    salted = skew.hot_key_join(big, other, ["k", "d"], "left_semi", rows_per_task=80, max_broadcast_cells=0)
    assert sorted(map(tuple, salted.collect())) == want


def test_a_small_share_of_many_rows_is_split(spark):
    """A key with 0.05% of the rows, found from the caller's own counts."""
    from parcelkit.operators import skew
    big = spark.range(400_000).selectExpr("IF(id % 2000 = 0, -1, id) AS k", "id AS v")
    other = spark.range(0, 400_000, 7).selectExpr("id AS k").union(spark.createDataFrame([(-1,)], "k long"))
    joined = skew.hot_key_join(big, other, "k", counts=skew.key_counts(big, "k"), rows_per_task=100)
    assert "Union" in joined._jdf.queryExecution().optimizedPlan().toString()
    assert joined.count() == big.join(other, "k").count()
