"""The monthly backtest and the design test against direct computations."""

from __future__ import annotations

import numpy as np
import pandas as pd

from parcelkit.operators import stats as ST
from parcelkit.plans import housing as H
from parcelkit.plans import jobs
from parcelkit.plans import modeling as MD


def test_each_month_is_scored_by_earlier_ones(spark, sf01):
    found = jobs.monthly_backtest(spark, sf01).toPandas().set_index(["month", "model"])
    features = ["bathroom_count", "bedroom_count", "living_sq_feet", "year_built", "home_value"]
    sales = H.in_range_sales(H.clean_dataset_keyed(H.acquire_with_keys(spark, sf01))).toPandas()
    sales = sales.drop_duplicates(["property_id", "sale_id"]).dropna(subset=["logerror", *features])
    month = pd.to_datetime(sales["transaction_date"]).dt.to_period("M").dt.start_time.dt.date
    assert len(found) == 6 * (month.nunique() - 1)
    for when in sorted(month.unique())[1:]:
        old, new = sales[month < when], sales[month == when]
        assert tuple(found.loc[(when, "linear"), ["n_train", "n"]]) == (len(old), len(new))
        scale = old[features].std()
        x, z = ((s[features] - old[features].mean()) / scale for s in (old, new))
        coef = np.linalg.lstsq(x, old["logerror"] - old["logerror"].mean(), rcond=None)[0]
        for model, guess in (("baseline", 0.0), ("linear", z @ coef)):
            error = new["logerror"] - old["logerror"].mean() - guess
            assert np.isclose(found.loc[(when, model), "rmse"], np.sqrt((error**2).mean()), rtol=1e-8)
    assert found["rmse"].notna().mean() > 0.9


def test_models_that_earlier_rows_leave_open_have_no_error(spark):
    rng = np.random.default_rng(8)
    n = [2, 4, 60, 60]
    frame = pd.DataFrame({"month": np.repeat(pd.date_range("2017-01-01", periods=4, freq="MS").date, n), "a": rng.normal(size=126),
                          "b": rng.normal(size=126), "c": rng.normal(size=126), "y": rng.normal(size=126)})
    kinds = {k: k for k in ("linear", "lasso", "tweedie", "polynomial", "pca")}
    got = MD.backtest(spark.createDataFrame(frame), "month", ["a", "b", "c"], "y", kinds).toPandas()
    open_ = got[got["rmse"].isna()].groupby("month")["model"].apply(set)
    assert [open_.get(m, set()) for m in sorted(set(frame["month"]))[1:]] == [{"linear", "polynomial", "pca"}, {"polynomial"}, set()]
    early = MD.backtest(spark.createDataFrame(frame[:66]), "month", ["a", "b", "c"], "y", kinds).toPandas()
    assert np.allclose(early["rmse"], got["rmse"][: len(early)], rtol=1e-12, equal_nan=True)
    assert MD.backtest(spark.createDataFrame(frame[:2]), "month", ["a", "b", "c"], "y", kinds).count() == 0


def test_one_analysis_for_each_part(spark):
    rows = [("p", "a", 1.0), ("p", "a", 2.0), ("p", "b", 4.0), ("p", "b", 6.0), ("q", "a", 1.0), ("q", "a", 2.0), ("r", "a", 1.0),
            ("r", "a", 1.0), ("r", "b", 2.0), ("r", "b", None)]
    df = spark.createDataFrame(rows, "part string, g string, v double")
    found = {r.part: r for r in ST.anova_by(ST.group_summary(df, ["part", "g"], "v"), ["part"]).collect()}
    direct = ST.anova_numbers(df.where("part = 'p'"), "g", "v")
    assert np.allclose(np.array(found["p"][1:], float), np.array(direct, float))
    assert [tuple(found[k][1:]) for k in "qr"] == [(1, 2, None, 0, 1, None), (2, 3, None, 1, 1, None)]


def test_designs_are_compared_within_eras(spark, sf01, duck01):
    found = jobs.design_value_test(spark, sf01).toPandas().set_index(["feature", "home_age_binned"])
    low, high = H.PLAUSIBLE_RANGES["home_value"]
    homes = duck01.execute(f"""SELECT heatingorsystemdesc AS g, taxvaluedollarcnt AS v FROM properties_2017
        JOIN heatingorsystemtype USING (heatingorsystemtypeid) WHERE propertylandusetypeid = 40
        AND 2017 - yearbuilt > 40 AND 2017 - yearbuilt <= 57 AND taxvaluedollarcnt BETWEEN {low} AND {high}""").df()
    row = found.loc[("heatingorsystem", "Late 20th Century")]
    means = homes.groupby("g")["v"].agg(["size", "mean"])
    between = (means["size"] * (means["mean"] - homes["v"].mean()) ** 2).sum()
    within = ((homes["v"] - homes.groupby("g")["v"].transform("mean")) ** 2).sum()
    assert (row["groups"], row["n"]) == (len(means), len(homes))
    assert np.isclose(row["f_statistic"], between / (len(means) - 1) / (within / (len(homes) - len(means))), rtol=1e-9)
