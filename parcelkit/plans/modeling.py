"""Fitting and scoring helpers over a frame that carries a ``split`` column."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cluster as C
from ..operators import regression as R

TERMS_SCHEMA = "term string, coefficient double"


def train_rows(frame: DataFrame, split_col: str = "split", train: str = "train") -> DataFrame:
    return frame.where(F.col(split_col) == F.lit(train))


def terms_frame(spark: SparkSession, model: R.LinearModel) -> DataFrame:
    return spark.createDataFrame(model.terms(), TERMS_SCHEMA)


def fit(kind: str, m: R.Moments, alpha: float = 1.0, components: int = 2) -> R.LinearModel:
    if kind == "linear" or kind == "polynomial":
        return R.fit_ols(m)
    if kind == "lasso":
        return R.fit_lasso(m, alpha)
    if kind == "tweedie":
        return R.fit_ridge(m, alpha)
    if kind == "pca":
        return R.fit_pca_regression(m, components)
    raise ValueError(kind)


def fit_on_train(frame: DataFrame, features: list[str], target: str, kind: str, **kw) -> R.LinearModel:
    """Fit one linear model on the train rows; polynomial models use the degree-2 expansion."""
    exprs = R.polynomial_terms(features) if kind == "polynomial" else {f: F.col(f) for f in features}
    m = R.moments(train_rows(frame), exprs, target)
    return fit(kind, m, **kw)


def prediction_expr(model: R.LinearModel, features: list[str], kind: str) -> Column:
    exprs = R.polynomial_terms(features) if kind == "polynomial" else None
    return model.predict(exprs)


def determined(kind: str, m: R.Moments, alpha: float = 1.0, components: int = 2) -> bool:
    """Whether the rows behind ``m`` leave :func:`fit` only one model of this kind."""
    if kind == "lasso":
        return R.lasso_determined(m, alpha)
    if kind == "pca":
        return R.components_determined(m, components)
    return kind == "tweedie" or R.independent(m)  # the ridge penalty settles the Tweedie model


def backtest(rows: DataFrame, period: str, features: list[str], target: str, models: dict[str, str]) -> DataFrame:
    """Every period but the first, scored by models fitted on all earlier ones: ``period, model, n_train, n, rmse``.

    ``models`` maps names to kinds of :func:`fit`; ``baseline`` is the earlier mean. The error is null where the earlier
    rows don't determine a model. Two aggregates over the rows for any number of periods: the moments of a period serve to
    score it, and then join those of the earlier periods. Later rows never change a score."""
    terms = R.polynomial_terms(features)
    plain = [list(terms).index(f) for f in features]
    past, out = None, []
    for when, now in R.grouped_moments(rows, period, terms, target).items():
        if past is not None:
            guess = R.LinearModel(past.features, past.mean_y, np.zeros(len(terms)))
            out.append((when, "baseline", past.n, now.n, R.rmse_on(now, guess)))
            for name, kind in models.items():
                seen, new = (past, now) if kind == "polynomial" else (past.subset(plain), now.subset(plain))
                out.append((when, name, past.n, now.n, R.rmse_on(new, fit(kind, seen)) if determined(kind, seen) else None))
        past = now if past is None else R.merged(past, now)
    return rows.sparkSession.createDataFrame(out, f"`{period}` date, model string, n_train bigint, n bigint, rmse double")


def scored_lasso_path(frame: DataFrame, features: list[str], target: str, validate: str = "validate") -> DataFrame:
    """Every turning point of the lasso on the train rows, by falling penalty: ``step, penalty``, the coefficients,
    ``validate_rmse`` and ``chosen``, which marks the best one (the larger penalty on a tie). Two passes over the
    data, whatever the number of turning points."""
    fitted = R.moments(train_rows(frame), features, target)
    held = train_rows(frame, train=validate)
    other = None if held.isEmpty() else R.moments(held, features, target)
    rows = []
    for step, (penalty, coef) in enumerate(R.lasso_path(fitted)):
        model = R.LinearModel(features, float(fitted.mean_y - fitted.mean_x @ coef), coef)
        rows.append([step, penalty, *map(float, coef), None if other is None else R.rmse_on(other, model)])
    best = None if other is None else min(rows, key=lambda r: r[-1])
    terms = "".join(f"`{f}` double, " for f in features)
    return frame.sparkSession.createDataFrame([(*r, r is best) for r in rows],
                                              f"step int, penalty double, {terms}validate_rmse double, chosen boolean")


def cluster_column(rows: DataFrame, numeric: str, category: Column, k: int, seed: int = 123) -> Column:
    """Fit k-means on ``rows`` as :func:`cluster_assignments` does and return the assignment as a
    column expression (fitted scaling and centres as literals) to apply to any frame."""
    labels = sorted(r[0] for r in rows.select(category.alias("c")).where(F.col("c").isNotNull())
                    .groupBy("c").count().collect())
    vector = [C.min_max_scaled(rows, numeric), *C.one_hot_vector(category, labels)]
    cols = [f"_x{i}" for i in range(len(vector))]
    centers = C.fit_kmeans(rows.select(*[v.alias(c) for v, c in zip(vector, cols)]), cols, k, seed)
    return C.nearest(vector, centers)


def cluster_assignments(rows: DataFrame, numeric: str, category: Column, k: int, seed: int = 123,
                        key: str = "id", apply_to: DataFrame | None = None) -> DataFrame:
    """Fit k-means on ``rows`` over ``[min-max scaled numeric, one flag per category label present]``
    (a NULL category gives all-zero flags) and return ``key, cluster`` for every row of
    ``apply_to`` (default ``rows``), scaled with the fitted minimum and maximum. Assignment is a
    projection; rows whose measure is missing get no cluster."""
    labels = sorted(r[0] for r in rows.select(category.alias("c")).where(F.col("c").isNotNull())
                    .groupBy("c").count().collect())
    scaled = C.min_max_scaled(rows, numeric)
    flags = C.one_hot_vector(category, labels)
    cols = ["_x0", *[f"_x{i + 1}" for i in range(len(labels))]]

    def vectors(df: DataFrame) -> DataFrame:
        return df.select(key, scaled.alias("_x0"), *[f.alias(c) for f, c in zip(flags, cols[1:])])

    centers = C.fit_kmeans(vectors(rows).select(*cols), cols, k, seed)
    target = rows if apply_to is None else apply_to
    return C.assign(vectors(target), cols, centers).select(key, "cluster")
