"""Linear models from one distributed moments pass.

Every model here is a least-squares problem with an unpenalised intercept, so it depends on the
data only through the count, the means and the population covariance of features and target.
One aggregate of ``covar_pop`` per pair (narrow inputs) or two aggregates (means, then sums of
products of centred values; wide inputs) compute them over any number of rows with mergeable
partial aggregates; the driver solves a feature-by-feature system, and predictions are a
projection. Refits for feature elimination reuse sub-matrices of the same moments.

Objective scale: ``(1/2n) sum (y - c - x.b)^2 = (1/2) (var_y - 2 b.s_xy + b' S_xx b)`` once the
intercept is optimised, so penalised problems are solved directly on ``S_xx`` and ``s_xy``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Moments:
    n: int
    features: list[str]
    mean_x: np.ndarray
    mean_y: float
    cov_xx: np.ndarray
    cov_xy: np.ndarray
    var_y: float

    def subset(self, idx: list[int]) -> "Moments":
        idx_a = np.array(idx, dtype=int)
        return Moments(self.n, [self.features[i] for i in idx], self.mean_x[idx_a], self.mean_y,
                       self.cov_xx[np.ix_(idx_a, idx_a)], self.cov_xy[idx_a], self.var_y)


@dataclass(frozen=True)
class LinearModel:
    features: list[str]
    intercept: float
    coef: np.ndarray

    def terms(self) -> list[tuple[str, float]]:
        return [("intercept", float(self.intercept))] + [(f, float(b)) for f, b in zip(self.features, self.coef)]

    def predict(self, exprs: dict[str, Column] | None = None) -> Column:
        """Prediction as a native expression; ``exprs`` maps feature names to expressions."""
        exprs = exprs or {}
        out = F.lit(float(self.intercept))
        for f, b in zip(self.features, self.coef):
            out = out + F.lit(float(b)) * exprs.get(f, F.col(f)).cast("double")
        return out


def moments(df: DataFrame, features: dict[str, Column] | list[str], target: str | Column) -> Moments:
    """Count, means and population covariances of ``features`` and ``target``.

    Two aggregates: the means, then plain sums of products of centred values (the two-pass
    algorithm: no cancellation, and one small buffer per pair, so even a wide expansion stays in
    generated code). Rows where any input is NULL should be removed by the caller.
    """
    if isinstance(features, list):
        features = {f: F.col(f) for f in features}
    names = list(features)
    xs = [features[f].cast("double") for f in names]
    y = (F.col(target) if isinstance(target, str) else target).cast("double")
    k = len(names)
    cols = df.select(*[x.alias(f"x{i}") for i, x in enumerate(xs)], y.alias("y"))
    if k <= SINGLE_PASS_MAX_FEATURES:
        return _moments_one_pass(cols, names)
    first = cols.selectExpr("count(1) AS n", "avg(y) AS my", *[f"avg(x{i}) AS m{i}" for i in range(k)]).collect()[0]
    n = int(first["n"])
    if n == 0:
        raise ValueError("no rows to fit on")
    means = [float(first[f"m{i}"]) for i in range(k)]
    my = float(first["my"])
    centred = cols.selectExpr(*[f"x{i} - CAST('{means[i]!r}' AS DOUBLE) AS x{i}" for i in range(k)],
                              f"y - CAST('{my!r}' AS DOUBLE) AS y")
    sums = [f"sum(x{i} * x{j}) AS c{i}_{j}" for i in range(k) for j in range(i, k)]
    sums += [f"sum(x{i} * y) AS cy{i}" for i in range(k)] + ["sum(y * y) AS vy"]
    r = centred.selectExpr(*sums).collect()[0]
    cov = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            cov[i, j] = cov[j, i] = r[f"c{i}_{j}"] / n
    return Moments(n, names, np.array(means, dtype=float), my, cov,
                   np.array([r[f"cy{i}"] / n for i in range(k)], dtype=float), float(r["vy"]) / n)


SINGLE_PASS_MAX_FEATURES = 10


def _moments_one_pass(cols: DataFrame, names: list[str]) -> Moments:
    """Narrow inputs: one aggregate of ``covar_pop`` per pair (stable co-moment merging)."""
    k = len(names)
    aggs = ["count(1) AS n", "avg(y) AS my", "var_pop(y) AS vy", *[f"avg(x{i}) AS m{i}" for i in range(k)]]
    aggs += [f"covar_pop(x{i}, x{j}) AS c{i}_{j}" for i in range(k) for j in range(i, k)]
    aggs += [f"covar_pop(x{i}, y) AS cy{i}" for i in range(k)]
    r = cols.selectExpr(*aggs).collect()[0]
    n = int(r["n"])
    if n == 0:
        raise ValueError("no rows to fit on")
    cov = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            cov[i, j] = cov[j, i] = r[f"c{i}_{j}"]
    return Moments(n, names, np.array([r[f"m{i}"] for i in range(k)], dtype=float), float(r["my"]), cov,
                   np.array([r[f"cy{i}"] for i in range(k)], dtype=float), float(r["vy"]))


def grouped_moments(df: DataFrame, group: str, features: dict[str, Column], target: str) -> dict[object, Moments]:
    """:func:`moments` of each value of ``group``, in order. Two aggregates, whatever the number of groups: their means, then
    products of values centred on these."""
    names = list(features)
    cols = df.select(F.col(group).alias("g"), *[features[f].cast("double").alias(f"x{i}") for i, f in enumerate(names)],
                     F.col(target).cast("double").alias(f"x{len(names)}"))
    every = range(len(names) + 1)
    means = cols.groupBy("g").agg(F.count("*").alias("n"), *[F.avg(f"x{i}").alias(f"m{i}") for i in every]).toPandas()
    if means.empty:
        return {}
    centred = cols.join(df.sparkSession.createDataFrame(means), "g").selectExpr("g", *[f"x{i} - m{i} AS x{i}" for i in every])
    pairs = [(i, j) for i in every for j in every if i <= j]
    products = centred.groupBy("g").agg(*[F.expr(f"avg(x{i} * x{j})").alias(f"c{i}_{j}") for i, j in pairs]).toPandas()
    out = {}
    for r in means.merge(products, on="g").sort_values("g").to_dict("records"):
        mean, cov = np.array([r[f"m{i}"] for i in every]), np.zeros((len(every), len(every)))
        for i, j in pairs:
            cov[i, j] = cov[j, i] = r[f"c{i}_{j}"]
        out[r["g"]] = Moments(int(r["n"]), names, mean[:-1], float(mean[-1]), cov[:-1, :-1], cov[:-1, -1], float(cov[-1, -1]))
    return out


def merged(a: Moments, b: Moments) -> Moments:
    """Moments of the rows of both."""
    n = a.n + b.n
    p, q = a.n / n, b.n / n
    dx, dy = b.mean_x - a.mean_x, b.mean_y - a.mean_y
    return Moments(n, a.features, a.mean_x + q * dx, a.mean_y + q * dy, p * a.cov_xx + q * b.cov_xx + p * q * np.outer(dx, dx),
                   p * a.cov_xy + q * b.cov_xy + p * q * dx * dy, p * a.var_y + q * b.var_y + p * q * dy * dy)


def _scaled(m: Moments) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Correlation-scaled system and the scales. What rounding leaves of a constant's variance is nil."""
    d = np.sqrt(np.maximum(np.diag(m.cov_xx), 0))
    varies = d > 1e-12 * np.abs(m.mean_x)
    d = np.where(varies, d, 1.0)
    return m.cov_xx / np.outer(d, d) * np.outer(varies, varies), m.cov_xy / d * varies, d


def _model(m: Moments, coef: np.ndarray) -> LinearModel:
    return LinearModel(list(m.features), float(m.mean_y - m.mean_x @ coef), coef)


def fit_ols(m: Moments) -> LinearModel:
    """Ordinary least squares with an intercept; the minimum-norm solution on centred data when the
    minimiser is not unique. Solved on the correlation-scaled system for conditioning."""
    if not m.features:
        return _model(m, np.zeros(0))
    s, sy, d = _scaled(m)
    w, v = np.linalg.eigh(s)
    keep = w > max(w.max(), 0.0) * 1e-12
    if keep.all():
        return _model(m, np.linalg.solve(s, sy) / d)
    coef = v[:, keep] @ (v[:, keep].T @ sy / w[keep]) / d
    # Directions that change no prediction, in unscaled coefficients; dropping them leaves the
    # shortest of all minimisers.
    free, _ = np.linalg.qr(v[:, ~keep] / d[:, None])
    return _model(m, coef - free @ (free.T @ coef))


def fit_ridge(m: Moments, alpha: float) -> LinearModel:
    """Minimise ``(1/2n) sum r^2 + (alpha/2) |b|^2`` with an unpenalised intercept, unscaled
    features: the normal-distribution, identity-link Tweedie model with an L2 penalty."""
    k = len(m.features)
    coef = np.linalg.solve(m.cov_xx + alpha * np.eye(k), m.cov_xy)
    return _model(m, coef)


def lasso_path(m: Moments) -> list[tuple[float, np.ndarray]]:
    """Every turning point of the lasso: ``(alpha, coefficients)`` from the smallest ``alpha`` at which all
    coefficients are zero down to 0, which is least squares.

    The objective is ``(1/2n) sum r^2 + alpha |b|_1`` on unscaled features. Between turning points the coefficients
    are linear in ``alpha``: those of the active features keep their residual correlation at its bound
    (least-angle steps). A feature enters when its correlation reaches the bound and leaves when its
    coefficient reaches zero, so the path takes finitely many small solves and no further look at the data.
    A feature that the active ones already explain in full stays at zero.
    """
    s, q, d = _scaled(m)
    k, w, tiny = len(m.features), 1.0 / d, 1e-9
    usable = np.diag(s) > 0
    active: list[int] = []
    sign = np.zeros(k)
    coef = np.zeros(k)  # of scaled features
    alpha = float(np.max(np.abs(q[usable]) / w[usable], initial=0.0))
    path = [(alpha, coef / d)]
    left = -1
    while alpha > 0:
        # On this piece the active coefficients are level - alpha * slope, and the other correlations rest + alpha * pull.
        level, slope, rest, pull = np.zeros(k), np.zeros(k), q, np.zeros(k)
        if active:
            solved = np.linalg.solve(s[np.ix_(active, active)], np.stack([q[active], w[active] * sign[active]], 1))
            level[active], slope[active] = solved.T
            rest, pull = q - s[:, active] @ level[active], s[:, active] @ slope[active]
        free = [j for j in range(k) if usable[j] and j not in active]
        if active:
            free = [j for j in free if s[j, j] - s[j, active] @ np.linalg.solve(s[np.ix_(active, active)], s[active, j]) > tiny]
        due = [j for j in free if j != left and abs(rest[j] + alpha * pull[j]) >= alpha * w[j] * (1 - tiny)
               and np.sign(rest[j]) * pull[j] < w[j] * (1 - tiny)]
        if due:  # at its bound already, and beyond it if alpha fell any further
            active.append(due[0])
            sign[due[0]] = np.sign(rest[due[0]] + alpha * pull[due[0]])
            left = -1
            continue
        events = [(level[j] / slope[j], j) for j in active if slope[j]]
        events += [(rest[j] / (side * w[j] - pull[j]), j) for j in free for side in (-1, 1) if side * w[j] != pull[j]]
        reached, feature = max(((a, j) for a, j in events if 0 < a < alpha * (1 - tiny)), default=(0.0, -1))
        alpha, left = float(reached), -1
        coef = level - alpha * slope
        if feature in active:
            active.remove(feature)
            coef[feature], left = 0.0, feature
        path.append((alpha, coef / d))
    return path


def fit_lasso(m: Moments, alpha: float) -> LinearModel:
    """Minimise ``(1/2n) sum r^2 + alpha |b|_1``: a point on the :func:`lasso_path`. Coefficients at zero come
    out exactly 0."""
    path = lasso_path(m)
    if alpha >= path[0][0]:
        return _model(m, np.zeros(len(m.features)))
    for (high, a), (low, b) in zip(path, path[1:]):
        if alpha >= low:
            share = (alpha - low) / (high - low)
            return _model(m, share * a + (1 - share) * b)
    raise ValueError("the penalty must not be negative")


def rmse_on(m: Moments, model: LinearModel) -> float:
    """Root mean squared error of ``model`` on the rows behind ``m``."""
    b = model.coef
    bias = m.mean_y - model.intercept - m.mean_x @ b
    return float(np.sqrt(max(m.var_y - 2 * b @ m.cov_xy + b @ m.cov_xx @ b, 0.0) + bias**2))


def fit_pca_regression(m: Moments, components: int) -> LinearModel:
    """Least squares on the scores of the top ``components`` principal components of the centred
    features, written back as a linear model of the original features (sign-free)."""
    w, v = np.linalg.eigh(m.cov_xx)
    order = np.argsort(w)[::-1][:components]
    coef = np.zeros(len(m.features))
    for j in order:
        if w[j] > 0:
            coef += v[:, j] * (v[:, j] @ m.cov_xy) / w[j]
    return _model(m, coef)


def independent(m: Moments) -> bool:
    """Whether no feature is a linear function of the others, so that least squares has one solution."""
    if not m.features:
        return True
    w = np.linalg.eigvalsh(_scaled(m)[0])
    return bool(w.min() > max(w.max(), 0.0) * 1e-12)


def lasso_determined(m: Moments, alpha: float) -> bool:
    """Whether :func:`fit_lasso` has one solution: features that may be active don't depend on each other."""
    pull = np.abs(m.cov_xy - m.cov_xx @ fit_lasso(m, alpha).coef)
    return independent(m.subset(np.flatnonzero(pull >= alpha * (1 - 1e-9)).tolist()))


def components_determined(m: Moments, components: int) -> bool:
    """Whether the top principal components stand apart from the next one and from nothing."""
    w = np.append(np.sort(np.linalg.eigvalsh(m.cov_xx))[::-1], 0.0)
    return bool(w[components - 1] - w[components] > 1e-13 * w[0])


def rfe_ranking(m: Moments, keep: int) -> list[tuple[str, int]]:
    """Recursive elimination: refit OLS on the remaining features, drop the smallest absolute
    coefficient (the earlier-listed feature on a tie) until ``keep`` remain. Survivors rank 1,
    the last dropped 2, and so on."""
    remaining = list(range(len(m.features)))
    dropped: list[int] = []
    while len(remaining) > keep:
        coef = fit_ols(m.subset(remaining)).coef
        worst = int(np.argmin(np.abs(coef)))
        dropped.append(remaining.pop(worst))
    ranks = {m.features[i]: 1 for i in remaining}
    for pos, i in enumerate(reversed(dropped)):
        ranks[m.features[i]] = pos + 2
    return [(f, ranks[f]) for f in m.features]


def polynomial_terms(features: list[str], degree: int = 2) -> dict[str, Column]:
    """Degree-2 expansion without a constant: each feature, its square, and pairwise products."""
    if degree != 2:
        raise ValueError("only degree 2 is supported")
    out: dict[str, Column] = {}
    for i, a in enumerate(features):
        out[a] = F.col(a).cast("double")
    for i, a in enumerate(features):
        out[f"{a}^2"] = F.col(a).cast("double") * F.col(a).cast("double")
        for b in features[i + 1:]:
            out[f"{a}*{b}"] = F.col(a).cast("double") * F.col(b).cast("double")
    return out
