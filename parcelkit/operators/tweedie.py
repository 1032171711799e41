"""Generalised linear models of non-negative amounts: Tweedie deviance with a logarithmic link.

``power`` says how the variance grows with the mean: 1 as for counts (Poisson), 2 for amounts whose
relative spread is constant (gamma), in between for sums of such amounts, which can be exactly zero.

The fit is iteratively reweighted least squares: each step is one aggregate over the rows, which returns the
weighted sums and products of the features, and a small solve on the driver. For powers from 1 to 2 the
objective is convex and the steps are Newton's, so a handful of passes is enough for any number of rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import sql_double
from .regression import LinearModel


@dataclass(frozen=True)
class LogLinearModel(LinearModel):
    """Expected value ``exp(intercept + x.b)``."""

    def predict(self, exprs: dict[str, Column] | None = None) -> Column:
        return F.exp(super().predict(exprs))


def _step_sums(rows: DataFrame, k: int, power: float, at: np.ndarray) -> dict[str, float]:
    """The loss and the sums of its first and second slopes at the coefficients ``at``; ``rows`` has
    standardised features z0.. and y."""
    eta = " + ".join([sql_double(at[0])] + [f"{sql_double(b)} * z{i}" for i, b in enumerate(at[1:])])
    z = [f"z{i}" for i in range(k)]
    placed = rows.selectExpr(*z, "y", f"{eta} AS eta")
    # mu^(2-p), and y times mu^(1-p): half the deviance, its slope and its curvature are made of these two.
    parts = placed.selectExpr(*z, "y", "eta", f"exp({sql_double(2 - power)} * eta) AS a", f"y * exp({sql_double(1 - power)} * eta) AS b")
    loss = "a - y * eta" if power == 1 else "eta + b" if power == 2 else f"a / {sql_double(2 - power)} + b / {sql_double(power - 1)}"
    # Beyond power 2 the curvature can be negative; its expected value is not.
    curve = f"{sql_double(2 - power)} * a + {sql_double(power - 1)} * b" if power <= 2 else "a"
    terms = parts.selectExpr(*z, f"{loss} AS loss", "a - b AS g", f"{curve} AS h")
    return terms.selectExpr(
        "avg(loss) AS loss", "avg(g) AS g", "avg(h) AS h", *[f"avg(g * z{i}) AS g{i}" for i in range(k)],
        *[f"avg(h * z{i}) AS h{i}" for i in range(k)],
        *[f"avg(h * z{i} * z{j}) AS h{i}_{j}" for i in range(k) for j in range(i, k)]).first().asDict()


def fit_tweedie(df: DataFrame, features: list[str], target: str, power: float, alpha: float = 0.0,
                tol: float = 1e-14, max_steps: int = 100) -> LogLinearModel:
    """Minimise half the mean Tweedie deviance plus ``(alpha/2) |b|^2``, with an unpenalised intercept.

    ``df`` is read once for each step, so pass a written table if it is expensive to compute. Rows must have no
    missing value, and targets of at least 0 (above 0 from power 2 on). For power 0, which is the normal
    distribution with an identity link, use :func:`parcelkit.operators.regression.fit_ridge`.
    """
    if power < 1:
        raise ValueError("the power must be at least 1")
    k = len(features)
    x = [F.col(f).cast("double") for f in features]
    y = F.col(target).cast("double")
    first = df.agg(F.count("*").alias("n"), F.avg(y).alias("y"), F.min(y).alias("least"), *[F.avg(c).alias(f"m{i}") for i, c in enumerate(x)],
                   *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(x)]).first()
    if not first.n:
        raise ValueError("no rows to fit on")
    if first.least < 0 or first.y <= 0 or (power >= 2 and first.least <= 0):
        raise ValueError(f"targets are too small for power {power}")
    mean = np.array([first[f"m{i}"] for i in range(k)], dtype=float)
    spread = np.array([first[f"s{i}"] for i in range(k)], dtype=float)
    spread = np.where(spread > 1e-12 * np.abs(mean), spread, np.inf)  # a constant adds nothing
    rows = df.select(*[((c - F.lit(float(m))) / F.lit(float(s))).alias(f"z{i}") for i, (c, m, s) in enumerate(zip(x, mean, spread))],
                     y.alias("y"))
    penalty = np.concatenate([[0.0], alpha / spread**2])

    at = np.concatenate([[np.log(first.y)], np.zeros(k)])
    sums = _step_sums(rows, k, power, at)
    for _ in range(max_steps):
        slope = np.array([sums["g"], *(sums[f"g{i}"] for i in range(k))]) + penalty * at
        curve = np.empty((k + 1, k + 1))
        curve[0] = curve[:, 0] = [sums["h"], *(sums[f"h{i}"] for i in range(k))]
        for i in range(k):
            for j in range(i, k):
                curve[i + 1, j + 1] = curve[j + 1, i + 1] = sums[f"h{i}_{j}"]
        step = np.linalg.lstsq(curve + np.diag(penalty), slope, rcond=1e-13)[0]
        gain = float(slope @ step)
        if gain <= tol * max(abs(sums["loss"]), 1.0):
            coef = (at - step)[1:] / spread
            return LogLinearModel(list(features), float((at - step)[0] - mean @ coef), coef)
        # A step that makes things worse went too far.
        before = sums["loss"] + penalty @ at**2 / 2
        for _ in range(60):
            sums = _step_sums(rows, k, power, at - step)
            after = sums["loss"] + penalty @ (at - step) ** 2 / 2
            if after <= before + 1e-12 * abs(before):
                break
            step = step / 2
        at = at - step
    raise RuntimeError(f"the fit did not converge in {max_steps} steps")
