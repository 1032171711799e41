"""Iterative (round-robin) regression imputation with Bayesian ridge steps.

Fitting follows the usual iterative-imputer recipe:

1. Fill every gap with its column's training mean.
2. Visit the columns that have gaps, fewest missing first. For each, fit a Bayesian ridge
   regression of the column on all other columns over the rows where it was observed, and
   overwrite only its originally missing cells with the predictions.
3. Repeat for up to ``max_rounds`` rounds; stop once the largest row-wise absolute change of a
   round is below ``tol`` times the largest observed absolute value.

Spark mapping: whatever the round, a filled value is a linear function of the values that its row does
have, and rows with the same gaps share that function. So one aggregate of counts, sums and products for
each *pattern* of gaps is all the data that the regressions need, and every round is solved from it on the
driver. A second pass measures how much each round changed any row, which decides where to stop; filling is
a projection with the pattern's function. New data (validate, test) is filled by the same steps: no refit.

There are at most ``2 ** columns`` patterns, and no more than the data has; each costs a small matrix on the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import nan_to_null
from ..functions.columns import sql_double
from .regression import LinearModel, Moments


def _dot(weights: str) -> str:
    """SQL for the scalar product of an array and a row's values."""
    return f"aggregate(zip_with({weights}, _x, (w, x) -> w * x), 0D, (s, v) -> s + v)"


def bayesian_ridge(m: Moments, max_iter: int = 300, tol: float = 1e-3, alpha_1: float = 1e-6,
                   alpha_2: float = 1e-6, lambda_1: float = 1e-6, lambda_2: float = 1e-6) -> LinearModel:
    """Bayesian ridge regression (evidence maximisation of the noise and weight precisions) from
    moments: ``X'X = n S_xx``, ``X'y = n s_xy`` and ``y'y = n var_y`` on centred data."""
    n = m.n
    xtx = n * m.cov_xx
    xty = n * m.cov_xy
    yty = n * m.var_y
    eig = np.clip(np.linalg.eigvalsh(xtx), 0.0, None)
    alpha = 1.0 / (m.var_y + np.finfo(np.float64).eps)
    lam = 1.0
    k = len(m.features)

    def solve(alpha, lam):
        coef = np.linalg.solve(xtx + (lam / alpha) * np.eye(k), xty)
        rss = max(yty - 2 * coef @ xty + coef @ xtx @ coef, 0.0)
        return coef, rss

    coef_old = None
    for it in range(max_iter):
        coef, rss = solve(alpha, lam)
        gamma = float(np.sum(alpha * eig / (lam + alpha * eig)))
        lam = (gamma + 2 * lambda_1) / (float(coef @ coef) + 2 * lambda_2)
        alpha = (n - gamma + 2 * alpha_1) / (rss + 2 * alpha_2)
        if it != 0 and np.sum(np.abs(coef_old - coef)) < tol:
            break
        coef_old = coef.copy()
    coef, _ = solve(alpha, lam)
    return LinearModel(list(m.features), float(m.mean_y - m.mean_x @ coef), coef)


def _filled_by(have: np.ndarray) -> np.ndarray:
    """For each pattern (a row of ``have`` tells which values it has), the matrix that gives ``[1, filled values]``
    from ``[1, values]``: at first every gap is 0, its column's centred mean."""
    return np.stack([np.diag(np.concatenate([[1.0], row])) for row in have.astype(float)]) if len(have) else np.zeros((0, 1, 1))


def _refill(maps: np.ndarray, have: np.ndarray, target: int, others: list[int], model: LinearModel) -> None:
    """Replace the function of ``target``'s gaps in all ``maps`` by the model's prediction."""
    gaps = ~have[:, target]
    maps[gaps, target + 1] = (model.intercept * maps[gaps, 0]
                              + np.einsum("o,pov->pv", model.coef, maps[gaps][:, [o + 1 for o in others]]))


@dataclass
class IterativeImputer:
    """``steps`` holds the fitted regressions in their order, in terms of values less their ``means``."""

    columns: list[str]
    means: dict[str, float] = field(default_factory=dict)
    steps: list[tuple[str, LinearModel]] = field(default_factory=list)
    rounds: int = 0

    def _with_pattern(self, df: DataFrame) -> DataFrame:
        """``df`` with ``_gaps``, a bit for each missing value, and ``_x``, 1 and the centred values (0 in gaps)."""
        values = [nan_to_null(F.col(c).cast("double")) for c in self.columns]
        gaps = [F.when(v.isNull(), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, v in enumerate(values)]
        centred = [F.coalesce(v - F.lit(self.means[c]), F.lit(0.0)) for c, v in zip(self.columns, values)]
        return df.withColumns({"_gaps": sum(gaps[1:], gaps[0]), "_x": F.array(F.lit(1.0), *centred)})

    def _have(self, patterns: list[int]) -> np.ndarray:
        return np.array([[not p >> i & 1 for i in range(len(self.columns))] for p in patterns], dtype=bool)

    def _fill(self, rows: DataFrame, patterns: list[int], maps: np.ndarray) -> DataFrame:
        """``rows`` (with a pattern) with their gaps filled; observed values never change."""
        have = self._have(patterns)
        table = [(p, [None if has else m.tolist() for has, m in zip(h, each[1:])]) for p, h, each in zip(patterns, have, maps) if p]
        joined = rows.join(rows.sparkSession.createDataFrame(table, "_gaps long, _maps array<array<double>>"), "_gaps", "left")
        return joined.withColumns({
            c: F.coalesce(nan_to_null(F.col(c).cast("double")), F.expr(f"{sql_double(self.means[c])} + {_dot(f'_maps[{i}]')}"))
            for i, c in enumerate(self.columns)}).select(*[F.col(c) for c in rows.columns if c not in ("_gaps", "_x")])

    def transform(self, df: DataFrame) -> DataFrame:
        """Fill gaps in new data by replaying the fitted steps on its patterns."""
        if not self.columns:
            return df
        rows = self._with_pattern(df)
        patterns = sorted(r[0] for r in rows.select("_gaps").distinct().collect())
        have = self._have(patterns)
        maps = _filled_by(have)
        for target, model in self.steps:
            _refill(maps, have, self.columns.index(target), [self.columns.index(f) for f in model.features], model)
        return self._fill(rows, patterns, maps)

    @classmethod
    def fit(cls, train: DataFrame, columns: list[str], max_rounds: int = 10, tol: float = 1e-3
            ) -> tuple["IterativeImputer", DataFrame]:
        """Fit on ``train`` and return the imputer with the filled training rows. Columns without any value are
        left as they are. ``train`` is read three times, however many columns and rounds there are."""
        vals = [nan_to_null(F.col(c).cast("double")) for c in columns]
        stats = train.agg(*[F.avg(v).alias(f"m{i}") for i, v in enumerate(vals)],
                          *[F.count_if(v.isNull()).alias(f"z{i}") for i, v in enumerate(vals)],
                          *[F.max(F.abs(v)).alias(f"a{i}") for i, v in enumerate(vals)]).first()
        kept = [i for i in range(len(columns)) if stats[f"m{i}"] is not None]
        imp = cls([columns[i] for i in kept], {columns[i]: float(stats[f"m{i}"]) for i in kept})
        missing = [int(stats[f"z{i}"]) for i in kept]
        order = sorted((i for i in range(len(kept)) if missing[i]), key=lambda i: missing[i])
        if not order:
            return imp, train.withColumns({c: F.col(c).cast("double") for c in imp.columns})
        rows = imp._with_pattern(train)

        k = len(kept)
        sums = (rows.select("_gaps", *[F.col("_x")[i].alias(f"x{i}") for i in range(1, k + 1)])
                .groupBy("_gaps").agg(F.count("*").alias("n"), *[F.sum(f"x{i}").alias(f"s{i}") for i in range(1, k + 1)],
                                      *[F.sum(F.col(f"x{i}") * F.col(f"x{j}")).alias(f"p{i}_{j}") for i in range(1, k + 1) for j in range(i, k + 1)])
                .orderBy("_gaps").collect())
        patterns, products = [r["_gaps"] for r in sums], np.zeros((len(sums), k + 1, k + 1))
        for held, r in zip(products, sums):
            held[0, 0] = r["n"]
            for i in range(1, k + 1):
                held[0, i] = held[i, 0] = r[f"s{i}"]
                for j in range(i, k + 1):
                    held[i, j] = held[j, i] = r[f"p{i}_{j}"]
        have = imp._have(patterns)
        maps = _filled_by(have)
        after = [maps.copy()]
        for _ in range(max_rounds):
            for t in order:
                others = [i for i in range(k) if i != t]
                at = [0, *(o + 1 for o in others), t + 1]
                seen = maps[have[:, t]][:, at]
                total = np.einsum("pai,pij,pbj->ab", seen, products[have[:, t]], seen, optimize=True)
                n, mean = total[0, 0], total[0, 1:] / total[0, 0]
                cov = total[1:, 1:] / n - np.outer(mean, mean)
                names = [imp.columns[o] for o in others]
                model = bayesian_ridge(Moments(int(n), names, mean[:-1], float(mean[-1]), cov[:-1, :-1], cov[:-1, -1], float(cov[-1, -1])))
                imp.steps.append((imp.columns[t], model))
                _refill(maps, have, t, others, model)
            after.append(maps.copy())

        # The largest change that each round made to a row ends the rounds.
        moves = [(p, [[(new[g][t + 1] - old[g][t + 1]).tolist() for t in order if not have[g, t]] for old, new in zip(after, after[1:])])
                 for g, p in enumerate(patterns) if p]
        table = train.sparkSession.createDataFrame(moves, "_gaps long, _moves array<array<array<double>>>")
        changed = rows.join(table, "_gaps").select(F.expr(
            f"transform(_moves, r -> aggregate(r, 0D, (total, m) -> total + abs({_dot('m')})))").alias("c"))
        biggest = changed.agg(*[F.max(F.col("c")[r]) for r in range(max_rounds)]).first()
        scale = max(float(stats[f"a{i}"]) for i in kept)
        imp.rounds = next((r + 1 for r, b in enumerate(biggest) if (b or 0.0) < tol * scale), max_rounds)
        imp.steps = imp.steps[: imp.rounds * len(order)]
        return imp, imp._fill(rows, patterns, after[imp.rounds])
