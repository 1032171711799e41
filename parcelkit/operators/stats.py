"""Group-difference tests.

One-way analysis of variance needs only per-group counts, means and variances, so the data pass is
a single grouped aggregate (partial aggregation on the map side, whatever the group sizes). The
F-distribution tail is evaluated once on the driver from those few numbers.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ANOVA_SCHEMA = ("groups int, n bigint, f_statistic double, df_between bigint, df_within bigint, "
                "p_value double")


def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction for the regularised incomplete beta function (modified Lentz)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 10_000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return h


def betainc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta function I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(log_front) * _betacf(a, b, x) / a
    return 1.0 - math.exp(log_front) * _betacf(b, a, 1.0 - x) / b


def f_sf(f: float, d1: float, d2: float) -> float:
    """Upper-tail probability of the F distribution with ``(d1, d2)`` degrees of freedom."""
    if f is None or math.isnan(f):
        return float("nan")
    if f <= 0:
        return 1.0
    if math.isinf(f):
        return 0.0
    return betainc(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f))


def anova_numbers(df: DataFrame, group: str, value: str) -> tuple[int, int, float | None, int, int, float | None]:
    """``(groups, n, f_statistic, df_between, df_within, p_value)`` over rows where both group and
    value are non-null; every such row counts."""
    stats = (df.where(F.col(group).isNotNull() & F.col(value).isNotNull())
               .groupBy(group).agg(F.count(F.lit(1)).alias("n"), F.avg(value).alias("mean"),
                                   F.var_pop(value).alias("var")).collect())
    k = len(stats)
    n = sum(int(r["n"]) for r in stats)
    if n == 0:
        return k, n, None, k - 1, n - k, None
    grand = sum(r["n"] * r["mean"] for r in stats) / n
    ssb = sum(r["n"] * (r["mean"] - grand) ** 2 for r in stats)
    ssw = sum(r["n"] * r["var"] for r in stats)
    dfb, dfw = k - 1, n - k
    if dfb <= 0 or dfw <= 0:
        return k, n, None, dfb, dfw, None
    if ssw == 0:
        f = float("inf") if ssb > 0 else float("nan")
    else:
        f = (ssb / dfb) / (ssw / dfw)
    p = f_sf(f, dfb, dfw)
    return k, n, (None if math.isnan(f) else f), dfb, dfw, (None if math.isnan(p) else p)


def one_way_anova(spark: SparkSession, df: DataFrame, group: str, value: str) -> DataFrame:
    """One-row result of :func:`anova_numbers` as a DataFrame."""
    return spark.createDataFrame([anova_numbers(df, group, value)], ANOVA_SCHEMA)


def group_summary(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Per combination of ``keys``: the number of non-null values (``n``), their mean, variance, minimum and maximum."""
    return df.where(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.count("*").alias("n"), F.avg(value).alias("mean"), F.var_pop(value).alias("variance"), F.min(value).alias("low"),
        F.max(value).alias("high"))


def anova_by(summary: DataFrame, by: list[str]) -> DataFrame:
    """One analysis of variance for each combination of ``by``, across the other groups of a :func:`group_summary`.

    Columns: ``by`` and those of ``ANOVA_SCHEMA``. The statistic is null with one group, with no more values than groups,
    or if values don't vary within any group. The driver sees one row per test."""
    grand = summary.groupBy(*by).agg((F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("grand"))
    apart = F.col("mean") - F.col("grand")
    sums = summary.join(grand, by).groupBy(*by).agg(
        F.count("*").alias("groups"), F.sum("n").alias("n"), F.sum(F.col("n") * apart * apart).alias("between"),
        F.sum(F.col("n") * F.col("variance")).alias("within"), F.max(F.col("high") > F.col("low")).alias("varies")).collect()
    out = []
    for r in sums:
        d1, d2 = r["groups"] - 1, r["n"] - r["groups"]
        f = (r["between"] / d1) / (r["within"] / d2) if d1 > 0 and d2 > 0 and r["varies"] else None
        out.append((*[r[k] for k in by], r["groups"], r["n"], f, d1, d2, None if f is None else f_sf(f, d1, d2)))
    types = dict(summary.dtypes)
    return summary.sparkSession.createDataFrame(out, ", ".join(f"`{k}` {types[k]}" for k in by) + ", " + ANOVA_SCHEMA)
