"""Interquartile-range fences: reports, filters, capping and distances above the upper fence.

Fences come from :func:`parcelkit.operators.quantiles.exact_quantiles` (distributed, exact), are
held on the driver as a few numbers per column, and are applied as literals in one projection or
one aggregate over all columns. A value exactly on a fence is not an outlier. NaN counts as
missing throughout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import numeric_columns
from ..functions.columns import sql_double, sql_value
from .quantiles import exact_quantiles


Quartiles = dict[str, tuple[int, list[float | None]]]


def quartiles(df: DataFrame, columns: list[str]) -> Quartiles:
    """``{column: (n, [q1, q3])}`` from the distributed exact quantile operator."""
    return exact_quantiles(df, columns, (0.25, 0.75))


def _fences(df: DataFrame, columns: list[str], k: float,
            fitted: Quartiles | None = None) -> dict[str, tuple[float, float, float] | None]:
    """``{column: (iqr, lower, upper)}``, None for a column without values. ``fitted`` quartiles
    (see :func:`quartiles`) are used when given, so one profile can serve several reports."""
    qs = fitted if fitted is not None else quartiles(df, columns)
    out = {}
    for c in columns:
        n, (q1, q3) = qs[c]
        out[c] = None if n == 0 else (q3 - q1, q1 - k * (q3 - q1), q3 + k * (q3 - q1))
    return out


def _outlier_counts(df: DataFrame, fences: dict) -> DataFrame:
    """One lazy aggregate: lower and upper outlier counts of every column."""
    aggs = []
    for i, (c, f) in enumerate(fences.items()):
        v = sql_value(c)
        lo_hit = "false" if f is None else f"{v} < {sql_double(f[1])}"
        hi_hit = "false" if f is None else f"{v} > {sql_double(f[2])}"
        aggs += [f"count_if({lo_hit}) AS lo{i}", f"count_if({hi_hit}) AS hi{i}"]
    return df.selectExpr(*aggs)


def iqr_bounds(df: DataFrame, exclude: list[str] | tuple[str, ...] = (), k: float = 1.5,
               fitted: Quartiles | None = None) -> DataFrame:
    """Per numeric column: ``feature``, ``data_type``, ``iqr``, ``lower_bound`` and ``upper_bound``
    (rounded to 5 decimals), and counts of values strictly beyond the unrounded fences."""
    columns = numeric_columns(df, exclude)
    fences = _fences(df, columns, k, fitted)
    types = dict(df.dtypes)
    counts = _outlier_counts(df, fences)

    def lit(x):
        return F.lit(x).cast("double")

    rows = []
    for i, c in enumerate(columns):
        f = fences[c]
        rows.append(F.struct(F.lit(c).alias("feature"), F.lit(types[c]).alias("data_type"),
                             lit(None if f is None else f[0]).alias("iqr"),
                             lit(None if f is None else round(f[1], 5)).alias("lower_bound"),
                             lit(None if f is None else round(f[2], 5)).alias("upper_bound"),
                             F.col(f"lo{i}").alias("lower_outliers"), F.col(f"hi{i}").alias("upper_outliers")))
    return counts.select(F.inline(F.array(*rows)))


def upper_outlier_summary(df: DataFrame, exclude: list[str] | tuple[str, ...] = (), k: float = 1.5,
                          fitted: Quartiles | None = None) -> DataFrame:
    """Columns with values strictly above their upper fence: ``feature``, ``upper_bound``
    (unrounded), ``total_outliers`` and ``position`` (most first, ties by name). Empty, not an
    error, when no column has any."""
    columns = numeric_columns(df, exclude)
    fences = _fences(df, columns, k, fitted)
    counts = _outlier_counts(df, fences)
    rows = [F.struct(F.lit(c).alias("feature"),
                     F.lit(None if fences[c] is None else fences[c][2]).cast("double").alias("upper_bound"),
                     F.col(f"hi{i}").alias("total_outliers")) for i, c in enumerate(columns)]
    long = counts.select(F.inline(F.array(*rows))).where(F.col("total_outliers") > 0)
    order = Window.orderBy(F.col("total_outliers").desc(), F.col("feature").asc())
    return long.withColumn("position", F.row_number().over(order).cast("int"))


def cap_outliers(df: DataFrame, columns: list[str], k: float = 1.5, suffix: str = "_capped") -> DataFrame:
    """Clamp each listed column to its fences and rename it ``<name><suffix>``; NULL stays NULL.
    Other columns pass unchanged, first, in their original order."""
    fences = _fences(df, columns, k)
    capped = []
    for c in columns:
        f = fences[c]
        v = F.col(c)
        if f is not None:
            v = F.when(v < F.lit(f[1]), F.lit(f[1])).when(v > F.lit(f[2]), F.lit(f[2])).otherwise(v)
        capped.append(v.alias(c + suffix))
    return df.select(*[c for c in df.columns if c not in columns], *capped)


def upper_excess_columns(df: DataFrame, columns: list[str], k: float = 1.5,
                         suffix: str = "_outliers_upper", fitted: Quartiles | None = None) -> DataFrame:
    """Append, per column, the distance above its upper fence (0 when not above). NULL and NaN give
    NULL; a column without values gives NULL throughout."""
    fences = _fences(df, columns, k, fitted)
    added = {}
    for c in columns:
        f = fences[c]
        v = sql_value(c)
        if f is None:
            added[c + suffix] = F.expr("CAST(NULL AS DOUBLE)")
        else:
            hi = sql_double(f[2])
            added[c + suffix] = F.expr(f"CASE WHEN {v} IS NULL THEN NULL WHEN {v} > {hi} THEN {v} - {hi} ELSE 0D END")
    return df.withColumns(added)
