"""Row filters, projections and derived features. All are narrow (no shuffle)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import nan_to_null, numeric_columns


def select_rename(df: DataFrame, columns: list[str], renames: dict[str, str]) -> DataFrame:
    """Keep ``columns`` in order, renaming those listed in ``renames``; values and types unchanged."""
    return df.select(*[F.col(c).alias(renames.get(c, c)) for c in columns])


def select_numeric(df: DataFrame, exclude: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Keep integer and floating-point columns in table order, minus ``exclude``."""
    return df.select(*numeric_columns(df, exclude))


def filter_minimum(df: DataFrame, column: str, minimum: float) -> DataFrame:
    """Rows whose ``column`` is at least ``minimum``; NULL and NaN fail. Written as a plain
    comparison so Parquet can skip row groups (NaN sorts above every number, hence the guard)."""
    cond = F.col(column) >= F.lit(minimum)
    if dict(df.dtypes)[column] in ("double", "float"):
        cond = cond & ~F.isnan(column)
    return df.where(cond)


def within_ranges(ranges: dict[str, tuple[float, float]]) -> Column:
    """Whether every listed column is NULL or inside its inclusive ``(low, high)`` range. Never NULL itself."""
    cond = F.lit(True)
    for c, (lo, hi) in ranges.items():
        cond = cond & (F.col(c).isNull() | F.col(c).between(F.lit(lo), F.lit(hi)))
    return cond


def filter_ranges(df: DataFrame, ranges: dict[str, tuple[float, float]]) -> DataFrame:
    """Rows :func:`within_ranges`. One predicate for all ranges, so Catalyst evaluates it in a single filter."""
    return df.where(within_ranges(ranges))


def age_from_year(year: str | Column, as_of_year: int = 2017) -> Column:
    """``as_of_year - year``; NULL stays NULL. ``as_of_year`` is a parameter, not today's year."""
    year = F.col(year) if isinstance(year, str) else year
    return (F.lit(float(as_of_year)) - year.cast("double")).alias("home_age")


def bin_by_edges(value: str | Column, edges: list[float], labels: list[str]) -> Column:
    """Right-closed bins with the lowest edge included: label ``i`` covers ``(edges[i], edges[i+1]]``
    and the first bin also takes ``edges[0]``. Outside the edges, NULL or NaN gives NULL."""
    if len(labels) != len(edges) - 1:
        raise ValueError("need one label per pair of consecutive edges")
    v = nan_to_null(value)
    out = F.when(v.between(F.lit(edges[0]), F.lit(edges[1])), F.lit(labels[0]))
    for lo, hi, label in zip(edges[1:-1], edges[2:], labels[1:]):
        out = out.when((v > F.lit(lo)) & (v <= F.lit(hi)), F.lit(label))
    return out
