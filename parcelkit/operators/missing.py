"""Null profiling and pruning of sparse columns and rows.

Every decision that depends on the data (which columns survive) takes one aggregate that counts
missing cells of all columns at once; the rows themselves never leave the executors. NaN in a
floating-point column counts as missing everywhere.

The three pruning rules differ at the boundary, deliberately:

============== ======================================= ==================================
rule           keeps a column when                     row threshold with m kept columns
============== ======================================= ==================================
sparse columns ``nulls / n <= limit``                  (none)
drop_nulls     ``nulls / n <= 1 - p_col`` (float math) ``int(p_row * m)`` (truncated)
handle_missing ``non_nulls >= round(p_col * n)``       ``round(p_row * m)`` (half to even)
============== ======================================= ==================================
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import non_null_count
from ..functions.columns import sql_ident, sql_missing


@dataclass(frozen=True)
class NullCounts:
    rows: int
    nulls: dict[str, int]

    def fraction(self, column: str) -> float | None:
        return None if self.rows == 0 else self.nulls[column] / self.rows


def null_counts(df: DataFrame) -> NullCounts:
    """Row count and per-column missing counts from a single aggregate."""
    fields = df.schema.fields
    aggs = ["count(1) AS __rows"]
    aggs += [f"count_if({sql_missing(f.name, f.dataType)}) AS c{i}" for i, f in enumerate(fields)]
    row = df.selectExpr(*aggs).collect()[0]
    return NullCounts(int(row["__rows"]), {f.name: int(row[f"c{i}"]) for i, f in enumerate(fields)})


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: ``feature``, ``total_null``, ``feature_null_pct`` (a 0-1 fraction) and
    ``position`` (1-based, most nulls first, ties by name). Lazy: one aggregate, then ``inline``;
    the ranking window runs over one row per column, never over data rows."""
    fields = df.schema.fields
    counts = df.selectExpr("count(1) AS rows", *[
        f"count_if({sql_missing(f.name, f.dataType)}) AS c{i}" for i, f in enumerate(fields)])
    pairs = F.array(*[F.struct(F.lit(f.name).alias("feature"), F.col(f"c{i}").alias("total_null"))
                      for i, f in enumerate(fields)])
    long = counts.select("rows", F.inline(pairs))
    order = Window.orderBy(F.col("total_null").desc(), F.col("feature").asc())
    return long.select(
        "feature", "total_null",
        F.try_divide(F.col("total_null").cast("double"), F.col("rows").cast("double")).alias("feature_null_pct"),
        F.row_number().over(order).cast("int").alias("position"))


def sparse_column_report(df: DataFrame, limit: float = 0.20) -> tuple[list[str], list[tuple[str, float | None, bool]]]:
    """Kept column names and ``(column_name, null_fraction, kept)`` rows for a null limit.

    A column is dropped only when its null fraction is strictly above ``limit``.
    """
    counts = null_counts(df)
    report = []
    for c in df.columns:
        frac = counts.fraction(c)
        report.append((c, frac, not (frac is not None and frac > limit)))
    return [c for c, _, keep in report if keep], report


def drop_sparse_columns(df: DataFrame, limit: float = 0.20) -> DataFrame:
    kept, _ = sparse_column_report(df, limit)
    return df.select(*kept)


def drop_sparse_rows(df: DataFrame, threshold: int, columns: list[str] | None = None) -> DataFrame:
    """Rows having at least ``threshold`` non-missing values among ``columns`` (default: all)."""
    return df.where(non_null_count(df, columns) >= F.lit(int(threshold)))


def drop_nulls(df: DataFrame, required_column_percentage: float, required_record_percentage: float) -> DataFrame:
    """Keep columns whose null fraction is at most ``1 - required_column_percentage`` (evaluated in
    double arithmetic, so a column exactly at the limit can drop), then rows with at least
    ``int(required_record_percentage * m)`` non-missing values among the ``m`` kept columns."""
    counts = null_counts(df)
    limit = 1 - required_column_percentage
    kept = [c for c in df.columns if counts.rows == 0 or counts.nulls[c] / counts.rows <= limit]
    threshold = int(required_record_percentage * len(kept))
    return drop_sparse_rows(df.select(*kept), threshold)


def handle_missing(df: DataFrame, prop_required_column: float = 0.5, prop_required_row: float = 0.75) -> DataFrame:
    """Keep columns with at least ``round(p_col * n)`` non-missing values, then rows with at least
    ``round(p_row * m)`` non-missing values among the ``m`` kept columns (half to even)."""
    counts = null_counts(df)
    need = round(prop_required_column * counts.rows)
    kept = [c for c in df.columns if counts.rows - counts.nulls[c] >= need]
    threshold = round(prop_required_row * len(kept))
    return drop_sparse_rows(df.select(*kept), threshold)


_MARKS, _BITS = "_recorded", 60


def pack_presence(df: DataFrame, carried: list[str]) -> DataFrame:
    """The ``carried`` columns, and of all others only which of them each row has, as bits of a few numbers.

    For joins ahead of a step that counts missing cells: wide rows then cost little more than what is carried."""
    others = [f for f in df.schema.fields if f.name not in carried]
    words = [others[i : i + _BITS] for i in range(0, len(others), _BITS)]
    return df.selectExpr(*map(sql_ident, carried), *[
        " + ".join(f"(CASE WHEN {sql_missing(f.name, f.dataType)} THEN 0L ELSE {1 << b}L END)" for b, f in enumerate(word)) + f" AS {_MARKS}{i}"
        for i, word in enumerate(words)])


def unpack_presence(df: DataFrame, columns: list[str]) -> DataFrame:
    """``df``, made from the rows of :func:`pack_presence`, with all ``columns`` of the original table in their order. Those that
    weren't carried are true where the row has a value, else null."""
    others = [c for c in columns if c not in df.columns]
    marks = {c: f"CASE WHEN ({_MARKS}{i // _BITS} & {1 << i % _BITS}L) <> 0 THEN true END AS {sql_ident(c)}" for i, c in enumerate(others)}
    added = [c for c in df.columns if c not in columns and not c.startswith(_MARKS)]
    return df.selectExpr(*[marks.get(c, sql_ident(c)) for c in columns], *map(sql_ident, added))


def remove_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Drop named columns; unlike ``DataFrame.drop`` an unknown name raises."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise KeyError(f"columns not found: {missing}")
    return df.drop(*columns)


def data_prep(df: DataFrame, cols_to_remove: list[str] | None = None, prop_required_column: float = 0.5,
              prop_required_row: float = 0.75) -> DataFrame:
    """Remove named columns, then apply :func:`handle_missing`."""
    return handle_missing(remove_columns(df, list(cols_to_remove or [])), prop_required_column, prop_required_row)
