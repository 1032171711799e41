"""Column expressions used across the operators. All are native Spark expressions (codegen'd)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- SQL text helpers
# Wide operators build one SQL expression string for many columns: the JVM parses it once,
# instead of one Python-to-JVM call per function node.

def sql_ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def sql_double(x: float) -> str:
    return f"CAST('{float(x)!r}' AS DOUBLE)"


def sql_value(name: str, dtype: T.DataType | None = None) -> str:
    """The column as a double with NaN turned to NULL."""
    c = f"CAST({sql_ident(name)} AS DOUBLE)"
    return f"(CASE WHEN isnan({c}) THEN NULL ELSE {c} END)"


def sql_missing(name: str, dtype: T.DataType) -> str:
    c = sql_ident(name)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return f"({c} IS NULL OR isnan({c}))"
    return f"({c} IS NULL)"


# ---------------------------------------------------------------- missing values

def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; every other value (and type) passes through."""
    c = col_of(c)
    return F.when(~F.isnan(c), c)


def non_null_count(df: DataFrame, columns: list[str] | None = None) -> Column:
    """Per-row count of non-missing cells among ``columns`` (NaN counts as missing)."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    columns = list(types) if columns is None else columns
    if not columns:
        return F.lit(0)
    terms = [f"(CASE WHEN {sql_missing(c, types[c])} THEN 0 ELSE 1 END)" for c in columns]
    return F.expr("CAST(" + " + ".join(terms) + " AS INT)")


def clean_double(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Replace NaN by NULL in floating-point columns, so counts and quantiles skip it."""
    floats = [f.name for f in df.schema.fields
              if isinstance(f.dataType, (T.DoubleType, T.FloatType)) and (columns is None or f.name in columns)]
    if not floats:
        return df
    return df.withColumns({c: F.expr(f"CASE WHEN isnan({sql_ident(c)}) THEN NULL ELSE {sql_ident(c)} END")
                           for c in floats})


def numeric_columns(df: DataFrame, exclude: list[str] | tuple[str, ...] = ()) -> list[str]:
    """Names of integer and floating-point columns in table order (booleans are not numeric)."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.NumericType) and f.name not in set(exclude)]


# ---------------------------------------------------------------- rounding

def round_half_even(c: str | Column, decimals: int) -> Column:
    """Round by scaling, rounding the scaled value to the nearest integer with ties to even, and
    scaling back, as NumPy does for doubles. Spark's ``round`` is half-up and ``bround`` works on
    the decimal expansion, which differ on values such as 0.545."""
    scale = float(10 ** decimals)
    return F.rint(col_of(c) * F.lit(scale)) / F.lit(scale)


# ---------------------------------------------------------------- dates

def parse_sale_date(c: str | Column) -> Column:
    """Date text written ``YYYY-MM-DD`` or ``YYYY/MM/DD``; any other text, or NULL, gives NULL. The parser
    alone would also take a sign before the year."""
    text = F.when(col_of(c).rlike("^[0-9]"), col_of(c))
    return F.coalesce(F.try_to_date(text, "yyyy-MM-dd"), F.try_to_date(text, "yyyy/MM/dd"))


def month_name(date: str | Column) -> Column:
    """Full English month name of a date ('January'..'December'); NULL stays NULL."""
    return F.date_format(col_of(date), "MMMM")


def quarter_label(date: str | Column) -> Column:
    return F.concat(F.lit("Q"), F.quarter(col_of(date)).cast("string"))


def quarter_flags(date: str | Column) -> dict[str, Column]:
    """Three never-null booleans for calendar quarters 1 to 3 plus the quarter label."""
    q = F.quarter(col_of(date))
    return {
        "q1_transaction": F.coalesce(q == 1, F.lit(False)),
        "q2_transaction": F.coalesce(q == 2, F.lit(False)),
        "q3_transaction": F.coalesce(q == 3, F.lit(False)),
        "transaction_quarter": quarter_label(date),
    }


def period_label(date: str | Column) -> Column:
    """``MM/yyyy`` text of a date."""
    return F.date_format(col_of(date), "MM/yyyy")


# ---------------------------------------------------------------- identifiers and codes

def plain_decimal_text(c: str | Column, scale: int = 6) -> Column:
    """A double as plain decimal text rounded to ``scale`` places: no exponent, trailing zeros and
    a trailing point removed. Goes through DECIMAL so ``6.0371234001E7`` reads ``60371234.001``.
    NULL and NaN give NULL."""
    c = nan_to_null(col_of(c).cast("double"))
    text = c.try_cast(T.DecimalType(38, scale)).cast("string")
    if scale > 0:
        text = F.regexp_replace(F.regexp_replace(text, r"0+$", ""), r"\.$", "")
    return text


def integer_text(c: str | Column) -> Column:
    """Integer identifier as base-10 text without sign padding or leading zeros."""
    return col_of(c).cast("long").cast("string")


def recode(c: str | Column, mapping: dict[float, str], scale: int = 10) -> Column:
    """Replace listed codes by labels; any other value passes through as plain decimal text."""
    c = col_of(c)
    out = None
    for code, label in mapping.items():
        out = F.when(c == F.lit(code), F.lit(label)) if out is None else out.when(c == F.lit(code), F.lit(label))
    rest = plain_decimal_text(c, scale)
    return rest if out is None else out.otherwise(rest)
