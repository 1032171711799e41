"""Column expressions shared by the operators."""

from .columns import (clean_double, integer_text, month_name, nan_to_null,
                      non_null_count, numeric_columns, parse_sale_date, period_label, plain_decimal_text,
                      quarter_flags, quarter_label, recode, round_half_even)
from .hashing import seeded_hash, seeded_uniform

__all__ = ["clean_double", "integer_text", "month_name", "nan_to_null",
           "non_null_count", "numeric_columns", "parse_sale_date", "period_label", "plain_decimal_text",
           "quarter_flags", "quarter_label", "recode", "round_half_even", "seeded_hash", "seeded_uniform"]
