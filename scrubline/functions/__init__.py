"""Column expressions shared by the operators."""

from scrubline.functions.columns import (
    ROW_ORDER,
    data_columns,
    is_float_type,
    is_missing,
    missing_value_free,
    numeric_columns,
    string_columns,
    typed_fill_literal,
)
from scrubline.functions.rounding import round_half_even

__all__ = [
    "ROW_ORDER",
    "data_columns",
    "is_float_type",
    "is_missing",
    "missing_value_free",
    "numeric_columns",
    "round_half_even",
    "string_columns",
    "typed_fill_literal",
]
