"""Column-level helpers shared by the operators."""

from changeflow.functions.dates import trailing_days_cutoff
from changeflow.functions.ordering import (
    comparable,
    greatest_first,
    tie_break_columns,
)
from changeflow.functions.values import typed_literal, value_as_string

__all__ = [
    "comparable",
    "greatest_first",
    "tie_break_columns",
    "trailing_days_cutoff",
    "typed_literal",
    "value_as_string",
]
