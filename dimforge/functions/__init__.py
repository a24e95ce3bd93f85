"""Column functions used by the staging and lookup steps."""

from dimforge.functions.cleaning import (
    blank_to_null,
    cast_date,
    cast_decimal,
    cast_int,
    clean_text,
    round_money,
    staged_column,
    trim_spaces,
    try_staged_column,
)
from dimforge.functions.predicates import null_safe_match, require_any

__all__ = [
    "blank_to_null",
    "cast_date",
    "cast_decimal",
    "cast_int",
    "clean_text",
    "null_safe_match",
    "require_any",
    "round_money",
    "staged_column",
    "trim_spaces",
    "try_staged_column",
]
