"""Cleaning and typing of raw export text, as built-in Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dimforge.model import DATE_FIELDS, DATE_PATTERN, DECIMAL_FIELDS, INT_FIELDS


def trim_spaces(c: Column) -> Column:
    """Strip leading and trailing U+0020 spaces only; tabs and no-break spaces stay."""
    return F.trim(c)


def blank_to_null(c: Column) -> Column:
    """Empty text becomes NULL."""
    return F.nullif(c, F.lit(""))


def clean_text(c: Column) -> Column:
    """Trim outer spaces, then turn empty text into NULL."""
    return blank_to_null(trim_spaces(c))


def cast_int(c: Column) -> Column:
    """Text to a 32-bit integer; under ANSI mode bad text fails the job."""
    return c.cast("int")


def cast_decimal(c: Column, precision: int, scale: int) -> Column:
    """Text to an exact decimal, halves rounded away from zero; overflow fails."""
    return c.cast(f"decimal({precision},{scale})")


def cast_date(c: Column) -> Column:
    """Month/day/year text, padded or not, to a date; impossible dates fail."""
    return F.to_date(c, DATE_PATTERN)


def round_money(c: Column, scale: int = 2) -> Column:
    return F.round(c, scale)


def staged_column(name: str, source: Column | None = None) -> Column:
    """The staged value of one export field: cleaned and, for 15 fields, typed."""
    c = clean_text(F.col(name) if source is None else source)
    if name in INT_FIELDS:
        c = cast_int(c)
    elif name in DECIMAL_FIELDS:
        c = cast_decimal(c, *DECIMAL_FIELDS[name])
    elif name in DATE_FIELDS:
        c = cast_date(c)
    return c.alias(name)


def try_staged_column(name: str) -> Column:
    """Like :func:`staged_column` but NULL where the typing would fail."""
    c = clean_text(F.col(name))
    if name in INT_FIELDS:
        c = c.try_cast("int")
    elif name in DECIMAL_FIELDS:
        p, s = DECIMAL_FIELDS[name]
        c = c.try_cast(f"decimal({p},{s})")
    elif name in DATE_FIELDS:
        c = F.try_to_date(c, DATE_PATTERN)
    return c.alias(name)
