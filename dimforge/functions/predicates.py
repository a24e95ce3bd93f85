"""Join and filter predicates."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_safe_match(pairs) -> Column:
    """AND of ``a <=> b`` over column pairs: NULL matches NULL.

    Catalyst turns null-safe equality into an equi-join key, so these lookups
    still run as hash or sort-merge joins.
    """
    return reduce(lambda acc, c: acc & c, [a.eqNullSafe(b) for a, b in pairs])


def require_any(columns) -> Column:
    """True when at least one of the columns is non-NULL."""
    return reduce(lambda acc, c: acc | c, [F.col(c).isNotNull() for c in columns])
