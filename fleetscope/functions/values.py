"""Predicates on measured values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_usable(value="value") -> Column:
    """True for a non-null, finite value (not NaN, not +/-infinity)."""
    v = F.col(value) if isinstance(value, str) else value
    return (v.isNotNull() & ~F.isnan(v)
            & (v != F.lit(float("inf"))) & (v != F.lit(float("-inf"))))
