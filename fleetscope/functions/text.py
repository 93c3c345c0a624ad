"""Normalisation of free-text identifiers reported by devices and registries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def version_text(col) -> Column:
    """A firmware version in comparable form: spaces trimmed and one leading
    `v` or `V` removed, so " v2.4.1 " and "2.4.1" agree. Empty text is null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nullif(F.regexp_replace(F.trim(c), "^[vV]", ""), F.lit(""))


def zone_or_utc(tz) -> Column:
    """The trimmed time-zone name if Spark knows it, else "UTC".

    The check builds one instant in the zone with `try_make_timestamp`, which
    is null for an unknown or malformed name, so a bad entry falls back to UTC
    instead of failing the conversion of every row that uses it.
    """
    name = F.trim(F.col(tz) if isinstance(tz, str) else tz)
    known = F.try_make_timestamp(F.lit(2000), F.lit(1), F.lit(1), F.lit(0), F.lit(0),
                                 F.lit(0), name).isNotNull()
    return F.when(known, name).otherwise(F.lit("UTC"))
