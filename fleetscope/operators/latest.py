"""Latest row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest(df: DataFrame, keys, order, fields) -> DataFrame:
    """For each key, `fields` of the row with the greatest `order` tuple.

    Expressed as max over a struct whose leading fields are the ordering, so
    the aggregation is partial: each map task keeps one candidate per key
    before the shuffle, which bounds the work of a very busy key.
    """
    packed = F.struct(*[F.col(c) for c in order],
                      *[F.col(c).alias(f"_f_{c}") for c in fields if c not in order])
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*keys, *[
        F.col(f"_best.{c}").alias(c) if c in order else F.col(f"_best._f_{c}").alias(c)
        for c in fields])
