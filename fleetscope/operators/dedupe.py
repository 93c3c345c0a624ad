"""Keep one reading per series and timestamp."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SERIES_INSTANT = ("device_id", "metric", "ts")


def deduplicate(readings: DataFrame, keys=SERIES_INSTANT,
                order=("reading_id", "received_at")) -> DataFrame:
    """One row per `keys`: the lowest reading_id, then the earliest received_at.

    Rows that tie on both are ordered by payload and then value (nulls last),
    so a rerun always keeps the same row. Written as rank-1-per-group; Spark
    plans it with a partial group limit before the shuffle, so map tasks
    already drop most redeliveries. The chosen row is returned unchanged.
    """
    tie_break = [F.col(c).asc_nulls_last() for c in ("payload", "value")
                 if c in readings.columns and c not in order]
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc() for c in order], *tie_break)
    return (readings.withColumn("_rank", F.row_number().over(w))
            .filter(F.col("_rank") == 1).drop("_rank"))
