"""As-of alignment: the latest right row at or before each left row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.time import micros
from fleetscope.operators.scan import prior_max
from fleetscope.operators.series import time_buckets


def align_latest(left: DataFrame, right: DataFrame, keys, right_order,
                 right_fields, tolerance_us: int, out: str = "_match") -> DataFrame:
    """Attach to each left row the right row of the same keys with the
    greatest (ts, *right_order) such that ts - tolerance <= right ts <= ts.

    Left and right rows are merged into one time order (right rows first at
    equal ts, so a simultaneous right row matches) and the latest right row
    is carried forward by the bucketed prefix scan. No pairs are formed, so
    a dense right side costs no more than its own rows. The match is a
    struct column `out` with fields ts, *right_order, *right_fields, or null.
    """
    packed = F.struct(F.col("ts"), *[F.col(c) for c in right_order],
                      *[F.col(c) for c in right_fields])
    rights = right.select(*keys, "ts", F.lit(0).alias("_side"), packed.alias("_pack"))
    lefts = left.select("*", F.lit(1).alias("_side"))
    lefts = lefts.withColumn("_pack", F.lit(None).cast(rights.schema["_pack"].dataType))
    merged = lefts.unionByName(rights, allowMissingColumns=True)
    scanned = prior_max(merged, F.col("_pack"), "_carried", keys,
                        [F.col("ts"), F.col("_side")], time_buckets())
    fresh = micros("_carried.ts") >= micros("ts") - tolerance_us
    return (scanned.filter(F.col("_side") == 1)
            .withColumn(out, F.when(fresh, F.col("_carried")))
            .drop("_side", "_pack", "_carried"))
