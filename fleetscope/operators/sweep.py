"""How many spans are open at a time, over any number of spans."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.time import MICROS_PER_MINUTE, micros_bucket


def open_spans(spans: DataFrame, keys) -> DataFrame:
    """`keys`, from_us, to_us and n_open: the times at which n_open > 0 spans of
    a key are open.

    `spans` has `keys`, from_us and to_us; a span is open from its first
    instant up to, not including, its last. Every end changes the number, and a
    running sum gives it. The sum is taken per minute first, then inside each
    minute, so a key with very many spans is dealt out by minutes.
    """
    keys = list(keys)
    minute = micros_bucket(F.col("us"), MICROS_PER_MINUTE)
    ends = F.explode(F.array(F.struct(F.col("from_us").alias("us"), F.lit(1).alias("change")),
                             F.struct(F.col("to_us").alias("us"), F.lit(-1).alias("change"))))
    at = spans.filter("to_us > from_us").select(*keys, ends.alias("e")).select(*keys, "e.*")
    # Each minute with changes also gets its start, where the one before ends.
    both = F.explode(F.array(F.struct("us", "change"), F.struct(
        (minute * MICROS_PER_MINUTE).alias("us"), F.lit(0).alias("change"))))
    changes = (at.select(*keys, both.alias("e")).groupBy(*keys, F.col("e.us").alias("us"))
               .agg(F.sum("e.change").alias("change")).withColumn("_minute", minute))
    of_key = Window.partitionBy(*keys).orderBy("_minute")
    minutes = changes.groupBy(*keys, "_minute").agg(F.sum("change").alias("_sum")).select(
        *keys, "_minute", (F.sum("_sum").over(of_key) - F.col("_sum")).alias("_before"),
        (F.lead("_minute").over(of_key) * MICROS_PER_MINUTE).alias("_next"))
    within = Window.partitionBy(*keys, "_minute").orderBy("us")
    return (changes.join(minutes, [*keys, "_minute"])
            .select(*keys, F.col("us").alias("from_us"),
                    F.coalesce(F.lead("us").over(within), "_next").alias("to_us"),
                    (F.col("_before") + F.sum("change").over(within)).alias("n_open"))
            .filter("n_open > 0"))
