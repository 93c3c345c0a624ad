"""Quantiles and device counts that roll up from stored daily summaries.

A day's readings of a metric are kept as two small sketches: one of the values
and one of the devices. Sketches merge, so a week, or any other set of days,
is answered from a few rows per metric without reading a reading again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetscope.functions.time import utc_day
from fleetscope.operators.quality import accepted
from fleetscope.plans.common import load
from fleetscope.session import job_folder
from fleetscope.sources.store import read_partitioned, write_partitioned

# Sketch sizes: ranks are off by about 0.2 % and device counts by about 0.8 %.
VALUE_SKETCH_K = 1600
DEVICE_SKETCH_BITS = 14
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

SKETCHES = T.StructType([
    T.StructField("metric", T.StringType()),
    T.StructField("n_readings", T.LongType()),
    T.StructField("devices", T.BinaryType()),
    T.StructField("readings", T.BinaryType()),
])


def store_daily_sketches(readings: DataFrame, path: str) -> None:
    """Store one summary per UTC day and metric; the days of `readings` are
    replaced, others stay as they are."""
    daily = readings.groupBy("metric", utc_day("ts").alias("day")).agg(
        F.count("*").alias("n_readings"),
        F.hll_sketch_agg("device_id", DEVICE_SKETCH_BITS).alias("devices"),
        F.kll_sketch_agg_double("value", VALUE_SKETCH_K).alias("readings"))
    write_partitioned(daily.select(*SKETCHES.fieldNames(), "day"), path)


def rolled_up(daily: DataFrame, period: str, start: Column) -> DataFrame:
    """Merge stored summaries into one row per metric and `start`."""
    merged = daily.groupBy(start.alias("start"), "metric").agg(
        F.sum("n_readings").alias("n_readings"), F.hll_union_agg("devices").alias("devices"),
        F.kll_merge_agg_double("readings", VALUE_SKETCH_K).alias("readings"))
    return merged.select(
        F.lit(period).alias("period"), "start", "metric", "n_readings",
        F.hll_sketch_estimate("devices").alias("n_devices"),
        *[F.kll_sketch_get_quantile_double("readings", F.lit(q)).alias(name)
          for name, q in QUANTILES.items()])


def metric_quantiles(spark: SparkSession, tables: str, path: str | None = None) -> DataFrame:
    """Quantiles and number of devices per metric, by day and by week."""
    target = path or f"{job_folder(spark, 'metric_quantiles', tables)}/daily"
    store_daily_sketches(accepted(load(spark, tables, "readings"), load(spark, tables, "metric_limits")),
                         target)
    daily = read_partitioned(spark, target, SKETCHES)
    return rolled_up(daily, "day", F.col("day")).unionByName(
        rolled_up(daily, "week", F.trunc("day", "week")))
