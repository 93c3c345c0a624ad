"""Energy jobs over the power readings of all devices, direct and by gateway."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.functions.time import (
    MICROS_PER_HOUR, bucket_number, micros, utc_instant,
)
from fleetscope.operators.quality import accepted
from fleetscope.operators.scan import prior_max
from fleetscope.operators.series import time_buckets
from fleetscope.plans.common import load
from fleetscope.plans.health import CLOCK_SET_FROM
from fleetscope.plans.ingest import INGEST_GATEWAY_BATCHES_SQL
from fleetscope.plans.monitoring import all_readings, split_by_day

# Power between two readings further apart than this is unknown.
MAX_STEP_US = 3 * MICROS_PER_HOUR
# History and day of the load forecast.
HISTORY_FROM, FORECAST_DAY = "2026-03-02 00:00:00", "2026-03-15 00:00:00"
# Each day further back weighs this much less in the forecast.
DAILY_WEIGHT = 0.9


def power_readings(spark: SparkSession, tables: str) -> DataFrame:
    """device_id, ts and value (watts) of all accepted power readings."""
    power = all_readings(spark, tables).filter("metric = 'power' and device_id is not null")
    return accepted(power, load(spark, tables, "metric_limits")).select("device_id", "ts", "value")


def energy_by_day(power: DataFrame) -> DataFrame:
    """Energy (kWh) and counted hours per device and UTC day.

    Power runs in a straight line between a device's readings; the highest
    counts where one instant has several. Longer silences are not counted.
    """
    instants = (power.filter(F.col("ts") >= utc_instant(CLOCK_SET_FROM))
                .groupBy("device_id", "ts").agg(F.max("value").alias("value")))
    steps = prior_max(instants, F.struct("ts", "value"), "_prev", ["device_id"], [F.col("ts")],
                      time_buckets())
    spans = (steps.filter("_prev is not null")
             .select("device_id", micros("_prev.ts").alias("from_us"), micros("ts").alias("to_us"),
                     F.col("_prev.value").alias("watts"), "value")
             .filter(F.col("to_us") - F.col("from_us") <= MAX_STEP_US)
             .withColumn("start_us", F.col("from_us"))
             .withColumn("slope", (F.col("value") - F.col("watts"))
                         / (F.col("to_us") - F.col("from_us"))))
    hours = (F.col("to_us") - F.col("from_us")) / MICROS_PER_HOUR
    middle = (F.col("to_us") + F.col("from_us")) / 2 - F.col("start_us")
    return split_by_day(spans).groupBy("device_id", "day").agg(
        F.sum((F.col("watts") + F.col("slope") * middle) * hours / 1000).alias("energy_kwh"),
        F.sum(hours).alias("device_hours"))


def site_energy_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Energy used per site and UTC day, with the device hours it rests on."""
    sites = load(spark, tables, "devices").filter("site_id is not null").select(
        "device_id", "site_id")
    return (energy_by_day(power_readings(spark, tables)).join(sites, "device_id")
            .groupBy("site_id", "day")
            .agg(F.sum("energy_kwh").alias("energy_kwh"), F.sum("device_hours").alias("device_hours")))


SITE_ENERGY_DAILY_SQL = f"""
WITH g AS ({INGEST_GATEWAY_BATCHES_SQL}),
a AS (
  SELECT device_id, metric, ts, value FROM readings
  UNION ALL SELECT device_id, metric, ts, value FROM g
), i AS (
  SELECT device_id, epoch_us(ts) AS t, max(value) AS w
  FROM a JOIN metric_limits l USING (metric)
  WHERE metric = 'power' AND isfinite(value) AND value >= coalesce(min_value, value)
    AND value <= coalesce(max_value, value) AND ts >= TIMESTAMPTZ '2000-01-01 00:00:00+00'
  GROUP BY device_id, ts
), s AS (
  SELECT device_id, lag(t) OVER o AS t0, t AS t1, lag(w) OVER o AS w0, w AS w1
  FROM i WINDOW o AS (PARTITION BY device_id ORDER BY t)
), k AS (
  SELECT *, (t1 // 86400000000) * 86400000000 AS midnight FROM s WHERE t1 - t0 <= 10800000000
), p AS (
  SELECT *, greatest(t0, midnight) AS a, t1 AS b FROM k
  UNION ALL SELECT *, t0, midnight FROM k WHERE t0 < midnight
)
SELECT site_id, DATE '1970-01-01' + CAST(a // 86400000000 AS INTEGER) AS day,
       sum((w0 + (w1 - w0) * ((a + b) / 2 - t0) / (t1 - t0)) * (b - a) / 3.6e12) AS energy_kwh,
       sum((b - a) / 3.6e9) AS device_hours
FROM p JOIN devices USING (device_id) WHERE site_id IS NOT NULL AND b > a GROUP BY 1, 2
"""


def forecast_hours(power: DataFrame, history_from: str, day: str) -> DataFrame:
    """Mean power expected of each device in every hour of the UTC day `day`.

    The forecast is the mean of the same hour on earlier days, recent days
    weighing more. Hours that a device never reported get its mean over all hours.
    """
    history = (power.filter((F.col("ts") >= utc_instant(history_from))
                            & (F.col("ts") < utc_instant(day))).distinct())
    hours = (history.groupBy("device_id", bucket_number("ts", MICROS_PER_HOUR).alias("hour"))
             .agg(F.avg("value").alias("watts")))
    start = micros(utc_instant(day))
    age = F.ceil((start / MICROS_PER_HOUR - F.col("hour")) / 24)
    weighed = hours.select("device_id", F.pmod("hour", F.lit(24)).alias("of_day"), "watts",
                           F.pow(F.lit(DAILY_WEIGHT), age).alias("weight"))
    by_hour = weighed.groupBy("device_id", "of_day").agg(
        F.sum(F.col("watts") * F.col("weight")).alias("sum"), F.sum("weight").alias("weight"))
    wanted = by_hour.groupBy("device_id").agg(
        (F.sum("sum") / F.sum("weight")).alias("usual"),
        F.map_from_entries(F.collect_list(F.struct("of_day", F.col("sum") / F.col("weight"))))
        .alias("known"))
    return (wanted.select("device_id", "usual", "known",
                          F.explode(F.sequence(F.lit(0), F.lit(23))).alias("h"))
            .select("device_id", F.timestamp_micros(
                        start + F.col("h").cast("long") * MICROS_PER_HOUR).alias("hour_start"),
                    F.coalesce(F.try_element_at("known", F.col("h").cast("long")), "usual")
                    .alias("forecast_w")))


def forecast_power_load(spark: SparkSession, tables: str) -> DataFrame:
    """Each device's mean power for every hour of the next day."""
    return forecast_hours(power_readings(spark, tables), HISTORY_FROM, FORECAST_DAY)
