"""Daily and windowed summaries of readings.

Every summary is a groupBy with partial aggregation before its shuffle;
dimension tables are small and joined after the facts are reduced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.functions.text import zone_or_utc
from fleetscope.functions.time import MICROS_PER_HOUR, utc_day
from fleetscope.functions.values import is_usable
from fleetscope.operators.dedupe import deduplicate
from fleetscope.operators.downsample import downsample, downsample_sliding
from fleetscope.operators.quality import accepted, with_reject_reason
from fleetscope.plans.common import load


def metric_day_stats(readings: DataFrame) -> DataFrame:
    """Count, min, max and total of usable values per UTC day and metric."""
    return (readings.filter(is_usable("value"))
            .groupBy(utc_day("ts").alias("day"), "metric")
            .agg(F.count("value").alias("n_readings"),
                 F.min("value").alias("min_value"),
                 F.max("value").alias("max_value"),
                 F.sum("value").alias("total")))


def daily_metric_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per UTC day and metric (as stored): count, min, max, total of raw readings.

    Every delivered row counts, redeliveries included; null and non-finite
    values are left out.
    """
    return metric_day_stats(load(spark, tables, "readings"))


DAILY_METRIC_SUMMARY_SQL = """
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, metric,
       count(*) AS n_readings, min(value) AS min_value, max(value) AS max_value,
       sum(value) AS total
FROM readings
WHERE value IS NOT NULL AND isfinite(value)
GROUP BY 1, 2
"""


def clean_readings(readings: DataFrame, limits: DataFrame) -> DataFrame:
    """Accepted readings, one per (device_id, metric, ts), without payload."""
    narrow = readings.select("reading_id", "device_id", "metric", "ts", "value", "received_at")
    return deduplicate(accepted(narrow, limits))


def clean_day_stats(kept: DataFrame) -> DataFrame:
    """Per UTC day and metric: readings, distinct devices, min, max and total."""
    # Reduce to one row per device first: exact distinct devices without a
    # second pass over the readings, and a smaller final shuffle.
    per_device = (kept.groupBy(utc_day("ts").alias("day"), "metric", "device_id")
                  .agg(F.count("value").alias("n"), F.min("value").alias("lo"),
                       F.max("value").alias("hi"), F.sum("value").alias("s")))
    return (per_device.groupBy("day", "metric")
            .agg(F.sum("n").alias("n_readings"), F.count("device_id").alias("n_devices"),
                 F.min("lo").alias("min_value"), F.max("hi").alias("max_value"),
                 F.sum("s").alias("total")))


def clean_daily_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per UTC day and metric over validated, deduplicated readings:
    readings, distinct devices, min, max and total."""
    return clean_day_stats(clean_readings(load(spark, tables, "readings"),
                                          load(spark, tables, "metric_limits")))


_ACCEPTED_SQL = """
  SELECT r.* FROM readings r JOIN metric_limits l ON r.metric = l.metric
  WHERE r.value IS NOT NULL AND isfinite(r.value)
    AND (l.min_value IS NULL OR r.value >= l.min_value)
    AND (l.max_value IS NULL OR r.value <= l.max_value)
"""

_KEPT_SQL = f"""
  SELECT * FROM ({_ACCEPTED_SQL}) a
  QUALIFY row_number() OVER (PARTITION BY device_id, metric, ts
                             ORDER BY reading_id, received_at, value NULLS LAST) = 1
"""

CLEAN_DAILY_SUMMARY_SQL = f"""
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, metric,
       count(*) AS n_readings, count(DISTINCT device_id) AS n_devices,
       min(value) AS min_value, max(value) AS max_value, sum(value) AS total
FROM ({_KEPT_SQL}) k
GROUP BY 1, 2
"""


def reject_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per UTC day, metric and reject reason: rejected rows and distinct devices."""
    r = with_reject_reason(load(spark, tables, "readings"),
                           load(spark, tables, "metric_limits"))
    per_device = (r.filter(F.col("reject_reason").isNotNull())
                  .groupBy(utc_day("ts").alias("day"), "metric", "reject_reason", "device_id")
                  .agg(F.count(F.lit(1)).alias("n")))
    return (per_device.groupBy("day", "metric", "reject_reason")
            .agg(F.sum("n").alias("n_rows"), F.count("device_id").alias("n_devices")))


_REASON_SQL = """
  CASE WHEN r.value IS NULL THEN 'null_value'
       WHEN NOT isfinite(r.value) THEN 'not_finite'
       WHEN l.metric IS NULL THEN 'unknown_metric'
       WHEN l.min_value IS NOT NULL AND r.value < l.min_value THEN 'below_min'
       WHEN l.max_value IS NOT NULL AND r.value > l.max_value THEN 'above_max'
  END
"""

REJECT_SUMMARY_SQL = f"""
SELECT day, metric, reject_reason, count(*) AS n_rows,
       count(DISTINCT device_id) AS n_devices
FROM (
  SELECT CAST(timezone('UTC', r.ts) AS DATE) AS day, r.metric, r.device_id,
         {_REASON_SQL} AS reject_reason
  FROM readings r LEFT JOIN metric_limits l ON r.metric = l.metric
) x
WHERE reject_reason IS NOT NULL
GROUP BY 1, 2, 3
"""


def downsample_device_hourly(spark: SparkSession, tables: str) -> DataFrame:
    """Hourly count, min, max, total per device and metric over raw readings."""
    return downsample(load(spark, tables, "readings"), ["device_id", "metric"],
                      MICROS_PER_HOUR)


DOWNSAMPLE_DEVICE_HOURLY_SQL = """
SELECT device_id, metric, time_bucket(INTERVAL 1 HOUR, timezone('UTC', ts)) AS window_start,
       time_bucket(INTERVAL 1 HOUR, timezone('UTC', ts)) + INTERVAL 1 HOUR AS window_end,
       count(*) AS n_readings, min(value) AS min_value, max(value) AS max_value,
       sum(value) AS total
FROM readings
WHERE value IS NOT NULL AND isfinite(value)
GROUP BY 1, 2, 3, 4
"""


def downsample_sliding_metric(spark: SparkSession, tables: str) -> DataFrame:
    """Six-hour windows sliding by one hour: count, min, max, total per metric."""
    return downsample_sliding(load(spark, tables, "readings"), ["metric"],
                              6 * MICROS_PER_HOUR, MICROS_PER_HOUR)


DOWNSAMPLE_SLIDING_METRIC_SQL = """
WITH usable AS (
  SELECT metric, value, time_bucket(INTERVAL 1 HOUR, timezone('UTC', ts)) AS h
  FROM readings WHERE value IS NOT NULL AND isfinite(value)
)
SELECT metric, h - INTERVAL (k) HOUR AS window_start,
       h - INTERVAL (k) HOUR + INTERVAL 6 HOUR AS window_end,
       count(*) AS n_readings, min(value) AS min_value, max(value) AS max_value,
       sum(value) AS total
FROM usable, range(6) t(k)
GROUP BY 1, 2, 3
"""


def site_daily_averages(spark: SparkSession, tables: str) -> DataFrame:
    """Per site, metric and UTC day over validated, deduplicated readings:
    readings, distinct devices, mean, min and max; the site name as stored."""
    kept = clean_readings(load(spark, tables, "readings"),
                          load(spark, tables, "metric_limits"))
    per_device = (kept.groupBy("device_id", "metric", utc_day("ts").alias("day"))
                  .agg(F.count("value").alias("n"), F.sum("value").alias("s"),
                       F.min("value").alias("lo"), F.max("value").alias("hi")))
    devices = load(spark, tables, "devices").select("device_id", "site_id")
    sites = load(spark, tables, "sites").select("site_id", "site_name")
    placed = (per_device.join(devices, "device_id", "inner")
              .filter(F.col("site_id").isNotNull()))
    per_site = (placed.groupBy("site_id", "metric", "day")
                .agg(F.sum("n").alias("n_readings"), F.count("device_id").alias("n_devices"),
                     (F.sum("s") / F.sum("n")).alias("mean_value"),
                     F.min("lo").alias("min_value"), F.max("hi").alias("max_value")))
    return (per_site.join(sites, "site_id", "left")
            .select("site_id", "site_name", "metric", "day", "n_readings", "n_devices",
                    "mean_value", "min_value", "max_value"))


SITE_DAILY_AVERAGES_SQL = f"""
SELECT d.site_id, s.site_name, k.metric, CAST(timezone('UTC', k.ts) AS DATE) AS day,
       count(*) AS n_readings, count(DISTINCT k.device_id) AS n_devices,
       avg(k.value) AS mean_value, min(k.value) AS min_value, max(k.value) AS max_value
FROM ({_KEPT_SQL}) k
JOIN devices d ON k.device_id = d.device_id
LEFT JOIN sites s ON d.site_id = s.site_id
WHERE d.site_id IS NOT NULL
GROUP BY 1, 2, 3, 4
"""


def fleet_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Reading and device counts at each level of region > area > site > device.

    Readings are reduced to one count per device before any join, so the
    joins and the rollup work on fleet-sized data, not reading-sized data.
    """
    per_device = (load(spark, tables, "readings").groupBy("device_id")
                  .agg(F.count(F.lit(1)).alias("n")))
    devices = load(spark, tables, "devices").select("device_id", "site_id")
    sites = load(spark, tables, "sites").select(
        F.col("site_id").alias("_site_id"), "area", "region")
    placed = (per_device.join(devices, "device_id", "left")
              .join(sites, F.col("site_id") == F.col("_site_id"), "left")
              # A site missing from `sites` leaves the device unplaced.
              .withColumn("site_id", F.when(F.col("_site_id").isNotNull(), F.col("site_id")))
              .drop("_site_id"))
    rolled = (placed.rollup("region", "area", "site_id", "device_id")
              .agg(F.sum("n").alias("n_readings"), F.count(F.lit(1)).alias("n_devices"),
                   F.grouping_id().alias("_gid")))
    level = (F.when(F.col("_gid") == 0, "device").when(F.col("_gid") == 1, "site")
             .when(F.col("_gid") == 3, "area").when(F.col("_gid") == 7, "region")
             .otherwise("all"))
    return rolled.select(level.alias("level"), "region", "area", "site_id", "device_id",
                         "n_readings", "n_devices")


FLEET_ROLLUP_SQL = """
WITH placed AS (
  SELECT r.device_id, s.site_id, s.area, s.region
  FROM readings r
  LEFT JOIN devices d ON r.device_id = d.device_id
  LEFT JOIN sites s ON d.site_id = s.site_id
)
SELECT CASE grouping(region, area, site_id, device_id)
         WHEN 0 THEN 'device' WHEN 1 THEN 'site' WHEN 3 THEN 'area'
         WHEN 7 THEN 'region' ELSE 'all' END AS level,
       region, area, site_id, device_id,
       count(*) AS n_readings, count(DISTINCT device_id) AS n_devices
FROM placed
GROUP BY ROLLUP (region, area, site_id, device_id)
"""


def site_zones(devices: DataFrame, sites: DataFrame) -> DataFrame:
    """device_id -> site_id, site_name and the site's time zone (UTC when the
    site has none, an unknown one, or is missing from `sites`)."""
    placed = devices.select("device_id", "site_id").filter(F.col("site_id").isNotNull())
    zones = sites.select(F.col("site_id").alias("_site_id"), "site_name",
                         zone_or_utc("tz").alias("tz"))
    return (placed.join(zones, F.col("site_id") == F.col("_site_id"), "left")
            .select("device_id", "site_id", "site_name",
                    F.coalesce("tz", F.lit("UTC")).alias("tz")))


def site_local_daily_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per site, metric and local calendar day at the site: readings, distinct
    devices, mean, min and max of validated, deduplicated readings.

    The day is taken in the site's own time zone, so a day's figures match
    the site's working day instead of the UTC day. Each reading needs its
    device's zone before it can be given a day, so the readings are joined
    with the per-device zone table first (broadcast by the planner when it
    is small, a shuffle join with skew splitting when it is not) and then
    reduced per device before the per-site aggregation.
    """
    kept = clean_readings(load(spark, tables, "readings"),
                          load(spark, tables, "metric_limits"))
    zones = site_zones(load(spark, tables, "devices"), load(spark, tables, "sites"))
    placed = kept.select("device_id", "metric", "ts", "value").join(zones, "device_id", "inner")
    local_day = utc_day(F.from_utc_timestamp(F.col("ts"), F.col("tz")))
    per_device = (placed.groupBy("site_id", "site_name", "tz", "metric",
                                 local_day.alias("day"), "device_id")
                  .agg(F.count("value").alias("n"), F.sum("value").alias("s"),
                       F.min("value").alias("lo"), F.max("value").alias("hi")))
    return (per_device.groupBy("site_id", "site_name", "tz", "metric", "day")
            .agg(F.sum("n").alias("n_readings"), F.count("device_id").alias("n_devices"),
                 (F.sum("s") / F.sum("n")).alias("mean_value"),
                 F.min("lo").alias("min_value"), F.max("hi").alias("max_value")))


SITE_LOCAL_DAILY_SUMMARY_SQL = f"""
WITH z AS (
  SELECT d.device_id, d.site_id, s.site_name,
         coalesce(nullif(trim(s.tz, ' '), ''), 'UTC') AS tz
  FROM devices d LEFT JOIN sites s ON d.site_id = s.site_id
  WHERE d.site_id IS NOT NULL
)
SELECT z.site_id, z.site_name, z.tz, k.metric, CAST(timezone(z.tz, k.ts) AS DATE) AS day,
       count(*) AS n_readings, count(DISTINCT k.device_id) AS n_devices,
       avg(k.value) AS mean_value, min(k.value) AS min_value, max(k.value) AS max_value
FROM ({_KEPT_SQL}) k
JOIN z ON k.device_id = z.device_id
GROUP BY 1, 2, 3, 4, 5
"""
