"""How reliably devices run on each firmware version."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.functions.payload import with_payload_fields
from fleetscope.functions.time import seconds_between
from fleetscope.operators.scan import prior_max
from fleetscope.operators.series import time_buckets
from fleetscope.plans.common import load


def plain_version(firmware) -> Column:
    """Lower case, without surrounding spaces and then one leading v."""
    return F.regexp_replace(F.trim(F.lower(firmware)), "^v", "")


def with_restarts(beats: DataFrame) -> DataFrame:
    """Add `restarted`: the device has been up for less time than has passed
    since its last heartbeat with an uptime."""
    up = F.when(F.col("uptime_s").isNotNull(), F.struct("ts", "heartbeat_id"))
    scanned = prior_max(beats, up, "_up", ["device_id"], [F.col("ts"), F.col("heartbeat_id")],
                        time_buckets())
    restarted = F.col("uptime_s") < seconds_between("_up.ts", "ts")
    return scanned.withColumn("restarted", F.coalesce(restarted, F.lit(False))).drop("_up")


def with_reported_firmware(beats: DataFrame, readings: DataFrame) -> DataFrame:
    """Add `reported`, the firmware in the device's latest reading that names
    one, at or before each heartbeat (null if there is none)."""
    # Readings that name none carry a null, which the scan skips; a filter on the
    # parsed field would parse every payload twice.
    named = with_payload_fields(readings.select("device_id", "ts", "reading_id", "payload"))
    report = F.when(F.col("fw").isNotNull(), F.struct("ts", "reading_id", "fw"))
    rows = named.select("device_id", "ts", report.alias("_report"), F.lit(0).alias("_side")).unionByName(
        beats.withColumn("_side", F.lit(1)), allowMissingColumns=True)
    scanned = prior_max(rows, F.col("_report"), "_latest", ["device_id"],
                        [F.col("ts"), F.col("_side")], time_buckets())
    return (scanned.filter("_side = 1").withColumn("reported", F.col("_latest.fw"))
            .select(*beats.columns, "reported"))


def reliability(heartbeats: DataFrame, readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Devices, heartbeats, faults and restarts per model and firmware version.

    Repeats of a heartbeat count once. A device that never reported a firmware
    counts for the registered one. What is unknown is null, a group of its own.
    """
    beats = (heartbeats.dropDuplicates(["heartbeat_id"])
             .select("device_id", "ts", "heartbeat_id", "uptime_s",
                     (F.lower(F.trim("state")) == "fault").alias("fault")))
    counts = {"n_heartbeats": F.count("*"), "n_faults": F.count_if("fault"),
              "n_restarts": F.count_if("restarted")}
    # Reduced to one row per device and version before models are looked up.
    by_device = (with_reported_firmware(with_restarts(beats), readings).groupBy("device_id", "reported")
                 .agg(*[n.alias(name) for name, n in counts.items()]))
    registered = devices.select("device_id", "model", "firmware")
    version = plain_version(F.coalesce("reported", "firmware"))
    totals = [F.sum(name).alias(name) for name in counts]
    return (by_device.join(registered, "device_id", "left").withColumn("firmware", version)
            .groupBy("model", "firmware", "device_id").agg(*totals)
            .groupBy("model", "firmware").agg(F.count("*").alias("n_devices"), *totals))


def firmware_reliability(spark: SparkSession, tables: str) -> DataFrame:
    """Restarts and faults of each firmware version within each device model, to
    decide which version to roll out."""
    return reliability(*[load(spark, tables, name) for name in ("heartbeats", "readings", "devices")])


FIRMWARE_RELIABILITY_SQL = """
WITH h AS (
  SELECT DISTINCT ON (heartbeat_id) * FROM heartbeats
), u AS (
  SELECT heartbeat_id, uptime_s < (epoch_us(ts) - lag(epoch_us(ts)) OVER (
           PARTITION BY device_id ORDER BY ts, heartbeat_id)) / 1e6 AS restarted
  FROM h WHERE uptime_s IS NOT NULL
), f AS (
  SELECT device_id, ts, arg_max(fw, (reading_id, fw)) AS fw FROM (
    SELECT device_id, ts, reading_id,
           CASE WHEN json_valid(payload) AND json_type(payload, '$.fw') = 'VARCHAR'
                THEN json_extract_string(payload, '$.fw') END AS fw FROM readings) p
  WHERE fw IS NOT NULL GROUP BY 1, 2
), a AS (
  SELECT h.*, f.fw FROM h ASOF LEFT JOIN f ON h.device_id = f.device_id AND h.ts >= f.ts
), v AS (
  SELECT a.*, d.model, coalesce(u.restarted, false) AS restarted,
         regexp_replace(trim(lower(coalesce(a.fw, d.firmware))), '^v', '') AS firmware
  FROM a LEFT JOIN devices d ON a.device_id = d.device_id LEFT JOIN u ON a.heartbeat_id = u.heartbeat_id
)
SELECT model, firmware, count(DISTINCT device_id) AS n_devices, count(*) AS n_heartbeats,
       count(*) FILTER (WHERE lower(trim(state)) = 'fault') AS n_faults,
       count(*) FILTER (WHERE restarted) AS n_restarts
FROM v GROUP BY 1, 2
"""
