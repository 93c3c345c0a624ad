"""Streaming jobs over readings: clean-and-store, hourly downsampling and
offline alerts. Each resumes from its checkpoint after a stop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetscope.functions.time import MICROS_PER_HOUR, micros
from fleetscope.functions.values import is_usable
from fleetscope.operators.downsample import downsample
from fleetscope.operators.joins import join_dimension
from fleetscope.operators.quality import with_reject_reason
from fleetscope.operators.scan import prior_max
from fleetscope.plans.common import load
from fleetscope.session import job_folder, list_dir_names
from fleetscope.sources.schemas import READINGS
from fleetscope.sources.store import read_partitioned, with_day, write_partitioned
from fleetscope.sources.tables import table_path
from fleetscope.streaming.core import (
    ARRIVAL_ORDER, LATENESS_US, REACH, arrival_buckets, load_reach, load_seen, load_state,
    reach_after, readings_stream, refuse_unordered, run_available, save_seen, save_state,
    with_redelivery, with_watermark,
)

BATCH = T.StructField("batch_id", T.LongType())
DAY = T.StructField("day", T.DateType())


def _folders(spark: SparkSession, job: str, key: str, folder: str | None):
    base = folder or job_folder(spark, job, key)
    return base, f"{base}/checkpoint"


def _on_time_first_arrivals(spark, batch, checkpoint, batch_id):
    """The batch with its late and redelivered rows flagged, and the arrival
    state to save once its results are written."""
    before = load_reach(spark, checkpoint, batch_id)
    seen = load_seen(spark, checkpoint, batch, batch_id)
    refuse_unordered(batch, seen, before)
    flagged = with_redelivery(with_watermark(batch, before["max_ts_us"]), seen)
    return flagged, seen, reach_after(batch, before)


# ------------------------------------------------------------ clean-and-store
def ingest_stream_handler(spark: SparkSession, limits: DataFrame, out: str,
                          checkpoint: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        flagged, seen, reach = _on_time_first_arrivals(spark, batch, checkpoint, batch_id)
        kept = flagged.filter(~F.col("late") & ~F.col("redelivered")).select(*READINGS.fieldNames())
        checked = with_reject_reason(kept, limits).persist()
        tag = F.lit(batch_id).cast("long").alias("batch_id")
        write_partitioned(with_day(checked.filter(F.col("reject_reason").isNull())
                                   .select(*READINGS.fieldNames(), tag)),
                          f"{out}/stored", ("day", "batch_id"))
        write_partitioned(with_day(checked.filter(F.col("reject_reason").isNotNull())
                                   .select(*READINGS.fieldNames(), "reject_reason", tag)),
                          f"{out}/quarantine", ("day", "batch_id"))
        save_seen(batch, seen, checkpoint, batch_id)
        save_state(reach, checkpoint, "reach", batch_id)
        checked.unpersist()
        batch.unpersist()
    return handle


def _read_sink(spark: SparkSession, path: str, schema: T.StructType, partitions) -> DataFrame:
    if not list_dir_names(spark, path):
        full = T.StructType(list(schema.fields) + list(partitions))
        return spark.createDataFrame([], full)
    return read_partitioned(spark, path, schema, partitions)


def read_stored(spark: SparkSession, out: str) -> DataFrame:
    stored = _read_sink(spark, f"{out}/stored", READINGS, (DAY, BATCH))
    return stored.select(*READINGS.fieldNames(), "day")


def stream_ingest_readings(spark: SparkSession, tables: str, folder: str | None = None,
                           source: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming clean-and-store of readings; returns the stored table.

    Late and redelivered rows are dropped, invalid rows are quarantined with
    a reason, the rest are appended partitioned by UTC day.
    """
    base, checkpoint = _folders(spark, "stream_ingest_readings", tables, folder)
    limits = load(spark, tables, "metric_limits")
    stream = readings_stream(spark, source or table_path(tables, "readings"),
                             max_files_per_trigger)
    run_available(stream, checkpoint, ingest_stream_handler(spark, limits, base, checkpoint))
    return read_stored(spark, base)


# ------------------------------------------------------------ downsampling
PARTIALS = T.StructType([
    T.StructField("device_id", T.LongType()), T.StructField("metric", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("n_readings", T.LongType()), T.StructField("min_value", T.DoubleType()),
    T.StructField("max_value", T.DoubleType()), T.StructField("total", T.DoubleType()),
])


def downsample_stream_handler(spark: SparkSession, out: str, checkpoint: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        flagged, seen, reach = _on_time_first_arrivals(spark, batch, checkpoint, batch_id)
        kept = flagged.filter(~F.col("late") & ~F.col("redelivered") & is_usable("value"))
        partial = downsample(kept, ["device_id", "metric"], MICROS_PER_HOUR)
        write_partitioned(partial.withColumn("batch_id", F.lit(batch_id).cast("long")),
                          f"{out}/partials", ("batch_id",))
        save_seen(batch, seen, checkpoint, batch_id)
        save_state(reach, checkpoint, "reach", batch_id)
        batch.unpersist()
    return handle


def merged_windows(spark: SparkSession, out: str) -> DataFrame:
    """All windows so far, merging the per-batch partial aggregates; windows
    the watermark has not closed are included."""
    parts = _read_sink(spark, f"{out}/partials", PARTIALS, (BATCH,))
    return (parts.groupBy("device_id", "metric", "window_start", "window_end")
            .agg(F.sum("n_readings").alias("n_readings"), F.min("min_value").alias("min_value"),
                 F.max("max_value").alias("max_value"), F.sum("total").alias("total")))


def stream_downsample(spark: SparkSession, tables: str, folder: str | None = None,
                      source: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming hourly count, min, max, total per device and metric."""
    base, checkpoint = _folders(spark, "stream_downsample", tables, folder)
    stream = readings_stream(spark, source or table_path(tables, "readings"),
                             max_files_per_trigger)
    run_available(stream, checkpoint, downsample_stream_handler(spark, base, checkpoint))
    return merged_windows(spark, base)


# ------------------------------------------------------------ offline alerts
SILENCE_US = 3 * MICROS_PER_HOUR

DEVICE_STATE = T.StructType([
    T.StructField("device_id", T.LongType()),
    T.StructField("last_us", T.LongType()),
    T.StructField("alerted", T.BooleanType()),
])
ALERTS = T.StructType([
    T.StructField("device_id", T.LongType()),
    T.StructField("last_seen", T.TimestampType()),
    T.StructField("alert_at", T.TimestampType()),
])


def offline_alerts_handler(spark: SparkSession, out: str, checkpoint: str):
    """Per batch: exact per-record alert rule, with per-device state.

    A device's last-seen time L changes only at its records that raise it.
    The old L alerts iff the watermark passed L + 3 hours before the next
    raising record of the device, i.e. iff the stream's max ts before that
    record, minus the lateness, exceeds L + 3 hours. The current L alerts
    once the watermark at the end of the batch passes it.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select("device_id", "ts", "received_at", "reading_id", "_file").persist()
        before = load_reach(spark, checkpoint, batch_id)
        seen = load_seen(spark, checkpoint, batch, batch_id)
        refuse_unordered(batch, seen, before)
        devices = load_state(spark, checkpoint, "devices", DEVICE_STATE, batch_id)
        reach = reach_after(batch, before).first()
        new_max = reach["max_ts_us"]

        # Kept, because three steps below read it and each would sort the batch anew.
        on_time = (with_watermark(batch, before["max_ts_us"]).filter(~F.col("late"))
                   .select("device_id", "ts", *ARRIVAL_ORDER, "_g_us").persist())
        per_device = prior_max(on_time, micros("ts"), "_l_in", ["device_id"],
                               ARRIVAL_ORDER, arrival_buckets())
        state = devices.select("device_id", F.col("last_us").alias("_l_state"),
                               F.col("alerted").alias("_alerted_state"))
        rows = join_dimension(per_device, state, on="device_id")
        l_before = F.greatest(F.col("_l_in"), F.col("_l_state"))
        raises = l_before.isNull() | (micros("ts") > l_before)
        already = F.coalesce((l_before == F.col("_l_state")) & F.col("_alerted_state"),
                             F.lit(False))
        passed = F.col("_g_us") - LATENESS_US > l_before + SILENCE_US
        superseded = (rows.filter(raises & l_before.isNotNull() & passed & ~already)
                      .select("device_id", l_before.alias("_l")))

        latest = on_time.groupBy("device_id").agg(F.max(micros("ts")).alias("_l_batch"))
        final = (devices.join(latest, "device_id", "full")
                 .withColumn("_l", F.greatest("last_us", "_l_batch")))
        kept_flag = F.coalesce((F.col("_l") == F.col("last_us")) & F.col("alerted"),
                               F.lit(False))
        fires = F.lit(False) if new_max is None else (
            F.lit(new_max - LATENESS_US) > F.col("_l") + SILENCE_US)
        final = final.withColumn("_fires", ~kept_flag & fires).withColumn(
            "_alerted", kept_flag | F.col("_fires")).persist()
        current = final.filter("_fires").select("device_id", "_l")

        alerts = superseded.unionByName(current).select(
            "device_id", F.timestamp_micros("_l").alias("last_seen"),
            F.timestamp_micros(F.col("_l") + SILENCE_US).alias("alert_at"),
            F.lit(batch_id).cast("long").alias("batch_id"))
        write_partitioned(alerts, f"{out}/alerts", ("batch_id",))
        save_state(final.select("device_id", F.col("_l").alias("last_us"),
                                F.col("_alerted").alias("alerted")),
                   checkpoint, "devices", batch_id)
        save_seen(batch, seen, checkpoint, batch_id)
        save_state(spark.createDataFrame([reach], REACH), checkpoint, "reach", batch_id)
        final.unpersist()
        on_time.unpersist()
        batch.unpersist()
    return handle


def read_alerts(spark: SparkSession, out: str) -> DataFrame:
    return _read_sink(spark, f"{out}/alerts", ALERTS, (BATCH,)).select(
        *ALERTS.fieldNames())


def stream_offline_alerts(spark: SparkSession, tables: str, folder: str | None = None,
                          source: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming alerts, once per silence, for devices quiet over three hours."""
    base, checkpoint = _folders(spark, "stream_offline_alerts", tables, folder)
    stream = readings_stream(spark, source or table_path(tables, "readings"),
                             max_files_per_trigger)
    run_available(stream, checkpoint, offline_alerts_handler(spark, base, checkpoint))
    return read_alerts(spark, base)


# Reference SQL: the per-record rules evaluated over the whole table at once.
_ARRIVAL_SQL = """
  SELECT *,
    max(ts) OVER (ORDER BY received_at, reading_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS g,
    row_number() OVER (PARTITION BY reading_id
                      ORDER BY received_at, ts, device_id, metric, value NULLS LAST,
                               payload NULLS LAST) > 1 AS redelivered
  FROM readings
"""

_ON_TIME_FIRST_SQL = f"""
  SELECT * FROM ({_ARRIVAL_SQL}) a
  WHERE (g IS NULL OR ts >= g - INTERVAL 10 MINUTE) AND NOT redelivered
"""

STREAM_INGEST_READINGS_SQL = f"""
SELECT k.reading_id, k.device_id, k.metric, k.ts, k.value, k.payload, k.received_at,
       CAST(timezone('UTC', k.ts) AS DATE) AS day
FROM ({_ON_TIME_FIRST_SQL}) k JOIN metric_limits l ON k.metric = l.metric
WHERE k.value IS NOT NULL AND isfinite(k.value)
  AND (l.min_value IS NULL OR k.value >= l.min_value)
  AND (l.max_value IS NULL OR k.value <= l.max_value)
"""

STREAM_DOWNSAMPLE_SQL = f"""
SELECT device_id, metric, time_bucket(INTERVAL 1 HOUR, timezone('UTC', ts)) AS window_start,
       time_bucket(INTERVAL 1 HOUR, timezone('UTC', ts)) + INTERVAL 1 HOUR AS window_end,
       count(*) AS n_readings, min(value) AS min_value, max(value) AS max_value,
       sum(value) AS total
FROM ({_ON_TIME_FIRST_SQL}) k
WHERE value IS NOT NULL AND isfinite(value)
GROUP BY 1, 2, 3, 4
"""

STREAM_OFFLINE_ALERTS_SQL = """
WITH o AS (
  SELECT device_id, ts, received_at, reading_id,
    max(ts) OVER (ORDER BY received_at, reading_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS g
  FROM readings
), k AS (
  SELECT *, max(ts) OVER (PARTITION BY device_id ORDER BY received_at, reading_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS l_before
  FROM o WHERE g IS NULL OR ts >= g - INTERVAL 10 MINUTE
), r AS (
  SELECT device_id, ts AS l,
         lead(g) OVER (PARTITION BY device_id ORDER BY received_at, reading_id) AS next_g
  FROM k WHERE l_before IS NULL OR ts > l_before
)
SELECT device_id, l AS last_seen, l + INTERVAL 3 HOUR AS alert_at
FROM r
WHERE coalesce(next_g, (SELECT max(ts) FROM readings)) - INTERVAL 10 MINUTE
      > l + INTERVAL 3 HOUR
"""
