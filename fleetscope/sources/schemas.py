"""Declared schemas of the telemetry tables.

Jobs read every table with one of these schemas; nothing is inferred.
Times are UTC instants (TimestampType) at microsecond precision.
"""

from pyspark.sql import types as T

READINGS = T.StructType([
    T.StructField("reading_id", T.LongType()),
    T.StructField("device_id", T.LongType()),
    T.StructField("metric", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("payload", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

DEVICES = T.StructType([
    T.StructField("device_id", T.LongType()),
    T.StructField("serial", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("site_id", T.LongType()),
    T.StructField("firmware", T.StringType()),
    T.StructField("installed_at", T.TimestampType()),
    T.StructField("retired_at", T.TimestampType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("location", T.StructType([
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
    ])),
])

SITES = T.StructType([
    T.StructField("site_id", T.LongType()),
    T.StructField("site_name", T.StringType()),
    T.StructField("area", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("tz", T.StringType()),
])

METRIC_LIMITS = T.StructType([
    T.StructField("metric", T.StringType()),
    T.StructField("unit", T.StringType()),
    T.StructField("min_value", T.DoubleType()),
    T.StructField("max_value", T.DoubleType()),
    T.StructField("alert_above", T.DoubleType()),
])

HEARTBEATS = T.StructType([
    T.StructField("heartbeat_id", T.LongType()),
    T.StructField("device_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("battery_pct", T.DoubleType()),
    T.StructField("rssi_dbm", T.IntegerType()),
    T.StructField("state", T.StringType()),
    T.StructField("uptime_s", T.LongType()),
])

GATEWAY_BATCHES = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("gateway_id", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

PROBE_SAMPLES = T.StructType([
    T.StructField("sample_id", T.LongType()),
    T.StructField("device_id", T.LongType()),
    T.StructField("metric", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("value", T.DoubleType()),
])

# Table name -> declared schema, for readers that take a table folder.
TABLES = {
    "readings": READINGS,
    "devices": DEVICES,
    "sites": SITES,
    "metric_limits": METRIC_LIMITS,
    "heartbeats": HEARTBEATS,
    "gateway_batches": GATEWAY_BATCHES,
    "probe_samples": PROBE_SAMPLES,
}
