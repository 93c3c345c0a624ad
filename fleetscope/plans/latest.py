"""Current state per series or device."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetscope.operators.latest import latest
from fleetscope.plans.common import load


def latest_reading_per_series(spark: SparkSession, tables: str) -> DataFrame:
    """Last reading of each (device_id, metric) by ts, then reading_id, then arrival."""
    return latest(load(spark, tables, "readings"), ["device_id", "metric"],
                  order=["ts", "reading_id", "received_at"],
                  fields=["ts", "reading_id", "value"])


LATEST_READING_PER_SERIES_SQL = """
SELECT device_id, metric, ts, reading_id, value FROM readings
QUALIFY row_number() OVER (PARTITION BY device_id, metric
                           ORDER BY ts DESC, reading_id DESC, received_at DESC,
                                    value DESC NULLS LAST) = 1
"""


def latest_heartbeat_per_device(spark: SparkSession, tables: str) -> DataFrame:
    """Battery, signal, state and uptime from each device's latest heartbeat."""
    return latest(load(spark, tables, "heartbeats"), ["device_id"],
                  order=["ts", "heartbeat_id"],
                  fields=["ts", "heartbeat_id", "battery_pct", "rssi_dbm", "state",
                          "uptime_s"])


LATEST_HEARTBEAT_PER_DEVICE_SQL = """
SELECT device_id, ts, heartbeat_id, battery_pct, rssi_dbm, state, uptime_s FROM heartbeats
QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY ts DESC, heartbeat_id DESC) = 1
"""
