"""Firmware versions: which one a heartbeat counts for, and what is a restart."""

from __future__ import annotations

import datetime as dt

from fleetscope.plans.reliability import reliability

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def _at(hours):
    return START + dt.timedelta(hours=hours)


def test_versions_and_restarts(spark):
    beats = spark.createDataFrame([
        (1, 7, _at(0), "online", 50),
        (2, 7, _at(1), " FAULT ", 3650),
        (2, 7, _at(1), " FAULT ", 3650),
        (3, 7, _at(2), "online", None),
        # Up for one hour, but two have passed since the last known uptime.
        (4, 7, _at(3), "online", 3600),
        (5, 9, _at(3), "online", 10),
    ], "heartbeat_id long, device_id long, ts timestamp, state string, uptime_s long")
    readings = spark.createDataFrame([
        (1, 7, _at(1), '{"fw":" V2.0 "}'),
        # Neither text after the object nor a number is a version.
        (2, 7, _at(2), '{"fw":"9"} x'),
        (3, 7, _at(2), '{"fw":3}'),
        (4, 7, _at(3), '{"fw":"2.1"}'),
        (5, 7, _at(3), '{"fw":"v2.2"}'),
    ], "reading_id long, device_id long, ts timestamp, payload string")
    devices = spark.createDataFrame([(7, "TH2", "v1.0")], "device_id long, model string, firmware string")
    rows = {tuple(r) for r in reliability(beats, readings, devices).collect()}
    assert rows == {
        ("TH2", "1.0", 1, 1, 0, 0),
        ("TH2", "2.0", 1, 2, 1, 0),
        ("TH2", "2.2", 1, 1, 0, 1),
        (None, None, 1, 1, 0, 0),
    }
