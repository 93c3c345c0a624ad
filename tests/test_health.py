"""Hand-made rows for the device health jobs and their helpers."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from fleetscope.functions.text import version_text, zone_or_utc
from fleetscope.functions.time import MICROS_PER_HOUR, utc_day
from fleetscope.operators.series import events_in_gaps, gaps
from fleetscope.plans.summaries import site_zones
from fleetscope.sources.schemas import DEVICES, SITES

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def ts(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def test_events_in_gaps_equals_brute_force(spark):
    rng = random.Random(11)
    marks = sorted({(rng.randrange(3), rng.randrange(0, 48 * 60)) for _ in range(60)})
    events = [(rng.randrange(3), rng.randrange(-60, 50 * 60)) for _ in range(400)]
    # Events on a mark's own instant are not inside the gap that starts there.
    events += [(k, m) for k, m in marks[:10]]
    mdf = spark.createDataFrame([(k, ts(m)) for k, m in marks], "k long, ts timestamp")
    edf = spark.createDataFrame([(k, ts(m)) for k, m in events], "k long, ts timestamp")
    found = gaps(mdf, ["k"], 3 * MICROS_PER_HOUR)
    got = {(r["k"], r["gap_start"]): r["n_inside"]
           for r in events_in_gaps(found, mdf, edf, ["k"]).collect()}
    expected = {}
    for k in {k for k, _ in marks}:
        mine = sorted(m for k2, m in marks if k2 == k)
        for a, b in zip(mine, mine[1:]):
            if b - a > 180:
                expected[(k, ts(a))] = sum(1 for k2, e in events if k2 == k and a < e < b)
    assert got == expected


def test_version_text_trims_and_drops_one_leading_v(spark):
    df = spark.createDataFrame([(" v2.4.1 ",), ("V2.4.1",), ("2.4.1",), ("vv1",), ("  ",),
                                (None,), ("v",)], "fw string")
    got = [r[0] for r in df.select(version_text("fw")).collect()]
    assert got == ["2.4.1", "2.4.1", "2.4.1", "v1", None, None, None]


def test_unknown_or_missing_zone_falls_back_to_utc(spark):
    df = spark.createDataFrame([("Asia/Saigon",), (" Asia/Saigon ",), ("Nowhere/City",),
                                (None,), ("",), ("UTC",)], "tz string")
    got = [r[0] for r in df.select(zone_or_utc("tz")).collect()]
    assert got == ["Asia/Saigon", "Asia/Saigon", "UTC", "UTC", "UTC", "UTC"]


def test_site_zones_cover_unassigned_and_unlisted_sites(spark):
    devices = spark.createDataFrame([
        (1, "S1", "m", 100, None, T0, None, None, None),
        (2, "S2", "m", None, None, T0, None, None, None),
        (3, "S3", "m", 999, None, T0, None, None, None),
        (4, "S4", "m", 101, None, T0, None, None, None),
    ], DEVICES)
    sites = spark.createDataFrame([(100, "A", "x", "r", "Asia/Saigon"),
                                   (101, "B", "x", "r", "Bad/Zone")], SITES)
    got = sorted(tuple(r) for r in site_zones(devices, sites).collect())
    assert got == [(1, 100, "A", "Asia/Saigon"), (3, 999, None, "UTC"), (4, 101, "B", "UTC")]


@pytest.mark.parametrize("minute,day", [(16 * 60 + 59, 2), (17 * 60, 3)])
def test_local_day_changes_at_local_midnight(spark, minute, day):
    # 17:00 UTC is midnight in UTC+7.
    df = spark.createDataFrame([(ts(minute), "Asia/Saigon")], "ts timestamp, tz string")
    got = df.select(utc_day(F.from_utc_timestamp("ts", F.col("tz")))).first()[0]
    assert got == dt.date(2026, 3, day)
