"""Hand-made rows for the cases the shared tables may not hold."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from fleetscope.functions.payload import with_payload_fields
from fleetscope.functions.time import MICROS_PER_HOUR, MICROS_PER_MINUTE
from fleetscope.operators.asof import align_latest
from fleetscope.operators.dedupe import deduplicate
from fleetscope.operators.downsample import downsample, downsample_sliding
from fleetscope.operators.quality import with_reject_reason
from fleetscope.operators.series import (
    gaps, resample_last, runs_above, with_rate, with_rolling_zscore,
)
from fleetscope.sources.gateway import unpack_batches
from fleetscope.sources.schemas import GATEWAY_BATCHES, METRIC_LIMITS, READINGS

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def ts(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def readings(spark, rows):
    """rows: (reading_id, device_id, metric, minutes, value[, payload])."""
    full = [(r[0], r[1], r[2], ts(r[3]), r[4], r[5] if len(r) > 5 else None, ts(r[3] + 1))
            for r in rows]
    return spark.createDataFrame(full, READINGS)


LIMITS = [("temperature", "C", -40.0, 85.0, 35.0), ("water_level", "cm", None, None, 180.0),
          ("pressure", "hPa", 800.0, 1100.0, None)]


def limits(spark):
    return spark.createDataFrame(LIMITS, METRIC_LIMITS)


def test_payload_fields_keep_json_types(spark):
    # Made-up payloads, including malformed and mistyped ones.
    payloads = [
        '{"seq": 7, "fw": " 2.4.1 ", "bat": 99.5, "rssi": -63}',
        '{"seq": 7.5, "fw": 2, "bat": "NaN", "rssi": "-67"}',
        '{"seq": 1, "fw": "x", "bat": 80, "rssi": -60, "diag": "' + "z" * 5000 + '"}',
        '{"seq": 1, "fw": "x"',
        None,
        '[1, 2]',
        '{"Seq": 3, "bat": null, "rssi": 99999999999}',
        '{"seq": 1} xyz', '{"seq": 1}}', '{"seq": 1},{"seq": 2}', '{"seq": 1}]', "",
    ]
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "id long, payload string")
    got = {r["id"]: (r["seq"], r["fw"], r["bat"], r["rssi"])
           for r in with_payload_fields(df).collect()}
    assert got[0] == (7, " 2.4.1 ", 99.5, -63)
    assert got[1] == (None, None, None, None)
    assert got[2] == (1, "x", 80.0, -60)
    assert got[3] == (None, None, None, None)
    assert got[4] == (None, None, None, None)
    assert got[5] == (None, None, None, None)
    assert all(got[i] == (None, None, None, None) for i in range(6, len(payloads)))


def test_reject_reasons_in_order(spark):
    nan, inf = float("nan"), float("inf")
    df = readings(spark, [
        (1, 1, "temperature", 0, None), (2, 1, "temperature", 1, nan),
        (3, 1, "temperature", 2, -inf), (4, 1, " temperature", 3, 20.0),
        (5, 1, "TEMPERATURE", 4, 20.0), (6, 1, "temperature", 5, -41.0),
        (7, 1, "temperature", 6, 86.0), (8, 1, "temperature", 7, 85.0),
        (9, 1, "temperature", 8, -40.0), (10, 1, "water_level", 9, 1e6),
        (11, 1, "uptime_s", 10, 5.0), (12, 1, "uptime_s", 11, None),
    ])
    got = {r["reading_id"]: r["reject_reason"]
           for r in with_reject_reason(df, limits(spark)).collect()}
    assert got == {1: "null_value", 2: "not_finite", 3: "not_finite", 4: "unknown_metric",
                   5: "unknown_metric", 6: "below_min", 7: "above_max", 8: None, 9: None,
                   10: None, 11: "unknown_metric", 12: "null_value"}


def test_deduplicate_keeps_lowest_id_then_earliest_arrival_and_is_idempotent(spark):
    rows = [(5, 1, "co2", dt.datetime(2026, 3, 2, 1), 400.0, None, dt.datetime(2026, 3, 2, 3)),
            (5, 1, "co2", dt.datetime(2026, 3, 2, 1), 400.0, None, dt.datetime(2026, 3, 2, 2)),
            (9, 1, "co2", dt.datetime(2026, 3, 2, 1), 400.0, None, dt.datetime(2026, 3, 2, 1)),
            (3, 1, "CO2", dt.datetime(2026, 3, 2, 1), 1.0, None, dt.datetime(2026, 3, 2, 1))]
    df = spark.createDataFrame(rows, READINGS)
    once = deduplicate(df)
    got = sorted((r["reading_id"], r["metric"], r["received_at"]) for r in once.collect())
    assert got == [(3, "CO2", dt.datetime(2026, 3, 2, 1)), (5, "co2", dt.datetime(2026, 3, 2, 2))]
    twice = deduplicate(once)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_window_boundaries(spark):
    df = readings(spark, [(1, 1, "co2", 59.999, 1.0), (2, 1, "co2", 60, 2.0),
                          (3, 1, "co2", 61, float("nan")), (4, 1, "co2", 62, None)])
    got = sorted((r["window_start"], r["n_readings"], r["total"])
                 for r in downsample(df, ["device_id", "metric"], MICROS_PER_HOUR).collect())
    assert got == [(ts(0), 1, 1.0), (ts(60), 1, 2.0)]
    sliding = downsample_sliding(df, ["metric"], 6 * MICROS_PER_HOUR, MICROS_PER_HOUR)
    counts = {r["window_start"]: r["n_readings"] for r in sliding.collect()}
    assert sum(counts.values()) == 12
    assert counts[ts(60)] == 1 and counts[ts(0)] == 2 and counts[ts(-240)] == 2
    assert counts[ts(-300)] == 1


def test_rate_first_row_zero_elapsed_and_unusable(spark):
    df = readings(spark, [(1, 1, "co2", 0, 10.0), (2, 1, "co2", 1, 16.0), (3, 1, "co2", 1, 20.0),
                          (4, 1, "co2", 2, None), (5, 1, "co2", 3, 26.0)])
    got = {r["reading_id"]: r["rate"] for r in with_rate(df).collect()}
    assert got == {1: None, 2: pytest.approx(0.1), 3: None, 4: None, 5: None}


def test_zscore_constant_series_and_excluded_instant(spark):
    df = readings(spark, [(1, 1, "co2", 0, 5.0), (2, 1, "co2", 10, 5.0), (3, 1, "co2", 20, 5.0),
                          (4, 2, "co2", 0, 1.0), (5, 2, "co2", 10, 3.0), (6, 2, "co2", 20, 8.0),
                          (7, 2, "co2", 20, 100.0), (8, 2, "co2", 380, 2.0),
                          (9, 2, "co2", 381, 2.0)])
    got = {r["reading_id"]: r["zscore"]
           for r in with_rolling_zscore(df, 6 * MICROS_PER_HOUR).collect()}
    assert got[3] is None
    assert got[6] == pytest.approx((8.0 - 2.0) / 2 ** 0.5)
    assert got[7] == pytest.approx((100.0 - 2.0) / 2 ** 0.5)
    # [ts - 6h, ts) includes its start: minute 380 still sees 8 and 100 at minute 20.
    assert got[8] == pytest.approx((2.0 - 54.0) / (2 * 46.0 ** 2) ** 0.5)
    # Minute 381 sees only minute 380: one value is too few.
    assert got[9] is None


def test_gaps_strictly_longer_than_threshold(spark):
    df = readings(spark, [(1, 1, "co2", 0, 1.0), (2, 1, "rh", 180, 1.0),
                          (3, 1, "co2", 360.001, 1.0), (4, 2, "co2", 0, 1.0)])
    got = [(r["gap_start"], r["gap_end"]) for r in
           gaps(df, ["device_id"], 3 * MICROS_PER_HOUR).collect()]
    assert got == [(ts(180), ts(360.001))]


def test_resample_carries_latest_usable_value(spark):
    df = readings(spark, [(1, 1, "co2", -30, 1.0), (2, 1, "co2", 60, 2.0),
                          (3, 1, "co2", 120, float("nan")), (4, 1, "co2", 121, 4.0)])
    out = resample_last(df, "2026-03-02 00:00:00", "2026-03-02 04:00:00", MICROS_PER_HOUR)
    got = sorted((r["ts"], r["value"], r["source_ts"]) for r in out.collect())
    assert got == [(ts(0), 1.0, ts(-30)), (ts(60), 2.0, ts(60)), (ts(120), 2.0, ts(60)),
                   (ts(180), 4.0, ts(121))]


def test_runs_above_threshold_open_and_closed(spark):
    df = readings(spark, [(1, 1, "t", 0, 36.0), (2, 1, "t", 1, 40.0), (3, 1, "t", 2, 35.0),
                          (4, 1, "t", 3, 37.0)]).withColumn("thr", F.lit(35.0))
    got = sorted((r["start_ts"], r["end_ts"], r["peak_value"], r["n_readings"], r["is_open"])
                 for r in runs_above(df, "thr").collect())
    assert got == [(ts(0), ts(1), 40.0, 2, False), (ts(3), ts(3), 37.0, 1, True)]


def test_align_latest_within_tolerance(spark):
    left = readings(spark, [(1, 1, "current", 0, 1.0), (2, 1, "current", 40, 1.0),
                            (3, 1, "current", 100, 1.0), (4, 9, "current", 0, 1.0)])
    right = readings(spark, [(10, 1, "voltage", 0, 230.0), (11, 1, "voltage", 0, 231.0),
                             (12, 1, "voltage", 10, 229.0), (13, 1, "voltage", 101, 1.0)])
    out = align_latest(left, right, ["device_id"], ["reading_id"], ["value"],
                       30 * MICROS_PER_MINUTE, out="m")
    got = {r["reading_id"]: (r["m"]["reading_id"] if r["m"] else None) for r in out.collect()}
    assert got == {1: 11, 2: 12, 3: None, 4: None}


def test_gateway_batches_typed_and_quarantined(spark):
    # Made-up gateway bodies.
    received = dt.datetime(2026, 3, 2, 1)
    good = ('{"gw":"gw-0000000001","seq":1,"sent":1772409992436,"readings":['
            '{"dev":5,"m":"co2","t":1772409835256,"v":401.5},'
            '{"dev":"6","t":1772409835256,"v":"NaN"},'
            '{"dev":7,"m":"rh","t":1772409835256,"v":null}]}')
    rows = [(1, "gw-0000000001", received, good), (1, "gw-0000000001", received, good),
            (2, "gw-0000000001", received, '{"gw":"gw-0000000001","readings":[{"dev":5'),
            (3, "gw-0000000001", received, '{"gw":"gw-0000000001"}'),
            (4, "gw-0000000001", received, good + ' {"gw"')]
    out, quarantine = unpack_batches(spark.createDataFrame(rows, GATEWAY_BATCHES))
    got = sorted((r["position"], r["device_id"], r["metric"], r["value"]) for r in out.collect())
    assert got == [(0, 5, "co2", 401.5), (1, None, None, None), (2, 7, "rh", None)]
    assert sorted(r["batch_id"] for r in quarantine.collect()) == [2, 3, 4]


def test_gateway_reject_reasons(spark):
    from fleetscope.streaming.gateway import GATEWAY_READINGS, with_gateway_reason
    received = dt.datetime(2026, 3, 2, 1)
    rows = [(1, 0, "gw-0000000001", received, None, "temperature", ts(0), 20.0),
            (1, 1, "gw-0000000001", received, 5, "temperature", None, 20.0),
            (1, 2, "gw-0000000001", received, 5, None, ts(0), 20.0),
            (1, 3, "gw-0000000001", received, 5, "temperature", ts(0), None),
            (1, 4, "gw-0000000001", received, 5, "temperature", ts(0), 20.0)]
    df = spark.createDataFrame(rows, GATEWAY_READINGS)
    got = {r["position"]: r["reject_reason"]
           for r in with_gateway_reason(df, limits(spark)).collect()}
    assert got == {0: "no_device", 1: "no_time", 2: "unknown_metric", 3: "null_value", 4: None}


@pytest.mark.parametrize("bucket_minutes", [1, 5, 60])
def test_zscore_equals_brute_force(spark, bucket_minutes):
    rng = random.Random(bucket_minutes)
    rows = []
    for i in range(500):
        series = rng.randrange(3)
        minute = rng.randrange(0, 12 * 60) if i % 7 else rng.choice([0, 59, 60, 120])
        value = 1000.0 + rng.gauss(0, 1) if i % 11 else rng.choice([float("nan"), None, 5.0])
        rows.append((i, series, "pressure", minute, value))
    df = readings(spark, rows)
    span = 60 * MICROS_PER_MINUTE
    got = {r["reading_id"]: r["zscore"] for r in
           with_rolling_zscore(df, span, bucket_us=bucket_minutes * MICROS_PER_MINUTE).collect()}

    def usable(x):
        return x is not None and x == x

    for rid, series, _m, minute, value in rows:
        ref = [v for _r, s, _m2, m, v in rows
               if s == series and minute - 60 <= m < minute and usable(v)]
        expected = None
        if usable(value) and len(ref) >= 2 and min(ref) != max(ref):
            mean = sum(ref) / len(ref)
            sd = (sum((x - mean) ** 2 for x in ref) / (len(ref) - 1)) ** 0.5
            expected = (value - mean) / sd if sd > 0 else None
        if expected is None:
            assert got[rid] is None, rid
        else:
            assert got[rid] == pytest.approx(expected, rel=1e-9, abs=1e-9), rid
