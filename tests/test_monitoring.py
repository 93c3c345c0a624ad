"""Hand-made rows for the monitoring and energy jobs."""

from __future__ import annotations

import datetime as dt
import json
import os
import random

import pytest
from pyspark.sql import functions as F

from fleetscope.functions.time import MICROS_PER_HOUR
from fleetscope.plans.energy import (
    FORECAST_DAY, HISTORY_FROM, energy_by_day, forecast_hours, power_readings,
)
from fleetscope.plans.monitoring import (
    clock_offsets, flatlines, lost_messages, registry_issues, state_times,
)
from fleetscope.sources.schemas import DEVICES, GATEWAY_BATCHES, SITES

T0 = dt.datetime(2026, 3, 2)
DAY = T0.date()
UNSET = dt.datetime(1970, 1, 1, 0, 5)


def ts(hours: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


def test_lost_messages_spare_broken_payloads_and_restarts(spark):
    # Made-up payloads; the fourth message is cut short.
    rows = [(1, "co2", ts(1), 5), (1, " CO2", ts(1), 5), (1, "co2", ts(2), 6), (1, "co2", ts(3), 9),
            (1, "co2", ts(4), None), (1, "co2", ts(5), 12), (1, "co2", ts(6), 1),
            (1, "co2", UNSET, 4), (1, "noise", ts(2), 100), (2, "co2", ts(1), None)]
    sent = spark.createDataFrame(
        [(d, m, t, '{"seq": 1' if s is None else json.dumps({"seq": s}), ts(26))
         for d, m, t, s in rows],
        "device_id long, metric string, ts timestamp, payload string, received_at timestamp")
    got = sorted(tuple(r) for r in lost_messages(sent).collect())
    # 7 and 8 are lost, and one of 10 and 11. The unset clock's message counts
    # on the day it arrived, where its 4 goes on from 1.
    assert got == [(1, DAY, 7, 3, 1), (1, DAY + dt.timedelta(1), 1, 2, 0), (2, DAY, 1, 0, 0)]


def test_flatlines_end_at_other_values_but_not_at_silence(spark):
    rows = [(1, ts(0), 5.0), (1, ts(3), 5.0), (1, ts(3), 5.0), (1, ts(7), 5.0), (1, ts(8), 9999.0),
            (1, ts(9), 5.0), (1, ts(15), 5.0),                       # exactly six hours
            (2, ts(0), 1.0), (2, ts(4), 1.0), (2, ts(4), 2.0), (2, ts(9), 1.0),
            (3, ts(0), 7.0), (3, ts(5), None), (3, ts(5), float("nan")), (3, ts(90), 7.0),
            (3, UNSET, 7.0)]
    samples = spark.createDataFrame([(d, "co2", t, v) for d, t, v in rows],
                                    "device_id long, metric string, ts timestamp, value double")
    got = sorted(tuple(r) for r in flatlines(samples, 6 * MICROS_PER_HOUR).collect())
    assert got == [(1, "co2", ts(0), ts(7), 5.0, 3), (3, "co2", ts(0), ts(90), 7.0, 2)]


def test_flatlines_equal_brute_force_with_two_shuffles(spark):
    rng = random.Random(3)
    rows = [(d, ts(rng.randrange(200) / 2), float(rng.random() < 0.1)) for d in range(12)
            for _ in range(10 * d + 2)]
    want = []
    for d in range(12):
        held = {}
        for _, t, v in (r for r in rows if r[0] == d):
            held.setdefault(t, set()).add(v)
        runs, last = [], None
        for t, values in sorted(held.items()):
            if len(values) == 1 and values == last:
                runs[-1].append(t)
            elif len(values) == 1:
                runs.append([t])
            last = values
        want += [(d, "co2", r[0], r[-1], held[r[0]].pop(), len(r)) for r in runs
                 if r[-1] - r[0] > dt.timedelta(hours=6)]
    found = flatlines(spark.createDataFrame([(d, "co2", t, v) for d, t, v in rows],
                                            "device_id long, metric string, ts timestamp, value double"),
                      6 * MICROS_PER_HOUR)
    assert sorted(tuple(r) for r in found.collect()) == want
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
    assert plan.count("Exchange hashpartitioning") == 2


def test_clock_offset_is_an_exact_median_of_first_arrivals(spark):
    delays = [-2.5, 0.000001, 0.000003, 0.5, 7000.0, 1.25]
    rows = [(1, "co2", ts(6) - dt.timedelta(seconds=s), ts(6)) for s in delays]
    rows += [(m[0], m[1], m[2], ts(9)) for m in rows]      # later copies
    rows += [(2, "co2", UNSET, ts(6))]
    sent = spark.createDataFrame(
        rows, "device_id long, metric string, ts timestamp, received_at timestamp")
    got = {r["device_id"]: tuple(r)[1:] for r in clock_offsets(sent).collect()}
    assert got[1] == (DAY, 6, pytest.approx(0.2500015), -2.5, 0)
    assert got[2] == (DAY, 1, (ts(6) - UNSET).total_seconds(), (ts(6) - UNSET).total_seconds(), 1)


def test_states_fill_every_day_and_split_at_midnight(spark):
    beats = spark.createDataFrame(
        [(1, 1, ts(1), "online"), (2, 1, ts(2), " Fault"), (3, 1, ts(2), "online"),
         (3, 1, ts(2), "online"), (4, 1, ts(23), "low_battery")],
        "heartbeat_id long, device_id long, ts timestamp, state string")
    rows = state_times(beats).collect()
    got = {(r["day"].day, r["state"]): r["seconds"] / 3600 for r in rows}
    assert got[2, "online"] == 4 and got[2, "low_battery"] == 1 and got[2, "no_contact"] == 19
    assert got[3, "low_battery"] == 2 and got[3, "no_contact"] == 22
    assert got[15, "no_contact"] == 24 and len(got) == 3 + 2 + 12


def test_registry_issues(spark):
    devices = spark.createDataFrame([
        (1, "S1", "m", 10, None, T0, None, None, None),
        (2, " s1 ", "m", None, None, T0, ts(5), None, None),
        (3, "S3", "m", 99, None, T0, None, None, None),
        (4, "S4", "m", 10, None, T0, ts(5), None, None)], DEVICES)
    sites = spark.createDataFrame([(10, "A", "x", "r", None)], SITES)
    messages = spark.createDataFrame([(1, ts(1)), (2, ts(4)), (2, ts(6)), (2, ts(6)), (9, ts(2))],
                                     "device_id long, ts timestamp")
    got = sorted(tuple(r) for r in registry_issues(devices, sites, messages).collect())
    assert got == [(1, "shared_serial", ts(1)), (2, "heard_after_retirement", ts(6)),
                   (2, "no_site", ts(6)), (2, "shared_serial", ts(6)), (3, "never_heard", None),
                   (3, "no_site", None), (9, "unregistered", ts(2))]


def test_energy_follows_a_straight_line_across_midnight(spark):
    power = spark.createDataFrame(
        [(1, ts(23), 0.0), (1, ts(25), 2000.0), (1, ts(25), 50.0), (1, ts(29), 2000.0)],
        "device_id long, ts timestamp, value double")
    got = sorted(tuple(r)[1:] for r in energy_by_day(power).collect())
    assert got == [(DAY, pytest.approx(0.5), 1.0), (DAY + dt.timedelta(1), pytest.approx(1.5), 1.0)]


def test_gateway_elements_without_a_device_have_no_forecast(spark, scratch):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for name in ("readings", "metric_limits"):
        os.symlink(f"{source}/{name}.parquet", f"{scratch}/{name}.parquet")
    # A made-up batch whose only element names no device.
    body = '{"readings":[{"m":"power","t":1772600000000,"v":10.0}]}'
    spark.createDataFrame([(1, "gw-0000000001", T0, body)], GATEWAY_BATCHES).write.parquet(
        f"{scratch}/gateway_batches.parquet")
    assert power_readings(spark, scratch).filter("device_id is null").count() == 0


def test_forecast_is_no_worse_than_yesterday(spark):
    power = power_readings(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")).cache()
    forecast = forecast_hours(power, HISTORY_FROM, FORECAST_DAY).toPandas()
    assert (forecast.groupby("device_id").size() == 24).all()
    assert forecast["forecast_w"].notna().all()
    hour = F.date_trunc("hour", "ts").alias("hour_start")
    seen = power.distinct().groupBy("device_id", hour).agg(F.avg("value").alias("watts")).toPandas()
    before = seen.assign(hour_start=seen["hour_start"] + dt.timedelta(days=1))
    both = forecast.merge(seen, on=["device_id", "hour_start"]).merge(
        before, on=["device_id", "hour_start"], suffixes=("", "_before"))
    assert len(both) >= 200
    error = (both["forecast_w"] - both["watts"]).abs().mean()
    assert error <= (both["watts_before"] - both["watts"]).abs().mean()
