"""Time shift between two sources of the same signal, on hand-made series."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from fleetscope.plans.probes import best_lags

SCHEMA = "device_id long, metric string, ts timestamp, value double"
START = dt.datetime(2026, 3, 2)


def _series(device, values, shift=0, first=0):
    return [(device, "temperature", START + dt.timedelta(minutes=30 * (i + shift) + 7), v)
            for i, v in enumerate(values) if i >= first]


def test_lag_is_where_the_series_agree(spark):
    rng = random.Random(5)
    walk = [rng.gauss(0, 1) for _ in range(120)]
    probes = (_series(1, walk) + _series(2, walk) + _series(3, walk) + _series(4, [1.0] * 120)
              + _series(5, walk) + _series(6, [0.0, 1.0] * 60) + _series(7, walk))
    sensors = (_series(1, walk) + _series(2, [2 * v + 5 for v in walk], shift=3)
               + _series(3, walk, shift=-12) + _series(4, walk) + _series(5, walk, first=80)
               + _series(6, [0.0, 1.0] * 60, shift=1) + _series(8, walk))
    # Rows that repeat, and one glitch among several values of a half hour, change nothing.
    probes += probes[:50]
    sensors += [(1, "temperature", START + dt.timedelta(minutes=m), v)
                for m, v in ((1, walk[0]), (2, 80.0), (3, walk[0]))]
    got = {r["device_id"]: r for r in best_lags(
        spark.createDataFrame(probes, SCHEMA), spark.createDataFrame(sensors, SCHEMA)).collect()}
    # Constant series, 40 common steps and series of one side only tell nothing;
    # of the equally good shifts of an alternating series, the shorter, earlier one counts.
    assert {d: (r["lag_minutes"], r["n_steps"]) for d, r in got.items()} == {
        1: (0, 120), 2: (90, 120), 3: (-360, 120), 6: (-30, 118)}
    assert all(r["correlation"] == pytest.approx(1.0) for r in got.values())
    assert got[1]["correlation_unshifted"] == pytest.approx(1.0)
    assert got[6]["correlation_unshifted"] == pytest.approx(-1.0)


def test_no_rows_give_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert best_lags(none, none).collect() == []
