"""Load profiles against the best grouping of a few devices, found by trying all."""

from __future__ import annotations

import datetime as dt
import itertools
import os

import numpy as np
import pytest

from fleetscope.plans.profiles import (
    POWER_SHAPES_SQL, SHAPES, daily_shapes, load_profiles, power_load_profiles, read_load_profiles,
)
from tests.oracle import assert_same

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def _least_cost(points: np.ndarray, k: int) -> float:
    least = np.inf
    for groups in itertools.product(range(k), repeat=len(points) - 1):
        of = np.array((0, *groups))
        least = min(least, sum(((points[of == g] - points[of == g].mean(axis=0)) ** 2).sum()
                               for g in set(of.tolist())))
    return least


def _check(rows, profiles):
    """Numbers by size, means of the members, and nobody nearer to another mean."""
    means = {p.profile: np.array(p.mean_shape) for p in profiles}
    sizes = [p.n_devices for p in sorted(profiles, key=lambda p: p.profile)]
    assert sorted(means) == list(range(1, len(means) + 1)) and sizes == sorted(sizes, reverse=True)
    for number, mean in means.items():
        mine = np.array([r.shape for r in rows if r.profile == number])
        assert len(mine) == sizes[number - 1] and np.allclose(mine.mean(axis=0), mean)
    for r in rows:
        apart = {n: np.linalg.norm(np.array(r.shape) - m) for n, m in means.items()}
        assert abs(apart[r.profile] - r.distance) < 1e-9
        assert r.distance <= min(apart.values()) + 1e-6


def test_close_to_the_best_grouping(spark):
    points = np.random.default_rng(3).uniform(0, 2, (8, 24))
    shapes = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], SHAPES)
    devices, profiles = load_profiles(shapes)
    rows = devices.collect()
    _check(rows, profiles.collect())
    assert sum(r.distance ** 2 for r in rows) <= 1.2 * _least_cost(points, 4)


def test_fewer_shapes_than_profiles_and_no_devices(spark):
    flat, peak = [1.0] * 24, [24.0] + [0.0] * 23
    shapes = spark.createDataFrame([(1, flat), (2, peak), (3, flat)], SHAPES)
    devices, profiles = load_profiles(shapes)
    assert {(r.device_id, r.profile, r.distance) for r in devices.collect()} == {(1, 1, 0), (2, 2, 0), (3, 1, 0)}
    assert {(p.profile, p.n_devices) for p in profiles.collect()} == {(1, 2), (2, 1)}
    devices, profiles = load_profiles(shapes.filter("false"))
    assert devices.collect() == [] and profiles.collect() == []


def test_shapes_need_every_hour_and_some_use(spark):
    def day(device, watts):
        return [(device, START + dt.timedelta(hours=h), float(w)) for h, w in enumerate(watts)]

    rows = day(1, range(1, 25)) + day(2, [5] * 23) + day(3, [0] * 24)
    # A repeat counts once; another reading in the same hour counts in its mean.
    rows += [rows[0], (1, START + dt.timedelta(days=1), 3.0)]
    power = spark.createDataFrame(rows, "device_id long, ts timestamp, value double")
    [got] = daily_shapes(power).collect()
    watts = np.array([2.0, *range(2, 25)])
    assert got.device_id == 1 and np.allclose(got.shape, watts / watts.mean())


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_job_matches_sql_and_stores_its_profiles(spark, scratch, scale):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    devices = power_load_profiles(spark, tables, scratch)
    _check(devices.collect(), read_load_profiles(spark, scratch).collect())
    hours = devices.selectExpr("device_id", "posexplode(shape) AS (hour, share)")
    assert_same(hours, tables, POWER_SHAPES_SQL)
