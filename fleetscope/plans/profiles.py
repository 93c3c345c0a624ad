"""Typical load profiles: devices grouped by the shape of their daily power use.

Shapes are grouped so that the squared distances to the mean shape of each group
add up to little. A bounded sample only proposes where to start; the groups and
their means then come from passes over the shapes of all devices, each of which
brings no more than one row per group to the Spark driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetscope.functions.time import MICROS_PER_HOUR, bucket_number, utc_instant
from fleetscope.plans.energy import power_readings
from fleetscope.plans.health import CLOCK_SET_FROM
from fleetscope.plans.ingest import INGEST_GATEWAY_BATCHES_SQL
from fleetscope.session import job_folder
from fleetscope.sources.store import read_partitioned, write_partitioned

HOURS = 24
N_PROFILES = 4
# Different shapes that propose a start, and how many starts are tried on them.
START_SHAPES, STARTS = 2_000, 100
# The groups are settled once no mean moves further than this: no device is then
# nearer to another group's mean than to its own by more than twice as much.
SETTLED = 5e-7
# Shapes that differ by rounding alone are equal.
SHAPE_DECIMALS = 12

SHAPES = T.StructType([T.StructField("device_id", T.LongType()),
                       T.StructField("shape", T.ArrayType(T.DoubleType()))])
PROFILES = T.StructType([T.StructField("profile", T.IntegerType()),
                         T.StructField("n_devices", T.LongType()),
                         T.StructField("mean_shape", T.ArrayType(T.DoubleType()))])
METRIC = (T.StructField("metric", T.StringType()),)


def daily_shapes(power: DataFrame) -> DataFrame:
    """device_id and shape: mean power in each UTC hour of the day, relative to
    the mean of the 24. Devices lacking an hour or without any use are left out.

    `power` has device_id, ts and value; repeated rows count once.
    """
    hours = (power.distinct()
             .groupBy("device_id", F.pmod(bucket_number("ts", MICROS_PER_HOUR), F.lit(HOURS)).alias("hour"))
             .agg(F.avg("value").alias("watts")))
    by_hour = F.array(*[F.max(F.when(F.col("hour") == h, F.col("watts"))) for h in range(HOURS)])
    whole = hours.groupBy("device_id").agg(
        by_hour.alias("watts"), F.count("*").alias("n"), F.avg("watts").alias("mean"))
    shape = F.transform("watts", lambda w: F.round(w / F.col("mean"), SHAPE_DECIMALS))
    return whole.filter((F.col("n") == HOURS) & (F.col("mean") != 0)).select("device_id", shape.alias("shape"))


def _distance(centre) -> Column:
    """Euclidean distance of `shape` to a mean shape."""
    return F.sqrt(sum((F.col("shape")[h] - float(c)) ** 2 for h, c in enumerate(centre)))


def with_nearest(shapes: DataFrame, centres) -> DataFrame:
    """Add the `group` whose centre is nearest, and the distance to it (`apart`)."""
    each = [F.struct(_distance(c).alias("apart"), F.lit(i).alias("group")) for i, c in enumerate(centres)]
    return shapes.withColumn("_near", F.array_min(F.array(*each))).select(*shapes.columns, "_near.*")


def _squares(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)


def proposed_centres(points: np.ndarray, weights: np.ndarray, k: int, seed: int = 7) -> np.ndarray:
    """The best of many starts on a few different points: centres drawn far from
    each other, then moved to the means of the points nearest to them."""
    rng = np.random.default_rng(seed)
    best, least = points[:k], np.inf
    for _ in range(STARTS):
        centres = points[[rng.choice(len(points), p=weights / weights.sum())]]
        while len(centres) < k:
            far = _squares(points, centres).min(axis=1) * weights
            centres = np.vstack([centres, points[rng.choice(len(points), p=far / far.sum())]])
        cost = np.inf
        while True:
            squares = _squares(points, centres)
            nearest, now = squares.argmin(axis=1), float(squares.min(axis=1) @ weights)
            if now >= cost * (1 - 1e-9):
                break
            cost = now
            for i in set(nearest.tolist()):
                mine = nearest == i
                centres[i] = np.average(points[mine], axis=0, weights=weights[mine])
        if cost < least:
            best, least = centres, cost
    return best


def load_profiles(shapes: DataFrame, k: int = N_PROFILES) -> tuple[DataFrame, DataFrame]:
    """Each device's profile and distance to its mean shape, and the profiles:
    number (1 is the largest), number of devices and mean shape.

    There are `k` profiles, or one per different shape if those are fewer.
    `shapes` is read many times, so it should be a stored table.
    """
    spark = shapes.sparkSession
    start = (shapes.groupBy("shape").agg(F.count("*").alias("n"))
             .orderBy(F.xxhash64("shape"), "shape").limit(START_SHAPES).collect())
    if not start:
        nothing = shapes.select("device_id", F.lit(0).alias("profile"), F.lit(0.0).alias("distance"), "shape")
        return nothing, spark.createDataFrame([], PROFILES)
    centres = proposed_centres(np.array([r["shape"] for r in start]),
                               np.array([float(r["n"]) for r in start]), min(k, len(start)))
    means = [F.avg(F.col("shape")[h]) for h in range(HOURS)]
    while True:
        near = with_nearest(shapes, centres)
        groups = near.groupBy("group").agg(F.count("*").alias("n"), F.array(*means).alias("mean")).collect()
        moved = centres.copy()
        for row in groups:
            moved[row["group"]] = row["mean"]
        empty = set(range(len(centres))) - {row["group"] for row in groups}
        if empty:
            # A group that lost all devices starts again at the one furthest off.
            moved[min(empty)] = near.agg(F.max_by("shape", F.struct("apart", "shape"))).first()[0]
        elif np.sqrt(((moved - centres) ** 2).sum(axis=1)).max() <= SETTLED:
            break
        centres = moved
    groups.sort(key=lambda row: (-row["n"], row["mean"]))
    number = {row["group"]: i for i, row in enumerate(groups, start=1)}
    profile, distance = F.lit(None).cast("int"), F.lit(None).cast("double")
    for row in groups:
        mine = F.col("group") == row["group"]
        profile = F.when(mine, number[row["group"]]).otherwise(profile)
        distance = F.when(mine, _distance(row["mean"])).otherwise(distance)
    devices = near.select("device_id", profile.alias("profile"), distance.alias("distance"), "shape")
    rows = [(number[row["group"]], row["n"], row["mean"]) for row in groups]
    return devices, spark.createDataFrame(rows, PROFILES)


def read_load_profiles(spark: SparkSession, path: str) -> DataFrame:
    """The stored profiles: number, number of devices and mean shape."""
    return read_partitioned(spark, f"{path}/profiles", PROFILES, METRIC).select(*PROFILES.fieldNames())


def power_load_profiles(spark: SparkSession, tables: str, path: str | None = None) -> DataFrame:
    """Devices grouped by the shape of their daily power use, for tariffs and
    load planning. The profiles themselves are stored under `path`
    (see `read_load_profiles`)."""
    target = path or job_folder(spark, "power_load_profiles", tables)
    power = power_readings(spark, tables).filter(F.col("ts") >= utc_instant(CLOCK_SET_FROM))
    metric = F.lit("power").alias("metric")
    write_partitioned(daily_shapes(power).select("*", metric), f"{target}/shapes", ("metric",))
    shapes = read_partitioned(spark, f"{target}/shapes", SHAPES, METRIC).select(*SHAPES.fieldNames())
    devices, profiles = load_profiles(shapes)
    write_partitioned(profiles.select("*", metric), f"{target}/profiles", ("metric",))
    return devices


# The shapes alone: the profiles are not unique, so tests check what they promise.
POWER_SHAPES_SQL = f"""
WITH g AS ({INGEST_GATEWAY_BATCHES_SQL}),
p AS (
  SELECT device_id, epoch_us(ts) AS us, value FROM readings WHERE metric = 'power'
  UNION SELECT device_id, epoch_us(ts), value FROM g WHERE metric = 'power'
), h AS (
  SELECT device_id, (us // 3600000000) % 24 AS hour, avg(value) AS watts
  FROM p JOIN metric_limits l ON l.metric = 'power'
  WHERE device_id IS NOT NULL AND isfinite(value) AND us >= 946684800000000
    AND value >= coalesce(min_value, value) AND value <= coalesce(max_value, value)
  GROUP BY 1, 2
), r AS (
  SELECT *, watts / nullif(avg(watts) OVER (PARTITION BY device_id), 0) AS share FROM h
)
SELECT device_id, CAST(hour AS INTEGER) AS hour, share FROM r
WHERE share IS NOT NULL QUALIFY count(*) OVER (PARTITION BY device_id) = 24
"""
