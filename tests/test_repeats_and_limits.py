"""Made-up rows for repeated messages, extreme values and other time zones."""

from __future__ import annotations

import datetime as dt
import os
import random
import statistics
import tempfile

import pytest
from pyspark.sql import functions as F

from fleetscope.functions.time import MICROS_PER_HOUR
from fleetscope.operators.series import resample_last, with_rolling_zscore
from fleetscope.plans.common import load
from fleetscope.sources.gateway import unpack_batches
from fleetscope.sources.schemas import DEVICES, GATEWAY_BATCHES, HEARTBEATS, METRIC_LIMITS, READINGS
from fleetscope.sources.tables import SchemaMismatchError, arrow_uri, read_landed
from fleetscope.streaming.jobs import stream_downsample, stream_ingest_readings

T0 = dt.datetime(2026, 3, 2)


def at(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def _tables(spark, **rows):
    folder = tempfile.mkdtemp(prefix="fleetscope-tables-")
    schemas = {"readings": READINGS, "devices": DEVICES, "heartbeats": HEARTBEATS,
               "metric_limits": METRIC_LIMITS}
    for name, data in rows.items():
        spark.createDataFrame(data, schemas[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", [stream_ingest_readings, stream_downsample])
def test_an_id_counts_once_whatever_its_time_and_batch(spark, job):
    tables = _tables(spark, metric_limits=[("co2", "ppm", None, None, None)])
    source = tempfile.mkdtemp(prefix="fleetscope-landing-")
    batches = [[(1, 7, "co2", at(60), 1.0, None, at(61)), (2, 7, "co2", at(0), 2.0, None, at(62))],
               # Reading 1 returns with another time; 2 was late before.
               [(1, 7, "co2", at(90), 1.0, None, at(91)), (2, 7, "co2", at(95), 2.0, None, at(96)),
                (3, 7, "co2", at(97), 4.0, None, at(98)), (3, 7, "co2", at(97), 4.0, None, at(99))]]
    folder = tempfile.mkdtemp(prefix="fleetscope-stream-")
    for rows in batches:
        spark.createDataFrame(rows, READINGS).coalesce(1).write.mode("append").parquet(source)
        out = job(spark, tables, folder=folder, source=source, max_files_per_trigger=1).collect()
    if job is stream_ingest_readings:
        assert sorted(r["reading_id"] for r in out) == [1, 3]
    else:
        assert sorted((r["n_readings"], r["total"]) for r in out) == [(2, 5.0)]


def test_zscore_of_a_series_that_shifts_its_level(spark):
    rng = random.Random(2)
    values = [rng.gauss(0, 1) for _ in range(100)] + [1e8 + rng.gauss(0, 1) for _ in range(500)]
    rows = [(i, 1, "p", at(i), v, None, at(i)) for i, v in enumerate(values)]
    got = {r["reading_id"]: r["zscore"] for r in with_rolling_zscore(
        spark.createDataFrame(rows, READINGS), 6 * MICROS_PER_HOUR).collect()}
    for i in range(470, 600):
        ref = values[i - 360:i]
        assert got[i] == pytest.approx((values[i] - statistics.mean(ref)) / statistics.stdev(ref),
                                       rel=1e-4, abs=1e-6)


def test_zscore_of_a_busy_minute(spark):
    rows = spark.range(20_000).select(
        F.col("id").alias("reading_id"), F.lit(1).cast("long").alias("device_id"),
        F.lit("v").alias("metric"), F.timestamp_micros(F.col("id") * 2000).alias("ts"),
        F.pmod("id", F.lit(7)).cast("double").alias("value"))
    scored = with_rolling_zscore(rows, 6 * MICROS_PER_HOUR)
    assert scored.filter("zscore is not null").count() > 19_900


def test_gateway_time_out_of_range_is_null(spark):
    body = ('{"readings":[{"dev":1,"m":"a","t":1772409835256000000,"v":1},'
            '{"dev":1,"m":"a","t":1772409835256,"v":2}]}')
    out, _ = unpack_batches(spark.createDataFrame([(1, "gw", T0, body)], GATEWAY_BATCHES))
    assert [(r["value"], r["ts"] is None) for r in out.orderBy("position").collect()] == [
        (1.0, True), (2.0, False)]


@pytest.mark.parametrize("zone", ["UTC", "Asia/Ho_Chi_Minh", "Asia/Kolkata"])
def test_resampling_grid_is_utc_in_any_session_zone(spark, zone):
    df = spark.createDataFrame([(1, 1, "co2", at(0), 5.0, None, at(0))], READINGS)
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        out = resample_last(df, "2026-03-02 00:00:00", "2026-03-03 00:00:00", MICROS_PER_HOUR)
        hours = sorted(r[0] for r in out.select(F.unix_micros("ts")).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    start = df.select(F.unix_micros("ts")).first()[0]
    assert len(hours) == 24 and hours[0] == start


@pytest.mark.parametrize("line,why", [
    ('{"metric": 5}', "metric"), ('{"ts": 1772409600}', "ts"), ('{"payload": {"a": 1}}', "payload"),
    ('{"reading_id": 1, "device_id": 1}', "no column")])
def test_json_of_other_types_is_refused_by_name(spark, line, why):
    folder = tempfile.mkdtemp(prefix="fleetscope-landed-")
    with open(os.path.join(folder, "part-0.json"), "w", encoding="utf-8") as file:
        file.write(line + "\n")
    with pytest.raises(SchemaMismatchError, match=f"part-0.*{why}"):
        read_landed(spark, folder, READINGS, "json")


def test_csv_error_names_the_file_and_s3a_paths_are_mapped(spark):
    folder = tempfile.mkdtemp(prefix="fleetscope-landed-")
    with open(os.path.join(folder, "part-0.csv"), "w", encoding="utf-8") as file:
        file.write("a,b\n1,2\n")
    with pytest.raises(SchemaMismatchError, match="part-0.csv"):
        read_landed(spark, folder, READINGS, "csv")
    assert arrow_uri("s3a://bucket/a.parquet") == "s3://bucket/a.parquet"


def test_scores_need_four_shuffles(spark, tables_small):
    readings = load(spark, tables_small, "readings")
    plan = with_rolling_zscore(readings, 6 * MICROS_PER_HOUR)._jdf.queryExecution().executedPlan()
    assert plan.toString().count("Exchange hashpartitioning") == 4
