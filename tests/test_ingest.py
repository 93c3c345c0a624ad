"""Landed-file reads, schema refusal and day-partitioned stores."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from fleetscope.plans.ingest import (
    CLEAN_READINGS, QUARANTINE, clean_and_store, clean_and_store_readings, store_readings_by_day,
)
from fleetscope.sources.schemas import METRIC_LIMITS, READINGS
from fleetscope.sources.store import read_partitioned, store_by_day
from fleetscope.sources.tables import (
    CSV_OPTIONS, TEXT_OPTIONS, SchemaMismatchError, read_landed, read_table,
)


def _odd(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "odd", "readings.parquet")
    return read_table(spark, path, READINGS)


def _multiset(df):
    def key(row):
        return tuple("nan" if isinstance(v, float) and v != v else repr(v) for v in row)
    return sorted(key(r) for r in df.collect())


@pytest.mark.parametrize("fmt", ["parquet", "json", "csv"])
def test_formats_give_the_same_rows(spark, fmt):
    src = _odd(spark)
    out = tempfile.mkdtemp(prefix="fleetscope-landed-") + "/files"
    writer = src.repartition(3).write
    if fmt == "parquet":
        writer.parquet(out)
    elif fmt == "json":
        writer.options(**TEXT_OPTIONS).option("ignoreNullFields", "true").json(out)
    else:
        writer.options(**CSV_OPTIONS).option("quoteAll", "false").csv(out)
    back = read_landed(spark, out, READINGS, fmt)
    assert back.count() == src.count()
    assert _multiset(back) == _multiset(src)


def test_quoted_empty_csv_text_stays_empty(spark):
    folder = tempfile.mkdtemp(prefix="fleetscope-landed-")
    with open(f"{folder}/a.csv", "w") as out:
        out.write("reading_id,device_id,metric,ts,value,payload,received_at\n"
                  '1,2,"",2026-03-02T00:00:00.000000Z,1.5,,2026-03-02T00:00:01.000000Z\n')
    row = read_landed(spark, folder, READINGS, "csv").first()
    assert (row["metric"], row["payload"]) == ("", None)


def test_changed_limits_move_whole_days_between_the_tables(spark, scratch):
    day = dt.datetime(2026, 3, 5, 12)
    rows = spark.createDataFrame([(1, 1, "co2", day, 500.0, None, day)], READINGS)

    def clean(highest):
        limits = spark.createDataFrame([("co2", "ppm", 0.0, highest, None)], METRIC_LIMITS)
        clean_and_store(rows, limits, f"{scratch}/stored", f"{scratch}/quarantine")
        return [read_partitioned(spark, f"{scratch}/{name}", schema).count() for name, schema in
                (("stored", CLEAN_READINGS), ("quarantine", QUARANTINE)) if os.path.exists(
                    f"{scratch}/{name}/day=2026-03-05")]

    assert clean(400.0) == [1]
    assert clean(1000.0) == [1, 0]
    assert clean(400.0) == [0, 1]


def test_parquet_file_with_other_columns_is_refused(spark):
    folder = tempfile.mkdtemp(prefix="fleetscope-landed-") + "/files"
    small = _odd(spark).limit(10)
    small.write.parquet(folder)
    small.withColumn("value", F.col("value").cast("string")).write.mode("append").parquet(folder)
    with pytest.raises(SchemaMismatchError, match="part-"):
        read_landed(spark, folder, READINGS, "parquet")


def test_parquet_file_missing_a_column_is_refused(spark):
    folder = tempfile.mkdtemp(prefix="fleetscope-landed-") + "/files"
    _odd(spark).limit(10).drop("payload").write.parquet(folder)
    with pytest.raises(SchemaMismatchError):
        read_landed(spark, folder, READINGS, "parquet")


def test_json_with_unknown_column_or_bad_value_is_refused(spark):
    base = tempfile.mkdtemp(prefix="fleetscope-landed-")
    _odd(spark).limit(5).withColumn("extra", F.lit(1)).write.options(**TEXT_OPTIONS).json(
        base + "/extra")
    with pytest.raises(SchemaMismatchError, match="extra"):
        read_landed(spark, base + "/extra", READINGS, "json")
    _odd(spark).limit(5).withColumn("device_id", F.lit("not a number")).write.options(
        **TEXT_OPTIONS).json(base + "/bad")
    with pytest.raises(SchemaMismatchError):
        read_landed(spark, base + "/bad", READINGS, "json")


def test_csv_with_other_header_is_refused(spark):
    folder = tempfile.mkdtemp(prefix="fleetscope-landed-") + "/files"
    (_odd(spark).limit(5).withColumnRenamed("value", "val")
     .write.options(**CSV_OPTIONS).csv(folder))
    with pytest.raises(SchemaMismatchError):
        read_landed(spark, folder, READINGS, "csv")


def test_store_by_day_replaces_only_the_days_it_writes(spark):
    src = _odd(spark)
    path = tempfile.mkdtemp(prefix="fleetscope-store-") + "/readings"
    store_by_day(src, path)
    store_by_day(src, path)
    stored = read_partitioned(spark, path, READINGS)
    assert stored.count() == src.count()
    one_day = src.filter(F.to_date("ts") == F.lit("2026-03-05").cast("date"))
    n_day = one_day.count()
    assert n_day > 0
    store_by_day(one_day.limit(3), path)
    after = read_partitioned(spark, path, READINGS)
    assert after.count() == src.count() - n_day + 3
    assert after.filter(F.col("day") == F.lit("2026-03-05").cast("date")).count() == 3


def test_store_jobs_rerun_leaves_the_same_table(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    first = store_readings_by_day(spark, tables)
    n = first.count()
    assert store_readings_by_day(spark, tables).count() == n
    clean = clean_and_store_readings(spark, tables)
    rows = _multiset(clean)
    assert _multiset(clean_and_store_readings(spark, tables)) == rows
