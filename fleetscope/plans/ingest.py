"""Ingest and storage jobs: landed files, gateway batches and day-partitioned
tables of readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetscope.functions.payload import with_payload_fields
from fleetscope.operators.dedupe import deduplicate
from fleetscope.operators.quality import with_reject_reason
from fleetscope.plans.common import load
from fleetscope.session import job_folder
from fleetscope.sources.gateway import unpack_batches
from fleetscope.sources.schemas import READINGS
from fleetscope.sources.store import (
    empty_days, read_partitioned, store_by_day, with_day, write_partitioned,
)
from fleetscope.sources.tables import read_landed, table_path


def ingest_readings(spark: SparkSession, tables: str, fmt: str = "parquet") -> DataFrame:
    """Typed canonical readings from landed files of the declared schema.

    Every file is checked against the schema first and a mismatching file is
    refused with an error naming it. Values are returned as stored.
    """
    return read_landed(spark, table_path(tables, "readings"), READINGS, fmt)


INGEST_READINGS_SQL = """
SELECT reading_id, device_id, metric, ts, value, payload, received_at FROM readings
"""


def ingest_gateway_batches(spark: SparkSession, tables: str,
                           quarantine_path: str | None = None) -> DataFrame:
    """One typed reading per element of each distinct gateway batch.

    Unreadable batches are written, with batch_id and raw body, to the
    quarantine table (by default in the job's folder).
    """
    readings, quarantine = unpack_batches(load(spark, tables, "gateway_batches"))
    target = quarantine_path or f"{job_folder(spark, 'ingest_gateway_batches', tables)}/quarantine"
    quarantine.write.mode("overwrite").parquet(target)
    return readings


INGEST_GATEWAY_BATCHES_SQL = """
WITH b AS (
  SELECT batch_id, any_value(gateway_id) AS gateway_id, any_value(received_at) AS received_at,
         any_value(body) AS body
  FROM gateway_batches GROUP BY batch_id
), p AS (
  SELECT *, CASE WHEN json_valid(body) THEN body END AS j FROM b
), ok AS (
  SELECT * FROM p WHERE json_type(j, '$.readings') = 'ARRAY'
), e AS (
  SELECT batch_id, gateway_id, received_at, i AS position,
         json_extract(j, '$.readings[' || i || ']') AS el
  FROM ok, range(CAST(json_array_length(j, '$.readings') AS BIGINT)) r(i)
)
SELECT batch_id, CAST(position AS INTEGER) AS position, gateway_id, received_at,
  CASE WHEN json_type(el, '$.dev') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(el, '$.dev') AS BIGINT) END AS device_id,
  CASE WHEN json_type(el, '$.m') = 'VARCHAR' THEN json_extract_string(el, '$.m') END AS metric,
  CASE WHEN json_type(el, '$.t') IN ('BIGINT', 'UBIGINT') THEN epoch_ms(CAST(json_extract(el, '$.t') AS BIGINT)) END AS ts,
  CASE WHEN json_type(el, '$.v') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(el, '$.v') AS DOUBLE) END AS value
FROM e
"""


def store_readings_by_day(spark: SparkSession, tables: str,
                          path: str | None = None) -> DataFrame:
    """Store readings as Parquet partitioned by UTC day and read them back.

    A rerun replaces the days its input covers and leaves other days as
    they were.
    """
    target = path or f"{job_folder(spark, 'store_readings_by_day', tables)}/readings"
    store_by_day(load(spark, tables, "readings"), target)
    return read_partitioned(spark, target, READINGS)


STORE_READINGS_BY_DAY_SQL = """
SELECT reading_id, device_id, metric, ts, value, payload, received_at,
       CAST(timezone('UTC', ts) AS DATE) AS day
FROM readings
"""

CLEAN_READINGS = T.StructType([
    T.StructField("reading_id", T.LongType()),
    T.StructField("device_id", T.LongType()),
    T.StructField("metric", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("seq", T.LongType()),
    T.StructField("fw", T.StringType()),
    T.StructField("bat", T.DoubleType()),
    T.StructField("rssi", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()),
])

QUARANTINE = T.StructType(list(READINGS.fields) + [
    T.StructField("reject_reason", T.StringType())])


def clean_and_store(readings: DataFrame, limits: DataFrame, stored_path: str,
                    quarantine_path: str) -> None:
    """Validate, quarantine rejects with a reason, deduplicate accepted rows,
    type their payload and store them partitioned by UTC day.

    Every day of the input is replaced in both tables. A day that an earlier
    run left in a table where it has no rows any more, because the limits
    changed, is emptied there.
    """
    spark = readings.sparkSession
    checked = with_reject_reason(readings, limits)
    rejected = checked.filter(F.col("reject_reason").isNotNull())
    write_partitioned(with_day(rejected.select(*QUARANTINE.fieldNames())), quarantine_path)
    kept = deduplicate(checked.filter(F.col("reject_reason").isNull()).drop("reject_reason"))
    typed = with_payload_fields(kept).select(*CLEAN_READINGS.fieldNames())
    write_partitioned(with_day(typed), stored_path)
    days = (with_day(checked).groupBy("day")
            .agg(F.count("reject_reason").alias("rejected"), F.count("*").alias("n")).collect())
    empty_days(spark, stored_path, CLEAN_READINGS, [d["day"] for d in days if d["rejected"] == d["n"]])
    empty_days(spark, quarantine_path, QUARANTINE, [d["day"] for d in days if not d["rejected"]])


def clean_and_store_readings(spark: SparkSession, tables: str,
                             folder: str | None = None) -> DataFrame:
    """Clean readings into a day-partitioned table and return it read back."""
    base = folder or job_folder(spark, "clean_and_store_readings", tables)
    clean_and_store(load(spark, tables, "readings"), load(spark, tables, "metric_limits"),
                    f"{base}/readings", f"{base}/quarantine")
    return read_partitioned(spark, f"{base}/readings", CLEAN_READINGS)


CLEAN_AND_STORE_READINGS_SQL = """
WITH a AS (
  SELECT r.* FROM readings r JOIN metric_limits l ON r.metric = l.metric
  WHERE r.value IS NOT NULL AND isfinite(r.value)
    AND (l.min_value IS NULL OR r.value >= l.min_value)
    AND (l.max_value IS NULL OR r.value <= l.max_value)
  QUALIFY row_number() OVER (PARTITION BY r.device_id, r.metric, r.ts
                             ORDER BY r.reading_id, r.received_at, r.payload NULLS LAST,
                                      r.value NULLS LAST) = 1
), p AS (
  SELECT *, CASE WHEN coalesce(json_valid(payload), false) THEN payload END AS pj FROM a
), j AS (
  SELECT *, CASE WHEN json_type(pj) = 'OBJECT' THEN pj END AS o FROM p
)
SELECT reading_id, device_id, metric, ts, value,
  CASE WHEN json_type(o, '$.seq') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(o, '$.seq') AS BIGINT) END AS seq,
  CASE WHEN json_type(o, '$.fw') = 'VARCHAR' THEN json_extract_string(o, '$.fw') END AS fw,
  CASE WHEN json_type(o, '$.bat') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(o, '$.bat') AS DOUBLE) END AS bat,
  CASE WHEN json_type(o, '$.rssi') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(o, '$.rssi') AS INTEGER) END AS rssi,
  received_at, CAST(timezone('UTC', ts) AS DATE) AS day
FROM j
"""
