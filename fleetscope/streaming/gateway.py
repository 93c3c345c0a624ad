"""Streaming unpacking of gateway batches into the clean-and-store tables.

Batches are read as a stream and each batch_id is kept once. Spark keeps the
ids in the state store under the checkpoint and never forgets one, so a batch
is taken in however late it lands, and a copy is recognised whenever it comes.

Each micro-batch unpacks its batches into readings, gives every reading a
reject reason (no device, no time, or the reading rules) and writes accepted
readings by UTC day, rejects to a quarantine, and unreadable bodies aside.
All three sinks are partitioned by micro-batch id and written with dynamic
overwrite, so a replayed micro-batch replaces what it wrote before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetscope.operators.quality import with_reject_reason
from fleetscope.plans.common import load
from fleetscope.session import job_folder, list_dir_names
from fleetscope.sources.gateway import unpack_batches
from fleetscope.sources.schemas import GATEWAY_BATCHES
from fleetscope.sources.store import read_partitioned, with_day, write_partitioned
from fleetscope.sources.tables import table_path
from fleetscope.streaming.core import bounded, run_available, stream_path

GATEWAY_READINGS = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("gateway_id", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("device_id", T.LongType()),
    T.StructField("metric", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("value", T.DoubleType()),
])
MICRO_BATCH = T.StructField("micro_batch", T.LongType())
DAY = T.StructField("day", T.DateType())


def with_gateway_reason(readings: DataFrame, limits: DataFrame) -> DataFrame:
    """Add `reject_reason`: no_device or no_time for an element without a
    usable device id or time, else the reading rules (null when accepted)."""
    checked = with_reject_reason(readings, limits)
    reason = (F.when(F.col("device_id").isNull(), F.lit("no_device"))
              .when(F.col("ts").isNull(), F.lit("no_time"))
              .otherwise(F.col("reject_reason")))
    return checked.withColumn("reject_reason", reason)


def gateway_stream_handler(limits: DataFrame, out: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        readings, unreadable = unpack_batches(batch)
        checked = with_gateway_reason(readings, limits).persist()
        tag = F.lit(batch_id).cast("long").alias("micro_batch")
        fields = GATEWAY_READINGS.fieldNames()
        write_partitioned(with_day(checked.filter(F.col("reject_reason").isNull())
                                   .select(*fields, tag)),
                          f"{out}/stored", ("day", "micro_batch"))
        write_partitioned(with_day(checked.filter(F.col("reject_reason").isNotNull())
                                   .select(*fields, "reject_reason", tag)),
                          f"{out}/quarantine", ("day", "micro_batch"))
        write_partitioned(unreadable.select("*", tag), f"{out}/unreadable", ("micro_batch",))
        checked.unpersist()
        batch.unpersist()
    return handle


def gateway_batches_stream(spark: SparkSession, source: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Gateway batches landed under `source`, each batch_id once."""
    reader = spark.readStream.schema(GATEWAY_BATCHES)
    return (bounded(reader, max_files_per_trigger).parquet(stream_path(spark, source))
            .dropDuplicates(["batch_id"]))


def read_gateway_stored(spark: SparkSession, out: str) -> DataFrame:
    path = f"{out}/stored"
    if not list_dir_names(spark, path):
        full = T.StructType(list(GATEWAY_READINGS.fields) + [DAY, MICRO_BATCH])
        stored = spark.createDataFrame([], full)
    else:
        stored = read_partitioned(spark, path, GATEWAY_READINGS, (DAY, MICRO_BATCH))
    return stored.select(*GATEWAY_READINGS.fieldNames(), "day")


def stream_gateway_readings(spark: SparkSession, tables: str, folder: str | None = None,
                            source: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming gateway ingest; returns the stored readings.

    Each distinct batch is unpacked once; accepted readings are stored by UTC
    day, rejects are quarantined with a reason and unreadable bodies are kept
    aside with their raw text. The job resumes from its checkpoint.
    """
    base = folder or job_folder(spark, "stream_gateway_readings", tables)
    limits = load(spark, tables, "metric_limits")
    stream = gateway_batches_stream(spark, source or table_path(tables, "gateway_batches"),
                                    max_files_per_trigger)
    run_available(stream, f"{base}/checkpoint", gateway_stream_handler(limits, base))
    return read_gateway_stored(spark, base)


STREAM_GATEWAY_READINGS_SQL = """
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
), u AS (
  SELECT batch_id, CAST(position AS INTEGER) AS position, gateway_id, received_at,
    CASE WHEN json_type(el, '$.dev') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(el, '$.dev') AS BIGINT) END AS device_id,
    CASE WHEN json_type(el, '$.m') = 'VARCHAR' THEN json_extract_string(el, '$.m') END AS metric,
    CASE WHEN json_type(el, '$.t') IN ('BIGINT', 'UBIGINT') THEN epoch_ms(CAST(json_extract(el, '$.t') AS BIGINT)) END AS ts,
    CASE WHEN json_type(el, '$.v') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(el, '$.v') AS DOUBLE) END AS value
  FROM e
)
SELECT u.batch_id, u.position, u.gateway_id, u.received_at, u.device_id, u.metric, u.ts,
       u.value, CAST(timezone('UTC', u.ts) AS DATE) AS day
FROM u JOIN metric_limits l ON u.metric = l.metric
WHERE u.device_id IS NOT NULL AND u.ts IS NOT NULL
  AND u.value IS NOT NULL AND isfinite(u.value)
  AND (l.min_value IS NULL OR u.value >= l.min_value)
  AND (l.max_value IS NULL OR u.value <= l.max_value)
"""
