"""Per-reading quality jobs: payload fields, reject reasons, deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetscope.functions.payload import with_payload_fields
from fleetscope.operators.dedupe import deduplicate
from fleetscope.operators.quality import with_reject_reason
from fleetscope.plans.common import load


def parse_payload(spark: SparkSession, tables: str) -> DataFrame:
    """seq, fw, bat and rssi of every reading's payload, typed, null where malformed."""
    readings = load(spark, tables, "readings").select("reading_id", "payload")
    return with_payload_fields(readings).select("reading_id", "seq", "fw", "bat", "rssi")


PARSE_PAYLOAD_SQL = """
SELECT reading_id,
  CASE WHEN ok AND json_type(j, '$.seq') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.seq') AS BIGINT) END AS seq,
  CASE WHEN ok AND json_type(j, '$.fw') = 'VARCHAR' THEN json_extract_string(j, '$.fw') END AS fw,
  CASE WHEN ok AND json_type(j, '$.bat') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       THEN CAST(json_extract(j, '$.bat') AS DOUBLE) END AS bat,
  CASE WHEN ok AND json_type(j, '$.rssi') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(json_extract(j, '$.rssi') AS INTEGER) END AS rssi
FROM (
  SELECT reading_id, CASE WHEN ok THEN payload END AS j, ok
  FROM (SELECT reading_id, payload, coalesce(json_valid(payload), false) AS valid
        FROM readings) v,
  LATERAL (SELECT valid AND json_type(CASE WHEN valid THEN payload END) = 'OBJECT' AS ok) o
) x
"""


def validate_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Every reading with its reject reason, or null when it passes."""
    readings = load(spark, tables, "readings").select(
        "reading_id", "device_id", "metric", "ts", "value")
    return with_reject_reason(readings, load(spark, tables, "metric_limits")).select(
        "reading_id", "device_id", "metric", "ts", "value", "reject_reason")


VALIDATE_READINGS_SQL = """
SELECT r.reading_id, r.device_id, r.metric, r.ts, r.value,
  CASE WHEN r.value IS NULL THEN 'null_value'
       WHEN NOT isfinite(r.value) THEN 'not_finite'
       WHEN l.metric IS NULL THEN 'unknown_metric'
       WHEN l.min_value IS NOT NULL AND r.value < l.min_value THEN 'below_min'
       WHEN l.max_value IS NOT NULL AND r.value > l.max_value THEN 'above_max'
  END AS reject_reason
FROM readings r LEFT JOIN metric_limits l ON r.metric = l.metric
"""


def deduplicate_readings(spark: SparkSession, tables: str) -> DataFrame:
    """One reading per (device_id, metric, ts): lowest reading_id, then earliest arrival."""
    return deduplicate(load(spark, tables, "readings"))


DEDUPLICATE_READINGS_SQL = """
SELECT reading_id, device_id, metric, ts, value, payload, received_at
FROM readings
QUALIFY row_number() OVER (PARTITION BY device_id, metric, ts
                           ORDER BY reading_id, received_at, payload NULLS LAST, value NULLS LAST) = 1
"""
