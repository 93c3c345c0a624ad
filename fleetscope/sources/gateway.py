"""Unpacking of gateway batches into one reading per element.

A body is JSON: {"gw", "seq", "sent", "readings": [{"dev", "m", "t", "v"}]}.
It is parsed into a VARIANT, which keeps each value's JSON type, so a field
is only taken when its JSON type is the declared one: "v": "NaN" is a string
and gives a null value, not NaN. A body that is not valid JSON, or has no
readings array, makes the batch unreadable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.payload import strict_json

_NUMBER_TYPES = ("BIGINT", "DOUBLE")
# 0001-01-01 and 9999-12-31 in epoch milliseconds.
MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


def _json_type(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def _typed(v: Column, path: str, spark_type: str, kind: str) -> Column:
    t = _json_type(v, path)
    if kind == "integer":
        ok = t == F.lit("BIGINT")
    elif kind == "number":
        ok = t.isin(*_NUMBER_TYPES) | t.startswith("DECIMAL")
    else:
        ok = t == F.lit("STRING")
    return F.when(ok, F.try_variant_get(v, path, spark_type))


def _instant(millis: Column) -> Column:
    """Epoch milliseconds as an instant; null outside the years 1 to 9999,
    such as for a time written in nanoseconds."""
    return F.when(millis.between(*MILLIS_RANGE), F.timestamp_millis(
        F.greatest(F.least(millis, F.lit(MILLIS_RANGE[1])), F.lit(MILLIS_RANGE[0]))))


def unpack_batches(batches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return (readings, quarantine) for a gateway_batches DataFrame.

    Rows with one batch_id are copies of one batch and count once. Readings
    carry batch_id, 0-based position, gateway_id, received_at, device_id,
    metric, ts and value; the quarantine holds unreadable batches with their
    raw body.
    """
    one_each = batches.dropDuplicates(["batch_id"])
    parsed = strict_json(one_each, "body", "_body").withColumn(
        "_items", F.try_variant_get("_body", "$.readings", "array<variant>"))
    quarantine = (parsed.filter(F.col("_items").isNull())
                  .select("batch_id", "gateway_id", "received_at", "body"))
    items = (parsed.filter(F.col("_items").isNotNull())
             .select("batch_id", "gateway_id", "received_at",
                     F.posexplode("_items").alias("position", "_e")))
    e = F.col("_e")
    readings = items.select(
        "batch_id", F.col("position").cast("int").alias("position"), "gateway_id",
        "received_at",
        _typed(e, "$.dev", "bigint", "integer").alias("device_id"),
        _typed(e, "$.m", "string", "string").alias("metric"),
        _instant(_typed(e, "$.t", "bigint", "integer")).alias("ts"),
        _typed(e, "$.v", "double", "number").alias("value"))
    return readings, quarantine
