"""Validation of readings against the metric limits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.values import is_usable
from fleetscope.operators.joins import join_dimension


def reject_reason(value: Column, known: Column, min_value: Column,
                  max_value: Column) -> Column:
    """The first reject reason that applies, or null for an accepted reading.

    Bounds are inclusive and a null bound is not checked.
    """
    return (F.when(value.isNull(), F.lit("null_value"))
            .when(~is_usable(value), F.lit("not_finite"))
            .when(~known, F.lit("unknown_metric"))
            .when(min_value.isNotNull() & (value < min_value), F.lit("below_min"))
            .when(max_value.isNotNull() & (value > max_value), F.lit("above_max")))


def with_limits(readings: DataFrame, limits: DataFrame) -> DataFrame:
    """Attach min_value, max_value, alert_above and a known-metric flag.

    The metric text must match exactly (case and spaces count). The limits
    table is tiny and fixed, so it is broadcast behind a size check.
    """
    lim = limits.select(
        F.col("metric").alias("_lim_metric"),
        F.col("min_value").alias("_min_value"),
        F.col("max_value").alias("_max_value"),
        F.col("alert_above").alias("_alert_above"),
        F.lit(True).alias("_known"))
    joined = join_dimension(readings, lim, on=F.col("metric") == F.col("_lim_metric"))
    return joined.drop("_lim_metric").withColumn("_known", F.coalesce("_known", F.lit(False)))


def with_reject_reason(readings: DataFrame, limits: DataFrame) -> DataFrame:
    """Readings with a `reject_reason` column (null when the row passes)."""
    j = with_limits(readings, limits)
    reason = reject_reason(F.col("value"), F.col("_known"), F.col("_min_value"),
                           F.col("_max_value"))
    return j.withColumn("reject_reason", reason).drop(
        "_known", "_min_value", "_max_value", "_alert_above")


def accepted(readings: DataFrame, limits: DataFrame) -> DataFrame:
    """Only the readings that pass validation, columns unchanged."""
    return with_reject_reason(readings, limits).filter(
        F.col("reject_reason").isNull()).drop("reject_reason")
