"""Downsampling of readings into fixed UTC windows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.time import floor_to
from fleetscope.functions.values import is_usable


def _stats(value: str = "value"):
    return [F.count(value).alias("n_readings"), F.min(value).alias("min_value"),
            F.max(value).alias("max_value"), F.sum(value).alias("total")]


def downsample(readings: DataFrame, keys, width_us: int) -> DataFrame:
    """Count, min, max and total of usable values per key and tumbling window.

    A window is [window_start, window_start + width); a reading exactly on a
    boundary opens the new window. Aggregation is partial (map-side) before
    the shuffle, so a hot device or metric only costs its partial rows.
    """
    usable = readings.filter(is_usable("value"))
    start = floor_to("ts", width_us)
    return (usable.groupBy(*keys, start.alias("window_start"))
            .agg(*_stats())
            .select(*keys, "window_start",
                    F.timestamp_micros(F.unix_micros("window_start") + width_us)
                    .alias("window_end"),
                    "n_readings", "min_value", "max_value", "total"))


def downsample_sliding(readings: DataFrame, keys, width_us: int,
                       slide_us: int) -> DataFrame:
    """Sliding windows [s, s + width) for every s on a multiple of the slide.

    Each reading belongs to width/slide windows. Instead of copying every
    reading that many times, readings are first reduced to one partial row
    per key and slide-sized pane (count, min, max, sum); only the panes are
    fanned out to the windows that contain them and merged.
    """
    if width_us % slide_us:
        raise ValueError("window width must be a multiple of the slide")
    panes = downsample(readings, keys, slide_us)
    per = width_us // slide_us
    fanned = panes.select(
        *keys, "n_readings", "min_value", "max_value", "total",
        F.explode(F.sequence(F.lit(0), F.lit(per - 1))).alias("_k"),
        F.unix_micros("window_start").alias("_pane_us"))
    start_us = F.col("_pane_us") - F.col("_k") * F.lit(slide_us)
    return (fanned.groupBy(*keys, F.timestamp_micros(start_us).alias("window_start"))
            .agg(F.sum("n_readings").alias("n_readings"),
                 F.min("min_value").alias("min_value"),
                 F.max("max_value").alias("max_value"),
                 F.sum("total").alias("total"))
            .select(*keys, "window_start",
                    F.timestamp_micros(F.unix_micros("window_start") + width_us)
                    .alias("window_end"),
                    "n_readings", "min_value", "max_value", "total"))
