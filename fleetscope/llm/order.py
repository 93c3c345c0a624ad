"""Positions of rows in a sorted table that no single machine could hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.llm.tables import new_folder, written


def numbered(df: DataFrame, group: str, order: list[Column]) -> DataFrame:
    """`df` with the `position` of each row in its group, from 0, and the
    group's `size`.

    Rows are dealt out by ranges of (group, order), so a group that holds most
    of them is split like any other. A row's position is its place in its range
    plus the rows of the group in earlier ranges. `group` must not be null;
    rows that tie in `order` follow each other in any order.
    """
    folder = new_folder(df.sparkSession, "order")
    # Stored first, because ranges are drawn from a sample of all rows, which
    # would compute them twice; and again, so that a range sorted anew after a
    # loss cannot change places.
    placed = written(
        written(df, f"{folder}/rows").repartitionByRange(F.col(group), *order).sortWithinPartitions(F.col(group), *order)
        .withColumn("_row", F.monotonically_increasing_id())
        .withColumn("_range", F.shiftright("_row", 33)), f"{folder}/placed")
    ranges = placed.groupBy(group, "_range").agg(F.count("*").alias("_n"), F.min("_row").alias("_first"))
    whole = Window.partitionBy(group)
    before = F.sum("_n").over(whole.orderBy("_range")) - F.col("_n")
    offsets = ranges.select(group, "_range", (before - F.col("_first")).alias("_offset"),
                            F.sum("_n").over(whole).alias("size"))
    return (placed.join(offsets, [group, "_range"])
            .withColumn("position", F.col("_row") + F.col("_offset"))
            .drop("_row", "_range", "_offset"))
