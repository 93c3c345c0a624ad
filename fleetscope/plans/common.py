"""Table loading shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetscope.sources.schemas import TABLES
from fleetscope.sources.tables import read_table, table_path


def load(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Table `name` from the folder `tables`, read with its declared schema."""
    return read_table(spark, table_path(tables, name), TABLES[name])
