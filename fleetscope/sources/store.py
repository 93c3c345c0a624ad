"""Day-partitioned Parquet tables of readings.

Writes use dynamic partition overwrite: a run replaces exactly the day
partitions present in its input and leaves other days alone, so rerunning a
job never duplicates rows. Rows are dealt out by partition before the write,
with large partitions split, so the number of files follows the data's size.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fleetscope.functions.time import utc_day
from fleetscope.session import list_dir_names, shared_folder

MAX_RECORDS_PER_FILE = 5_000_000


def with_day(df: DataFrame, ts: str = "ts") -> DataFrame:
    """Add `day`, the UTC date of `ts`."""
    return df.withColumn("day", utc_day(ts))


def write_partitioned(df: DataFrame, path: str, partition_by=("day",)) -> None:
    """Write Parquet partitioned by `partition_by`, replacing only the
    partitions present in `df`."""
    (df.hint("rebalance", *partition_by).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
     .partitionBy(*partition_by).parquet(path))


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType,
                     partition_fields=(T.StructField("day", T.DateType()),)) -> DataFrame:
    """Read a partitioned table back with its declared schema."""
    full = T.StructType(list(schema.fields) + list(partition_fields))
    return spark.read.schema(full).parquet(path)


def empty_days(spark: SparkSession, path: str, schema: T.StructType, days: list) -> None:
    """Replace what is stored for each of `days` by no rows."""
    stored = set(list_dir_names(spark, path))
    for name in (f"day={day}" for day in days):
        if name in stored:
            spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{path}/{name}")


def store_by_day(df: DataFrame, path: str) -> None:
    """Write readings partitioned by the UTC day of ts."""
    write_partitioned(with_day(df), path)


def stored(df: DataFrame, job: str) -> DataFrame:
    """`df` written to a fresh folder of `job` and read back, so that the steps
    that use it do not each compute it again."""
    spark = df.sparkSession
    folder = f"{shared_folder(spark)}/{job}/{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
