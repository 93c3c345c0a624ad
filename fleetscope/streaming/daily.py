"""A daily summary that is kept current as files land.

Each run takes in the files that are new since the last one, which Spark's
file source remembers in the checkpoint. Their accepted readings are stored by
UTC day and micro-batch. Only days that got new readings are summarised again,
from the store, where partition pruning leaves out all other days. Late, resent
and repeated readings are therefore counted exactly as if everything had been
read at once, in whatever order the files land.

Both tables are written with dynamic partition overwrite, so a micro-batch that
is replayed after a failure replaces what it wrote before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetscope.operators.dedupe import deduplicate
from fleetscope.plans.common import load
from fleetscope.plans.summaries import clean_day_stats, clean_readings
from fleetscope.session import job_folder, list_dir_names
from fleetscope.sources.schemas import READINGS
from fleetscope.sources.store import read_partitioned, with_day, write_partitioned
from fleetscope.sources.tables import table_path
from fleetscope.streaming.core import readings_stream, run_available

STORED = T.StructType([f for f in READINGS.fields if f.name != "payload"])
STORED_PARTITIONS = (T.StructField("day", T.DateType()), T.StructField("batch_id", T.LongType()))
SUMMARY = T.StructType([
    T.StructField("metric", T.StringType()),
    T.StructField("n_readings", T.LongType()),
    T.StructField("n_devices", T.LongType()),
    T.StructField("min_value", T.DoubleType()),
    T.StructField("max_value", T.DoubleType()),
    T.StructField("total", T.DoubleType()),
])


def summary_handler(limits: DataFrame, out: str):
    """Store a micro-batch's accepted readings and renew the days they fall on."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        tag = F.lit(batch_id).cast("long").alias("batch_id")
        new = clean_readings(batch, limits).select(*STORED.fieldNames(), tag)
        write_partitioned(with_day(new), f"{out}/readings", ("day", "batch_id"))
        stored = read_partitioned(batch.sparkSession, f"{out}/readings", STORED, STORED_PARTITIONS)
        # Partition names alone tell the days; there are as many as the calendar has.
        touched = [r.day for r in stored.filter(F.col("batch_id") == batch_id)
                   .select("day").distinct().collect()]
        if touched:
            days = stored.filter(F.col("day").isin(touched)).select(*STORED.fieldNames())
            write_partitioned(clean_day_stats(deduplicate(days)), f"{out}/summary")
    return handle


def read_summary(spark: SparkSession, out: str) -> DataFrame:
    """The summary as it stands; empty before the first reading."""
    columns = ["day", *SUMMARY.fieldNames()]
    if not list_dir_names(spark, f"{out}/summary"):
        day = T.StructField("day", T.DateType())
        return spark.createDataFrame([], T.StructType([day, *SUMMARY.fields]))
    return read_partitioned(spark, f"{out}/summary", SUMMARY).select(columns)


def incremental_daily_summary(spark: SparkSession, tables: str, folder: str | None = None,
                              source: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Readings, devices, min, max and total per UTC day and metric, brought up
    to date by summarising only days with newly landed readings.

    Readings are validated by the limits in force when they land, and of
    several with the same device, metric and instant the lowest reading_id
    counts, even if it lands later than the others.
    """
    base = folder or job_folder(spark, "incremental_daily_summary", tables)
    stream = readings_stream(spark, source or table_path(tables, "readings"), max_files_per_trigger)
    run_available(stream, f"{base}/checkpoint", summary_handler(load(spark, tables, "metric_limits"), base))
    return read_summary(spark, base)
