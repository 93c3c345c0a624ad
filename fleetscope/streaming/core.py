"""Micro-batch machinery shared by the reading streams.

The stream is the readings in arrival order: received_at, then reading_id.
Files must land in that order; a file that brings an earlier record than one
already processed stops the stream with an error that names it.
The watermark is defined per record: W(r) is the largest ts among all
records before r, minus the allowed lateness. Spark's built-in watermark
advances only between micro-batches, so results would depend on how the
input happens to be cut into batches. Here every micro-batch instead
computes the exact per-record watermark with the bucketed prefix scan
(`operators.scan.prior_max`) seeded with the state of earlier batches, so a
stop and restart at any point gives the same result.

State lives under the query's checkpoint folder, one version per batch id
(`state/<name>/batch_id=N`). A batch reads the latest version before its
own id and writes its own with dynamic partition overwrite, so a batch
that is replayed after a failure recomputes and replaces exactly what it
wrote the first time. Sinks use the same per-batch overwrite, which makes
the foreachBatch writes idempotent.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamReader

from fleetscope.functions.time import (
    MICROS_PER_HOUR, MICROS_PER_MINUTE, MICROS_PER_SECOND, floor_to, micros,
)
from fleetscope.operators.scan import prior_max
from fleetscope.session import list_dir_names, path_is_file
from fleetscope.sources.schemas import READINGS
from fleetscope.sources.store import read_partitioned, write_partitioned

LATENESS_US = 10 * MICROS_PER_MINUTE
ARRIVAL_ORDER = ("received_at", "reading_id")

# New bytes that one micro-batch takes at most.
TRIGGER_BYTES = 256 << 30
# Ids seen are stored by ranges of this many; ids rise roughly with arrival,
# so a batch touches few ranges.
SEEN_RANGE = 1 << 24
SEEN = T.StructType([T.StructField("reading_id", T.LongType()),
                     T.StructField("first_received", T.TimestampType())])
SEEN_PARTITIONS = (T.StructField("id_range", T.LongType()), T.StructField("batch_id", T.LongType()))
# More ranges than this are read as one span from the lowest to the highest.
LISTED_RANGES = 1_000
# How far the stream has come: its largest ts, and the last record's place.
REACH = T.StructType([T.StructField("max_ts_us", T.LongType()),
                      T.StructField("received_us", T.LongType()),
                      T.StructField("reading_id", T.LongType())])


class ArrivalOrderError(ValueError):
    """A file brought a record that belongs before those already processed."""


def arrival_buckets() -> list[Column]:
    return [floor_to("received_at", MICROS_PER_HOUR),
            floor_to("received_at", MICROS_PER_SECOND)]


def stream_path(spark: SparkSession, path: str) -> str:
    """The file source lists folders; a single file is read through a glob
    that matches only that file."""
    if path_is_file(spark, path):
        return path[:-1] + f"[{path[-1]}]"
    return path


def bounded(reader: DataStreamReader, max_files_per_trigger: int | None) -> DataStreamReader:
    """Bound each micro-batch, by files if a number is given, else by bytes,
    so that a long backlog is not taken in at once."""
    if max_files_per_trigger:
        return reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.option("maxBytesPerTrigger", TRIGGER_BYTES)


def readings_stream(spark: SparkSession, source: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Readings landed under `source` as a stream, with the declared schema
    and `_file`, the file that each came in."""
    reader = spark.readStream.schema(READINGS)
    return (bounded(reader, max_files_per_trigger).parquet(stream_path(spark, source))
            .select("*", F.col("_metadata.file_path").alias("_file")))


def run_available(stream: DataFrame, checkpoint: str,
                  handler: Callable[[DataFrame, int], None]):
    """Process everything available now through `handler`, then stop."""
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", f"{checkpoint}/progress")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


# ----------------------------------------------------------------- state
def _state_root(checkpoint: str, name: str) -> str:
    return f"{checkpoint}/state/{name}"


def load_state(spark: SparkSession, checkpoint: str, name: str, schema: T.StructType,
               batch_id: int) -> DataFrame:
    """The latest version of a state table written before `batch_id`."""
    root = _state_root(checkpoint, name)
    ids = [int(n.split("=", 1)[1]) for n in list_dir_names(spark, root)
           if n.startswith("batch_id=")]
    earlier = [i for i in ids if i < batch_id]
    if not earlier:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/batch_id={max(earlier)}")


def save_state(df: DataFrame, checkpoint: str, name: str, batch_id: int) -> None:
    write_partitioned(df.withColumn("batch_id", F.lit(batch_id)),
                      _state_root(checkpoint, name), ("batch_id",))


def load_reach(spark: SparkSession, checkpoint: str, batch_id: int) -> Row:
    """How far the stream had come before this batch (nulls at its start)."""
    row = load_state(spark, checkpoint, "reach", REACH, batch_id).first()
    return row or Row(max_ts_us=None, received_us=None, reading_id=None)


def reach_after(batch: DataFrame, before: Row) -> DataFrame:
    """How far the stream has come with `batch`; one row."""
    earlier = batch.sparkSession.createDataFrame([before], REACH)
    places = batch.select(micros("ts").alias("max_ts_us"), micros("received_at").alias("received_us"),
                          "reading_id").unionByName(earlier)
    last = F.max(F.struct("received_us", "reading_id")).alias("last")
    return places.agg(F.max("max_ts_us").alias("max_ts_us"), last).select(
        "max_ts_us", "last.received_us", "last.reading_id")


def refuse_unordered(batch: DataFrame, seen: DataFrame, before: Row) -> None:
    """Stop if `batch` holds a record that belongs before the last one of the
    batches before it. A repeat of a record already processed is harmless."""
    if before["received_us"] is None:
        return
    received, last = micros("received_at"), before["received_us"]
    early = (batch.filter((received < last) | ((received == last)
                                               & (F.col("reading_id") < before["reading_id"])))
             .join(seen, "reading_id", "left")
             .filter("first_received is null or first_received > received_at")
             .select("_file", "reading_id").take(1))
    if early:
        raise ArrivalOrderError(
            f"file {early[0]['_file']} holds record {early[0]['reading_id']}, which belongs "
            "before records of files already processed; land files in their order")


# ------------------------------------------------------- per-record flags
def with_watermark(batch: DataFrame, prior_max_us: int | None) -> DataFrame:
    """Add `_g_us`, the largest ts (micros) before each record in the stream,
    and `late`, true when ts is below that minus the allowed lateness."""
    scanned = prior_max(batch, micros("ts"), "_g_in", [], ARRIVAL_ORDER, arrival_buckets())
    g = F.col("_g_in")
    if prior_max_us is not None:
        g = F.greatest(g, F.lit(prior_max_us))
    return (scanned.withColumn("_g_us", g).drop("_g_in")
            .withColumn("late", F.col("_g_us").isNotNull()
                        & (micros("ts") < F.col("_g_us") - LATENESS_US)))


def _id_range() -> Column:
    return F.floor(F.col("reading_id") / SEEN_RANGE).cast("long")


def load_seen(spark: SparkSession, checkpoint: str, batch: DataFrame, batch_id: int) -> DataFrame:
    """Ids of earlier batches, in the id ranges that this batch touches."""
    root = _state_root(checkpoint, "seen")
    if not list_dir_names(spark, root):
        return spark.createDataFrame([], SEEN)
    ranges = [r[0] for r in batch.select(_id_range()).distinct().take(LISTED_RANGES + 1)]
    touched = F.col("id_range").isin(ranges)
    if len(ranges) > LISTED_RANGES:
        touched = F.col("id_range").between(*batch.agg(F.min(_id_range()), F.max(_id_range())).first())
    return (read_partitioned(spark, root, SEEN, SEEN_PARTITIONS)
            .filter(touched & (F.col("batch_id") < batch_id)).select(*SEEN.fieldNames()))


def save_seen(batch: DataFrame, seen: DataFrame, checkpoint: str, batch_id: int) -> None:
    """Add the batch's new ids, late ones included, to those seen."""
    new = (batch.groupBy("reading_id").agg(F.min("received_at").alias("first_received"))
           .join(seen, "reading_id", "left_anti"))
    write_partitioned(new.select(*SEEN.fieldNames(), _id_range().alias("id_range"),
                                 F.lit(batch_id).cast("long").alias("batch_id")),
                      _state_root(checkpoint, "seen"), ("id_range", "batch_id"))


def with_redelivery(batch: DataFrame, seen: DataFrame) -> DataFrame:
    """Add `redelivered`: the reading_id arrived earlier in the stream.

    `seen` holds the ids of all earlier batches, whatever their ts and even if
    they were late. Within the batch the first arrival of an id wins; ties are
    broken by all other columns, so that a rerun keeps the same row.
    """
    w = Window.partitionBy("reading_id").orderBy(
        *ARRIVAL_ORDER, "ts", "device_id", "metric", F.col("value").asc_nulls_last(),
        F.col("payload").asc_nulls_last())
    marked = batch.join(seen.select("reading_id", F.lit(True).alias("_seen")), "reading_id", "left")
    return (marked.withColumn("redelivered", F.coalesce("_seen", F.lit(False))
                              | (F.row_number().over(w) > 1))
            .drop("_seen"))
