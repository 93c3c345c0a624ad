"""A log of the states that devices go through, loss of contact included.

The stream is the heartbeats in order of their device time, then heartbeat_id.
A device keeps the state of its latest heartbeat for three hours at most, then
it is without contact. Each change is one event, written once nothing that is
still to come can alter it: a later heartbeat of the same instant would replace
the state, so changes at the stream's very last instant are kept in the state
and only shown by `read_state_changes`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetscope.functions.time import micros
from fleetscope.operators.scan import prior_max
from fleetscope.operators.series import time_buckets
from fleetscope.plans.monitoring import NO_CONTACT, STATE_HOLDS_US
from fleetscope.session import job_folder, list_dir_names
from fleetscope.sources.schemas import HEARTBEATS
from fleetscope.sources.store import read_partitioned, write_partitioned
from fleetscope.sources.tables import table_path
from fleetscope.streaming.core import (
    REACH, bounded, load_reach, load_seen, load_state, reach_after, refuse_unordered,
    run_available, save_seen, save_state, stream_path,
)

CHANGES = T.StructType([
    T.StructField("device_id", T.LongType()),
    T.StructField("changed_at", T.TimestampType()),
    T.StructField("old_state", T.StringType()),
    T.StructField("new_state", T.StringType()),
])
BATCH = T.StructField("batch_id", T.LongType())
# A device's latest heartbeat, the state before it, and whether the change to
# its state and the loss of contact after it have been written.
LATEST = T.StructType([
    T.StructField("device_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("heartbeat_id", T.LongType()),
    T.StructField("state", T.StringType()),
    T.StructField("old_state", T.StringType()),
    T.StructField("written", T.BooleanType()),
    T.StructField("lost", T.BooleanType()),
])


def heartbeats_stream(spark: SparkSession, source: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Heartbeats landed under `source` as a stream. Their device time takes the
    place of an arrival time, and their id that of a reading's, so that order
    and repeats are checked as for readings."""
    reader = bounded(spark.readStream.schema(HEARTBEATS), max_files_per_trigger)
    return (reader.parquet(stream_path(spark, source))
            .filter("device_id is not null and ts is not null and state is not null")
            .select("device_id", "ts", F.col("ts").alias("received_at"),
                    F.col("heartbeat_id").alias("reading_id"),
                    F.lower(F.trim("state")).alias("state"), F.col("_metadata.file_path").alias("_file")))


def _change(at_us: Column, old: Column, new: Column) -> list[Column]:
    return [F.col("device_id"), F.timestamp_micros(at_us).alias("changed_at"),
            old.alias("old_state"), new.alias("new_state")]


def with_old_state(beats: DataFrame, latest: DataFrame) -> DataFrame:
    """The beats of a batch and each device's latest one before it, in one row
    per instant, with the heartbeat before (`_prev`) and the state left."""
    earlier = latest.withColumn("known", F.lit(True))
    new = beats.select("device_id", "ts", F.col("reading_id").alias("heartbeat_id"), "state")
    rows = (new.unionByName(earlier, allowMissingColumns=True).groupBy("device_id", "ts")
            .agg(F.max(F.struct("heartbeat_id", "state")).alias("_last"),
                 F.max("old_state").alias("_stored"),
                 *[F.coalesce(F.max(c), F.lit(False)).alias(c) for c in ("known", "written", "lost")])
            .select("device_id", "ts", "_last.*", "_stored", "known", "written", "lost"))
    scanned = prior_max(rows, F.struct("ts", "state", "lost"), "_prev", ["device_id"], [F.col("ts")],
                        time_buckets())
    silent = micros("ts") - micros("_prev.ts") > STATE_HOLDS_US
    old = (F.when(F.col("known"), F.col("_stored")).when(silent, F.lit(NO_CONTACT))
           .otherwise(F.col("_prev.state")))
    return scanned.withColumn("old_state", old).withColumn("_silent", F.coalesce(silent, F.lit(False)))


def state_changes_handler(spark: SparkSession, out: str, checkpoint: str):
    """Per batch: the changes that became certain, each written once."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        before = load_reach(spark, checkpoint, batch_id)
        seen = load_seen(spark, checkpoint, batch, batch_id)
        refuse_unordered(batch, seen, before)
        reach = reach_after(batch, before).first()
        new = batch
        if before["received_us"] is not None:
            # What is left of earlier instants are repeats.
            at, last_us = micros("ts"), before["received_us"]
            new = batch.filter((at > last_us) | ((at == last_us)
                                                 & (F.col("reading_id") > before["reading_id"])))
        latest = load_state(spark, checkpoint, "latest", LATEST, batch_id)
        rows = with_old_state(new, latest).persist()

        now = F.lit(reach["max_ts_us"])
        certain = micros("ts") < now
        changed = rows.filter(certain & ~F.col("written") & ~F.col("old_state").eqNullSafe(F.col("state")))
        ended = rows.filter(F.col("_silent") & ~F.col("_prev.lost") & (F.col("_prev.state") != NO_CONTACT))
        last = (rows.groupBy("device_id")
                .agg(F.max(F.struct("ts", "heartbeat_id", "state", "old_state", "lost")).alias("_last"))
                .select("device_id", "_last.*").withColumn("written", certain)
                .withColumn("_silent", now - micros("ts") > STATE_HOLDS_US))
        going_on = last.filter(F.col("_silent") & ~F.col("lost") & (F.col("state") != NO_CONTACT))
        gone = F.lit(NO_CONTACT)
        events = (changed.select(*_change(micros("ts"), F.col("old_state"), F.col("state")))
                  .unionByName(ended.select(*_change(micros("_prev.ts") + STATE_HOLDS_US,
                                                     F.col("_prev.state"), gone)))
                  .unionByName(going_on.select(*_change(micros("ts") + STATE_HOLDS_US,
                                                        F.col("state"), gone))))
        write_partitioned(events.withColumn("batch_id", F.lit(batch_id).cast("long")),
                          f"{out}/changes", ("batch_id",))
        save_state(last.withColumn("lost", F.col("lost") | F.col("_silent")).select(*LATEST.fieldNames()),
                   checkpoint, "latest", batch_id)
        save_seen(batch, seen, checkpoint, batch_id)
        save_state(spark.createDataFrame([reach], REACH), checkpoint, "reach", batch_id)
        rows.unpersist()
        batch.unpersist()
    return handle


def read_state_changes(spark: SparkSession, out: str, checkpoint: str) -> DataFrame:
    """All changes so far, those of the stream's last instant included."""
    if not list_dir_names(spark, f"{checkpoint}/state/latest"):
        return spark.createDataFrame([], CHANGES)
    latest = load_state(spark, checkpoint, "latest", LATEST, 1 << 62)
    open_changes = latest.filter(~F.col("written") & ~F.col("old_state").eqNullSafe(F.col("state")))
    shown = open_changes.select(*_change(micros("ts"), F.col("old_state"), F.col("state")))
    if not list_dir_names(spark, f"{out}/changes"):
        return shown
    return read_partitioned(spark, f"{out}/changes", CHANGES, (BATCH,)).drop("batch_id").unionByName(shown)


def stream_state_changes(spark: SparkSession, tables: str, folder: str | None = None,
                         source: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming log of device state changes, to notify operators: one event per
    change, with the state before it (null for a device's first heartbeat).

    Heartbeats without a device, time or state are left out. Files must land in
    order of ts; one that brings an earlier heartbeat, repeats aside, stops the
    stream with an error that names it.
    """
    base = folder or job_folder(spark, "stream_state_changes", tables)
    checkpoint = f"{base}/checkpoint"
    stream = heartbeats_stream(spark, source or table_path(tables, "heartbeats"), max_files_per_trigger)
    run_available(stream, checkpoint, state_changes_handler(spark, base, checkpoint))
    return read_state_changes(spark, base, checkpoint)


STREAM_STATE_CHANGES_SQL = """
WITH b AS (
  SELECT device_id, ts, lower(trim(arg_max(state, heartbeat_id))) AS state
  FROM heartbeats WHERE state IS NOT NULL GROUP BY 1, 2
), s AS (
  SELECT device_id, ts, state FROM b
  UNION ALL
  SELECT device_id, ts + INTERVAL 3 HOUR, 'no_contact'
  FROM (SELECT *, lead(ts) OVER (PARTITION BY device_id ORDER BY ts) AS next_ts FROM b) n
  WHERE coalesce(next_ts, (SELECT max(ts) FROM b)) > ts + INTERVAL 3 HOUR
), c AS (
  SELECT *, lag(state) OVER (PARTITION BY device_id ORDER BY ts) AS old_state FROM s
)
SELECT device_id, ts AS changed_at, old_state, state AS new_state
FROM c WHERE old_state IS DISTINCT FROM state
"""
