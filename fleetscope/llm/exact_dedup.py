"""Exact deduplication of texts as a stream with state that never expires.

The stream reads document files as they land. Its state, kept on disk by
RocksDB and saved with the checkpoint, holds for every distinct text the
digest, the smallest document id and where that document lies (file and row).
A text that meets a known digest is a hit, and its full bytes are compared
with those of the document that the state points to. Texts that share a
digest but not their bytes are told apart by the bytes themselves.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetscope.llm.tables import new_folder, written
from fleetscope.sources.tables import table_path
from fleetscope.streaming.core import stream_path

# State on disk, without the room that RocksDB otherwise reserves for each of
# its many small stores.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
# New bytes that one micro-batch takes at most.
TRIGGER_BYTES = 1 << 40


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _keyed(docs: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    """Each row's digest and place: its id (nulls last), file and row."""
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id",
                     F.xxhash64("_metadata.file_path").alias("file"),
                     F.col("_metadata.row_index").alias("row"))
    text = normalised(F.col("text"))
    return docs.select(digest(text).alias("digest"), place.alias("place"), text.alias("full"))


def update_groups(spark: SparkSession, source: str, folder: str,
                  digest: Callable[[Column], Column] = sha256,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in the new files under `source`; return all groups so far.

    A group has `digest`, `first` (the place of its smallest id) and `n`, its
    rows. `folder` holds the checkpoint and the changed groups of each
    micro-batch, so a later call continues where this one ended.
    """
    schema = T.StructType([T.StructField("doc_id", T.LongType()),
                           T.StructField("text", T.StringType())])
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", TRIGGER_BYTES)
    groups = (_keyed(reader.parquet(stream_path(spark, source)), digest)
              .groupBy("digest").agg(F.min("place").alias("first"), F.count("*").alias("n")))

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/groups/batch_id={batch_id}")

    before = {k: spark.conf.get(k, None) for k in STATE_STORE}
    for k, v in STATE_STORE.items():
        spark.conf.set(k, v)
    try:
        query = (groups.writeStream.outputMode("update").foreachBatch(store)
                 .option("checkpointLocation", f"{folder}/progress")
                 .trigger(availableNow=True).start())
        query.awaitTermination()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    # A group's first place only falls and its size only grows.
    return (spark.read.schema(groups.schema).parquet(f"{folder}/groups")
            .groupBy("digest").agg(F.min("first").alias("first"), F.max("n").alias("n")))


def find_copies(spark: SparkSession, source: str, folder: str,
                digest: Callable[[Column], Column] = sha256,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Every row of the document files with the row that stands for its text.

    Returns doc_id, keep_id (smallest id with the same text), group_size,
    kept, text_digest, and the row's place (file, row). Null and empty texts
    are one group. Of rows that repeat an id and a text, one is kept. Rows
    without an id come last in a group.
    """
    groups = written(update_groups(spark, source, folder, digest, max_files_per_trigger),
                     new_folder(spark, "exact_dedup"))
    rows = _keyed(spark.read.parquet(source).select("doc_id", "text", "_metadata"), digest)
    hits = written(rows.join(groups.filter("n > 1"), "digest"), new_folder(spark, "exact_dedup"))
    held = (hits.filter(F.col("place") == F.col("first"))
            .select("digest", F.col("full").alias("held")))
    collided = written(hits.filter(F.col("place") != F.col("first")).join(held, "digest")
                       .filter(F.col("full") != F.col("held")).select("digest"),
                       new_folder(spark, "exact_dedup")).distinct()

    alike = rows.select("digest", "place").join(groups, "digest").join(
        collided, "digest", "left_anti")
    apart = rows.join(collided, "digest", "left_semi")
    by_bytes = apart.groupBy("full").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    apart = apart.join(by_bytes, "full").select("digest", "place", "first", "n")
    return alike.unionByName(apart).select(
        F.col("place.doc_id").alias("doc_id"), F.col("first.doc_id").alias("keep_id"),
        F.col("n").alias("group_size"), (F.col("place") == F.col("first")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_digest"), "place.file", "place.row")


def first_copies(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """The rows of the document files that stand for their text, all columns."""
    docs = spark.read.parquet(source)
    placed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"),
                         F.xxhash64("_metadata.file_path").alias("file"),
                         F.col("_metadata.row_index").alias("row"))
    copies = find_copies(spark, source, folder).filter(~F.col("kept")).select("file", "row")
    return placed.join(copies, ["file", "row"], "left_anti").select("document.*")


def document_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with the id that stays for its text."""
    found = find_copies(spark, table_path(tables, "documents"), new_folder(spark, "exact_dedup"))
    return found.select("doc_id", "keep_id", "group_size", "kept",
                        F.col("text_digest").alias("text_sha256"))
