"""Removal of byte sequences that occur more than once, by suffix arrays.

A window is a fixed number of bytes of one document. Every byte under a window
that also starts anywhere else goes, in all its places.

1. Each window is known by the smallest hash among the short byte runs inside
   it. Neighbouring windows mostly share it, and form a stretch. Equal windows
   have equal hashes wherever they lie, so only stretches whose hash occurs
   more than once can hold repeats, and copies of a stretch count as one.
2. The different stretches of each hash come together. Some megabytes at a
   time form a shard, whose suffix array and common prefixes show the windows
   that occur twice. Where a shard ends amid the stretches of one hash, the
   next shard is merged with it by binary search.
3. What was found returns to all documents that have the stretch.

A run of bytes that very many different texts surround, such as a licence line
in every file, would bring too many stretches together. Their windows are
counted one by one instead, by digest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm.substring_dedup import _sliding_min
from fleetscope.llm.suffix_arrays import common_prefixes, find_windows, suffix_array, words_at
from fleetscope.llm.tables import load_text_table, new_folder, written
from fleetscope.llm.words import byte_run_hashes

WINDOW_BYTES = 200
# Bytes of the runs whose hashes windows are known by.
RUN_BYTES = 32
# Bytes of text whose windows are hashed, or sorted, at a time.
BLOCK_BYTES = 1 << 22
SHARD_BYTES = 1 << 21
# Different stretches that one hash brings together at most.
CROWD = 20_000

# No UTF-8 text has this byte, so no window of a stretch reaches the next one.
GAP = b"\xff"
PLACE = "id long, version long, start long, windows int"
CUTS = f"{PLACE}, key long, digest long"


def _bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def stretches(texts: list[bytes], width: int) -> tuple[np.ndarray, ...]:
    """The stretches of some texts: text, start, windows, hash and digest."""
    data = b"".join(texts)
    first = np.cumsum([0] + [len(t) for t in texts])
    count = len(data) - width + 1
    if count < 1:
        return tuple(np.empty(0, np.int64) for _ in range(5))
    run = min(RUN_BYTES, width // 4)
    hashes = byte_run_hashes(np.frombuffer(data, np.uint8), run)
    least = _sliding_min(hashes, width - run + 1)
    # A stretch ends with its hash, after the run that has it, and with its text.
    new = np.ones(count, bool)
    new[1:] = (least[1:] != least[:-1]) | (hashes[:count - 1] == least[:-1])
    for edge in (first[:-1], np.maximum(first[:-1], first[1:] - width + 1)):
        new[edge[edge < count]] = True
    start = np.flatnonzero(new)
    stop = np.r_[start[1:], count]
    text = np.searchsorted(first, start, "right") - 1
    inside = start + width <= first[text + 1]
    start, stop, text = start[inside], stop[inside], text[inside]
    view = memoryview(data)
    digest = np.fromiter((xxhash.xxh3_64_intdigest(view[a:b]) for a, b in
                          zip(start.tolist(), (stop + width - 1).tolist())), np.uint64, len(start))
    return text, start - first[text], stop - start, least[start].view(np.int64), digest.view(np.int64)


def _blocks(batch: pa.RecordBatch, width: int) -> Iterator[tuple[list, list, list]]:
    """Rows, offsets and bytes of a batch's texts, a block at a time; a longer
    text is dealt out over blocks that overlap by less than a window."""
    rows, offsets, parts, size = [], [], [], 0
    for row, text in enumerate(batch.column("text")):
        data = _bytes(text.as_py())
        for offset in range(0, max(1, len(data) - width + 1), BLOCK_BYTES):
            rows.append(row)
            offsets.append(offset)
            parts.append(data[offset:offset + BLOCK_BYTES + width - 1])
            size += len(parts[-1])
            if size >= BLOCK_BYTES:
                yield rows, offsets, parts
                rows, offsets, parts, size = [], [], [], 0
    yield rows, offsets, parts


def _cuts(docs: DataFrame, width: int) -> DataFrame:
    """Every stretch of every document, with its place."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, offsets, parts in _blocks(batch, width):
                part, start, windows, key, digest = stretches(parts, width)
                row = pa.array(np.array(rows, np.int64)[part])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(row), batch.column("version").take(row),
                     pa.array(start + np.array(offsets, np.int64)[part]),
                     pa.array(windows.astype(np.int32)), pa.array(key), pa.array(digest)],
                    names=["id", "version", "start", "windows", "key", "digest"])

    return docs.mapInArrow(cut, CUTS)


class Shard:
    """Stretches of neighbouring hashes with their suffix array."""

    def __init__(self, rows: list[tuple], width: int):
        self.keys, self.digests, copies, parts = zip(*rows)
        self.width = width
        text = np.frombuffer(GAP.join(parts) + GAP, np.uint8)
        size = np.array([len(p) for p in parts])
        self.first = np.cumsum(size + 1) - size - 1
        self.count = size - width + 1
        self.words = words_at(text)
        self.order = suffix_array(self.words)
        before, shared = common_prefixes(text, self.words, self.order)
        again = np.flatnonzero(shared >= width)
        self.repeated = np.zeros(len(text), bool)
        self.repeated[again] = self.repeated[before[again]] = True
        for i in np.flatnonzero(np.array(copies) > 1):
            self.repeated[self.first[i]:self.first[i] + self.count[i]] = True

    def merge(self, later: Shard) -> None:
        """Mark the windows that both shards have, among those of the hash at
        which they were parted."""
        own = [i for i, key in enumerate(later.keys) if key == self.keys[-1]]
        if own:
            starts = np.concatenate([np.arange(later.first[i], later.first[i] + later.count[i]) for i in own])
            there, here = find_windows(self.words, self.order, later.words, starts, self.width)
            self.repeated[here] = later.repeated[there] = True

    def repeats(self) -> pa.RecordBatch:
        """Runs of repeated windows: the stretch, the first window and their number."""
        inside = np.zeros(len(self.repeated) + 1, bool)
        for a, n in zip(self.first, self.count):
            inside[a:a + n] = self.repeated[a:a + n]
        edges = np.flatnonzero(np.diff(np.r_[False, inside]))
        start, stop = edges[::2], edges[1::2]
        row = np.searchsorted(self.first, start, "right") - 1
        return pa.RecordBatch.from_arrays(
            [pa.array(np.array(self.keys, np.int64)[row]), pa.array(np.array(self.digests, np.int64)[row]),
             pa.array(start - self.first[row]), pa.array(stop - start)],
            names=["key", "digest", "skip", "n"])


def _packed(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """The wanted stretches with their bytes."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, found in zip(batch.column("text").to_pylist(), batch.column("s").to_pylist()):
                data = _bytes(text)
                rows = [(s["key"], s["digest"], s["copies"], s["crowded"],
                         data[s["start"]:s["start"] + s["windows"] + width - 1]) for s in found]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (
                        pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.binary()))],
                    names=["key", "digest", "copies", "crowded", "part"])

    listed = wanted.groupBy("id", "version").agg(F.collect_list(F.struct(
        "key", "digest", "copies", "crowded", "start", "windows")).alias("s"))
    return docs.join(listed, ["id", "version"]).select("text", "s").mapInArrow(
        pack, "key long, digest long, copies long, crowded boolean, part binary")


REPEATS = "key long, digest long, skip long, n long"


def _repeats_in_shards(packed: DataFrame, width: int) -> DataFrame:
    """Windows of the packed stretches that occur twice, found shard by shard."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[Shard] = []
        for shard in _shards(batches, width):
            if waiting and waiting[-1].keys[-1] == shard.keys[0]:
                for earlier in waiting:
                    earlier.merge(shard)
            if waiting and waiting[-1].keys[-1] != shard.keys[-1]:
                yield from (w.repeats() for w in waiting)
                waiting = []
            waiting.append(shard)
        yield from (w.repeats() for w in waiting)

    return packed.repartition("key").sortWithinPartitions("key").mapInArrow(scan, REPEATS)


def _repeats_in_crowds(packed: DataFrame, width: int) -> DataFrame:
    """The same for stretches whose hash too many others have: each window's
    own digest is counted."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, digest, copies, part in zip(*[batch.column(c).to_pylist() for c in
                                                   ("key", "digest", "copies", "part")]):
                n, view = len(part) - width + 1, memoryview(part)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([xxhash.xxh3_128_digest(view[i:i + width]) for i in range(n)], pa.binary()),
                     *[pa.array(np.full(n, v)) for v in (key, digest, copies)], pa.array(np.arange(n))],
                    names=["window", "key", "digest", "copies", "skip"])

    each = packed.mapInArrow(cut, "window binary, key long, digest long, copies long, skip long")
    # Stored, so that the join can split the places of a very common window.
    again = written(each.groupBy("window").agg(F.sum("copies").alias("n")).filter("n > 1").select("window"),
                    new_folder(packed.sparkSession, "suffix_dedup"))
    return each.join(again, "window").select("key", "digest", "skip", F.lit(1).cast("long").alias("n"))


def _shards(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[Shard]:
    rows, size = [], 0
    for batch in batches:
        for row in zip(*[batch.column(c).to_pylist() for c in ("key", "digest", "copies", "part")]):
            rows.append(row)
            size += len(row[3])
            if size >= SHARD_BYTES:
                yield Shard(rows, width)
                rows, size = [], 0
    if rows:
        yield Shard(rows, width)


def _wanted(cuts: DataFrame) -> DataFrame:
    """One place of every different stretch whose hash occurs more than once;
    `crowded` marks hashes with more different stretches than come together."""
    folder = new_folder(cuts.sparkSession, "suffix_dedup")
    place = F.min(F.struct("id", "version", "start", "windows")).alias("place")
    different = written(cuts.groupBy("key", "digest").agg(F.count("*").alias("copies"), place),
                        f"{folder}/different")
    # Stored, so that the join can split the stretches of a very common hash.
    shared = written(different.groupBy("key").agg(F.count("*").alias("contexts"), F.sum("copies").alias("n"))
                     .filter("n > 1").select("key", (F.col("contexts") > CROWD).alias("crowded")),
                     f"{folder}/shared")
    return different.join(shared, "key").select("key", "digest", "copies", "crowded", "place.*")


def remove_repeated_bytes(docs: DataFrame, width: int = WINDOW_BYTES) -> DataFrame:
    """Documents without the bytes of windows that occur anywhere else.

    `docs` has doc_id and text; `width` is at least 8. Returns doc_id, n_bytes,
    n_removed, n_spans (removed runs) and kept, the bytes that stay, which may
    lack parts of a character. Windows are judged on the texts as given. Null
    texts are empty. Rows count each time, with or without an id: repeated rows
    lose all that is at least a window long.
    """
    spark = docs.sparkSession
    keyed = docs.select("doc_id", F.coalesce("doc_id", F.lit(0)).alias("id"),
                        F.xxhash64(F.col("doc_id").isNull(), "text").alias("version"), "text")
    texts = keyed.select("id", "version", "text")
    cuts = _cuts(texts, width)
    packed = written(_packed(texts, _wanted(cuts), width), new_folder(spark, "suffix_dedup"))
    repeats = written(_repeats_in_shards(packed.filter("not crowded"), width)
                      .unionByName(_repeats_in_crowds(packed.filter("crowded"), width)),
                      new_folder(spark, "suffix_dedup"))
    found = (cuts.join(repeats, ["key", "digest"])
             .select("id", "version", (F.col("start") + F.col("skip")).alias("start"), "n")
             .groupBy("id", "version").agg(F.collect_set(F.struct("start", "n")).alias("s")))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["n_bytes", "n_removed", "n_spans", "kept"]
        types = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        for batch in batches:
            rows = [_without(_bytes(text), spans or [], width) for text, spans in
                    zip(batch.column("text").to_pylist(), batch.column("s").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *[pa.array(c, t) for c, t in zip(zip(*rows), types)]],
                names=["doc_id", *names])

    return keyed.join(found, ["id", "version"], "left").select("doc_id", "text", "s").mapInArrow(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def _without(data: bytes, spans: list[dict], width: int) -> tuple[int, int, int, bytes]:
    kept, at, n_spans = [], 0, 0
    for start, n in sorted((s["start"], s["n"]) for s in spans):
        if start > at or not n_spans:
            kept.append(data[at:start])
            n_spans += 1
        at = max(at, start + n + width - 1)
    left = b"".join([*kept, data[at:]])
    return len(data), len(data) - len(left), n_spans, left


def documents_without_repeated_bytes(spark: SparkSession, tables: str) -> DataFrame:
    """What every document keeps when each passage of 200 bytes that occurs
    more than once goes everywhere."""
    kept = remove_repeated_bytes(load_text_table(spark, tables))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans",
                       F.sha2("kept", 256).alias("kept_sha256"))
