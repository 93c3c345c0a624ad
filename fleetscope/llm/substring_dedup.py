"""Removal of word sequences that an earlier document already has.

A window is a fixed number of consecutive words. Every window has a
minimiser: the smallest hash among the short word runs inside it. Equal
windows have equal minimisers, and consecutive windows mostly share theirs,
so a stretch of such windows travels to the minimiser's bucket as one packed
string instead of one string per window. In the bucket the windows are cut
out again and sorted, which brings equal ones together exactly.

Only stretches whose minimiser occurs in several documents travel at all.
Buckets that hold very many stretches, such as those of a passage on every
page of a site, are counted by Spark window by window, with minima taken
before the shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from fleetscope.llm.tables import load_text_table, new_folder, with_text_columns, written
from fleetscope.llm.words import WORD, groups, run_hashes, word_hashes

WINDOW_WORDS = 50
# Words of the runs that minimisers are chosen from.
MINIMISER_WORDS = 6
# Windows that one packed string covers at most.
MAX_STRETCH = 256
# Packed strings that a bucket sorts in one task at most.
BUCKET_ROWS = 4_000

STRETCH = T.ArrayType(T.StructType([
    T.StructField("minimiser", T.LongType()), T.StructField("start", T.IntegerType()),
    T.StructField("windows", T.IntegerType())]))


def _sliding_min(x: np.ndarray, n: int) -> np.ndarray:
    """Minimum of every `n` neighbours, by doubling."""
    size = 1
    while size * 2 <= n:
        x = np.minimum(x[:-size], x[size:])
        size *= 2
    return np.minimum(x[:len(x) - (n - size)], x[n - size:]) if n > size else x


def stretches(texts: list, window: int) -> pa.Array:
    """For each text its stretches: runs of windows that share a minimiser."""
    run = min(MINIMISER_WORDS, window)
    hashes, first = word_hashes(texts)
    count = np.maximum(np.diff(first) - window + 1, 0)
    offsets = np.zeros(len(texts) + 1, np.int32)
    if not count.sum():
        return pa.array([[]] * len(texts), to_arrow_type(STRETCH))
    least = _sliding_min(run_hashes(hashes, run), window - run + 1)
    text = np.repeat(np.arange(len(texts)), count)
    begin = np.cumsum(count) - count
    start = np.arange(len(text)) - begin[text]
    least = least[first[:-1][text] + start]
    cut = np.flatnonzero(np.r_[True, (least[1:] != least[:-1]) | (text[1:] != text[:-1])
                               | (start[1:] % MAX_STRETCH == 0)])
    size = np.diff(np.r_[cut, len(text)])
    offsets[1:] = np.cumsum(np.bincount(text[cut], minlength=len(texts)))
    return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(
        [pa.array(least[cut].view(np.int64)), pa.array(start[cut].astype(np.int32)),
         pa.array(size.astype(np.int32))], names=["minimiser", "start", "windows"]))


def _repeated_stretches(docs: DataFrame, window: int) -> DataFrame:
    """id, version, and the stretches whose minimiser several documents have;
    `crowded` marks minimisers with more stretches than a bucket sorts."""
    found = with_text_columns(docs, "text", [T.StructField("s", STRETCH)],
                              lambda texts: [stretches(texts, window)])
    each = found.select("id", "version", F.explode("s").alias("s")).select("id", "version", "s.*")
    shared = (each.groupBy("minimiser")
              .agg(F.min("id").alias("a"), F.max("id").alias("b"), F.count("*").alias("n"))
              .filter("a != b").select("minimiser", (F.col("n") > BUCKET_ROWS).alias("crowded")))
    return (each.join(shared, "minimiser").groupBy("id", "version")
            .agg(F.collect_list(F.struct("minimiser", "start", "windows", "crowded")).alias("s")))


PACKED = "minimiser long, crowded boolean, id long, version long, start int, words string"


def _packed(docs: DataFrame, chosen: DataFrame, window: int) -> DataFrame:
    """One row per chosen stretch, with its words as one string."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.split()[0] for f in PACKED.split(", ")]
        types = [pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.int32(), pa.string()]
        for batch in batches:
            for doc_id, version, text, found in zip(*[batch.column(c).to_pylist() for c in
                                                      ("id", "version", "text", "s")]):
                words = WORD.findall(text)
                rows = [(s["minimiser"], s["crowded"], doc_id, version, s["start"],
                         " ".join(words[s["start"]:s["start"] + s["windows"] + window - 1]))
                        for s in found]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    return docs.join(chosen, ["id", "version"]).select("id", "version", "text", "s").mapInArrow(
        pack, PACKED)


def _windows(words: str, window: int) -> list[str]:
    """The windows of a packed string."""
    ends = np.flatnonzero(np.frombuffer(words.encode("utf-32-le", "surrogatepass"), np.uint32) == 32)
    starts = [0, *(ends + 1).tolist()]
    stops = [*ends.tolist(), len(words)]
    return [words[a:b] for a, b in zip(starts, stops[window - 1:])]


REPEATS = "id long, version long, start int, windows int"


def _repeats_in_buckets(packed: DataFrame, window: int) -> DataFrame:
    """Windows that a smaller id has, found by sorting each bucket."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket in groups(batches, ["minimiser"]):
            ids, versions, starts, words = (bucket.column(c).to_pylist() for c in
                                            ("id", "version", "start", "words"))
            if min(ids) == max(ids):
                continue
            ordered = sorted((w, ids[row], row, i) for row, packed in enumerate(words)
                             for i, w in enumerate(_windows(packed, window)))
            found = []
            for _, same in groupby(ordered, itemgetter(0)):
                first = next(same)[1]
                found += [(row, i) for _, doc_id, row, i in same if doc_id > first]
            if found:
                row, i = np.array(sorted(found)).T
                new = np.flatnonzero(np.r_[True, (np.diff(row) != 0) | (np.diff(i) != 1)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([ids[r] for r in row[new]], pa.int64()),
                     pa.array([versions[r] for r in row[new]], pa.int64()),
                     pa.array([starts[r] + k for r, k in zip(row[new], i[new])], pa.int32()),
                     pa.array(np.diff(np.r_[new, len(row)]), pa.int32())],
                    names=["id", "version", "start", "windows"])

    return (packed.repartition("minimiser").sortWithinPartitions("minimiser")
            .mapInArrow(scan, REPEATS))


def _repeats_in_crowds(packed: DataFrame, window: int) -> DataFrame:
    """The same for crowded buckets: each window's digest meets the smallest
    id that has it."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, version, start, words in zip(*[batch.column(c).to_pylist() for c in
                                                       ("id", "version", "start", "words")]):
                found = [hashlib.sha256(w.encode("utf-8", "surrogatepass")).digest()
                         for w in _windows(words, window)]
                n = len(found)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found), pa.array([doc_id] * n, pa.int64()),
                     pa.array([version] * n, pa.int64()),
                     pa.array(range(start, start + n), pa.int32())],
                    names=["digest", "id", "version", "start"])

    each = packed.mapInArrow(cut, "digest binary, id long, version long, start int")
    # Stored, so that the join can split the rows of a very common window.
    first = written(each.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last"))
                    .filter("first != last").select("digest", "first"),
                    new_folder(packed.sparkSession, "substring_dedup"))
    return (each.join(first, "digest").filter("id > first")
            .select("id", "version", "start", F.lit(1).alias("windows")))


def remove_repeated_windows(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Documents without the words of windows that a smaller doc_id has.

    `docs` has doc_id and text. Returns doc_id, n_words, n_removed and kept,
    the words that stay, joined by one space. Windows are judged on the texts
    as given. Null texts have no words. Rows without an id lose nothing and
    take nothing from others; rows that repeat an id do not affect each other.
    """
    keyed = docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("version"), "text")
    usable = keyed.filter("id is not null and text is not null")
    folder = new_folder(docs.sparkSession, "substring_dedup")
    packed = written(_packed(usable, _repeated_stretches(usable, window), window), folder)
    repeats = (_repeats_in_buckets(packed.filter("not crowded"), window)
               .unionByName(_repeats_in_crowds(packed.filter("crowded"), window))
               .groupBy("id", "version")
               .agg(F.sort_array(F.collect_set(F.struct("start", "windows"))).alias("repeats")))
    schema = "doc_id long, n_words long, n_removed long, kept string"

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_removed, kept = [], [], []
            for text, repeats in zip(batch.column("text").to_pylist(),
                                     batch.column("repeats").to_pylist()):
                words = WORD.findall(text or "")
                n_words.append(len(words))
                left, at = [], 0
                for r in repeats or []:
                    left += words[at:max(at, r["start"])]
                    at = max(at, r["start"] + r["windows"] + window - 1)
                left += words[at:]
                n_removed.append(len(words) - len(left))
                kept.append(" ".join(left))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                 pa.array(kept, pa.string())], names=["doc_id", "n_words", "n_removed", "kept"])

    return (keyed.join(repeats, ["id", "version"], "left").select("id", "text", "repeats")
            .mapInArrow(remove, schema))


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What every document keeps when passages of 50 words stay only in the
    document with the smallest id."""
    kept = remove_repeated_windows(load_text_table(spark, tables))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
