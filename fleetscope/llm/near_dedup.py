"""Near-duplicate documents by MinHash with sequential Bayesian verification.

1. Every document becomes the set of its hashed word shingles, a signature of
   one byte per MinHash, and one key per band of several MinHashes. Documents
   with equal sets are represented by the one with the smallest id.
2. Documents that share a band are candidates. Each is compared with one
   document of its band, and those that may be related at all form families.
3. Inside a family, signatures are compared in batches. After each batch, a
   pair is given up when the posterior probability that its similarity
   reaches the threshold falls below the chosen miss probability.
4. Surviving pairs are verified on their full shingle sets. Documents that are
   already connected are not compared again.

A family too large for one task is dealt out in blocks, and every pair of
blocks is compared in a task of its own.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetscope.llm.components import connected_components
from fleetscope.llm.tables import load_text_table, new_folder, with_text_columns, written
from fleetscope.llm.words import groups, mixed, run_hashes, word_hashes


@dataclass(frozen=True)
class Similarity:
    """What counts as a near duplicate, and how candidates are found.

    With 32 bands of 5, two documents of similarity 0.8 share no band with a
    probability of 3 in a million.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    rows: int = 5
    # Probability of giving up a pair that reaches the threshold.
    miss: float = 1e-5
    # Similarity below which a candidate does not join a family.
    related: float = 0.4
    # Shingles that one block of a family holds at most, on average: its memory.
    block_shingles: int = 4_000_000
    # Documents that it holds at most, on average: comparing similar pages that
    # do not reach the threshold takes time by the square of their number.
    block_documents: int = 2_000

    @property
    def hashes(self) -> int:
        return self.bands * self.rows


BATCH = 32


def shingle_sets(texts: list, words: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text. A text with fewer words
    than a shingle has its whole word sequence as the only one."""
    hashes, first = word_hashes(texts, lower=True)
    runs = run_hashes(hashes, words)
    out = []
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= words:
            out.append(np.unique(runs[a:b - words + 1]))
        else:
            out.append(run_hashes(hashes[a:b], b - a) if b > a else np.empty(0, np.uint64))
    return out


@functools.lru_cache(maxsize=4)
def _multipliers(n: int) -> np.ndarray:
    return (mixed(np.arange(1, n + 1, dtype=np.uint64)) | np.uint64(1)).astype(np.uint32)


def min_hashes(sets: list[np.ndarray], n: int) -> np.ndarray:
    """MinHashes of non-empty sets, one row for each set."""
    if not sets:
        return np.empty((0, n), np.uint32)
    values = np.concatenate(sets).astype(np.uint32)
    first = np.cumsum([0] + [len(s) for s in sets[:-1]])
    out = np.empty((len(sets), n), np.uint32)
    for k, a in enumerate(_multipliers(n)):
        turned = values * a
        turned ^= turned >> np.uint32(15)
        turned *= np.uint32(0x2C1B3C6D)
        out[:, k] = np.minimum.reduceat(turned, first)
    return out


@functools.lru_cache(maxsize=16)
def needed_matches(n: int, similarity: float, miss: float) -> int:
    """Fewest equal bytes of `n` for which the posterior probability of at
    least `similarity` (uniform prior) reaches `miss`."""
    s = np.linspace(0, 1, 4001)[1:-1]
    p = s + (1 - s) / 256  # different MinHashes can share their last byte
    for m in range(n + 1):
        log = m * np.log(p) + (n - m) * np.log1p(-p)
        weight = np.exp(log - log.max())
        if weight[s >= similarity].sum() / weight.sum() >= miss:
            return m
    return n


def surviving_pairs(left: np.ndarray, right: np.ndarray, similarity: float,
                    miss: float) -> tuple[np.ndarray, np.ndarray]:
    """Compare paired rows of signatures batch by batch. Returns the pairs that
    survive (their indices into the rows given) and their matches."""
    alive = np.arange(len(left))
    matches = np.zeros(len(left), np.int32)
    for start in range(0, left.shape[1], BATCH):
        stop = min(start + BATCH, left.shape[1])
        matches += (left[alive, start:stop] == right[alive, start:stop]).sum(1, dtype=np.int32)
        keep = matches >= needed_matches(stop, similarity, miss)
        alive, matches = alive[keep], matches[keep]
    return alive, matches


def _sketches(docs: DataFrame, how: Similarity) -> DataFrame:
    """doc_id, n_shingles, set_digest, signature and bands of every document."""
    fields = [T.StructField("n_shingles", T.LongType()), T.StructField("set_digest", T.BinaryType()),
              T.StructField("signature", T.BinaryType()),
              T.StructField("bands", T.ArrayType(T.LongType()))]

    def compute(texts: list) -> list[pa.Array]:
        sets = shingle_sets(texts, how.shingle_words)
        full = [i for i, s in enumerate(sets) if len(s)]
        signs = min_hashes([sets[i] for i in full], how.hashes)
        keys = np.zeros((len(full), how.bands), np.uint64)
        for r in range(how.rows):
            keys = mixed(keys * np.uint64(31) + signs[:, r::how.rows] + np.uint64(1))
        keys = mixed(keys + np.arange(how.bands, dtype=np.uint64)).view(np.int64)
        digest, signature, bands = [None] * len(sets), [None] * len(sets), [None] * len(sets)
        for row, i in enumerate(full):
            digest[i] = hashlib.blake2b(sets[i].tobytes(), digest_size=16).digest()
            signature[i] = signs[row].astype(np.uint8).tobytes()
            bands[i] = keys[row]
        return [pa.array([len(s) for s in sets], pa.int64()), pa.array(digest, pa.binary()),
                pa.array(signature, pa.binary()), pa.array(bands, pa.list_(pa.int64()))]

    return with_text_columns(docs.select("doc_id", "text"), "text", fields, compute).drop("text")


def _families(sketches: DataFrame, how: Similarity) -> DataFrame:
    """(id, component) of documents that may be related to another one."""
    banded = sketches.select("doc_id", F.explode("bands").alias("band"))
    centres = (banded.groupBy("band").agg(F.min("doc_id").alias("centre"), F.max("doc_id").alias("m"))
               .filter("centre != m").select("band", "centre"))
    pairs = (banded.join(centres, "band").filter("doc_id != centre")
             .select("centre", "doc_id").distinct())
    signs = sketches.select("doc_id", "signature")
    compared = (pairs.join(signs, "doc_id").withColumnRenamed("signature", "b")
                .join(signs.select(F.col("doc_id").alias("centre"), F.col("signature").alias("a")),
                      "centre"))

    def related(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8)
                    .reshape(-1, how.hashes) for c in ("a", "b"))
            keep, _ = surviving_pairs(a, b, how.related, how.miss)
            yield batch.select(["a_id", "b_id"]).take(pa.array(keep)).rename_columns(["a", "b"])

    links = compared.select(F.col("centre").alias("a_id"), F.col("doc_id").alias("b_id"), "a", "b")
    return connected_components(links.mapInArrow(related, "a long, b long"))


def links_within(sets: list[np.ndarray], signs: np.ndarray, how: Similarity) -> list[tuple]:
    """Links (i, j) that connect all documents whose full sets are similar.

    One document after the other is compared with those that it is not yet
    connected to, so a family of many similar pages takes about one comparison
    for each, and no pair is held in memory.
    """
    sizes = np.array([len(s) for s in sets])
    first = np.cumsum(sizes) - sizes
    shingles, ids = np.unique(np.concatenate(sets), return_inverse=True)
    own = np.zeros(len(shingles), np.int64)

    def in_common(i: int, others: np.ndarray) -> np.ndarray:
        """Shingles that each of the others shares with document i."""
        n = sizes[others]
        begin = np.cumsum(n) - n
        own[ids[first[i]:first[i] + sizes[i]]] = 1
        common = np.add.reduceat(own[ids[np.arange(n.sum()) + np.repeat(first[others] - begin, n)]], begin)
        own[ids[first[i]:first[i] + sizes[i]]] = 0
        return common

    group, links = np.arange(len(sets)), []
    for i in range(len(sets) - 1):
        later = sizes[i + 1:]
        # Sets whose sizes differ too much cannot be similar enough.
        near = np.flatnonzero((group[i + 1:] != group[i]) & (
            100 * np.minimum(sizes[i], later) >= how.percent * np.maximum(sizes[i], later))) + i + 1
        if not len(near):
            continue
        alive, _ = surviving_pairs(np.broadcast_to(signs[i], (len(near), signs.shape[1])), signs[near],
                                   how.percent / 100, how.miss)
        near = near[alive]
        if len(near):
            common = in_common(i, near)
            near = near[100 * common >= how.percent * (sizes[i] + sizes[near] - common)]
            joined, one_each = np.unique(group[near], return_index=True)
            links += [(i, j) for j in near[one_each].tolist()]
            group[np.isin(group, joined)] = group[i]
    return links


def _dealt(families: DataFrame, how: Similarity) -> DataFrame:
    """`families` with a row for each pair of blocks (low, high) of the family
    in which a document is compared. Every two documents meet in one of them."""
    blocks = F.greatest(F.ceil(F.sum("n_shingles") / how.block_shingles),
                        F.ceil(F.count("*") / how.block_documents)).cast("int")
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    return (families.join(families.groupBy("component").agg(blocks.alias("blocks")), "component")
            .select(*families.columns, block.alias("block"), other)
            .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
            .drop("block", "other"))


def near_links(docs: DataFrame, sketches: DataFrame, how: Similarity) -> DataFrame:
    """Links (a, b) that connect every pair of similar documents of `docs`."""
    folder = new_folder(docs.sparkSession, "near_dedup")
    families = written(_families(sketches, how).join(
        sketches.select(F.col("doc_id").alias("id"), "n_shingles", "signature"), "id"), folder)
    text = docs.select(F.col("doc_id").alias("id"), "text")
    rows = (_dealt(families, how).join(text, "id")
            .select("component", "low", "high", "id", "signature", "text"))
    keys = ["component", "low", "high"]

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for family in groups(batches, keys):
            ids = family.column("id").to_pylist()
            signs = np.frombuffer(b"".join(family.column("signature").to_pylist()), np.uint8)
            links = links_within(shingle_sets(family.column("text").to_pylist(), how.shingle_words),
                                 signs.reshape(len(ids), -1), how)
            if links:
                yield pa.RecordBatch.from_arrays([pa.array([ids[i] for i, _ in links], pa.int64()),
                                                  pa.array([ids[j] for _, j in links], pa.int64())],
                                                 names=["a", "b"])

    return (rows.repartition(*keys).sortWithinPartitions(*keys)
            .mapInArrow(verify, "a long, b long"))


def near_duplicates(docs: DataFrame, how: Similarity = Similarity()) -> DataFrame:
    """Each document's near-duplicate group.

    `docs` has doc_id and text. Returns doc_id, n_shingles, component_id (the
    smallest id that links lead to) and kept (the document with that id).
    Documents without words are linked with nothing. Rows that repeat an id
    are one document if their texts are equal; ids are otherwise distinct.
    Rows without an id belong to no group: component_id is null, kept true.
    """
    spark = docs.sparkSession
    sketches = written(_sketches(docs, how), new_folder(spark, "near_dedup"))
    # Stored, so that the join below can split the rows of a very common text.
    same = written(sketches.filter("doc_id is not null and n_shingles > 0")
                   .groupBy("set_digest").agg(F.min("doc_id").alias("stands_in")),
                   new_folder(spark, "near_dedup"))
    members = sketches.join(same, "set_digest", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce(
            "stands_in", "doc_id")).alias("stands_in"))
    first = written(sketches.join(
        same.select(F.col("stands_in").alias("doc_id")), "doc_id", "left_semi")
        .filter("n_shingles > 0").dropDuplicates(["doc_id"]), new_folder(spark, "near_dedup"))
    groups_found = connected_components(near_links(docs, first, how))
    component = F.coalesce("component", "stands_in")
    return (members.join(groups_found, F.col("stands_in") == F.col("id"), "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")))


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of all documents, by shingles of four words."""
    return near_duplicates(load_text_table(spark, tables), Similarity(shingle_words=4))
