"""Drawing the documents that look most like a target collection.

Words and word runs are hashed into a fixed number of buckets. The target's
share of a bucket against the corpus's is the bucket's gain; a document's
weight is the sum of gains over its features. Random noise of the Gumbel
distribution turns the highest scores into a sample without replacement in
which heavier documents are likelier.

Weights are summed bit by bit. A document's bucket counts are sliced into
planes: plane i has one bit per bucket, the i-th bit of its count. The gains
are sliced once in the same way, apart for positive and negative ones. Two
planes that meet add the number of their common bits times a power of two, so
every weight is exact.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetscope.llm.order import numbered
from fleetscope.llm.tables import load_text_table, with_text_columns

# Bytes of a text whose words are held at a time.
CHUNK_BYTES = 1 << 22
# Letters and digits of ASCII in lower case, and all other bytes above it, make
# up words; the rest parts them.
_FOLDED = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) \
    + bytes(range(128, 256))


@dataclass(frozen=True)
class Sampling:
    """What counts as a feature, and how much is drawn."""

    buckets: int = 10_000
    # Features are runs of one up to this many words.
    run_words: int = 1
    seed: str = "2024"
    percent: int = 10
    # Documents with fewer words are never drawn.
    min_words: int = 20


def word_lists(text: str | None) -> Iterator[list[bytes]]:
    """The words of a text in its order, some megabytes at a time."""
    data = (text or "").encode("utf-8", "surrogatepass").translate(_FOLDED)
    start = 0
    while start < len(data):
        end = data.find(b" ", start + CHUNK_BYTES)
        end = len(data) if end < 0 else end
        yield data[start:end].split()
        start = end


def feature_counts(text: str | None, how: Sampling) -> tuple[np.ndarray, int]:
    """How many features of a text fall into each bucket, and its words."""
    counts = np.zeros(how.buckets, np.int64)
    n_words, last = 0, []
    for words in word_lists(text):
        found = Counter(words)
        joined = last + words
        for n in range(2, how.run_words + 1):
            # Runs that end in this part of the text.
            first = max(0, len(last) - n + 1)
            found.update(b" ".join(joined[i:i + n]) for i in range(first, len(joined) - n + 1))
        last = joined[max(0, len(joined) - how.run_words + 1):]
        buckets = np.fromiter(map(zlib.crc32, found), np.int64, len(found)) % how.buckets
        np.add.at(counts, buckets, np.fromiter(found.values(), np.int64, len(found)))
        n_words += len(words)
    return counts, n_words


def bucket_totals(docs: DataFrame, how: Sampling) -> np.ndarray:
    """Features of all texts in each bucket. Tasks add up their own texts, so
    the driver gets one row per bucket whatever the table's size."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(how.buckets, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                total += feature_counts(text.as_py(), how)[0]
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["bucket", "n"])

    rows = (docs.select("text").mapInArrow(count, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).collect())
    total = np.zeros(how.buckets, np.int64)
    for row in rows:
        total[row["bucket"]] = row["n"]
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandfold logarithm of how much likelier each bucket is in the
    target, with one feature added to every bucket of both, rounded down."""
    n, s, t = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((b + 1) * (s + n) / ((a + 1) * (t + n))))
                     for a, b in zip(corpus.tolist(), target.tolist())], np.int64)


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Plane i holds bit i of every value, packed into 64-bit words."""
    n = int(values.max(initial=0)).bit_length()
    bits = (values >> np.arange(n)[:, None] & 1).astype(np.uint8)
    packed = np.packbits(np.pad(bits, ((0, 0), (0, -len(values) % 64))), axis=1)
    return packed.view(np.uint64)


def weigher(gains: np.ndarray):
    """A function that sums the gains of a document's features."""
    parts = [bit_planes(np.maximum(gains, 0)), bit_planes(np.maximum(-gains, 0))]
    planes = np.concatenate(parts)
    worth = np.concatenate([1 << np.arange(len(parts[0])), -(1 << np.arange(len(parts[1])))])

    def weight(counts: np.ndarray) -> int:
        own = bit_planes(counts)
        common = np.bitwise_count(own[:, None] & planes).sum(2, dtype=np.int64)
        return int((common @ worth) @ (1 << np.arange(len(own))))

    return weight


def with_weights(docs: DataFrame, gains: np.ndarray, how: Sampling) -> DataFrame:
    """`docs` with n_words, n_features and weight in place of `text`."""
    def compute(texts: list) -> list[pa.Array]:
        weight, rows = weigher(gains), []
        for text in texts:
            counts, n_words = feature_counts(text, how)
            rows.append((n_words, int(counts.sum()), weight(counts)))
        return [pa.array(column, pa.int64()) for column in zip(*rows)]

    fields = [T.StructField(c, T.LongType()) for c in ("n_words", "n_features", "weight")]
    return with_text_columns(docs, "text", fields, compute).drop("text")


def resample(docs: DataFrame, target: DataFrame, how: Sampling = Sampling()) -> DataFrame:
    """Weigh `docs` against the texts of `target` and draw the best scores.

    Both have text, `docs` also doc_id. Returns every document's doc_id,
    n_features, weight, score and rank (from 1; null if not drawn). A null or
    empty text has no features and weight 0. Ties in the score go to the
    smaller doc_id; rows without an id share their noise and come first.
    Repeated rows count each time. Of no documents, none are drawn.
    """
    gains = bucket_gains(bucket_totals(docs, how), bucket_totals(target, how))
    weighed = with_weights(docs.select("doc_id", "text"), gains, how)
    name = F.concat(F.lit(f"{how.seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / float(1 << 32))))
    scored = weighed.select("doc_id", "n_features", "weight", (F.col("weight") + noise).alias("score"),
                            (F.col("n_words") >= how.min_words).alias("eligible"))
    placed = numbered(scored, "eligible", [F.col("score").desc(), F.col("doc_id").asc()])
    wins = F.col("eligible") & (F.col("position") < F.expr(f"size * {how.percent} div 100"))
    return placed.select("doc_id", "n_features", "weight", "score",
                         F.when(wins, F.col("position") + 1).alias("rank"))


def documents_like_benchmark(spark: SparkSession, tables: str) -> DataFrame:
    """A tenth of the documents, drawn for their likeness to the benchmark."""
    return resample(load_text_table(spark, tables), load_text_table(spark, tables, "benchmark"))
