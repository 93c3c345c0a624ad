"""Text quality by compression.

One zstandard dictionary is built from text labelled good and one from text
labelled bad. A text compresses better with the dictionary of its own kind:
the difference of the two compressed sizes, divided by their mean, says
which kind it resembles. Two more figures come with it: how far the text
shrinks at all, since text that repeats itself shrinks with any dictionary,
and how much text there is to judge. Logistic regression on labelled texts
that took no part in the dictionaries turns them into a probability.

Texts are compressed in blocks, so that the dictionary still matters in a
long text, and every block counts.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetscope.llm.tables import block_of, bucket_of, load_text_table, with_text_columns

BLOCK_BYTES = 2_000
DICTIONARY_BYTES = 64_000
# Labelled texts used for training at most, of each label, and the bytes that
# one text adds at most, taken from anywhere in it.
TRAINING_TEXTS = 2_000
TRAINING_BYTES = 8_000
# Texts of this size count half: a few words say little about quality.
SHORT_BYTES = 100
KEEP_FROM = 0.7
# Texts below this score are more likely bad than good.
REJECT_BELOW = 0.5


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries and the logistic curve over their size difference."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...] = (0.0, 0.0, 0.0, 0.0)

    def score(self, text: str | None) -> float:
        """Probability that a text is good. An empty text shows nothing, so its
        score is what the labels say about texts as a whole. Without
        dictionaries nothing is known, and every score is a half."""
        if not self.good:
            return 0.5
        x = np.dot(self.weights, self.evidence(text))
        return float(1 / (1 + np.exp(-np.clip(x, -50, 50))))

    def evidence(self, text: str | None) -> tuple[float, ...]:
        """Normalised size difference, log of the share that is left after
        compression, and amount of text (0 to 1), with a constant 1."""
        good, bad = _compressors(self.good, self.bad)
        data = (text or "").encode("utf-8", "replace")
        a = b = 0
        for start in range(0, len(data), BLOCK_BYTES):
            block = data[start:start + BLOCK_BYTES]
            a += len(good.compress(block))
            b += len(bad.compress(block))
        amount = len(data) / (len(data) + SHORT_BYTES)
        if not data:
            return 0.0, 0.0, 0.0, 1.0
        return 2 * (b - a) / (a + b) * amount, np.log((a + b) / 2 / len(data)) * amount, amount, 1.0


@functools.lru_cache(maxsize=4)
def _compressors(good: bytes, bad: bytes):
    return tuple(zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(d), write_content_size=False,
        write_dict_id=False, write_checksum=False) for d in (good, bad))


def _dictionary(texts: list[str]) -> bytes:
    """A dictionary from blocks of `texts`; raw text where there is too
    little for one."""
    data = [t.encode()[:TRAINING_BYTES] for t in texts]
    blocks = [d[i:i + BLOCK_BYTES] for d in data for i in range(0, len(d), BLOCK_BYTES)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, blocks).as_bytes()
    except zstandard.ZstdError:
        return b"".join(blocks)[-DICTIONARY_BYTES:]


def _without_shared_lines(good: list[str], bad: list[str]) -> tuple[list[str], list[str]]:
    """Both groups without the lines that both have: notices and the like
    stand in any text and say nothing about its quality."""
    shared = set.intersection(*({line for t in group for line in t.split("\n")}
                                for group in (good, bad)))
    return tuple([kept for t in group if (kept := "\n".join(
        line for line in t.split("\n") if line not in shared))] for group in (good, bad))


def _logistic(x: np.ndarray, y: np.ndarray, share: np.ndarray) -> tuple[float, ...]:
    """Weights of a logistic regression by Newton's method; `share` weighs the
    rows. A small penalty keeps them finite when the labels separate fully."""
    w = np.zeros(x.shape[1])
    penalty = np.diag([1e-2] * (len(w) - 1) + [1e-6])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -50, 50)))
        gradient = x.T @ (share * (p - y)) + penalty @ w
        step = np.linalg.solve(x.T @ (x * (share * p * (1 - p))[:, None]) + penalty, gradient)
        w -= step
        if np.abs(step).max() < 1e-8:
            break
    return tuple(w.tolist())


def fit_quality(docs: DataFrame, labels: DataFrame, text: str = "text",
                label: str = "quality", key: str = "doc_id") -> QualityModel:
    """Fit a model to the texts whose `key` is labelled 1 (good) or 0 (bad).

    At most TRAINING_TEXTS texts of each label are used, chosen by a hash of
    the key. Two thirds build the dictionaries, the others fit the curve. With
    fewer than three texts of a label, the model has nothing to go by.
    """
    keyed = labels.select(key, F.col(label).alias("label"), F.xxhash64(key).alias("h"))
    good, bad = (keyed.filter(F.col("label") == v).orderBy("h", key).limit(TRAINING_TEXTS)
                 for v in (1, 0))
    rows = (docs.select(key, block_of(F.col(text), F.col(key), TRAINING_BYTES).alias("t"))
            .filter(F.length("t") > 0)
            .join(F.broadcast(good.unionByName(bad)), key).select("label", "h", "t").collect())
    sample = [[r["t"] for r in sorted(rows, key=lambda r: (r["h"], r["t"])) if r["label"] == v]
              for v in (1, 0)]
    if min(map(len, sample)) < 3:
        return QualityModel(b"", b"")
    build, held = zip(*[([t for i, t in enumerate(s) if i % 3], s[::3]) for s in sample])
    model = QualityModel(*map(_dictionary, _without_shared_lines(*build)))
    x = np.array([model.evidence(t) for group in held for t in group])
    y = np.repeat([1.0, 0.0], [len(held[0]), len(held[1])])
    # Each label weighs as much as it does among all labelled rows.
    n = {r["label"]: r["count"] for r in keyed.groupBy("label").count().collect()}
    share = np.where(y == 1, n[1] / len(held[0]), n[0] / len(held[1])) * len(y) / (n[0] + n[1])
    return QualityModel(model.good, model.bad, _logistic(x, y, share))


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text",
                  out: str = "score") -> DataFrame:
    """Add the score (0 to 1) of every whole text; null counts as empty."""
    def compute(texts: list) -> list[pa.Array]:
        return [pa.array([model.score(t) for t in texts], pa.float64())]

    return with_text_columns(docs, text, [T.StructField(out, T.DoubleType())], compute)


def reject_bad_text(docs: DataFrame, model: QualityModel, text: str = "text",
                    reject_below: float = REJECT_BELOW) -> DataFrame:
    """The rows of `docs` whose whole text scores `reject_below` or more, with
    all their columns. Null and empty texts are judged by their score too."""
    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = [model.score(t) >= reject_below for t in batch.column(text).to_pylist()]
            yield batch.filter(pa.array(good, pa.bool_()))

    return docs.mapInArrow(select, docs.schema)


def _held_out(doc_id: Column) -> Column:
    return bucket_of(doc_id, 4) == 2


def labelled_quality_model(spark: SparkSession, tables: str) -> QualityModel:
    """The model of the `labels` table, without the held-out quarter."""
    labels = load_text_table(spark, tables, "labels")
    return fit_quality(load_text_table(spark, tables), labels.filter(~_held_out(F.col("doc_id"))))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's quality score and whether it is worth keeping."""
    docs = load_text_table(spark, tables).select("doc_id", "text")
    scored = score_quality(docs, labelled_quality_model(spark, tables))
    return scored.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))
