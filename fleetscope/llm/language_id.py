"""Language identification in two steps: family first, then language.

Languages whose character statistics are close form a family. A first set of
linear classifiers picks the family of a text; inside a family of several
languages, one-versus-one linear support vector machines vote. All of them
read the relative frequencies of hashed character sequences of a whole text.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetscope.llm.tables import block_of, bucket_of, load_text_table, with_text_columns

HASH_BITS = 14
# Training texts of each language at most, and characters of each, taken from
# anywhere in the text.
TRAINING_TEXTS = 300
TRAINING_CHARS = 4_000
UNDETERMINED = "und"


def profile(text: str) -> np.ndarray:
    """Buckets of the text's character pairs and triples, lower-cased, with
    everything that is not a letter read as one space."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    ascii_other = (codes < 128) & ((codes < 97) | (codes > 122))
    codes[ascii_other] = 32
    codes = codes[~(ascii_other & np.r_[False, ascii_other[:-1]])] if len(codes) else codes
    codes = np.r_[np.uint64(32), codes, np.uint64(32)].astype(np.uint64)
    pairs = codes[:-1] * np.uint64(0x9E3779B97F4A7C15) + codes[1:] * np.uint64(0xC2B2AE3D27D4EB4F)
    triples = pairs[:-1] * np.uint64(0x165667B19E3779F9) + codes[2:]
    mixed = np.r_[pairs, triples] * np.uint64(0xFF51AFD7ED558CCD)
    return (mixed >> np.uint64(64 - HASH_BITS)).astype(np.int64)


def frequencies(text: str) -> np.ndarray:
    """Square roots of the relative frequencies: a vector of length one."""
    counts = np.bincount(profile(text), minlength=1 << HASH_BITS)
    return np.sqrt(counts / counts.sum()).astype(np.float32)


def sparse(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The buckets whose frequency is not zero and their values, and a one for
    the offset: about a tenth of the memory of the whole vector."""
    x = np.r_[frequencies(text), np.float32(1)]
    buckets = np.flatnonzero(x)
    return buckets.astype(np.int32), x[buckets]


def linear_svm(rows: list[tuple[np.ndarray, np.ndarray]], y: np.ndarray, c: float = 10.0,
               rounds: int = 30) -> np.ndarray:
    """Weights (the last one is the offset) of a linear support vector machine
    for sparse rows with labels -1 and 1, by dual coordinate descent on the
    squared hinge loss."""
    rng = np.random.default_rng(0)
    w, alpha = np.zeros((1 << HASH_BITS) + 1), np.zeros(len(rows))
    diagonal = np.array([values @ values for _, values in rows]) + 1 / (2 * c)
    for _ in range(rounds):
        for i in rng.permutation(len(rows)):
            buckets, values = rows[i]
            gradient = y[i] * (values @ w[buckets]) - 1 + alpha[i] / (2 * c)
            new = max(alpha[i] - gradient / diagonal[i], 0.0)
            if new != alpha[i]:
                w[buckets] += (new - alpha[i]) * y[i] * values
                alpha[i] = new
    return w


def mean_profile(rows: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Mean of sparse rows, without the offset."""
    total = np.zeros((1 << HASH_BITS) + 1)
    for buckets, values in rows:
        total[buckets] += values
    return total[:-1] / len(rows)


def families_of(means: dict[str, np.ndarray]) -> list[list[str]]:
    """Group languages by their mean profiles: the two families that are most
    similar on average (cosine) become one, until there are about as many
    families as languages in each. The closest languages thus share a family,
    however far apart all of them are."""
    families = [[language] for language in sorted(means)]
    centres = [means[f[0]] / np.linalg.norm(means[f[0]]) for f in families]
    while len(families) > max(1, round(len(means) ** 0.5)):
        similar = np.array(centres) @ np.array(centres).T
        np.fill_diagonal(similar, -1)
        a, b = sorted(int(i) for i in np.unravel_index(np.argmax(similar), similar.shape))
        one, other = len(families[a]), len(families[b])
        centres[a] = (centres[a] * one + centres.pop(b) * other) / (one + other)
        families[a] = families[a] + families.pop(b)
    return families


@dataclass(frozen=True)
class LanguageModel:
    """Families, the classifier of each family, and of each pair within one."""

    families: list[list[str]]
    family_weights: np.ndarray
    pair_weights: dict[tuple[str, str], np.ndarray]

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language of a text and a score from 0 to 1. A text without a
        letter is undetermined, with score 0, as is any if none was learned."""
        if not self.families or not any(map(str.isalpha, text or "")):
            return UNDETERMINED, 0.0
        x = np.r_[frequencies(text), 1.0]
        margins = self.family_weights @ x
        best = int(np.argmax(margins))
        score = 1.0
        if len(margins) > 1:
            score = _squashed(margins[best] - np.partition(margins, -2)[-2])
        family = self.families[best]
        votes = dict.fromkeys(family, 0.0)
        for (a, b), w in self.pair_weights.items():
            if a in votes:
                p = _squashed(2 * float(w @ x))
                votes[a] += p
                votes[b] += 1 - p
        language = max(votes, key=lambda k: (votes[k], k))
        return language, score * votes[language] / max(1, len(family) - 1) if len(
            family) > 1 else score


def _squashed(margin: float) -> float:
    return float(1 / (1 + np.exp(-2 * np.clip(margin, -20, 20))))


def hash_bound(wanted: int, n: int) -> int:
    """The 64-bit hash that `wanted` of `n` evenly spread ones, and a few more
    so that chance does not leave too few, do not exceed."""
    share = min(1.0, (wanted + 8 * wanted ** 0.5) / n)
    return min(int(share * 2 ** 64) - 2 ** 63, 2 ** 63 - 1)


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang",
                  order: str = "doc_id") -> LanguageModel:
    """Fit a model to texts of known language.

    TRAINING_TEXTS texts of each language are used at most, those with the
    smallest hashes, and TRAINING_CHARS characters of each. Rows that repeat an
    id and its text count once. Without any text the model knows no language.
    """
    known = (labelled.filter(F.col(lang).isNotNull())
             .select(F.col(lang).alias("lang"), F.col(order).alias("order"),
                     block_of(F.col(text), F.col(order), TRAINING_CHARS).alias("t"))
             .filter(F.col("t").rlike(r"\p{L}"))
             .select("lang", F.xxhash64("order", "t").alias("h"), "t"))
    counts = {r["lang"]: r["n"] for r in
              known.groupBy("lang").agg(F.approx_count_distinct("h").alias("n")).collect()}
    if not counts:
        return LanguageModel([], np.empty((0, 0)), {})
    # Hashes are spread evenly, so a bound on them picks a sample of known size
    # inside the scan: what reaches the driver does not grow with the corpus.
    chosen = reduce(or_, [(F.col("lang") == k) & (F.col("h") <= hash_bound(TRAINING_TEXTS, n))
                          for k, n in counts.items()])
    texts = defaultdict(list)
    for r in sorted(known.filter(chosen).distinct().collect(), key=lambda r: (r["h"], r["t"])):
        texts[r["lang"]].append(r["t"])
    vectors = {k: [sparse(t) for t in texts[k][:TRAINING_TEXTS]] for k in sorted(texts)}
    families = families_of({k: mean_profile(v) for k, v in vectors.items()})
    x = [row for f in families for k in f for row in vectors[k]]
    family = np.repeat(np.arange(len(families)), [sum(len(vectors[k]) for k in f) for f in families])
    weights = np.array([linear_svm(x, np.where(family == i, 1.0, -1.0))
                        for i in range(len(families))])
    pairs = {}
    for f in families:
        for a, b in combinations(f, 2):
            y = np.repeat([1.0, -1.0], [len(vectors[a]), len(vectors[b])])
            pairs[a, b] = linear_svm(vectors[a] + vectors[b], y)
    return LanguageModel(families, weights, pairs)


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add `lang_pred` and `score` for every whole text of column `text`.

    A null text, or one without a letter, is `und` with score 0. Columns with
    these names are replaced; the others pass through.
    """
    def compute(texts: list) -> list[pa.Array]:
        found = [model.predict(t) for t in texts]
        return [pa.array([f[0] for f in found], pa.string()),
                pa.array([f[1] for f in found], pa.float64())]

    fields = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    return with_text_columns(docs, text, fields, compute)


def _held_out(doc_id: Column) -> Column:
    return bucket_of(doc_id, 5) == 0


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's language, by a model learned from four fifths of them."""
    docs = load_text_table(spark, tables)
    model = fit_languages(docs.filter(~_held_out(F.col("doc_id"))).select("doc_id", "text", "lang"))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"),
                        "lang_pred", "score")
