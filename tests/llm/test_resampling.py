"""Weights, scores and draws against a plain version."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from fleetscope.llm import resampling
from fleetscope.llm.resampling import Sampling, documents_like_benchmark, resample
from fleetscope.llm.tables import load_text_table

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text, run_words):
    folded = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(folded)
    runs = [" ".join(words[i:i + n]) for n in range(1, run_words + 1) for i in range(len(words) - n + 1)]
    return [zlib.crc32(r.encode("utf-8")) for r in runs], len(words)


def plain(docs, target, how):
    held = {i: features(t, how.run_words) for i, t in docs}
    corpus, wanted = Counter(), Counter()
    for found, _ in held.values():
        corpus.update(b % how.buckets for b in found)
    for t in target:
        wanted.update(b % how.buckets for b in features(t, how.run_words)[0])
    s, t, n = sum(corpus.values()), sum(wanted.values()), how.buckets
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (s + n) / ((corpus[b] + 1) * (t + n))))
            for b in range(n)]
    rows = []
    for i, (found, n_words) in held.items():
        weight = sum(gain[b % how.buckets] for b in found)
        u = (int(hashlib.sha256(f"{how.seed}:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 4294967296
        rows.append((i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log(u))), n_words))
    best = sorted((-r[3], r[0]) for r in rows if r[4] >= how.min_words)
    rank = {i: k + 1 for k, (_, i) in enumerate(best[:how.percent * len(best) // 100])}
    return sorted((*r[:4], rank.get(r[0])) for r in rows)


def key(row):
    return tuple(-1 if v is None else v for v in row)


@pytest.mark.parametrize("how,chunk", [
    (Sampling(), 1 << 22), (Sampling(buckets=70, run_words=3, percent=55, min_words=3), 16)])
def test_draw_equals_a_plain_version(spark, monkeypatch, how, chunk):
    monkeypatch.setattr(resampling, "CHUNK_BYTES", chunk)
    docs = [(i, f"The {i % 7}th report, on ÉTÉ and {'water ' * (i % 5)}levels" * (i % 4)) for i in range(80)]
    docs += [(200, None), (201, ""), (202, "[]{}`@/:"), (203, "a\x00b\x7fc²d"), (204, "word " * 40_000)]
    target = ["Water levels rise", None, "", "été 3th 3th"]
    df = spark.createDataFrame([(t, i, 9) for i, t in docs], "text string, doc_id long, weight int")
    got = resample(df, spark.createDataFrame([(t,) for t in target], "text string"), how)
    assert sorted((tuple(r) for r in got.collect()), key=key) == plain(docs, target, how)


def test_missing_ids_repeated_rows_and_no_rows(spark):
    text = " ".join("abcdefghijklmnopqrstuvwxyz")
    docs = spark.createDataFrame([(None, text), (None, text), (3, text), (3, text)], "doc_id long, text string")
    target = spark.createDataFrame([("a b",)], "text string")
    got = resample(docs, target, Sampling(percent=100)).collect()
    assert sorted(r["rank"] for r in got) == [1, 2, 3, 4]
    assert resample(docs.limit(0), target).count() == 0
    assert resample(docs, target.limit(0)).count() == 4


def test_documents_like_benchmark(spark, tables_small):
    docs = [(r["doc_id"], r["text"]) for r in load_text_table(spark, tables_small).collect()]
    target = [r["text"] for r in load_text_table(spark, tables_small, "benchmark").collect()]
    got = documents_like_benchmark(spark, tables_small)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted((tuple(r) for r in got.collect()), key=key) == plain(docs, target, Sampling())
