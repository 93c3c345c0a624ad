"""Suffix arrays and removed bytes against brute force."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from fleetscope.llm import suffix_dedup
from fleetscope.llm.suffix_arrays import common_prefixes, find_windows, suffix_array, words_at
from fleetscope.llm.suffix_dedup import documents_without_repeated_bytes, remove_repeated_bytes
from fleetscope.llm.tables import load_text_table


def shared_length(a, b):
    n = 0
    while n < min(len(a), len(b)) and a[n] == b[n]:
        n += 1
    return n


@pytest.mark.parametrize("text", [
    b"a", b"abracadabra" * 9 + b"!", b"y" * 300, bytes(range(256)) * 2, b"\x00\x00a\x00\x00a" * 20 + b"b",
    bytes(random.Random(4).choices(b"ab", k=900))])
def test_suffix_array_and_common_prefixes(text):
    raw = np.frombuffer(text, np.uint8)
    order = suffix_array(words_at(raw))
    assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
    before, shared = common_prefixes(raw, words_at(raw), order)
    for a, b in zip(order[:-1], order[1:]):
        assert (before[b], shared[b]) == (a, shared_length(text[a:], text[b:]))


@pytest.mark.parametrize("width", [8, 11, 16, 30])
def test_windows_are_found_by_binary_search(width):
    rng = random.Random(width)
    text, other = (bytes(rng.choices(b"ab", k=k)) + b"\xff" for k in (3_000, 500))
    other = other[:200] + text[1_000:1_090] + other[200:]
    words = [words_at(np.frombuffer(t, np.uint8)) for t in (text, other)]
    starts = np.arange(len(other) - width + 1)
    there, here = find_windows(words[0], suffix_array(words[0]), words[1], starts, width)
    assert there.tolist() == [i for i in starts if other[i:i + width] in text]
    assert all(other[i:i + width] == text[j:j + width] for i, j in zip(there, here))


def brute_force(rows, width):
    data = [(i, (t or "").encode("utf-8")) for i, t in rows]
    seen = Counter(d[s:s + width] for _, d in data for s in range(len(d) - width + 1))
    out = []
    for i, d in data:
        gone = {p for s in range(len(d) - width + 1) if seen[d[s:s + width]] > 1 for p in range(s, s + width)}
        spans = sum(p - 1 not in gone for p in gone)
        out.append((i, len(d), len(gone), spans, bytes(b for p, b in enumerate(d) if p not in gone)))
    return sorted(out, key=str)


def made_up_rows():
    """Texts that share passages, whole copies, one with a period, and odd ones."""
    rng = random.Random(3)
    pool = ["".join(rng.choices("abcdé ", k=n)) for n in (15, 19, 20, 21, 40, 90)]
    rows = [(i * 7 % 61, "".join("".join(rng.choices("abcdefghü ", k=rng.randrange(30))) + rng.choice(pool)
                                 for _ in range(rng.randrange(5)))) for i in range(60)]
    rows += [(100, None), (101, ""), (102, "\x00" * 25), (103, "yes " * 300), (104, "no"), (105, rows[5][1]),
             (105, rows[5][1]), (None, rows[6][1]), (None, "nothing like the others"), (106, pool[5] * 2)]
    return rows


@pytest.mark.parametrize("shard,block,crowd", [
    (1 << 21, 1 << 22, 20_000), (60, 50, 20_000), (200, 1 << 22, 3)])
def test_removed_bytes_equal_brute_force(spark, monkeypatch, shard, block, crowd):
    monkeypatch.setattr(suffix_dedup, "SHARD_BYTES", shard)
    monkeypatch.setattr(suffix_dedup, "BLOCK_BYTES", block)
    monkeypatch.setattr(suffix_dedup, "CROWD", crowd)
    rows = made_up_rows()
    docs = spark.createDataFrame([(t, i, 1) for i, t in rows], "text string, doc_id long, start int")
    got = [(*tuple(r)[:4], bytes(r["kept"])) for r in remove_repeated_bytes(docs, 20).collect()]
    assert sorted(got, key=str) == brute_force(rows, 20)
    assert remove_repeated_bytes(docs.limit(0)).count() == 0


def test_documents_without_repeated_bytes(spark, tables_small):
    rows = [(r["doc_id"], r["text"]) for r in load_text_table(spark, tables_small).collect()]
    expected = [(*r[:4], hashlib.sha256(r[4]).hexdigest()) for r in brute_force(rows, 200)]
    got = documents_without_repeated_bytes(spark, tables_small)
    assert got.columns == ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
    assert sorted(tuple(r) for r in got.collect()) == sorted(expected)
