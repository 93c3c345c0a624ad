"""Removed windows against brute force."""

from __future__ import annotations

import random

import pytest

from fleetscope.llm import substring_dedup
from fleetscope.llm.substring_dedup import remove_repeated_windows
from fleetscope.llm.words import WORD


def brute_force(rows, k):
    words = {i: WORD.findall(t or "") for i, t in rows}
    first = {}
    for i in sorted(words):
        for s in range(len(words[i]) - k + 1):
            first.setdefault(tuple(words[i][s:s + k]), i)
    out = []
    for i, w in words.items():
        gone = {p for s in range(len(w) - k + 1) if first[tuple(w[s:s + k])] < i
                for p in range(s, s + k)}
        out.append((i, len(w), len(gone), " ".join(x for p, x in enumerate(w) if p not in gone)))
    return sorted(out)


def made_up_rows():
    """Texts that share passages of different lengths, whole copies, and odd ones."""
    rng = random.Random(8)
    pool = [[rng.choice("abcdefgh") + str(rng.randrange(40)) for _ in range(n)]
            for n in (9, 10, 11, 14, 40)]
    rows = []
    for i in range(60):
        parts = [[f"{i}x{rng.random():.3f}" for _ in range(rng.randrange(12))]
                 + rng.choice(pool) for _ in range(rng.randrange(4))]
        rows.append((i * 7 % 61, rng.choice([" ", "\n", " \t "]).join(w for p in parts for w in p)))
    rows += [(100, None), (101, ""), (102, "é   ü z"), (103, "y " * 2000), (104, "y " * 900),
             (105, rows[5][1]), (106, rows[5][1])]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("bucket_rows", [4000, 3])
def test_removed_words_equal_brute_force(spark, monkeypatch, bucket_rows):
    monkeypatch.setattr(substring_dedup, "BUCKET_ROWS", bucket_rows)
    rows = made_up_rows()
    docs = spark.createDataFrame([(t, i, 1) for i, t in rows], "text string, doc_id long, id int")
    got = sorted(tuple(r) for r in remove_repeated_windows(docs, 10).collect())
    assert got == brute_force(rows, 10)


def test_missing_ids_repeated_rows_and_no_rows(spark):
    text = " ".join(map(str, range(20)))
    docs = spark.createDataFrame([(None, text), (3, text), (3, text), (4, text)],
                                 "doc_id long, text string")
    got = sorted((r["doc_id"] or 0, r["n_removed"]) for r in remove_repeated_windows(docs, 10).collect())
    assert got == [(0, 0), (3, 0), (3, 0), (4, 20)]
    assert remove_repeated_windows(docs.limit(0)).count() == 0
