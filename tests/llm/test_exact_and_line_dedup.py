"""Exact copies and repeated passages of lines against brute force on small rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from fleetscope.llm.exact_dedup import find_copies
from fleetscope.llm.line_dedup import remove_repeated_chunks
from fleetscope.llm.tables import new_folder


def _files(spark, rows, n_files=3):
    """Made-up documents, each group of rows landed as its own file."""
    folder = new_folder(spark, "test_documents")
    for i in range(n_files):
        part = rows[i::n_files]
        (spark.createDataFrame(part, "doc_id long, text string, file string")
         .coalesce(1).write.mode("append").parquet(folder))
    return folder


ROWS = [(i, random.Random(i % 9).choice(["a b", "a  b", "a\t\nb", " a b", "c", "", None, "é"]), "x")
        for i in range(60)] + [(None, "c", "x"), (7, "zz", "y"), (7, "zz", "y")]


def expected_copies(rows):
    groups = defaultdict(list)
    for doc_id, text, _ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    out = []
    for text, ids in groups.items():
        digest = hashlib.sha256(text.encode()).hexdigest()
        keep = min(i for i in ids if i is not None)
        out += [(i if i is not None else -1, keep, len(ids), digest) for i in ids]
    return sorted(out)


def test_copies_equal_brute_force_one_file_at_a_time(spark):
    source = _files(spark, ROWS)
    got = find_copies(spark, source, new_folder(spark, "test"), max_files_per_trigger=1).collect()
    assert sorted((r["doc_id"] if r["doc_id"] is not None else -1, r["keep_id"], r["group_size"],
                   r["text_digest"]) for r in got) == expected_copies(ROWS)
    kept = [r["doc_id"] for r in got if r["kept"]]
    assert sorted(kept) == sorted({e[1] for e in expected_copies(ROWS)})


def test_equal_digests_of_different_texts_are_told_apart(spark):
    source = _files(spark, ROWS)
    weak = find_copies(spark, source, new_folder(spark, "test"),
                       digest=lambda t: F.unhex(F.hex(F.length(t) % 2))).collect()
    assert sorted((r["doc_id"] if r["doc_id"] is not None else -1, r["keep_id"], r["group_size"])
                  for r in weak) == [e[:3] for e in expected_copies(ROWS)]


def test_no_documents(spark):
    empty = _files(spark, [], 1)
    assert find_copies(spark, empty, new_folder(spark, "test")).count() == 0


def test_a_shared_passage_stays_once_wherever_it_starts(spark):
    rng = random.Random(3)
    # Made-up lines; the passage follows a different number of own lines.
    passage = [f"shared line {i}" for i in range(30)]
    own = {d: [f"own {d} {rng.random()}" for _ in range(d + 1)] for d in range(6)}
    rows = [(d, "\n".join(own[d] + passage + [f"end {d}"]), 1) for d in own]
    rows += [(90, None, 1), (91, "", 1), (92, "\n\n\n\n", 1), (93, "\n\n\n\n", 1),
             (94, "one\nline", 1), (94, "one\nline", 1), (None, "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lines int")
    out = remove_repeated_chunks(docs).collect()
    assert len(out) == len(rows)
    got = {r["doc_id"]: r for r in out}
    assert got[0]["text"] == rows[0][1] and got[0]["n_removed_lines"] == 0
    for d in range(1, 6):
        left = got[d]["text"].split("\n")
        assert left[:d + 1] == own[d] and left[-1] == f"end {d}"
        assert len(left) + got[d]["n_removed_lines"] == got[d]["n_lines"] == d + 32
        assert not set(left) & set(passage)
    assert got[90]["text"] is None and got[90]["n_lines"] == 0
    assert [got[d]["text"] for d in (91, 92, 93, 94)] == ["", "\n\n\n\n", "\n\n\n\n", "one\nline"]
    assert remove_repeated_chunks(docs.limit(0)).count() == 0


def without_repeated_passages(texts, least=2):
    """Brute force: every passage of every length, compared with all before it."""
    docs = [t.split("\n") for t in texts]
    out = []
    for d, lines in enumerate(docs):
        gone = set()
        for a in range(len(lines)):
            for b in range(a + least, len(lines) + 1):
                before = [(e, s) for e in range(d + 1) for s in range(len(docs[e]) - (b - a) + 1)
                          if e < d or s + b - a <= a]
                if any(docs[e][s:s + b - a] == lines[a:b] for e, s in before):
                    gone |= set(range(a, b))
        out.append("\n".join(line for i, line in enumerate(lines) if i not in gone))
    return out


def test_short_passages_equal_brute_force(spark):
    rng = random.Random(5)
    # Made-up lines: passages of two to four lines, quoted between own lines.
    passages = [[f"passage {p} line {i}" for i in range(2 + p % 3)] for p in range(12)]
    texts = []
    for d in range(40):
        parts = [[f"own {d} {k}"] * rng.choice([1, 1, 1, 5]) + rng.choice(passages)
                 for k in range(rng.randrange(4))]
        texts.append("\n".join(sum(parts, []) + [f"end {d % 7}"]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for least in (2, 3):
        got = {r["doc_id"]: r for r in remove_repeated_chunks(docs, least).collect()}
        expected = without_repeated_passages(texts, least)
        assert [got[d]["text"] for d in range(40)] == expected
        assert sum(r["n_removed_lines"] for r in got.values()) > 20
