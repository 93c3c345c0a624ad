"""Hash trees against a plain one built in memory."""

from __future__ import annotations

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from fleetscope.llm import merkle
from fleetscope.llm.merkle import document_proofs, folded, manifest
from fleetscope.llm.tables import load_text_table


def h(*parts):
    return hashlib.sha256("".join(parts).encode("utf-8")).hexdigest()


def record(*values):
    return h(*["-" if v is None else f"{len(str(v).encode('utf-8'))}:{v}" for v in values])


def tree(nodes, fanout):
    """Root, and for every leaf the siblings (left, right) level by level."""
    proofs = [[] for _ in nodes]
    under = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        parents, members = [], []
        for a in range(0, len(nodes), fanout):
            run = nodes[a:a + fanout]
            for i in range(len(run)):
                for leaf in under[a + i]:
                    proofs[leaf].append(("".join(run[:i]), "".join(run[i + 1:])))
            parents.append(h(*run))
            members.append(sum(under[a:a + fanout], []))
        nodes, under = parents, members
    return nodes[0], proofs


def plain_manifest(rows, fanout):
    """rows: (doc_id, lang, leaf) -> sorted (doc_id, leaf, subroot, root, proof)."""
    langs = sorted({r[1] for r in rows}, key=lambda g: (g is not None, (g or "").encode("utf-8")))
    held = {g: sorted((r for r in rows if r[1] == g), key=lambda r: (r[0] is not None, r[0], r[2]))
            for g in langs}
    trees = {g: tree([r[2] for r in held[g]], fanout) for g in langs}
    root, tops = tree([trees[g][0] for g in langs], fanout)
    return [(r[0], r[2], trees[g][0], root, proof + top) for g, top in zip(langs, tops)
            for r, proof in zip(held[g], trees[g][1])]


@pytest.mark.parametrize("fanout,run_leaves", [(2, 4), (2, 1024), (3, 9), (5, 2)])
def test_manifest_equals_a_plain_tree(spark, monkeypatch, fanout, run_leaves):
    monkeypatch.setattr(merkle, "RUN_LEAVES", run_leaves)
    sizes = {"en": 67, "de": 1, "é": 8, None: 5, "": 2, "zz": 17}
    rows = [(i * 31 % 101 - 7, lang, h(str(lang), str(i))) for lang, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, lang string, leaf string, root string")
    found = manifest(docs, fanout=fanout)
    assert found.columns == ["doc_id", "lang", "leaf", "subroot", "root", "proof"]
    got = [(r["doc_id"], r["leaf"], r["subroot"], r["root"], [tuple(s) for s in r["proof"]])
           for r in found.collect()]
    assert sorted(got) == sorted(plain_manifest(rows, fanout))
    assert found.filter(folded(F.col("leaf"), F.col("proof")) != F.col("root")).count() == 0


def test_missing_ids_repeated_rows_and_no_rows(spark):
    rows = [(None, "en", h("a")), (1, "en", h("b")), (1, "en", h("b")), (1, "en", h("c"))]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, leaf string")
    got = [(r["leaf"], r["root"]) for r in manifest(docs).collect()]
    root = h(h(h("a"), h("b")), h(*sorted([h("b"), h("c")]))) if h("b") < h("c") else \
        h(h(h("a"), h("c")), h(h("b"), h("b")))
    assert sorted(got) == sorted((r[2], root) for r in rows)
    assert manifest(docs.limit(0)).count() == 0


def test_document_proofs(spark, tables_small):
    docs = load_text_table(spark, tables_small).select("doc_id", "source", "lang", "n_chars", "text").collect()
    rows = [(d["doc_id"], d["lang"], record(*d)) for d in docs]
    changed = {d["doc_id"]: record(*d[:3], d["n_chars"] + 1, d["text"]) for d in docs
               if zlib.crc32(str(d["doc_id"]).encode()) % 7 == 0}
    expected = []
    for doc_id, leaf, subroot, root, proof in plain_manifest(rows, 2):
        node = changed.get(doc_id, leaf)
        for left, right in proof:
            node = h(left, node, right)
        expected.append((doc_id, leaf, subroot, root, h(*[a + b for a, b in proof]), node, node == root))
    assert sorted(tuple(r) for r in document_proofs(spark, tables_small).collect()) == sorted(expected)
    assert {r[0] for r in expected if not r[6]} == set(changed)
