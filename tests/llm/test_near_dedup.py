"""Near-duplicate groups against brute force over exact shingle sets."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pytest

from fleetscope.llm.components import connected_components
from fleetscope.llm.near_dedup import (
    Similarity, _dealt, links_within, min_hashes, near_duplicates, needed_matches,
)
from fleetscope.llm.words import WORD


def shingles(text, k):
    folded = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(folded)
    if len(words) < k:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + k]) for i in range(len(words) - k + 1)}


def brute_force(rows, k):
    sets = {i: shingles(t, k) for i, t in rows}
    label = {i: i for i in sets}
    for _ in rows:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and 100 * len(a & b) >= 80 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    return sorted((i, len(s), label[i], label[i] == i) for i, s in sets.items())


def made_up_rows(seed):
    """Texts with chains of edits, so that groups hold pairs far apart."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    rows = []
    for base in range(6):
        text = rng.choices(words, k=rng.choice([8, 60, 150]))
        for _ in range(14):
            text = list(text) if rng.random() < .7 else list(rows[-1][1].split(" ")) if rows else text
            for _ in range(rng.randrange(3)):
                text[rng.randrange(len(text))] = rng.choice(words)
            rows.append((len(rows) * 3 + 1, " ".join(text)))
    rng.shuffle(rows)
    return rows + [(900, None), (901, ""), (902, " \n"), (903, "One two"), (904, "one\ttwo"),
                   (905, "one two three"), (906, "x " * 50_000)]


@pytest.mark.parametrize("block_shingles", [1_500_000, 300])
def test_groups_equal_brute_force(spark, block_shingles):
    rows = made_up_rows(block_shingles)
    how = Similarity(shingle_words=4, block_shingles=block_shingles)
    docs = spark.createDataFrame([(t, i, 5) for i, t in rows], "text string, doc_id long, bands int")
    got = sorted(tuple(r) for r in near_duplicates(docs, how).collect())
    assert got == brute_force(rows, 4)


def test_large_families_are_compared_in_blocks_of_bounded_size(spark):
    families = spark.createDataFrame([(i, i % 10 and 1, 9) for i in range(600)],
                                     "id long, component long, n_shingles long")
    together = {}
    for r in _dealt(families, Similarity(block_documents=100)).collect():
        together.setdefault((r["component"], r["low"], r["high"]), []).append(r["id"])
    assert max(map(len, together.values())) < 300
    assert [len(ids) for key, ids in together.items() if key[0] == 0] == [60]
    met = {(a, b) for key, ids in together.items() if key[0] == 1 for a in ids for b in ids}
    assert len(met) == 540 * 540


def test_groups_do_not_depend_on_the_number_of_documents_in_a_block(spark):
    rows = made_up_rows(3)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = near_duplicates(docs, Similarity(shingle_words=4, block_documents=4)).collect()
    assert sorted(tuple(r) for r in got) == brute_force(rows, 4)


def test_a_large_family_of_similar_pages_is_linked_page_by_page():
    common = np.arange(1, 70, dtype=np.uint64)
    pages = [np.concatenate([common, np.arange(5 * i, 5 * i + 5, dtype=np.uint64) + np.uint64(1000)])
             for i in range(10_000)]
    how = Similarity()
    tracemalloc.start()
    links = links_within(pages, min_hashes(pages, how.hashes).astype(np.uint8), how)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert links == [(0, j) for j in range(1, 10_000)] and peak < 200 << 20


def test_short_copies_of_a_passage_that_many_longer_documents_quote(spark):
    passage = " ".join(f"p{i}" for i in range(20))
    n = 3_000
    docs = spark.range(n + 6).selectExpr("id as doc_id", f"""concat_ws(' ', '{passage}', transform(
        sequence(1, if(id < {n}, 25, 1)), i -> concat(id, 'w', i))) as text""")
    how = Similarity(related=0.7)
    grouped = near_duplicates(docs, how).filter("doc_id != component_id")
    assert sorted((r["doc_id"], r["component_id"]) for r in grouped.collect()) == [
        (n + i, n) for i in range(1, 6)]


def test_repeated_rows_missing_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"),
                                  (2, "A b c d e f")], "doc_id long, text string")
    got = sorted((tuple(r) for r in near_duplicates(docs).collect()), key=str)
    assert got == [(1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False), (None, 2, None, True)]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    rng = random.Random(1)
    chain = [(i, i + 1) for i in range(300) if i % 100 != 99]
    rng.shuffle(chain)
    got = {r["id"]: r["component"] for r in connected_components(
        spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {i: i // 100 * 100 for i in range(301) if i != 300}


def test_needed_matches_follow_the_miss_probability():
    assert needed_matches(32, 0.8, 1e-5) < needed_matches(32, 0.8, 1e-2) < 26
    assert 90 < needed_matches(160, 0.8, 1e-5) < 115
