"""Item matches against a plain edit distance over all word positions."""

from __future__ import annotations

import random

from fleetscope.llm import decontamination
from fleetscope.llm.decontamination import best_match, find_items, plain_words


def slow_distance(item, words):
    """Edit distance of `item` to the best part of `words`, cell by cell."""
    column = list(range(len(item) + 1))
    best = column[-1]
    for w in words:
        new = [0]
        for i, x in enumerate(item):
            new.append(min(column[i] + (x != w), column[i + 1] + 1, new[i] + 1))
        column = new
        best = min(best, column[-1])
    return best


def test_bit_parallel_distance_equals_plain_one():
    rng = random.Random(4)
    for _ in range(400):
        item = rng.choices("abcd", k=rng.randrange(1, 90))
        words = rng.choices("abcde", k=rng.randrange(0, 120))
        if rng.random() < .5:
            words[5:5] = [w for w in item if rng.random() < .9]
        distance, end = best_match(item, words)
        assert distance == slow_distance(item, words)
        assert distance == slow_distance(item[::-1], words[:end][::-1])


def test_matches_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 500)
    rng = random.Random(6)
    vocabulary = [f"v{i}" for i in range(60)]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.randrange(8, 40)))) for i in range(20)]
    docs = []
    for d in range(80):
        words = rng.choices(vocabulary, k=rng.randrange(60))
        copy = rng.choice(items)[1].split()
        for _ in range(rng.randrange(9)):
            del copy[rng.randrange(len(copy))]
            copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
        words[10:10] = copy
        docs.append((d, rng.choice([" ", ",\n", " - "]).join(words).upper()))
    items += [(52, "v1"), (53, "v2 v3")]
    expected = {(93, 52, 0)}
    for d, text in docs:
        for i, item in items:
            want = plain_words(item).split()
            distance = slow_distance(want, plain_words(text).split())
            if distance <= (int(len(want) * .2) if len(want) >= 8 else 0):
                expected.add((d, i, distance))
    docs += [(90, None), (91, ""), (92, "?!"), (93, "v1 " * 100_000)]
    items += [(50, None), (51, ""), items[0]]
    found = find_items(spark.createDataFrame(docs, "doc_id long, text string"),
                       spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(expected) > 30
    assert sorted((r["doc_id"], r["item_id"], r["distance"]) for r in found) == sorted(expected)


def test_no_items_and_no_documents(spark):
    some = spark.createDataFrame([(1, "a b c d e f g h i j")], "doc_id long, text string")
    items = some.withColumnRenamed("doc_id", "item_id")
    assert find_items(some, items).count() == 1
    assert find_items(some, items.limit(0)).count() == 0
    assert find_items(some.limit(0), items).count() == 0


def test_short_items_and_scripts_without_spaces(spark):
    # Made-up items and documents.
    items = spark.createDataFrame(
        [(1, "What is seven times six?"), (2, "水在标准大气压下的沸点是多少度"), (3, "最高的山")],
        "item_id long, text string")
    docs = spark.createDataFrame(
        [(1, "Q: what is seven times six? A: 42"), (2, "what is seven times five?"),
         (3, "问题:水在标准大气压下的沸点是多少度?一百度"), (4, "他问水在标准大气压下沸点是多少度"),
         (5, "世界上最高的山在哪里"), (6, "世界上最高的楼在哪里"), (7, "whatis seven times six")],
        "doc_id long, text string")
    found = {(r["doc_id"], r["item_id"], r["distance"]) for r in find_items(docs, items).collect()}
    assert found == {(1, 1, 0), (3, 2, 0), (4, 2, 1), (5, 3, 0)}
    changed = {(r["doc_id"], r["item_id"], r["distance"])
               for r in find_items(docs, items, exact_below=0).collect()}
    assert changed == found | {(2, 1, 1)}
