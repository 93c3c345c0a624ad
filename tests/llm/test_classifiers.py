"""Held-out accuracy of the trained classifiers, and odd texts."""

from __future__ import annotations

import pytest

from fleetscope.llm.language_id import (
    LanguageModel, document_languages, fit_languages, hash_bound, identify_languages,
)
from fleetscope.llm.quality import (
    document_quality, fit_quality, labelled_quality_model, score_quality,
)
from fleetscope.llm.tables import load_text_table


def test_held_out_languages(spark, tables_mid):
    truth = load_text_table(spark, tables_mid).select("doc_id", "lang")
    rows = document_languages(spark, tables_mid).join(truth, "doc_id").collect()
    assert len(rows) == truth.count()
    assert all(0 <= r["score"] <= 1 for r in rows)
    held = [r["lang"] == r["lang_pred"] for r in rows if r["held_out"] and r["lang"]]
    assert len(held) > 100 and sum(held) / len(held) >= 0.97


def test_close_languages_are_told_apart_by_their_pair(spark, tables_mid):
    docs = load_text_table(spark, tables_mid).filter("lang is not null and length(text) > 200")
    model = fit_languages(docs.filter("doc_id % 5 != 0"))
    assert len(model.families) > 1 and model.pair_weights
    held = docs.filter("doc_id % 5 = 0").select("lang", "text").collect()
    swapped = LanguageModel(model.families, model.family_weights,
                            {pair: -w for pair, w in model.pair_weights.items()})
    for a, b in model.pair_weights:
        texts = [r for r in held if r["lang"] in (a, b)]
        assert {r["lang"] for r in texts} == {a, b}
        right = [model.predict(r["text"])[0] == r["lang"] for r in texts]
        assert sum(right) / len(right) >= 0.97
        # The opposite weights give other languages: the pair decides.
        wrong = [swapped.predict(r["text"])[0] != r["lang"] for r in texts]
        assert sum(wrong) / len(wrong) >= 0.97


def test_held_out_quality(spark, tables_mid):
    labels = load_text_table(spark, tables_mid, "labels")
    rows = document_quality(spark, tables_mid).join(labels, "doc_id").collect()
    held = [r for r in rows if r["held_out"]]
    right = [r["predicted"] == r["quality"] for r in held]
    assert len(held) > 50 and sum(right) / len(right) >= 0.95


# Made-up texts without anything to learn from.
ODD = [(1, None), (1, None), (2, ""), (3, "123 -- ½²①Ⅷ 45"), (4, "the " * 100_000), (5, "é")]


def test_odd_texts_get_defined_results(spark, tables_mid):
    docs = spark.createDataFrame(ODD, "doc_id long, text string")
    known = load_text_table(spark, tables_mid)
    langs = {r["doc_id"]: (r["lang_pred"], r["score"])
             for r in identify_languages(docs, fit_languages(known)).collect()}
    assert langs[1] == langs[2] == langs[3] == ("und", 0.0)
    assert langs[4][0] == "en" and langs[5][0] != "und"
    model = labelled_quality_model(spark, tables_mid)
    scores = {r["doc_id"]: r["score"] for r in score_quality(docs, model).collect()}
    assert len(scores) == 5 and all(0 <= s <= 1 for s in scores.values())
    assert scores[1] == scores[2]
    assert score_quality(docs.limit(0), model).count() == 0


def test_a_row_repeated_very_often_hides_no_language(spark):
    rows = spark.range(4_000).selectExpr(
        "if(id < 3000, 1, id) as doc_id", "if(id < 3000, 'aa', 'bb') as lang",
        "if(id < 3000, 'lorem ipsum dolor', concat('zwei drei ', id)) as text")
    model = fit_languages(rows)
    assert model.predict("ipsum lorem")[0] == "aa"
    assert model.predict("drei zwei")[0] == "bb"


@pytest.mark.parametrize("n", [10, 400, 1_000, 10 ** 12])
def test_hash_bound_leaves_enough_rows(n):
    expected = (hash_bound(300, n) + 2 ** 63) / 2 ** 64 * n
    assert min(n, 400) <= round(expected) <= min(n, 450)


def test_nothing_to_learn_from_gives_defined_results(spark):
    few = spark.createDataFrame([(1, "a b", 1, "en")], "doc_id long, text string, quality int, lang string")
    assert [r["score"] for r in score_quality(few, fit_quality(few, few)).collect()] == [0.5]
    unknown = identify_languages(few, fit_languages(few.limit(0))).first()
    assert (unknown["lang_pred"], unknown["score"]) == ("und", 0.0)


def test_columns_named_like_the_results_are_replaced(spark):
    docs = spark.createDataFrame([(1, "a b", 7, "en")], "doc_id long, text string, score int, lang_pred string")
    found = identify_languages(docs, fit_languages(docs.withColumnRenamed("lang_pred", "lang")))
    assert sorted(found.columns) == ["doc_id", "lang_pred", "score", "text"]
    assert found.schema["score"].dataType.simpleString() == "double"
