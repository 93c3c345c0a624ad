"""The pipeline's stages on the shared tables and on odd rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fleetscope.llm.tables import load_text_table, new_folder, written


def test_stages_keep_clean_documents_and_drop_the_rest(spark, tables_mid):
    docs = load_text_table(spark, tables_mid)
    labels = load_text_table(spark, tables_mid, "labels")
    good = written(corpus_pipeline.keep_good_text(spark, docs, tables_mid),
                   new_folder(spark, "test"))
    judged = docs.join(labels, "doc_id").select("doc_id", "quality")
    kept = judged.join(good.select("doc_id"), "doc_id").groupBy("quality").count().collect()
    of = {r["quality"]: r["count"] for r in judged.groupBy("quality").count().collect()}
    share = {r["quality"]: r["count"] / of[r["quality"]] for r in kept}
    assert share[1] >= 0.97 and share.get(0, 0) <= 0.1
    one_each = written(corpus_pipeline.keep_first_copies(spark, good, tables_mid),
                       new_folder(spark, "test"))
    assert one_each.columns == docs.columns
    assert one_each.count() == one_each.select(
        F.regexp_replace("text", r"[ \t-\r]+", " ")).distinct().count()
    encoded = corpus_pipeline.encode(spark, one_each, tables_mid)
    assert encoded.count() == one_each.count()


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_odd_rows_and_clashing_columns(spark, tables_small, name, stage):
    # Made-up rows: missing ids and texts, repeats, and names used inside.
    rows = [(None, "a plain text", 1, 2), (1, None, 1, 2), (2, "", 1, 2), (3, "x y z", 1, 2),
            (3, "x y z", 1, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int, row int")
    out = stage(spark, docs, tables_small)
    if name != "encoding":
        assert out.columns == docs.columns
    if name in ("near_dedup", "decontamination", "encoding"):
        assert out.count() == 5
    elif name == "exact_dedup":
        assert sorted(r["doc_id"] or 0 for r in out.collect()) == [0, 1, 3]
    assert stage(spark, docs.limit(0), tables_small).count() == 0


def test_benchmark_items_are_removed_without_an_id(spark, tables_small):
    item = load_text_table(spark, tables_small, "benchmark").first()["text"]
    # Made-up documents around a benchmark item.
    rows = [(None, f"before {item} after"), (None, "a plain text"), (1, item), (2, "x y z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = corpus_pipeline.keep_unseen_by_benchmarks(spark, docs, tables_small).collect()
    assert sorted(r["text"] for r in out) == ["a plain text", "x y z"]


def test_encoding_shows_its_round_trip(spark, tables_small):
    docs = load_text_table(spark, tables_small).filter("text is not null")
    texts = docs.select("doc_id", F.sha2("text", 256).alias("text_sha256"))
    out = corpus_pipeline.encode(spark, docs, tables_small).join(texts, "doc_id")
    assert out.count() > 100 and out.filter("decoded_sha256 != text_sha256").count() == 0
