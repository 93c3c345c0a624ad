"""From raw documents to token ids: the order in which a corpus is cleaned.

Each stage takes (spark, docs, tables folder) and returns the documents that
it keeps, with all their columns; the last one returns their encoding. Stages
are written to shared storage one by one, so a lost executor costs a part of
one stage at most, and each stage judges everything that the last one kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm import decontamination, exact_dedup, near_dedup, piece_encoding, quality
from fleetscope.llm.tables import load_text_table, new_folder, tokenizer_path, written


def keep_good_text(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the compression classifier does not reject."""
    model = quality.labelled_quality_model(spark, tables)
    return quality.reject_bad_text(docs, model)


def keep_first_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each text: the one with the smallest id."""
    landed = f"{new_folder(spark, 'pipeline')}/documents"
    docs.write.option("compression", "zstd").parquet(landed)
    return exact_dedup.first_copies(spark, landed, new_folder(spark, "pipeline"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id."""
    dropped = near_dedup.near_duplicates(docs).filter(~F.col("kept")).select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def keep_unseen_by_benchmarks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.without_items(docs, load_text_table(spark, tables, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of every document, with the digest of the text that they decode
    to: it equals that of the document's text if encoding lost nothing."""
    encoded = piece_encoding.encode_texts(docs, tokenizer_path("piece_bpe_32k.model"))
    return encoded.select("doc_id", "ids", F.size("ids").alias("n_tokens"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("quality", keep_good_text),
    ("exact_dedup", keep_first_copies),
    ("near_dedup", keep_one_of_similar),
    ("decontamination", keep_unseen_by_benchmarks),
    ("encoding", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents of a tables folder."""
    folder = new_folder(spark, "pipeline")
    docs = load_text_table(spark, tables)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables), f"{folder}/{name}")
    return docs
