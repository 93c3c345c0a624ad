"""Removal of multi-line passages that repeat across documents.

Every run of a few neighbouring lines is looked up by its hash among all
places of all documents. A passage is found wherever it starts and however
short it is, because each run of lines inside it repeats by itself; the text
around it plays no part. Runs that occurred before, in document order, are
removed once their full text equals that of the first occurrence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm.tables import load_text_table, new_folder, written

# Lines of the shortest passage that is removed.
MIN_LINES = 2


def line_runs(lines: Column, length: int = MIN_LINES) -> Column:
    """Array of (no, digest): each run of `length` neighbouring lines by the
    1-based number of its first line. Runs of blank lines only are left out."""
    hashed = F.transform(lines, lambda line: F.struct(
        F.xxhash64(line).alias("h"), line.rlike(r"\S").alias("filled")))

    def runs(h: Column) -> Column:
        def run(_: Column, i: Column) -> Column:
            own = [F.get(h, i + k) for k in range(length)]
            filled = F.greatest(*[line["filled"] for line in own], F.lit(False))
            return F.struct((i + 1).alias("no"), F.when(
                (i + length <= F.size(h)) & filled,
                F.xxhash64(*[line["h"] for line in own])).alias("digest"))
        return F.filter(F.transform(h, run), lambda r: r["digest"].isNotNull())

    # A one-element array binds the hashes, so that they are computed once.
    return F.flatten(F.transform(F.array(hashed), runs))


def remove_repeated_chunks(docs: DataFrame, min_lines: int = MIN_LINES) -> DataFrame:
    """Documents without the passages of `min_lines` lines or more that an
    earlier place already has.

    `docs` has doc_id and text. Returns doc_id, text, n_lines, n_removed_lines.
    Places are ordered by doc_id, nulls first, and position; a place that
    overlaps the first one is no repeat of it. Every different line stays where
    it occurs first. A null text stays null with 0 lines. Rows that repeat an
    id and its text count as one document and stay equal. Passages of blank
    lines only are left alone.
    """
    def folder() -> str:
        return new_folder(docs.sparkSession, "line_dedup")

    keyed = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(-2 ** 63)).alias("id"),
                        F.xxhash64("text").alias("version"))
    # The outer form adds no filter on the array, which would hash all texts twice.
    each = (keyed.select("id", "version", F.explode_outer(
                line_runs(F.split("text", "\n"), min_lines)).alias("r"))
            .select("id", "version", "r.*").filter(F.col("digest").isNotNull()))
    place = F.struct("id", "version", "no")
    repeated = written(each.groupBy("digest")
                       .agg(F.min(place).alias("first"), F.max(place).alias("last"))
                       .filter(F.col("first") != F.col("last")).drop("last"), folder())
    is_first = place == F.col("first")
    apart = ((F.col("id") != F.col("first.id")) | (F.col("version") != F.col("first.version"))
             | (F.col("no") >= F.col("first.no") + min_lines))
    # Both joined tables grow with the texts, so the plan is the same at any size.
    found = (each.join(repeated.hint("merge"), "digest").filter(is_first | apart)
             .groupBy("id", "version")
             .agg(F.collect_set(F.struct("no", "digest", is_first.alias("is_first"))).alias("runs")))
    marked = written(keyed.join(found.hint("merge"), ["id", "version"], "left"), folder())

    # Runs whose hash is that of a different text: next to none, so the table
    # of documents that hold one stays small.
    lines = F.split("text", "\n")
    texts = (marked.filter(F.col("runs").isNotNull())
             .select("id", "version", F.explode(_let(lines, lambda t: F.transform(
                 "runs", lambda r: r.withField("run", F.array_join(
                     F.slice(t, r["no"], min_lines), "\n"))))).alias("r"))
             .select("id", "version", "r.*"))
    # Stored, so that the join can split the places of a very common run.
    held = written(texts.filter("is_first").dropDuplicates(["digest"])
                   .select("digest", F.col("run").alias("held")), folder())
    different = written(texts.filter("not is_first").join(held, "digest")
                        .filter(F.col("run") != F.col("held"))
                        .groupBy("id", "version").agg(F.collect_set("no").alias("different")),
                        folder())

    starts = F.array_except(
        F.transform(F.filter("runs", lambda r: ~r["is_first"]), lambda r: r["no"]),
        F.coalesce("different", F.array().cast("array<int>")))
    gone = F.flatten(F.transform(starts, lambda no: F.sequence(no, no + (min_lines - 1))))
    n_lines = F.coalesce(F.array_size(lines), F.lit(0))
    kept = F.when(F.size(starts) > 0, F.array_except(F.sequence(F.lit(1), n_lines), gone))
    return (marked.join(different, ["id", "version"], "left")
            .select("doc_id", "text", n_lines.alias("n_lines"), kept.alias("kept"))
            .select("doc_id",
                    F.when(F.col("kept").isNull(), F.col("text")).otherwise(
                        _let(lines, lambda t: F.array_join(F.transform(
                            "kept", lambda no: F.get(t, no - 1)), "\n"))).alias("text"),
                    "n_lines",
                    F.coalesce(F.col("n_lines") - F.array_size("kept"), F.lit(0))
                    .alias("n_removed_lines")))


def _let(value: Column, use) -> Column:
    """`use(value)` with `value` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def documents_without_repeated_chunks(spark: SparkSession, tables: str) -> DataFrame:
    """All documents, without multi-line passages that an earlier one has."""
    return remove_repeated_chunks(load_text_table(spark, tables))
