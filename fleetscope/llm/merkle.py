"""A hash tree over a dataset, with a proof for every record.

Records are the leaves. Within each group (such as a language) every few
neighbours are hashed into their parent until one node, the group's root, is
left; the group roots form a tree of their own. Whoever knows the root can
check one record from its proof alone, and compare two versions of a dataset
group by group.

Each level spreads the children of a parent over one column per slot, by
conditional aggregates. All columns joined are what the parent hashes; the
columns left and right of a node's own slot are its siblings. The aggregates
run as windows over runs of at most a thousand leaves that are shuffled and
sorted once for all their levels; the tops of the runs are the leaves of the
next pass. A group of any size is dealt out run by run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetscope.llm.order import numbered
from fleetscope.llm.tables import load_text_table, new_folder, written

# Leaves that one run holds at most, unless a single parent has more.
RUN_LEAVES = 1024


def record_digest(*fields: Column) -> Column:
    """SHA-256 in hex of a record: each value's bytes behind their number and a
    colon, so that no two records read alike; a null is a dash."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t),
                                        F.lit("-")) for t in texts]), 256)


def with_proofs(nodes: DataFrame, fanout: int) -> DataFrame:
    """`nodes` with `proof` and `root`.

    `nodes` has group, position, size (nodes in the group) and digest. A proof
    lists, from the leaf up, the digests left and right of the own one.
    """
    levels = 1
    while fanout ** (levels + 1) <= RUN_LEAVES:
        levels += 1
    run = fanout ** levels
    above = [f"_parent{i}" for i in range(levels, 0, -1)]
    steps = nodes.withColumns({f"_parent{i}": F.expr(f"position div {fanout ** i}")
                               for i in range(1, levels + 1)})
    # One shuffle and one sort serve all levels: each window's keys are a
    # prefix of those of the level below.
    steps = steps.repartition("group", above[0]).withColumn("_node", F.col("digest"))
    for level in range(1, levels + 1):
        parent = Window.partitionBy("group", *above[:levels - level + 1])
        slot = F.expr(f"position div {fanout ** (level - 1)} % {fanout}")
        slots = [f"_slot{i}" for i in range(fanout)]
        steps = steps.withColumns({s: F.max(F.when(slot == i, F.col("_node"))).over(parent)
                                   for i, s in enumerate(slots)})
        left, right = (F.concat_ws("", *[F.when(beside(i), F.col(s)) for i, s in enumerate(slots)])
                       for beside in (lambda i: slot > i, lambda i: slot < i))
        several = F.col("size") > fanout ** (level - 1)
        steps = steps.withColumns({
            f"_step{level}": F.when(several, F.struct(left.alias("left"), right.alias("right"))),
            "_node": F.when(several, F.sha2(F.concat_ws("", *slots), 256)).otherwise(F.col("_node")),
        }).drop(*slots)
    proof = F.filter(F.array(*[f"_step{i}" for i in range(1, levels + 1)]), lambda s: s.isNotNull())
    done = written(steps.select(*nodes.columns, F.col(above[0]).alias("_run"), proof.alias("proof"),
                                F.col("_node").alias("root")),
                   new_folder(nodes.sparkSession, "merkle"))
    if (done.agg(F.max("size")).first()[0] or 0) <= run:
        return done.drop("_run")
    tops = done.filter(F.col("position") % run == 0).select(
        "group", F.col("_run").alias("position"), F.expr(f"(size + {run - 1}) div {run}").alias("size"),
        F.col("root").alias("digest"))
    rest = with_proofs(tops, fanout).select(
        "group", F.col("position").alias("_run"), F.col("proof").alias("_rest"), F.col("root").alias("_top"))
    return done.join(rest, ["group", "_run"]).select(
        *nodes.columns, F.concat("proof", "_rest").alias("proof"), F.col("_top").alias("root"))


def manifest(leaves: DataFrame, group: str = "lang", order: str = "doc_id",
             fanout: int = 2) -> DataFrame:
    """`leaves` with `subroot` (of the group), `root` and `proof`.

    `leaves` has the columns `group` and `order` and `leaf`, a hex digest; all
    its columns stay, but for those named like a new one. Leaves ascend by
    `order`, groups by their UTF-8 bytes; nulls come first and form a group of
    their own. Leaves that tie in `order` ascend by digest, so repeated rows
    change nothing but their number. No leaves give no rows.
    """
    kept = [c for c in leaves.columns if c not in ("subroot", "root", "proof")]
    key = F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit(""))
    rows = leaves.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), key.alias("group"),
                         F.col("leaf").alias("digest"))
    trees = with_proofs(numbered(rows, "group", [F.col(f"row.`{order}`").asc_nulls_first(),
                                                 F.col("digest").asc()]), fanout)
    subroots = trees.filter("position = 0").select(
        F.lit("").alias("group"), F.col("group").alias("name"), F.col("root").alias("digest"))
    tops = with_proofs(numbered(subroots, "group", [F.col("name").asc()]), fanout).select(
        F.col("name").alias("group"), F.col("proof").alias("rest"), F.col("root").alias("top"))
    return trees.join(tops, "group").select(
        "row.*", F.col("root").alias("subroot"), F.col("top").alias("root"),
        F.concat("proof", "rest").alias("proof"))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(
        F.concat(step["left"], node, step["right"]), 256))


def document_proofs(spark: SparkSession, tables: str) -> DataFrame:
    """The manifest of all documents, and what their proofs say.

    To show that a proof fails for a changed record, one character too many is
    claimed for about every seventh document before its proof is checked.
    """
    docs = load_text_table(spark, tables)

    def leaf(n_chars: Column) -> Column:
        return record_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))

    changed = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    found = manifest(docs.select("doc_id", "lang", leaf(F.col("n_chars")).alias("leaf"),
                                 F.when(changed, leaf(F.col("n_chars") + 1)).alias("claimed")))
    siblings = F.concat_ws("", F.transform("proof", lambda s: F.concat(s["left"], s["right"])))
    checked = found.withColumn("folded_root", folded(F.coalesce("claimed", "leaf"), F.col("proof")))
    return checked.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                          "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
