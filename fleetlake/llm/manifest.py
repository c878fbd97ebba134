"""A Merkle manifest of a table: one digest that vouches for every row.

Rows are leaves.  Those of one language, in ascending ``doc_id``, are gathered
in runs of eight into parents, parents again, up to the language's subroot; the
subroots form the tree of the whole table in the same way.  A node is stored as
its digest with the digests of its children, so a row's proof is found by
walking down from the root: the digits of its rank (in base eight) name the
child to follow, and the other children are what the proof needs.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetlake.llm.common import id_remainder, read_table, stored

FANOUT = 8
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def leaf_digest(text: Column | None = None) -> Column:
    """SHA-256 over :data:`FIELDS`, each as its UTF-8 length, a colon and its
    value, or ``-`` for null; ``text`` may stand in for the column."""
    parts = []
    for name in FIELDS:
        value = text if name == "text" and text is not None else F.col(name).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def ranked(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """``rows``, stored, with ``rank`` (from 0) and ``size`` of their group.

    The table is sorted over many tasks; a rank is the row's place in its
    task plus the group's rows in earlier tasks, so no group, however large,
    is numbered by one task.
    """
    placed = stored(rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
                    .withColumn("place", F.monotonically_increasing_id()), "manifest-order")
    task = F.shiftright("place", 33)
    runs = placed.groupBy(F.col(group).alias("run_group"), task.alias("task")).agg(F.min("place").alias("first"), F.count("*").alias("rows"))
    whole = Window.partitionBy("run_group")
    runs = runs.select("run_group", "task", F.sum("rows").over(whole).alias("size"),
                       (F.sum("rows").over(whole.orderBy("task").rowsBetween(Window.unboundedPreceding, 0)) - F.col("rows") - F.col("first")).alias("shift"))
    return (placed.join(runs, placed[group].eqNullSafe(runs["run_group"]) & (task == runs["task"]))
            .select(*[placed[c] for c in rows.columns], (F.col("place") + F.col("shift")).alias("rank"), "size"))


@dataclass
class Tree:
    """Nodes of one or several trees side by side: ``levels[h]`` has the nodes
    ``h + 1`` steps above the leaves (``digest, children``), ``roots`` each
    group's ``digest`` and ``height``."""

    levels: list[DataFrame]
    roots: DataFrame


def grow(leaves: DataFrame, group: str) -> Tree:
    """Build the trees over ``leaves`` (``group, rank, size, digest``)."""
    levels: list[DataFrame] = []
    roots = leaves.where("size = 1").select(group, "digest", F.lit(0).alias("height"))
    below = leaves.where("size > 1")
    while not below.isEmpty():
        runs = (below.groupBy(group, F.expr(f"rank div {FANOUT}").alias("rank"), F.expr(f"(size + {FANOUT - 1}) div {FANOUT}").alias("size"))
                .agg(F.sort_array(F.collect_list(F.struct(F.col("rank").alias("at"), "digest")))["digest"].alias("children")))
        nodes = stored(runs.withColumn("digest", F.sha2(F.array_join("children", ""), 256)), "manifest-nodes")
        levels.append(nodes.select("digest", "children").dropDuplicates(["digest"]))
        roots = roots.unionByName(nodes.where("size = 1").select(group, "digest", F.lit(len(levels)).alias("height")))
        below = nodes.where("size > 1").select(group, "rank", "size", "digest")
    return Tree(levels, roots)


@dataclass
class Manifest:
    """``leaves`` has every row's ``lang, doc_id, rank, digest`` and the columns
    it came with."""

    leaves: DataFrame
    languages: Tree
    table: Tree


def build_manifest(leaves: DataFrame) -> Manifest:
    """Manifest over ``leaves``: ``lang``, ``doc_id``, ``digest`` and any
    columns to keep beside them.

    Rows with one ``doc_id`` are ordered by their digests, so a table with
    repeated rows has one manifest too; an empty table has no root.
    """
    leaves = ranked(leaves, "lang", "doc_id", "digest")
    languages = grow(leaves, "lang")
    subroots = stored(languages.roots, "manifest-subroots")
    numbered = stored(ranked(subroots.withColumn("all", F.lit(0)), "all", "lang"), "manifest-languages")
    return Manifest(leaves, Tree(languages.levels, numbered), grow(numbered, "all"))


def _step(children: str, digit: Column | str) -> Column:
    """The children before and after the chosen one, each side joined."""
    digit = F.col(digit) if isinstance(digit, str) else digit
    return F.struct(F.array_join(F.slice(children, F.lit(1), digit), "").alias("left"),
                    F.array_join(F.slice(children, digit + 2, F.lit(FANOUT)), "").alias("right"))


def _descend(at: DataFrame, nodes: DataFrame, height: int) -> DataFrame:
    """Move every row of ``at`` that stands ``height`` steps above the leaves to
    each of its children, noting the others; the rest wait."""
    nodes = nodes.select(F.col("digest").alias("node"), "children")
    kept = [c for c in at.columns if c not in ("rank", "digest", "height", "path")]
    found = (at.join(nodes, F.when(F.col("height") == height, F.col("digest")) == F.col("node"), "left")
             .select("*", F.posexplode_outer("children").alias("digit", "child")))
    went = F.col("digit").isNotNull()
    return found.select(
        *kept, F.when(went, F.col("rank") * FANOUT + F.col("digit")).otherwise(F.col("rank")).alias("rank"),
        F.coalesce("child", "digest").alias("digest"), F.when(went, height - 1).otherwise(F.col("height")).alias("height"),
        F.when(went, F.concat("path", F.array(_step("children", "digit")))).otherwise(F.col("path")).alias("path"))


def prove(manifest: Manifest, claim: str) -> DataFrame:
    """Proof of every leaf, and the root that its claimed digest leads to.

    ``claim`` is a column of the leaves with the digest to test.  Requests with
    the same first digits share their way down, so each node is visited once;
    a node's siblings are joined as text, nearest the root first, and turned
    round for the proof.  Returns the leaves' columns with ``subroot, root,
    proof_sha256, folded_root, verified``.
    """
    top = len(manifest.table.levels)
    at = manifest.table.roots.select(
        F.col("digest").alias("root"), F.lit(0).cast("long").alias("rank"), "digest", F.lit(top).alias("height"),
        F.array().cast("array<struct<left:string,right:string>>").alias("path"))
    for height in range(top, 0, -1):
        at = _descend(at, manifest.table.levels[height - 1], height)
    subroots = manifest.languages.roots.select("lang", F.col("rank").alias("number"), F.col("height").alias("tall"))
    at = (at.join(subroots, at["rank"] == subroots["number"])
          .select("root", F.col("lang").alias("node_lang"), F.col("digest").alias("subroot"), F.lit(0).cast("long").alias("rank"),
                  "digest", F.col("tall").alias("height"), "path"))
    levels = manifest.languages.levels
    for height in range(len(levels), 1, -1):
        at = _descend(at, levels[height - 1], height)
    if levels:
        runs = levels[0].select(F.col("digest").alias("node"), "children")
        at = at.join(runs, F.when(F.col("height") == 1, F.col("digest")) == F.col("node"), "left")
    else:
        at = at.withColumn("children", F.lit(None).cast("array<string>"))
    at = at.select("root", "subroot", "node_lang", F.col("rank").alias("run"), "children", F.reverse("path").alias("up"))

    leaves = manifest.leaves
    found = leaves.join(at, leaves["lang"].eqNullSafe(at["node_lang"]) & (F.expr(f"rank div {FANOUT}") == at["run"]))
    beside = F.coalesce(_step("children", (F.col("rank") % FANOUT).cast("int")), F.struct(F.lit("").alias("left"), F.lit("").alias("right")))
    found = found.withColumn("beside", F.when(F.col("children").isNotNull(), beside))
    others = F.concat(F.coalesce("beside.left", F.lit("")), F.coalesce("beside.right", F.lit("")),
                      F.array_join(F.transform("up", lambda s: F.concat(s["left"], s["right"])), ""))
    first = F.when(F.col("beside").isNull(), F.col(claim)).otherwise(F.sha2(F.concat("beside.left", F.col(claim), "beside.right"), 256))
    folded = F.aggregate("up", first, lambda below, s: F.sha2(F.concat(s["left"], below, s["right"]), 256))
    return (found.select(*[c for c in leaves.columns if c not in ("rank", "size")], "subroot", "root",
                         F.sha2(others, 256).alias("proof_sha256"), folded.alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def manifest_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest of all documents, tested against a copy in which the texts of a
    third of them have lost their capitals."""
    docs = read_table(spark, folder, "documents")
    small = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    leaves = docs.select("lang", "doc_id", leaf_digest().alias("digest"),
                         F.when(id_remainder("doc_id", 3) == 0, leaf_digest(small)).alias("changed"))
    leaves = stored(leaves.withColumn("claim", F.coalesce("changed", "digest")).drop("changed"), "manifest-leaves")
    proofs = prove(build_manifest(leaves), "claim")
    return proofs.select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", "proof_sha256", "folded_root", "verified")
