"""Mixing sources to target weights by systematic sampling.

Every source gets a target number of words.  Each of its documents is
expected in the mix ``target / source size`` times; those expectations are
summed up along the source, one random offset is added, and a document is
emitted once for every whole number that the running sum passes on its way.
Documents stand in order of size, so the words taken come out near the target
and not just the number of documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetlake.llm.common import free_names, read_table, stored

WEIGHTS = (3, 1, 2)


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, share: float = 1.5, max_repeats: float = 2.0,
                   weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """``source, source_size, target`` from ``source, source_size``.

    Sources in code point order, null last, take the weights in turn and
    divide ``share`` times the total size by them.  No target exceeds
    ``max_repeats`` times its source; what a source cannot take goes to the
    others by weight.  One row per source, so a single window is enough.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    position = (F.row_number().over(order) - 1) % len(weights)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), position + 1)
    # Sources fill up in the order of capacity per weight; the first that
    # would not fill up sets the level, by weight, for itself and the rest.
    filling = Window.orderBy("_capacity", F.col("source").asc_nulls_last())
    before, after = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(1))
    full = F.col("source_size") * max_repeats
    table = (sizes.withColumn("_weight", weight).withColumn("_capacity", full / F.col("_weight"))
             .withColumn("_level", (F.sum("source_size").over(everything) * share
                                    - F.coalesce(F.sum(full).over(before), F.lit(0.0))) / F.sum("_weight").over(after))
             .withColumn("_level", F.max(F.when(F.col("_level") < F.col("_capacity"), F.col("_level"))).over(everything)))
    target = F.least(full, F.coalesce(F.col("_level") * F.col("_weight"), full))
    return table.select("source", "source_size", target.alias("target"))


def plan_mix(docs: DataFrame, seed: int = 0, share: float = 1.5, max_repeats: float = 2.0,
             rows_per_piece: int = 100_000) -> DataFrame:
    """How often each document comes into the mix.

    Returns ``doc_id, source, size, source_size, target, copies`` for every
    row.  Documents without words are never taken.  Equal seeds give equal
    mixes; repeated rows are separate documents.
    """
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    # Running numbers without one task per source: count the documents of each
    # size and of each hash piece of it.  Sum the counts up over the sizes of a
    # source, which do not grow with the input, then over the pieces of a size,
    # and number the documents within a piece.
    pieces = max(1, -(-sized.count() // rows_per_piece))
    sized = sized.withColumn("piece", F.pmod(F.xxhash64("doc_id"), F.lit(pieces)).cast("int"))
    counts = sized.groupBy("source", "size", "piece").agg(F.count("*").alias("rows"))
    smaller = counts.groupBy("source", "size").agg(F.sum("rows").alias("rows")).select(
        F.col("source").alias("of"), F.col("size").alias("than"),
        (F.sum("rows").over(Window.partitionBy("source").orderBy("size")) - F.col("rows")).alias("smaller"))
    earlier = F.sum("rows").over(Window.partitionBy("source", "size").orderBy("piece")) - F.col("rows")
    offsets = (counts.withColumn("earlier", earlier)
               .join(smaller, F.col("source").eqNullSafe(F.col("of")) & (F.col("size") == F.col("than")))
               .select("source", "size", "piece", (F.col("smaller") + F.col("earlier")).alias("before")))
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), share, max_repeats)
    plan = offsets.join(F.broadcast(targets), offsets["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    own, other = sized.alias("own"), plan.alias("other")
    joined = own.join(other, F.col("own.source").eqNullSafe(F.col("other.source")) & (F.col("own.size") == F.col("other.size"))
                      & (F.col("own.piece") == F.col("other.piece")))
    number = F.row_number().over(Window.partitionBy("own.source", "own.size", "own.piece").orderBy("own.doc_id")) + F.col("before")
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), F.col("own.source")), F.lit(1 << 30)) / float(1 << 30)
    copies = F.floor(number * expected + offset) - F.floor((number - 1) * expected + offset)
    return joined.select("own.doc_id", "own.source", "own.size", "source_size", "target",
                         F.when(F.col("own.size") > 0, copies).otherwise(0).cast("int").alias("copies"))


def mix(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mixed documents themselves: every row as often as planned, with all
    its columns.  ``doc_id`` tells documents apart; rows that share one are
    taken as often as the first of them by plan."""
    key, copies, copy = free_names(docs, "id", "copies", "copy")
    plan = plan_mix(docs, seed).where("copies > 0").groupBy(F.col("doc_id").alias(key)).agg(F.max("copies").alias(copies))
    return (docs.join(plan, docs["doc_id"] == plan[key])
            .withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(copies)))).select(*docs.columns))


def mix_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of 150 % of all words takes from every document."""
    plan = plan_mix(read_table(spark, folder, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                       "source")
