"""How quality filters overlap: what each removes, in every possible order.

Documents arrive as a stream of files.  Four filters read only the text; the
fifth removes a text that a smaller ``doc_id`` already has.  Which filters a
document fails therefore changes when an earlier copy arrives late: the state
keeps the smallest id of each text, and when a smaller one comes, the counters
take back what they said about the one before.  Every order of the filters is
worked out from those counters alone, without reading a text again.
"""

from __future__ import annotations

import json
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.common import read_table
from fleetlake.session import fresh_folder
from fleetlake.streaming.common import EPOCH, landed_stream, read_epochs, run_available, write_epoch

FILTERS = "ABCDE"
REPEATED = 1 << FILTERS.index("E")
FIRST = "struct<doc_id:long,part:string,good:boolean,toxic:boolean>"
TEXT_SCHEMA = f"content binary, failed int, first {FIRST}"
COUNTER_SCHEMA = "part string, failed int, good boolean, toxic boolean, documents long"
REPORT_SCHEMA = ("part string, filter_order string, step int, kept long, removed long, redundant long, "
                 "unique_fails long, good_lost long, toxic_lost long, shapley long")


def failed_filters(text: Column) -> Column:
    """Bits of the filters that a text fails by itself.

    A: fewer than 50 words; B: under 65 % of the words differ; C: over 5 % of
    the characters are capitals A-Z; D: it holds one of ``#$%&*|``.  Words end
    at ASCII white space; an empty text fails A alone.
    """
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    fails = [F.size(words) < 50, 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
             100 * capitals > 5 * F.length(text), text.rlike(r"[#$%&*|]")]
    bits = [F.when(fail, 1 << at).otherwise(0) for at, fail in enumerate(fails)]
    return sum(bits[1:], bits[0])


def count_failures(docs: DataFrame, labels: DataFrame, state: str) -> None:
    """Run the stream ``docs`` (``doc_id, text, source``) to the end of what
    has landed, and keep counters and text state below ``state``.

    A later run takes up the files that came since.  ``labels`` has
    ``doc_id, quality, toxic``; a document without a label is neither good nor
    toxic.  Of rows with equal text and equal id, all but one count as repeats.
    """
    text = F.coalesce("text", F.lit(""))
    facts = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"),
                        F.unhex(F.sha2(text, 256)).alias("content"), failed_filters(text).alias("failed"))
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))

    def kept(rows: DataFrame, path: str, epoch: int) -> DataFrame:
        write_epoch(rows, path, epoch)
        return read_epochs(rows.sparkSession, path, rows.schema, through=epoch).where(F.col(EPOCH) == epoch)

    def on_batch(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        marked = batch.join(marks, "doc_id", "left").withColumns({name: F.coalesce(name, F.lit(False)) for name in ("good", "toxic")})
        arrived = kept(marked, f"{state}/arrived", epoch)

        # The first of a text, so far and now; ties are broken by the other fields.
        first = F.min(F.struct("doc_id", "part", "good", "toxic"))
        now = arrived.groupBy("content", "failed").agg(first.alias("first"))
        before = read_epochs(spark, f"{state}/texts", now.schema, before=epoch)
        before = spark.createDataFrame([], TEXT_SCHEMA) if before is None else before
        before = before.groupBy("content").agg(F.min("first").alias("before"))
        changed = kept(now.join(before, "content", "left").where("before is null or first < before"), f"{state}/texts", epoch)

        # Every arrival counts as a repeat; a new first is then counted as such, and the old one as a repeat.
        repeats = arrived.groupBy("part", F.col("failed").bitwiseOR(REPEATED).alias("failed"), "good", "toxic").agg(F.count("*").alias("documents"))
        moves = F.array(*[F.struct(F.col(who).alias("who"), mask.alias("failed"), F.lit(by).alias("by"))
                          for who, sign in (("first", 1), ("before", -1))
                          for mask, by in ((F.col("failed"), sign), (F.col("failed").bitwiseOR(REPEATED), -sign))])
        moved = (changed.select(F.inline(moves)).where("who is not null")
                 .groupBy("who.part", "failed", "who.good", "who.toxic").agg(F.sum("by").alias("documents")))
        write_epoch(repeats.unionByName(moved), f"{state}/counters", epoch)

    run_available(facts.writeStream.foreachBatch(on_batch), f"{state}/_checkpoint")


def _steps() -> Column:
    """All steps of all orders: the step's filter and those before it, as bits."""
    steps = []
    for order in map("".join, permutations(FILTERS)):
        bits = [1 << FILTERS.index(name) for name in order]
        steps += [{"filter_order": order, "step": at + 1, "own": bit, "earlier": sum(bits[:at])} for at, bit in enumerate(bits)]
    return F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order:string,step:int,own:int,earlier:int>>")


def filter_report(spark: SparkSession, state: str) -> DataFrame:
    """One row for each part, order of filters and step, from the counters.

    A document that fails k filters is removed by each of them in 120/k of the
    120 orders, which is its share of ``shapley``.
    """
    counters = read_epochs(spark, f"{state}/counters", spark.createDataFrame([], COUNTER_SCHEMA).schema)
    if counters is None:
        return spark.createDataFrame([], REPORT_SCHEMA)
    masks = (counters.groupBy("part", "failed")
             .agg(*[F.sum(F.when(which, F.col("documents")).otherwise(0)).alias(name)
                    for name, which in (("n", F.lit(True)), ("good", F.col("good")), ("toxic", F.col("toxic")))]))
    # At most 32 sets of failed filters for a part.
    parts = masks.groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("masks"))
    rows = parts.select("part", "masks", F.inline(_steps()))

    def total(which: str, value: str = "n") -> Column:
        return F.expr(f"aggregate(filter(masks, m -> {which}), 0L, (t, m) -> t + m.{value})")

    own, earlier = "(m.failed & own) > 0", "(m.failed & earlier)"
    orders = len(list(permutations(FILTERS)))
    return rows.select(
        "part", "filter_order", "step",
        total(f"(m.failed & own) = 0 and {earlier} = 0").alias("kept"),
        total(f"{own} and {earlier} = 0").alias("removed"),
        total(f"{own} and {earlier} > 0").alias("redundant"),
        total("m.failed = own").alias("unique_fails"),
        total(f"{own} and {earlier} = 0", "good").alias("good_lost"),
        total(f"{own} and {earlier} = 0", "toxic").alias("toxic_lost"),
        total(own, f"n * {orders} div bit_count(m.failed)").alias("shapley"))


def filter_audit_of_documents(spark: SparkSession, folder: str, batches: int = 8) -> DataFrame:
    """Audit of the five filters over all documents, streamed file by file in
    about ``batches`` steps."""
    docs, state = read_table(spark, folder, "documents"), fresh_folder(spark, "filter-audit")
    # The file source takes a table of a single file only by a pattern.
    stream = landed_stream(spark, f"{folder}/documents.parque[t]", docs.schema, -(-len(docs.inputFiles()) // batches) or 1)
    count_failures(stream, read_table(spark, folder, "labels"), state)
    return filter_report(spark, state)
