"""Document fingerprints from spot signatures.

Wherever a very common word (an *anchor*) stands in running text, the next
few words that are not common follow it as a chain; anchor and chain are one
signature.  Where a stretch of text has no such spot, as in a language whose
common words are not listed, its word sequences are signatures instead.  All
of them depend on nearby words only, so an edit changes no signature far from
it.  The set of signatures describes what a document says.  Two documents are
alike by the Jaccard likeness of their sets, which can only be high if the
sets are of similar length.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetlake.llm.common import ordered_blocks, read_table, stored

# Very common words of English, German, French and Spanish.
ANCHORS = frozenset("""
a an and are as at be by for from has have in is it of on or that the this to was were which with
auf das dem den der des die ein eine für im in ist mit nicht sich und von zu
au aux ce dans de des du elle en est et il la le les ou par pas pour que qui sur un une
al como con de del el en es las lo los no para por se su una y
""".split())

_WORD = re.compile(r"\w+")


def signatures(text: str | None, chain: int = 2, anchors: frozenset[str] = ANCHORS) -> np.ndarray:
    """The text's distinct signatures as ascending 48-bit numbers.

    Words that belong to no spot give a signature for every ``chain + 1`` of
    them in a row.  An anchor followed by ``2 * chain`` others forms one with
    them, as its chain would be far away.
    A text too short for any of these counts each of its words as an anchor,
    one without words is its own signature, and an empty text has none.
    """
    words = _WORD.findall((text or "").lower())
    content = [w for w in words if w not in anchors]
    spots, passed = set(), 0
    free = 0  # words outside spots up to here without a break
    for i, word in enumerate(words):
        if word in anchors:
            following = words[i + 1:i + 2 * chain + 1]
            if len(following) == 2 * chain and anchors.issuperset(following):
                spots.add(" ".join((word, *following)))
            elif passed + chain <= len(content):
                spots.add(" ".join((word, *content[passed:passed + chain])))
            free = -chain
        else:
            passed += 1
            free += 1
            if free > chain:
                spots.add(" ".join(words[i - chain:i + 1]))
    if not spots:
        spots = {" ".join(words[i:i + chain + 1]) for i in range(max(1, len(words) - chain))} if words else {text}
        spots -= {"", None}
    return np.array(sorted(xxhash.xxh3_64_intdigest(s) >> 16 for s in spots), dtype=">u8")


def encode(found: np.ndarray) -> str:
    """A signature set as text: eight characters for each signature."""
    return base64.b64encode(found.view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()).decode()


def jaccard(a: np.ndarray, b: np.ndarray, at_least: float = 0.0) -> float:
    """Likeness of two ascending signature sets, 0 if it is below
    ``at_least``; the lengths alone rule most such pairs out.  Two empty sets
    are equal, so alike by 1."""
    short, long = sorted((len(a), len(b)))
    if short < at_least * long:
        return 0.0
    shared = len(np.intersect1d(a, b, assume_unique=True))
    likeness = shared / (short + long - shared) if long else 1.0
    return likeness if likeness >= at_least else 0.0


def similar_pairs(docs: DataFrame, at_least: float = 0.8, chain: int = 2) -> DataFrame:
    """All pairs of different fingerprints alike by ``at_least`` or more.

    Returns ``doc_id, other_id, likeness``, where each fingerprint is named by
    its smallest ``doc_id`` and ``doc_id < other_id``.  Sets are partitioned by
    length so that only neighbouring partitions can hold similar ones; within
    them, candidates share one of their rarest signatures.  Documents without
    signatures are in no pair.
    """
    @F.pandas_udf("array<long>")
    def spots_of(texts):
        return texts.map(lambda t: np.unique(signatures(t, chain).astype(np.int64)))

    sets = stored(docs.select("doc_id", spots_of("text").alias("spots"))
                  .groupBy("spots").agg(F.min("doc_id").alias("doc_id")).where(F.size("spots") > 0)
                  .withColumn("length", F.size("spots")), "spot-sets")
    spots = sets.select("doc_id", "length", F.explode("spots").alias("spot"))
    shared = spots.groupBy("spot").agg(F.count("*").alias("documents"))
    rank = F.row_number().over(Window.partitionBy("doc_id").orderBy("documents", "spot"))
    rare = (spots.join(shared, "spot").withColumn("rank", rank)
            .where(F.col("rank") <= F.col("length") - F.ceil(F.col("length") * at_least - 1e-9) + 1)
            .withColumn("part", F.floor(F.log("length") / -np.log(at_least) + 1e-9)))
    left = rare.select("spot", F.col("doc_id").alias("a"), F.col("length").alias("a_length"),
                       F.explode(F.array(F.col("part") - 1, F.col("part"), F.col("part") + 1)).alias("part"))
    right = rare.select("spot", "part", F.col("doc_id").alias("b"), F.col("length").alias("b_length"))
    pairs = (left.join(right, ["spot", "part"]).where("a < b")
             .where(F.least("a_length", "b_length") >= F.greatest("a_length", "b_length") * at_least - 1e-9)
             .select("a", "b").distinct())
    both = (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("spots").alias("x")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("spots").alias("y")), "b"))
    common = F.size(F.array_intersect("x", "y"))
    return (both.select(F.col("a").alias("doc_id"), F.col("b").alias("other_id"),
                        (common / (F.size("x") + F.size("y") - common)).alias("likeness"))
            .where(F.col("likeness") >= at_least))


def with_successor(docs: DataFrame, rows_per_block: int = 2000) -> DataFrame:
    """Lay ``doc_id, text`` out so that every document's successor by id is
    the next row: blocks of consecutive ids, each ending with a copy of the
    first document of the next block (``tail`` = 1), the last with a copy of
    the very first."""
    spark = docs.sparkSession
    blocks = ordered_blocks(docs.select("doc_id", "text"), "doc_id", rows_per_block)
    firsts = sorted((r.block, r.first) for r in
                    blocks.groupBy("block").agg(F.min("doc_id").alias("first")).collect())
    ends = [(first, firsts[i - 1][0]) for i, (_, first) in enumerate(firsts)]
    ends = spark.createDataFrame(ends, "doc_id long, before int")  # one row for each block
    here = F.struct(F.col("block"), F.lit(0).alias("tail"))
    before = F.struct(F.col("before").alias("block"), F.lit(1).alias("tail"))
    copies = F.when(F.col("before").isNull(), F.array(here)).otherwise(F.array(here, before))
    return (blocks.join(F.broadcast(ends), "doc_id", "left")
            .select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.explode(copies).alias("at"))
            .select("at.block", "at.tail", "doc_id", "text")
            .repartition("block").sortWithinPartitions("block", "tail", "doc_id"))


def edited_text(text: str, following: str) -> str:
    """The text with its last quarter replaced by the start of another."""
    cut = len(text) // 4
    return text[:len(text) - cut] + following[:cut]


def fingerprint_stability(docs: DataFrame, chain: int = 2) -> DataFrame:
    """Fingerprint every document and the same document with its last quarter
    overwritten by the start of the next one: a fingerprint should stay close
    to the edited text's and far from the next document's.

    Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next``.  A null text counts as empty; the last document
    is followed by the first, a single one by itself.
    """
    schema = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double")
    names = [part.split()[0] for part in schema.split(", ")]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, done = None, []
        for batch in batches:
            for tail, doc_id, text in zip(*(batch.column(c) for c in ("tail", "doc_id", "text"))):
                doc_id, text = doc_id.as_py(), text.as_py()
                own = signatures(text, chain)
                if held is not None:
                    last_id, last_text, last = held
                    edited = edited_text(last_text, text)
                    changed = signatures(edited, chain)
                    done.append((last_id, len(last_text), hashlib.sha256(edited.encode()).hexdigest(), encode(last),
                                 encode(changed), jaccard(last, changed), jaccard(last, own)))
                held = None if tail.as_py() else (doc_id, text, own)
                if len(done) >= 500:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=names)
                    done = []
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=names)

    return with_successor(docs).mapInArrow(compare, schema)


def fingerprints_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, and how they withstand an edit."""
    return fingerprint_stability(read_table(spark, folder, "documents"))
