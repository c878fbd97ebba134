"""Near-duplicate documents: an exact Jaccard join over five-word shingles.

A *token-group matrix* says which shingles occur in which group of documents.
The number of a document's shingles that a group has at all bounds what the
document can share with any member, so only groups with a high enough bound
are opened and compared member by member.  The matrix is used at two levels:

1. One group holds all other documents.  Most documents have too many
   shingles of their own to be like anything, and are settled here.
2. The rest is grouped by a shared shingle, which puts most similar documents
   together.  A document visits its own group and those others whose union
   reaches the bound.

Documents with equal shingle sets are one from the start.  No link is missed:
both bounds hold for every pair at or above the threshold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetlake.llm.common import only_documents, read_table, stored
from fleetlake.llm.components import connected_components
from fleetlake.llm.textset import mix, shingle_set

PERCENT = 80
# The first level looks at the shingles in this share of the hash range; it
# must exceed the share in which two similar documents may differ.
BAND = 0.4
_BAND_END = np.uint64(int(BAND * 2**64))
_SHINGLES_PER_PART = 4_000_000
_DOCUMENTS_PER_CHUNK = 1000
_SUMMARY = -1


def _may_differ(shingles: F.Column) -> F.Column:
    """How many of its shingles a document can lack in a similar one."""
    return F.floor(shingles * (100 - PERCENT) / 100)


def _chunks(docs: DataFrame, parts: int) -> DataFrame:
    """Shingles of all documents, packed by part of the hash range.

    Columns ``part, docs, counts, values``: for each of ``docs`` (64-bit ids)
    its number of ``values`` (the low 32 bits of the shingles).  Part -1 has a
    summary instead: set size, size within the band, and two hashes of the set.
    """
    names = ["part", "docs", "counts", "values"]
    width = int(_BAND_END) // parts + 1

    def pack(ids: list[int], sets: list[np.ndarray]) -> Iterator[tuple[int, bytes, bytes, bytes]]:
        banded = [s[:np.searchsorted(s, _BAND_END)] for s in sets]
        marks = np.array([[s.sum(), mix(s).sum()] for s in sets], dtype=np.uint64)
        sizes = np.array([[len(s), len(b)] for s, b in zip(sets, banded)], dtype=np.int64)
        yield _SUMMARY, np.array(ids).tobytes(), sizes.tobytes(), marks.tobytes()
        # Copies within the chunk have the same shingles; one of them speaks for all.
        _, first = np.unique(marks, axis=0, return_index=True)
        values = np.concatenate([banded[i] for i in first])
        owner = np.repeat(np.array(ids, dtype=np.int64)[first], sizes[first, 1])
        part = (values // np.uint64(width)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        ends = np.cumsum(np.bincount(part, minlength=parts)).tolist()
        for number, (a, b) in enumerate(zip([0, *ends], ends)):
            if a < b:
                own = owner[order[a:b]]
                starts = np.flatnonzero(np.diff(own, prepend=own[0] - 1))
                counts = np.diff(starts, append=b - a).astype(np.uint32)
                yield number, own[starts].tobytes(), counts.tobytes(), values[order[a:b]].astype(np.uint32).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _DOCUMENTS_PER_CHUNK):
                part = batch.slice(start, _DOCUMENTS_PER_CHUNK)
                sets = [shingle_set(text.as_py()) for text in part.column("text")]
                rows = list(pack(part.column("doc_id").to_pylist(), sets))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=names)

    return docs.select("doc_id", "text").mapInArrow(run, "part long, docs binary, counts binary, values binary")


def _summaries(chunks: DataFrame) -> DataFrame:
    """``doc_id, size, banded, mark, mark2`` of every document."""
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for docs, counts, values in zip(*(batch.column(c).to_pylist() for c in ("docs", "counts", "values"))):
                sizes = np.frombuffer(counts, np.int64).reshape(-1, 2)
                marks = np.frombuffer(values, np.int64).reshape(-1, 2)
                columns = (np.frombuffer(docs, np.int64), sizes[:, 0], sizes[:, 1], marks[:, 0], marks[:, 1])
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns],
                                                 names=["doc_id", "size", "banded", "mark", "mark2"])

    return chunks.where(F.col("part") == _SUMMARY).select("docs", "counts", "values").mapInArrow(
        unpack, "doc_id long, size long, banded long, mark long, mark2 long")


def _shared_shingles(chunks: DataFrame) -> DataFrame:
    """``doc_id, shared, label``: how many of a document's shingles in the band
    other documents have too, and the smallest of those."""
    def count(rows: pd.DataFrame) -> pd.DataFrame:
        owner = np.repeat(np.frombuffer(b"".join(rows["docs"]), np.int64), np.frombuffer(b"".join(rows["counts"]), np.uint32))
        values = np.frombuffer(b"".join(rows["values"]), np.uint32)
        order = np.argsort(values)
        values, owner = values[order], owner[order]
        same = values[1:] == values[:-1]
        shared = np.concatenate((same, [False])) | np.concatenate(([False], same))
        values, owner = values[shared], owner[shared]
        order = np.lexsort((values, owner))
        docs, starts, shares = np.unique(owner[order], return_index=True, return_counts=True)
        label = values[order][starts].astype(np.int64) + (int(rows["part"].iloc[0]) << 32)
        return pd.DataFrame({"doc_id": docs, "shared": shares, "label": label})

    return (chunks.where(F.col("part") != _SUMMARY).groupBy("part")
            .applyInPandas(count, "doc_id long, shared long, label long")
            .groupBy("doc_id").agg(F.sum("shared").alias("shared"), F.min("label").alias("label")))


def _similar(a: int, b: np.ndarray, shared: np.ndarray) -> np.ndarray:
    return 100 * shared >= PERCENT * (a + b - shared)


def link_group(members: list[np.ndarray], visitors: list[np.ndarray]) -> np.ndarray:
    """Components among members and visitors of one group, as the position of
    their first set (members come first).

    A visitor whose overlap with the union of all members is too small for any
    of them stays alone.
    """
    sets = members + visitors
    root = np.arange(len(sets))
    union = np.unique(np.concatenate(members)) if members else np.empty(0, np.uint64)
    waiting = np.array([i < len(members) or 100 * np.isin(s, union, assume_unique=True).sum() >= PERCENT * len(s)
                        for i, s in enumerate(sets)])
    open_sets = np.flatnonzero(waiting)
    if len(open_sets) < 2:
        return root
    names, flat = np.unique(np.concatenate([sets[i] for i in open_sets]), return_inverse=True)
    sizes = np.array([len(sets[i]) for i in open_sets])
    ends = np.cumsum(sizes)
    left, tokens, owner = np.arange(len(open_sets)), flat, np.repeat(np.arange(len(open_sets)), sizes)
    waiting = np.ones(len(open_sets), dtype=bool)
    mark = np.zeros(len(names), dtype=bool)
    while len(left):
        first = left[0]
        frontier, waiting[first] = [first], False
        while frontier:
            current = frontier.pop()
            if 2 * waiting.sum() < len(left):  # forget the sets that have their component
                keep = waiting[owner]
                tokens, owner, left = tokens[keep], owner[keep], np.flatnonzero(waiting)
            own = flat[ends[current] - sizes[current]:ends[current]]
            mark[own] = True
            shared = np.bincount(owner[mark[tokens]], minlength=len(open_sets))
            mark[own] = False
            found = np.flatnonzero(waiting & _similar(sizes[current], sizes, shared) & (shared > 0))
            waiting[found] = False
            root[open_sets[found]] = open_sets[first]
            frontier.extend(found.tolist())
        left = np.flatnonzero(waiting)
    return root


def _candidate_sets(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """``doc_id, label, size, shingles`` of the chosen documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("label"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))],
                names=["doc_id", "label", "size", "shingles"])

    return only_documents(docs.select("doc_id", "text"), chosen).select("doc_id", "label", "text").mapInArrow(
        run, "doc_id long, label long, size long, shingles array<long>")


def _gathered(sets: DataFrame) -> DataFrame:
    """The sets with better groups: each document joins the group that most of
    its shingles point to, where a shingle points to the smallest label that
    knows it.  Near copies that started under different labels come together;
    a passage shared with other documents is too small a part to draw one in."""
    tokens = sets.select("doc_id", F.explode("shingles").alias("token"), "label")
    least = tokens.groupBy("token").agg(F.min("label").alias("least"), F.max("label").alias("most"))
    moved = (tokens.join(least.where("least < most"), "token").groupBy("doc_id", "least").agg(F.count("*").alias("votes"))
             .groupBy("doc_id").agg(F.max(F.struct("votes", (-F.col("least")).alias("least"))).alias("best")))
    target = F.when(2 * F.col("best.votes") > F.col("size"), -F.col("best.least")).otherwise(F.col("label"))
    return sets.join(moved, "doc_id", "left").select("doc_id", target.alias("label"), "size", "shingles")


def _known_elsewhere(sets: DataFrame) -> DataFrame:
    """``doc_id`` of the documents that may have a similar one in another
    group: all but a fifth of their shingles occur in other groups.

    Shingles are compared by part of the hash range and 32 bits, which may find
    a few too many in other groups but never misses one.
    """
    total = sets.agg(F.sum("size")).first()[0] or 0
    bits = max(3, math.ceil(total / _SHINGLES_PER_PART).bit_length())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("shingles")
            sizes = np.diff(lists.offsets.to_numpy())
            values = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            owner = np.repeat(np.arange(len(sizes)), sizes)
            part = (values >> np.uint64(64 - bits)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            ends = np.cumsum(np.bincount(part, minlength=1 << bits)).tolist()
            ids, labels = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("doc_id", "label"))
            rows = []
            for number, (a, b) in enumerate(zip([0, *ends], ends)):
                if a < b:
                    docs, counts = np.unique(owner[order[a:b]], return_counts=True)
                    rows.append((number, ids[docs].tobytes(), labels[docs].tobytes(), counts.astype(np.uint32).tobytes(),
                                 values[order[a:b]].astype(np.uint32).tobytes()))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["part", "docs", "labels", "counts", "values"])

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        docs, labels = (np.frombuffer(b"".join(rows[c]), np.int64) for c in ("docs", "labels"))
        owner = np.repeat(np.arange(len(docs)), np.frombuffer(b"".join(rows["counts"]), np.uint32))
        values = np.frombuffer(b"".join(rows["values"]), np.uint32)
        order = np.argsort(values)
        values, owner = values[order], owner[order]
        starts = np.flatnonzero(np.diff(values, prepend=values[0] + np.uint32(1)))
        several = np.minimum.reduceat(labels[owner], starts) < np.maximum.reduceat(labels[owner], starts)
        found = np.bincount(owner[np.repeat(several, np.diff(starts, append=len(values)))], minlength=len(docs))
        return pd.DataFrame({"doc_id": docs, "known": found})

    packed = sets.select("doc_id", "label", "shingles").mapInArrow(pack, "part long, docs binary, labels binary, counts binary, values binary")
    known = packed.groupBy("part").applyInPandas(count, "doc_id long, known long").groupBy("doc_id").agg(F.sum("known").alias("known"))
    return (sets.select("doc_id", "size").join(known, "doc_id").where(F.col("known") >= F.col("size") - _may_differ(F.col("size")))
            .select("doc_id"))


def _visits(sets: DataFrame) -> DataFrame:
    """``doc_id, label``: groups other than its own that a document must visit.

    A similar document in the group has all but a fifth of the shingles, so the
    group has one of the document's rarest (a fifth and one more); rare means
    known to few groups.  Of two groups only the one with the larger label
    visits the other.
    """
    mine = stored(sets.join(_known_elsewhere(sets), "doc_id").select("doc_id", "label", "size", F.explode("shingles").alias("token")),
                  "spread-shingles")
    # Which group has which shingle; copies within a group are one entry.
    matrix = sets.select("label", F.explode("shingles").alias("token")).distinct()
    groups = stored(matrix.join(mine.select("token").distinct(), "token", "left_semi"), "shingle-groups")
    known = groups.groupBy("token").agg(F.count("*").alias("groups")).where("groups > 1")
    # The shingles of the own group alone are rarer than all of these.
    document = Window.partitionBy("doc_id")
    rank = (F.row_number().over(document.orderBy("groups", "token")) + F.col("size") - F.count("*").over(document))
    rare = mine.join(known, "token").withColumn("rank", rank).where(F.col("rank") <= _may_differ(F.col("size")) + 1)
    return (rare.select("doc_id", "token", F.col("label").alias("own")).join(groups, "token")
            .where("label < own").select("doc_id", "label").distinct())


def _meetings(sets: DataFrame, rows_per_group: int) -> DataFrame:
    """``doc_id, label, piece, round, member``: which documents meet where.

    Groups are split into pieces of about ``rows_per_group`` members, and their
    visitors into rounds of twice as many, so that no task grows with a group.
    A member of one piece visits the pieces before it.
    """
    pieces = sets.groupBy("label").agg(F.ceil(F.count("*") / rows_per_group).cast("int").alias("pieces"))
    home = (sets.select("doc_id", "label").join(pieces, "label")
            .withColumn("piece", F.pmod(F.xxhash64("doc_id"), F.col("pieces")).cast("int")).select("doc_id", "label", "piece"))
    visits = (home.where("piece > 0").select("doc_id", "label", F.explode(F.sequence(F.lit(0), F.col("piece") - 1)).alias("piece"))
              .union(_visits(sets).join(pieces, "label")
                     .select("doc_id", "label", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("piece"))))
    visits = stored(visits, "group-visits")
    rounds = visits.groupBy("label", "piece").agg(F.ceil(F.count("*") / (2 * rows_per_group)).cast("int").alias("rounds"))
    members = home.join(rounds, ["label", "piece"], "left").select(
        "doc_id", "label", "piece", F.explode(F.sequence(F.lit(0), F.coalesce("rounds", F.lit(1)) - 1)).alias("round"),
        F.lit(True).alias("member"))
    visitors = visits.join(rounds, ["label", "piece"]).select(
        "doc_id", "label", "piece", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("rounds")).cast("int").alias("round"),
        F.lit(False).alias("member"))
    return members.union(visitors)


def similar_components(docs: DataFrame, rows_per_group: int = 5000) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``doc_id, text``.

    Two documents link when their shingle sets have a Jaccard likeness of at
    least 0.8; ``component_id`` is the smallest id reachable over links.
    Documents without words link with nothing.  Groups of more than
    ``rows_per_group`` members are split over several tasks.
    """
    characters = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = math.ceil((characters * BAND / 6 + 1) / _SHINGLES_PER_PART)
    chunks = stored(_chunks(docs, max(parts, 8)), "shingles")
    every = stored(_summaries(chunks), "shingle-sets")
    distinct = every.where("size > 0").groupBy("mark", "mark2").agg(
        F.min("doc_id").alias("first"), F.first("size").alias("size"), F.first("banded").alias("banded"))
    shared = (_shared_shingles(chunks).join(every.select("doc_id", "mark", "mark2"), "doc_id")
              .groupBy("mark", "mark2").agg(F.max("shared").alias("shared"), F.min("label").alias("label")))
    open_sets = stored(distinct.join(shared, ["mark", "mark2"], "left")
                 .where(F.coalesce("shared", F.lit(0)) >= F.col("banded") - _may_differ(F.col("size")))
                 .select(F.col("first").alias("doc_id"), F.coalesce("label", F.lit(-1)).alias("label")), "open-documents")
    sets = stored(_gathered(stored(_candidate_sets(docs, open_sets), "open-sets")), "grouped-sets")

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["member", "doc_id"], ascending=[False, True], ignore_index=True)
        values = [np.asarray(s).view(np.uint64) for s in rows["shingles"]]
        members = int(rows["member"].sum())
        root = link_group(values[:members], values[members:])
        linked = root != np.arange(len(root))
        ids = rows["doc_id"].to_numpy()
        return pd.DataFrame({"a": ids[linked], "b": ids[root[linked]]})

    links = (_meetings(sets, rows_per_group).join(sets.select("doc_id", "shingles"), "doc_id")
             .groupBy("label", "piece", "round").applyInPandas(link, "a long, b long"))
    found = connected_components(links)
    named = (distinct.join(found, distinct["first"] == found["node"], "left")
             .select("mark", "mark2", F.coalesce("component", "first").alias("component_id")))
    rest = every.where("size = 0").select("doc_id", F.col("size").alias("n_shingles"), F.col("doc_id").alias("component_id"))
    return every.where("size > 0").join(named, ["mark", "mark2"]).select(
        "doc_id", F.col("size").alias("n_shingles"), "component_id").union(rest)


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents that stand for their component (its smallest id), with
    all their columns; rows that repeat an id stay or go together."""
    kept = similar_components(docs).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi")


def components_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return similar_components(read_table(spark, folder, "documents"))
