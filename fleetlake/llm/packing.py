"""Packing documents into training sequences with a grouping genetic algorithm.

A solution is a set of sequences, not an order of documents.  Crossover takes
well-filled sequences of one parent into the other, removes the other's
sequences that hold the same documents, and puts the documents displaced by
that where they fit best.  The collection is dealt into regions; each region
evolves on several islands at once, and the islands' best solutions migrate to
their neighbours between epochs.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.common import free_names, read_table, stored
from fleetlake.llm.tokens import document_tokens, text_encoder, vocabulary

SEQUENCE_TOKENS = 1024

Bins = list[list[int]]


def best_fit(items: list[int], sizes: list[int], bins: Bins, capacity: int) -> Bins:
    """Put each item, in the given order, into the fullest bin that has room."""
    bins = [list(b) for b in bins]
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms = 0  # bit r is set if a bin has exactly r tokens of room
    for i, content in enumerate(bins):
        room = capacity - sum(sizes[x] for x in content)
        by_room[room].append(i)
        open_rooms |= 1 << room
    for item in items:
        size = sizes[item]
        fitting = open_rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            target = by_room[room].pop()
            if not by_room[room]:
                open_rooms ^= 1 << room
        else:
            room, target = capacity, len(bins)
            bins.append([])
        bins[target].append(item)
        by_room[room - size].append(target)
        open_rooms |= 1 << (room - size)
    return bins


def _value(bins: Bins, sizes: list[int], capacity: int) -> tuple[int, float]:
    """Fewer sequences are better, then unevenly filled ones."""
    return -len(bins), sum((sum(sizes[x] for x in b) / capacity) ** 2 for b in bins)


def crossover(a: Bins, b: Bins, sizes: list[int], capacity: int, rng: np.random.Generator) -> Bins:
    """Inject well-filled bins of ``b`` into ``a``."""
    filled = [x for x in b if sum(sizes[i] for i in x) >= 0.98 * capacity]
    injected = [x for x, use in zip(filled, rng.random(len(filled)) < 0.3) if use]
    taken = {i for x in injected for i in x}
    kept = [x for x in a if taken.isdisjoint(x)]
    displaced = {i for x in a if not taken.isdisjoint(x) for i in x} - taken
    # The emptiest of the remaining bins are dissolved too, which lets their
    # documents fill the gaps.
    kept.sort(key=lambda x: sum(sizes[i] for i in x), reverse=True)
    loose = max(1, len(kept) // 50)
    displaced.update(i for x in kept[-loose:] for i in x)
    return best_fit(sorted(displaced, key=lambda i: (-sizes[i], i)), sizes, injected + kept[:-loose], capacity)


def evolve(sizes: list[int], capacity: int, seed: int, guests: list[Bins], population: int = 4,
           generations: int = 6) -> Bins:
    """Best solution after some generations, from best-fit decreasing, varied
    copies of it, and the guests."""
    rng = np.random.default_rng(seed)
    people = list(guests)
    while len(people) < population:
        noise = rng.random(len(sizes)) * (0.05 * len(people))
        order = sorted(range(len(sizes)), key=lambda i: (-sizes[i] * (1 + noise[i]), i))
        people.append(best_fit(order, sizes, [], capacity))
    people.sort(key=lambda b: _value(b, sizes, capacity), reverse=True)
    least = -(-sum(sizes) // capacity)
    for _ in range(generations):
        if len(people[0]) <= least:
            break
        a, b = rng.choice(len(people), 2, replace=False)
        people[-1] = crossover(people[min(a, b)], people[max(a, b)], sizes, capacity, rng)
        people.sort(key=lambda x: _value(x, sizes, capacity), reverse=True)
    return people[0]


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, rows_per_region: int = 4000, islands: int = 2,
         epochs: int = 2) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``doc_id, piece, length, ...``.

    No sequence holds more than ``capacity`` tokens, and its pieces follow each
    other without gaps.  Full pieces make a sequence each.  ``length`` must be
    from 1 to ``capacity``; repeated rows are packed as often as they come.
    Other columns may have any names but those of the two added.
    """
    working = ["region", "island", "copy", "own", "guest", "elites", "at", "last"]
    clashing = [c for c in pieces.columns if c.lower() in working]
    if clashing:
        other = dict(zip(clashing, free_names(pieces, *clashing)))
        packed = pack(pieces.withColumnsRenamed(other), capacity, rows_per_region, islands, epochs)
        return packed.withColumnsRenamed({new: old for old, new in other.items()})
    partial = pieces.where(F.col("length") < capacity)
    regions = max(1, -(-partial.count() // rows_per_region))
    columns = pieces.columns
    alike = ["doc_id", "piece", "length"]
    rest = [c for c in columns if c not in alike]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    state = (partial.withColumn("region", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(regions)).cast("int"))
             .withColumn("island", F.explode(F.sequence(F.lit(0), F.lit(islands - 1))))
             .withColumn("copy", F.lit(-1)).withColumn("own", F.lit(-1)).withColumn("guest", F.lit(-1)))
    extra = "region int, island int, copy int, own int, guest int"

    def epoch(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "piece", "own", "guest"], ignore_index=True)
        region, island = int(rows["region"].iloc[0]), int(rows["island"].iloc[0])
        known = []
        for column in ("own", "guest"):
            if rows[column].iloc[0] >= 0:
                known.append([list(v) for v in rows.groupby(column).indices.values()])
        found = evolve(rows["length"].tolist(), capacity, region * 1000 + island, known)
        place = np.empty(len(rows), dtype=np.int32)
        for number, content in enumerate(found):
            place[content] = number
        # Repeated rows are numbered, so that each has one counterpart on every island.
        copy = rows.groupby(alike, dropna=False).cumcount().astype("int32")
        return rows.assign(copy=copy, own=place, guest=np.int32(-1))

    for number in range(epochs):
        state = state.groupBy("region", "island").applyInPandas(epoch, f"{schema}, {extra}")
        if number + 1 < epochs:  # every island's best solution also goes to the next island
            state = state.groupBy("region", *alike, "copy").agg(
                F.sort_array(F.collect_list(F.struct("island", "own", *rest))).alias("elites"))
            own = F.transform("elites", lambda e, i: e.withField(
                "guest", F.element_at("elites", (i + 1) % F.size("elites") + 1)["own"]))
            state = (state.select("region", *alike, "copy", F.explode(own).alias("at"))
                     .select("region", *alike, "copy", "at.*"))
    state = stored(state.drop("copy", "guest"), "packed")
    best = (state.groupBy("region", "island").agg(F.max("own").alias("last"))
            .groupBy("region").agg(F.min(F.struct("last", "island"))["island"].alias("island")))

    def lay_out(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["own", "doc_id", "piece"], ignore_index=True)
        offset = rows.groupby("own")["length"].cumsum() - rows["length"]
        sequence = rows["region"].astype("int64") * (1 << 32) + rows["own"]
        return rows[columns].assign(sequence_id=sequence, offset=offset)

    packed = (state.join(F.broadcast(best), ["region", "island"]).groupBy("region")
              .applyInPandas(lay_out, f"{schema}, sequence_id long, offset long"))
    full = (pieces.where(F.col("length") >= capacity)
            .withColumn("sequence_id", -1 - F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("long")))
    return packed.unionByName(full)


def token_pieces(docs: DataFrame, vocabulary_json: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Cut every document's tokens into pieces of at most ``capacity``.

    Returns ``doc_id, piece, start, length, ids_crc32``.  Only the first piece
    of a document may be shorter.  A null text is an empty document, which
    still has its end mark.
    """
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(vocabulary_json)
        for batch in batches:
            rows = []
            for doc_id, ids in document_tokens(batch, encoder):
                ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
                begin = 0
                for piece, end in enumerate(ends):
                    rows.append((doc_id, piece, begin, end - begin, zlib.crc32(ids[begin:end].tobytes())))
                    begin = end
            if rows:
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    return docs.select("doc_id", "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack_documents(docs: DataFrame, vocabulary_json: str | None = None) -> DataFrame:
    """Tokenize documents and pack them into sequences of 1024 tokens."""
    return pack(stored(token_pieces(docs, vocabulary_json or vocabulary()), "pieces"))


def sequences_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into as few training sequences as the search finds."""
    return pack_documents(read_table(spark, folder, "documents"))
