"""Removal of long passages that occur more than once, byte for byte.

Every string of 400 bytes is assigned to an *anchor*: the 64-byte piece of it
with the smallest hash.  Equal strings have equal anchors, so only places that
share an anchor can hold the same string, and the rest of the collection is
left alone.  Around shared anchors the text is compared by a suffix sort: with
the polynomial hash of every prefix at hand, binary search finds how far two
suffixes agree, so a merge sort needs only a logarithmic number of steps for
each comparison.  The longest agreements stand next to each other in the
sorted order; they are verified byte by byte before anything is removed.

An anchor that stands in very many different surroundings is split by the bytes
next to it (:func:`_crowds`), so one method serves anchors of any size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.common import only_documents, read_table, stored
from fleetlake.llm.textset import mix, prefix_hashes, span_hashes

LENGTH = 400
ANCHOR_BYTES = 64
_SEGMENT = 1 << 22
_POSITION_BITS = np.uint64((1 << 24) - 1)
_RUN = ["anchor", "lead", "width", "body"]


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)


def _digest(data: bytes | memoryview) -> bytes:
    return blake2b(data, digest_size=16).digest()


def anchor_runs(data: np.ndarray, length: int = LENGTH) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of consecutive strings of ``length`` bytes with the same anchor.

    Yields arrays ``first`` (start of the run's first string), ``anchor`` (hash
    of the anchor's bytes), ``lead`` (its distance from ``first``), ``width``
    (strings in the run, less one) and ``body`` (128-bit digest of all bytes
    that the run covers: unlike the sums used for searching, it cannot be equal
    for different bytes in practice, even in a text made for it).  Long texts come in segments, which only cuts runs in two.
    """
    places = length - ANCHOR_BYTES + 1
    for begin in range(0, len(data) - length + 1, _SEGMENT):
        part = data[begin:begin + _SEGMENT + length - 1]
        prefix = prefix_hashes(part)
        at = np.arange(len(part) - ANCHOR_BYTES + 1)
        pieces = mix(span_hashes(prefix, at, at + ANCHOR_BYTES))
        ranked = (pieces & ~_POSITION_BITS) | at.astype(np.uint64)
        # Minimum over every `places` neighbours: from the left and from the
        # right within blocks, then across two of them.
        padded = np.full(-(-len(ranked) // places) * places, np.iinfo(np.uint64).max, dtype=np.uint64)
        padded[:len(ranked)] = ranked
        blocks = padded.reshape(-1, places)
        up = np.minimum.accumulate(blocks, axis=1).ravel()
        down = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        count = len(part) - length + 1
        chosen = (np.minimum(down[:count], up[places - 1:places - 1 + count]) & _POSITION_BITS).astype(np.int64)
        first = np.flatnonzero(np.diff(chosen, prepend=-1))
        last = np.append(first[1:], count) - 1
        covered = memoryview(part)
        bodies = [_digest(covered[a:b]) for a, b in zip(first.tolist(), (last + length).tolist())]
        yield first + begin, pieces[chosen[first]].view(np.int64), chosen[first] - first, last - first, bodies


class Suffixes:
    """Suffixes of a byte array, each with a start and a limited length."""

    def __init__(self, data: np.ndarray, start: np.ndarray, room: np.ndarray) -> None:
        self.data, self.start, self.room = data, start, room
        self._prefix = prefix_hashes(data)

    def agreement(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common start of suffixes ``a`` and ``b``, by binary
        search over the hashes of their prefixes."""
        x, y = self.start[a], self.start[b]
        low, high = np.zeros(len(a), dtype=np.int64), np.minimum(self.room[a], self.room[b])
        for _ in range(int(high.max(initial=0)).bit_length()):
            middle = (low + high + 1) // 2
            equal = span_hashes(self._prefix, x, x + middle) == span_hashes(self._prefix, y, y + middle)
            low, high = np.where(equal, middle, low), np.where(equal, high, middle - 1)
        return low

    def _before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether suffix ``a`` sorts before ``b``; equal ones do not."""
        common = self.agreement(a, b)
        ends = (common == self.room[a]) | (common == self.room[b])
        last = len(self.data) - 1
        x, y = (self.data[np.minimum(self.start[i] + common, last)] for i in (a, b))
        return np.where(ends, self.room[a] < self.room[b], x < y)

    def order(self, group: np.ndarray) -> np.ndarray:
        """Suffix numbers sorted by ``group`` and, within it, by content: a
        merge sort that merges all pairs of runs at once."""
        order = np.argsort(group, kind="stable")
        _, starts, sizes = np.unique(group[order], return_index=True, return_counts=True)
        base, size = np.repeat(starts, sizes), np.repeat(sizes, sizes)
        run = 1
        while run < sizes.max(initial=0):
            place = np.arange(len(order)) - base
            own = place // run * run
            other = own ^ run  # the sibling run; missing at the end of some groups
            busy = np.flatnonzero(other < size)
            low, high = np.zeros(len(busy), dtype=np.int64), np.minimum(run, size[busy] - other[busy])
            item, origin = order[busy], base[busy] + other[busy]
            later = other[busy] < own[busy]  # on ties the left run comes first
            for _ in range(run.bit_length()):
                middle = (low + high) // 2
                going = low < high
                rival = order[np.minimum(origin + middle, len(order) - 1)]
                passed = np.where(later, ~self._before(item, rival), self._before(rival, item)) & going
                low, high = np.where(passed, middle + 1, low), np.where(going & ~passed, middle, high)
            merged = order.copy()
            merged[base[busy] + np.minimum(own[busy], other[busy]) + place[busy] - own[busy] + low] = item
            order, run = merged, 2 * run
        return order


def _verified(data: np.ndarray, a: int, b: int, length: int, step: int) -> int:
    """How many of ``length`` bytes really agree, from ``a`` and ``b`` onwards
    (``step`` 1) or backwards from just before them (-1)."""
    x, y = (data[i:i + length] if step > 0 else data[i - length:i][::-1] for i in (a, b))
    return length if x.tobytes() == y.tobytes() else int(np.argmax(x != y))


def repeated_starts(bodies: list[bytes], lead: np.ndarray, group: np.ndarray,
                    length: int = LENGTH) -> list[tuple[int, int, int]]:
    """Which strings of ``length`` bytes in each body another body of its group
    holds too, at the same distance from the anchor.

    ``lead`` is the anchor's place in each body.  Returns ``(body, from, to)``:
    ranges of string starts within the body, both ends included.
    """
    data = np.frombuffer(b"".join(bodies), dtype=np.uint8)
    sizes = np.array([len(b) for b in bodies])
    begin = np.cumsum(sizes) - sizes
    anchor, width = begin + lead, sizes - length
    after = Suffixes(data, anchor, sizes - lead)
    ahead = Suffixes(data[::-1].copy(), len(data) - anchor, lead)
    found: list[tuple[int, int, int]] = []
    right, left = np.zeros(len(bodies), dtype=np.int64), np.zeros(len(bodies), dtype=np.int64)
    for side, most in ((after, right), (ahead, left)):
        order = side.order(group)
        a, b = order[:-1], order[1:]
        a, b = a[group[a] == group[b]], b[group[a] == group[b]]
        common = side.agreement(a, b)
        np.maximum.at(most, a, common)
        np.maximum.at(most, b, common)
        behind, before = after.agreement(a, b), ahead.agreement(a, b)
        for k in np.flatnonzero(behind + before >= length).tolist():
            i, j = int(a[k]), int(b[k])
            more = _verified(data, int(anchor[i]), int(anchor[j]), int(behind[k]), 1)
            less = _verified(data, int(anchor[i]), int(anchor[j]), int(before[k]), -1)
            if more + less >= length:
                found.extend((x, int(lead[x]) - less, int(lead[x]) + more - length) for x in (i, j))
    # A string may share its left part with one body and its right part with
    # another, and all of it with a third: those within reach of both sides
    # but in no range yet are sorted themselves.
    reach_from, reach_to = np.maximum(0, lead - left), np.minimum(width, lead + right - length)
    ranges: dict[int, list[tuple[int, int]]] = {}
    for i, a, b in found:
        ranges.setdefault(i, []).append((a, b))
    starts, owners = [], []
    for i in np.flatnonzero(reach_from <= reach_to).tolist():
        free = np.ones(reach_to[i] - reach_from[i] + 1, dtype=bool)
        for a, b in ranges.get(i, ()):
            free[max(0, a - reach_from[i]):b - reach_from[i] + 1] = False
        rest = np.flatnonzero(free) + reach_from[i]
        starts.append(rest)
        owners.append(np.full(len(rest), i))
    if sum(map(len, starts)):
        start, owner = np.concatenate(starts), np.concatenate(owners)
        # All bodies of the group take part, for a string already known to be
        # repeated may be the partner of one that is not.
        places = pd.DataFrame({"group": group[owner], "distance": lead[owner] - start}).drop_duplicates()
        rivals = places.merge(pd.DataFrame({"group": group, "owner": np.arange(len(bodies))}), on="group")
        start = lead[rivals["owner"]] - rivals["distance"].to_numpy()
        fits = (start >= 0) & (start <= width[rivals["owner"]])
        owner, start = rivals["owner"].to_numpy()[fits], start[fits]
        strings = Suffixes(data, begin[owner] + start, np.full(len(start), length))
        cell = group[owner] * (length + 1) + lead[owner] - start
        order = strings.order(cell)
        a, b = order[:-1], order[1:]
        same = (cell[a] == cell[b]) & (strings.agreement(a, b) == length)
        for i, j in zip(a[same].tolist(), b[same].tolist()):
            if _verified(data, int(strings.start[i]), int(strings.start[j]), length, 1) == length:
                found.extend((int(owner[x]), int(start[x]), int(start[x])) for x in (i, j))
    return found


def _merged(ranges: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """The ranges of each body without overlaps."""
    out: list[tuple[int, int, int]] = []
    for body, begin, end in sorted(ranges):
        if out and out[-1][0] == body and begin <= out[-1][2] + 1:
            out[-1] = (body, out[-1][1], max(end, out[-1][2]))
        else:
            out.append((body, begin, end))
    return out


def _runs(docs: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                for columns in anchor_runs(_bytes(text.as_py()), length):
                    ids = np.full(len(columns[0]), doc_id.as_py(), dtype=np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in (ids, *columns)], names=["doc_id", "first", *_RUN])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, first long, anchor long, lead long, width long, body binary")


def _with_bytes(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """Add ``content``, the bytes that a run covers, to runs given with their
    ``doc_id`` and ``first``."""
    lists = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("first", *_RUN)).alias("runs"))
    texts = only_documents(docs.select("doc_id", "text"), wanted.select("doc_id").distinct())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, runs in zip(batch.column("text"), batch.column("runs")):
                data = _bytes(text.as_py())
                found = [(run, data[run["first"]:run["first"] + run["width"] + length].tobytes()) for run in runs.as_py()]
                # A table with repeated ids may have another text under the same id.
                found = [(run, content) for run, content in found if _digest(content) == run["body"]]
                columns = [pa.array([run[c] for run, _ in found], pa.binary() if c == "body" else pa.int64()) for c in _RUN]
                yield pa.RecordBatch.from_arrays([*columns, pa.array([content for _, content in found], pa.binary())],
                                                 names=[*_RUN, "content"])

    return texts.join(lists, "doc_id").select("text", "runs").mapInArrow(
        cut, "anchor long, lead long, width long, body binary, content binary")


def _crowds(bodies: DataFrame, length: int, most: int) -> tuple[DataFrame, DataFrame]:
    """Groups of at most ``most`` bodies that may share a string, as ``crowd``,
    and the strings found repeated on the way, as ranges of starts.

    A string has some number of bytes before its anchor, from none to all the
    others.  Two bodies that share one with ``low`` to ``high`` bytes before have
    at least ``low`` bytes before the anchor and ``length - high`` from it in
    common, so bodies are grouped by those: at first by the anchor alone.  Groups
    that are too large are looked at again with either half of the range.  Once
    it has one number left, the bytes are the whole string: all in the group
    repeat it.
    """
    spread = length - ANCHOR_BYTES
    open_bodies = bodies.withColumns({"low": F.lit(0), "high": F.lit(spread)})
    crowds, repeated = [], []
    while True:
        common = F.expr(f"substring(content, int(lead - low + 1), int(low + {length} - high))")
        keyed = open_bodies.withColumn("crowd", F.when(F.col("high") - F.col("low") == spread, F.xxhash64("anchor").cast("string"))
                                       .otherwise(F.sha2(F.concat(F.col("low").cast("string").cast("binary"), F.lit(b" "), common), 256)))
        sizes = keyed.groupBy("crowd").agg(F.count("*").alias("bodies")).where("bodies > 1")
        keyed = stored(keyed.join(sizes, "crowd"), "crowds")
        crowds.append(keyed.where(F.col("bodies") <= most).select("crowd", *_RUN, "content"))
        large = keyed.where(F.col("bodies") > most)
        repeated.append(large.where("low = high").select(*_RUN, (F.col("lead") - F.col("low")).alias("begin"), (F.col("lead") - F.col("low")).alias("end")))
        large = large.where("low < high")
        if large.isEmpty():
            return reduce(DataFrame.union, crowds), reduce(DataFrame.union, repeated)
        middle = F.expr("int((low + high) div 2)")
        halves = F.array(F.struct(F.col("low"), middle.alias("high")), F.struct((middle + 1).alias("low"), F.col("high")))
        # Only halves of which the body has a string at all.
        open_bodies = (large.select(*_RUN, "content", F.inline(halves))
                       .where("low <= lead and high >= lead - width"))


def _sorted_repeats(crowds: DataFrame, length: int, tasks: int) -> DataFrame:
    """Repeated ranges of every body, by suffix sort within its crowd."""
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["crowd", *_RUN], ignore_index=True)
        group = np.unique(rows["crowd"], return_inverse=True)[1]
        found = _merged(repeated_starts(rows["content"].tolist(), rows["lead"].to_numpy(), group, length))
        body, begin, end = (np.array(c, dtype=np.int64) for c in (zip(*found) if found else ((), (), ())))
        return rows[_RUN].iloc[body].assign(begin=begin, end=end)

    return (crowds.groupBy(F.pmod(F.xxhash64("crowd"), F.lit(tasks)).alias("task"))
            .applyInPandas(compare, "anchor long, lead long, width long, body binary, begin long, end long"))


def repeated_spans(docs: DataFrame, length: int = LENGTH, bodies_per_task: int = 5000) -> DataFrame:
    """``doc_id, begin, end``: byte ranges covered by strings of ``length``
    bytes that also start elsewhere, in any document or the same one.  Ranges
    of a document may overlap."""
    runs = stored(_runs(docs, length), "anchor-runs")
    common = runs.groupBy("anchor").agg(F.count("*").alias("places")).where("places > 1")
    shared = stored(runs.join(common, "anchor", "left_semi"), "shared-runs")
    # Runs with equal content are one body; only different ones need comparing.
    bodies = shared.groupBy(*_RUN).agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "first")).alias("example"))
    crowds = bodies.groupBy("anchor").agg(F.count("*").alias("bodies")).where("bodies > 1")
    unlike = stored(bodies.join(crowds, "anchor", "left_semi").select("example.*", *_RUN), "unlike-runs")
    crowds, found = _crowds(_with_bytes(docs, unlike, length), length, bodies_per_task)
    tasks = max(1, -(-crowds.count() // bodies_per_task))
    ranges = (bodies.where("copies > 1").select(*_RUN, F.lit(0).cast("long").alias("begin"), F.col("width").alias("end"))
              .union(found).union(_sorted_repeats(crowds, length, tasks)))
    return shared.join(ranges, _RUN).select("doc_id", (F.col("first") + F.col("begin")).alias("begin"),
                                            (F.col("first") + F.col("end") + length).alias("end"))


def without_repeats(docs: DataFrame, length: int = LENGTH, **sizes: int) -> DataFrame:
    """``doc_id, n_bytes, kept, n_removed, n_spans`` for every row: the bytes
    that are left of each text (UTF-8) once every byte in a repeated string is
    gone, and how much went in how many pieces.

    All places of a repeated string go, the first one too.  A null text is
    empty; texts shorter than ``length`` bytes stay whole.  Rows that repeat a
    document count as places of their own.
    """
    spans = (repeated_spans(docs, length, **sizes).groupBy(F.col("doc_id").alias("_id"))
             .agg(F.collect_set(F.struct("begin", "end")).alias("spans")))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                rows = []
                part = batch.slice(start, 500)
                for doc_id, text, ranges in zip(*(part.column(c) for c in ("doc_id", "text", "spans"))):
                    data = _bytes(text.as_py())
                    edges = np.zeros(len(data) + 1, dtype=np.int64)
                    for span in ranges.as_py() or ():
                        edges[span["begin"]] += 1
                        edges[span["end"]] -= 1
                    gone = np.cumsum(edges[:-1]) > 0
                    pieces = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
                    rows.append((doc_id.as_py(), len(data), data[~gone].tobytes(), int(gone.sum()), pieces))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)],
                                                 names=["doc_id", "n_bytes", "kept", "n_removed", "n_spans"])

    return (docs.select("doc_id", "text").join(spans, F.col("doc_id") == F.col("_id"), "left")
            .select("doc_id", "text", "spans")
            .mapInArrow(remove, "doc_id long, n_bytes long, kept binary, n_removed long, n_spans long"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without repeated 400-byte strings."""
    return without_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
