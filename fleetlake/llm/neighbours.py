"""Nearest neighbours by cosine with multi-index hashing.

Vectors become binary codes: centred, turned by a learned rotation, and
reduced to signs.  The codes are split into substrings, and a directory per
substring lists the codes for each of its values.  If two codes differ in at
most r of their bits, one of m substrings differs in at most r/m: looking
those up finds every code within the radius.  What is found is ranked by the
cosine of the original vectors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetlake.llm.common import hash_fraction, read_table

SUBSTRING_BITS = 8
_BITS = np.array([bin(v).count("1") for v in range(256)], dtype=np.uint8)


@dataclass
class BinaryCodes:
    """Learned centre and rotation, and the search radius in bits."""

    centre: np.ndarray
    rotation: np.ndarray
    radius: int

    def encode(self, unit_vectors: np.ndarray) -> np.ndarray:
        """One row of bytes per vector; each byte is a substring."""
        return np.packbits((unit_vectors - self.centre) @ self.rotation > 0, axis=1)


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def fit_codes(vectors: np.ndarray, neighbours: int = 5, recall: float = 0.97, rounds: int = 30) -> BinaryCodes:
    """Learn codes from a sample of vectors.

    The rotation is the one that moves the vectors least when they are reduced
    to signs (iterative quantization).  The radius is the one within which
    ``recall`` of the sample's own nearest neighbours lie.
    """
    data = unit(vectors)
    centre = data.mean(axis=0)
    rotation = np.linalg.qr(np.random.default_rng(3).normal(size=(data.shape[1], data.shape[1])))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd((data - centre).T @ np.sign((data - centre) @ rotation))
        rotation = left @ right
    codes = BinaryCodes(centre, rotation, data.shape[1])
    packed = codes.encode(data)
    asked = np.arange(0, len(data), max(1, len(data) // 500))
    distances = []
    for i in asked:
        near = data @ data[i]
        near[i] = -2
        best = np.argsort(-near)[:min(neighbours, len(data) - 1)]
        distances.extend(_BITS[packed[best] ^ packed[i]].sum(axis=1).tolist())
    if distances:
        codes.radius = int(np.quantile(distances, recall, method="higher"))
    return codes


class SubstringIndex:
    """Directories over a block of codes, one per substring."""

    def __init__(self, codes: np.ndarray) -> None:
        self._codes = codes
        self._order = np.argsort(codes, axis=0, kind="stable").T
        counts = [np.bincount(column, minlength=256) for column in codes.T]
        self._ends = np.array([np.cumsum(c) for c in counts])
        self._starts = self._ends - np.array(counts)

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Positions of all codes that differ from ``code`` in at most
        ``radius`` bits."""
        found = np.zeros(len(self._codes), dtype=bool)
        most = radius // len(code)
        for k, value in enumerate(code):
            for near in np.flatnonzero(_BITS[np.arange(256) ^ value] <= most):
                found[self._order[k, self._starts[k, near]:self._ends[k, near]]] = True
        candidates = np.flatnonzero(found)
        return candidates[_BITS[self._codes[candidates] ^ code].sum(axis=1, dtype=np.int64) <= radius]


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, embedding`` with double components, without vectors that are
    null or zero or hold null or non-finite components."""
    wide = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    good = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return wide.where(F.col("embedding").isNotNull() & good & F.exists("embedding", lambda x: x != 0))


def nearest(vectors: DataFrame, queries: DataFrame, neighbours: int = 5, sample_rows: int = 10_000,
            index_rows: int = 20_000, query_rows: int = 5_000) -> DataFrame:
    """The nearest of ``vectors`` for each of ``queries``, by cosine.

    Both tables have ``vec_id, embedding``; a query is never its own
    neighbour.  Returns ``query_id, rank, vec_id, score``, nearest first, ties
    to the smaller id.  Codes are fitted on about ``sample_rows`` vectors;
    every vector is indexed, in blocks of ``index_rows``.  A query with fewer
    codes than ``neighbours`` within the radius looks further in that block,
    so no query is short of neighbours.  All vectors must have the same length.
    """
    schema = "query_id long, vec_id long, score double"
    vectors, queries = usable_vectors(vectors), usable_vectors(queries)
    total = vectors.count()
    sample = vectors.where(hash_fraction("vec_id", 5) * max(total, 1) < sample_rows).orderBy("vec_id").toPandas()
    if not total or not len(sample):
        sample = vectors.limit(1).toPandas()
    if not len(sample):
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    codes = fit_codes(np.array(sample["embedding"].tolist()), neighbours)
    blocks, parts = max(1, -(-total // index_rows)), max(1, -(-queries.count() // query_rows))

    def piece(count: int) -> F.Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")

    def everywhere(count: int) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    index = vectors.withColumn("block", piece(blocks)).withColumn("part", everywhere(parts))
    asked = queries.withColumn("part", piece(parts)).withColumn("block", everywhere(blocks))

    def search(rows: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        out: list[tuple[int, int, float]] = []
        if len(rows) and len(asking):
            rows = rows.sort_values("vec_id", ignore_index=True)
            ids, data = rows["vec_id"].to_numpy(), unit(np.array(rows["embedding"].tolist()))
            directory = SubstringIndex(codes.encode(data))
            wanted = unit(np.array(asking["embedding"].tolist()))
            for query, vector, code in zip(asking["vec_id"].tolist(), wanted, codes.encode(wanted)):
                radius = codes.radius
                found = directory.within(code, radius)
                while len(found) <= neighbours and radius < len(vector):
                    radius += SUBSTRING_BITS
                    found = directory.within(code, radius)
                found = found[ids[found] != query]
                score = (data[found] * vector).sum(axis=1)  # equal vectors get equal scores
                best = np.lexsort((ids[found], -score))[:neighbours]
                out.extend(zip([query] * len(best), ids[found][best].tolist(), score[best].tolist()))
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    found = index.groupBy("block", "part").cogroup(asked.groupBy("block", "part")).applyInPandas(search, schema)
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours)
            .select("query_id", "rank", "vec_id", "score"))


def neighbours_of_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Five nearest neighbours of every fiftieth embedding among all others."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))
