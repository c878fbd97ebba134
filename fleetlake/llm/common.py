"""Helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.session import fresh_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as a table in the shared folder and read it back: later
    steps reuse the result, and a lost executor costs no recomputation."""
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_names(df: DataFrame, *wanted: str) -> list[str]:
    """The wanted column names, with underscores in front of those that ``df``
    has already."""
    taken, found = {c.lower() for c in df.columns}, []
    for name in wanted:
        while name.lower() in taken:
            name = f"_{name}"
        found.append(name)
    return found


def id_remainder(column: str, divisor: int) -> Column:
    """Stable fold number of an id: CRC-32 of its decimal text, modulo ``divisor``."""
    return F.crc32(F.col(column).cast("string")) % divisor


def hash_fraction(column: str, seed: int = 0) -> Column:
    """A value in [0, 1) that depends only on the column and the seed."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col(column)), F.lit(1 << 40)) / float(1 << 40)


def bounded_sample(df: DataFrame, label: str, key: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows (or all, if fewer) of each value of ``label``,
    chosen by a hash of ``key``, so the choice is the same in every run."""
    counts = df.groupBy(F.col(label).alias("_label")).agg(F.count("*").alias("_rows"))
    chosen = df.join(F.broadcast(counts), F.col(label) == F.col("_label"))
    return (chosen.where(hash_fraction(key, 17) * F.col("_rows") < per_label)
            .drop("_label", "_rows"))


def ordered_blocks(df: DataFrame, key: str, rows_per_block: int) -> DataFrame:
    """Add ``block``: numbers that ascend with ``key``, each covering about
    ``rows_per_block`` rows, so that a global order can be worked on in
    pieces.  The bounds are quantiles of the key (a few thousand at most)."""
    total = df.count()
    blocks = int(min(4096, max(1, -(-total // rows_per_block))))
    if blocks == 1:
        return df.withColumn("block", F.lit(0))
    steps = [i / blocks for i in range(1, blocks)]
    bounds = sorted({int(b) for b in df.approxQuantile(key, steps, 0.25 / blocks)})
    edges = F.array(*[F.lit(b).cast("long") for b in bounds])
    return df.withColumn("block", F.size(F.filter(edges, lambda b: b <= F.col(key))))


def only_documents(docs: DataFrame, chosen: DataFrame, small_rows: int = 500_000) -> DataFrame:
    """``docs`` joined with ``chosen`` (stored rows with a ``doc_id`` each).

    Up to ``small_rows`` chosen rows, a few megabytes, are sent to every task,
    which spares a shuffle of all texts; more are joined by a shuffle.
    """
    small = chosen.count() <= small_rows
    return docs.join(F.broadcast(chosen) if small else chosen, "doc_id")
