"""Shared pieces of the streaming jobs.

Sources are folders of landed files, NDJSON pages or Parquet, read with
Structured Streaming's file source.  No result depends on how many files a load
date has or in which order they were written.
Jobs run with ``trigger(availableNow=True)``: they process everything that
has landed and stop, and the checkpoint lets the next run resume where this
one stopped.

Jobs that keep their own tables use ``foreachBatch``.  Spark may run a batch
again after a failure, so every table written from a batch is partitioned by
the batch id (``_epoch``) and written with dynamic partition overwrite: a
replayed batch replaces its own output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from fleetlake.functions.json import is_blank, parse_record
from fleetlake.sources import landing
from fleetlake.sources.store import path_exists

EPOCH = "_epoch"


def landed_stream(spark: SparkSession, path: str, schema: T.StructType,
                  files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files landing under ``path`` (partition folders
    such as ``load_date=...`` become columns), by default all that have landed
    in one batch."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def landed_records(spark: SparkSession, landing_root: str, dataset: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the good records of one feed's NDJSON pages, with ``load_date,
    request_id, page``; lines that do not parse are left out."""
    _, schema = landing.RAW_TABLES[dataset]
    reader = spark.readStream.schema(landing.PAGE_FILES).option("lineSep", "\n")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    lines = reader.text(landing_root).where((F.col("dataset") == dataset) & ~is_blank("value"))
    parsed = lines.select("load_date", "request_id", "page", F.explode(F.array(parse_record("value", schema))).alias("_record"))
    return parsed.where("not _record.corrupt").select(*[f"_record.{f.name}" for f in schema.fields], "load_date", "request_id", "page")


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, then stop; raise if the query failed."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def write_epoch(df: DataFrame, path: str, epoch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write one batch's rows so that a replay of the batch replaces them."""
    (df.withColumn(EPOCH, F.lit(int(epoch_id)).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(EPOCH, *partition_by).parquet(path))


def read_epochs(spark: SparkSession, path: str, schema: T.StructType,
                before: int | None = None, through: int | None = None) -> DataFrame | None:
    """Rows written by :func:`write_epoch`, optionally only from batches
    before (or up to and including) a batch id; None if nothing was written."""
    if not path_exists(spark, path):
        return None
    full = T.StructType(schema.fields + [T.StructField(EPOCH, T.LongType())])
    df = spark.read.schema(full).parquet(path)
    if before is not None:
        df = df.where(F.col(EPOCH) < before)
    if through is not None:
        df = df.where(F.col(EPOCH) <= through)
    return df


def read_if_present(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else None


def on_days_of(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """The ``stored`` rows of those ``days`` that ``rows`` has."""
    days = [row.days for row in rows.select("days").distinct().collect()]
    # Literal dates let the scan skip all other days' folders.
    return stored.where(F.col("days").isin([day for day in days if day is not None])
                        | (F.col("days").isNull() if None in days else F.lit(False)))
