"""Streaming jobs that remember what has arrived.

* ``stream_dedup_readings``: a batch is compared with the deduplicated readings
  written so far, so a repeat arriving days later in another load is still
  recognised; output is appended.
* ``stream_last_value``: a streaming aggregation keeps one struct per
  vehicle (the greatest timestamp, then value), so a late reading never
  replaces a newer one; the latest-value table is replaced each batch.
* ``stream_page_completeness``: a streaming aggregation keeps one row per
  page (attempts so far, any success); each batch recomputes completeness
  per feed and load date against the static manifest and records the load
  dates that just became complete.

The other two use Structured Streaming's own state.  It grows with distinct keys
(vehicles, pages), so large deployments should use the RocksDB state store provider, which keeps state
on local disk and in the checkpoint rather than on the JVM heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.keys import anti_join
from fleetlake.operators import curate, pages, sequence
from fleetlake.sources import schemas, store as st
from fleetlake.streaming.common import on_days_of, read_epochs, read_if_present, run_available, write_epoch

DEDUP_COLUMNS = [*schemas.READING_COLUMNS, "load_date"]


def first_arrivals(readings: DataFrame) -> DataFrame:
    """Each distinct reading once, with its earliest load date and its day.

    The more arrive at once, the more tasks group them, so the memory of a task
    does not grow.
    """
    return curate.with_days(sequence.spread(readings.select(*DEDUP_COLUMNS), *schemas.READING_COLUMNS, rows=readings.count())
                            .groupBy(*schemas.READING_COLUMNS).agg(F.min("load_date").alias("load_date")))


def stream_dedup_readings(readings: DataFrame, out_path: str, checkpoint: str) -> DataFrame:
    """Emit each distinct (vehicle_id, timestamp, sensor_value) once, in the
    batch it first arrives in, with the earliest load date there; returns the
    output.  The output is the state: it is kept by day, and a batch is compared
    with what earlier ones wrote for its own days."""
    spark = readings.sparkSession
    schema = curate.with_days(readings.select(*DEDUP_COLUMNS)).schema

    def batch(df: DataFrame, epoch_id: int) -> None:
        first = first_arrivals(df)
        written = read_epochs(df.sparkSession, out_path, schema, before=epoch_id)
        if written is not None:
            first = first.persist()
            first_new = anti_join(first, on_days_of(first, written), schemas.READING_COLUMNS, null_safe=True)
        else:
            first_new = first
        write_epoch(first_new.hint("rebalance", "days"), out_path, epoch_id, ("days",))
        first.unpersist()

    run_available(readings.writeStream.foreachBatch(batch), checkpoint)
    return read_epochs(spark, out_path, schema).select(*DEDUP_COLUMNS)


LATEST_SCHEMA = schemas.RAW_READING


def stream_last_value(readings: DataFrame, out_path: str, checkpoint: str) -> DataFrame:
    """Keep each vehicle's latest measured reading; returns the table."""
    spark = readings.sparkSession
    latest = (readings.where(F.col("vehicle_id").isNotNull() & F.col("timestamp").isNotNull()
                             & F.col("sensor_value").isNotNull())
              .groupBy("vehicle_id").agg(F.max(F.struct("timestamp", "sensor_value")).alias("_b")))

    def batch(df: DataFrame, epoch_id: int) -> None:
        st.overwrite_table(df.select("vehicle_id", "_b.timestamp", "_b.sensor_value"), out_path, LATEST_SCHEMA)

    run_available(latest.writeStream.outputMode("complete").foreachBatch(batch), checkpoint)
    return st.read_curated(spark, out_path, LATEST_SCHEMA)


def stream_page_completeness(attempts: DataFrame, page_totals: DataFrame, out_path: str,
                             ready_path: str, checkpoint: str) -> DataFrame:
    """Live completeness per feed and load date from a stream of fetch-log
    rows; returns the final completeness table."""
    spark = attempts.sparkSession
    per_page = (attempts.groupBy("request_id", "page")
                .agg(F.count(F.lit(1)).alias("attempts"),
                     F.max(F.col("status") == F.lit("succeeded")).alias("_any_ok")))
    manifest = pages.page_manifest(page_totals).select("request_id", "page", "dataset", "load_date")
    keys = page_totals.select("dataset", "load_date").distinct()

    def batch(df: DataFrame, epoch_id: int) -> None:
        j = manifest.join(df, ["request_id", "page"], "left")
        n = F.coalesce(F.col("attempts"), F.lit(0))
        status = (F.when(F.col("_any_ok"), F.lit("landed"))
                  .when(n >= pages.MAX_ATTEMPTS, F.lit("failed"))
                  .when(n >= 1, F.lit("retrying")).otherwise(F.lit("pending")))
        outcomes = j.select("request_id", "page", "dataset", "load_date", status.alias("status"))
        done = pages.load_completeness(keys, outcomes)
        st.overwrite_table(done, out_path, done.schema)
        ready = done.where(F.col("pending") == 0).select("dataset", "load_date")
        seen = read_if_present(df.sparkSession, ready_path, ready.schema)
        if seen is not None:
            ready = ready.join(seen.select("dataset", "load_date"), ["dataset", "load_date"], "left_anti")
        write_epoch(ready, ready_path, epoch_id)

    run_available(per_page.writeStream.outputMode("complete").foreachBatch(batch), checkpoint)
    done_schema = pages.load_completeness(keys, manifest.withColumn("status", F.lit("x"))).schema
    return st.read_curated(spark, out_path, done_schema)
