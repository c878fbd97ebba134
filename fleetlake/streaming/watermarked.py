"""Event-time streams with a per-row watermark: tumbling counts and sessions.

The rule: after each load date the watermark is the greatest timestamp seen so
far minus a delay; a row is dropped when its timestamp is below the
watermark in force as its load date starts.  All load dates of a batch are
handled together, since each row can be judged by its own date's watermark.  (Spark's built-in windowed
aggregation drops a row only once its whole window has closed, and its
session windows split at exactly the gap, so these jobs keep their own
small state in ``foreachBatch`` instead.)

State lives in tables below ``root``, each written per batch id so that a
replayed batch replaces its own rows:

* ``_progress``: the greatest timestamp of each load date;
* ``open`` (tumbling): one version per batch of the windows still open;
* ``hours`` (tumbling): windows emitted once the watermark passed their end;
* ``sessions`` (sessions): one version per batch of the sessions still open;
* ``closed`` (sessions): sessions that can no longer change.

When the input ends, :func:`flush_open_windows` writes the windows that are
still open to ``open_hours``, so the final answer is ``hours`` plus that.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.functions.time import MS_PER_HOUR, floor_to, instant_of_ms
from fleetlake.operators import cadence
from fleetlake.sources import store as st
from fleetlake.streaming.common import EPOCH, read_epochs, run_available, write_epoch

PROGRESS_SCHEMA = T.StructType([T.StructField("load_date", T.DateType()), T.StructField("max_ts", T.LongType())])
HOURS_SCHEMA = T.StructType([T.StructField("window_ms", T.LongType()),
                             T.StructField("readings", T.LongType())])
KEPT_SCHEMA = T.StructType([T.StructField("vehicle_id", T.StringType()),
                            T.StructField("timestamp", T.LongType()),
                            T.StructField("sensor_value", T.DoubleType())])


def _scalar(df: DataFrame | None, expr: F.Column):
    if df is None:
        return None
    return df.agg(expr.alias("v")).first()["v"]


def _versions(spark: SparkSession, path: str) -> list[int]:
    names = st.list_folders(spark, path)
    return sorted(int(n.split("=", 1)[1]) for n in names if n.startswith("version="))


def watermarked_batch(root: str, delay_ms: int, on_kept: Callable[[DataFrame, int, int | None], None]
                      ) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that drops late rows.

    The watermark of a load date is the greatest timestamp of all earlier dates
    minus the delay, so it does not matter how a date's files are split over
    batches.  ``on_kept(kept_rows, number, watermark)`` gets the rows with a
    timestamp that is not below their date's watermark, and the watermark of the
    batch's last date."""
    progress_path = f"{root}/_progress"

    def batch(df: DataFrame, epoch_id: int) -> None:
        rows = df.where(F.col("timestamp").isNotNull())
        write_epoch(rows.groupBy("load_date").agg(F.max("timestamp").alias("max_ts")), progress_path, epoch_id)
        seen = read_epochs(df.sparkSession, progress_path, PROGRESS_SCHEMA, through=epoch_id)
        # One row for each load date, so a single ordered window is enough.
        earlier = Window.orderBy("load_date").rowsBetween(Window.unboundedPreceding, -1)
        marks = (seen.where(F.col("load_date").isNotNull()).groupBy("load_date")
                 .agg(F.max("max_ts").alias("max_ts"), F.max(EPOCH).alias(EPOCH))
                 .select("load_date", EPOCH, (F.max("max_ts").over(earlier) - delay_ms).alias("_watermark")))
        kept = (rows.join(F.broadcast(marks.drop(EPOCH)), "load_date", "left")
                .where("_watermark is null or timestamp >= _watermark").drop("_watermark"))
        on_kept(kept, epoch_id, _scalar(marks.where(F.col(EPOCH) == epoch_id), F.max("_watermark")))

    return batch


def stream_tumbling_counts(readings: DataFrame, root: str, checkpoint: str,
                           delay_ms: int = 26 * MS_PER_HOUR, window_ms: int = MS_PER_HOUR) -> DataFrame:
    """Counts of kept readings per event-time window; each window is written
    once after the watermark passes its end.  Returns all windows with kept
    rows (emitted ones plus those still open when the input ended).

    State is the set of open windows with their counts, one version per
    batch: a batch adds its counts to the latest earlier version, emits the
    windows that its watermark has closed, and writes the rest as its
    version.  A kept row is never older than the watermark in force, so it
    never falls into a window that was already emitted.
    """
    spark = readings.sparkSession
    open_path = f"{root}/open"

    def on_kept(kept: DataFrame, epoch_id: int, watermark: int | None) -> None:
        session = kept.sparkSession
        counts = (kept.groupBy(floor_to("timestamp", window_ms).alias("window_ms"))
                  .agg(F.count(F.lit(1)).alias("readings")))
        earlier = [v for v in _versions(session, open_path) if v < epoch_id]
        if earlier:
            stored = session.read.schema(HOURS_SCHEMA).parquet(f"{open_path}/version={earlier[-1]}")
            counts = stored.unionByName(counts)
        merged = counts.groupBy("window_ms").agg(F.sum("readings").cast("long").alias("readings"))
        merged.write.mode("overwrite").parquet(f"{open_path}/_staged/version={epoch_id}")
        merged = session.read.schema(HOURS_SCHEMA).parquet(f"{open_path}/_staged/version={epoch_id}")
        closed_now = (F.col("window_ms") + F.lit(window_ms) <= F.lit(watermark)) if watermark is not None \
            else F.lit(False)
        write_epoch(merged.where(closed_now), f"{root}/hours", epoch_id)
        merged.where(~closed_now).write.mode("overwrite").parquet(f"{open_path}/version={epoch_id}")

    run_available(readings.select("load_date", "timestamp").writeStream
                  .foreachBatch(watermarked_batch(root, delay_ms, on_kept)), checkpoint)
    flush_open_windows(spark, root)
    return windows_so_far(spark, root)


def flush_open_windows(spark: SparkSession, root: str) -> None:
    """At the end of the input, write the windows not yet emitted."""
    versions = _versions(spark, f"{root}/open")
    if not versions:
        return
    still_open = spark.read.schema(HOURS_SCHEMA).parquet(f"{root}/open/version={versions[-1]}")
    st.overwrite_table(still_open, f"{root}/open_hours", HOURS_SCHEMA)


def windows_so_far(spark: SparkSession, root: str) -> DataFrame:
    parts = [read_epochs(spark, f"{root}/hours", HOURS_SCHEMA), st.read_if_created(spark, f"{root}/open_hours", HOURS_SCHEMA)]
    parts = [p.select("window_ms", "readings") for p in parts if p is not None]
    if not parts:
        return spark.createDataFrame([], "window_start timestamp, readings bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(instant_of_ms("window_ms").alias("window_start"), "readings")


SESSION_SCHEMA = T.StructType([T.StructField("vehicle_id", T.StringType()),
                               T.StructField("session_start", T.LongType()),
                               T.StructField("session_end", T.LongType()),
                               T.StructField("readings", T.LongType())])


def merge_sessions(intervals: DataFrame, silence_ms: int) -> DataFrame:
    """Merge per-vehicle session intervals (start, end, readings) that
    overlap or lie at most ``silence_ms`` apart.

    Sessionizing a union of readings equals merging the sessions of its
    parts this way, since adding readings only shortens the silences between
    neighbours.  The window runs over a vehicle's intervals, not its readings.
    """
    w = Window.partitionBy("vehicle_id").orderBy("session_start", "session_end")
    reach = F.max("session_end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts = reach.isNull() | (F.col("session_start") - reach > F.lit(silence_ms))
    grouped = intervals.withColumn("_group", F.sum(starts.cast("long")).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return (grouped.groupBy("vehicle_id", "_group")
            .agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
                 F.sum("readings").cast("long").alias("readings"))
            .drop("_group"))


def update_sessions(spark: SparkSession, root: str, kept: DataFrame, epoch_id: int, silence_ms: int,
                    watermark: int | None) -> None:
    """Fold one batch's kept rows into the stored sessions.

    The rows are sessionized on their own; open sessions of the same vehicles
    that end within ``silence_ms`` of the earliest row (or later) are merged
    with them; every other one is kept as it is.  Sessions that no row above
    ``watermark`` can reach any more move to ``closed``, so what is rewritten
    each time is about a day of sessions.  The rest is written as version
    ``epoch_id``, derived only from earlier versions, so a replayed batch
    rewrites the same version.
    """
    path = f"{root}/sessions"
    earlier = [v for v in _versions(spark, path) if v < epoch_id]
    fresh = (cadence.sessions(kept, silence_ms, rows=kept.count()).select(*SESSION_SCHEMA.fieldNames())
             .withColumn("readings", F.col("readings").cast("long")))
    if earlier:
        stored = spark.read.schema(SESSION_SCHEMA).parquet(f"{path}/version={earlier[-1]}")
        first = kept.groupBy("vehicle_id").agg(F.min("timestamp").alias("_first"))
        near = stored.join(first, "vehicle_id").where(
            F.col("session_end") >= F.col("_first") - F.lit(silence_ms)).drop("_first")
        untouched = stored.join(near.select("vehicle_id", "session_start"),
                                ["vehicle_id", "session_start"], "left_anti")
        merged = merge_sessions(near.unionByName(fresh), silence_ms)
        out = untouched.unionByName(merged.select(*SESSION_SCHEMA.fieldNames()))
    else:
        out = fresh
    done = F.lit(False) if watermark is None else F.col("session_end") < F.lit(watermark - silence_ms)
    staged = f"{path}/_staged/version={epoch_id}"
    out.select(*SESSION_SCHEMA.fieldNames()).write.mode("overwrite").parquet(staged)
    out = spark.read.schema(SESSION_SCHEMA).parquet(staged)
    write_epoch(out.where(done), f"{root}/closed", epoch_id)
    out.where(~done).write.mode("overwrite").parquet(f"{path}/version={epoch_id}")


def stream_session_windows(readings: DataFrame, root: str, checkpoint: str,
                           delay_ms: int = 26 * MS_PER_HOUR,
                           silence_ms: int = cadence.SESSION_SILENCE_MS) -> DataFrame:
    """Per-vehicle activity sessions over the kept rows of a stream (repeats
    counted), updated batch by batch; returns the current sessions."""
    spark = readings.sparkSession

    def on_kept(kept: DataFrame, epoch_id: int, watermark: int | None) -> None:
        rows = kept.where(F.col("vehicle_id").isNotNull()).select(*KEPT_SCHEMA.fieldNames())
        update_sessions(kept.sparkSession, root, rows, epoch_id, silence_ms, watermark)

    run_available(readings.select("load_date", *KEPT_SCHEMA.fieldNames()).writeStream
                  .foreachBatch(watermarked_batch(root, delay_ms, on_kept)), checkpoint)
    return current_sessions(spark, root)


def current_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Closed sessions and those still open."""
    versions = _versions(spark, f"{root}/sessions")
    if not versions:
        return spark.createDataFrame([], SESSION_SCHEMA)
    still_open = spark.read.schema(SESSION_SCHEMA).parquet(f"{root}/sessions/version={versions[-1]}")
    closed = read_epochs(spark, f"{root}/closed", SESSION_SCHEMA, through=versions[-1])
    return still_open.unionByName(closed.select(*SESSION_SCHEMA.fieldNames()))
