"""Data quality of landed readings: repeats, missing fields, unknown
vehicles, and readings that fall outside their load window.

A load on date D pulls readings created in the UTC day before D, i.e. the
half-open window [D-1 00:00, D 00:00).  Readings stamped earlier are late;
readings stamped at or after the window end are early (device clock skew).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.time import MS_PER_DAY, day_start_ms, epoch_seconds, event_time, utc_day
from fleetlake.operators.curate import distinct_readings, vehicle_types
from fleetlake.sources.schemas import READING_COLUMNS


def window_start_ms(load_date: str = "load_date") -> F.Column:
    """Epoch ms of the start of a load's window (the day before the load)."""
    return day_start_ms(F.date_sub(F.col(load_date), 1))


def extract_window(raw_readings: DataFrame, as_of_ms: int, days: int = 1) -> DataFrame:
    """Readings whose timestamp lies in [as_of - days, as_of) (UTC, ms).
    A plain range predicate, so Parquet min/max statistics skip row groups."""
    start = as_of_ms - days * MS_PER_DAY
    return raw_readings.where((F.col("timestamp") >= start) & (F.col("timestamp") < as_of_ms))


def load_quality_summary(raw_readings: DataFrame, raw_vehicles: DataFrame) -> DataFrame:
    """Per load date: rows, distinct rows, NULL and NaN counts, rows naming
    unknown vehicles, and late and early rows.

    Rows are first folded into distinct readings per load date with their
    copy count, so the per-date totals are sums over far fewer rows; the
    known-vehicle test is a join with the distinct vehicle ids.
    """
    w = window_start_ms()
    r = raw_readings.select("load_date", *READING_COLUMNS,
                            (F.col("timestamp") < w).alias("_late"),
                            (F.col("timestamp") >= w + F.lit(MS_PER_DAY)).alias("_early"))
    folded = (r.groupBy("load_date", *READING_COLUMNS, "_late", "_early")
              .agg(F.count(F.lit(1)).alias("_copies")))
    ids = (raw_vehicles.where(F.col("vehicle_id").isNotNull())
           .select("vehicle_id", F.lit(True).alias("_known")).distinct())
    j = folded.join(ids, "vehicle_id", "left")

    def copies_where(cond: F.Column) -> F.Column:
        return F.sum(F.when(cond, F.col("_copies")).otherwise(F.lit(0))).cast("long")

    return (j.groupBy("load_date")
            .agg(F.sum("_copies").cast("long").alias("rows"),
                 F.count(F.lit(1)).alias("distinct_rows"),
                 copies_where(F.col("vehicle_id").isNull()).alias("null_vehicle"),
                 copies_where(F.col("timestamp").isNull()).alias("null_timestamp"),
                 copies_where(F.col("sensor_value").isNull()).alias("null_value"),
                 copies_where(F.isnan("sensor_value")).alias("nan_value"),
                 copies_where(F.col("vehicle_id").isNotNull() & F.col("_known").isNull())
                 .alias("unknown_vehicle"),
                 copies_where(F.col("_late")).alias("late"),
                 copies_where(F.col("_early")).alias("early")))


def late_readings(raw_readings: DataFrame) -> DataFrame:
    """Per load date and days of lateness (>= 1): rows and distinct readings."""
    r = raw_readings.where(F.col("timestamp").isNotNull())
    late = F.datediff(F.date_sub(F.col("load_date"), 1), utc_day("timestamp")).cast("int")
    folded = (r.groupBy("load_date", late.alias("days_late"), *READING_COLUMNS)
              .agg(F.count(F.lit(1)).alias("_copies"))
              .where(F.col("days_late") >= 1))
    return (folded.groupBy("load_date", "days_late")
            .agg(F.sum("_copies").cast("long").alias("rows"),
                 F.count(F.lit(1)).alias("distinct_readings")))


def future_readings(raw_readings: DataFrame) -> DataFrame:
    """Rows stamped at or after their load window closed, and by how much."""
    end = day_start_ms(F.col("load_date"))
    return (raw_readings.where(F.col("timestamp") >= end)
            .select("vehicle_id", "timestamp", "sensor_value", "load_date", "request_id", "page",
                    (F.col("timestamp") - end).alias("ahead_ms")))


def fact_partition_counts(raw_readings: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Per (days, vehicle_type) partition of the fact table: rows, distinct
    vehicles and rows without a value, computed per (vehicle, day) before
    pairing with types."""
    r = distinct_readings(raw_readings).where(F.col("vehicle_id").isNotNull())
    per_day = (r.groupBy("vehicle_id", utc_day("timestamp").alias("days"))
               .agg(F.count(F.lit(1)).alias("_n"),
                    F.count(F.when(F.col("sensor_value").isNull(), 1)).alias("_nulls")))
    types = vehicle_types(vehicles, blank_type_as_null=True)
    j = per_day.join(types, "vehicle_id", "inner")
    return (j.groupBy("days", "vehicle_type")
            .agg(F.sum("_n").cast("long").alias("readings"), F.count(F.lit(1)).alias("vehicles"),
                 F.sum("_nulls").cast("long").alias("null_values")))


def time_columns(raw_readings: DataFrame) -> DataFrame:
    """Whole seconds, event time and UTC day of every reading."""
    return raw_readings.select("vehicle_id", "timestamp",
                               epoch_seconds("timestamp").alias("seconds"),
                               event_time("timestamp").alias("event_time"),
                               utc_day("timestamp").alias("days"))
