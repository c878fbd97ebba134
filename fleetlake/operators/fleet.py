"""The fleet itself: current and historical vehicle attributes, and
vehicle-level views that combine readings with the vehicle records.

Vehicle records arrive again and again (re-sent, renamed, retyped), so the
helpers pick a *current* record per vehicle by landing order.  All per-vehicle
choices are aggregations of structs, which Spark combines map-side: a vehicle
with many records never gathers them in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.time import MS_PER_DAY
from fleetlake.operators import curate


def _landing_order() -> F.Column:
    """Struct ordering records by landing: load date, request, page, then
    name and type (NULL lowest, binary string order)."""
    return F.struct("load_date", "request_id", "page", "vehicle_name", "vehicle_type")


def current_attributes(raw_vehicles: DataFrame) -> DataFrame:
    """Latest name and type per vehicle, with its first and last load date."""
    v = raw_vehicles.where(F.col("vehicle_id").isNotNull())
    agg = v.groupBy("vehicle_id").agg(F.max(_landing_order()).alias("_cur"),
                                      F.min("load_date").alias("first_load_date"))
    return agg.select("vehicle_id", F.col("_cur.vehicle_name").alias("vehicle_name"),
                      F.col("_cur.vehicle_type").alias("vehicle_type"), "first_load_date",
                      F.col("_cur.load_date").alias("last_load_date"))


def attribute_history(raw_vehicles: DataFrame) -> DataFrame:
    """Versions of each vehicle's (name, type) by load date.

    Per (vehicle, load date) the last landed record counts; a version starts
    at the first date and wherever the counted record differs from the
    previous one.  The window runs over a vehicle's load dates only, so its
    size is bounded by the number of days, not by the number of records.
    """
    v = raw_vehicles.where(F.col("vehicle_id").isNotNull())
    daily = (v.groupBy("vehicle_id", "load_date").agg(F.max(_landing_order()).alias("_r"))
             .select("vehicle_id", "load_date", F.col("_r.vehicle_name").alias("vehicle_name"),
                     F.col("_r.vehicle_type").alias("vehicle_type")))
    w = Window.partitionBy("vehicle_id").orderBy("load_date")
    prev_name = F.lag("vehicle_name").over(w)
    prev_type = F.lag("vehicle_type").over(w)
    first = F.lag("load_date").over(w).isNull()
    changed = first | ~(F.col("vehicle_name").eqNullSafe(prev_name)
                        & F.col("vehicle_type").eqNullSafe(prev_type))
    starts = daily.withColumn("_start", changed).where(F.col("_start"))
    return (starts.select("vehicle_id", F.col("load_date").alias("valid_from"),
                          F.lead("load_date").over(w).alias("valid_to"),
                          "vehicle_name", "vehicle_type")
            .withColumn("is_current", F.col("valid_to").isNull()))


def conflicting_types(raw_vehicles: DataFrame) -> DataFrame:
    """Vehicles recorded under two or more distinct (exact) types."""
    v = raw_vehicles.where(F.col("vehicle_id").isNotNull() & F.col("vehicle_type").isNotNull())
    agg = v.groupBy("vehicle_id").agg(F.array_sort(F.collect_set("vehicle_type")).alias("types"))
    return (agg.withColumn("n_types", F.size("types").cast("int"))
            .where(F.col("n_types") >= 2))


def vehicles_per_type(raw_vehicles: DataFrame) -> DataFrame:
    """Per exact type: vehicles ever recorded with it, and how many of them
    have it as their current type."""
    v = raw_vehicles.where(F.col("vehicle_id").isNotNull())
    pairs = v.select("vehicle_id", "vehicle_type").distinct()
    cur = current_attributes(raw_vehicles).select("vehicle_id", F.col("vehicle_type").alias("_cur"))
    j = pairs.join(cur, "vehicle_id", "left")
    return (j.groupBy("vehicle_type")
            .agg(F.count(F.lit(1)).alias("vehicles"),
                 F.count(F.when(F.col("vehicle_type").eqNullSafe(F.col("_cur")), 1)).alias("current")))


def stale_vehicles(raw_vehicles: DataFrame, raw_readings: DataFrame, as_of_ms: int,
                   quiet_days: int = 3) -> DataFrame:
    """Known vehicles with no measured reading in the ``quiet_days`` before
    ``as_of_ms`` (readings at or after ``as_of_ms`` are ignored)."""
    last = (raw_readings
            .where(F.col("vehicle_id").isNotNull() & F.col("timestamp").isNotNull()
                   & F.col("sensor_value").isNotNull() & (F.col("timestamp") < as_of_ms))
            .groupBy("vehicle_id").agg(F.max("timestamp").alias("last_timestamp")))
    cur = current_attributes(raw_vehicles).select("vehicle_id", "vehicle_type")
    j = cur.join(last, "vehicle_id", "left")
    cutoff = as_of_ms - quiet_days * MS_PER_DAY
    return (j.where(F.col("last_timestamp").isNull() | (F.col("last_timestamp") < cutoff))
            .select("vehicle_id", "vehicle_type", "last_timestamp"))


def last_reading(raw_readings: DataFrame) -> DataFrame:
    """Per vehicle, the measured reading with the greatest timestamp (ties:
    greatest value, NaN greatest) and the first load date that carried it."""
    r = raw_readings.where(F.col("vehicle_id").isNotNull() & F.col("timestamp").isNotNull()
                           & F.col("sensor_value").isNotNull())
    first_seen = (r.groupBy("vehicle_id", "timestamp", "sensor_value")
                  .agg(F.min("load_date").alias("load_date")))
    best = (first_seen.groupBy("vehicle_id")
            .agg(F.max(F.struct("timestamp", "sensor_value", "load_date")).alias("_b")))
    return best.select("vehicle_id", "_b.timestamp", "_b.sensor_value", "_b.load_date")


def readings_before_vehicle(raw_vehicles: DataFrame, raw_readings: DataFrame) -> DataFrame:
    """Vehicles whose readings landed before their first vehicle record."""
    first = (raw_vehicles.where(F.col("vehicle_id").isNotNull())
             .groupBy("vehicle_id").agg(F.min("load_date").alias("vehicle_first")))
    readings = (raw_readings.where(F.col("vehicle_id").isNotNull())
                .groupBy("vehicle_id", "timestamp", "sensor_value")
                .agg(F.min("load_date").alias("_first_load")))
    j = readings.join(first, "vehicle_id", "inner")
    out = (j.groupBy("vehicle_id", "vehicle_first")
           .agg(F.min("_first_load").alias("first_reading_load"),
                F.count(F.when(F.col("_first_load") < F.col("vehicle_first"), 1)).alias("early_readings")))
    return out.where(F.col("early_readings") > 0)


def readings_with_current_type(raw_readings: DataFrame, raw_vehicles: DataFrame) -> DataFrame:
    """Distinct readings of known vehicles, each under its vehicle's current
    type only (empty as NULL), so history follows the latest type.  The rows
    are laid out for writing."""
    rows = curate.paired_readings(raw_readings, current_attributes(raw_vehicles))
    return curate.lay_out(rows, raw_readings).distinct().drop(curate.SHARE)


def _normalised(c: str) -> F.Column:
    """Text with surrounding white space removed and case folded."""
    return F.lower(F.regexp_replace(F.col(c), r"^\s+|\s+$", ""))


def unmatched_id_suggestions(raw_readings: DataFrame, raw_vehicles: DataFrame) -> DataFrame:
    """Reading vehicle ids that match no vehicle exactly but equal a known id
    once surrounding white space and case are ignored, with the raw rows and
    distinct readings at stake.  Both sides are reduced to distinct ids
    before the join, so the join sees one row per id."""
    known = raw_vehicles.where(F.col("vehicle_id").isNotNull()).select("vehicle_id").distinct()
    counts = (raw_readings.where(F.col("vehicle_id").isNotNull())
              .groupBy("vehicle_id", "timestamp", "sensor_value").agg(F.count(F.lit(1)).alias("_copies"))
              .groupBy("vehicle_id").agg(F.sum("_copies").cast("long").alias("readings"),
                                         F.count(F.lit(1)).alias("distinct_readings")))
    unknown = counts.join(known, "vehicle_id", "left_anti").withColumn("_key", _normalised("vehicle_id"))
    candidates = known.select(F.col("vehicle_id").alias("suggested_id"), _normalised("vehicle_id").alias("_key"))
    return (unknown.join(candidates, "_key", "inner")
            .select("vehicle_id", "suggested_id", "readings", "distinct_readings"))


def type_spelling_groups(raw_vehicles: DataFrame) -> DataFrame:
    """Vehicle type spellings that differ only by surrounding white space or
    case: per spelling of such a group, the vehicles and records carrying it."""
    v = raw_vehicles.where(F.col("vehicle_type").isNotNull() & (F.col("vehicle_type") != ""))
    per_spelling = (v.groupBy("vehicle_type")
                    .agg(F.countDistinct("vehicle_id").alias("vehicles"), F.count(F.lit(1)).alias("records"))
                    .withColumn("canonical_type", _normalised("vehicle_type")))
    spellings = per_spelling.groupBy("canonical_type").agg(F.count(F.lit(1)).alias("_n"))
    return (per_spelling.join(spellings.where(F.col("_n") >= 2), "canonical_type")
            .select("canonical_type", "vehicle_type", "vehicles", "records"))
