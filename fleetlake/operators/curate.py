"""Curation of raw feed records into the vehicle dimension and reading fact.

All functions are pure ``DataFrame -> DataFrame`` transforms.  Raw vehicles
carry ``vehicle_id, vehicle_name, vehicle_type``; raw readings carry
``vehicle_id, timestamp, sensor_value`` (epoch milliseconds).  Extra columns
(load date, request, page) are ignored unless a function says otherwise.

Identity rules used throughout:

* removing repeats treats NULL as equal to NULL and NaN as equal to NaN
  (Spark's grouping semantics);
* plain matching (``null_safe=False``) follows SQL ``=``: a NULL matches
  nothing, so a row holding a NULL is never "already present";
* ``vehicle_id`` is compared as an exact string (case and spaces matter).
"""

from __future__ import annotations

from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.keys import anti_join, blank_as_null
from fleetlake.functions.time import calendar_parts, utc_day
from fleetlake.operators import sequence
from fleetlake.sources.schemas import FACT_COLUMNS, READING_COLUMNS, SENSOR_PARTITIONS, VEHICLE_COLUMNS


def distinct_vehicles(raw_vehicles: DataFrame) -> DataFrame:
    """One row per distinct (vehicle_id, vehicle_name, vehicle_type)."""
    return raw_vehicles.select(*VEHICLE_COLUMNS).distinct()


def distinct_readings(raw_readings: DataFrame) -> DataFrame:
    """One row per distinct (vehicle_id, timestamp, sensor_value).

    The shuffle key includes the timestamp, so a vehicle with a huge share of
    readings still spreads over all partitions; repeats are combined map-side.
    """
    return raw_readings.select(*READING_COLUMNS).distinct()


def vehicle_types(vehicles: DataFrame, blank_type_as_null: bool = True) -> DataFrame:
    """Distinct (vehicle_id, vehicle_type) pairs of known vehicles.

    Names play no part, so a renamed vehicle contributes one pair per type.
    With ``blank_type_as_null`` an empty type is read as NULL, as it is after
    a round trip through the partitioned table.
    """
    vtype = blank_as_null("vehicle_type") if blank_type_as_null else F.col("vehicle_type")
    return (vehicles.where(F.col("vehicle_id").isNotNull())
            .select("vehicle_id", vtype.alias("vehicle_type")).distinct())


def with_days(readings: DataFrame) -> DataFrame:
    """Add ``days``, the UTC date of the reading's whole second."""
    return readings.withColumn("days", utc_day("timestamp"))


def project_fact(df: DataFrame) -> DataFrame:
    """Fact columns in stored order, partition columns last."""
    return df.select(*FACT_COLUMNS)


def distinct_enriched(df: DataFrame) -> DataFrame:
    """Remove repeated fact rows (all five columns), as the first build of
    the fact table does after pairing readings with vehicle rows."""
    return project_fact(df).distinct()


def filter_measured(df: DataFrame) -> DataFrame:
    """Rows whose sensor_value is not NULL (NaN is a measurement)."""
    return df.where(F.col("sensor_value").isNotNull())


def filter_type_range(df: DataFrame, lo: str, hi: str) -> DataFrame:
    """Rows with ``lo <= vehicle_type <= hi`` in binary string order (NULL
    types excluded).  On a table partitioned by type this is a partition
    filter, so only the matching folders are read."""
    return df.where(F.col("vehicle_type").between(lo, hi))


def enrich_readings(raw_readings: DataFrame, vehicles: DataFrame,
                    blank_type_as_null: bool = False) -> DataFrame:
    """Each distinct reading paired with each distinct type of its vehicle.

    Readings whose vehicle is unknown are dropped (inner join on the exact
    ``vehicle_id``).  Both sides are distinct before the join, so the result
    has no repeats without a second deduplication of the large side.  The join
    strategy is left to Spark: the type table is broadcast only when its
    measured size allows, otherwise adaptive execution splits a hot vehicle's
    partition of a sort-merge join.
    """
    readings = distinct_readings(raw_readings).where(F.col("vehicle_id").isNotNull())
    types = vehicle_types(vehicles, blank_type_as_null)
    return project_fact(with_days(readings.join(types, "vehicle_id", "inner")))


def fact_rows(raw_readings: DataFrame, vehicles: DataFrame) -> DataFrame:
    """The fact table as first built: distinct enriched readings, with an
    empty vehicle type read as NULL (how the partitioned table stores it)."""
    return enrich_readings(raw_readings, vehicles, blank_type_as_null=True)


def paired_readings(raw_readings: DataFrame, vehicles: DataFrame) -> DataFrame:
    """As :func:`fact_rows`, with repeated readings kept: for jobs that group
    the rows anyway, and so need no shuffle of their own to remove repeats."""
    readings = raw_readings.select(*READING_COLUMNS).where(F.col("vehicle_id").isNotNull())
    return project_fact(with_days(readings.join(vehicle_types(vehicles), "vehicle_id")))


SHARE = "_share"
ROWS_PER_SHARE = 4_000_000


class DaySizes(NamedTuple):
    """Rows of the UTC day that has most of them, and of all days."""

    busiest: int
    rows: int


def day_sizes(readings: DataFrame) -> DaySizes:
    busiest, rows = readings.groupBy(utc_day("timestamp")).count().agg(F.max("count"), F.sum("count")).first()
    return DaySizes(busiest or 0, rows or 0)


def lay_out(fact: DataFrame, readings: DataFrame | DaySizes) -> DataFrame:
    """Shuffle fact rows to the tasks that can group and write them.

    Equal rows meet in one task, and a task holds few partitions of the fact
    table.  Group by the fact columns and :data:`SHARE`: a day on which
    ``readings`` has very many rows is cut into shares, so no task grows with it.
    Readings whose sizes are known need not be read to count them.
    """
    sizes = readings if isinstance(readings, DaySizes) else day_sizes(readings)
    shares = -(-sizes.busiest // ROWS_PER_SHARE) or 1
    share = F.pmod(F.xxhash64("vehicle_id", "timestamp"), F.lit(shares))
    return sequence.spread(fact.withColumn(SHARE, share), *SENSOR_PARTITIONS, SHARE, rows=sizes.rows)


def calendar_fact_rows(raw_readings: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Fact rows with the day split into year, month and day integers."""
    readings = distinct_readings(raw_readings).where(F.col("vehicle_id").isNotNull())
    types = vehicle_types(vehicles, blank_type_as_null=True)
    year, month, day = calendar_parts("timestamp")
    return (readings.join(types, "vehicle_id", "inner")
            .select(*READING_COLUMNS, year.alias("year"), month.alias("month"),
                    day.alias("day"), "vehicle_type"))


def new_vehicles(candidates: DataFrame, known: DataFrame, null_safe: bool = False) -> DataFrame:
    """Distinct candidate vehicle rows with no known row equal on all three
    columns.  Plain equality re-emits every candidate holding a NULL."""
    return anti_join(distinct_vehicles(candidates), known.select(*VEHICLE_COLUMNS),
                     VEHICLE_COLUMNS, null_safe)


def holds_null() -> Column:
    """Whether a reading lacks its vehicle, time or value."""
    return reduce(or_, [F.col(c).isNull() for c in READING_COLUMNS])


def new_readings(candidates: DataFrame, known: DataFrame, null_safe: bool = False) -> DataFrame:
    """Distinct candidate readings with no known reading equal on vehicle_id,
    timestamp and sensor_value (NaN equals NaN; NULL per ``null_safe``).

    Both sides are grouped together on the three columns, which finds repeats
    and known readings in one shuffle.
    """
    both = (candidates.select(*READING_COLUMNS, F.lit(False).alias("_known"))
            .unionByName(known.select(*READING_COLUMNS, F.lit(True).alias("_known"))))
    found = both.groupBy(*READING_COLUMNS).agg(F.bool_and("_known").alias("_only_known"),
                                               F.bool_or("_known").alias("_known"))
    unseen = ~F.col("_known")
    if not null_safe:  # a NULL equals nothing
        unseen = unseen | holds_null()
    return found.where(~F.col("_only_known") & unseen).select(*READING_COLUMNS)


def unmatched_readings(raw_readings: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Distinct readings whose vehicle_id is NULL or matches no vehicle, with
    the first load date they arrived on and how many raw copies exist."""
    ids = vehicles.where(F.col("vehicle_id").isNotNull()).select("vehicle_id").distinct()
    grouped = (raw_readings.groupBy(*READING_COLUMNS)
               .agg(F.min("load_date").alias("first_load_date"),
                    F.count(F.lit(1)).alias("copies")))
    return grouped.join(ids, "vehicle_id", "left_anti")

