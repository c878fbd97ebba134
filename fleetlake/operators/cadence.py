"""Measurement cadence: gaps between consecutive readings and reports on them.

The gap of a reading is the whole-second difference to the next measured
reading of the same vehicle, type and UTC day, in timestamp order (then value,
NaN largest).  Seconds are ``timestamp div 1000``, so readings 2 ms apart
across a second boundary are one second apart and equal timestamps give 0.

Averages need no window at all: inside one (day, vehicle, type) group the
gaps telescope, so their sum is the last second minus the first and their
number is the row count minus one.  Averages are therefore plain aggregations
that Spark combines map-side, which keeps a vehicle with a huge share of
readings from landing in one task.  Per-row outputs (the gaps themselves,
alerts, percentiles) use :mod:`fleetlake.operators.sequence`, which windows over
one day of a vehicle at a time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.time import epoch_seconds, floor_div
from fleetlake.operators import curate, sequence
from fleetlake.sources.schemas import READING_COLUMNS

GAP = "seconds_to_next_measurement"
GROUP = ["days", "vehicle_id", "vehicle_type"]
SESSION_SILENCE_MS = 1_800_000
HISTOGRAM_BOUNDS = [0, 1, 10, 60, 300, 3600]


def measured(df: DataFrame) -> DataFrame:
    """Rows that carry a measurement (NaN counts as one; NULL does not)."""
    return curate.filter_measured(df)


# --------------------------------------------------------------------------
# Aggregate path: telescoped gap sums, no window.
# --------------------------------------------------------------------------

def _day_stats(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys`` (which include ``days``): row count, gap count and gap
    sum of the group's rows, using the telescoping identity."""
    sec = epoch_seconds("timestamp")
    return (df.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count("timestamp").alias("_n_ts"),
                 F.min(sec).alias("_s0"), F.max(sec).alias("_s1"))
            .withColumn("gaps", F.when(F.col("days").isNotNull(),
                                       F.greatest(F.col("_n_ts") - 1, F.lit(0))).otherwise(F.lit(0)))
            .withColumn("gap_sum", F.when(F.col("gaps") > 0, F.col("_s1") - F.col("_s0"))
                        .otherwise(F.lit(0)))
            .drop("_n_ts", "_s0", "_s1"))


def vehicle_day_stats(raw_readings: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Per (days, vehicle_id, vehicle_type) of the measured fact rows: rows,
    gaps and gap_sum.

    Stats are computed per (vehicle, day) *before* pairing with types, since
    every type of a vehicle holds the same readings; the join then touches
    one small row per vehicle-day instead of every reading.
    """
    readings = measured(curate.distinct_readings(raw_readings)
                        .where(F.col("vehicle_id").isNotNull()))
    per_day = _day_stats(curate.with_days(readings), ["vehicle_id", "days"])
    types = curate.vehicle_types(vehicles, blank_type_as_null=True)
    return per_day.join(types, "vehicle_id", "inner")


def fact_day_stats(fact: DataFrame) -> DataFrame:
    """As :func:`vehicle_day_stats`, from stored fact rows (repeats count:
    a reading stored twice under one type adds a zero gap)."""
    return _day_stats(measured(fact), GROUP)


def per_vehicle_from_day_stats(day_stats: DataFrame) -> DataFrame:
    """Per (vehicle_id, vehicle_type): gaps and their mean over all days."""
    return (day_stats.groupBy("vehicle_id", "vehicle_type")
            .agg(F.sum("gaps").alias("gaps"), F.sum("gap_sum").alias("_sum"))
            .select("vehicle_id", "vehicle_type", F.col("gaps").cast("long").alias("gaps"),
                    F.when(F.col("gaps") > 0, F.col("_sum") / F.col("gaps"))
                    .cast("double").alias("avg_gap_seconds")))


def avg_gap_per_type(per_vehicle: DataFrame) -> DataFrame:
    """Per type, the unweighted mean of the vehicles' mean gaps (NULL if no
    vehicle of the type has a gap)."""
    return per_vehicle.groupBy("vehicle_type").agg(F.avg("avg_gap_seconds").alias("average_time"))


def order_by_type(report: DataFrame) -> DataFrame:
    """Report order: vehicle type ascending, NULL last."""
    return report.orderBy(F.asc_nulls_last("vehicle_type"))


def report_from_vehicle_means(per_vehicle: DataFrame) -> DataFrame:
    """Per type, the unweighted mean of vehicle means, in report order."""
    return order_by_type(avg_gap_per_type(per_vehicle))


def filter_has_gap(gaps: DataFrame) -> DataFrame:
    """Readings that have a successor (a non-NULL gap)."""
    return gaps.where(F.col(GAP).isNotNull())


def average_time_by_type(raw_readings: DataFrame, vehicles: DataFrame) -> DataFrame:
    """The flagship report: average seconds between consecutive measurements
    per vehicle type, each vehicle weighted equally."""
    per_vehicle = per_vehicle_from_day_stats(vehicle_day_stats(raw_readings, vehicles))
    return report_from_vehicle_means(per_vehicle)


def average_time_from_fact(fact: DataFrame) -> DataFrame:
    """The report computed on a stored fact table, rows with multiplicity."""
    return report_from_vehicle_means(per_vehicle_from_day_stats(fact_day_stats(fact)))


def fleet_by_type(fact: DataFrame) -> DataFrame:
    """Per type of a fact table: vehicles, their measured readings, and the
    average time between measurements."""
    per_vehicle = (fact_day_stats(fact).groupBy("vehicle_id", "vehicle_type")
                   .agg(F.sum("rows").alias("rows"), F.sum("gaps").alias("gaps"), F.sum("gap_sum").alias("gap_sum")))
    mean = F.when(F.col("gaps") > 0, F.col("gap_sum") / F.col("gaps"))
    return per_vehicle.groupBy("vehicle_type").agg(F.count("*").alias("vehicles"), F.sum("rows").alias("readings"), F.avg(mean).alias("average_time"))


def cadence_changes(raw_readings: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Per vehicle, the day that best splits its daily mean gaps into two levels.

    A split's gain is how much it lowers the sum of squared differences from
    the mean; it needs only the running sum of the differences, so one window
    over a vehicle's days finds the best one.
    """
    known = vehicles.select("vehicle_id").distinct()
    readings = measured(curate.with_days(curate.distinct_readings(raw_readings))).join(known, "vehicle_id", "left_semi")
    daily = _day_stats(readings, ["vehicle_id", "days"]).where("gaps > 0").select("vehicle_id", "days", (F.col("gap_sum") / F.col("gaps")).alias("y"))
    whole = Window.partitionBy("vehicle_id")
    so_far = whole.orderBy("days").rowsBetween(Window.unboundedPreceding, -1)
    rest = whole.orderBy("days").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    off = daily.withColumns({"n": F.count("*").over(whole), "off": F.col("y") - F.avg("y").over(whole)})
    splits = off.select(
        "vehicle_id", "days", "n", F.count("*").over(so_far).alias("k"), F.sum("off").over(so_far).alias("sum"),
        F.avg("y").over(so_far).alias("mean_before"), F.avg("y").over(rest).alias("mean_after"),
        F.sum(F.col("off") * F.col("off")).over(whole).alias("total"), (F.max("y").over(whole) > F.min("y").over(whole)).alias("varies"))
    gain = F.col("sum") * F.col("sum") * (1 / F.col("k") + 1 / (F.col("n") - F.col("k")))
    best = (splits.where("k > 0").groupBy("vehicle_id")
            .agg(F.max_by(F.struct("*"), F.struct(gain, -F.unix_date("days"))).alias("b"), F.max(gain).alias("gain")))
    explained = F.when(F.col("b.varies"), F.least(F.col("gain") / F.col("b.total"), F.lit(1.0)))
    return best.select("vehicle_id", F.col("b.n").alias("measured_days"), F.col("b.days").alias("change_day"), "b.mean_before", "b.mean_after",
                       explained.alias("explained"))


def average_time_gaps_only(raw_readings: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Variant that keeps only readings with a successor: types whose
    vehicles have no gap at all drop out."""
    # Dropping readings without a successor removes exactly the vehicles
    # with no gap at all; in the telescoped statistics those have gaps = 0.
    per_vehicle = per_vehicle_from_day_stats(vehicle_day_stats(raw_readings, vehicles))
    return report_from_vehicle_means(per_vehicle.where(F.col("gaps") > 0))


def avg_gap_per_vehicle(raw_readings: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Per (vehicle_id, vehicle_type): number of gaps and their mean."""
    return per_vehicle_from_day_stats(vehicle_day_stats(raw_readings, vehicles))


def average_time_per_day(raw_readings: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Per (days, vehicle_type): vehicles with a reading that day, and the
    unweighted mean over vehicles of their mean gap that day."""
    return _mean_per_day(vehicle_day_stats(raw_readings, vehicles))


def average_time_per_day_from_fact(fact: DataFrame) -> DataFrame:
    """:func:`average_time_per_day` over rows of the fact table."""
    return _mean_per_day(_day_stats(measured(fact), ["days", "vehicle_id", "vehicle_type"]))


def _mean_per_day(stats: DataFrame) -> DataFrame:
    mean = F.when(F.col("gaps") > 0, F.col("gap_sum") / F.col("gaps"))
    return (stats.groupBy("days", "vehicle_type")
            .agg(F.count(F.lit(1)).alias("vehicles"), F.avg(mean).alias("average_time")))


# --------------------------------------------------------------------------
# Per-row path: gaps of individual readings.
# --------------------------------------------------------------------------

def measurement_gaps(fact: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per measured fact row with ``seconds_to_next_measurement``, and
    the columns of ``fact`` named in ``keep``."""
    k = measured(fact).select("vehicle_id", "vehicle_type", "days", "timestamp", "sensor_value", *keep)
    nxt = sequence.with_neighbor(k, GROUP, ["timestamp", "sensor_value"], ["timestamp"])
    # A reading without a calendar day (no timestamp, or one outside the
    # representable span) has no gap, as in the aggregate path.
    gap = F.when(F.col("days").isNotNull(), epoch_seconds("next_timestamp") - epoch_seconds("timestamp"))
    return nxt.select("vehicle_id", "vehicle_type", "days", "timestamp", "sensor_value",
                      "next_timestamp", gap.cast("long").alias(GAP), *keep)


def nearest_rank(hist: DataFrame, keys: list[str], value: str, count: str,
                  percents: dict[str, int]) -> DataFrame:
    """Nearest-rank percentiles from a histogram (one row per key and value):
    the smallest value whose cumulative count reaches ``p%`` of the total.
    Integer arithmetic keeps the rank exact."""
    w = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    wt = Window.partitionBy(*keys)
    cum = hist.select(*keys, value, F.sum(count).over(w).alias("_cum"),
                      F.sum(count).over(wt).alias("_total"))
    aggs = [F.min(F.when(F.col("_cum") * 100 >= F.col("_total") * p, F.col(value))).alias(name)
            for name, p in percents.items()]
    return cum.groupBy(*keys).agg(F.max("_total").alias("gaps"), *aggs)


def gap_histogram_values(gaps: DataFrame, keys: list[str]) -> DataFrame:
    """Count of each distinct gap value per ``keys``.  Gaps are whole seconds
    within one day, so each group has at most 86,400 values whatever the
    data size, which bounds every window over this table."""
    return (gaps.where(F.col(GAP).isNotNull())
            .groupBy(*keys, GAP).agg(F.count(F.lit(1)).alias("_n")))


def gap_percentiles_by_type(gaps: DataFrame) -> DataFrame:
    """Exact nearest-rank p50, p90 and p99 of gaps per type, pooled."""
    hist = gap_histogram_values(gaps, ["vehicle_type"])
    out = nearest_rank(hist, ["vehicle_type"], GAP, "_n", {"p50": 50, "p90": 90, "p99": 99})
    return out.select("vehicle_type", F.col("gaps").cast("long"),
                      *[F.col(c).cast("long") for c in ("p50", "p90", "p99")])


def approx_gap_percentiles_by_type(gaps: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of gaps per type (rank error about
    ``1 / accuracy`` of the count) with an exact gap count, using Spark's
    mergeable quantile summaries instead of a sort."""
    g = gaps.where(F.col(GAP).isNotNull())
    out = (g.groupBy("vehicle_type")
           .agg(F.count(F.lit(1)).alias("gaps"),
                F.percentile_approx(GAP, [0.5, 0.9, 0.99], accuracy).alias("_p")))
    return out.select("vehicle_type", "gaps", *[F.col("_p")[i].cast("long").alias(n)
                                                for i, n in enumerate(["p50", "p90", "p99"])])


def gap_bucket(c: str) -> F.Column:
    """Largest bound of :data:`HISTOGRAM_BOUNDS` not above the gap."""
    expr = F.lit(HISTOGRAM_BOUNDS[0])
    for b in HISTOGRAM_BOUNDS[1:]:
        expr = F.when(F.col(c) >= b, F.lit(b)).otherwise(expr)
    return expr.cast("long")


def gap_histogram_by_type(gaps: DataFrame) -> DataFrame:
    """Gaps per (type, fixed bucket) and their share of the type's gaps."""
    counts = (gaps.where(F.col(GAP).isNotNull())
              .groupBy("vehicle_type", gap_bucket(GAP).alias("bucket_start"))
              .agg(F.count(F.lit(1)).alias("gaps")))
    total = F.sum("gaps").over(Window.partitionBy("vehicle_type"))
    return counts.withColumn("share", F.col("gaps") / total)


def long_gap_alerts(gaps: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Silences: consecutive measurements more than ``threshold`` apart."""
    return (gaps.where(F.col(GAP) > threshold_seconds)
            .select("vehicle_id", "vehicle_type", "days", "timestamp", "next_timestamp",
                    F.col(GAP).alias("gap_seconds")))


def median_gap() -> Column:
    """Aggregate: the nearest-rank median gap.  Gaps are counted by value, of
    which a vehicle has at most 86,400."""
    return F.expr(f"percentile_disc(0.5) within group (order by {GAP})").cast("long")


def gap_outliers_per_vehicle(gaps: DataFrame, factor: int = 10) -> DataFrame:
    """Gaps longer than ``factor`` times the vehicle's nearest-rank median
    gap, for vehicles whose median is above zero."""
    keys = ["vehicle_id", "vehicle_type"]
    g = gaps.where(F.col(GAP).isNotNull())
    med = (g.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(median_gap().alias("median_gap"))
           .where("median_gap > 0"))
    joined = g.join(med, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    return (joined.where(F.col(GAP) > F.lit(factor) * F.col("median_gap"))
            .select(*keys, "days", "timestamp", F.col(GAP).alias("gap_seconds"), "median_gap"))


# --------------------------------------------------------------------------
# Sessions: runs of readings without a silence longer than a threshold.
# --------------------------------------------------------------------------

def sessions(readings: DataFrame, silence_ms: int = SESSION_SILENCE_MS, count_col: str = "readings", repeats: bool = True,
             rows: int = 0) -> DataFrame:
    """Per vehicle, activity sessions: a new session starts at the first
    reading and wherever the previous reading is more than ``silence_ms``
    earlier.  ``readings`` has vehicle_id, timestamp, sensor_value (rows are
    counted as given; without ``repeats``, equal ones once).  Returns vehicle_id, session_start, session_end,
    ``count_col`` and measured (rows with a value).

    Readings less than ``silence_ms`` apart share a session whatever lies between
    them, so each stretch of that length is summed up by a plain aggregation;
    only these totals meet in a window, which joins them where they touch.  Given
    the number of ``rows``, more tasks share more readings.
    """
    cut = sequence.spread(readings.where(F.col("vehicle_id").isNotNull() & F.col("timestamp").isNotNull())
                           .select(*READING_COLUMNS, floor_div("timestamp", max(silence_ms, 1)).alias("_stretch")), "vehicle_id", "_stretch", rows=rows)
    totals = ((cut if repeats else cut.distinct()).groupBy("vehicle_id", "_stretch")
              .agg(F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last"), F.count(F.lit(1)).alias("_rows"),
                   F.count("sensor_value").alias("_measured")).drop("_stretch"))
    totals = sequence.spread(totals, "vehicle_id", rows=rows)
    vehicle = Window.partitionBy("vehicle_id").orderBy("_first")
    before = F.lag("_last").over(vehicle)
    return (totals.withColumn("_start", F.when(before.isNull() | (F.col("_first") - before > silence_ms), F.col("_first")))
            .withColumn("session_start", F.max("_start").over(
                vehicle.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .groupBy("vehicle_id", "session_start")
            .agg(F.max("_last").alias("session_end"), F.sum("_rows").alias(count_col),
                 F.sum("_measured").alias("measured")))
