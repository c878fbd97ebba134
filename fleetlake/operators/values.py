"""Sensor values and reading volumes: rankings, summary statistics,
resampling, smoothing and time-window counts.

Reports that group by vehicle type first aggregate per vehicle (and hour or
day), then pair the small per-vehicle result with the vehicle's types.  The
type join therefore never touches individual readings, and every aggregate
is combined map-side, so a vehicle with a huge share of rows does not
concentrate work in one task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.time import MS_PER_HOUR, MS_PER_MINUTE, floor_to, instant_of_ms, utc_day
from fleetlake.operators import cadence, curate, sequence
from fleetlake.session import ensure_checkpoint_dir


def finite(c: str) -> F.Column:
    """Non-NULL, not NaN and not infinite."""
    col = F.col(c)
    return col.isNotNull() & ~F.isnan(col) & (F.abs(col) != F.lit(math.inf))


def clean_readings(raw_readings: DataFrame) -> DataFrame:
    """Distinct readings with a vehicle, a timestamp and a finite value."""
    return (curate.distinct_readings(raw_readings)
            .where(F.col("vehicle_id").isNotNull() & F.col("timestamp").isNotNull()
                   & finite("sensor_value")))


def top_vehicles(raw_readings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vehicles with the most distinct readings (ties by id).

    ``orderBy().limit()`` runs as a bounded top-k per partition followed by a
    merge of ``k`` rows per partition; the rank is assigned on those rows.
    """
    counts = (curate.distinct_readings(raw_readings).where(F.col("vehicle_id").isNotNull())
              .groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("readings")))
    top = counts.orderBy(F.desc("readings"), F.asc("vehicle_id")).limit(k)
    w = Window.orderBy(F.desc("readings"), F.asc("vehicle_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "vehicle_id", "readings")


def heavy_hitters(raw_readings: DataFrame, share: float = 0.01) -> DataFrame:
    """Vehicles producing at least ``share`` of all raw reading rows.

    Counts are exact (a map-side combined count per vehicle, so only one
    partial count per vehicle and partition crosses the network), which
    meets any approximation bound; the total is a scalar subquery.
    """
    total = raw_readings.agg(F.count(F.lit(1)).alias("n")).scalar()
    counts = (raw_readings.where(F.col("vehicle_id").isNotNull())
              .groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("approx_rows")))
    return counts.where(F.col("approx_rows") >= F.lit(share) * total)


def value_stats_by_type(fact: DataFrame) -> DataFrame:
    """Per type over measured fact rows: NaN count, and n, min, max, mean and
    sample standard deviation of the other values."""
    k = cadence.measured(fact)
    v = F.when(~F.isnan("sensor_value"), F.col("sensor_value"))
    return (k.groupBy("vehicle_type")
            .agg(F.count(v).alias("n"),
                 F.count(F.when(F.isnan("sensor_value"), 1)).alias("nan_values"),
                 F.min(v).alias("min_value"), F.max(v).alias("max_value"),
                 F.avg(v).alias("mean_value"), F.stddev_samp(v).alias("stddev_value")))


def zscore_outliers(raw_readings: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Readings more than ``threshold`` population standard deviations from
    their vehicle's mean (vehicles with zero spread are skipped).

    Per-vehicle moments are a small aggregate; joining them back is left to
    adaptive execution, which broadcasts them when their measured size allows
    and otherwise splits a hot vehicle's partition of the join.
    """
    r = (curate.distinct_readings(raw_readings)
         .where(F.col("vehicle_id").isNotNull() & finite("sensor_value")))
    stats = r.groupBy("vehicle_id").agg(F.avg("sensor_value").alias("_mean"),
                                         F.stddev_pop("sensor_value").alias("_sd"))
    j = r.join(stats.where(F.col("_sd") > 0), "vehicle_id", "inner")
    z = (F.col("sensor_value") - F.col("_mean")) / F.col("_sd")
    return (j.where(F.abs(F.col("sensor_value") - F.col("_mean")) > F.lit(threshold) * F.col("_sd"))
            .select("vehicle_id", "timestamp", "sensor_value", z.alias("zscore")))


def hourly_resample(raw_readings: DataFrame) -> DataFrame:
    """Per vehicle and UTC hour: count, mean, min and max of finite values."""
    r = clean_readings(raw_readings)
    return (r.groupBy("vehicle_id", floor_to("timestamp", MS_PER_HOUR).alias("_h"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg("sensor_value").alias("mean_value"),
                 F.min("sensor_value").alias("min_value"), F.max("sensor_value").alias("max_value"))
            .select("vehicle_id", instant_of_ms("_h").alias("hour_start"),
                    "n", "mean_value", "min_value", "max_value"))


def forward_fill_hourly(raw_readings: DataFrame) -> DataFrame:
    """A regular hourly series per vehicle from its first to its last hour
    with readings; each hour carries the latest value known by its end.

    Work is per (vehicle, hour) after a first aggregation, so a vehicle's
    window holds one row per hour of its active span, however many readings
    it sends.
    """
    r = clean_readings(raw_readings)
    hours = (r.groupBy("vehicle_id", floor_to("timestamp", MS_PER_HOUR).alias("_h"))
             .agg(F.max(F.struct("timestamp", "sensor_value")).alias("_last")))
    span = hours.groupBy("vehicle_id").agg(F.min("_h").alias("_lo"), F.max("_h").alias("_hi"))
    grid = span.select("vehicle_id", F.explode(F.sequence("_lo", "_hi", F.lit(MS_PER_HOUR))).alias("_h"))
    j = grid.join(hours, ["vehicle_id", "_h"], "left")
    w = (Window.partitionBy("vehicle_id").orderBy("_h")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    value = F.last(F.col("_last.sensor_value"), ignorenulls=True).over(w)
    return j.select("vehicle_id", instant_of_ms("_h").alias("hour_start"),
                    value.alias("value"), F.col("_last").isNull().alias("filled"))


def _smoothed(alpha: float) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Number the rows of every vehicle and hour, which come in order, and
    smooth each hour from its own first value."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before = None  # key, row number and result of the last row of the batch before
        for rows in batches:
            if rows.empty:
                continue
            hours = rows.groupby(["vehicle_id", sequence.SLICE], sort=False)
            k = (hours.cumcount() + 1).to_numpy()
            smooth = hours["sensor_value"].ewm(alpha=alpha, adjust=False).mean()
            y = smooth.droplevel([0, 1]).reindex(rows.index).to_numpy(copy=True)
            keys = list(zip(rows["vehicle_id"].iloc[[0, -1]], rows[sequence.SLICE].iloc[[0, -1]]))
            if before and before[0] == keys[0]:  # the first hour goes on from the batch before
                goes_on = hours.ngroup().to_numpy() == 0
                y[goes_on] += (1 - alpha) ** k[goes_on] * (before[2] - rows["sensor_value"].iloc[0])
                k[goes_on] += before[1]
            before = keys[1], k[-1], y[-1]
            yield rows.assign(_k=k, _y=y)
    return run


def _carried(alpha: float) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Follow each vehicle's hours, which come in order: ``_delta`` is the
    result that the hour before ended with, minus the hour's first value."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vehicle, carry = None, 0.0
        for hours in batches:
            deltas = []
            for name, first, n, end in zip(hours["vehicle_id"], hours["_first"], hours["_k"], hours["_y"]):
                deltas.append(carry - first if name == vehicle else 0.0)
                vehicle, carry = name, end + (1 - alpha) ** n * deltas[-1]
            yield hours[["vehicle_id", sequence.SLICE]].assign(_delta=deltas)
    return run


def ewma(raw_readings: DataFrame, alpha: float = 0.2) -> DataFrame:
    """Exponentially weighted moving average per vehicle along time
    (``e1 = v1``, ``ek = alpha*vk + (1-alpha)*e(k-1)``).

    The recursion runs over one hour of a vehicle at a time, batch by batch.
    An hour starting from ``E`` instead of its first value shifts its k-th
    result by ``(1-alpha)^k * (E - first)``; what one hour hands to the next is
    worked out over one small row per vehicle and hour: its last reading, which
    is marked with the hour's ``_first`` value, so that no grouping has to find it.
    """
    ensure_checkpoint_dir(raw_readings.sparkSession)
    columns = ["vehicle_id", "timestamp", "sensor_value"]
    key = ["vehicle_id", sequence.SLICE]
    hour = Window.partitionBy(*key).orderBy("timestamp", "sensor_value")
    first = F.when(F.lead("timestamp").over(hour).isNull(), F.first("sensor_value").over(hour))
    # Both the results and the hours' ends come from this step, so it is stored.
    hours = (clean_readings(raw_readings).select(*columns, sequence.time_slice("timestamp").alias(sequence.SLICE))
             .repartition(*key).withColumn("_first", first).sortWithinPartitions(*key, "timestamp", "sensor_value")
             .mapInPandas(_smoothed(alpha), "vehicle_id string, timestamp long, sensor_value double, "
                                            f"{sequence.SLICE} long, _first double, _k long, _y double").checkpoint())
    ends = hours.where(F.col("_first").isNotNull()).select(*key, "_first", "_k", "_y")
    carried = (ends.repartition("vehicle_id").sortWithinPartitions(*key)
               .mapInPandas(_carried(alpha), f"vehicle_id string, {sequence.SLICE} long, _delta double"))
    shift = F.col("_delta") * F.pow(F.lit(1 - alpha), F.col("_k"))
    return hours.join(carried, key).select(*columns, (F.col("_y") + shift).alias("ewma"))


def _per_vehicle_slots(raw_readings: DataFrame, slot_ms: int, finite_only: bool) -> DataFrame:
    r = (curate.distinct_readings(raw_readings)
         .where(F.col("vehicle_id").isNotNull() & F.col("timestamp").isNotNull()
                & F.col("sensor_value").isNotNull()))
    if finite_only:
        r = r.where(finite("sensor_value"))
    return (r.groupBy("vehicle_id", floor_to("timestamp", slot_ms).alias("_slot"))
            .agg(F.count(F.lit(1)).alias("_n"), F.sum("sensor_value").alias("_sum")))


def readings_per_hour_by_type(raw_readings: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Tumbling one-hour counts of measured readings and vehicles per type."""
    slots = _per_vehicle_slots(raw_readings, MS_PER_HOUR, finite_only=False)
    types = curate.vehicle_types(vehicles, blank_type_as_null=True)
    j = slots.join(types, "vehicle_id", "inner")
    return (j.groupBy("vehicle_type", "_slot")
            .agg(F.sum("_n").alias("readings"), F.count(F.lit(1)).alias("vehicles"))
            .select("vehicle_type", instant_of_ms("_slot").alias("window_start"),
                    "readings", "vehicles"))


def sliding_mean_by_type(raw_readings: DataFrame, vehicles: DataFrame,
                         length_ms: int = MS_PER_HOUR, step_ms: int = 15 * MS_PER_MINUTE) -> DataFrame:
    """Mean of finite values per type over windows of ``length_ms`` starting
    every ``step_ms`` since the epoch.  Readings are first summed per vehicle
    and step-sized slot; each slot then feeds the ``length/step`` windows
    that contain it, so no reading is copied."""
    if length_ms % step_ms:
        raise ValueError("window length must be a multiple of the step")
    slots = _per_vehicle_slots(raw_readings, step_ms, finite_only=True)
    types = curate.vehicle_types(vehicles, blank_type_as_null=True)
    offsets = F.array(*[F.lit(i * step_ms) for i in range(length_ms // step_ms)])
    spread = (slots.select("vehicle_id", "_n", "_sum", "_slot", F.explode(offsets).alias("_off"))
              .withColumn("_start", F.col("_slot") - F.col("_off")))
    j = spread.join(types, "vehicle_id", "inner")
    return (j.groupBy("vehicle_type", "_start")
            .agg(F.sum("_n").alias("n"), F.sum("_sum").alias("_total"))
            .select("vehicle_type", instant_of_ms("_start").alias("window_start"), "n",
                    (F.col("_total") / F.col("n")).alias("mean_value")))


def daily_active_by_type(raw_readings: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Per UTC day and type: vehicles with a measured reading, and readings."""
    r = cadence.measured(curate.distinct_readings(raw_readings)
                         .where(F.col("vehicle_id").isNotNull()))
    per_day = (r.groupBy("vehicle_id", utc_day("timestamp").alias("days"))
               .agg(F.count(F.lit(1)).alias("_n")))
    types = curate.vehicle_types(vehicles, blank_type_as_null=True)
    j = per_day.join(types, "vehicle_id", "inner")
    return (j.groupBy("days", "vehicle_type")
            .agg(F.count(F.lit(1)).alias("active_vehicles"), F.sum("_n").alias("readings")))


def approx_distinct_per_day(raw_readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: HyperLogLog++ estimate of distinct vehicles (relative
    standard deviation ``rsd``; fixed-size sketches merge map-side) and the
    exact row count."""
    r = raw_readings.where(F.col("vehicle_id").isNotNull() & F.col("timestamp").isNotNull())
    return (r.groupBy(utc_day("timestamp").alias("days"))
            .agg(F.approx_count_distinct("vehicle_id", rsd).alias("approx_vehicles"),
                 F.count(F.lit(1)).alias("rows")))
