"""Model jobs over the landed tables: cadence profiles, next-gap forecast,
reading anomaly scores and hourly value forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.operators import cadence, curate, models, values
from fleetlake.sources import tables


def _gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    readings, vehicles = tables.sensor_readings(spark, tables_dir), tables.fleet_vehicles(spark, tables_dir)
    return cadence.measurement_gaps(curate.fact_rows(readings, vehicles))


def cadence_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four cadence profiles of (vehicle, type) pairs by log mean and log
    median gap; the assignment is an exact k-means fixed point."""
    return models.cadence_clusters(_gaps(spark, tables_dir), k=4)


def next_gap_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out predictions of each reading's gap from the two previous gaps
    and the vehicle's typical gap (trained on earlier days)."""
    return models.next_gap_model(_gaps(spark, tables_dir))


def reading_anomaly_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Anomaly score of every measured reading against its vehicle's history."""
    return models.anomaly_scores(models.with_prev_value(_gaps(spark, tables_dir)))


def sensor_value_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vehicle's hourly mean value forecast for the day after its data."""
    hourly = values.hourly_resample(tables.sensor_readings(spark, tables_dir))
    return models.hourly_value_forecast(hourly)
