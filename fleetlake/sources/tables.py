"""Readers for the landed tables and curated tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


# Landed tables kept as one Parquet dataset each under a tables folder.
SENSOR_READINGS = "sensor_readings"
FLEET_VEHICLES = "fleet_vehicles"
LANDED_LINES = "landed_lines"
PAGE_TOTALS = "page_totals"
PAGE_ATTEMPTS = "page_attempts"
TASK_MESSAGES = "task_messages"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A landed table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def sensor_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SENSOR_READINGS)


def fleet_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, FLEET_VEHICLES)


def scan_curated(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A curated partitioned Parquet table read with its declared schema.

    The explicit schema keeps partition values such as ``007`` as strings and
    lets an empty table be read.
    """
    return spark.read.schema(schema).parquet(path)
