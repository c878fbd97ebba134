"""Schemas of the raw feeds, curated tables and bookkeeping tables."""

from __future__ import annotations

from pyspark.sql import types as T

VEHICLE_COLUMNS = ["vehicle_id", "vehicle_name", "vehicle_type"]
READING_COLUMNS = ["vehicle_id", "timestamp", "sensor_value"]
FACT_COLUMNS = ["vehicle_id", "timestamp", "sensor_value", "days", "vehicle_type"]

# Raw NDJSON record of the vehicle feed.
RAW_VEHICLE = T.StructType([
    T.StructField("vehicle_id", T.StringType()),
    T.StructField("vehicle_name", T.StringType()),
    T.StructField("vehicle_type", T.StringType()),
])

# Raw NDJSON record of the sensor feed; timestamp is epoch milliseconds.
RAW_READING = T.StructType([
    T.StructField("vehicle_id", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("sensor_value", T.DoubleType()),
])

# Curated vehicle dimension, partitioned by vehicle_type.
VEHICLES_TABLE = RAW_VEHICLE
VEHICLES_PARTITIONS = ["vehicle_type"]

# Curated reading fact, partitioned by days then vehicle_type.
SENSOR_TABLE = T.StructType(RAW_READING.fields + [
    T.StructField("days", T.DateType()),
    T.StructField("vehicle_type", T.StringType()),
])
SENSOR_PARTITIONS = ["days", "vehicle_type"]

# Alternative fact layout partitioned by calendar parts.
SENSOR_CALENDAR_TABLE = T.StructType(RAW_READING.fields + [
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("vehicle_type", T.StringType()),
])
SENSOR_CALENDAR_PARTITIONS = ["year", "month", "day", "vehicle_type"]

# Parsed raw tables as landed: the record plus where it came from.
LANDED_READING = T.StructType(RAW_READING.fields + [
    T.StructField("load_date", T.DateType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("page", T.IntegerType()),
])
LANDED_VEHICLE = T.StructType(RAW_VEHICLE.fields + [
    T.StructField("load_date", T.DateType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("page", T.IntegerType()),
])

# Body of a page-task queue message.
PAGE_TASK = T.StructType([
    T.StructField("url_src", T.StringType()),
    T.StructField("url_dest", T.StringType()),
])

# Average-time report.
REPORT = T.StructType([
    T.StructField("vehicle_type", T.StringType()),
    T.StructField("average_time", T.DoubleType()),
])
